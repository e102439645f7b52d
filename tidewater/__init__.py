"""tidewater: event analytics on Spark.

A library of DataFrame operators and named jobs for a taxi fleet, a card-payment
service, a web shop and a text source: windowed reports, stream pairing, block
lists, late-data routing, fraud and long-ride alerts, geospatial grid analysis,
reconciliation reports and small models.  Every job is a plain function that
takes DataFrames (or a folder of Parquet tables) and returns a DataFrame, so the
same logic runs in batch and, where Spark needs another plan, in Structured
Streaming (see :mod:`tidewater.streaming`).
"""

__all__ = ["session", "tables"]

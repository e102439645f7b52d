"""Named jobs: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` is a folder holding the feeds as ``<name>.parquet``.  The jobs
read whole tables and leave all planning to Spark; streaming forms of the
same jobs live in :mod:`tidewater.streaming`.
"""

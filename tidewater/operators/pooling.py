"""Rides that one taxi could have served together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions import geo

# A little below the length of a degree, so that a cell of this many degrees is never narrower than the distance.
KM_PER_CELL_DEGREE = 100.0
# The cosine of latitudes in the city, as the distance formula takes it, is never nearer to zero than this.
LEAST_COSINE = 0.9


def shareable_rides(starts: DataFrame, minutes: int = 10, km: float = 1.0) -> DataFrame:
    """Pairs of rides that begin within ``minutes``, and start and end within ``km``, of each other.

    ``starts`` has START rows in the city box.  Rides are cut by start time and start point into cells as large as the
    limits, so a match lies in the same cell or one beside it: every row waits in its own cell and asks in all around.
    The end point's cell halves the candidates once more, and the exact distances decide.
    """
    rows = starts.where("is_start and start_time is not null").select(
        "ride_id", F.unix_micros("start_time").alias("us"), "start_lon", "start_lat", "end_lon", "end_lat"
    ).distinct()
    cell = lambda column, size: F.floor(F.col(column).cast("double") / size)
    lat, lon = km / KM_PER_CELL_DEGREE, km / KM_PER_CELL_DEGREE / LEAST_COSINE
    cells = {
        "t": cell("us", minutes * 60e6), "x": cell("start_lon", lon), "y": cell("start_lat", lat),
        "v": cell("end_lon", lon), "w": cell("end_lat", lat),
    }
    waiting = rows.select([F.col(c).alias(f"{c}_a") for c in rows.columns] + [c.alias(n) for n, c in cells.items()])
    asking = rows.select([F.col(c).alias(f"{c}_b") for c in rows.columns] + [c.alias(n) for n, c in cells.items()])
    for name in ("t", "x", "y"):
        asking = asking.withColumn(name, F.explode(F.array(F.col(name) - 1, F.col(name), F.col(name) + 1)))
    asking = asking.withColumnsRenamed({"v": "v_b", "w": "w_b"})
    near = lambda point: geo.planar_km(f"{point}_lon_a", f"{point}_lat_a", f"{point}_lon_b", f"{point}_lat_b") <= km
    beside = (F.abs(F.col("v") - F.col("v_b")) <= 1) & (F.abs(F.col("w") - F.col("w_b")) <= 1)
    in_time = F.abs(F.col("us_a") - F.col("us_b")) <= minutes * 60_000_000
    pairs = waiting.join(asking, ["t", "x", "y"]).where((F.col("ride_id_a") < F.col("ride_id_b")) & beside & in_time)
    return pairs.where(near("start") & near("end")).select(
        F.col("ride_id_a").alias("ride_id"), F.col("ride_id_b").alias("other_ride_id")
    ).distinct()

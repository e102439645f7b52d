"""Geospatial jobs over ride events on the city's 250 x 400 grid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions import geo
from tidewater.operators import rides as ride_ops
from tidewater.operators.topk import top_k_per_group
from tidewater.session import materialize


def ride_grid_cells(rides: DataFrame) -> DataFrame:
    """Start and end cell of every event (no range check; null for null or NaN)."""
    return rides.select(
        "ride_id",
        "is_start",
        geo.grid_cell("start_lon", "start_lat").alias("start_cell"),
        geo.grid_cell("end_lon", "end_lat").alias("end_cell"),
    )


def city_starts(rides: DataFrame) -> DataFrame:
    """START rows whose start and end lie in the box, with their start cell."""
    return ride_ops.cleanse(rides).where(F.col("is_start")).withColumn(
        "cell", geo.grid_cell("start_lon", "start_lat")
    )


def grid_cell_centers(rides: DataFrame) -> DataFrame:
    """Per start cell in the box: centre point and number of distinct rides."""
    per_cell = city_starts(rides).groupBy("cell").agg(F.count_distinct("ride_id").alias("rides"))
    return per_cell.select(
        "cell", geo.cell_center_lon("cell").alias("center_lon"), geo.cell_center_lat("cell").alias("center_lat"), "rides"
    )


def _timed_starts(rides: DataFrame) -> DataFrame:
    return city_starts(rides).where(F.col("start_time").isNotNull())


def hourly_pickups(rides: DataFrame) -> DataFrame:
    """Distinct rides starting per (cell, UTC hour) inside the box."""
    return (
        _timed_starts(rides)
        .groupBy("cell", F.date_trunc("hour", "start_time").alias("hour_start"))
        .agg(F.count_distinct("ride_id").alias("pickups"))
    )


def approx_drivers_per_cell_hour(rides: DataFrame, rsd: float = 0.035) -> DataFrame:
    """Estimated distinct drivers per (cell, hour) with HyperLogLog++ sketches."""
    return (
        _timed_starts(rides)
        .groupBy("cell", F.date_trunc("hour", "start_time").alias("hour_start"))
        .agg(F.approx_count_distinct("driver_id", rsd).alias("drivers"))
    )


def top_pickup_cells_daily(rides: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest start cells of each UTC day, ties to the smaller cell."""
    per_day = (
        _timed_starts(rides)
        .groupBy(F.to_date("start_time").alias("day"), "cell")
        .agg(F.count_distinct("ride_id").alias("pickups"))
    )
    ranked = top_k_per_group(per_day, ["day"], [F.col("pickups").desc(), F.col("cell").asc()], k)
    return ranked.select("day", "rank", "cell", "pickups")


def origin_destination_counts(rides: DataFrame) -> DataFrame:
    """Rides per (start cell, end cell) in the box, with mean duration of completed ones.

    Per ride, the cells come from its END row in the box (if END rows
    disagree: latest end time, then smallest start cell, then smallest end
    cell); the duration is that of the completed ride.  Both come from one
    aggregation by ride_id, so the ride feed is read and shuffled once.
    """
    is_start = F.col("is_start")
    city_end = ~is_start & geo.ride_in_city()
    pick = F.struct(
        F.col("end_time").alias("t"),
        (-geo.grid_cell("start_lon", "start_lat")).alias("ns"),
        (-geo.grid_cell("end_lon", "end_lat")).alias("ne"),
    )
    per_ride = rides.groupBy("ride_id").agg(
        F.max(F.when(city_end, pick)).alias("_p"),
        F.min(F.when(is_start, F.col("start_time"))).alias("first_start"),
        F.max(F.when(~is_start, F.col("end_time"))).alias("last_end"),
    )
    duration = F.when(
        F.col("first_start").isNotNull() & F.col("last_end").isNotNull(),
        ride_ops.seconds_between("last_end", "first_start"),
    )
    return (
        per_ride.where(F.col("_p").isNotNull())
        .select((-F.col("_p.ns")).alias("start_cell"), (-F.col("_p.ne")).alias("end_cell"), duration.alias("d"))
        .groupBy("start_cell", "end_cell")
        .agg(F.count(F.lit(1)).alias("rides"), F.avg("d").alias("mean_duration_s"))
    )


def ride_path_cells(rides: DataFrame, corrected: bool = False) -> DataFrame:
    """Cells crossed by the straight path of each END row in the box, one row per step.

    The walk is sequential within a ride; Spark splits the rides over tasks
    and each Arrow batch walks all of its rides together with numpy.
    """
    ends = ride_ops.cleanse(rides).where(~F.col("is_start")).select(
        "ride_id",
        geo.grid_x("start_lon").cast("int").alias("x0"),
        geo.grid_y("start_lat").cast("int").alias("y0"),
        geo.grid_x("end_lon").cast("int").alias("x1"),
        geo.grid_y("end_lat").cast("int").alias("y1"),
    )
    return ends.mapInPandas(geo.path_rows(corrected), "ride_id long, step int, cell int")


def cell_speeds(rides: DataFrame) -> DataFrame:
    """Per grid cell and hour of day, the number of trips that cross the cell and their speed in km/h.

    A trip is an END row in the box that ends after it starts; exact copies count once.  Trips between the same two
    cells in the same hour of day cross the same cells, so their sums are walked along the path together.
    """
    trips = ride_ops.cleanse(rides).where("not is_start and start_time is not null and end_time > start_time").distinct()
    ends = {"x0": geo.grid_x("start_lon"), "y0": geo.grid_y("start_lat"), "x1": geo.grid_x("end_lon"), "y1": geo.grid_y("end_lat")}
    routes = materialize(trips.groupBy(F.hour("start_time").alias("hour_of_day"), *[c.cast("int").alias(n) for n, c in ends.items()]).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(geo.planar_km("start_lon", "start_lat", "end_lon", "end_lat")).alias("km"),
        (F.sum(ride_ops.seconds_between("end_time", "start_time")) / 3600).alias("hours"),
    ))
    # A task gets routes of the same hour that start near each other.  They share many cells, so few sums are left to shuffle.
    near = routes.repartitionByRange("hour_of_day", *ends)
    cells = near.mapInPandas(
        geo.path_rows(kept=("hour_of_day", "trips", "km", "hours")), "hour_of_day int, trips long, km double, hours double, step int, cell int"
    )
    return cells.groupBy("cell", "hour_of_day").agg(F.sum("trips").alias("trips"), (F.sum("km") / F.sum("hours")).alias("kmh"))


def ride_distances(rides: DataFrame, point_lon: float, point_lat: float, corrected: bool = False) -> DataFrame:
    """Trip length and distance to a point for each event, by the planar formula."""
    plon = F.lit(point_lon).cast("float")
    plat = F.lit(point_lat).cast("float")
    lon = F.when(F.col("is_start"), F.col("start_lon")).when(~F.col("is_start"), F.col("end_lon"))
    lat = F.when(F.col("is_start"), F.col("start_lat")).when(~F.col("is_start"), F.col("end_lat"))
    return rides.select(
        "ride_id",
        "is_start",
        geo.planar_km("start_lon", "start_lat", "end_lon", "end_lat", corrected).alias("trip_km"),
        geo.planar_km(plon, plat, lon, lat, corrected).alias("point_km"),
    )


def ride_directions(rides: DataFrame, corrected: bool = False) -> DataFrame:
    """Integer heading of each event from start to end (see :func:`tidewater.functions.geo.heading`)."""
    heading = geo.heading("start_lon", "start_lat", "end_lon", "end_lat", corrected)
    return rides.select("ride_id", "is_start", heading.alias("heading"))

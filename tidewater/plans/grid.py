"""Geospatial jobs over the ride feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import grid as grid_ops
from tidewater.operators import graph
from tidewater.tables import read_table

# Default point distances are measured to: a point in midtown inside the box.
DEFAULT_POINT_LON = -73.9857
DEFAULT_POINT_LAT = 40.7484


def _rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ride_events")


def ride_grid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start and end cell of every ride event on the 250 x 400 city grid (no range check)."""
    return grid_ops.ride_grid_cells(_rides(spark, data_dir))


def grid_cell_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centre point and number of rides of each cell where rides start inside the box."""
    return grid_ops.grid_cell_centers(_rides(spark, data_dir))


def ride_path_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid cells crossed by the straight path of each completed ride in the box, step by step."""
    return grid_ops.ride_path_cells(_rides(spark, data_dir))


def ride_distances(
    spark: SparkSession, data_dir: str, point_lon: float = DEFAULT_POINT_LON, point_lat: float = DEFAULT_POINT_LAT
) -> DataFrame:
    """Trip length of each ride event and its distance to a given point, by the feed's planar formula."""
    return grid_ops.ride_distances(_rides(spark, data_dir), point_lon, point_lat)


def ride_directions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer heading of each ride event from its start to its end."""
    return grid_ops.ride_directions(_rides(spark, data_dir))


def hourly_pickups_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides starting in each grid cell per UTC hour, inside the box."""
    return grid_ops.hourly_pickups(_rides(spark, data_dir))


def top_pickup_cells_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest start cells of each UTC day."""
    return grid_ops.top_pickup_cells_daily(_rides(spark, data_dir))


def approx_distinct_drivers_per_cell_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct drivers starting rides per grid cell and UTC hour."""
    return grid_ops.approx_drivers_per_cell_hour(_rides(spark, data_dir))


def origin_destination_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed rides between each pair of start and end cells in the box, with mean duration."""
    return grid_ops.origin_destination_counts(_rides(spark, data_dir))


def cell_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of cells in the weighted origin-destination graph."""
    od = origin_destination_counts(spark, data_dir)
    # Cells come from END rows inside the box, so ids lie in [0, 250 x 401).
    ranks = graph.pagerank_of_cells(od, src="start_cell", dst="end_cell", weight="rides", cells=250 * 401)
    return ranks.withColumnRenamed("node", "cell")


def shared_taxi_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the driver-taxi graph, one row per driver."""
    rides = _rides(spark, data_dir).select("driver_id", "taxi_id")
    fares = read_table(spark, data_dir, "fares").select("driver_id", "taxi_id")
    return graph.driver_taxi_groups(rides.unionByName(fares))


# DuckDB statements of what the grid jobs return.

def _cell_sql(lon: str, lat: str) -> str:
    return (
        f"CASE WHEN {lon} IS NULL OR {lat} IS NULL OR isnan({lon}) OR isnan({lat}) THEN NULL ELSE "
        f"CAST(floor((74.05e0 - abs(CAST({lon} AS DOUBLE))) / 0.0014e0) "
        f"+ 250e0 * floor((41.0e0 - CAST({lat} AS DOUBLE)) / 0.00125e0) AS INTEGER) END"
    )


START_CELL_SQL = _cell_sql("start_lon", "start_lat")
END_CELL_SQL = _cell_sql("end_lon", "end_lat")

CITY_ROWS_SQL = """
SELECT * FROM ride_events
WHERE CAST(start_lon AS DOUBLE) BETWEEN -74.05e0 AND -73.7e0 AND CAST(end_lon AS DOUBLE) BETWEEN -74.05e0 AND -73.7e0
  AND CAST(start_lat AS DOUBLE) BETWEEN 40.5e0 AND 41.0e0 AND CAST(end_lat AS DOUBLE) BETWEEN 40.5e0 AND 41.0e0
  AND NOT isnan(start_lon) AND NOT isnan(end_lon) AND NOT isnan(start_lat) AND NOT isnan(end_lat)
"""

RIDE_GRID_CELLS_SQL = f"SELECT ride_id, is_start, {START_CELL_SQL} AS start_cell, {END_CELL_SQL} AS end_cell FROM ride_events"

GRID_CELL_CENTERS_SQL = f"""
SELECT cell,
  CAST(-(74.05e0 - 0.0014e0 * (cell % 250) - 0.0007e0) AS FLOAT) AS center_lon,
  CAST(41.0e0 - 0.00125e0 * (cell // 250) - 0.000625e0 AS FLOAT) AS center_lat,
  rides
FROM (SELECT {START_CELL_SQL} AS cell, COUNT(DISTINCT ride_id) AS rides FROM ({CITY_ROWS_SQL}) WHERE is_start GROUP BY 1)
"""

HOURLY_PICKUPS_BY_CELL_SQL = f"""
SELECT {START_CELL_SQL} AS cell, date_trunc('hour', start_time) AS hour_start, COUNT(DISTINCT ride_id) AS pickups
FROM ({CITY_ROWS_SQL}) WHERE is_start AND start_time IS NOT NULL GROUP BY 1, 2
"""

APPROX_DISTINCT_DRIVERS_PER_CELL_HOUR_SQL = f"""
SELECT {START_CELL_SQL} AS cell, date_trunc('hour', start_time) AS hour_start, COUNT(DISTINCT driver_id) AS drivers
FROM ({CITY_ROWS_SQL}) WHERE is_start AND start_time IS NOT NULL GROUP BY 1, 2
"""

TOP_PICKUP_CELLS_DAILY_SQL = f"""
SELECT day, CAST(rank AS INTEGER) AS rank, cell, pickups FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY day ORDER BY pickups DESC, cell ASC) AS rank FROM (
    SELECT CAST(start_time AS DATE) AS day, {START_CELL_SQL} AS cell, COUNT(DISTINCT ride_id) AS pickups
    FROM ({CITY_ROWS_SQL}) WHERE is_start AND start_time IS NOT NULL GROUP BY 1, 2
  )
) WHERE rank <= 10
"""

ORIGIN_DESTINATION_COUNTS_SQL = f"""
WITH e AS (
  SELECT ride_id, end_time, {START_CELL_SQL} AS start_cell, {END_CELL_SQL} AS end_cell
  FROM ({CITY_ROWS_SQL}) WHERE NOT is_start
), pick AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY ride_id
    ORDER BY end_time DESC, start_cell ASC, end_cell ASC) AS rn FROM e) WHERE rn = 1
), done AS (
  SELECT ride_id, (epoch_us(et) - epoch_us(st)) / 1e6 AS duration_s FROM (
    SELECT ride_id, MIN(start_time) FILTER (WHERE is_start) AS st, MAX(end_time) FILTER (WHERE NOT is_start) AS et,
      COUNT(*) FILTER (WHERE NOT is_start) AS ends FROM ride_events GROUP BY ride_id
  ) WHERE st IS NOT NULL AND ends > 0
)
SELECT start_cell, end_cell, COUNT(*) AS rides, AVG(duration_s) AS mean_duration_s
FROM pick LEFT JOIN done USING (ride_id) GROUP BY 1, 2
"""

RIDE_DISTANCES_SQL = f"""
SELECT ride_id, is_start,
  110.25e0 * sqrt(pow(CAST(start_lat - end_lat AS DOUBLE), 2)
    + pow(CAST(start_lon - end_lon AS DOUBLE) * cos(CAST(end_lat AS DOUBLE)), 2)) AS trip_km,
  110.25e0 * sqrt(pow(CAST(CAST({DEFAULT_POINT_LAT} AS FLOAT) - lat AS DOUBLE), 2)
    + pow(CAST(CAST({DEFAULT_POINT_LON} AS FLOAT) - lon AS DOUBLE) * cos(CAST(lat AS DOUBLE)), 2)) AS point_km
FROM (SELECT *, CASE WHEN is_start THEN start_lon WHEN NOT is_start THEN end_lon END AS lon,
  CASE WHEN is_start THEN start_lat WHEN NOT is_start THEN end_lat END AS lat FROM ride_events)
"""

RIDE_DIRECTIONS_SQL = """
SELECT ride_id, is_start,
  CASE WHEN start_lon IS NULL OR start_lat IS NULL OR end_lon IS NULL OR end_lat IS NULL
    OR isnan(start_lon) OR isnan(start_lat) OR isnan(end_lon) OR isnan(end_lat) THEN NULL
  ELSE CAST(trunc(degrees(atan2(CAST(end_lat - start_lat AS DOUBLE), b))) AS INTEGER) + 179 END AS heading
FROM (SELECT *, CAST(end_lon - start_lon AS DOUBLE) * cos(CAST(start_lat AS DOUBLE)) AS b FROM ride_events)
"""

SHARED_TAXI_GROUPS_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT driver_id, taxi_id FROM (
    SELECT driver_id, taxi_id FROM ride_events UNION ALL SELECT driver_id, taxi_id FROM fares
  ) WHERE driver_id IS NOT NULL AND taxi_id IS NOT NULL
), reach(driver_id, other) AS (
  SELECT driver_id, driver_id FROM e
  UNION
  SELECT r.driver_id, e2.driver_id FROM reach r JOIN e e1 ON e1.driver_id = r.other JOIN e e2 ON e2.taxi_id = e1.taxi_id
), g AS (SELECT driver_id, MIN(other) AS group_id FROM reach GROUP BY driver_id)
SELECT g.driver_id, g.group_id,
  (SELECT COUNT(*) FROM g g2 WHERE g2.group_id = g.group_id) AS group_drivers,
  (SELECT COUNT(DISTINCT e.taxi_id) FROM e JOIN g g3 ON e.driver_id = g3.driver_id WHERE g3.group_id = g.group_id) AS group_taxis
FROM g
"""

RIDE_PATH_CELLS_SQL = f"""
WITH RECURSIVE ends AS (
  SELECT row_number() OVER () AS rid, ride_id,
    CAST(floor((74.05e0 - abs(CAST(start_lon AS DOUBLE))) / 0.0014e0) AS INTEGER) AS ax,
    CAST(floor((41.0e0 - CAST(start_lat AS DOUBLE)) / 0.00125e0) AS INTEGER) AS ay,
    CAST(floor((74.05e0 - abs(CAST(end_lon AS DOUBLE))) / 0.0014e0) AS INTEGER) AS bx,
    CAST(floor((41.0e0 - CAST(end_lat AS DOUBLE)) / 0.00125e0) AS INTEGER) AS by_
  FROM ({CITY_ROWS_SQL}) WHERE NOT is_start
), oriented AS (
  SELECT rid, ride_id,
    CASE WHEN ax <= bx THEN ax ELSE bx END AS sx, CASE WHEN ax <= bx THEN ay ELSE by_ END AS sy,
    CASE WHEN ax <= bx THEN bx ELSE ax END AS ex, CASE WHEN ax <= bx THEN by_ ELSE ay END AS ey
  FROM ends
), walk(rid, ride_id, step, x, y, sx, sy, ex, ey, slope) AS (
  SELECT rid, ride_id, 0, sx, sy, sx, sy, ex, ey,
    CAST(ey - sy AS DOUBLE) / (CAST(ex - sx AS DOUBLE) + 1e-8) FROM oriented
  UNION ALL
  SELECT rid, ride_id, step + 1,
    CASE WHEN slope > 0 THEN
           CASE WHEN abs(t - 0.5e0 - y) < 0.05e0 OR t - 0.5e0 < y THEN x + 1 ELSE x END
         ELSE
           CASE WHEN t + 0.5e0 > y - near THEN x + near + 1 ELSE x + near END
    END,
    CASE WHEN slope > 0 THEN
           CASE WHEN abs(t - 0.5e0 - y) < 0.05e0 THEN y + 1 WHEN t - 0.5e0 < y THEN y ELSE y + 1 END
         ELSE
           CASE WHEN t + 0.5e0 > y - near THEN y - near ELSE y - near - 1 END
    END,
    sx, sy, ex, ey, slope
  FROM (
    SELECT *, (CAST(x - sx AS DOUBLE) + 0.5e0) * slope + sy AS t,
      CASE WHEN abs((CAST(x - sx AS DOUBLE) + 0.5e0) * slope + sy + 0.5e0 - y) < 0.05e0 THEN 1 ELSE 0 END AS near
    FROM walk WHERE x < ex OR y <> ey
  )
)
SELECT ride_id, CAST(step AS INTEGER) AS step, CAST(x + 250 * y AS INTEGER) AS cell FROM walk
"""

"""Column expressions for the city grid, distances and headings.

Everything here is a plain Spark expression, so it runs inside whole-stage
code generation and works the same on tables and streams.  Coordinates are
FLOAT columns; comparisons and grid arithmetic widen them exactly to DOUBLE.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# City bounding box, degrees: longitude west and east edge, latitude south and north edge.
LON_WEST = -74.05
LON_EAST = -73.7
LAT_SOUTH = 40.5
LAT_NORTH = 41.0

# Grid over the box: cell width in longitude and height in latitude (degrees),
# and the number of cells per row (west to east) and rows (north to south).
DELTA_LON = 0.0014
DELTA_LAT = 0.00125
GRID_X = 250
GRID_Y = 400

# Kilometres per degree in the planar distance formula.
KM_PER_DEGREE = 110.25


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _valid(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def in_city_box(lon: str | Column, lat: str | Column) -> Column:
    """True when the point lies in the box, bounds inclusive; null/NaN gives false."""
    lon, lat = _col(lon).cast("double"), _col(lat).cast("double")
    inside = (
        (lon >= F.lit(LON_WEST)) & (lon <= F.lit(LON_EAST))
        & (lat >= F.lit(LAT_SOUTH)) & (lat <= F.lit(LAT_NORTH))
    )
    return F.coalesce(inside & _valid(lon) & _valid(lat), F.lit(False))


def _loose_bounds(c: str, low: float, high: float) -> Column:
    """A float-domain superset of [low, high] that Parquet readers can push down."""
    return (F.col(c) >= F.lit(low - 1e-4).cast("float")) & (F.col(c) <= F.lit(high + 1e-4).cast("float"))


def ride_in_city(prefix_start: str = "start", prefix_end: str = "end") -> Column:
    """Both the start and the end point of a ride event lie in the box.

    The exact test widens each FLOAT to DOUBLE; a slightly wider test on the
    raw FLOAT columns is added in front so the scan can skip row groups.
    """
    pushed = F.lit(True)
    for p in (prefix_start, prefix_end):
        pushed = pushed & _loose_bounds(f"{p}_lon", LON_WEST, LON_EAST) & _loose_bounds(f"{p}_lat", LAT_SOUTH, LAT_NORTH)
    exact = in_city_box(f"{prefix_start}_lon", f"{prefix_start}_lat") & in_city_box(f"{prefix_end}_lon", f"{prefix_end}_lat")
    return pushed & exact


def grid_x(lon: str | Column) -> Column:
    """Column index: floor((74.05 - |lon|) / 0.0014), in DOUBLE arithmetic."""
    lon = _col(lon).cast("double")
    return F.floor((F.lit(-LON_WEST) - F.abs(lon)) / F.lit(DELTA_LON))


def grid_y(lat: str | Column) -> Column:
    """Row index: floor((41.0 - lat) / 0.00125), in DOUBLE arithmetic."""
    lat = _col(lat).cast("double")
    return F.floor((F.lit(LAT_NORTH) - lat) / F.lit(DELTA_LAT))


def grid_cell(lon: str | Column, lat: str | Column) -> Column:
    """Cell id x + 250 * y with no range check; null or NaN coordinates give null."""
    lon_c, lat_c = _col(lon), _col(lat)
    cell = grid_x(lon_c).cast("double") + F.lit(float(GRID_X)) * grid_y(lat_c).cast("double")
    return F.when(_valid(lon_c) & _valid(lat_c), cell.cast("int"))


def cell_center_lon(cell: str | Column) -> Column:
    """Longitude of a cell's centre, computed in DOUBLE and rounded to FLOAT."""
    x = F.pmod(_col(cell), F.lit(GRID_X)).cast("double")
    return (-(F.lit(-LON_WEST) - F.lit(DELTA_LON) * x - F.lit(DELTA_LON / 2))).cast("float")


def cell_center_lat(cell: str | Column) -> Column:
    """Latitude of a cell's centre, computed in DOUBLE and rounded to FLOAT."""
    y = F.floor(_col(cell) / F.lit(GRID_X)).cast("double")
    return (F.lit(LAT_NORTH) - F.lit(DELTA_LAT) * y - F.lit(DELTA_LAT / 2)).cast("float")


def planar_km(
    lon1: str | Column, lat1: str | Column, lon2: str | Column, lat2: str | Column, corrected: bool = False
) -> Column:
    """The feed's planar distance: 110.25 * sqrt(a^2 + (c * cos(lat2))^2).

    ``a`` and ``c`` are differences taken in FLOAT, then widened.  The cosine is
    given the number of degrees as if it were radians; this matches the
    published figures of the ride feed and is kept on purpose.  With
    ``corrected`` the latitude is converted to radians first.
    """
    lon1, lat1, lon2, lat2 = (_col(c).cast("float") for c in (lon1, lat1, lon2, lat2))
    a = (lat1 - lat2).cast("float").cast("double")
    c = (lon1 - lon2).cast("float").cast("double")
    angle = F.radians(lat2.cast("double")) if corrected else lat2.cast("double")
    b = c * F.cos(angle)
    return F.lit(KM_PER_DEGREE) * F.sqrt(a * a + b * b)


def heading(
    start_lon: str | Column,
    start_lat: str | Column,
    end_lon: str | Column,
    end_lat: str | Column,
    corrected: bool = False,
) -> Column:
    """Integer heading: trunc(degrees(atan2(a, c * cos(start_lat)))) + 179.

    Differences are taken in FLOAT; the cosine again receives degrees.  Inside
    the box this reads east 359, south 89, west 179, north 269.  Zeros keep
    their sign, so equal endpoints read 359 there, and 179 where the cosine
    is positive.  A null or NaN coordinate gives null.  With ``corrected`` the cosine gets
    radians and the result is the documented compass: 0 east, 90 south,
    180 west, 270 north.
    """
    slon, slat, elon, elat = (_col(c).cast("float") for c in (start_lon, start_lat, end_lon, end_lat))
    a = (elat - slat).cast("float").cast("double")
    c = (elon - slon).cast("float").cast("double")
    b = c * F.cos(F.radians(slat.cast("double")) if corrected else slat.cast("double"))
    # Spark's atan2 reads a negative zero as zero.
    negative = lambda zero: zero.cast("string").startswith("-")
    half_turn = F.when(negative(a), F.lit(-180.0)).otherwise(F.lit(180.0))
    angle = F.when((a == 0) & ((b < 0) | ((b == 0) & negative(b))), half_turn).otherwise(F.degrees(F.atan2(a, b)))
    truncated = F.when(angle >= 0, F.floor(angle)).otherwise(F.ceil(angle)).cast("int")
    ok = _valid(slon) & _valid(slat) & _valid(elon) & _valid(elat)
    if corrected:
        return F.when(ok, F.pmod(-truncated, F.lit(360)))
    return F.when(ok, truncated + F.lit(179))


def walk_paths(x0: np.ndarray, y0: np.ndarray, x1: np.ndarray, y1: np.ndarray, corrected: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cells on the straight paths between pairs of grid points, by the feed's stepping rule.

    Returns flat arrays: the number of each cell's path, its step from 0, and the cell.  All paths advance together,
    one step at a time, so only cells that are visited take memory.

    A walk starts at the endpoint with the smaller x (the first point on a tie) and records its cell.  While
    x < x_end or y != y_end it takes one step and records the new cell.  With h = (x - x_start + 0.5) * slope +
    y_start and slope = dy / (dx + 1e-8): for slope > 0 and t = h - 0.5, a t within 0.05 of y moves diagonally, else
    t < y moves right and otherwise down; for slope <= 0 and t = h + 0.5, a t within 0.05 of y first moves
    (x+1, y-1), and then, always, t > y moves right and otherwise up.  That second move can skip a column;
    ``corrected`` makes the cases exclusive.  Each step moves toward the end, so a walk ends within dx + |dy| steps.
    """
    swap = x0 > x1
    first_x, last_x = np.where(swap, x1, x0).astype(np.int64), np.where(swap, x0, x1)
    first_y, last_y = np.where(swap, y1, y0).astype(np.int64), np.where(swap, y0, y1)
    slope = (last_y - first_y) / ((last_x - first_x) + 1e-8)
    most = (last_x - first_x) + np.abs(last_y - first_y)
    x, y, walking = first_x.copy(), first_y.copy(), np.arange(len(first_x))
    paths, cells = [walking], [x + GRID_X * y]
    while True:
        open_end = (x[walking] < last_x[walking]) | (y[walking] != last_y[walking])
        walking = walking[open_end & (most[walking] >= len(paths))]
        if not len(walking):
            break
        px, py, rising = x[walking], y[walking], slope[walking] > 0
        t = (px - first_x[walking] + 0.5) * slope[walking] + first_y[walking] + np.where(rising, -0.5, 0.5)
        diagonal = np.abs(t - py) < 0.05
        px, py = px + diagonal, py + np.where(rising, diagonal, -1 * diagonal)
        straight = ~diagonal if corrected else ~(diagonal & rising)
        right = np.where(rising, t < py, t > py)
        x[walking] = px + (straight & right)
        y[walking] = py + np.where(rising, 1, -1) * (straight & ~right)
        paths.append(walking)
        cells.append(x[walking] + GRID_X * y[walking])
    path, step = np.concatenate(paths), np.repeat(np.arange(len(paths)), [len(p) for p in paths])
    order = np.argsort(path, kind="stable")
    return path[order], step[order], np.concatenate(cells)[order]


def path_rows(corrected: bool = False, kept: Sequence[str] = ("ride_id",)):
    """A ``mapInPandas`` function: rows with x0, y0, x1 and y1 to rows (*kept, step, cell) of :func:`walk_paths`.

    The columns ``kept`` are repeated along the path of their row.
    """
    # Ship this module's code with the function, so executors need no installed copy.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def walk(batches):
        for b in batches:
            path, step, cell = walk_paths(*(b[c].to_numpy() for c in ("x0", "y0", "x1", "y1")), corrected)
            rows = {c: b[c].to_numpy()[path] for c in kept} | {"step": step.astype(np.int32), "cell": cell.astype(np.int32)}
            yield pd.DataFrame(rows, copy=False)

    return walk

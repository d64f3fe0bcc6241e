"""Nearest labelled point within a radius, on a sphere.

The stop feed carries coordinates but no small area.  Each query point
borrows the area of the nearest labelled point within `max_m` metres by
haversine distance on a sphere of radius 6,371,000 m.  Distances are
compared rounded to whole millimetres; ties go to the smallest code, then
the smallest name.

The search is a grid equi-join: labelled points are binned into cells at least
as tall and wide as the distance searched, each is entered in its own cell and
the eight around it, and each query looks in its own cell only.
Cell height is exact along a meridian; cell width grows towards the poles,
so no pair within that distance is ever missed and a stray point far north
leaves the cells of all others as they are.

Where points lie close together, cells of `max_m` would hold ever more of them
for every query.  So the search starts in smaller cells.  A point found within
their size is the nearest; only queries without one go on to cells of twice the
size, up to `max_m`.  A query thus meets few points however many there are.

Query points should be distinct coordinates, so a busy location is one row.
Labelled points lie on few places beside those of the queries, so they are the
ones entered nine times; while few, they are broadcast.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patrolstar.operators.joins import broadcast_if_small
from patrolstar.session import checkpoint_dir

EARTH_RADIUS_M = 6_371_000.0
# Cells are halved until a point shares its cell with about this many, itself included.
POINTS_PER_CELL = 2
# The smallest cells are max_m / 2**MAX_HALVINGS: about a metre for 250.
MAX_HALVINGS = 8


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres between two points in degrees."""
    p1, p2 = F.radians(lat1.cast("double")), F.radians(lat2.cast("double"))
    dphi = p2 - p1
    dlmb = F.radians(lon2.cast("double")) - F.radians(lon1.cast("double"))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def grid_for(max_m: float, max_abs_lat: float) -> tuple[float, int]:
    """Cell height in degrees and the number of longitude columns.

    Two points whose longitudes differ by more than the column width are
    farther apart than `max_m` at any latitude up to `max_abs_lat` (plus one
    cell of margin).
    """
    height = math.degrees(max_m / EARTH_RADIUS_M)
    top = min(90.0, max_abs_lat + height)
    cos_top = math.cos(math.radians(top))
    ratio = math.sin(max_m / (2 * EARTH_RADIUS_M)) / cos_top if cos_top > 1e-12 else 2.0
    width = 360.0 if ratio >= 1.0 else math.degrees(2 * math.asin(ratio))
    columns = max(1, int(math.floor(360.0 / width)))
    return height, columns


def _column_counts(max_m: float) -> tuple[float, Column]:
    """Cell height in degrees, and the number of longitude columns for each
    whole degree of absolute latitude.

    A row belongs to the degree that its middle lies in, so it and the rows
    beside it reach less than two cells beyond that degree.
    """
    height = grid_for(max_m, 0)[0]
    return height, F.array(*[F.lit(grid_for(max_m, degree + 1 + height)[1]) for degree in range(91)])


def _row(lat: Column, height: float) -> Column:
    return F.floor((lat.cast("double") + F.lit(90.0)) / F.lit(height)).cast("long")


def _columns_of(row: Column, height: float, counts: Column) -> Column:
    """How many columns a grid row has; it depends on the row alone."""
    degree = F.floor(F.abs((row + F.lit(0.5)) * F.lit(height) - F.lit(90.0))).cast("int")
    return F.get(counts, F.least(degree, F.lit(90)))


def _column(lon: Column, columns: Column) -> Column:
    return F.pmod(F.floor((lon.cast("double") + F.lit(180.0)) * columns / F.lit(360.0)).cast("long"), columns)


def _with_cell(rows: DataFrame, lat: str, lon: str, cell_m: float) -> DataFrame:
    """`rows` with the row `cy` and column `cx` of the cell they lie in."""
    height, counts = _column_counts(cell_m)
    rows = rows.withColumn("cy", _row(F.col(lat), height))
    return rows.withColumn("cx", _column(F.col(lon), _columns_of(F.col("cy"), height, counts)))


def _points_by_cell(points: DataFrame, cell_m: float) -> DataFrame:
    """Per cell, the points in it and in the eight cells around it."""
    height, counts = _column_counts(cell_m)
    steps = F.array(F.lit(-1), F.lit(0), F.lit(1))
    rows = points.withColumn("cy", F.explode(F.transform(steps, lambda d: _row(F.col("p_lat"), height) + d)))
    rows = rows.withColumn("columns", _columns_of(F.col("cy"), height, counts))
    ring = F.transform(steps, lambda d: F.pmod(_column(F.col("p_lon"), F.col("columns")) + d, F.col("columns")))
    return (rows.withColumn("cx", F.explode(F.array_distinct(ring))).groupBy("cy", "cx")
            .agg(F.collect_list(F.struct("p_lat", "p_lon", "lsoa_code", "lsoa_name")).alias("near")))


def _halvings(points: DataFrame, max_m: float) -> tuple[int, int]:
    """How often to halve cells of `max_m`, and the number of points."""
    per_cell = _with_cell(points, "p_lat", "p_lon", max_m).groupBy("cy", "cx").agg(F.count(F.lit(1)).cast("double").alias("n"))
    total, squares = per_cell.agg(F.sum("n"), F.sum(F.col("n") * F.col("n"))).first()
    if not total:
        return 0, 0
    # Half the size leaves a quarter of the points in a cell.
    crowding = squares / total / POINTS_PER_CELL
    return min(MAX_HALVINGS, max(0, math.ceil(math.log(crowding, 4)))), int(total)


def nearest_within(queries: DataFrame, points: DataFrame, max_m: float = 250.0) -> DataFrame:
    """For each distinct (latitude, longitude) in `queries`, the nearest row of
    `points` (lsoa_code, lsoa_name, latitude, longitude) within `max_m`.

    Returns (latitude, longitude, lsoa_code, lsoa_name, distance_m) for query
    points that have one; others are absent.
    """
    rest = queries.select("latitude", "longitude").where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).distinct()
    # Of several areas at one place, only the first can win.
    p = (points.dropna(subset=["latitude", "longitude"])
         .groupBy(F.col("latitude").alias("p_lat"), F.col("longitude").alias("p_lon"))
         .agg(F.min(F.struct("lsoa_code", "lsoa_name")).alias("area")).select("p_lat", "p_lon", "area.*"))
    if checkpoint_dir(p.sparkSession) is not None:  # every cell size reads them
        p = p.checkpoint(eager=True)
    halvings, n_points = _halvings(p, max_m)

    def millimetres(metres: Column) -> Column:
        return F.round(metres * 1000).cast("long")

    def metres_to(point: Column) -> Column:
        return haversine_m(F.col("latitude"), F.col("longitude"), point["p_lat"], point["p_lon"])

    found = None
    for halving in range(halvings, -1, -1):
        cell_m = max_m / 2 ** halving
        # Points as near as the nearest must all lie within reach of the cell.
        limit = int(round(max_m * 1000)) if halving == 0 else int(cell_m * 1000) - 1
        cells = broadcast_if_small(_points_by_cell(p, cell_m), known_rows=9 * n_points)
        looked = _with_cell(rest, "latitude", "longitude", cell_m).join(cells, ["cy", "cx"], "left")
        measured = F.transform("near", lambda x: F.struct(metres_to(x).alias("distance_m"), x["lsoa_code"].alias("lsoa_code"),
                                                          x["lsoa_name"].alias("lsoa_name")))
        best = F.array_min(F.transform(measured, lambda x: F.struct(
            millimetres(x["distance_m"]).alias("mm"), x["lsoa_code"].alias("lsoa_code"),
            x["lsoa_name"].alias("lsoa_name"), x["distance_m"].alias("distance_m"))))
        # Exploding keeps the distances from being computed once more for the filter.
        nearest = looked.select("latitude", "longitude", F.explode(F.filter(F.array(best), lambda b: b["mm"] <= limit)).alias("b"))
        nearest = nearest.select("latitude", "longitude", "b.lsoa_code", "b.lsoa_name", "b.distance_m")
        found = nearest if found is None else found.unionByName(nearest)
        within = F.exists("near", lambda x: millimetres(metres_to(x)) <= limit)
        rest = looked.where(~F.coalesce(within, F.lit(False))).select("latitude", "longitude")
    return found

"""The nearest stop of another agency, searched in ever finer cells of a grid.

Stops are points on a unit sphere, and a grid cuts the space around it into
cubes.  The search starts with pairs of large cells: the stops of one agency in
one cell, and a cell with stops of others.  The boxes around their stops say how
near and how far these can be from each other.  A pair stays only if it can be
nearer than what another pair is sure to offer, is then cut into pairs of
smaller cells, and so on; only stops in the last pairs are compared one by one.
The grid is three-dimensional, so poles and the date line need no care.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.operators.merge import earliest_per_key
from transitlake.sources.versioned import write_version

EARTH_RADIUS_METRES = 6_371_000.0
#: Cells per side of the grid as powers of two, coarse to fine; the finest measure about 50 metres.
LEVELS = (3, 6, 9, 12, 15, 18)
AXES = ("x", "y", "z")


def has_position(lat: Column, lon: Column) -> Column:
    """Is this a position on Earth, other than the origin that stands for none?"""
    return F.coalesce(lat.between(-90, 90) & lon.between(-180, 180) & ~((lat == 0) & (lon == 0)), F.lit(False))


def on_unit_sphere(stops: DataFrame) -> DataFrame:
    """Stops that have a position, with their coordinates on the unit sphere."""
    lat, lon = F.radians("stop_lat"), F.radians("stop_lon")
    return stops.where(has_position(F.col("stop_lat"), F.col("stop_lon"))).select(
        "agency", "stop_id", "stop_name", (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"))


def metres(a: str, b: str) -> Column:
    """Great-circle distance of two points of the unit sphere; exact for near and for opposite ones."""
    p, q = ([F.col(f"{s}{axis}") for axis in AXES] for s in (a, b))
    cross = [p[i - 2] * q[i - 1] - p[i - 1] * q[i - 2] for i in range(3)]
    along = sum((u * v for u, v in zip(p, q)), F.lit(0.0))
    return EARTH_RADIUS_METRES * F.atan2(F.sqrt(sum((c * c for c in cross), F.lit(0.0))), along)


def _cell(level: int) -> Column:
    """The grid cell of a point, as one number."""
    place = [F.least(F.floor((F.col(axis) + 1) * (1 << (level - 1))), F.lit((1 << level) - 1)) for axis in AXES]
    return place[0] * (1 << 2 * level) + place[1] * (1 << level) + place[2]


def _boxes(points: DataFrame, level: int, keys: tuple[str, ...], prefix: str) -> DataFrame:
    """The box around the points of each group, its cell one level up, and the least and greatest agency inside."""
    coarser = LEVELS[LEVELS.index(level) - 1] if level != LEVELS[0] else None
    bounds = [f(axis).alias(f"{prefix}{end}{axis}") for axis in AXES for f, end in ((F.min, "from_"), (F.max, "to_"))]
    up = F.first(_cell(coarser) if coarser else F.lit(0).cast("long")).alias(f"{prefix}up")
    grouped = points.withColumn("cell", _cell(level)).groupBy(*keys, "cell").agg(
        up, F.min("agency").alias(f"{prefix}least"), F.max("agency").alias(f"{prefix}most"), *bounds)
    return grouped.withColumnsRenamed({k: f"{prefix}{k}" for k in (*keys, "cell")})


def _apart(axis: str, far: bool) -> Column:
    """The least or greatest distance of two boxes along an axis."""
    a, b, c, d = (F.col(f"{s}{end}{axis}") for s in ("a_", "b_") for end in ("from_", "to_"))
    return F.greatest(b - c, d - a) if far else F.greatest(F.lit(0.0), a - d, c - b)


def nearest_interchanges(stops: DataFrame, out: str) -> DataFrame:
    """For every stop with a position, the nearest stop of another agency, ties to the smallest (agency, stop_id).

    ``stops`` has agency, stop_id, stop_name, stop_lat and stop_lon, one row per stop.  Without any stop of another
    agency the columns about it are NULL.
    """
    points = write_version(on_unit_sphere(stops), f"{out}/points")
    pairs = None
    for level in LEVELS:
        a, b = _boxes(points, level, ("agency",), "a_"), _boxes(points, level, (), "b_")
        if pairs is None:
            found = a.join(b, F.col("a_up") == F.col("b_up"))
        else:
            kept = pairs.select(F.col("a_agency").alias("agency"), F.col("a_cell").alias("a_old"), F.col("b_cell").alias("b_old"))
            found = a.join(kept, (F.col("a_agency") == F.col("agency")) & (F.col("a_up") == F.col("a_old"))) \
                .join(b, F.col("b_up") == F.col("b_old"))
        found = found.where((F.col("b_least") != F.col("a_agency")) | (F.col("b_most") != F.col("a_agency")))
        near, far = (reduce(lambda s, t: s + t, (_apart(axis, far) * _apart(axis, far) for axis in AXES)) for far in (False, True))
        found = found.select("a_agency", "a_cell", "b_cell", near.alias("near"), far.alias("far"))
        # With one agency of its own in cell b, every stop there is an answer; a mixed cell has at least one.
        sure = found.groupBy("a_agency", "a_cell").agg(F.min("far").alias("sure"))
        pairs = write_version(found.join(sure, ["a_agency", "a_cell"]).where(F.col("near") <= F.col("sure") * (1 + 1e-9) + 1e-18)
                              .select("a_agency", "a_cell", "b_cell"), f"{out}/cells-{level}")

    here = points.withColumn("a_cell", _cell(LEVELS[-1])).withColumnRenamed("agency", "a_agency")
    there = points.select(F.col("agency").alias("other_agency"), F.col("stop_id").alias("other_stop_id"), F.col("stop_name").alias("other_stop_name"),
                          *(F.col(axis).alias(f"o_{axis}") for axis in AXES), _cell(LEVELS[-1]).alias("b_cell"))
    compared = here.withColumnsRenamed({axis: f"s_{axis}" for axis in AXES}).join(pairs, ["a_agency", "a_cell"]).join(there, "b_cell") \
        .where(F.col("other_agency") != F.col("a_agency")) \
        .select(F.col("a_agency").alias("agency"), "stop_id", metres("s_", "o_").alias("metres"), "other_agency", "other_stop_id", "other_stop_name")
    nearest = earliest_per_key(compared, ["agency", "stop_id"], ["metres", "other_agency", "other_stop_id"])
    return points.select("agency", "stop_id", "stop_name").join(nearest, ["agency", "stop_id"], "left") \
        .select("agency", "stop_id", "stop_name", "other_agency", "other_stop_id", "other_stop_name", "metres")

"""Incremental merge primitives.

Parquet tables cannot be updated in place, so merges are pure functions:
the caller writes the result to a new folder.  The latest-version rule is
evaluated as one grouped aggregate (``max`` over a struct whose leading
fields are the ordering columns), which combines map-side before the
shuffle, so a key with many versions never lands whole in one task's
memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], agg) -> DataFrame:
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in list(order) + rest])
    picked = df.groupBy(*keys).agg(agg(packed).alias("_pick"))
    return picked.select(*[F.col(k) for k in keys],
                         *[F.col(f"_pick.{c}").alias(c) for c in list(order) + rest]
                         ).select(*df.columns)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the greatest by ``order`` (NULL least), then by the
    remaining columns, so exact copies collapse and ties are deterministic."""
    return _pick(df, keys, order, F.max)


def earliest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the least by ``order`` (NULL least), then by the rest."""
    return _pick(df, keys, order, F.min)


def high_water_mark(target: DataFrame, column: str) -> Column:
    """Scalar subquery: the target's largest value of ``column``."""
    return target.select(F.max(column)).scalar()


def admit_newer(source: DataFrame, target: DataFrame | None, source_col: str,
                target_col: str | None = None) -> DataFrame:
    """Rows of ``source`` strictly newer than the target's high-water mark.

    An empty (or absent) target admits every row.
    """
    if target is None:
        return source
    mark = high_water_mark(target, target_col or source_col)
    return source.filter(F.when(mark.isNull(), F.lit(True))
                         .otherwise(F.col(source_col) > mark))


def merge_upsert(target: DataFrame | None, updates: DataFrame, keys: Sequence[str],
                 order: Sequence[str]) -> DataFrame:
    """Replace matching keys with their latest version and insert the rest.

    Equal to a full rebuild over the union of all loads, because the
    latest-version rule is a total order.
    """
    rows = updates if target is None else target.unionByName(updates)
    return latest_per_key(rows, keys, order)


def insert_if_absent(target: DataFrame | None, rows: DataFrame, keys: Sequence[str],
                     order: Sequence[str]) -> DataFrame:
    """Rows of ``rows`` that a first-write-wins insert would keep.

    Rows are written in ``order``; a row is kept unless an earlier row or a
    target row has the same key.  A NULL in any key part never conflicts.
    """
    has_null = F.lit(False)
    for k in keys:
        has_null = has_null | F.col(k).isNull()
    free = rows.filter(has_null)
    keyed = earliest_per_key(rows.filter(~has_null), keys, order)
    if target is not None:
        existing = target.select(*keys).filter(
            ~F.greatest(*[F.col(k).isNull() for k in keys]))
        keyed = keyed.join(existing, list(keys), "left_anti")
    return keyed.unionByName(free)

"""Exact top-k search by inner product, pruned with segment statistics.

Every vector is summarised at several resolutions: cut into equal segments,
each with its mean and its deviation from that mean.  For a query q and a
vector v these statistics bound the squared distance from below, and, as
|q - v|^2 = |q|^2 + |v|^2 - 2 q.v, the inner product from above.  Bounds are
computed from one segment to many; a vector drops out as soon as its bound is
below what k other vectors are known to reach, and only survivors are
compared in full.

Vectors and queries are dealt into parts of bounded size, and each pair of
parts is one group of a cogrouped map.  It returns at most k rows per query,
which Spark merges, so no task holds more than two parts.

Defined results: components are scored as ``floor(scale * x)``; vectors that
are NULL, empty or hold a NULL or non-finite component take no part, nor do
rows without an id; vectors of different lengths are never compared; a query
is never its own answer; equal scores go to the smaller id; of repeated ids
one row counts.  Scores are exact; those that a long can't hold count as the
nearest long.  Components above ``LARGEST``, which only doubles reach, count as
non-finite.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Most vectors and queries in a part, on average.
PART_VECTORS = 32_768
PART_QUERIES = 4096
#: Numbers of segments, coarse to fine.
RESOLUTIONS = (1, 4, 16)
#: Squares of larger components would not fit a double.
LARGEST = 1e140
#: Bounds and sums of rounded products are off by less than this share of the two vectors' lengths.
ROUNDING = 1e-11
LONG = 2.0 ** 63


def usable(vectors: DataFrame, vector_id: str, vector: str) -> DataFrame:
    """``(id, v)`` without vectors that can't be scored."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= LARGEST))
    return (vectors.where(F.col(vector_id).isNotNull() & (F.size(vector) > 0) & finite)
            .select(F.col(vector_id).cast("long").alias("id"), F.col(vector).alias("v"))
            .groupBy("id").agg(F.min("v").alias("v")))


def segment_statistics(data: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Per row and segment: the mean and the deviation, both scaled to the segment's length."""
    means, deviations = [], []
    for part in np.array_split(data, segments, axis=1):
        means.append(part.sum(1) / math.sqrt(part.shape[1]))
        deviations.append(np.sqrt(np.maximum((part * part).sum(1) - means[-1] ** 2, 0)))
    return np.stack(means, 1), np.stack(deviations, 1)


def inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers, as longs."""
    largest = np.abs(vectors).max(initial=0) * np.abs(query).max() * len(query)
    if largest < 2.0 ** 52:
        return (vectors @ query).astype(np.int64)
    if largest < 2.0 ** 62:
        return vectors.astype(np.int64) @ query.astype(np.int64)
    whole = [int(x) for x in query]
    limits = np.iinfo(np.int64)
    return np.array([min(max(sum(int(a) * b for a, b in zip(row, whole)), limits.min), limits.max) for row in vectors], np.int64)


def best_matches(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                 k: int) -> list[tuple[int, int, int]]:
    """``(query, vector, score)`` of the k best vectors for each query."""
    lengths, query_lengths = (np.sqrt((m * m).sum(1)) for m in (vectors, queries))
    levels = [(segment_statistics(queries, s), segment_statistics(vectors, s))
              for s in RESOLUTIONS if s <= vectors.shape[1]]
    found = []
    for row, (query_id, query) in enumerate(zip(query_ids, queries)):
        alive = np.flatnonzero(ids != query_id)
        reached = -np.inf
        rounding = ROUNDING * query_lengths[row] * lengths + 1e-3
        for (q_mean, q_deviation), (v_mean, v_deviation) in levels:
            if len(alive) <= k:
                break
            bound = v_mean[alive] @ q_mean[row] + v_deviation[alive] @ q_deviation[row]
            likely = alive[np.argpartition(-bound, k - 1)[:k]]
            known = (vectors[likely] @ query - rounding[likely]).min()
            if known > -LONG:  # scores beyond a long are ties
                reached = max(reached, min(known, LONG))
            alive = alive[bound + rounding[alive] >= reached]
        scores = inner_products(vectors[alive], query)
        for i in np.lexsort((ids[alive], ~scores))[:k]:
            found.append((int(query_id), int(ids[alive[i]]), int(scores[i])))
    return found


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5, vector_id: str = "vec_id",
                       vector: str = "embedding", scale: int = 256) -> DataFrame:
    """The k best rows for every row that ``is_query`` (a condition on ``vectors``) selects.

    Returns ``query_id, rank, vec_id, score``.
    """
    spark = vectors.sparkSession
    rows = usable(vectors, vector_id, vector)
    queries = usable(vectors.where(is_query), vector_id, vector)
    parts = max(spark.sparkContext.defaultParallelism, math.ceil(vectors.count() / PART_VECTORS))
    query_parts = math.ceil(max(1, vectors.where(is_query).count()) / PART_QUERIES)

    part = F.pmod(F.xxhash64("id"), F.lit(parts)).alias("part")
    query_part = F.pmod(F.xxhash64("id"), F.lit(query_parts)).alias("query_part")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    cells = ["part", "query_part", "width"]
    dealt = rows.select("id", "v", F.size("v").alias("width"), part, every(query_parts).alias("query_part"))
    asked = queries.select("id", "v", F.size("v").alias("width"), query_part, every(parts).alias("part"))

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        flat = table["v"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return table["id"].to_numpy(), np.floor(flat.astype(np.float64) * scale).reshape(table.num_rows, -1)

    def search(asked: pa.Table, dealt: pa.Table) -> pa.Table:
        found = best_matches(*matrix(asked), *matrix(dealt), k) if asked.num_rows and dealt.num_rows else []
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*found) if found else ([], [], []))],
                        ["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (asked.groupBy(*cells).cogroup(dealt.groupBy(*cells))
            .applyInArrow(search, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))

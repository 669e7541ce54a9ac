"""Vector search against brute force, on random vectors."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from transitlake.llm.nearest_vectors import top_inner_products

SCHEMA = "vec_id long, embedding array<float>"


def test_search_equals_brute_force(workers):
    data = np.random.default_rng(1).normal(size=(300, 12)).astype(np.float32)
    data[7] = data[8]  # equal scores
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    odd = [(1000, None), (1010, []), (1020, [1.0, None] * 6), (1030, [math.nan] * 12), (1040, [math.inf] * 12), (1050, [1.0] * 3)]
    got = top_inner_products(workers.createDataFrame(rows + odd, SCHEMA), F.col("vec_id") % 10 == 0, k=4).collect()
    whole = np.floor(256 * data.astype(float)).astype(int)
    for query in range(0, 300, 10):
        scores = whole @ whole[query]
        best = sorted((i for i in range(300) if i != query), key=lambda i: (-scores[i], i))[:4]
        assert [(r.vec_id, r.score) for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == query] == \
            [(i, scores[i]) for i in best]
    assert len(got) == 120


def test_search_scores_large_components_exactly(workers):
    data = np.random.default_rng(2).normal(size=(120, 6)).astype(np.float32)
    data[::7] *= 2.0 ** 21
    data[5::31] *= 2.0 ** 40
    data[11], data[12] = 3e38, -3e38
    got = top_inner_products(workers.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], SCHEMA),
                             F.col("vec_id") % 3 == 0, k=5).collect()
    whole = [[math.floor(256 * float(x)) for x in row] for row in data]
    clip = lambda n: min(max(n, -2 ** 63), 2 ** 63 - 1)
    for query in range(0, 120, 3):
        scores = [clip(sum(a * b for a, b in zip(row, whole[query]))) for row in whole]
        best = sorted((i for i in range(120) if i != query), key=lambda i: (-scores[i], i))[:5]
        assert [(r.vec_id, r.score) for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == query] == \
            [(i, scores[i]) for i in best]


def test_search_of_nothing(workers):
    assert top_inner_products(workers.createDataFrame([], SCHEMA), F.lit(True)).count() == 0

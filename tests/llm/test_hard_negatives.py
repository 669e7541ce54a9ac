"""Hard negatives against brute force on random vectors."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from transitlake.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, id string"


def brute_force(rows, step, positives=5, negatives=10):
    whole = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, _ in rows]
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    for a, v, label in whole:
        if a % step:
            continue
        others = sorted(((-score(v, w), i, k) for i, w, k in whole if i != a and len(w) == len(v)))
        for s, p, _ in [o for o in others if o[2] == label][:positives]:
            fits = [(i, -n) for n, i, k in others if k != label and 30 * -s <= 100 * -n <= 90 * -s]
            yield from ((a, p, rank, i, -s, n) for rank, (i, n) in enumerate(fits[:negatives], 1))


def test_equals_brute_force(workers):
    random = np.random.default_rng(3)
    centres = random.normal(size=(4, 10))
    rows = [(i, (centres[i % 4] + random.normal(size=10) * (1 + i % 3)).round(3).tolist(), i % 4, "x") for i in range(400)]
    rows[20] = (20, rows[24][1], 0, "x")                      # equal scores
    rows[33] = (33, [4e6] * 10, 1, "x")                       # a large, but finite, vector
    rows[34] = (34, [0.0] * 10, 2, "x")
    rows += [(1000, [1.0, 2.0, 3.0], 1, "x"), (1001, [1.0, 2.0, 2.0], 1, "x"), (1002, [1.0, 1.0, 1.0], 2, "x")]
    odd = [(2000, None, 1, "x"), (2010, [], 1, "x"), (2020, [1.0, None] * 5, 1, "x"), (2030, [math.nan] * 10, 1, "x"),
           (2040, [math.inf] * 10, 1, "x"), (2050, [1.0] * 10, None, "x"), (None, [1.0] * 10, 1, "x")]
    frame = workers.createDataFrame(rows + odd + rows[:50], SCHEMA)
    got = sorted(tuple(r) for r in hard_negatives(frame, F.col("id") % 10 == 0).collect())
    expected = sorted(brute_force(rows, 10))
    assert len(expected) > 500
    assert got == expected


def test_scores_beyond_a_double_are_exact(workers):
    far = float(1 << 30)
    rows = [(0, [far, 1.0], 0, "x"), (1, [far, 1.0], 0, "x"), (2, [far / 2, 3.0], 1, "x"), (3, [far / 2, 5.0], 1, "x")]
    got = sorted(tuple(r) for r in hard_negatives(workers.createDataFrame(rows, SCHEMA), F.col("id") == 0, scale=1).collect())
    assert got == sorted(((0, 1, 1, 3, (1 << 60) + 1, (1 << 59) + 5), (0, 1, 2, 2, (1 << 60) + 1, (1 << 59) + 3)))


def test_empty_table(workers):
    assert hard_negatives(workers.createDataFrame([], SCHEMA), F.lit(True)).count() == 0

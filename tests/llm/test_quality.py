"""Quality scores on made-up texts, some with a bad passage among good ones."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from transitlake.llm import quality

WORDS = "the river runs past old houses and a quiet mill where people meet every morning before work begins again".split()


def made_up(seed: int, bad: bool, passages: int = 6) -> str:
    choose = random.Random(seed)
    parts = [" ".join(choose.choice(WORDS) for _ in range(110)) + "." for _ in range(passages)]
    if bad:
        parts[choose.randrange(passages)] = " ".join(choose.choice(WORDS) + "###" for _ in range(90))
    return "\n".join(parts)


def test_finds_texts_with_one_bad_passage(workers):
    rows = [(i, made_up(i, i % 3 == 0), int(i % 3 != 0), "x") for i in range(240)]
    rows += [(1000, None, 1, "x"), (1001, "", 1, "x"), (1002, "good", None, "x"), (1003, "good", 7, "x")]
    frame = workers.createDataFrame(rows, "doc_id long, text string, quality int, label string")
    model = quality.train(frame, frame.drop("text"))
    unseen = [(i, made_up(i, i % 2 == 0, passages=3 + i % 9), int(i % 2)) for i in range(5000, 5100)] + [(1, None, 1), (2, "", 1)]
    scored = workers.createDataFrame(unseen, "doc_id long, text string, good int") \
        .withColumn("score", quality.quality(F.col("text"), model)).collect()
    assert sum((r.score >= 0.5) == (r.good == 1) for r in scored if r.text) >= 97
    assert all(0 <= r.score <= 1 for r in scored)


def test_copies_do_not_crowd_out_other_texts(workers):
    rows = [(made_up(1, True), 0)] * 2000 + [(made_up(i, True), 0) for i in range(2, 40)] + [(made_up(i, False), 1) for i in range(100, 160)]
    frame = workers.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, quality int")
    model = quality.train(frame, frame.drop("text"), sample_texts=50)
    assert model.score(made_up(900, False)) > model.score(made_up(901, True))


def test_one_label_or_none(workers):
    schema = "doc_id long, text string, quality int"
    none, one = workers.createDataFrame([], schema), workers.createDataFrame([(i, f"text {i}", 1) for i in range(8)], schema)
    assert quality.train(none, none).score("any") == 0.5
    assert round(quality.train(one, one).score("any"), 6) == 0.9


def test_gradients_equal_differences():
    import numpy as np
    r = np.random.default_rng(0)
    shapes = {"encode": (5, 4), "encode_0": (4,), "tanh": (4, 3), "gate": (4, 3), "attend": (3,), "classify": (4,), "classify_0": (1,)}
    w = {k: r.normal(size=s) for k, s in shapes.items()}
    x, bag, good, weight = r.normal(size=(7, 5)), np.array([0, 0, 0, 1, 2, 2, 2]), np.array([1, 0, 1]), np.array([0.2, 0.3, 0.5])

    def loss(w):
        logit = quality._forward(w, x, bag, 3)["logit"]
        return float((weight * (np.log1p(np.exp(logit)) - good * logit)).sum())

    for k, d in quality._gradients(w, x, bag, good, weight).items():
        for place in np.ndindex(w[k].shape):
            up, down = ({**w, k: w[k].copy()} for _ in range(2))
            up[k][place] += 1e-6
            down[k][place] -= 1e-6
            assert abs((loss(up) - loss(down)) / 2e-6 - d[place]) < 1e-6

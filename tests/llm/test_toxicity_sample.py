"""Toxicity learned from tables with many copies of a text."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from transitlake.llm import toxicity


def test_copies_of_a_toxic_text_do_not_hide_it(workers):
    choose = random.Random(6)
    plain = ["".join(choose.choices("bcdfaeiou", k=choose.choice([3, 5, 8]))) for _ in range(300)]
    text = lambda *more: " ".join(choose.choices(plain, k=30) + list(more))
    toxic = text("grumblet")  # a made-up insult
    rows = [(toxic, 1)] * 3000 + [(text("grumblet"), 1) for _ in range(30)] + [(text(), 0) for _ in range(3000)]
    frame = workers.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, toxic int")
    model = toxicity.train(frame, frame.select("doc_id", "toxic"), sample_texts=400)
    clean, bad = model.score(text()), model.score(toxic)
    assert bad > 0.5 > clean
    assert frame.limit(5).select(toxicity.toxicity(F.col("text"), model).alias("score")).where("score > 0.5").count() == 5

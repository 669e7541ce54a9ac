"""Near duplicates and repeated passages against brute force, on made-up texts."""

from __future__ import annotations

import random

import numpy as np

from transitlake.llm import near_duplicates as grouping
from transitlake.llm.near_duplicates import near_duplicates, shingle_set, without_near_duplicates
from transitlake.llm.repeats import bucket_of, find_repeats, without_repeats

SCHEMA = "doc_id long, text string"


def brute_groups(rows, words):
    sets = {i: set(shingle_set(t or "", words).tolist()) for i, t in rows}
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if b < a and shared and 100 * shared >= 80 * (len(sets[a]) + len(sets[b]) - shared):
                x, y = sorted((root(a), root(b)))
                group[y] = x
    return {i: root(i) for i in sets}


def test_groups_equal_brute_force_in_a_large_loose_group(workers):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(5000)]
    base = rng.choices(vocabulary, k=120)
    rows = []
    for i in range(400):  # copies with 1 to 5 changed words: many pairs are similar, many are not
        copy = list(base)
        for _ in range(rng.choice([1, 3, 4, 5])):
            copy[rng.randrange(120)] = rng.choice(vocabulary)
        rows.append((i * 7 % 401 + 1, " ".join(copy)))
    rows += [(1000 + i, " ".join(rng.choices(vocabulary, k=50))) for i in range(60)]
    found = {r.doc_id: r.component_id for r in near_duplicates(workers.createDataFrame(rows, SCHEMA), words=5).collect()}
    assert found == brute_groups(rows, 5)


def test_groups_of_odd_rows(workers):
    rows = [(5, "A b\tc"), (3, "a B c"), (9, None), (8, ""), (7, "  "), (6, "one"), (4, "ONE"), (None, "a b c"), (5, "A b\tc")]
    got = near_duplicates(workers.createDataFrame(rows, SCHEMA), words=2).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0, r.kept) for r in got) == [
        (0, 2, 0, True), (3, 2, 3, True), (4, 1, 4, True), (5, 2, 3, False), (5, 2, 3, False), (6, 1, 4, False),
        (7, 0, 7, True), (8, 0, 8, True), (9, 0, 9, True)]
    extra = workers.createDataFrame([(1, "x y", 0.5, "k"), (2, "x y", 0.1, "k")], SCHEMA + ", component double, id string")
    kept = without_near_duplicates(extra)
    assert kept.columns == extra.columns and [r.doc_id for r in kept.collect()] == [1]
    assert near_duplicates(extra.limit(0)).count() == 0


def brute_repeats(rows, least):
    out, seen = {}, set()
    for i, text in sorted((i, t) for i, t in rows if i is not None):
        data = (text or "").encode()
        own = [data[p:p + least] for p in range(len(data) - least + 1)]
        gone = {q for p, w in enumerate(own) if w in seen for q in range(p, p + least)}
        seen.update(own)
        out[i] = bytes(c for p, c in enumerate(data) if p not in gone)
    return out


def test_repeated_passages_equal_brute_force(workers):
    rng = random.Random(5)
    letters = lambda n: "".join(rng.choices("abé \n", k=n))
    passages = [letters(n) for n in (49, 50, 51, 90, 400)] + ["a" * 130]
    rows = [(i, letters(rng.randrange(60)) + rng.choice(passages) + letters(9) + rng.choice(passages)) for i in range(120)]
    rows += [(500, None), (501, ""), (502, rows[0][1]), (503, "x" * 5000), (504, "x" * 5000)]
    got = {r.doc_id: bytes(r.kept) for r in without_repeats(workers.createDataFrame(rows, SCHEMA)).collect()}
    assert got == brute_repeats(rows, 50)
    assert without_repeats(workers.createDataFrame([], SCHEMA)).count() == 0


def test_rows_between_shards_and_documents_do_not_grow_with_the_documents(workers):
    rng = random.Random(7)
    passage = "".join(rng.choices("abcdefgh ", k=300))
    rows = [(i * -100, passage + str(i)) for i in range(200)]
    docs = workers.createDataFrame([(i, t, int(bucket_of(np.int64(i), 3))) for i, t in rows], "id long, text string, bucket long")
    assert 0 < find_repeats(docs, 50, 3).count() <= 9  # a row for each shard and bucket, not for each document
    rows += [(None, passage), (None, passage)]
    got = without_repeats(workers.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: bytes(r.kept) for r in got if r.doc_id is not None} == brute_repeats(rows, 50)
    assert [bytes(r.kept).decode() for r in got if r.doc_id is None] == [passage] * 2


def test_blocks_of_a_large_band_lose_no_link(workers, monkeypatch):
    monkeypatch.setattr(grouping, "BLOCK", 3)
    words = [f"w{i}" for i in range(40)]
    texts = {i: " ".join(words + [f"own{i}"]) for i in range(10)}  # one component
    texts |= {i: " ".join(words[:36] + [f"other{i}"]) for i in (10, 11)}  # like the first ones
    texts |= {i: " ".join(f"v{i // 2}x{j}" for j in range(30)) + f" end{i}" for i in range(20, 30)}  # alike in twos
    members = workers.createDataFrame([(1, i, 0 if i < 10 else i, len(texts)) for i in texts],
                                    "band long, id long, component long, n long")
    source = workers.createDataFrame(list(texts.items()), "id long, text string")
    links = grouping._within_bands(members, source, 2, 80)
    groups = {r.node: r.component for r in grouping.components(links).collect()}
    assert groups == {0: 0, 10: 0, 11: 0} | {i: i - i % 2 for i in range(20, 30)}

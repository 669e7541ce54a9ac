"""Hard negatives for contrastive training, found with angular intervals.

A hard negative of an anchor is a row of another label that scores nearly, but
not quite, as high as one of the anchor's positives.  Scores are inner products
of integer vectors, and most rows are ruled out without computing theirs:

* Every row keeps its length and its angles to a few reference directions.
* By the triangle inequality on the sphere, the angle between two rows lies
  between the difference and the sum of their angles to any reference.  The
  cosines of these bounds, tightest over all references and multiplied by both
  lengths, bound the score from both sides, with room for rounding.
* Only rows whose interval meets a wanted window of scores are scored, in whole numbers.

Rows are dealt into parts of bounded size and stay there; the anchors stream
past each part in small batches.  A part returns at most k rows per window, which
Spark merges.

Defined results: rows without an id or label, and vectors that are NULL, empty
or hold a NULL or non-finite component, take no part.  Vectors of different
lengths are never compared.  Of repeated ids one row counts.  Scores beyond the
range of a long are compared exactly and returned as its nearest value.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlake.llm.components import written
from transitlake.session import new_run_folder

#: Reference directions per vector length, chosen among so many rows.
REFERENCES = 16
SAMPLE_ROWS = 2000
#: Rows of a part, on average, and anchors compared with it at once.
PART_ROWS = 65_536
ANCHORS_AT_ONCE = 64

_ROW = "id long, label string, v array<double>, length double, angles array<double>"


def usable_rows(vectors: DataFrame, vector_id: str, vector: str, label: str, scale: int) -> DataFrame:
    """``(id, label, v)`` with whole components, without rows that take no part."""
    components = F.col(vector).cast("array<double>")
    finite = F.forall(components, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    # Doubles from 2^53 on are whole already, and floor() would cut the largest to a long.
    whole = F.transform(components, lambda x: F.when(F.abs(x * scale) < 2.0 ** 53, F.floor(x * scale).cast("double"))
                        .otherwise(x * scale))
    return (vectors.where(F.col(vector_id).isNotNull() & F.col(label).isNotNull() & (F.size(vector) > 0) & finite)
            .select(F.col(vector_id).cast("long").alias("id"), F.col(label).cast("string").alias("label"), whole.alias("v"))
            .groupBy("id").agg(F.min(F.struct("label", "v")).alias("r")).select("id", "r.label", "r.v"))


def unit(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of length one (or zero), and the lengths."""
    largest = np.maximum(np.abs(data).max(1, initial=0), 1)  # squares of large components would overflow
    scaled = data / largest[:, None]
    norms = np.sqrt((scaled * scaled).sum(1))
    return scaled / np.where(norms > 0, norms, 1)[:, None], norms * largest


def reference_directions(rows: DataFrame) -> dict[int, np.ndarray]:
    """Per vector length, directions far from each other, chosen from a bounded sample of rows."""
    by_width: dict[int, list] = {}
    for r in rows.select("v").orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).collect():
        by_width.setdefault(len(r.v), []).append(r.v)
    chosen = {}
    for width, sample in by_width.items():
        directions = unit(np.array(sample))[0]
        picks, nearest = [0], directions @ directions[0]
        while len(picks) < min(REFERENCES, len(directions)):
            picks.append(int(nearest.argmin()))
            nearest = np.maximum(nearest, directions @ directions[picks[-1]])
        chosen[width] = directions[picks]
    return chosen


def with_angles(rows: DataFrame) -> DataFrame:
    """Add each row's length and its angles to the reference directions, and store the rows."""
    references = reference_directions(rows)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, angles = [], []
            for v in batch["v"]:
                direction, length = unit(v.values.to_numpy(zero_copy_only=False)[None])
                sides = references.get(direction.shape[1], np.empty((0, direction.shape[1])))
                lengths.append(length[0])
                angles.append(np.arccos(np.clip(sides @ direction[0], -1, 1)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lengths, pa.float64()),
                                              pa.array(angles, pa.list_(pa.float64()))],
                                             ["id", "label", "v", "length", "angles"])

    return written(rows.mapInArrow(measure, _ROW), f"{new_run_folder(rows.sparkSession, 'hard_negatives')}/rows")


def exact_scores(vectors: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Inner products in whole numbers; Python's own integers where doubles would round."""
    safe = np.abs(vectors).max(1, initial=0) * np.abs(anchor).max() * len(anchor) < 2.0 ** 53
    if safe.all():
        return (vectors @ anchor).astype(np.int64)
    whole = [int(x) for x in anchor]
    return np.array([sum(int(x) * y for x, y in zip(v, whole)) for v in vectors] + [None], object)[:-1]


class Part:
    """The rows of a part with one vector length, and score bounds for anchors."""

    def __init__(self, ids, labels, vectors, lengths, angles):
        self.ids, self.labels, self.vectors, self.lengths = ids, labels, vectors, lengths
        self.cosines, self.sines = np.cos(angles).T.copy(), np.sin(angles).T.copy()

    def bounds(self, lengths: np.ndarray, angles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest possible score of each anchor with each row."""
        low = np.full((len(lengths), len(self.ids)), -1.0)
        high = np.ones_like(low)
        for cosine, sine, c, s in zip(np.cos(angles).T, np.sin(angles).T, self.cosines, self.sines):
            along, across = np.outer(cosine, c), np.outer(sine, s)
            np.maximum(low, along - across, out=low)
            np.minimum(high, along + across, out=high)
        both = np.outer(lengths, self.lengths)
        return (low - 1e-6) * both - 1, (high + 1e-6) * both + 1


def _first(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to the smaller id."""
    return np.array(sorted(range(len(ids)), key=lambda i: (-scores[i], ids[i]))[:k], int) if scores.dtype == object \
        else np.lexsort((ids, -scores))[:k]


def best_of_label(part: Part, anchor: dict, low: np.ndarray, high: np.ndarray, k: int) -> Iterator[tuple]:
    """The anchor's k best rows of its own label: ``(vec_id, score)``."""
    rows = np.flatnonzero((part.labels == anchor["label"]) & (part.ids != anchor["id"]))
    if len(rows) > k:  # k rows reach at least the k-th greatest lower bound
        rows = rows[high[rows] >= np.partition(low[rows], -k)[-k]]
    scores = exact_scores(part.vectors[rows], anchor["v"])
    return ((part.ids[rows[i]], None, None, scores[i]) for i in _first(part.ids[rows], scores, k))


def best_in_windows(part: Part, anchor: dict, low: np.ndarray, high: np.ndarray, k: int, least: int, most: int) -> Iterator[tuple]:
    """Per positive, the k best rows of other labels whose score lies in its window."""
    windows = [(p["id"], s, -(-least * s // 100), most * s // 100) for p in anchor["positives"] for s in [int(p["score"])]]
    windows = [w for w in windows if w[2] <= w[3]]
    if not windows:
        return
    meets = (high >= float(min(w[2] for w in windows))) & (low <= float(max(w[3] for w in windows)))
    rows = np.flatnonzero(meets & (part.labels != anchor["label"]))
    scores = exact_scores(part.vectors[rows], anchor["v"])
    for positive, score, lowest, highest in windows:
        inside = np.flatnonzero((scores >= lowest) & (scores <= highest))
        for i in _first(part.ids[rows[inside]], scores[inside], k):
            yield part.ids[rows[inside[i]]], positive, score, scores[inside[i]]


def _search(rows: DataFrame, anchors: DataFrame, parts: int, find: Callable) -> DataFrame:
    """Stream the anchors past every part of the rows: ``(anchor_id, positive_id, positive_score, vec_id, score)``.

    Scores are decimals, as whole numbers of any size must survive.
    """
    dealt = rows.select("*", F.lit(None).cast(anchors.schema["positives"].dataType).alias("positives"),
                        F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part"), F.lit(0).alias("asks"))
    asked = anchors.select("id", "label", "v", "length", "angles", "positives",
                           F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), F.lit(1).alias("asks"))
    cells = ("part", F.size("v"), "asks")
    result = pa.schema([("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("positive_score", pa.string()),
                        ("vec_id", pa.int64()), ("score", pa.string())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, waiting, part = None, [], None
        for batch in batches:
            widths = np.diff(batch["v"].offsets.to_numpy())
            cell = np.stack([batch["part"].to_numpy(), widths, batch["asks"].to_numpy()], 1)
            edges = [0, *(np.flatnonzero((cell[1:] != cell[:-1]).any(1)) + 1).tolist(), len(cell)]
            for a, b in zip(edges, edges[1:]):
                if a == b:
                    continue
                key, some = tuple(cell[a]), batch.slice(a, b - a)
                if key[:2] != here:
                    here, waiting, part = key[:2], [], None
                if not key[2]:
                    waiting.append(some)
                    continue
                if waiting:
                    part, waiting = Part(*_columns(waiting)), []
                for start in range(0, some.num_rows if part else 0, ANCHORS_AT_ONCE):
                    few = some.slice(start, ANCHORS_AT_ONCE)
                    ids, labels, vectors, lengths, angles = _columns([few])
                    found = []
                    for i, (low, high) in enumerate(zip(*part.bounds(lengths, angles))):
                        anchor = {"id": ids[i], "label": labels[i], "v": vectors[i], "positives": few["positives"][i].as_py()}
                        found += [(int(ids[i]), p, None if s is None else str(s), int(v), str(x))
                                  for v, p, s, x in find(part, anchor, low, high)]
                    columns = zip(*found) if found else [[]] * 5
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, result)], schema=result)

    found = dealt.unionByName(asked).repartition(parts, "part").sortWithinPartitions(*cells).mapInArrow(
        search, "anchor_id long, positive_id long, positive_score string, vec_id long, score string")
    return found.withColumn("score", F.col("score").cast("decimal(38,0)"))


def _columns(batches: list[pa.RecordBatch]) -> tuple[np.ndarray, ...]:
    table = pa.Table.from_batches(batches)
    matrix = lambda name: table[name].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)
    return (table["id"].to_numpy(), np.array(table["label"].to_pylist(), object), matrix("v"),
            table["length"].to_numpy(), matrix("angles"))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least: int = 30,
                   most: int = 90, vector_id: str = "vec_id", vector: str = "embedding", label: str = "label",
                   scale: int = 256) -> DataFrame:
    """Hard negatives of every row that ``is_anchor`` (a condition on the column ``id``) selects.

    The positives of an anchor are its best rows of the same label.  For each of them the best ``negatives`` rows
    of other labels are returned that reach from ``least`` to ``most`` percent of its score.  Returns
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    """
    rows = with_angles(usable_rows(vectors, vector_id, vector, label, scale))
    parts = max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(rows.count() / PART_ROWS))
    anchors = rows.where(is_anchor)

    unset = F.lit(None).cast("array<struct<id: long, score: string>>").alias("positives")
    same = _search(rows, anchors.select("*", unset), parts,
                   lambda part, anchor, low, high: best_of_label(part, anchor, low, high, positives))
    by_score = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    best = same.withColumn("n", F.row_number().over(by_score)).where(F.col("n") <= positives) \
        .groupBy(F.col("anchor_id").alias("id")) \
        .agg(F.collect_list(F.struct(F.col("vec_id").alias("id"), F.col("score").cast("string").alias("score"))).alias("positives"))
    asked = written(anchors.join(best, "id"), f"{new_run_folder(rows.sparkSession, 'hard_negatives')}/anchors")

    others = _search(rows, asked, parts, lambda part, anchor, low, high: best_in_windows(
        part, anchor, low, high, negatives, least, most))
    in_window = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    longest = F.lit((1 << 63) - 1).cast("decimal(38,0)")
    as_long = lambda c: F.greatest(F.least(c.cast("decimal(38,0)"), longest), -longest).cast("long")
    return others.withColumn("rank", F.row_number().over(in_window)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"),
        as_long(F.col("positive_score")).alias("positive_score"), as_long(F.col("score")).alias("negative_score"))

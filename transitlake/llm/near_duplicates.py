"""Near-duplicate documents: SuperMinHash signatures, banding, exact verification, union-find grouping.

1. A document is the set of its word shingles.  Documents with equal sets are
   one class from here on, however many copies there are.
2. Every class gets a SuperMinHash signature.  Each shingle visits the
   signature's places in its own random order with ranks that grow from step to
   step, which lowers the variance against independent hashes, and stops as soon as no place can fall further.
3. Signatures are cut into bands; classes that share a band are candidates.
   With 24 bands of 3 values, two sets at a similarity of 0.8 miss each other
   with a probability of 3 in 10^8.
4. Candidates are verified on their full sets.  Not all pairs of a band are
   compared: first its members against one of them, then against another.
   Only bands whose members are still in different components are compared in
   full, large ones block by block without a row per pair.  Pairs inside a
   component can't change the result.
5. Components of the verified links are the groups.

Defined results: letters A-Z are lower-cased, words are separated by spaces and the control characters 9 to 13;
a text with fewer words than a shingle has one shingle; a text without words,
or NULL, has none and stays alone; a row without an id has no component and
is kept; rows that repeat an id and a text are one document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.llm.components import components, written
from transitlake.session import new_run_folder

#: Values in a signature, a prime; bands times rows of them are used.
PLACES = 73
BANDS, ROWS = 24, 3
#: Bands with more members are compared in blocks of this many.
SMALL_BAND, BLOCK = 16, 400

LOWER = bytes(32 if 9 <= c <= 13 else c + 32 if 65 <= c <= 90 else c for c in range(256))


def mixed(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """A 64-bit mixing function."""
    values = values + np.uint64((salt * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2 ** 64)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    letters = mixed(np.arange(256, dtype=np.uint64), 1)
    return letters, mixed(np.arange(1 << 12, dtype=np.uint64), 2) | np.uint64(1)


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash per word."""
    data = np.frombuffer(b" " + text.encode("utf-8", "surrogatepass").translate(LOWER) + b" ", np.uint8)
    blank = data == 32
    starts = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = np.flatnonzero(~blank[:-1] & blank[1:]) + 1 - starts
    begins = np.cumsum(lengths) - lengths
    within = np.arange(int(lengths.sum())) - np.repeat(begins, lengths)
    letters, factors = _tables()
    by_place = factors[within] if lengths.max() <= len(factors) else mixed(within.astype(np.uint64), 2) | np.uint64(1)
    return mixed(np.add.reduceat(letters[data[~blank]] * by_place, begins))


def shingle_set(text: str, words: int) -> np.ndarray:
    """The distinct shingles of a text, as sorted hashes."""
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    size = min(words, len(hashes))
    factors = _tables()[1]
    total = np.full(len(hashes) - size + 1, size, np.uint64)
    for i in range(size):
        total += hashes[i:len(hashes) - size + 1 + i] * factors[i]
    total.sort()
    return total[np.append(True, total[1:] != total[:-1])]


def signature(shingles: np.ndarray, places: int = PLACES) -> np.ndarray:
    """The SuperMinHash signature of a non-empty set.

    In step j every shingle offers the rank j plus a random fraction to the
    j-th place of its own random order of places.
    """
    lowest = np.full(places, np.iinfo(np.uint64).max, np.uint64)
    first = mixed(shingles, 3)
    at = (first % np.uint64(places)).astype(np.int64)
    stride = (first // np.uint64(places) % np.uint64(places - 1)).astype(np.int64) + 1
    for step in range(places):
        if int(lowest.max()) >> 48 < step:
            break
        rank = (mixed(shingles, 4 + step) >> np.uint64(16)) + np.uint64(step << 48)
        np.minimum.at(lowest, at, rank)
        at = (at + stride) % places
    return lowest


def band_keys(lowest: np.ndarray) -> np.ndarray:
    rows = lowest[:BANDS * ROWS].reshape(BANDS, ROWS)
    key = np.arange(BANDS, dtype=np.uint64)
    for column in rows.T:
        key = mixed(key + column)
    return key.view(np.int64)


def are_similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    shared = len(a) + len(b) - len(np.union1d(a, b))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def _summaries(texts: DataFrame, words: int) -> DataFrame:
    """``id, n_shingles, digest, bands`` per document."""
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, bands = [], [], []
            for text in batch["text"]:
                shingles = shingle_set(text.as_py() or "", words)
                sizes.append(len(shingles))
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                bands.append(band_keys(signature(shingles)) if len(shingles) else np.zeros(0, np.int64))
            ends = np.cumsum([0] + [len(b) for b in bands], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(bands) if bands else []))],
                ["id", "n_shingles", "digest", "bands"])
    return texts.mapInArrow(summarise, "id long, n_shingles long, digest binary, bands array<long>")


def _verified(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets are similar."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, of_last = None, None
        for batch in batches:
            keep = []
            for one, other in zip(batch["text_a"], batch["text_b"]):
                other = other.as_py()
                if other != last:
                    last, of_last = other, shingle_set(other, words)
                keep.append(are_similar(shingle_set(one.as_py(), words), of_last, percent))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
            .select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long"))


def linked_within(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one that similar sets connect it to, from the sizes of all intersections."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, number, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = np.where(times[number] > 1, np.cumsum(times > 1)[number] - 1, -1)  # shingles that two sets share
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(number.max(initial=-1)) + 1, 4096):
        here = (number >= start) & (number < start + 4096)
        holds = np.zeros((len(sets), 4096), np.float32)
        holds[owner[here], number[here] - start] = 1
        shared += holds @ holds.T
    shared = shared.astype(np.int64)
    similar = 100 * shared >= percent * (sizes[:, None] + sizes - shared)
    label = np.arange(len(sets))
    while True:
        lower = np.where(similar, label, len(sets)).min(1)
        lower = np.minimum(label, lower)
        if (lower == label).all():
            return label
        label = lower


def _within_bands(members: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links within large bands ``(band, id, component, n)``, as pairs of components: blocks of members meet in cells.

    The members of a band's largest component form blocks of their own, which
    meet the others' blocks but not each other, so a large group with a few
    others beside it takes rows in proportion to its size.
    """
    largest = members.groupBy("band", "component").agg(F.count("*").alias("size")) \
        .groupBy("band").agg(F.max(F.struct("size", "component")).alias("largest"))
    inside = F.col("component") == F.col("largest.component")
    blocks = lambda size: F.ceil(size / BLOCK).cast("int")
    block = F.when(inside, F.pmod(F.xxhash64("id"), F.col("first"))) \
        .otherwise(F.col("first") + F.pmod(F.xxhash64("id"), F.col("rest"))).cast("int")
    last = F.col("first") + F.col("rest") - 1
    # Members of one block meet in each of its cells, so no block needs a cell with itself.
    others = F.when(inside, F.sequence("first", last)) \
        .otherwise(F.array_remove(F.sequence(F.lit(0), last), F.col("own")))
    dealt = (members.join(largest, "band")
             .withColumns({"first": blocks(F.col("largest.size")), "rest": blocks(F.col("n") - F.col("largest.size"))})
             .withColumn("own", block)
             .select("band", "id", "component", "own", F.explode(others).alias("other")))
    cells = dealt.select("band", "id", "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))

    def compare(table: pa.Table) -> pa.Table:
        component = table["component"].to_numpy()
        label = linked_within([shingle_set(t.as_py(), words) for t in table["text"]], percent)
        joined = np.unique(np.stack([component, component[label]]), axis=1)
        a, b = joined[:, joined[0] != joined[1]]
        return pa.table({"a": a, "b": b})
    return cells.join(texts, "id").groupBy("band", "i", "j").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5,
                    percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` per document.

    Documents are linked when their shingle sets have a Jaccard similarity of
    at least ``percent`` hundredths.
    """
    folder = new_run_folder(docs.sparkSession, "near_duplicates")

    source = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    summaries = written(_summaries(source, words), f"{folder}/summaries")
    usable = summaries.where(F.col("id").isNotNull() & (F.col("n_shingles") > 0))
    classes = usable.groupBy("digest").agg(F.min("id").alias("class"))

    # Bands that at least two classes share, with their members.
    banded = (usable.join(classes, "digest").where(F.col("id") == F.col("class"))
              .select("id", F.explode("bands").alias("band")))
    shared = banded.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high")) \
        .where(F.col("low") < F.col("high")).select("band")
    members = written(banded.join(shared, "band").distinct(), f"{folder}/members")
    texts = written(source.join(members.select("id").distinct(), "id").distinct(),
                    f"{folder}/texts")

    def placed(groups: DataFrame | None) -> tuple[DataFrame, DataFrame]:
        """The members of bands with their components, and the bands that hold several components."""
        now = members.withColumn("component", F.col("id")) if groups is None else \
            members.join(groups.withColumnRenamed("node", "id"), "id", "left") \
            .withColumn("component", F.coalesce("component", "id"))
        order = (F.col("id") if groups is None else F.xxhash64("id")).alias("order")  # another hub in the second turn
        split = now.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                        F.count("*").alias("n"), F.min(F.struct(order, "id", "component")).alias("hub"))
        return now, split.where(F.col("low") < F.col("high"))

    pair = (F.greatest("id", "other").alias("a"), F.least("id", "other").alias("b"))
    links = groups = None
    for turn in range(2):  # members against a hub, one of those of their bands
        now, split = placed(groups)
        hubs = split.select("band", F.col("hub.id").alias("other"), F.col("hub.component").alias("of_other"))
        pairs = now.join(hubs, "band").where(F.col("component") != F.col("of_other")) \
            .groupBy("id").agg(F.min("other").alias("other")).select(*pair).distinct()
        found = written(_verified(pairs, texts, words, percent), f"{folder}/links{turn}")
        links = found if links is None else links.union(found)
        groups = components(links)

    # What is still apart: pairs in small bands, blocks against blocks in large ones.
    now, split = placed(groups)
    now = written(now.join(split.select("band", "n"), "band"), f"{folder}/apart")
    small = now.where(F.col("n") <= SMALL_BAND)
    pairs = small.join(small.select("band", F.col("id").alias("other"), F.col("component").alias("of_other")), "band") \
        .where((F.col("component") != F.col("of_other")) & (F.col("id") > F.col("other"))).select(*pair).distinct()
    found = _verified(pairs, texts, words, percent).union(
        _within_bands(now.where(F.col("n") > SMALL_BAND), texts, words, percent)).distinct()
    groups = components(links.union(written(found, f"{folder}/links2")))

    result = summaries.join(classes, "digest", "left").join(groups.withColumnRenamed("node", "class"), "class", "left") \
        .withColumn("component", F.coalesce("component", "class"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return result.select(F.col("id").alias(doc_id), "n_shingles", component.alias("component_id"),
                         F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def without_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id; all columns stay."""
    dropped = near_duplicates(docs, doc_id, text, **options).where(~F.col("kept")).select(doc_id).distinct()
    return docs.join(dropped, doc_id, "left_anti")

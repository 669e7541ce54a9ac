"""Benchmark passages in training text, found by spaced-seed hashing.

A seed is a fixed mask over a run of words: it hashes some positions and
ignores others, so that a passage is still hit where words were replaced.
Seeds of the benchmark items and of the documents are joined, and every hit
is verified by laying the item over the document at that place and counting
equal words.  Everything is built from DataFrame operations.

Seeds start at every word of an item from which a mask fits into the item.
Documents are hashed at every place whose words under ``PAIR`` may stand in an
item, as a table of marks tells.

An item is also found by a part of it: in a long item, a window of ``WINDOW``
words is judged like a whole item of that length.

Defined results: words are runs of letters and digits, in lower case.  Of an
item of ``least`` words one may differ; shorter items are found only word for
word, and items of fewer than ``SHORTEST`` words, which stand in any text,
never.  NULL texts and rows without an id are not matched; of repeated ids
each text is looked at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hashed positions of each mask.  Among seven words, one mask at least passes over any one of them.
MASKS = ((0, 2, 3, 4, 5), (0, 1, 2, 5, 6), (0, 2, 3, 4, 6))
#: What all masks hash, those of short items too.
PAIR = (0, 2)
SHORTEST = 3
#: An item is found where at least this share of its words, or of a window of it, and this many, stand in the document.
MATCHED_SHARE = 0.5
MATCHED_WORDS = 7
#: Half of this is 13 words in a row, a usual measure of overlap with benchmarks.
WINDOW = 26
#: Places in the table of marks.
MARKS = 1 << 18
#: Most seeds of items that every executor gets a copy of: about 100 MB.  More are joined by a shuffle.
BROADCAST_SEEDS = 2_000_000


def words(text: Column) -> Column:
    """Runs of letters and digits in lower case; '' before and after, where a text begins or ends otherwise."""
    return F.split(F.lower(text), r"[^\p{L}\p{N}]+")


def places(tokens: Column, masks: tuple = MASKS) -> Column:
    """Where the shortest mask fits into the text."""
    last = F.size(tokens) - 1 - min(mask[-1] for mask in masks)
    return F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))


def mark(tokens: Column, at: Column) -> Column:
    """The place in the table of marks of the two words that all masks hash."""
    return F.pmod(F.xxhash64(*(F.get(tokens, at + i) for i in PAIR)), F.lit(MARKS)).cast("int")


def seeds(tokens: Column, chosen: Column, masks: tuple = MASKS) -> Column:
    """``array<struct<at, seed>>``: the hash under each mask at the chosen places, NULL where it runs past the end."""
    return F.flatten(F.transform(chosen, lambda at: F.array(*(
        F.struct(at.alias("at"), F.when(at + mask[-1] < F.size(tokens), F.xxhash64(
            F.lit(str(mask)), *(F.get(tokens, at + i) for i in mask))).alias("seed"))
        for mask in masks))))


def equal_words(same: Column) -> Column:
    """``struct<matched, window>``: how many are true, in all and at most in ``WINDOW`` neighbours."""
    one = lambda at: F.when(F.get(same, at), 1).otherwise(0)
    state = lambda matched, now, window: F.struct(matched.alias("matched"), now.alias("now"), window.alias("window"))

    def step(s: Column, at: Column) -> Column:
        now = s["now"] + one(at) - one(at - WINDOW)
        return state(s["matched"] + one(at), now, F.greatest(s["window"], now))
    return F.aggregate(F.sequence(F.lit(0), F.size(same)), state(F.lit(0), F.lit(0), F.lit(0)), step)


def find_passages(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  item_id: str = "item_id", item_text: str = "text",
                  share: float = MATCHED_SHARE, least: int = MATCHED_WORDS) -> DataFrame:
    """``doc_id, item_id, matched_words, item_words`` for every item found in a document."""
    wanted = (items.where(F.col(item_id).isNotNull())
              .select(F.col(item_id).alias("item_id"), F.filter(words(F.col(item_text)), lambda word: word != "").alias("item"))
              .where(F.size("item") >= SHORTEST))
    item = F.col("item")
    is_short = F.size(item) < least
    sizes = wanted.agg(F.sum(F.size(item)).alias("words"), F.collect_set(F.when(is_short, F.size(item))).alias("short")).first()
    whole = tuple(tuple(range(size)) for size in sorted(sizes.short))  # a short item's mask hashes all its words
    masks = MASKS + whole
    item_seeds = seeds(item, places(item))
    for mask in whole:
        item_seeds = F.when(F.size(item) == len(mask), seeds(item, F.array(F.lit(0)), (mask,))).otherwise(item_seeds)
    keys = wanted.select("item_id", F.explode(item_seeds).alias("s")) \
        .select("item_id", F.col("s.at").alias("item_at"), F.col("s.seed").alias("seed")).where(F.col("seed").isNotNull())
    marks = bytearray(MARKS)
    item_places = F.when(is_short, F.array(F.lit(0))).otherwise(places(item))
    for row in wanted.select(F.explode(F.transform(item_places, lambda at: mark(item, at))).alias("mark")).distinct().collect():
        marks[row.mark] = 1
    if (sizes.words or 0) * len(MASKS) <= BROADCAST_SEEDS:
        keys = F.broadcast(keys)
    tokens = F.col("tokens")
    marked_places = F.filter(places(tokens, masks), lambda at: F.lit(bytes(marks)).substr(mark(tokens, at) + 1, F.lit(1)) == F.lit(b"\1"))

    texts = docs.where(F.col(doc_id).isNotNull() & F.col(text).isNotNull()) \
        .select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    hits = (texts.select("doc_id", words(F.col("text")).alias("tokens"))
            .select("doc_id", F.explode(seeds(tokens, marked_places, masks)).alias("s"))
            .select("doc_id", F.col("s.at").alias("at"), F.col("s.seed").alias("seed"))
            .join(keys, "seed")
            .select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("begins")).distinct())

    part = lambda array, offset: F.slice(array, F.greatest(offset, F.lit(0)) + 1, F.size("item"))
    same = F.zip_with(part(words(F.col("text")), F.col("begins")), part(F.col("item"), -F.col("begins")),
                      lambda a, b: F.coalesce(a == b, F.lit(False)))
    enough = F.when(is_short, F.size("item")).otherwise(F.least(F.lit(least), F.size("item") - 1))
    laid = (hits.join(wanted, "item_id").join(texts, "doc_id")
            .select("doc_id", "item_id", F.size("item").alias("words"), enough.alias("enough"),
                    F.explode(F.transform(F.array(same), equal_words)).alias("equal"))
            .select("*", F.col("equal.matched").alias("matched"))
            .where((F.col("matched") >= F.col("enough")) & (F.col("matched") >= share * F.col("words"))
                   | (F.col("equal.window") >= F.greatest(F.lit(least), F.lit(share * WINDOW)))))
    return laid.groupBy("doc_id", "item_id").agg(F.max("matched").alias("matched_words"),
                                                 F.max("words").alias("item_words"))


def without_passages(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """The documents that hold no benchmark item; all their columns stay."""
    found = find_passages(docs, items, doc_id=doc_id, **options).select(F.col("doc_id").alias(doc_id)).distinct()
    return docs.join(found, doc_id, "left_anti")

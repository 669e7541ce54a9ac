"""Language identification by rank-order n-gram profiles.

A language is described by its most frequent letter 1-, 2- and 3-grams in
order of frequency.  A document gets such an order too, and its language is
the one whose order differs least: each n-gram adds the distance between its
two ranks, and an n-gram missing from the language's profile adds the most.

N-grams are counted in 2^16 hashed cells, so counting is a single
``bincount`` per text of any length, in any script.  Anything but letters
counts as a word break.

Defined results: a text that is NULL or has no letter is ``und`` with score
0; equal distances go to the alphabetically first language; with nothing to
learn from, every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlake.llm.columns import text_function

UNKNOWN = "und"
CELLS = 1 << 16
#: N-grams in a profile.
PROFILE = 400
#: About the most labelled rows that the profile of one language is learned from.
SAMPLE_ROWS = 20_000


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), np.uint32, 0x110000)


def ngram_counts(text: str) -> np.ndarray:
    """How often each hashed cell of letter 1-, 2- and 3-grams occurs in a text."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = codes * _letters()[codes]
    codes = codes[np.append(True, (codes[1:] | codes[:-1]) != 0)]  # a run of breaks counts once
    a, b, c = codes[:-2], codes[1:-1], codes[2:]
    one = b * np.uint32(2654435761)
    two = one + a * np.uint32(2246822519) + np.uint32(1)
    three = two + c * np.uint32(3266489917) + np.uint32(1)
    grams = np.concatenate([one[b != 0], two[(a | b) != 0], three[b != 0]]) if len(codes) > 2 else codes[:0]
    grams ^= grams >> np.uint32(15)
    return np.bincount((grams * np.uint32(2246822519)) >> np.uint32(16), minlength=CELLS)


def ranked(counts: np.ndarray, size: int = PROFILE) -> np.ndarray:
    """The most frequent cells, most frequent first; ties by cell number."""
    cells = np.flatnonzero(counts)
    order = counts[cells] * CELLS + (CELLS - 1 - cells)
    if len(cells) > size:
        keep = np.argpartition(order, -size)[-size:]
        cells, order = cells[keep], order[keep]
    return cells[np.argsort(-order)]


class LanguageProfiles:
    """Profiles per language, as ``{language: cells in rank order}``."""

    def __init__(self, profiles: dict[str, list[int]]):
        self.languages = sorted(profiles)
        self.ranks = np.full((len(self.languages), CELLS), 2 * PROFILE, np.int16)  # too far from any rank
        for row, language in zip(self.ranks, self.languages):
            row[profiles[language]] = np.arange(len(profiles[language]))

    def identify(self, text: str) -> tuple[str, float]:
        """The nearest language and one minus its distance as a share of the greatest possible."""
        cells = ranked(ngram_counts(text)) if self.languages else ()
        if not len(cells):
            return UNKNOWN, 0.0
        apart = np.abs(self.ranks[:, cells] - np.arange(len(cells), dtype=np.int16))
        distance = np.minimum(apart, PROFILE).sum(1, dtype=np.int64)
        best = int(distance.argmin())
        return self.languages[best], float(1 - distance[best] / (PROFILE * len(cells)))


def learn_profiles(labelled: DataFrame, text: str = "text", language: str = "lang",
                   sample_rows: int = SAMPLE_ROWS) -> LanguageProfiles:
    """Learn one profile per language from labelled texts.

    At most about ``sample_rows`` rows of each language are used, spread evenly
    over the table by a hash of the text; every language with a text gets a
    profile.  Only the finished profiles (a few hundred numbers per language)
    reach the driver.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(language).isNotNull()) \
        .select(F.col(text).alias("text"), F.col(language).alias("lang"))
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_000))
    # Copies of a text share a place, so the first place that has a text is always taken.
    limits = rows.groupBy("lang").agg(
        F.greatest(F.lit(1e6 * sample_rows) / F.count("*"), F.min(place) + 1).alias("limit"))
    sample = rows.join(F.broadcast(limits), "lang").where(place < F.col("limit")).select("text", "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for value, label in zip(batch["text"], batch["lang"].to_pylist()):
                counts = ngram_counts(value.as_py())
                totals[label] = totals[label] + counts if label in totals else counts
        for label, counts in totals.items():
            cells = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({"lang": [label] * len(cells), "cell": cells, "n": counts[cells]})

    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "cell")
    top = (sample.mapInArrow(count, "lang string, cell long, n long")
           .groupBy("lang", "cell").agg(F.sum("n").alias("n"))
           .withColumn("rank", F.row_number().over(by_count)).where(F.col("rank") <= PROFILE))
    profiles: dict[str, list[int]] = {}
    for row in top.orderBy("lang", "rank").collect():
        profiles.setdefault(row.lang, []).append(row.cell)
    return LanguageProfiles(profiles)


def identify_language(text: Column, profiles: LanguageProfiles) -> Column:
    """``struct<lang_pred, score>`` of a text column."""
    def identify(value: str) -> dict:
        language, score = profiles.identify(value)
        return {"lang_pred": language, "score": score}

    return text_function(identify, "lang_pred string, score double")(text)

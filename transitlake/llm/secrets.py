"""Secret scanning: known shapes of credentials, and random strings found by token efficiency.

Three patterns find values assigned to a telling name, access key ids and
long hexadecimal strings.  Secrets of unknown shape are found by how badly a
tokenizer packs them: words and identifiers fill several characters per
token, random strings hardly two.  Strings that are random but no secrets are left
out first: digests that say so, UUIDs, addresses, plain numbers and words.

Positions count code points, the end is exclusive.  A NULL or empty text has
no spans.  Spans of the random kind never overlap a span of the other three.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import _parse_datatype_string

from transitlake.llm.bpe import SPLIT_PATTERN

#: The kinds that patterns find, in the order that breaks ties.
KINDS = ("assign", "access", "hex")
RANDOM = "random"

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                      re.IGNORECASE | re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")

#: A string worth testing: long, unbroken, not only signs; it may end a sentence, but not go on after a full stop.
CANDIDATE = re.compile(r"(?<![\w@/+.=-])(?=[+/_=-]*+[A-Za-z0-9])[A-Za-z0-9+/_=-]{20,}(?![\w@]|\.\w)", re.ASCII)
UUID = re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")
NAMED_DIGEST = re.compile(r"(md5|sha-?\d{1,3}|digest|checksum|integrity|commit|etag)\W{0,4}$", re.IGNORECASE)
#: A random string has fewer characters per token than this.
PER_TOKEN = 2.2

SPANS = "array<struct<kind: string, start: int, end: int>>"


@lru_cache(maxsize=2)
def _encoding(ranks: tuple[tuple[bytes, int], ...], pattern: str):
    import tiktoken
    return tiktoken.Encoding("vocabulary", pat_str=pattern, mergeable_ranks=dict(ranks), special_tokens={})


def known_shapes(text: str) -> list[tuple[int, int, int]]:
    """``(start, index of the kind, end)`` of what the three patterns find, in order."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def random_strings(text: str, encoding, known: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Strings with few characters per token that are neither digests nor identifiers."""
    found = []
    for m in CANDIDATE.finditer(text):
        value = m[0]
        if (any(start < m.end() and m.start() < end for start, _, end in known)
                or value.isdigit() or UUID.fullmatch(value) or value.count("/") > len(value) // 8
                or NAMED_DIGEST.search(text, max(0, m.start() - 16), m.start())):
            continue
        if len(value) < PER_TOKEN * len(encoding.encode_ordinary(value)):
            found.append((m.start(), m.end()))
    return found


def secret_spans(spark: SparkSession, text: Column, ranks: dict[bytes, int],
                 pattern: str = SPLIT_PATTERN) -> Column:
    """All spans of a text as ``array<struct<kind, start, end>>``, by start and kind."""
    shared = spark.sparkContext.broadcast(tuple(ranks.items()))
    arrow = to_arrow_type(_parse_datatype_string(SPANS))

    def scan(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = _encoding(shared.value, pattern)
        for texts in columns:
            rows = []
            for value in texts.to_pylist():
                value = value or ""
                known = known_shapes(value)
                spans = [(start, KINDS[kind], end) for start, kind, end in known]
                spans += [(start, RANDOM, end) for start, end in random_strings(value, encoding, known)]
                rows.append([{"kind": k, "start": s, "end": e} for s, k, e in sorted(spans, key=lambda x: x[0])])
            yield pa.array(rows, arrow)

    return F.arrow_udf(scan, SPANS)(text)


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

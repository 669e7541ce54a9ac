"""Byte-level BPE: exact encoding in linear time, and decoding.

A text is cut by the tokenizer's split pattern, and each piece is encoded on
its own.  Merging pairs by rank is quadratic for long pieces, so the encoder
works from a property of merge results instead: a sequence of tokens is what
merging would give exactly when every two neighbours are compatible, that
is, when merging their joined bytes gives back those two tokens.

* An Aho-Corasick automaton over the vocabulary (bytes mapped to Latin-1
  characters) finds the longest token that starts at each position.
* The encoder takes the longest token compatible with its left neighbour,
  falls back to the next shorter one, and steps back a token when none is
  left.  A position found to be a dead end is marked and never tried again,
  so the number of steps grows with the length of the piece.
* Compatibility of two tokens is worked out by undoing merges from the
  boundary outward, and is remembered.

Defined results: a NULL or empty text has no tokens and decodes to no bytes.
Strings that name special tokens are encoded like any other text.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Splits a text into the pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pieces remembered per worker, and the longest piece worth remembering.
REMEMBERED_PIECES = 200_000
REMEMBERED_LENGTH = 40


class BytePairCodec:
    """Encoder and decoder for one vocabulary of ``{token bytes: rank}``."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        import ahocorasick

        self.ranks = ranks
        self.token = {rank: token for token, rank in ranks.items()}
        self.pieces = regex.compile(pattern).findall
        self.shorter: dict[int, int] = {}
        self.fits: dict[tuple[int, int], bool] = {}
        self.remembered: dict[str, bytes] = {}
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.automaton.add_word(token.decode("latin-1"), (len(token), rank))
        self.automaton.make_automaton()
        self._learn_merges()

    def _learn_merges(self) -> None:
        """For each token the two tokens it is merged from, found in rank order."""
        self.merged: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int]] = {}
        for rank in sorted(self.token):
            token = self.token[rank]
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut], rank), self.ranks.get(token[cut:], rank)
                if left < rank and right < rank and self._compatible(left, right):
                    self.merged[left, right] = rank
                    self.halves[rank] = (left, right)
                    break

    def _compatible(self, left: int, right: int) -> bool:
        """Would merging the joined bytes of two tokens keep the boundary between them?

        The merge made last on either side is undone first.  At each step the
        two tokens that meet at the boundary must not merge with each other
        before the merge that was just undone would have taken one of them.
        """
        before = 1 << 62
        while True:
            if self.merged.get((left, right), before) < before:
                return False
            undo_left, undo_right = self.halves.get(left), self.halves.get(right)
            if undo_left is None and undo_right is None:
                return True
            if undo_right is None or (undo_left is not None and left > right):
                before, left = left, undo_left[1]
            else:
                # At equal rank the leftmost pair merges first, so the boundary pair wins a tie.
                before, right = right + 1, undo_right[0]

    def _next_shorter(self, rank: int) -> int:
        """The longest token that is a proper prefix of this one, or -1."""
        found = self.shorter.get(rank)
        if found is None:
            token = self.token[rank]
            found = next((self.ranks[token[:n]] for n in range(len(token) - 1, 0, -1)
                          if token[:n] in self.ranks), -1)
            self.shorter[rank] = found
        return found

    def encode_bytes(self, piece: bytes) -> list[int]:
        """The token ids of one piece."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        longest = [(0, -1)] * len(piece)
        for end, match in self.automaton.iter(piece.decode("latin-1")):
            start = end + 1 - match[0]
            if match > longest[start]:
                longest[start] = match
        token, fits, size = self.token, self.fits, len(piece)
        dead = bytearray(size + 1)
        out: list[int] = []
        at, candidate = 0, longest[0][1]
        while at < size:
            end = at + len(token[candidate]) if candidate >= 0 else 0
            if candidate < 0:
                if not out:
                    raise ValueError("the vocabulary lacks a byte of the text")
                dead[at] = 1
                last = out.pop()
                at -= len(token[last])
                candidate = self._next_shorter(last)
                continue
            if not dead[end]:
                if not out:
                    good = True
                else:
                    pair = (out[-1], candidate)
                    good = fits.get(pair)
                    if good is None:
                        if len(fits) > REMEMBERED_PIECES:
                            fits.clear()
                        good = fits[pair] = self._compatible(*pair)
                if good:
                    out.append(candidate)
                    at = end
                    if at < size:
                        candidate = longest[at][1]
                    continue
            candidate = self._next_shorter(candidate)
        return out

    def _packed(self, piece: str) -> bytes:
        """The ids of a piece as 32-bit integers, remembered for short pieces."""
        ids = array("i", self.encode_bytes(piece.encode())).tobytes()
        if len(piece) <= REMEMBERED_LENGTH:
            if len(self.remembered) >= REMEMBERED_PIECES:
                self.remembered.clear()
            self.remembered[piece] = ids
        return ids

    def encode_packed(self, text: str) -> bytes:
        known, packed = self.remembered.get, self._packed
        return b"".join([known(piece) or packed(piece) for piece in self.pieces(text)])

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(self.encode_packed(text), np.int32).tolist()

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.token.__getitem__, ids))


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Read a rank file (one base64 token and its rank per line); a vocabulary is small by nature.

    The path may be local to the driver or in any store that Spark reads.
    """
    if "://" not in path and os.path.exists(path):
        with open(path, "rb") as lines:
            rows = lines.read().split(b"\n")
    else:
        rows = [r.value.encode() for r in spark.read.text(path).collect()]
    return {base64.b64decode(a): int(b) for a, b in (row.split() for row in rows if row.strip())}


@lru_cache(maxsize=2)
def _codec(ranks: tuple[tuple[bytes, int], ...], pattern: str) -> BytePairCodec:
    return BytePairCodec(dict(ranks), pattern)


class ByteLevelBPE:
    """Column functions of one vocabulary.

    The vocabulary travels to the executors as one broadcast value of a
    megabyte; each Python worker builds its automaton from it once.
    """

    def __init__(self, spark: SparkSession, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        shared = spark.sparkContext.broadcast(tuple(ranks.items()))

        def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = _codec(shared.value, pattern)
            for texts in columns:
                rows = [codec.encode_packed(t or "") for t in texts.to_pylist()]
                ends = np.cumsum([0] + [len(r) // 4 for r in rows], dtype=np.int32)
                ids = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(rows))])
                yield pa.ListArray.from_arrays(pa.array(ends), ids)

        def decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            token = {rank: token for token, rank in shared.value}.__getitem__
            for rows in columns:
                yield _decoded(rows, token)

        def both(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids in encode(columns):
                yield pa.StructArray.from_arrays([ids, _decoded(ids, _codec(shared.value, pattern).token.__getitem__)],
                                                 ["ids", "decoded"])

        self._encode = F.arrow_udf(encode, "array<int>")
        self._decode = F.arrow_udf(decode, "binary")
        self._both = F.arrow_udf(both, "ids array<int>, decoded binary")

    def encode(self, text: Column) -> Column:
        """The token ids of a text, as ``array<int>``; empty for NULL."""
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that a row of token ids stands for."""
        return self._decode(F.coalesce(ids, F.array().cast("array<int>")))

    def encode_and_decode(self, text: Column) -> Column:
        """``struct<ids, decoded>``: the token ids of a text and the bytes they stand for, from one Python worker."""
        return self._both(text)


def _decoded(rows: pa.ListArray, token: Callable[[int], bytes]) -> pa.Array:
    """The joined token bytes of each row of ids."""
    ends = rows.offsets.to_numpy()
    ids = rows.values.to_numpy(zero_copy_only=False)
    return pa.array([b"".join(map(token, ids[a:b].tolist())) for a, b in zip(ends, ends[1:])], pa.binary())


def encode_and_decode(docs: DataFrame, bpe: ByteLevelBPE, text: str = "text",
                      ids_as: str = "token_ids", decoded_as: str = "decoded") -> DataFrame:
    """Add the token ids of a text column and the bytes they decode to; all rows and other columns stay."""
    kept = [F.col(f"doc.`{c}`") for c in docs.columns if c not in (ids_as, decoded_as)]
    coded = docs.select(F.struct("*").alias("doc"), bpe.encode_and_decode(F.col(text)).alias("coded"))
    return coded.select(*kept, F.col("coded.ids").alias(ids_as), F.col("coded.decoded").alias(decoded_as))

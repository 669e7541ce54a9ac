"""Alignment of two tokenizers: which tokens of one cover the same bytes as which of the other.

A text is encoded twice, by a byte-level vocabulary (A) and by a piece
vocabulary (B).  Wherever tokens of both end at the same byte, a group ends.
An A and a B token whose bytes overlap are linked, and a pair of ids weighs as
much as the number of documents in the corpus that link it.

* Neither tokenizer joins a visible character to a space after it, so texts
  are cut there, and each distinct part of a batch is aligned only once.
* Documents are numbered within blocks of bounded size.  A block holds an
  inverted index: for each pair of ids a compressed bitmap of its documents
  (gaps between set bits), and bit planes with how often each of them links it.
* Bitmaps of different blocks share no document, so merging them (OR) puts them
  side by side, and their population counts add up to the count of the pair.
  Only these counts are shuffled by pair.
* The finished counts return to the blocks, whose bitmaps and planes hand them
  on to the documents.

Defined results: a text that is NULL or empty, or that one of the vocabularies
can't spell exactly, has no tokens: zeros, and '' for its groups.  Names of
special tokens are ordinary text.  Repeated rows count as documents of their own.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.llm.bpe import SPLIT_PATTERN
from transitlake.llm.components import written
from transitlake.session import new_run_folder

#: Text aligned at once, and most links and documents of a block.  A longer text is a block of its own.
BATCH_CHARACTERS = 8_000_000
BLOCK_LINKS = 4_000_000
BLOCK_DOCUMENTS = 1 << 15
#: Bits of an id in a pair.
ID_BITS = 21

_parts = re.compile(r"(?<=\S) ").split

_BLOCK = ("block long, doc_ids array<long>, measures binary, groups array<string>, pairs array<long>, "
          "documents array<int>, links array<long>, gaps binary, planes binary")
_RESULT = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
           "groups_sha256 string")


class Aligned(NamedTuple):
    """Alignments of distinct parts of texts."""

    valid: np.ndarray       # can both vocabularies spell the part?
    measures: np.ndarray    # per part: A tokens, B tokens, groups, links
    starts: np.ndarray      # place of the part's first link in ``pairs``
    pairs: np.ndarray
    groups: list[bytes]     # as in ``a1,a2|b1;a3|b2,b3``


def _byte_level_tokens(vocabulary: dict[str, int], special: set[str]) -> dict[bytes, int]:
    """Token bytes of a byte-level vocabulary, which writes bytes that can't be printed as characters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in printable}
    byte.update({chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(printable)))})
    return {bytes(byte[c] for c in token): rank for token, rank in vocabulary.items() if token not in special}


class Aligner:
    """Both vocabularies, ready to align texts."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        import sentencepiece
        import tiktoken

        stored = json.loads(byte_level)
        ranks = _byte_level_tokens(stored["model"]["vocab"], {t["content"] for t in stored["added_tokens"]})
        self._encode_a = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                           special_tokens={}).encode_ordinary
        model = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self._encode_b = model.encode
        self._lone_space = [model.piece_to_id("▁")]
        a, b = [b""] * (max(ranks.values()) + 1), []
        for token, rank in ranks.items():
            a[rank] = token
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            b.append(bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode())
        self.tokens = a, b
        self.sizes = tuple(np.array([len(t) for t in side]) for side in self.tokens)
        #: Decimal ids with what follows them: within a side, at the end of A's side, of a group, of a part.
        self.texts = [f"{i}{end}" for n, end in ((len(a), ","), (len(a), "|"), (len(b), ","), (len(b), ";"), (len(b), "\n"))
                      for i in range(n)]

    def _side(self, side: int, encoded: list[list[int]], whole: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all parts, the part of each, and whether each part's tokens spell it exactly."""
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        ids = np.fromiter(chain.from_iterable(encoded), np.int64, int(lengths.sum()))
        spell = self.tokens[side].__getitem__
        exact = np.ones(len(whole), bool)
        if b"".join(map(spell, ids.tolist())) != b"".join(whole) or \
                (np.bincount(np.repeat(np.arange(len(whole)), lengths), self.sizes[side][ids], len(whole))
                 != [len(w) for w in whole]).any():
            exact = np.array([b"".join(map(spell, e)) == w for e, w in zip(encoded, whole)])
        return ids, np.repeat(np.arange(len(whole)), lengths), exact

    def align(self, parts: list[str]) -> Aligned:
        """Align parts of texts, each with the space before it."""
        whole = [b" " + p.encode() for p in parts]
        a, part_a, exact_a = self._side(0, [self._encode_a(" " + p) for p in parts], whole)
        encoded = [e or self._lone_space for e in self._encode_b(parts, num_threads=1)] if parts else []
        b, part_b, exact_b = self._side(1, encoded, whole)
        valid = exact_a & exact_b
        a, part_a, b, part_b = a[valid[part_a]], part_a[valid[part_a]], b[valid[part_b]], part_b[valid[part_b]]

        end_a, end_b = self.sizes[0][a].cumsum(), self.sizes[1][b].cumsum()
        cuts = np.sort(np.concatenate((end_a, end_b)), kind="stable")
        again = np.append(False, cuts[1:] == cuts[:-1])[:len(cuts)]
        cuts, common = cuts[~again], cuts[again]
        # Between two neighbouring cuts lies exactly one token of either side: a link.
        over_a, over_b = np.searchsorted(end_a, cuts), np.searchsorted(end_b, cuts)
        pairs = (a[over_a] << ID_BITS) | b[over_b]
        of_part = [np.bincount(p, minlength=len(parts)) for p in
                   (part_a, part_b, part_a[np.searchsorted(end_a, common)], part_a[over_a])]

        # The tokens in writing order: a group's A tokens, then its B tokens.
        group_a, group_b = np.searchsorted(common, end_a), np.searchsorted(common, end_b)
        begins = np.concatenate(([0], common))
        words = np.empty(len(a) + len(b), np.int64)
        words[np.arange(len(a)) + np.searchsorted(end_b, begins[group_a], "right")] = \
            a + len(self.tokens[0]) * (common[group_a] == end_a)
        last_b = common[group_b] == end_b
        last_of_part = np.append(part_b[1:] != part_b[:-1], True)[:len(b)]
        words[np.arange(len(b)) + np.searchsorted(end_a, common[group_b], "right")] = \
            b + 2 * len(self.tokens[0]) + len(self.tokens[1]) * (last_b.astype(int) + last_of_part)
        groups = [b""] * len(parts)
        spelled = "".join(map(self.texts.__getitem__, words.tolist())).encode().split(b"\n")
        for i, group in zip(np.flatnonzero(valid).tolist(), spelled):
            groups[i] = group
        return Aligned(valid, np.stack(of_part, 1), np.cumsum(of_part[3]) - of_part[3], pairs, groups)

    def documents(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
        """Measures and group digests of texts, and their links as pairs with the text of each."""
        places: dict[str, int] = defaultdict(count().__next__)
        codes = [np.fromiter(map(places.__getitem__, _parts(t)), np.int64) if t else np.empty(0, np.int64) for t in texts]
        known = self.align(list(places))
        codes = [c if known.valid[c].all() else c[:0] for c in codes]
        digests = [hashlib.sha256(b";".join(map(known.groups.__getitem__, c.tolist()))).hexdigest() if len(c) else ""
                   for c in codes]
        flat, document = np.concatenate(codes), np.repeat(np.arange(len(codes)), [len(c) for c in codes])
        measures = np.stack([np.bincount(document, m[flat], len(codes)) for m in known.measures.T], 1).astype(np.int64)
        links = known.measures[flat, 3]
        place = np.arange(links.sum()) + np.repeat(known.starts[flat] - (links.cumsum() - links), links)
        return measures, digests, known.pairs[place], np.repeat(document, links)


@lru_cache(maxsize=1)
def _aligner(byte_level: bytes, pieces: bytes) -> Aligner:
    return Aligner(byte_level, pieces)


def inverted(link: np.ndarray, document: np.ndarray) -> dict:
    """The index of a block: pairs with their counts, gap-coded document bitmaps and planes of multiplicities."""
    order = np.sort((link << 15) | document)
    first = np.flatnonzero(np.append(True, order[1:] != order[:-1])[:len(order)])
    entry, times = order[first], np.diff(np.append(first, len(order)))
    pair = entry >> 15
    new = np.append(True, pair[1:] != pair[:-1])[:len(pair)]
    pairs, row = pair[new], new.cumsum() - 1
    # A bitmap has a bit for every document of a block.  None is empty, so a gap is shorter than two bitmaps.
    gaps = np.diff((row << 15) | (entry & (BLOCK_DOCUMENTS - 1)), prepend=0).astype(np.uint16)
    planes = [np.packbits((times >> k) & 1 == 1) for k in range(int(times.max(initial=0)).bit_length())]
    links = np.zeros(len(pairs), np.int64)
    for k, plane in enumerate(planes):
        links += np.bincount(row[np.unpackbits(plane, count=len(row)) == 1], minlength=len(pairs)) << k
    return {"pairs": pairs, "documents": np.bincount(row, minlength=len(pairs)).astype(np.int32), "links": links,
            "gaps": gaps.tobytes(), "planes": b"".join(p.tobytes() for p in planes)}


def entries(gaps: bytes, planes: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pair (its place in the block), document and multiplicity of every set bit of an index."""
    place = np.frombuffer(gaps, np.uint16).cumsum(dtype=np.int64)
    times = np.zeros(len(place), np.int64)
    if len(place):
        for k, plane in enumerate(np.frombuffer(planes, np.uint8).reshape(-1, (len(place) + 7) // 8)):
            times += np.unpackbits(plane, count=len(place)).astype(np.int64) << k
    return place >> 15, place & (BLOCK_DOCUMENTS - 1), times


def indexed_blocks(docs: DataFrame, byte_level: bytes, pieces: bytes, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Align all texts and write the blocks with their indexes to the shared folder."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((byte_level, pieces))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*shared.value)
        schema = pa.schema([("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("measures", pa.binary()),
                            ("groups", pa.list_(pa.string())), ("pairs", pa.list_(pa.int64())),
                            ("documents", pa.list_(pa.int32())), ("links", pa.list_(pa.int64())),
                            ("gaps", pa.binary()), ("planes", pa.binary())])
        number = count(TaskContext.get().partitionId() << 32)
        ids, measures, groups, pairs, of, waiting = [], [], [], [], [], 0

        def block() -> pa.RecordBatch:
            row = {"block": next(number), "doc_ids": ids, "measures": np.concatenate(measures).tobytes(), "groups": groups,
                   **inverted(np.concatenate(pairs), np.concatenate(of))}
            return pa.RecordBatch.from_pylist([row], schema)

        for some_ids, texts in _portions(batches):
            found, digests, pair, document = aligner.documents(texts)
            if ids and (waiting + len(pair) > BLOCK_LINKS or len(ids) + len(texts) > BLOCK_DOCUMENTS):
                yield block()
                ids, measures, groups, pairs, of, waiting = [], [], [], [], [], 0
            pairs.append(pair)
            of.append(document + len(ids))
            ids, groups, waiting = ids + some_ids, groups + digests, waiting + len(pair)
            measures.append(found)
        if ids:
            yield block()

    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    return written(rows.mapInArrow(align, _BLOCK), f"{new_run_folder(spark, 'token_alignment')}/blocks")


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int | None], list[str]]]:
    """Ids and texts in portions of bounded length."""
    for batch in batches:
        ids, texts, size = [], [], 0
        for i, t in zip(batch["id"].to_pylist(), batch["text"]):
            value = t.as_py() or ""
            if texts and (size + len(value) > BATCH_CHARACTERS or len(texts) == BLOCK_DOCUMENTS):
                yield ids, texts
                ids, texts, size = [], [], 0
            ids.append(i)
            texts.append(value)
            size += len(value)
        if texts:
            yield ids, texts


def pair_counts(blocks: DataFrame) -> DataFrame:
    """``(pair, a, b, documents, links)``: in how many documents, and how often, two ids are linked."""
    each = blocks.select(F.inline(F.arrays_zip("pairs", "documents", "links")))
    merged = each.groupBy(F.col("pairs").alias("pair")).agg(F.sum("documents").alias("documents"), F.sum("links").alias("links"))
    return merged.select("pair", F.shiftright("pair", ID_BITS).alias("a"),
                         F.col("pair").bitwiseAND((1 << ID_BITS) - 1).alias("b"), "documents", "links")


def aligned_documents(blocks: DataFrame) -> DataFrame:
    """One row per document: its tokens, groups and links, and how its links stand in the whole corpus.

    ``n_best`` counts links to the partner that an A token has in most documents
    (ties included), ``count_sum`` adds the document counts over all links.
    """
    counts = pair_counts(blocks)
    best = counts.groupBy("a").agg(F.max("documents").alias("most"))
    scores = counts.join(best, "a").select("pair", "documents", (F.col("documents") == F.col("most")).alias("best"))
    returned = blocks.select(F.col("block").alias("home"), F.explode("pairs").alias("pair")).join(scores, "pair")

    def hand_on(block: pa.Table, scores: pa.Table) -> pa.Table:
        row = block.drop_columns(["pairs", "documents", "links"]).to_pylist()[0]
        measures = np.frombuffer(row["measures"], np.int64).reshape(-1, 4)
        order = np.argsort(scores["pair"].to_numpy())
        weight, is_best = (scores[c].to_numpy()[order].astype(np.float64) for c in ("documents", "best"))
        pair, document, times = entries(row["gaps"], row["planes"])
        # Doubles add whole numbers exactly up to 2^53.
        n_best, total = (np.bincount(document, w[pair] * times, len(measures)).astype(np.int64) if len(pair)
                         else np.zeros(len(measures), np.int64) for w in (is_best, weight))
        return pa.table([pa.array(row["doc_ids"], pa.int64()), *map(pa.array, measures.T), pa.array(n_best),
                         pa.array(total), pa.array(row["groups"], pa.string())],
                        ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    return blocks.groupBy("block").cogroup(returned.groupBy("home")).applyInArrow(hand_on, _RESULT)


def align_tokenizers(docs: DataFrame, byte_level: bytes, pieces: bytes, doc_id: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """Align every text; the vocabularies are the contents of a byte-level JSON file and a piece model."""
    return aligned_documents(indexed_blocks(docs, byte_level, pieces, doc_id, text))


def read_file(spark: SparkSession, path: str) -> bytes:
    """A small file, local to the driver or in any store that Spark reads."""
    if "://" not in path:
        with open(path, "rb") as stored:
            return stored.read()
    return bytes(spark.read.format("binaryFile").load(path).first().content)

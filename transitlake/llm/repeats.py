"""Repeated passages across documents, found with intervals of a Burrows-Wheeler transform.

A byte is removed when a string of ``least`` bytes that covers it also starts
in a document with a smaller id.  No task ever holds the whole corpus:

1. Every such string (window) gets a key, the smallest hash among the short
   strings inside it.  Equal windows have equal keys, and neighbours mostly share theirs,
   so a document has one key for about fifteen windows.
2. Keys are dealt into shards as packed tables.  A shard tells each bucket of documents
   which of its keys occur in other documents as well.
3. Only the segments around those keys are dealt out again, equal segments of a bucket once.
   A segment that a smaller document has too is covered whole.
4. The remaining distinct segments of a shard are joined, in pieces of bounded size that keep
   keys together, and their Burrows-Wheeler transform is taken.  Starting from the
   intervals of single bytes, each round extends all intervals backward by
   one byte, which yields the common prefixes of neighbouring suffixes by
   increasing length; rounds stop at ``least``.  What is not split by then are
   the repeated windows.
5. The covered runs of every document are merged and cut out.

Shards and buckets answer each other in one compressed row per pair, so neither the
rows nor the bytes between them grow faster than the corpus.

Defined results: a NULL text is empty; a row without an id neither loses
bytes nor makes others lose any; rows that repeat an id are never compared.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Length of the short strings whose hashes make keys.
GRAM = 24
#: Text per shard of keys and per bucket of documents, and bytes transformed at once.
SHARD_BYTES = 12 << 20
PIECE_BYTES = 1 << 20

KEYS = pa.schema([("id", pa.int64()), ("key", pa.uint32())])
SEGMENTS = pa.schema([("id", pa.int64()), ("begin", pa.int32()), ("key", pa.uint32()),
                      ("content", pa.dictionary(pa.int32(), pa.binary()))])
RUNS = pa.schema([("id", pa.int64()), ("start", pa.int32()), ("end", pa.int32())])


def bucket_of(ids: Column | np.ndarray, buckets: int) -> Column | np.ndarray:
    """The bucket of a document, the same for a column and an array; ids with a common divisor are spread too."""
    prime = 2**31 - 1
    return (ids % prime + prime) % prime * 1103515245 % prime % buckets


def dealt(to: np.ndarray, name: str, table: pa.Table) -> pa.Table:
    """One row ``(name, packed)`` for each value of ``to``, with the rows that go there, compressed."""
    order = np.argsort(to, kind="stable")
    cuts = np.append(0, np.flatnonzero(np.diff(to[order])) + 1)
    table, packed = table.take(order).combine_chunks(), []
    for at, end in zip(cuts, np.append(cuts[1:], len(order))):
        part = table.slice(at, end - at)
        for i, field in enumerate(table.schema):
            if pa.types.is_dictionary(field.type):  # only the values of this part
                part = part.set_column(i, field, part[i].cast(field.type.value_type).dictionary_encode())
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            out.write_table(part)
        packed.append(sink.getvalue().to_pybytes())
    return pa.table({name: pa.array(to[order][cuts] if len(order) else [], pa.int64()),
                     "packed": pa.array(packed if len(order) else [], pa.binary())})


def gathered(table: pa.Table, schema: pa.Schema) -> pa.Table:
    """All packed rows of a table."""
    parts = [pa.ipc.open_stream(p.as_buffer()).read_all() for p in table["packed"]]
    return pa.concat_tables([schema.empty_table(), *parts]).unify_dictionaries().combine_chunks()


def rows_of(ids: pa.ChunkedArray, known: np.ndarray) -> Iterator[slice]:
    """Where each id stands in sorted ids; a NULL nowhere."""
    wanted = pc.fill_null(ids, 0).to_numpy()
    low, high = np.searchsorted(known, wanted), np.searchsorted(known, wanted, "right")
    return map(slice, low, np.where(ids.is_valid().to_numpy(), high, low))


def window_keys(data: bytes, least: int) -> np.ndarray:
    """The key of the window that starts at each place."""
    windows = len(data) - least + 1
    if windows <= 0:
        return np.zeros(0, np.uint64)
    gram = min(GRAM, least)
    padded = data + bytes(8)
    eight = np.ndarray((len(data),), "<u8", padded, strides=(1,))
    grams = len(data) - gram + 1
    hashed = eight[:grams] * np.uint64(0x9E3779B97F4A7C15)
    for at in range(8, gram, 8):
        at = min(at, gram - 8)
        hashed = (hashed ^ (hashed >> np.uint64(29)) ^ eight[at:at + grams]) * np.uint64(0xBF58476D1CE4E5B9)
    hashed ^= hashed >> np.uint64(32)
    wide, lowest = least - gram + 1, hashed
    size = 1
    while size * 2 <= wide:
        lowest = np.minimum(lowest[:-size], lowest[size:])
        size *= 2
    return np.minimum(lowest[:windows], lowest[wide - size:][:windows])


def runs_of(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last place of each run of equal keys."""
    cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    return np.append(0, cuts), np.append(cuts, len(keys)) - 1


def repeated_windows(data: bytes, least: int) -> np.ndarray:
    """A class number per place: places whose next ``least`` bytes are equal have the same."""
    size = len(data)
    padded = np.frombuffer(data + bytes(8), np.uint8)
    eight = np.ndarray((size,), ">u8", padded, strides=(1,)).astype(np.uint64)
    _, rank = np.unique(eight, return_inverse=True)
    known = 8
    while known < least:  # order suffixes by their first bytes, twice as many each time
        after = np.zeros(size, np.int64)
        after[:-known] = rank[known:] + 1 if known < size else 0
        _, rank = np.unique(rank * np.int64(size + 1) + after, return_inverse=True)
        known *= 2
    order = np.argsort(rank, kind="stable")
    place = np.empty(size + 1, np.int64)
    place[order] = np.arange(size)
    place[size] = size  # the end of the text is an interval of its own
    before = np.frombuffer(data, np.uint8)[order]  # the byte that extends the suffix at `next` backward
    following = place[order + 1]

    splits = np.append(True, before[1:] != before[:-1])
    open_rows = np.flatnonzero(~splits)
    for _ in range(least - 1):
        interval = np.append(np.cumsum(splits), -1)
        apart = interval[following[open_rows]] != interval[following[open_rows - 1]]
        if not apart.any():
            break
        splits[open_rows[apart]] = True
        open_rows = open_rows[~apart]
    classes = np.empty(size, np.int64)
    classes[order] = np.cumsum(splits)
    return classes


def covered(contents: list[bytes], owners: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """``(content, start, end)`` of bytes in windows that a content with a smaller owner has too."""
    data = b"".join(contents)
    ends = np.cumsum([len(c) for c in contents])
    begins = ends - [len(c) for c in contents]
    classes = repeated_windows(data, least)
    content = np.repeat(np.arange(len(contents)), [len(c) for c in contents])
    places = np.flatnonzero(np.arange(len(data)) + least <= ends[content])
    first = np.full(classes.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(first, classes[places], owners[content[places]])
    hit = places[first[classes[places]] < owners[content[places]]]
    if not len(hit):
        return []
    cuts = np.flatnonzero((hit[1:] != hit[:-1] + 1) | (content[hit[1:]] != content[hit[:-1]])) + 1
    starts, stops = hit[np.append(0, cuts)], hit[np.append(cuts, len(hit)) - 1] + least
    return [(int(content[a]), int(a - begins[content[a]]), int(b - begins[content[a]])) for a, b in zip(starts, stops)]


def find_repeats(docs: DataFrame, least: int, shards: int) -> DataFrame:
    """Covered runs ``(bucket, packed)`` of documents ``(id, text, bucket)``, with as many buckets as shards; packed are rows of ``RUNS``."""
    def deal_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [np.unique(window_keys(t.as_py(), least)) for t in batch["text"].cast(pa.binary())]
            ids = np.repeat(batch["id"].to_numpy(), [len(k) for k in keys])
            keys = np.concatenate([np.zeros(0, np.uint64), *keys])
            low = (keys // np.uint64(shards)).astype(np.uint32)  # enough to tell keys of a shard apart
            yield from dealt((keys % np.uint64(shards)).astype(np.int64), "shard",
                             pa.table([ids, low], schema=KEYS)).to_batches()

    def find_shared(table: pa.Table) -> pa.Table:
        found = gathered(table, KEYS)
        ids, keys = found["id"].to_numpy(), found["key"].to_numpy()
        order = np.argsort(keys, kind="stable")
        same = keys[order][1:] == keys[order][:-1]
        shared = order[np.append(False, same) | np.append(same, False)]
        shared = shared[np.argsort(ids[shared], kind="stable")]
        return dealt(bucket_of(ids[shared], shards), "bucket", found.take(shared))

    def deal_segments(texts: pa.Table, answers: pa.Table) -> pa.Table:
        shared = gathered(answers, KEYS).sort_by("id")
        known = shared["key"].to_numpy()
        to, ids, begins, lows, contents = [], [], [], [], []
        for one, text, rows in zip(texts["id"].to_pylist(), texts["text"].cast(pa.binary()),
                                   rows_of(texts["id"], shared["id"].to_numpy())):
            if rows.start == rows.stop:
                continue
            data = text.as_py()
            keys = window_keys(data, least)
            if not len(keys):
                continue
            starts, ends = runs_of(keys)
            low = (keys[starts] // np.uint64(shards)).astype(np.uint32)
            kept = np.isin(low, known[rows])
            starts, ends = starts[kept], ends[kept] + least
            to.append((keys[starts] % np.uint64(shards)).astype(np.int64))
            ids.append(np.full(len(starts), one))
            begins.append(starts)
            lows.append(low[kept])
            contents += [data[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
        if not contents:
            return dealt(np.zeros(0, np.int64), "shard", SEGMENTS.empty_table())
        return dealt(np.concatenate(to), "shard", pa.table(
            [np.concatenate(ids), np.concatenate(begins).astype(np.int32), np.concatenate(lows),
             pa.array(contents, pa.binary()).dictionary_encode()], schema=SEGMENTS))

    def find_covered(table: pa.Table) -> pa.Table:
        segments = gathered(table, SEGMENTS)
        ids, begins = segments["id"].to_numpy(), segments["begin"].to_numpy()
        column = segments["content"].combine_chunks()
        which, contents = column.indices.to_numpy(), column.dictionary
        owner = np.full(len(contents), np.iinfo(np.int64).max)
        np.minimum.at(owner, which, ids)
        keys = np.zeros(len(contents), np.uint32)
        keys[which] = segments["key"].to_numpy()
        lengths = pc.binary_length(contents).to_numpy()
        whole = ids > owner[which]
        found = [(ids[whole], begins[whole], begins[whole] + lengths[which[whole]])]

        # Distinct segments of one key are compared with each other.
        by_key = np.argsort(keys, kind="stable")
        group = np.cumsum(np.append(False, np.diff(keys[by_key]) != 0))
        several = np.bincount(group)[group] > 1
        by_key, group = by_key[several], group[several]
        before = np.cumsum(lengths[by_key], dtype=np.int64) - lengths[by_key]
        piece_of = before[np.searchsorted(group, group)] // PIECE_BYTES
        first_rows = np.flatnonzero(~whole)
        first_rows = first_rows[np.argsort(which[first_rows], kind="stable")]
        for piece in filter(len, np.split(by_key, np.flatnonzero(np.diff(piece_of)) + 1)):
            cover = covered(contents.take(pa.array(piece)).to_pylist(), owner[piece], least)
            if not cover:
                continue
            content, start, end = (np.array(c) for c in zip(*cover))
            content = piece[content]
            low = np.searchsorted(which[first_rows], content, "left")
            for_each = np.searchsorted(which[first_rows], content, "right") - low  # a text may hold a segment twice
            row = first_rows[np.repeat(low, for_each) + np.arange(for_each.sum())
                             - np.repeat(np.cumsum(for_each) - for_each, for_each)]
            found.append((ids[row], begins[row] + np.repeat(start, for_each), begins[row] + np.repeat(end, for_each)))
        ids, starts, ends = (np.concatenate(c) for c in zip(*found))
        order = np.lexsort((starts, ids))
        runs = pa.table([ids[order], starts[order].astype(np.int32), ends[order].astype(np.int32)], schema=RUNS)
        return dealt(bucket_of(ids[order], shards), "bucket", runs)

    shared = (docs.where(F.col("id").isNotNull() & (F.octet_length("text") >= least)).select("id", "text")
              .mapInArrow(deal_keys, "shard long, packed binary")
              .groupBy("shard").applyInArrow(find_shared, "bucket long, packed binary"))
    # Grouped like this, all texts are shuffled once: the step that cuts the runs out reads the same shuffle again.
    return (docs.groupBy("bucket").cogroup(shared.groupBy("bucket"))
            .applyInArrow(deal_segments, "shard long, packed binary")
            .groupBy("shard").applyInArrow(find_covered, "bucket long, packed binary"))


def merged(begin: np.ndarray, end: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Maximal runs from overlapping ones."""
    order = np.argsort(begin, kind="stable")
    begin, end = begin[order], np.minimum(np.maximum.accumulate(end[order]), size)
    cuts = np.flatnonzero(begin[1:] > end[:-1]) + 1
    return list(zip(begin[np.append(0, cuts)].tolist(), end[np.append(cuts, len(end)) - 1].tolist())) if len(begin) else []


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least: int = 50) -> DataFrame:
    """``doc_id, n_bytes, removed, kept``: the runs cut out of each document and the bytes that remain."""
    source = docs.select(F.col(doc_id).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(docs.sparkSession.sparkContext.defaultParallelism, math.ceil(size / SHARD_BYTES))
    source = source.withColumn("bucket", F.coalesce(bucket_of(F.col("id"), shards),
                                                    F.pmod(F.xxhash64("text"), F.lit(shards))))

    def cut(texts: pa.Table, answers: pa.Table) -> pa.Table:
        runs = gathered(answers, RUNS).sort_by("id")
        starts, ends = runs["start"].to_numpy(), runs["end"].to_numpy()
        sizes, cuts, kept = [], [], []
        for text, rows in zip(texts["text"].cast(pa.binary()), rows_of(texts["id"], runs["id"].to_numpy())):
            data = text.as_py()
            removed = merged(starts[rows], ends[rows], len(data))
            edges = [0, *(edge for run in removed for edge in run), len(data)]
            sizes.append(len(data))
            cuts.append([{"start": a, "end": b} for a, b in removed])
            kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
        return pa.table([texts["id"], sizes, kept, cuts], schema=pa.schema([
            ("id", pa.int64()), ("n_bytes", pa.int64()), ("kept", pa.binary()),
            ("removed", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))]))
    return (source.groupBy("bucket").cogroup(find_repeats(source, least, shards).groupBy("bucket")).applyInArrow(
        cut, "id long, n_bytes long, kept binary, removed array<struct<start: int, end: int>>")
        .withColumnRenamed("id", doc_id))

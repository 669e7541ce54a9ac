"""Prediction change filter.

A live message is passed on only when its predicted departure differs from
the previous one for the same (stop, trip key); predictions A, A, B, A pass
A, B, A, so deduplication would be wrong.  Within a key, messages are
ordered by the instant in ``timestamp``, then ``consumed_at``, then ``id``.

Batch form: a ``lag`` over that ordering, cut into hours per key so that a
very large key is spread over many tasks.

Streaming form: ``applyInPandasWithState`` keeps, per hour and group of keys,
the sorted messages seen so far with their current verdict.  Keys mostly have
few messages, so many share a state and are worked out together, while a very
large key is spread over its hours.  A message that arrives late (ordered
before messages already seen) is inserted in place and the verdicts of its
hour are recomputed; messages whose verdict changes are written to an
append-only log as emit or retract records with a rising sequence number.
Each record also carries the hour's last prediction.  The first message of a
key's hour has no verdict of its own (``emit`` is NULL): whoever reads the log
compares it with the last prediction of the key's previous hour, which late
messages may still change.  The filter's result (``changes_from_log``) is the
latest record of each message, so read; it equals the batch result whatever
the micro-batch boundaries or restarts.  No watermark is used, so no late
message is dropped by lateness.  State expiry runs on an event-time timeout
over each micro-batch's arrival time (a watermark on the batch clock, which
no row of the current batch is ever behind): an hour of a group of keys expires
once the stream clock has passed both a day after its latest scheduled
departure and a day after its last message, and a message for an expired hour
starts the hour afresh.  Because the clock only advances with data, a run over everything
available (``availableNow``) ends once the input is consumed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from transitlake.functions.time import epoch_ntz, parse_iso
from transitlake.session import ship_package

CHANGE_COLUMNS = ("id", "timestamp", "global_stop_id", "global_route_id", "trip_search_key",
                  "departure_time", "consumed_at")

STATE_TTL_MS = 24 * 3600 * 1000


def _micros(c):
    return F.timestamp_diff("MICROSECOND", epoch_ntz(), c)


def _ordered(events: DataFrame) -> DataFrame:
    return events.select(*CHANGE_COLUMNS, "scheduled_departure_time") \
        .withColumn("_instant", parse_iso("timestamp"))


_KEY = ("global_stop_id", "trip_search_key")
_HOUR_US = 3600 * 1000 * 1000


def _bucket(instant_us, consumed_us):
    """Hour of the message, monotone in the filter's ordering.

    Messages without an instant sort first, by consumption time, so they
    get hours far below any real instant; messages with neither come first.
    """
    return (F.when(instant_us.isNotNull(), F.floor(instant_us / _HOUR_US))
            .when(consumed_us.isNotNull(), F.floor(consumed_us / _HOUR_US) - F.lit(4_000_000_000))
            .otherwise(F.lit(-10_000_000_000)).cast("long"))


def prediction_changes_batch(events: DataFrame) -> DataFrame:
    """Batch change filter: rows whose prediction differs from the previous one."""
    return changed_predictions(_ordered(events), ["_instant", "consumed_at", "id", "departure_time"],
                               F.col("_instant"), F.col("consumed_at")).select(*CHANGE_COLUMNS)


def changed_predictions(events: DataFrame, order: list[str], instant: Column, consumed_at: Column) -> DataFrame:
    """Events whose ``departure_time`` differs from the one before in the order of some columns, NULLs first.

    A key (stop, trip) can be very large, for example when both are NULL,
    so the previous-row lookup is not one window per key.  Each key is cut
    into hours of ``instant`` or, without one, of ``consumed_at``; the order
    must begin with them.  Within an hour the previous row comes from a
    window over (key, hour); the first row of an hour takes the last
    prediction of the key's previous non-empty hour, found in a
    per-(key, hour) summary that combines map-side and holds one row per
    hour, so no task ever holds all of one key.
    """
    e = events.withColumn("_bucket", _bucket(_micros(instant), _micros(consumed_at)))
    rank = F.struct(*[x for c in order for x in (F.col(c).isNotNull(), F.col(c))])
    j = _with_carry(e, e.groupBy(*_KEY, "_bucket").agg(F.max_by("departure_time", rank).alias("_last")))
    w = Window.partitionBy(*_KEY, "_bucket").orderBy(*(F.col(c).asc_nulls_first() for c in order))
    prev = F.when(F.lag(F.lit(1)).over(w).isNull(), F.col("_carry")).otherwise(F.lag("departure_time").over(w))
    return j.withColumn("_prev", prev).filter(~F.col("departure_time").eqNullSafe(F.col("_prev"))).select(*events.columns)


def _with_carry(rows: DataFrame, hours: DataFrame) -> DataFrame:
    """Add ``_carry``, the ``_last`` prediction of the key's previous non-empty hour; ``hours`` has a row per key and hour."""
    carry = hours.select(
        *[F.col(k).alias(f"_c_{k}") for k in _KEY], F.col("_bucket").alias("_c_bucket"),
        F.lag("_last").over(Window.partitionBy(*_KEY).orderBy("_bucket")).alias("_carry"))
    cond = [rows[k].eqNullSafe(carry[f"_c_{k}"]) for k in _KEY] + [rows["_bucket"] == carry["_c_bucket"]]
    return rows.join(carry, cond, "left")


LOG_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("global_stop_id", T.StringType()),
    T.StructField("global_route_id", T.StringType()),
    T.StructField("trip_search_key", T.StringType()),
    T.StructField("departure_time", T.LongType()),
    T.StructField("consumed_us", T.LongType()),
    T.StructField("copy", T.IntegerType()),
    T.StructField("emit", T.BooleanType()),
    T.StructField("seq", T.LongType()),
    T.StructField("hour", T.LongType()),
    T.StructField("last_departure_time", T.LongType()),
])

_STATE = T.StructType([
    T.StructField("history", T.BinaryType()),
    T.StructField("seq", T.LongType()),
    T.StructField("expire_ms", T.LongType()),
])

#: Keys are dealt into this many groups, each with one state per hour.
KEY_GROUPS = 16

# What makes a message.  They are sorted by all but the last two columns; of equal ones the first to come is first.
_MESSAGE = pa.schema([
    ("global_stop_id", pa.string()), ("trip_search_key", pa.string()), ("instant_us", pa.int64()), ("consumed_us", pa.int64()),
    ("id", pa.string()), ("departure_time", pa.int64()), ("timestamp", pa.string()), ("global_route_id", pa.string())])

# Verdicts as stored; a key's first message of an hour has none of its own.
_HELD_BACK, _PASSED, _FIRST = 0, 1, 2


def _differs(rows: pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Whether each row differs from the one before in some of the columns, NULL equal to NULL; the first one does."""
    out = np.zeros(len(rows), dtype=bool)
    out[:1] = True
    for c in columns:
        codes = rows[c].combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()
        out[1:] |= codes[1:] != codes[:-1]
    return out


def _sorted(rows: pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Places of the rows in the order of some columns, NULLs first; equal rows keep their order."""
    return pc.sort_indices(rows, sort_keys=[(c, "ascending") for c in columns], null_placement="at_start").to_numpy()


def _copies(rows: pa.Table) -> np.ndarray:
    """How many exact copies of each message came before it."""
    order, place = _sorted(rows, _MESSAGE.names), np.arange(len(rows))
    copies = np.empty(len(rows), dtype=np.int32)
    copies[order] = place - np.maximum.accumulate(np.where(_differs(rows.take(order), _MESSAGE.names), place, 0))
    return copies


def _stored(history: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, history.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(history)
    return sink.getvalue().to_pybytes()


def _changes(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    if state.hasTimedOut:
        state.remove()
        return
    came = pd.concat(list(batches), ignore_index=True)
    # Numbers come as text, since pandas would round those of a column with NULLs.
    rows = pa.table([pa.array(came[f.name], pa.string(), from_pandas=True).cast(f.type) for f in _MESSAGE], schema=_MESSAGE)
    rows = rows.append_column("verdict", pa.array(np.full(len(rows), _HELD_BACK, dtype=np.int8)))
    seq = expire_ms = 0
    if state.exists:
        stored, seq, expire_ms = state.get
        rows = pa.concat_tables([pa.ipc.open_stream(bytes(stored)).read_all(), rows])

    rows = rows.take(_sorted(rows, _MESSAGE.names[:-2]))
    first = _differs(rows, _KEY)
    verdict = np.where(first, _FIRST, np.where(_differs(rows, ["departure_time"]), _PASSED, _HELD_BACK)).astype(np.int8)
    last_of_key = np.append(np.flatnonzero(first)[1:], len(rows)) - 1
    changed = np.flatnonzero(verdict != rows["verdict"].to_numpy())
    rows = rows.select(_MESSAGE.names).append_column("verdict", pa.array(verdict))

    arrived_ms = int(came["arrived_ms"].max())
    seq = max(seq + 1, arrived_ms)  # rises even where an expired hour starts afresh
    expire_ms = max(expire_ms, arrived_ms + STATE_TTL_MS)
    scheduled = came["scheduled_departure_time"].max()
    if not pd.isna(scheduled):
        expire_ms = max(expire_ms, int(scheduled) * 1000 + STATE_TTL_MS)
    state.update((_stored(rows), seq, expire_ms))
    state.setTimeoutTimestamp(expire_ms)
    if len(changed):
        log = rows.append_column("copy", pa.array(_copies(rows))).take(changed)
        log = log.append_column("emit", pa.array(verdict[changed] == _PASSED, mask=verdict[changed] == _FIRST))
        log = log.append_column("last_departure_time", rows["departure_time"].take(last_of_key[np.cumsum(first) - 1][changed]))
        frame = log.to_pandas(types_mapper={pa.int64(): pd.Int64Dtype(), pa.bool_(): pd.BooleanDtype()}.get)
        yield frame.assign(seq=seq, hour=key[-1])[LOG_SCHEMA.names]


def prediction_change_log(events: DataFrame) -> DataFrame:
    """Streaming emit/retract log of the change filter over landed messages."""
    ship_package(events.sparkSession)
    e = _ordered(events).withColumns({"instant_us": _micros(F.col("_instant")), "consumed_us": _micros(F.col("consumed_at"))}).select(
        *(F.col(c).cast("string").alias(c) for c in _MESSAGE.names), "scheduled_departure_time",
        F.pmod(F.xxhash64(*_KEY), F.lit(KEY_GROUPS)).alias("keys"), _bucket(F.col("instant_us"), F.col("consumed_us")).alias("hour"),
        F.current_timestamp().alias("_arrived"),
        F.unix_millis(F.current_timestamp()).alias("arrived_ms")).withWatermark("_arrived", "0 seconds")
    return e.groupBy("keys", "hour").applyInPandasWithState(
        _changes, LOG_SCHEMA, _STATE, "append", GroupStateTimeout.EventTimeTimeout)


def changes_from_log(log: DataFrame) -> DataFrame:
    """Messages that the latest log records let pass, as unchanged input rows."""
    log = log.withColumnRenamed("hour", "_bucket")
    identity = ["id", "timestamp", "global_stop_id", "global_route_id", "trip_search_key",
                "departure_time", "consumed_us", "copy", "_bucket"]
    latest = log.groupBy(*identity).agg(F.max_by("emit", "seq").alias("emit"))
    hours = log.groupBy(*_KEY, "_bucket").agg(F.max_by("last_departure_time", "seq").alias("_last"))
    differs = ~F.col("departure_time").eqNullSafe(F.col("_carry"))
    return _with_carry(latest, hours).filter(F.coalesce("emit", differs)).select(
        "id", "timestamp", "global_stop_id", "global_route_id", "trip_search_key",
        "departure_time",
        F.timestamp_add("MICROSECOND", F.col("consumed_us"), epoch_ntz()).alias("consumed_at"))



def write_change_log(events: DataFrame, path: str, checkpoint: str, available_now: bool = True):
    """Start the change-log query; with ``available_now`` it runs to completion.

    A later start with the same checkpoint resumes where the last one stopped.
    """
    writer = (prediction_change_log(events).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if available_now:
        q = writer.trigger(availableNow=True).start(path)
        q.awaitTermination()
        return q
    return writer.start(path)

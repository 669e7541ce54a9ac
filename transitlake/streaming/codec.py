"""Topic record encoding and decoding for live departure messages.

Records are ``(key, value)`` text pairs, the shape of a Kafka topic: the
key is ``stop_route_tripkey`` and the value a UTF-8 JSON object.  The same
functions apply to batch and streaming DataFrames, so a Kafka source or a
file-based stand-in can feed them unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlake.functions.text import join_key

MESSAGE_FIELDS = (
    ("timestamp", T.StringType()),
    ("global_stop_id", T.StringType()),
    ("stop_name", T.StringType()),
    ("global_route_id", T.StringType()),
    ("route_short_name", T.StringType()),
    ("route_long_name", T.StringType()),
    ("agency", T.StringType()),
    ("city", T.StringType()),
    ("scheduled_departure_time", T.LongType()),
    ("departure_time", T.LongType()),
    ("is_real_time", T.BooleanType()),
    ("trip_search_key", T.StringType()),
    ("delay_seconds", T.IntegerType()),
)

MESSAGE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in MESSAGE_FIELDS])
MESSAGE_NAMES = tuple(n for n, _ in MESSAGE_FIELDS)


def encode_events(events: DataFrame) -> DataFrame:
    """One ``(key, value)`` record per message; NULLs are written as JSON null."""
    value = F.to_json(F.struct(*[F.col(n).cast(t).alias(n) for n, t in MESSAGE_FIELDS]),
                      {"ignoreNullFields": "false"})
    return events.select(
        join_key("global_stop_id", "global_route_id", "trip_search_key").alias("key"),
        value.alias("value"))


def _is_object(value) -> F.Column:
    return F.ltrim(value).startswith("{") & F.try_parse_json(value).isNotNull()


def event_id(policy: str) -> F.Column:
    """md5 hex of the departure (or observation) identity parts joined by '_'."""
    if policy == "departure":
        parts = ("global_stop_id", "global_route_id", "scheduled_departure_time")
    elif policy == "observation":
        parts = ("global_stop_id", "global_route_id", "trip_search_key", "timestamp")
    else:
        raise ValueError(f"unknown id policy {policy!r}")
    return F.md5(join_key(*parts))


def decode_events(records: DataFrame, id_policy: str = "departure") -> DataFrame:
    """Decoded messages with an event id; non-object values are left out."""
    ok = records.filter(_is_object(F.col("value")))
    parsed = ok.select(F.from_json("value", MESSAGE_SCHEMA).alias("m")).select("m.*")
    parsed = parsed.withColumn("is_real_time", F.coalesce(F.col("is_real_time"), F.lit(False)))
    return parsed.select(event_id(id_policy).alias("id"), *MESSAGE_NAMES)


def rejected_records(records: DataFrame) -> DataFrame:
    """Records whose value is not a JSON object, with their raw value."""
    return records.filter(~F.coalesce(_is_object(F.col("value")), F.lit(False))) \
        .select("key", "value")

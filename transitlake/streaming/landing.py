"""Checkpointed landing of topic records.

``land_stream`` decodes a stream of ``(key, value)`` records, stamps each
micro-batch with its processing time and appends it to a Parquet table
partitioned by load date.  The file sink records committed batches in its
metadata log and the source offsets live in the checkpoint, so a stopped
and restarted query neither loses nor repeats a record.  Undecodable
records go to a separate reject table through their own checkpointed query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlake.streaming.codec import decode_events, rejected_records

RECORD_SCHEMA = T.StructType([T.StructField("key", T.StringType()),
                              T.StructField("value", T.StringType())])


def processing_time_utc() -> F.Column:
    """Current micro-batch time as a zone-less UTC timestamp."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(F.current_timestamp()),
                           F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def stamp(decoded: DataFrame) -> DataFrame:
    return decoded.withColumn("consumed_at", processing_time_utc()) \
        .withColumn("load_date", F.to_date("consumed_at"))


def read_topic_files(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """A stream of topic records stored as JSON-lines files (a file-based topic)."""
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.json(path)


def write_topic_files(records: DataFrame, path: str) -> None:
    """Publish records to a file-based topic (one batch of JSON lines)."""
    records.write.mode("append").json(path)


def land_stream(records: DataFrame, table: str, rejects: str, checkpoint: str,
                id_policy: str = "departure", available_now: bool = True):
    """Start the landing and reject queries; returns both query handles."""
    decoded = stamp(decode_events(records, id_policy))
    landed = (decoded.writeStream.format("parquet")
              .option("checkpointLocation", checkpoint.rstrip("/") + "/landed")
              .partitionBy("load_date").outputMode("append"))
    bad = (rejected_records(records).withColumn("rejected_at", processing_time_utc())
           .writeStream.format("parquet")
           .option("checkpointLocation", checkpoint.rstrip("/") + "/rejects").outputMode("append"))
    if available_now:
        landed = landed.trigger(availableNow=True)
        bad = bad.trigger(availableNow=True)
    return landed.start(table), bad.start(rejects)

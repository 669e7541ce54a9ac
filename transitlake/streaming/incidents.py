"""A live log of incidents: runs of late departures on a route.

Incidents grow, join, split and vanish as messages arrive late or correct each
other, so they are never patched.  Per micro-batch the staged departures are
merged by id, and the days on which the batch's departures left, or had been
thought to leave, are worked out again:

* Each route and hour is cut into runs on its own.  Runs are more than a
  quarter of an hour apart, so an hour holds at most four or five, however
  many departures it has.
* Incidents are runs joined across hours and days, computed from these few rows.

The affected days are saved before the departures change, so a batch that is
replayed after a crash works them out again.  The result after any split into
micro-batches equals one run over all messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlake.functions.time import epoch_date
from transitlake.operators.live import LIVE_VERSION_ORDER, STAGED_LIVE_COLUMNS, rename_landed
from transitlake.sources.partitioned import DailyTable, PartitionedTable
from transitlake.sources.versioned import read_current, write_version

#: A departure this many seconds late belongs to an incident, and this long without one ends it.
LATE_SECONDS = 300
GAP_SECONDS = 900


def late_departures(staged: DataFrame) -> DataFrame:
    """Staged departures that count for incidents."""
    return staged.where(F.col("route_id").isNotNull() & (F.col("actual_departure_time") > 0) & (F.col("delay_seconds") > LATE_SECONDS))


def _numbered(rows: DataFrame, keys: list[str], start: str, reached: Column) -> DataFrame:
    """Number the runs of each key: one begins more than the gap after all before it have ended."""
    before = Window.partitionBy(*keys).orderBy(start, "ended_at")
    apart = F.coalesce(F.col(start) - F.max(reached).over(before.rowsBetween(Window.unboundedPreceding, -1)) > GAP_SECONDS, F.lit(True))
    return rows.withColumn("_new", apart.cast("long")).withColumn(
        "_run", F.sum("_new").over(before.rowsBetween(Window.unboundedPreceding, Window.currentRow)))


def hourly_runs(staged: DataFrame) -> DataFrame:
    """Runs of late departures within each route and hour, with what is needed to join them."""
    left = F.col("actual_departure_time")
    rows = late_departures(staged).select(
        "route_id", F.floor(left / 3600).alias("hour"), left.alias("started_at"), left.alias("ended_at"), "stop_id", "delay_seconds")
    return _numbered(rows, ["route_id", "hour"], "started_at", F.col("ended_at")).groupBy("route_id", "hour", "_run").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.count("*").alias("departures"),
        F.collect_set("stop_id").alias("stops"), F.sum("delay_seconds").alias("delay"), F.max("delay_seconds").alias("most")).drop("_run")


def joined_incidents(runs: DataFrame) -> DataFrame:
    """One row per incident, from the runs of all hours."""
    return _numbered(runs, ["route_id"], "started_at", F.col("ended_at")).groupBy("route_id", "_run").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("departures").alias("departures"),
        F.size(F.array_distinct(F.flatten(F.collect_list("stops")))).cast("long").alias("stops"),
        (F.sum("delay") / F.sum("departures")).alias("mean_delay_seconds"), F.max("most").cast("int").alias("max_delay_seconds")).drop("_run")


def _tables(spark: SparkSession, root: str) -> tuple[DailyTable, PartitionedTable]:
    root = root.rstrip("/")
    return (DailyTable(spark, f"{root}/departures", "id", LIVE_VERSION_ORDER, epoch_date("actual_departure_time")),
            PartitionedTable(spark, f"{root}/runs", epoch_date("started_at")))


def refresh_incidents(spark: SparkSession, batch: DataFrame, root: str, batch_id: int = 0) -> None:
    """Merge one batch of landed messages and bring the incident table up to date."""
    departures, runs = _tables(spark, root)
    rows = rename_landed(batch).select(*STAGED_LIVE_COLUMNS)
    if rows.isEmpty():
        return
    saved_at = f"{root.rstrip('/')}/affected/{batch_id}"
    saved = read_current(spark, saved_at)
    days = sorted({*departures.touched_days(rows), *(r.day for r in (saved.collect() if saved is not None else ()))})
    write_version(spark.createDataFrame([(d,) for d in days], "day string").coalesce(1), saved_at)
    departures.merge(rows, days)
    runs.replace(hourly_runs(departures.read(days)), days)
    write_version(joined_incidents(runs.read()) if runs.folders() else joined_incidents(hourly_runs(rows.limit(0))), f"{root.rstrip('/')}/incidents")


def follow_incidents(stream: DataFrame, root: str, checkpoint: str):
    """Start the query that keeps the incident table current over a stream of landed messages."""
    spark = stream.sparkSession
    return (stream.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
            .foreachBatch(lambda batch, number: refresh_incidents(spark, batch, root, number)).start())


def read_incidents(spark: SparkSession, root: str) -> DataFrame | None:
    """The incident table as of the last micro-batch."""
    return read_current(spark, f"{root.rstrip('/')}/incidents")

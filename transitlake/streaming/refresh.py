"""Streaming refresh of staged departures and the marts.

Each micro-batch of landed messages is merged into the staged table (latest
version per id), which is partitioned by scheduled date and rewritten only on
the dates that the batch touches.  Then the dates that it can affect are
recomputed and their mart partitions overwritten.  Those are the dates that
changed events are or were scheduled for, and the dates of every departure
whose headway they can change: one that actually left on the same or the next
day.  Headways are then computed with all departures of the actual days
around as context, whatever dates these were scheduled for.

A date may lose its last event, and Parquet partitions without new rows are
not overwritten, so every affected date gets a marker row, which ``read_mart``
leaves out.  The affected dates are saved before the staged table moves on; a
batch that is replayed after a crash reads them back.  The result after any
split into micro-batches, late events included, equals a full rebuild.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.functions.time import epoch_date, epoch_day_zero
from transitlake.operators import marts
from transitlake.operators.live import LIVE_VERSION_ORDER, STAGED_LIVE_COLUMNS, rename_landed
from transitlake.sources.partitioned import DailyTable
from transitlake.sources.versioned import read_current, write_version

MART_NAMES = ("reliability", "demand", "crowding", "revenue")
#: True in rows that only keep a date's partition up to date.
MARKER = "_date_marker"


def _scheduled() -> Column:
    """The day a departure is scheduled for, in days since 1970."""
    return F.unix_date(epoch_date("scheduled_departure_time"))


def _left() -> Column:
    """The day on which it actually left; NULL if it did not."""
    return F.when(F.col("actual_departure_time") > 0, F.unix_date(epoch_date("actual_departure_time")))


def _left_on(df: DataFrame, days: set[int]) -> DataFrame:
    """Rows that actually left on one of the days.

    The days are few, so they go into the scan as ranges, which skip most files of other dates.
    """
    ranges = [F.col("actual_departure_time").between(d * 86400, d * 86400 + 86399) for d in sorted(days)]
    return df.where(reduce(or_, ranges, F.lit(False)))


def _partitions(table: DailyTable, dates: DataFrame) -> list[str]:
    return table.rows.partitions_of(dates.select((F.unix_date("date") * 86400).alias("scheduled_departure_time")))


def staged_table(spark: SparkSession, root: str) -> DailyTable:
    """The staged departures, one row per id, by scheduled date."""
    return DailyTable(spark, f"{root.rstrip('/')}/staged_live", "id", LIVE_VERSION_ORDER, epoch_date("scheduled_departure_time"))


def refresh_batch(spark: SparkSession, batch: DataFrame, root: str, batch_id: int = 0) -> None:
    """Merge one batch of landed messages and rewrite the affected mart dates."""
    root = root.rstrip("/")
    table = staged_table(spark, root)
    rows = rename_landed(batch).select(*STAGED_LIVE_COLUMNS)
    if rows.isEmpty():
        return
    older, stored = table.older(rows), table.read()
    as_dates = lambda days: spark.createDataFrame([(d,) for d in days], "day int").coalesce(1).select(F.date_add(epoch_day_zero(), F.col("day")).alias("date"))
    changed = (rows if older is None else rows.unionByName(older)).select(_scheduled().alias("date"), _left().alias("day")).distinct().collect()
    touched = {r.date for r in changed}
    near = {r.day + n for r in changed if r.day is not None for n in (0, 1)}
    every = rows if stored is None else rows.unionByName(stored)
    dates = touched | {r.date for r in _left_on(every, near).select(_scheduled().alias("date")).distinct().collect()}
    saved = read_current(spark, f"{root}/affected/{batch_id}")
    affected = as_dates(dates)
    affected = write_version((affected if saved is None else affected.union(saved)).distinct(), f"{root}/affected/{batch_id}")
    table.merge(rows, _partitions(table, as_dates(touched)))

    inside = _partitions(table, affected)
    scope, others = table.read(inside), table.read(set(table.rows.folders()) - set(inside))
    scope = table.read().limit(0) if scope is None else scope
    context = scope
    if others is not None:
        days = {r.day + n for r in scope.select(_left().alias("day")).distinct().collect() if r.day is not None for n in (-1, 0)}
        context = scope.unionByName(_left_on(others, days))
    rel = marts.reliability_metrics(context)
    rel = rel.join(affected.withColumnRenamed("date", "_on"), F.col("date").eqNullSafe(F.col("_on")), "left_semi")
    markers = affected.withColumn(MARKER, F.lit(True))

    def write(name: str, df: DataFrame) -> None:
        (df.withColumn(MARKER, F.lit(False)).unionByName(markers, allowMissingColumns=True)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("date").parquet(f"{root}/{name}"))

    write("reliability", rel)
    # Revenue follows from the hours just written, which are not worked out twice.
    written = read_mart(spark, root, "reliability").withColumn("date", F.col("date").cast("date"))
    write("revenue", marts.revenue_metrics(written.join(affected, "date", "left_semi")))
    write("demand", marts.demand_metrics(scope))
    write("crowding", marts.crowding_metrics(scope))


def refresh_marts(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True):
    """Start the refresh query over a stream of landed messages."""
    spark = stream.sparkSession
    writer = (stream.writeStream
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: refresh_batch(spark, df, root, batch_id)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_mart(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}").filter(~F.col(MARKER)).drop(MARKER)

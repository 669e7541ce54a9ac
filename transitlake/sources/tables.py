"""Reading the input tables of a data folder.

Each table is one Parquet dataset ``<folder>/<name>.parquet``.  Readers
select only the columns an operator needs, so the scan's ``ReadSchema``
stays narrow and filters are pushed to Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "feed_archives", "gtfs_stops", "gtfs_routes", "gtfs_trips",
    "gtfs_stop_times", "gtfs_calendar", "gtfs_calendar_dates",
    "live_departures", "polled_departures", "snapshot_files", "load_history",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def table_exists(spark: SparkSession, folder: str, name: str) -> bool:
    jvm = spark.sparkContext._jvm
    jsc = spark.sparkContext._jsc
    path = jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
    fs = path.getFileSystem(jsc.hadoopConfiguration())
    return bool(fs.exists(path))

"""Earliest arrivals from one stop by scheduled service, changing trips freely.

Round k finds the earliest arrivals with at most k boardings: riders board at
stops that they now reach sooner than a round before, and each trip carries
them on.  A stop's final arrival is the first found at that time, hence with
the fewest boardings.  Rounds end when nothing improves.  Each is written, so
plans stay short and a lost job costs one round.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.functions.clock import clock_seconds
from transitlake.sources.versioned import write_version


def busiest_stop(stop_times: DataFrame) -> tuple[str, str] | None:
    """``(agency, stop_id)`` of the stop with most stop times, ties to the smallest."""
    row = stop_times.groupBy("agency", "stop_id").count().orderBy(F.desc("count"), "agency", "stop_id").first()
    return None if row is None else (row.agency, row.stop_id)


def calls_on(stop_times: DataFrame, trips: DataFrame, dates: DataFrame, agency: str, date: _dt.date) -> DataFrame:
    """Where and when the agency's trips call on a date, in seconds after midnight: trip, sequence, stop, times."""
    running = dates.where((F.col("agency") == agency) & (F.col("service_date") == F.lit(date))).select("agency", "service_id")
    departure = clock_seconds("departure_time")
    return (stop_times.where((F.col("agency") == agency) & departure.isNotNull())
            .join(trips.join(running, ["agency", "service_id"], "left_semi").select("agency", "trip_id"), ["agency", "trip_id"], "left_semi")
            .select("trip_id", "stop_sequence", "stop_id", F.coalesce(clock_seconds("arrival_time"), departure).cast("long").alias("arrives"),
                    departure.cast("long").alias("departs")))


def earliest_arrivals(calls: DataFrame, agency: str, stop_id: str, start: int, out: str) -> DataFrame:
    """``(agency, stop_id, arrival_seconds, boardings)`` for every stop that a rider at ``stop_id`` can reach.

    A trip may be boarded where it departs no earlier than the rider is there, and left at any stop with a higher
    sequence that it reaches no earlier than that departure.
    """
    spark = calls.sparkSession
    calls = write_version(calls, f"{out}/calls")
    reached = write_version(spark.range(1).select(F.lit(stop_id).alias("stop_id"), F.lit(start).cast("long").alias("arrival"),
                                                  F.lit(0).alias("boardings")), f"{out}/reached")
    before = Window.partitionBy("trip_id").orderBy("stop_sequence").rangeBetween(Window.unboundedPreceding, -1)
    turn = 0
    while True:
        # Only stops reached sooner since the last round open new trips.
        sooner = reached.where(F.col("boardings") == turn).select("stop_id", F.col("arrival").alias("since"))
        turn += 1
        boarded = calls.join(sooner, "stop_id", "left").withColumn(
            "boards", F.when(F.col("departs") >= F.col("since"), F.col("departs")))
        carried = boarded.withColumn("aboard", F.min("boards").over(before)).where(F.col("arrives") >= F.col("aboard")) \
            .groupBy("stop_id").agg(F.min("arrives").alias("arrival")).withColumn("boardings", F.lit(turn))
        # The earlier arrival counts, at equal times the one with fewer boardings.
        merged = reached.unionByName(carried).groupBy("stop_id").agg(F.min(F.struct("arrival", "boardings")).alias("best"))
        reached = write_version(merged.select("stop_id", "best.*"), f"{out}/reached")
        if reached.where(F.col("boardings") == turn).isEmpty():
            return reached.select(F.lit(agency).alias("agency"), "stop_id", F.col("arrival").alias("arrival_seconds"), "boardings")

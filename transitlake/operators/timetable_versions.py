"""Reports on the stop times of a timetable version, and on what differs between two.

Inputs are staged stop times (``timetable.stage_stop_times``): one row per
agency, trip, stop and sequence.  A trip has its stops in order of
``stop_sequence``, then ``stop_id``.  Clock texts that can't be read count as
missing, and times after midnight may pass 24 hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.functions.clock import clock_seconds


def backward_departures(stop_times: DataFrame) -> DataFrame:
    """Stop times that depart before the stop ahead of them on the same trip.

    Stop times without a readable departure are skipped, so the stop ahead is
    the last one that has a time.
    """
    trip = Window.partitionBy("agency", "trip_id").orderBy("stop_sequence", "stop_id")
    timed = stop_times.select("agency", "trip_id", "stop_sequence", "stop_id", "departure_time",
                              clock_seconds("departure_time").cast("long").alias("_at")) \
        .filter(F.col("_at").isNotNull())
    ahead = timed.select("*", F.lag("stop_id").over(trip).alias("previous_stop_id"),
                         F.lag("departure_time").over(trip).alias("previous_departure_time"),
                         (F.lag("_at").over(trip) - F.col("_at")).alias("seconds_back"))
    return ahead.filter(F.col("seconds_back") > 0).drop("_at")


def stop_dwell_profile(stop_times: DataFrame) -> DataFrame:
    """Mean scheduled standing time per stop and clock hour of the departure.

    Stop times that depart before they arrive are mistakes and don't count.
    """
    left = clock_seconds("departure_time").cast("long")
    timed = stop_times.select("agency", "stop_id", left.alias("_left"),
                              (left - clock_seconds("arrival_time")).alias("_dwell")) \
        .filter(F.col("_dwell") >= 0)
    hour = F.pmod(F.floor(F.col("_left") / 3600), F.lit(24)).cast("int")
    return timed.groupBy("agency", "stop_id", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("stop_times"), F.avg("_dwell").alias("mean_dwell_seconds"))


def _trips(stop_times: DataFrame, version: str) -> DataFrame:
    """Each trip's stops and departures in order; a list is as long as a trip has stops."""
    calls = F.sort_array(F.collect_list(F.struct(
        "stop_sequence", "stop_id", clock_seconds("departure_time").cast("long").alias("at"))))
    return stop_times.groupBy("agency", "trip_id").agg(calls.alias("_calls")).select(
        "agency", "trip_id", F.col("_calls.stop_id").alias(f"_{version}_ids"),
        F.col("_calls.at").alias(f"_{version}_at"))


def timetable_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Trips that the new timetable adds, removes, reroutes or retimes.

    Stops and times are compared, not how they are numbered or written.
    """
    trips = _trips(old, "old").join(_trips(new, "new"), ["agency", "trip_id"], "full")
    old_at, new_at = F.col("_old_at"), F.col("_new_at")
    change = (F.when(old_at.isNull(), "added").when(new_at.isNull(), "removed")
              .when(F.col("_old_ids") != F.col("_new_ids"), "rerouted")
              .when(old_at != new_at, "retimed"))
    shift = F.array_max(F.zip_with(old_at, new_at, lambda a, b: F.abs(a - b)))
    stops = lambda at: F.coalesce(F.array_size(at), F.lit(0)).cast("long")
    return trips.select(
        "agency", "trip_id", change.alias("change"),
        stops(old_at).alias("old_stops"), stops(new_at).alias("new_stops"),
        F.array_min(old_at).alias("old_start"), F.array_min(new_at).alias("new_start"),
        F.when(change == "retimed", shift).alias("max_shift_seconds")) \
        .filter(F.col("change").isNotNull())

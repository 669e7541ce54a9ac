"""How many vehicles the timetable needs, and where they must stand before the first trip.

A stop needs a vehicle for every trip that leaves before another one has
arrived there.  So its need is the greatest excess, at any second, of trips
begun over trips ended since the morning.  Dates on which the same services
run have the same answer, which is therefore computed once for all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.functions.clock import clock_seconds


def trip_ends(stop_times: DataFrame) -> DataFrame:
    """``(agency, trip_id, begins, ends)``: second and stop of each trip's earliest departure and latest arrival.

    Stop times without a readable departure are left out, as are trips that don't end later than they begin.  An
    unreadable arrival is taken to be at the departure.
    """
    departs = clock_seconds("departure_time")
    place = lambda at: F.struct(at.cast("long").alias("at"), F.col("stop_sequence"), F.col("stop_id"))
    return (stop_times.where(departs.isNotNull()).groupBy("agency", "trip_id")
            .agg(F.min(place(departs)).alias("begins"), F.max(place(F.coalesce(clock_seconds("arrival_time"), departs))).alias("ends"))
            .where(F.col("ends.at") > F.col("begins.at")))


def fleet_requirement(stop_times: DataFrame, trips: DataFrame, dates: DataFrame) -> DataFrame:
    """Vehicles that stand at each stop before and after the trips of each agency and date.

    ``dates`` tells on which dates each (agency, service_id) runs.  Any vehicle can run any trip of its agency, moves
    only by running trips and may leave in the second it arrives.
    """
    event = lambda end, begun: F.struct(F.col(f"{end}.stop_id").alias("stop_id"), F.col(f"{end}.at").alias("at"),
                                        F.lit(begun).alias("begun"), F.lit(1 - begun).alias("ended"))
    sums = (F.sum("begun").alias("begun"), F.sum("ended").alias("ended"))
    events = (trip_ends(stop_times).join(trips.select("agency", "trip_id", "service_id"), ["agency", "trip_id"])
              .select("agency", "service_id", F.inline(F.array(event("begins", 1), event("ends", 0))))
              .groupBy("agency", "service_id", "stop_id", "at").agg(*sums))

    # ``like`` is the first date with the same services.
    days = (dates.groupBy("agency", "service_date").agg(F.sort_array(F.collect_set("service_id")).alias("services"))
            .withColumn("like", F.min("service_date").over(Window.partitionBy("agency", "services"))))
    kinds = days.where(F.col("like") == F.col("service_date")).select("agency", "like", F.explode("services").alias("service_id"))

    since_morning = Window.partitionBy("agency", "like", "stop_id").orderBy("at")
    per_stop = (events.join(kinds, ["agency", "service_id"]).groupBy("agency", "like", "stop_id", "at").agg(*sums)
                .withColumn("missing", F.sum(F.col("begun") - F.col("ended")).over(since_morning))
                .groupBy("agency", "like", "stop_id")
                .agg(*sums, F.greatest(F.max("missing"), F.lit(0).cast("long")).alias("before")))
    return days.select("agency", "service_date", "like").join(per_stop, ["agency", "like"]).select(
        "agency", "service_date", "stop_id", F.col("begun").alias("trips_begun"), F.col("ended").alias("trips_ended"),
        F.col("before").alias("vehicles_before"), (F.col("before") + F.col("ended") - F.col("begun")).alias("vehicles_after"))

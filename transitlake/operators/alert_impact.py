"""What service alerts cost riders: delays while an alert was shown, against the same hours a week earlier.

Alerts can last for weeks and overlap, so no alert is joined with its
departures or its hours.  Delays are added up along the time of each route, and
an alert takes the difference of these sums between its last second and the one
before its first.  The sums run within a route and day; what all days before
add comes from one row per route and day, so no task holds a whole route.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.functions.time import ts_to_epoch

DAY = 24 * 3600
WEEK = 7 * DAY


def alert_impact(alerts: DataFrame, departures: DataFrame) -> DataFrame:
    """One row per alert ``(route_id, title, created_at)`` with the delays of its route during it and a week before.

    ``alerts`` has a row per sighting, ``departures`` one per departure.  Alerts last from their creation to their last
    sighting, both included; those last seen before they were created are left out.  A mean over nothing is NULL.
    """
    key = ["route_id", "title", "created_at", "last_seen_at"]
    seen = (alerts.where(F.col("route_id").isNotNull() & F.col("created_at").isNotNull())
            .groupBy(*key[:3]).agg(F.max("fetch_timestamp").alias("last_seen_at"))
            .where(F.col("last_seen_at") >= F.col("created_at")))
    first, last = ts_to_epoch("created_at"), ts_to_epoch("last_seen_at")
    edge = lambda usual, at, sign: F.struct(F.lit(usual).alias("usual"), at.alias("at"), F.lit(sign).alias("sign"))
    edges = seen.select(*key, F.inline(F.array(edge(False, first - 1, -1), edge(False, last, 1),
                                               edge(True, first - 1 - WEEK, -1), edge(True, last - WEEK, 1))))

    delays = (departures.where(F.col("delay_seconds").isNotNull() & F.col("scheduled_departure_time").isNotNull() & F.col("route_id").isNotNull())
              .select("route_id", F.col("scheduled_departure_time").alias("at"), F.lit(1).alias("n"), F.col("delay_seconds").alias("delay")))
    times = delays.unionByName(edges, allowMissingColumns=True).withColumn("day", F.floor(F.col("at") / DAY))
    # Departures of the same second are peers, so a sum up to an edge holds all of its second.
    in_day = Window.partitionBy("route_id", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy("route_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    sums = lambda window, ending: [F.coalesce(F.sum(c).over(window), F.lit(0)).alias(c + ending) for c in ("n", "delay")]
    days = (times.groupBy("route_id", "day").agg(F.sum("n").alias("n"), F.sum("delay").alias("delay"))
            .select("route_id", "day", *sums(before, "_before")))
    reached = times.select("*", *sums(in_day, "_in_day")).where(F.col("sign").isNotNull()).join(days, ["route_id", "day"])

    total = lambda c, usual: F.sum(F.when(F.col("usual") == usual, F.col("sign") * (F.col(f"{c}_before") + F.col(f"{c}_in_day"))))
    mean = lambda usual: F.try_divide(total("delay", usual).cast("double"), total("n", usual).cast("double"))
    return reached.groupBy(*key).agg(
        total("n", False).alias("departures"), mean(False).alias("avg_delay_seconds"), total("n", True).alias("usual_departures"),
        mean(True).alias("usual_delay_seconds"), (mean(False) - mean(True)).alias("extra_delay_seconds"))

"""Daily operations report in local time, from all four marts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.functions.time import local_seconds


def in_local_time(staged: DataFrame, tz: str) -> DataFrame:
    """Staged departures whose schedule reads as local time.

    The marts take dates and hours from the schedule and all durations from
    actual times, so the marts of these rows are those of local days and hours.
    """
    return staged.withColumn("scheduled_departure_time", local_seconds("scheduled_departure_time", tz))


def operations_report(revenue: DataFrame, crowding: DataFrame, demand: DataFrame) -> DataFrame:
    """One row per route, agency and day of the revenue mart, with its capacity use and busiest stop."""
    keys = ("route_id", "agency", "date")
    used = crowding.groupBy(*keys).agg(F.avg("capacity_utilization_score").alias("capacity_utilization")) \
        .select(*(F.col(k).alias(f"_{k}") for k in keys), "capacity_utilization")
    busiest = demand.groupBy("route_id", "date").agg(
        F.min(F.struct(-F.col("total_departures"), F.col("stop_id").alias("stop"))).alias("_busiest"))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return (revenue.join(used, same, "left").join(busiest, ["route_id", "date"], "left")
            .select(*keys, "departures", "on_time_pct", "avg_delay_seconds", "reliability_score", "estimated_revenue",
                    "capacity_utilization", F.col("_busiest.stop").alias("busiest_stop_id")))

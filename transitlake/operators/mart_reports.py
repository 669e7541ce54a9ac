"""Reports and roll-ups over the marts.

The marts are already aggregated (route-hour, stop-route-day, route-day),
so these are small grouped aggregates.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.functions.time import ntz


def hourly_heatmap(reliability: DataFrame, as_of: _dt.datetime, days: int = 7) -> DataFrame:
    """Date-by-hour grid: mart rows and unweighted means of on-time and delay."""
    today = F.to_date(ntz(as_of))
    r = reliability.filter(F.col("date").between(F.date_sub(today, days), today))
    return r.groupBy("date", "hour").agg(
        F.count(F.lit(1)).alias("route_rows"),
        F.round(F.avg("on_time_pct"), 1).alias("avg_on_time_pct"),
        F.round(F.avg("avg_delay_seconds"), 1).alias("avg_delay_seconds"),
    )


def mart_profile(reliability: DataFrame) -> DataFrame:
    """Four documented roll-ups of the reliability mart in one long table."""
    r = reliability
    by_route = r.groupBy(F.col("route_id").alias("group_value")).agg(
        F.avg("on_time_pct").alias("value")).select(
        F.lit("on_time_by_route").alias("profile"), "group_value", "value")
    by_hour = r.groupBy(F.col("hour").cast("string").alias("group_value")).agg(
        F.avg("reliability_score").alias("value")).select(
        F.lit("score_by_hour").alias("profile"), "group_value", "value")
    by_weekday = r.groupBy(F.date_format("date", "EEEE").alias("group_value")).agg(
        F.sum("total_departures").cast("double").alias("value")).select(
        F.lit("departures_by_weekday").alias("profile"), "group_value", "value")
    delay = r.groupBy(F.col("route_id").alias("group_value")).agg(
        F.avg("avg_delay_seconds").alias("value")).select(
        F.lit("delay_by_route").alias("profile"), "group_value", "value")
    return by_route.unionByName(by_hour).unionByName(by_weekday).unionByName(delay)


def busiest_stops(demand: DataFrame, min_intensity: int | None = None) -> DataFrame:
    """Stop-days by departures summed over routes, with peak counts."""
    g = demand.groupBy("stop_id", "date").agg(
        F.sum("total_departures").cast("long").alias("total_departures"),
        F.sum("am_peak_departures").cast("long").alias("am_peak_departures"),
        F.sum("pm_peak_departures").cast("long").alias("pm_peak_departures"),
        F.max("demand_intensity_score").cast("int").alias("max_intensity"),
    )
    if min_intensity is not None:
        g = g.filter(F.col("max_intensity") >= min_intensity)
    return g.orderBy(F.col("total_departures").desc(), "stop_id", "date")


def quick_stats(reliability: DataFrame, revenue: DataFrame) -> DataFrame:
    """Mean on-time share, total revenue and routes, as one aggregate over
    the union of both marts (no join needed)."""
    a = reliability.select("route_id", "on_time_pct",
                           F.lit(None).cast("double").alias("estimated_revenue"))
    b = revenue.select(F.lit(None).cast("string").alias("route_id"),
                       F.lit(None).cast("double").alias("on_time_pct"), "estimated_revenue")
    return a.unionByName(b).agg(
        F.round(F.avg("on_time_pct"), 1).alias("avg_on_time_pct"),
        F.round(F.sum("estimated_revenue"), 2).alias("total_revenue"),
        F.countDistinct("route_id").alias("routes"),
    )

"""Reports that combine snapshot-derived routes and stops with live data.

Live rows are aggregated per route or stop first, then joined one-to-one to
the snapshot dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _d():
    return F.col("delay_seconds")


def route_reliability_lookup(routes: DataFrame, reliability: DataFrame, n: int = 50) -> DataFrame:
    """Every snapshot route with mean mart score, on-time share and delay, worst first."""
    g = reliability.groupBy("route_id").agg(
        F.avg("reliability_score").alias("_s"), F.avg("on_time_pct").alias("_o"),
        F.avg("avg_delay_seconds").alias("_d"))
    j = routes.select("route_id", "route_short_name").join(g, "route_id", "left")
    out = j.select("route_id", "route_short_name",
                   F.coalesce(F.round("_s", 1), F.lit(0.0)).alias("score"),
                   F.coalesce(F.round("_o", 1), F.lit(0.0)).alias("on_time_pct"),
                   F.coalesce(F.round(F.col("_d") / 60.0, 1), F.lit(0.0)).alias("delay_minutes"))
    return out.orderBy("score", "route_id").limit(n)


def observed_route_health(routes: DataFrame, staged: DataFrame, active_only: bool = True) -> DataFrame:
    """On-time share, delay-based reliability, relative utilization and status per route."""
    live = staged.filter(F.col("route_id").isNotNull()).groupBy("route_id").agg(
        F.count(F.lit(1)).alias("departures"),
        F.count_if(_d().between(-300, 300)).alias("_ok"),
        F.avg(_d()).alias("_mean"))
    j = routes.select("route_id", "agency", "route_short_name").join(live, "route_id", "left")
    if active_only:
        j = j.filter(F.col("departures") > 0)
    deps = F.coalesce(F.col("departures"), F.lit(0)).cast("long")
    busiest = j.select(F.max("departures")).scalar()
    on_time = F.coalesce(F.try_divide(100.0 * F.col("_ok"), F.col("departures").cast("double")),
                         F.lit(0.0))
    rel = F.when(F.col("_mean").isNull(), F.lit(100.0)).otherwise(
        F.least(F.lit(100.0), F.greatest(F.lit(0.0), 100.0 - F.col("_mean") / 3.0)))
    util = F.coalesce(F.try_divide(100.0 * deps, busiest.cast("double")), F.lit(0.0))
    status = (F.when(on_time >= 90, F.lit("healthy")).when(on_time >= 75, F.lit("warning"))
              .otherwise(F.lit("critical")))
    return j.select("route_id", "agency", "route_short_name", deps.alias("departures"),
                    F.round(on_time, 1).alias("on_time"), F.round(rel, 1).alias("reliability"),
                    F.round(util, 1).alias("utilization"), status.alias("status"))


def stop_activity(stops: DataFrame, staged: DataFrame, limit: int = 100) -> DataFrame:
    """Known stops by observed departures; stops without any are inactive."""
    live = staged.filter(F.col("stop_id").isNotNull()).groupBy(
        F.col("stop_id").alias("global_stop_id")).agg(F.count(F.lit(1)).alias("_n"))
    j = stops.select("global_stop_id", "stop_name").join(live, "global_stop_id", "left")
    deps = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    return j.select("global_stop_id", "stop_name", deps.alias("departures"),
                    F.when(deps == 0, F.lit("inactive")).otherwise(F.lit("active"))
                    .alias("activity")) \
        .orderBy(F.col("departures").desc(), "global_stop_id").limit(limit)

"""Reports over the staged timetable.

``scheduled`` below means stop times whose trip and whose trip's route are
both staged in the same agency (``timetable.scheduled_departures``).  Facts
are aggregated to route or stop grain before any join, and network-wide
maxima and means are scalar subqueries over those small aggregates rather
than unpartitioned windows or cross joins.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlake.functions.clock import clock_hour
from transitlake.functions.text import first_present
from transitlake.functions.time import ntz
from transitlake.operators.timetable import known_trip_stop_times, served_stops

def _d():
    return F.col("delay_seconds")


def _for_agency(df: DataFrame, agency: str | None) -> DataFrame:
    if agency in (None, "All"):
        return df
    return df.filter(F.col("agency") == agency)


def display_name() -> F.Column:
    return first_present("route_long_name", "route_short_name", "route_id")


def network_kpis(scheduled: DataFrame, agency: str | None = None) -> DataFrame:
    """Routes with service and total scheduled departures."""
    s = _for_agency(scheduled, agency)
    return s.agg(
        F.countDistinct("agency", "route_id").alias("active_routes"),
        F.count(F.lit(1)).alias("total_departures"),
    )


def _route_sizes(routes: DataFrame, scheduled: DataFrame, agency: str | None) -> DataFrame:
    size = scheduled.groupBy("agency", "route_id").agg(
        F.countDistinct("stop_id").alias("stops"),
        F.count(F.lit(1)).alias("departures"),
        F.countDistinct("trip_id").alias("trips"),
    )
    r = _for_agency(routes, agency).select("agency", "route_id", "route_short_name",
                                           "route_long_name", "route_color")
    return r.join(size, ["agency", "route_id"], "left").select(
        "agency", "route_id", "route_short_name", "route_long_name", "route_color",
        display_name().alias("route_name"),
        F.coalesce("stops", F.lit(0)).cast("long").alias("stops"),
        F.coalesce("departures", F.lit(0)).cast("long").alias("departures"),
        F.coalesce("trips", F.lit(0)).cast("long").alias("trips"),
    )


def route_summary(routes: DataFrame, scheduled: DataFrame, agency: str | None = None) -> DataFrame:
    """Every staged route with size, utilization, revenue estimate and colour."""
    s = _route_sizes(routes, scheduled, agency)
    return s.select(
        "agency", "route_id", "route_name", "stops", "departures",
        F.when(F.col("stops") == 0, F.lit(60.0)).otherwise(F.col("stops") / 10.0)
        .alias("utilization"),
        F.round(F.col("departures") * 20 * 2.50, 2).alias("estimated_revenue"),
        F.concat(F.lit("#"), F.coalesce(first_present("route_color"), F.lit("3FB950")))
        .alias("color"),
    )


def route_health(routes: DataFrame, scheduled: DataFrame, staged_live: DataFrame,
                 agency: str | None = None, with_delay: bool = False) -> DataFrame:
    """Timetable size scores and live on-time share, graded per route."""
    s = _route_sizes(routes, scheduled, agency)
    stats = s.agg(F.max("stops").alias("mx"), F.avg("departures").alias("md"),
                  F.avg("stops").alias("ms"))
    max_stops = stats.select("mx").scalar()
    mean_dep = stats.select("md").scalar()
    mean_stops = stats.select("ms").scalar()
    live = staged_live.filter(F.col("route_short_name").isNotNull()).groupBy(
        F.col("route_short_name").alias("_match")).agg(
        F.count(_d()).alias("_known"),
        F.count_if(_d() > 0).alias("_late"),
        F.avg(F.when(_d() > 0, _d())).alias("_pos_delay"))
    s = s.withColumn("_match", first_present("route_short_name", "route_long_name"))
    j = s.join(live, "_match", "left")
    util = F.try_divide(100.0 * F.col("stops"), max_stops.cast("double"))
    def against(size, mean):  # 50 is average; where no route has any, all are average
        return F.least(F.lit(100.0), F.coalesce(F.try_divide(50.0 * F.col(size), mean), F.lit(50.0)))

    rel = (against("departures", mean_dep) + against("stops", mean_stops)) / 2.0
    on_time = F.when(F.coalesce(F.col("_known"), F.lit(0)) > 0,
                     100.0 - 100.0 * F.col("_late") / F.col("_known")).otherwise(F.lit(95.0))
    status = (F.when((on_time >= 90) & (rel >= 80), F.lit("healthy"))
              .when(on_time >= 75, F.lit("warning")).otherwise(F.lit("critical")))
    cols = [
        "agency", "route_id", "route_name", "stops", "departures",
        F.round(util, 1).alias("utilization"),
        F.round(rel, 1).alias("reliability"),
        F.round(on_time, 1).alias("on_time"),
        status.alias("status"),
    ]
    if with_delay:
        cols.append(F.coalesce(F.col("_pos_delay") / 60.0, F.lit(0.0)).alias("_delay_minutes"))
    return j.select(*cols).orderBy("on_time", "agency", "route_id")


def utilization_distribution(scheduled: DataFrame, agency: str | None = None) -> DataFrame:
    """Stops and departures per (route name, agency), relative to the best-covered group."""
    g = _for_agency(scheduled, agency).groupBy(display_name().alias("route_name"), "agency").agg(
        F.countDistinct("stop_id").alias("stops"),
        F.count(F.lit(1)).alias("departures"))
    best = g.select(F.max("stops")).scalar()
    return g.select("route_name", "agency", "stops", "departures",
                    F.round(F.try_divide(100.0 * F.col("stops"), best.cast("double")), 1)
                    .alias("utilization_pct"))


def hourly_demand(spark: SparkSession, scheduled: DataFrame, agency: str | None = None,
                  wrap: bool = False) -> DataFrame:
    """Scheduled departures and distinct routes for each of the 24 hours."""
    hour = clock_hour("departure_time")
    if wrap:
        hour = F.pmod(hour, F.lit(24))
    s = _for_agency(scheduled, agency).select(hour.alias("hour"), "agency", "route_id") \
        .filter(F.col("hour").isNotNull() & (F.col("hour") < 24))
    g = s.groupBy("hour").agg(F.count(F.lit(1)).alias("departures"),
                              F.countDistinct("agency", "route_id").alias("routes"))
    spine = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    return spine.join(g, "hour", "left").select(
        "hour", F.format_string("%02d:00", F.col("hour")).alias("label"),
        F.coalesce("departures", F.lit(0)).cast("long").alias("departures"),
        F.coalesce("routes", F.lit(0)).cast("long").alias("routes"),
    ).orderBy("hour")


def stop_summary(stops: DataFrame, stop_times: DataFrame, trips: DataFrame,
                 agency: str | None = None, limit: int = 100) -> DataFrame:
    """Busiest served stops with position, departures and routes served."""
    st = _for_agency(stop_times, agency).select("agency", "trip_id", "stop_id")
    usage = known_trip_stop_times(st, _for_agency(trips, agency)).groupBy("agency", "stop_id").agg(
        F.count(F.lit(1)).alias("departures"),
        F.countDistinct("route_id").alias("routes_served"))
    s = _for_agency(stops, agency).select("agency", "stop_id", "stop_name", "stop_lat", "stop_lon")
    j = s.join(usage, ["agency", "stop_id"])
    status = (F.when(F.col("departures") > 50, F.lit("busy"))
              .when(F.col("departures") > 10, F.lit("active")).otherwise(F.lit("light")))
    return j.select("agency", "stop_id", "stop_name", "stop_lat", "stop_lon", "departures",
                    "routes_served", status.alias("status")) \
        .orderBy(F.col("departures").desc(), "agency", "stop_id").limit(limit)


def stop_map_layer(summary: DataFrame) -> DataFrame:
    """Demand tier per stop and the map centre of the summarised stops."""
    placed = summary.filter(F.col("stop_lat").isNotNull() & F.col("stop_lon").isNotNull())
    lat = placed.select(F.avg("stop_lat")).scalar()
    lon = placed.select(F.avg("stop_lon")).scalar()
    d = F.col("departures")
    tier = (F.when(d == 0, 0).when(d == 1, 1).when(d <= 10, 2).when(d <= 50, 3).otherwise(4))
    return summary.select("agency", "stop_id", "departures", tier.cast("int").alias("tier"),
                          lat.alias("center_lat"), lon.alias("center_lon"))


def agency_inventory(stops: DataFrame, routes: DataFrame, trips: DataFrame,
                     stop_times: DataFrame) -> DataFrame:
    """Routes, stops, served stops and departures per agency, plus an overall row.

    The four measures come from one union of narrow rows aggregated with
    ``rollup(agency)``, whose grand-total row carries agency NULL.
    """
    def tagged(df, measure):
        cols = [F.lit(1 if m == measure else 0).alias(m)
                for m in ("routes", "stops", "served_stops", "departures")]
        return df.select("agency", *cols)

    served = served_stops(stops, stop_times, trips)
    deps = known_trip_stop_times(stop_times.select("agency", "trip_id", "stop_id"), trips)
    rows = (tagged(routes, "routes").unionByName(tagged(stops, "stops"))
            .unionByName(tagged(served, "served_stops")).unionByName(tagged(deps, "departures")))
    return rows.rollup("agency").agg(*[F.sum(m).cast("long").alias(m) for m in
                                       ("routes", "stops", "served_stops", "departures")]) \
        .orderBy(F.col("agency").asc_nulls_last())


def route_comparison(routes: DataFrame, scheduled: DataFrame, n: int = 10,
                     agency: str | None = None) -> DataFrame:
    """Top and bottom ``n`` routes by scheduled departures, side by side."""
    s = _route_sizes(routes, scheduled, agency)
    max_stops = s.select(F.max("stops")).scalar()
    active = s.filter(F.col("departures") > 0).select(
        "agency", "route_id", "route_name", "departures", "stops", "trips",
        F.round(F.try_divide(100.0 * F.col("stops"), max_stops.cast("double")), 1)
        .alias("utilization"))
    top = active.orderBy(F.col("departures").desc(), "agency", "route_id").limit(n)
    bottom = active.orderBy(F.col("departures").asc(), "agency", "route_id").limit(n)
    rank_w = Window.orderBy(F.col("departures").desc(), "agency", "route_id")

    def ranked(df, category):
        return df.select(F.lit(category).alias("category"),
                         F.row_number().over(rank_w).alias("rank"), "*")

    return ranked(top, "top").unionByName(ranked(bottom, "bottom")) \
        .select("category", "rank", "agency", "route_id", "route_name", "departures", "stops",
                "trips", "utilization")


_TOP_ROUTE_DEFAULT_N = {"stops": 10, "departures": 20, "revenue": 10}


def top_routes(scheduled: DataFrame, by: str = "stops", n: int | None = None) -> DataFrame:
    """Top route-name groups by distinct stops, departures or revenue."""
    if by not in _TOP_ROUTE_DEFAULT_N:
        raise ValueError(f"unknown measure {by!r}")
    n = _TOP_ROUTE_DEFAULT_N[by] if n is None else n
    g = scheduled.groupBy("route_short_name", "route_long_name", "agency").agg(
        F.countDistinct("stop_id").alias("stops"),
        F.count(F.lit(1)).alias("departures"))
    g = g.select(F.lit(by).alias("by"), "route_short_name", "route_long_name", "agency", "stops",
                 "departures", (F.col("departures") * 50.0).alias("revenue"))
    return g.orderBy(F.col(by).desc(), F.col("agency").asc_nulls_first(),
                     F.col("route_short_name").asc_nulls_first(),
                     F.col("route_long_name").asc_nulls_first()).limit(n)


def stops_in_box(stops: DataFrame, lat_range=(37.3, 37.5), lon_range=(-122.2, -121.9)) -> DataFrame:
    """Staged stops inside an inclusive latitude/longitude box."""
    return stops.filter(F.col("stop_lat").between(*lat_range)
                        & F.col("stop_lon").between(*lon_range)) \
        .select("agency", "stop_id", "stop_name", "stop_lat", "stop_lon")


def list_agencies(routes: DataFrame) -> DataFrame:
    return (routes.select(F.col("agency").alias("value")).filter(F.col("value").isNotNull())
            .distinct().select(F.lit("agency").alias("column"), "value").orderBy("value"))


def list_routes(routes: DataFrame, n: int = 50) -> DataFrame:
    """First distinct route names by agency, short name and long name."""
    return (routes.select("route_short_name", "route_long_name", "agency").distinct()
            .orderBy(F.col("agency").asc_nulls_first(), F.col("route_short_name").asc_nulls_first(),
                     F.col("route_long_name").asc_nulls_first()).limit(n))


def daily_demand_history(scheduled: DataFrame, as_of: _dt.datetime, days: int = 90) -> DataFrame:
    """Stop times per route and staged service date over the look-back window."""
    end = F.to_date(ntz(as_of))
    s = scheduled.filter(F.col("service_date").between(F.date_sub(end, days), end))
    return s.groupBy("agency", "route_id", "route_short_name", "service_date").agg(
        F.count(F.lit(1)).alias("departures"))


def grade_routes(health: DataFrame) -> DataFrame:
    """Traffic-light grades and advice flags for each route of the health report.

    ``health`` must carry the route's mean positive live delay in minutes as
    ``_delay_minutes`` (``route_health(..., with_delay=True)``).
    """
    def light(c):
        return F.when(c >= 90, F.lit("green")).when(c >= 75, F.lit("yellow")).otherwise(F.lit("red"))

    dm = F.col("_delay_minutes")
    return health.select(
        "agency", "route_id",
        light(F.col("on_time")).alias("on_time_grade"),
        light(F.col("reliability")).alias("reliability_grade"),
        F.when(dm > 10, F.lit("red")).when(dm > 5, F.lit("yellow")).otherwise(F.lit("green"))
        .alias("delay_grade"),
        F.when(F.col("on_time") < 80, F.lit("critical")).when(F.col("on_time") < 90, F.lit("monitor"))
        .otherwise(F.lit("ok")).alias("advice"),
        (F.col("utilization") < 50).alias("low_efficiency"),
        (F.col("utilization") > 75).alias("high_demand"),
    )


def agency_comparison(health: DataFrame) -> DataFrame:
    """Per agency: mean utilization, reliability and on-time, and status counts."""
    return health.groupBy("agency").agg(
        F.count(F.lit(1)).alias("routes"),
        F.round(F.avg("utilization"), 1).alias("avg_utilization"),
        F.round(F.avg("reliability"), 1).alias("avg_reliability"),
        F.round(F.avg("on_time"), 1).alias("avg_on_time"),
        F.sum("departures").cast("long").alias("total_departures"),
        F.count_if(F.col("status") == "healthy").alias("healthy"),
        F.count_if(F.col("status") == "warning").alias("warning"),
        F.count_if(F.col("status") == "critical").alias("critical"),
    )

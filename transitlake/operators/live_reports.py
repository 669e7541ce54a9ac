"""Reports over staged live departures.

All of them are filters and grouped aggregates on the staged table.  Top-k
reports end in ``orderBy(...).limit(n)``, which Spark executes as a
per-partition top-k followed by a merge of at most ``n`` rows per partition.
"""

from __future__ import annotations

import datetime as _dt
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.functions import agency as ag
from transitlake.functions import delays as dl
from transitlake.functions.text import first_present
from transitlake.functions.time import epoch_hour, minus_days, minus_hours, ntz, parse_iso

def _d():
    return F.col("delay_seconds")


def _pct(num, den, digits=1):
    return F.round(F.try_divide(100.0 * num.cast("double"), den.cast("double")), digits)


def _window(df: DataFrame, column: str, start, end) -> DataFrame:
    c = F.col(column)
    return df.filter((c >= start) & (c <= end))


def classify_delays(staged: DataFrame) -> DataFrame:
    """Each staged departure's delay under the four classification schemes."""
    return staged.select(
        "id", "delay_seconds",
        dl.staging_class("delay_seconds", "scheduled_departure_time",
                         "actual_departure_time").alias("staging_class"),
        dl.mart_class("delay_seconds").alias("mart_class"),
        dl.within_tolerance("delay_seconds").alias("within_tolerance"),
        dl.severity("delay_seconds").alias("severity"),
    )


def tag_agency(staged: DataFrame) -> DataFrame:
    """Agency of each staged row under the four id-based tagging policies."""
    payload = ag.by_payload("agency", "route_id", "stop_id")
    return staged.select(
        "id",
        ag.by_prefix("route_id").alias("by_prefix"),
        ag.by_route("route_id").alias("by_route"),
        ag.by_stop_first("stop_id", "route_id").alias("by_stop_first"),
        payload.alias("by_payload"),
        ag.city_of(payload).alias("city"),
    )


def delay_severity_distribution(staged: DataFrame) -> DataFrame:
    """Departures per severity class, all five classes present.

    One conditional aggregate then an unpivot: zero-filled without a join.
    """
    sev = dl.severity("delay_seconds")
    counts = staged.agg(*[F.count_if(sev == label).alias(f"c{i}")
                          for i, label in enumerate(dl.SEVERITY_CLASSES)])
    pairs = F.array(*[F.struct(F.lit(label).alias("severity"),
                               F.col(f"c{i}").alias("departures"))
                      for i, label in enumerate(dl.SEVERITY_CLASSES)])
    return counts.select(F.inline(pairs))


def agency_delay_summary(staged: DataFrame, as_of: _dt.datetime, days: int = 7) -> DataFrame:
    """Per agency over recent loads: total, delayed count and share, mean lateness."""
    end = ntz(as_of)
    d = _window(staged, "load_timestamp", minus_days(end, days), end)
    g = d.groupBy("agency").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(_d() > 0).alias("delayed"),
        F.avg(F.when(_d() > 0, _d())).alias("_pos"),
    )
    return g.select("agency", "total", "delayed",
                    _pct(F.col("delayed"), F.col("total")).alias("delayed_pct"),
                    F.round(F.col("_pos") / 60.0, 1).alias("avg_delay_minutes"))


def delay_analysis(staged: DataFrame, n: int = 15, min_known: int = 5) -> DataFrame:
    """Routes with more than ``min_known`` known delays, most-delayed first."""
    g = staged.filter(_d().isNotNull()).groupBy("route_id", "route_short_name").agg(
        F.count(F.lit(1)).alias("known"),
        F.count_if(_d() > 0).alias("delayed"),
        F.count_if(_d() <= 0).alias("on_time"),
        F.avg(F.when(_d() > 0, _d())).alias("_pos"),
        F.max(_d()).alias("_max"),
    ).filter(F.col("known") > min_known)
    out = g.select(
        "route_id", "route_short_name", "known", "delayed", "on_time",
        _pct(F.col("delayed"), F.col("known")).alias("delayed_pct"),
        _pct(F.col("on_time"), F.col("known")).alias("on_time_pct"),
        F.round(F.col("_pos") / 60.0, 1).alias("avg_delay_minutes"),
        F.round(F.col("_max") / 60.0, 1).alias("max_delay_minutes"),
    )
    return out.orderBy(F.col("delayed").desc(), F.col("avg_delay_minutes").desc_nulls_last(),
                       F.col("route_id"), F.col("route_short_name")).limit(n)


def most_delayed_routes(staged: DataFrame, positive_only: bool = True, n: int = 10) -> DataFrame:
    """Highest mean delay per route, over positive delays or all known delays."""
    d = staged.filter(_d() > 0) if positive_only else staged.filter(_d().isNotNull())
    g = d.groupBy("route_id", "route_short_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.round(F.avg(_d()), 1).alias("avg_delay_seconds"),
    )
    return g.orderBy(F.col("avg_delay_seconds").desc(), "route_id",
                     F.col("route_short_name").asc_nulls_first()).limit(n)


def on_time_by_route(staged: DataFrame) -> DataFrame:
    """Per route: share of known delays at or below zero, mean positive delay."""
    g = staged.filter(_d().isNotNull()).groupBy("route_id", "route_short_name").agg(
        F.count(F.lit(1)).alias("known"),
        F.count_if(_d() <= 0).alias("_ok"),
        F.avg(F.when(_d() > 0, _d())).alias("_pos"),
    )
    return g.select("route_id", "route_short_name", "known",
                    _pct(F.col("_ok"), F.col("known")).alias("on_time_pct"),
                    F.round("_pos", 1).alias("avg_positive_delay_seconds")) \
        .orderBy("on_time_pct", "route_id", F.col("route_short_name").asc_nulls_first())


def live_feed(staged: DataFrame, as_of: _dt.datetime, days: int = 7, n: int = 5000) -> DataFrame:
    """Newest live departures with display name and age."""
    end = ntz(as_of)
    loaded = F.coalesce(F.col("load_timestamp"), parse_iso("timestamp"))
    d = staged.withColumn("loaded", loaded)
    d = d.filter(F.col("loaded").isNull()
                 | ((F.col("loaded") >= minus_days(end, days)) & (F.col("loaded") <= end)))
    age = F.greatest(F.lit(0), F.timestamp_diff("SECOND", F.col("loaded"), end)).cast("long")
    out = d.select(
        "id", "stop_id", "stop_name",
        first_present("route_short_name", "route_long_name", "route_id").alias("route_name"),
        "agency", "scheduled_departure_time", "actual_departure_time", "delay_seconds",
        "is_real_time", "loaded",
        F.when(F.col("loaded").isNotNull(), age).alias("age_seconds"),
    )
    return out.orderBy(F.col("loaded").desc_nulls_last(), "id").limit(n)


def late_departures(staged: DataFrame, over: int = 300, n: int = 100) -> DataFrame:
    """Newest departures running more than ``over`` seconds late."""
    return (staged.filter(_d() > over)
            .select("id", "stop_id", "route_id", "scheduled_departure_time", "delay_seconds")
            .orderBy(F.col("scheduled_departure_time").desc(), "id").limit(n))


def sample_by_agency(staged: DataFrame, per_agency: bool = True, k: int = 5,
                     overall: int = 10) -> DataFrame:
    """Preview rows: the ``k`` smallest ids per agency, or ``overall`` overall.

    ``row_number() <= k`` is planned as a per-partition group limit before
    the shuffle, so a dominant agency never moves all its rows.
    """
    cols = ["id", "agency", "stop_id", "route_id", "delay_seconds"]
    if not per_agency:
        return staged.select(*cols).orderBy("id").limit(overall)
    w = Window.partitionBy("agency").orderBy("id")
    return (staged.select(*cols).withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") <= k).drop("_rn"))


def observed_kpis(staged: DataFrame, agency: str | None = None) -> DataFrame:
    """Headline live figures: departures, routes, on-time share, mean delay."""
    d = staged
    if agency not in (None, "All"):
        d = d.filter(F.col("agency") == agency)
    g = d.agg(
        F.count(F.lit(1)).alias("departures"),
        F.countDistinct("route_id").alias("routes"),
        F.count(_d()).alias("_known"),
        F.count_if(_d().between(-300, 300)).alias("_ok"),
        F.avg(F.when(_d().between(0, 1800), _d())).alias("_delay"),
    )
    return g.select(
        "departures", "routes",
        F.when(F.col("_known") == 0, F.lit(100.0))
        .otherwise(_pct(F.col("_ok"), F.col("_known"))).alias("on_time_pct"),
        F.round(F.col("_delay") / 60.0, 1).alias("avg_delay_minutes"),
    )


def live_stats(staged: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Statistics over today's loads, or over the last 7 days if today has none.

    Both scopes are aggregated in one pass and the scope is chosen on the
    aggregated row, so nothing is collected.
    """
    end = ntz(as_of)
    lt = F.col("load_timestamp")
    today = F.to_date(lt) == F.to_date(end)
    week = (lt >= minus_days(end, 7)) & (lt <= end)
    known = _d().isNotNull()
    ok = _d().between(-300, 300)

    def scoped(prefix, cond):
        return [
            F.count_if(cond).alias(f"{prefix}_total"),
            F.count_if(cond & F.col("is_real_time")).alias(f"{prefix}_rt"),
            F.avg(F.when(cond, _d())).alias(f"{prefix}_avg"),
            F.count_if(cond & known & ok).alias(f"{prefix}_ok"),
            F.count_if(cond & known).alias(f"{prefix}_known"),
            F.max(F.when(cond, lt)).alias(f"{prefix}_latest"),
        ]

    g = staged.agg(*scoped("t", today), *scoped("w", week))
    use_today = F.col("t_total") > 0

    def pick(name):
        return F.when(use_today, F.col(f"t_{name}")).otherwise(F.col(f"w_{name}"))

    total = pick("total")
    latest = pick("latest")
    minutes = F.timestamp_diff("MICROSECOND", latest, end) / F.lit(60_000_000.0)
    fresh = F.when(latest.isNotNull(), F.greatest(F.lit(0.0), minutes))
    return g.select(
        F.when(use_today, F.lit("today")).otherwise(F.lit("last_7_days")).alias("scope"),
        total.alias("total"),
        _pct(pick("rt"), total).alias("realtime_pct"),
        F.round(pick("avg"), 1).alias("avg_delay_seconds"),
        F.when(total > 0, pick("ok")).alias("on_time"),
        _pct(pick("ok"), pick("known")).alias("on_time_pct"),
        latest.alias("latest_update"),
        fresh.alias("freshness_minutes"),
    )


def stream_freshness(staged: DataFrame, as_of: _dt.datetime, by: str | None = None) -> DataFrame:
    """Total rows, rows in the last hour, latest load and an active flag."""
    end = ntz(as_of)
    lt = F.col("load_timestamp")
    aggs = [
        F.count(F.lit(1)).alias("total"),
        F.count_if((lt >= minus_hours(end, 1)) & (lt <= end)).alias("last_hour"),
        F.max(lt).alias("latest_load"),
    ]
    if by == "city":
        g = staged.groupBy("city").agg(*aggs)
    else:
        g = staged.agg(*aggs).select(F.lit(None).cast("string").alias("city"), "*")
    return g.select("city", "total", "last_hour", "latest_load",
                    (F.col("last_hour") > 0).alias("active"))


def live_hourly_profile(staged: DataFrame) -> DataFrame:
    """Per clock hour: departures, real-time, delayed, whole-percent delayed."""
    hour = F.coalesce(F.hour("load_timestamp"), epoch_hour("actual_departure_time"),
                      epoch_hour("scheduled_departure_time"))
    g = staged.select(hour.alias("hour"), "is_real_time", "delay_seconds") \
        .filter(F.col("hour").isNotNull()).groupBy("hour").agg(
            F.count(F.lit(1)).alias("total"),
            F.count_if(F.col("is_real_time")).alias("realtime"),
            F.count_if(_d() > 0).alias("delayed"))
    return g.select("hour", "total", "realtime", "delayed",
                    F.round(100.0 * F.col("delayed") / F.col("total")).cast("int")
                    .alias("delayed_pct"))


def list_cities(staged: DataFrame) -> DataFrame:
    """Distinct non-empty cities of the live feed."""
    return (staged.select(F.col("city").alias("value"))
            .filter(F.col("value").isNotNull() & (F.col("value") != ""))
            .distinct().select(F.lit("city").alias("column"), "value").orderBy("value"))


def approx_delay_percentiles(staged: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Delay percentiles per route and scheduled day within a rank error.

    ``percentile_approx`` keeps a bounded quantile sketch per group (rank
    error at most ``records / accuracy``) and merges sketches map-side, so a
    hot route-day is never buffered whole.  Returned values are always
    observed delays.
    """
    from transitlake.functions.time import epoch_date
    d = staged.filter(_d().isNotNull() & F.col("scheduled_departure_time").isNotNull())
    g = d.groupBy("route_id", epoch_date("scheduled_departure_time").alias("date")).agg(
        F.count(F.lit(1)).alias("records"),
        F.percentile_approx(_d(), [0.5, 0.9, 0.95], accuracy).alias("_q"),
        F.max(_d()).alias("max_delay"),
    )
    return g.select("route_id", "date", "records",
                    F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90"),
                    F.col("_q")[2].cast("int").alias("p95"),
                    F.col("max_delay").cast("int"))


def approx_stop_reach(staged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct stops and trips per route and scheduled day.

    The sketches merge map-side and only grow with what they count, so many
    small routes and days need little memory.  ``rsd`` is their relative
    standard deviation for large counts; small ones are all but exact.
    """
    from transitlake.functions.time import epoch_date
    size = min(max(math.ceil(2 * math.log2(1.04 / rsd)), 4), 21)
    distinct = lambda c: F.hll_sketch_estimate(F.hll_sketch_agg(F.when(c.isNotNull(), F.xxhash64(c)), size))
    trip = F.when(F.col("trip_search_key") != "", F.col("trip_search_key"))
    d = staged.filter(F.col("scheduled_departure_time").isNotNull())
    return d.groupBy("route_id", epoch_date("scheduled_departure_time").alias("date")).agg(
        F.count(F.lit(1)).alias("departures"), distinct(F.col("stop_id")).alias("stops"), distinct(trip).alias("trips"))

"""Analytics marts over staged live departures.

* ``reliability_metrics`` per route-hour: status counts, delay and headway
  statistics and a composite reliability score;
* ``demand_metrics`` per stop, route and day: departures by time period;
* ``crowding_metrics`` per route-hour: statistics of an occupancy proxy;
* ``revenue_metrics`` per route-day: ridership and revenue estimates;
* ``decision_support`` per route: one ranked recommendation.

Date and hour always come from the *scheduled* epoch, in UTC.  Grouping
keys keep NULLs as their own group.  Every mart is a grouped aggregate that
combines map-side; exact medians buffer one group, which is bounded by a
route-hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.functions.time import epoch_date, epoch_hour
from transitlake.operators.headways import headways as headway_gaps

RELIABILITY_KEYS = ("route_id", "route_short_name", "agency", "date", "hour")


def _ratio(num, den, digits):
    return F.round(F.try_divide(num.cast("double"), den.cast("double")), digits)


def reliability_metrics(staged: DataFrame, lo: int = 60, hi: int = 7200) -> DataFrame:
    """Hourly reliability per route (keys route, short name, agency, date, hour)."""
    d = staged.filter(F.col("scheduled_departure_time").isNotNull()
                      & F.col("route_id").isNotNull())
    rows = d.select(
        "route_id", "route_short_name", "agency",
        epoch_date("scheduled_departure_time").alias("date"),
        epoch_hour("scheduled_departure_time").alias("hour"),
        "delay_seconds", "load_timestamp",
    )
    delay = F.col("delay_seconds")
    g = rows.groupBy(*RELIABILITY_KEYS).agg(
        F.count(F.lit(1)).alias("total_departures"),
        F.count_if(delay <= 0).alias("on_time_departures"),
        F.count_if((delay > 0) & (delay <= 300)).alias("late_departures"),
        F.count_if(delay > 300).alias("very_late_departures"),
        F.avg(delay).alias("_avg_delay"),
        F.median(delay).alias("_median_delay"),
        F.stddev_samp(delay).alias("_sd_delay"),
        F.max("load_timestamp").alias("last_update"),
    )
    gaps = headway_gaps(staged, lo, hi)
    hw = gaps.groupBy("route_id", "date", "hour").agg(
        F.count(F.lit(1)).alias("_hw_count"),
        F.avg("headway_seconds").alias("_hw_avg"),
        F.median("headway_seconds").alias("_hw_median"),
        F.stddev_samp("headway_seconds").alias("_hw_sd"),
    )
    j = g.join(hw, ["route_id", "date", "hour"], "left")
    cv = F.try_divide(F.col("_hw_sd"), F.col("_hw_avg"))
    on_time_share = F.col("on_time_departures") / F.col("total_departures")
    consistency = (F.when(cv.isNull(), 10).when(cv < 0.3, 20).when(cv < 0.5, 15)
                   .when(cv < 0.7, 10).otherwise(5))
    score = F.when(F.col("total_departures") < 3, F.lit(None).cast("double")).otherwise(
        50.0 * on_time_share
        + F.greatest(F.lit(0.0), 30.0 - 3.0 * F.coalesce(F.col("_avg_delay"), F.lit(0.0)) / 60.0)
        + consistency)
    return j.select(
        *RELIABILITY_KEYS,
        F.col("total_departures"),
        F.col("on_time_departures"),
        F.lit(0).cast("long").alias("early_departures"),
        F.col("late_departures"),
        F.col("very_late_departures"),
        F.round(100.0 * on_time_share, 2).alias("on_time_pct"),
        F.round("_avg_delay", 2).alias("avg_delay_seconds"),
        F.round(F.col("_median_delay").cast("double"), 2).alias("median_delay_seconds"),
        F.round("_sd_delay", 2).alias("stddev_delay_seconds"),
        F.coalesce(F.col("_hw_count"), F.lit(0)).cast("long").alias("headway_count"),
        F.round(F.col("_hw_avg") / 60.0, 2).alias("avg_headway_minutes"),
        F.round(F.col("_hw_median") / 60.0, 2).alias("median_headway_minutes"),
        F.round(cv, 4).alias("headway_cv"),
        F.round(score, 2).alias("reliability_score"),
        F.col("last_update"),
    )


def demand_period(hour) -> F.Column:
    h = F.col(hour) if isinstance(hour, str) else hour
    return (F.when(h.between(7, 9), F.lit("AM_PEAK"))
            .when(h.between(10, 15), F.lit("MIDDAY"))
            .when(h.between(16, 19), F.lit("PM_PEAK"))
            .when(h.between(20, 23), F.lit("EVENING"))
            .otherwise(F.lit("OVERNIGHT")))


def demand_intensity(total) -> F.Column:
    t = F.col(total) if isinstance(total, str) else total
    return (F.when(t >= 100, 100).when(t >= 50, 80).when(t >= 20, 60)
            .when(t >= 10, 40).when(t >= 5, 20).otherwise(10)).cast("int")


def demand_metrics(staged: DataFrame) -> DataFrame:
    """Daily departures per stop and route, split into five time periods."""
    d = staged.filter(F.col("stop_id").isNotNull() & F.col("route_id").isNotNull())
    hourly = (d.select("stop_id", "route_id",
                       epoch_date("scheduled_departure_time").alias("date"),
                       epoch_hour("scheduled_departure_time").alias("hour"))
              .groupBy("stop_id", "route_id", "date", "hour")
              .agg(F.count(F.lit(1)).alias("n")))
    period = demand_period("hour")
    n = F.col("n")

    def in_period(name):
        return F.sum(F.when(period == name, n).otherwise(0)).cast("long")

    daily = hourly.groupBy("stop_id", "route_id", "date").agg(
        F.sum(n).cast("long").alias("total_departures"),
        in_period("AM_PEAK").alias("am_peak_departures"),
        in_period("MIDDAY").alias("midday_departures"),
        in_period("PM_PEAK").alias("pm_peak_departures"),
        in_period("EVENING").alias("evening_departures"),
        in_period("OVERNIGHT").alias("overnight_departures"),
        F.round(F.avg(n), 2).alias("avg_hourly_departures"),
        F.max(n).cast("long").alias("max_hourly_departures"),
    )
    return daily.select(
        "*",
        _ratio(100 * (F.col("am_peak_departures") + F.col("pm_peak_departures")),
               F.col("total_departures"), 2).alias("peak_pct"),
        demand_intensity("total_departures").alias("demand_intensity_score"),
    )


def occupancy_hundredths(hour, delay) -> F.Column:
    """Occupancy proxy in hundredths: 75 in 7-9, 80 in 17-19, 85 when over
    five minutes late, else 50 (first match)."""
    return (F.when(hour.between(7, 9), 75).when(hour.between(17, 19), 80)
            .when(delay > 300, 85).otherwise(50))


def crowding_metrics(staged: DataFrame, measured: str | None = None) -> DataFrame:
    """Hourly crowding per route from the occupancy proxy.

    ``measured`` names a column of occupancy ratios that replace the proxy
    wherever they are known.
    """
    d = staged.filter(F.col("scheduled_departure_time").isNotNull())
    rows = d.select(
        "route_id", "agency",
        epoch_date("scheduled_departure_time").alias("date"),
        epoch_hour("scheduled_departure_time").alias("hour"),
        "delay_seconds", "is_real_time", *([measured] if measured else []),
    )
    proxy = occupancy_hundredths(F.col("hour"), F.col("delay_seconds"))
    rows = rows.withColumn("_occ", F.coalesce(100.0 * F.col(measured), proxy) if measured else proxy)
    occ = F.col("_occ")
    g = rows.groupBy("route_id", "agency", "date", "hour").agg(
        F.count(F.lit(1)).alias("total_departures"),
        F.avg(occ).alias("_avg"),
        F.median(occ).alias("_median"),
        F.max(occ).alias("_max"),
        F.count_if(occ >= 90).alias("crowded_departures"),
        F.count_if(occ >= 75).alias("near_capacity_departures"),
        F.count_if(occ <= 25).alias("low_occupancy_departures"),
        F.count_if(F.col("is_real_time")).alias("realtime_departures"),
    )
    total = F.col("total_departures")
    return g.select(
        "route_id", "agency", "date", "hour", "total_departures",
        F.round(F.col("_avg") / 100.0, 4).alias("avg_occupancy_ratio"),
        F.round(F.col("_median") / 100.0, 4).alias("median_occupancy_ratio"),
        F.round(F.col("_max") / 100.0, 4).alias("max_occupancy_ratio"),
        "crowded_departures",
        _ratio(100 * F.col("crowded_departures"), total, 2).alias("crowded_pct"),
        "near_capacity_departures",
        _ratio(100 * F.col("near_capacity_departures"), total, 2).alias("near_capacity_pct"),
        "low_occupancy_departures",
        _ratio(100 * F.col("low_occupancy_departures"), total, 2).alias("low_occupancy_pct"),
        "realtime_departures",
        _ratio(100 * F.col("realtime_departures"), total, 2).alias("realtime_pct"),
        F.round(F.col("_avg"), 2).alias("capacity_utilization_score"),
    )


def revenue_metrics(reliability: DataFrame, riders: int = 25, fare: float = 2.50) -> DataFrame:
    """Daily revenue per route, from the hourly reliability mart.

    Departures of a route-day are the sum of its hourly totals; on-time
    share, delay and score are unweighted means of the hourly rounded
    values.
    """
    g = reliability.groupBy("route_id", "agency", "date").agg(
        F.sum("total_departures").cast("long").alias("departures"),
        F.avg("on_time_pct").alias("_on_time"),
        F.avg("avg_delay_seconds").alias("_delay"),
        F.avg("reliability_score").alias("_score"),
    )
    ridership = (F.col("departures") * F.lit(int(riders))).cast("long")
    revenue = ridership.cast("double") * F.lit(float(fare))
    delay = F.col("_delay")
    on_time = F.col("_on_time")
    after = F.when(delay > 0, revenue * (1.0 - F.least(0.03 * delay / 300.0, F.lit(0.20)))) \
        .otherwise(revenue)
    potential = F.when(on_time < 95, revenue * (1.0 + 0.08 * (95.0 - on_time) / 100.0)) \
        .otherwise(revenue)
    return g.select(
        "route_id", "agency", "date", "departures",
        ridership.alias("ridership"),
        F.round(revenue, 2).alias("estimated_revenue"),
        F.round(on_time, 2).alias("on_time_pct"),
        F.round(delay, 2).alias("avg_delay_seconds"),
        F.round("_score", 2).alias("reliability_score"),
        F.round(after, 2).alias("revenue_after_delays"),
        F.round(potential, 2).alias("potential_revenue"),
        F.round(revenue - after, 2).alias("revenue_loss_delays"),
        F.round(potential - revenue, 2).alias("revenue_opportunity"),
        F.round(F.try_divide(revenue, F.col("departures").cast("double")), 2)
        .alias("revenue_per_departure"),
    )


# Recommendation types with their priority, in ladder order.
RECOMMENDATION_TYPES = (
    ("ADD_BUSES", 95),
    ("IMPROVE_RELIABILITY", 90),
    ("FLEET_REALLOCATION", 85),
    ("REVENUE_RECOVERY", 80),
    ("INCREASE_FREQUENCY", 75),
    ("REDUCE_FREQUENCY", 50),
    ("MONITOR", 30),
)


def decision_support(reliability: DataFrame, demand: DataFrame, crowding: DataFrame,
                     revenue: DataFrame) -> DataFrame:
    """One ranked recommendation per route.

    Each mart is first reduced to one row per route over the route-days the
    reliability mart covers, then the four are joined one-to-one, so rows
    never multiply.
    """
    days = reliability.select("route_id", "date").distinct()
    rel = reliability.groupBy("route_id").agg(
        F.avg("on_time_pct").alias("on_time"),
        F.avg("avg_delay_seconds").alias("delay"),
        F.avg("reliability_score").alias("score"),
        F.avg("avg_headway_minutes").alias("headway"),
    )
    dem = (demand.join(days, ["route_id", "date"], "left_semi")
           .groupBy("route_id").agg(F.avg("demand_intensity_score").alias("intensity")))
    crowd = (crowding.join(days, ["route_id", "date"], "left_semi")
             .groupBy("route_id").agg(F.avg("crowded_pct").alias("crowded"),
                                      F.avg("capacity_utilization_score").alias("utilization")))
    rev = revenue.groupBy("route_id").agg(
        F.sum("estimated_revenue").alias("revenue"),
        F.sum("revenue_loss_delays").alias("loss"),
        F.sum("revenue_opportunity").alias("opportunity"),
    )
    j = rel.join(dem, "route_id", "left").join(crowd, "route_id", "left") \
        .join(rev, "route_id", "left")
    c, u, ot = F.col("crowded"), F.col("utilization"), F.col("on_time")
    dl, sc, it, hwy = F.col("delay"), F.col("score"), F.col("intensity"), F.col("headway")
    revenue_total = F.coalesce(F.col("revenue"), F.lit(0.0))
    loss = F.coalesce(F.col("loss"), F.lit(0.0))
    conds = [
        (c > 20) & (u > 70),
        (ot < 85) & (dl > 180),
        (sc < 70) & (it > 60),
        loss > revenue_total * 0.05,
        (hwy > 15) & (it > 50),
    ]
    rtype = F.when(F.lit(False), F.lit(None))
    prio = F.when(F.lit(False), F.lit(None))
    for cond, (name, p) in zip(conds, RECOMMENDATION_TYPES[:5]):
        rtype = rtype.when(F.coalesce(cond, F.lit(False)), F.lit(name))
        prio = prio.when(F.coalesce(cond, F.lit(False)), F.lit(p))
    rtype = rtype.when(F.coalesce((u < 30) & (it < 30), F.lit(False)),
                       F.lit("REDUCE_FREQUENCY")).otherwise(F.lit("MONITOR"))
    prio = prio.when(F.coalesce(u < 30, F.lit(False)), F.lit(50)).otherwise(F.lit(30))
    impact = (F.when(c > 20, F.round(2 * c))
              .when(ot < 85, F.round(2 * (100 - ot)))
              .when(u < 30, F.round(50 - u))
              .otherwise(F.lit(20)))
    rid = F.coalesce(F.col("route_id"), F.lit("?"))

    def fmt(x, digits=1):
        return F.coalesce(F.format_number(x, digits), F.lit("n/a"))

    description = (
        F.when(rtype == "ADD_BUSES", F.concat(F.lit("Add capacity on route "), rid,
               F.lit(": "), fmt(c), F.lit("% of departures are crowded at "), fmt(u),
               F.lit("% utilization.")))
        .when(rtype == "IMPROVE_RELIABILITY", F.concat(F.lit("Improve reliability on route "), rid,
              F.lit(": "), fmt(ot), F.lit("% on time, mean delay "), fmt(dl / 60.0),
              F.lit(" min.")))
        .when(rtype == "FLEET_REALLOCATION", F.concat(F.lit("Reallocate vehicles to route "), rid,
              F.lit(": demand intensity "), fmt(it), F.lit(" with reliability score "),
              fmt(sc), F.lit(".")))
        .when(rtype == "REVENUE_RECOVERY", F.concat(F.lit("Recover revenue on route "), rid,
              F.lit(": delays cost about $"), fmt(loss, 0), F.lit("; better punctuality could add $"),
              fmt(F.coalesce(F.col("opportunity"), F.lit(0.0)), 0), F.lit(".")))
        .when(rtype == "INCREASE_FREQUENCY", F.concat(F.lit("Run route "), rid,
              F.lit(" more often: mean headway "), fmt(hwy), F.lit(" min under high demand.")))
        .when(rtype == "REDUCE_FREQUENCY", F.concat(F.lit("Route "), rid,
              F.lit(" is underused at "), fmt(u), F.lit("% utilization; consider fewer trips.")))
        .otherwise(F.concat(F.lit("Monitor route "), rid, F.lit(": reliability score "),
                            fmt(sc), F.lit(".")))
    )
    return j.select(
        "route_id",
        F.round(ot, 2).alias("avg_on_time_pct"),
        F.round(dl, 2).alias("avg_delay_seconds"),
        F.round(sc, 2).alias("avg_reliability_score"),
        F.round(hwy, 2).alias("avg_headway_minutes"),
        F.round(it, 2).alias("avg_demand_intensity"),
        F.round(c, 2).alias("avg_crowded_pct"),
        F.round(u, 2).alias("avg_capacity_utilization"),
        F.round(revenue_total, 2).alias("total_revenue"),
        F.round(loss, 2).alias("total_revenue_loss"),
        F.round(F.coalesce(F.col("opportunity"), F.lit(0.0)), 2).alias("total_revenue_opportunity"),
        rtype.alias("recommendation_type"),
        prio.cast("int").alias("priority_score"),
        impact.cast("int").alias("impact_score"),
        description.alias("description"),
    ).orderBy(F.col("priority_score").desc(), F.col("impact_score").desc(), F.col("route_id"))

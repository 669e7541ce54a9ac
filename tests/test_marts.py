"""Hand-computed cases for the live marts and their thresholds."""

from __future__ import annotations

import datetime as _dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from transitlake.operators import live_reports as lr
from transitlake.operators import marts
from transitlake.operators.live import stage_live_departures

from rows import BASE_EPOCH, live_df, live_row


def staged(spark, rows):
    return stage_live_departures(live_df(spark, rows))


def test_delay_classes_at_thresholds(spark):
    delays = [None, -301, -300, -61, -60, 0, 1, 300, 301, 600, 601, 1800, 1801]
    rows = [live_row(f"e{i}", BASE_EPOCH + i, d) for i, d in enumerate(delays)]
    got = {r["delay_seconds"]: r for r in lr.classify_delays(staged(spark, rows)).collect()}
    assert got[-61]["staging_class"] == "EARLY"
    assert got[-60]["staging_class"] == "ON_TIME"
    assert got[300]["staging_class"] == "ON_TIME"
    assert got[301]["staging_class"] == "LATE"
    assert got[600]["staging_class"] == "LATE"
    assert got[601]["staging_class"] == "VERY_LATE"
    assert got[None]["staging_class"] == "UNKNOWN"
    assert got[0]["mart_class"] == "ON_TIME" and got[1]["mart_class"] == "LATE"
    assert got[300]["mart_class"] == "LATE" and got[301]["mart_class"] == "VERY_LATE"
    assert got[-300]["within_tolerance"] is True and got[-301]["within_tolerance"] is False
    assert got[None]["within_tolerance"] is None
    assert got[0]["severity"] == "On-Time/Early"
    assert got[1]["severity"] == "Minor (0-5min)"
    assert got[600]["severity"] == "Major (5-10min)"
    assert got[601]["severity"] == "Severe (>10min)"
    assert got[None]["severity"] == "No Delay Data"


def test_severity_distribution_is_zero_filled(spark):
    rows = [live_row("a", BASE_EPOCH, 0), live_row("b", BASE_EPOCH + 1, 0)]
    got = dict(lr.delay_severity_distribution(staged(spark, rows)).collect())
    assert len(got) == 5 and got["On-Time/Early"] == 2 and got["Severe (>10min)"] == 0


def test_reliability_hand_case(spark):
    rows = [live_row(f"e{i}", BASE_EPOCH + 600 * i, d) for i, d in enumerate([0, 60, 120])]
    r = marts.reliability_metrics(staged(spark, rows)).collect()
    assert len(r) == 1
    r = r[0]
    assert r["total_departures"] == 3 and r["on_time_departures"] == 1
    assert r["on_time_pct"] == pytest.approx(33.33)
    assert r["avg_headway_minutes"] == pytest.approx(11.0)
    assert r["headway_cv"] == pytest.approx(0.0)
    assert r["reliability_score"] == pytest.approx(63.67)
    assert r["early_departures"] == 0


def test_reliability_score_can_exceed_100_and_needs_three(spark):
    rows = [live_row(f"e{i}", BASE_EPOCH + 600 * i, -120) for i in range(3)]
    r = marts.reliability_metrics(staged(spark, rows)).collect()[0]
    assert r["reliability_score"] == pytest.approx(106.0)
    two = marts.reliability_metrics(staged(spark, rows[:2])).collect()[0]
    assert two["reliability_score"] is None
    assert two["headway_cv"] is None  # a single gap has no deviation


def brute_force_headways(df, lo=60, hi=7200):
    w = Window.partitionBy("stop_id", "route_id").orderBy("actual_departure_time", "id")
    g = df.filter(F.col("route_id").isNotNull() & F.col("stop_id").isNotNull()
                  & F.col("actual_departure_time").isNotNull()) \
        .withColumn("h", F.col("actual_departure_time") - F.lag("actual_departure_time").over(w))
    return {(r["id"], r["h"]) for r in g.filter(F.col("h").between(lo, hi)).collect()}


def test_demand_periods_and_intensity(spark):
    hours = [6, 7, 9, 10, 15, 16, 17, 19, 20]
    day = 1772409600
    rows = [live_row(f"d{i}", day + h * 3600 + i, 0) for i, h in enumerate(hours)]
    r = marts.demand_metrics(staged(spark, rows)).collect()[0]
    assert r["total_departures"] == 9
    assert (r["am_peak_departures"], r["midday_departures"], r["pm_peak_departures"],
            r["evening_departures"], r["overnight_departures"]) == (2, 2, 3, 1, 1)
    assert r["peak_pct"] == pytest.approx(55.56)
    assert r["demand_intensity_score"] == 20
    assert r["max_hourly_departures"] == 1


def test_crowding_proxy(spark):
    day = 1772409600
    rows = [live_row("c1", day + 8 * 3600, 0), live_row("c2", day + 8 * 3600 + 60, 400),
            live_row("c3", day + 12 * 3600, 400), live_row("c4", day + 12 * 3600 + 5, 0)]
    got = {(r["hour"]): r for r in marts.crowding_metrics(staged(spark, rows)).collect()}
    assert got[8]["avg_occupancy_ratio"] == pytest.approx(0.75)
    assert got[12]["avg_occupancy_ratio"] == pytest.approx(0.675)
    assert got[12]["median_occupancy_ratio"] == pytest.approx(0.675)
    assert got[12]["near_capacity_departures"] == 1 and got[12]["crowded_departures"] == 0


def test_revenue_hand_case(spark):
    rel = spark.createDataFrame(
        [("R1", "A", _dt.date(2026, 3, 2), 10, 70.0, 600.0, 50.0)],
        "route_id string, agency string, date date, total_departures bigint, on_time_pct double, "
        "avg_delay_seconds double, reliability_score double")
    r = marts.revenue_metrics(rel).collect()[0]
    assert r["estimated_revenue"] == pytest.approx(625.0)
    assert r["revenue_loss_delays"] == pytest.approx(37.5)
    assert r["revenue_opportunity"] == pytest.approx(12.5)
    capped = marts.revenue_metrics(rel.withColumn("avg_delay_seconds", F.lit(5000.0))).collect()[0]
    assert capped["revenue_loss_delays"] == pytest.approx(125.0)


def _mart_row(route, **kw):
    base = dict(on_time=95.0, delay=10.0, score=90.0, headway=5.0, intensity=40.0, crowded=0.0,
                util=50.0, revenue=100.0, loss=0.0, opp=0.0)
    base.update(kw)
    return (route, base)


@pytest.mark.parametrize("kw,expected,priority", [
    (dict(crowded=25.0, util=80.0), "ADD_BUSES", 95),
    (dict(on_time=80.0, delay=200.0), "IMPROVE_RELIABILITY", 90),
    (dict(score=60.0, intensity=70.0), "FLEET_REALLOCATION", 85),
    (dict(loss=6.0), "REVENUE_RECOVERY", 80),
    (dict(headway=20.0, intensity=60.0), "INCREASE_FREQUENCY", 75),
    (dict(util=20.0, intensity=20.0), "REDUCE_FREQUENCY", 50),
    (dict(util=20.0, intensity=40.0), "MONITOR", 50),
    (dict(), "MONITOR", 30),
])
def test_decision_ladder(spark, kw, expected, priority):
    route, v = _mart_row("R1", **kw)
    day = _dt.date(2026, 3, 2)
    rel = spark.createDataFrame(
        [(route, day, v["on_time"], v["delay"], v["score"], v["headway"])],
        "route_id string, date date, on_time_pct double, avg_delay_seconds double, "
        "reliability_score double, avg_headway_minutes double")
    dem = spark.createDataFrame([(route, day, int(v["intensity"]))],
                                "route_id string, date date, demand_intensity_score int")
    crowd = spark.createDataFrame([(route, day, v["crowded"], v["util"])],
                                  "route_id string, date date, crowded_pct double, "
                                  "capacity_utilization_score double")
    rev = spark.createDataFrame([(route, v["revenue"], v["loss"], v["opp"])],
                                "route_id string, estimated_revenue double, "
                                "revenue_loss_delays double, revenue_opportunity double")
    r = marts.decision_support(rel, dem, crowd, rev).collect()[0]
    assert (r["recommendation_type"], r["priority_score"]) == (expected, priority)
    assert r["description"]


def test_decision_support_does_not_multiply_revenue(spark):
    # Several hours and stops on one day must not inflate the route's revenue.
    day = 1772409600
    rows = [live_row(f"m{i}", day + (i % 5) * 3600 + i, 0, stop=f"S{i % 3}") for i in range(30)]
    st = staged(spark, rows)
    rel = marts.reliability_metrics(st)
    rev = marts.revenue_metrics(rel)
    ds = marts.decision_support(rel, marts.demand_metrics(st), marts.crowding_metrics(st), rev)
    assert ds.collect()[0]["total_revenue"] == pytest.approx(30 * 25 * 2.5)

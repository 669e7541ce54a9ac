"""The daily operations report: local days, equality with the marts, and the shared filter."""

from __future__ import annotations

import datetime as _dt

from transitlake.operators import marts
from transitlake.operators.live import stage_live_departures
from transitlake.operators.operations_report import in_local_time, operations_report
from transitlake.operators.scope import in_scope
from transitlake.plans import jobs
from transitlake.sources.tables import read_table

from rows import live_df, live_row


def epoch(*at):
    return int(_dt.datetime(*at, tzinfo=_dt.timezone.utc).timestamp())


def test_days_and_hours_are_local_across_the_clock_change(spark):
    # In Los Angeles clocks jump from 2:00 to 3:00 on 2026-03-08 (10:00 UTC).
    rows = [live_row("a", epoch(2026, 3, 8, 7, 59), 0), live_row("b", epoch(2026, 3, 8, 9, 59), 0),
            live_row("c", epoch(2026, 3, 8, 10, 0), 0), live_row("d", epoch(2026, 3, 9, 6, 59), 0), live_row("e", None, 0)]
    local = in_local_time(stage_live_departures(live_df(spark, rows)), "America/Los_Angeles")
    crowding = marts.crowding_metrics(local).select("date", "hour").collect()
    assert sorted((r.date.day, r.hour) for r in crowding) == [(7, 23), (8, 1), (8, 3), (8, 23)]


def test_capacity_and_busiest_stop_by_hand(spark):
    day = epoch(2026, 3, 10, 8)
    rows = [live_row("a", day, 0, stop="s2", agency=None), live_row("b", day + 60, 0, stop="s1", agency=None),
            live_row("c", day + 18000, 0, stop="s2", agency="X"), live_row("d", day + 18060, 0, stop="s1", agency="X")]
    staged = stage_live_departures(live_df(spark, rows))
    reliability = marts.reliability_metrics(staged)
    got = operations_report(marts.revenue_metrics(reliability), marts.crowding_metrics(staged), marts.demand_metrics(staged)).collect()
    # The proxy takes 75 % between 7 and 9 and 50 % at midday; both stops have two departures, so the smaller id wins.
    assert {(r.agency, r.departures, r.capacity_utilization, r.busiest_stop_id) for r in got} == {(None, 2, 75.0, "s1"), ("X", 2, 50.0, "s1")}


def test_utc_report_equals_the_marts_and_filters_change_no_value(spark, odd, scratch):
    report = jobs.local_operations_report(spark, odd, scratch, tz="UTC")
    revenue = marts.revenue_metrics(marts.reliability_metrics(stage_live_departures(read_table(spark, odd, "live_departures"))))
    columns = ["route_id", "agency", "date", "departures", "on_time_pct", "avg_delay_seconds", "reliability_score", "estimated_revenue"]
    by_key = lambda frame: {tuple(r)[:3]: tuple(r)[3:] for r in frame.select(*columns).collect()}
    got, expected = by_key(report), by_key(revenue)
    assert got.keys() == expected.keys()
    for key, values in expected.items():  # means may round differently, as their order of summing varies
        assert [v is None for v in got[key]] == [v is None for v in values]
        assert all(abs(a - b) < 0.011 for a, b in zip(got[key], values) if b is not None), key
    day = _dt.date(2026, 3, 10)
    some = sorted(map(str, in_scope(report, agency="BART", since=day, until=day).collect()))
    assert some and some == sorted(str(r) for r in report.collect() if r.agency == "BART" and r.date == day)
    assert in_scope(report, agency="All").count() == report.count()

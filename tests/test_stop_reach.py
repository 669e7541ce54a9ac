"""Approximate numbers of stops and trips per route and day."""

from __future__ import annotations

from transitlake.operators.live import stage_live_departures
from transitlake.operators.live_reports import approx_stop_reach

from rows import BASE_EPOCH, live_df, live_row


def test_small_counts_are_exact(spark):
    rows = [live_row(f"{route}-{i}", BASE_EPOCH, 0, route=f"r{route}", stop=f"s{i % 90}", trip=f"{route}t{i % 700}") for route in range(12) for i in range(900)]
    rows += [live_row("a", BASE_EPOCH, 0, route="few", stop="", trip=""), live_row("b", BASE_EPOCH, 0, route="few", stop="s", trip=None),
             live_row("c", BASE_EPOCH, 0, route="none", stop=None, trip=None)]
    got = {r.route_id: (r.departures, r.stops, r.trips) for r in approx_stop_reach(stage_live_departures(live_df(spark, rows))).collect()}
    assert got == {f"r{route}": (900, 90, 700) for route in range(12)} | {"few": (2, 2, 0), "none": (1, 0, 0)}

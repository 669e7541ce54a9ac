"""Delays during alerts against a plain search over all departures."""

from __future__ import annotations

import datetime as _dt
import random

from transitlake.operators.alert_impact import alert_impact

START = _dt.datetime(2026, 3, 10)
EPOCH = _dt.datetime(1970, 1, 1)
ALERTS = "route_id string, title string, created_at timestamp_ntz, fetch_timestamp timestamp_ntz"
DEPARTURES = "route_id string, scheduled_departure_time long, delay_seconds int"


def test_equals_a_plain_search(spark):
    choose = random.Random(8)
    at = lambda seconds: START + _dt.timedelta(seconds=seconds)
    alerts = []
    for i in range(40):
        created = at(choose.randrange(0, 200_000))
        for _ in range(3):
            seen = created + _dt.timedelta(seconds=choose.choice([0, 5, 3599, 3600, 20_000, 90_000]), microseconds=choose.choice([0, 700_000]))
            alerts.append((f"r{i % 4}", choose.choice([None, "Works"]), created, seen))
    alerts += [("r1", "gone", at(50), at(40)), (None, "no route", at(0), at(9)), ("r1", "no start", None, at(9)), ("none", "quiet", at(0), at(9))]
    base = int((START - EPOCH).total_seconds())
    departures = [(f"r{choose.randrange(4)}", base + choose.randrange(-700_000, 300_000), choose.choice([None, *range(-60, 600, 7)])) for _ in range(4000)]
    departures += [(r, int((c - EPOCH).total_seconds()), 33) for r, _, c, _ in alerts if r and c]  # on the first second
    departures += [("r1", None, 5), ("r1", 0, 5)]

    last = {}
    for route, title, created, seen in alerts:
        if route and created:
            last[route, title, created] = max(seen, last.get((route, title, created), seen))
    expected = {}
    for (route, title, created), seen in last.items():
        if seen < created:
            continue
        row = [seen]
        for back in (0, 7 * 86400):
            first, end = ((t - EPOCH).total_seconds() - back for t in (created, seen))
            delays = [d for r, s, d in departures if r == route and s is not None and d is not None and first <= s <= end]
            row += [len(delays), sum(delays) / len(delays) if delays else None]
        row.append(None if row[2] is None or row[4] is None else row[2] - row[4])
        expected[route, title, created] = tuple(row)
    got = alert_impact(spark.createDataFrame(alerts, ALERTS), spark.createDataFrame(departures, DEPARTURES)).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == expected and len(got) == len(expected)


def test_long_alerts_are_not_spread_over_their_hours(spark):
    at = lambda days: START + _dt.timedelta(days=days)
    alerts = [("r", f"a{i}", at(-20_000), at(20_000 + i)) for i in range(50)]
    base = int((START - EPOCH).total_seconds())
    found = alert_impact(spark.createDataFrame(alerts, ALERTS), spark.createDataFrame([("r", base, 60), ("r", base + 1, 120)], DEPARTURES))
    assert {(r.departures, r.avg_delay_seconds, r.usual_departures) for r in found.collect()} == {(2, 90.0, 2)}
    assert "sequence(" not in found._jdf.queryExecution().optimizedPlan().toString()

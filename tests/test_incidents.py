"""The incident log: any order, split or replay of messages gives the batch result."""

from __future__ import annotations

import datetime as _dt
import random

from transitlake.operators.live import stage_live_departures
from transitlake.plans import jobs
from transitlake.sources.tables import read_table
from transitlake.streaming.incidents import read_incidents, refresh_incidents

from rows import live_df, live_row

NOON = 1773144000  # 2026-03-10 12:00 UTC
MIDNIGHT = NOON + 12 * 3600


def by_hand(rows):
    """Incidents of landed rows, worked out in plain Python."""
    latest = {}
    for r in rows:
        version = (r[14], r[1], r[10])
        if r[0] not in latest or version > latest[r[0]][0]:
            latest[r[0]] = version, r
    late = sorted(((r[4], r[10], r[2], r[13]) for _, r in latest.values() if r[4] is not None and r[10] > 0 and (r[13] or 0) > 300),
                  key=lambda r: r[:2])
    found = []
    for route, time, stop, delay in late:
        if not found or found[-1][0] != route or time - found[-1][1][-1] > 900:
            found.append((route, [], set(), []))
        found[-1][1].append(time)
        found[-1][2].add(stop)
        found[-1][3].append(delay)
    return sorted((route, t[0], t[-1], len(t), len(stops - {None}), round(sum(d) / len(d), 6), max(d)) for route, t, stops, d in found)


def stored(spark, root):
    return sorted((*tuple(r)[:5], round(r.mean_delay_seconds, 6), r.max_delay_seconds) for r in read_incidents(spark, root).collect())


def message(id, leaves, delay, version=0, **more):
    return live_row(id, leaves - delay, delay, consumed=_dt.datetime(2026, 3, 10, 8) + _dt.timedelta(minutes=version), **more)


def test_late_messages_join_and_corrections_split_or_remove(spark, scratch):
    first = [message("a", MIDNIGHT - 600, 400), message("b", MIDNIGHT + 600, 500, stop="BART:2"), message("c", NOON, 400)]
    refresh_incidents(spark, live_df(spark, first), scratch, 0)
    assert stored(spark, scratch) == by_hand(first) and len(by_hand(first)) == 3
    between = [message("d", MIDNIGHT, 301, stop=None), message("e", MIDNIGHT + 1500, 900)]
    refresh_incidents(spark, live_df(spark, between), scratch, 1)
    assert len(stored(spark, scratch)) == 2 and stored(spark, scratch) == by_hand(first + between)
    corrected = [message("d", MIDNIGHT, 0, version=5), message("c", NOON + 86400 * 2, 300, version=5)]  # c moves to another day
    refresh_incidents(spark, live_df(spark, corrected), scratch, 2)
    refresh_incidents(spark, live_df(spark, corrected + first), scratch, 2)  # replayed, with older versions
    assert stored(spark, scratch) == by_hand(first + between + corrected) and len(stored(spark, scratch)) == 2


def test_random_batches_equal_one_run(spark, scratch):
    choose = random.Random(4)
    rows = [message(f"i{choose.randrange(150)}", NOON + choose.randrange(0, 100_000), choose.choice([0, 200, 301, 700]), version=v,
                    route=choose.choice(["r1", "r1", "r2", None]), stop=choose.choice(["s1", "s2", None])) for v in range(300)]
    expected = by_hand(rows)
    choose.shuffle(rows)
    for number in range(3):
        refresh_incidents(spark, live_df(spark, rows[number::3]), scratch, number)
    assert stored(spark, scratch) == expected and len(expected) > 20


def test_stream_over_the_odd_tables(spark, odd, scratch):
    got = jobs.delay_incidents_job(spark, odd, scratch)
    staged = stage_live_departures(read_table(spark, odd, "live_departures"))
    rows = [(r.id, "", r.stop_id, None, r.route_id, *[None] * 5, r.actual_departure_time or 0, None, None, r.delay_seconds, 0) for r in staged.collect()]
    assert sorted((*tuple(r)[:5], round(r.mean_delay_seconds, 6), r.max_delay_seconds) for r in got.collect()) == by_hand(rows)

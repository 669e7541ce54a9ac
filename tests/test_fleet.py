"""Fleet requirements against a plain replay of each day."""

from __future__ import annotations

import datetime as _dt
import random
from collections import Counter, defaultdict

from transitlake.operators.fleet import fleet_requirement

STOP_TIMES = "agency string, trip_id string, stop_id string, stop_sequence int, arrival_time string, departure_time string"
TRIPS = "agency string, trip_id string, service_id string"
DATES = "agency string, service_id string, service_date date"
DAY = _dt.date(2026, 3, 2)


def test_equals_a_replay_of_each_day(spark):
    choose = random.Random(7)
    clock = lambda minutes: f"{minutes // 60}:{minutes % 60:02d}"
    trips, times, runs = [], [], []
    for i in range(150):
        agency, start, end = choose.choice("XY"), choose.randrange(300, 1500), choose.randrange(5, 90)
        a, b = choose.choice("abcd"), choose.choice("abcd")
        trips.append((agency, f"t{i}", choose.choice(["wk", "su", "extra"])))
        times += [(agency, f"t{i}", a, 1, None, clock(start)), (agency, f"t{i}", "mid", 2, "junk", clock(start + 1)),
                  (agency, f"t{i}", b, 3, clock(start + end), clock(start + end + 1))]
        runs.append((*trips[-1], start, a, start + end, b))
    days = {DAY: ["wk"], DAY + _dt.timedelta(1): ["wk", "extra"], DAY + _dt.timedelta(2): ["su"], DAY + _dt.timedelta(3): ["wk"]}
    dates = [(agency, service, day) for agency in "XY" for day, services in days.items() for service in services]

    expected = {}
    for agency in "XY":
        for day, services in days.items():
            standing, before, counts = Counter(), Counter(), defaultdict(lambda: [0, 0])
            events = [e for owner, _, service, t, a, u, b in runs if owner == agency and service in services for e in ((t, 1, a), (u, 0, b))]
            for _, leaves, stop in sorted(events):  # arrivals of a minute come first
                counts[stop][1 - leaves] += 1
                if leaves and not standing[stop]:
                    before[stop] += 1
                else:
                    standing[stop] += -1 if leaves else 1
            expected |= {(agency, day, stop): (*n, before[stop], standing[stop]) for stop, n in counts.items()}
    got = fleet_requirement(spark.createDataFrame(times, STOP_TIMES), spark.createDataFrame(trips, TRIPS), spark.createDataFrame(dates, DATES)).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == expected and len(got) == len(expected)


def test_ties_and_trips_that_go_nowhere(spark):
    times = [("X", "loop", "a", 2, "8:00", "8:00"), ("X", "loop", "b", 1, "8:00", "8:00"), ("X", "loop", "c", 3, "9:00", "xx"),
             ("X", "loop", "d", 4, "9:00", "9:00"), ("X", "loop", "e", 5, "9:00", "9:00"), ("X", "still", "a", 1, "8:00", "8:00")]
    got = fleet_requirement(spark.createDataFrame(times, STOP_TIMES), spark.createDataFrame([("X", "loop", "wk"), ("X", "still", "wk")], TRIPS),
                            spark.createDataFrame([("X", "wk", DAY)], DATES)).collect()
    assert sorted(tuple(r)[2:] for r in got) == [("b", 1, 0, 1, 0), ("e", 0, 1, 0, 1)]

"""Earliest arrivals and interchanges against plain searches over small tables."""

from __future__ import annotations

import datetime as _dt
import math
import random

from transitlake.operators.interchanges import nearest_interchanges
from transitlake.operators.journeys import calls_on, earliest_arrivals

CALLS = "trip_id string, stop_sequence int, stop_id string, arrives long, departs long"


def search(calls, origin, start):
    """Arrival times by number of boardings, trying every ride of every trip."""
    trips = {}
    for trip, sequence, stop, arrives, departs in calls:
        trips.setdefault(trip, []).append((sequence, stop, arrives, departs))
    best = {origin: (start, 0)}
    times = {origin: start}
    for boardings in range(1, 50):
        later = dict(times)
        for trip in trips.values():
            for i, a, _, departs in trip:
                for j, b, arrives, _ in trip:
                    if a in times and departs >= times[a] and j > i and arrives >= departs and arrives < later.get(b, math.inf):
                        later[b] = arrives
        for stop, time in later.items():
            if time < times.get(stop, math.inf):
                best[stop] = (time, boardings)
        if later == times:
            return best
        times = later


def test_equals_a_plain_search_with_many_changes(spark, scratch):
    choose = random.Random(5)
    calls = []
    for trip in range(120):
        time, first = choose.randrange(0, 4000), choose.randrange(30)
        for n in range(choose.randrange(2, 5)):
            time += choose.randrange(-20, 120)
            calls.append((f"t{trip}", n * 5, f"s{(first + n * choose.choice([1, 1, 2])) % 40}", time, time + choose.randrange(0, 30)))
    expected = search(calls, "s0", 100)
    assert max(b for _, b in expected.values()) >= 4 and len(expected) > 20
    got = earliest_arrivals(spark.createDataFrame(calls, CALLS), "X", "s0", 100, scratch).collect()
    assert {r.stop_id: (r.arrival_seconds, r.boardings) for r in got} == expected


def test_an_equally_early_journey_with_fewer_boardings_counts(spark, scratch):
    # Changing at B reaches C sooner, but the last trip leaves C late enough for the direct one as well.
    calls = [("direct", 1, "A", 0, 10), ("direct", 2, "C", 50, 50), ("p", 1, "A", 0, 10), ("p", 2, "B", 20, 20),
             ("q", 1, "B", 20, 20), ("q", 2, "C", 30, 30), ("r", 1, "C", 60, 60), ("r", 2, "D", 70, 70)]
    got = earliest_arrivals(spark.createDataFrame(calls, CALLS), "X", "A", 0, scratch).collect()
    assert {r.stop_id: (r.arrival_seconds, r.boardings) for r in got} == {"A": (0, 0), "B": (20, 1), "C": (30, 2), "D": (70, 2)}


def test_calls_of_running_trips_only(spark):
    day = _dt.date(2026, 3, 11)
    times = spark.createDataFrame([("X", "t1", "a", 1, None, " 8:00 "), ("X", "t1", "b", 2, "xx:15", "25:00:30"), ("X", "t1", "c", 3, "8:10", None),
                                   ("X", "t2", "a", 1, "8:00", "8:00"), ("Y", "t1", "a", 1, "8:00", "8:00")],
                                  "agency string, trip_id string, stop_id string, stop_sequence int, arrival_time string, departure_time string")
    trips = spark.createDataFrame([("X", "t1", "wk"), ("X", "t2", "su"), ("Y", "t1", "wk")], "agency string, trip_id string, service_id string")
    dates = spark.createDataFrame([("X", "wk", day), ("Y", "wk", day)], "agency string, service_id string, service_date date")
    got = sorted(tuple(r) for r in calls_on(times, trips, dates, "X", day).collect())
    assert got == [("t1", 1, "a", 28800, 28800), ("t1", 2, "b", 90030, 90030)]


STOPS = "agency string, stop_id string, stop_name string, stop_lat double, stop_lon double"


def haversine(a, b):
    p, q = math.radians(a[3]), math.radians(b[3])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[4] - a[4]) / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1, math.sqrt(h)))


def test_interchanges_equal_all_pairs(spark, scratch):
    choose = random.Random(2)
    centres = [(37.3, -121.9), (37.8, -122.3), (-37.0, 179.99), (89.9, 10.0), (0.1, 0.0)]
    stops = []
    for i in range(500):
        lat, lon = centres[i % 5]
        agency = "one" if i % 5 == 1 else choose.choice(["one", "two", "three"])  # one centre has a single agency
        lon = (lon + choose.gauss(0, 0.02) + 180) % 360 - 180
        stops.append((agency, f"s{i}", f"Stop {i}", min(90.0, lat + choose.gauss(0, 0.02)), lon))
    stops += [("two", "same2", None, 37.3, -121.9), ("one", "same1", None, 37.3, -121.9), ("three", "same3", None, 37.3, -121.9)]
    odd = [("two", "n1", None, None, 1.0), ("two", "n2", None, 0.0, 0.0), ("two", "n3", None, 95.0, 1.0)]
    got = {(r.agency, r.stop_id): r for r in nearest_interchanges(spark.createDataFrame(stops + odd, STOPS), scratch).collect()}
    assert len(got) == len(stops)
    for a in stops:
        distance, agency, stop = min((round(haversine(a, b), 5), b[0], b[1]) for b in stops if b[0] != a[0])
        found = got[a[0], a[1]]
        assert (found.other_agency, found.other_stop_id) == (agency, stop)
        assert abs(found.metres - distance) < 0.01


def test_a_single_agency_has_no_interchange(spark, scratch):
    got = nearest_interchanges(spark.createDataFrame([("one", "a", "A", 1.0, 2.0)], STOPS), scratch).collect()
    assert [tuple(r) for r in got] == [("one", "a", "A", None, None, None, None)]

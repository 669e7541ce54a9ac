"""Forecast recovery of known series, and planted data-quality faults."""

from __future__ import annotations

import datetime as _dt

import pytest
from transitlake.operators import quality as qc

AS_OF = _dt.datetime(2026, 3, 30)


def _series(spark, values, start=_dt.date(2026, 3, 1), key="R1"):
    rows = [(key, start + _dt.timedelta(days=i), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "series string, date date, value double")


def test_planted_faults_are_reported(spark):
    stops = spark.createDataFrame(
        [("BART", "1", 95.0, 0.0), ("XYZ", None, 10.0, 200.0), ("VTA", "3", None, None)],
        "agency string, stop_id string, stop_lat double, stop_lon double")
    got = {(r["column_name"], r["check_name"]): r["failures"] for r in qc.check_columns(
        stops, "stops", [("stop_id", "not_null", None), ("stop_lat", "range", (-90, 90)),
                         ("stop_lon", "range", (-180, 180)),
                         ("agency", "accepted", ("BART", "VTA"))]).collect()}
    assert got == {("stop_id", "not_null"): 1, ("stop_lat", "range"): 1,
                   ("stop_lon", "range"): 1, ("agency", "accepted"): 1}


def test_orphans_and_duplicates(spark):
    routes = spark.createDataFrame([("A", "1"), ("B", "1")], "agency string, route_id string")
    trips = spark.createDataFrame([("A", "t1", "1"), ("A", "t2", "9"), ("B", "t1", None)],
                                  "agency string, trip_id string, route_id string")
    st = spark.createDataFrame([("A", "t1", "s1", 1), ("A", "tX", "s1", 2), ("A", "t1", "sX", 3)],
                               "agency string, trip_id string, stop_id string, stop_sequence int")
    stops = spark.createDataFrame([("A", "s1")], "agency string, stop_id string")
    refs = {(r["check"], r["child_key"]) for r in qc.check_references(routes, trips, st, stops).collect()}
    assert refs == {("trip_route", "t2"), ("stop_time_trip", "tX|s1|2"), ("stop_time_stop", "t1|sX|3")}
    dup = {(r["table_name"], r["key_name"], r["key_value"]) for r in qc.check_unique(routes, trips).collect()}
    assert dup == {("routes", "route_id", "1"), ("trips", "trip_id", "t1")}


def _brute_force_forecast(points, as_of_date, horizon=7, z=1.96):
    """Least squares, weekday mean residuals and residual spread, point by point."""
    pts = [(d, v) for d, v in points if v is not None]
    if len(pts) < 3:
        return {}
    d0 = min(d for d, _ in pts)
    ts = [(d - d0).days for d, _ in pts]
    ys = [v for _, v in pts]
    n = len(pts)
    tm, ym = sum(ts) / n, sum(ys) / n
    stt = sum((t - tm) ** 2 for t in ts)
    b = sum((t - tm) * (y - ym) for t, y in zip(ts, ys)) / stt if stt > 0 else 0.0
    a = ym - b * tm
    res = {}
    for (d, _), t, y in zip(pts, ts, ys):
        res.setdefault(d.isoweekday() % 7, []).append(y - a - b * t)
    effect = {wd: sum(r) / len(r) for wd, r in res.items()}
    rest = [y - a - b * t - effect[d.isoweekday() % 7] for (d, _), t, y in zip(pts, ts, ys)]
    sd = 0.0 if n <= 2 else (sum(r * r for r in rest) / (n - 1)) ** 0.5
    out = {}
    for i in range(horizon):
        f = as_of_date + _dt.timedelta(days=i)
        p = a + b * (f - d0).days + effect.get(f.isoweekday() % 7, 0.0)
        out[f] = (p, p - z * sd, p + z * sd)
    return out

"""Snapshot envelopes, flattening and landing."""

from __future__ import annotations

import json

from transitlake.operators import snapshots as snap
from transitlake.sources.snapshots import land_snapshots, quarantined_snapshots

FILES_DDL = "source_file string, body string, modified_at timestamp_ntz"


def _entry(stop_id):
    return {
        "stop": {"global_stop_id": stop_id, "stop_name": "Café Row"},
        "departures": {"route_departures": [{
            "global_route_id": "BART:50000", "route_short_name": "", "route_long_name": None,
            "mode": "Bus",
            "fares": [{"price_min": {"value": 1.5, "currency_code": "USD"},
                       "price_max": {"value": 3.0, "currency_code": "USD"}}],
            "alerts": [{"title": "Delay", "effect": "significant_delays", "created_at": 1772400000},
                       {"title": "", "description": ""}],
            "itineraries": [{"direction_id": 0, "schedule_items": [
                {"departure_time": 1772438460, "scheduled_departure_time": 1772438400,
                 "is_real_time": True, "trip_search_key": "", "rt_trip_id": "rt9"},
                {"arrival_time": 1772439000, "scheduled_arrival_time": 1772438900,
                 "departure_time": None, "scheduled_departure_time": 1772438950},
            ]}],
        }]},
    }


def _files(spark):
    ts = "2026-03-02T08:00:00"
    e = _entry("BART:1")
    blank = _entry("")
    docs = {
        "single": {"timestamp": ts, **e},
        "map": {"timestamp": ts, "departures": {"BART:1": e, "x": blank}},
        "list": {"timestamp": ts, "departures": [e, blank]},
        "bare": [e],
    }
    rows = [(f"feeds_api/departures/year=2026/{k}.json", json.dumps(v, ensure_ascii=k != "bare"),
             None) for k, v in docs.items()]
    # Deliberately truncated JSON, made up for the test.
    rows.append(("feeds_api/departures/year=2026/broken.json", '{"timestamp": "2026-03', None))
    rows.append(("feeds_api/stops/year=2026/stops_x.json", json.dumps({
        "location": {"name": "Downtown", "lat": 1.0, "lon": 2.0}, "timestamp": ts,
        "stops": [{"global_stop_id": "VTA:7", "agencies": [{"name": "Valley Transit VTA"}],
                   "route_type": 3, "location_type": None},
                  {"global_stop_id": "MUNI:1"}]}), None))
    return spark.createDataFrame(rows, FILES_DDL)


def test_four_envelopes_give_the_same_entries(spark):
    n = snap.normalize_snapshots(_files(spark)).collect()
    assert len(n) == 4
    assert {r["global_stop_id"] for r in n} == {"BART:1"}
    assert all(r["route_count"] == 1 for r in n)


def test_departure_events_fallbacks(spark):
    ev = snap.departure_events(_files(spark)).collect()
    assert len(ev) == 8
    first = [r for r in ev if r["departure_time"] == 1772438460][0]
    assert first["route_short_name"] == "BART:50000" and first["route_long_name"] == "BART:50000"
    assert first["trip_search_key"] == "rt9" and first["delay_seconds"] == 60
    assert first["agency"] == "BART" and first["city"] == "San Francisco Bay Area"
    second = [r for r in ev if r["departure_time"] is None][0]
    assert second["delay_seconds"] is None and second["is_real_time"] is False
    assert second["trip_search_key"] == "BART:1_BART:50000_0_1772438950"


def test_flatten_departures_status_and_key(spark):
    fl = snap.flatten_departures(_files(spark)).collect()
    assert len(fl) == 4  # items without a departure time are left out
    assert {r["status"] for r in fl} == {"ON_TIME"}
    stamped = {r["departure_key"] for r in fl if r["fetch_timestamp"] is not None}
    assert len(stamped) == 1  # equal inputs, equal keys; the bare list has no timestamp


def test_alerts_latest_routes_and_stops(spark):
    files = _files(spark)
    alerts = snap.flatten_alerts(files).collect()
    assert len(alerts) == 4 and all(a["title"] == "Delay" for a in alerts)
    lr = snap.latest_routes(files).collect()[0]
    assert (lr["agency"], lr["mode"], lr["route_type"], lr["fare_min"]) == ("BART", "Bus", 3, 1.5)
    st = {r["global_stop_id"]: r for r in snap.flatten_stops(files).collect()}
    assert st["VTA:7"]["route_type_name"] == "Bus"
    assert st["VTA:7"]["location_type_name"] == "Unknown"
    b = {r["global_stop_id"]: r["bucket"] for r in snap.bucket_stops_by_agency(files).collect()}
    assert b == {"VTA:7": "VTA", "MUNI:1": "OTHER"}


def test_landing_sets_bad_files_aside(spark):
    files = _files(spark)
    landed = {r["source_file"]: r for r in land_snapshots(files).collect()}
    assert len(landed) == 5
    assert landed["feeds_api/departures/year=2026/bare.json"]["stop_global_id"] == ""
    assert landed["feeds_api/stops/year=2026/stops_x.json"]["stop_count"] == 2
    bad = [r["source_file"] for r in quarantined_snapshots(files).collect()]
    assert bad == ["feeds_api/departures/year=2026/broken.json"]


def test_summary_counts_items(spark):
    s = {r["source_file"]: r for r in snap.snapshot_summary(_files(spark)).collect()}
    m = s["feeds_api/departures/year=2026/map.json"]
    assert (m["stop_count"], m["departure_count"]) == (1, 2)

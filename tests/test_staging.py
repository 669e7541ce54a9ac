"""Staging and merges: latest version wins; incremental equals full rebuild."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import functions as F

from transitlake.operators.live import stage_live_departures
from transitlake.operators.merge import insert_if_absent
from transitlake.plans.inputs import landed_timetable, stage_timetable
from transitlake.operators import timetable as tt
from transitlake.sources.tables import read_table

from rows import BASE_EPOCH, live_df, live_row


def _t(h, m=0):
    return _dt.datetime(2026, 3, 2, h, m)


def test_latest_version_wins_and_copies_collapse(spark):
    rows = [live_row("x", BASE_EPOCH, 10, consumed=_t(8)),
            live_row("x", BASE_EPOCH, 50, consumed=_t(9)),
            live_row("x", BASE_EPOCH, 50, consumed=_t(9)),
            live_row("y", BASE_EPOCH, 5, consumed=_t(8))]
    got = {r["id"]: r["delay_seconds"] for r in stage_live_departures(live_df(spark, rows)).collect()}
    assert got == {"x": 50, "y": 5}


def test_incremental_staging_equals_full_rebuild(spark):
    rows = [live_row(f"id{i % 7}", BASE_EPOCH + i, i, consumed=_t(8, i)) for i in range(30)]
    landed = live_df(spark, rows)
    full = stage_live_departures(landed)
    first = stage_live_departures(landed.filter(F.col("consumed_at") < _t(8, 12)))
    first = spark.createDataFrame(first.collect(), first.schema)
    second = stage_live_departures(landed, first)
    assert sorted(second.collect()) == sorted(full.collect())
    replay = stage_live_departures(landed, spark.createDataFrame(second.collect(), second.schema))
    assert sorted(replay.collect()) == sorted(full.collect())


def test_insert_if_absent_first_write_wins(spark):
    df = spark.createDataFrame(
        [(1, "s", "r", "k", 10), (2, "s", "r", "k", 11), (3, None, "r", "k", 12),
         (4, None, "r", "k", 13), (5, "s", "r", "other", 14)],
        "id long, stop string, route string, key string, v int")
    target = spark.createDataFrame([(9, "s", "r", "other", 0)], df.schema)
    kept = {r["id"] for r in insert_if_absent(target, df, ["stop", "route", "key"], ["id"]).collect()}
    assert kept == {1, 3, 4}


def test_timetable_staging_keeps_agency_apart(spark, sf001):
    t = stage_timetable(landed_timetable(spark, sf001, _dt.datetime(2026, 3, 30)))
    routes = t.routes
    assert routes.groupBy("agency", "route_id").count().filter("count > 1").count() == 0
    assert routes.select("route_id").distinct().count() < routes.count()  # ids shared by agencies
    rd = tt.route_departures(t.stop_times, t.trips, t.routes, t.stops)
    assert rd.count() == t.stop_times.count()


def test_stage_stops_incremental_by_load_day(spark, sf001):
    as_of = _dt.datetime(2026, 3, 30)
    landed = landed_timetable(spark, sf001, as_of)["stops"]
    full = tt.stage_stops(landed)
    older = landed.filter(F.col("feed_id").endswith("20260220"))
    first = tt.stage_stops(older)
    first = spark.createDataFrame(first.collect(), first.schema)
    both = tt.stage_stops(landed, first)
    assert sorted(both.collect()) == sorted(full.collect())


def test_landing_is_lenient(spark):
    raw = spark.createDataFrame(
        [("1", " 7 ", "x", "", "extracted/gtfs/VTA/2026/03/13/stop_times.txt"),
         ("2", "", "5", "1.5", "manual_upload/stop_times.txt")],
        "trip_id string, stop_sequence string, pickup_type string, shape_dist_traveled string, "
        "source_file string")
    from transitlake.sources.gtfs import land_gtfs_stop_times
    got = land_gtfs_stop_times(raw, _dt.datetime(2026, 3, 30)).orderBy("trip_id").collect()
    assert (got[0]["stop_sequence"], got[0]["pickup_type"], got[0]["timepoint"]) == (7, 0, 1)
    assert got[0]["feed_id"] == "VTA_20260313" and got[0]["service_date"] == _dt.date(2026, 3, 13)
    assert got[1]["agency"] == "UNKNOWN" and got[1]["feed_id"] == "UNKNOWN_20260330"
    assert got[1]["stop_sequence"] == 0 and got[1]["shape_dist_traveled"] == 1.5
    assert got[0]["departure_time"] is None  # a column absent from the feed stays NULL


def test_odd_tables_stage_without_errors(spark):
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    st = stage_live_departures(read_table(spark, odd, "live_departures"))
    assert st.count() == st.select("id").distinct().count()


def test_staging_takes_feeds_in_any_order(spark, sf001):
    """A second agency on the same day, a corrected feed and a late older feed all count."""
    landed = landed_timetable(spark, sf001, _dt.datetime(2026, 3, 30))
    for name, stage in (("stops", tt.stage_stops), ("stop_times", tt.stage_stop_times)):
        rows = landed[name]
        staged = None
        for part in (rows.filter("feed_id = 'BART_20260313'"), rows.filter("feed_id = 'VTA_20260313'"),
                     rows.filter("feed_id not in ('BART_20260313', 'VTA_20260313')")):
            staged = stage(part, staged)
            staged = spark.createDataFrame(staged.collect(), staged.schema)
        full = stage(rows)
        assert staged.exceptAll(full).isEmpty() and full.exceptAll(staged).isEmpty()


def test_versions_survive_an_interrupted_write(spark, scratch):
    import os

    from transitlake.sources.versioned import read_current, write_version
    root = os.path.join(scratch, "table")
    assert read_current(spark, root) is None
    write_version(spark.range(3), root)
    os.makedirs(os.path.join(root, "v-000000000002-interrupted"))  # no _SUCCESS file
    assert read_current(spark, root).count() == 3
    assert write_version(spark.range(5), root).count() == 5 and read_current(spark, root).count() == 5

"""Reports on timetable versions, prediction errors, delivered service and measured loads."""

from __future__ import annotations

import datetime as _dt
from transitlake.operators import timetable_versions as tv
from transitlake.operators.live import stage_live_departures
from transitlake.plans import catalog, jobs
from transitlake.sources.versioned import read_current

from rows import BASE_EPOCH, live_df, live_row

AS_OF = _dt.datetime(2026, 3, 30)


def _stop_times(spark, *rows):
    """Rows of trip, sequence, stop, arrival and departure."""
    return spark.createDataFrame([("VTA", *r) for r in rows],
                                 "agency string, trip_id string, stop_sequence int, stop_id string, "
                                 "arrival_time string, departure_time string")


def test_backward_departures_skip_unreadable_times(spark):
    found = tv.backward_departures(_stop_times(
        spark, ("t", 1, "a", "", "8:00:00"), ("t", 2, "b", "", "xx:15"), ("t", 3, "c", "", " 07:59 "),
        ("t", 4, "d", "", "07:59:00"), ("u", 1, "a", "", "25:00:00"), ("u", 2, "b", "", "24:59:00"),
        ("v", 1, "a", None, None))).collect()
    assert sorted((r.trip_id, r.stop_id, r.previous_stop_id, r.previous_departure_time, r.seconds_back) for r in found) == [
        ("t", "c", "a", "8:00:00", 60), ("u", "b", "a", "25:00:00", 60)]


def test_dwell_profile_leaves_out_departures_before_arrival(spark):
    found = tv.stop_dwell_profile(_stop_times(
        spark, ("t", 1, "a", "25:10:00", "25:10:30"), ("u", 1, "a", "01:20", "1:20:00"),
        ("v", 1, "a", "01:20:00", "01:19:00"), ("w", 1, "a", "", "01:19:00"))).collect()
    assert [tuple(r) for r in found] == [("VTA", "a", 1, 2, 15.0)]


def test_timetable_changes(spark):
    same = ("same", 1, "a", "", "7:05:00"), ("same", 2, "b", "", "xx")
    old = _stop_times(spark, *same, ("gone", 1, "a", "", "08:00"), ("moved", 1, "a", "", "08:00"), ("moved", 2, "b", "", "09:00"),
                      ("shorter", 1, "a", "", "08:00"), ("shorter", 2, "b", "", "09:00"), ("lost", 1, "a", "", "08:00"))
    new = _stop_times(spark, ("same", 5, "a", "", "07:05"), ("same", 10, "b", "", None), ("fresh", 1, "a", "", "bad"),
                      ("moved", 1, "a", "", "08:02"), ("moved", 2, "b", "", "08:55"), ("shorter", 1, "a", "", "08:00"),
                      ("lost", 1, "a", "", ""))
    found = {r.trip_id: tuple(r)[2:] for r in tv.timetable_changes(old, new).collect()}
    assert found == {
        "gone": ("removed", 1, 0, 28800, None, None), "fresh": ("added", 0, 1, None, None, None),
        "moved": ("retimed", 2, 2, 28800, 28920, 300), "shorter": ("rerouted", 2, 1, 28800, 28800, None),
        "lost": ("retimed", 1, 1, 28800, None, None)}


def test_recent_reports_are_unchanged_by_the_early_bound(spark, odd):
    from transitlake.operators import live_reports as lr
    from transitlake.plans.inputs import staged_live
    for report, query in ((lr.agency_delay_summary, catalog.agency_delay_summary), (lr.live_stats, catalog.live_stats),
                          (lr.live_feed, catalog.live_feed)):
        assert sorted(report(staged_live(spark, odd), AS_OF).collect(), key=str) == sorted(query(spark, odd).collect(), key=str)


def test_old_routes_and_departures_without_load_time_are_reported(spark, scratch):
    day = _dt.timedelta(days=1)
    undated = live_row("undated", BASE_EPOCH, 60, timestamp="unreadable")[:-1] + (None,)
    by_text = live_row("by text", BASE_EPOCH, 60, timestamp="2026-03-29T08:00:00")[:-1] + (None,)
    live_df(spark, [live_row("new", BASE_EPOCH, 60, route="BART:new", consumed=AS_OF - day),
                    live_row("old", BASE_EPOCH, 60, route="BART:old", consumed=AS_OF - 60 * day),
                    live_row("old", BASE_EPOCH, 60, route="BART:old")[:-1] + (None,),
                    undated, by_text]).write.parquet(f"{scratch}/live_departures.parquet")
    assert {r.id for r in catalog.live_feed(spark, scratch).collect()} == {"new", "undated", "by text"}
    hours = catalog.hourly_delay_forecast(spark, scratch).groupBy("route_id").count().collect()
    assert {tuple(r) for r in hours} == {("BART:new", 24), ("BART:old", 24), ("BART:50000", 24)}


def test_snapshot_jobs_run_twice(spark, odd, scratch):
    for job in (jobs.archive_snapshots_job, jobs.snapshots_to_entities_job):
        first = sorted(job(spark, odd, scratch).collect(), key=str)
        assert sorted(job(spark, odd, scratch).collect(), key=str) == first
    archived = spark.read.text(f"{scratch}/archive").count()
    assert archived == read_current(spark, f"{scratch}/archive_index").count()


def test_live_ingest_does_not_depend_on_the_number_of_files(spark, odd, scratch):
    def rows(files, folder):
        spark.conf.set("spark.sql.shuffle.partitions", files)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        return sorted(jobs.live_ingest(spark, odd, folder).drop("load_timestamp").collect(), key=str)
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        assert rows("1", f"{scratch}/one") == rows("16", f"{scratch}/many")
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)

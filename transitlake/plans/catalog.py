"""One entry function per named query.

Each function takes a session and the folder holding the input tables,
builds the staged inputs, applies the operators with their default
parameters, and returns the result DataFrame without collecting it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.operators import alert_impact as impact
from transitlake.operators import fleet
from transitlake.operators import forecast as fc
from transitlake.operators import live_reports as lr
from transitlake.operators import mart_reports as mr
from transitlake.operators import marts
from transitlake.operators import quality as qc
from transitlake.operators import schedule as sch
from transitlake.operators import service_reports as reports
from transitlake.operators import snapshot_reports as srp
from transitlake.operators import snapshots as snap
from transitlake.operators import timetable as tt
from transitlake.operators import timetable_reports as trp
from transitlake.operators import timetable_versions as tv
from transitlake.operators.headways import headways as headway_gaps
from transitlake.plans import jobs
from transitlake.plans.inputs import (DEFAULT_AS_OF, landed_timetable, staged_live,
                                      staged_stop_times, staged_timetable)
from transitlake.session import new_run_folder
from transitlake.sources import archives as arc
from transitlake.sources import gtfs
from transitlake.sources.tables import read_table
from transitlake.sources.versioned import write_version
from transitlake.streaming import codec

AS_OF = DEFAULT_AS_OF


# --- live departures ---------------------------------------------------------

def stage_live_departures(spark: SparkSession, folder: str) -> DataFrame:
    return staged_live(spark, folder)


def classify_delays(spark, folder):
    return lr.classify_delays(staged_live(spark, folder))


def tag_agency(spark, folder):
    return lr.tag_agency(staged_live(spark, folder))


def headways(spark, folder):
    return headway_gaps(staged_live(spark, folder))


def reliability_metrics(spark, folder):
    return marts.reliability_metrics(staged_live(spark, folder))


def demand_metrics(spark, folder):
    return marts.demand_metrics(staged_live(spark, folder))


def crowding_metrics(spark, folder):
    return marts.crowding_metrics(staged_live(spark, folder))


def revenue_metrics(spark, folder):
    return marts.revenue_metrics(marts.reliability_metrics(staged_live(spark, folder)))


def all_marts(spark, folder):
    # Each mart reads different columns of the staged table, and revenue
    # reads the reliability mart, so without written copies the staging
    # shuffle would run once per mart and the headway window twice.
    run = new_run_folder(spark, "marts")
    st = write_version(staged_live(spark, folder), run + "/staged_live")
    rel = write_version(marts.reliability_metrics(st), run + "/reliability_metrics")
    return rel, marts.demand_metrics(st), marts.crowding_metrics(st), marts.revenue_metrics(rel)


def decision_support(spark, folder):
    return marts.decision_support(*all_marts(spark, folder))


def delay_severity_distribution(spark, folder):
    return lr.delay_severity_distribution(staged_live(spark, folder))


def agency_delay_summary(spark, folder):
    return lr.agency_delay_summary(staged_live(spark, folder, AS_OF - _dt.timedelta(days=7)), AS_OF)


def delay_analysis(spark, folder):
    return lr.delay_analysis(staged_live(spark, folder))


def most_delayed_routes(spark, folder):
    return lr.most_delayed_routes(staged_live(spark, folder))


def on_time_by_route(spark, folder):
    return lr.on_time_by_route(staged_live(spark, folder))


def live_feed(spark, folder):
    return lr.live_feed(staged_live(spark, folder), AS_OF)


def late_departures(spark, folder):
    return lr.late_departures(staged_live(spark, folder))


def sample_by_agency(spark, folder):
    return lr.sample_by_agency(staged_live(spark, folder))


def observed_kpis(spark, folder):
    return lr.observed_kpis(staged_live(spark, folder))


def live_stats(spark, folder):
    return lr.live_stats(staged_live(spark, folder, AS_OF - _dt.timedelta(days=7)), AS_OF)


def stream_freshness(spark, folder):
    return lr.stream_freshness(staged_live(spark, folder), AS_OF)


def live_hourly_profile(spark, folder):
    return lr.live_hourly_profile(staged_live(spark, folder))


def approx_delay_percentiles(spark, folder):
    return lr.approx_delay_percentiles(staged_live(spark, folder))


def approx_stop_reach(spark, folder):
    return lr.approx_stop_reach(staged_live(spark, folder))


def hourly_heatmap(spark, folder):
    return mr.hourly_heatmap(marts.reliability_metrics(staged_live(spark, folder)), AS_OF)


def mart_profile(spark, folder):
    return mr.mart_profile(marts.reliability_metrics(staged_live(spark, folder)))


def busiest_stops(spark, folder):
    return mr.busiest_stops(marts.demand_metrics(staged_live(spark, folder)))


def quick_stats(spark, folder):
    rel = marts.reliability_metrics(staged_live(spark, folder))
    return mr.quick_stats(rel, marts.revenue_metrics(rel))


# --- timetable ---------------------------------------------------------------

def land_gtfs_stops(spark, folder):
    return gtfs.write_landed(gtfs.land_gtfs_stops(read_table(spark, folder, "gtfs_stops"), AS_OF),
                             new_run_folder(spark, "land-stops"))


def land_gtfs_routes(spark, folder):
    return gtfs.write_landed(gtfs.land_gtfs_routes(read_table(spark, folder, "gtfs_routes"), AS_OF),
                             new_run_folder(spark, "land-routes"))


def land_gtfs_trips(spark, folder):
    return gtfs.write_landed(gtfs.land_gtfs_trips(read_table(spark, folder, "gtfs_trips"), AS_OF),
                             new_run_folder(spark, "land-trips"))


def land_gtfs_stop_times(spark, folder):
    return gtfs.write_landed(gtfs.land_gtfs_stop_times(read_table(spark, folder, "gtfs_stop_times"), AS_OF),
                             new_run_folder(spark, "land-stop-times"))


def stage_stops(spark, folder):
    return staged_timetable(spark, folder, AS_OF).stops


def stage_routes(spark, folder):
    return staged_timetable(spark, folder, AS_OF).routes


def stage_trips(spark, folder):
    return staged_timetable(spark, folder, AS_OF).trips


def stage_stop_times(spark, folder):
    return staged_timetable(spark, folder, AS_OF).stop_times


def route_departures(spark, folder):
    return staged_timetable(spark, folder, AS_OF).route_departures()


def served_stops(spark, folder):
    t = staged_timetable(spark, folder, AS_OF)
    return tt.served_stops(t.stops, t.stop_times, t.trips)


def route_performance(spark, folder):
    t = staged_timetable(spark, folder, AS_OF)
    return tt.route_performance(t.routes, t.route_departures(), staged_live(spark, folder))


def service_dates(spark, folder):
    return sch.service_dates(read_table(spark, folder, "gtfs_calendar"),
                             read_table(spark, folder, "gtfs_calendar_dates"))


def expand_schedule(spark, folder):
    t = staged_timetable(spark, folder, AS_OF)
    return sch.expand_schedule(t.stop_times, t.trips, service_dates(spark, folder), AS_OF)


def network_kpis(spark, folder):
    return trp.network_kpis(staged_timetable(spark, folder, AS_OF).scheduled())


def route_summary(spark, folder):
    t = staged_timetable(spark, folder, AS_OF)
    return trp.route_summary(t.routes, t.scheduled())


def _route_health(spark, folder, with_delay=False):
    t = staged_timetable(spark, folder, AS_OF)
    return trp.route_health(t.routes, t.scheduled(), staged_live(spark, folder),
                            with_delay=with_delay)


def route_health(spark, folder):
    return _route_health(spark, folder)


def utilization_distribution(spark, folder):
    return trp.utilization_distribution(staged_timetable(spark, folder, AS_OF).scheduled())


def hourly_demand(spark, folder):
    return trp.hourly_demand(spark, staged_timetable(spark, folder, AS_OF).scheduled())


def stop_summary(spark, folder):
    t = staged_timetable(spark, folder, AS_OF)
    return trp.stop_summary(t.stops, t.stop_times, t.trips)


def stop_map_layer(spark, folder):
    return trp.stop_map_layer(stop_summary(spark, folder))


def agency_inventory(spark, folder):
    t = staged_timetable(spark, folder, AS_OF)
    return trp.agency_inventory(t.stops, t.routes, t.trips, t.stop_times)


def route_comparison(spark, folder):
    t = staged_timetable(spark, folder, AS_OF)
    return trp.route_comparison(t.routes, t.scheduled())


def top_routes(spark, folder):
    s = staged_timetable(spark, folder, AS_OF).scheduled()
    return (trp.top_routes(s, "stops").unionByName(trp.top_routes(s, "departures"))
            .unionByName(trp.top_routes(s, "revenue")))


def stops_in_box(spark, folder):
    return trp.stops_in_box(staged_timetable(spark, folder, AS_OF).stops)


def list_dimension(spark, folder):
    return trp.list_agencies(staged_timetable(spark, folder, AS_OF).routes).unionByName(
        lr.list_cities(staged_live(spark, folder)))


def list_routes(spark, folder):
    return trp.list_routes(staged_timetable(spark, folder, AS_OF).routes)


def daily_demand_history(spark, folder):
    return trp.daily_demand_history(staged_timetable(spark, folder, AS_OF).scheduled(), AS_OF)


def grade_routes(spark, folder):
    return trp.grade_routes(_route_health(spark, folder, with_delay=True))


def agency_comparison(spark, folder):
    return trp.agency_comparison(_route_health(spark, folder))


def route_stop_gaps(spark, folder):
    """Departures scheduled before those of the stop ahead, in the current and the next timetable."""
    current, following = (tv.backward_departures(staged_stop_times(spark, folder, table)).select(
        F.lit(name).alias("timetable"), "agency", "trip_id", "stop_sequence", "stop_id", "departure_time",
        "previous_stop_id", "previous_departure_time", "seconds_back")
        for name, table in (("current", "gtfs_stop_times"), ("next", "gtfs_stop_times_next")))
    return current.unionByName(following)


def stop_dwell_profile(spark, folder):
    return tv.stop_dwell_profile(staged_stop_times(spark, folder, "gtfs_stop_times_next"))


def timetable_changes(spark, folder):
    return tv.timetable_changes(staged_stop_times(spark, folder, "gtfs_stop_times"),
                                staged_stop_times(spark, folder, "gtfs_stop_times_next"))


# --- expected against observed -----------------------------------------------

def prediction_accuracy(spark, folder):
    return reports.prediction_accuracy(read_table(spark, folder, "live_departures"))


def service_delivery(spark, folder):
    t = staged_timetable(spark, folder, AS_OF)
    scheduled = sch.daily_scheduled_departures(t.stop_times, t.trips, service_dates(spark, folder), AS_OF,
                                               calendar_days=True)
    return reports.service_delivery(scheduled, staged_live(spark, folder),
                                    read_table(spark, folder, "route_crosswalk"), AS_OF)


def measured_load_actions(spark, folder):
    return jobs.measured_load_job(spark, folder, new_run_folder(spark, "measured-loads"))


def delay_incidents(spark, folder):
    return jobs.delay_incidents_job(spark, folder, new_run_folder(spark, "delay-incidents"))


def local_operations_report(spark, folder):
    return jobs.local_operations_report(spark, folder, new_run_folder(spark, "local-operations"))


# --- riders ------------------------------------------------------------------

def earliest_arrivals(spark, folder):
    return jobs.earliest_arrivals_job(spark, folder, new_run_folder(spark, "earliest-arrivals"))


def nearest_interchange(spark, folder):
    return jobs.nearest_interchange_job(spark, folder, new_run_folder(spark, "nearest-interchange"))


def fleet_requirement(spark, folder):
    t = staged_timetable(spark, folder, AS_OF)
    return fleet.fleet_requirement(t.stop_times, t.trips, service_dates(spark, folder))


# --- snapshots ---------------------------------------------------------------

def _files(spark, folder):
    return read_table(spark, folder, "snapshot_files")


def alert_impact(spark, folder):
    return impact.alert_impact(snap.flatten_alerts(_files(spark, folder)), staged_live(spark, folder))


def land_snapshots(spark, folder):
    return jobs.land_snapshots_job(spark, folder, new_run_folder(spark, "land-snapshots"))


def normalize_snapshots(spark, folder):
    return snap.normalize_snapshots(_files(spark, folder))


def flatten_departures(spark, folder):
    return snap.flatten_departures(_files(spark, folder))


def flatten_stops(spark, folder):
    return snap.flatten_stops(_files(spark, folder))


def flatten_alerts(spark, folder):
    return snap.flatten_alerts(_files(spark, folder))


def departure_events(spark, folder):
    return snap.departure_events(_files(spark, folder))


def snapshots_to_entities(spark, folder):
    return jobs.snapshots_to_entities_job(spark, folder, new_run_folder(spark, "entities"))


def latest_routes(spark, folder):
    return snap.latest_routes(_files(spark, folder))


def discover_stops(spark, folder):
    return snap.discover_stops(_files(spark, folder))


def bucket_stops_by_agency(spark, folder):
    return snap.bucket_stops_by_agency(_files(spark, folder))


def snapshot_summary(spark, folder):
    return snap.snapshot_summary(_files(spark, folder))


def recent_alerts(spark, folder):
    return snap.recent_alerts(snap.flatten_alerts(_files(spark, folder)), AS_OF)


def route_reliability_lookup(spark, folder):
    return srp.route_reliability_lookup(snap.latest_routes(_files(spark, folder)),
                                        marts.reliability_metrics(staged_live(spark, folder)))


def observed_route_health(spark, folder):
    return srp.observed_route_health(snap.latest_routes(_files(spark, folder)),
                                     staged_live(spark, folder))


def stop_activity(spark, folder):
    return srp.stop_activity(snap.discover_stops(_files(spark, folder)), staged_live(spark, folder))


# --- quality -----------------------------------------------------------------

def timetable_checks(spark, folder):
    t = staged_timetable(spark, folder, AS_OF)
    return qc.timetable_checks(t.stops, t.routes, t.trips, t.stop_times)


def live_checks(spark, folder):
    return qc.live_checks(staged_live(spark, folder), snap.flatten_departures(_files(spark, folder)))


def mart_checks(spark, folder):
    rel, dem, crowd, rev = all_marts(spark, folder)
    return qc.mart_checks(rel, dem, rev, marts.decision_support(rel, dem, crowd, rev))


def check_unique(spark, folder):
    t = staged_timetable(spark, folder, AS_OF)
    return qc.check_unique(t.routes, t.trips)


def check_references(spark, folder):
    t = staged_timetable(spark, folder, AS_OF)
    return qc.check_references(t.routes, t.trips, t.stop_times, t.stops)


# Tables an installation is expected to hold, as audited by ``audit_tables``.
EXPECTED_TABLES = (
    "feed_archives", "gtfs_stops", "gtfs_routes", "gtfs_trips", "gtfs_stop_times",
    "gtfs_calendar", "gtfs_calendar_dates", "live_departures", "polled_departures",
    "snapshot_files", "load_history", "service_alerts", "published_forecasts",
)


def audit_tables(spark, folder):
    return qc.audit_tables(spark, folder, EXPECTED_TABLES)


# --- forecasts ---------------------------------------------------------------

def delay_training_series(spark, folder):
    return jobs.delay_training_job(spark, folder, new_run_folder(spark, "delay-training"), AS_OF)


def demand_training_series(spark, folder):
    return jobs.demand_training_job(spark, folder, new_run_folder(spark, "demand-training"), AS_OF)


def daily_delay_history(spark, folder):
    return fc.daily_delay_history(staged_live(spark, folder), AS_OF)


def demand_forecast(spark, folder):
    t = staged_timetable(spark, folder, AS_OF)
    return fc.demand_forecast(sch.daily_scheduled_departures(
        t.stop_times, t.trips, service_dates(spark, folder), AS_OF), AS_OF)


def delay_forecast(spark, folder):
    return fc.delay_forecast(delay_training_series(spark, folder), AS_OF)


def hourly_demand_forecast(spark, folder):
    return fc.hourly_demand_forecast(spark, staged_live(spark, folder, AS_OF - _dt.timedelta(days=30)), AS_OF)


def hourly_delay_forecast(spark, folder):
    return fc.hourly_delay_forecast(staged_live(spark, folder), AS_OF)


def departure_delay_model(spark, folder):
    return jobs.departure_delay_job(spark, folder, new_run_folder(spark, "delay-model"))


def forecast_backtest(spark, folder):
    return jobs.forecast_backtest_job(spark, folder, new_run_folder(spark, "forecast-backtest"))


def publish_forecast(spark, folder):
    return jobs.publish_forecasts_job(spark, folder, new_run_folder(spark, "publish-forecast"),
                                      AS_OF)


def forecast_window(spark, folder):
    return fc.forecast_window(demand_forecast_refresh(spark, folder), AS_OF)


def forecast_rollup(spark, folder):
    return fc.forecast_rollup(demand_forecast_refresh(spark, folder))


# --- feed archives -----------------------------------------------------------

def gtfs_archive_validation(spark, folder):
    return arc.validate_archives(read_table(spark, folder, "feed_archives"))


def gtfs_archive_read(spark, folder):
    return arc.read_archive_member(read_table(spark, folder, "feed_archives"))


def gtfs_archive_extract(spark, folder):
    return jobs.extract_archives_job(spark, folder, new_run_folder(spark, "archive-extract"), AS_OF)


def feed_folder_schedule(spark, folder):
    return jobs.folder_schedule_job(spark, folder, new_run_folder(spark, "feed-folders"))


# --- jobs that write their outputs -------------------------------------------

def archive_snapshots(spark, folder):
    return jobs.archive_snapshots_job(spark, folder, new_run_folder(spark, "archive-snapshots"))


def feeds_to_load(spark, folder):
    return jobs.feeds_to_load(landed_timetable(spark, folder, AS_OF)["stops"],
                              read_table(spark, folder, "load_history"))


def load_history_upsert(spark, folder):
    landed = landed_timetable(spark, folder, AS_OF)
    out = new_run_folder(spark, "load-history")
    merged = jobs.load_history_upsert(landed, read_table(spark, folder, "load_history"), AS_OF)
    return write_version(merged, out + "/load_history")


def timetable_refresh(spark, folder):
    return jobs.timetable_refresh(spark, folder, new_run_folder(spark, "timetable-refresh"), AS_OF)


def export_route_report(spark, folder):
    return jobs.route_report_job(spark, folder, new_run_folder(spark, "route-report"), AS_OF)


def analytics_refresh(spark, folder):
    return jobs.analytics_refresh(spark, folder, new_run_folder(spark, "analytics-refresh"))


def promote_recent(spark, folder):
    return jobs.promote_recent_job(spark, folder, new_run_folder(spark, "promote-recent"), AS_OF)


def polled_insert_if_absent(spark, folder):
    return jobs.polled_insert_job(spark, folder, new_run_folder(spark, "polled-insert"))


def encode_events(spark, folder):
    return codec.encode_events(read_table(spark, folder, "live_departures"))


def decode_events(spark, folder):
    return jobs.decode_events_job(spark, folder, new_run_folder(spark, "decode-events"))


def prediction_changes(spark, folder):
    return jobs.prediction_changes_job(spark, folder, new_run_folder(spark, "prediction-changes"))


def land_stream(spark, folder):
    return jobs.land_stream_job(spark, folder, new_run_folder(spark, "land-stream"))


def live_ingest(spark, folder):
    return jobs.live_ingest(spark, folder, new_run_folder(spark, "live-ingest"))


def refresh_marts(spark, folder):
    return jobs.refresh_marts_job(spark, folder, new_run_folder(spark, "refresh-marts"))


def demand_forecast_refresh(spark, folder):
    return jobs.demand_forecast_refresh(spark, folder, new_run_folder(spark, "demand-forecast"),
                                        AS_OF)


def delay_forecast_refresh(spark, folder):
    return jobs.delay_forecast_refresh(spark, folder, new_run_folder(spark, "delay-forecast"),
                                       AS_OF)

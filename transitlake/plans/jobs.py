"""Whole jobs: chains of operators that also write their outputs.

Every job takes the folder of input tables and an output root (a fresh run
folder under the shared checkpoint root when called through the query
catalog).  Tables that are read and rewritten are versioned, so no job
overwrites a path it is reading.
"""

from __future__ import annotations

import datetime as _dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.functions.time import minus_hours, ntz, parse_iso, ts_to_epoch
from transitlake.operators import backtest, delay_model
from transitlake.operators import forecast as fc
from transitlake.operators import journeys, marts
from transitlake.operators import schedule as sch
from transitlake.operators import service_reports as reports
from transitlake.operators import snapshots as snap
from transitlake.operators import timetable as tt
from transitlake.operators import timetable_reports as trp
from transitlake.operators.live import LIVE_VERSION_ORDER, rename_landed, stage_live_departures
from transitlake.operators.interchanges import nearest_interchanges
from transitlake.operators.merge import insert_if_absent, merge_upsert
from transitlake.operators.operations_report import in_local_time, operations_report
from transitlake.operators.scope import in_scope
from transitlake.plans.inputs import landed_timetable, staged_timetable
from transitlake.sources import archives as arc
from transitlake.sources import feed_folders, gtfs
from transitlake.sources import snapshots as snap_src
from transitlake.sources.partitioned import PartitionedTable, hash_partition
from transitlake.sources.tables import read_table
from transitlake.sources.versioned import read_current, write_version
from transitlake.streaming import changes, codec, incidents, landing, refresh


def _p(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


# --- snapshot files and feed archives ----------------------------------------

def land_snapshots_job(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Land parsing snapshot files and set malformed ones aside with their path; files of earlier runs are skipped."""
    table = PartitionedTable(spark, _p(out, "landed_snapshots"), hash_partition("source_file"))
    aside = PartitionedTable(spark, _p(out, "quarantine"), hash_partition("source_file"))
    files = read_table(spark, folder, "snapshot_files")
    for target, rows in ((aside, snap_src.quarantined_snapshots(files)), (table, snap_src.land_snapshots(files))):
        known = target.read()
        target.append(rows if known is None else rows.join(known.select("source_file"), "source_file", "left_anti").select(*rows.columns))
    return _or_empty(table.read(), snap_src.land_snapshots(files))


def archive_snapshots_job(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Write raw snapshot bodies into hourly folders and describe all that are archived.

    A file that an earlier run archived is not written again.
    """
    rows = snap_src.archive_rows(read_table(spark, folder, "snapshot_files"))
    index = _p(out, "archive_index")
    known = read_current(spark, index)
    new = rows if known is None else rows.join(known.select("source_file"), "source_file", "left_anti").select(*rows.columns)
    snap_src.write_archive(new, _p(out, "archive"))
    return write_version(new if known is None else known.unionByName(new), index)


def extract_archives_job(spark: SparkSession, folder: str, out: str,
                         as_of: _dt.datetime) -> DataFrame:
    return arc.extract_archives(read_table(spark, folder, "feed_archives"), _p(out, "extracted"),
                                as_of)


def folder_schedule_job(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Extract every feed archive into a folder of CSV files and read the schedule back from the folders."""
    feed_folders.extract_folders(read_table(spark, folder, "feed_archives"), _p(out, "feeds"),
                                 ["stop_times.txt", "trips.txt", "routes.txt", "stops.txt"])
    return feed_folders.folder_schedule(spark, _p(out, "feeds"))


def snapshots_to_entities_job(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Backfill departure, stop and route entity tables from snapshots; the latest file wins, whenever it is loaded."""
    files = read_table(spark, folder, "snapshot_files")
    for name, entities, key in (("departures", snap.snapshots_to_entities, "departure_id"),
                                ("stops", snap.entity_stops, "stop_id"),
                                ("routes", snap.entity_routes, "route_id")):
        table = _p(out, name)
        write_version(merge_upsert(read_current(spark, table), entities(files, versions=True), [key],
                                   list(snap.ENTITY_VERSION)), table)
    return read_current(spark, _p(out, "departures")).drop(*snap.ENTITY_VERSION)


# --- timetable ---------------------------------------------------------------

def feeds_to_load(landed_stops: DataFrame, load_history: DataFrame, force: bool = False) -> DataFrame:
    """Per candidate feed: load it, or skip an agency that was already loaded."""
    candidates = landed_stops.select("agency", "feed_id").distinct()
    loaded = load_history.select("agency").filter(F.col("agency").isNotNull()).distinct() \
        .withColumn("_seen", F.lit(True))
    j = candidates.join(loaded, "agency", "left")
    skip = F.coalesce(F.col("_seen"), F.lit(False)) & F.lit(not force)
    return j.select("agency", "feed_id",
                    F.when(skip, F.lit("skip")).otherwise(F.lit("load")).alias("action"))


def load_history_upsert(landed: dict[str, DataFrame], history: DataFrame,
                        as_of: _dt.datetime) -> DataFrame:
    """The whole new load log: this load's feeds replaced, other feeds kept."""
    rows = None
    for df in landed.values():
        part = df.select("feed_id", "agency")
        rows = part if rows is None else rows.unionByName(part)
    counts = rows.groupBy("feed_id", "agency").agg(F.count(F.lit(1)).alias("n"))
    end = ntz(as_of)
    fresh = counts.select("feed_id", "agency",
                          F.date_format(F.to_date(end), "yyyy-MM-dd").alias("last_load_date"),
                          end.alias("last_load_timestamp"),
                          F.col("n").cast("int").alias("records_loaded"))
    kept = history.join(fresh.select("feed_id"), "feed_id", "left_anti").select(*fresh.columns)
    return kept.unionByName(fresh)


def timetable_refresh(spark: SparkSession, folder: str, out: str, as_of: _dt.datetime,
                      force: bool = False) -> DataFrame:
    """Land, stage and join the feeds chosen for loading; publish route performance."""
    landed = landed_timetable(spark, folder, as_of)
    history = read_current(spark, _p(out, "load_history"))
    if history is None:
        history = read_table(spark, folder, "load_history")
    decision = feeds_to_load(landed["stops"], history, force)
    chosen = decision.filter(F.col("action") == "load").select("agency").distinct()
    chosen_landed = {k: v.join(F.broadcast(chosen), "agency", "left_semi") for k, v in landed.items()}
    for name, df in chosen_landed.items():
        gtfs.write_landed(df, _p(out, f"landed/{name}"))
    stagers = {"stops": tt.stage_stops, "routes": tt.stage_routes, "trips": tt.stage_trips,
               "stop_times": tt.stage_stop_times}
    staged = {}
    for name, stage in stagers.items():
        root = _p(out, f"staged/{name}")
        current = read_current(spark, root)
        staged[name] = write_version(stage(chosen_landed[name], current), root)
    rd = tt.route_departures(staged["stop_times"], staged["trips"], staged["routes"], staged["stops"])
    rd = write_version(rd, _p(out, "route_departures"))
    live = stage_live_departures(read_table(spark, folder, "live_departures"))
    perf = write_version(tt.route_performance(staged["routes"], rd, live), _p(out, "route_performance"))
    write_version(load_history_upsert(chosen_landed, history, as_of), _p(out, "load_history"))
    return perf


def earliest_arrivals_job(spark: SparkSession, folder: str, out: str, date: _dt.date = _dt.date(2026, 3, 11),
                          start: str = "08:00:00", origin: tuple[str, str] | None = None) -> DataFrame:
    """How soon a rider who is at ``origin`` (agency, stop) at ``start`` can be at every other stop.

    Without an origin, the stop with most stop times is taken.
    """
    t = staged_timetable(spark, folder)
    origin = origin or journeys.busiest_stop(t.stop_times)
    if origin is None:
        return spark.createDataFrame([], "agency string, stop_id string, arrival_seconds long, boardings int")
    dates = sch.service_dates(read_table(spark, folder, "gtfs_calendar"), read_table(spark, folder, "gtfs_calendar_dates"))
    hours, minutes, seconds = map(int, start.split(":"))
    return journeys.earliest_arrivals(journeys.calls_on(t.stop_times, t.trips, dates, origin[0], date), *origin,
                                      hours * 3600 + minutes * 60 + seconds, out)


def nearest_interchange_job(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """The nearest served stop of another agency for every served stop."""
    t = staged_timetable(spark, folder)
    served = tt.served_stops(t.stops, t.stop_times, t.trips).select("agency", "stop_id")
    return nearest_interchanges(t.stops.join(served, ["agency", "stop_id"], "left_semi"), out)


def export_route_report(health: DataFrame, path: str) -> DataFrame:
    """Write the route health report as one CSV file with a header.

    The report has one row per route, so funnelling it into a single file is
    bounded by the number of routes; the sorted order is kept.
    """
    report = health.select("agency", F.col("route_name").alias("route"), "on_time", "reliability",
                           "utilization")
    report.coalesce(1).write.mode("overwrite").option("header", True).csv(path)
    return report


# --- live departures ---------------------------------------------------------

def _or_empty(rows: DataFrame | None, like: DataFrame) -> DataFrame:
    return like.limit(0) if rows is None else rows


def analytics_refresh(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Stage live departures, write the four marts and the ranked recommendations."""
    table = PartitionedTable(spark, _p(out, "staged_live"), hash_partition("id"))
    landed = rename_landed(read_table(spark, folder, "live_departures"))
    # No load time stands for what is already staged: late and repeated messages are merged by their versions.
    table.merge(landed, ["id"], LIVE_VERSION_ORDER)
    staged = _or_empty(table.read(), landed)
    rel = write_version(marts.reliability_metrics(staged), _p(out, "reliability_metrics"))
    dem = write_version(marts.demand_metrics(staged), _p(out, "demand_metrics"))
    crowd = write_version(marts.crowding_metrics(staged), _p(out, "crowding_metrics"))
    rev = write_version(marts.revenue_metrics(rel), _p(out, "revenue_metrics"))
    ds = write_version(marts.decision_support(rel, dem, crowd, rev), _p(out, "decision_support"))
    return ds.select("route_id", "recommendation_type", "priority_score", "impact_score",
                     "total_revenue", "avg_on_time_pct")


def promote_recent(polled: DataFrame, target: DataFrame | None, as_of: _dt.datetime) -> DataFrame:
    """The last hour's poller rows with both times, as new ``STREAM_`` departures."""
    end = ntz(as_of)
    c = polled.filter((F.col("fetched_at") >= minus_hours(end, 1))
                      & F.col("scheduled_time").isNotNull() & F.col("predicted_time").isNotNull())
    rows = c.select(
        F.concat(F.lit("STREAM_"), F.col("id").cast("string")).alias("departure_id"),
        F.col("global_stop_id").alias("stop_id"),
        F.col("route_id"), F.col("route_id").alias("global_route_id"), "agency",
        ts_to_epoch(parse_iso("scheduled_time")).alias("scheduled_departure_time"),
        ts_to_epoch(parse_iso("predicted_time")).alias("actual_departure_time"),
        "delay_seconds", F.col("is_realtime").alias("is_real_time"),
        F.col("fetched_at").alias("load_timestamp"), "city")
    if target is not None:
        rows = rows.join(target.select("departure_id"), "departure_id", "left_anti")
    return rows


def promote_recent_job(spark: SparkSession, folder: str, out: str, as_of: _dt.datetime) -> DataFrame:
    """Append the promoted rows to the departures of their load days; returns what was added."""
    table = PartitionedTable(spark, _p(out, "departures"), F.to_date("load_timestamp"))
    polled = read_table(spark, folder, "polled_departures")
    rows = promote_recent(polled, None, as_of)
    new = promote_recent(polled, table.read(table.partitions_of(rows)), as_of)
    return _or_empty(table.append(new), new)


POLLED_KEY = ["global_stop_id", "route_id", "trip_search_key", "fetched_at"]
POLLED_COLUMNS = ["id", "global_stop_id", "route_id", "trip_search_key", "fetched_at",
                  "scheduled_time", "predicted_time", "delay_seconds"]


def polled_insert_job(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Append poller rows so the first write of each key wins."""
    table = PartitionedTable(spark, _p(out, "polled"), F.to_date("fetched_at"))
    rows = read_table(spark, folder, "polled_departures").select(*POLLED_COLUMNS)
    # The fetch time is part of the key, so only rows of the same days can stand in the way.
    target = table.read(table.partitions_of(rows))
    if target is not None:
        rows = rows.join(target.select("id"), "id", "left_anti").select(*POLLED_COLUMNS)
    kept = insert_if_absent(target, rows, POLLED_KEY, ["id"])
    return _or_empty(table.append(kept), kept)


# --- streaming ---------------------------------------------------------------

def landing_stream(landed: DataFrame, path: str, batches: int = 4) -> DataFrame:
    """Publish landed messages as Parquet files in arrival order and follow them as a stream of some micro-batches.

    A micro-batch has many files, so that no task writes a fixed share of all
    messages.  Ids split messages that arrived at the same instant.
    """
    spark = landed.sparkSession
    each = math.ceil(int(spark.conf.get("spark.sql.shuffle.partitions")) / batches)
    landed.repartitionByRange(batches * each, "consumed_at", "id").write.mode("append").parquet(path)
    return spark.readStream.schema(landed.schema).option("maxFilesPerTrigger", each).parquet(path)


def prediction_changes_job(spark: SparkSession, folder: str, out: str) -> DataFrame:
    live = read_table(spark, folder, "live_departures")
    stream = landing_stream(live, _p(out, "landing"))
    changes.write_change_log(stream, _p(out, "change_log"), _p(out, "checkpoints/changes"))
    return changes.changes_from_log(spark.read.parquet(_p(out, "change_log")))


def land_stream_job(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Publish encoded records to a file topic, then land them with checkpoints."""
    live = read_table(spark, folder, "live_departures")
    landing.write_topic_files(codec.encode_events(live), _p(out, "topic"))
    records = landing.read_topic_files(spark, _p(out, "topic"), max_files=2)
    for q in landing.land_stream(records, _p(out, "landed"), _p(out, "rejects"),
                                 _p(out, "checkpoints")):
        q.awaitTermination()
    return spark.read.parquet(_p(out, "landed")).select(
        "id", "timestamp", "global_stop_id", "global_route_id", "scheduled_departure_time",
        "departure_time", "is_real_time", "trip_search_key", "delay_seconds", "consumed_at",
        "load_date")


def decode_events_job(spark: SparkSession, folder: str, out: str) -> DataFrame:
    records = codec.encode_events(read_table(spark, folder, "live_departures"))
    codec.rejected_records(records).write.mode("append").parquet(_p(out, "rejects"))
    return codec.decode_events(records)


def live_ingest(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Snapshot files -> flat events -> change filter -> topic -> landing -> staging."""
    files = read_table(spark, folder, "snapshot_files")
    snap_src.quarantined_snapshots(files).write.mode("append").parquet(_p(out, "quarantine"))
    events = snap.departure_events(files)
    observed = events.select(
        codec.event_id("departure").alias("id"), *codec.MESSAGE_NAMES,
        parse_iso("timestamp").alias("consumed_at"))
    flat = _changed_rows(observed)
    # All versions of a departure go to one file, so they are landed together and their own timestamps decide.
    landing.write_topic_files(codec.encode_events(flat.repartition("id")), _p(out, "topic"))
    records = landing.read_topic_files(spark, _p(out, "topic"), max_files=2)
    for q in landing.land_stream(records, _p(out, "landed"), _p(out, "rejects"),
                                 _p(out, "checkpoints")):
        q.awaitTermination()
    landed = spark.read.parquet(_p(out, "landed"))
    staged_root = _p(out, "staged_live")
    staged = write_version(stage_live_departures(landed, read_current(spark, staged_root)),
                           staged_root)
    return staged.select("id", "stop_id", "route_id", "agency", "scheduled_departure_time",
                         "actual_departure_time", "is_real_time", "trip_search_key",
                         "delay_seconds", "load_timestamp")


def _changed_rows(observed: DataFrame) -> DataFrame:
    """Full messages that pass the change filter (keyed by stop and trip key),
    in document-timestamp order."""
    return changes.changed_predictions(observed, ["consumed_at", "id"], F.lit(None).cast("timestamp_ntz"), F.col("consumed_at")) \
        .drop("consumed_at")


def refresh_marts_job(spark: SparkSession, folder: str, out: str) -> DataFrame:
    live = read_table(spark, folder, "live_departures")
    stream = landing_stream(live, _p(out, "landing"))
    q = refresh.refresh_marts(stream, _p(out, "marts"), _p(out, "checkpoints/refresh"))
    q.awaitTermination()
    rel = refresh.read_mart(spark, _p(out, "marts"), "reliability")
    return rel.select("route_id", "route_short_name", "agency", "date", "hour", "total_departures",
                      "on_time_pct", "avg_delay_seconds", "headway_count", "reliability_score")


def delay_incidents_job(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Follow the landed messages as a stream and return the incident log it leaves."""
    live = read_table(spark, folder, "live_departures")
    stream = landing_stream(live, _p(out, "landing"), batches=2)
    incidents.follow_incidents(stream, _p(out, "incident_log"), _p(out, "checkpoints/incidents")).awaitTermination()
    found = incidents.read_incidents(spark, _p(out, "incident_log"))
    return incidents.joined_incidents(incidents.hourly_runs(rename_landed(live.limit(0)))) if found is None else found


def local_operations_report(spark: SparkSession, folder: str, out: str, tz: str = "America/Los_Angeles", **scope) -> DataFrame:
    """Write the four marts in local time and report on every route and local day.

    ``scope`` holds the limits of :func:`in_scope`: agency, route_id, since and until.
    """
    staged = write_version(in_local_time(stage_live_departures(read_table(spark, folder, "live_departures")), tz),
                           _p(out, "staged_live"))
    reliability = write_version(marts.reliability_metrics(staged), _p(out, "reliability_metrics"))
    demand = write_version(marts.demand_metrics(staged), _p(out, "demand_metrics"))
    crowding = write_version(marts.crowding_metrics(staged), _p(out, "crowding_metrics"))
    revenue = write_version(marts.revenue_metrics(reliability), _p(out, "revenue_metrics"))
    return in_scope(operations_report(revenue, crowding, demand), **scope)


def measured_load_job(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Write the crowding mart with measured loads and recommend actions per route from it."""
    staged = write_version(stage_live_departures(read_table(spark, folder, "live_departures")), _p(out, "staged_live"))
    loaded = write_version(reports.with_measured_load(staged, read_table(spark, folder, "live_occupancy")),
                           _p(out, "measured_loads"))
    crowding = write_version(marts.crowding_metrics(loaded, measured="occupancy_ratio"), _p(out, "crowding_metrics"))
    reliability = write_version(marts.reliability_metrics(staged), _p(out, "reliability_metrics"))
    actions = marts.decision_support(reliability, marts.demand_metrics(staged), crowding,
                                     marts.revenue_metrics(reliability))
    return reports.measured_load_actions(actions, loaded)


# --- forecasts ---------------------------------------------------------------

def departure_delay_job(spark: SparkSession, folder: str, out: str, cutoff: _dt.datetime = _dt.datetime(2026, 3, 23)) -> DataFrame:
    """Train and save a delay model on departures before the cutoff, predict those after it and report the errors."""
    rows = write_version(delay_model.usable_departures(stage_live_departures(read_table(spark, folder, "live_departures"))), _p(out, "departures"))
    model = _p(out, "model")
    later = rows.where(F.col("scheduled_departure_time") >= ts_to_epoch(ntz(cutoff)))
    columns = ["id", "route_id", "scheduled_departure_time", "delay_seconds", "predicted_delay_seconds"]
    if not delay_model.train_delay_model(delay_model.past_departures(rows, cutoff), model):
        return later.limit(0).withColumn("predicted_delay_seconds", F.lit(0.0)).select(*columns)
    predicted = write_version(delay_model.predict_delays(later, model).select(*columns), _p(out, "predictions"))
    write_version(delay_model.prediction_errors(predicted, model), _p(out, "errors"))
    return predicted


def delay_training_job(spark: SparkSession, folder: str, out: str, as_of: _dt.datetime) -> DataFrame:
    """The delay training series; a report beside it says which gates were passed."""
    staged = write_version(stage_live_departures(read_table(spark, folder, "live_departures")), _p(out, "staged_live"))
    write_version(fc.delay_training_gates(staged, as_of), _p(out, "gates"))
    return fc.delay_training_series(staged, as_of)


def demand_training_job(spark: SparkSession, folder: str, out: str, as_of: _dt.datetime) -> DataFrame:
    """The demand training series; a report beside it says whether its gate was passed."""
    t = staged_timetable(spark, folder, as_of)
    live = stage_live_departures(read_table(spark, folder, "live_departures"))
    performance = write_version(tt.route_performance(t.routes, t.route_departures(), live), _p(out, "route_performance"))
    write_version(fc.demand_training_gate(fc.demand_training_rows(performance, as_of)), _p(out, "gates"))
    return fc.demand_training_series(performance, as_of)


def forecast_backtest_job(spark: SparkSession, folder: str, out: str, first: _dt.date = _dt.date(2026, 3, 16),
                          last: _dt.date = _dt.date(2026, 3, 29)) -> DataFrame:
    """Measure the demand and delay forecasts made on every date from first to last against what happened."""
    end = _dt.datetime.combine(last + _dt.timedelta(days=1), _dt.time())
    t = staged_timetable(spark, folder)
    dates = sch.service_dates(read_table(spark, folder, "gtfs_calendar"), read_table(spark, folder, "gtfs_calendar_dates"))
    # The earliest forecast looks further back than the latest, so the series covers both.
    months = 2 + -(-((last - first).days + 1) // 30)
    demand = write_version(sch.daily_scheduled_departures(t.stop_times, t.trips, dates, end, months_back=months), _p(out, "demand"))
    delays = write_version(backtest.daily_delays(stage_live_departures(read_table(spark, folder, "live_departures"))), _p(out, "delays"))
    return backtest.demand_backtest(demand, first, last).unionByName(backtest.delay_backtest(delays, first, last))


def demand_forecast_refresh(spark: SparkSession, folder: str, out: str,
                            as_of: _dt.datetime) -> DataFrame:
    """Daily scheduled departures per route -> fit -> publish (upsert, expire)."""
    t = staged_timetable(spark, folder, as_of)
    dates = sch.service_dates(read_table(spark, folder, "gtfs_calendar"),
                              read_table(spark, folder, "gtfs_calendar_dates"))
    series = write_version(sch.daily_scheduled_departures(t.stop_times, t.trips, dates, as_of),
                           _p(out, "demand_training"))
    forecast = fc.fit_and_forecast(series, ["agency", "route_id"], as_of, floor_zero=True)
    root = _p(out, "published_demand")
    published = write_version(
        fc.publish_forecast(forecast, t.routes, read_current(spark, root), "demand", as_of), root)
    return published.select("route_id", "route_short_name", "agency", "forecast_date",
                            "predicted_departures", "lower_bound", "upper_bound")


def delay_forecast_refresh(spark: SparkSession, folder: str, out: str,
                           as_of: _dt.datetime) -> DataFrame:
    """Delay training series with gates -> fit -> publish; gate failures are reported."""
    staged = stage_live_departures(read_table(spark, folder, "live_departures"))
    fc.delay_training_gates(staged, as_of).write.mode("append").parquet(_p(out, "delay_gates"))
    training = write_version(fc.delay_training_series(staged, as_of), _p(out, "delay_training"))
    forecast = fc.delay_forecast(training, as_of)
    routes = snap.latest_routes(read_table(spark, folder, "snapshot_files"))
    root = _p(out, "published_delay")
    published = write_version(
        fc.publish_forecast(forecast, routes, read_current(spark, root), "delay", as_of), root)
    return published.select("route_id", "route_short_name", "agency", "forecast_date",
                            "predicted_avg_delay", "lower_bound", "upper_bound")


def publish_forecasts_job(spark: SparkSession, folder: str, out: str,
                          as_of: _dt.datetime) -> DataFrame:
    """Publish this run's demand and delay forecasts into one published table."""
    t = staged_timetable(spark, folder, as_of)
    dates = sch.service_dates(read_table(spark, folder, "gtfs_calendar"),
                              read_table(spark, folder, "gtfs_calendar_dates"))
    demand = fc.demand_forecast(
        sch.daily_scheduled_departures(t.stop_times, t.trips, dates, as_of), as_of)
    staged = stage_live_departures(read_table(spark, folder, "live_departures"))
    delay = fc.delay_forecast(fc.delay_training_series(staged, as_of), as_of)
    routes = snap.latest_routes(read_table(spark, folder, "snapshot_files"))
    root = _p(out, "published_forecasts")
    existing = read_current(spark, root)
    with_demand = fc.publish_forecast(demand, t.routes, existing, "demand", as_of)
    return write_version(fc.publish_forecast(delay, routes, with_demand, "delay", as_of), root)


def route_report_job(spark: SparkSession, folder: str, out: str, as_of: _dt.datetime) -> DataFrame:
    t = staged_timetable(spark, folder, as_of)
    health = trp.route_health(t.routes, t.scheduled(),
                              stage_live_departures(read_table(spark, folder, "live_departures")))
    return export_route_report(health, _p(out, "route_report"))


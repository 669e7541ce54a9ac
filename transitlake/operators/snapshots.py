"""Unnesting API snapshots.

Snapshots nest stop entry -> route departures -> itineraries -> schedule
items (and route -> alerts, fares).  Each level is exploded with its
position so "last position in the file" orderings stay exact.  Latest-wins
and first-seen rules are grouped ``max``/``min`` aggregates over structs led
by the ordering fields, which combine map-side.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.functions import agency as ag
from transitlake.functions import codes
from transitlake.functions.delays import staging_class
from transitlake.functions.text import blank_to_null, first_present, join_key
from transitlake.functions.time import epoch_date, epoch_hour, epoch_to_ts, minus_days, ntz
from transitlake.operators.merge import latest_per_key
from transitlake.sources.snapshots import parse_documents


def _hash(*cols) -> F.Column:
    """md5 of the parts joined by '|', NULL parts written as a sentinel."""
    return F.md5(F.concat_ws("|", *[F.coalesce(F.col(c).cast("string") if isinstance(c, str)
                                               else c.cast("string"), F.lit("∅"))
                                    for c in cols]))


def snapshot_entries(files: DataFrame) -> DataFrame:
    """Stop entries of departure files that parse, one row per entry.

    Entries without a stop id (missing or '') are dropped.
    """
    p = parse_documents(files).filter((F.col("kind") == "departures") & F.col("parses"))
    e = p.select("source_file", "fetch_text", "fetch_timestamp",
                 F.posexplode("entries").alias("entry_pos", "entry"))
    stop = F.col("entry.stop")
    return e.filter(blank_to_null(stop.getField("global_stop_id")).isNotNull()).select(
        "source_file", "fetch_text", "fetch_timestamp", "entry_pos",
        stop.alias("stop"),
        F.col("entry.departures.route_departures").alias("route_departures"),
    )


def normalize_snapshots(files: DataFrame) -> DataFrame:
    """One row per stop entry of every departure envelope."""
    e = snapshot_entries(files)
    return e.select("source_file", F.col("stop.global_stop_id").alias("global_stop_id"),
                    F.col("stop.stop_name").alias("stop_name"),
                    F.coalesce(F.size("route_departures"), F.lit(0)).cast("int")
                    .alias("route_count"))


def route_sightings(entries: DataFrame) -> DataFrame:
    return entries.select("source_file", "fetch_text", "fetch_timestamp", "entry_pos", "stop",
                          F.posexplode("route_departures").alias("route_pos", "route"))


def schedule_items(entries: DataFrame) -> DataFrame:
    """One row per schedule item with its stop, route and itinerary."""
    r = route_sightings(entries)
    it = r.select("*", F.posexplode("route.itineraries").alias("itin_pos", "itin"))
    return it.select("*", F.posexplode("itin.schedule_items").alias("item_pos", "item"))


def flatten_departures(files: DataFrame) -> DataFrame:
    """One row per schedule item with departure time, stop and route present."""
    s = schedule_items(snapshot_entries(files))
    item = F.col("item")
    dep, sched = item.getField("departure_time"), item.getField("scheduled_departure_time")
    arr, sched_arr = item.getField("arrival_time"), item.getField("scheduled_arrival_time")
    s = s.filter(dep.isNotNull() & F.col("route.global_route_id").isNotNull())
    delay = F.coalesce(dep - sched, arr - sched_arr)
    out = s.select(
        "source_file",
        F.col("stop.global_stop_id").alias("stop_id"),
        F.col("route.global_route_id").alias("route_id"),
        F.coalesce(item.getField("trip_id"), item.getField("rt_trip_id")).alias("trip_id"),
        F.col("itin.direction_id").alias("direction_id"),
        sched.alias("scheduled_departure_time"),
        dep.alias("departure_time"),
        item.getField("is_real_time").alias("is_real_time"),
        item.getField("is_cancelled").alias("is_cancelled"),
        delay.cast("long").alias("delay_seconds"),
        staging_class(delay, sched, dep).alias("status"),
        epoch_to_ts(dep).alias("departure_ts"),
        epoch_date(dep).alias("departure_date"),
        epoch_hour(dep).alias("departure_hour"),
        (F.dayofweek(epoch_date(dep)) - 1).alias("day_of_week"),
        "fetch_timestamp",
    )
    key = _hash("stop_id", "route_id", "trip_id", "departure_time", "fetch_timestamp")
    return out.select(key.alias("departure_key"), "*")


def departure_events(files: DataFrame) -> DataFrame:
    """The flat live message for every schedule item of every departure file."""
    s = schedule_items(snapshot_entries(files))
    item = F.col("item")
    route_id = F.col("route.global_route_id")
    stop_id = F.col("stop.global_stop_id")
    short = first_present(F.col("route.route_short_name"), route_id)
    long_name = first_present(F.col("route.route_long_name"), short)
    sched = item.getField("scheduled_departure_time")
    dep = item.getField("departure_time")
    real = F.coalesce(item.getField("is_real_time"), F.lit(False))
    agency = ag.by_route(route_id)
    fallback_key = join_key(stop_id, route_id, F.col("itin.direction_id"), sched)
    delay = F.when(real & sched.isNotNull() & dep.isNotNull() & (sched != 0) & (dep != 0),
                   dep - sched)
    return s.select(
        "source_file",
        F.col("fetch_text").alias("timestamp"),
        stop_id.alias("global_stop_id"),
        F.col("stop.stop_name").alias("stop_name"),
        route_id.alias("global_route_id"),
        short.alias("route_short_name"),
        long_name.alias("route_long_name"),
        agency.alias("agency"),
        ag.city_of(agency).alias("city"),
        sched.alias("scheduled_departure_time"),
        dep.alias("departure_time"),
        real.alias("is_real_time"),
        F.coalesce(first_present(item.getField("trip_search_key"), item.getField("rt_trip_id")),
                   fallback_key).alias("trip_search_key"),
        delay.cast("int").alias("delay_seconds"),
    )


def flatten_stops(files: DataFrame) -> DataFrame:
    """One row per stop sighting in stop-search files, with code labels."""
    p = parse_documents(files).filter((F.col("kind") == "stops") & F.col("parses"))
    s = p.select("source_file", "fetch_timestamp", F.explode("doc.stops").alias("s"))
    st = F.col("s")
    out = s.select(
        "source_file",
        st.getField("global_stop_id").alias("global_stop_id"),
        st.getField("stop_name").alias("stop_name"),
        st.getField("stop_lat").alias("stop_lat"),
        st.getField("stop_lon").alias("stop_lon"),
        F.coalesce(st.getField("parent_station_global_stop_id"),
                   st.getField("parent_station").getField("global_stop_id"))
        .alias("parent_station_id"),
        codes.route_type_name(st.getField("route_type")).alias("route_type_name"),
        codes.location_type_name(st.getField("location_type")).alias("location_type_name"),
        codes.wheelchair_name(st.getField("wheelchair_boarding")).alias("wheelchair_name"),
        "fetch_timestamp",
    )
    return out.select(_hash("global_stop_id", "fetch_timestamp").alias("stop_key"), "*")


def flatten_alerts(files: DataFrame) -> DataFrame:
    """One row per route alert having a non-empty title or description."""
    r = route_sightings(snapshot_entries(files))
    a = r.select("source_file", "fetch_timestamp",
                 F.col("route.global_route_id").alias("route_id"),
                 F.explode("route.alerts").alias("a"))
    a = a.filter(blank_to_null(F.col("a.title")).isNotNull()
                 | blank_to_null(F.col("a.description")).isNotNull())
    out = a.select(
        "source_file", "route_id",
        F.col("a.title").alias("title"), F.col("a.description").alias("description"),
        F.col("a.severity").alias("severity"), F.col("a.effect").alias("effect"),
        F.col("a.cause").alias("cause"), F.col("a.url").alias("url"),
        F.col("a.created_at").alias("_created"),
        epoch_to_ts(F.col("a.created_at")).alias("created_at"),
        epoch_to_ts(F.col("a.updated_at")).alias("updated_at"),
        "fetch_timestamp",
    )
    key = _hash("route_id", "title", "_created", "fetch_timestamp")
    return out.select(key.alias("alert_key"), "source_file", "route_id", "title", "description",
                      "severity", "effect", "cause", "url", "created_at", "updated_at",
                      "fetch_timestamp")


def recent_alerts(alerts: DataFrame, as_of: _dt.datetime, days: int = 7, n: int = 20) -> DataFrame:
    """Newest distinct alerts with a display level."""
    end = ntz(as_of)
    a = alerts.filter((F.col("created_at") >= minus_days(end, days)) & (F.col("created_at") <= end))
    latest = latest_per_key(a.select("route_id", "title", "created_at", "fetch_timestamp",
                                     "description", "effect"),
                            ["route_id", "title", "created_at"], ["fetch_timestamp"])
    eff = F.upper(F.col("effect"))
    level = (F.when(eff.contains("DELAY") | eff.contains("SUSPEND"), F.lit("danger"))
             .when(eff.contains("MODIFIED"), F.lit("warning")).otherwise(F.lit("info")))
    return latest.select("route_id", "title", "description", "effect", level.alias("level"),
                         "created_at") \
        .orderBy(F.col("created_at").desc(), "route_id", "title").limit(n)


# Columns that order the versions of an entity; stored tables keep them.
ENTITY_VERSION = ("_ts", "_file", "_pos")


def snapshots_to_entities(files: DataFrame, versions: bool = False) -> DataFrame:
    """Departure entities, one per departure id; the latest file wins."""
    s = schedule_items(snapshot_entries(files))
    item = F.col("item")
    route_id = F.col("route.global_route_id")
    stop_id = F.col("stop.global_stop_id")
    sched = item.getField("scheduled_departure_time")
    dep = item.getField("departure_time")
    agency = F.coalesce(ag.prefix_before_colon(route_id), F.lit("UNKNOWN"))
    rows = s.select(
        join_key(stop_id, route_id, item.getField("trip_search_key"), sched).alias("departure_id"),
        F.col("fetch_timestamp").alias("_ts"), F.col("source_file").alias("_file"),
        F.struct("entry_pos", "route_pos", "itin_pos", "item_pos").alias("_pos"),
        stop_id.alias("stop_id"),
        route_id.alias("route_id"),
        F.coalesce(item.getField("trip_id"), item.getField("rt_trip_id")).alias("trip_id"),
        sched.alias("scheduled_departure_time"),
        dep.alias("actual_departure_time"),
        item.getField("is_real_time").alias("is_real_time"),
        item.getField("is_cancelled").alias("is_cancelled"),
        (dep - sched).cast("long").alias("delay_seconds"),
        F.col("itin.direction_id").alias("direction_id"),
        F.col("itin.direction_headsign").alias("direction_headsign"),
        agency.alias("agency"),
        ag.city_of(agency).alias("city"),
    )
    latest = latest_per_key(rows, ["departure_id"], list(ENTITY_VERSION))
    return latest if versions else latest.drop(*ENTITY_VERSION)


def entity_stops(files: DataFrame, versions: bool = False) -> DataFrame:
    """Stop table of the backfill: one row per stop id, the latest file wins."""
    e = snapshot_entries(files)
    rows = e.select(F.col("stop.global_stop_id").alias("stop_id"),
                    F.col("fetch_timestamp").alias("_ts"), F.col("source_file").alias("_file"),
                    F.col("entry_pos").alias("_pos"),
                    F.col("stop.stop_name").alias("stop_name"),
                    F.col("stop.stop_lat").alias("stop_lat"),
                    F.col("stop.stop_lon").alias("stop_lon"),
                    F.coalesce(F.col("stop.city_name"), F.lit(ag.BAY_AREA)).alias("city"))
    latest = latest_per_key(rows, ["stop_id"], list(ENTITY_VERSION))
    return latest if versions else latest.drop(*ENTITY_VERSION)


def entity_routes(files: DataFrame, versions: bool = False) -> DataFrame:
    """Route table of the backfill; the name joins the non-empty display elements."""
    r = route_sightings(snapshot_entries(files))
    elements = F.filter(F.col("route.compact_display_short_name.elements"),
                        lambda x: x.isNotNull() & (x != ""))
    rows = r.select(F.col("route.global_route_id").alias("route_id"),
                    F.col("fetch_timestamp").alias("_ts"), F.col("source_file").alias("_file"),
                    F.struct("entry_pos", "route_pos").alias("_pos"),
                    F.array_join(elements, " ").alias("route_name"),
                    F.col("route.route_short_name").alias("route_short_name"),
                    F.col("route.route_long_name").alias("route_long_name"),
                    F.coalesce(ag.prefix_before_colon(F.col("route.global_route_id")),
                               F.lit("UNKNOWN")).alias("agency"))
    rows = rows.filter(F.col("route_id").isNotNull())
    latest = latest_per_key(rows, ["route_id"], list(ENTITY_VERSION))
    return latest if versions else latest.drop(*ENTITY_VERSION)


def latest_routes(files: DataFrame) -> DataFrame:
    """One row per route id with its latest attributes and first fare."""
    r = route_sightings(snapshot_entries(files)).filter(F.col("route.global_route_id").isNotNull())
    route = F.col("route")
    mode = F.coalesce(route.getField("mode_name"), route.getField("mode"))
    fare = F.get(route.getField("fares"), 0)
    latest = F.max(F.struct(
        F.col("fetch_timestamp").alias("ts"), F.col("source_file").alias("file"),
        F.col("entry_pos").alias("ep"), F.col("route_pos").alias("rp"),
        route.getField("route_short_name").alias("route_short_name"),
        route.getField("route_long_name").alias("route_long_name"),
        route.getField("route_color").alias("route_color"),
        mode.alias("mode"),
        fare.getField("price_min").getField("value").alias("fare_min"),
        fare.getField("price_max").getField("value").alias("fare_max"),
        fare.getField("price_min").getField("currency_code").alias("fare_currency"),
    ))
    g = r.groupBy(F.col("route.global_route_id").alias("route_id")).agg(
        latest.alias("l"), F.min("fetch_timestamp").alias("first_seen"),
        F.max("fetch_timestamp").alias("last_seen"))
    return g.select(
        "route_id",
        F.upper(ag.prefix_before_colon(F.col("route_id"))).alias("agency"),
        F.col("l.route_short_name").alias("route_short_name"),
        F.col("l.route_long_name").alias("route_long_name"),
        F.col("l.route_color").alias("route_color"),
        F.col("l.mode").alias("mode"),
        codes.mode_route_type(F.col("l.mode")).cast("int").alias("route_type"),
        F.col("l.fare_min").alias("fare_min"),
        F.col("l.fare_max").alias("fare_max"),
        F.col("l.fare_currency").alias("fare_currency"),
        "first_seen", "last_seen",
    )


def stop_search_sightings(files: DataFrame) -> DataFrame:
    p = parse_documents(files).filter((F.col("kind") == "stops") & F.col("parses"))
    return p.select("source_file", "fetch_timestamp",
                    F.col("doc.location.name").alias("location_name"),
                    F.posexplode("doc.stops").alias("pos", "s"))


def discover_stops(files: DataFrame) -> DataFrame:
    """One row per stop across overlapping searches; the first search names the city."""
    s = stop_search_sightings(files).filter(blank_to_null(F.col("s.global_stop_id")).isNotNull())
    first = F.min(F.struct(
        F.col("fetch_timestamp").alias("ts"), F.col("source_file").alias("file"),
        F.col("pos").alias("pos"),
        F.col("s.stop_name").alias("stop_name"), F.col("s.stop_lat").alias("stop_lat"),
        F.col("s.stop_lon").alias("stop_lon"), F.col("location_name").alias("city")))
    g = s.groupBy(F.col("s.global_stop_id").alias("global_stop_id")).agg(
        first.alias("f"), F.countDistinct("source_file").alias("searches"))
    return g.select("global_stop_id", F.col("f.stop_name").alias("stop_name"),
                    F.col("f.stop_lat").alias("stop_lat"), F.col("f.stop_lon").alias("stop_lon"),
                    F.col("f.city").alias("city"), "searches")


def bucket_stops_by_agency(files: DataFrame, targets: Sequence[str] = ("BART", "VTA")) -> DataFrame:
    """Assign each stop sighting to the first matching target agency, else OTHER."""
    s = stop_search_sightings(files)
    sid = F.col("s.global_stop_id")
    name = F.coalesce(blank_to_null(F.get(F.col("s.agencies"), 0).getField("name")),
                      F.substring_index(sid, ":", 1))
    lower = F.lower(name)
    bucket = F.when(F.lit(False), F.lit(None))
    for t in targets:
        tl = F.lit(t.lower())
        bucket = bucket.when((lower != "") & (lower.contains(tl) | F.contains(tl, lower)), F.lit(t))
    bucket = bucket.otherwise(F.lit("OTHER"))
    return s.select("source_file", sid.alias("global_stop_id"), name.alias("agency_name"),
                    bucket.alias("bucket"))


def snapshot_summary(files: DataFrame) -> DataFrame:
    """Per parsing file: stop entries and schedule items listed."""
    p = parse_documents(files).filter(F.col("parses"))
    valid = F.filter(F.col("entries"), lambda e: blank_to_null(e["stop"]["global_stop_id"]).isNotNull())

    def items_of_entry(e):
        return F.aggregate(
            F.coalesce(e["departures"]["route_departures"], F.array()), F.lit(0).cast("long"),
            lambda acc, r: acc + F.aggregate(
                F.coalesce(r["itineraries"], F.array()), F.lit(0).cast("long"),
                lambda a2, it: a2 + F.coalesce(F.size(it["schedule_items"]), F.lit(0)).cast("long")))

    is_stops = F.col("kind") == "stops"
    dep_count = F.aggregate(F.coalesce(valid, F.array()), F.lit(0).cast("long"),
                            lambda acc, e: acc + items_of_entry(e))
    return p.select(
        "source_file", "kind",
        F.when(is_stops, F.col("doc.location.name")).alias("location_name"),
        F.when(is_stops, F.coalesce(F.size("doc.stops"), F.lit(0)))
        .otherwise(F.coalesce(F.size(valid), F.lit(0))).cast("long").alias("stop_count"),
        F.when(is_stops, F.lit(0).cast("long")).otherwise(dep_count).alias("departure_count"),
    )

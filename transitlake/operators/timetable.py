"""Staged timetable tables and their joins.

Every timetable key includes the agency: route ``20`` of one operator is
not route ``20`` of another.  Staging keeps the latest load day's version
of each key; the route departures join reaches routes *through trips*, so
its output has exactly one row per staged stop time.

Dimension sides (routes, stops) are not hinted for broadcast: adaptive
execution measures them at runtime and broadcasts only when they are below
the broadcast threshold, falling back to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.operators.merge import merge_upsert
from transitlake.sources.gtfs import feed_load_day

STAGED_STOP_COLUMNS = ("agency", "stop_id", "stop_code", "stop_name", "stop_desc", "stop_lat",
                       "stop_lon", "zone_id", "stop_url", "location_type", "parent_station",
                       "load_day")
STAGED_ROUTE_COLUMNS = ("agency", "route_id", "agency_id", "route_short_name", "route_long_name",
                        "route_desc", "route_type", "route_url", "route_color",
                        "route_text_color", "load_day")
STAGED_TRIP_COLUMNS = ("agency", "trip_id", "route_id", "service_id", "trip_headsign",
                       "trip_short_name", "direction_id", "block_id", "shape_id",
                       "wheelchair_accessible", "load_day")
STAGED_STOP_TIME_COLUMNS = ("agency", "trip_id", "stop_id", "stop_sequence", "arrival_time",
                            "departure_time", "stop_headsign", "pickup_type", "drop_off_type",
                            "shape_dist_traveled", "timepoint", "service_date")


def _stage(landed: DataFrame, staged: DataFrame | None, keys, order, columns,
           day_col: str = "load_day") -> DataFrame:
    """Merge landed rows into the staged table; the latest version of a key wins.

    Feeds of several agencies arrive on one day, corrected feeds on the day of
    the first, and older feeds late, so no date may stand for what is already
    loaded: the order of versions alone decides.
    """
    rows = landed
    if day_col == "load_day":
        rows = rows.withColumn("load_day", feed_load_day(F.col("feed_id")))
    for k in keys:
        rows = rows.filter(F.col(k).isNotNull())
    rows = rows.select(*columns)
    return merge_upsert(staged.select(*columns) if staged is not None else None,
                        rows, list(keys), list(order))


def stage_stops(landed: DataFrame, staged: DataFrame | None = None) -> DataFrame:
    """One row per (agency, stop_id): the latest load day, then the greatest
    (stop_name, stop_lat, stop_lon)."""
    return _stage(landed, staged, ["agency", "stop_id"],
                  ["load_day", "stop_name", "stop_lat", "stop_lon"], STAGED_STOP_COLUMNS)


def stage_routes(landed: DataFrame, staged: DataFrame | None = None) -> DataFrame:
    """One row per (agency, route_id): the latest load day, then the greatest
    (short name, long name, type)."""
    return _stage(landed, staged, ["agency", "route_id"],
                  ["load_day", "route_short_name", "route_long_name", "route_type"],
                  STAGED_ROUTE_COLUMNS)


def stage_trips(landed: DataFrame, staged: DataFrame | None = None) -> DataFrame:
    """One row per (agency, trip_id): the latest load day, then the greatest
    (route, service, direction)."""
    return _stage(landed, staged, ["agency", "trip_id"],
                  ["load_day", "route_id", "service_id", "direction_id"], STAGED_TRIP_COLUMNS)


def stage_stop_times(landed: DataFrame, staged: DataFrame | None = None) -> DataFrame:
    """One row per (agency, trip, stop, sequence): the latest load day, then
    the greatest (departure, arrival, distance)."""
    return _stage(landed, staged, ["agency", "trip_id", "stop_id", "stop_sequence"],
                  ["service_date", "departure_time", "arrival_time", "shape_dist_traveled"],
                  STAGED_STOP_TIME_COLUMNS, day_col="service_date")


def route_departures(stop_times: DataFrame, trips: DataFrame, routes: DataFrame,
                     stops: DataFrame) -> DataFrame:
    """Each staged stop time with its trip, route and stop attributes.

    Three left joins, each on agency plus id and each against a table that
    is unique on that key, so the row count equals the stop-time count.
    """
    st = stop_times.select("agency", "trip_id", "stop_id", "stop_sequence", "arrival_time",
                           "departure_time")
    tr = trips.select("agency", "trip_id", "route_id", "service_id", "direction_id",
                      "trip_headsign")
    ro = routes.select("agency", "route_id", "route_short_name", "route_long_name", "route_type")
    so = stops.select("agency", "stop_id", "stop_name", "stop_lat", "stop_lon")
    j = (st.join(tr, ["agency", "trip_id"], "left")
         .join(ro, ["agency", "route_id"], "left")
         .join(so, ["agency", "stop_id"], "left"))
    return j.select("agency", "trip_id", "stop_id", "stop_sequence", "arrival_time",
                    "departure_time", "route_id", "service_id", "direction_id", "trip_headsign",
                    "route_short_name", "route_long_name", "route_type", "stop_name", "stop_lat",
                    "stop_lon")


def scheduled_departures(stop_times: DataFrame, trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Stop times whose trip is staged and whose trip's route is staged,
    with the trip's route and service (inner joins on agency plus id)."""
    st = stop_times.select("agency", "trip_id", "stop_id", "stop_sequence", "departure_time",
                           "arrival_time", "service_date")
    tr = trips.select("agency", "trip_id", "route_id", "service_id")
    ro = routes.select("agency", "route_id", "route_short_name", "route_long_name", "route_color")
    return st.join(tr, ["agency", "trip_id"]).join(ro, ["agency", "route_id"])


def known_trip_stop_times(stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    """Stop times whose (agency, trip_id) is a staged trip, with its route."""
    tr = trips.select("agency", "trip_id", "route_id", "service_id")
    return stop_times.join(tr, ["agency", "trip_id"])


def served_stops(stops: DataFrame, stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    """Staged stops served by at least one known trip of the same agency."""
    serving = known_trip_stop_times(stop_times.select("agency", "trip_id", "stop_id"), trips) \
        .select("agency", "stop_id")
    return stops.join(serving, ["agency", "stop_id"], "left_semi") \
        .select("agency", "stop_id", "stop_name")


def route_performance(routes: DataFrame, departures: DataFrame, staged_live: DataFrame) -> DataFrame:
    """Timetable size and live punctuality per staged route.

    Timetable measures are aggregated per route before joining, and the live
    measures per (route, agency), so each join is one-to-one.  Live ids rarely
    equal timetable ids, so unmatched routes get 0, 0 and 100.
    """
    size = (departures.filter(F.col("route_id").isNotNull())
            .groupBy("agency", "route_id").agg(
                F.countDistinct("trip_id").alias("total_trips"),
                F.countDistinct("stop_id").alias("total_stops"),
                F.count(F.lit(1)).alias("total_departures")))
    d = F.col("delay_seconds")
    live = (staged_live.filter(F.col("is_real_time"))
            .groupBy("route_id", F.coalesce(F.col("agency"), F.lit("UNKNOWN")).alias("agency"))
            .agg(F.count(F.lit(1)).alias("streaming_departures"),
                 F.avg(F.when(d > 0, d)).alias("avg_delay_seconds"),
                 F.count_if(d.between(-300, 300)).alias("_ok")))
    r = routes.filter(F.col("agency").isNotNull()).select(
        "route_id", "agency", "route_short_name", "route_long_name")
    j = r.join(size, ["agency", "route_id"], "left").join(live, ["route_id", "agency"], "left")
    return j.select(
        "route_id", "agency", "route_short_name", "route_long_name",
        F.coalesce("total_trips", F.lit(0)).cast("long").alias("total_trips"),
        F.coalesce("total_stops", F.lit(0)).cast("long").alias("total_stops"),
        F.coalesce("total_departures", F.lit(0)).cast("long").alias("total_departures"),
        F.coalesce("streaming_departures", F.lit(0)).cast("long").alias("streaming_departures"),
        F.coalesce("avg_delay_seconds", F.lit(0.0)).alias("avg_delay_seconds"),
        F.coalesce(F.try_divide(100.0 * F.col("_ok"), F.col("streaming_departures").cast("double")),
                   F.lit(100.0)).alias("on_time_performance"),
    )

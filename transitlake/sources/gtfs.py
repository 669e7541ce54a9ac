"""Landing extracted GTFS feed rows.

Extracted rows are all text, exactly as in the feed CSV, with the member's
``source_file`` path (``.../gtfs/<AGENCY>/<yyyy>/<mm>/<dd>/<member>.txt``).
Landing types them leniently (a bad number never fails the load), tags the
agency and feed, and writes one Parquet partition per ``feed_id`` so a
reload replaces exactly that feed.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.functions.text import (agency_from_path, lenient_double, lenient_int,
                                        load_day_from_path)
from transitlake.functions.time import ntz


def _feed_columns(source_file: Column, as_of: _dt.datetime) -> tuple[Column, Column, Column]:
    agency = agency_from_path(source_file)
    load_day = F.coalesce(load_day_from_path(source_file), F.to_date(ntz(as_of)))
    feed_id = F.concat(agency, F.lit("_"), F.date_format(load_day, "yyyyMMdd"))
    return agency, load_day, feed_id


def _text(raw: DataFrame, name: str) -> Column:
    if name in raw.columns:
        return F.col(name).cast("string")
    return F.lit(None).cast("string")


def land_gtfs_stops(raw: DataFrame, as_of: _dt.datetime) -> DataFrame:
    agency, _, feed_id = _feed_columns(F.col("source_file"), as_of)
    return raw.select(
        _text(raw, "stop_id").alias("stop_id"),
        _text(raw, "stop_code").alias("stop_code"),
        _text(raw, "stop_name").alias("stop_name"),
        _text(raw, "stop_desc").alias("stop_desc"),
        lenient_double(_text(raw, "stop_lat")).alias("stop_lat"),
        lenient_double(_text(raw, "stop_lon")).alias("stop_lon"),
        _text(raw, "zone_id").alias("zone_id"),
        _text(raw, "stop_url").alias("stop_url"),
        lenient_int(_text(raw, "location_type"), 0).alias("location_type"),
        _text(raw, "parent_station").alias("parent_station"),
        agency.alias("agency"),
        feed_id.alias("feed_id"),
        ntz(as_of).alias("loaded_at"),
    )


def land_gtfs_routes(raw: DataFrame, as_of: _dt.datetime) -> DataFrame:
    agency, _, feed_id = _feed_columns(F.col("source_file"), as_of)
    return raw.select(
        _text(raw, "route_id").alias("route_id"),
        _text(raw, "agency_id").alias("agency_id"),
        _text(raw, "route_short_name").alias("route_short_name"),
        _text(raw, "route_long_name").alias("route_long_name"),
        _text(raw, "route_desc").alias("route_desc"),
        lenient_int(_text(raw, "route_type")).alias("route_type"),
        _text(raw, "route_url").alias("route_url"),
        _text(raw, "route_color").alias("route_color"),
        _text(raw, "route_text_color").alias("route_text_color"),
        agency.alias("agency"),
        feed_id.alias("feed_id"),
        ntz(as_of).alias("loaded_at"),
    )


def land_gtfs_trips(raw: DataFrame, as_of: _dt.datetime) -> DataFrame:
    agency, _, feed_id = _feed_columns(F.col("source_file"), as_of)
    return raw.select(
        _text(raw, "trip_id").alias("trip_id"),
        _text(raw, "route_id").alias("route_id"),
        _text(raw, "service_id").alias("service_id"),
        _text(raw, "trip_headsign").alias("trip_headsign"),
        _text(raw, "trip_short_name").alias("trip_short_name"),
        lenient_int(_text(raw, "direction_id")).alias("direction_id"),
        _text(raw, "block_id").alias("block_id"),
        _text(raw, "shape_id").alias("shape_id"),
        lenient_int(_text(raw, "wheelchair_accessible")).alias("wheelchair_accessible"),
        agency.alias("agency"),
        feed_id.alias("feed_id"),
        ntz(as_of).alias("loaded_at"),
    )


def land_gtfs_stop_times(raw: DataFrame, as_of: _dt.datetime) -> DataFrame:
    agency, load_day, feed_id = _feed_columns(F.col("source_file"), as_of)
    return raw.select(
        _text(raw, "trip_id").alias("trip_id"),
        _text(raw, "arrival_time").alias("arrival_time"),
        _text(raw, "departure_time").alias("departure_time"),
        _text(raw, "stop_id").alias("stop_id"),
        lenient_int(_text(raw, "stop_sequence"), 0).alias("stop_sequence"),
        _text(raw, "stop_headsign").alias("stop_headsign"),
        lenient_int(_text(raw, "pickup_type"), 0).alias("pickup_type"),
        lenient_int(_text(raw, "drop_off_type"), 0).alias("drop_off_type"),
        lenient_double(_text(raw, "shape_dist_traveled")).alias("shape_dist_traveled"),
        lenient_int(_text(raw, "timepoint"), 1).alias("timepoint"),
        load_day.alias("service_date"),
        agency.alias("agency"),
        feed_id.alias("feed_id"),
        ntz(as_of).alias("loaded_at"),
    )


LANDERS = {
    "stops": land_gtfs_stops,
    "routes": land_gtfs_routes,
    "trips": land_gtfs_trips,
    "stop_times": land_gtfs_stop_times,
}


def write_landed(landed: DataFrame, path: str) -> DataFrame:
    """Write landed rows partitioned by feed, replacing only this load's feeds; returns the whole table."""
    (landed.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("feed_id").parquet(path))
    return landed.sparkSession.read.schema(landed.schema).parquet(path).select(*landed.columns)


def feed_load_day(feed_id: Column) -> Column:
    """Load day encoded in a feed id ``<agency>_<yyyyMMdd>``."""
    return F.try_to_date(F.regexp_extract(feed_id, r"_([0-9]{8})$", 1), "yyyyMMdd")

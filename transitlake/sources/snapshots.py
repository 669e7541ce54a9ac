"""API snapshot files: schemas, parsing, landing and archiving.

Each snapshot file is one JSON document.  Departure files come in four
envelopes (one stop object; a map by stop id under ``departures``; a list
under ``departures``; a bare list), stop-search files hold ``location`` and
``stops[]``.  Documents are parsed with explicit schemas that name only the
fields the operators read, so the parser skips everything else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlake.functions.time import parse_iso

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
DBL = T.DoubleType()
B = T.BooleanType()


def _f(name, dtype):
    return T.StructField(name, dtype, True)


PARENT_STATION = T.StructType([_f("global_stop_id", S), _f("station_name", S)])

STOP = T.StructType([
    _f("global_stop_id", S), _f("stop_name", S), _f("stop_code", S),
    _f("stop_lat", DBL), _f("stop_lon", DBL), _f("route_type", I), _f("location_type", I),
    _f("distance", I), _f("wheelchair_boarding", I), _f("raw_stop_id", S), _f("rt_stop_id", S),
    _f("city_name", S), _f("parent_station_global_stop_id", S),
    _f("parent_station", PARENT_STATION),
    _f("agencies", T.ArrayType(T.StructType([_f("name", S)]))),
])

PRICE = T.StructType([_f("value", DBL), _f("currency_code", S)])

SCHEDULE_ITEM = T.StructType([
    _f("arrival_time", L), _f("departure_time", L), _f("scheduled_arrival_time", L),
    _f("scheduled_departure_time", L), _f("is_real_time", B), _f("is_cancelled", B),
    _f("rt_trip_id", S), _f("trip_search_key", S), _f("trip_id", S), _f("occupancy_status", S),
])

ITINERARY = T.StructType([
    _f("direction_id", I), _f("direction_headsign", S), _f("headsign", S),
    _f("merged_headsign", S), _f("schedule_items", T.ArrayType(SCHEDULE_ITEM)),
])

ALERT = T.StructType([
    _f("title", S), _f("description", S), _f("severity", S), _f("effect", S), _f("cause", S),
    _f("url", S), _f("created_at", L), _f("updated_at", L),
])

ROUTE_DEPARTURE = T.StructType([
    _f("global_route_id", S), _f("route_short_name", S), _f("route_long_name", S),
    _f("route_color", S), _f("route_text_color", S), _f("mode_name", S), _f("mode", S),
    _f("compact_display_short_name", T.StructType([_f("elements", T.ArrayType(S))])),
    _f("fares", T.ArrayType(T.StructType([_f("price_min", PRICE), _f("price_max", PRICE)]))),
    _f("alerts", T.ArrayType(ALERT)),
    _f("itineraries", T.ArrayType(ITINERARY)),
])

DEPARTURES = T.StructType([_f("route_departures", T.ArrayType(ROUTE_DEPARTURE))])

ENTRY = T.StructType([_f("stop", STOP), _f("departures", DEPARTURES)])

# Top level of an object document; ``departures`` stays raw text because
# its shape depends on the envelope.
DOCUMENT = T.StructType([
    _f("timestamp", S),
    _f("stop", STOP),
    _f("departures", S),
    _f("location", T.StructType([_f("name", S), _f("lat", DBL), _f("lon", DBL)])),
    _f("stops", T.ArrayType(STOP)),
])


def kind_of(path: Column) -> Column:
    return (F.when(path.contains("/departures/"), F.lit("departures"))
            .when(path.contains("/stops/"), F.lit("stops")))


def parse_documents(files: DataFrame) -> DataFrame:
    """Parsed snapshot files; malformed JSON is flagged in ``parses``.

    Columns: source_file, body, kind, parses, is_list, doc (struct), entries
    (array of stop entries for departure files, NULL otherwise), fetch_text,
    fetch_timestamp.
    """
    body = F.col("body")
    trimmed = F.ltrim(body)
    is_list = trimmed.startswith("[")
    doc = F.when(~is_list, F.from_json(body, DOCUMENT))
    dep_text = F.ltrim(doc.getField("departures"))
    single = F.array(F.struct(doc.getField("stop").alias("stop"),
                              F.from_json(doc.getField("departures"), DEPARTURES)
                              .alias("departures")))
    by_map = F.map_values(F.from_json(doc.getField("departures"), T.MapType(S, ENTRY)))
    in_list = F.from_json(doc.getField("departures"), T.ArrayType(ENTRY))
    bare = F.from_json(body, T.ArrayType(ENTRY))
    entries = (F.when(is_list, bare)
               .when(dep_text.startswith("["), in_list)
               .when(dep_text.startswith("{") & doc.getField("stop").isNotNull(), single)
               .when(dep_text.startswith("{"), by_map))
    fetch_text = doc.getField("timestamp")
    return files.select(
        "source_file", "body",
        kind_of(F.col("source_file")).alias("kind"),
        F.try_parse_json(body).isNotNull().alias("parses"),
        is_list.alias("is_list"),
        doc.alias("doc"),
        F.when(kind_of(F.col("source_file")) == "departures", entries).alias("entries"),
        fetch_text.alias("fetch_text"),
        parse_iso(fetch_text).alias("fetch_timestamp"),
    )


def land_snapshots(files: DataFrame) -> DataFrame:
    """One row per file that parses, with its headline fields."""
    p = parse_documents(files).filter(F.col("parses"))
    doc = F.col("doc")
    is_dep = F.col("kind") == "departures"
    is_stops = F.col("kind") == "stops"
    stop = doc.getField("stop")
    return p.select(
        "source_file", "kind",
        F.col("body").alias("raw_json"),
        "fetch_timestamp",
        F.when(is_dep, F.coalesce(stop.getField("global_stop_id"), F.lit("")))
        .alias("stop_global_id"),
        F.when(is_dep, F.coalesce(stop.getField("stop_name"), F.lit(""))).alias("stop_name"),
        F.when(is_stops, doc.getField("location").getField("name")).alias("location_name"),
        F.when(is_stops, doc.getField("location").getField("lat")).alias("location_lat"),
        F.when(is_stops, doc.getField("location").getField("lon")).alias("location_lon"),
        F.when(is_stops, F.coalesce(F.size(doc.getField("stops")), F.lit(0)))
        .cast("int").alias("stop_count"),
    )


def quarantined_snapshots(files: DataFrame) -> DataFrame:
    """Files whose body is not valid JSON, with their path."""
    return files.filter(F.try_parse_json(F.col("body")).isNull()) \
        .select("source_file", "body", "modified_at")


def archive_rows(files: DataFrame) -> DataFrame:
    """Parsing files with a readable fetch time, with hourly partition parts."""
    p = parse_documents(files).filter(F.col("parses") & F.col("fetch_timestamp").isNotNull())
    ts = F.col("fetch_timestamp")
    return p.select("source_file", "kind", F.year(ts).alias("year"), F.month(ts).alias("month"),
                    F.dayofmonth(ts).alias("day"), F.hour(ts).alias("hour"), "body")


def write_archive(rows: DataFrame, path: str) -> None:
    """Write each body once under ``kind/year=/month=/day=/hour=``."""
    (rows.select("body", F.coalesce("kind", F.lit("other")).alias("kind"),
                 "year", "month", "day", "hour")
     .write.mode("append").partitionBy("kind", "year", "month", "day", "hour").text(path))

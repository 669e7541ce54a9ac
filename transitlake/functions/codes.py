"""Code-to-label tables of the GTFS and snapshot data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from transitlake.functions.time import col_

# GTFS route_type code -> label; any other code (and NULL) is 'Other'.
ROUTE_TYPE_NAMES = {
    0: "Tram/Streetcar",
    1: "Subway/Metro",
    2: "Rail",
    3: "Bus",
    4: "Ferry",
    5: "Cable Tram",
    6: "Aerial Lift",
    7: "Funicular",
    11: "Trolleybus",
    12: "Monorail",
}

# GTFS location_type code -> label; anything else is 'Unknown'.
LOCATION_TYPE_NAMES = {
    0: "Stop/Platform",
    1: "Station",
    2: "Entrance/Exit",
    3: "Generic Node",
    4: "Boarding Area",
}

# wheelchair_boarding code -> label; anything else is 'Unknown'.
WHEELCHAIR_NAMES = {
    0: "No Information",
    1: "Accessible",
    2: "Not Accessible",
}

# Snapshot mode name (lower-cased) -> GTFS route type; anything else is 99.
MODE_ROUTE_TYPES = {
    "tram": 0,
    "streetcar": 0,
    "subway": 1,
    "metro": 1,
    "rail": 2,
    "bus": 3,
    "ferry": 4,
}


def _lookup(c: Column, table: dict, default) -> Column:
    pairs = []
    for k, v in table.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), c), F.lit(default))


def route_type_name(c) -> Column:
    return _lookup(col_(c).cast("int"), ROUTE_TYPE_NAMES, "Other")


def location_type_name(c) -> Column:
    return _lookup(col_(c).cast("int"), LOCATION_TYPE_NAMES, "Unknown")


def wheelchair_name(c) -> Column:
    return _lookup(col_(c).cast("int"), WHEELCHAIR_NAMES, "Unknown")


def mode_route_type(c) -> Column:
    return _lookup(F.lower(col_(c)), MODE_ROUTE_TYPES, 99)

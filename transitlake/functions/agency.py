"""Agency and city tags derived from ids.

Live ids carry their operator as a prefix (``BART:50012``).  Four tagging
policies exist because different writers derived the agency differently;
each is kept as its own expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from transitlake.functions.text import blank_to_null
from transitlake.functions.time import col_

# Agencies recognised from route ids, in the order they are tried.
KNOWN_AGENCIES = ("BART", "VTA", "MUNI")

# City of each agency; anything else is 'Unknown'.
SAN_JOSE = "San Jose"
BAY_AREA = "San Francisco Bay Area"


def prefix_before_colon(c) -> Column:
    """Text before the first ':'; NULL when there is no ':'."""
    c = col_(c)
    return F.when(F.instr(c, ":") > 0, F.substring_index(c, ":", 1))


def by_prefix(route_id) -> Column:
    return F.coalesce(prefix_before_colon(route_id), F.lit("UNKNOWN"))


def by_route(route_id) -> Column:
    r = col_(route_id)
    return (
        F.when(r.startswith("BART:"), F.lit("BART"))
        .when(r.startswith("VTA"), F.lit("VTA"))
        .when(r.startswith("MUNI:"), F.lit("MUNI"))
        .otherwise(F.lit("Unknown"))
    )


def by_stop_first(stop_id, route_id) -> Column:
    prefix = F.upper(prefix_before_colon(stop_id))
    r = col_(route_id)
    from_route = (
        F.when(r.contains("BART"), F.lit("BART"))
        .when(r.contains("VTA"), F.lit("VTA"))
        .when(r.contains("MUNI"), F.lit("MUNI"))
        .otherwise(F.lit("Unknown"))
    )
    return (
        F.when(prefix.isin("CALT", "CALTRAIN"), F.lit("Caltrain"))
        .when(prefix.isNotNull(), prefix)
        .otherwise(from_route)
    )


def by_payload(agency, route_id, stop_id) -> Column:
    route_tag = by_route(route_id)
    stop_prefix = prefix_before_colon(stop_id)
    return F.coalesce(
        blank_to_null(agency),
        F.when(route_tag != "Unknown", route_tag),
        F.when(stop_prefix.isin(*KNOWN_AGENCIES), stop_prefix),
        F.lit("Unknown"),
    )


def city_of(agency) -> Column:
    a = col_(agency)
    return (
        F.when(a == "VTA", F.lit(SAN_JOSE))
        .when(a.isin("BART", "MUNI"), F.lit(BAY_AREA))
        .otherwise(F.lit("Unknown"))
    )

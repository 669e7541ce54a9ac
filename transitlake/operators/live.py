"""Staging of landed live departure messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.operators.merge import admit_newer, merge_upsert

STAGED_LIVE_COLUMNS = (
    "id", "timestamp", "stop_id", "stop_name", "route_id", "route_short_name",
    "route_long_name", "agency", "city", "scheduled_departure_time",
    "actual_departure_time", "is_real_time", "trip_search_key", "delay_seconds",
    "load_timestamp",
)

# Latest version of an id: latest load, then greatest timestamp text, then
# greatest predicted departure; remaining columns break exact ties.
LIVE_VERSION_ORDER = ("load_timestamp", "timestamp", "actual_departure_time")


def rename_landed(landed: DataFrame) -> DataFrame:
    """Landed topic messages in the staged column names."""
    return landed.select(
        F.col("id"),
        F.col("timestamp"),
        F.col("global_stop_id").alias("stop_id"),
        F.col("stop_name"),
        F.col("global_route_id").alias("route_id"),
        F.col("route_short_name"),
        F.col("route_long_name"),
        F.col("agency"),
        F.col("city"),
        F.col("scheduled_departure_time").cast("long"),
        F.col("departure_time").cast("long").alias("actual_departure_time"),
        F.col("is_real_time").cast("boolean"),
        F.col("trip_search_key"),
        F.col("delay_seconds").cast("int"),
        F.col("consumed_at").cast("timestamp_ntz").alias("load_timestamp"),
    )


def stage_live_departures(landed: DataFrame, staged: DataFrame | None = None) -> DataFrame:
    """One row per event id, the latest version winning.

    With ``staged`` given, only landed rows above the staged table's
    load-time high-water mark are admitted and merged into it; the result
    equals one full run over all rows.
    """
    rows = rename_landed(landed)
    rows = admit_newer(rows, staged, "load_timestamp")
    return merge_upsert(staged.select(*STAGED_LIVE_COLUMNS) if staged is not None else None,
                        rows, ["id"], list(LIVE_VERSION_ORDER))

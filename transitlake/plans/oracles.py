"""Reference SQL for queries whose result SQL can state exactly.

The ``.sql`` files sit beside the operators in ``operators/sql`` and read
the raw input tables under their own names (``live_departures``,
``gtfs_calendar``, ...), so any SQL engine with those tables registered as
views can recompute the result independently of Spark.
"""

from __future__ import annotations

from importlib import resources

# Query name -> SQL file computing the same rows.
ORACLE_FILES = {
    "classify_delays": "delay_classes.sql",
    "delay_severity_distribution": "severity_counts.sql",
    "headways": "stop_route_headways.sql",
    "reliability_metrics": "hourly_route_reliability.sql",
    "demand_metrics": "daily_stop_route_demand.sql",
    "crowding_metrics": "hourly_route_crowding.sql",
    "live_hourly_profile": "live_hour_profile.sql",
    "service_dates": "calendar_service_dates.sql",
    "most_delayed_routes": "most_delayed_routes.sql",
    "delay_analysis": "route_delay_ranking.sql",
    "observed_kpis": "live_headline_figures.sql",
    "agency_delay_summary": "agency_recent_delays.sql",
    "stream_freshness": "stream_activity.sql",
    "sample_by_agency": "agency_preview_rows.sql",
    "hourly_heatmap": "recent_hour_grid.sql",
    "busiest_stops": "stop_day_totals.sql",
    "mart_profile": "reliability_rollups.sql",
    "live_feed": "recent_feed_rows.sql",
    "list_dimension": "filter_menu_values.sql",
}

# Files that read another query's result by name: name -> (view, file it reads).
COMPOSED = {
    "recent_hour_grid.sql": ("reliability_mart", "hourly_route_reliability.sql"),
    "stop_day_totals.sql": ("demand_mart", "daily_stop_route_demand.sql"),
    "reliability_rollups.sql": ("reliability_mart", "hourly_route_reliability.sql"),
}


def read_sql(file_name: str) -> str:
    """The file's SQL, with any result it reads by name defined in front."""
    text = resources.files("transitlake.operators").joinpath("sql", file_name).read_text("utf-8")
    if file_name in COMPOSED:
        view, inner = COMPOSED[file_name]
        text = f"WITH {view} AS (\n{read_sql(inner)}\n)\n{text}"
    return text


def oracle_sql() -> dict[str, str]:
    return {name: read_sql(f) for name, f in ORACLE_FILES.items()}

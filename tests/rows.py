"""Builders for small hand-made input rows used by the tests."""

from __future__ import annotations

import datetime as _dt

from transitlake.streaming.codec import MESSAGE_SCHEMA

LIVE_DDL = (
    "id string, timestamp string, global_stop_id string, stop_name string, "
    "global_route_id string, route_short_name string, route_long_name string, agency string, "
    "city string, scheduled_departure_time bigint, departure_time bigint, is_real_time boolean, "
    "trip_search_key string, delay_seconds int, consumed_at timestamp_ntz"
)

BASE_EPOCH = 1772438400  # 2026-03-02 08:00:00 UTC


def live_row(id, sched, delay, stop="BART:1", route="BART:50000", short="1", agency="BART",
             consumed=None, trip="BART:t1", real=True, actual=None, timestamp=None):
    """One landed live message; ``actual`` defaults to scheduled + delay."""
    if actual is None and sched is not None:
        actual = sched + (delay or 0)
    consumed = consumed or _dt.datetime(2026, 3, 2, 8, 0, 0)
    timestamp = timestamp or consumed.isoformat()
    return (id, timestamp, stop, "Stop", route, short, "Long name", agency, "San Jose", sched,
            actual, real, trip, delay, consumed)


def live_df(spark, rows):
    return spark.createDataFrame(rows, LIVE_DDL)


def message_schema():
    return MESSAGE_SCHEMA

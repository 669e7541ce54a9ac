"""Jobs run twice in one folder, and reports over empty inputs."""

from __future__ import annotations

import datetime as _dt

from transitlake.operators.live import stage_live_departures
from transitlake.operators.live_reports import live_stats
from transitlake.operators.timetable_reports import route_health
from transitlake.plans import jobs

from rows import live_df

AS_OF = _dt.datetime(2026, 3, 30)


def test_publishing_forecasts_twice_keeps_one_row_per_key(spark, sf0001, scratch):
    first = jobs.publish_forecasts_job(spark, sf0001, scratch, AS_OF).collect()
    again = jobs.publish_forecasts_job(spark, sf0001, scratch, AS_OF + _dt.timedelta(hours=1))
    assert again.count() == len(first) == again.select("route_id", "agency", "forecast_date").distinct().count()
    later = jobs.publish_forecasts_job(spark, sf0001, scratch, AS_OF + _dt.timedelta(days=3))
    assert later.select("forecast_generated_at").distinct().count() == 1  # older runs have expired


def test_live_stats_without_loads(spark):
    row = live_stats(stage_live_departures(live_df(spark, [])), AS_OF).first().asDict()
    assert row.pop("total") == 0 and row.pop("scope") == "last_7_days" and set(row.values()) == {None}


def test_route_health_without_departures_is_average(spark):
    routes = spark.createDataFrame([("VTA", "1", "1", "One", "FFFFFF")],
                                   "agency string, route_id string, route_short_name string, route_long_name string, route_color string")
    scheduled = spark.createDataFrame([], "agency string, route_id string, trip_id string, stop_id string, "
                                          "stop_sequence int, departure_time string")
    row = route_health(routes, scheduled, stage_live_departures(live_df(spark, []))).first()
    assert (row.reliability, row.on_time, row.status) == (50.0, 95.0, "warning")

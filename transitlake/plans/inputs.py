"""Building the common staged inputs from a folder of input tables.

These helpers read the raw tables of one data folder and apply the landing
and staging operators, so every query starts from the same staged views.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.functions.time import ntz
from transitlake.operators import timetable as tt
from transitlake.operators.live import stage_live_departures
from transitlake.sources import gtfs
from transitlake.sources.tables import read_table

# Reference instant used when a job is run without an explicit ``as_of``:
# the end of the last service day covered by the bundled tables.
DEFAULT_AS_OF = _dt.datetime(2026, 3, 30, 0, 0, 0)


def staged_live(spark: SparkSession, folder: str, since: _dt.datetime | None = None) -> DataFrame:
    """Staged live departures of the folder's landed topic messages.

    With ``since``, only departures whose latest version was loaded at or
    after it.  As versions are ordered by load time first, older messages can
    be left out of the scan.  Departures without a load time are left out too:
    reports that need them, or every route ever seen, read the whole table.
    """
    landed = read_table(spark, folder, "live_departures")
    if since is not None:
        landed = landed.filter(F.col("consumed_at").cast("timestamp_ntz") >= ntz(since))
    return stage_live_departures(landed)


@dataclass
class Timetable:
    stops: DataFrame
    routes: DataFrame
    trips: DataFrame
    stop_times: DataFrame

    def scheduled(self) -> DataFrame:
        return tt.scheduled_departures(self.stop_times, self.trips, self.routes)

    def route_departures(self) -> DataFrame:
        return tt.route_departures(self.stop_times, self.trips, self.routes, self.stops)


def landed_timetable(spark: SparkSession, folder: str, as_of: _dt.datetime) -> dict[str, DataFrame]:
    return {
        "stops": gtfs.land_gtfs_stops(read_table(spark, folder, "gtfs_stops"), as_of),
        "routes": gtfs.land_gtfs_routes(read_table(spark, folder, "gtfs_routes"), as_of),
        "trips": gtfs.land_gtfs_trips(read_table(spark, folder, "gtfs_trips"), as_of),
        "stop_times": gtfs.land_gtfs_stop_times(read_table(spark, folder, "gtfs_stop_times"), as_of),
    }


def stage_timetable(landed: dict[str, DataFrame]) -> Timetable:
    return Timetable(
        stops=tt.stage_stops(landed["stops"]),
        routes=tt.stage_routes(landed["routes"]),
        trips=tt.stage_trips(landed["trips"]),
        stop_times=tt.stage_stop_times(landed["stop_times"]),
    )


def staged_timetable(spark: SparkSession, folder: str,
                     as_of: _dt.datetime = DEFAULT_AS_OF) -> Timetable:
    return stage_timetable(landed_timetable(spark, folder, as_of))


def staged_stop_times(spark: SparkSession, folder: str, table: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Staged stop times of one timetable version."""
    return tt.stage_stop_times(gtfs.land_gtfs_stop_times(read_table(spark, folder, table), as_of))

"""Partitioned tables: small updates leave other partitions' files alone, and reruns are exact."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import functions as F

from transitlake.operators.live import stage_live_departures
from transitlake.plans import jobs
from transitlake.sources.tables import read_table

AS_OF = _dt.datetime(2026, 3, 30)


def rows_of(frame):
    return sorted((tuple(r) for r in frame.collect()), key=str)


def test_second_runs_add_only_what_is_new(spark, odd, scratch):
    first = rows_of(jobs.land_snapshots_job(spark, odd, scratch))
    assert first and rows_of(jobs.land_snapshots_job(spark, odd, scratch)) == first
    assert jobs.polled_insert_job(spark, odd, scratch).count() > 0
    assert jobs.polled_insert_job(spark, odd, scratch).count() == 0
    as_of = read_table(spark, odd, "polled_departures").agg(F.max("fetched_at")).first()[0]
    assert jobs.promote_recent_job(spark, odd, scratch, as_of).count() > 0
    assert jobs.promote_recent_job(spark, odd, scratch, as_of).count() == 0

"""The delay model and the backtest of the forecasts."""

from __future__ import annotations

import datetime as _dt

import pytest
from pyspark.sql import functions as F
from transitlake.operators.delay_model import predict_delays, usable_departures
from transitlake.operators.live import stage_live_departures
from transitlake.plans import jobs
from transitlake.sources.tables import read_table
from transitlake.sources.versioned import read_current

from rows import live_df, live_row

CUTOFF = int(_dt.datetime(2026, 3, 23, tzinfo=_dt.timezone.utc).timestamp())


def test_later_delays_change_no_prediction(spark, odd, scratch):
    live = read_table(spark, odd, "live_departures")
    later = F.col("scheduled_departure_time") >= CUTOFF
    changed = live.withColumn("delay_seconds", F.when(later & F.col("delay_seconds").isNotNull(), 1234).otherwise(F.col("delay_seconds"))) \
        .withColumn("departure_time", F.when(later, F.col("departure_time") + 999).otherwise(F.col("departure_time")))
    changed.write.parquet(f"{scratch}/changed/live_departures.parquet")
    predictions = []
    for folder in (odd, f"{scratch}/changed"):
        rows = jobs.departure_delay_job(spark, folder, f"{scratch}/{len(predictions)}").collect()
        predictions.append({r.id: round(r.predicted_delay_seconds, 6) for r in rows})
    assert len(predictions[0]) > 100 and predictions[0] == predictions[1]


def test_error_bound_and_unseen_values(spark, sf001, scratch):
    predicted = jobs.departure_delay_job(spark, sf001, scratch)
    errors = read_current(spark, f"{scratch}/errors").first()
    assert errors.departures == predicted.count() > 0 and errors.model_error <= 1.05 * errors.mean_error
    # The saved model is loaded again for a route and stop that it never saw.
    new = usable_departures(stage_live_departures(live_df(spark, [live_row("n", CUTOFF, 5, stop=None, route="new", agency=None)])))
    assert abs(predict_delays(new, f"{scratch}/model").first().predicted_delay_seconds) < 1e5


def test_no_past_departures_no_predictions(spark, scratch):
    live_df(spark, [live_row("n", CUTOFF + 5, 5)]).write.parquet(f"{scratch}/in/live_departures.parquet")
    assert jobs.departure_delay_job(spark, f"{scratch}/in", f"{scratch}/out").count() == 0

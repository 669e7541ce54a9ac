"""How good the daily forecasts would have been, for many start dates in one pass.

A forecast made on a date reads the part of its series that lay before that
date.  Every point of the series is therefore handed to each start date whose
window it falls into, and all forecasts are fitted together, one series per
key and start date.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.operators.forecast import fit_and_forecast

#: Days that a demand and a delay forecast look back, and dates that they look ahead.
DEMAND_DAYS, DELAY_DAYS, HORIZON = 60, 90, 7


def _seen_from(series: DataFrame, first: _dt.date, last: _dt.date, days: int) -> DataFrame:
    """Each row once per start date (``made_on``) that has it among the ``days`` days before."""
    starts = F.sequence(F.greatest(F.lit(first), F.date_add("date", 1)), F.least(F.lit(last), F.date_add("date", days)))
    inside = (F.date_add("date", 1) <= F.lit(last)) & (F.date_add("date", days) >= F.lit(first))
    return series.where(inside).withColumn("made_on", F.explode(starts))


def _accuracy(kind: str, seen: DataFrame, actual: DataFrame, keys: Sequence[str], floor_zero: bool) -> DataFrame:
    """Errors of all forecasts by days ahead, beside repeating the latest known value."""
    series = [*keys, "made_on"]
    forecasts = fit_and_forecast(seen, series, "made_on", HORIZON, floor_zero=floor_zero)
    latest = seen.where(F.col("value").isNotNull()).groupBy(*series).agg(F.max_by("value", "date").alias("latest"))

    def same(columns):
        return [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns]

    latest = latest.withColumnsRenamed({c: f"_{c}" for c in series})
    rows = forecasts.join(latest, same(series), "left").drop(*(f"_{c}" for c in series))
    actual = actual.select(*(F.col(c).alias(f"_{c}") for c in keys), F.col("date").alias("_date"), F.col("value").alias("actual"))
    rows = rows.join(actual, [*same(keys), F.col("forecast_date") == F.col("_date")])
    error, slack = F.col("prediction") - F.col("actual"), 1e-6
    within = F.col("actual").between(F.col("lower_bound") - slack, F.col("upper_bound") + slack)
    return rows.groupBy(F.datediff("forecast_date", "made_on").alias("days_ahead")).agg(
        F.count("*").alias("forecasts"), F.avg(F.abs(error)).alias("mean_abs_error"), F.avg(error).alias("mean_error"),
        (100.0 * F.count_if(within) / F.count("*")).alias("within_bounds_pct"), F.avg(F.abs(F.col("latest") - F.col("actual"))).alias("naive_abs_error")) \
        .select(F.lit(kind).alias("kind"), "days_ahead", "forecasts", "mean_abs_error", "mean_error", "within_bounds_pct", "naive_abs_error")


def demand_backtest(series: DataFrame, first: _dt.date, last: _dt.date) -> DataFrame:
    """Accuracy of demand forecasts made on each date; ``series`` has daily counts per (agency, route_id)."""
    end = F.lit(last + _dt.timedelta(days=1))
    actual = series.where((F.col("date") >= F.date_sub(end, DEMAND_DAYS)) & (F.col("date") < end))
    return _accuracy("demand", _seen_from(series, first, last, DEMAND_DAYS), actual, ["agency", "route_id"], floor_zero=True)


def daily_delays(staged: DataFrame) -> DataFrame:
    """Number and mean of known delays per route (``series``) and load date."""
    known = staged.where(F.col("delay_seconds").isNotNull() & F.col("load_timestamp").isNotNull())
    return known.groupBy(F.col("route_id").alias("series"), F.to_date("load_timestamp").alias("date")).agg(
        F.avg("delay_seconds").alias("value"), F.count("*").alias("records"))


def _gated(seen: DataFrame, min_records: int, min_rows: int, min_per_day: int) -> DataFrame:
    """The delay series of each start date, without dates on which too little was known for a forecast."""
    enough = F.col("records") >= min_per_day
    passed = seen.groupBy("made_on").agg(F.sum("records").alias("n"), F.count_if(enough).alias("rows")) \
        .where((F.col("n") >= min_records) & (F.col("rows") >= min_rows)).select("made_on")
    return seen.where(enough).join(passed, "made_on", "left_semi")


def delay_backtest(delays: DataFrame, first: _dt.date, last: _dt.date, min_records: int = 50, min_rows: int = 10,
                   min_per_day: int = 5) -> DataFrame:
    """Accuracy of delay forecasts made on each date; ``delays`` is the result of :func:`daily_delays`."""
    end = last + _dt.timedelta(days=1)
    actual = _gated(_seen_from(delays, end, end, DELAY_DAYS), min_records, min_rows, min_per_day)
    seen = _gated(_seen_from(delays, first, last, DELAY_DAYS), min_records, min_rows, min_per_day)
    return _accuracy("delay", seen, actual, ["series"], floor_zero=False)

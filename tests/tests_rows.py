"""Small staged live tables for gate tests."""

from __future__ import annotations

import datetime as _dt

from transitlake.operators.live import stage_live_departures

from rows import BASE_EPOCH, live_df, live_row


def gated_rows(spark, n=49):
    """``n`` known delays on one load day: below the 50-record gate."""
    rows = [live_row(f"g{i}", BASE_EPOCH + i, 30, consumed=_dt.datetime(2026, 3, 20, 8, 0))
            for i in range(n)]
    return stage_live_departures(live_df(spark, rows))

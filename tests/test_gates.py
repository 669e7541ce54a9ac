"""Training series report their gates, also when these fail."""

from __future__ import annotations

import datetime as _dt
from transitlake.plans import jobs
from transitlake.sources.versioned import read_current

from rows import BASE_EPOCH, live_df, live_row

AS_OF = _dt.datetime(2026, 3, 30)


def test_failed_delay_gate_is_reported(spark, scratch):
    rows = [live_row(f"g{i}", BASE_EPOCH + i, 30, consumed=_dt.datetime(2026, 3, 20, 8)) for i in range(49)]
    live_df(spark, rows).write.parquet(f"{scratch}/in/live_departures.parquet")
    assert jobs.delay_training_job(spark, f"{scratch}/in", f"{scratch}/out", AS_OF).count() == 0
    gates = read_current(spark, f"{scratch}/out/gates").first()
    assert (gates.input_records, gates.series_rows, gates.records_gate_passed, gates.rows_gate_passed) == (49, 1, False, False)

"""The filter that reports share: agency, route and dates.

It chooses finished rows, so a row has the same values with and without it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Stands for every agency in filter menus.
ALL = "All"


def in_scope(report: DataFrame, agency: str | None = None, route_id: str | None = None,
             since: _dt.date | None = None, until: _dt.date | None = None) -> DataFrame:
    """Rows of one agency and route within inclusive dates; None sets no limit."""
    if agency is not None and agency != ALL:
        report = report.where(F.col("agency") == agency)
    if route_id is not None:
        report = report.where(F.col("route_id") == route_id)
    if since is not None:
        report = report.where(F.col("date") >= F.lit(since))
    if until is not None:
        report = report.where(F.col("date") <= F.lit(until))
    return report

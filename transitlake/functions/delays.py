"""Delay classification schemes.

``d`` is seconds late; negative is early.  Four schemes are in use:

* ``staging``   labels flattened snapshot rows: UNKNOWN when a departure
                epoch or the delay is missing, EARLY below -60 s, ON_TIME up
                to 300 s, LATE up to 600 s, else VERY_LATE;
* ``mart``      the reliability mart: ON_TIME at or below 0, LATE up to
                300 s, else VERY_LATE;
* ``tolerance`` on time within -300..300 s inclusive;
* ``severity``  dashboard labels in five classes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from transitlake.functions.time import col_

# Dashboard severity labels, in display order.
SEVERITY_CLASSES = (
    "No Delay Data",
    "On-Time/Early",
    "Minor (0-5min)",
    "Major (5-10min)",
    "Severe (>10min)",
)

# Statuses of the staging scheme.
STAGING_STATUSES = ("EARLY", "ON_TIME", "LATE", "VERY_LATE", "UNKNOWN")


def staging_class(delay, scheduled, actual) -> Column:
    d, s, a = col_(delay), col_(scheduled), col_(actual)
    return (
        F.when(s.isNull() | a.isNull() | d.isNull(), F.lit("UNKNOWN"))
        .when(d < -60, F.lit("EARLY"))
        .when(d <= 300, F.lit("ON_TIME"))
        .when(d <= 600, F.lit("LATE"))
        .otherwise(F.lit("VERY_LATE"))
    )


def mart_class(delay) -> Column:
    d = col_(delay)
    return (
        F.when(d.isNull(), F.lit("UNKNOWN"))
        .when(d <= 0, F.lit("ON_TIME"))
        .when(d <= 300, F.lit("LATE"))
        .otherwise(F.lit("VERY_LATE"))
    )


def within_tolerance(delay, tolerance: int = 300) -> Column:
    d = col_(delay)
    return F.when(d.isNull(), F.lit(None).cast("boolean")).otherwise(
        d.between(-tolerance, tolerance))


def severity(delay) -> Column:
    d = col_(delay)
    return (
        F.when(d.isNull(), F.lit(SEVERITY_CLASSES[0]))
        .when(d <= 0, F.lit(SEVERITY_CLASSES[1]))
        .when(d <= 300, F.lit(SEVERITY_CLASSES[2]))
        .when(d <= 600, F.lit(SEVERITY_CLASSES[3]))
        .otherwise(F.lit(SEVERITY_CLASSES[4]))
    )

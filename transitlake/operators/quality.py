"""Data-quality checks that report instead of raising.

Each rule set is evaluated in a single aggregate (one ``count_if`` per rule)
and unpivoted to ``(table_name, column_name, check_name, failures)`` rows,
so checking a table costs one scan however many rules it has.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.functions.delays import STAGING_STATUSES
from transitlake.operators.marts import RECOMMENDATION_TYPES
from transitlake.sources.tables import read_table, table_exists

# A rule is (column, check, argument): ("stop_id", "not_null", None),
# ("agency", "accepted", ("BART", "VTA")), ("stop_lat", "range", (-90, 90));
# a range bound of None is open.
Rule = tuple[str, str, object]

AGENCIES = ("BART", "VTA")


def _failure(rule: Rule) -> F.Column:
    column, check, arg = rule
    c = F.col(column)
    if check == "not_null":
        return F.count_if(c.isNull())
    if check == "accepted":
        return F.count_if(c.isNotNull() & ~c.isin(*arg))
    if check == "range":
        lo, hi = arg
        bad = F.lit(False)
        if lo is not None:
            bad = bad | (c < lo)
        if hi is not None:
            bad = bad | (c > hi)
        return F.count_if(c.isNotNull() & bad)
    raise ValueError(f"unknown check {check!r}")


def check_columns(df: DataFrame, table_name: str, rules: Sequence[Rule]) -> DataFrame:
    """Failures per rule, rules with no failures included."""
    counts = df.agg(*[_failure(r).alias(f"r{i}") for i, r in enumerate(rules)])
    pairs = F.array(*[F.struct(F.lit(table_name).alias("table_name"),
                               F.lit(col).alias("column_name"),
                               F.lit(check).alias("check_name"),
                               F.col(f"r{i}").cast("long").alias("failures"))
                      for i, (col, check, _) in enumerate(rules)])
    return counts.select(F.inline(pairs))


def _union(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def timetable_checks(stops: DataFrame, routes: DataFrame, trips: DataFrame,
                     stop_times: DataFrame) -> DataFrame:
    """Column rules on the staged timetable."""
    return _union([
        check_columns(stops, "stops", [
            ("stop_id", "not_null", None), ("agency", "not_null", None),
            ("stop_lat", "range", (-90, 90)), ("stop_lon", "range", (-180, 180)),
            ("agency", "accepted", AGENCIES)]),
        check_columns(routes, "routes", [
            ("route_id", "not_null", None), ("agency", "accepted", AGENCIES),
            ("route_type", "range", (0, 7))]),
        check_columns(trips, "trips", [("trip_id", "not_null", None),
                                       ("route_id", "not_null", None)]),
        check_columns(stop_times, "stop_times", [
            ("trip_id", "not_null", None), ("stop_id", "not_null", None),
            ("stop_sequence", "not_null", None), ("stop_sequence", "range", (0, None))]),
    ])


def live_checks(staged: DataFrame, flattened: DataFrame) -> DataFrame:
    """Column rules on staged live departures and flattened snapshot departures."""
    return _union([
        check_columns(staged, "live", [
            ("stop_id", "not_null", None), ("route_id", "not_null", None),
            ("agency", "not_null", None), ("is_real_time", "not_null", None),
            ("load_timestamp", "not_null", None), ("agency", "accepted", AGENCIES),
            ("delay_seconds", "range", (-3600, 3600))]),
        check_columns(flattened, "flattened", [
            ("stop_id", "not_null", None), ("route_id", "not_null", None),
            ("departure_time", "not_null", None), ("status", "accepted", STAGING_STATUSES)]),
    ])


def mart_checks(reliability: DataFrame, demand: DataFrame, revenue: DataFrame,
                decision: DataFrame) -> DataFrame:
    """Range and accepted-value rules on the marts (breaches are reported)."""
    return _union([
        check_columns(reliability, "reliability_metrics", [
            ("reliability_score", "range", (0, 100)), ("on_time_pct", "range", (0, 100))]),
        check_columns(demand, "demand_metrics", [("demand_intensity_score", "range", (0, 100))]),
        check_columns(revenue, "revenue_metrics", [("estimated_revenue", "range", (0, None))]),
        check_columns(decision, "decision_support", [
            ("priority_score", "range", (0, 100)),
            ("recommendation_type", "accepted", tuple(t for t, _ in RECOMMENDATION_TYPES)),
            ("description", "not_null", None)]),
    ])


def check_unique(routes: DataFrame, trips: DataFrame) -> DataFrame:
    """Keys that occur in more than one row, by id alone and by agency and id."""
    def dupes(df, table, id_col):
        by_id = df.filter(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("key_value")) \
            .agg(F.count(F.lit(1)).alias("occurrences")) \
            .select(F.lit(table).alias("table_name"), F.lit(id_col).alias("key_name"),
                    "key_value", "occurrences")
        by_pair = df.filter(F.col(id_col).isNotNull() & F.col("agency").isNotNull()) \
            .groupBy(F.concat(F.col("agency"), F.lit(","), F.col(id_col)).alias("key_value")) \
            .agg(F.count(F.lit(1)).alias("occurrences")) \
            .select(F.lit(table).alias("table_name"), F.lit(f"agency,{id_col}").alias("key_name"),
                    "key_value", "occurrences")
        return by_id.unionByName(by_pair).filter(F.col("occurrences") > 1)

    return dupes(routes, "routes", "route_id").unionByName(dupes(trips, "trips", "trip_id"))


def check_references(routes: DataFrame, trips: DataFrame, stop_times: DataFrame,
                     stops: DataFrame) -> DataFrame:
    """Orphan trips (unknown route) and stop times (unknown trip or stop)."""
    trip_route = (trips.filter(F.col("route_id").isNotNull())
                  .join(routes.select("agency", "route_id"), ["agency", "route_id"], "left_anti")
                  .select(F.lit("trip_route").alias("check"), "agency",
                          F.col("trip_id").alias("child_key"), F.col("route_id").alias("missing_id")))
    st_key = F.concat_ws("|", F.col("trip_id"), F.col("stop_id"),
                         F.col("stop_sequence").cast("string"))
    st_trip = (stop_times.filter(F.col("trip_id").isNotNull())
               .join(trips.select("agency", "trip_id"), ["agency", "trip_id"], "left_anti")
               .select(F.lit("stop_time_trip").alias("check"), "agency", st_key.alias("child_key"),
                       F.col("trip_id").alias("missing_id")))
    st_stop = (stop_times.filter(F.col("stop_id").isNotNull())
               .join(stops.select("agency", "stop_id"), ["agency", "stop_id"], "left_anti")
               .select(F.lit("stop_time_stop").alias("check"), "agency", st_key.alias("child_key"),
                       F.col("stop_id").alias("missing_id")))
    return trip_route.unionByName(st_trip).unionByName(st_stop)


def audit_tables(spark: SparkSession, folder: str, expected: Sequence[str]) -> DataFrame:
    """Row count and a missing, empty or populated verdict per expected table."""
    frames = []
    for name in expected:
        if table_exists(spark, folder, name):
            counted = read_table(spark, folder, name).agg(F.count(F.lit(1)).alias("row_count"))
            frames.append(counted.select(F.lit(name).alias("table_name"), "row_count"))
        else:
            frames.append(spark.range(1).select(F.lit(name).alias("table_name"),
                                                F.lit(None).cast("long").alias("row_count")))
    rows = _union(frames)
    verdict = (F.when(F.col("row_count").isNull(), F.lit("missing"))
               .when(F.col("row_count") == 0, F.lit("empty")).otherwise(F.lit("populated")))
    return rows.select("table_name", "row_count", verdict.alias("verdict"))

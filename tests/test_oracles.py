"""Each query with reference SQL must return the same rows as DuckDB."""

from __future__ import annotations

import pytest

from transitlake.plans import catalog
from transitlake.plans.oracles import ORACLE_FILES, read_sql

from compare import assert_same_rows


@pytest.mark.parametrize("name", sorted(ORACLE_FILES))
def test_matches_reference_sql(spark, sf001, name):
    df = getattr(catalog, name)(spark, sf001)
    assert_same_rows(df, sf001, read_sql(ORACLE_FILES[name]))


@pytest.mark.parametrize("name", sorted(ORACLE_FILES))
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    df = getattr(catalog, name)(spark, odd)
    assert_same_rows(df, odd, read_sql(ORACLE_FILES[name]))

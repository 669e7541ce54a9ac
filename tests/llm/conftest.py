from __future__ import annotations

import pytest

from transitlake.llm.columns import prepare_workers


@pytest.fixture(scope="session")
def workers(spark):
    """A session whose Python workers can import the package."""
    prepare_workers(spark)
    return spark

"""Spark configuration for the corpus tests."""

from __future__ import annotations

import pytest

_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


@pytest.fixture(scope="package", autouse=True)
def few_rows_per_batch(spark):
    """Reduce the Arrow batch size so that even small tables span multiple batches."""
    spark.conf.set(_BATCH_ROWS, "50")
    yield
    spark.conf.unset(_BATCH_ROWS)

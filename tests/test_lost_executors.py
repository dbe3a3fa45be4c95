"""Test that job results are unchanged when shuffle output is repeatedly lost, as happens on executor failure."""

from __future__ import annotations

import pytest

from tests.support import assert_matches_sql
from tests.test_results_match_sql import QUERIES, STATEMENTS


# These queries use row numbering or range partitioning, which can be nondeterministic across retries.
@pytest.mark.parametrize(
    "name",
    [
        "load_in_batches_with_restart",
        "name_variant_families",
        "remove_exact_duplicates",
    ],
)
def test_results_match_sql_after_executor_loss(
    spark, messy_dir, losing_executors, name
):
    assert_matches_sql(
        QUERIES[name](spark, messy_dir), messy_dir, STATEMENTS[name], at_least=1
    )

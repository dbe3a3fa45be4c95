"""Compare estimates and samples with exact results."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

import pytest

from tests.support import bag, data_dir, run_sql, collect_tuples
from twinsift.operators import estimates as operators
from twinsift.operators.tuning import sample_pairs_for_review
from twinsift.plans import set_join
from twinsift.queries import checks_sql, estimates, reports
from twinsift.queries.shared_sql import (
    FIRSTNAME_CANDIDATES,
    NAME,
    HAS_FULL_NAME,
    NAME_COUNTS,
    PASSPORT_ROWS,
)
from twinsift.sources.tables import read_passengers


@pytest.fixture(params=["messy", "sample"])
def folder(request, messy_dir):
    return messy_dir if request.param == "messy" else data_dir("sf0.01")


def fetch_sql_rows(input_dir: str, query: str) -> list[tuple]:
    return list(bag(run_sql(input_dir, query)).elements())


def test_distinct_key_estimates_are_within_three_percent(spark):
    input_dir = data_dir("sf0.1")
    keys_by_case = {
        1: NAME,
        2: f"doc_number, {NAME}",
        8: "doc_number, firstname",
        9: "doc_number, firstname, lastname",
    }
    actual = sorted(collect_tuples(estimates.approx_duplicate_volume(spark, input_dir)))
    assert [row[0] for row in actual] == list(keys_by_case)
    for case, row_count, estimated_keys, estimated_duplicates in actual:
        not_null_filter = " AND ".join(
            f"{column} IS NOT NULL" for column in keys_by_case[case].split(", ")
        )
        source = "passengers" if case == 1 else PASSPORT_ROWS
        ((exact_rows, exact_keys),) = fetch_sql_rows(
            input_dir,
            f"SELECT count(*), count(DISTINCT ({keys_by_case[case]})) FROM {source} WHERE {not_null_filter}",
        )
        assert row_count == exact_rows == estimated_keys + estimated_duplicates
        assert estimated_duplicates >= 0
        assert abs(estimated_keys - exact_keys) <= 0.03 * exact_keys


def test_estimates_are_zero_for_empty_input(spark, empty_dir):
    volumes = estimates.approx_duplicate_volume(spark, empty_dir)
    assert sorted(collect_tuples(volumes)) == [(case, 0, 0, 0) for case in (1, 2, 8, 9)]
    pair_counts = estimates.approx_fuzzy_pair_counts(spark, empty_dir)
    assert sorted(collect_tuples(pair_counts)) == [(case, 0, 0) for case in range(3, 8)]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_reports_all_hot_keys_and_no_rare_keys(spark, scale):
    hot_keys = estimates.approx_hot_keys(spark, data_dir(scale)).collect()
    sources = {
        "passport_number": "doc_number FROM passenger_documents WHERE doc_type = 'passport'"
    }
    for kind in ("passport_number", "phone_number", "lastname"):
        counts = bag(
            run_sql(
                data_dir(scale),
                f"SELECT {sources.get(kind, f'{kind} FROM passengers')}",
            )
        )
        del counts[(None,)]
        row_count, reported = counts.total(), {
            (row.key_value,): row for row in hot_keys if row.key_kind == kind
        }
        assert {
            value for value, count in counts.items() if count >= 0.002 * row_count
        } <= reported.keys()
        for value, row in reported.items():
            assert row.rows_count == row_count and counts[value] >= 0.001 * row_count
            assert abs(row.count_estimate - counts[value]) <= math.ceil(
                0.001 * row_count
            )


def test_block_size_quantiles_are_within_rank_tolerance(spark, folder):
    block_size_queries = {
        "lastname_patronymic": f"SELECT count(*) FROM {NAME_COUNTS} GROUP BY lastname, patronymic",
        "passport": f"SELECT count(DISTINCT ({NAME})) FROM {PASSPORT_ROWS} WHERE {HAS_FULL_NAME} GROUP BY doc_number",
    }
    quantiles = collect_tuples(estimates.approx_block_size_quantiles(spark, folder))
    assert len(quantiles) == 8
    for scheme, permille, count, size in quantiles:
        sizes = sorted(fetch_sql_rows(folder, block_size_queries[scheme]))
        allowed_sizes = {
            row
            for rank, row in enumerate(sizes, 1)
            if abs(rank - count * permille / 1000) <= 1 + count / 2000
        }
        assert count == len(sizes) and (size,) in allowed_sizes


@pytest.mark.parametrize("first_probes", [600, operators.FIRST_PROBES])
def test_pair_count_estimates_are_within_twenty_percent(
    spark, monkeypatch, first_probes
):
    monkeypatch.setattr(operators, "FIRST_PROBES", first_probes)
    monkeypatch.setattr(operators, "MIN_PROBES_WITH_PARTNERS", 200)
    input_dir = data_dir("sf0.01")
    sources = [
        f"{FIRSTNAME_CANDIDATES} WHERE name_distance <= {max_distance}"
        for max_distance in (1, 2, 3)
    ]
    sources += [
        f"({checks_sql.FIO_ONE_EDIT_TOTAL})",
        f"({checks_sql.FIO_ONE_EDIT_EACH})",
        NAME_COUNTS,
    ]
    *exact_counts, name_count = (
        fetch_sql_rows(input_dir, f"SELECT count(*) FROM {source}")[0][0]
        for source in sources
    )
    actual = sorted(
        collect_tuples(estimates.approx_fuzzy_pair_counts(spark, input_dir))
    )
    assert actual == [
        (case, name_count, pytest.approx(count, rel=0.2))
        for case, count in enumerate(exact_counts, 3)
    ]


@pytest.mark.parametrize("direct_bucket_size", [2, set_join.DIRECT_BUCKET_SIZE])
def test_similar_name_search_has_high_recall_and_no_false_positives(
    spark, messy_dir, monkeypatch, direct_bucket_size
):
    monkeypatch.setattr(set_join, "DIRECT_BUCKET_SIZE", direct_bucket_size)
    passengers = read_passengers(spark, messy_dir).union(
        read_passengers(spark, data_dir("sf0.001"))
    )
    names = sorted(
        {row[1:4] for row in collect_tuples(passengers) if None not in row[1:4]},
        key=lambda name: (name[1], name[0], name[2]),
    )
    trigrams = {
        name: {
            text[i : i + 3]
            for text in (f" {field.lower()} " for field in name)
            for i in range(len(text) - 2)
        }
        for name in names
    }
    scored_pairs = (
        (*a, *b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in combinations(names, 2)
    )
    expected = Counter(pair for pair in scored_pairs if pair[-1] >= 0.8)
    actual = Counter(collect_tuples(operators.find_similar_names(passengers)))
    assert actual <= expected and actual.total() >= 0.95 * expected.total() > 100


def test_review_sample_is_stratified_by_edit_distance(spark, folder):
    sample = collect_tuples(reports.review_sample(spark, folder))
    for distance in (1, 2, 3):
        stratum = {
            row[:4]
            for row in fetch_sql_rows(
                folder, f"FROM {FIRSTNAME_CANDIDATES} WHERE name_distance = {distance}"
            )
        }
        sampled_rows = [row for row in sample if row[0] == distance]
        assert sorted(row[1] for row in sampled_rows) == list(
            range(1, min(100, len(stratum)) + 1)
        )
        assert len({row[2:6] for row in sampled_rows} & stratum) == len(
            sampled_rows
        ) and {row[6] for row in sampled_rows} == {len(stratum)}


def test_review_sample_depends_on_seed_not_partitioning(spark, messy_dir):
    passengers = read_passengers(spark, messy_dir)
    sample = bag(sample_pairs_for_review(passengers, 9))
    assert sample == bag(sample_pairs_for_review(passengers.repartition(5), 9))
    assert sample != bag(sample_pairs_for_review(passengers, 9, seed=1))

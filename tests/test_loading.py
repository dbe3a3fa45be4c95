"""Test synthetic passenger generation, typo injection and batch loading."""

from __future__ import annotations

import json
import math
from collections import Counter
from itertools import islice

import pytest

from tests.support import bag, data_dir, levenshtein, table
from twinsift.arguments import positive_count
from twinsift.functions.fields import DOCUMENT_TYPES, NAME_FIELDS
from twinsift.jobs import loading
from twinsift.queries import loads
from twinsift.sources.json_lines import DOCUMENT_LINE_FIELDS
from twinsift.sources.synthetic import (
    SyntheticRegistry,
    generate_name_dictionary,
    add_typos,
)
from twinsift.sources.tables import read_passengers, read_registry_table


def is_near_expected_count(count: int, trials: int, probability: float) -> bool:
    return abs(count - trials * probability) <= 5 * math.sqrt(
        trials * probability * (1 - probability)
    )


@pytest.mark.parametrize(("given", "value"), [("1_000_000", 10**6), (" 7", 7), (3, 3)])
def test_positive_count_accepts_underscore_separators(given, value):
    assert positive_count(given) == value


@pytest.mark.parametrize(
    "given", [0, -1, "0", "-1", "1.5", "ten", "", "_", 2.0, True, None]
)
def test_positive_count_rejects_invalid_values(given):
    with pytest.raises(ValueError, match="must be an integer"):
        positive_count(given)


def test_generated_registry_has_expected_formats_and_distributions(
    spark, messy_dir, messy_rows
):
    passengers = loads.generate_and_load_tables(spark, messy_dir).collect()
    size = len(messy_rows["passengers"])
    assert sorted(row.id for row in passengers) == list(range(1, size + 1))
    assert all(None not in row and len(row.phone_number) == 11 for row in passengers)
    for field in NAME_FIELDS:
        spellings = {
            spelling
            for spelling, kind, _ in messy_rows["name_dictionary"]
            if kind == field
        }
        spelling_counts = Counter(row[field] for row in passengers)
        assert spelling_counts.keys() == spellings
        assert all(
            is_near_expected_count(count, size, 1 / len(spellings))
            for count in spelling_counts.values()
        )
    documents = [document for row in passengers for document in row.documents]
    type_counts = Counter(document.doc_type for document in documents)
    assert len(documents) == 2 * size and all(
        is_near_expected_count(type_counts[doc_type], 2 * size, 0.2)
        for doc_type in DOCUMENT_TYPES
    )
    assert all(
        len(document.doc_number) == 5 and document.doc_number.isdigit()
        for document in documents
    )
    assert is_near_expected_count(
        sum(not row.documents for row in passengers), size, math.exp(-2)
    )


def test_generated_tables_depend_on_seed_not_batch_size(spark, messy_dir, tmp_path):
    def generate_and_collect(**options):
        tables = loading.generate(
            read_registry_table(spark, messy_dir, "name_dictionary"),
            tmp_path,
            "1_00",
            mode="drop",
            **options,
        )
        return [bag(target.read()) for target in tables.values()]

    assert (
        generate_and_collect(seed=1, batch_size=70)
        == generate_and_collect(seed=1)
        != generate_and_collect(seed=2)
    )


def test_synthetic_names_are_sampled_with_configured_typo_rate(spark, tmp_path):
    dictionary = generate_name_dictionary(spark)
    entries = bag(dictionary.select("spelling", "name_kind"))
    passengers = (
        loading.generate(dictionary, tmp_path, 2_000, typo_rate=0.1)["passengers"]
        .read()
        .collect()
    )
    assert set(entries.values()) == {1}
    assert is_near_expected_count(
        sum((row.patronymic, "patronymic") not in entries for row in passengers),
        2_000,
        0.1,
    )


def test_ingest_retry_stores_or_quarantines_each_line_exactly_once(
    spark, messy_dir, tmp_path, monkeypatch
):
    lines = read_registry_table(spark, messy_dir, "document_lines")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(loading, "accepted", lambda _: 1 / 0)
        loading.ingest(lines, DOCUMENT_LINE_FIELDS, tmp_path / "documents")
    target, quarantine = loading.ingest(
        lines, DOCUMENT_LINE_FIELDS, tmp_path / "documents"
    )
    written_ids = (
        target.read().select("line_id").union(quarantine.read().select("line_id"))
    )
    assert bag(written_ids) == bag(lines.select("line_id"))
    assert bag(quarantine.read().drop("reason")) <= bag(lines.drop("received_at"))


def make_document_lines(spark, length: int, number: str = "1"):
    """Build synthetic document lines in which every second line is intentionally malformed."""
    valid_line = f'{{"passengerId":1,"docType":"passport","docNumber":"{number}"}}'
    return table(
        spark,
        "document_lines",
        [(i, None, valid_line if i % 2 else "{") for i in range(1, length + 1)],
    )


def line_ids(stored) -> list[int]:
    return sorted(row.line_id for row in stored.read().collect())


@pytest.mark.parametrize("victim", ["accepted", "rejected"])
def test_ingest_loses_no_lines_when_log_grows_after_crash(
    spark, tmp_path, monkeypatch, victim
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(loading, victim, lambda _: 1 / 0)
        loading.ingest(
            make_document_lines(spark, 2), DOCUMENT_LINE_FIELDS, tmp_path / "documents"
        )
    assert list(
        map(
            line_ids,
            loading.ingest(
                make_document_lines(spark, 4),
                DOCUMENT_LINE_FIELDS,
                tmp_path / "documents",
            ),
        )
    ) == [[1, 3], [2, 4]]
    with pytest.raises(ValueError, match="another line"):
        loading.ingest(
            make_document_lines(spark, 4, number="2"),
            DOCUMENT_LINE_FIELDS,
            tmp_path / "documents",
        )


def test_ingest_files_assigns_new_line_ids_and_resumes_interrupted_run(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "lines").write_text(
        "\n".join(row.json_line for row in make_document_lines(spark, 3).collect())
    )
    args = spark, tmp_path / "lines", DOCUMENT_LINE_FIELDS, tmp_path / "documents"
    loading.ingest_files(*args)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(loading, "accepted", lambda _: 1 / 0)
        loading.ingest_files(*args)
    assert list(map(line_ids, loading.ingest_files(*args))) == [[0, 2, 3, 5], [1, 4]]


def test_reload_rejects_different_input_with_same_row_count(spark, tmp_path):
    target = loading.registry_tables(spark, tmp_path)["passengers"]
    assert list(
        loading.load_in_batches(
            target, table(spark, "passengers", [(1, "Ян", None)]), "id", 5
        )
    ) == [1]
    with pytest.raises(ValueError, match="truncate"):
        loading.load_in_batches(
            target, table(spark, "passengers", [(1, None, "Ян")]), "id", 5
        )


def test_rejects_dictionary_without_lastnames(spark):
    with pytest.raises(ValueError, match="lastname"):
        SyntheticRegistry(
            table(
                spark,
                "name_dictionary",
                [("Ян", "firstname"), ("Янович", "patronymic")],
            ),
            10,
        )


@pytest.mark.parametrize("rate", [0, 0.05, 1])
def test_typos_are_single_edits_at_the_given_rate(spark, messy_dir, rate):
    passengers = (
        read_passengers(spark, messy_dir)
        .distinct()
        .union(read_passengers(spark, data_dir("sf0.001")))
    )
    rows = add_typos(passengers, rate).collect()
    for field in NAME_FIELDS:
        values = [(row[field], row[f"noisy_{field}"]) for row in rows]
        changed = [(source, noisy) for source, noisy in values if source != noisy]
        assert all(
            source and levenshtein(source, noisy) == 1 for source, noisy in changed
        )
        assert is_near_expected_count(
            len(changed), sum(bool(source) for source, _ in values), rate
        )


def test_typos_do_not_depend_on_partitioning(spark, messy_dir):
    repartitioned = read_passengers(spark, messy_dir).repartition(7)
    injected = loads.inject_name_typos(spark, messy_dir)
    assert bag(injected) == bag(add_typos(repartitioned, 0.05).select(injected.columns))
    assert bag(add_typos(repartitioned, 0.05, seed=1)) != bag(
        add_typos(repartitioned, 0.05)
    )


def test_resumed_load_writes_each_input_row_exactly_once(spark, messy_dir, tmp_path):
    documents = read_registry_table(spark, messy_dir, "passenger_documents")
    target = loading.registry_tables(spark, tmp_path)["passenger_documents"]
    assert list(
        islice(loading.load_in_batches(target, documents, "passenger_id", 300), 2)
    ) == [1, 2]
    committed_dirs = target.folders()
    documents.limit(9).write.parquet(f"{target.path}/data/half-written")

    with pytest.raises(ValueError, match="batches of 300"):
        loading.load_in_batches(target, documents, "passenger_id", 200)
    assert (
        list(
            loading.load_in_batches(
                target, documents.repartition(5), "passenger_id", 300
            )
        )[0]
        == 3
    )
    assert (
        bag(target.read()) == bag(documents) and target.folders()[:2] == committed_dirs
    )


def test_sampled_rows_exist_in_source_table(spark, messy_dir, messy_rows):
    samples = loads.table_counts_and_samples(spark, messy_dir).collect()
    for table_name in loading.ID_COLUMNS:
        table_samples = [row for row in samples if row.table_name == table_name]
        assert sorted((row.sample_no, row.row_count) for row in table_samples) == [
            (sample_no, len(messy_rows[table_name])) for sample_no in range(1, 6)
        ]
        sampled_rows = Counter(
            json.dumps(list(json.loads(row.row_json).values())) for row in table_samples
        )
        assert sampled_rows <= Counter(
            json.dumps(row, default=str) for row in messy_rows[table_name]
        )

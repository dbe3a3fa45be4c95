"""End-to-end tests for the CLI."""

from __future__ import annotations

import json
import shutil
from collections import Counter

import pytest

from tests.support import bag
from twinsift.cli import main, discover_queries
from twinsift.sources.schemas import PASSENGERS_SCHEMA
from twinsift.sources.tables import read_with_schema, read_registry


def run(*args) -> int:
    return main([str(arg) for arg in args])


def read_exported_rows(output_dir) -> list[dict]:
    return [
        json.loads(line)
        for file in sorted(output_dir.glob("part-*"))
        for line in file.read_bytes().splitlines()
    ]


def test_generate_then_check(spark, messy_dir, tmp_path, capsys):
    tables_dir = tmp_path / "tables"
    results_dir = tmp_path / "results"
    dictionary_path = f"{messy_dir}/name_dictionary.parquet"
    assert (
        run(
            "generate",
            "--dictionary",
            dictionary_path,
            "--rows",
            "1_000",
            "--drop",
            "--output",
            tables_dir,
        )
        == 0
    )
    input_args = [
        "--passengers",
        tables_dir / "passengers",
        "--documents",
        tables_dir / "passenger_documents",
    ]
    assert run("check", *input_args, "--cases", "8,1", "--output", results_dir) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == [
        "case",
        "1",
        "8",
    ]
    assert (
        run(
            "query",
            "exact_fio_duplicates",
            "--data",
            tables_dir,
            "--output",
            tmp_path / "single",
        )
        == 0
    )
    assert (
        read_exported_rows(tmp_path / "single")
        == read_exported_rows(results_dir / "case_01_exact_fio_duplicates")
        != []
    )


def test_batched_load_is_idempotent(spark, messy_dir, tmp_path):
    for _ in range(2):
        assert (
            run("load", "--data", messy_dir, "--output", tmp_path, "--batch", "1_000")
            == 0
        )
    assert list(map(bag, read_registry(spark, tmp_path))) == list(
        map(bag, read_registry(spark, messy_dir))
    )


def test_ingest_then_check_first_names(spark, tmp_path):
    # Synthetic passengers, plus one intentionally malformed line.
    passengers = [
        {"id": id_, "firstname": name, "lastname": "Ли", "patronymic": ""}
        for id_, name in enumerate(["Ян", "Яна"])
    ]
    (tmp_path / "lines.jsonl").write_text(
        "\n".join([*map(json.dumps, passengers), "{"])
    )
    table_dir = tmp_path / "people"
    pairs_dir = tmp_path / "pairs"
    assert (
        run(
            "ingest",
            "passengers",
            "--lines",
            tmp_path / "lines.jsonl",
            "--table",
            table_dir,
        )
        == 0
    )
    assert (
        run(
            "firstnames",
            "--passengers",
            table_dir,
            "--max-distance",
            1,
            "--output",
            pairs_dir,
        )
        == 0
    )
    assert [list(row.values()) for row in read_exported_rows(pairs_dir)] == [
        ["Ли", "", "Ян", "Яна", 1, 2]
    ]


def test_check_reads_catalog_table_with_column_mapping(spark, tmp_path, capsys):
    spark.range(2).selectExpr(
        "'Ян' AS `given.name`", "'Ли' AS lastname", "'' AS patronymic"
    ).createTempView("guests")
    args = [
        "check",
        "--passengers",
        "catalog:guests",
        "--cases",
        "1,8",
        "--output",
        tmp_path,
    ]
    assert run(*args) == 1
    assert run(*args, "--columns", "firstname=given.name") == 0
    assert "needs id, passenger_id, doc_type, doc_number" in capsys.readouterr().out
    assert [
        list(row.values())
        for row in read_exported_rows(tmp_path / "case_01_exact_fio_duplicates")
    ] == [["Ян", "Ли", "", 2]]


def test_publish_includes_only_current_rows(spark, messy_dir, messy_rows, tmp_path):
    for _ in range(2):
        assert run("load", "--data", messy_dir, "--output", tmp_path, "--drop") == 0
        assert (
            run(
                "publish",
                "--table",
                tmp_path / "passengers",
                "--name",
                "published_passengers",
            )
            == 0
        )
    assert (
        run(
            "publish",
            "--table",
            tmp_path / "passengers",
            "--output",
            tmp_path / "plain",
        )
        == 0
    )
    parquet_df = spark.read.parquet(str(tmp_path / "plain"), recursiveFileLookup=True)
    assert (
        bag(parquet_df)
        == bag(spark.table("published_passengers"))
        == Counter(messy_rows["passengers"])
    )
    spark.range(1).createTempView("precious")
    assert run("publish", "--table", tmp_path / "passengers", "--name", "precious") == 1


def test_query_writes_tables_to_store_directory(spark, messy_dir, messy_rows, tmp_path):
    assert (
        run(
            "query", "remove_exact_duplicates", "--data", messy_dir, "--store", tmp_path
        )
        == 0
    )
    deduplicated_df, removed_df = (
        read_with_schema(spark, tmp_path / f"{name}_passengers", PASSENGERS_SCHEMA)
        for name in ("kept", "removed")
    )
    assert bag(deduplicated_df) + bag(removed_df) == Counter(messy_rows["passengers"])


def test_streaming_job_ingests_each_file_exactly_once(spark, messy_dir, tmp_path):
    (tmp_path / "passenger_lines").mkdir()
    shutil.copy(f"{messy_dir}/passenger_lines.parquet", tmp_path / "passenger_lines")
    for output_dir in (tmp_path / "first", tmp_path / "second"):
        assert (
            run(
                "stream",
                "ingest",
                "--data",
                tmp_path,
                "--store",
                tmp_path / "job",
                "--output",
                output_dir,
            )
            == 0
        )
    assert (
        read_exported_rows(tmp_path / "first")
        == read_exported_rows(tmp_path / "second")
        != []
    )


def test_invalid_input_prints_error_message(spark, messy_dir, tmp_path, capsys):
    assert (
        run(
            "firstnames",
            "--passengers",
            f"{messy_dir}/passengers.parquet",
            "--max-distance",
            -1,
        )
        == 1
    )
    assert run("query", "exact_fio_duplicates", "--data", tmp_path) == 1
    with pytest.raises(SystemExit):
        run("generate", "--dictionary", messy_dir, "--output", tmp_path, "--rows", 0)
    assert capsys.readouterr().err.count("error: ") == 3


def test_list_prints_all_queries(capsys):
    assert run("list") == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_queries()
    )

"""Test the built-in corpus queries and the pipeline on the sample tables against Python reference implementations."""

from __future__ import annotations

import random
import zlib
from collections import Counter
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import make_edge_case_rows, documents, generate_text
from tests.llm.test_jaccard_join import brute_force_links, shingles
from tests.llm.test_repeats import brute_force_repeats
from tests.llm.test_secret_scan import by_regular_expressions
from tests.llm.test_shared_passages import brute_force_shared_passages
from tests.support import data_dir, compute_component_ids, collect_tuples
from twinsift.llm import queries
from twinsift.llm.corpus import read_corpus_table
from twinsift.llm.vocabulary import resolve_tokenizer_path
from twinsift.plans.lineage import spool


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def texts(folder):
    rows = pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id").to_pylist()
    return {row["doc_id"]: row["text"] for row in rows}


def digest(text: str | bytes) -> str:
    return sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def token_ids(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }


def compute_expected_components(texts):
    sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    doc_freq = Counter(
        shingle for shingle_set in sets.values() for shingle in shingle_set
    )
    candidates = {
        doc_id: shingle_set
        for doc_id, shingle_set in sets.items()
        if 2 * sum(doc_freq[shingle] > 1 for shingle in shingle_set) > len(shingle_set)
    }
    component_ids = compute_component_ids(
        link[:2] for link in brute_force_links(candidates, 80)
    )
    return [
        (doc_id, len(shingle_set), component_ids.get(doc_id, doc_id))
        for doc_id, shingle_set in sets.items()
    ]


def test_components_are_correct_after_shuffle_loss(
    spark, folder, texts, losing_executors
):
    assert sorted(
        collect_tuples(queries.near_duplicate_components(spark, folder))
    ) == compute_expected_components(texts)


def test_token_files_are_correct_after_shuffle_loss(
    spark, folder, texts, losing_executors
):
    streams = [
        np.array([*ids, 2], "<u4")
        for ids in token_ids(queries.WORD_TOKENIZER, texts).values()
    ]
    expected = zip(
        texts,
        accumulate(map(len, streams), initial=0),
        map(len, streams),
        map(zlib.crc32, streams),
    )
    assert sorted(collect_tuples(queries.token_file_checksums(spark, folder))) == list(
        expected
    )


def test_repeated_passages_are_correct_after_shuffle_loss(
    spark, folder, texts, losing_executors
):
    expected = [
        (
            doc_id,
            len(texts[doc_id].encode()),
            sum(end - start for start, end in spans),
            len(spans),
            digest(remaining_text),
        )
        for doc_id, spans, remaining_text in brute_force_repeats(texts.items(), 400)
    ]
    shared_word_counts = (
        sum(end - start for start, end in spans)
        for spans in brute_force_shared_passages(texts.items(), 51)
    )
    expected = [
        (*row, n_shared_words)
        for row, n_shared_words in zip(expected, shared_word_counts, strict=True)
    ]
    assert (
        sorted(collect_tuples(queries.repeated_passage_report(spark, folder)))
        == expected
    )


def test_reports_shared_passage_below_removal_threshold(spark, tmp_path):
    # A synthetic passage of 55 words and 329 bytes.
    passage = " ".join(f"abc{i:02}" for i in range(55))
    rows = [
        (1, f"one {passage} two"),
        (2, f"three {passage}"),
        (2, "same id"),
        (None, passage),
        (3, None),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (doc_id, len(text or ""), 0, 0, digest(text or ""), n_shared_words)
        for (doc_id, text), n_shared_words in zip(rows, [55, 55, 0, 55, 0], strict=True)
    ]
    assert Counter(
        collect_tuples(queries.repeated_passage_report(spark, str(tmp_path)))
    ) == Counter(expected)


def test_bpe_round_trip(spark, folder, texts):
    expected = [
        (doc_id, len(ids), digest(",".join(map(str, ids))), digest(texts[doc_id]))
        for doc_id, ids in token_ids(queries.BYTE_TOKENIZER, texts).items()
    ]
    assert sorted(collect_tuples(queries.bpe_round_trip(spark, folder))) == expected


def test_secret_report(spark, folder, texts):
    def build_expected_row(doc_id, spans):
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        return doc_id, *counts, digest(serialized_spans), serialized_spans

    expected = [
        build_expected_row(doc_id, by_regular_expressions(text))
        for doc_id, text in texts.items()
    ]
    assert sorted(
        collect_tuples(queries.secret_report(spark, folder))
    ) == expected and any(row[-1] for row in expected)


def test_held_out_language_accuracy(spark, folder):
    rows = queries.document_languages(spark, folder).join(
        read_corpus_table(spark, folder, "documents"), "doc_id"
    )
    rows = rows.collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.95


def assert_native_plan(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan
        for operator in (
            "Python",
            "Arrow",
            "Pandas",
            "CartesianProduct",
            "NestedLoopJoin",
        )
    )


def test_quality_verdicts_match_labels(spark, folder):
    quality_df = queries.quality_verdicts(spark, folder)
    labelled_df = quality_df.join(read_corpus_table(spark, folder, "labels"), "doc_id")
    retention_rates = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("double"))).collect()
    )
    assert retention_rates[1] > 0.95 and retention_rates[0] < 0.3
    assert_native_plan(quality_df)


def test_mixing_rates_approximate_target_language_weights(spark, folder):
    rates_df = queries.mixing_rates(spark, folder)
    grouped_by_lang = rates_df.join(
        read_corpus_table(spark, folder, "documents"), "doc_id"
    ).groupBy("lang")
    tokens_by_lang = dict(
        grouped_by_lang.agg(F.sum(col("rate") * col("n_tokens"))).collect()
    )
    for language, n_tokens in tokens_by_lang.items():
        assert n_tokens / sum(tokens_by_lang.values()) == pytest.approx(
            queries.DOMAIN_TARGETS[language], abs=0.02
        )
    assert_native_plan(rates_df)


@pytest.mark.parametrize(
    ("supply", "kept"),
    [
        ({"en": 60}, {"en": 60}),
        ({"en": 56, "de": 17, "fr": 17}, {"en": 56, "de": 17, "fr": 17}),
        ({"en": 56, "de": 120}, {"en": 56, "de": 17}),
    ],
)
def test_clean_text_is_downsampled_only_to_meet_targets(spark, tmp_path, supply, kept):
    rng = random.Random(1)
    synthetic_langs = {"en": "aa", "de": "bb", "fr": "cc"}
    rows = [
        (doc_id, generate_text(rng, 40, synthetic_langs[lang]), lang)
        for doc_id, lang in enumerate(Counter(supply).elements())
    ]
    docs = documents(spark, rows)
    docs.selectExpr("doc_id", "1 AS quality", "0 AS toxic").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    rates = queries.training_mixture(docs, str(tmp_path)).rates.collect()
    total_rate_by_lang = {
        lang: sum(row.rate for row in rates if rows[row.doc_id][2] == lang)
        for lang in supply
    }
    assert total_rate_by_lang == pytest.approx(kept, abs=0.1)


def test_every_turn_is_rendered(spark, folder):
    rendered = dict(
        queries.formatted_chats(spark, folder).select("conv_id", "text").collect()
    )
    for turn in read_corpus_table(spark, folder, "conversations").collect():
        assert (
            f"<|im_start|>{turn.role}\n{turn.text}<|im_end|>\n"
            in rendered[turn.conv_id]
        )


def test_pipeline_output_is_deduplicated_and_redacted(spark, folder, texts):
    rows = corpus_pipeline.run(spark, folder).collect()
    output_texts = {row.doc_id: row.text for row in rows}
    component_ids = {row[2] for row in compute_expected_components(texts)}
    assert output_texts.keys() <= component_ids
    assert (
        0.63 * len(component_ids) < len(rows) == len(output_texts) < len(component_ids)
    )
    assert not any(map(by_regular_expressions, output_texts.values()))
    assert all(
        text == texts[doc_id] or by_regular_expressions(texts[doc_id])
        for doc_id, text in output_texts.items()
    )
    assert {row.doc_id: row.ids for row in rows} == token_ids(
        queries.BYTE_TOKENIZER, output_texts
    )


def test_last_stage_uses_one_python_worker_per_task(spark, folder):
    result_df = corpus_pipeline.encode_and_decode(
        spark, documents(spark, [(1, "two words", "aa")]), folder
    )
    assert (
        result_df._jdf.queryExecution().optimizedPlan().toString().count("InArrow") == 1
    )
    assert collect_tuples(result_df.select("doc_id", "text")) == [(1, "two words")]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
@pytest.mark.parametrize("rows", [[], [(*row, "aa") for row in make_edge_case_rows()]])
def test_every_stage_handles_edge_case_rows_and_empty_input(
    spark, folder, name, stage, rows
):
    docs = documents(spark, rows).withColumn("n_chars", lit(None).cast("long"))
    result_df = spool(stage(spark, docs, folder))
    assert name == "bpe" or result_df.dtypes == docs.dtypes
    assert bool(rows) <= result_df.count() <= len(rows)

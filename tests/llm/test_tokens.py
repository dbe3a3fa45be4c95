"""Test BPE and token files against whole-text tokenization, and patched blocks with round trips."""

from __future__ import annotations

import json
import random
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import collect_tuples
from twinsift.llm import bpe
from twinsift.llm.patched_blocks import pack_blocks, unpack_blocks
from twinsift.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from twinsift.llm.token_files import read_token_files, write_token_files
from twinsift.llm.vocabulary import resolve_tokenizer_path
from twinsift.sources.literal import create_dataframe


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    fragments = [
        *" \t\n\r  \u0085​\x1c.,'aZ1Σİé́😀",
        "  ",
        "'s",
        "the",
        "<|endoftext|>",
    ]
    random_texts = ["".join(rng.choices(fragments, k=40)) for _ in range(400)]
    return [
        *make_edge_case_rows(),
        *enumerate(
            [
                *random_texts,
                generate_text(rng, 60_000, "bb"),
                generate_text(rng, 50, "cc"),
            ],
            100,
        ),
    ]


def compute_expected_token_ids(path, rows, end=()):
    encode = Tokenizer.from_file(path).encode
    return Counter(
        (doc_id, (*encode(text or "", add_special_tokens=False).ids, *end))
        for doc_id, text in rows
    )


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_per_word_encoding_matches_whole_text_encoding(spark, rows, monkeypatch, name):
    monkeypatch.setattr(bpe, "BLOCK_WORDS", 700)
    encoded = bpe.encode(documents(spark, rows), resolve_tokenizer_path(name)).collect()
    assert Counter(
        (doc_id, tuple(ids)) for doc_id, ids in encoded
    ) == compute_expected_token_ids(resolve_tokenizer_path(name), rows)


def test_encode_decode_round_trip(spark, rows):
    path = resolve_tokenizer_path(BYTE_TOKENIZER)
    decoded_df = bpe.decode(bpe.encode(documents(spark, rows), path), path)
    assert Counter(collect_tuples(decoded_df)) == Counter(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark):
    path = resolve_tokenizer_path(BYTE_TOKENIZER)
    rng = random.Random(4)
    id_lists = [
        None,
        [],
        [50256],
        [None, 70_000, 64],
        *(rng.choices(range(300), k=20) for _ in range(50)),
    ]
    input_df = add_conflicting_columns(
        create_dataframe(spark, enumerate(id_lists), "doc_id long, list array<int>")
    )
    decoded = (
        bpe.decode(input_df.drop("ids").withColumnRenamed("list", "ids"), path)
        .orderBy("doc_id")
        .collect()
    )
    non_null_ids = [
        [token_id for token_id in ids or [] if token_id is not None] for ids in id_lists
    ]
    assert [row.text for row in decoded] == Tokenizer.from_file(path).decode_batch(
        non_null_ids, skip_special_tokens=False
    )
    assert {(row.row, row.position, row["odd.name"]) for row in decoded} == {
        ("extra",) * 3
    }


def test_rejects_tokenizer_incompatible_with_per_word_encoding(spark, tmp_path):
    config = json.loads(Path(resolve_tokenizer_path(BYTE_TOKENIZER)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "spaced.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="word by word"):
        bpe.encode(documents(spark, []), str(tmp_path / "spaced.json"))


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 40) | st.integers(0, 2**32 - 1), max_size=600),
    st.integers(0, 600),
    st.integers(0, 600),
)
def test_patched_blocks_round_trip_for_any_slice(values, start, stop):
    start = min(start, len(values))
    stop = min(stop, len(values))
    packed = pack_blocks(np.array(values, np.uint32))
    assert unpack_blocks(*packed, 0, len(values)).tolist() == values
    assert unpack_blocks(*packed, start, stop).tolist() == values[start:stop]


def test_outliers_and_large_minimum_do_not_increase_bit_width():
    values = 1_000_000 + np.arange(128) % 8
    values[[5, 77]] = 2**32 - 1
    data, index = pack_blocks(values)
    assert index.tolist() == [0, 7 + 3 * 16 + 2 * 5]
    assert unpack_blocks(data, index, 0, 128).tolist() == values.tolist()


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_token_files_store_tokens_in_doc_id_order(spark, rows, tmp_path, name):
    total_tokens = write_token_files(
        documents(spark, rows), str(tmp_path), resolve_tokenizer_path(name), end_id=2
    )
    result = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    actual_ids = Counter(
        (row.doc_id, tuple(np.frombuffer(row.ids, "<u4").tolist())) for row in result
    )
    assert actual_ids == compute_expected_token_ids(
        resolve_tokenizer_path(name), rows, end=[2]
    )
    assert [row.doc_id for row in result] == [
        None,
        None,
        *sorted(row[0] for row in rows if row[0] is not None),
    ]
    assert [*(row.start for row in result), total_tokens] == list(
        accumulate((row.n_tokens for row in result), initial=0)
    )
    slice_df = read_token_files(
        spark, str(tmp_path), result[30].start, result[300].start
    )
    assert sorted(slice_df.collect(), key=lambda row: row.start) == result[30:300]


def test_handles_empty_input(spark, tmp_path):
    docs_df = documents(spark, [])
    path = resolve_tokenizer_path(BYTE_TOKENIZER)
    assert bpe.decode(bpe.encode(docs_df, path), path).count() == 0
    assert (
        write_token_files(docs_df, str(tmp_path), path, end_id=2)
        == read_token_files(spark, str(tmp_path)).count()
        == 0
    )


def test_handles_single_null_text(spark, tmp_path):
    docs_df = documents(spark, [(1, None)])
    path = resolve_tokenizer_path(BYTE_TOKENIZER)
    assert collect_tuples(bpe.decode(bpe.encode(docs_df, path), path)) == [(1, "")]
    assert write_token_files(docs_df, str(tmp_path), path, end_id=2) == 1

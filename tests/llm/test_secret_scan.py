"""Test the automaton and secret scanner against Python's regex engine. All credentials here are fake."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import make_edge_case_rows, documents
from tests.support import collect_tuples
from twinsift.llm.arrays import lengths_to_offsets
from twinsift.llm.automaton import compile_patterns
from twinsift.llm.secret_scan import DEFAULT_RULES, Rule, find_secrets, redact_secrets


def by_regular_expressions(text):
    matches = [
        (match.start(), rule_index, rule.kind, match.end())
        for rule_index, rule in enumerate(DEFAULT_RULES)
        for match in re.finditer(
            f"(?:{rule.lead})(?P<value>{rule.value})", text or "", re.ASCII
        )
        if len(match["value"]) >= rule.min_length
    ]
    return tuple((kind, start, end) for start, _, kind, end in sorted(matches))


def test_scan_returns_match_end_positions():
    patterns = ["ab*c", "(a|bc){2,3}", "(?i:A)[^a]?c+", "c.a", "cb+a"]
    rng = random.Random(5)
    texts = [
        "",
        *("".join(rng.choices("abcA\n", k=rng.randint(0, 60))) for _ in range(40)),
        "c" + "b" * 900 + "a",
    ]
    offsets = lengths_to_offsets([len(text) for text in texts])
    expected = Counter()
    for text, offset in zip(texts, offsets, strict=False):
        for bit, pattern in enumerate(patterns):
            ends = (
                end
                for end in range(len(text))
                if re.search(rf"(?:{pattern})\Z", text[: end + 1])
            )
            expected.update({offset + end: 1 << bit for end in ends})
    actual = compile_patterns(patterns, anywhere=True).scan(
        np.frombuffer("".join(texts).encode(), np.uint8), offsets
    )
    assert dict(zip(*actual, strict=True)) == expected


def test_automaton_is_minimal():
    assert len(compile_patterns(["(a|b)*abb"], anywhere=True).accepts) == 4
    assert (
        len(compile_patterns(["(aa|aaa|a)+"]).accepts)
        == len(compile_patterns(["a+"]).accepts)
        == 3
    )


def test_rejects_unsupported_rules(spark):
    for pattern in ("a*", r"(a)\1", "^a"):
        with pytest.raises(ValueError, match="empty text|cannot use"):
            find_secrets(documents(spark, []), [Rule("odd", "", pattern)])


def test_secret_spans_match_regex_reference(spark):
    rng = random.Random(6)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "apikey",
        "ſecret",
        "=",
        ":",
        " ",
        '"',
        "'",
        "AKIA",
        "ABCD1234",
    ]
    fragments += [
        "é😀",
        "\n",
        "0123456789ab",
        "abc",
        "Bearer ",
        "ghp_",
        "eyJa.",
        "-----BEGIN RSA PRIVATE KEY-----",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(1_500)]
    texts += [
        "token=token: abcdefg",
        "token" + " " * 9_000 + "= abcdef",
        "f" * 200_000,
        "a" * 12,
        "b" * 12,
    ]
    rows = [*make_edge_case_rows(), *enumerate(texts, 100)]
    result = find_secrets(documents(spark, rows)).select("doc_id", "secrets").collect()
    expected = [(doc_id, by_regular_expressions(text)) for doc_id, text in rows]
    assert Counter(
        (doc_id, tuple(map(tuple, spans))) for doc_id, spans in result
    ) == Counter(expected)
    assert {span[0] for _, spans in expected for span in spans} == {
        rule.kind for rule in DEFAULT_RULES
    }


def test_redaction_masks_only_secret_values(spark):
    cases = {
        None: None,
        "the token is safe": "the token is safe",
        f'é token = "{"ab12" * 10}" é': 'é token = "[REDACTED]" é',
        f"AKIA{'Q' * 16} passwd:hunter22": "[REDACTED] passwd:[REDACTED]",
    }
    docs_df = documents(spark, enumerate(cases))
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert sorted(collect_tuples(redacted_df.select("doc_id", "text"))) == list(
        enumerate(cases.values())
    )
    assert find_secrets(redacted_df).filter("size(secrets) > 0").count() == 0


def test_handles_empty_input(spark):
    assert find_secrets(redact_secrets(documents(spark, []))).collect() == []

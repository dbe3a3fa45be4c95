"""Small synthetic corpora and edge-case rows for tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from twinsift.sources.literal import create_dataframe

# Synthetic languages, each with a distinct set of syllables.
SYLLABLES = {
    "aa": ("ka", "to", "mi", "ru", "sen", "no", "yo", "shi"),
    "bb": ("ber", "ung", "ßch", "keit", "ö", "pf", "ein", "ge"),
    "cc": ("ско", "ва", "ни", "при", "ль", "что", "же", "мо"),
}
# Synthetic edge cases for word splitting, decoding and case folding.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "ONE",
    "Two words",
    "É é É é É é",
    "12 34 !! ??",
    "😀 \x00 \U0010ffff é ́x",
    "no  break  em 　wide\u0085 next\x1c \x1fend ",
    "it's  they'll\n\n\nI'M   done.,. 3.14, a.b,c \n",
    "a<|endoftext|>b <|endoftext|> <|startoftext|>.",
    "x" * 5_000,
    "ab " * 3_000,
)
# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "_route _row bucket copies count digest domain ids is_trusted key kept lang_pred n_shingles part position "
    "posterior rank removed row score secrets slices text_hash tie tokens words fingerprint odd.name"
).split()


def generate_text(rng: random.Random, n_words: int, language: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = generate_text(rng, 1).split()[
            : rng.randint(0, 1)
        ]
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(
    spark: SparkSession, rows: Iterable[tuple], n_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from rows of ``doc_id``, ``text`` and optional ``lang``, adding the conflicting columns."""
    df = create_dataframe(
        spark,
        [(*row, None)[:3] for row in rows],
        "doc_id long, text string, lang string",
    )
    return add_conflicting_columns(df).repartition(n_partitions)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))


def make_edge_case_rows() -> list[tuple]:
    """Return the edge-case texts as rows, plus rows with null, duplicate and extreme ids and one exact duplicate."""
    id_edge_cases = [
        (None, "no id here"),
        (None, None),
        (3, "used again"),
        (-(2**63), "least"),
        (2**63 - 1, "greatest"),
    ]
    return [*enumerate(EDGE_CASE_TEXTS), *id_edge_cases, (5, EDGE_CASE_TEXTS[5])]

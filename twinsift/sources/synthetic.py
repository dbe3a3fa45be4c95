"""Synthetic passenger data and typo injection for testing the checks at any scale.

Every value is derived from a hash of the seed and the row, so the output is deterministic regardless
of how it is split across batches, partitions or executors.
"""

from __future__ import annotations

import datetime
import random
import string
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, overlay, when

from twinsift.functions.draws import DeterministicRandom
from twinsift.functions.edits import letter_at
from twinsift.functions.fields import DOCUMENT_TYPES, NAME_FIELDS
from twinsift.plans.lineage import spool
from twinsift.plans.running import SortedRows
from twinsift.sources.literal import create_dataframe
from twinsift.sources.schemas import TABLE_SCHEMAS

DOCUMENTS_PER_PASSENGER = 2
DOC_NUMBER_DIGITS = 5
PHONE_DIGITS = 11
BIRTH_DATES = (datetime.date(1930, 1, 1), datetime.date(2024, 12, 31))
TYPO_LETTERS = "абвгдеёжзийклмнопрстуфхцчшщъыьэюя"

_ROWS_PER_TASK = 5_000_000

# A synthetic name is a stem of alternating consonants and vowels plus a male or female suffix.
_CONSONANTS = "бвгдзклмнпрст"
_VOWELS = "аеиоу"
_STEM_COUNTS = {"firstname": 2_400, "lastname": 17_000, "patronymic": 3_300}
_NAME_SUFFIXES = {
    "firstname": ("", "а"),
    "lastname": ("ов", "ова"),
    "patronymic": ("ович", "овна"),
}


def generate_name_dictionary(spark: SparkSession) -> DataFrame:
    """Generate a dictionary of about 45,000 synthetic names, for use when no real dictionary is available."""
    stems = [
        "".join(letters).capitalize()
        for letters in product(*[_CONSONANTS, _VOWELS] * 2, _CONSONANTS)
    ]
    random.Random(0).shuffle(stems)
    entries = (
        (stem + suffix, name_kind, gender)
        for name_kind in NAME_FIELDS
        for stem in stems[: _STEM_COUNTS[name_kind]]
        for suffix, gender in zip(
            _NAME_SUFFIXES[name_kind], ("male", "female"), strict=True
        )
    )
    return create_dataframe(spark, entries, TABLE_SCHEMAS["name_dictionary"])


class SyntheticRegistry:
    """A generator of ``rows`` passengers with names from a dictionary, and twice as many randomly assigned documents."""

    def __init__(
        self,
        dictionary: DataFrame,
        rows: int,
        seed: int = 0,
        birth_date_range: tuple[datetime.date, datetime.date] = BIRTH_DATES,
    ):
        self.passenger_rows = rows
        self.document_rows = DOCUMENTS_PER_PASSENGER * rows
        self._spark = dictionary.sparkSession
        self._draws = DeterministicRandom(seed, ["id"])
        self._birth_dates = birth_date_range
        entries = dictionary.filter(col("name_kind").isin(*NAME_FIELDS)).select(
            "name_kind", "spelling"
        )
        self._entries = spool(SortedRows(entries, entries.columns).numbered("entry"))
        bounds = (
            self._entries.groupBy("name_kind")
            .agg(F.min("entry"), F.max("entry"))
            .take(len(NAME_FIELDS))
        )
        self._bounds = {name_kind: (low, high) for name_kind, low, high in bounds}
        if missing := [field for field in NAME_FIELDS if field not in self._bounds]:
            raise ValueError(
                f"the dictionary has no spelling of kind {', '.join(missing)}"
            )

    def passengers(self, offset: int = 0, length: int | None = None) -> DataFrame:
        """Generate passengers with ids from 1, optionally limited to ``length`` rows starting at ``offset``."""
        passengers_df = self._numbers(self.passenger_rows, offset, length)
        for field in NAME_FIELDS:
            spellings = self._entries.select("entry", col("spelling").alias(field))
            entry_index = self._draws.integer(field, *self._bounds[field])
            passengers_df = passengers_df.withColumn("entry", entry_index).join(
                spellings, "entry", "left"
            )
        return passengers_df.select(
            "id",
            *NAME_FIELDS,
            self._draws.date("birth_date", *self._birth_dates).alias("birth_date"),
            self._draws.text("phone_number", PHONE_DIGITS, string.digits).alias(
                "phone_number"
            ),
        )

    def documents(self, offset: int = 0, length: int | None = None) -> DataFrame:
        """Generate documents, optionally limited to ``length`` rows starting at ``offset``."""
        return self._numbers(self.document_rows, offset, length).select(
            self._draws.integer("passenger_id", 1, self.passenger_rows).alias(
                "passenger_id"
            ),
            self._draws.choice("doc_type", DOCUMENT_TYPES).alias("doc_type"),
            self._draws.text("doc_number", DOC_NUMBER_DIGITS, string.digits).alias(
                "doc_number"
            ),
        )

    def _numbers(self, rows: int, offset: int, length: int | None) -> DataFrame:
        end = rows if length is None else min(rows, offset + length)
        num_partitions = max(
            self._spark.sparkContext.defaultParallelism,
            (end - offset) // _ROWS_PER_TASK,
        )
        return self._spark.range(offset + 1, end + 1, numPartitions=num_partitions)


def add_typos(passengers: DataFrame, rate: float, seed: int = 0) -> DataFrame:
    """Add a ``noisy_`` copy of each name field, applying one random edit to non-empty values with probability ``rate``."""
    if not 0 <= rate <= 1:
        raise ValueError(f"rate must lie between 0 and 1, not {rate!r}")
    rng = DeterministicRandom(seed, passengers.columns)
    return passengers.withColumns(
        {f"noisy_{field}": _inject_typo(field, rng, rate) for field in NAME_FIELDS}
    )


def _inject_typo(field: str, rng: DeterministicRandom, rate: float) -> Column:
    text, alphabet = col(field), lit(TYPO_LETTERS)
    edit_type = rng.choice(f"{field} edit", ["substitute", "delete", "insert"])
    is_insert = (edit_type == "insert").cast("int")
    position = rng.integer(
        f"{field} position", 1, greatest(F.length(text) + is_insert, lit(1))
    ).cast("int")
    # Reserve the last letter as a fallback for when the sampled letter equals the one being replaced.
    sampled_letter = letter_at(
        alphabet, rng.integer(f"{field} letter", 1, len(TYPO_LETTERS) - 1).cast("int")
    )
    letter = (
        when(edit_type == "delete", "")
        .when(sampled_letter == letter_at(text, position), TYPO_LETTERS[-1])
        .otherwise(sampled_letter)
    )
    should_inject = (text != "") & rng.chance(f"{field} typo", rate)
    return when(
        should_inject, overlay(text, letter, position, 1 - is_insert)
    ).otherwise(text)

"""Deterministic pseudorandom column expressions.

Each value is a hash of a seed, a salt and the row's key columns. Unlike ``rand()``, it does not
depend on partitioning or row order, so results are reproducible across task retries and clusters.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import concat, date_add, lit, pmod, xxhash64

from twinsift.functions.edits import letter_at

_FRACTION_STEPS = 2**53


@dataclass(frozen=True)
class DeterministicRandom:
    """Random value generator keyed on the ``identity`` columns. Different salts give independent values."""

    seed: int
    identity: Sequence[str]

    def bits(self, salt: str) -> Column:
        """Return a uniformly distributed 64-bit integer."""
        return xxhash64(lit(self.seed), lit(salt), *self.identity)

    def integer(self, salt: str, low: int, high: int | Column) -> Column:
        """Return a uniformly distributed integer between ``low`` and ``high``, inclusive."""
        return pmod(self.bits(salt), lit(high) - low + 1) + low

    def chance(self, salt: str, probability: float) -> Column:
        """Return true with the given probability."""
        return self.integer(salt, 1, _FRACTION_STEPS) <= int(
            probability * _FRACTION_STEPS
        )

    def choice(self, salt: str, values: Sequence[str]) -> Column:
        """Return a random element from a short list of values."""
        return lit(list(values))[self.integer(salt, 0, len(values) - 1)]

    def date(self, salt: str, earliest: datetime.date, latest: datetime.date) -> Column:
        """Return a uniformly distributed date between ``earliest`` and ``latest``, inclusive."""
        return date_add(
            lit(earliest), self.integer(salt, 0, (latest - earliest).days).cast("int")
        )

    def text(self, salt: str, length: int, alphabet: str) -> Column:
        """Return a random string of ``length`` code points from ``alphabet``."""
        positions = (
            self.integer(f"{salt} {i}", 1, len(alphabet)).cast("int")
            for i in range(length)
        )
        return concat(*(letter_at(lit(alphabet), position) for position in positions))

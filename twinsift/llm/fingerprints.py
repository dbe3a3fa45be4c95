"""Document fingerprinting with one-permutation MinHash, implemented as column expressions.

Each shingle is hashed once. The top bits of the hash select a bin, and each bin keeps its minimum hash (Li, Owen and
Zhang, 2012). Empty bins are filled by optimal densification (Shrivastava, 2017): each copies the first non-empty bin
in its own random probe sequence, which is the same for all documents. Only the low bits of each bin are stored, and
the similarity estimate is corrected for random collisions (Li and König, 2010).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    bit_count,
    coalesce,
    col,
    concat,
    conv,
    get,
    lit,
    lower,
    lpad,
    shiftleft,
    shiftright,
    size,
    sort_array,
    substring,
    transform,
    when,
    xxhash64,
)

from twinsift.arguments import validate_integer
from twinsift.llm.corpus import hash_words, let, positions, window_hashes, split_words

# Number of independent probes for an empty bin before falling back to ranking all non-empty bins by hash.
_DRAWS = 24
# Bins are packed into 32-bit groups, each encoded as 8 hexadecimal digits.
_GROUP_BITS = 32
_GROUP_DIGITS = 8


@dataclass(frozen=True)
class MinHashScheme:
    """MinHash configuration: ``bins`` values of ``bits`` bits each, computed over shingles of ``width`` words."""

    bins: int = 256
    bits: int = 4
    width: int = 5

    def __post_init__(self):
        validate_integer(self.width, "width", least=1)
        if validate_integer(
            self.bins, "bins", least=_GROUP_BITS
        ).bit_count() != 1 or self.bits not in (1, 2, 4, 8, 16):
            raise ValueError(
                "bins must be a power of two, and bits one of 1, 2, 4, 8 and 16"
            )

    def fingerprint(self, text: Column) -> Column:
        """Compute the fingerprint of the full text as a hexadecimal string.

        Whitespace between words is ignored. A text with fewer than ``width`` words is treated as a single shingle,
        so null, empty and blank texts share one fingerprint that is dissimilar to all others.
        """
        shingles = let(hash_words(split_words(coalesce(text, lit("")))), self._shingles)
        bin_minima = let(
            sort_array(concat(shingles, self._bin_ends())), self._least_per_bin
        )
        return let(let(bin_minima, self._densified), self._packed)

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity (0 to 1) from two fingerprints. Return null if either is null."""
        low_bit_mask = sum(1 << bit for bit in range(0, _GROUP_BITS, self.bits))

        def count_mismatched_bins(xor_bits: Column) -> Column:
            folded = reduce(
                lambda a, b: a.bitwiseOR(b),
                (shiftright(xor_bits, bit) for bit in range(self.bits)),
            )
            return bit_count(folded.bitwiseAND(low_bit_mask))

        def estimate(pair: Column) -> Column:
            def add_mismatches(acc: Column, group: Column) -> Column:
                digits = (
                    substring(pair[side], group * _GROUP_DIGITS + 1, _GROUP_DIGITS)
                    for side in (0, 1)
                )
                left_bits, right_bits = (
                    conv(part, 16, 10).cast("long") for part in digits
                )
                return acc + let(
                    left_bits.bitwiseXOR(right_bits), count_mismatched_bins
                )

            return 1 - aggregate(self._groups(), lit(0), add_mismatches) / (
                self.bins * (1 - 2.0**-self.bits)
            )

        return let(
            let(array(left, right), estimate),
            lambda value: when(value < 0, 0.0).otherwise(value),
        )

    def _shingles(self, word_hashes: Column) -> Column:
        single_shingle = array(xxhash64(word_hashes))
        return when(size(word_hashes) < self.width, single_shingle).otherwise(
            window_hashes(word_hashes, self.width)
        )

    def _bin_ends(self) -> Column:
        """Return each bin's maximum hash, a sentinel that marks bin ends and empty bins among the sorted shingles."""
        bin_size = 2**64 // self.bins
        return lit(list(range(-(2**63) + bin_size - 1, 2**63, bin_size)))

    def _is_bin_end(self, value: Column) -> Column:
        return value.bitwiseOR(-(2**64 // self.bins)) == -1

    def _groups(self) -> Column:
        return positions(lit(self.bins * self.bits // _GROUP_BITS))

    def _least_per_bin(self, sorted_hashes: Column) -> Column:
        first_per_bin = F.filter(
            sorted_hashes,
            lambda _, i: self._is_bin_end(get(sorted_hashes, i - 1)) | (i == 0),
        )
        return transform(
            first_per_bin, lambda value: when(~self._is_bin_end(value), value)
        )

    def _densified(self, sparse: Column) -> Column:
        def find_fill_value(filled_bins: Column, empty_bin: Column) -> Column:
            probes = (
                sparse[F.hash(empty_bin, lit(attempt)).bitwiseAND(self.bins - 1)]
                for attempt in range(_DRAWS)
            )
            # The low bits of each rank encode the source bin index.
            ranks = transform(
                filled_bins,
                lambda src: xxhash64(empty_bin, src).bitwiseAND(-self.bins) + src,
            )
            return coalesce(*probes, sparse[array_min(ranks).bitwiseAND(self.bins - 1)])

        # Rehash with the bin index so that random collisions are independent across bins filled from the same value.
        def densify(filled_bins: Column) -> Column:
            return transform(
                sparse,
                lambda x, i: coalesce(x, xxhash64(i, find_fill_value(filled_bins, i))),
            )

        return let(
            F.filter(positions(lit(self.bins)), lambda i: sparse[i].isNotNull()),
            densify,
        )

    def _packed(self, values: Column) -> Column:
        group_size = _GROUP_BITS // self.bits

        def encode_group(group: Column) -> Column:
            low_bits = (
                values[group * group_size + slot].bitwiseAND(2**self.bits - 1)
                for slot in range(group_size)
            )
            packed = reduce(
                add,
                (
                    shiftleft(value, slot * self.bits)
                    for slot, value in enumerate(low_bits)
                ),
            )
            return lpad(F.hex(packed), _GROUP_DIGITS, "0")

        return lower(array_join(transform(self._groups(), encode_group), ""))


def fingerprint_documents(
    docs: DataFrame, scheme: MinHashScheme = MinHashScheme()
) -> DataFrame:
    """Add or replace the ``fingerprint`` column from ``text``, without a shuffle. Other columns are preserved."""
    return docs.withColumn("fingerprint", scheme.fingerprint(col("text")))

"""Corpus table readers, column expressions and DataFrame helpers shared across operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    inline,
    lit,
    octet_length,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from twinsift.llm.arrays import BATCH_BYTES, rebatch_table, release_memory
from twinsift.plans.lineage import spool
from twinsift.plans.skew import skew_join

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels`` or ``conversations`` from ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total text size in UTF-8 bytes, which operators use to decide how to partition their work."""
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 1 MB, unless the session already sets a limit.

    Several copies of each batch are held off-heap, where the allocator caches freed buffers per thread, so large
    batches make memory usage grow over an executor's lifetime. The setting is not restored, because results are
    evaluated lazily after the operator returns.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, BATCH_BYTES)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, emitting small batches and releasing unused memory before and after."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        release_memory()
        yield from (
            batch
            for result in func(batches)
            for batch in rebatch_table(result).to_batches()
        )
        release_memory()

    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_partition, from_arrow_schema(schema))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``. Inlined in a lambda, it would run once per element."""
    return transform(array(value), body)[0]


def positions(count: Column) -> Column:
    """Return an array of the integers in ``[0, count)``."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def split_words(text: Column) -> Column:
    """Split text into an array of words, preserving order."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def hash_words(words: Column) -> Column:
    """Return a 64-bit hash of each word."""
    return transform(words, lambda word: xxhash64(word))


def window_hashes(words: Column, width: int) -> Column:
    """Return a 64-bit hash of each ``width``-word sliding window, in order. Bind ``words`` with :func:`let` first."""
    starts = positions(F.size(words) - (width - 1))
    return transform(
        starts,
        lambda start: xxhash64(*(words[start + offset] for offset in range(width))),
    )


def document_key() -> dict[str, Column]:
    """Return a composite key that identifies documents even with null or reused ids. Only duplicate rows share it."""
    return {"doc_id": col("doc_id").cast("long"), "text_hash": xxhash64("text")}


def sample_by_hash(df: DataFrame, size: int) -> DataFrame:
    """Sample up to ``size`` distinct rows by hash. Only about twice that many are sorted, regardless of input size."""
    df, row_hash = spool(df.distinct()), xxhash64(*df.columns)
    fraction = (2 * size + 100) / max(df.count(), 1)
    return (
        df.where(row_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(row_hash, *df.columns)
        .limit(size)
    )


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def columns_except(df: DataFrame, *names: str) -> list[Column]:
    """Return all columns except ``names``, quoted to handle special characters in column names."""
    return [col(f"`{name.replace('`', '``')}`") for name in df.drop(*names).columns]


def join_results(
    docs: DataFrame, results: DataFrame, keys: Mapping[str, Column]
) -> DataFrame:
    """Left join the non-key columns of ``results`` (at most one row per key), overwriting same-named columns."""
    result_columns = [name for name in results.columns if name not in keys]
    keyed_docs = docs.select(
        struct(*columns_except(docs, *result_columns)).alias("_row"),
        *alias_columns(keys),
    )
    return skew_join(keyed_docs, results, list(keys), "left", null_safe=True).select(
        "_row.*", *result_columns
    )


def repeat_rows(
    docs: DataFrame, counts: DataFrame, keys: Mapping[str, Column]
) -> DataFrame:
    """Emit each row ``copies`` times, looking up ``copies`` by key in ``counts``. Unmatched rows are emitted once."""
    keyed_docs = docs.select(struct("*").alias("_row"), *alias_columns(keys))
    count_overrides = counts.where("copies != 1").select(*keys, "copies")
    joined = skew_join(keyed_docs, count_overrides, list(keys), "left", null_safe=True)
    return joined.select(
        inline(array_repeat("_row", coalesce(col("copies").cast("int"), lit(1))))
    )

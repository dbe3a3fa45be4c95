"""Approximate queries based on sketches and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twinsift.operators import estimates
from twinsift.sources.tables import read_passengers, read_registry


def approx_duplicate_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct keys and redundant rows for each exact check."""
    return estimates.estimate_duplicate_volume(*read_registry(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passport numbers, phone numbers and surnames that appear in at least 0.2% of rows."""
    return estimates.find_hot_keys(*read_registry(spark, data_dir), share=0.002)


def approx_block_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate block size quantiles to measure skew in the fuzzy checks."""
    return estimates.estimate_block_size_quantiles(*read_registry(spark, data_dir))


def approx_fuzzy_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of pairs each fuzzy name check would return."""
    return estimates.estimate_fuzzy_pair_counts(read_passengers(spark, data_dir))


def approx_similar_full_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of full names with a trigram similarity of at least 0.8. A few matches may be missed."""
    return estimates.find_similar_names(read_passengers(spark, data_dir), threshold=0.8)

"""Evaluation reports for the duplicate checks and data quality reports for their inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twinsift.operators import dictionary, evidence, flags, quality, tuning, verdicts
from twinsift.sources.tables import read_passengers, read_registry, read_registry_table


def passenger_check_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one boolean flag per check type for each passenger."""
    return flags.compute_check_flags(*read_registry(spark, data_dir))


def check_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair of check types, count the passengers flagged by both and by only one."""
    return flags.compute_flag_overlap(passenger_check_flags(spark, data_dir))


def duplicate_group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of group sizes for each exact-match check, with redundant record counts."""
    return tuning.compute_group_size_histogram(*read_registry(spark, data_dir))


def firstname_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report match counts and the effect of length filtering at each first-name edit distance threshold."""
    return tuning.sweep_thresholds(read_passengers(spark, data_dir))


def blocking_cost_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the candidate pairs each blocking key would generate."""
    return tuning.compute_blocking_costs(*read_registry(spark, data_dir))


def rule_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each matching rule's precision and recall against manual review labels."""
    return verdicts.rule_scores(
        read_registry_table(spark, data_dir, "reviewed_pairs"),
        *read_registry(spark, data_dir),
    )


def review_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Randomly sample 100 first-name pairs per edit distance for manual review."""
    return tuning.sample_pairs_for_review(
        read_passengers(spark, data_dir), per_distance=100, seed=seed
    )


def namesake_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize birth dates and passports for each full name shared by multiple passengers."""
    return evidence.summarize_namesakes(*read_registry(spark, data_dir))


def shared_passport_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passport numbers shared by passengers with clearly different names."""
    return evidence.find_passport_conflicts(*read_registry(spark, data_dir))


def typo_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count substitutions and insertions or deletions by the characters involved."""
    return evidence.count_typos(*read_registry(spark, data_dir))


def column_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column used in matching: null, empty and distinct counts, and the most frequent value."""
    return quality.profile_registry(*read_registry(spark, data_dir))


def document_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find key and referential integrity violations between passengers and their documents."""
    return quality.find_key_violations(*read_registry(spark, data_dir))


def gender_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find full names that mix male and female forms."""
    known_names = read_registry_table(spark, data_dir, "name_dictionary")
    return dictionary.find_mixed_gender_names(
        read_passengers(spark, data_dir), known_names
    )


def verdict_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find non-match review labels that confirmed matches contradict, directly or transitively."""
    return verdicts.contradicted_denials(
        read_registry_table(spark, data_dir, "reviewed_pairs")
    )

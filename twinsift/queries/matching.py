"""Additional record matching queries for duplicates that the numbered checks miss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twinsift.operators import dictionary, exact, fuzzy, linkage, respellings
from twinsift.sources.tables import read_passengers, read_registry, read_registry_table


def exact_fio_any_document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate passengers by full name and a document of any type."""
    return exact.document_duplicates(*read_registry(spark, data_dir))


def duplicate_group_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the passenger IDs in each duplicate group that shares a full name and passport."""
    return exact.find_passport_duplicate_members(*read_registry(spark, data_dir))


def normalized_fio_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find full names that match only after normalizing case, whitespace, Unicode form and homoglyphs."""
    return respellings.find_normalized_duplicates(read_passengers(spark, data_dir))


def transliterated_fio_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passengers with the same birth date whose name is recorded in both Cyrillic and Latin script."""
    letter_map = read_registry_table(spark, data_dir, "letter_map")
    return respellings.find_transliterated_duplicates(
        read_passengers(spark, data_dir), letter_map
    )


def swapped_name_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find full names with the same three values in different fields."""
    return respellings.find_swapped_fields(read_passengers(spark, data_dir))


def fio_transposed_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find full names that differ by a transposition of two adjacent characters."""
    return respellings.find_transposed_letters(read_passengers(spark, data_dir))


def fuzzy_fio_same_birth_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find full names up to two edits apart with the same birth date."""
    return fuzzy.find_fuzzy_names_on_birth_date(read_passengers(spark, data_dir))


def fuzzy_passport_number_same_fio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passport numbers one edit apart with the same full name."""
    return fuzzy.find_fuzzy_passport_numbers(*read_registry(spark, data_dir))


def changed_lastname_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dissimilar surnames with the same first name, patronymic, birth date and phone number."""
    return respellings.find_changed_lastnames(read_passengers(spark, data_dir))


def dictionary_name_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest dictionary spelling for each name that is not in the dictionary."""
    return dictionary.suggest_corrections(
        read_passengers(spark, data_dir),
        read_registry_table(spark, data_dir, "name_dictionary"),
    )


def link_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each registration to the best-matching stored passenger, first by passport and then by birth date."""
    return linkage.find_best_matches(
        read_registry_table(spark, data_dir, "registrations"),
        *read_registry(spark, data_dir),
    )


def initials_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve names with initials to full names, matching on surname and birth date."""
    return respellings.expand_initials(read_passengers(spark, data_dir))


def birth_date_slips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find birth dates for the same full name that differ by one digit or have the day and month swapped."""
    return respellings.find_birth_date_typos(read_passengers(spark, data_dir))

"""Checks for duplicates that edit distance misses: transliteration, swapped fields, initials, changed surnames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    levenshtein,
    lit,
    make_date,
    sort_array,
    translate,
    when,
    xxhash64,
)

from twinsift.functions.edits import exchange_at, first_difference, letters
from twinsift.functions.fields import (
    NAME_FIELDS,
    extract_digits,
    is_known,
    has_nonzero_digit,
    all_not_null,
)
from twinsift.functions.measures import bigint, most_frequent
from twinsift.functions.text import is_initial, transliterate, normalize_name
from twinsift.operators.pairs import name_sort_key, build_pair_rows, variant_columns
from twinsift.operators.variants import name_counts
from twinsift.plans.edit_join import fuzzy_self_join, reassemble_pairs, explode_fields
from twinsift.plans.lineage import materialize
from twinsift.plans.skew import add_side_suffix, tiled_self_join, union_all


def find_normalized_duplicates(passengers: DataFrame) -> DataFrame:
    """Find duplicate full names after normalizing case, whitespace, Unicode form and homoglyphs."""
    return (
        name_counts(passengers)
        .withColumns({field: normalize_name(field) for field in NAME_FIELDS})
        .groupBy(*NAME_FIELDS)
        .agg(
            F.sum("records_count").alias("duplicates_count"),
            count("*").alias("spellings_count"),
        )
        .filter("duplicates_count > 1")
    )


def find_transliterated_duplicates(
    passengers: DataFrame, letter_map: DataFrame
) -> DataFrame:
    """Find passengers with the same birth date whose name is recorded in both Cyrillic and Latin script."""
    # Safe to collect: the map has at most one entry per Unicode code point.
    mapping = dict(
        letter_map.filter("length(letter) = 1")
        .groupBy("letter")
        .agg(F.min("latin"))
        .collect()
    )

    full_name = concat(*NAME_FIELDS)
    latin_columns = {
        f"{field}_latin": transliterate(field, mapping) for field in NAME_FIELDS
    }
    return (
        passengers.filter(all_not_null(NAME_FIELDS) & is_known("birth_date"))
        .withColumns(
            {
                **latin_columns,
                "is_cyrillic": translate(full_name, "".join(mapping), "") != full_name,
            }
        )
        .groupBy(*latin_columns, "birth_date")
        .agg(
            count_distinct("id").alias("passengers_count"),
            count_if("is_cyrillic").alias("cyrillic_rows"),
            count_if(~col("is_cyrillic")).alias("latin_rows"),
        )
        .filter("passengers_count > 1 AND cyrillic_rows > 0 AND latin_rows > 0")
    )


def find_swapped_fields(passengers: DataFrame) -> DataFrame:
    """Find pairs of full names that have the same three values in different fields.

    Three values have at most six permutations, so each join key has at most six rows per side.
    """
    sorted_values = sort_array(array(*NAME_FIELDS))
    names = name_counts(passengers).withColumns(
        {"code": xxhash64(sorted_values), "contents": sorted_values}
    )
    join_keys = ["code", "contents"]
    pairs = add_side_suffix(names, 1, join_keys).join(
        add_side_suffix(names, 2, join_keys).hint("merge"), join_keys
    )
    return build_pair_rows(
        pairs.filter(name_sort_key(1) < name_sort_key(2)), (), NAME_FIELDS, ()
    )


def find_transposed_letters(passengers: DataFrame) -> DataFrame:
    """Find pairs of full names that differ only by a transposition of two adjacent letters.

    Such values are anagrams at edit distance 2, so their sorted letters are added to the blocking key.
    """
    values = explode_fields(name_counts(passengers), NAME_FIELDS)
    values = materialize(
        values.withColumn("anagram", xxhash64(sort_array(letters("value"))))
    )
    pairs = fuzzy_self_join(
        values, ["differing_field", *NAME_FIELDS, "anagram"], ["value"], max_distance=2
    )
    left, right = col("value_1"), col("value_2")
    transposed_pairs = pairs.filter(
        exchange_at(left, first_difference(left, right)) == right
    )
    return build_pair_rows(
        reassemble_pairs(transposed_pairs, NAME_FIELDS),
        (),
        NAME_FIELDS,
        ["differing_field"],
    )


def find_changed_lastnames(passengers: DataFrame, typo_distance: int = 3) -> DataFrame:
    """Find surnames over ``typo_distance`` edits apart that share a first name, patronymic, birth date and phone."""
    person_key = ["firstname", "patronymic", "birth_date", "phone_digits"]
    lastnames = (
        passengers.filter(
            all_not_null(NAME_FIELDS)
            & is_known("birth_date")
            & has_nonzero_digit("phone_number")
        )
        .withColumn("phone_digits", extract_digits("phone_number"))
        .groupBy(*person_key, "lastname")
        .agg(count_distinct("id").alias("passengers"))
    )
    pairs = tiled_self_join(materialize(lastnames), person_key, "lastname").select(
        *person_key,
        *variant_columns(["lastname"]),
        bigint(levenshtein("lastname_1", "lastname_2")).alias("lastname_distance"),
        col("passengers_1").alias("passengers_1_count"),
        col("passengers_2").alias("passengers_2_count"),
    )
    return pairs.filter(col("lastname_distance") > typo_distance)


def expand_initials(passengers: DataFrame) -> DataFrame:
    """Suggest the most likely full name for each name whose first name or patronymic is an initial.

    A candidate has the same surname and known birth date, has no initials, and matches once abbreviated. The
    one with the most records is suggested; a ``candidates_count`` above 1 means the match is ambiguous.
    """
    given_fields = ("firstname", "patronymic")
    names = materialize(
        name_counts(passengers.filter(is_known("birth_date")), also=["birth_date"])
    )
    has_initial = is_initial("firstname") | is_initial("patronymic")

    def abbreviate(*use_initials: bool | Column) -> Column:
        field_flags = zip(given_fields, use_initials, strict=True)
        return array(
            *(
                when(lit(flag), F.left(field, lit(1))).otherwise(col(field))
                for field, flag in field_flags
            )
        )

    join_keys = ["lastname", "birth_date", "short_form"]
    abbreviations = array_distinct(
        array(abbreviate(True, False), abbreviate(False, True), abbreviate(True, True))
    )
    candidates = (
        names.filter(~has_initial)
        .withColumn("short_form", explode(abbreviations))
        .groupBy(join_keys)
        .agg(
            most_frequent(given_fields, by="records_count").alias("best"),
            count("*").alias("candidates_count"),
        )
    )
    suggestion_columns = (
        col("best")[field].alias(f"full_{field}") for field in given_fields
    )
    return (
        names.filter(has_initial)
        .withColumn("short_form", abbreviate(*map(is_initial, given_fields)))
        .join(candidates, join_keys)
        .select(
            *NAME_FIELDS,
            "birth_date",
            "records_count",
            *suggestion_columns,
            "candidates_count",
        )
    )


def find_birth_date_typos(passengers: DataFrame) -> DataFrame:
    """Find pairs of known birth dates for one full name that differ by ``one_digit`` or a ``day_and_month`` swap."""
    dates = materialize(
        name_counts(passengers.filter(is_known("birth_date")), also=["birth_date"])
    )
    one_digit_pairs = fuzzy_self_join(
        dates.withColumn("text", col("birth_date").cast("string")),
        NAME_FIELDS,
        ["text"],
    )

    year = F.year("birth_date")
    month = F.month("birth_date")
    day = F.day("birth_date")
    join_keys = [*NAME_FIELDS, "birth_date_2"]
    with_swapped_date = dates.withColumn(
        "birth_date_2", when((month < day) & (day <= 12), make_date(year, day, month))
    )
    swapped_pairs = add_side_suffix(with_swapped_date, 1, join_keys).join(
        add_side_suffix(dates, 2, NAME_FIELDS), join_keys
    )

    pairs_by_type = {"one_digit": one_digit_pairs, "day_and_month": swapped_pairs}
    typos = union_all(
        pairs.withColumn("slip", lit(typo_type))
        for typo_type, pairs in pairs_by_type.items()
    )
    return typos.select(
        *NAME_FIELDS,
        "birth_date_1",
        "birth_date_2",
        "slip",
        "records_count_1",
        "records_count_2",
    )

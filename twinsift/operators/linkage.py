"""Record linkage between incoming registrations and stored passengers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from twinsift.functions.fields import (
    NAME_FIELDS,
    NAME_ORDER,
    is_usable_passport,
    null_if_unknown,
    all_not_null,
)
from twinsift.functions.measures import explode_records
from twinsift.operators.variants import holders, filter_usable_passports
from twinsift.plans.blocks import tiled_join
from twinsift.plans.edit_join import fuzzy_join
from twinsift.plans.lineage import materialize
from twinsift.plans.skew import (
    find_common_members,
    prefilter_by_keys,
    skew_join,
    union_all,
)

# Evidence types that link a registration to a passenger with a similar name. Lower values take priority.
_BY_PASSPORT, _BY_BIRTH_DATE = 1, 2
_EVIDENCE = ["evidence", "value"]
_QUESTION = [*_EVIDENCE, *NAME_FIELDS]


def find_passport_matches(
    registrations: DataFrame, passport_holders: DataFrame
) -> DataFrame:
    """For each registration, find all stored passengers with the same passport and a similar name.

    ``registrations`` must have one row per registration. ``passport_holders`` contains the holders of usable passports.
    """
    variant_key = ["doc_number", *NAME_FIELDS]
    valid_registrations = registrations.filter(
        is_usable_passport() & all_not_null(NAME_FIELDS)
    ).select("registration_id", *variant_key)
    lookups = materialize(valid_registrations.select(variant_key).distinct())
    candidates = _filter_to_blocks(lookups, passport_holders, ["doc_number"])
    lookup_columns = [
        "doc_number",
        *(col(f"{field}_1").alias(field) for field in NAME_FIELDS),
    ]
    matches = _join_matched_holders(
        _match_similar_names(lookups, candidates, ["doc_number"]),
        candidates,
        variant_key,
        lookup_columns,
    )
    return tiled_join(valid_registrations, matches, variant_key).selectExpr(
        "registration_id",
        "id AS passenger_id",
        "doc_number AS passport_number",
        "total_distance",
    )


def find_best_matches(
    registrations: DataFrame, passengers: DataFrame, documents: DataFrame
) -> DataFrame:
    """Link each registration to a passenger with a similar name and the same passport or birth date.

    Passport matches rank above birth date matches. Ties are broken by smallest edit distance, then smallest id.
    ``candidates_count`` is the number of distinct ids that match on either evidence type.

    Each registration produces two lookups (the ``question`` column): name and passport, and name and
    birth date. Each distinct lookup is evaluated once. The candidate count is the sum of the two match
    counts minus their overlap, which avoids a many-to-many join between registrations and passengers.
    Name variants are matched first, and only the matching variants are joined to their ids.
    """
    evidence = [
        {
            "evidence": _BY_PASSPORT,
            "value": when(is_usable_passport(), col("doc_number")),
        },
        {
            "evidence": _BY_BIRTH_DATE,
            "value": null_if_unknown("birth_date").cast("string"),
        },
    ]
    registration_lookups = registrations.select(
        "registration_id", *NAME_FIELDS, explode_records(evidence)
    )
    lookups = (
        registration_lookups.filter(all_not_null(_QUESTION))
        .select(_QUESTION)
        .distinct()
    )
    lookups = materialize(lookups.withColumn("question", monotonically_increasing_id()))
    stored_evidence = _get_stored_evidence(passengers, documents, lookups)
    similar_pairs = materialize(
        _match_similar_names(lookups, stored_evidence, _EVIDENCE).select(
            *_QUESTION, "question_1", "total_distance"
        )
    )
    candidates = _one_id_for_equals(
        materialize(
            prefilter_by_keys(stored_evidence, similar_pairs, _QUESTION).distinct()
        )
    )
    matches = materialize(
        _join_matched_holders(
            similar_pairs,
            candidates,
            _QUESTION,
            ["evidence", col("question_1").alias("question")],
        )
    )
    match_summary = materialize(
        _summarize_registration_matches(registration_lookups, lookups, matches)
    )

    pair_key = ["question_1", "question_2"]
    lookup_pairs = (
        match_summary.filter(all_not_null(pair_key)).select(pair_key).distinct()
    )
    common_matches = find_common_members(
        lookup_pairs, matches.select("question", "id", "ids"), "question"
    )
    overlaps = common_matches.groupBy(pair_key).agg(F.sum("ids").alias("overlap"))
    return skew_join(match_summary, overlaps, pair_key, "left").selectExpr(
        "registration_id",
        "best.id AS passenger_id",
        f"decode(best.evidence, {_BY_PASSPORT}, 'passport', {_BY_BIRTH_DATE}, 'birth_date') AS matched_by",
        "best.total_distance",
        "nvl(answers_1, 0) + nvl(answers_2, 0) - nvl(overlap, 0) AS candidates_count",
    )


def _filter_to_blocks(
    lookups: DataFrame, candidates: DataFrame, block: list[str]
) -> DataFrame:
    """Return distinct (blocking key, name, id) rows from ``candidates`` whose blocking key appears in ``lookups``."""
    filtered = skew_join(
        candidates.select(*block, *NAME_FIELDS, "id"),
        lookups.select(block).distinct(),
        block,
        "left_semi",
    )
    return materialize(filtered.distinct())


def _match_similar_names(
    lookups: DataFrame, candidates: DataFrame, block: list[str]
) -> DataFrame:
    """Join each lookup (side 1) to the candidate names in its block that are within one edit per field."""
    pairs = fuzzy_join(
        lookups,
        materialize(candidates.select(*block, *NAME_FIELDS).distinct()),
        block,
        NAME_ORDER,
    )
    return pairs.withColumnsRenamed({f"{field}_2": field for field in NAME_FIELDS})


def _join_matched_holders(
    similar_pairs: DataFrame,
    candidates: DataFrame,
    spelling: list[str],
    lookup_columns: list[Column | str],
) -> DataFrame:
    """Each ``wanted_row`` of :func:`_near_spellings` with each holder of those, at their least ``total_distance``."""
    matches = tiled_join(candidates, similar_pairs, spelling)
    holder_columns = candidates.drop(*spelling).columns
    return matches.groupBy(*lookup_columns, *holder_columns).agg(
        F.min("total_distance").alias("total_distance")
    )


def _one_id_for_equals(candidates: DataFrame) -> DataFrame:
    """Deduplicate ids with identical row sets, keeping the smallest id and the group size as ``ids``.

    Such ids match the same lookups. Row sets are compared by a 128-bit fingerprint to avoid collecting each id's rows.
    """
    fingerprint = array(*(bit_xor(xxhash64(lit(salt), *_QUESTION)) for salt in (0, 1)))
    representatives = (
        candidates.groupBy("id")
        .agg(fingerprint.alias("fingerprint"))
        .groupBy("fingerprint")
        .agg(F.min("id").alias("id"), count("*").alias("ids"))
    )
    return materialize(
        skew_join(candidates, representatives.drop("fingerprint"), ["id"])
    )


def _get_stored_evidence(
    passengers: DataFrame, documents: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Return each id's full names paired with its usable passports and known birth dates, prefiltered by ``lookups``."""
    passport_evidence = (
        filter_usable_passports(documents)
        .toDF("passenger_id", "value")
        .withColumn("evidence", lit(_BY_PASSPORT))
    )
    passport_evidence = materialize(
        prefilter_by_keys(passport_evidence, lookups, _EVIDENCE)
    )
    by_passport = materialize(
        holders(
            prefilter_by_keys(
                passengers, passport_evidence.selectExpr("passenger_id AS id"), ["id"]
            ),
            passport_evidence,
        )
    )
    birth_date_evidence = passengers.withColumns(
        {
            "evidence": lit(_BY_BIRTH_DATE),
            "value": null_if_unknown("birth_date").cast("string"),
        }
    )
    birth_date_lookups = lookups.filter(col("evidence") == _BY_BIRTH_DATE)
    by_birth_date = prefilter_by_keys(
        birth_date_evidence.filter(all_not_null(_QUESTION)),
        birth_date_lookups,
        ["value"],
    )
    return union_all(df.select(*_QUESTION, "id") for df in (by_passport, by_birth_date))


def _summarize_registration_matches(
    registration_lookups: DataFrame, lookups: DataFrame, matches: DataFrame
) -> DataFrame:
    """Return each registration's ``best`` match, plus the lookup id and match count for each matched evidence type."""
    lookup_summary = matches.groupBy("question").agg(
        F.min(struct("evidence", "total_distance", "id")).alias("best"),
        F.sum("ids").alias("answers"),
    )
    evidence_aggs = (
        expr(
            f"max({column}) FILTER (WHERE evidence = {evidence}) AS {column}_{evidence}"
        )
        for column in ("question", "answers")
        for evidence in (_BY_PASSPORT, _BY_BIRTH_DATE)
    )
    matched_lookups = materialize(
        prefilter_by_keys(lookups, matches, ["question"]).join(
            lookup_summary, "question"
        )
    )
    matched_registrations = skew_join(
        prefilter_by_keys(registration_lookups, matched_lookups, _QUESTION),
        matched_lookups,
        _QUESTION,
    )
    all_registrations = union_all(
        [matched_registrations, registration_lookups.select("registration_id")]
    )
    return all_registrations.groupBy("registration_id").agg(
        F.min("best").alias("best"), *evidence_aggs
    )

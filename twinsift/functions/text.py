"""Text normalization, transliteration and n-gram expressions for name matching."""

from __future__ import annotations

import json
import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    collate,
    concat,
    from_json,
    isnotnull,
    java_method,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    transform,
    translate,
    trim,
    try_element_at,
    when,
)

from twinsift.functions.edits import letters

# Map the letter ё and Latin homoglyphs to their canonical Cyrillic letters.
_HOMOGLYPHS = "ёaceopxy"
_HOMOGLYPH_REPLACEMENTS = "еасеорху"

# The registry's default transliteration, used when a job is not given a letter map.
STANDARD_LETTER_MAP = dict(
    zip(
        "абвгдеёжзийклмнопрстуфхцчшщъыьэюя",
        "A,B,V,G,D,E,E,ZH,Z,I,J,K,L,M,N,O,P,R,S,T,U,F,H,TS,CH,SH,SCH,,Y,,E,JU,JA".split(
            ","
        ),
        strict=True,
    )
)
_NESTED_REPLACEMENTS = 64


def lower_case(text: Column | str) -> Column:
    """Lowercase text using Unicode root locale rules, regardless of the executor locale."""
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY").cast("string")


def normalize_nfc(text: Column | str) -> Column:
    """Normalize text to Unicode NFC using the ICU library that Spark bundles for collations.

    Spark only allows this call in a projection, so select it before using it as a grouping or join key.
    """
    normalized = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), text, lit(False)
    )
    return when(isnotnull(text), normalized)


def normalize_name(text: Column | str) -> Column:
    """Normalize a name's Unicode form, case, homoglyphs and whitespace."""
    normalized = translate(
        lower_case(normalize_nfc(text)), _HOMOGLYPHS, _HOMOGLYPH_REPLACEMENTS
    )
    return trim(regexp_replace(normalized, r"[ \t\n\r\xA0]+", " "))


def transliterate(text: Column | str, letter_map: Mapping[str, str]) -> Column:
    """Replace letters using ``letter_map`` and uppercase a-z, leaving other characters unchanged."""
    mapping = {
        **dict(zip(string.ascii_lowercase, string.ascii_uppercase, strict=True)),
        **letter_map,
    }
    single_char_map = {
        letter: latin for letter, latin in mapping.items() if len(latin) == 1
    }
    has_cascading_replacements = any(
        letter in mapping for latin in mapping.values() for letter in latin
    )
    if (
        has_cascading_replacements
        or len(mapping) - len(single_char_map) > _NESTED_REPLACEMENTS
    ):
        # Chained replacements would rewrite each other's output or nest too deeply, so use a per-character lookup.
        lookup = from_json(lit(json.dumps(mapping)), "map<string, string>")
        return array_join(
            transform(
                letters(text), lambda ch: coalesce(try_element_at(lookup, ch), ch)
            ),
            "",
        )
    result = translate(
        text, "".join(single_char_map), "".join(single_char_map.values())
    )
    for letter, latin in mapping.items():
        if letter not in single_char_map:
            result = replace(result, lit(letter), lit(latin))
    return result


def to_match_key(text: Column | str) -> Column:
    """Build a letters-only, uppercase Latin key shared by a name's Cyrillic and transliterated spellings."""
    has_cyrillic = rlike(text, lit(r"\p{IsCyrillic}"))
    normalized = when(has_cyrillic, normalize_name(text)).otherwise(lower_case(text))
    return regexp_replace(transliterate(normalized, STANDARD_LETTER_MAP), r"\P{L}", "")


def is_initial(text: Column | str) -> Column:
    """Check whether the text is a single letter, optionally followed by a period."""
    return rlike(text, lit(r"\A\p{L}\.?\z"))


def char_ngrams(text: Column, size: int) -> Column:
    """Return all overlapping n-grams of ``size`` code points, in order."""
    return regexp_extract_all(text, lit(f"(?s)(?=(.{{{size}}}))."), 1)


def trigrams(*fields: str) -> Column:
    """Return the distinct character trigrams of the fields, after lowercasing and space-padding each field."""
    padded = (concat(lit(" "), lower_case(field), lit(" ")) for field in fields)
    return array_distinct(concat(*(char_ngrams(text, 3) for text in padded)))

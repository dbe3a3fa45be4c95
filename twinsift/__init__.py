"""Duplicate-person detection on Spark.

The checks exported here take DataFrames and return a DataFrame. See :mod:`twinsift.operators` for the
remaining operators and :mod:`twinsift.queries` for queries that run them on a directory of tables.
"""

from twinsift.operators.clusters import passport_clusters
from twinsift.operators.exact import (
    document_duplicates,
    exact_duplicates,
    passport_duplicates,
)
from twinsift.operators.fuzzy import (
    firstname_matches,
    fuzzy_firstnames,
    fuzzy_firstnames_on_passport,
    fuzzy_names,
    fuzzy_names_on_passport,
    repeated_and_fuzzy_names_on_passport,
)
from twinsift.session import build_session
from twinsift.sources.tables import read_registry

__all__ = [
    "build_session",
    "document_duplicates",
    "exact_duplicates",
    "firstname_matches",
    "fuzzy_firstnames",
    "fuzzy_firstnames_on_passport",
    "fuzzy_names",
    "fuzzy_names_on_passport",
    "passport_clusters",
    "passport_duplicates",
    "read_registry",
    "repeated_and_fuzzy_names_on_passport",
]

"""Versioned Parquet tables with exactly-once appends and merges across job restarts.

Every write goes to a new directory under ``data/`` and then commits an entry to ``_versions/`` that
lists the active directories. An interrupted write is never committed, so readers never see it.
Truncate and drop only update metadata; files are never deleted. A table supports one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, max_by, struct
from pyspark.sql.types import IntegerType, StructType

from twinsift.plans.skew import skew_join
from twinsift.sources.files import Journal, HadoopPath
from twinsift.sources.key_lookup import (
    KEY_HASH,
    build_lookup_filter,
    write_with_key_hash,
)
from twinsift.sources.schemas import BIGINT, BOOLEAN, build_schema

# Beyond this many patches, a merge compacts them into one without rewriting the base rows.
MAX_PATCHES = 16
# With ``folds_appends``, this many parts in one tier are compacted into a single part in the next tier.
FOLDED_APPENDS = 8
# Below this table size, a full scan is faster than building a data-skipping filter.
LOOKUP_WORTH_BYTES = 16 << 20
_SOURCE = "source table"


class TransactionId(NamedTuple):
    """A writer name and sequence number for idempotent writes. A table commits each transaction once and skips replays."""

    writer: str
    number: int


class TableChanges(NamedTuple):
    """The before and after images of the rows that changed after version ``since``."""

    before: DataFrame
    after: DataFrame
    since: int
    step: TransactionId


@dataclass(frozen=True)
class _Version:
    """A journal entry. ``parts`` hold the base rows, and ``patches`` hold upserts and deletes by key."""

    number: int = 0
    columns: str | None = None
    key: Sequence[str] = ()
    parts: Sequence[str] = ()
    patches: Sequence[str] = ()
    progress: dict[str, int] = field(default_factory=dict)
    appends: int = 0


class StoredTable:
    """A versioned table stored in a directory. Merging requires a ``key``.

    Point lookups on the ``lookup`` columns (the key by default) skip most other rows. ``folds_appends``
    auto-compacts appends to keep the directory count low. Always open a table with the same values for all three.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str] = (),
        lookup: Sequence[str] = (),
        folds_appends: bool = False,
    ):
        self.spark = spark
        self.path = str(path)
        self.schema = schema
        self.key = list(key)
        self._lookup = list(lookup or key)
        self._folds_appends = folds_appends
        self._journal = Journal(HadoopPath(spark, path) / "_versions")

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> StoredTable | None:
        """Open the table at ``path`` with its stored schema, or return None if it does not exist."""
        schema_ddl = cls(spark, path, StructType())._load().columns
        return cls(spark, path, StructType.fromDDL(schema_ddl)) if schema_ddl else None

    def version(self) -> int:
        """Return the current version, which increases with every commit; 0 before the table is first created."""
        return self._journal.last_number()

    def exists(self) -> bool:
        return self._load().columns is not None

    def progress(self) -> dict[str, int]:
        """Return the last committed transaction number for each writer."""
        return self._load().progress

    def has_taken(self, txn: TransactionId | None) -> bool:
        return txn is not None and self.progress().get(txn.writer, -1) >= txn.number

    def folders(self) -> list[str]:
        """Return the active data directories. Any others under ``data/`` are only used by older versions."""
        current = self._load()
        return self._paths([*current.parts, *current.patches])

    def read(
        self, only: DataFrame | None = None, version: int | None = None
    ) -> DataFrame:
        """Read the latest or the given version, optionally filtered by a semi join with ``only``."""
        return self._rows(self._load(version), only)

    def read_parts(self) -> list[DataFrame]:
        """Return one DataFrame per append since the table was last truncated or rewritten, oldest first."""
        return [self._scan([part], self.schema) for part in self._load().parts]

    def changes_since(self, version: int, source: str = _SOURCE) -> TableChanges:
        """Return the rows to delete and insert to get from ``version`` to the current version."""
        old, new = self._load(version), self._load()
        if (
            not old.patches
            and not new.patches
            and list(new.parts[: len(old.parts)]) == list(old.parts)
        ):
            before = self._scan([], self.schema)
            after = self._scan(new.parts[len(old.parts) :], self.schema)
        elif list(old.parts) == list(new.parts):
            patch_dirs = [patch for patch in new.patches if patch not in old.patches]
            new_patches_df = self._scan_patches(patch_dirs).filter(
                f"_version > {version}"
            )
            before = self._rows(old, only=new_patches_df.select(*new.key))
            after = self._standing(
                new_patches_df
                if len(patch_dirs) == 1
                else _get_latest_patches(new_patches_df, new.key)
            )
        else:
            before, after = self._rows(old), self._rows(new)
        return TableChanges(before, after, version, TransactionId(source, new.number))

    def changes_unseen_by(
        self, downstream: StoredTable, source: str = _SOURCE
    ) -> TableChanges:
        """Return the changes that ``downstream`` has not applied. Writing with their ``step`` marks them as applied.

        If a job stops between updating the two tables, the downstream table catches up on the next call.
        A table with several upstream tables must use a distinct ``source`` name for each.
        """
        return self.changes_since(downstream.progress().get(source, 0), source)

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._commit(self._for_writing())

    def truncate(self) -> None:
        """Remove all rows, keeping the stored schema."""
        current = self._load()
        self._commit(_Version(current.number, current.columns))

    def drop(self) -> None:
        """Drop the table's rows and schema so that it can be recreated."""
        if self.exists():
            self._commit(_Version(self.version()))

    def append(self, rows: DataFrame, txn: TransactionId | None = None) -> None:
        """Append rows, creating the table if it does not exist."""
        if self.has_taken(txn):
            return
        current = self._for_writing()
        if current.patches:
            raise ValueError(
                f"{self.path} holds merged rows; merge into it, or compact it before appending"
            )
        num_retained = len(current.parts)
        num_appends = current.appends + self._folds_appends
        tier_size = FOLDED_APPENDS
        while self._folds_appends and num_appends % tier_size == 0:
            num_retained = num_retained - (FOLDED_APPENDS - 1)
            tier_size = tier_size * FOLDED_APPENDS
        directory = self._write(
            self._conformed(rows).union(
                self._scan(current.parts[num_retained:], self.schema)
            )
        )
        self._commit(
            replace(
                current,
                parts=[*current.parts[:num_retained], directory],
                appends=num_appends,
            ),
            txn,
        )

    def overwrite(self, rows: DataFrame, txn: TransactionId | None = None) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        if not self.has_taken(txn):
            current = self._for_writing()
            self._commit(
                replace(
                    current,
                    parts=[self._write(self._conformed(rows))],
                    patches=[],
                    appends=0,
                ),
                txn,
            )

    def merge(
        self,
        rows: DataFrame,
        txn: TransactionId | None = None,
        remove: Column | None = None,
    ) -> None:
        """Upsert each row, replacing all stored rows with its key, or delete them where ``remove`` is true.

        Keys must be non-null and unique in ``rows``. Only these rows are written, as a merge-on-read
        patch over the base rows, so the cost scales with the size of the change rather than the table.
        """
        if not self.key:
            raise ValueError(f"{self.path} has no key to merge by")
        if self.has_taken(txn):
            return
        current = self._for_writing()
        is_deleted = lit(False) if remove is None else coalesce(remove, lit(False))
        if not current.parts:
            self.overwrite(rows.filter(~is_deleted), txn)
            return
        patch_df = self._conformed(
            rows.withColumn("_removed", is_deleted),
            "_removed",
            f"{current.number + 1}L AS _version",
        )
        patch_dirs = current.patches
        if len(patch_dirs) >= MAX_PATCHES:
            patch_df = _get_latest_patches(
                patch_df.unionByName(self._scan_patches(patch_dirs)), self.key
            )
            patch_dirs = []
        self._commit(
            replace(
                current, key=self.key, patches=[*patch_dirs, self._write(patch_df)]
            ),
            txn,
        )

    def compact(self) -> None:
        """Rewrite the table into a single directory to speed up reads after many small writes."""
        self.overwrite(self.read())

    def _rows(self, version: _Version, only: DataFrame | None = None) -> DataFrame:
        if only is not None:
            only = only.select(
                *(col(name).cast(self.schema[name].dataType) for name in only.columns)
            )
        hash_filter = self._hashes_of(only, version)

        def scan_matching_rows(
            directories: Sequence[str], schema: StructType
        ) -> DataFrame:
            df = (
                self._scan(
                    directories, build_schema(schema, **{KEY_HASH: IntegerType()})
                )
                .filter(hash_filter)
                .drop(KEY_HASH)
            )
            return (
                df if only is None else skew_join(df, only, only.columns, "left_semi")
            )

        base_df = scan_matching_rows(version.parts, self.schema)
        if not version.patches:
            return base_df.selectExpr(self.schema.names)
        patches_df = scan_matching_rows(version.patches, self._patch_schema())
        upserts_df = self._standing(
            patches_df
            if len(version.patches) == 1
            else _get_latest_patches(patches_df, version.key)
        )
        return upserts_df.unionByName(
            skew_join(base_df, patches_df, version.key, "left_anti")
        )

    def _hashes_of(self, only: DataFrame | None, version: _Version) -> Column:
        """Build a key hash filter for Parquet page skipping, or a no-op filter if skipping would not help."""
        if (
            only is None
            or not self._lookup
            or not set(self._lookup) <= set(only.columns)
        ):
            return lit(True)
        directories = (
            HadoopPath(self.spark, path)
            for path in self._paths([*version.parts, *version.patches])
        )
        if sum(directory.size() for directory in directories) < LOOKUP_WORTH_BYTES:
            return lit(True)
        return build_lookup_filter(only, self._lookup)

    def _standing(self, patch_df: DataFrame) -> DataFrame:
        return patch_df.filter("NOT _removed").selectExpr(self.schema.names)

    def _scan(self, directories: Sequence[str], schema: StructType) -> DataFrame:
        if not directories:
            null_columns = (
                lit(None).cast(column.dataType).alias(column.name) for column in schema
            )
            return self.spark.range(0).select(*null_columns).filter(lit(False))
        return self.spark.read.schema(schema).parquet(*self._paths(directories))

    def _scan_patches(self, directories: Sequence[str]) -> DataFrame:
        return self._scan(directories, self._patch_schema())

    def _patch_schema(self) -> StructType:
        return build_schema(self.schema, _removed=BOOLEAN, _version=BIGINT)

    def _paths(self, directories: Sequence[str]) -> list[str]:
        return [f"{self.path}/data/{directory}" for directory in directories]

    def _conformed(self, rows: DataFrame, *more: str) -> DataFrame:
        cast_exprs = (
            f"CAST(`{column.name}` AS {column.dataType.simpleString()}) AS `{column.name}`"
            for column in self.schema
        )
        return rows.selectExpr(*cast_exprs, *more)

    def _write(self, rows: DataFrame) -> str:
        directory = uuid.uuid4().hex
        if self._lookup:
            write_with_key_hash(rows, self._lookup, *self._paths([directory]))
        else:
            rows.write.parquet(*self._paths([directory]))
        return directory

    def _load(self, number: int | None = None) -> _Version:
        number = self.version() if number is None else number
        return _Version(**self._journal.read(number)) if number else _Version()

    def _for_writing(self) -> _Version:
        current = self._load()
        declared_schema = self.schema.simpleString()
        if current.columns not in (None, declared_schema):
            raise ValueError(
                f"{self.path} was created as {current.columns}, not as {declared_schema}; drop it first"
            )
        return replace(current, columns=declared_schema)

    def _commit(self, version: _Version, txn: TransactionId | None = None) -> None:
        progress = (
            {**version.progress, txn.writer: txn.number} if txn else version.progress
        )
        self._journal.write(
            version.number + 1,
            asdict(replace(version, number=version.number + 1, progress=progress)),
        )


def store(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows``, then read it back and return it."""
    table = StoredTable(rows.sparkSession, path, build_schema(rows.schema))
    table.overwrite(rows)
    return table.read()


def _get_latest_patches(patches: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest patch row for each key."""
    values = struct(*(column for column in patches.columns if column not in key))
    return (
        patches.groupBy(*key)
        .agg(max_by(values, "_version").alias("_row"))
        .select(*key, "_row.*")
    )

"""Persist intermediate results to the cluster's shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from twinsift.session import by_default, is_local

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_spooled_paths: ContextVar[list[str] | None] = ContextVar("spooled", default=None)
_spool_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="twinsift-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_workspace_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return (
        f"{get_checkpoint_dir(spark).rstrip('/')}/twinsift/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a reliable checkpoint to avoid recomputation in plans that read them several times."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def spool(rows: DataFrame, reader_session: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a Parquet table and read it back, optionally in another session.

    This costs slightly more than :func:`materialize`, but gives Spark accurate size statistics. It can
    base broadcast decisions on them, and estimation errors do not compound in loops. Upstream shuffle
    files are cleaned up as soon as the table is written.
    """
    spark = reader_session or rows.sparkSession
    path = new_workspace_path(spark, "spool")
    with by_default(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path)
    if (tracked_paths := _spooled_paths.get()) is not None:
        tracked_paths.append(path)
    table = spark.read.schema(rows.schema).parquet(path)
    _spool_folders[table] = path
    return table


def release_spooled(*tables: DataFrame) -> None:
    """Delete tables returned by :func:`spool`, which must not be read afterwards. Other DataFrames are ignored."""
    for table in tables:
        if spool_dir := _spool_folders.pop(table, None):
            _remove_spool(table.sparkSession, spool_dir)


@contextmanager
def temporary_spools(spark: SparkSession) -> Iterator[None]:
    """Track the tables that :func:`spool` writes within this context and delete them on exit."""
    tracked_paths: list[str] = []
    token = _spooled_paths.set(tracked_paths)
    try:
        yield
    finally:
        _spooled_paths.reset(token)
        for spool_dir in tracked_paths:
            _remove_spool(spark, spool_dir)


def _remove_spool(spark: SparkSession, spool_dir: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(spool_dir)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)

"""Helpers for reading landing folders as streams and replaying historical feeds through a streaming job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx, unix_micros
from pyspark.sql.types import StructType, TimestampType

from twinsift.arguments import validate_integer
from twinsift.functions.fields import sum_of
from twinsift.plans.lineage import new_workspace_path
from twinsift.sources.files import HadoopPath
from twinsift.streaming.job import StreamJob


def read_feed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Read Parquet files from a landing folder and its subfolders as a stream with the given schema."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(str(path))


def replay(
    job: StreamJob, *feeds: DataFrame, order_by: str = "received_at", batches: int = 3
) -> DataFrame:
    """Run a new job over historical feed data, as in a backfill, and return its result.

    Each feed is partitioned into multi-file slices by quantiles of ``order_by``. Slices move to the landing
    folder one at a time. After each one, the job resumes from its checkpoint, processes the new data and stops.
    """
    validate_integer(batches, "batches", least=1)
    folders = [
        HadoopPath(job.spark, new_workspace_path(job.spark, "replay")) for _ in feeds
    ]
    streams = []
    for feed, folder in zip(feeds, folders, strict=True):
        sliced_df = feed.withColumn("slice", _assign_slice(feed, order_by, batches))
        sliced_df.write.partitionBy("slice").parquet(f"{folder}/waiting")
        (folder / "landed").make_folder()
        streams.append(read_feed(job.spark, f"{folder}/landed", feed.schema))

    for slice_id in range(batches):
        for folder in folders:
            if (staging_path := folder / f"waiting/slice={slice_id}").exists():
                staging_path.move_to(folder / f"landed/{slice_id}")
        job.catch_up(*streams)
    return job.result()


def _assign_slice(feed: DataFrame, order_by: str, num_slices: int) -> Column:
    """Return each row's slice index. Rows with equal ``order_by`` values get the same slice."""
    sort_key = (
        unix_micros(order_by)
        if feed.schema[order_by].dataType == TimestampType()
        else col(order_by)
    )
    (upper_bounds,) = feed.agg(
        percentile_approx(sort_key, [i / num_slices for i in range(1, num_slices + 1)])
    ).first()
    return sum_of(
        [
            lit(0),
            *((sort_key > bound).cast("int") for bound in (upper_bounds or [])[:-1]),
        ]
    )

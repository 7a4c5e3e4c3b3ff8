"""The ingest job: raw change events to the conformed latest-state table.

One run reads the raw files of a feed with its declared schema, counts events
per operation and raw file, records a lineage row per accepted event, reduces
the batch to the latest event per key and merges that into the keyed table.
An empty batch writes nothing, and a replay leaves the table unchanged
(incoming rows win ties with the identical stored rows).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.envelope import conform_feed, drop_blank_keys
from ..operators.lineage import record_lineage
from ..operators.merge import reduce_changes, upsert
from ..operators.warehouse import operation_counts
from ..sources.keyed_table import merge_into_table, read_keyed_table
from ..sources.ledger import append_lineage
from ..session import ensure_utc
from ..specs import FeedSpec, raw_schema


@dataclass(frozen=True)
class IngestPaths:
    """Where one feed's job reads and writes."""

    table: str
    ledger: str
    metrics: str
    staging: str

    @classmethod
    def under(cls, root: str, feed: FeedSpec) -> "IngestPaths":
        return cls(
            table=f"{root}/conformed/{feed.name}",
            ledger=f"{root}/ledger/lineage",
            metrics=f"{root}/ledger/operation_counts",
            staging=f"{root}/staging/{feed.name}",
        )


def read_raw(spark: SparkSession, paths: str | list[str], feed: FeedSpec, fmt: str = "parquet") -> DataFrame:
    """Read raw event files with the feed's declared schema (only declared paths).

    ``fmt`` is the raw file format: Parquet for tables of landed events, or
    the Avro class name for a raw zone of Avro files (read at any depth).
    """
    ensure_utc(spark)
    paths = [paths] if isinstance(paths, str) else paths
    reader = spark.read.format(fmt).schema(raw_schema(feed))
    if fmt != "parquet":
        reader = reader.option("recursiveFileLookup", "true")
    return reader.load(paths)


def conformed_state(raw: DataFrame, feed: FeedSpec) -> DataFrame:
    """The latest-state table of a feed computed from raw events, as one batch."""
    return reduce_changes(conform_feed(raw, feed), feed)


def run_ingest(
    spark: SparkSession,
    raw: DataFrame,
    feed: FeedSpec,
    paths: IngestPaths,
    job: str,
    run_id: str,
) -> dict:
    """Run one batch of the ingest job and return a small summary."""
    classified = conform_feed(raw, feed, keep_blank_keys=True).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if classified.isEmpty():
            return {"written": False, "events": 0}
        counts = operation_counts(raw_feed_rows(raw, feed), feed, job, run_id)
        counts.write.mode("append").parquet(paths.metrics)
        accepted = drop_blank_keys(classified, feed.key)
        append_lineage(spark, record_lineage(accepted, feed), paths.ledger)
        batch = reduce_changes(accepted, feed).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return merge_into_table(
                spark, batch, paths.table, feed.key, lambda stored, changes: upsert(stored, changes, feed.key), paths.staging
            )
        finally:
            batch.unpersist()
    finally:
        classified.unpersist()


def raw_feed_rows(raw: DataFrame, feed: FeedSpec) -> DataFrame:
    if feed.path_prefix:
        return raw.filter(F.col("avroFilePath").startswith(feed.path_prefix))
    return raw


def read_conformed(spark: SparkSession, paths: IngestPaths, feed: FeedSpec) -> DataFrame:
    """The conformed table; empty (with the feed's layout) before the first non-empty batch."""
    from ..sources import fs

    if not fs.exists(spark, paths.table):
        return conformed_state(spark.createDataFrame([], raw_schema(feed)), feed)
    return read_keyed_table(spark, paths.table, feed.output_columns)

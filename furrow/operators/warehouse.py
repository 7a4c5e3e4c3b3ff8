"""Warehouse-load steps: event counts, row-count checks, audit rows and lookups.

Counts are aggregates computed on the cluster; only their single result row
reaches the driver, to decide whether a load may go on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..specs import FeedSpec
from .envelope import operation


def operation_counts(raw: DataFrame, feed: FeedSpec, job: str, run_id: str) -> DataFrame:
    """Events per (operation, raw file) of listed types, before any key check or dedup."""
    labelled = raw.select(operation(F.col("eventType"), feed).alias("operation"), F.col("avroFilePath").alias("file_name"))
    counted = labelled.filter(F.col("operation").isNotNull()).groupBy("operation", "file_name").agg(F.count(F.lit(1)).alias("events"))
    return counted.select(
        F.lit(job).alias("job"), F.lit(run_id).alias("run_id"), "operation", "file_name",
        F.lit(feed.entity).alias("entity"), "events",
    )


class RowCountMismatch(RuntimeError):
    """Raised before a merge when staged and source row counts differ."""


def row_counts(source: DataFrame, staged: DataFrame) -> DataFrame:
    """One row: source_count, staged_count and whether they match (one aggregate, no join)."""
    sides = source.select(F.lit(True).alias("_source")).unionByName(staged.select(F.lit(False).alias("_source")))
    counts = sides.agg(
        F.count_if(F.col("_source")).alias("source_count"),
        F.count_if(~F.col("_source")).alias("staged_count"),
    )
    return counts.withColumn("counts_match", F.col("source_count") == F.col("staged_count"))


def check_row_counts(source: DataFrame, staged: DataFrame) -> dict:
    """Compare counts and raise :class:`RowCountMismatch` on a difference."""
    row = row_counts(source, staged).first()
    result = row.asDict()
    if not result["counts_match"]:
        raise RowCountMismatch(f"staged {result['staged_count']} rows, source has {result['source_count']}")
    return result


def audit_row(spark: SparkSession, table: str, source_count: int, target_count: int, load_time: dt.datetime, run_id: str) -> DataFrame:
    """The audit record of one warehouse load."""
    return spark.createDataFrame(
        [(table, int(source_count), int(target_count), load_time, run_id)],
        "table_name string, source_count bigint, target_count bigint, load_time timestamp, run_id string",
    )


def backfill_from_lookup(
    target: DataFrame,
    lookup: DataFrame,
    key: str = "fieldId",
    min_score: float = 0.7,
) -> DataFrame:
    """Fill missing external boundary ids from the best-scoring lookup candidate.

    Scores are compared as numbers (decimal or exponent text); text that is not
    a number is no candidate. The best candidate has the highest score, then
    the smallest feature id. Only targets whose boundaryId is null or '' take it.
    """
    score = F.expr("try_cast(iou_score AS DOUBLE)")
    numeric = F.col("iou_score").rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")
    candidates = lookup.select(
        F.col("field_id").alias(key),
        F.col("boundary_id"),
        F.col("featureId"),
        F.col("index"),
        F.when(numeric, score).alias("score"),
        F.col("input_based_intersection"),
    ).filter(F.col("score") >= min_score)
    # Highest score, then smallest feature id: the minimum of (-score, featureId, ...)
    # per field, aggregated map-side like any other reduction.
    top = candidates.groupBy(key).agg(
        F.min(F.struct(F.negative("score").alias("neg"), "featureId", "index", "boundary_id", "score", "input_based_intersection")).alias("_b")
    ).select(key, "_b.featureId", "_b.index", "_b.boundary_id", "_b.score", "_b.input_based_intersection")
    missing = F.col("boundaryId").isNull() | (F.col("boundaryId") == "")
    joined = target.join(top, on=key, how="left")
    take = missing & F.col("boundary_id").isNotNull()
    return joined.select(
        F.col(key),
        F.when(take, F.col("boundary_id")).otherwise(F.col("boundaryId")).alias("boundaryId"),
        F.when(take, F.col("featureId")).alias("matchFeatureId"),
        F.when(take, F.col("index")).alias("matchIndex"),
        F.when(take, F.col("score")).alias("matchScore"),
        F.when(take, F.col("input_based_intersection")).alias("matchIntersection"),
    )

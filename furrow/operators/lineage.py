"""Lineage ledger: which raw file holds which entity's events, and erasure state.

The ledger has one row per accepted event (superseded ones included) and is
the index that lets erasure rewrite only the raw files that hold an entity.
All steps are set-based over every request at once: filters, semi joins and
one aggregate, never a loop over entities.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.time import landing_midnight
from ..specs import FeedSpec
from .envelope import OP_DELETE

LEDGER_COLUMNS = (
    "event_id", "entity_id", "table_name", "raw_file", "event_type", "processed_ts",
    "is_delete_request", "is_delete_performed", "erased_ts",
)


def record_lineage(conformed: DataFrame, feed: FeedSpec, processed_ts: Column | None = None) -> DataFrame:
    """One ledger row per accepted event; deletes are flagged pending.

    ``conformed`` holds the feed's classified events with blank keys removed.
    Repeated deliveries (same raw file and event id) give one row.
    ``processed_ts`` defaults to 00:00 UTC of the raw file's landing day.
    """
    ts = processed_ts if processed_ts is not None else landing_midnight(F.col("avroFilePath"))
    deleted = F.col("operation") == F.lit(OP_DELETE)
    rows = conformed.dropDuplicates(["avroFilePath", "eventId"])
    return rows.select(
        F.col("eventId").alias("event_id"),
        F.col(feed.key).alias("entity_id"),
        F.lit(feed.name).alias("table_name"),
        F.col("avroFilePath").alias("raw_file"),
        F.col("eventType").alias("event_type"),
        ts.alias("processed_ts"),
        F.when(deleted, F.lit(True)).otherwise(F.lit(None).cast("boolean")).alias("is_delete_request"),
        F.when(deleted, F.lit(False)).otherwise(F.lit(None).cast("boolean")).alias("is_delete_performed"),
        F.lit(None).cast("timestamp").alias("erased_ts"),
    )


def pending_erasures(ledger: DataFrame, table: str, now: dt.datetime, days: int = 0) -> DataFrame:
    """Entities of one table with a pending delete; with ``days > 0`` only recent rows count."""
    pending = ledger.filter(
        (F.col("table_name") == table) & F.col("is_delete_request") & ~F.col("is_delete_performed")
    )
    if days > 0:
        pending = pending.filter(F.col("processed_ts") >= F.lit(now - dt.timedelta(days=days)))
    return pending.groupBy("entity_id").agg(F.max("processed_ts").alias("last_processed_ts")).withColumn(
        "table_name", F.lit(table)
    )


def files_to_erase(ledger: DataFrame, pending: DataFrame, include_deletes: bool = True) -> DataFrame:
    """Distinct raw files holding any event of each pending entity (same table, exact id)."""
    rows = ledger
    if not include_deletes:
        rows = rows.filter(~F.coalesce(F.col("is_delete_request"), F.lit(False)))
    hits = rows.join(pending.select("table_name", "entity_id"), on=["table_name", "entity_id"], how="left_semi")
    return hits.select("entity_id", "raw_file", "table_name").distinct()


def close_erasures(ledger: DataFrame, pending: DataFrame, erased_files: DataFrame, now: dt.datetime) -> DataFrame:
    """Mark pending deletes performed and date the ledger rows of rewritten files."""
    p = pending.select("table_name", "entity_id").withColumn("_pending", F.lit(True))
    e = erased_files.select("table_name", "entity_id", "raw_file").distinct().withColumn("_erased", F.lit(True))
    joined = ledger.join(p, on=["table_name", "entity_id"], how="left").join(
        e, on=["table_name", "entity_id", "raw_file"], how="left"
    )
    performed = F.when(
        F.coalesce(F.col("_pending"), F.lit(False)) & F.coalesce(F.col("is_delete_request"), F.lit(False)), F.lit(True)
    ).otherwise(F.col("is_delete_performed"))
    erased = F.when(F.coalesce(F.col("_erased"), F.lit(False)), F.lit(now)).otherwise(F.col("erased_ts"))
    return joined.select(
        *[
            performed.alias(c) if c == "is_delete_performed" else erased.cast("timestamp").alias(c) if c == "erased_ts" else F.col(c)
            for c in LEDGER_COLUMNS
        ]
    )

"""Keyed-table writes and scans, raw-record exports, routing and the response outbox."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import feeds
from ..session import run_folder
from ..sources.keyed_table import scan_snapshot as snapshot_of
from ..sources.keyed_table import write_keyed_table as write_table
from ..sources.raw import export_events_json as export_json
from ..streaming.outbox import publish_outbox as publish
from ..streaming.routing import route_files
from .common import RUN_ID, table
from .conformed import feed_state
from .ingest import IngestPaths, read_raw, run_ingest


def _write_fields(spark: SparkSession, root: str) -> str:
    folder = run_folder(spark, "keyed")
    name = f"keyed_{folder.rsplit('-', 1)[-1]}.fields"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
    write_table(feed_state(spark, root, feeds.FIELDS), f"{folder}/fields", name)
    return name


def write_keyed_table(spark: SparkSession, root: str) -> DataFrame:
    """Initial load of the conformed field table, partitioned by event date and registered."""
    name = _write_fields(spark, root)
    return snapshot_of(spark, name, feeds.FIELDS.output_columns)


def scan_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Current rows of the registered field table without bookkeeping columns."""
    name = _write_fields(spark, root)
    return snapshot_of(spark, name, feeds.FIELDS.output_columns)


def export_events_json(spark: SparkSession, root: str) -> DataFrame:
    """Farm raw records as JSON lines, one output folder per raw file, nulls explicit."""
    out = f"{run_folder(spark, 'export')}/json"
    export_json(table(spark, root, "farm_events"), out)
    return spark.read.text(out).select(F.col("source_file"), F.col("value").alias("json"))


def route_raw_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Each imported raw file routed to its feed's table by its first folder, then applied."""
    events = table(spark, root, "migrated_events")
    routing = route_files(spark, events)
    folder = run_folder(spark, "routed")
    for topic, feed in feeds.MIGRATED_BY_TOPIC.items():
        raw = read_raw(spark, f"{root.rstrip('/')}/migrated_events.parquet", feed)
        run_ingest(spark, raw, feed, IngestPaths.under(folder, feed), job=f"{feed.name}-ingest", run_id=RUN_ID)
    return routing


def publish_outbox(spark: SparkSession, root: str) -> DataFrame:
    """Erasure response files published as topic records; a second drain adds nothing."""
    from .erasure import responses_into

    folder = run_folder(spark, "outbox")
    _, outbox = responses_into(spark, root, f"{folder}/erasure")
    sink, checkpoint = f"{folder}/topic", f"{folder}/checkpoint"
    publish(spark, outbox, "erasure-responses", sink, checkpoint)
    publish(spark, outbox, "erasure-responses", sink, checkpoint)
    return spark.read.schema("topic string, value string").parquet(sink)

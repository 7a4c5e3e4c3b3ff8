"""Reports of the conform step and the conformed latest-state tables.

Each function takes a session and the folder holding the raw tables and
returns a DataFrame. The ``ingest_*`` functions run the ingest job into a
fresh run folder under the shared checkpoint folder and read the written
table back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import feeds
from ..functions.keys import composite_key, content_uuid
from ..functions.time import event_time, iso_utc_time, utc_date_text
from ..operators.envelope import (
    classify_events as classify,
    coerce_column,
    conform_array,
    conform_feed,
    drop_blank_keys as drop_blank,
    flatten_envelope as flatten,
    merge_fallback,
)
from ..operators.merge import hard_delete as remove_deleted
from ..operators.merge import latest_per_key as latest
from ..operators.merge import reduce_changes, soft_delete as apply_tombstones, upsert as upsert_rows
from ..session import run_folder
from ..specs import FeedSpec, FieldSpec
from .common import DATE_FLOOR, RUN_ID, SPLIT_DAY, table
from .ingest import IngestPaths, conformed_state, read_conformed, read_raw, run_ingest

FEED_TABLES = {
    "users": "user_events",
    "farms": "farm_events",
    "fields": "field_events",
    "seasons": "season_events",
    "vegetation_index": "analysis_events",
    "soil_results": "analysis_events",
}


def raw_table_of(feed: FeedSpec) -> str:
    return FEED_TABLES.get(feed.name, "migrated_events")


def feed_raw(spark: SparkSession, root: str, feed: FeedSpec) -> DataFrame:
    """The feed's raw events, read with its declared schema."""
    return read_raw(spark, f"{root.rstrip('/')}/{raw_table_of(feed)}.parquet", feed)


def feed_state(spark: SparkSession, root: str, feed: FeedSpec) -> DataFrame:
    """The conformed latest-state table of a feed, computed lazily."""
    return conformed_state(feed_raw(spark, root, feed), feed)


def ingest_feed(spark: SparkSession, root: str, feed: FeedSpec) -> DataFrame:
    """Run the ingest job for one feed into a fresh run folder and read the table back."""
    paths = IngestPaths.under(run_folder(spark, f"ingest-{feed.name}"), feed)
    run_ingest(spark, feed_raw(spark, root, feed), feed, paths, job=f"{feed.name}-ingest", run_id=RUN_ID)
    return read_conformed(spark, paths, feed)


def ingest_field_feed(spark: SparkSession, root: str) -> DataFrame:
    """Conformed field table: one row per field id, deletes as PII-free tombstones."""
    return ingest_feed(spark, root, feeds.FIELDS)


def ingest_farm_feed(spark: SparkSession, root: str) -> DataFrame:
    """Conformed farm table: one row per farm id, deletes as PII-free tombstones."""
    return ingest_feed(spark, root, feeds.FARMS)


def ingest_user_feed(spark: SparkSession, root: str) -> DataFrame:
    """Conformed platform-user table: one row per user id."""
    return ingest_feed(spark, root, feeds.USERS)


def ingest_season_feed(spark: SparkSession, root: str) -> DataFrame:
    """Conformed season table; the field id falls back to data.field.fieldId."""
    return ingest_feed(spark, root, feeds.SEASONS)


def ingest_migrated_users(spark: SparkSession, root: str) -> DataFrame:
    """Conformed imported-user table keyed by source user id, with tombstones."""
    return ingest_feed(spark, root, feeds.MIGRATED_USERS)


def ingest_migrated_farms(spark: SparkSession, root: str) -> DataFrame:
    """Conformed imported-farm table keyed by source farm id, with tombstones."""
    return ingest_feed(spark, root, feeds.MIGRATED_FARMS)


def ingest_migrated_fields(spark: SparkSession, root: str) -> DataFrame:
    """Conformed imported-field table keyed by source field id."""
    return ingest_feed(spark, root, feeds.MIGRATED_FIELDS)


def ingest_migrated_seasons(spark: SparkSession, root: str) -> DataFrame:
    """Conformed imported-season table keyed by source season id."""
    return ingest_feed(spark, root, feeds.MIGRATED_SEASONS)


def ingest_migrated_maps(spark: SparkSession, root: str) -> DataFrame:
    """Conformed map table keyed by map file name."""
    return ingest_feed(spark, root, feeds.MIGRATED_MAPS)


def ingest_vegetation_index(spark: SparkSession, root: str) -> DataFrame:
    """Insert-only vegetation-index results, one row per event id."""
    return ingest_feed(spark, root, feeds.VEGETATION_INDEX)


def ingest_soil_results(spark: SparkSession, root: str) -> DataFrame:
    """Insert-only soil analysis and product recommendation results, one row per event id."""
    return ingest_feed(spark, root, feeds.SOIL_RESULTS)


# Conform-step reports -------------------------------------------------------


def flatten_envelope(spark: SparkSession, root: str) -> DataFrame:
    """Imported map records flattened to their declared columns, values as they are."""
    events = table(spark, root, "migrated_events").filter(F.col("avroFilePath").startswith("imported-map/"))
    declared = (
        FieldSpec("dateTimeOccurred"),
        FieldSpec("data.sourceFile.name", prefix="sourceFile_"),
        FieldSpec("data.sourceFile.receivedDate", prefix="sourceFile_"),
        FieldSpec("data.mapFile"),
        FieldSpec("data.seasonId"),
        FieldSpec("data.filesCountInZip", "int"),
        FieldSpec("data.clientCode"),
        FieldSpec("eventSource"),
        FieldSpec("eventType"),
        FieldSpec("eventId"),
        FieldSpec("avroFilePath"),
    )
    return flatten(events, declared)


def coerce_types(spark: SparkSession, root: str) -> DataFrame:
    """Field events with ISO event times as timestamps and NaN sizes as null."""
    ev = table(spark, root, "field_events")
    return ev.select(
        "eventId",
        "avroFilePath",
        F.col("data.fieldId").alias("fieldId"),
        iso_utc_time("dateTimeOccurred").alias("dateTimeOccurred"),
        coerce_column(F.col("data.fieldSize"), "double").alias("fieldSize"),
        coerce_column(F.col("data.changedFieldSize"), "double").alias("changedFieldSize"),
    )


def merge_fallback_fields(spark: SparkSession, root: str) -> DataFrame:
    """Season events with fieldId filled from data.field.fieldId when null."""
    ev = table(spark, root, "season_events")
    return ev.select("eventId", "avroFilePath", F.col("data.id").alias("id"), merge_fallback(ev, "data.fieldId", ("data.field.fieldId",), "fieldId"))


def conform_struct_arrays(spark: SparkSession, root: str) -> DataFrame:
    """Imported-user consent arrays reshaped to the declared members (id, value)."""
    ev = table(spark, root, "migrated_events").filter(F.col("avroFilePath").startswith("imported-user/"))
    spec = FieldSpec("data.otherConsent", members=(("id", "int"), ("value", "string")))
    return ev.select("eventId", "avroFilePath", conform_array(ev, spec).alias("otherConsent"))


def generate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Analysis events with a content-derived UUID, stable across replays."""
    ev = table(spark, root, "analysis_events")
    return ev.select(
        "avroFilePath", "dateTimeOccurred", "eventId",
        content_uuid(F.col("avroFilePath"), F.col("dateTimeOccurred"), F.col("data.fieldId")).alias("generatedId"),
    )


def composite_keys(spark: SparkSession, root: str) -> DataFrame:
    """Analysis events with eventType-fieldId-requestDate keys, nulls marked."""
    ev = table(spark, root, "analysis_events")
    return ev.select("eventId", "avroFilePath", composite_key(F.col("eventType"), F.col("data.fieldId"), F.col("data.request.date")).alias("compositeKey"))


def classify_events(spark: SparkSession, root: str) -> DataFrame:
    """Field events labelled insert / update / delete; unlisted types dropped."""
    ev = table(spark, root, "field_events")
    return classify(ev.select("eventId", "avroFilePath", "eventType"), feeds.FIELDS)


def drop_blank_keys(spark: SparkSession, root: str) -> DataFrame:
    """Field events without null or empty record keys; white-space keys kept."""
    ev = table(spark, root, "field_events").select("eventId", "avroFilePath", F.col("data.fieldId").alias("fieldId"))
    return drop_blank(ev, "fieldId")


def filter_lookback(spark: SparkSession, root: str, as_of: str = "2024-12-31", days: int = 90, floor: str = DATE_FLOOR) -> DataFrame:
    """Conformed fields whose event date is within the look-back window (or after the floor)."""
    from ..operators.curate import lookback_filter

    state = feed_state(spark, root, feeds.FIELDS)
    return lookback_filter(state, as_of, days, floor).select("fieldId", "created_at", "eventType")


def parse_event_time(spark: SparkSession, root: str) -> DataFrame:
    """Analysis events with their event time parsed to a UTC instant."""
    ev = table(spark, root, "analysis_events")
    return ev.select("eventId", "dateTimeOccurred", event_time("dateTimeOccurred").alias("event_time"))


def derive_partition_date(spark: SparkSession, root: str) -> DataFrame:
    """Analysis events with created_at, the UTC day of the event time."""
    ev = table(spark, root, "analysis_events")
    return ev.select("eventId", "dateTimeOccurred", utc_date_text(event_time("dateTimeOccurred")).alias("created_at"))


# Keyed merges ----------------------------------------------------------------


def latest_per_key(spark: SparkSession, root: str) -> DataFrame:
    """Latest field event per field id, any type: event time, then greater event id."""
    ev = table(spark, root, "field_events")
    rows = ev.filter(F.col("data.fieldId").isNotNull()).select(
        F.col("data.fieldId").alias("fieldId"), "eventId", "eventType", event_time("dateTimeOccurred").alias("dateTimeOccurred")
    )
    return latest(rows, "fieldId", [F.col("dateTimeOccurred"), F.col("eventId")])


def _landed_before(day: str):
    from ..functions.time import landing_day

    return landing_day(F.col("avroFilePath")) < F.lit(day)


def upsert(spark: SparkSession, root: str) -> DataFrame:
    """Field state before 2024 upserted with later-landing adds and updates; changes win ties."""
    raw = feed_raw(spark, root, feeds.FIELDS)
    state = conformed_state(raw.filter(_landed_before(SPLIT_DAY)), feeds.FIELDS)
    later = conform_feed(raw.filter(~_landed_before(SPLIT_DAY)), feeds.FIELDS).filter(F.col("operation") != "delete")
    changes = reduce_changes(later, feeds.FIELDS)
    return upsert_rows(state, changes, "fieldId")


def _upsert_only_state(spark: SparkSession, root: str):
    conformed = conform_feed(feed_raw(spark, root, feeds.FIELDS), feeds.FIELDS)
    state = reduce_changes(conformed.filter(F.col("operation") != "delete"), feeds.FIELDS)
    return conformed, state


def soft_delete(spark: SparkSession, root: str) -> DataFrame:
    """Field state of adds and updates with delete events applied as tombstones."""
    conformed, state = _upsert_only_state(spark, root)
    return apply_tombstones(state, conformed.filter(F.col("operation") == "delete"), feeds.FIELDS)


def hard_delete(spark: SparkSession, root: str) -> DataFrame:
    """Field state of adds and updates without any key that has a delete event."""
    _, state = _upsert_only_state(spark, root)
    deleted = table(spark, root, "field_events").filter(F.col("eventType") == "FieldDeleted").select(F.col("data.fieldId").alias("fieldId"))
    return remove_deleted(state, deleted.filter(F.col("fieldId").isNotNull()), "fieldId")


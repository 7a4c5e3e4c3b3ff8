"""Reference SQL (DuckDB dialect) for the conformed tables and conform-step reports.

Each constant states, in plain SQL over the raw tables, what the matching
query in :mod:`furrow.plans.conformed` returns; tests compare the two.
"""

from __future__ import annotations

from .. import feeds
from ..specs import FeedSpec

# Event time: ISO text with or without millis ('Z' = UTC), or browser text
# 'Www Mmm dd yyyy HH:mm:ss GMT+hhmm (zone)' at its offset, as a UTC timestamp.
EVENT_TIME_SQL = (
    "coalesce("
    "try_strptime({c}, '%Y-%m-%dT%H:%M:%S.%gZ'), "
    "try_strptime({c}, '%Y-%m-%dT%H:%M:%SZ'), "
    "timezone('UTC', try_strptime(regexp_extract({c}, "
    "'^[A-Za-z]{{3}} ([A-Za-z]{{3}} [0-9]{{2}} [0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} GMT[+-][0-9]{{4}})( \\(.*\\))?$', 1), "
    "'%b %d %Y %H:%M:%S GMT%z')))"
)


def event_time_sql(col: str = "dateTimeOccurred") -> str:
    return EVENT_TIME_SQL.format(c=col)


def _source(path: str) -> str:
    parts = path.split(".")
    return ".".join(f'"{p}"' for p in parts)


def _field_sql(feed: FeedSpec) -> list[str]:
    out = []
    for f in feed.fields:
        expr = _source(f.path)
        for fb in f.fallbacks:
            expr = f"coalesce({expr}, {_source(fb)})"
        if f.dtype == "double":
            expr = f"CASE WHEN isnan({expr}) THEN NULL ELSE {expr} END"
        if f.pii:
            expr = f"CASE WHEN op = 'delete' THEN NULL ELSE {expr} END"
        out.append(f'{expr} AS "{f.column}"')
    return out


def feed_state_sql(feed: FeedSpec, table: str) -> str:
    """The latest-state table of a feed: latest event time, then delete, then greater eventId."""
    def quoted(types):
        return ", ".join(f"'{t}'" for t in types)

    op = "CASE " + " ".join(
        f"WHEN eventType IN ({quoted(types)}) THEN '{label}'"
        for types, label in ((feed.inserts, "insert"), (feed.updates, "update"), (feed.deletes, "delete"))
        if types
    ) + " END"
    key = _source(feed.key_path)
    where = [f"eventType IN ({quoted(feed.inserts + feed.updates + feed.deletes)})", f"{key} IS NOT NULL", f"{key} <> ''"]
    if feed.path_prefix:
        where.append(f"starts_with(avroFilePath, '{feed.path_prefix}')")
    envelope = []
    names = set(feed.payload_columns)
    for c, e in (
        ("dateTimeOccurred", "ts"), ("eventSource", "eventSource"), ("eventType", "eventType"), ("eventId", "eventId"),
        ("created_at", "strftime(ts, '%Y-%m-%d')"), ("avroFilePath", "avroFilePath"),
    ):
        if c not in names:
            envelope.append(f'{e} AS "{c}"')
    envelope.append("op = 'delete' AS is_deleted")
    return f"""
WITH ev AS (
  SELECT *, {event_time_sql()} AS ts, {op} AS op
  FROM {table}
  WHERE {' AND '.join(where)}
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY ts DESC NULLS LAST, (op = 'delete') DESC, eventId DESC) AS rn
  FROM ev
)
SELECT {', '.join(_field_sql(feed) + envelope)}
FROM ranked WHERE rn = 1
"""


INGEST_FIELD_FEED_SQL = feed_state_sql(feeds.FIELDS, "field_events")
INGEST_FARM_FEED_SQL = feed_state_sql(feeds.FARMS, "farm_events")
INGEST_USER_FEED_SQL = feed_state_sql(feeds.USERS, "user_events")
INGEST_SEASON_FEED_SQL = feed_state_sql(feeds.SEASONS, "season_events")
INGEST_MIGRATED_USERS_SQL = feed_state_sql(feeds.MIGRATED_USERS, "migrated_events")
INGEST_MIGRATED_FARMS_SQL = feed_state_sql(feeds.MIGRATED_FARMS, "migrated_events")
INGEST_MIGRATED_FIELDS_SQL = feed_state_sql(feeds.MIGRATED_FIELDS, "migrated_events")
INGEST_MIGRATED_SEASONS_SQL = feed_state_sql(feeds.MIGRATED_SEASONS, "migrated_events")
INGEST_MIGRATED_MAPS_SQL = feed_state_sql(feeds.MIGRATED_MAPS, "migrated_events")
INGEST_VEGETATION_INDEX_SQL = feed_state_sql(feeds.VEGETATION_INDEX, "analysis_events")
INGEST_SOIL_RESULTS_SQL = feed_state_sql(feeds.SOIL_RESULTS, "analysis_events")

LATEST_FIELD_EVENT_SQL = f"""
SELECT fieldId, eventId, eventType, ts AS dateTimeOccurred FROM (
  SELECT data.fieldId AS fieldId, eventId, eventType, {event_time_sql()} AS ts,
         row_number() OVER (PARTITION BY data.fieldId ORDER BY {event_time_sql()} DESC NULLS LAST, eventId DESC) AS rn
  FROM field_events WHERE data.fieldId IS NOT NULL) t
WHERE rn = 1
"""

CLASSIFIED_FIELD_EVENTS_SQL = """
SELECT eventId, avroFilePath, eventType,
       CASE eventType WHEN 'FieldAdded' THEN 'insert' WHEN 'FieldUpdated' THEN 'update' ELSE 'delete' END AS operation
FROM field_events WHERE eventType IN ('FieldAdded', 'FieldUpdated', 'FieldDeleted')
"""

KEYED_FIELD_EVENTS_SQL = """
SELECT eventId, avroFilePath, data.fieldId AS fieldId FROM field_events
WHERE data.fieldId IS NOT NULL AND data.fieldId <> ''
"""

TYPED_FIELD_EVENTS_SQL = """
SELECT eventId, avroFilePath, data.fieldId AS fieldId,
       coalesce(try_strptime(dateTimeOccurred, '%Y-%m-%dT%H:%M:%S.%gZ'), try_strptime(dateTimeOccurred, '%Y-%m-%dT%H:%M:%SZ')) AS dateTimeOccurred,
       CASE WHEN isnan(data.fieldSize) THEN NULL ELSE data.fieldSize END AS fieldSize,
       CASE WHEN isnan(data.changedFieldSize) THEN NULL ELSE data.changedFieldSize END AS changedFieldSize
FROM field_events
"""

SEASON_FIELD_FALLBACK_SQL = """
SELECT eventId, avroFilePath, data.id AS id, coalesce(data.fieldId, data.field.fieldId) AS fieldId FROM season_events
"""

ANALYSIS_EVENT_TIME_SQL = f"SELECT eventId, dateTimeOccurred, {event_time_sql()} AS event_time FROM analysis_events"

ANALYSIS_PARTITION_DATE_SQL = f"SELECT eventId, dateTimeOccurred, strftime({event_time_sql()}, '%Y-%m-%d') AS created_at FROM analysis_events"

ANALYSIS_CONTENT_UUID_SQL = """
SELECT avroFilePath, dateTimeOccurred, eventId,
       substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-' || substr(h, 21, 12) AS generatedId
FROM (SELECT *, sha256(coalesce(avroFilePath, '') || '|' || coalesce(dateTimeOccurred, '') || '|' || coalesce(data.fieldId, '')) AS h FROM analysis_events) t
"""

ANALYSIS_COMPOSITE_KEY_SQL = """
SELECT eventId, avroFilePath,
       coalesce(eventType, 'NULL') || '-' || coalesce(data.fieldId, 'NULL') || '-' || coalesce(data.request.date, 'NULL') AS compositeKey
FROM analysis_events
"""

IMPORTED_MAPS_FLAT_SQL = """
SELECT dateTimeOccurred, data.sourceFile.name AS sourceFile_name, data.sourceFile.receivedDate AS sourceFile_receivedDate,
       data.mapFile AS mapFile, data.seasonId AS seasonId, data.filesCountInZip AS filesCountInZip, data.clientCode AS clientCode,
       eventSource, eventType, eventId, avroFilePath
FROM migrated_events WHERE starts_with(avroFilePath, 'imported-map/')
"""

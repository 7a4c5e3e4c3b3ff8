"""Reference SQL (DuckDB dialect) for reports in :mod:`furrow.plans.reports`,
:mod:`furrow.plans.documents` and :mod:`furrow.plans.erasure`."""

from __future__ import annotations

from dataclasses import replace as _replace

from .. import feeds
from .conformed_sql import event_time_sql, feed_state_sql

FIELD_STATE = feed_state_sql(feeds.FIELDS, "field_events")
FARM_STATE = feed_state_sql(feeds.FARMS, "farm_events")
USER_STATE = feed_state_sql(feeds.USERS, "user_events")

LEGACY_CURRENT_WINNER_SQL = """
SELECT id, source, created, updated, user_email, name, phone, archived, archived_at, role, country_code, farms_mapped, marketing_consent
FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated DESC NULLS LAST, rank DESC) AS rn FROM (
    SELECT id, 'legacy' AS source, created, updated, user_email, name, phone, archived, archived_at, role, country_code,
           farms_mapped, marketing_consent, 0 AS rank FROM legacy_accounts
    UNION ALL
    SELECT id, 'current', created_timestamp, updated_timestamp, user_email, name, phone, archived, archived_at, role, country_code,
           farms_mapped, marketing_consent, 1 FROM current_accounts) s) t
WHERE rn = 1
"""

ACTIVITY_ROWS = f"""
SELECT DISTINCT ON (avroFilePath, eventId) data.userId AS userId, {event_time_sql()} AS event_time, eventType, avroFilePath, eventId
FROM field_events WHERE data.userId IS NOT NULL AND {event_time_sql()} IS NOT NULL
UNION ALL
SELECT DISTINCT ON (avroFilePath, eventId) data.userId AS userId, {event_time_sql()} AS event_time, eventType, avroFilePath, eventId
FROM farm_events WHERE data.userId IS NOT NULL AND {event_time_sql()} IS NOT NULL
"""

DAILY_USER_ACTIVITY_SQL = f"""
SELECT userId, CAST(event_time AS DATE) AS activity_date, eventType, count(*) AS events
FROM ({ACTIVITY_ROWS}) a GROUP BY ALL
"""

ACTIVITY_RECENCY_SQL = f"""
SELECT userId, max(event_time) AS last_activity,
       max(event_time) >= TIMESTAMP '2024-01-01 00:00:00' AS active_12m,
       max(event_time) >= TIMESTAMP '2022-01-01 00:00:00' AS active_36m
FROM ({ACTIVITY_ROWS}) a GROUP BY userId
"""

FIELD_OPERATION_COUNTS_SQL = """
SELECT 'field-ingest' AS job, 'run-1' AS run_id,
       CASE eventType WHEN 'FieldAdded' THEN 'insert' WHEN 'FieldUpdated' THEN 'update' ELSE 'delete' END AS operation,
       avroFilePath AS file_name, 'field' AS entity, count(*) AS events
FROM field_events WHERE eventType IN ('FieldAdded', 'FieldUpdated', 'FieldDeleted')
GROUP BY ALL
"""

BOUNDARY_BACKFILL_SQL = f"""
WITH f AS ({FIELD_STATE}),
c AS (
  SELECT field_id, boundary_id, featureId, "index", TRY_CAST(iou_score AS DOUBLE) AS score, input_based_intersection
  FROM boundary_matches
  WHERE regexp_matches(iou_score, '^\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*$')
    AND TRY_CAST(iou_score AS DOUBLE) >= 0.7
),
best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY field_id ORDER BY score DESC, featureId ASC, "index" ASC) AS rn FROM c) x WHERE rn = 1
)
SELECT f.fieldId,
       CASE WHEN (f.boundaryId IS NULL OR f.boundaryId = '') AND b.boundary_id IS NOT NULL THEN b.boundary_id ELSE f.boundaryId END AS boundaryId,
       CASE WHEN (f.boundaryId IS NULL OR f.boundaryId = '') AND b.boundary_id IS NOT NULL THEN b.featureId END AS matchFeatureId,
       CASE WHEN (f.boundaryId IS NULL OR f.boundaryId = '') AND b.boundary_id IS NOT NULL THEN b."index" END AS matchIndex,
       CASE WHEN (f.boundaryId IS NULL OR f.boundaryId = '') AND b.boundary_id IS NOT NULL THEN b.score END AS matchScore,
       CASE WHEN (f.boundaryId IS NULL OR f.boundaryId = '') AND b.boundary_id IS NOT NULL THEN b.input_based_intersection END AS matchIntersection
FROM f LEFT JOIN best b ON b.field_id = f.fieldId
"""

DUPLICATE_GEOMETRY_SQL = f"""
WITH live AS (
  SELECT fieldId, md5(feature) AS geometry_hash FROM ({FIELD_STATE}) s
  WHERE NOT is_deleted AND feature IS NOT NULL AND feature <> '' AND feature <> '*****'
)
SELECT fieldId, geometry_hash, count(*) OVER (PARTITION BY geometry_hash) > 1 AS is_duplicate,
       CAST(row_number() OVER (PARTITION BY geometry_hash ORDER BY fieldId) AS INTEGER) AS duplicate_rank
FROM live
"""

FARM_OWNER_SQL = f"""
SELECT f.*, u.userName, u.clientCode, u.onboarded
FROM ({FARM_STATE}) f JOIN ({USER_STATE}) u ON f.userId = u.id
"""

CORRECTED_SUCCESS_SQL = f"""
SELECT eventId, CASE WHEN success AND message IS NOT NULL AND message <> 'None' THEN false ELSE success END AS success, message
FROM ({feed_state_sql(feeds.VEGETATION_INDEX, "analysis_events")}) v
"""

TRIAL_CHILD_IDS_SQL = """
SELECT _id."$oid" AS parentId, substr(sha1(_id."$oid" || 'trial_farms'), 1, 24) AS farm_child_id,
       substr(sha1(_id."$oid" || 'trial_fields' || '0'), 1, 24) AS first_field_id
FROM trial_documents
"""

TRIAL_SENTINELS_SQL = """
SELECT _id."$oid" AS Id,
       CASE WHEN status IN ('@NULL@','NULL','null','Null','','NaN','NAN','nan','N/A','n/a','NA','na') THEN NULL ELSE status END AS status,
       CASE WHEN isPublic IN ('@NULL@','NULL','null','Null','','NaN','NAN','nan','N/A','n/a','NA','na') THEN NULL ELSE isPublic END AS isPublic,
       CASE WHEN name IN ('@NULL@','NULL','null','Null','','NaN','NAN','nan','N/A','n/a','NA','na') THEN NULL ELSE name END AS name
FROM trial_documents
"""

TRIAL_DIGIT_FLAGS_SQL = """
SELECT _id."$oid" AS Id, CASE isPublic WHEN '0' THEN 'false' WHEN '1' THEN 'true' ELSE isPublic END AS isPublic FROM trial_documents
"""

RESULT_PARENTS_SQL = """
SELECT DISTINCT r."$oid" AS resultId, _id."$oid" AS trialId
FROM (SELECT _id, unnest(results) AS r FROM trial_documents) t WHERE r."$oid" IS NOT NULL
"""

TYPED_ACCOUNT_VIEW_SQL = """
SELECT id, created_timestamp AS created, updated_timestamp AS updated, user_email, name, role, updated_by AS last_updated_by, country_code,
       CASE lower(farms_mapped) WHEN 'true' THEN true WHEN 'false' THEN false END AS farms_mapped,
       CASE lower(marketing_consent) WHEN 'true' THEN true WHEN 'false' THEN false END AS marketing_consent,
       'current' AS source_system
FROM current_accounts
"""

MISSING_USERS_SQL = """
WITH requested AS (
  SELECT DISTINCT data.sourceUserId AS source_user_id FROM migrated_events
  WHERE starts_with(avroFilePath, 'imported-user/') AND eventType = 'UserDeleted'
    AND data.deletionRequestId IS NOT NULL AND data.deletionRequestId <> '' AND data.sourceUserId IS NOT NULL
), known AS (
  SELECT DISTINCT data.sourceUserId AS source_user_id FROM migrated_events
  WHERE starts_with(avroFilePath, 'imported-user/') AND eventType = 'UserMigrated'
)
SELECT source_user_id FROM requested WHERE source_user_id NOT IN (SELECT source_user_id FROM known WHERE source_user_id IS NOT NULL)
"""

FIELD_COMMIT_BOUNDS_SQL = """
SELECT min(CAST(regexp_extract(avroFilePath, 'year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})', 1) ||
               regexp_extract(avroFilePath, 'year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})', 2) ||
               regexp_extract(avroFilePath, 'year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})', 3) AS BIGINT)) AS first_commit,
       max(CAST(regexp_extract(avroFilePath, 'year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})', 1) ||
               regexp_extract(avroFilePath, 'year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})', 2) ||
               regexp_extract(avroFilePath, 'year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})', 3) AS BIGINT)) AS last_commit
FROM field_events
"""

# Merges, history and curation ------------------------------------------------


LANDING = "CAST(regexp_extract(avroFilePath, 'year=([0-9]{4})', 1) || '-' || regexp_extract(avroFilePath, 'month=([0-9]{2})', 1) || '-' || regexp_extract(avroFilePath, 'day=([0-9]{2})', 1) AS VARCHAR)"
COMMIT = "CAST(regexp_extract(avroFilePath, 'year=([0-9]{4})', 1) || regexp_extract(avroFilePath, 'month=([0-9]{2})', 1) || regexp_extract(avroFilePath, 'day=([0-9]{2})', 1) AS BIGINT)"
FIELD_UPSERTS = _replace(feeds.FIELDS, deletes=())
FIELD_DELETES = _replace(feeds.FIELDS, inserts=(), updates=(), deletes=("FieldDeleted",))


def _rows(table: str, where: str) -> str:
    return f"(SELECT * FROM {table} WHERE {where}) AS src"


UPSERT_SQL = f"""
WITH u AS (
  SELECT *, 0 AS r FROM ({feed_state_sql(feeds.FIELDS, _rows("field_events", f"{LANDING} < '2024-01-01'"))}) s
  UNION ALL
  SELECT *, 1 FROM ({feed_state_sql(FIELD_UPSERTS, _rows("field_events", f"{LANDING} >= '2024-01-01'"))}) c
)
SELECT * EXCLUDE (r, rn) FROM (SELECT *, row_number() OVER (PARTITION BY fieldId ORDER BY dateTimeOccurred DESC NULLS LAST, r DESC) AS rn FROM u) t WHERE rn = 1
"""

SOFT_DELETE_SQL = f"""
WITH u AS (
  SELECT *, 0 AS r FROM ({feed_state_sql(FIELD_UPSERTS, "field_events")}) s
  UNION ALL
  SELECT *, 1 FROM ({feed_state_sql(FIELD_DELETES, "field_events")}) d
)
SELECT * EXCLUDE (r, rn) FROM (SELECT *, row_number() OVER (PARTITION BY fieldId ORDER BY dateTimeOccurred DESC NULLS LAST, r DESC) AS rn FROM u) t WHERE rn = 1
"""

HARD_DELETE_SQL = f"""
SELECT * FROM ({feed_state_sql(FIELD_UPSERTS, "field_events")}) s
WHERE fieldId NOT IN (SELECT data.fieldId FROM field_events WHERE eventType = 'FieldDeleted' AND data.fieldId IS NOT NULL)
"""

MERGE_IF_NEWER_SQL = f"""
WITH u AS (
  SELECT *, 1 AS r FROM ({feed_state_sql(feeds.FARMS, _rows("farm_events", f"{LANDING} < '2024-01-01'"))}) t
  UNION ALL
  SELECT *, 0 FROM ({feed_state_sql(feeds.FARMS, _rows("farm_events", f"{LANDING} >= '2024-01-01'"))}) s
)
SELECT * EXCLUDE (r, rn) FROM (SELECT *, row_number() OVER (PARTITION BY farmId ORDER BY dateTimeOccurred DESC NULLS LAST, r DESC) AS rn FROM u) x WHERE rn = 1
"""

SCAN_AS_OF_SQL = feed_state_sql(feeds.FIELDS, _rows("field_events", f"{COMMIT} <= 20231231"))

SCAN_CHANGES_SQL = f"""
SELECT *, {COMMIT} AS batch_id FROM ({feed_state_sql(feeds.FIELDS, _rows("field_events", f"{COMMIT} <= 20240331"))}) s
WHERE {COMMIT} > 20240101 AND {COMMIT} <= 20240331
"""

FILTER_LOOKBACK_SQL = f"""
SELECT fieldId, created_at, eventType FROM ({FIELD_STATE}) s WHERE created_at >= '2024-10-02'
"""

FIELD_HISTORY_SQL = f"""
WITH ev AS (
  SELECT DISTINCT ON (avroFilePath, eventId) data.fieldId AS fieldId, eventId, eventType, {event_time_sql()} AS ts,
         data.fieldName AS fieldName, data.farmId AS farmId,
         CASE WHEN isnan(data.fieldSize) THEN NULL ELSE data.fieldSize END AS fieldSize, avroFilePath
  FROM field_events
  WHERE eventType IN ('FieldAdded', 'FieldUpdated', 'FieldDeleted') AND data.fieldId IS NOT NULL AND data.fieldId <> ''
)
SELECT fieldId, eventId, eventType, ts AS valid_from,
       lead(ts) OVER w AS valid_to,
       lead(eventId) OVER w IS NULL AS is_current,
       eventType = 'FieldDeleted' AS is_deleted,
       fieldName, farmId, fieldSize
FROM ev
WINDOW w AS (PARTITION BY fieldId ORDER BY ts ASC NULLS FIRST, (eventType = 'FieldDeleted') DESC, eventId ASC)
"""


def _curated(state: str, select: str) -> str:
    return f"SELECT {select} FROM ({state}) s WHERE created_at IS NOT NULL AND created_at >= '2022-09-05'"


CURATED_USERS_SQL = _curated(USER_STATE, "id AS userId, * EXCLUDE (id, avroFilePath, is_deleted)")
CURATED_FARMS_SQL = _curated(FARM_STATE, "* EXCLUDE (avroFilePath, is_deleted)")
CURATED_FIELDS_SQL = _curated(
    FIELD_STATE, "* EXCLUDE (avroFilePath, is_deleted) REPLACE (CASE WHEN feature IS NULL OR feature = '*****' THEN '{}' ELSE feature END AS feature)"
)
CURATED_MIGRATED_FARMS_SQL = _curated(feed_state_sql(feeds.MIGRATED_FARMS, "migrated_events"), "* EXCLUDE (avroFilePath, is_deleted)")
CURATED_MIGRATED_FIELDS_SQL = _curated(feed_state_sql(feeds.MIGRATED_FIELDS, "migrated_events"), "* EXCLUDE (avroFilePath, is_deleted)")
CURATED_SEASONS_SQL = _curated(
    feed_state_sql(feeds.SEASONS, "season_events"),
    "* EXCLUDE (avroFilePath, is_deleted) REPLACE (CASE WHEN feature IS NULL OR feature = '*****' THEN '{}' ELSE feature END AS feature)",
)

USER_DELETES = "starts_with(avroFilePath, 'imported-user/')"

OPEN_REQUESTS_SQL = f"""
SELECT request_id, source_user_id, client_code, 'RECEIVED' AS status, CAST(NULL AS VARCHAR) AS status_reason, created_ts,
       TIMESTAMP '2025-01-01 00:00:00' AS status_updated_at
FROM (
  SELECT data.deletionRequestId AS request_id, data.sourceUserId AS source_user_id, data.clientCode AS client_code,
         {event_time_sql()} AS created_ts,
         row_number() OVER (PARTITION BY data.deletionRequestId ORDER BY {event_time_sql()} ASC NULLS LAST, eventId ASC) AS rn
  FROM migrated_events
  WHERE {USER_DELETES} AND eventType = 'UserDeleted' AND data.deletionRequestId IS NOT NULL AND data.deletionRequestId <> ''
) t WHERE rn = 1
"""

LINEAGE_SQL = f"""
SELECT DISTINCT ON (avroFilePath, eventId)
       eventId AS event_id, data.sourceUserId AS entity_id, 'migrated_users' AS table_name, avroFilePath AS raw_file,
       eventType AS event_type, CAST({LANDING} AS TIMESTAMP) AS processed_ts,
       CASE WHEN eventType = 'UserDeleted' THEN true END AS is_delete_request,
       CASE WHEN eventType = 'UserDeleted' THEN false END AS is_delete_performed,
       CAST(NULL AS TIMESTAMP) AS erased_ts
FROM migrated_events
WHERE {USER_DELETES} AND eventType IN ('UserMigrated', 'UserDeleted') AND data.sourceUserId IS NOT NULL AND data.sourceUserId <> ''
"""

FIELD_LINEAGE_SQL = f"""
SELECT DISTINCT ON (avroFilePath, eventId)
       eventId AS event_id, data.fieldId AS entity_id, 'fields' AS table_name, avroFilePath AS raw_file,
       eventType AS event_type, CAST({LANDING} AS TIMESTAMP) AS processed_ts,
       CASE WHEN eventType = 'FieldDeleted' THEN true END AS is_delete_request,
       CASE WHEN eventType = 'FieldDeleted' THEN false END AS is_delete_performed,
       CAST(NULL AS TIMESTAMP) AS erased_ts
FROM field_events
WHERE eventType IN ('FieldAdded', 'FieldUpdated', 'FieldDeleted') AND data.fieldId IS NOT NULL AND data.fieldId <> ''
"""

TRIAL_COUNTRIES_SQL = 'SELECT _id."$oid" AS trialId, country."$oid" AS countryId FROM trial_documents'

USER_CONSENTS_SQL = f"""
WITH users AS (
    SELECT sourceUserId, otherConsent, unnest(range(len(otherConsent))) AS i
    FROM ({feed_state_sql(feeds.MIGRATED_USERS, "migrated_events")}) s WHERE NOT is_deleted
)
SELECT sourceUserId, CAST(i AS INTEGER) AS position, otherConsent[i + 1].id AS consentId, otherConsent[i + 1].value AS "value",
       otherConsent[i + 1].updatedAt AS updatedAt
FROM users
"""

ANONYMIZED_TRIALS_SQL = """
SELECT _id."$oid" AS Id,
       CASE WHEN farm IS NOT NULL THEN {'name': '*****', 'address': '*****', 'areaHa': CAST(NULL AS DOUBLE),
            'contact': CASE WHEN farm.contact IS NOT NULL THEN {'name': '*****', 'phone': '*****'} END} END AS farm,
       list_transform(fields, lambda f: CASE WHEN f IS NOT NULL THEN {'name': '*****', 'crop': f.crop, 'areaHa': CAST(NULL AS DOUBLE)} END) AS fields
FROM trial_documents
"""

PENDING_ERASURES_SQL = f"""
SELECT entity_id, max(processed_ts) AS last_processed_ts FROM ({LINEAGE_SQL}) l
WHERE is_delete_request AND NOT is_delete_performed AND processed_ts >= TIMESTAMP '2024-12-02 00:00:00'
GROUP BY entity_id
"""

FILES_TO_ERASE_SQL = f"""
SELECT DISTINCT entity_id, raw_file FROM ({LINEAGE_SQL}) l
WHERE entity_id IN (SELECT entity_id FROM ({PENDING_ERASURES_SQL}) p)
"""

MASK_NESTED_SQL = """
SELECT eventId, avroFilePath, data.id AS id, data.field IS NULL AS field_is_null,
       CASE WHEN data.field IS NULL THEN NULL
            WHEN data.id IN (SELECT data.id FROM season_events WHERE eventType = 'SeasonDeleted' AND data.id IS NOT NULL) THEN '*****'
            ELSE data.field.feature END AS feature
FROM season_events
"""


def _flag(col: str) -> str:
    return f"CASE lower(CAST({col} AS VARCHAR)) WHEN 'true' THEN true WHEN 'false' THEN false END"


THREE_SOURCE_SQL = f"""
WITH ids AS (SELECT id FROM legacy_accounts UNION SELECT id FROM current_accounts),
j AS (
  SELECT i.id, n.id IS NOT NULL AS has_n,
         l.updated AS l_t, n.updated_timestamp AS n_t, p.updated_at AS p_t,
         l.created AS l_created, l.user_email AS l_email, l.name AS l_name, l.phone AS l_phone, l.archived AS l_archived,
         l.archived_at AS l_archived_at, l.role AS l_role,
         n.created_timestamp AS n_created, n.user_email AS n_email, n.name AS n_name, n.phone AS n_phone, n.archived AS n_archived,
         n.archived_at AS n_archived_at, n.role AS n_role, n.country_code AS n_cc, n.farms_mapped AS n_fm, n.marketing_consent AS n_mc,
         p.created_at AS p_created, p.deleted_at AS p_deleted, p.role AS p_role, p.country_code AS p_cc,
         p.farms_mapped AS p_fm, p.marketing_consent AS p_mc
  FROM ids i LEFT JOIN legacy_accounts l ON l.id = i.id LEFT JOIN current_accounts n ON n.id = i.id
       LEFT JOIN account_profiles p ON p.id = i.id
), w AS (
  SELECT *, (NOT has_n) OR (l_t IS NOT NULL AND (n_t IS NULL OR l_t > n_t)) AS lw, coalesce(p_t > n_t, false) AS pn,
         n_t IS NULL OR coalesce(p_t > n_t, false) AS pn_l
  FROM j
)
SELECT id,
       CASE WHEN lw THEN 'legacy' ELSE 'current' END AS source,
       CASE WHEN lw THEN l_created WHEN pn THEN p_created ELSE n_created END AS created,
       CASE WHEN lw THEN l_t WHEN pn THEN p_t ELSE n_t END AS updated,
       CASE WHEN lw THEN l_email ELSE n_email END AS user_email,
       CASE WHEN lw THEN l_name ELSE n_name END AS name,
       CASE WHEN lw THEN l_phone ELSE n_phone END AS phone,
       CASE WHEN lw THEN l_archived WHEN pn THEN p_deleted IS NOT NULL ELSE n_archived END AS archived,
       CASE WHEN lw THEN l_archived_at WHEN pn THEN p_deleted ELSE n_archived_at END AS archived_at,
       CASE WHEN lw THEN (CASE WHEN (n_t IS NULL AND p_t IS NULL) OR coalesce(l_t > greatest(n_t, p_t), false) THEN l_role
                               WHEN pn_l THEN p_role ELSE n_role END)
            ELSE (CASE WHEN (l_t IS NULL AND p_t IS NULL) OR coalesce(n_t > greatest(l_t, p_t), false) THEN n_role
                       WHEN l_t IS NULL OR coalesce(p_t > l_t, false) THEN p_role ELSE l_role END) END AS role,
       CASE WHEN (lw AND pn_l) OR (NOT lw AND pn) THEN p_cc ELSE n_cc END AS country_code,
       CASE WHEN (lw AND pn_l) OR (NOT lw AND pn) THEN {_flag('p_fm')} ELSE {_flag('n_fm')} END AS farms_mapped,
       CASE WHEN (lw AND pn_l) OR (NOT lw AND pn) THEN {_flag('p_mc')} ELSE {_flag('n_mc')} END AS marketing_consent
FROM w
"""

TRIAL_MAIN_SQL = """
SELECT _id."$oid" AS Id,
       CASE WHEN name IN ('@NULL@','NULL','null','Null','','NaN','NAN','nan','N/A','n/a','NA','na') THEN NULL ELSE name END AS name,
       country."$oid" AS country,
       coalesce(try_strptime(createdAt."$date", '%Y-%m-%dT%H:%M:%S.%gZ'), try_strptime(createdAt."$date", '%Y-%m-%dT%H:%M:%SZ')) AS createdAt,
       CASE WHEN status IN ('@NULL@','NULL','null','Null','','NaN','NAN','nan','N/A','n/a','NA','na') THEN NULL ELSE status END AS status,
       CASE WHEN isPublic IN ('@NULL@','NULL','null','Null','','NaN','NAN','nan','N/A','n/a','NA','na') THEN NULL ELSE isPublic END AS isPublic,
       CAST(to_json(tags) AS VARCHAR) AS tags,
       substr(sha1(_id."$oid" || 'trial_farms'), 1, 24) AS farmId
FROM trial_documents
"""

TRIAL_FIELDS_SQL = """
SELECT substr(sha1(_id."$oid" || 'trial_fields' || CAST(pos - 1 AS VARCHAR)), 1, 24) AS Id, _id."$oid" AS parentId,
       CAST(pos - 1 AS INTEGER) AS position,
       CASE WHEN f.name IN ('@NULL@','NULL','null','Null','','NaN','NAN','nan','N/A','n/a','NA','na') THEN NULL ELSE f.name END AS name,
       CASE WHEN f.crop IN ('@NULL@','NULL','null','Null','','NaN','NAN','nan','N/A','n/a','NA','na') THEN NULL ELSE f.crop END AS crop,
       f.areaHa AS areaHa,
       coalesce(try_strptime(f.sampledAt."$date", '%Y-%m-%dT%H:%M:%S.%gZ'), try_strptime(f.sampledAt."$date", '%Y-%m-%dT%H:%M:%SZ')) AS sampledAt
FROM (SELECT _id, pos, fields[pos] AS f FROM (SELECT _id, fields, unnest(generate_series(1, len(fields))) AS pos FROM trial_documents
      WHERE fields IS NOT NULL AND len(fields) > 0) a) t
"""

TRIAL_LINKS_SQL = """
SELECT DISTINCT trialId, kind, targetId FROM (
  SELECT _id."$oid" AS trialId, 'demoSites' AS kind, unnest(demoSites)."$oid" AS targetId FROM trial_documents
  UNION ALL
  SELECT _id."$oid", 'results', unnest(results)."$oid" FROM trial_documents
) t WHERE targetId IS NOT NULL
"""


def _latest_by(month_rows: str, key: str, deleted: str) -> str:
    """Latest undeleted row of each key at each month start, worked out for every month on its own."""
    return f"""
  SELECT * FROM (
    SELECT m.snapshot_date, e.* FROM months m JOIN ({month_rows}) e ON e.ts IS NULL OR e.ts <= m.snapshot_date
    QUALIFY row_number() OVER (PARTITION BY m.snapshot_date, {key} ORDER BY ts DESC NULLS LAST, eventType = '{deleted}' DESC, eventId DESC) = 1
  ) l WHERE eventType <> '{deleted}'"""


_FIELD_ROWS = f"""SELECT data.*, eventType, eventId, {event_time_sql()} AS ts FROM field_events
  WHERE eventType IN ('FieldAdded', 'FieldUpdated', 'FieldDeleted') AND data.fieldId IS NOT NULL AND data.fieldId <> ''"""
_SEASON_ROWS = f"""SELECT data.id AS id, coalesce(data.fieldId, data.field.fieldId) AS fieldId, data.cropType AS cropType, data.startDate AS startDate,
    eventType, eventId, {event_time_sql()} AS ts FROM season_events
  WHERE eventType IN ('SeasonCreated', 'SeasonUpdated', 'SeasonDeleted') AND data.id IS NOT NULL AND data.id <> ''"""

MONTHLY_CROP_AREA_SQL = f"""
WITH bounds AS (SELECT min(ts) AS lo, max(ts) AS hi FROM ({_FIELD_ROWS}) f),
months AS (
  SELECT unnest(generate_series(date_trunc('month', lo - INTERVAL 1 MICROSECOND) + INTERVAL 1 MONTH,
                                date_trunc('month', hi - INTERVAL 1 MICROSECOND) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS snapshot_date
  FROM bounds
),
fields AS ({_latest_by(_FIELD_ROWS, "fieldId", "FieldDeleted")}),
seasons AS ({_latest_by(_SEASON_ROWS, "id", "SeasonDeleted")}),
crops AS (
  SELECT snapshot_date, fieldId, cropType FROM seasons WHERE TRY_CAST(startDate AS DATE) <= snapshot_date
  QUALIFY row_number() OVER (PARTITION BY snapshot_date, fieldId ORDER BY startDate DESC, id DESC) = 1
),
active AS (
  SELECT DISTINCT m.snapshot_date, userId FROM months m JOIN ({ACTIVITY_ROWS}) a
  ON event_time <= m.snapshot_date AND event_time >= m.snapshot_date - INTERVAL 12 MONTH
),
sized AS (
  SELECT f.snapshot_date, f.countryId, c.cropType, a.userId IS NOT NULL AS is_active,
         f.feature IS NOT NULL AND f.feature NOT IN ('', '*****') AS has_boundary,
         CASE WHEN f.fieldSize IS NULL OR isnan(f.fieldSize) THEN 0 ELSE f.fieldSize END
           * CASE WHEN lower(f.fieldSizeUOMId) = 'ac' THEN 0.40468564224::DOUBLE ELSE 1 END AS ha
  FROM fields f LEFT JOIN crops c USING (snapshot_date, fieldId) LEFT JOIN active a ON a.snapshot_date = f.snapshot_date AND a.userId = f.userId
)
SELECT CAST(snapshot_date AS DATE) AS snapshot_date, countryId, cropType,
       count(*) AS fields, count_if(has_boundary)::BIGINT AS boundary_fields, count_if(is_active)::BIGINT AS active_fields,
       sum(ha) AS hectares, coalesce(sum(ha) FILTER (has_boundary), 0) AS boundary_hectares, coalesce(sum(ha) FILTER (is_active), 0) AS active_hectares
FROM sized GROUP BY snapshot_date, countryId, cropType
"""


def _refreshed(name: str, events: str, feed, key: str = "", floor: bool = True) -> str:
    """What the rows landed in or after 2024 change in one warehouse table."""
    key = key or feed.key
    dated = "created_at >= '2022-09-05'" if floor else "true"
    side = lambda when: f"SELECT {key} AS k, coalesce(dateTimeOccurred, TIMESTAMP '0001-01-01') AS t FROM ({feed_state_sql(feed, _rows(events, when))}) s WHERE {dated}"
    return f"""
SELECT '{name}' AS table_name, count(n.k) AS source_count, count(*) FILTER (o.k IS NULL) AS inserted,
       count(*) FILTER (n.t > o.t) AS replaced, count(*) AS target_count
FROM ({side(f"{COMMIT} < 20240101")}) o FULL JOIN ({side(f"{COMMIT} >= 20240101")}) n ON o.k = n.k"""


REFRESH_WAREHOUSE_SQL = " UNION ALL ".join([
    _refreshed("users", "user_events", feeds.USERS),
    _refreshed("farms", "farm_events", feeds.FARMS),
    _refreshed("fields", "field_events", feeds.FIELDS),
    _refreshed("seasons", "season_events", feeds.SEASONS),
    _refreshed("migrated_users", "migrated_events", feeds.MIGRATED_USERS),
    _refreshed("migrated_farms", "migrated_events", feeds.MIGRATED_FARMS),
    _refreshed("migrated_fields", "migrated_events", feeds.MIGRATED_FIELDS),
    _refreshed("migrated_seasons", "migrated_events", feeds.MIGRATED_SEASONS),
    _refreshed("migrated_maps", "migrated_events", feeds.MIGRATED_MAPS),
    _refreshed("vegetation_index", "analysis_events", feeds.VEGETATION_INDEX, floor=False),
    _refreshed("soil_results", "analysis_events", feeds.SOIL_RESULTS, floor=False),
])

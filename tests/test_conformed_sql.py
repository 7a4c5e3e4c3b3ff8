"""Conformed tables and conform-step reports equal their reference SQL over the raw tables."""

from __future__ import annotations

import pytest

from furrow.plans import conformed, conformed_sql

from .conftest import assert_same, duck

CASES = [
    ("feed_state_fields", lambda s, r: conformed.feed_state(s, r, conformed.feeds.FIELDS), conformed_sql.INGEST_FIELD_FEED_SQL),
    ("feed_state_farms", lambda s, r: conformed.feed_state(s, r, conformed.feeds.FARMS), conformed_sql.INGEST_FARM_FEED_SQL),
    ("feed_state_users", lambda s, r: conformed.feed_state(s, r, conformed.feeds.USERS), conformed_sql.INGEST_USER_FEED_SQL),
    ("feed_state_seasons", lambda s, r: conformed.feed_state(s, r, conformed.feeds.SEASONS), conformed_sql.INGEST_SEASON_FEED_SQL),
    ("feed_state_migrated_users", lambda s, r: conformed.feed_state(s, r, conformed.feeds.MIGRATED_USERS), conformed_sql.INGEST_MIGRATED_USERS_SQL),
    ("feed_state_migrated_farms", lambda s, r: conformed.feed_state(s, r, conformed.feeds.MIGRATED_FARMS), conformed_sql.INGEST_MIGRATED_FARMS_SQL),
    ("feed_state_migrated_fields", lambda s, r: conformed.feed_state(s, r, conformed.feeds.MIGRATED_FIELDS), conformed_sql.INGEST_MIGRATED_FIELDS_SQL),
    ("feed_state_migrated_seasons", lambda s, r: conformed.feed_state(s, r, conformed.feeds.MIGRATED_SEASONS), conformed_sql.INGEST_MIGRATED_SEASONS_SQL),
    ("feed_state_migrated_maps", lambda s, r: conformed.feed_state(s, r, conformed.feeds.MIGRATED_MAPS), conformed_sql.INGEST_MIGRATED_MAPS_SQL),
    ("feed_state_vegetation", lambda s, r: conformed.feed_state(s, r, conformed.feeds.VEGETATION_INDEX), conformed_sql.INGEST_VEGETATION_INDEX_SQL),
    ("feed_state_soil", lambda s, r: conformed.feed_state(s, r, conformed.feeds.SOIL_RESULTS), conformed_sql.INGEST_SOIL_RESULTS_SQL),
    ("ingest_field_feed", conformed.ingest_field_feed, conformed_sql.INGEST_FIELD_FEED_SQL),
    ("latest_per_key", conformed.latest_per_key, conformed_sql.LATEST_FIELD_EVENT_SQL),
    ("classify_events", conformed.classify_events, conformed_sql.CLASSIFIED_FIELD_EVENTS_SQL),
    ("drop_blank_keys", conformed.drop_blank_keys, conformed_sql.KEYED_FIELD_EVENTS_SQL),
    ("coerce_types", conformed.coerce_types, conformed_sql.TYPED_FIELD_EVENTS_SQL),
    ("merge_fallback_fields", conformed.merge_fallback_fields, conformed_sql.SEASON_FIELD_FALLBACK_SQL),
    ("parse_event_time", conformed.parse_event_time, conformed_sql.ANALYSIS_EVENT_TIME_SQL),
    ("derive_partition_date", conformed.derive_partition_date, conformed_sql.ANALYSIS_PARTITION_DATE_SQL),
    ("generate_keys", conformed.generate_keys, conformed_sql.ANALYSIS_CONTENT_UUID_SQL),
    ("composite_keys", conformed.composite_keys, conformed_sql.ANALYSIS_COMPOSITE_KEY_SQL),
    ("flatten_envelope", conformed.flatten_envelope, conformed_sql.IMPORTED_MAPS_FLAT_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf, name, query, sql):
    assert_same(query(spark, sf), duck(sf), sql)


ODD = [c for c in CASES if c[0] != "ingest_field_feed"]


@pytest.mark.parametrize("name,query,sql", ODD, ids=[c[0] for c in ODD])
def test_matches_reference_sql_on_odd_rows(spark, data_dir, name, query, sql):
    root = f"{data_dir}/odd"
    assert_same(query(spark, root), duck(root), sql)

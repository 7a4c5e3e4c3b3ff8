"""Reports, document views and erasure lists equal their reference SQL over the raw tables."""

from __future__ import annotations

import pytest

from furrow.plans import documents, erasure, reports, reports_sql

from .conftest import assert_same, duck

CASES = [
    ("reconcile_accounts_two_sources", reports.reconcile_accounts_two_sources, reports_sql.LEGACY_CURRENT_WINNER_SQL),
    ("daily_user_activity", reports.daily_user_activity, reports_sql.DAILY_USER_ACTIVITY_SQL),
    ("activity_recency_flags", reports.activity_recency_flags, reports_sql.ACTIVITY_RECENCY_SQL),
    ("operation_counts", reports.operation_counts, reports_sql.FIELD_OPERATION_COUNTS_SQL),
    ("backfill_boundary_ids", reports.backfill_boundary_ids, reports_sql.BOUNDARY_BACKFILL_SQL),
    ("duplicate_boundary_flags", reports.duplicate_boundary_flags, reports_sql.DUPLICATE_GEOMETRY_SQL),
    ("join_farm_owner", reports.join_farm_owner, reports_sql.FARM_OWNER_SQL),
    ("correct_success_flag", reports.correct_success_flag, reports_sql.CORRECTED_SUCCESS_SQL),
    ("typed_account_view", reports.typed_account_view, reports_sql.TYPED_ACCOUNT_VIEW_SQL),
    ("commit_bounds", reports.commit_bounds, reports_sql.FIELD_COMMIT_BOUNDS_SQL),
    ("hash_child_ids", documents.hash_child_ids, reports_sql.TRIAL_CHILD_IDS_SQL),
    ("nullify_sentinels", documents.nullify_sentinels, reports_sql.TRIAL_SENTINELS_SQL),
    ("normalize_digit_flags", documents.normalize_digit_flags, reports_sql.TRIAL_DIGIT_FLAGS_SQL),
    ("attach_parent_keys", documents.attach_parent_keys, reports_sql.RESULT_PARENTS_SQL),
    ("missing_keys", erasure.missing_keys, reports_sql.MISSING_USERS_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf, name, query, sql):
    assert_same(query(spark, sf), duck(sf), sql)


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, data_dir, name, query, sql):
    root = f"{data_dir}/odd"
    assert_same(query(spark, root), duck(root), sql)


MORE = [
    ("upsert", "furrow.plans.conformed", "upsert", "UPSERT_SQL"),
    ("soft_delete", "furrow.plans.conformed", "soft_delete", "SOFT_DELETE_SQL"),
    ("hard_delete", "furrow.plans.conformed", "hard_delete", "HARD_DELETE_SQL"),
    ("filter_lookback", "furrow.plans.conformed", "filter_lookback", "FILTER_LOOKBACK_SQL"),
    ("merge_if_newer", "furrow.plans.curation", "merge_if_newer", "MERGE_IF_NEWER_SQL"),
    ("curate_users", "furrow.plans.curation", "curate_users", "CURATED_USERS_SQL"),
    ("curate_farms", "furrow.plans.curation", "curate_farms", "CURATED_FARMS_SQL"),
    ("curate_fields", "furrow.plans.curation", "curate_fields", "CURATED_FIELDS_SQL"),
    ("curate_seasons", "furrow.plans.curation", "curate_seasons", "CURATED_SEASONS_SQL"),
    ("curate_migrated_farms", "furrow.plans.curation", "curate_migrated_farms", "CURATED_MIGRATED_FARMS_SQL"),
    ("curate_migrated_fields", "furrow.plans.curation", "curate_migrated_fields", "CURATED_MIGRATED_FIELDS_SQL"),
    ("extract_trial_countries", "furrow.plans.documents", "extract_trial_countries", "TRIAL_COUNTRIES_SQL"),
    ("extract_user_consents", "furrow.plans.documents", "extract_user_consents", "USER_CONSENTS_SQL"),
    ("anonymize_trial_documents", "furrow.plans.documents", "anonymize_trial_documents", "ANONYMIZED_TRIALS_SQL"),
    ("scan_as_of", "furrow.plans.reports", "scan_as_of", "SCAN_AS_OF_SQL"),
    ("scan_changes", "furrow.plans.reports", "scan_changes", "SCAN_CHANGES_SQL"),
    ("field_history_versions", "furrow.plans.reports", "field_history_versions", "FIELD_HISTORY_SQL"),
    ("monthly_crop_area", "furrow.plans.reports", "monthly_crop_area", "MONTHLY_CROP_AREA_SQL"),
    ("open_erasure_requests", "furrow.plans.erasure", "open_erasure_requests", "OPEN_REQUESTS_SQL"),
    ("record_lineage", "furrow.plans.erasure", "record_lineage", "LINEAGE_SQL"),
    ("pending_erasures", "furrow.plans.erasure", "pending_erasures", "PENDING_ERASURES_SQL"),
    ("files_to_erase", "furrow.plans.erasure", "files_to_erase", "FILES_TO_ERASE_SQL"),
    ("mask_nested_pii", "furrow.plans.erasure", "mask_nested_pii", "MASK_NESTED_SQL"),
]


@pytest.mark.parametrize("name,module,func,const", MORE, ids=[m[0] for m in MORE])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_more_match_reference_sql(spark, data_dir, name, module, func, const, folder):
    import importlib

    root = f"{data_dir}/{folder}"
    query = getattr(importlib.import_module(module), func)
    assert_same(query(spark, root), duck(root), getattr(reports_sql, const))


DOCS = [
    ("reconcile_accounts_three_sources", "furrow.plans.reports", "reconcile_accounts_three_sources", "THREE_SOURCE_SQL", ()),
    ("normalize_trial_documents", "furrow.plans.documents", "normalize_trial_documents", "TRIAL_MAIN_SQL", ("tags",)),
    ("extract_trial_fields", "furrow.plans.documents", "extract_trial_fields", "TRIAL_FIELDS_SQL", ()),
    ("extract_trial_links", "furrow.plans.documents", "extract_trial_links", "TRIAL_LINKS_SQL", ()),
]


@pytest.mark.parametrize("name,module,func,const,json_cols", DOCS, ids=[d[0] for d in DOCS])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents_and_accounts_match_reference_sql(spark, data_dir, name, module, func, const, json_cols, folder):
    import importlib

    root = f"{data_dir}/{folder}"
    query = getattr(importlib.import_module(module), func)
    assert_same(query(spark, root), duck(root), getattr(reports_sql, const), json_cols)

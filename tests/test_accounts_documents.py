"""Account survivorship, documents and attachments on the given tables and hand-made rows."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

from pyspark.sql import functions as F
from furrow.operators.reconcile import reconcile_three_sources, reconcile_two_sources
from furrow.plans import documents, reports

from .conftest import assert_same, duck

T1, T2, T3 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)
LEGACY = "id string, created timestamp, updated timestamp, user_email string, name string, phone string, archived boolean, archived_at timestamp, role string, country_code string, farms_mapped string, marketing_consent string"
CURRENT = "id string, created_timestamp timestamp, updated_timestamp timestamp, user_email string, name string, phone string, archived boolean, archived_at timestamp, role string, country_code string, farms_mapped string, marketing_consent string"
PROFILE = "id string, created_at timestamp, updated_at timestamp, deleted_at timestamp, role string, country_code string, farms_mapped boolean, marketing_consent boolean"


def test_two_sources_newer_wins_current_on_ties(spark):
    # Made-up accounts for the test.
    legacy = spark.createDataFrame([
        ("a", T1, T2, "l@x", "L", None, False, None, "r", "DE", "TRUE", "0"),
        ("b", T1, T1, "l@x", "L", None, False, None, "r", "DE", None, None),
        ("c", T1, None, "l@x", "L", None, False, None, "r", "DE", None, None),
        ("d", T1, T1, "l@x", "L", None, False, None, "r", "DE", None, None),
    ], LEGACY)
    current = spark.createDataFrame([
        ("a", T1, T1, "n@x", "N", None, False, None, "r", "FR", None, None),
        ("b", T1, T1, "n@x", "N", None, False, None, "r", "FR", None, None),
        ("c", T1, None, "n@x", "N", None, False, None, "r", "FR", None, None),
        ("e", T1, None, "n@x", "N", None, False, None, "r", "FR", None, None),
    ], CURRENT)
    got = {r.id: r.source for r in reconcile_two_sources(legacy, current).collect()}
    assert got == {"a": "legacy", "b": "current", "c": "current", "d": "legacy", "e": "current"}


def test_three_sources_profile_survivorship(spark):
    legacy = spark.createDataFrame([("a", T1, T3, "l@x", "L", None, False, None, "lrole", "DE", "true", None)], LEGACY)
    current = spark.createDataFrame([("a", T1, T1, "n@x", "N", None, False, None, "nrole", "FR", "false", "False"),
                                     ("b", T1, T1, "n@x", "N", None, False, None, "nrole", "FR", "false", "x")], CURRENT)
    profiles = spark.createDataFrame([("a", T1, T2, None, "prole", "NL", True, True),
                                      ("b", T2, T2, T3, "prole", "NL", True, None),
                                      ("z", T1, T2, None, "prole", "NL", True, True)], PROFILE)
    rows = {r.id: r for r in reconcile_three_sources(legacy, current, profiles).collect()}
    assert set(rows) == {"a", "b"}
    a, b = rows["a"], rows["b"]
    assert a.source == "legacy" and a.role == "lrole" and a.country_code == "NL" and a.farms_mapped is True
    assert b.source == "current" and b.updated == T2 and b.archived is True and b.archived_at == T3
    assert b.role == "prole" and b.country_code == "NL" and b.farms_mapped is True and b.marketing_consent is None


def test_trial_children_and_links(spark, sf):
    con = duck(sf)
    assert_same(
        documents.extract_trial_fields(spark, sf).select("Id", "parentId", "position"),
        con,
        "SELECT substr(sha1(_id.\"$oid\" || 'trial_fields' || CAST(pos - 1 AS VARCHAR)), 1, 24) AS Id, _id.\"$oid\" AS parentId, CAST(pos - 1 AS INTEGER) AS position "
        "FROM (SELECT _id, unnest(generate_series(1, len(fields))) AS pos FROM trial_documents WHERE fields IS NOT NULL AND len(fields) > 0) t",
    )
    links = documents.extract_trial_links(spark, sf)
    assert links.count() == links.distinct().count()
    assert links.filter(F.col("targetId").isNull()).count() == 0
    farms = documents.extract_trial_farms(spark, sf)
    assert farms.count() == spark.read.parquet(f"{sf}/trial_documents.parquet").count()


def test_account_views_match_sql(spark, sf):
    con = duck(sf)
    assert_same(
        reports.normalize_booleans(spark, sf),
        con,
        "SELECT id, CASE lower(farms_mapped) WHEN 'true' THEN true WHEN 'false' THEN false END AS farms_mapped, "
        "CASE lower(marketing_consent) WHEN 'true' THEN true WHEN 'false' THEN false END AS marketing_consent FROM legacy_accounts",
    )


def _zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()


def test_collection_children_of_children(spark):
    from furrow.operators.documents import ChildSpec, CollectionSpec, normalize_collection

    # Made-up documents for the test.
    docs = spark.createDataFrame(
        [
            ({"$oid": "d1"}, "one", {"$date": "2024-01-01T00:00:00Z"}, [{"name": "a", "samples": [{"v": 1.0}, {"v": 2.0}]}, {"name": "b", "samples": None}], [{"$oid": "r1"}], ["x"]),
            ({"$oid": "d2"}, "NULL", None, None, [], None),
        ],
        "_id struct<`$oid`:string>, name string, createdAt struct<`$date`:string>, "
        "fields array<struct<name:string, samples:array<struct<v:double>>>>, results array<struct<`$oid`:string>>, tags array<string>",
    )
    spec = CollectionSpec(
        "docs",
        children=(ChildSpec("fields", "doc_fields", (("name", "name"),), children=(ChildSpec("samples", "field_samples", (("v", "v"),)),)),),
        links=(("results", "results"),),
        clean=("name",),
    )
    tables = normalize_collection(docs, spec)
    assert set(tables) == {"docs", "doc_fields", "field_samples", "docs_results"}
    main = {r.Id: r for r in tables["docs"].collect()}
    assert main["d2"].name is None and main["d1"].tags == '["x"]' and main["d1"].createdAt is not None
    fields = {r.name: r for r in tables["doc_fields"].collect()}
    assert set(fields) == {"a", "b"} and fields["a"].parentId == "d1" and fields["b"].position == 1
    samples = tables["field_samples"].collect()
    assert sorted(s.v for s in samples) == [1.0, 2.0]
    assert {s.parentId for s in samples} == {fields["a"].Id}
    assert len({s.Id for s in samples}) == 2
    assert [(r.trialId, r.targetId) for r in tables["docs_results"].collect()] == [("d1", "r1")]

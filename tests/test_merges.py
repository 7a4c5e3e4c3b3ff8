"""Keyed merges: tie rules, tombstones, replays and batch independence on hand-made rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from furrow import feeds
from furrow.operators.envelope import conform_feed
from furrow.operators.merge import apply_cdc, latest_per_key, merge_if_newer, reduce_changes, upsert
from furrow.plans.ingest import IngestPaths, read_conformed, run_ingest
from furrow.session import run_folder
from furrow.specs import raw_schema


def field_event(event_id, field_id, event_type, when, path="field/year=2024/month=01/day=02/field+0+1.avro", feature="{}", name="North"):
    # Made-up field events for the test.
    return (when, {"fieldId": field_id, "fieldName": name, "feature": feature, "center": "{}"}, "test", event_type, event_id, path)


def raw_fields(spark, rows):
    schema = "dateTimeOccurred string, data struct<fieldId:string,fieldName:string,feature:string,center:string>, eventSource string, eventType string, eventId string, avroFilePath string"
    df = spark.createDataFrame(rows, schema)
    return spark.createDataFrame(df.rdd, df.schema).select(
        "dateTimeOccurred", "data", "eventSource", "eventType", "eventId", "avroFilePath"
    )


def state_of(spark, rows):
    raw = raw_fields(spark, rows)
    return {r.fieldId: r for r in reduce_changes(conform_feed(raw, feeds.FIELDS), feeds.FIELDS).collect()}


def test_latest_time_wins_and_delete_wins_a_tie(spark):
    state = state_of(spark, [
        field_event("e1", "f1", "FieldAdded", "2024-01-01T00:00:00.000Z"),
        field_event("e2", "f1", "FieldUpdated", "2024-01-02T00:00:00.000Z", name="South"),
        field_event("e3", "f2", "FieldUpdated", "2024-01-02T00:00:00Z"),
        field_event("e0", "f2", "FieldDeleted", "2024-01-02T00:00:00.000Z"),
    ])
    assert state["f1"].fieldName == "South" and not state["f1"].is_deleted
    assert state["f2"].is_deleted and state["f2"].eventId == "e0"
    assert state["f2"].feature is None and state["f2"].center is None
    assert state["f2"].fieldName == "North"


def test_greater_event_id_breaks_ties_and_null_time_is_oldest(spark):
    state = state_of(spark, [
        field_event("e1", "f1", "FieldUpdated", "2024-01-01T00:00:00.000Z", name="A"),
        field_event("e9", "f1", "FieldUpdated", "2024-01-01T00:00:00.000Z", name="B"),
        field_event("e5", "f2", "FieldUpdated", None, name="late"),
        field_event("e4", "f2", "FieldAdded", "garbage", name="bad"),
        field_event("e3", "f2", "FieldAdded", "2023-01-01T00:00:00Z", name="dated"),
    ])
    assert state["f1"].fieldName == "B"
    assert state["f2"].fieldName == "dated"


def test_blank_keys_and_unlisted_types_are_dropped_but_spaces_kept(spark):
    state = state_of(spark, [
        field_event("e1", "", "FieldAdded", "2024-01-01T00:00:00Z"),
        field_event("e2", None, "FieldAdded", "2024-01-01T00:00:00Z"),
        field_event("e3", " ", "FieldAdded", "2024-01-01T00:00:00Z"),
        field_event("e4", "f9", "fieldupdated", "2024-01-01T00:00:00Z"),
        field_event("e5", "f9", "FieldViewed", "2024-01-01T00:00:00Z"),
    ])
    assert set(state) == {" "}


def test_browser_time_with_offset_is_converted_to_utc(spark):
    state = state_of(spark, [
        field_event("e1", "f1", "FieldAdded", "Mon Jan 01 2024 01:00:00 GMT+0300 (Moscow Standard Time)"),
    ])
    assert state["f1"].dateTimeOccurred == dt.datetime(2023, 12, 31, 22, 0, 0)
    assert state["f1"].created_at == "2023-12-31"


def test_later_upsert_revives_a_deleted_key(spark):
    state = state_of(spark, [
        field_event("e1", "f1", "FieldDeleted", "2024-01-01T00:00:00Z"),
        field_event("e2", "f1", "FieldUpdated", "2024-01-03T00:00:00Z", feature="*"),
    ])
    assert not state["f1"].is_deleted and state["f1"].feature == "*"


def test_upsert_incoming_wins_ties_merge_if_newer_target_keeps_them(spark):
    stored = spark.createDataFrame([("k1", dt.datetime(2024, 1, 1), "old"), ("k2", None, "old"), ("k3", dt.datetime(2024, 1, 5), "old")], "k string, ts timestamp, v string")
    incoming = spark.createDataFrame([("k1", dt.datetime(2024, 1, 1), "new"), ("k2", None, "new"), ("k3", dt.datetime(2024, 1, 4), "new"), ("k4", None, "new")], "k string, ts timestamp, v string")
    up = {r.k: r.v for r in upsert(stored, incoming, "k", "ts").collect()}
    assert up == {"k1": "new", "k2": "new", "k3": "old", "k4": "new"}
    merged = {r.k: r.v for r in merge_if_newer(stored, incoming, "k", "ts").collect()}
    assert merged == {"k1": "old", "k2": "old", "k3": "old", "k4": "new"}


def test_latest_per_key_handles_a_hot_key(spark):
    rows = spark.range(0, 20000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 50).cast("string"))).alias("k"),
        F.col("id").alias("v"),
    )
    got = {r.k: r.v for r in latest_per_key(rows, "k", [F.col("v")]).collect()}
    expected = {r.k: r["max(v)"] for r in rows.groupBy("k").max("v").collect()}
    assert got == expected


def test_batch_split_does_not_change_the_final_state(spark):
    events = [
        field_event(f"e{i:03d}", f"f{i % 7}", ["FieldAdded", "FieldUpdated", "FieldDeleted"][i % 3], f"2024-01-{1 + i % 20:02d}T00:00:00Z", name=f"n{i}")
        for i in range(60)
    ]
    whole = reduce_changes(conform_feed(raw_fields(spark, events), feeds.FIELDS), feeds.FIELDS)
    state = None
    for start in range(0, 60, 17):
        state = apply_cdc(state, conform_feed(raw_fields(spark, events[start:start + 17]), feeds.FIELDS), feeds.FIELDS)
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, state.collect()))


def test_ingest_job_replay_leaves_table_unchanged_and_empty_batch_writes_nothing(spark):
    events = [
        field_event("e1", "f1", "FieldAdded", "2024-01-01T00:00:00Z", path="field/year=2024/month=01/day=01/a.avro"),
        field_event("e2", "f1", "FieldUpdated", "2024-02-01T00:00:00Z", path="field/year=2024/month=02/day=01/b.avro"),
        field_event("e3", "f2", "FieldAdded", "2024-01-01T00:00:00Z", path="field/year=2024/month=01/day=01/a.avro"),
    ]
    paths = IngestPaths.under(run_folder(spark, "test-ingest"), feeds.FIELDS)
    raw = raw_fields(spark, events)
    run_ingest(spark, raw, feeds.FIELDS, paths, "test", "r1")
    first = sorted(map(tuple, read_conformed(spark, paths, feeds.FIELDS).collect()))
    run_ingest(spark, raw, feeds.FIELDS, paths, "test", "r2")
    assert sorted(map(tuple, read_conformed(spark, paths, feeds.FIELDS).collect())) == first
    empty = spark.createDataFrame([], raw_schema(feeds.FIELDS))
    assert run_ingest(spark, empty, feeds.FIELDS, paths, "test", "r3") == {"written": False, "events": 0}
    # A later batch moves f1 to a new day and leaves its old day partition empty.
    move = raw_fields(spark, [field_event("e4", "f1", "FieldUpdated", "2024-03-01T00:00:00Z", path="field/year=2024/month=03/day=01/c.avro")])
    run_ingest(spark, move, feeds.FIELDS, paths, "test", "r4")
    table = read_conformed(spark, paths, feeds.FIELDS)
    assert sorted((r.fieldId, r.created_at) for r in table.collect()) == [("f1", "2024-03-01"), ("f2", "2024-01-01")]
    ledger = spark.read.parquet(paths.ledger)
    assert ledger.count() == 4

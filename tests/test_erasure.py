"""Masking of nested personal data and the erasure ledger, on made-up rows."""

from __future__ import annotations

import datetime as dt
from furrow.operators.lineage import LEDGER_COLUMNS, close_erasures, files_to_erase, pending_erasures
from furrow.plans import erasure as plans
from furrow.sources.ledger import append_lineage, read_ledger, replace_ledger

PAYLOAD = "id:string,phone:string,age:int,people:array<struct<name:string,role:string>>,tags:array<string>,home:struct<place:struct<street:string,floor:int>>"


def test_a_closed_ledger_has_nothing_pending(spark, tmp_path):
    now = dt.datetime(2024, 5, 2)
    kinds = {"is_delete_request": "boolean", "is_delete_performed": "boolean", "processed_ts": "timestamp", "erased_ts": "timestamp"}
    base = dict.fromkeys(LEDGER_COLUMNS) | {"table_name": "users", "processed_ts": dt.datetime(2024, 5, 1)}
    rows = [
        base | {"entity_id": "a", "raw_file": "f1"},
        base | {"entity_id": "a", "raw_file": "f2", "is_delete_request": True, "is_delete_performed": False},
        base | {"entity_id": "b", "raw_file": "f1"},
        base | {"entity_id": "a", "raw_file": "f1", "table_name": "farms"},
    ]
    path = str(tmp_path / "ledger")
    spark.createDataFrame([tuple(r[c] for c in LEDGER_COLUMNS) for r in rows], ", ".join(f"{c} {kinds.get(c, 'string')}" for c in LEDGER_COLUMNS)).write.parquet(path)
    ledger = spark.read.parquet(path)
    pending = pending_erasures(ledger, "users", now)
    files = files_to_erase(ledger, pending)
    assert {(r.entity_id, r.raw_file) for r in files.collect()} == {("a", "f1"), ("a", "f2")}
    after = replace_ledger(close_erasures(ledger, pending, files, now), path, str(tmp_path / "staged"))
    assert pending_erasures(after, "users", now).count() == 0 and after.count() == len(rows)
    assert {(r.table_name, r.entity_id, r.raw_file) for r in after.filter("erased_ts is not null").collect()} == {("users", "a", "f1"), ("users", "a", "f2")}


def test_closing_performs_every_pending_delete_of_the_ledger(spark, tiny):
    before = plans.record_lineage(spark, tiny)
    after = plans.close_erasures(spark, tiny, days=0)
    assert after.columns == list(LEDGER_COLUMNS) and after.count() == before.count()
    deletes = before.filter("is_delete_request").select("event_id")
    assert {r.event_id for r in after.filter("is_delete_performed").collect()} == {r.event_id for r in deletes.collect()} != set()

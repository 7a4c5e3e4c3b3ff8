"""Checks that must stop a job or a request, and small document cases, on made-up rows."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from furrow.operators.documents import extract_links, nested_to_json
from furrow.operators.warehouse import RowCountMismatch, check_row_counts
from furrow.plans.erasure import write_responses
from furrow.session import run_folder
from furrow.sources.accounts import changes_sql, poll_changes, read_mark


def test_a_load_stops_on_a_count_mismatch(spark):
    assert check_row_counts(spark.range(3), spark.range(3))["staged_count"] == 3
    with pytest.raises(RowCountMismatch):
        check_row_counts(spark.range(3), spark.range(2))


CLOSURE = "request_id string, source_user_id string, client_code string, farm_ids array<string>, field_ids array<string>, season_ids array<string>, map_files array<string>"


def test_responses_lie_under_client_and_date(spark, tmp_path):
    day = dt.datetime(2025, 1, 2)
    rows = [("r1", "acme", "COMPLETED", None, day), ("r2", None, "FAILED", "late", day), ("r3", "../up", "COMPLETED", None, day), ("r4", "acme", "INPROGRESS", None, day)]
    requests = spark.createDataFrame(rows, "request_id string, client_code string, status string, status_reason string, status_updated_at timestamp")
    write_responses(requests, str(tmp_path / "outbox"), str(tmp_path / "staging"))
    found = {str(p.relative_to(tmp_path / "outbox")): json.loads(p.read_text()) for p in (tmp_path / "outbox").rglob("*.json")}
    assert set(found) == {"acme/2025/1/2/r1.json", "Others/2025/1/2/r2.json", ".._up/2025/1/2/r3.json"}
    assert found["acme/2025/1/2/r1.json"] == {"deletionRequestId": "r1", "status": "COMPLETED", "statusReason": None}


def test_single_ids_make_links_too(spark):
    docs = spark.createDataFrame([("a", ("x",)), ("b", None), ("c", ("x",))], "Id string, country struct<`$oid`:string>")
    assert sorted(map(tuple, extract_links(docs, "Id", "country", "country").collect())) == [("a", "country", "x"), ("c", "country", "x")]
    assert nested_to_json(docs).orderBy("Id").first()["country"] == '{"$oid":"x"}'


def test_the_poll_filter_is_sent_as_sql():
    since = dt.datetime(2024, 1, 1, 2, tzinfo=dt.timezone(dt.timedelta(hours=2)))
    assert changes_sql("accounts", ["updated", "created"], since) == "SELECT * FROM accounts WHERE coalesce(updated, created) > TIMESTAMP '2024-01-01 00:00:00.000000'"


def test_a_poll_keeps_its_mark_until_the_rows_are_written(spark):
    """Made-up accounts; the second poll starts from the mark of the first."""
    folder, day = run_folder(spark, "test-poll"), lambda n: dt.datetime(2024, 1, n)
    rows = spark.createDataFrame([("a", day(1), day(5)), ("b", day(4), None), ("c", day(9), day(2)), ("d", None, None)], "id string, created timestamp, updated timestamp")
    poll = lambda df, target: {r.id: r.mark for r in poll_changes(df, ["updated", "created"], read_mark(spark, f"{folder}/marks", day(3)), f"{folder}/{target}", f"{folder}/marks").collect()}
    with pytest.raises(Exception, match="made-up failure"):
        poll(rows.withColumn("id", F.raise_error(F.lit("made-up failure")).cast("string")), "failed")
    assert poll(rows, "first") == {"a": day(5), "b": day(4)}
    assert poll(rows, "second") == {}
    assert read_mark(spark, f"{folder}/marks", day(1)) == day(5)

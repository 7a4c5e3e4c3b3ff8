"""Merges into hash-parted tables. All rows are made up for the tests."""

import datetime as dt

import pytest

from furrow.session import run_folder
from furrow.sources import fs
from furrow.sources.parted_table import merge_into_parts, read_parts

SCHEMA = "id string, value string, at timestamp"


def day(n: int | None) -> dt.datetime | None:
    return None if n is None else dt.datetime(2024, 1, n)


@pytest.fixture()
def table(spark) -> str:
    return f"{run_folder(spark, 'parted')}/table"


def merge(spark, table: str, rows: list[tuple], **options) -> tuple:
    frame = spark.createDataFrame([(i, v, day(n)) for i, v, n in rows], SCHEMA)
    return tuple(vars(merge_into_parts(spark, frame, table, "id", "at", **options)).values())


def held(spark, table: str) -> dict:
    rows = read_parts(spark, table).collect()
    assert len({r.id for r in rows}) == len(rows)
    return {r.id: r.value for r in rows}


def test_strictly_newer_rows_replace(spark, table):
    assert merge(spark, table, [("a", "a1", 5), ("b", "b1", None), ("c", "c1", 5), ("d", "d1", None)]) == (4, 0, 4)
    changes = [("a", "a2", 5), ("b", "b2", 1), ("c", "c2", None), ("d", "d2", None), ("e", "e1", 1), ("e", "e2", 2)]
    assert merge(spark, table, changes) == (1, 1, 5)
    assert held(spark, table) == {"a": "a1", "b": "b2", "c": "c1", "d": "d1", "e": "e2"}
    assert merge(spark, table, changes) == (0, 0, 5)
    assert merge(spark, table, [("a", "a2", 5), ("d", "d2", None), ("c", "c2", 4)], staged_wins_ties=True) == (0, 2, 5)
    assert held(spark, table) == {"a": "a2", "b": "b2", "c": "c1", "d": "d2", "e": "e2"}


def test_small_load_leaves_other_parts_and_open_readers_alone(spark, table):
    merge(spark, table, [(str(i), "old", 1) for i in range(400)], rows_per_part=10)
    before, reader = set(read_parts(spark, table).inputFiles()), read_parts(spark, table)
    assert merge(spark, table, [(str(i), "new", 2) for i in range(3)], rows_per_part=10) == (0, 3, 400)
    after = set(read_parts(spark, table).inputFiles())
    assert len(before) > 30 and 1 <= len(after - before) <= 3 and len(before - after) == len(after - before)
    assert {r.value for r in reader.collect()} == {"old"}
    assert sum(v == "new" for v in held(spark, table).values()) == 3


def test_grown_table_is_cut_into_more_parts(spark, table):
    merge(spark, table, [("x", "old", 1)], rows_per_part=5)
    assert merge(spark, table, [(str(i), "new", 1) for i in range(60)], rows_per_part=5) == (60, 0, 61)
    assert len(read_parts(spark, table).inputFiles()) > 5
    assert merge(spark, table, [("x", "new", 2)], rows_per_part=5) == (0, 1, 61)
    assert set(held(spark, table).values()) == {"new"}


def test_empty_loads(spark, table):
    assert merge(spark, table, []) == (0, 0, 0)
    assert held(spark, table) == {}
    assert merge(spark, table, [("a", "a1", 1)]) == (1, 0, 1)
    assert merge(spark, table, []) == (0, 0, 1)
    assert not [d for d in fs.list_dirs(spark, table) if d.startswith("_")]


def test_rows_known_to_have_distinct_keys_merge_alike(spark, table):
    first, then = [("a", "a1", 5), ("b", "b1", None), ("c", "c1", 5)], [("a", "a2", 5), ("b", "b2", 1), ("d", "d1", None)]
    assert merge(spark, table, first, distinct_keys=True) == (3, 0, 3)
    assert merge(spark, table, then, distinct_keys=True) == (1, 1, 4)
    assert held(spark, table) == {"a": "a1", "b": "b2", "c": "c1", "d": "d1"}

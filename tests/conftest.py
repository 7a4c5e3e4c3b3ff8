"""Shared fixtures: a local Spark session, the test-data folder and a DuckDB comparer."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from furrow.session import build_session

TABLES = (
    "user_events", "farm_events", "field_events", "season_events", "migrated_events", "analysis_events",
    "map_archives", "trial_documents", "legacy_accounts", "current_accounts", "account_profiles", "boundary_matches",
)


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="furrow-test-checkpoint-")
    session = build_session(
        "local[4]",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": checkpoint,
            "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="furrow-test-warehouse-"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def tiny(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def _numbers_as_float(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, list):
        return [_numbers_as_float(x) for x in v]
    if isinstance(v, dict):
        return {k: _numbers_as_float(x) for k, x in v.items()}
    return v


def _json_value(text):
    import json

    return None if text is None else json.dumps(_numbers_as_float(json.loads(text)), sort_keys=True)


def assert_same(df, con, sql: str, json_cols: tuple[str, ...] = ()):
    """Equal rows (any order); ``json_cols`` are compared by parsed JSON value."""
    names, expected = rows_of_duck(con, sql)
    assert df.columns == names, f"columns differ: {df.columns} vs {names}"
    got = rows_of_spark(df)
    idx = [names.index(c) for c in json_cols]
    if idx:
        def canon(rows):
            return [tuple(_json_value(v) if i in idx else v for i, v in enumerate(r)) for r in rows]

        got, expected = canon(got), canon(expected)
    assert sorted(got, key=row_key) == sorted(expected, key=row_key)


def row_key(row: tuple) -> tuple:
    return tuple((x is None, str(x)) for x in row)

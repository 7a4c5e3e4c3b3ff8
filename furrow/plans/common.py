"""Shared helpers of the query plans: table locations, fixed run parameters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..session import ensure_utc

# Fixed parameters of the reporting runs: the run clock and run id are passed
# in, never read from the wall clock, so reruns give the same answer.
NOW = dt.datetime(2025, 1, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
RUN_ID = "run-1"
DATE_FLOOR = "2022-09-05"
SPLIT_DAY = "2024-01-01"


def table(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame:
    """Read one Parquet table ``<root>/<name>.parquet``."""
    ensure_utc(spark)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")

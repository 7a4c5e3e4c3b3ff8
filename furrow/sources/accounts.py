"""Incremental polling of account sources by a timestamp mark.

The mark of a row is the first non-null of its timestamp columns. A poll
writes the rows whose mark is strictly after the stored mark and then stores the
greatest of their marks for the next poll (unchanged when nothing is new). A poll that fails
before its rows are written leaves the mark, so the next one finds them again.
Against a database the same filter is sent through JDBC, so only new rows
travel.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import fs


def read_mark(spark: SparkSession, marks: str, default: dt.datetime) -> dt.datetime:
    """The stored mark, or ``default`` before the first poll."""
    if not fs.exists(spark, marks):
        return default
    row = spark.read.parquet(marks).agg(F.max("mark").alias("m")).first()
    return row["m"] if row["m"] is not None else default


def poll_changes(df: DataFrame, ts_cols: Sequence[str], since: dt.datetime, target: str, marks: str) -> DataFrame:
    """Write the rows changed after ``since``, with their mark, to ``target``; store the next mark; return the rows."""
    spark = df.sparkSession
    changed = df.withColumn("mark", F.coalesce(*[F.col(c) for c in ts_cols])).filter(F.col("mark") > F.lit(since))
    changed.write.parquet(target)
    rows = spark.read.schema(changed.schema).parquet(target)
    top = rows.agg(F.max("mark")).first()[0]
    spark.createDataFrame([(since if top is None else top,)], "mark timestamp").write.mode("append").parquet(marks)
    return rows


def changes_sql(table: str, ts_cols: Sequence[str], since: dt.datetime) -> str:
    """SQL for the rows of ``table`` whose mark is after ``since``."""
    utc = since.astimezone(dt.timezone.utc) if since.tzinfo else since
    return f"SELECT * FROM {table} WHERE coalesce({', '.join(ts_cols)}) > TIMESTAMP '{utc:%Y-%m-%d %H:%M:%S.%f}'"


def poll_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    ts_cols: Sequence[str],
    target: str,
    marks: str,
    default: dt.datetime,
    properties: dict | None = None,
) -> DataFrame:
    """Poll a database table through JDBC. The database itself runs the mark filter, so only new rows travel."""
    since = read_mark(spark, marks, default)
    df = spark.read.format("jdbc").options(**(properties or {})).options(url=url, query=changes_sql(table, ts_cols, since)).load()
    return poll_changes(df, ts_cols, since, target, marks)

"""Delimited text loads that replace a lookup table, refusing an empty file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from . import warehouse


class EmptyLoad(RuntimeError):
    """The file holds no data lines; the table keeps its old content."""


def load_delimited(spark: SparkSession, path: str, schema: str, table: str, root: str, sep: str = "|") -> DataFrame:
    """Replace ``table`` from a delimited file with one header line.

    Values are read as they are (no trimming); an empty field is null. A
    file with no data lines raises :class:`EmptyLoad` before anything is
    replaced.
    """
    rows = (
        spark.read.option("header", "true")
        .option("sep", sep)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path)
    )
    if rows.isEmpty():
        raise EmptyLoad(f"{path} has no data lines")
    warehouse.publish_table(spark, rows, table, root)
    return spark.table(table)

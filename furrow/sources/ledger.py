"""The lineage ledger on storage: folders by table and landing month, files in order of the landing day.

A batch can only repeat events of its own landing days. It is compared with the files of those days
alone, so the cost of recording a batch doesn't grow with the ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import batch_id as landing_number
from ..operators.lineage import LEDGER_COLUMNS
from . import fs
from .keyed_table import for_partitioned_write

FOLDERS = ("table_name", "landing_month")
#: Declared, as a ledger that has no rows yet has no file to take it from.
STORED = (
    "event_id string, entity_id string, raw_file string, event_type string, processed_ts timestamp, is_delete_request boolean, "
    "is_delete_performed boolean, erased_ts timestamp, landing_day bigint, table_name string, landing_month int"
)


def _stored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STORED).parquet(path)


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """All ledger rows in their declared columns."""
    return _stored(spark, ledger).select(*LEDGER_COLUMNS)


def _write(rows: DataFrame, path: str) -> None:
    day = landing_number("raw_file")
    placed = rows.withColumns({"landing_day": day, "landing_month": F.floor(day / 100).cast("int")})
    for_partitioned_write(placed, "landing_day").write.mode("append").partitionBy(*FOLDERS).parquet(path)


def rows_of_days(spark: SparkSession, ledger: str, days: list[int | None]) -> DataFrame:
    """Ledger rows of raw files that landed on the given days (``yyyyMMdd``; None: the path names no day)."""
    known = [d for d in days if d is not None]
    chosen = F.col("landing_month").isin(sorted({d // 100 for d in known})) & F.col("landing_day").isin(known)
    if None in days:
        chosen = chosen | F.col("landing_month").isNull()
    return _stored(spark, ledger).filter(chosen)


def append_lineage(spark: SparkSession, rows: DataFrame, ledger: str) -> None:
    """Append ledger rows not yet recorded (same event in the same raw file), so replays add nothing."""
    if fs.exists(spark, ledger):
        # One number per landing day of the batch, not per row.
        days = [r[0] for r in rows.select(landing_number("raw_file")).distinct().collect()]
        known = rows_of_days(spark, ledger, days).select("event_id", "raw_file", "table_name")
        rows = rows.join(known, ["event_id", "raw_file", "table_name"], "left_anti")
    _write(rows, ledger)


def replace_ledger(rows: DataFrame, ledger: str, staging: str) -> DataFrame:
    """Make ``rows``, which may be read from the ledger itself, its new contents and read them back.

    They are written to the new folder ``staging`` first, so a complete copy exists at any time.
    """
    spark = rows.sparkSession
    _write(rows, staging)
    _stored(spark, staging).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*FOLDERS).parquet(ledger)
    return read_ledger(spark, ledger)

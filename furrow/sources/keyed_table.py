"""Keyed tables on plain Parquet, partitioned by event date.

A keyed table holds one row per key. The initial load overwrites the whole
table; later batches merge into it by rewriting only the partitions that hold
a touched key (its old partition, when an update moves it to a new date, and
its new one). New partition contents are staged in the run folder first and
then swapped in with Spark's dynamic partition overwrite, so the plan never
overwrites a path it is reading. A partition left empty by the merge is
cleared with a static-partition ``INSERT OVERWRITE`` of no rows.
Replacement is per partition, so assume one writer per table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import fs
from .parted_table import CURRENT, read_parts

PARTITION = "created_at"
BOOKKEEPING_PREFIX = "_"
# Bounded file size for a day partition of a very large table.
MAX_RECORDS_PER_FILE = 5_000_000


def for_partitioned_write(df: DataFrame, partition: str = PARTITION) -> DataFrame:
    """Deal rows over the session's shuffle partitions in order of ``partition``.

    Each task then writes a few neighbouring days, and a day with many rows is split over several tasks.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(tasks, F.col(partition), F.xxhash64(*[c for c in df.columns if c != partition]))


def read_keyed_table(spark: SparkSession, path: str, columns: Sequence[str] | None = None, partition: str = PARTITION) -> DataFrame:
    """Read a keyed table, cut by day or by key hash; the partition column stays text, in the given column order."""
    df = read_parts(spark, path) if fs.exists(spark, f"{path}/{CURRENT}") else spark.read.parquet(path)
    df = df.withColumn(partition, F.col(partition).cast("string"))
    if columns is not None:
        df = df.select(*columns)
    return df


def write_keyed_table(df: DataFrame, path: str, table: str | None = None, partition: str = PARTITION) -> None:
    """Initial load: replace all content of the table, partitioned by ``partition``,
    and register it in the catalog under ``table`` when given."""
    writer = (
        for_partitioned_write(df, partition)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy(partition)
        .format("parquet")
    )
    if table:
        writer.option("path", path).saveAsTable(table)
    else:
        writer.save(path)


def scan_snapshot(spark: SparkSession, table: str, columns: Sequence[str] | None = None, partition: str = PARTITION) -> DataFrame:
    """Current rows of a registered keyed table without writer bookkeeping columns."""
    df = spark.table(table)
    if partition in df.columns:
        df = df.withColumn(partition, F.col(partition).cast("string"))
    if columns is not None:
        return df.select(*columns)
    return df.select(*[c for c in df.columns if not c.startswith(BOOKKEEPING_PREFIX)])


def _clear_partitions(spark: SparkSession, path: str, df_schema, partition: str, values: list) -> None:
    """Remove the rows of the given partitions through a static-partition overwrite."""
    if not values:
        return
    name = f"furrow_clear_{uuid.uuid4().hex[:10]}"
    data_cols = [f for f in df_schema.fields if f.name != partition]
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data_cols)
    spark.sql(
        f"CREATE TABLE {name} ({ddl}, `{partition}` string) USING parquet PARTITIONED BY (`{partition}`) LOCATION '{path}'"
    )
    try:
        # Register only the partitions to clear; the rest of the table is never listed.
        specs = " ".join(
            f"PARTITION (`{partition}` = '{v}')" if v is not None else f"PARTITION (`{partition}` = NULL)" for v in values
        )
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {specs}")
        empty = spark.createDataFrame([], df_schema).drop(partition)
        view = f"{name}_rows"
        empty.createOrReplaceTempView(view)
        for value in values:
            spec = f"`{partition}` = '{value}'" if value is not None else f"`{partition}` = NULL"
            cols = ", ".join(f"`{f.name}`" for f in data_cols)
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({spec}) SELECT {cols} FROM {view}")
        spark.catalog.dropTempView(view)
    finally:
        # An external table: dropping it removes only the catalog entry.
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def merge_into_table(
    spark: SparkSession,
    changes: DataFrame,
    path: str,
    key: str,
    merge,
    staging: str,
    partition: str = PARTITION,
) -> dict:
    """Merge a batch (one row per key) into the keyed table at ``path``.

    ``merge(stored_rows, changes)`` returns the new rows of the touched keys.
    Returns a small summary: whether anything was written and which
    partitions were rewritten. An empty batch writes nothing.
    """
    if changes.isEmpty():
        return {"written": False, "partitions": []}
    columns = changes.columns
    if not fs.exists(spark, path):
        for_partitioned_write(changes, partition).write.mode("overwrite").option("partitionOverwriteMode", "static").option(
            "maxRecordsPerFile", MAX_RECORDS_PER_FILE
        ).partitionBy(partition).parquet(path)
        return {"written": True, "partitions": None}
    state = read_keyed_table(spark, path, columns, partition)
    keys = changes.select(key).distinct()
    # Step 1 reads only the key and partition columns (Parquet column pruning)
    # to find the partitions that hold a touched key; partition values are one
    # per day, a small list that is safe to bring to the driver.
    old_parts = {r[0] for r in state.select(key, partition).join(keys, on=key, how="left_semi").select(partition).distinct().collect()}
    # Step 2 reads full rows from those partitions only (partition pruning).
    touched = state.filter(_in_partitions(partition, old_parts)).join(keys, on=key, how="left_semi")
    merged = merge(touched, changes).select(*columns).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        new_parts = {r[0] for r in merged.select(partition).distinct().collect()}
        affected = sorted(old_parts | new_parts, key=lambda v: (v is None, v))
        untouched = state.filter(_in_partitions(partition, set(affected))).join(keys, on=key, how="left_anti")
        rewritten_path = f"{staging}/partitions-{uuid.uuid4().hex[:10]}"
        for_partitioned_write(untouched.unionByName(merged), partition).write.mode("overwrite").option(
            "maxRecordsPerFile", MAX_RECORDS_PER_FILE
        ).partitionBy(partition).parquet(rewritten_path)
    finally:
        merged.unpersist()
    kept_parts = {_partition_value(d, partition) for d in fs.list_dirs(spark, rewritten_path) if d.startswith(f"{partition}=")}
    rewritten = read_keyed_table(spark, rewritten_path, columns, partition)
    rewritten.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option(
        "maxRecordsPerFile", MAX_RECORDS_PER_FILE
    ).partitionBy(partition).parquet(path)
    emptied = [v for v in affected if v not in kept_parts]
    _clear_partitions(spark, path, rewritten.schema, partition, emptied)
    return {"written": True, "partitions": affected}


def _in_partitions(partition: str, values: set) -> Column:
    present = [v for v in values if v is not None]
    cond = F.col(partition).isin(present) if present else F.lit(False)
    if None in values:
        cond = cond | F.col(partition).isNull()
    return cond


def _partition_value(folder: str, partition: str):
    from urllib.parse import unquote

    value = unquote(folder[len(partition) + 1 :])
    return None if value == "__HIVE_DEFAULT_PARTITION__" else value


def register_external_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Expose files at ``path`` as table ``name`` without copying; a second call is a no-op.

    Partition folders under the location are discovered and registered.
    """
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path=path, source=fmt)
        if any(c.isPartition for c in spark.catalog.listColumns(name)):
            spark.catalog.recoverPartitions(name)
    return spark.table(name)

"""Warehouse tables: the Spark catalog, or a JDBC database when a URL is given.

Loads write a complete new version of a table to a fresh folder and then
point the catalog entry at it, so readers see the old or the new table,
never half of a load. JDBC writes replace all rows with ``truncate`` and
insert in batches of 1,000 rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from . import fs

JDBC_BATCH_ROWS = 1000


def _exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def ensure_database(spark: SparkSession, name: str) -> None:
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")


def publish_table(spark: SparkSession, df: DataFrame, name: str, root: str, partition: str | None = None) -> str:
    """Write ``df`` as a new version under ``root`` and point table ``name`` at it."""
    ensure_database(spark, name)
    location = f"{root.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    writer = df.write.mode("overwrite").format("parquet")
    if partition:
        writer = writer.partitionBy(partition)
    writer.save(location)
    if _exists(spark, name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        spark.catalog.refreshTable(name)
    else:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
        part = f" PARTITIONED BY (`{partition}`)" if partition else ""
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet{part} LOCATION '{location}'")
    if partition:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    return location


def append_rows(df: DataFrame, path: str) -> None:
    """Append rows to a ledger-style table (audit rows, counts)."""
    df.write.mode("append").parquet(path)


def write_full_refresh(
    df: DataFrame,
    table: str,
    url: str | None = None,
    properties: dict | None = None,
    root: str | None = None,
) -> None:
    """Replace every row of a warehouse table with ``df``; reruns never duplicate.

    With a JDBC ``url`` the table is truncated (keeping its definition) and
    filled in batches of 1,000 rows. Without one, the catalog table is
    replaced by a new version written under ``root``.
    """
    if url:
        (
            df.write.mode("overwrite")
            .option("truncate", "true")
            .option("batchsize", str(JDBC_BATCH_ROWS))
            .jdbc(url, table, properties=properties or {})
        )
        return
    if root is None:
        raise ValueError("a catalog table needs a storage root")
    publish_table(df.sparkSession, df, table, root)


def query_warehouse(spark: SparkSession, sql: str, url: str | None = None, properties: dict | None = None) -> DataFrame:
    """Run ``sql`` inside the warehouse and read its result into the cluster.

    With a JDBC ``url`` the database runs the query (the ``query`` option);
    otherwise Spark SQL runs it over the catalog's warehouse tables.
    """
    if url:
        reader = spark.read.format("jdbc").option("url", url).option("query", sql)
        for k, v in (properties or {}).items():
            reader = reader.option(k, v)
        return reader.load()
    return spark.sql(sql)


def marker(spark: SparkSession, folder: str, name: str = "_LOAD_READY") -> str:
    """Write the completion marker that tells the warehouse load a table is ready."""
    path = f"{folder.rstrip('/')}/{name}"
    fs.write_text(spark, path, "ready\n")
    return path

"""Document exports: dated JSON-lines collections and manifest-listed Parquet loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..operators.documents import nested_to_json
from . import fs, warehouse


class CollectionMissing(FileNotFoundError):
    """No file of the collection (under any alias) exists in the export."""


def collection_path(spark: SparkSession, root: str, run_date: str, names: Sequence[str]) -> str:
    """The first existing ``<root>/<run_date>/<name>.json`` over the names tried."""
    for name in names:
        path = f"{root.rstrip('/')}/{run_date}/{name}.json"
        if fs.exists(spark, path):
            return path
    raise CollectionMissing(f"none of {list(names)} in {root}/{run_date}")


def scan_documents(
    spark: SparkSession,
    root: str,
    run_date: str,
    name: str,
    aliases: Sequence[str] = (),
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read one collection of a dated export; the file may carry an alias name.

    With a ``schema`` the documents are read in that layout (wrapper fields
    such as ``$oid`` and ``$date`` stay as they are); otherwise it is inferred.
    """
    path = collection_path(spark, root, run_date, [name, *[a for a in aliases if a != name]])
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_manifest(spark: SparkSession, manifest: str) -> list[str]:
    """File paths listed one per line in a manifest (a small metadata file)."""
    return [line.strip() for line in fs.read_text(spark, manifest).splitlines() if line.strip()]


def load_manifest(spark: SparkSession, manifest: str, table: str, root: str) -> DataFrame:
    """Replace ``table`` with the rows of only the listed Parquet files, nested values as JSON."""
    files = read_manifest(spark, manifest)
    if not files:
        raise ValueError(f"manifest {manifest} lists no files")
    rows = nested_to_json(spark.read.parquet(*files))
    warehouse.publish_table(spark, rows, table, root)
    return spark.table(table)

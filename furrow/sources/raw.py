"""The raw zone: landed event files, one envelope per record.

Raw files are Avro by default (the format stays a parameter). Readers
always pass the feed's declared schema, so only declared paths are decoded
and a field a file lacks reads as null. Each row is tagged with the file it
came from through the ``_metadata.file_path`` column, relative to the raw root.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from multiprocessing.pool import ThreadPool
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.envelope import flatten_envelope
from ..specs import FieldSpec
from . import fs

AVRO = "org.apache.spark.sql.avro.AvroFileFormat"
MAX_RECORDS_PER_FILE = 1000


def relative_path(path_col, root: str):
    """A file URI made relative to ``root`` (scheme-less roots match ``file:`` URIs)."""
    root = root.rstrip("/")
    bare = root.split(":", 1)[1] if root.startswith("file:") else root
    local = F.regexp_replace(path_col, r"^file:", "")
    return F.when(local.startswith(bare + "/"), F.substr(local, F.lit(len(bare) + 2))).otherwise(path_col)


def scan_raw_events(spark: SparkSession, root: str, schema: T.StructType, fmt: str = AVRO, source_col: str = "source_file") -> DataFrame:
    """Read every raw file under ``root`` with a declared schema, tagged with its relative path."""
    df = spark.read.format(fmt).schema(schema).option("recursiveFileLookup", "true").load(root)
    return df.withColumn(source_col, relative_path(F.col("_metadata.file_path"), root))


def land_raw_events(records: DataFrame, root: str, fmt: str = AVRO, max_records: int = MAX_RECORDS_PER_FILE) -> None:
    """Land topic records under ``year=/month=/day=`` of their UTC record time.

    ``records`` is Kafka-shaped (key, value, timestamp). Records with a null
    value are skipped and no file holds more than ``max_records`` records.
    """
    landed = records.filter(F.col("value").isNotNull()).select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").cast("timestamp").alias("timestamp"),
        F.date_format("timestamp", "yyyy").alias("year"),
        F.date_format("timestamp", "MM").alias("month"),
        F.date_format("timestamp", "dd").alias("day"),
    )
    (
        # Adaptive execution splits a day that is too large for one task.
        landed.hint("rebalance", F.col("year"), F.col("month"), F.col("day"))
        .write.mode("append")
        .option("maxRecordsPerFile", max_records)
        .partitionBy("year", "month", "day")
        .format(fmt)
        .save(root)
    )


LANDED_SCHEMA = "key string, value string, timestamp timestamp, year string, month string, day string"


def read_landed(spark: SparkSession, root: str, fmt: str = AVRO) -> DataFrame:
    """Landed records with their zero-padded year, month and day folders as text."""
    return spark.read.format(fmt).schema(LANDED_SCHEMA).load(root)


def write_raw_files(spark: SparkSession, events: DataFrame, root: str, staging: str, fmt: str = AVRO, path_col: str = "avroFilePath") -> list[str]:
    """Write events as raw files named exactly by their ``path_col`` value under ``root``.

    Rows are staged one file per value, then each staged file is moved to its
    name with an atomic replacing rename, so a reader sees the old or the new
    file, never a partial one. A staging folder that already holds files
    (a failed earlier run) stops the job. Returns the written relative paths.
    """
    if fs.list_files(spark, staging):
        raise RuntimeError(f"staging folder {staging} holds leftovers of an earlier run")
    # An explicit task count keeps the writes parallel (one task per file value).
    tasks = max(spark.sparkContext.defaultParallelism * 2, 1)
    events.repartition(tasks, path_col).write.mode("overwrite").partitionBy(path_col).format(fmt).save(staging)
    # One listing job over the staged files (file contents are never read).
    staged_files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(staging).select("path")
    by_dir: dict[str, list[str]] = {}
    prefix = f"{path_col}="
    for (path,) in staged_files.collect():
        parent, name = path.rsplit("/", 1)
        folder = parent.rsplit("/", 1)[-1]
        if folder.startswith(prefix) and not name.startswith((".", "_")):
            by_dir.setdefault(folder, []).append(path)
    moves, written = [], []
    for folder, files in by_dir.items():
        name = unquote(folder[len(prefix):])
        if len(files) != 1:
            raise RuntimeError(f"expected one staged file for {name}, found {len(files)}")
        moves.append((files[0], f"{root.rstrip('/')}/{name}"))
        written.append(name)
    fs.move_on_executors(spark, moves)
    fs.remove_staging(spark, staging)
    return written


def merged_schema(schemas: Iterable[T.DataType]) -> T.DataType:
    """One schema with every field of all ``schemas``; a field with two types stops the job."""
    schemas = list(schemas)
    if all(isinstance(s, T.StructType) for s in schemas):
        fields: dict[str, list[T.DataType]] = {}
        for s in schemas:
            for f in s:
                fields.setdefault(f.name, []).append(f.dataType)
        return T.StructType([T.StructField(n, merged_schema(kinds)) for n, kinds in fields.items()])
    if all(isinstance(s, T.ArrayType) for s in schemas):
        return T.ArrayType(merged_schema(s.elementType for s in schemas))
    if any(s != schemas[0] for s in schemas):
        raise ValueError(f"raw files disagree on a field's type: {sorted({s.simpleString() for s in schemas})}")
    return schemas[0]


def schema_of_files(spark: SparkSession, paths: Sequence[str], fmt: str) -> T.StructType:
    """Every field that any of the files has. Avro readers otherwise take the fields of one file for all."""
    with ThreadPool(8) as pool:
        return merged_schema({s.json(): s for s in pool.imap_unordered(lambda p: spark.read.format(fmt).load(p).schema, paths)}.values())


def rewrite_raw_files(
    spark: SparkSession,
    root: str,
    targets: DataFrame,
    rewrite,
    staging: str,
    fmt: str = AVRO,
) -> list[str]:
    """Rewrite only the raw files listed in ``targets`` (entity_id, raw_file).

    ``rewrite(rows)`` gets the listed files' rows with ``source_file`` and a
    boolean ``_erase`` (the row's entity is listed for its file) and returns
    them rewritten. Fields that only some files have are kept. File names and per-file row counts are kept; the job
    fails, leaving originals in place, if a count would change.
    """
    names = [r[0] for r in targets.select("raw_file").distinct().collect()]
    if not names:
        return []
    paths = [f"{root.rstrip('/')}/{n}" for n in names]
    rows = spark.read.format(fmt).schema(schema_of_files(spark, paths, fmt)).load(paths).withColumn("source_file", relative_path(F.col("_metadata.file_path"), root))
    listed = targets.select(F.col("raw_file").alias("source_file"), F.col("entity_id").alias("_entity")).distinct().withColumn("_erase", F.lit(True))
    tagged = rewrite(rows, listed)
    before = rows.groupBy("source_file").count().withColumnRenamed("count", "n")
    staged = f"{staging}/rewrite"
    snapshot = f"{staging}/rewritten"
    tagged.write.mode("errorifexists").format(fmt).partitionBy("source_file").save(snapshot)
    after = spark.read.format(fmt).load(snapshot).groupBy("source_file").count().withColumnRenamed("count", "m")
    mismatch = before.join(after, "source_file", "full_outer").filter(F.coalesce(F.col("n"), F.lit(-1)) != F.coalesce(F.col("m"), F.lit(-1)))
    if not mismatch.isEmpty():
        raise RuntimeError("rewritten files would change their row counts")
    written = write_raw_files(spark, spark.read.format(fmt).load(snapshot), root, staged, fmt, path_col="source_file")
    fs.remove_staging(spark, snapshot)
    return written


def export_events_json(events: DataFrame, out: str, source_col: str = "avroFilePath") -> DataFrame:
    """Raw records as JSON lines grouped by source file; null fields stay explicit.

    Returns (source_file, json) and writes the lines under one folder per
    source file.
    """
    lines = events.select(
        F.col(source_col).alias("source_file"),
        F.to_json(F.struct(*events.columns), {"ignoreNullFields": "false"}).alias("json"),
    )
    lines.repartition("source_file").write.mode("overwrite").partitionBy("source_file").text(out)
    return lines


def union_batches(frames: Sequence[DataFrame], fields: Sequence[FieldSpec]) -> DataFrame:
    """Conform frames of drifting schemas to one declared layout and concatenate them.

    Fields a frame lacks become typed nulls; duplicates are kept.
    """
    conformed = [flatten_envelope(f, tuple(fields)) for f in frames]
    out = conformed[0]
    for other in conformed[1:]:
        out = out.unionByName(other)
    return out

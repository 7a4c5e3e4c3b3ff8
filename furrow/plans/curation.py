"""Curated tables and the warehouse load.

Each ``curate_*`` computes the conformed table, curates it, writes the
curated table to a run folder with a completion marker for the warehouse
load, and returns the written table.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import feeds
from ..functions.time import landing_day
from ..operators import curate as presets
from ..operators.curate import CurationSpec, curate
from ..operators.merge import merge_if_newer as merge_newer
from ..operators.warehouse import RowCountMismatch, audit_row, row_counts
from ..session import run_folder
from ..sources import warehouse
from ..sources.parted_table import Merge, merge_into_parts, read_parts, stage_rows
from ..specs import FeedSpec
from .common import NOW, RUN_ID, SPLIT_DAY
from .conformed import feed_raw, feed_state
from .ingest import conformed_state


def write_curated(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a curated table and its completion marker; return the written rows."""
    folder = f"{run_folder(spark, f'curated-{name}')}/{name}"
    df.write.mode("overwrite").parquet(folder)
    warehouse.marker(spark, folder)
    return spark.read.parquet(folder).select(*df.columns)


def curated(spark: SparkSession, root: str, feed: FeedSpec, spec: CurationSpec) -> DataFrame:
    return write_curated(spark, curate(feed_state(spark, root, feed), spec), spec.name)


def curate_users(spark: SparkSession, root: str) -> DataFrame:
    """Curated platform users: date floor, id renamed userId."""
    return curated(spark, root, feeds.USERS, presets.USERS)


def curate_farms(spark: SparkSession, root: str) -> DataFrame:
    """Curated farms with the fixed date floor."""
    return curated(spark, root, feeds.FARMS, presets.FARMS)


def curate_fields(spark: SparkSession, root: str) -> DataFrame:
    """Curated fields: date floor, masked or missing geometry as an empty JSON object."""
    return curated(spark, root, feeds.FIELDS, presets.FIELDS)


def curate_seasons(spark: SparkSession, root: str) -> DataFrame:
    """Curated seasons: date floor, masked or missing geometry as an empty JSON object."""
    return curated(spark, root, feeds.SEASONS, presets.SEASONS)


def curate_migrated_users(spark: SparkSession, root: str) -> DataFrame:
    """Curated imported users: date floor, consent array as JSON text."""
    return curated(spark, root, feeds.MIGRATED_USERS, presets.MIGRATED_USERS)


def curate_migrated_farms(spark: SparkSession, root: str) -> DataFrame:
    """Curated imported farms with the fixed date floor."""
    return curated(spark, root, feeds.MIGRATED_FARMS, presets.MIGRATED_FARMS)


def curate_migrated_fields(spark: SparkSession, root: str) -> DataFrame:
    """Curated imported fields with the fixed date floor."""
    return curated(spark, root, feeds.MIGRATED_FIELDS, presets.MIGRATED_FIELDS)


def curate_migrated_seasons(spark: SparkSession, root: str) -> DataFrame:
    """Curated imported seasons: date floor, yield details as JSON text."""
    return curated(spark, root, feeds.MIGRATED_SEASONS, presets.MIGRATED_SEASONS)


def curate_vegetation_index(spark: SparkSession, root: str) -> DataFrame:
    """Curated vegetation-index results with the image reference as valid JSON text."""
    return curated(spark, root, feeds.VEGETATION_INDEX, presets.VEGETATION_INDEX)


def curate_soil_results(spark: SparkSession, root: str) -> DataFrame:
    """Curated soil results with both result texts as valid JSON text."""
    return curated(spark, root, feeds.SOIL_RESULTS, presets.SOIL_RESULTS)


# Warehouse load ---------------------------------------------------------------


def _split_curated_fields(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    raw = feed_raw(spark, root, feeds.FIELDS)
    before = landing_day(F.col("avroFilePath")) < F.lit(SPLIT_DAY)
    target = curate(conformed_state(raw.filter(before), feeds.FIELDS), presets.FIELDS)
    staged = curate(conformed_state(raw.filter(~before), feeds.FIELDS), presets.FIELDS)
    return target, staged


def load_to_warehouse(
    spark: SparkSession,
    source: DataFrame,
    target: str,
    key: str,
    folder: str,
    run_id: str,
    load_time: dt.datetime,
    staged_wins_ties: bool = False,
    audit_folder: str | None = None,
) -> tuple[int, Merge]:
    """Stage rows, stop if any are missing, merge them into the warehouse table at ``target`` and append an audit row.

    A staged row replaces a stored one if it is newer, at equal times only with ``staged_wins_ties``. Returns the number of staged rows and
    what the merge changed.
    """
    staged, source_count = stage_rows(source, f"{folder}/staging/{uuid.uuid4().hex[:12]}")
    return load_staged(spark, staged, source_count, target, key, run_id, load_time, audit_folder or f"{folder}/audit", staged_wins_ties)


def load_staged(
    spark: SparkSession,
    staged: DataFrame,
    source_count: int,
    target: str,
    key: str,
    run_id: str,
    load_time: dt.datetime,
    audit_folder: str,
    staged_wins_ties: bool = False,
    distinct_keys: bool = False,
) -> tuple[int, Merge]:
    """Load rows that are already written, as :func:`load_to_warehouse` does; ``source_count`` is how many there should be.

    ``distinct_keys`` says that no key has two staged rows.
    """
    staged_count = staged.count()
    if staged_count != source_count:
        raise RowCountMismatch(f"staged {staged_count} rows, source has {source_count}")
    merged = merge_into_parts(spark, staged, target, key, "dateTimeOccurred", staged_wins_ties, distinct_keys=distinct_keys)
    audit = audit_row(spark, target.rstrip("/").rsplit("/", 1)[-1], staged_count, merged.rows, load_time, run_id)
    warehouse.append_rows(audit, audit_folder)
    return staged_count, merged


def _load_fields(spark: SparkSession, root: str) -> str:
    """Load the fields landed before the split day, then the later ones; return the folder of the run."""
    folder = run_folder(spark, "warehouse")
    target, staged = _split_curated_fields(spark, root)
    merge_into_parts(spark, stage_rows(target, f"{folder}/staging/initial")[0], f"{folder}/warehouse/fields", "fieldId", "dateTimeOccurred")
    load_to_warehouse(spark, staged, f"{folder}/warehouse/fields", "fieldId", folder, RUN_ID, NOW)
    return folder


def load_fields_to_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse field table after merging staged curated fields (newer wins, target keeps ties)."""
    return read_parts(spark, f"{_load_fields(spark, root)}/warehouse/fields")


def audit_load(spark: SparkSession, root: str) -> DataFrame:
    """The audit row appended by the field load."""
    return spark.read.parquet(f"{_load_fields(spark, root)}/audit").select("table_name", "source_count", "target_count", "load_time", "run_id")


def check_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Source and staged row counts of curated fields, checked before a merge."""
    source = curate(feed_state(spark, root, feeds.FIELDS), presets.FIELDS)
    staged_path = f"{run_folder(spark, 'staging')}/fields"
    source.write.mode("overwrite").parquet(staged_path)
    return row_counts(source, spark.read.parquet(staged_path))


def merge_if_newer(spark: SparkSession, root: str) -> DataFrame:
    """Farm state before 2024 merged with later-landing state: strictly newer wins."""
    raw = feed_raw(spark, root, feeds.FARMS)
    before = landing_day(F.col("avroFilePath")) < F.lit(SPLIT_DAY)
    target = conformed_state(raw.filter(before), feeds.FARMS)
    staged = conformed_state(raw.filter(~before), feeds.FARMS)
    return merge_newer(target, staged, "farmId", "dateTimeOccurred")

"""Keyed tables cut into parts by a hash of the key, so that a merge rewrites only the parts it changes.

Every merge writes its parts to new folders and then replaces one small file that lists the current folder of
each part. A reader sees the table before or after a merge, never half of it, and folders that a reader has opened are
never changed. One writer per table at a time.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.merge import latest_per_key
from . import fs

CURRENT = "_current.json"
#: Rows that a part of a new table is meant to hold; a table that has outgrown this by ``OUTGROWN`` is cut anew.
ROWS_PER_PART = 1_000_000
OUTGROWN = 4


@dataclass(frozen=True)
class Merge:
    """What a merge changed, and the rows that the table holds after it."""

    inserted: int
    replaced: int
    rows: int


@dataclass(frozen=True)
class _Parts:
    """The current parts of a table: how many it is cut into, and the load and rows of each that isn't empty."""

    count: int
    schema: dict
    loads: dict[str, list]

    @property
    def rows(self) -> int:
        return sum(rows for _, rows in self.loads.values())


def _current(spark: SparkSession, root: str) -> _Parts | None:
    path = f"{root}/{CURRENT}"
    return _Parts(**json.loads(fs.read_text(spark, path))) if fs.exists(spark, path) else None


def _publish(spark: SparkSession, root: str, parts: _Parts) -> None:
    draft = f"{root}/_draft-{uuid.uuid4().hex[:12]}.json"
    fs.write_text(spark, draft, json.dumps(vars(parts)))
    fs.replace(spark, draft, f"{root}/{CURRENT}")


def _read(spark: SparkSession, root: str, parts: _Parts, numbers: Iterable | None = None) -> DataFrame:
    schema = T.StructType.fromJson(parts.schema)
    wanted = parts.loads if numbers is None else {str(n) for n in numbers} & parts.loads.keys()
    folders = [f"{root}/load={parts.loads[n][0]}/part={n}" for n in sorted(wanted)]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(*folders).select(*schema.names)


def read_parts(spark: SparkSession, root: str) -> DataFrame:
    """The table as of now; later merges don't change what this reads."""
    parts = _current(spark, root)
    if parts is None:
        raise FileNotFoundError(f"no table at {root}")
    return _read(spark, root, parts)


def stage_rows(source: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Write rows to ``path``; return them as read back and how many ``source`` gave, counted as they were written."""
    seen = Observation()
    source.observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(path)
    return source.sparkSession.read.schema(source.schema).parquet(path), seen.get.get("rows", 0)


def _part(key: str, count: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(count))


def _write_load(spark: SparkSession, rows: DataFrame, root: str, load: str, key: str, count: int) -> dict[str, list]:
    """Write rows as parts of a new load; return the load and number of rows of each part."""
    path = f"{root}/load={load}"
    # Adaptive execution lets several tasks write a large part and one task many small ones.
    rows.withColumn("part", _part(key, count)).hint("rebalance", F.col("part")).write.partitionBy("part").parquet(path)
    return {str(n): [load, size] for n, size in spark.read.parquet(path).groupBy("part").count().collect()}


def merge_into_parts(
    spark: SparkSession, staged: DataFrame, root: str, key: str, order: str | Sequence[str], staged_wins_ties: bool = False, rows_per_part: int = ROWS_PER_PART,
    distinct_keys: bool = False,
) -> Merge:
    """Insert new keys, and replace stored rows by staged ones with a later ``order``, whole rows at a time.

    ``order`` names one column or several, compared in turn; a null is the oldest. At equal orders the stored row stays unless ``staged_wins_ties``. Of several staged rows of one key the
    latest counts; ``distinct_keys`` says that there is only one, which saves a sort of all staged rows. The first merge creates the table.
    Without a change nothing is written. ``staged`` is read several times, so it should be a written table.
    """
    parts, load = _current(spark, root), uuid.uuid4().hex[:12]
    if parts is None:
        parts = _Parts(max(1, math.ceil(staged.count() / rows_per_part)), staged.schema.jsonValue(), {})
        _publish(spark, root, parts)
    columns = T.StructType.fromJson(parts.schema).names
    order = [order] if isinstance(order, str) else list(order)
    rows = staged.select(*columns)
    if not distinct_keys:
        rows = latest_per_key(rows, key, [F.col(c) for c in order])
    touched = [r[0] for r in staged.select(_part(key, parts.count)).distinct().collect()]
    if not touched:
        return Merge(0, 0, parts.rows)
    if not parts.loads:  # all rows are new
        parts = _Parts(parts.count, parts.schema, _write_load(spark, rows, root, load, key, parts.count))
        _publish(spark, root, parts)
        return Merge(parts.rows, 0, parts.rows)
    stored = _read(spark, root, parts, touched).select(F.col(key).alias("_key"), F.struct(*order).alias("_stored"))
    staged_order, stored_order = F.struct(*order), F.col("_stored")  # structs put a null first
    later = staged_order >= stored_order if staged_wins_ties else staged_order > stored_order
    decided = rows.join(stored, F.col(key) == F.col("_key"), "left").filter(stored_order.isNull() | later)
    changes_path = f"{root}/_changes-{load}"
    changes, _ = stage_rows(decided.select(*columns, stored_order.isNull().alias("_new")), changes_path)
    tally = changes.groupBy(_part(key, parts.count)).agg(F.count_if("_new"), F.count_if(~F.col("_new"))).collect()
    inserted, replaced = sum(r[1] for r in tally), sum(r[2] for r in tally)
    if tally:
        total = parts.rows + inserted
        outgrown = total > OUTGROWN * rows_per_part * parts.count
        changed = None if outgrown else [r[0] for r in tally]
        kept = _read(spark, root, parts, changed).join(changes.select(key), key, "left_anti").select(*columns)
        count = math.ceil(total / rows_per_part) if outgrown else parts.count
        written = _write_load(spark, kept.unionByName(changes.select(*columns)), root, load, key, count)
        parts = _Parts(count, parts.schema, ({} if outgrown else parts.loads) | written)
        _publish(spark, root, parts)
    fs.remove_staging(spark, changes_path)
    return Merge(inserted, replaced, parts.rows)

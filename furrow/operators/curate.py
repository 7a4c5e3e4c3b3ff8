"""Curation: conformed tables to warehouse-ready curated tables.

A curation is a projection: an optional inclusive date floor (or look-back
window) on the partition column, renames, dropped bookkeeping columns and
per-column cleaning steps. The date filter is on the partition column, so
reading a conformed table from storage prunes whole partitions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.json import default_masked_json, ensure_json_text, nested_json_text

DROPPED = ("avroFilePath", "is_deleted")


def lookback_filter(df: DataFrame, as_of: str, days: int, floor: str, col: str = "created_at") -> DataFrame:
    """Keep rows dated on or after ``as_of - days``; the fixed floor when ``days <= 0``."""
    if days > 0:
        start = (dt.date.fromisoformat(as_of) - dt.timedelta(days=days)).isoformat()
    else:
        start = floor
    return df.filter(F.col(col).isNotNull() & (F.col(col) >= F.lit(start)))


@dataclass(frozen=True)
class CurationSpec:
    """How one conformed table is curated."""

    name: str
    floor: str | None = "2022-09-05"
    renames: tuple[tuple[str, str], ...] = ()
    masked_json: tuple[str, ...] = ()
    nested_json: tuple[str, ...] = ()
    ensure_json: tuple[str, ...] = ()
    drop: tuple[str, ...] = DROPPED
    extra: tuple[tuple[str, Callable[[], Column]], ...] = field(default=())


def curate(df: DataFrame, spec: CurationSpec) -> DataFrame:
    """Apply a curation: date floor, cleaning steps, dropped columns, renames."""
    if spec.floor is not None:
        df = df.filter(F.col("created_at").isNotNull() & (F.col("created_at") >= F.lit(spec.floor)))
    renames = dict(spec.renames)
    cols = []
    for c in df.columns:
        if c in spec.drop:
            continue
        col = F.col(c)
        if c in spec.masked_json:
            col = default_masked_json(col)
        if c in spec.nested_json:
            col = nested_json_text(col)
        if c in spec.ensure_json:
            col = ensure_json_text(col)
        cols.append(col.alias(renames.get(c, c)))
    return df.select(*cols)


USERS = CurationSpec("users", renames=(("id", "userId"),))
FARMS = CurationSpec("farms")
FIELDS = CurationSpec("fields", masked_json=("feature",))
SEASONS = CurationSpec("seasons", masked_json=("feature",))
MIGRATED_USERS = CurationSpec("migrated_users", nested_json=("otherConsent",))
MIGRATED_FARMS = CurationSpec("migrated_farms")
MIGRATED_FIELDS = CurationSpec("migrated_fields")
MIGRATED_SEASONS = CurationSpec("migrated_seasons", nested_json=("expectedYieldDetails",))
MIGRATED_MAPS = CurationSpec("migrated_maps")
VEGETATION_INDEX = CurationSpec("vegetation_index", floor=None, ensure_json=("imageUrl",))
SOIL_RESULTS = CurationSpec("soil_results", floor=None, ensure_json=("soilResults", "recommendation"))

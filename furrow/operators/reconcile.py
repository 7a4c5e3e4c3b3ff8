"""Survivorship across overlapping account sources.

Instead of full outer joins, the sources are stacked (``unionByName``) and
reduced per id in one aggregate: each source contributes at most one row per
id, so ``first(..., ignorenulls)`` per source gathers the legacy, current and
profile rows of an id side by side after a single shuffle, with map-side
partial aggregation. The winner and per-column rules are then plain column
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import text_boolean
from .merge import latest_per_key

OUTPUT = (
    "id", "source", "created", "updated", "user_email", "name", "phone", "archived", "archived_at", "role",
    "country_code", "farms_mapped", "marketing_consent",
)


def _legacy_layout(legacy: DataFrame) -> DataFrame:
    return legacy.select(
        "id", F.lit("legacy").alias("source"), "created", "updated", "user_email", "name", "phone", "archived",
        "archived_at", "role", "country_code", "farms_mapped", "marketing_consent",
    )


def _current_layout(current: DataFrame) -> DataFrame:
    return current.select(
        "id", F.lit("current").alias("source"), F.col("created_timestamp").alias("created"),
        F.col("updated_timestamp").alias("updated"), "user_email", "name", "phone", "archived", "archived_at", "role",
        "country_code", "farms_mapped", "marketing_consent",
    )


def reconcile_two_sources(legacy: DataFrame, current: DataFrame) -> DataFrame:
    """One row per id: legacy's row if only there or strictly newer, else current's.

    A null update time is older than any time; ties (two nulls included) go to
    current. Expressed as latest-per-key over (update time, source rank).
    """
    rows = _legacy_layout(legacy).withColumn("_rank", F.lit(0)).unionByName(
        _current_layout(current).withColumn("_rank", F.lit(1))
    )
    return latest_per_key(rows, "id", [F.col("updated"), F.col("_rank")]).select(*OUTPUT)


def _gt(a: Column, b: Column) -> Column:
    """``a > b`` with any null comparison false."""
    return F.coalesce(a > b, F.lit(False))


def reconcile_three_sources(legacy: DataFrame, current: DataFrame, profiles: DataFrame) -> DataFrame:
    """Two-source winner plus per-column survivorship from the profile source.

    Ids found only in profiles are not output. Flags are booleans; text flags
    read ``true`` / ``false`` in any case, other text is null.
    """
    legacy_cols = ["created", "updated", "user_email", "name", "phone", "archived", "archived_at", "role", "country_code", "farms_mapped", "marketing_consent"]
    current_cols = ["created_timestamp", "updated_timestamp", "user_email", "name", "phone", "archived", "archived_at", "role", "country_code", "farms_mapped", "marketing_consent"]
    profile_cols = ["created_at", "updated_at", "deleted_at", "role", "country_code", "farms_mapped", "marketing_consent"]
    L = legacy.select("id", F.struct(*legacy_cols).alias("L"), F.lit(None).cast(current.select(F.struct(*current_cols)).schema[0].dataType).alias("N"), F.lit(None).cast(profiles.select(F.struct(*profile_cols)).schema[0].dataType).alias("P"))
    N = current.select("id", F.lit(None).cast(L.schema["L"].dataType).alias("L"), F.struct(*current_cols).alias("N"), F.lit(None).cast(L.schema["P"].dataType).alias("P"))
    P = profiles.select("id", F.lit(None).cast(L.schema["L"].dataType).alias("L"), F.lit(None).cast(L.schema["N"].dataType).alias("N"), F.struct(*profile_cols).alias("P"))
    side = L.unionByName(N).unionByName(P).groupBy("id").agg(
        F.first("L", ignorenulls=True).alias("L"), F.first("N", ignorenulls=True).alias("N"), F.first("P", ignorenulls=True).alias("P")
    ).filter(F.col("L").isNotNull() | F.col("N").isNotNull())

    l, n, p = F.col("L.updated"), F.col("N.updated_timestamp"), F.col("P.updated_at")
    legacy_wins = F.col("N").isNull() | (l.isNotNull() & (n.isNull() | _gt(l, n)))
    profile_newer_than_n = n.isNull() | _gt(p, n)
    p_gt_n = _gt(p, n)

    def flag(c: Column) -> Column:
        return text_boolean(c.cast("string"))

    legacy_role = (
        F.when((n.isNull() & p.isNull()) | _gt(l, F.greatest(n, p)), F.col("L.role"))
        .when(profile_newer_than_n, F.col("P.role"))
        .otherwise(F.col("N.role"))
    )
    current_role = (
        F.when((l.isNull() & p.isNull()) | _gt(n, F.greatest(l, p)), F.col("N.role"))
        .when(l.isNull() | _gt(p, l), F.col("P.role"))
        .otherwise(F.col("L.role"))
    )

    def pick(legacy_value: Column, current_value: Column) -> Column:
        return F.when(legacy_wins, legacy_value).otherwise(current_value)

    return side.select(
        "id",
        pick(F.lit("legacy"), F.lit("current")).alias("source"),
        pick(F.col("L.created"), F.when(p_gt_n, F.col("P.created_at")).otherwise(F.col("N.created_timestamp"))).alias("created"),
        pick(l, F.when(p_gt_n, p).otherwise(n)).alias("updated"),
        pick(F.col("L.user_email"), F.col("N.user_email")).alias("user_email"),
        pick(F.col("L.name"), F.col("N.name")).alias("name"),
        pick(F.col("L.phone"), F.col("N.phone")).alias("phone"),
        pick(F.col("L.archived"), F.when(p_gt_n, F.col("P.deleted_at").isNotNull()).otherwise(F.col("N.archived"))).alias("archived"),
        pick(F.col("L.archived_at"), F.when(p_gt_n, F.col("P.deleted_at")).otherwise(F.col("N.archived_at"))).alias("archived_at"),
        pick(legacy_role, current_role).alias("role"),
        pick(
            F.when(profile_newer_than_n, F.col("P.country_code")).otherwise(F.col("N.country_code")),
            F.when(p_gt_n, F.col("P.country_code")).otherwise(F.col("N.country_code")),
        ).alias("country_code"),
        *[
            pick(
                F.when(profile_newer_than_n, flag(F.col(f"P.{c}"))).otherwise(flag(F.col(f"N.{c}"))),
                F.when(p_gt_n, flag(F.col(f"P.{c}"))).otherwise(flag(F.col(f"N.{c}"))),
            ).alias(c)
            for c in ("farms_mapped", "marketing_consent")
        ],
    )


def typed_view(df: DataFrame, columns: list[tuple[str, str, str]], constants: dict[str, str] | None = None) -> DataFrame:
    """Landing columns under warehouse names and types, plus constant columns.

    ``columns`` holds (source column, target name, target type); the type
    ``flag`` reads text flags as booleans.
    """
    cols = []
    for src, name, dtype in columns:
        c = F.col(src)
        cols.append((text_boolean(c) if dtype == "flag" else c.cast(dtype)).alias(name))
    for name, value in (constants or {}).items():
        cols.append(F.lit(value).alias(name))
    return df.select(*cols)

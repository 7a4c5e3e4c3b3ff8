"""Per-key ordering without funnelling a hot key into one task.

A plain window ``partitionBy(key)`` sends every row of a key to one task; a
key with a third of the rows would stall the job. These helpers split each
key into buckets that follow the sort order (an event day, a key prefix),
run the window inside each (key, bucket), and carry across bucket borders
with a small per-(key, bucket) summary table. The result equals the plain
per-key window, while no task holds more than one bucket of a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"


def _join_buckets(rows: DataFrame, summary: DataFrame, keys: list[str]) -> DataFrame:
    """Join rows to their (key, bucket) summary; a null bucket matches a null bucket."""
    other = summary.select(*[F.col(k).alias(f"_s_{k}") for k in keys], F.col(BUCKET).alias("_s_bucket"),
                           *[F.col(c) for c in summary.columns if c not in keys and c != BUCKET])
    cond = F.col(BUCKET).eqNullSafe(F.col("_s_bucket"))
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_s_{k}"))
    joined = rows.join(other, cond, "inner")
    return joined.drop(*[f"_s_{k}" for k in keys], "_s_bucket")


def bucketed_row_number(df: DataFrame, keys: Sequence[str], order: Sequence[Column], bucket: Column, name: str = "row_number") -> DataFrame:
    """``row_number() over (partition by keys order by order)``, computed per bucket.

    ``bucket`` must not decrease along ``order`` within a key (nulls first).
    """
    keys = list(keys)
    with_bucket = df.withColumn(BUCKET, bucket)
    inside = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    ranked = with_bucket.withColumn("_rn_in", F.row_number().over(inside))
    sizes = ranked.groupBy(*keys, BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy(F.col(BUCKET).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    joined = _join_buckets(ranked, offsets, keys)
    return joined.withColumn(name, (F.col("_before") + F.col("_rn_in")).cast("int")).drop("_before", "_rn_in", BUCKET)


def bucketed_next(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    bucket: Column,
    value: str,
    name: str = "next_value",
    last_flag: str = "is_last",
) -> DataFrame:
    """``lead(value)`` per key along ``order`` and whether a row is the key's last.

    Inside a bucket the next row is found by a window; the last row of a
    bucket takes the first row of the key's next non-empty bucket.
    """
    keys = list(keys)
    with_bucket = df.withColumn(BUCKET, bucket)
    inside = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    nxt = with_bucket.withColumn("_next_in", F.lead(F.struct(F.col(value).alias("v")), 1).over(inside))
    order_struct = F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)], F.col(value).alias("v"))
    firsts = with_bucket.groupBy(*keys, BUCKET).agg(F.min(order_struct).alias("_first"))
    following = Window.partitionBy(*keys).orderBy(F.col(BUCKET).asc_nulls_first())
    firsts = firsts.withColumn("_next_bucket", F.lead(F.struct(F.col("_first.v").alias("v")), 1).over(following)).drop("_first")
    joined = _join_buckets(nxt, firsts, keys)
    successor = F.coalesce(F.col("_next_in"), F.col("_next_bucket"))
    return (
        joined.withColumn(name, successor.getField("v"))
        .withColumn(last_flag, successor.isNull())
        .drop("_next_in", "_next_bucket", BUCKET)
    )

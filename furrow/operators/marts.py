"""Reporting marts over the conformed tables: history, activity, duplicates, area."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.json import MASK
from .envelope import OP_DELETE
from .ordering import bucketed_next, bucketed_row_number


def history_versions(conformed: DataFrame, key: str, keep: Sequence[str]) -> DataFrame:
    """Every version of each key with its validity interval.

    Versions are the accepted events (repeats once) ordered per key by event
    time (null first), then delete before upsert, then event id. valid_to is
    the next version's event time; the last version is current. The ordering
    runs per (key, event day), so a hot key is spread over its days.
    """
    rows = conformed.dropDuplicates(["avroFilePath", "eventId"])
    delete_first = F.when(F.col("operation") == F.lit(OP_DELETE), F.lit(0)).otherwise(F.lit(1))
    rows = rows.withColumn("_del", delete_first)
    order = [F.col("dateTimeOccurred"), F.col("_del"), F.col("eventId")]
    versions = bucketed_next(rows, [key], order, F.col("created_at"), "dateTimeOccurred", name="valid_to", last_flag="is_current")
    return versions.select(
        key,
        "eventId",
        "eventType",
        F.col("dateTimeOccurred").alias("valid_from"),
        "valid_to",
        "is_current",
        (F.col("operation") == F.lit(OP_DELETE)).alias("is_deleted"),
        *keep,
    )


def daily_activity(events: DataFrame) -> DataFrame:
    """Events per (userId, UTC day, event type); input rows: userId, event_time, eventType."""
    return events.groupBy("userId", F.to_date("event_time").alias("activity_date"), "eventType").agg(
        F.count(F.lit(1)).alias("events")
    )


def recency_flags(events: DataFrame, as_of: dt.date, months: Sequence[int] = (12, 36)) -> DataFrame:
    """Last activity per user and whether it lies within each month window of ``as_of``."""
    last = events.groupBy("userId").agg(F.max("event_time").alias("last_activity"))
    cols = [F.col("userId"), F.col("last_activity")]
    for m in months:
        start = F.to_timestamp(F.add_months(F.lit(as_of), -m))
        cols.append((F.col("last_activity") >= start).alias(f"active_{m}m"))
    return last.select(*cols)


def duplicate_geometry_flags(state: DataFrame, key: str = "fieldId", geometry: str = "feature") -> DataFrame:
    """Flag live rows whose geometry text is identical to another live row's.

    The rank within a hash runs per (hash, first two characters of the key),
    which follows the key's binary order, so one very common geometry does
    not end up in a single task.
    """
    g = F.col(geometry)
    live = state.filter(~F.col("is_deleted") & g.isNotNull() & (g != "") & (g != F.lit(MASK)))
    hashed = live.select(key, F.md5(F.encode(g, "UTF-8")).alias("geometry_hash"))
    sizes = hashed.groupBy("geometry_hash").agg(F.count(F.lit(1)).alias("_copies"))
    ranked = bucketed_row_number(
        hashed, ["geometry_hash"], [F.col(key)], F.substring(F.col(key), 1, 2), name="duplicate_rank"
    )
    return ranked.join(sizes, "geometry_hash").select(
        key, "geometry_hash", (F.col("_copies") > 1).alias("is_duplicate"), "duplicate_rank"
    )


def area_movement(versions: DataFrame, key: str, area: str, group: str) -> DataFrame:
    """Total area and new and churned area between consecutive monthly snapshots per group.

    ``versions`` has valid_from, valid_to and is_deleted (see
    :func:`history_versions`) plus the area and group columns. Snapshots are
    the month starts after the first event up to the month start after the
    last. A field counts in a snapshot when the version valid at that instant
    is not a tombstone. New area: present now, absent at the previous
    snapshot. Churned area: present at the previous snapshot, absent now.
    Each version explodes into the few snapshots it covers, so there is no
    range join; the per-field window holds at most one row per snapshot.
    """
    live = versions.filter(~F.col("is_deleted") & F.col("valid_from").isNotNull())
    span = versions.agg(F.min("valid_from").alias("lo"), F.max("valid_from").alias("hi")).first()
    if span["lo"] is None:
        return versions.sparkSession.createDataFrame(
            [], "snapshot timestamp, grp string, fields bigint, total_area double, new_area double, churned_area double"
        )
    tick = F.expr("INTERVAL 1 MICROSECOND")
    month = F.expr("INTERVAL 1 MONTH")
    lo = F.date_trunc("month", F.lit(span["lo"]) - tick) + month
    hi = F.date_trunc("month", F.lit(span["hi"])) + month
    first = F.greatest(F.date_trunc("month", F.col("valid_from") - tick) + month, lo)
    last = F.least(F.coalesce(F.date_trunc("month", F.col("valid_to") - tick), hi), hi)
    covered = live.filter(first <= last).select(
        key,
        F.col(group).alias("grp"),
        F.coalesce(F.col(area), F.lit(0.0)).alias("area"),
        F.explode(F.sequence(first, last, month)).alias("snapshot"),
    )
    per_field = Window.partitionBy(key).orderBy("snapshot")
    tagged = covered.withColumn("_prev", F.lag("snapshot").over(per_field)).withColumn(
        "_next", F.lead("snapshot").over(per_field)
    )
    after = F.col("snapshot") + month
    is_new = (F.col("snapshot") > lo) & (F.col("_prev").isNull() | (F.col("_prev") + month != F.col("snapshot")))
    now = tagged.groupBy("snapshot", "grp").agg(
        F.count(F.lit(1)).alias("fields"),
        F.sum("area").alias("total_area"),
        F.sum(F.when(is_new, F.col("area")).otherwise(F.lit(0.0))).alias("new_area"),
    )
    gone = (after <= hi) & (F.col("_next").isNull() | (F.col("_next") != after))
    churn = tagged.filter(gone).groupBy(after.alias("snapshot"), "grp").agg(F.sum("area").alias("churned_area"))
    out = now.join(churn, ["snapshot", "grp"], "full_outer")
    return out.select(
        "snapshot",
        "grp",
        F.coalesce(F.col("fields"), F.lit(0)).cast("bigint").alias("fields"),
        F.coalesce(F.col("total_area"), F.lit(0.0)).alias("total_area"),
        F.coalesce(F.col("new_area"), F.lit(0.0)).alias("new_area"),
        F.coalesce(F.col("churned_area"), F.lit(0.0)).alias("churned_area"),
    )


def kpi_long(df: DataFrame, ids: Sequence[str], kpis: dict[str, Column]) -> DataFrame:
    """Unpivot KPI columns into (ids..., kpi, value) rows; missing values are left out."""
    wide = df.select(*ids, *[c.cast("double").alias(n) for n, c in kpis.items()])
    long = wide.unpivot(list(ids), list(kpis), "kpi", "value")
    return long.filter(F.col("value").isNotNull())


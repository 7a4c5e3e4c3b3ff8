"""Keyed merges: latest row per key, upserts, tombstones and newer-wins loads.

Latest-per-key is a ``groupBy(key).agg(max(struct(order..., row)))``. The
aggregate is split into a partial (map-side) and a final step, so every map
task sends at most one row per key to the shuffle: a key holding a third of
all rows costs no more network than any other key, and nothing is collected
into one group. Structs compare field by field with nulls lowest, which is
exactly "a null ordering value is oldest".
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..specs import FeedSpec
from .envelope import OP_DELETE

RANK = "_merge_rank"


def latest_per_key(df: DataFrame, keys: str | Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep, per key, the row with the greatest ``order`` (compared left to right).

    Remaining ties are broken by the whole row, so the result is deterministic.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    packed = F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)], row.alias("row"))
    return df.groupBy(*keys).agg(F.max(packed).alias("w")).select("w.row.*")


def is_delete(op_col: str = "operation") -> Column:
    return (F.col(op_col) == F.lit(OP_DELETE)).cast("int")


def to_state(rows: DataFrame, feed: FeedSpec, extra: Sequence[str] = ()) -> DataFrame:
    """Project conformed rows to the feed's table layout, followed by the ``extra`` columns.

    ``is_deleted`` marks delete rows, whose personal-data columns are nulled;
    every other value comes from the event itself.
    """
    deleted = F.col("operation") == F.lit(OP_DELETE)
    cols = []
    for c in feed.output_columns:
        if c == "is_deleted":
            cols.append(deleted.alias("is_deleted"))
        elif c in feed.pii_columns:
            cols.append(F.when(~deleted, F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return rows.select(*cols, *extra)


def reduce_changes(conformed: DataFrame, feed: FeedSpec, by_file: bool = False, batch: str | None = None) -> DataFrame:
    """Latest event per key within one batch: event time, then delete before
    upsert, then greater event id (``by_file`` puts the raw file name before
    the delete rule, which makes the result independent of how files are
    batched). Returns the feed's table layout. Where a column ``batch`` tells
    several batches apart, each is reduced on its own and the column stays.
    """
    batches = [batch] if batch else []
    order = [F.col("dateTimeOccurred")]
    if by_file:
        order.append(F.col("avroFilePath"))
    order += [is_delete(), F.col("eventId")]
    return to_state(latest_per_key(conformed, [feed.key, *batches], order), feed, batches)


def upsert(state: DataFrame, changes: DataFrame, key: str, ts: str = "dateTimeOccurred") -> DataFrame:
    """Whole rows replaced unless the stored row is strictly newer; incoming wins ties.

    ``changes`` must hold at most one row per key. A null time is oldest.
    """
    both = state.withColumn(RANK, F.lit(0)).unionByName(changes.withColumn(RANK, F.lit(1)))
    return latest_per_key(both, key, [F.col(ts), F.col(RANK)]).drop(RANK)


def tombstones(deletes: DataFrame, feed: FeedSpec) -> DataFrame:
    """Delete events as tombstones: the event's values with personal data null."""
    return to_state(deletes.withColumn("operation", F.lit(OP_DELETE)), feed)


def soft_delete(state: DataFrame, deletes: DataFrame, feed: FeedSpec) -> DataFrame:
    """Apply conformed delete events as tombstones; ties go to the delete.

    Deletes are reduced per key to the latest (then greater event id). Keys
    only deleted get a tombstone too.
    """
    latest = latest_per_key(deletes, feed.key, [F.col("dateTimeOccurred"), F.col("eventId")])
    return upsert(state, tombstones(latest, feed), feed.key)


def hard_delete(state: DataFrame, deleted_keys: DataFrame, key: str) -> DataFrame:
    """Remove every key that has a delete, outright (a left anti join)."""
    return state.join(deleted_keys.select(key).distinct(), on=key, how="left_anti")


def apply_cdc(state: DataFrame | None, conformed: DataFrame, feed: FeedSpec) -> DataFrame:
    """New state after one batch: per key, latest event time; then the batch over
    the stored row; then delete over upsert; then greater event id."""
    batch = reduce_changes(conformed, feed)
    if state is None:
        return batch
    return upsert(state, batch, feed.key)


def merge_if_newer(target: DataFrame, staged: DataFrame, key: str, ts: str, tiebreak: str | None = None) -> DataFrame:
    """Insert new keys and replace a row only when the staged one is strictly newer.

    The target keeps ties, and a null time is older than any time (two nulls
    keep the target). Of several staged rows with one key the latest counts.
    ``target`` holds one row per key. One aggregation does it all.
    """
    both = target.withColumn(RANK, F.lit(1)).unionByName(staged.select(*target.columns).withColumn(RANK, F.lit(0)))
    order = [F.col(ts), F.col(RANK)] + ([F.col(tiebreak)] if tiebreak else [])
    return latest_per_key(both, key, order).drop(RANK)

"""A feed's history by commit, with its state stored at intervals.

A commit is one landing day, numbered ``yyyyMMdd``. ``changes/`` holds every accepted event in the layout of
the feed's table, in one folder per landing month and in order of the commits inside. ``states/`` holds the latest row of each
key as it stood at the end of some months. A read of an earlier state starts from the nearest stored one and
adds the commits in between, so its cost depends on the interval and not on the age of the table.

The latest row is a maximum, so it doesn't matter how events are split over states and
commits, or whether an event is stored twice. One writer per history is assumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import batch_id as commit_of
from ..operators.merge import latest_per_key, to_state
from ..specs import FeedSpec
from . import fs
from .keyed_table import for_partitioned_write

#: A state is stored after each such number of months.
STATE_MONTHS = 6


def _latest(rows: DataFrame, feed: FeedSpec) -> DataFrame:
    """The winning event of each key: later time, then a delete, then the greater event id."""
    return latest_per_key(rows, feed.key, [F.col("dateTimeOccurred"), F.col("is_deleted"), F.col("eventId")])


def _stored_states(spark: SparkSession, path: str) -> list[int]:
    """Commits up to which complete states are stored, oldest first."""
    found = [d for d in fs.list_dirs(spark, f"{path}/states") if fs.exists(spark, f"{path}/states/{d}/_SUCCESS")]
    return sorted(int(d.removeprefix("until=")) for d in found)


def read_commits(spark: SparkSession, path: str, after: int, until: int) -> DataFrame:
    """Every event committed in ``(after, until]``; only the folders of those months are read."""
    rows = spark.read.parquet(f"{path}/changes")
    months = F.col("commit_month").between(after // 100, until // 100)
    return rows.filter(months & (F.col("batch_id") > after) & (F.col("batch_id") <= until)).drop("commit_month")


def read_as_of(spark: SparkSession, path: str, feed: FeedSpec, commit: int) -> DataFrame:
    """The feed's table as it stood after ``commit``, with the commit of each winning row as ``batch_id``."""
    return _state(spark, path, feed, commit, [s for s in _stored_states(spark, path) if s <= commit])


def _state(spark: SparkSession, path: str, feed: FeedSpec, commit: int, stored: list[int]) -> DataFrame:
    """The state after ``commit``, built on the last of the ``stored`` ones."""
    if not stored:
        return _latest(read_commits(spark, path, 0, commit), feed)
    older = spark.read.parquet(f"{path}/states/until={stored[-1]}")
    return _latest(older.unionByName(read_commits(spark, path, stored[-1], commit)), feed)


def read_changes(spark: SparkSession, path: str, feed: FeedSpec, begin: int, end: int) -> DataFrame:
    """Rows of the state after ``end`` that were committed in ``(begin, end]``."""
    return read_as_of(spark, path, feed, end).filter(F.col("batch_id") > begin)


def append_commits(conformed: DataFrame, feed: FeedSpec, path: str, state_months: int = STATE_MONTHS) -> None:
    """Add classified events to the history and bring the stored states up to date.

    Events whose file path names no landing day belong to no commit and are left out. Commits older than a
    stored state are allowed: that state and the later ones are computed again. If a run breaks off, run it again.
    """
    spark = conformed.sparkSession
    rows = to_state(conformed, feed).withColumn("batch_id", commit_of("avroFilePath")).filter("batch_id is not null")
    placed = rows.withColumn("commit_month", F.floor(F.col("batch_id") / 100).cast("int"))
    for_partitioned_write(placed, "batch_id").write.mode("append").partitionBy("commit_month").parquet(f"{path}/changes")
    first = rows.agg(F.min("batch_id")).first()[0]
    if first is None:
        return
    months = [int(d.removeprefix("commit_month=")) for d in fs.list_dirs(spark, f"{path}/changes") if d.startswith("commit_month=")]
    stored = _stored_states(spark, path)
    for until in sorted({*stored, *_state_ends(min(months), max(months), state_months)}):
        if until >= first or until not in stored:
            state = _state(spark, path, feed, until, [s for s in _stored_states(spark, path) if s < until])
            state.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{path}/states/until={until}")


def _state_ends(first: int, last: int, every: int) -> list[int]:
    """Last possible commit of each interval of ``every`` months that ended before the month ``last``; months are ``yyyyMM``."""
    count = lambda month: month // 100 * 12 + month % 100 - 1
    ends = [m for m in range(count(first), count(last)) if (m + 1) % every == 0]
    return [(m // 12 * 100 + m % 12 + 1) * 100 + 31 for m in ends]

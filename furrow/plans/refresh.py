"""The daily run that brings every warehouse table up to date with the newly landed raw files."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import feeds
from ..functions.time import landing_day
from ..operators import curate as presets
from ..operators.curate import CurationSpec, curate
from ..operators.envelope import conform_feed
from ..operators.merge import reduce_changes
from ..session import run_folder
from ..sources import fs, warehouse
from ..sources.parted_table import merge_into_parts, stage_rows
from ..specs import FeedSpec
from .common import NOW, RUN_ID, SPLIT_DAY
from .conformed import feed_raw
from .curation import load_staged
from .erasure import expand, locate_maps

#: Feeds with the curation that gives their warehouse table.
LOADS: tuple[tuple[FeedSpec, CurationSpec], ...] = (
    (feeds.USERS, presets.USERS),
    (feeds.FARMS, presets.FARMS),
    (feeds.FIELDS, presets.FIELDS),
    (feeds.SEASONS, presets.SEASONS),
    (feeds.MIGRATED_USERS, presets.MIGRATED_USERS),
    (feeds.MIGRATED_FARMS, presets.MIGRATED_FARMS),
    (feeds.MIGRATED_FIELDS, presets.MIGRATED_FIELDS),
    (feeds.MIGRATED_SEASONS, presets.MIGRATED_SEASONS),
    (feeds.MIGRATED_MAPS, presets.MIGRATED_MAPS),
    (feeds.VEGETATION_INDEX, presets.VEGETATION_INDEX),
    (feeds.SOIL_RESULTS, presets.SOIL_RESULTS),
)
#: Tables loaded at a time. Each is a chain of short jobs, so several keep the cluster busy.
AT_ONCE = 4


def stage_states(raw: DataFrame, feed: FeedSpec, run: Column, runs: int, path: str) -> list[DataFrame]:
    """The latest-state rows of each of several runs, written in one pass over their raw rows.

    ``run`` gives the number of the run, from 0, that a raw file belongs to; files without one are left out.
    """
    spark = raw.sparkSession
    states = reduce_changes(conform_feed(raw, feed).withColumn("run", run), feed, batch="run")
    states.write.partitionBy("run").parquet(path)
    schema = states.drop("run").schema
    folders = [f"{path}/run={n}" for n in range(runs)]
    return [spark.read.schema(schema).parquet(f) if fs.exists(spark, f) else spark.createDataFrame([], schema) for f in folders]


def load_state(
    spark: SparkSession, state: DataFrame, feed: FeedSpec, spec: CurationSpec, cleaned: Callable[[DataFrame], DataFrame], folder: str, run_id: str, load_time: dt.datetime
) -> dict:
    """Carry one run's latest-state rows of a feed through its conformed and curated tables into its warehouse table below ``folder``."""
    # The state has one row per key, and curation keeps it so: neither merge has to look for a key's latest row.
    merge_into_parts(spark, state, f"{folder}/conformed/{spec.name}", feed.key, "dateTimeOccurred", staged_wins_ties=True, distinct_keys=True)
    path = f"{folder}/runs/{run_id}/curated/{spec.name}"
    curated, source_count = stage_rows(cleaned(state), path)
    warehouse.marker(spark, path)
    key = dict(spec.renames).get(feed.key, feed.key)
    staged, merged = load_staged(
        spark, curated, source_count, f"{folder}/warehouse/{spec.name}", key, run_id, load_time, f"{folder}/audit/{spec.name}", distinct_keys=True
    )
    return {"table_name": spec.name, "source_count": staged, "inserted": merged.inserted, "replaced": merged.replaced, "target_count": merged.rows}


def load_runs(
    spark: SparkSession, root: str, landed: Callable[[DataFrame], DataFrame], run: Column, run_ids: list[str], maps: Callable[[DataFrame], DataFrame], folder: str, load_time: dt.datetime
) -> list[dict]:
    """Load the raw rows that ``landed`` keeps into all warehouse tables, run after run; one report per table on the last run."""

    def load(feed: FeedSpec, spec: CurationSpec) -> dict:
        cleaned = maps if feed is feeds.MIGRATED_MAPS else partial(curate, spec=spec)
        states = stage_states(landed(feed_raw(spark, root, feed)), feed, run, len(run_ids), f"{folder}/runs/{run_ids[-1]}/conformed/{spec.name}")
        return [load_state(spark, state, feed, spec, cleaned, folder, run_id, load_time) for state, run_id in zip(states, run_ids)][-1]

    with ThreadPoolExecutor(AT_ONCE) as pool:
        return list(pool.map(inheritable_thread_target(spark)(load), *zip(*LOADS)))


def load_all(spark: SparkSession, root: str, landed: Callable[[DataFrame], DataFrame], maps: Callable[[DataFrame], DataFrame], folder: str, run_id: str, load_time: dt.datetime) -> list[dict]:
    """Load the raw rows that ``landed`` keeps into all warehouse tables in one run; one report per table."""
    return load_runs(spark, root, landed, F.lit(0), [run_id], maps, folder, load_time)


def refresh_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """What loading the files landed since the split day changes in each table of a warehouse that holds all earlier ones."""
    folder = run_folder(spark, "refresh")
    extracted = expand(spark, root, f"{folder}/attachments")
    run = (landing_day(F.col("avroFilePath")) >= F.lit(SPLIT_DAY)).cast("int")
    report = load_runs(spark, root, lambda raw: raw, run, ["initial", RUN_ID], partial(locate_maps, extracted=extracted), folder, NOW)
    return spark.createDataFrame(report, "table_name string, source_count bigint, inserted bigint, replaced bigint, target_count bigint")

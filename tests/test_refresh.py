"""The run over all warehouse tables against reference SQL, and a second run over the same rows."""

import datetime as dt
from functools import partial

import pytest
from pyspark.sql import functions as F

from furrow import feeds
from furrow.functions.time import landing_day
from furrow.plans import refresh, reports_sql
from furrow.plans.conformed import feed_raw
from furrow.plans.erasure import expand, locate_maps
from furrow.plans.ingest import conformed_state
from furrow.session import run_folder
from furrow.sources.parted_table import read_parts

from .conftest import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_equals_reference_sql(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert_same(refresh.refresh_warehouse(spark, root), duck(root), reports_sql.REFRESH_WAREHOUSE_SQL)


def test_repeated_run_changes_nothing(spark, tiny):
    folder = run_folder(spark, "refresh-twice")
    maps = partial(locate_maps, extracted=expand(spark, tiny, f"{folder}/attachments"))
    when = dt.datetime(2025, 1, 1)
    first, second = (refresh.load_all(spark, tiny, lambda raw: raw, maps, folder, run, when) for run in ("first", "second"))
    assert all(r["inserted"] == r["source_count"] == r["target_count"] for r in first)
    assert second == [r | {"inserted": 0, "replaced": 0} for r in first]
    for r in first:
        assert read_parts(spark, f"{folder}/warehouse/{r['table_name']}").count() == r["target_count"]
    audits = spark.read.parquet(*[f"{folder}/audit/{r['table_name']}" for r in first])
    assert audits.groupBy("table_name", "source_count", "target_count").count().filter(F.col("count") == 2).count() == len(refresh.LOADS)


def test_one_pass_gives_each_run_its_own_state(spark, tiny):
    raw, day = feed_raw(spark, tiny, feeds.FIELDS), landing_day(F.col("avroFilePath"))
    run = F.when(day < "2023-07-01", 0).when(day >= "2024-01-01", 1)  # files between the two belong to no run
    states = refresh.stage_states(raw, feeds.FIELDS, run, 3, f"{run_folder(spark, 'states')}/fields")
    expected = [conformed_state(raw.filter(chosen), feeds.FIELDS) for chosen in (run == 0, run == 1, F.lit(False))]
    assert [s.columns for s in states] == [e.columns for e in expected]
    found = [sorted(map(str, s.collect())) for s in states]
    assert found == [sorted(map(str, e.collect())) for e in expected] and found[0] and found[1] and not found[2]

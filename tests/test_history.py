"""History by commit and the lineage ledger: same results as one pass over all events, reading only their own part."""

from pyspark.sql import functions as F

from furrow import feeds
from furrow.functions.time import batch_id
from furrow.operators.envelope import conform_feed
from furrow.operators.lineage import record_lineage
from furrow.operators.merge import reduce_changes
from furrow.plans.conformed import feed_raw
from furrow.session import run_folder
from furrow.sources import history, ledger

FEED = feeds.FIELDS


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _rows(df) -> list[str]:
    return sorted(map(str, df.collect()))


def test_earlier_states_whatever_the_order_of_the_loads(spark, tiny):
    events = conform_feed(feed_raw(spark, tiny, FEED), FEED).withColumn("n", batch_id("avroFilePath"))
    path = run_folder(spark, "test-history")
    # The middle part arrives last and changes states that are already stored; the first part arrives twice.
    for part in (F.col("n") <= 20230630, F.col("n") > 20240131, F.col("n") <= 20230630, F.col("n").between(20230701, 20240131)):
        history.append_commits(events.filter(part).drop("n"), FEED, path, state_months=6)
    assert len(history._stored_states(spark, path)) > 1
    for commit in (20230331, 20230701, 20231231, 20240131, 20991231):
        expected = reduce_changes(events.filter(F.col("n") <= commit).drop("n"), FEED)
        assert _rows(history.read_as_of(spark, path, FEED, commit).drop("batch_id")) == _rows(expected), commit
    changed = history.read_changes(spark, path, FEED, 20231115, 20240215)
    expected = reduce_changes(events.filter(F.col("n") <= 20240215).drop("n"), FEED).withColumn("batch_id", batch_id("avroFilePath"))
    assert _rows(changed) == _rows(expected.filter("batch_id > 20231115")) != []


def test_an_earlier_state_reads_only_the_months_since_the_stored_one(spark, tiny):
    path = run_folder(spark, "test-history")
    history.append_commits(conform_feed(feed_raw(spark, tiny, FEED), FEED), FEED, path, state_months=6)
    state = history.read_as_of(spark, path, FEED, 20240215)
    assert "until=20231231" in str(state.inputFiles())
    scan = _plan(state).split("PartitionFilters: ")[2]
    assert "(commit_month#" in scan.split("]")[0] and ">= 202312" in scan.split("]")[0] and "<= 202402" in scan.split("]")[0]
    assert "GreaterThan(batch_id,20231231)" in scan


def test_no_commits(spark, tiny):
    path = run_folder(spark, "test-history")
    nowhere = conform_feed(feed_raw(spark, tiny, FEED), FEED).withColumn("avroFilePath", F.lit("no-day.avro"))
    history.append_commits(nowhere, FEED, path)
    assert history._stored_states(spark, path) == []


def test_ledger_compares_a_batch_with_its_own_days(spark, tiny):
    rows = record_lineage(conform_feed(feed_raw(spark, tiny, FEED), FEED), FEED).withColumn("n", batch_id("raw_file"))
    # Some made-up rows come from files whose path names no day.
    undated = rows.limit(5).withColumns({"raw_file": F.lit("a.avro"), "n": F.lit(None).cast("long")})
    rows = rows.union(undated)
    path = run_folder(spark, "test-ledger")
    for part in (F.col("n") <= 20230930, F.col("n") > 20230630, F.col("n").isNull(), F.lit(True)):
        ledger.append_lineage(spark, rows.filter(part).drop("n"), path)
    assert _rows(ledger.read_ledger(spark, path)) == _rows(rows.drop("n"))
    day = rows.agg(F.max("n")).first()[0]
    own = ledger.rows_of_days(spark, path, [day])
    assert own.count() == rows.filter(F.col("n") == day).count() > 0
    assert "landing_month#" in _plan(own).split("PartitionFilters")[1] and str(day) in _plan(own).split("PushedFilters")[1]


def test_a_ledger_that_began_without_rows_takes_later_ones(spark, tiny):
    events = record_lineage(conform_feed(feed_raw(spark, tiny, FEED), FEED), FEED)
    path = f"{run_folder(spark, 'test-empty-ledger')}/lineage"
    ledger.append_lineage(spark, events.filter("false"), path)
    assert ledger.read_ledger(spark, path).count() == 0
    ledger.append_lineage(spark, events, path)
    assert _rows(ledger.read_ledger(spark, path)) == _rows(events) != []

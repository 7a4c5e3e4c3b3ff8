"""Shards: near equal bytes, every row once, slots without gaps."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from furrow.llm import queries, sharding


def _check(rows, shards, miss):
    bytes_in, slots = defaultdict(int), defaultdict(list)
    for r in rows:
        bytes_in[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert set(bytes_in) <= set(range(shards))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    mean = sum(bytes_in.values()) / shards
    assert max(abs(bytes_in[s] - mean) for s in range(shards)) <= miss * mean


def test_documents_fill_24_even_shards(spark, sf):
    rows = queries.document_shards(spark, sf).collect()
    assert len(rows) == spark.read.parquet(f"{sf}/documents.parquet").count()
    _check(rows, 24, 0.03)


@pytest.mark.parametrize("shards", [1, 2, 5, 7])
def test_ties_are_cut_by_row(spark, shards):
    """Made-up rows: half are equal in every column, some lack metadata."""
    rows = [(1, "x", 10)] * 3000 + [(i, None if i % 5 else str(i), 10 + i % 7) for i in range(3000)]
    docs = spark.createDataFrame(rows, "a long, b string, size long").repartition(4)
    _check(sharding.assign_shards(docs, F.col("size"), ("a", "b"), shards=shards).collect(), shards, 0.02)


def test_huge_rows_and_few_rows(spark):
    rows = [(i, "x", 100_000 if i < 3 else 10) for i in range(2000)]
    placed = sharding.assign_shards(spark.createDataFrame(rows, "a long, Shard string, size long"), F.col("size"), ("a",), shards=3)
    assert placed.columns == ["a", "Shard", "size", "shard_", "slot"]
    totals = {r["shard_"]: r.total for r in placed.groupBy("shard_").agg(F.sum("size").alias("total")).collect()}
    assert len(totals) == 3 and max(totals.values()) < 1.02 * min(totals.values())
    lone = spark.createDataFrame([(1, "x", 9)], "a long, b string, size long")
    assert sharding.assign_shards(lone, F.col("size"), ("a",), shards=24).count() == 1


def test_odd_documents(odd_docs, no_docs):
    assert queries.shard_documents(odd_docs).count() == odd_docs.count()
    assert queries.shard_documents(no_docs).count() == 0


def test_two_thousand_shards(spark):
    """Made-up rows; the plan of each level is the same for any number of shards."""
    docs = spark.range(40_000).select("id", (F.col("id") % 97).alias("a"), F.lit(10).alias("size"))
    placed = sharding.assign_shards(docs, F.col("size"), ("a", "id"), shards=2000)
    rows = placed.groupBy("shard").agg(F.count("*").alias("n"), F.max("slot").alias("last")).collect()
    assert len(rows) == 2000 and all(r.last == r.n - 1 and 19 <= r.n <= 21 for r in rows)


def test_documents_keep_their_text(spark, odd_docs):
    placed = queries.shard_documents(odd_docs, with_text=True).drop("size").withColumnRenamed("size_", "size")
    assert sorted(map(str, placed.select(*odd_docs.columns).collect())) == sorted(map(str, odd_docs.collect()))
    assert placed.select("shard", "slot").distinct().count() == odd_docs.count()

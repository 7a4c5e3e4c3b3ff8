"""The corpus pipeline: every stage works on what the stage before kept."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages(spark, sf):
    docs = spark.read.parquet(f"{sf}/documents.parquet").cache()
    columns, rows = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf).cache()
        rows.append(docs.count())
        if stage is not corpus_pipeline.STAGES[-1][1]:
            assert docs.columns == columns
    assert rows[0] >= rows[1] > rows[2] > rows[3] > 0 and rows[4] == rows[5]
    assert rows[1] >= 0.98 * rows[0] and rows[3] > 0.5 * rows[0]


def test_odd_documents_pass_all_stages(spark, odd_docs, sf):
    docs = odd_docs
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf)
    assert docs.count() > 0


def test_run_writes_each_stage_and_removes_the_one_before(spark, odd_docs, tmp_path, monkeypatch):
    odd_docs.write.parquet(f"{tmp_path}/documents.parquet")
    same = lambda spark, docs, folder: docs
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("first", same), ("second", same), corpus_pipeline.STAGES[-1]])
    placed = corpus_pipeline.run(spark, str(tmp_path))
    assert placed.count() == odd_docs.count() and {"text", "shard", "slot"} <= set(placed.columns)
    stages = {path.rsplit("/", 2)[1] for path in placed.inputFiles()}
    assert stages == {"shards"}
    folder = placed.inputFiles()[0].rsplit("/", 2)[0].removeprefix("file://")
    assert os.listdir(folder) == ["shards"]

"""From raw documents to even shards of a training corpus.

Each stage takes the documents that the stage before kept, and its result is written before
the next one starts, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm import decontamination, language, mixing, near_duplicates, queries
from furrow.llm.frames import fresh_names
from furrow.session import run_folder
from furrow.sources import fs


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter and those far from every language of the labelled ones."""
    rejected = fresh_names(docs, "lang_pred", "score", "rejected")[2]
    found = language.identify(docs, language.fit_languages(docs))
    return found.filter(~F.col(rejected)).select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of copies and near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return decontamination.remove_benchmark_text(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw documents by source weight; small sources repeat up to three times."""
    return mixing.draw_mixture(docs)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every drawn document, with its text, in one of 24 shards of near equal bytes."""
    return queries.shard_documents(docs, with_text=True)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_copy),
    ("benchmark", drop_benchmark_documents),
    ("mixture", mix_sources),
    ("shards", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder.

    A document drawn several times gives as many rows, told apart by shard and slot. A null or empty text has no language and
    goes in the first stage; without documents the result is empty. What a stage wrote is removed once the next one is written.
    """
    docs, before = spark.read.parquet(f"{folder}/documents.parquet"), None
    written = run_folder(spark, "corpus")
    for name, stage in STAGES:
        path = f"{written}/{name.replace(' ', '-')}"
        stage(spark, docs, folder).write.option("compression", "zstd").parquet(path)
        docs = spark.read.parquet(path)
        if before:
            fs.remove_staging(spark, before)
        before = path
    return docs

"""Reports that apply the text operators to whole tables, with their production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm import decontamination, language, mixing, near_duplicates, pii, quality, repeats, scoring, sharding, token_alignment, url_rules, web_text
from furrow.llm.frames import fresh_names, text_bytes

#: Where pages may come from: host, start of the path, decision.
URL_RULES = [
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block"),
]


def _documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet").select(*columns)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind and the places of all spans."""
    found = pii.find_pii(_documents(spark, folder, "doc_id", "text"))
    base = F.filter("pii", lambda s: s["rank"] < len(pii.BASE_KINDS))
    count = lambda k: F.size(F.filter("pii", lambda s: s["rank"] == k)).cast("long")
    return found.select(
        "doc_id",
        *[count(i).alias(f"n_{k}") for i, k in enumerate(pii.BASE_KINDS)],
        F.sha2(pii.written(base), 256).alias("base_sha256"),
        pii.written(F.col("pii")).alias("spans"),
        count(pii.KINDS.index("iban")).alias("n_iban"),
        F.transform("pii", lambda s: s["score"]).alias("scores"),
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How often a mixture by source weights uses each document, and in which output shards."""
    planned = mixing.plan_mixture(_documents(spark, folder, "doc_id", "text", "source"))
    return planned.select("doc_id", "size", "source_size", "target", "taken", "shards", "source")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact text measures of every document and whether it passes the fixed and the adaptive rules."""
    judged = quality.judge(_documents(spark, folder, "doc_id", "text", "lang", "source"), keep_text=False)
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *[F.col(f"measures.{c}").alias(c) for c in counts], "base_failed", "kept")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in passages of the benchmark, and the items they come from."""
    found = decontamination.find_benchmark_text(_documents(spark, folder, "doc_id", "text"), spark.read.parquet(f"{folder}/benchmark.parquet")).drop("text")
    n_hit = F.aggregate(decontamination.covered(F.col("hits")), F.lit(0), lambda s, h: s + h["last"] - h["first"]).cast("long")
    items = F.array_sort(F.array_distinct(F.filter(F.col("hits.item"), lambda i: i.isNotNull())))
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), items.alias("items")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents by key is held out from the fit."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = _documents(spark, folder, "doc_id", "text", "lang")
    model = language.fit_languages(docs.filter(~F.coalesce(held_out, F.lit(False))))
    found = language.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score", "rejected")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of near equal bytes, with a place in each."""
    return shard_documents(_documents(spark, folder, "doc_id", "text", "lang", "source", "n_chars"))


def shard_documents(docs: DataFrame, with_text: bool = False) -> DataFrame:
    """The shard report over any documents, with a checksum of each text.

    ``with_text`` adds the documents' other columns, text included; names that the report
    uses itself get an underscore. Repeated rows stay apart: shard and slot name each of them.
    """
    text = F.coalesce("text", F.lit(""))
    size, text_crc32 = fresh_names(docs, "size", "text_crc32")
    kept = docs.columns if with_text else ["doc_id", "lang", "source", "n_chars"]
    sized = docs.select(*kept, (text_bytes("text") + 8).alias(size), F.crc32(text).alias(text_crc32))
    shard, slot = fresh_names(sized, "shard", "slot")
    placed = sharding.assign_shards(sized, F.col(size), ("source", "lang", "n_chars", "doc_id"), shards=24)
    report = {
        "doc_id": F.col("doc_id"), "size": F.col(size), "text_crc32": F.col(text_crc32), "law": F.lit("bytes"),
        "shard": F.col(shard), "slot": F.col(slot).cast("long"), "grown_shard": F.lit(None).cast("int"),
    }
    others = [c for c in docs.columns if with_text and c != "doc_id"]
    renamed = [F.col(c).alias(f"{c}_" if c.lower() in report else c) for c in others]
    return placed.select(*[value.alias(name) for name, value in report.items()], *renamed)


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a word and a byte model; a seventh by key is held out from both."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    docs = _documents(spark, folder, "doc_id", "text").withColumns({"held_out": held_out, "training": ~held_out})
    return scoring.score_documents(docs, "training").drop("training")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of copies and near copies that every document belongs to, with its links."""
    return near_duplicates.link_near_duplicates(_documents(spark, folder, "doc_id", "text")).drop("first_copy")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return web_text.extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without the strings of 200 bytes that occur again anywhere."""
    return repeats.remove_repeats(_documents(spark, folder, "doc_id", "text")).drop("kept")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each web page may be used, by the rules for its url and for its other addresses."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, action string")
    judged = url_rules.judge_pages(pages.select("page_id", "url"), url_rules.page_links(pages), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def linked_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers line up in every document, and how usual their pairs are in the corpus.

    ``tokenizers`` is the folder of the vocabulary files; by default the one named by the variable ``TOKENIZER_DIR``.
    """
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    files = os.path.join(tokenizers, "byte_bpe_50k.json"), os.path.join(tokenizers, "piece_bpe_32k.model")
    return token_alignment.align_tokenizers(_documents(spark, folder, "doc_id", "text"), *files)

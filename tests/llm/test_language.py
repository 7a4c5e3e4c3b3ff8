"""Language identification: accuracy on texts kept from the fit, and odd texts."""

from __future__ import annotations

from pyspark.sql import functions as F

from furrow.llm import language, queries


def test_accuracy_on_held_out_documents(spark, sf):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf}/documents.parquet").collect()}
    rows = [r for r in queries.document_languages(spark, sf).collect() if r.held_out]
    right = sum(r.lang_pred == truth[r.doc_id] for r in rows)
    assert len(rows) > 100 and right >= 0.97 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts(spark, odd_docs, no_docs, sf):
    model = language.fit_languages(spark.read.parquet(f"{sf}/documents.parquet"))
    rows = language.identify(odd_docs, model).collect()
    assert len(rows) == odd_docs.count()
    for r in rows:
        lettered = any(c.isalpha() for c in r.text or "")
        assert (r.lang_pred == "und") == (not lettered) and (lettered or (r.rejected and r.score == 0))
    foreign = spark.createDataFrame([("Это текст на другом языке, и он далёк от всех. " * 5,)], "text string")
    assert language.identify(foreign, model).first().rejected
    assert language.identify(no_docs, model).count() == 0


def test_few_documents_are_rejected(spark, sf):
    rejected = queries.document_languages(spark, sf).filter("rejected and lang_pred <> 'und'").select(F.count("*")).first()[0]
    assert rejected <= 3


def test_copies_neither_hide_a_language_nor_fill_the_sample(spark):
    """Made-up texts: a language of three texts copied many times, and one of many different texts."""
    rows = [("few", f"copied text {'abc'[i % 3]}") for i in range(3000)] + [("many", f"text number {i}") for i in range(500)]
    labelled = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    drawn = [tuple(r) for r in language.draw_texts(labelled, 20, 5).collect()]
    assert len(set(drawn)) == len(drawn) and [sum(k == x for x, _ in drawn) for k in ("few", "many")] == [3, 20]
    assert set(language.fit_languages(labelled, per_language=2).languages) == {"few", "many"}


def test_nothing_to_learn_from(odd_docs):
    model = language.fit_languages(odd_docs.filter("lang = 'none'"))
    assert {r.lang_pred for r in language.identify(odd_docs, model).collect()} == {"und"}

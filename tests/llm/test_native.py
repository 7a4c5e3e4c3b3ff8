"""Personal data, quality rules and source mixing against brute force."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from furrow.llm import mixing, pii, quality, queries
from tests.llm import plain


def test_personal_data_equals_brute_force(odd_docs):
    found = pii.find_pii(odd_docs)
    base = F.filter("pii", lambda s: s["rank"] < 4)
    rows = found.select("text", pii.written(base).alias("spans"), pii.written(F.col("pii")).alias("every"), "size").collect()
    assert len(rows) == odd_docs.count()
    for row in rows:
        assert row.spans == ",".join(f"{k}:{a}:{b}" for k, a, b in plain.base_spans(row.text))
        assert row["size"] == "mine"
    assert sum("iban:" in r.every for r in rows) == 1


def test_personal_data_over_a_table(spark, sf):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf}/documents.parquet").collect()}
    for row in queries.personal_data(spark, sf).collect():
        assert row.base_sha256 == plain.span_digest(texts[row.doc_id])


def test_context_words_speak_against_an_account_code(spark):
    text = "GB82 WEST 1234 5698 7654 32"
    docs = spark.createDataFrame([(1, f"iban {text}"), (2, f"invoice {text}"), (3, text), (4, text[:-1] + "3")], "doc_id long, text string")
    scores = {r.doc_id: [s["score"] for s in r.pii if s["rank"] == 4] for r in pii.find_pii(docs).collect()}
    assert scores[1][0] > scores[3][0] and scores[2] == [] and scores[4] == []


def test_account_codes_end_at_their_length_and_stay_near_other_words(spark):
    """Published example codes in made-up sentences."""
    codes = ["AT61 1904 3002 3457 3201", "BE68 5390 0754 7034", "ES91 2100 0418 4502 0005 1332", "DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"]
    texts = [f"{c} BIC ABCDEFGH" for c in codes] + [f"Please pay invoice 4711 to {c}" for c in codes] + [f"for the party {c}" for c in codes] + [" and ".join(codes), " ".join(codes)]
    found = pii.find_pii(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    spans = {r.text: [r.text[s["start"] : s["end"]] for s in r.pii if s["rank"] == 4] for r in found}
    assert [spans[t] for t in texts] == [[c] for c in codes] * 3 + [codes] * 2


def test_measures_equal_brute_force(odd_docs):
    for row in quality.judge(odd_docs).collect():
        m = row["measures_"]
        assert (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words) == plain.quality(row.text), row.text and row.text[:50]
        assert row.base_failed == (m.n_words < 20 or 100 * m.n_repeat_words > 30 * m.n_words)
        assert not (row.base_failed and row.kept)


def test_limits_adapt_to_the_group(spark):
    plain_text = " ".join(f"word{i}" for i in range(40))
    marked = " ".join(f"w{i}#" for i in range(40))
    rows = [(i, plain_text, "en", "prose") for i in range(30)] + [(30, marked, "en", "prose")] + [(i, marked, "en", "tables") for i in range(31, 60)]
    kept = {r.doc_id: r.kept for r in quality.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert not kept.pop(30) and all(kept.values())


def test_every_limit_follows_the_distribution_of_its_group(spark):
    names = list(quality.LEAST_SPREAD)
    rows = [(g, *[i * width / 100] * len(names)) for g, width in (("narrow", 0.1), ("wide", 0.2)) for i in range(100)]
    limits = {r.g: r for r in quality.group_limits(spark.createDataFrame(rows, ["g", *names]), ["g"], 8.0).collect()}
    assert all(limits["narrow"][n] < limits["wide"][n] for n in names)


def test_repeated_lines_are_unusual_where_others_have_none(spark):
    lines = [" ".join(f"word{i}x{j}" for j in range(5)) for i in range(10)]
    rows = [(i, "\n".join(lines), "en", "prose") for i in range(30)] + [(30, "\n".join(lines[i] for i in (0, 1, 2, 3, 4, 5, 6, 1, 4, 0)), "en", "prose")]
    found = {r.doc_id: r for r in quality.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert not found[30].base_failed and not found[30].kept and all(found[i].kept for i in range(30))


def _check_mixture(rows, taken_column="taken", size_column="size"):
    sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in rows:
        sizes[r.source] += r[size_column]
        taken[r.source] += r[taken_column]
        largest[r.source] = max(largest[r.source], r[size_column])
        assert r[taken_column] <= 3 * r[size_column]
    expected = plain.targets(sizes)
    for r in rows:
        assert r.source_size == sizes[r.source] and abs(r.target - expected[r.source]) < 1e-6 * max(1, expected[r.source])
    for s in sizes:
        assert abs(taken[s] - expected[s]) <= largest[s]


def test_mixture_meets_targets(odd_docs):
    planned = mixing.plan_mixture(odd_docs)
    assert planned.columns[-5:] == ["size_", "source_size", "target", "taken", "shards"]
    rows = planned.collect()
    assert len(rows) == odd_docs.count()
    _check_mixture(rows, size_column="size_")
    assert sorted(map(str, rows)) == sorted(map(str, mixing.plan_mixture(odd_docs.repartition(5)).collect()))


def test_mixture_over_a_table(spark, sf):
    rows = queries.source_mixture(spark, sf).collect()
    assert len(rows) == spark.read.parquet(f"{sf}/documents.parquet").count()
    _check_mixture(rows)


def test_drawn_mixture_repeats_documents_as_planned(spark, sf):
    docs = spark.read.parquet(f"{sf}/documents.parquet")
    wanted = {r.doc_id: len(r.shards) for r in mixing.plan_mixture(docs).collect() if r.shards}
    drawn = mixing.draw_mixture(docs)
    assert drawn.columns == docs.columns
    assert {r.doc_id: r["count"] for r in drawn.groupBy("doc_id").count().collect()} == wanted


def test_empty_tables_stay_empty(no_docs):
    assert pii.find_pii(no_docs).count() == quality.judge(no_docs).count() == mixing.plan_mixture(no_docs).count() == 0


def test_digest_of_no_spans_is_that_of_empty_text(spark, sf):
    none = hashlib.sha256(b"").hexdigest()
    assert queries.personal_data(spark, sf).filter((F.col("spans") == "") & (F.col("base_sha256") != none)).count() == 0

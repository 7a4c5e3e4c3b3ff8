"""Benchmark windows in documents, against brute force."""

from __future__ import annotations

import hashlib
import re

import pytest

from furrow.llm import decontamination, queries
from tests.llm import plain


@pytest.fixture(scope="module")
def items(spark, odd_texts):
    """Made-up items: a full passage, short ones, a repeated id, and ones without words or id."""
    long, short = odd_texts[15], " ".join(odd_texts[21].split()[5:9]).upper()
    rows = [(1, long), (2, short), (2, "nowhere at all"), (3, None), (4, "?!"), (5, " ".join(odd_texts[15].split()[:10])), (None, odd_texts[22])]
    return rows, spark.createDataFrame(rows, "item_id long, text string")


def _digest(row):
    merged, end = 0, 0
    for h in sorted(row.hits, key=lambda h: h["first"]):
        merged += max(0, h["last"] - max(end, h["first"]))
        end = max(end, h["last"])
    return row.n_words, merged, sorted({h["item"] for h in row.hits} - {None})


@pytest.mark.parametrize("block_bytes", [1 << 20, 200])
def test_hits_equal_brute_force(odd_docs, items, block_bytes):
    rows, benchmark = items
    for row in decontamination.find_benchmark_text(odd_docs, benchmark, block_bytes=block_bytes).collect():
        words, hit, named = plain.contamination(row.text, rows)
        assert _digest(row) == (words, hit, [n for n in named if n != "None"])


@pytest.mark.parametrize("name", [7, None])
def test_items_of_one_name_and_different_lengths(spark, name):
    """A short item that stands after a long one of the same id hides nothing."""
    words = [f"w{i}x" for i in range(40)]
    items = [(name, " ".join(words[5:15])), (name, " ".join(words[20:23])), (8, " ".join(words[12:24]))]
    docs = spark.createDataFrame([(1, " ".join(words), 0, "")], "doc_id long, text string, N_words int, hits string")
    row = decontamination.find_benchmark_text(docs, spark.createDataFrame(items, "item_id long, text string")).first()
    runs = sorted((h["item"] or "", h["first"], h["last"]) for h in row["hits_"])
    assert runs == sorted([(str(name or ""), 5, 15), (str(name or ""), 20, 23), ("8", 12, 24)]) and row["n_words_"] == 40


def test_removal(odd_docs, items):
    rows, benchmark = items
    clean = decontamination.remove_benchmark_text(odd_docs, benchmark)
    dirty = [r for r in odd_docs.collect() if plain.contamination(r.text, rows)[1]]
    assert clean.columns == odd_docs.columns and dirty and clean.count() == odd_docs.count() - len(dirty)
    cut = decontamination.remove_benchmark_text(odd_docs, benchmark, whole_documents=False).collect()
    assert len(cut) == odd_docs.count()
    assert any(r.text and re.fullmatch(r"\w+( \w+){29} {2}\w+( \w+){29}", r.text) for r in cut)


def test_empty_sides(spark, odd_docs, no_docs, items):
    assert decontamination.find_benchmark_text(no_docs, items[1]).count() == 0
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.remove_benchmark_text(odd_docs, nothing).count() == odd_docs.count()


def test_overlap_over_a_table(spark, sf):
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{sf}/benchmark.parquet").collect()]
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf}/documents.parquet").limit(250).collect()}
    seen = 0
    for row in queries.benchmark_overlap(spark, sf).collect():
        if row.doc_id in texts:
            words, hit, named = plain.contamination(texts[row.doc_id], items)
            digest = hashlib.sha256(",".join(named).encode()).hexdigest()
            assert (row.n_words, row.n_hit, row.n_items, row.items_sha256, row.contaminated) == (words, hit, len(named), digest, hit > 0)
            seen += hit > 0
    assert seen

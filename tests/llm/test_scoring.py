"""Word and byte models: exact word scores, a proper byte distribution, and better scores for real text."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from furrow.llm import queries, scoring
from furrow.llm.arrays import texts_of


def _tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def _check(rows, texts, training):
    counts = Counter(t for key, text in texts.items() if training(key) for t in _tokens(text))
    n, v = sum(counts.values()), len(counts)
    assert len(rows) == len(texts)
    for r in rows:
        tokens = _tokens(texts[r.key])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(t in counts for t in tokens), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in tokens), rel=1e-9)


def test_word_scores_over_a_table(spark, sf):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf}/documents.parquet").collect()}
    rows = queries.text_probabilities(spark, sf).withColumn("key", F.col("doc_id")).collect()
    _check(rows, texts, lambda key: zlib.crc32(str(key).encode()) % 7 != 2)


def test_odd_documents(spark, odd_texts, no_docs, monkeypatch):
    monkeypatch.setattr(scoring, "RANGE_BYTES", 20_000)
    docs = spark.createDataFrame([(i, t, i % 3 > 0, "x") for i, t in enumerate(odd_texts)], "key long, text string, learn boolean, Score string").repartition(3)
    rows = scoring.score_documents(docs, "learn")
    assert rows.columns[-1] == "score_"
    _check(rows.collect(), dict(enumerate(odd_texts)), lambda key: key % 3 > 0)
    nobody = scoring.score_documents(docs.withColumn("learn", F.lit(False)), "learn").collect()
    assert len(nobody) == len(odd_texts) and all(r.n_known == 0 for r in nobody)
    assert scoring.score_documents(no_docs.withColumn("learn", F.lit(True)), "learn").count() == 0


def test_bytes_after_any_context_sum_to_one():
    rng = random.Random(1)
    codes, _ = scoring.byte_strings(texts_of(pa.array(["".join(rng.choice("aabc ") for _ in range(300)), "abc", ""])))
    trie = scoring.Trie(*np.unique(codes, return_counts=True))
    for context in (b"abc ", b"aaaa", b"zzzz", b"zzza", b"\xff\xff\xff\xff", b"zabc"):
        every = (np.uint64(int.from_bytes(context, "big")) << np.uint64(8)) | np.arange(256, dtype=np.uint64)
        assert np.sum(10 ** trie.log10(every)) == pytest.approx(1, abs=1e-4)


def plain_log10(text: str, training: list[str]) -> float:
    """Prediction by partial matching, byte by byte, from dictionaries of contexts."""
    framed = lambda t: b"\xff" * scoring.ORDER + t.encode() + b"\xfe"
    seen: dict[bytes, Counter] = {}
    for t in training:
        data = framed(t)
        for i in range(scoring.ORDER, len(data)):
            for k in range(scoring.ORDER + 1):
                seen.setdefault(data[i - k : i], Counter())[data[i]] += 1
    total, data = 0.0, framed(text)
    for i in range(scoring.ORDER, len(data)):
        ruled_out: set[int] = set()
        for k in range(scoring.ORDER, -1, -1):
            after = {b: n for b, n in seen.get(data[i - k : i], {}).items() if b not in ruled_out}
            if not after:
                continue
            weight = sum(after.values()) + len(after)
            if data[i] in after:
                total += math.log10(after[data[i]] / weight)
                break
            total += math.log10(len(after) / weight)
            ruled_out |= after.keys()
        else:
            total -= math.log10(256 - len(ruled_out))
    return total


@pytest.mark.parametrize("at_hand", [1 << 21, 40])
def test_byte_scores_equal_plain_model(spark, monkeypatch, at_hand):
    """With few answers at hand and small ranges, rare strings and scripts get the same probabilities."""
    monkeypatch.setattr(scoring, "STRINGS_PER_RANGE", 100)
    rng = random.Random(6)
    texts = ["".join(rng.choice("aab c") for _ in range(rng.randint(0, 60))) for _ in range(30)] + ["ქართული ენა", "ქართული", "\U0001F600", "", "zzz"] * 2
    docs = spark.createDataFrame([(i, t, i % 3 > 0) for i, t in enumerate(texts)], "key long, text string, learn boolean").repartition(4)
    training = [t for i, t in enumerate(texts) if i % 3]
    for r in scoring.score_documents(docs, "learn", at_hand=at_hand).collect():
        assert r.score == pytest.approx(plain_log10(texts[r.key], training), rel=1e-5), texts[r.key]


def test_shuffled_text_scores_lower(spark, sf):
    docs = spark.read.parquet(f"{sf}/documents.parquet").filter("length(text) > 500").limit(200).select("doc_id", "text")
    rng = random.Random(2)
    rows = [(r.doc_id, r.text, True) for r in docs.collect()]
    rows += [(-1 - i, "".join(rng.sample(text, len(text))), False) for i, text, _ in rows[:20]]
    scores = {r.doc_id: r.score for r in scoring.score_documents(spark.createDataFrame(rows, "doc_id long, text string, learn boolean"), "learn").collect()}
    assert all(scores[i] > scores[-1 - i] for i, _, _ in rows[:20])

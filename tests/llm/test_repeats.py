"""Repeated strings against brute force."""

from __future__ import annotations

import hashlib
import random

import pytest

from furrow.llm import repeats
from tests.llm import plain
from tests.llm.conftest import sentence


@pytest.fixture(scope="module")
def texts(odd_texts):
    """Made-up texts: shared passages with edits, short overlaps around the limit, periods and null bytes."""
    rng = random.Random(4)
    passage = sentence(rng, 120)
    out = [t if t is None or len(t) < 4000 else t[:700] for t in odd_texts]
    for i in range(25):
        a = rng.randrange(len(passage) - 260)
        out.append(sentence(rng, 20) + passage[a : a + rng.randint(190, 260)] + sentence(rng, 20))
    for i in range(15):
        words = passage.split()
        words[rng.randrange(len(words))] = "edited"
        out.append(" ".join(words))
    own = sentence(rng, 50)
    return out + ["a" * 199, "b" * 200, "c" * 201, "ab" * 130, own + "é" + own, "\0" * 300, "x" + "\0" * 250 + "y", "é" * 150]


@pytest.mark.parametrize(("few", "crowd"), [(300, 1000), (1, 1000), (1, 1)])
def test_removal_equals_brute_force(spark, texts, few, crowd):
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, Kept int").repartition(4)
    rows = repeats.remove_repeats(docs, few=few, crowd=crowd).collect()
    data = [(t or "").encode() for t in texts]
    marks = plain.repeated_bytes(data, 200)
    assert len(rows) == len(texts) and any(any(m) and not all(m) for m in marks)
    for r in rows:
        body, gone = data[r.doc_id], marks[r.doc_id]
        kept = bytes(b for b, g in zip(body, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(body), sum(gone), spans), (r.doc_id, texts[r.doc_id][:80])
        assert r["kept_"] == kept and r.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_no_documents(no_docs):
    assert repeats.remove_repeats(no_docs).count() == 0

"""Classes of near copies against all pairs compared by brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from furrow.llm import near_duplicates
from furrow.llm.arrays import texts_of
from tests.llm.conftest import sentence


def _ngrams(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _classes(texts, least=0.8):
    sets, label = [_ngrams(t) for t in texts], list(range(len(texts)))
    links = [0] * len(texts)
    for i in range(len(texts)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common and common >= least * (len(sets[i]) + len(sets[j]) - common):
                links[i], links[j] = links[i] + 1, links[j] + 1
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return label, links


@pytest.fixture(scope="module")
def copied():
    """Made-up texts: a chain of edits, a crowd of near copies, exact copies and a common passage."""
    rng = random.Random(9)
    texts = [sentence(rng, rng.randint(30, 90)) for _ in range(40)]
    chain = sentence(rng, 100).split()
    for i in range(12):
        chain[i * 8] = f"edit{i}"
        texts.append(" ".join(chain))
    crowd = sentence(rng, 150).split()
    for i in range(60):
        texts.append(" ".join(f"z{i}" if j == i * 2 else w for j, w in enumerate(crowd)))
    passage = sentence(rng, 25)
    texts += [f"{sentence(rng, 15)} {passage} {sentence(rng, 15)}" for _ in range(30)] + texts[:10] + [texts[0].upper() + "!", "one two", "One, two.", "one two three"]
    rng.shuffle(texts)
    return texts


def test_classes_equal_brute_force(spark, copied, odd_texts):
    texts = copied + odd_texts
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    rows = near_duplicates.link_near_duplicates(docs).orderBy("doc_id").collect()
    labels, links = _classes(texts)
    assert [r.class_id for r in rows] == labels
    assert all(r.class_size == labels.count(labels[i]) and r.n_links == links[i] for i, r in enumerate(rows))
    assert sum(r.first_copy for r in rows) == len(set(labels))


def test_one_of_each_class_stays(odd_docs, no_docs):
    kept = near_duplicates.drop_near_duplicates(odd_docs)
    labels, _ = _classes([r.text for r in odd_docs.collect()])
    assert kept.columns == odd_docs.columns and kept.count() == len(set(labels))
    assert near_duplicates.drop_near_duplicates(no_docs).count() == 0


def test_bands_meet_the_recall():
    for similarity, recall in ((0.8, 0.997), (0.5, 0.9), (0.95, 0.999)):
        bands, rows = near_duplicates.bands_for(similarity, recall, 120)
        assert bands * rows <= 120 and 1 - (1 - similarity**rows) ** bands >= recall


def test_parity_bits_never_differ_in_more_places_than_the_sets():
    rng = random.Random(4)
    words = sentence(rng, 400).split()
    texts = [" ".join(w for w in words if rng.random() < share) for share in (1, 0.99, 0.95, 0.9, 0.5, 0.1)] + ["", "one", "a b " * 50]
    found = [near_duplicates.shingles(texts_of(pa.array([t]))) for t in texts]
    sizes, bits = near_duplicates.parities(np.concatenate([h for h, _ in found]), np.repeat(range(len(texts)), [len(h) for h, _ in found]), len(texts))
    sets, bits = [set(h.tolist()) for h, _ in found], bits.reshape(len(texts), -1)
    assert sizes.tolist() == [len(s) for s in sets]
    for i in range(len(texts)):
        for j in range(i):
            assert sum(int(x).bit_count() for x in (bits[i] ^ bits[j]).view(np.uint64)) <= len(sets[i] ^ sets[j])

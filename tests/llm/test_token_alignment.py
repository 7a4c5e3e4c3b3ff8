"""Token alignment against a plain version that reads token by token. All texts are made up for the tests."""

import os
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
import tokenizers
from hypothesis import given
from hypothesis import strategies as st

from furrow.llm.token_alignment import align_tokenizers, byte_level, piece_level, shared_cuts

NAMES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


@pytest.fixture(scope="module")
def files() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain_alignment(texts: list[str | None], files: tuple[str, str]) -> list[tuple]:
    first = tokenizers.Tokenizer.from_file(files[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=files[1])
    a_bytes, b_bytes = byte_level(files[0])[1].bytes, piece_level(files[1])[1].bytes
    found = []
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        spelt = lambda ids, known: b"".join(known[i] for i in ids)
        if not text or not spelt(a, a_bytes) == spelt(b, b_bytes) == (" " + text).encode():
            found.append(([], Counter(), 0, 0))
            continue
        groups, i, j, at_a, at_b = [([], [])], 0, 0, 0, 0
        while i < len(a) or j < len(b):
            if at_a <= at_b:
                at_a += len(a_bytes[a[i]])
                groups[-1][0].append(a[i])
                i += 1
            else:
                at_b += len(b_bytes[b[j]])
                groups[-1][1].append(b[j])
                j += 1
            if at_a == at_b:
                groups.append(([], []))
        groups.pop()
        found.append((groups, Counter((x, y) for left, right in groups for x in left for y in right), len(a), len(b)))
    held = Counter(pair for _, links, _, _ in found for pair in links)
    most = {}
    for (x, _), n in held.items():
        most[x] = max(n, most.get(x, 0))
    out = []
    for groups, links, n_a, n_b in found:
        written = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in groups)
        out.append((
            n_a, n_b, len(groups), links.total(), sum(n for p, n in links.items() if held[p] == most[p[0]]), sum(n * held[p] for p, n in links.items()),
            sha256(written.encode()).hexdigest() if groups else "",
        ))
    return out


def test_alignment_equals_plain_version(spark, odd_texts, files):
    texts = [*odd_texts, "<|endoftext|> </s> <0x0A> plain", "▁ mark", "a\r\n\tb\0c", "hahaha" * 50, "漢字 ﬁ " * 9, " " * 30_000 + "gap\n" + "\n" * 25_000, "x" * 2_000_000]
    rows = [(i, t, "mine", 5) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[15]], "doc_id long, text string, N_links string, pack int").repartition(3)
    found = align_tokenizers(docs, *files)
    assert found.columns == ["doc_id", "N_links", "pack", "n_a", "n_b", "n_groups", "n_links_", "n_best", "count_sum", "groups_sha256"]
    expected = plain_alignment([*texts, texts[15]], files)
    assert sorted((r[0], *r[3:]) for r in found.collect()) == sorted((i, *e) for i, e in zip([*range(len(texts)), 15], expected))
    assert align_tokenizers(docs.limit(0), *files).collect() == []


@given(st.lists(st.tuples(st.sets(st.integers(1, 40)), st.sets(st.integers(1, 40))), min_size=1, max_size=6))
def test_shared_cuts_equal_intersection(texts):
    ends = [[sorted(n * 50 + e for e in {*side, 45}) for side in pair] for n, pair in enumerate(texts)]
    a, b = (np.array([e for pair in ends for e in pair[i]]) for i in (0, 1))
    last = np.cumsum([len(x) for x, _ in ends]) - 1
    first = last + 1 - [len(x) for x, _ in ends]
    assert a[shared_cuts(a, b, first, last)].tolist() == sorted(set(a.tolist()) & set(b.tolist()))

"""Alignment of two tokenizers over a corpus, and how often their tokens stand for each other.

Both tokenizers cut the same bytes. Where a token of each ends at the same byte, the text has a shared cut.
Shared cuts are found by divide and conquer: look for one near the middle of a text by bisection, then go on in both
halves; a stretch without a cut is one group. The tokens of a group are linked, each of one side with each of the other.

Spark counts in how many documents each pair of tokens is linked. Texts are read in packs: a pack names each of
its pairs once, so the shuffles carry pairs by pack and not by document.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache, partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm.arrays import slices
from furrow.llm.frames import fresh_names, materialize

#: How the byte-level tokenizer splits text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space so long that the split pattern runs out of stack on it.
LONG_GAP = re.compile(r"\s{20000}")
#: Text aligned at a time. Larger packs name fewer pairs in all but take more memory.
PACK_BYTES = 1 << 22
#: The id of the second tokenizer in a pair; the id of the first stands above it.
ID_BITS = 32


def _byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if printable, else the next one from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Tokens:
    """The bytes of each token id of one tokenizer, and their lengths."""

    def __init__(self, known: dict[int, bytes]):
        self.bytes = np.full(max(known) + 1, b"", dtype=object)
        self.bytes[list(known)] = list(known.values())
        self.sizes = np.array([len(b) for b in self.bytes], dtype=np.int64)

    def spell(self, ids: np.ndarray) -> bytes:
        return b"".join(self.bytes[ids])


class ByteLevel:
    """Byte-level encoding of whole texts; special tokens' strings are plain text."""

    def __init__(self, path: str, ranks: dict[bytes, int]):
        self.fast = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.patient = tokenizers.Tokenizer.from_file(path)
        self.patient.encode_special_tokens = True

    def encode(self, text: str) -> list[int]:
        if LONG_GAP.search(text):
            return self.patient.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


@lru_cache(maxsize=2)
def byte_level(path: str) -> tuple[ByteLevel, Tokens]:
    """The byte-level tokenizer of a JSON file. Its ids are in merge order, so they serve as ranks; special tokens are left out."""
    with open(path, encoding="utf-8") as file:
        described = json.load(file)
    special, byte = {t["id"] for t in described["added_tokens"]}, _byte_characters()
    ranks = {bytes(byte[c] for c in token): i for token, i in described["model"]["vocab"].items() if i not in special}
    return ByteLevel(path, ranks), Tokens({i: token for token, i in ranks.items()})


@lru_cache(maxsize=2)
def piece_level(path: str) -> tuple[sentencepiece.SentencePieceProcessor, Tokens]:
    """The piece tokenizer of a model file; its space mark is a space, and its byte pieces are single bytes."""
    pieces = sentencepiece.SentencePieceProcessor(model_file=path)
    spelt = {i: bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode() for i in range(pieces.get_piece_size())}
    return pieces, Tokens(spelt)


def shared_cuts(a: np.ndarray, b: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Places in ``a`` of the ends that also stand in ``b``; both rise.

    ``first`` and ``last`` are the places of each text's first and last end in ``a``; the last one is a cut. All open
    stretches take a step at once: each tries its end nearest the middle that it hasn't tried yet.
    """
    cuts, low, high = [last], first, last
    tried = np.zeros(len(low), dtype=np.int64)
    while True:
        unread = tried < high - low
        low, high, tried = low[unread], high[unread], tried[unread]
        if not len(low):
            return np.sort(np.concatenate(cuts))
        away = (tried + 1) // 2
        at = low + (high - low - 1) // 2 + np.where(tried % 2, away, -away)
        hit = b[np.searchsorted(b, a[at])] == a[at]
        cuts.append(at[hit])
        halves = 1 + hit  # a stretch stays or becomes two, in order, so that the next search reads forward
        right = np.cumsum(halves)[hit] - 1
        low, high, tried, cut = np.repeat(low, halves), np.repeat(high, halves), np.repeat(np.where(hit, 0, tried + 1), halves), at[hit]
        low[right], high[right - 1] = cut + 1, cut


def _groups(ends: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """The group of each token; ``cuts`` are the places of the last token of each group."""
    started = np.zeros(len(ends) + 1, dtype=np.int64)
    started[cuts + 1] = 1
    return np.cumsum(started[:-1])


def _counted(group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group, id and number of times of each different id in each group, in order of group."""
    codes, times = np.unique(group << ID_BITS | ids, return_counts=True)
    return codes >> ID_BITS, codes & ((1 << ID_BITS) - 1), times


def _ragged(sizes: np.ndarray) -> np.ndarray:
    """0 to size - 1 for each size."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def linked_pairs(a_ids: np.ndarray, a_group: np.ndarray, b_ids: np.ndarray, b_group: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group, pair and number of links of each different pair in each group."""
    single = (np.bincount(a_group, minlength=groups) == 1) & (np.bincount(b_group, minlength=groups) == 1)
    alone_a, alone_b = single[a_group], single[b_group]
    group, left, times = _counted(a_group[~alone_a], a_ids[~alone_a])
    of, right, more = _counted(b_group[~alone_b], b_ids[~alone_b])
    sizes = np.bincount(of, minlength=groups)
    heads, wide = np.cumsum(sizes) - sizes, sizes[group]
    mine = np.repeat(np.arange(len(group)), wide)
    other = heads[group[mine]] + _ragged(wide)
    return (
        np.concatenate([a_group[alone_a], group[mine]]),
        np.concatenate([a_ids[alone_a] << ID_BITS | b_ids[alone_b], left[mine] << ID_BITS | right[other]]),
        np.concatenate([np.ones(int(single.sum()), np.int64), times[mine] * more[other]]),
    )


def _spelt_groups(a: np.ndarray, a_group: np.ndarray, b: np.ndarray, b_group: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids as written, in order of group with the first side before the second, and where each group starts."""
    in_a, in_b = np.bincount(a_group, minlength=groups), np.bincount(b_group, minlength=groups)
    through_a, through_b = np.cumsum(in_a), np.cumsum(in_b)
    out = np.empty(len(a) + len(b), dtype=object)
    for ids, at, last, mark in ((a, np.arange(len(a)) + (through_b - in_b)[a_group], through_a - 1, b"|"), (b, np.arange(len(b)) + through_a[b_group], through_b - 1, b";")):
        inner, ending = _decimals(int(ids.max(initial=0)).bit_length(), b","), _decimals(int(ids.max(initial=0)).bit_length(), mark)
        out[at] = inner[ids]
        out[at[last]] = ending[ids[last]]
    return out, through_a - in_a + through_b - in_b


@lru_cache(maxsize=None)
def _decimals(bits: int, mark: bytes) -> np.ndarray:
    """Each number of at most so many bits as decimal text with a mark after it."""
    return np.array([b"%d%s" % (i, mark) for i in range(1 << bits)], dtype=object)


def align(texts: list[str | None], first: tuple[ByteLevel, Tokens], second: tuple[sentencepiece.SentencePieceProcessor, Tokens]) -> dict[str, np.ndarray | list]:
    """Counts, groups and linked pairs of many texts. ``of``, ``pair`` and ``times`` list the pairs of each text, in order of text."""
    (byte, a_tokens), (piece, b_tokens) = first, second
    n, empty = len(texts), np.zeros(0, np.int64)
    a_ids, b_ids = [empty] * n, [empty] * n
    for i, text in enumerate(texts):
        if text:
            a, b, whole = np.array(byte.encode(" " + text)), np.array(piece.encode(text), np.int64), (" " + text).encode()
            if a_tokens.spell(a) == whole == b_tokens.spell(b):
                a_ids[i], b_ids[i] = a, b
    n_a, n_b = np.array([len(x) for x in a_ids], np.int64), np.array([len(x) for x in b_ids], np.int64)
    a, b = np.concatenate([empty, *a_ids]), np.concatenate([empty, *b_ids])
    a_ends, b_ends = np.cumsum(a_tokens.sizes[a]), np.cumsum(b_tokens.sizes[b])
    held = n_a > 0
    last = np.cumsum(n_a)[held] - 1
    cuts = shared_cuts(a_ends, b_ends, last + 1 - n_a[held], last)
    groups, owner = len(cuts), np.flatnonzero(held)[np.searchsorted(last, cuts)]
    a_group, b_group = (_groups(ends, np.searchsorted(ends, a_ends[cuts])) for ends in (a_ends, b_ends))
    n_groups = np.bincount(owner, minlength=n)

    written, starts = _spelt_groups(a, a_group, b, b_group, groups)
    edges = np.append(starts, len(written))[np.concatenate([[0], np.cumsum(n_groups)])]
    hashes = [sha256(b"".join(written[i:j])[:-1]).hexdigest() if i < j else "" for i, j in zip(edges[:-1], edges[1:])]

    group, pair, times = linked_pairs(a, a_group, b, b_group, groups)
    pairs, at = np.unique(pair, return_inverse=True)
    codes, where = np.unique(owner[group] * max(1, len(pairs)) + at, return_inverse=True)
    return {
        "n_a": n_a, "n_b": n_b, "n_groups": n_groups, "hashes": hashes, "pairs": pairs, "of": codes // max(1, len(pairs)),
        "pair": codes % max(1, len(pairs)), "times": np.bincount(where, weights=times, minlength=len(codes)).astype(np.int64),
    }


def _lists(of: np.ndarray, values: np.ndarray, n: int, kind: pa.DataType) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(np.bincount(of, minlength=n))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))


def _align_packs(batches: Iterator[pa.RecordBatch], text: str, files: tuple[str, str], names: list[str]) -> Iterator[pa.RecordBatch]:
    """One row for each text; the first row of a pack also has the pack's pairs and how many of its texts hold each."""
    first, second = byte_level(files[0]), piece_level(files[1])
    task = TaskContext.get().partitionId() << 32
    for number, (batch, _) in enumerate(slices(batches, text, size=PACK_BYTES)):
        n, found = batch.num_rows, align(batch.column(text).to_pylist(), first, second)
        head = lambda values, kind: _lists(np.zeros(len(values), np.int64), values, n, kind)
        values = [
            pa.array(np.full(n, task + number)), pa.array(found["n_a"]), pa.array(found["n_b"]), pa.array(found["n_groups"]),
            pa.array(np.bincount(found["of"], weights=found["times"], minlength=n).astype(np.int64)), pa.array(found["hashes"], pa.string()),
            _lists(found["of"], found["pair"], n, pa.int32()), _lists(found["of"], found["times"], n, pa.int64()),
            head(found["pairs"], pa.int64()), head(np.bincount(found["pair"], minlength=len(found["pairs"])), pa.int64()),
        ]
        yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in batch.schema.names if c != text} | dict(zip(names, values)))


def _judge_links(rows: pa.Table, answers: pa.Table, at: str, times: str, n_best: str, count_sum: str) -> pa.Table:
    """Sum over each text's links what the corpus says about their pairs."""
    size = len(answers)
    corpus, best = np.zeros(size, np.int64), np.zeros(size, np.int64)
    where = answers["place"].to_numpy()
    corpus[where], best[where] = answers["texts"].to_numpy(), answers["is_best"].to_numpy()
    lists, weights = rows[at].combine_chunks(), rows[times].combine_chunks().flatten().to_numpy()
    owner, pair = np.repeat(np.arange(len(rows)), lists.value_lengths().to_numpy()), lists.flatten().to_numpy()
    sums = []
    for value in (best, corpus):
        total = np.zeros(len(rows), np.int64)
        np.add.at(total, owner, value[pair] * weights)
        sums.append(pa.array(total))
    return rows.drop_columns([at, times]).append_column(n_best, sums[0]).append_column(count_sum, sums[1])


def align_tokenizers(docs: DataFrame, byte_file: str, piece_file: str, text: str = "text") -> DataFrame:
    """The columns of ``docs`` but the text, and those below (renamed with an underscore if taken).

    ``n_a`` and ``n_b`` count the tokens of the byte-level and the piece tokenizer, ``n_groups`` the stretches between shared cuts and
    ``n_links`` the linked tokens. ``n_best`` are the links to a partner that no other beats by the number of texts in the
    corpus that link it to the same byte-level token; ``count_sum`` adds up these numbers of texts. ``groups_sha256`` is the hash of the groups' ids.
    The byte-level tokenizer reads a space before the text, as the piece tokenizer adds one. Null and empty texts, and those that either tokenizer
    doesn't give back byte for byte, have no tokens: zeros and an empty hash. Equal texts count one by one. An empty table stays empty.
    Every executor must be able to open both files under the given paths.
    """
    names = fresh_names(docs, "pack", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pair_places", "pair_times", "pack_pairs", "pair_texts", "n_best", "count_sum")
    pack, n_a, n_b, n_groups, n_links, groups_hash, at, times, pairs, held, n_best, count_sum = names
    kinds = ("long", "long", "long", "long", "long", "string", "array<int>", "array<long>", "array<long>", "array<long>")
    kept = [c for c in docs.columns if c != text]
    shape = docs.select(*kept).withColumns({name: F.lit(None).cast(kind) for name, kind in zip(names, kinds)}).schema
    for field in shape:
        field.nullable = True
    aligned = materialize(docs.mapInArrow(partial(_align_packs, text=text, files=(byte_file, piece_file), names=names[:10]), shape), "aligned-texts")

    asked = aligned.filter(F.size(pairs) > 0).select(F.col(pack).alias("pack"), F.posexplode(F.arrays_zip(F.col(pairs).alias("pair"), F.col(held).alias("texts"))).alias("place", "asked")).select("pack", "place", "asked.*")
    counted = materialize(asked.groupBy("pair").agg(F.sum("texts").alias("texts")).withColumn("token", F.shiftright("pair", ID_BITS)), "pair-counts")
    most = counted.groupBy("token").agg(F.max("texts").alias("most"))
    known = counted.join(most, "token").select("pair", "texts", (F.col("texts") == F.col("most")).cast("int").alias("is_best"))
    answers = asked.drop("texts").join(known, "pair").select("pack", "place", "texts", "is_best")

    rows = aligned.drop(pairs, held)
    judged = rows.drop(at, times).withColumns({n_best: F.lit(None).cast("long"), count_sum: F.lit(None).cast("long")}).schema
    summed = rows.groupBy(pack).cogroup(answers.groupBy("pack")).applyInArrow(partial(_judge_links, at=at, times=times, n_best=n_best, count_sum=count_sum), judged)
    return summed.select(*kept, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_hash)

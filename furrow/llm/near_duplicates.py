"""Near copies of documents: a similarity join on word n-grams by banded MinHash.

Two texts are linked if their sets of five-word n-grams have a Jaccard similarity
of at least 0.8. Texts that agree on a whole band of MinHash values are
candidates; candidates are verified on their full sets.

A group of thousands of near copies must not turn into millions of pairs. So equal texts
count as one, and each text is first compared with a few leaders of its band buckets only. A leader is the text that shares the
most buckets with others, as the original of many edited copies does. Then
every pair of a bucket whose texts are still in different classes is compared as well,
unless parity bits of their n-gram sets prove that the sets differ too much.
The classes are thus the same as if all candidate pairs had been compared.

Links only join texts of one class. They are counted there: a class is cut into blocks, and each task compares
the texts of two blocks and returns a count for each text, not its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from math import ceil, sqrt
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm.arrays import Texts, byte_set, lower_ascii, mix, slices, texts_of
from furrow.llm.frames import fresh_names, materialize

WORDS = 5
SIMILARITY = 0.8
HASHES = 120
RECALL = 0.997
#: 64-bit words of parity bits per text. Each n-gram flips one bit, so two texts differ in at most as many bits as n-grams.
PARITY_WORDS = 16

#: Leaders that a text is compared with at first.
LEADERS = 2
#: Most n-grams in a block of a class, on average.
BLOCK_GRAMS = 1 << 20
#: Cells of the table of texts by n-grams that is held at once.
CELLS = 1 << 23

_WORD_BYTES = byte_set((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))


def bands_for(similarity: float, recall: float, hashes: int) -> tuple[int, int]:
    """Bands and rows per band: as many rows as still find ``recall`` of the pairs at ``similarity``."""
    for rows in range(hashes, 0, -1):
        bands = hashes // rows
        if 1 - (1 - similarity**rows) ** bands >= recall:
            return bands, rows
    return hashes, 1


def sketch_bound(similarity: float) -> int:
    """Places in which one-bit sketches of a pair at ``similarity`` may differ: six deviations above the mean."""
    differ = (1 - similarity) / 2
    return ceil(HASHES * differ + 6 * sqrt(HASHES * differ * (1 - differ)))


def shingles(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all five-word runs, and the text of each. A shorter text is one run; one without words has none."""
    texts = Texts(lower_ascii(texts.data), texts.offsets)
    starts, ends, owner = texts.words(_WORD_BYTES)
    words = texts.span_hashes(starts, ends)
    padded = np.concatenate([words, np.zeros(WORDS, np.uint64)])
    owners = np.concatenate([owner, np.full(WORDS, -1)])
    out = np.zeros(len(words), dtype=np.uint64)
    for i in range(WORDS):
        inside = owners[i : i + len(words)] == owner
        out = out * np.uint64(0xD6E8FEB86659FD93) + np.where(inside, padded[i : i + len(words)], np.uint64(0))
    first = np.concatenate([[True], owner[1:] != owner[:-1]]) if len(owner) else np.zeros(0, bool)
    whole = (owners[WORDS - 1 : WORDS - 1 + len(words)] == owner) | first
    return mix(out[whole]), owner[whole]


def parities(hashes: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The size of each of ``n`` texts' n-gram sets and its parity bits."""
    distinct = np.unique((owner.astype(np.uint64) << np.uint64(48)) | (hashes >> np.uint64(16)))
    of = (distinct >> np.uint64(48)).astype(np.int64)
    place = (distinct % np.uint64(64 * PARITY_WORDS)).astype(np.int64)
    bits = np.zeros(n * PARITY_WORDS, dtype=np.uint64)
    np.bitwise_xor.at(bits, of * PARITY_WORDS + (place >> 6), np.uint64(1) << (place & 63).astype(np.uint64))
    return np.bincount(of, minlength=n), bits.view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch], text: str, names: tuple[str, ...], bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    rng = np.random.default_rng(11)
    factors = rng.integers(0, 1 << 32, (2, HASHES), dtype=np.uint32) | np.uint32(1)
    for batch, texts in slices(batches, text):
        hashes, owner = shingles(texts)
        heads = np.flatnonzero(np.diff(owner, prepend=-1))
        full, small = owner[heads], (hashes >> np.uint64(32)).astype(np.uint32)
        least = np.zeros((len(heads), HASHES), dtype=np.uint32)
        for i in range(HASHES if len(heads) else 0):
            least[:, i] = np.minimum.reduceat(small * factors[0, i] + factors[1, i], heads)
        mixed = mix(least.astype(np.uint64))
        buckets = np.zeros((len(heads), bands), dtype=np.uint64)
        for r in range(rows):
            buckets = mix(buckets + np.arange(1, bands + 1, dtype=np.uint64)) ^ mixed[:, r : bands * rows : rows]
        bits = np.zeros((len(heads), 128), dtype=np.uint8)
        bits[:, :HASHES] = mixed & np.uint64(1)
        sketch = np.packbits(bits, axis=1).view(np.int64)
        listed: list = [None] * len(texts)
        sketches = np.zeros((len(texts), 2), dtype=np.int64)
        sketches[full] = sketch
        for d, b in zip(full.tolist(), mix(buckets).astype(np.int64)):
            listed[d] = b
        columns = {n: batch.column(n) for n in batch.schema.names if n != text}
        sizes, parity = parities(hashes, owner, len(texts))
        parity = pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32) * PARITY_WORDS, parity)
        columns |= dict(zip(names, (pa.array(listed, pa.list_(pa.int64())), sketches[:, 0], sketches[:, 1], sizes, parity)))
        yield pa.RecordBatch.from_pydict(columns)


def _verify(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    for batch, left in slices(batches, "text_a"):
        sets = []
        for texts in (left, texts_of(batch.column("text_b"))):
            hashes, owner = shingles(texts)
            sets.append(np.split(hashes, np.searchsorted(owner, np.arange(1, len(texts)))))
        alike = []
        for a, b in zip(*sets):
            a, b = np.unique(a), np.unique(b)
            common = len(a) + len(b) - len(np.unique(np.concatenate([a, b])))
            alike.append(common >= similarity * (len(a) + len(b) - common))
        yield pa.RecordBatch.from_pydict({"a": batch.column("a"), "b": batch.column("b")}).filter(pa.array(alike))


def near_counts(grams: np.ndarray, owner: np.ndarray, copies: np.ndarray, left: np.ndarray, right: np.ndarray, similarity: float) -> np.ndarray:
    """For each text, the copies of all texts on the other side that are near it. Equal sides count each pair, and each text with itself, once."""
    kinds, at = np.unique(grams, return_inverse=True)
    cells = np.unique(at.astype(np.int64) * len(copies) + owner)
    gram, of = cells // len(copies), cells % len(copies)
    sizes = np.bincount(of, minlength=len(copies))
    common = np.zeros((len(left), len(right)))
    width = max(1, CELLS // len(copies))
    for start in range(0, len(kinds), width):
        a, b = np.searchsorted(gram, (start, start + width))
        held = np.zeros((len(copies), min(width, len(kinds) - start)), dtype=np.float32)
        held[of[a:b], gram[a:b] - start] = 1
        common += held[left] @ held[right].T
    near = common >= similarity * (sizes[left][:, None] + sizes[right][None, :] - common)
    found = np.zeros(len(copies), dtype=np.int64)
    found[left] = near @ copies[right]
    if not np.array_equal(left, right):
        found[right] = copies[left] @ near
    return found


def _count_near(group: pa.Table, similarity: float) -> pa.Table:
    """Near documents of each text in two blocks of a class, or in one block."""
    group = group.combine_chunks()
    grams, owners, at = [], [], 0
    for batch, texts in slices(iter(group.to_batches()), "text"):
        hashes, owner = shingles(texts)
        grams.append(hashes)
        owners.append(owner + at)
        at += batch.num_rows
    block, first, second = (group.column(c).to_numpy() for c in ("block", "i", "j"))
    left, right = np.flatnonzero(block == first), np.flatnonzero(block == second)
    found = near_counts(np.concatenate(grams), np.concatenate(owners), group.column("copies").to_numpy(), left, right, similarity)
    return pa.table({"node": group.column("node"), "near": found})


def count_near(members: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """``node`` and ``near``, the documents near it with itself included, for the texts of classes of three or more.

    ``members`` has ``node``, ``label``, ``copies`` and ``grams``. Blocks grow in number and in size with the root of the class.
    """
    classes = members.groupBy("label").agg(F.count("*").alias("n"), F.sum("grams").alias("all_grams")).filter("n > 2")
    blocks = F.greatest(F.lit(1), F.floor(F.sqrt("n") / 2), F.ceil(F.col("all_grams") / BLOCK_GRAMS)).cast("int")
    dealt = members.join(classes.select("label", blocks.alias("blocks")), "label").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    pairs = dealt.join(texts, "node").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    sides = pairs.select("label", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "node", "copies", "text")
    counted = sides.groupBy("label", "i", "j").applyInArrow(lambda group: _count_near(group, similarity), "node binary, near long")
    return counted.groupBy("node").agg(F.sum("near").alias("near"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and one ``label`` for each component of undirected links ``a`` to ``b``.

    Each round joins every node to its least neighbour and keeps only the links between what remains. As
    nodes are hashes, their order is random and the graph shrinks by a constant factor each round.
    """
    left, steps = materialize(links.select("a", "b").distinct(), "links"), []
    while not steps or not left.isEmpty():
        both = left.select(F.col("a").alias("node"), F.col("b").alias("other")).union(left.select("b", "a"))
        up = materialize(both.groupBy("node").agg(F.min("other").alias("other")).select("node", F.least("node", "other").alias("label")), "labels")
        steps.append(up)
        end = lambda c: up.select(F.col("node").alias(c), F.col("label").alias(f"{c}_up"))
        joined = left.join(end("a"), "a").join(end("b"), "b").filter("a_up <> b_up")
        left = materialize(joined.select(F.least("a_up", "b_up").alias("a"), F.greatest("a_up", "b_up").alias("b")).distinct(), "links")
    labels = steps[0]
    for up in steps[1:]:
        labels = labels.join(up.select(F.col("node").alias("label"), F.col("label").alias("next")), "label", "left").select("node", F.coalesce("next", "label").alias("label"))
    return materialize(labels, "labels")


def _joined(labels: DataFrame, more: DataFrame) -> DataFrame:
    """Labels after further links; only the links between different components are followed."""
    ends = more.select(F.col("a").alias("node")).union(more.select("b")).distinct()
    labels = materialize(labels.union(ends.join(labels, "node", "left_anti").select("node", F.col("node").alias("label"))), "labels")
    end = lambda c: labels.select(F.col("node").alias(c), F.col("label").alias(f"{c}_up"))
    between = more.join(end("a"), "a").join(end("b"), "b").select(F.col("a_up").alias("a"), F.col("b_up").alias("b"))
    merged = components(between).select(F.col("node").alias("label"), F.col("label").alias("next"))
    return materialize(labels.join(merged, "label", "left").select("node", F.coalesce("next", "label").alias("label")), "labels")


def link_near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", similarity: float = SIMILARITY, recall: float = RECALL, count_links: bool = True) -> DataFrame:
    """The columns of ``docs`` but the text, and those below (renamed with an underscore if taken).

    ``class_id`` is the least ``key`` in the document's class of copies and near copies, ``class_size`` its documents, and
    ``n_links`` the other documents of the class that are equal or near to this one; it is left out without ``count_links``. ``first_copy`` marks one document
    per class. A text without words, null included, is in a class of its own. An empty table stays empty.
    """
    class_id, class_size, n_links, first_copy, node, buckets, s1, s2, grams, parity, row = fresh_names(
        docs, "class_id", "class_size", "n_links", "first_copy", "node", "buckets", "s1", "s2", "grams", "parity", "row_number"
    )
    named = docs.withColumn(node, F.unhex(F.md5(F.coalesce(F.col(text), F.lit("")))))
    bands, rows = bands_for(similarity, recall, HASHES)
    number, numbers = F.lit(0).cast("long"), F.array().cast("array<long>")
    shape = named.drop(text).withColumns({buckets: numbers, s1: number, s2: number, grams: number, parity: numbers}).schema
    for field in shape:
        field.nullable = True
    signed = named.mapInArrow(partial(_sign, text=text, names=(buckets, s1, s2, grams, parity), bands=bands, rows=rows), shape)
    signed = materialize(signed.withColumn(row, F.monotonically_increasing_id()), "signatures")

    one_each = signed.filter(F.col(buckets).isNotNull()).select(F.col(node).alias("node"), F.col(s1).alias("s1"), F.col(s2).alias("s2"), F.col(buckets).alias("buckets")).dropDuplicates(["node"])
    banded = one_each.select("node", "s1", "s2", F.explode("buckets").alias("bucket"))
    sizes = banded.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    shared = materialize(banded.join(sizes, "bucket"), "shared-buckets")
    central = shared.groupBy("node").agg((-F.sum("n")).alias("rank"))
    ranked = shared.drop("n").join(central, "node")
    shared = materialize(ranked.join(ranked.groupBy("bucket").agg(F.min(F.struct("rank", "node", "s1", "s2")).alias("leader")), "bucket"), "led-buckets")
    texts = named.select(F.col(node).alias("node"), F.col(text).alias("text")).join(shared.select("node").distinct(), "node", "left_semi").dropDuplicates(["node"])
    texts = materialize(texts, "candidate-texts")

    def verified(pairs: DataFrame) -> DataFrame:
        side = lambda c: texts.select(F.col("node").alias(c), F.col("text").alias(f"text_{c}"))
        return materialize(pairs.distinct().join(side("a"), "a").join(side("b"), "b").mapInArrow(partial(_verify, similarity=similarity), "a binary, b binary"), "verified-links")

    far, differ = sketch_bound(similarity), lambda x, y: F.bit_count(x.bitwiseXOR(y))

    def close(x1: str, x2: str, y1: str, y2: str):
        return differ(F.col(x1), F.col(y1)) + differ(F.col(x2), F.col(y2)) <= far

    def may_link(x: str, y: str):
        """False only if the parity bits show more differing n-grams than a link allows."""
        least = reduce(add, (differ(F.col(f"{x}.parity")[i], F.col(f"{y}.parity")[i]) for i in range(PARITY_WORDS)))
        return least <= (F.col(f"{x}.grams") + F.col(f"{y}.grams")) * ((1 - similarity) / (1 + similarity)) + 1e-6

    star = shared.filter((F.col("node") != F.col("leader.node")) & close("s1", "s2", "leader.s1", "leader.s2"))
    nearest = star.groupBy("node").agg(F.slice(F.array_sort(F.collect_set(F.struct("leader.rank", "leader.node"))), 1, LEADERS).alias("leaders"))
    links = verified(nearest.select(F.explode("leaders.node").alias("a"), F.col("node").alias("b")))
    labels = components(links)

    marked = shared.join(labels, "node", "left").select("bucket", "node", "s1", "s2", "rank", F.coalesce("label", "node").alias("label"))
    mixed = marked.groupBy("bucket").agg(
        F.min(F.struct("rank", "node", "label"))["label"].alias("main"), F.min("label").alias("least"), F.max("label").alias("most"),
    ).filter("least <> most").select("bucket", "main")
    sets = signed.select(F.col(node).alias("node"), F.struct(F.col(grams).alias("grams"), F.col(parity).alias("parity")).alias("set")).dropDuplicates(["node"])
    apart = materialize(marked.join(mixed, "bucket").join(sets, "node"), "mixed-buckets")
    other = apart.filter("label <> main").select("bucket", F.col("node").alias("a"), F.col("s1").alias("a1"), F.col("s2").alias("a2"), F.col("label").alias("la"), F.col("set").alias("set_a"))
    across = other.join(apart, "bucket").filter((F.col("la") != F.col("label")) & ((F.col("label") == F.col("main")) | (F.col("a") < F.col("node"))) & close("a1", "a2", "s1", "s2") & may_link("set_a", "set"))
    more = verified(across.select(F.least("a", "node").alias("a"), F.greatest("a", "node").alias("b")))
    if not more.isEmpty():
        labels = _joined(labels, more)

    copies = signed.groupBy(F.col(node).alias("node")).agg(F.count("*").alias("copies"), F.min(key).alias("least_key"), F.min(row).alias("least_row"), F.min(grams).alias("grams"))
    known = copies.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    classes = known.groupBy("label").agg(F.sum("copies").alias("size"), F.min("least_key").alias("id"), F.min("least_row").alias("first"))
    if count_links:  # in a class of one or two different texts, all documents are linked
        near = count_near(copies.join(labels, "node").select("node", "label", "copies", "grams"), texts, similarity)
        known = known.join(near, "node", "left")
    else:
        known = known.withColumn("near", F.lit(None).cast("long"))
    facts = known.join(classes, "label").select("node", F.struct("size", "id", "first", (F.coalesce("near", "size") - 1).alias("links")).alias("fact"))
    fact, of = fresh_names(signed, "fact", "of")
    facts = facts.select(F.col("node").alias(of), F.col("fact").alias(fact))
    wordless, get = F.col(buckets).isNull(), lambda c: F.col(f"`{fact}`.{c}")
    return signed.join(facts, F.col(node) == F.col(of)).withColumns({
        class_id: F.when(wordless, F.col(key)).otherwise(get("id")),
        class_size: F.when(wordless, F.lit(1)).otherwise(get("size")).cast("long"),
        n_links: F.when(wordless, F.lit(0)).otherwise(get("links")).cast("long"),
        first_copy: wordless | (F.col(row) == get("first")),
    }).select(*[c for c in docs.columns if c != text], class_id, class_size, *[n_links] * count_links, first_copy)


def drop_near_duplicates(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each class of copies and near copies. Edge cases are those of :func:`link_near_duplicates`."""
    number, first = fresh_names(docs, "row_number", "class_id", "class_size", "n_links", "first_copy")[::4]
    numbered = materialize(docs.withColumn(number, F.monotonically_increasing_id()), "numbered-documents")
    linked = link_near_duplicates(numbered, text, **options, count_links=False)
    kept = linked.filter(F.col(first)).select(number)
    return numbered.join(kept, number, "left_semi").select(*docs.columns)

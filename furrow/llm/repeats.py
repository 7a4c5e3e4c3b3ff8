"""Remove long byte strings that occur more than once in a corpus.

Every string of ``LENGTH`` bytes is filed under the least hash among its shorter
strings of ``CORE`` bytes. Equal strings are thus filed alike wherever they stand, and neighbours
mostly share their hash, so a document needs one row per run of neighbours. Spark counts the
hashes, which settles nearly everything: most occur once, and most others belong to runs that
are equal as a whole.

What is left are the edges of copied passages. One sample of each different run is cut out and goes,
with all others under its hash, to one task. There a suffix array over the starts of these runs is sorted and its
common-prefix intervals are scanned with a stack. An interval whose members have different bytes to their left is a maximal
repeat, and all its occurrences are removed. Hashes with many different runs take another exact way: each of
their strings is counted by its own hash, within the task or, for the largest, spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm.arrays import Texts, mix, slices, texts_of
from furrow.llm.frames import fresh_names, materialize

LENGTH = 200
CORE = 50
#: Longest run of neighbouring strings in one row.
RUN = 152
#: Different runs under one hash up to which a suffix array compares them; its memory follows the number of strings times their length.
FEW = 400
#: Different runs under one hash up to which a single task counts their strings.
CROWD = 50_000
CHUNK_BYTES = 1 << 16

SPANS = "node long, at int, size int"


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Least of each ``width`` neighbours: blocks are scanned from both ends."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1 : width - 1 + n])


def runs(texts: Texts, length: int = LENGTH, core: int = CORE) -> dict[str, np.ndarray]:
    """Runs of neighbouring strings with one hash: text number, first start, number of starts, hash, and whether it may repeat inside."""
    kinds = ("doc", "at", "n", "hash", "again")
    if len(texts.data) < length:
        return {k: np.zeros(0, np.int64) for k in kinds}
    places = np.arange(len(texts.data) - core + 1)
    cores = texts.span_hashes(places, places + core)
    least = _sliding_min(cores, length - core + 1)
    owner = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))
    whole = owner[: len(least)] == owner[length - 1 :]
    new = np.concatenate([[True], (least[1:] != least[:-1]) | (owner[1 : len(least)] != owner[: len(least) - 1])])
    begun = np.flatnonzero(new)
    since = np.arange(len(least)) - np.repeat(begun, np.diff(np.append(begun, len(least))))
    starts = np.flatnonzero((since % RUN == 0) & whole)
    ends = np.searchsorted(np.flatnonzero(~whole), starts)
    stops = np.append(np.flatnonzero(~whole), len(least))[ends]
    sizes = np.minimum(np.append(starts[1:], len(least)), stops) - starts
    doc, hashes = owner[starts], least[starts]

    sieve = np.zeros(1 << 20, dtype=bool)
    sieve[hashes >> np.uint64(44)] = True
    maybe = np.flatnonzero(sieve[cores >> np.uint64(44)])
    own = lambda d, h: mix(h ^ mix(d.astype(np.uint64)))
    found, times = np.unique(own(owner[maybe], cores[maybe]), return_counts=True)
    at = np.minimum(np.searchsorted(found, own(doc, hashes)), len(found) - 1)
    return dict(zip(kinds, (doc, starts - texts.offsets[doc], sizes, hashes.astype(np.int64), times[at] > 1)))


def _file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in slices(batches, "text"):
        r = runs(texts)
        begin = texts.offsets[r["doc"]] + r["at"] if len(r["doc"]) else np.zeros(0, np.int64)
        whole = texts.span_hashes(begin, begin + r["n"] + LENGTH - 1, seed=1).astype(np.int64)
        node = batch.column("node").to_numpy()[r["doc"]]
        yield pa.RecordBatch.from_pydict({"hash": r["hash"], "whole": whole, "node": node, "at": r["at"].astype(np.int32), "n": r["n"].astype(np.int32), "again": pa.array(r["again"].astype(bool))})


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each wanted run, one row each."""
    for batch, texts in slices(batches, "text"):
        rows: dict[str, list] = {k: [] for k in ("hash", "whole", "node", "at", "crowded", "bytes")}
        for d, (node, wanted) in enumerate(zip(batch.column("node").to_pylist(), batch.column("wanted").to_pylist())):
            body = texts.data[texts.offsets[d] : texts.offsets[d + 1]]
            for w in wanted:
                for k, v in (("hash", w["hash"]), ("whole", w["whole"]), ("node", node), ("at", w["at"]), ("crowded", w["crowded"]), ("bytes", body[w["at"] : w["at"] + w["n"] + LENGTH - 1].tobytes())):
                    rows[k].append(v)
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.bool_(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(rows.values(), kinds)], list(rows))


def maximal_repeats(texts: Texts, length: int = LENGTH) -> Iterator[tuple[int, np.ndarray]]:
    """Size and occurrences (as places in ``texts.data``) of each left-maximal repeat of at least ``length`` bytes."""
    ends = np.repeat(texts.offsets[1:], np.diff(texts.offsets))
    places = np.flatnonzero(ends - np.arange(len(ends)) >= length)
    if len(places) < 2:
        return
    width = int(np.diff(texts.offsets).max())
    padded = np.concatenate([texts.data, np.zeros(width, np.uint8)])
    room = ends[places] - places
    suffixes = np.lib.stride_tricks.sliding_window_view(padded, width)[places]
    suffixes[np.arange(width) >= room[:, None]] = 0
    order = np.argsort(suffixes.view(f"S{width}").ravel(), kind="stable")
    suffixes, places, room = suffixes[order], places[order], room[order]
    common = np.zeros(len(places) + 1, dtype=np.int64)
    differ = suffixes[1:] != suffixes[:-1]
    common[1:-1] = np.minimum(np.where(differ.any(axis=1), differ.argmax(axis=1), width), np.minimum(room[1:], room[:-1]))
    heads = np.zeros(len(texts.data) + 1, dtype=bool)
    heads[texts.offsets] = True
    left = np.where(heads[places], -1 - np.arange(len(places)), padded[places - 1].astype(np.int64))
    changes = np.concatenate([[0], np.cumsum(left[1:] != left[:-1])])

    stack: list[list[int]] = []  # open intervals: common prefix, first member
    for i in (np.flatnonzero((common[1:] >= length) | (common[:-1] >= length)) + 1).tolist():
        here, first = int(common[i]), i - 1
        while stack and stack[-1][0] > here:
            size, first = stack.pop()
            if changes[i - 1] > changes[first]:
                yield size, places[first:i]
        if here >= length and (not stack or stack[-1][0] < here):
            stack.append([here, first])


def counted_repeats(column: pa.Array, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, place and size of each run of neighbouring strings that occur more than once, told by hash."""
    hashes, which, at = [], [], []
    for low in range(0, len(column), 1000):
        texts = texts_of(column.slice(low, 1000))
        ends = np.repeat(texts.offsets[1:], np.diff(texts.offsets))
        places = np.flatnonzero(ends - np.arange(len(ends)) >= length)
        own = np.searchsorted(texts.offsets, places, side="right") - 1
        hashes.append(texts.span_hashes(places, places + length, seed=2))
        which.append((own + low).astype(np.int32))
        at.append((places - texts.offsets[own]).astype(np.int32))
    _, kind, times = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
    again = times[kind] > 1
    row, place = np.concatenate(which)[again], np.concatenate(at)[again]
    first = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(place, prepend=-2) != 1))
    return row[first], place[first], np.diff(first, append=len(row)) + length - 1


def _compare(batches: Iterator[pa.RecordBatch], few: int) -> Iterator[pa.RecordBatch]:
    """Repeats among runs that come sorted by hash; a hash is never divided."""
    held: list[pa.RecordBatch] = []

    def settle(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        found: list[np.ndarray] = []
        node, at = rows["node"].to_numpy(), rows["at"].to_numpy()
        if len(rows) > few:
            which, places, size = counted_repeats(rows["bytes"].chunk(0))
            found.append(np.stack([node[which], at[which] + places, size]))
        elif len(rows):
            texts = texts_of(rows["bytes"].chunk(0))
            for size, places in maximal_repeats(texts):
                which = np.searchsorted(texts.offsets, places, side="right") - 1
                found.append(np.stack([node[which], at[which] + places - texts.offsets[which], np.full(len(places), size)]))
        node, at, size = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
        return pa.RecordBatch.from_pydict({"node": node, "at": at.astype(np.int32), "size": size.astype(np.int32)})

    for whole in batches:
        for batch in (whole.slice(i, 100) for i in range(0, whole.num_rows, 100)):
            held.append(batch)
            if sum(b.column("bytes").nbytes for b in held) >= CHUNK_BYTES:
                rows = pa.Table.from_batches(held)
                hashes = rows["hash"].to_numpy()
                upto = int(np.searchsorted(hashes, hashes[-1]))
                if upto:
                    yield settle(rows.slice(0, upto))
                    held = rows.slice(upto).combine_chunks().to_batches()
    if held:
        yield settle(pa.Table.from_batches(held))


def _each_string(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in slices(batches, "bytes"):
        ends = np.repeat(texts.offsets[1:], np.diff(texts.offsets))
        places = np.flatnonzero(ends - np.arange(len(ends)) >= LENGTH)
        which = np.searchsorted(texts.offsets, places, side="right") - 1
        yield pa.RecordBatch.from_pydict({
            "string": texts.span_hashes(places, places + LENGTH, seed=2).astype(np.int64), "node": batch.column("node").to_numpy()[which],
            "at": (batch.column("at").to_numpy()[which] + places - texts.offsets[which]).astype(np.int32),
        })


def _remove(batches: Iterator[pa.RecordBatch], text: str, spans: str, names: tuple[str, ...]) -> Iterator[pa.RecordBatch]:
    for batch, texts in slices(batches, text):
        rows = []
        for d, found in enumerate(batch.column(spans)):
            body = texts.data[texts.offsets[d] : texts.offsets[d + 1]]
            gone = np.zeros(len(body) + 1, dtype=np.int32)
            if found.is_valid:
                at, size = found.values.field("at").to_numpy(), found.values.field("size").to_numpy()
                np.add.at(gone, at, 1)
                np.subtract.at(gone, at + size, 1)
            gone = np.cumsum(gone[:-1]) > 0
            kept = body[~gone].tobytes()
            rows.append((len(body), int(gone.sum()), int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum()), sha256(kept).hexdigest(), kept))
        columns = {n: batch.column(n) for n in batch.schema.names if n not in (text, spans)}
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
        yield pa.RecordBatch.from_pydict(columns | {n: pa.array(c, t) for n, c, t in zip(names, list(zip(*rows)) or [()] * 5, kinds)})


def find_repeats(docs: DataFrame, few: int = FEW, crowd: int = CROWD) -> DataFrame:
    """Spans (``node``, ``at``, ``size``) of repeated strings for documents given as ``node`` and ``text``; equal texts share a node."""
    filed = docs.filter(F.octet_length("text") >= LENGTH).mapInArrow(_file, "hash long, whole long, node long, at int, n int, again boolean")
    counted = filed.groupBy("hash").agg(F.sum(F.when(F.col("again"), 2).otherwise(1)).alias("times"), F.count("*").alias("rows"), F.min("whole").alias("least"), F.max("whole").alias("most"))
    shared = filed.drop("again").join(counted.filter("times > 1").select("hash", ((F.col("least") == F.col("most")) & (F.col("rows") > 1)).alias("equal")), "hash")
    shared = materialize(shared, "shared-runs")
    size = (F.col("n") + LENGTH - 1).alias("size")

    unequal = shared.filter("not equal")
    kinds = materialize(unequal.groupBy("hash", "whole").agg(F.count("*").alias("rows"), F.min(F.struct("node", "at", "n")).alias("sample")), "kinds-of-run")
    open_hashes = kinds.groupBy("hash").agg(F.min("rows").alias("fewest"), F.count("*").alias("kinds")).filter("fewest = 1").select("hash", (F.col("kinds") > crowd).alias("crowded"))
    wanted = kinds.join(open_hashes, "hash").groupBy("sample.node").agg(F.collect_list(F.struct("hash", "whole", "sample.at", "sample.n", "crowded")).alias("wanted"))
    samples = docs.join(wanted, "node").mapInArrow(_cut_out, "hash long, whole long, node long, at int, crowded boolean, bytes binary").dropDuplicates(["hash", "whole"])
    samples = materialize(samples, "run-samples")

    compared = samples.filter("not crowded").repartition("hash").sortWithinPartitions("hash").mapInArrow(partial(_compare, few=few), SPANS)
    strings = samples.filter("crowded").mapInArrow(_each_string, "string long, node long, at int")
    again = strings.groupBy("string").agg(F.count("*").alias("times")).filter("times > 1").select("string")
    alone = strings.join(again, "string").select("node", "at", F.lit(LENGTH).alias("size"))
    copied = unequal.join(kinds.filter("rows > 1").select("hash", "whole"), ["hash", "whole"]).select("node", "at", size)
    return shared.filter("equal").select("node", "at", size).union(copied).union(compared).union(alone)


def remove_repeats(docs: DataFrame, text: str = "text", few: int = FEW, crowd: int = CROWD) -> DataFrame:
    """The columns of ``docs`` but the text, and those below (renamed with an underscore if taken).

    Each byte goes that is covered by a string of ``LENGTH`` bytes which also starts anywhere else, in the same document or another;
    all strings are judged on the input. ``n_bytes`` and ``n_removed`` count bytes, ``n_spans`` the removed runs; ``kept`` holds the remaining
    bytes joined and ``kept_sha256`` their digest. A null text counts as empty; equal texts of that length lose everything; an empty
    table stays empty. Strings and texts are told apart by 64-bit hashes where they are only counted.
    """
    node, of, spans, *names = fresh_names(docs, "node", "of_node", "spans", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept")
    named = docs.withColumn(node, F.xxhash64(F.coalesce(F.col(text), F.lit(""))))
    found = find_repeats(named.select(F.col(node).alias("node"), F.col(text).alias("text")), few, crowd)
    grouped = found.groupBy("node", "at").agg(F.max("size").alias("size")).groupBy("node").agg(F.collect_list(F.struct("at", "size")).alias("spans"))
    joined = named.join(grouped.select(F.col("node").alias(of), F.col("spans").alias(spans)), F.col(node) == F.col(of), "left").drop(node, of)
    zero = F.lit(0).cast("long")
    shape = docs.drop(text).withColumns(dict(zip(names, (zero, zero, zero, F.lit("").cast("string"), F.lit("").cast("binary"))))).schema
    for field in shape:
        field.nullable = True
    return joined.mapInArrow(partial(_remove, text=text, spans=spans, names=tuple(names)), shape)

"""Find and remove benchmark passages in training documents.

The word windows of all benchmark items form a hash set that is broadcast to the tasks.
Tasks hash every window of every document, look the hashes up, and compare
the words themselves before a window counts as a hit. The set is only
broadcast in blocks of bounded size: a benchmark beyond one block costs one more
pass over the documents for each further block.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.llm.arrays import Texts, byte_set, lower_ascii, mix, slices, texts_of
from furrow.llm.frames import fresh_names

WORD_BYTES = byte_set((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))
BLOCK_BYTES = 16 << 20
HITS = "array<struct<item:string,first:int,last:int,start:int,end:int>>"
_HIT = pa.list_(pa.struct([("item", pa.string()), ("first", pa.int32()), ("last", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))


def _split(texts: Texts) -> tuple[Texts, np.ndarray, np.ndarray, np.ndarray]:
    texts = Texts(lower_ascii(texts.data), texts.offsets)
    return texts, *texts.words(WORD_BYTES)


def _windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words."""
    out = np.zeros(max(0, len(hashes) - size + 1), dtype=np.uint64)
    for i in range(size):
        out = out * np.uint64(0xD6E8FEB86659FD93) + hashes[i : i + len(out)]
    return mix(out)


class WindowSet:
    """Normalised word windows of benchmark items: for each length the sorted hashes and the word at which each window starts."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        self.names = [name for name, _ in items]
        self.texts, self.starts, self.ends, self.owner = _split(texts_of(pa.array([t for _, t in items], pa.string())))
        hashes = self.texts.span_hashes(self.starts, self.ends)
        sizes = np.minimum(np.bincount(self.owner, minlength=len(items)), window)[self.owner]
        self.by_length = {}
        for size in np.unique(sizes).tolist():
            found = _windows(hashes, size)
            at = np.flatnonzero((self.owner[: len(found)] == self.owner[size - 1 :]) & (sizes[: len(found)] == size))
            at = at[np.argsort(found[at], kind="stable")]
            self.by_length[size] = found[at], at

    def find(self, texts: Texts, starts: np.ndarray, ends: np.ndarray, owner: np.ndarray) -> list[dict]:
        """Runs of hit words for each text and item."""
        windows: list[dict] = [defaultdict(list) for _ in range(len(texts))]
        hashes = texts.span_hashes(starts, ends)
        for size, (known, places) in self.by_length.items():
            here = _windows(hashes, size)
            sieve = np.zeros(1 << 20, dtype=bool)
            sieve[known >> np.uint64(44)] = True
            maybe = np.flatnonzero(sieve[here >> np.uint64(44)])
            maybe = maybe[owner[maybe] == owner[maybe + size - 1]]
            first, last = (np.searchsorted(known, here[maybe], side=side) for side in ("left", "right"))
            hit = first < last
            for i, a, b in zip(maybe[hit].tolist(), first[hit].tolist(), last[hit].tolist()):
                words = _joined(texts.data, starts, ends, i, size)
                for place in places[a:b].tolist():
                    if _joined(self.texts.data, self.starts, self.ends, place, size) == words:
                        windows[owner[i]][self.names[self.owner[place]]].append((i, i + size))
        return [{item: _runs(found) for item, found in by_item.items()} for by_item in windows]


def _runs(windows: list[tuple[int, int]]) -> list[list[int]]:
    """Windows of any lengths, in any order, joined where they touch or overlap."""
    runs: list[list[int]] = []
    for start, end in sorted(windows):
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([start, end])
    return runs


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, i: int, size: int) -> bytes:
    return b" ".join(data[starts[j] : ends[j]].tobytes() for j in range(i, i + size))


def _scan(batches: Iterator[pa.RecordBatch], load: Callable[[], WindowSet], text: str, words: str, hits: str) -> Iterator[pa.RecordBatch]:
    grams = load()
    for batch, texts in slices(batches, text):
        lowered, starts, ends, owner = _split(texts)
        heads = np.searchsorted(owner, np.arange(len(texts)))
        letters = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
        found = []
        for d, runs in enumerate(grams.find(lowered, starts, ends, owner)):
            begin, place = heads[d], letters[texts.offsets[d]]
            found.append([
                {"item": item, "first": int(a - begin), "last": int(b - begin), "start": int(letters[starts[a]] - place), "end": int(letters[ends[b - 1]] - place)}
                for item, spans in runs.items() for a, b in spans
            ])
        columns = {n: batch.column(n) for n in batch.schema.names if n not in (words, hits)}
        before = batch.column(hits).to_pylist()
        columns[words] = pa.array(np.bincount(owner, minlength=len(texts)), pa.int64())
        columns[hits] = pa.array([(a or []) + b for a, b in zip(before, found)], _HIT)
        yield pa.RecordBatch.from_pydict(columns)


def find_benchmark_text(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text", item: str = "item_id", item_text: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Every column of ``docs`` plus ``n_words`` and ``hits`` (renamed with an underscore if taken).

    A hit holds the item, its run of document words (``first`` to ``last``) and the
    same run in characters (``start`` to ``end``), ends exclusive. An item shorter than the window is
    one window. Null and empty texts have no words; items without words match nothing; an item without
    an id still gives hits, with a null item. Equal rows get equal hits; an empty table stays empty.
    """
    words, hits = fresh_names(docs, "n_words", "hits")
    named = benchmark.select(F.col(item).cast("string").alias("item"), F.col(item_text).alias("text"))
    total = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // block_bytes) or 1
    found = docs.withColumns({words: F.lit(0).cast("long"), hits: F.array().cast(HITS)})
    for b in range(blocks):
        part = named.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == b).collect()
        held = docs.sparkSession.sparkContext.broadcast(WindowSet([(r.item, r.text) for r in part], window))
        found = found.mapInArrow(partial(_scan, load=partial(getattr, held, "value"), text=text, words=words, hits=hits), found.schema)
    return found


def covered(hits: Column) -> Column:
    """Merged hits in document order, without items: words ``first`` to ``last``, characters ``start`` to ``end``."""
    ordered = F.array_sort(F.transform(hits, lambda h: F.struct(h["first"].alias("first"), h["last"].alias("last"), h["start"].alias("start"), h["end"].alias("end"))))

    def add(done: Column, h: Column) -> Column:
        tail = F.try_element_at(done, F.lit(-1))
        longer = F.struct(tail["first"].alias("first"), F.greatest(tail["last"], h["last"]).alias("last"), tail["start"].alias("start"), F.greatest(tail["end"], h["end"]).alias("end"))
        joined = F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(longer))
        return F.when((F.size(done) > 0) & (h["first"] <= tail["last"]), joined).otherwise(F.concat(done, F.array(h)))

    return F.aggregate(ordered, F.array().cast("array<struct<first:int,last:int,start:int,end:int>>"), add)


def remove_benchmark_text(docs: DataFrame, benchmark: DataFrame, whole_documents: bool = True, text: str = "text", **options) -> DataFrame:
    """``docs`` without the documents that hold benchmark windows, or with only those passages cut out.

    Returns the columns of ``docs``; edge cases are those of :func:`find_benchmark_text`.
    """
    hits = fresh_names(docs, "n_words", "hits")[1]
    found = find_benchmark_text(docs, benchmark, text=text, **options)
    if whole_documents:
        return found.filter(F.size(hits) == 0).select(*docs.columns)
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    body = F.col(text)
    cut = F.aggregate(
        covered(F.col(hits)), start,
        lambda s, h: F.struct(h["end"].alias("at"), F.concat(s["text"], F.substring(body, s["at"] + 1, h["start"] - s["at"])).alias("text")),
        lambda s: F.concat(s["text"], F.substring(body, s["at"] + 1, F.length(body))),
    )
    return found.withColumn(text, F.when(F.size(hits) > 0, cut).otherwise(body)).select(*docs.columns)

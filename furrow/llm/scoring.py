"""Log probability of documents under two models of the corpus.

The main model is prediction by partial matching over bytes: a trie of
contexts up to ``ORDER`` bytes long. A byte that a context has not seen costs an escape to the next shorter
one, whose counts then leave out the bytes already ruled out. Spark counts the
byte strings of all texts and cuts them by the two bytes before the last one, which leaves all that a string's probability
needs in one range. The most frequent strings go to the tasks with their answers, as arrays of bounded size; a text's other
strings are joined with theirs.

The second model has word counts with add-one smoothing. Its vocabulary grows with the corpus,
so it is never held in one place: tasks send the words of many documents, packed by hash range,
to where that range is counted, and get back sums by document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm.arrays import NOT_SPACE, Texts, lower_ascii, mix, slices
from furrow.llm.frames import fresh_names, materialize

ORDER = 4
#: Most byte strings whose answers go to every task. The answers to the rest come through a join.
AT_HAND = 1 << 21
#: Byte strings in a range of contexts.
STRINGS_PER_RANGE = 1 << 20
PACK_BYTES = 1 << 22
#: Text per hash range of the vocabulary; ranges grow in number, not in size.
RANGE_BYTES = 32 << 20
_START, _END = 0xFF, 0xFE  # never occur in UTF-8


def byte_strings(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """For each byte, and an end mark after each text: it and the ``ORDER`` bytes before it, as one number; and where texts start."""
    n, gap = len(texts), ORDER + 1
    framed = np.full(len(texts.data) + gap * n, _START, dtype=np.uint8)
    framed[np.arange(len(texts.data)) + np.repeat(np.arange(n) * gap + ORDER, np.diff(texts.offsets))] = texts.data
    framed[texts.offsets[1:] + np.arange(n) * gap + ORDER] = _END
    wide = framed.astype(np.uint64)
    codes = np.zeros(max(0, len(framed) - ORDER), dtype=np.uint64)
    for i in range(gap):
        codes = codes << np.uint64(8) | wide[i : i + len(codes)]
    return codes[framed[ORDER:] != _START], texts.offsets[:-1] + np.arange(n)


class Trie:
    """Log10 probabilities of the next byte after up to ``ORDER`` bytes.

    ``pairs`` counts all strings of two bytes; the longer ones may be those of some two-byte contexts only.
    """

    def __init__(self, codes: np.ndarray, counts: np.ndarray, pairs: tuple[np.ndarray, np.ndarray] | None = None):
        self.grams, self.counts, self.contexts, self.totals, self.kinds = [], [], [], [], []
        for k in range(ORDER + 1):
            known, times = pairs if pairs and k < 2 else (codes, counts)
            grams, at = np.unique(known & np.uint64((1 << 8 * (k + 1)) - 1), return_inverse=True)
            own = np.bincount(at, weights=times, minlength=len(grams))
            contexts, at = np.unique(grams >> np.uint64(8), return_inverse=True)
            self.grams.append(grams)
            self.counts.append(own)
            self.contexts.append(contexts)
            self.totals.append(np.bincount(at, weights=own, minlength=len(contexts)))
            self.kinds.append(np.bincount(at, minlength=len(contexts)))
        self.ruled_out = [None] + [self._ruled_out(k) for k in range(1, ORDER + 1)]

    def _ruled_out(self, k: int) -> np.ndarray:
        """For each context of ``k`` bytes: counts, one byte shorter, of the bytes it has seen."""
        shorter = np.searchsorted(self.grams[k - 1], self.grams[k] & np.uint64((1 << 8 * k) - 1))
        at = np.searchsorted(self.contexts[k], self.grams[k] >> np.uint64(8))
        return np.bincount(at, weights=self.counts[k - 1][shorter], minlength=len(self.contexts[k]))

    def log10(self, codes: np.ndarray) -> np.ndarray:
        """Follow the escapes of each byte string from the longest context down."""
        out, todo = np.zeros(len(codes)), np.arange(len(codes))
        gone, seen = np.zeros(len(codes)), np.zeros(len(codes))  # counts and kinds ruled out by the longer context
        for k in range(ORDER, -1, -1):
            part = codes[todo] & np.uint64((1 << 8 * (k + 1)) - 1)
            at, known = _find(self.contexts[k], part >> np.uint64(8))
            if not len(self.contexts[k]):
                continue
            kinds = np.where(known, self.kinds[k][at] - seen[todo], 0)
            total = np.where(known, self.totals[k][at] - gone[todo], 0) + kinds
            own, hit = _find(self.grams[k], part)
            hit &= known
            out[todo[hit]] += np.log10(self.counts[k][own[hit]] / total[hit])
            escape = ~hit & (kinds > 0)
            out[todo[escape]] += np.log10(kinds[escape] / total[escape])
            if k:
                gone[todo] = np.where(known, self.ruled_out[k][at], 0)
            seen[todo] = np.where(known, self.kinds[k][at], 0)
            todo = todo[~hit]
        out[todo] -= np.log10(np.maximum(256 - seen[todo], 1))
        return out


class Answers:
    """Log10 probabilities of some byte strings, in a table with open addressing."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.mask = np.uint64((1 << max(4, (2 * len(keys)).bit_length())) - 1)
        self.keys = np.zeros(int(self.mask) + 1, dtype=np.uint64)
        self.values = np.zeros(int(self.mask) + 1, dtype=np.float32)
        slots = mix(keys) & self.mask
        while len(keys):
            free = np.flatnonzero(self.keys[slots] == 0)
            first = free[np.unique(slots[free], return_index=True)[1]]
            self.keys[slots[first]], self.values[slots[first]] = keys[first], values[first]
            rest = np.ones(len(keys), dtype=bool)
            rest[first] = False
            keys, values, slots = keys[rest], values[rest], (slots[rest] + np.uint64(1)) & self.mask

    def look_up(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The answer to each string, or 0, and the places of those without one."""
        slots = mix(codes) & self.mask
        out, todo, missing = self.values[slots].astype(float), np.flatnonzero(self.keys[slots] != codes), [np.zeros(0, np.int64)]
        while len(todo):
            empty = self.keys[slots[todo]] == 0
            missing.append(todo[empty])
            todo = todo[~empty]
            slots[todo] = (slots[todo] + np.uint64(1)) & self.mask
            found = self.keys[slots[todo]] == codes[todo]
            out[todo[found]] = self.values[slots[todo[found]]]
            todo = todo[~found]
        unanswered = np.sort(np.concatenate(missing))
        out[unanswered] = 0
        return out, unanswered


def _find(ordered: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(ordered):
        return np.zeros(len(wanted), dtype=int), np.zeros(len(wanted), dtype=bool)
    at = np.minimum(np.searchsorted(ordered, wanted), len(ordered) - 1)
    return at, ordered[at] == wanted


def _count_strings(batches: Iterator[pa.RecordBatch], text: str, training: str) -> Iterator[pa.RecordBatch]:
    for batch, texts in slices(batches, text, size=PACK_BYTES):
        codes, heads = byte_strings(texts)
        learnt = np.repeat(batch.column(training).to_numpy(zero_copy_only=False).astype(bool), np.diff(np.append(heads, len(codes))))
        codes, at, counts = np.unique(codes, return_inverse=True, return_counts=True)
        yield pa.RecordBatch.from_pydict({"code": codes.astype(np.int64), "n": counts.astype(np.int64), "learnt": np.bincount(at, weights=learnt, minlength=len(codes)).astype(np.int64)})


def _answer_strings(table: pa.Table, pairs: tuple[np.ndarray, np.ndarray]) -> pa.Table:
    codes, learnt = table["code"].to_numpy().astype(np.uint64), table["learnt"].to_numpy()
    trie = Trie(codes[learnt > 0], learnt[learnt > 0], pairs)
    return pa.table({"code": table["code"], "n": table["n"], "log10": trie.log10(codes)})


def answer_strings(docs: DataFrame, training: str, text: str = "text") -> DataFrame:
    """``code``, ``n`` and ``log10`` of every byte string in all texts: how often it occurs, and how probable training texts make its last byte."""
    counted = docs.select(text, training).mapInArrow(partial(_count_strings, text=text, training=training), "code long, n long, learnt long")
    counted = materialize(counted.groupBy("code").agg(F.sum("n").alias("n"), F.sum("learnt").alias("learnt")), "byte-strings")
    pair = F.col("code").bitwiseAND(F.lit(0xFFFF))
    rows = counted.filter("learnt > 0").groupBy(pair.alias("pair")).agg(F.sum("learnt").alias("learnt")).toArrow()  # at most 65,536
    pairs = rows["pair"].to_numpy().astype(np.uint64), rows["learnt"].to_numpy()
    ranges = -(-counted.count() // STRINGS_PER_RANGE) or 1
    context = F.pmod(F.xxhash64(F.shiftright("code", 8).bitwiseAND(F.lit(0xFFFF))), F.lit(ranges))
    answered = counted.groupBy(context).applyInArrow(lambda table: _answer_strings(table, pairs), "code long, n long, log10 double")
    return materialize(answered, "string-answers")


def _at_hand(answered: DataFrame, size: int) -> Answers:
    """The answers to the most frequent strings, at most ``size``."""
    least, held = 1, answered.count()
    while held > size:
        least *= 2
        held = answered.filter(F.col("n") >= least).count()
    rows = answered.filter(F.col("n") >= least).select("code", "log10").toArrow()
    return Answers(rows["code"].to_numpy().astype(np.uint64), rows["log10"].to_numpy())


def _pack(batches: Iterator[pa.RecordBatch], answers, text: str, training: str, ranges: int, names: list[str], shape: pa.Schema) -> Iterator[pa.RecordBatch]:
    """One row for each document, and the words of each pack by hash range."""
    pack_of, place_of, score_of, tokens_of, range_of, words_of, rare_of = names
    task = TaskContext.get().partitionId() << 32
    for number, (batch, texts) in enumerate(slices(batches, text, rows=1 << 15, size=PACK_BYTES)):
        n, pack = len(texts), task + number
        codes, heads = byte_strings(texts)
        logs, rare = answers.value.look_up(codes)
        rare_ends = np.append(np.searchsorted(rare, heads), len(rare)).astype(np.int32)
        lowered = Texts(lower_ascii(texts.data), texts.offsets)
        starts, ends, owner = lowered.words(NOT_SPACE)
        rows = {c: batch.column(c) for c in batch.schema.names if c != text}
        rows |= {pack_of: np.full(n, pack), place_of: np.arange(n), score_of: np.add.reduceat(logs, heads), tokens_of: np.bincount(owner, minlength=n) + 1}
        rows[rare_of] = pa.ListArray.from_arrays(pa.array(rare_ends), pa.array(codes[rare].astype(np.int64)))
        yield _shaped(rows, n, shape)

        hashes, at = np.unique(lowered.span_hashes(starts, ends), return_inverse=True)
        pairs, times = np.unique(at * n + owner, return_counts=True)
        word, doc = pairs // n, pairs % n
        learnt = batch.column(training).to_numpy(zero_copy_only=False).astype(bool)
        train = np.bincount(word, weights=times * learnt[doc], minlength=len(hashes)).astype(np.uint32)
        edges = np.searchsorted(_range(hashes, ranges), np.arange(ranges + 1))
        inner = np.searchsorted(word, edges)
        found = [r for r in range(ranges) if edges[r] < edges[r + 1]]
        packed = []
        for r in found:
            w, p = slice(edges[r], edges[r + 1]), slice(inner[r], inner[r + 1])
            per_word = np.bincount(word[p] - edges[r], minlength=edges[r + 1] - edges[r]).astype(np.uint16)
            packed.append(b"".join([np.array([edges[r + 1] - edges[r], inner[r + 1] - inner[r]], np.uint32).tobytes(), *(x.tobytes() for x in (hashes[w], train[w], per_word, doc[p].astype(np.uint16), times[p].astype(np.uint32)))]))
        if found:
            yield _shaped({pack_of: np.full(len(found), pack), range_of: np.array(found), words_of: pa.array(packed, pa.binary())}, len(found), shape)


def _range(hashes: np.ndarray, ranges: int) -> np.ndarray:
    """Which of ``ranges`` equal parts of the hash space each hash is in; keeps their order."""
    return ((hashes >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)


def _shaped(columns: dict, rows: int, shape: pa.Schema) -> pa.RecordBatch:
    arrays = []
    for field in shape:
        column = columns.get(field.name)
        column = pa.nulls(rows, field.type) if column is None else column if isinstance(column, pa.Array) else pa.array(column)
        arrays.append(column if column.type == field.type else column.cast(field.type))
    return pa.RecordBatch.from_arrays(arrays, schema=shape)


def _unpack(packed: bytes) -> list[np.ndarray]:
    words, pairs = np.frombuffer(packed, np.uint32, 2)
    out, at = [], 8
    for kind, n in ((np.uint64, words), (np.uint32, words), (np.uint16, words), (np.uint16, pairs), (np.uint32, pairs)):
        out.append(np.frombuffer(packed, kind, int(n), at))
        at += int(n) * np.dtype(kind).itemsize
    return out


def _sum_range(table: pa.Table) -> pa.Table:
    """Count one hash range over the corpus and answer each pack with sums by document."""
    packs = [_unpack(x.as_py()) for x in table["words"]]
    hashes, at = np.unique(np.concatenate([p[0] for p in packs]), return_inverse=True)
    counts = np.bincount(at, weights=np.concatenate([p[1] for p in packs]), minlength=len(hashes))
    logs, known, answers, begin = np.log10(counts + 1), counts > 0, [], 0
    for _, train, per_word, doc, times in packs:
        word = np.repeat(at[begin : begin + len(train)], per_word)
        begin += len(train)
        docs, which = np.unique(doc, return_inverse=True)
        answers.append(b"".join([docs.astype(np.uint16).tobytes(), np.bincount(which, weights=times * logs[word]).tobytes(), np.bincount(which, weights=times * known[word]).tobytes()]))
    first = np.arange(len(packs)) == 0
    return pa.table({
        "pack": table["pack"], "sums": pa.array(answers, pa.binary()),
        "tokens": pa.array(np.where(first, counts.sum(), 0).astype(np.int64)), "kinds": pa.array(np.where(first, known.sum(), 0).astype(np.int64)),
    })


def _answer(rows: pa.Table, sums: pa.Table, place: str, logs: str, known: str) -> pa.Table:
    where = rows[place].to_numpy()
    total = np.zeros((2, int(where.max(initial=-1)) + 1))
    for packed in sums["sums"]:
        packed = packed.as_py()
        n = len(packed) // 18
        docs = np.frombuffer(packed, np.uint16, n)
        total[:, docs] += np.stack([np.frombuffer(packed[2 * n :], np.float64, n), np.frombuffer(packed[10 * n :], np.float64, n)])
    return rows.append_column(logs, pa.array(total[0][where])).append_column(known, pa.array(total[1][where].astype(np.int64)))


def score_documents(docs: DataFrame, training: str, text: str = "text", at_hand: int = AT_HAND) -> DataFrame:
    """The columns of ``docs`` but the text, and those below (renamed with an underscore if taken).

    ``training`` names a boolean column; both models learn from the rows where it is true. ``n_tokens`` counts the words and one
    end mark, ``n_known`` those that occur in training; ``train_tokens`` is the size of the training texts;
    ``base_score`` and ``score`` are log10 probabilities of the whole text under the word and the byte model. Null and empty texts
    hold the end mark alone. Equal texts get equal scores, and an empty table stays empty.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    names = fresh_names(docs, "pack", "place", "score", "n_tokens", "hash_range", "words", "word_logs", "n_known", "train_tokens", "base_score", "train_kinds", "rare_strings")
    pack, place, score, tokens, hash_range, words, logs, known, train_tokens, base, kinds, rare = names
    learnt = F.coalesce(F.col(training), F.lit(False))
    docs = docs.withColumn(training, learnt)
    n_train, size = docs.agg(F.sum(F.col(training).cast("long")), F.sum(F.octet_length(text))).first()
    answered = answer_strings(docs, training, text)
    answers = docs.sparkSession.sparkContext.broadcast(_at_hand(answered, at_hand))
    kept = [c for c in docs.columns if c != text]
    empty = docs.select(*kept).withColumns({
        pack: F.lit(None).cast("long"), place: F.lit(None).cast("int"), score: F.lit(None).cast("double"), tokens: F.lit(None).cast("long"),
        hash_range: F.lit(None).cast("int"), words: F.lit(None).cast("binary"), rare: F.lit(None).cast("array<long>"),
    })
    for field in empty.schema:
        field.nullable = True
    shape = empty.schema
    for field in shape:
        field.nullable = True
    pack_rows = partial(_pack, answers=answers, text=text, training=training, ranges=max(1, -(-(size or 0) // RANGE_BYTES)), names=[*names[:6], rare], shape=to_arrow_schema(shape))
    packed = materialize(docs.mapInArrow(pack_rows, shape), "word-packs")

    ranges = packed.filter(F.col(hash_range).isNotNull()).select(F.col(pack).alias("pack"), F.col(hash_range).alias("range"), F.col(words).alias("words"))
    sums = materialize(ranges.groupBy("range").applyInArrow(_sum_range, "pack long, sums binary, tokens long, kinds long"), "word-sums")
    n_words, n_kinds = sums.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("kinds"), F.lit(0))).first()
    n_train = n_train or 0
    all_tokens, all_kinds = n_words + n_train, n_kinds + (n_train > 0)

    texts = packed.filter(F.col(hash_range).isNull())
    rows = texts.drop(hash_range, words, rare)
    shape = rows.withColumns({logs: F.lit(0.0), known: F.lit(0).cast("long")}).schema
    for field in shape:
        field.nullable = True
    scored = rows.groupBy(pack).cogroup(sums.groupBy("pack")).applyInArrow(partial(_answer, place=place, logs=logs, known=known), shape)
    asked = texts.select(F.col(pack).alias("of_pack"), F.col(place).alias("of_place"), F.explode(rare).alias("code")).join(answered, "code")
    more, of_pack, of_place = fresh_names(scored, "more", "of_pack", "of_place")
    sums_of_rare = asked.groupBy(F.col("of_pack").alias(of_pack), F.col("of_place").alias(of_place)).agg(F.sum("log10").alias(more))
    scored = scored.join(sums_of_rare, (F.col(pack) == F.col(of_pack)) & (F.col(place) == F.col(of_place)), "left")
    ends = float(np.log10(n_train + 1))
    return scored.withColumns({
        train_tokens: F.lit(all_tokens).cast("long"),
        known: F.col(known) + int(n_train > 0),
        score: F.col(score) + F.coalesce(more, F.lit(0.0)),
        base: F.col(logs) + ends - F.col(tokens) * float(np.log10(all_tokens + all_kinds + 1)),
    }).select(*kept, tokens, known, train_tokens, base, score)

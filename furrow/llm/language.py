"""Language of a text by the nearest centroid of TF-IDF weighted letter trigrams.

Each language gets several centroids, found by spherical k-means over a
bounded sample of labelled texts. A text takes the language of the centroid with the largest cosine,
and is rejected if it lies much further from it than the sample's texts do.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.llm.arrays import SLICE_BYTES, mix, slices, texts_of
from furrow.llm.frames import fresh_names

FEATURES = 1 << 13
UNKNOWN = "und"
#: Rows whose trigram counts are held at once.
ROWS = 256

_IS_SPACE = np.ones(256, dtype=bool)
_IS_SPACE[[*range(0x61, 0x7B), *range(0x80, 0x100)]] = False


def trigram_counts(texts: pa.Array) -> np.ndarray:
    """Hashed counts of byte trigrams over lower-case letters, one row per text; anything else is a space."""
    nothing, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
    spaced = pc.binary_join_element_wise(nothing, pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), "")), nothing, space)
    padded = texts_of(spaced)
    data = np.where(_IS_SPACE[padded.data], np.uint8(32), padded.data).astype(np.uint64)
    owner = np.repeat(np.arange(len(padded)), np.diff(padded.offsets))
    a, b, c = data[:-2], data[1:-1], data[2:]
    whole = (owner[:-2] == owner[2:]) & (b != 32) | (owner[:-2] == owner[2:]) & (a != 32) & (c != 32)
    features = mix((a << np.uint64(16) | b << np.uint64(8) | c)[whole]) % np.uint64(FEATURES)
    return np.bincount(owner[:-2][whole] * FEATURES + features.astype(np.int64), minlength=len(padded) * FEATURES).reshape(-1, FEATURES).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _clusters(rows: np.ndarray, k: int, seed: int) -> np.ndarray:
    """Spherical k-means; empty clusters keep their old centre."""
    rng = np.random.default_rng(seed)
    centres = rows[rng.choice(len(rows), min(k, len(rows)), replace=False)]
    for _ in range(12):
        nearest = (rows @ centres.T).argmax(axis=1)
        centres = np.stack([_unit(rows[nearest == j].sum(axis=0, keepdims=True))[0] if (nearest == j).any() else centres[j] for j in range(len(centres))])
    return centres


@dataclass
class LanguageModel:
    languages: list[str]  # of each centroid
    centroids: np.ndarray
    idf: np.ndarray
    least: np.ndarray  # cosine below which a text is rejected, by centroid

    def vectors(self, texts: pa.Array) -> np.ndarray:
        return _unit(np.log1p(trigram_counts(texts)) * self.idf)

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, cosine to its nearest centroid, and whether that is too far."""
        lettered = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.ones(len(texts), dtype=bool)
        cosines = self.vectors(texts) @ self.centroids.T
        best = cosines.argmax(axis=1)
        score = np.where(lettered, np.clip(cosines.max(axis=1), 0, 1), 0).astype(float)
        return [self.languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered)], score, ~lettered | (score < self.least[best])


def draw_texts(labelled: DataFrame, per_language: int, seed: int) -> DataFrame:
    """The ``per_language`` different texts with the lowest seeded hashes of each ``lang``, or all if there are fewer."""
    hashed = labelled.select("lang", "text", F.xxhash64(F.lit(seed), "text").alias("h"))
    counts = {r.lang: r["count"] for r in hashed.select("lang", "h").distinct().groupBy("lang").count().collect()}
    if not counts:
        return labelled.select("lang", "text").limit(0)
    # Twice as many by share first, so that only a few texts of each language are put in order.
    share = F.create_map(*[x for k, n in counts.items() for x in (F.lit(k), F.lit(min(1.0, (2 * per_language + 50) / n)))])
    near = hashed.filter(F.shiftrightunsigned("h", 11) <= share[F.col("lang")] * float(1 << 53)).dropDuplicates(["lang", "h"])
    place = F.row_number().over(Window.partitionBy("lang").orderBy("h"))
    return near.withColumn("place", place).filter(F.col("place") <= per_language).select("lang", "text")


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", per_language: int = 400, clusters: int = 4, slack: float = 0.5, seed: int = 5) -> LanguageModel:
    """Fit centroids on at most ``per_language`` different whole texts of each language, taken by a seeded hash of the text.

    The sample is the only thing that reaches the driver. Texts beyond 256 KiB and rows without text or label aren't
    sampled. A text is rejected later if its cosine is under ``slack`` times the lowest percent of the sample's.
    """
    usable = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}") & (F.octet_length("text") <= SLICE_BYTES // 8))
    sample = draw_texts(usable, per_language, seed).toPandas().sort_values(["lang", "text"])
    if sample.empty:
        return LanguageModel([], np.zeros((0, FEATURES), np.float32), np.ones(FEATURES, np.float32), np.zeros(0))
    raw = np.concatenate([trigram_counts(pa.array(sample.text[i : i + ROWS], pa.large_string())) for i in range(0, len(sample), ROWS)])
    idf = np.log((1 + len(raw)) / (1 + (raw > 0).sum(axis=0))).astype(np.float32) + 1
    rows, languages, centroids, least = _unit(np.log1p(raw) * idf), [], [], []
    for language in sorted(sample.lang.unique()):
        own = rows[(sample.lang == language).to_numpy()]
        centres = _clusters(own, clusters, seed)
        languages += [language] * len(centres)
        centroids.append(centres)
        least += [slack * float(np.quantile((own @ centres.T).max(axis=1), 0.01))] * len(centres)
    return LanguageModel(languages, np.concatenate(centroids), idf, np.array(least))


def _predict(batches: Iterator[pa.RecordBatch], model, text: str, names: tuple[str, str, str]) -> Iterator[pa.RecordBatch]:
    for batch, _ in slices(batches, text, ROWS):
        language, score, rejected = model.value.predict(batch.column(text))
        added = dict(zip(names, (pa.array(language, pa.string()), pa.array(score, pa.float64()), pa.array(rejected))))
        yield pa.RecordBatch.from_pydict({n: batch.column(n) for n in batch.schema.names} | added)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Every column of ``docs`` plus ``lang_pred``, ``score`` and ``rejected`` (renamed with an underscore if taken).

    A null text, or one without a letter, is ``und`` with score 0 and is rejected. Any other text gets a learned
    language, even a rejected one. Whole texts count; equal texts get equal results; an empty table stays empty.
    """
    names = fresh_names(docs, "lang_pred", "score", "rejected")
    held = docs.sparkSession.sparkContext.broadcast(model)
    shape = docs.withColumns(dict(zip(names, (F.lit("").cast("string"), F.lit(0.0), F.lit(True))))).schema
    for field in shape:
        field.nullable = True
    return docs.mapInArrow(partial(_predict, model=held, text=text, names=tuple(names)), shape)

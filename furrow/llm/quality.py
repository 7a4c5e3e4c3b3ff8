"""Quality rules with thresholds that adapt to each language and source.

Every document gets exact counts (word lengths, symbols, repeated lines and
repeated word windows). A mergeable quantile sketch per language and source
then gives the usual range and the spread of each measure, and a document is
dropped if a measure lies far outside what its own group shows. All of it
is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.llm.frames import fresh_names, materialize

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8

#: Measures with an upper limit per group, and the spread that counts where a group shows less, so that equal values leave some room.
LEAST_SPREAD = {"symbol_rate": 0.005, "dup_line_rate": 0.02, "repeat_rate": 0.02, "upper_rate": 0.001, "word_length": 0.05}
#: Share of a group's documents whose values are usual.
USUAL = 0.9


def joined_hashes(hashes: Column, step: int) -> Column:
    """Hash of each value together with the one ``step`` places on. Pass a plain column: Spark would work out a longer expression twice."""
    return F.zip_with(hashes, F.slice(hashes, F.lit(1 + step), F.lit(1 << 30)), lambda a, b: F.xxhash64(a, b))


def repeated_starts(ordered: Column) -> Column:
    """Sorted positions of the windows whose hash also stands beside them in ``ordered``."""
    nothing = F.array(F.struct(F.lit(None).cast("long").alias("h"), F.lit(None).cast("int").alias("i")))
    same = lambda x, y: F.coalesce(x["h"] == y["h"], F.lit(False))
    before = F.zip_with(ordered, F.concat(nothing, ordered), lambda x, y: F.struct(x["h"].alias("h"), x["i"].alias("i"), same(x, y).alias("twice")))
    both = F.zip_with(before, F.slice(ordered, F.lit(2), F.size(ordered)), lambda x, y: F.when(x["twice"] | same(x, y), x["i"]))
    return F.array_sort(F.filter(both, lambda i: i.isNotNull()))


def _covered(starts: Column) -> Column:
    """Words covered by windows at these sorted starts."""
    ends = F.concat(F.slice(starts, F.lit(2), F.size(starts)), F.array(F.lit(2147483647)))
    return F.aggregate(F.zip_with(starts, ends, lambda a, b: F.when(a.isNotNull(), F.least(F.lit(WINDOW), b - a)).otherwise(0)), F.lit(0), lambda s, x: s + x)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the struct ``measures`` (renamed if taken) with exact counts of each whole text."""
    name, words, lines, ones, twos, fours, windows, ordered, starts = fresh_names(
        docs, "measures", "words", "lines", "ones", "twos", "fours", "windows", "ordered", "starts"
    )
    body = F.coalesce(F.col(text), F.lit(""))
    has_word = lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    sized = (
        docs.withColumn(words, F.filter(F.split(body, SPACES), lambda w: w != ""))
        .withColumn(lines, F.filter(F.split(body, "\n"), has_word))
        .withColumn(ones, F.transform(words, lambda w: F.xxhash64(w)))
        .withColumn(twos, joined_hashes(F.col(ones), 1))
        .withColumn(fours, joined_hashes(F.col(twos), 2)).drop(ones, twos)
        .withColumn(windows, F.slice(joined_hashes(F.col(fours), 4), F.lit(1), F.greatest(F.size(words) - WINDOW + 1, F.lit(0)))).drop(fours)
        .withColumn(ordered, F.when(F.size(F.array_distinct(windows)) < F.size(windows), F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
        .withColumn(starts, F.coalesce(repeated_starts(F.col(ordered)), F.array().cast("array<int>")))
    )
    count = lambda c: c.cast("long")
    return sized.withColumn(name, F.struct(
        count(F.size(words)).alias("n_words"),
        count(F.length(F.regexp_replace(body, SPACES, ""))).alias("word_chars"),
        count(F.regexp_count(body, F.lit(SYMBOLS))).alias("n_symbols"),
        count(F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"),
        count(_covered(F.col(starts))).alias("n_repeat_words"),
        count(F.size(lines)).alias("n_lines"),
        count(F.regexp_count(body, F.lit(r"\p{Lu}"))).alias("n_upper"),
    )).drop(words, lines, windows, ordered, starts)


def group_limits(rates: DataFrame, groups: list[str], steps: float) -> DataFrame:
    """The ``groups`` columns and the highest value of each measure that is still usual there, by quantile sketches."""
    sketches = rates.groupBy(*groups).agg(*[F.kll_sketch_agg_double(k).alias(k) for k in LEAST_SPREAD])

    def limit(name: str) -> Column:
        q = lambda p: F.kll_sketch_get_quantile_double(name, F.lit(p))
        return (q(USUAL) + steps * F.greatest(F.lit(LEAST_SPREAD[name]), q(0.75) - q(0.25))).alias(name)

    return sketches.select(*groups, *[limit(k) for k in LEAST_SPREAD])


def judge(
    docs: DataFrame, text: str = "text", groups: tuple[str, ...] = ("lang", "source"), steps: float = 8.0,
    min_words: int = 20, max_repeat_percent: int = 30, keep_text: bool = True,
) -> DataFrame:
    """Every column of ``docs`` (without the text, if ``keep_text`` is false) plus ``measures``, ``base_failed`` and ``kept`` (renamed with an underscore if taken).

    ``base_failed`` holds the fixed rule: under ``min_words`` words, or too many
    repeated ones. ``kept`` also asks that no measure lies more than ``steps``
    spreads above the 90th percentile of its language and source. The spread is the distance from
    the first to the third quartile, with a small floor, so a uniform group doesn't drop its
    own. Null texts have no words and fail; null group values form a group
    of their own; equal rows get equal verdicts; an empty table stays empty.
    """
    measures, base_failed, kept, limits = fresh_names(docs, "measures", "base_failed", "kept", "limits")
    measured = measure(docs, text)
    measured = materialize(measured if keep_text else measured.drop(text), "measured-documents")
    m = lambda c: F.col(f"`{measures}`.{c}")
    rate = lambda a, b: F.coalesce(F.try_divide(m(a), m(b)), F.lit(0.0))
    rates = {
        "symbol_rate": rate("n_symbols", "word_chars"), "dup_line_rate": rate("n_dup_lines", "n_lines"),
        "repeat_rate": rate("n_repeat_words", "n_words"), "upper_rate": rate("n_upper", "word_chars"), "word_length": rate("word_chars", "n_words"),
    }
    keys = [F.col(g).alias(f"g{i}") for i, g in enumerate(groups)]
    names = [f"g{i}" for i in range(len(groups))]
    bounds = group_limits(measured.select(*keys, *[v.alias(k) for k, v in rates.items()]), names, steps).select(F.struct("*").alias(limits))
    same = F.lit(True)
    for g, n in zip(groups, names):
        same = same & F.col(g).eqNullSafe(F.col(f"`{limits}`.{n}"))
    failed = (m("n_words") < min_words) | (100 * m("n_repeat_words") > max_repeat_percent * m("n_words"))
    usual = F.lit(True)
    for k, v in rates.items():
        usual = usual & (v <= F.col(f"`{limits}`.{k}"))
    return measured.join(bounds, same).withColumn(base_failed, failed).withColumn(kept, ~F.col(base_failed) & usual).drop(limits)

"""Mix sources to target weights, with exact block quotas for every output shard.

Each source gets a share of all words by its weight, but is never repeated
more than ``max_repeats`` times; what it cannot use goes to the others. The
documents of a source fall into blocks by a seeded hash, which is a random
permutation that reruns repeat. Whole passes over a source take all its blocks;
the last, partial pass takes blocks in order up to the target, and cuts inside one.

A splitting tree deals the drawn blocks to output shards. At each node a fresh
permutation of the node's blocks is cut in half, so the number of blocks each
source sends left follows the multivariate hypergeometric law and both halves
are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.llm.frames import fresh_names

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_BITS = 8


def source_targets(sizes: DataFrame, weights: tuple[int, ...], max_repeats: int) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    Weights repeat over the sources in code point order, null last. The level
    at which sources fill up is the largest share per weight that is left
    when the sources that fill up first are taken out.
    """
    by_name = Window.partitionBy().orderBy(F.col("source").asc_nulls_last())
    by_fill = Window.partitionBy().orderBy("fill", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    before = lambda c: F.coalesce(F.sum(c).over(by_fill), F.lit(0))
    return (
        sizes.withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * max_repeats)
        .withColumn("fill", F.col("cap") / F.col("weight"))
        .withColumn("level", (F.sum("source_size").over(everything) - before("cap")) / (F.sum("weight").over(everything) - before("weight")))
        .withColumn("target", F.least(F.col("cap").cast("double"), F.col("weight") * F.max("level").over(everything)))
        .select("source", "source_size", "target")
    )


def _deal(draws: DataFrame, levels: int, seed: int) -> DataFrame:
    """Split the drawn blocks in halves, ``levels`` times; ``shard`` is the leaf."""
    draws = draws.withColumn("shard", F.lit(0))
    for level in range(levels):
        node = Window.partitionBy("shard")
        order = node.orderBy(F.xxhash64(F.lit(seed + level), "source", "block", "turn"), "source", "block", "turn")
        left = 2 * F.row_number().over(order) <= F.count(F.lit(1)).over(node) + F.col("shard") % 2
        draws = draws.withColumn("shard", F.col("shard") * 2 + F.when(left, 0).otherwise(1))
    return draws


def plan_mixture(
    docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3, shard_bits: int = 3, seed: int = 17,
    key: str = "doc_id", text: str = "text", source: str = "source",
) -> DataFrame:
    """Every column of ``docs`` plus how the mixture uses the document.

    Added (renamed with an underscore if taken): ``size`` in words,
    ``source_size``, ``target`` of its source, ``taken`` words and ``shards``,
    one output shard for each time the document is drawn. A null text has no
    words; a null source is a source of its own. Equal rows are drawn
    independently of their order. A document without words is drawn with its
    block but takes nothing. An empty table gives an empty result.
    """
    size, source_size, target, taken, shards, block, ticket = fresh_names(docs, "size", "source_size", "target", "taken", "shards", "block", "ticket")
    drawn_by = F.xxhash64(F.lit(seed), F.col(key), F.col(text))
    numbered = (
        docs.withColumn(size, F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long"))
        .withColumn(ticket, F.shiftrightunsigned(drawn_by, 1))
        .withColumn(block, F.shiftright(F.col(ticket), 63 - BLOCK_BITS).cast("int"))
    )
    slim = numbered.select(F.col(source).alias("source"), F.col(size).alias("size"), F.col(block).alias("block"), F.col(ticket).alias("ticket"))
    blocks = slim.groupBy("source", "block").agg(F.sum("size").alias("block_size"))

    per_source = source_targets(blocks.groupBy("source").agg(F.sum("block_size").alias("source_size")), weights, max_repeats)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    quotas = per_source.withColumn("passes", passes).withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))

    in_order = Window.partitionBy("source").orderBy("block")
    start = F.sum("block_size").over(in_order) - F.col("block_size")
    planned = (
        blocks.join(quotas.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
        .withColumn("open", F.col("rest") - start)
        .withColumn("cut", (F.col("open") > 0) & (F.col("open") < F.col("block_size")))
    )
    turns = F.sequence(F.lit(1), F.col("passes") + F.when(F.col("open") > 0, 1).otherwise(0))
    draws = planned.filter((F.col("passes") > 0) | (F.col("open") > 0)).select("source", "block", F.explode(turns).alias("turn"))
    dealt = _deal(draws, shard_bits, seed).groupBy("source", "block").agg(F.sort_array(F.collect_list(F.struct("turn", "shard"))).alias("dealt"))

    edge = planned.filter("cut").select(F.col("source").alias("of"), F.col("block").alias("at"), "open")
    until = Window.partitionBy("source").orderBy("ticket", "size").rowsBetween(Window.unboundedPreceding, 0)
    last = (
        slim.join(edge, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at")))
        .withColumn("fits", F.sum("size").over(until) - F.col("size") / 2 <= F.col("open"))
        .groupBy("source").agg(F.max(F.when(F.col("fits"), F.col("ticket"))).alias("last_ticket"))
    )
    uses = (
        planned.select("source", "block", "source_size", "target", "cut")
        .join(dealt.select(F.col("source").alias("s1"), F.col("block").alias("b1"), "dealt"), F.col("source").eqNullSafe(F.col("s1")) & (F.col("block") == F.col("b1")), "left")
        .join(last.select(F.col("source").alias("s2"), "last_ticket"), F.col("source").eqNullSafe(F.col("s2")), "left")
        .select(F.struct("source", "block", "source_size", "target", "cut", F.col("dealt.shard").alias("shards"), "last_ticket").alias("use"))
    )
    use = _unused(docs, "use")
    uses = uses.withColumnRenamed("use", use)
    field = lambda name: F.col(f"`{use}`.{name}")
    every = F.coalesce(field("shards"), F.array().cast("array<int>"))
    beyond = field("cut") & (F.col(ticket) > F.coalesce(field("last_ticket"), F.lit(-1)))
    drawn = F.when(beyond, F.slice(every, F.lit(1), F.greatest(F.size(every) - 1, F.lit(0)))).otherwise(every)
    return (
        numbered.join(uses, F.col(source).eqNullSafe(field("source")) & (F.col(block) == field("block")))
        .withColumns({source_size: field("source_size"), target: field("target"), shards: drawn})
        .withColumn(taken, F.col(size) * F.size(shards))
        .select(*docs.columns, size, source_size, target, taken, shards)
    )


def _unused(docs: DataFrame, name: str) -> str:
    return fresh_names(docs, "size", "source_size", "target", "taken", "shards", "block", "ticket", name)[-1]


def draw_mixture(docs: DataFrame, **options) -> DataFrame:
    """The mixture itself: each document as often as it is drawn, shuffled within its output shard.

    Returns the columns of ``docs``. Options and edge cases are those of
    :func:`plan_mixture`.
    """
    shards, = fresh_names(docs, "size", "source_size", "target", "taken", "shards")[-1:]
    shard, = fresh_names(docs, "output_shard")
    order: Column = F.xxhash64(F.lit("order"), *[F.col(c) for c in docs.columns if c in (options.get("key", "doc_id"), options.get("text", "text"))], F.col(shard))
    drawn = plan_mixture(docs, **options).select(*docs.columns, F.explode(shards).alias(shard))
    return drawn.repartitionByRange(F.col(shard), order).sortWithinPartitions(F.col(shard), order).select(*docs.columns)

"""Shards of near equal size from a k-d tree over the documents' metadata.

A node is cut at the weighted median of its widest dimension, and so on until
each leaf holds one shard's bytes. Medians are found by histograms that Spark sums for all nodes of a
level at once and that close in on the cut; ties are cut by row number. After each level the node
of every row is stored, and the next cuts are joined to it as a small table, so the plan
stays the same for any number of shards. The driver holds one line per node, never rows.

Documents large enough to upset a shard are few by their size, at most 64 for each shard. They are
dealt to the shards first, largest to emptiest, and the tree fills the rest.
"""

from __future__ import annotations

import heapq
from dataclasses import asdict, dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from furrow.llm.frames import fresh_names, materialize

BINS = 512
#: A document above this part of a shard is dealt by itself.
LARGE = 1 / 64
#: A cut may miss its goal by this part of a shard.
MISS = 1 / 1000
SLOT_ROWS = 50_000


@dataclass
class Cut:
    """How a node is split: rows up to ``at`` on one axis stay, the others go to the node ``right``."""

    node: int
    right: int
    goal: float
    axis: int
    lo: float
    hi: float
    below: float = 0.0
    value: float | None = None  # of the axis, when ties at it are cut by row
    at: float = 0.0
    inclusive: bool = False

    def narrow(self, found, miss: float) -> bool:
        """Close in on the bin that holds the goal; true once the cut is settled."""
        below = self.below + found.before
        if found.weight <= miss or (found.lo == found.hi and self.value is not None):
            self.inclusive = self.goal - below > found.weight / 2
            self.at = found.hi if self.inclusive else found.lo
            return True
        if found.lo == found.hi:
            self.value, self.lo, self.hi = found.lo, float(found.first_row), float(found.last_row)
        else:
            self.lo, self.hi = found.lo, found.hi
        self.below = below
        return False


CUT_FIELDS = pa.schema([
    ("node", pa.int32()), ("right", pa.int32()), ("goal", pa.float64()), ("axis", pa.int32()), ("lo", pa.float64()), ("hi", pa.float64()),
    ("below", pa.float64()), ("value", pa.float64()), ("at", pa.float64()), ("inclusive", pa.bool_()),
])


def _table(spark: SparkSession, cuts: list[Cut]) -> DataFrame:
    """The cuts as a table whose size Spark knows, so that it is broadcast only while it is small."""
    return spark.createDataFrame(pa.Table.from_pylist([asdict(c) for c in cuts], schema=CUT_FIELDS))


def _coordinate(df: DataFrame, name: str) -> Column:
    """A dimension as a number that keeps its order; text by its first six bytes, null first."""
    kind = df.schema[name].dataType
    if isinstance(kind, T.NumericType):
        number = F.nanvl(F.col(name).cast("double"), F.lit(None).cast("double"))
    elif isinstance(kind, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        number = F.unix_micros(F.col(name).cast("timestamp")).cast("double")
    else:
        number = F.conv(F.rpad(F.substr(F.hex(F.col(name).cast("string")), F.lit(1), F.lit(12)), 12, "0"), 16, 10).cast("double")
    return F.coalesce(number, F.lit(-1.0))


def _goal_bins(points: DataFrame, cuts: list[Cut], axes: list[str]) -> dict[int, T.Row]:
    """For each open cut, the histogram bin in which its goal lies, and the weight before that bin."""
    coordinate = F.element_at(F.array(*axes), F.col("axis") + 1)
    place = F.when(F.col("value").isNull(), coordinate).when(coordinate == F.col("value"), F.col("row").cast("double"))
    width = F.when(F.col("hi") > F.col("lo"), F.col("hi") - F.col("lo")).otherwise(1.0)
    slot = F.least(F.lit(BINS - 1), F.floor((F.col("place") - F.col("lo")) / width * BINS)).cast("int")
    placed = points.join(_table(points.sparkSession, cuts), "node").withColumn("place", place).filter(F.col("place").between(F.col("lo"), F.col("hi")))
    bins = placed.groupBy("node", slot.alias("bin")).agg(
        F.sum("weight").alias("weight"), F.min("place").alias("lo"), F.max("place").alias("hi"),
        F.min("row").alias("first_row"), F.max("row").alias("last_row"), F.first(F.col("goal") - F.col("below")).alias("open"),
    )
    until = F.sum("weight").over(Window.partitionBy("node").orderBy("bin"))
    bin_ = F.struct((until - F.col("weight")).alias("before"), "weight", "lo", "hi", "first_row", "last_row")
    ordered = bins.select("node", "bin", bin_.alias("found"), (until >= F.col("open")).alias("reached"))
    goal = F.coalesce(F.min_by("found", F.when(F.col("reached"), F.col("bin"))), F.max_by("found", "bin"))
    return {r.node: r.found for r in ordered.groupBy("node").agg(goal.alias("found")).collect()}


def _grow(points: DataFrame, room: list[float], axes: list[str], miss: float) -> DataFrame:
    """Cut nodes until each is one shard: ``row`` and ``shard`` of every point.

    ``room`` is the weight that each shard should get. A node is named by its first shard; all points start in node 0.
    """
    filled = [0.0, *accumulate(room)]
    level, ranges = [(0, len(room))], None
    while level := [(first, last) for first, last in level if last - first > 1]:
        ends = [f(a).alias(f"{f.__name__}_{a}") for a in axes for f in (F.min, F.max)]
        found = {r.node: r for r in points.groupBy("node").agg(F.sum("weight").alias("weight"), *ends).collect()}
        if not found:  # large documents only
            break
        width = lambda r, a: r[f"max_{a}"] - r[f"min_{a}"]
        ranges = ranges or {a: width(next(iter(found.values())), a) or 1.0 for a in axes}
        cuts, halves = [], []
        for first, last in level:
            middle = (first + last) // 2
            halves += [(first, middle), (middle, last)]
            if not (r := found.get(first)):  # nothing to cut
                continue
            goal = r.weight * (filled[middle] - filled[first]) / ((filled[last] - filled[first]) or 1)
            axis = max(axes, key=lambda a: width(r, a) / ranges[a])
            cut = Cut(first, middle, goal, axes.index(axis), r[f"min_{axis}"], r[f"max_{axis}"])
            if cut.lo == cut.hi:  # all alike: cut by row
                cut.value, cut.lo, cut.hi = cut.lo, 0.0, float(1 << 62)
            cuts.append(cut)
        open_cuts = cuts
        while open_cuts:
            bins = _goal_bins(points, open_cuts, axes)
            open_cuts = [c for c in open_cuts if not c.narrow(bins[c.node], miss)]
        points = materialize(_descend(points, cuts, axes), "shard-nodes")
        level = halves
    return points.select("row", F.col("node").alias("shard"))


def _descend(points: DataFrame, cuts: list[Cut], axes: list[str]) -> DataFrame:
    """Move every row to the half of its node that it falls into."""
    coordinate = F.element_at(F.array(*axes), F.col("axis") + 1)
    upto = lambda place: (place < F.col("at")) | (F.col("inclusive") & (place == F.col("at")))
    tied = (coordinate < F.col("value")) | ((coordinate == F.col("value")) & upto(F.col("row").cast("double")))
    stays = F.when(F.col("value").isNull(), upto(coordinate)).otherwise(tied)
    node = F.when(F.col("right").isNull() | stays, F.col("node")).otherwise(F.col("right"))
    return points.join(_table(points.sparkSession, cuts), "node", "left").select("row", "weight", *axes, node.alias("node"))


def _deal_large(sizes: list[tuple[int, int]], shards: int) -> tuple[dict[int, int], list[int]]:
    """Largest first, each to the emptiest shard: shard of each row, and bytes in each shard."""
    heap, where, load = [(0, s) for s in range(shards)], {}, [0] * shards
    for row, size in sorted(sizes, key=lambda x: (-x[1], x[0])):
        held, s = heapq.heappop(heap)
        where[row], load[s] = s, held + size
        heapq.heappush(heap, (load[s], s))
    return where, load


def _room(load: list[int], rest: int) -> list[float]:
    """How much of ``rest`` each shard takes so that all end at one level, where their load allows."""
    level, open_shards = 0.0, sorted(load)
    for k in range(len(open_shards), 0, -1):
        level = (rest + sum(open_shards[:k])) / k
        if level >= open_shards[k - 1]:
            break
    return [max(0.0, level - x) for x in load]


def assign_shards(docs: DataFrame, size: Column, dimensions: tuple[str, ...], shards: int | None = None, target_bytes: int = 256 << 20) -> DataFrame:
    """Every column of ``docs`` plus ``shard`` and ``slot`` (renamed with an underscore if taken).

    ``size`` is the weight of a row. Without ``shards``, there are as many as ``target_bytes`` asks for. Slots count from 0
    without gaps in each shard. Null metadata sorts first; equal rows are told apart by their place in the written table;
    an empty table stays empty.
    """
    shard, slot, row, weight = fresh_names(docs, "shard", "slot", "row_number", "row_weight")
    rows = materialize(docs.withColumns({row: F.monotonically_increasing_id(), weight: size.cast("long")}), "shard-rows")
    axes = [f"d{i}" for i in range(len(dimensions))]
    points = rows.select(F.col(row).alias("row"), F.col(weight).alias("weight"), *[_coordinate(rows, d).alias(a) for d, a in zip(dimensions, axes)])
    total, count = points.agg(F.sum("weight"), F.count("*")).first()
    if not count:
        return docs.withColumns({shard: F.lit(0), slot: F.lit(0).cast("long")})
    shards = shards or max(1, -(-total // target_bytes))
    large = total / shards * LARGE
    alone, load = _deal_large([tuple(r) for r in points.filter(F.col("weight") > large).select("row", "weight").collect()], shards)
    small = materialize(points.filter(F.col("weight") <= large).withColumn("node", F.lit(0)), "shard-points")
    grown = _grow(small, _room(load, total - sum(load)), axes, total / shards * MISS)
    dealt = docs.sparkSession.createDataFrame(pa.table({"row": pa.array(alone, pa.int64()), "shard": pa.array(alone.values(), pa.int32())}))
    placed = grown.unionByName(dealt)
    numbered = _with_slots(placed, -(-count // (shards * SLOT_ROWS))).select(F.col("row").alias(row), F.col("shard").alias(shard), F.col("slot").alias(slot))
    return rows.join(numbered, row).select(*docs.columns, shard, slot)


def _with_slots(placed: DataFrame, parts: int) -> DataFrame:
    """Number the rows of each shard from 0. A shard is numbered in ``parts`` parts, and a sum over the parts' sizes joins them."""
    placed = placed.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(parts)))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "part").agg(F.count("*").alias("rows")).select("shard", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    inner = Window.partitionBy("shard", "part").orderBy("row")
    return placed.withColumn("slot", F.row_number().over(inner) - 1).join(starts, ["shard", "part"]).withColumn("slot", F.col("slot") + F.col("start"))

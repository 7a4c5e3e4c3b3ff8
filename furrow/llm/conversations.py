"""Repair of conversations whose turns are missing, repeated, cut off or in the wrong role.

A sound conversation may open with a system turn; user and assistant then alternate, and the assistant has the last word. The
cheapest edits that make one so come from dynamic programming over its turns. Spark puts each conversation into one
partition, sorted by turn, and tasks read it as a stream. The first stream goes from the last turn to the first, carries only the costs
of the four places where a conversation can stand, and adds one byte of decisions to every turn. The second goes forward and follows
them. Between the two, Spark's own sort holds the turns and spills them, so a conversation of any length takes the same memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLANK, DUPLICATE, TRUNCATED = 1, 2, 3
SPACE = " \t\n\v\f\r"
#: Edits in the order of their initials, which settles ties.
DELETE, INSERT, KEEP, REROLE = range(4)
INITIALS = b"DIKR"
COSTS = (4, 3, 0, 3)
CUT_OFF = 3  # what a truncated turn costs if it stays
#: Where a conversation can stand: at its start, after a system, a user or an assistant turn. Each place asks for one role next.
WANTED = ("user", "user", "assistant", "user")
AFTER = {"system": 1, "user": 2, "assistant": 3}
#: Least cost to complete a conversation that stands at each place when no turn is left.
AT_END = (0, 6, 3, 0)


def _next_place(place: int, initial: str) -> int | None:
    """The place after a turn whose role has this initial, if it may stand here."""
    if initial == "s" and place == 0:
        return AFTER["system"]
    return AFTER[WANTED[place]] if initial == WANTED[place][0] else None


@lru_cache(maxsize=1 << 16)
def step_back(costs: tuple[int, ...], initial: str, fault: int) -> tuple[tuple[int, ...], int]:
    """Costs before a turn from those after it, less their common part, and the best edit at each place, two bits each."""
    stays = CUT_OFF * (fault == TRUNCATED)
    options = []
    for place in range(4):
        here = {DELETE: COSTS[DELETE] + costs[place]}
        if fault not in (BLANK, DUPLICATE):
            here[REROLE] = COSTS[REROLE] + stays + costs[AFTER[WANTED[place]]]
            if (after := _next_place(place, initial)) is not None:
                here[KEEP] = stays + costs[after]
        options.append(here)
    best = [min(here.values()) for here in options]
    for _ in range(2):  # at most two turns are inserted in one gap
        for place in range(4):
            options[place][INSERT] = COSTS[INSERT] + best[AFTER[WANTED[place]]]
            best[place] = min(options[place].values())
    edits = sum(min(e for e, cost in options[place].items() if cost == best[place]) << 2 * place for place in range(4))
    return tuple(b - min(best) for b in best), edits


def _decide(batches: Iterator[pa.RecordBatch], conversation: str, initial: str, fault: str, edits: str) -> Iterator[pa.RecordBatch]:
    """Read turns from the last to the first and add the best edits."""
    open_id, costs = object(), AT_END
    for batch in batches:
        out = []
        for of, first, wrong in zip(*(batch.column(c).to_pylist() for c in (conversation, initial, fault))):
            if of != open_id:
                open_id, costs = of, AT_END
            costs, best = step_back(costs, first, wrong)
            out.append(best)
        yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in batch.schema.names} | {edits: pa.array(out, pa.int32())})


class _Report:
    """What is known of a conversation after its turns so far."""

    def __init__(self, of: object):
        self.of, self.place, self.cost, self.audit, self.said, self.any = of, 0, 0, bytearray(), sha256(), False
        self.faults, self.illegal, self.last = [0, 0, 0, 0], 0, None
        self.first_turn, self.last_turn, self.turns = None, None, 0

    def say(self, role: str, text: str) -> None:
        self.said.update(f"{chr(10) if self.any else ''}{role}:{text}".encode())
        self.any = True

    def edit(self, edit: int, role: str = "", text: str = "") -> None:
        self.audit.append(INITIALS[edit])
        self.cost += COSTS[edit]
        if edit == DELETE:
            return
        after = _next_place(self.place, role[:1]) if edit == KEEP else AFTER[WANTED[self.place]]
        self.say(role if edit == KEEP else WANTED[self.place], text)
        self.place = after

    def read(self, turn: int | None, role: str, text: str, fault: int, edits: int) -> None:
        self.faults[fault] += 1
        self.illegal += self.last is not None and self.last + role[:1] not in ("su", "ua", "au")
        self.last = role[:1]
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn, self.turns = turn, self.turns + 1
        while (best := edits >> 2 * self.place & 3) == INSERT:
            self.edit(INSERT)
        self.edit(best, role, text)
        self.cost += CUT_OFF * (fault == TRUNCATED and best != DELETE)

    def close(self) -> tuple:
        while AT_END[self.place]:
            self.edit(INSERT)
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return self.of, gaps, *self.faults[1:], self.illegal, self.cost, self.audit.decode(), self.said.hexdigest()


def _follow(batches: Iterator[pa.RecordBatch], columns: list[str], shape: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Read turns from the first to the last, make the decided edits and report each conversation."""
    report = None
    for batch in batches:
        done = []
        for of, *turn in zip(*(batch.column(c).to_pylist() for c in columns)):
            if report is None or of != report.of:
                if report:
                    done.append(report.close())
                report = _Report(of)
            report.read(*turn)
        if done:
            yield _reported(done, shape)
    if report:
        yield _reported([report.close()], shape)


def _reported(rows: list[tuple], shape: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), shape)], schema=shape)


def find_fault(text: Column, seen: Column) -> Column:
    """The first fault that fits a turn: blank, duplicate, truncated, or 0 for none."""
    said = F.rtrim(text, F.lit(SPACE))
    return F.when(said == "", BLANK).when(seen > 1, DUPLICATE).when(~F.right(said, F.lit(1)).isin(".", "!", "?"), TRUNCATED).otherwise(0)


def repair_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each conversation: how its turns fail and the cheapest edits that repair it.

    ``gaps`` counts the turn numbers missing between the first and the last. ``blank``, ``duplicate`` and ``truncated`` turns count under the first of
    these that fits; a duplicate has the role and text of an earlier turn. ``illegal`` counts neighbours whose roles can't follow
    each other. ``audit`` spells the edits in order: K keeps a turn, R gives it the role that fits (cost 3), D deletes it (4; a must for blank and
    duplicate turns), I inserts an empty turn (3); a truncated turn that stays costs 3. Of equally cheap audits the first by
    alphabet is taken. ``repaired_sha256`` is the hash of the repaired ``role:text`` lines.

    Turns without a number come first; turns of one number are read by role, then text. A null role or text counts as one space, and turns with a
    null conversation form one conversation. Other columns are ignored; an empty table gives no rows.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    seen, fault, initial, edits = "seen", "fault", "initial", "edits"
    of, number, who, said = "conversation", "turn", "role", "text"
    space = F.lit(" ")
    rows = turns.select(
        F.col(conversation).alias(of), F.col(turn).cast("long").alias(number), F.coalesce(F.col(role), space).alias(who), F.coalesce(F.col(text), space).alias(said)
    ).repartition(of)
    rows = rows.withColumn(seen, F.row_number().over(Window.partitionBy(of, who, said).orderBy(F.asc_nulls_first(number))))
    rows = rows.withColumns({fault: find_fault(F.col(said), F.col(seen)), initial: F.left(F.col(who), F.lit(1))})
    backward = rows.sortWithinPartitions(F.desc(of), F.desc_nulls_last(number), F.desc(who), F.desc(said), F.desc(seen))
    decided = backward.mapInArrow(partial(_decide, conversation=of, initial=initial, fault=fault, edits=edits), _all_nullable(rows.withColumn(edits, F.lit(0))))
    forward = decided.sortWithinPartitions(of, F.asc_nulls_first(number), who, said, seen)
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    shape = _all_nullable(rows.select(F.col(of).alias(conversation), *[F.lit(0).cast("long").alias(c) for c in counts], space.alias("audit"), space.alias("repaired_sha256")))
    return forward.mapInArrow(partial(_follow, columns=[of, number, who, said, fault, edits], shape=to_arrow_schema(shape)), shape)


def _all_nullable(df: DataFrame):
    shape = df.schema
    for field in shape:
        field.nullable = True
    return shape

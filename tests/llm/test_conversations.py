"""Conversation repair against a search over all short edit lists. All turns are made up for the tests."""

import random
import re
from hashlib import sha256
from itertools import count

from furrow.llm.conversations import SPACE, repair_conversations

SOUND = re.compile("(s?(ua)+)?")
SCHEMA = "conv_id long, turn long, role string, text string, cost string, audit int"


def plain_repair(turns: list[tuple]) -> tuple:
    """Cheapest edits by trying every list of edits, cheapest first."""
    turns = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in turns), key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    faults, seen = [], set()
    for _, role, text in turns:
        said = text.rstrip(SPACE)
        faults.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else "")
        seen.add((role, text))
    found = {}

    def spell(i: int, letters: str, roles: str, lines: tuple, left: int) -> None:
        if i == len(turns) and SOUND.fullmatch(roles) and left == 0:
            found[letters] = lines
        for role in ("user", "assistant"):
            if left >= 3:
                spell(i, letters + "I", roles + role[0], (*lines, f"{role}:"), left - 3)
        if i < len(turns):
            _, role, text = turns[i]
            stays = 3 * (faults[i] == "truncated")
            if left >= 4:
                spell(i + 1, letters + "D", roles, lines, left - 4)
            if faults[i] not in ("blank", "duplicate"):
                if left >= stays:
                    spell(i + 1, letters + "K", roles + (role[:1] or "?"), (*lines, f"{role}:{text}"), left - stays)
                for new in ("user", "assistant"):
                    if left >= 3 + stays:
                        spell(i + 1, letters + "R", roles + new[0], (*lines, f"{new}:{text}"), left - 3 - stays)

    for cost in count():
        spell(0, "", "", (), cost)
        if found:
            break
    audit = min(found)
    numbers = [t for t, _, _ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    roles = [r[:1] for _, r, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, sha256("\n".join(found[audit]).encode()).hexdigest())


def test_repair_equals_search(spark):
    rng = random.Random(5)
    texts = ["Yes.", "No!", "Why", "", " \n", None, "é. ", "Well?"]
    roles = ["user", "assistant", "user", "assistant", "system", None, "", "tool"]
    talks = {i: [(rng.choice([None, *range(5)]), rng.choice(roles[: 4 + i % 5]), rng.choice(texts[: 3 + i % 6]) if i % 2 else f"{rng.random()}.") for _ in range(rng.randint(1, 4))] for i in range(150)}
    talks[None] = [(0, "user", "Hello."), (1, "assistant", "Hello.")]
    rows = [(i, *turn, "mine", 1) for i, turns in talks.items() for turn in turns]
    got = {r[0]: tuple(r[1:]) for r in repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    assert got == {i: plain_repair(turns) for i, turns in talks.items()}


def test_long_conversation_spans_batches(spark):
    """Thousands of turns pass through small batches; a fault in the middle changes nothing around it."""
    n = 20_000
    turns = spark.range(n).selectExpr("7L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat(id, if(id = 10001, '', '.')) as text")
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "300")
    try:
        row = repair_conversations(turns).first()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    lines = "\n".join(f"{'assistant' if i % 2 else 'user'}:{i}{'' if i == 10001 else '.'}" for i in range(n))
    assert tuple(row) == (7, 0, 0, 0, 1, 0, 3, "K" * n, sha256(lines.encode()).hexdigest())


def test_very_long_and_no_turns(spark):
    long = "word " * 500_000
    row = repair_conversations(spark.createDataFrame([(1, 0, "user", long, "", 1)], SCHEMA)).first()
    assert (row.truncated, row.cost, row.audit) == (1, 4, "D")
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).collect() == []

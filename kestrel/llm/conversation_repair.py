"""Repair the structure of conversations with the cheapest edits.

A sound conversation has an optional system turn and then pairs of a user's
and an assistant's turn. Turns can be kept, deleted or given another role, and
empty turns inserted. A depth-first search with bounds finds the cheapest
edits, and of equally cheap ones those whose letters come first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

#: Costs of the edits, and of leaving a truncated turn in.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
BLANKS = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?"
LEGAL_PAIRS = {"su", "ua", "au"}
ROLES = {"u": "user", "a": "assistant"}
#: Which initials may follow the last one; the empty text is the start. A conversation may end after START and "a".
START = ""
FOLLOWS = {START: "su", "s": "u", "u": "a", "a": "u"}

REPAIR_FIELDS = [StructField(name, LongType()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")] + [
    StructField("audit", StringType()),
    StructField("repaired", ArrayType(StructType([StructField("role", StringType()), StructField("text", StringType())])))]


def find_faults(turns: list[tuple[str, str]]) -> list[str]:
    """First fault of each turn (role, text): blank, duplicate, truncated or none (an empty text)."""
    seen, faults = set(), []
    for turn in turns:
        words = turn[1].rstrip(BLANKS)
        faults.append("blank" if not words else "duplicate" if turn in seen else "" if words[-1] in SENTENCE_ENDS else "truncated")
        seen.add(turn)
    return faults


def _suffix_bounds(turns: list[tuple[str, int | None]]) -> list[dict[str, int]]:
    """Least cost of what follows each turn, by the initial before it.

    Never more than the true cost: a conversation may end after its system turn here.
    """
    bounds = [{START: 0, "s": 0, "a": 0, "u": INSERT}]
    for initial, keep in reversed(turns):
        ahead, now = bounds[-1], {}
        for last, following in FOLLOWS.items():
            now[last] = DELETE + ahead[last]
            if keep is not None:
                now[last] = min(now[last], *(keep + (role != initial) * REROLE + ahead[role]
                                             for role in following if role == initial or role in ROLES))
        for last in now:
            due = FOLLOWS[last][-1]
            now[last] = min(now[last], INSERT + now[due], 2 * INSERT + now["a" if due == "u" else "u"])
        bounds.append(now)
    return bounds[::-1]


def _comes_first(audit: tuple, other: tuple) -> bool:
    """Whether one audit, a chain (previous, letter, length), sorts before another one."""
    a, b = audit, other
    while a[2] > b[2]:
        a = a[0]
    while b[2] > a[2]:
        b = b[0]
    if a is b:
        return audit[2] < other[2]
    while a[0] is not b[0]:
        a, b = a[0], b[0]
    return a[1] < b[1]


def cheapest_repair(turns: list[tuple[str, int | None]]) -> tuple[int, str]:
    """Cost and audit (initials of the edits) of the cheapest repair.

    Each turn is its role's initial and the cost of leaving it in, None where
    it must go. The search goes on from the prefix with the lowest bound. It
    drops a prefix that can't beat the best repair so far, or that reaches the
    same turn and role as an earlier one at a higher cost or with later letters.
    """
    bounds, root = _suffix_bounds(turns), (None, "", 0)
    best_cost, best = math.inf, None
    reached: dict[tuple[int, str], tuple[int, tuple]] = {}
    stack = [(bounds[0][START], "", 0, START, 0, root)]
    while stack:
        least, _, at, last, cost, audit = stack.pop()
        earlier = reached.get((at, last))
        if least > best_cost or earlier and (cost > earlier[0] or cost == earlier[0] and not _comes_first(audit, earlier[1])):
            continue
        reached[at, last] = cost, audit
        if at == len(turns) and last in (START, "a"):
            if cost < best_cost or _comes_first(audit, best):
                best_cost, best = cost, audit
            continue
        steps = [("I", at, role, INSERT) for role in FOLLOWS[last] if role in ROLES]
        if at < len(turns):
            initial, keep = turns[at]
            steps.append(("D", at + 1, last, DELETE))
            if keep is not None:
                steps += [("K", at + 1, role, keep) if role == initial else ("R", at + 1, role, keep + REROLE)
                          for role in FOLLOWS[last] if role == initial or role in ROLES]
        ahead = [(cost + more + bounds[then][role], letter, then, role, cost + more, (audit, letter, audit[2] + 1))
                 for letter, then, role, more in steps]
        stack += sorted(ahead, key=lambda step: step[:2], reverse=True)
    letters = []
    while best[0]:
        letters.append(best[1])
        best = best[0]
    return best_cost, "".join(reversed(letters))


def apply_edits(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The turns (role, text) that the edits of an audit leave."""
    rest, repaired = iter(turns), []
    with_system = (len(audit) - audit.count("D")) % 2
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(rest)
        if letter != "D":
            due = "assistant" if (len(repaired) - with_system) % 2 else "user"
            repaired.append((role if letter == "K" else due, text))
    return repaired


def repair_turns(numbers: list[int | None], turns: list[tuple[str, str]]) -> tuple:
    """What `repair_conversations` returns for one conversation, from its turns in order."""
    faults, initials = find_faults(turns), [role[:1] for role, _ in turns]
    left_in = {"blank": None, "duplicate": None, "truncated": TRUNCATED, "": 0}
    cost, audit = cheapest_repair([(initial, left_in[fault]) for initial, fault in zip(initials, faults)])
    known = {number for number in numbers if number is not None}
    gaps = max(known) - min(known) + 1 - len(known) if known else 0
    illegal = sum(a + b not in LEGAL_PAIRS for a, b in zip(initials, initials[1:]))
    return (gaps, *(faults.count(fault) for fault in ("blank", "duplicate", "truncated")), illegal, cost, audit,
            [{"role": role, "text": text} for role, text in apply_edits(turns, audit)])


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Find the faults of each conversation (conv_id, turn, role, text) and repair it.

    Returns conv_id; gaps (missing turn numbers); blank, duplicate and truncated
    turns, each by its first fault; illegal (neighbouring roles that don't fit);
    cost and audit of the repair; and the repaired turns (role, text). Turns
    are ordered by turn, nulls first, then role and text. Null roles and texts
    count as empty. A turn whose role has another initial than the known roles
    can't be kept as it is. Rows with a null conv_id form one conversation.
    Other columns are ignored. One conversation fits in a task.
    """
    source = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                          F.coalesce("text", F.lit("")).alias("text"))
    grouped = source.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    grouped = grouped.select("conv_id", F.col("turns.turn").alias("numbers"), F.col("turns.role").alias("roles"), F.col("turns.text").alias("texts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, len(whole), 256):
                batch = whole.slice(first, 256)
                rows = [repair_turns(numbers, list(zip(roles, texts))) for numbers, roles, texts in
                        zip(*(batch.column(name).to_pylist() for name in ("numbers", "roles", "texts")))]
                columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *columns], ["conv_id", *(field.name for field in REPAIR_FIELDS)])

    kinds = [pa.int64()] * 6 + [pa.string(), pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))]
    return grouped.mapInArrow(run, StructType([turns.schema["conv_id"], *REPAIR_FIELDS]))

"""Repair of damaged conversations by the cheapest edits that give well-ordered turns.

A well-ordered conversation has an optional system turn, then user and assistant turns in
alternation, and ends with the assistant. Each turn can be kept, given another role or
deleted, and empty turns can be inserted; every edit has a cost. A node of the edit lattice
is (turns used up, last role so far), and a path from start to end is a repair. Two Dijkstra
searches, from both ends, meet in the middle; of all cheapest repairs the one whose edit
letters come first in ASCII order is taken.

Texts never gather in one task: a search sees two letters for each turn, joined in pieces
first, so a conversation can be as long as its list of edits can.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from functools import lru_cache
from math import inf
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.components import stored
from creditlens.llm.workers import ship_package
from creditlens.plans import storage

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
#: Faults of a turn, as the second of its two letters; the first is that of its role.
BLANK, DUPLICATE, TRUNCATED, SOUND = "b", "d", "t", "-"
WHITESPACE = " \t\n\x0b\x0c\r"

# Last role of the repaired turns so far: none, system, user, assistant. What may follow each,
# and the role that a new or changed turn gets there.
NONE, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {(NONE, "s"): SYSTEM, (NONE, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
DUE = {NONE: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
WELL_ORDERED_PAIRS = ("su", "ua", "au")

#: Turns whose letters are joined at a time.
PIECE_TURNS_LOG2 = 12

Node = tuple[int, int]


class Repair(NamedTuple):
    """``conversations``: one row each, with its faults, cost and edit letters. ``turns``: one row for each edit."""

    conversations: DataFrame
    turns: DataFrame


@lru_cache(maxsize=None)
def _turn_edits(turn: str) -> tuple[tuple[int, int, int, str], ...]:
    """(last role before, after, cost, edit letter) of each way to use up a turn of these two letters."""
    initial, fault = turn
    edits = [(q, q, DELETE_COST, DELETE) for q in DUE]
    if fault not in (BLANK, DUPLICATE):
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        edits += [(q, due, REROLE_COST + extra, REROLE) for q, due in DUE.items()]
        edits += [(q, after, extra, KEEP) for (q, role), after in FOLLOWS.items() if role == initial]
    return tuple(edits)


class _Lattice:
    def __init__(self, turns: Sequence[str]):
        self.turns = turns

    def after(self, node: Node) -> list[tuple[Node, int, str]]:
        """Nodes one edit later, with the edit's cost and letter."""
        at, last = node
        found = [((at, DUE[last]), INSERT_COST, INSERT)]
        if at < len(self.turns):
            found += [((at + 1, q), cost, letter) for p, q, cost, letter in _turn_edits(self.turns[at]) if p == last]
        return found

    def before(self, node: Node) -> list[tuple[Node, int, str]]:
        """Nodes one edit earlier, with the edit's cost and letter."""
        at, last = node
        found = [((at, p), INSERT_COST, INSERT) for p, due in DUE.items() if due == last]
        if at:
            found += [((at - 1, p), cost, letter) for p, q, cost, letter in _turn_edits(self.turns[at - 1]) if q == last]
        return found


def cheapest_edits(turns: Sequence[str]) -> tuple[int, str]:
    """Least cost of a repair and the ASCII-least edit letters that reach it.

    ``turns`` holds two letters for each turn: the role's first and the fault.
    """
    if not turns:
        return 0, ""
    lattice, size = _Lattice(turns), len(turns)
    steps = (lattice.after, lattice.before)
    ends = ([(0, NONE)], [(size, NONE), (size, ASSISTANT)])
    cost = tuple({node: 0 for node in nodes} for nodes in ends)
    heaps = tuple([(0, node) for node in nodes] for nodes in ends)
    settled: tuple[dict[Node, int], dict[Node, int]] = ({}, {})
    best, crossings = inf, set()
    while True:
        # Crossings that cost as much as the best one are finished too, for the choice among them.
        tops = [heap[0][0] if heap else inf for heap in heaps]
        if sum(tops) > best and min(tops) > 0:
            break
        side = int(tops[1] < tops[0])
        spent, node = heapq.heappop(heaps[side])
        if node in settled[side]:
            continue
        settled[side][node] = spent
        for other, price, _ in steps[side](node):
            if other in settled[1 - side]:
                total = spent + price + settled[1 - side][other]
                if total < best:
                    best, crossings = total, set()
                if total == best:
                    crossings.add(other if side else node)
            if spent + price < cost[side].get(other, inf):
                cost[side][other] = spent + price
                heapq.heappush(heaps[side], (spent + price, other))

    # Cost still ahead of every node on a cheapest path: beyond the crossings the reverse search
    # knows it, before them it follows from the cost so far.
    ahead, trace = dict(settled[1]), list(crossings)
    live = set(crossings)
    while trace:
        node = trace.pop()
        ahead[node] = best - settled[0][node]
        for other, price, _ in lattice.before(node):
            if other not in live and settled[0].get(other, inf) + price == settled[0][node]:
                live.add(other)
                trace.append(other)
    node, letters = (0, NONE), []
    while ahead[node] or node[0] < size:
        letter, node = min((x, other) for other, price, x in lattice.after(node) if price + ahead.get(other, inf) == ahead[node])
        letters.append(letter)
    return int(best), "".join(letters)


def _edited(letters: str, turns: Sequence[str], rows: Iterator[int]) -> list[dict]:
    """The edits with the stored row each uses up and the role it gives; null where there is none."""
    found, last, at = [], NONE, 0
    for letter in letters:
        row = None if letter == INSERT else next(rows)
        role = None
        if letter in (INSERT, REROLE):
            last = DUE[last]
            role = ROLE_NAMES[last]
        elif letter == KEEP:
            last = FOLLOWS[last, turns[at][0]]
        at += letter != INSERT
        found.append({"row": row, "edit": letter, "role": role})
    return found


def _faults(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """(row, conv_id, letters): the two letters of each stored turn."""
    body = F.rtrim(F.col("text"), F.lit(WHITESPACE))
    # The first of equal turns is known by its row, so a turn repeated very often stays spread out.
    first = rows.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("row").alias("row")).select("row", F.lit(True).alias("first"))
    initial = F.substring("role", 1, 1)
    marked = rows.select(
        "row", "conv_id", F.when(initial.isin("s", "u", "a"), initial).otherwise("?").alias("initial"),
        (body == "").alias("blank"), F.right(body, F.lit(1)).isin(".", "!", "?").alias("whole"),
    ).join(first, "row", "left")
    fault = F.when(F.col("blank"), BLANK).when(F.col("first").isNull(), DUPLICATE).when(~F.col("whole"), TRUNCATED).otherwise(SOUND)
    return marked.select("row", "conv_id", F.concat("initial", fault).alias("letters"))


def _joined(rows: DataFrame) -> DataFrame:
    """(conv_id, pieces): the letters of each conversation's turns, in pieces of consecutive rows."""
    piece = F.shiftright("row", PIECE_TURNS_LOG2)
    in_order = F.array_sort(F.collect_list(F.struct("row", "letters")))
    pieces = rows.groupBy("conv_id", piece.alias("piece")).agg(
        F.min("row").alias("row"), F.array_join(F.transform(in_order, lambda x: x["letters"]), "").alias("letters")
    )
    return pieces.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("row", "letters"))).alias("pieces"))


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edits = pa.list_(pa.struct([("row", pa.int64()), ("edit", pa.string()), ("role", pa.string())]))
    for batch in batches:
        rows = []
        for pieces in batch.column(1).to_pylist():
            letters = "".join(p["letters"] for p in pieces)
            turns = [letters[k : k + 2] for k in range(0, len(letters), 2)]
            stored_rows = (p["row"] + k for p in pieces for k in range(len(p["letters"]) // 2))
            cost, audit = cheapest_edits(turns)
            faults = [letters[1::2].count(x) for x in (BLANK, DUPLICATE, TRUNCATED)]
            illegal = sum(a[0] + b[0] not in WELL_ORDERED_PAIRS for a, b in zip(turns, turns[1:]))
            rows.append((*faults, illegal, cost, audit, _edited(audit, turns, stored_rows)))
        columns = list(zip(*rows)) or [()] * 7
        types = [pa.int64()] * 5 + [pa.string(), edits]
        names = ["blank", "duplicate", "truncated", "illegal", "cost", "audit", "edits"]
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types))], [batch.schema.names[0], *names])


def _filled(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)


def repair_conversations(spark: SparkSession, turns: DataFrame) -> Repair:
    """Repair the conversations of ``turns`` (conv_id, turn, role, text; other columns are left out).

    Turns are taken by ``turn``, those without one first, then by role and text. A turn's first
    fault counts: blank (whitespace only), duplicate (role and text of an earlier turn), truncated
    (doesn't end in ``.``, ``!`` or ``?``). Blank and duplicate turns are deleted; a truncated one
    that stays costs extra. A role counts by its first letter; a null role or text counts as
    empty. Rows without a conv_id form one conversation. An empty table gives no rows.

    Returned conversations: conv_id, gaps (turn numbers missing between the first and last),
    blank, duplicate, truncated, illegal (neighbours out of order), cost, audit (edit letters in
    order). Returned turns: conv_id, place, edit, turn, role, text; deleted ones keep what they said.
    """
    ship_package(spark)
    folder = storage.new_run_dir(spark, "conversation-repair")
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text"]
    rows = turns.select("conv_id", "turn", _filled("role"), _filled("text")).repartitionByRange(*order).sortWithinPartitions(*order)
    rows = stored(spark, rows.withColumn("row", F.monotonically_increasing_id()), folder, "rows")
    joined = _joined(_faults(spark, rows))
    counts = "blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    schema = f"conv_id {joined.schema['conv_id'].dataType.simpleString()}, {counts}, edits array<struct<row:bigint,edit:string,role:string>>"
    repairs = stored(spark, joined.mapInArrow(_search, schema), folder, "repairs")

    numbers = rows.groupBy(F.col("conv_id").alias("id")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps")
    )
    conversations = repairs.join(numbers, F.col("conv_id").eqNullSafe(F.col("id"))).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"
    )
    edits = repairs.select("conv_id", F.posexplode("edits").alias("place", "e")).select("conv_id", "place", "e.*")
    said = rows.select("row", "turn", F.col("role").alias("said_by"), "text")
    used = edits.where("row IS NOT NULL").join(said, "row").withColumn("role", F.coalesce("role", "said_by"))
    new = edits.where("row IS NULL").withColumns({"turn": F.lit(None).cast(rows.schema["turn"].dataType), "text": F.lit("")})
    columns = ["conv_id", "place", "edit", "turn", "role", "text"]
    return Repair(conversations, used.select(*columns).unionByName(new.select(*columns)))

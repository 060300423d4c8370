"""Repair of the turn structure of conversations by their cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an assistant turn. Each
row is kept, given another role or deleted, and empty turns may be inserted; ``KEEP`` to ``CUT_OFF`` are what that costs.

While rows are edited, four states tell what was written last. A row turns the four costs from the states after it to the end into
those before it. Only few such vectors exist once their smallest value is taken off, so the change that any
``BLOCK`` successive rows make to any of them is worked out once and stored in a table. A conversation is then
read from its end a block at a time, by lookup. To find the edits, each block is expanded again from the vector
behind it, and the first letter of the alphabet among the cheapest edits is taken at every step.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import cache
from hashlib import sha256
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragline.llm.workers import prepare_workers
from ragline.session import cut_lineage

KEEP, REROLE, INSERT, DELETE, CUT_OFF = 0, 2, 2, 3, 1

#: What was written last: nothing, a system, a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
INITIALS = " sua"
#: The state after an inserted turn, and after a turn of each role (None: it can't follow).
INSERTED = (USER, USER, ASSISTANT, USER)
FOLLOWS = {"s": (SYSTEM, None, None, None), "u": (USER, USER, None, USER), "a": (None, None, ASSISTANT, None), "o": (None,) * 4}

#: A row as one digit: 0 to 7 by role and whether its text is cut off, 8 for one that has to go, 9 for no row.
ROLES, GONE, NO_ROW = "suao", 8, 9
BLOCK = 4

LEGAL = {("s", "u"), ("u", "a"), ("a", "u")}


def _with_inserts(costs: list[float]) -> tuple:
    for _ in range(3):
        costs = [min(c, INSERT + costs[INSERTED[q]]) for q, c in enumerate(costs)]
    return tuple(costs)


#: Costs from each state to a sound end, where no row is left.
AT_END = _with_inserts([0, np.inf, np.inf, 0])


def moves(symbol: int, state: int) -> list[tuple[str, int, int]]:
    """(edit, cost, next state) of each way to deal with a row in a state, in alphabetical order of the edits."""
    found = [("D", DELETE, state)]
    if symbol != GONE:
        role, cut_off = ROLES[symbol >> 1], CUT_OFF * (symbol & 1)
        if FOLLOWS[role][state] is not None:
            found.append(("K", KEEP + cut_off, FOLLOWS[role][state]))
        found.append(("R", REROLE + cut_off, INSERTED[state]))
    return found


def costs_before(symbol: int, after: tuple) -> tuple:
    """Costs from each state to the end before a row, from those behind it."""
    if symbol == NO_ROW:
        return after
    return _with_inserts([min(cost + after[to] for _, cost, to in moves(symbol, q)) for q in range(4)])


class BlockTables:
    """Every vector of costs that can occur, less its smallest value, and what each block of rows makes of it."""

    def __init__(self):
        self.vectors, numbers, step, added = [AT_END], {AT_END: 0}, [], []
        for vector in self.vectors:  # grows while new vectors turn up
            row = []
            for symbol in range(10):
                before = costs_before(symbol, vector)
                least = min(before)
                low = tuple(c - least for c in before)
                if low not in numbers:
                    numbers[low] = len(self.vectors)
                    self.vectors.append(low)
                row.append((numbers[low], least))
            step.append([n for n, _ in row])
            added.append([a for _, a in row])
        one, cost = np.array(step), np.array(added, int)
        # Column b of the tables is the block whose digits are its symbols in order.
        self.next, self.cost = np.arange(len(one))[:, None], np.zeros((len(one), 1), int)
        for _ in range(BLOCK):
            self.next, self.cost = (
                one[self.next].transpose(0, 2, 1).reshape(len(one), -1),
                (cost[self.next] + self.cost[:, :, None]).transpose(0, 2, 1).reshape(len(one), -1),
            )
        self.next, self.cost = self.next.tolist(), self.cost.tolist()
        self.expand = cache(self._expand)

    def _expand(self, block: int, behind: int, state: int) -> tuple[list[tuple[str, str]], int]:
        """(edits, initials of the turns written) of each row of a block, and the state after it."""
        symbols = [int(c) for c in f"{block:0{BLOCK}d}"]
        costs = [self.vectors[behind]]
        for symbol in reversed(symbols):
            costs.append(costs_before(symbol, costs[-1]))
        costs.reverse()
        rows = []
        for symbol, here, after in zip(symbols, costs, costs[1:]):
            edits, written = "", ""
            while symbol != NO_ROW:
                cheapest = {edit: to for edit, cost, to in moves(symbol, state) if cost + after[to] == here[state]}
                if INSERT + here[INSERTED[state]] == here[state]:
                    cheapest["I"] = INSERTED[state]
                edit = min(cheapest)
                state = cheapest[edit]
                edits += edit
                written += "-" if edit == "D" else INITIALS[state]
                if edit != "I":
                    break
            rows.append((edits, written))
        return rows, state

    def repair(self, symbols: bytes) -> tuple[int, list[tuple[str, str]]]:
        """Cost of the cheapest repair, and for each row its edits and the initials of the turns they write.

        Turns inserted at the end stand with the last row. Of equally cheap repairs, the one whose edits come first
        in the alphabet is taken.
        """
        padded = np.full(-(-len(symbols) // BLOCK) * BLOCK, NO_ROW)
        padded[: len(symbols)] = np.frombuffer(symbols, np.uint8)
        blocks = (padded.reshape(-1, BLOCK) @ 10 ** np.arange(BLOCK)[::-1]).tolist()
        behind, total, vector = array("i"), 0, 0
        for block in reversed(blocks):
            behind.append(vector)
            total += self.cost[vector][block]
            vector = self.next[vector][block]
        total += int(self.vectors[vector][NOTHING])
        rows, state = [], NOTHING
        for block, vector in zip(blocks, reversed(behind)):
            more, state = self.expand(block, vector, state)
            rows += more
        rows = rows[: len(symbols)]
        while state in (SYSTEM, USER):
            state = INSERTED[state]
            rows[-1] = (rows[-1][0] + "I", rows[-1][1] + INITIALS[state])
        return total, rows


@cache
def tables() -> BlockTables:
    return BlockTables()


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns)) for batch in batches)


def _edit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits of rows (conv_id, row, symbol) that come in order; holds nine bytes a row of the conversation at hand."""
    for _, rows in groupby(_rows(batches), key=itemgetter(0)):
        numbers, symbols = array("q"), bytearray()
        for _, row, symbol in rows:
            numbers.append(row)
            symbols.append(symbol)
        edits, written = zip(*tables().repair(bytes(symbols))[1])
        yield pa.record_batch([pa.array(numbers, pa.int64()), pa.array(edits), pa.array(written)], ["row", "edits", "written"])


def edit_script(conversations: DataFrame) -> DataFrame:
    """What becomes of each row of ``conversations`` (conv_id, turn, role, text).

    A conversation's rows are taken by turn, nulls first, and rows of the same turn as they are stored. Returns these
    four columns with ``row`` (a number for the order of equal turns), ``fault``, ``edits`` and ``written``. The fault is
    ``blank``, ``duplicate`` (role and text occur earlier), ``truncated`` (no end mark) or null, the first that applies. The edits are a
    string of D (delete), I (insert an empty turn), K (keep) and R (change the role), in order; ``written`` has the initial of the turn that each
    writes, ``-`` for none. A null role or text counts as empty. Conversations of any length are read as a stream.
    """
    prepare_workers(conversations.sparkSession)
    order = [F.asc_nulls_first("turn"), F.asc("row")]
    plain = conversations.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    stored = cut_lineage(plain.withColumn("row", F.monotonically_increasing_id()))

    same = ["conv_id", "role", F.sha2("text", 256)]
    first = F.min(F.struct(F.col("turn").isNotNull(), "turn", "row"))["row"]
    originals = stored.groupBy(*same).agg(first.alias("row")).select("row", F.lit(True).alias("original"))
    last_mark = F.substring(F.rtrim("text", F.lit(" \t\n\x0b\x0c\r")), -1, 1)
    fault = (
        F.when(last_mark == "", F.lit("blank"))
        .when(F.col("original").isNull(), F.lit("duplicate"))
        .when(~last_mark.isin(*".!?"), F.lit("truncated"))
    )
    judged = stored.join(originals, "row", "left").select("conv_id", "turn", "row", F.substring("role", 1, 1).alias("initial"), fault.alias("fault"))
    role = F.coalesce(*[F.when(F.col("initial") == r, F.lit(i)) for i, r in enumerate("sua")], F.lit(3))
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), F.lit(GONE)).otherwise(role * 2 + (F.col("fault").isNotNull()).cast("int"))
    judged = cut_lineage(judged.select("conv_id", "turn", "row", "fault", symbol.alias("symbol")))
    edits = (
        judged.repartition("conv_id").sortWithinPartitions("conv_id", *order).select("conv_id", "row", "symbol")
        .mapInArrow(_edit_rows, "row long, edits string, written string")
    )
    return stored.join(judged.select("row", "fault"), "row").join(edits, "row").select(
        "conv_id", "turn", "role", "text", "row", "fault", "edits", "written")


#: The turns that a row of an edit script writes.
_WRITTEN = """filter(transform(sequence(1, length(edits)), i -> named_struct(
    'step', i,
    'role', case when substr(edits, i, 1) = 'K' then role when substr(written, i, 1) = 'u' then 'user' else 'assistant' end,
    'text', if(substr(edits, i, 1) = 'I', '', text),
    'kept', substr(edits, i, 1) <> 'D')), t -> t.kept)"""


def repaired_conversations(script: DataFrame) -> DataFrame:
    """The rows of the repaired conversations: conv_id, turn, role, text; ``row`` and ``step`` order rows of one turn."""
    return script.select("conv_id", "turn", "row", F.explode(F.expr(_WRITTEN)).alias("new")).select(
        "conv_id", "turn", "row", "new.step", "new.role", "new.text")


def _digest_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for conversation, rows in groupby(_rows(batches), key=itemgetter(0)):
        digest, audit, illegal, before, between = sha256(), [], 0, None, b""
        for _, initial, edits, turns in rows:
            illegal += before is not None and (before, initial) not in LEGAL
            before = initial
            audit.append(edits)
            for turn in turns:
                digest.update(between + turn["role"].encode() + b":" + turn["text"].encode())
                between = b"\n"
        yield pa.record_batch(
            [pa.array([conversation], pa.int64()), pa.array([illegal], pa.int64()), pa.array(["".join(audit)]), pa.array([digest.hexdigest()])],
            ["conv_id", "illegal", "audit", "repaired_sha256"])


def repair_summary(script: DataFrame) -> DataFrame:
    """One row per conversation (a long id) of an edit script.

    gaps (turn numbers missing between the first and the last), blank, duplicate, truncated (rows by fault), illegal (adjacent
    turns whose roles can't follow each other), cost and audit of the edits, and repaired_sha256 of the repaired ``role:text`` lines.
    """
    edit_cost = sum(F.regexp_count("edits", F.lit(edit)) * cost for edit, cost in (("D", DELETE), ("I", INSERT), ("R", REROLE)))
    cut_off = F.when((F.col("fault") == "truncated") & ~F.col("edits").contains("D"), CUT_OFF).otherwise(0)
    counts = script.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        F.sum(edit_cost + cut_off).cast("long").alias("cost"))
    digests = (
        script.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "row")
        .select("conv_id", F.substring("role", 1, 1).alias("initial"), "edits", F.expr(_WRITTEN).alias("turns"))
        .mapInArrow(_digest_rows, "conv_id long, illegal long, audit string, repaired_sha256 string")
    )
    return counts.join(digests, "conv_id").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")

"""Repair conversations so that user and assistant take turns, with the cheapest edits.

A repaired conversation is empty, or has an optional system turn followed by
pairs of a user and an assistant turn.  Four edits lead there: keep a row (K),
give it the role that fits (R), delete it (D) or insert an empty turn (I).

The cheapest edits are found by the Viterbi algorithm over what may come next.
Each row is read once, in order.  The best edits so far for each state hang in
one tree of backpointers whose nodes count the branches that use them.  As soon
as all states share a node, the edits up to it are final and are handed on, so
that only the rows still in question are held.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that a new or renamed turn takes in each state, and the state it leads to.
NEXT = [("user", USER), ("user", USER), ("assistant", ASSISTANT), ("user", USER)]
#: Where keeping a row leads, by state and the first letter of its role.
KEPT = [{"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER}]
#: No future of a state (column) costs more than this when begun from another (row).
IMITATE = [[0, 0, 5, 0], [99, 0, 5, 10], [7, 5, 0, 5], [2, 0, 5, 0]]

_VISIBLE = re.compile(r"[^\x20\x09-\x0D]")
_BLANKS = " \t\n\v\f\r"
EDITS = ("conv_id long, step long, edit string, cost long, fault string, turn long, given_role string, role string, text string")
REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")
BATCH_ROWS, BATCH_CHARS = 4096, 1 << 20


@dataclass(slots=True)
class Turn:
    """A row as given, with its fault, if any."""

    turn: int | None
    role: str
    text: str
    fault: str | None


@dataclass(slots=True)
class Node:
    """The last edit of a way to repair the rows so far; ``users`` counts the nodes and states that build on it."""

    parent: Node | None
    edit: str
    role: str | None
    row: Turn | None
    users: int = 0


def _precedes(one: tuple[Node, str], other: tuple[Node, str]) -> bool:
    """Whether the edits of ``one`` (a node and a further edit) come before those of ``other`` in ASCII order.

    Both cost the same and cover the same rows, so neither is the beginning of
    the other, and nothing that follows changes their order.  Edits before the
    tree's root are shared.
    """
    ways = []
    for node, edit in (one, other):
        way = [edit]
        while node.parent is not None:
            way.append(node.edit)
            node = node.parent
        ways.append(way[::-1])
    return ways[0] < ways[1]


class Repair:
    """The cheapest edits of one conversation, found row by row."""

    def __init__(self):
        self.root = Node(None, "", None, None)
        self.best: list[tuple[int, Node] | None] = [(0, self.root), None, None, None]
        self.root.users = 1
        self._insert_turns()

    def _offer(self, best: list, state: int, cost: int, parent: Node, edit: str, role: str | None, row: Turn | None) -> bool:
        """Take the edit as the way to ``state`` if it is cheaper, or as cheap and earlier in ASCII order."""
        held = best[state]
        if held is not None and (cost > held[0] or cost == held[0]
                                 and not _precedes((parent, edit), (held[1].parent or self.root, held[1].edit))):
            return False
        parent.users += 1
        best[state] = cost, Node(parent, edit, role, row, 1)
        if held is not None:
            self._release(held[1])
        return True

    def _release(self, node: Node) -> None:
        node.users -= 1
        while not node.users and node.parent is not None:
            node = node.parent
            node.users -= 1

    def _insert_turns(self) -> None:
        changed = True
        while changed:
            changed = False
            for state, held in enumerate(self.best):
                if held is not None:
                    role, after = NEXT[state]
                    known = self.best[after]
                    if known is None or held[0] + INSERT_COST <= known[0]:
                        changed |= self._offer(self.best, after, held[0] + INSERT_COST, held[1], INSERT, role, None)

    def add(self, row: Turn) -> Iterator[Node]:
        """Read one more row; returns the edits that are final now."""
        best: list[tuple[int, Node] | None] = [None] * 4
        extra = TRUNCATED_COST if row.fault == "truncated" else 0
        bound = row.fault in ("blank", "duplicate")
        for state, held in enumerate(self.best):
            if held is None:
                continue
            cost, node = held
            self._offer(best, state, cost + DELETE_COST, node, DELETE, None, row)
            if not bound:
                after = KEPT[state].get(row.role[:1])
                if after is not None:
                    self._offer(best, after, cost + extra, node, KEEP, row.role, row)
                role, after = NEXT[state]
                self._offer(best, after, cost + extra + REROLE_COST, node, REROLE, role, row)
        for held in self.best:
            if held is not None:
                self._release(held[1])
        self.best = best
        self._insert_turns()
        for state, held in enumerate(self.best):
            # A state that another one beats whatever follows can't end in the cheapest edits.
            if held is not None and any(other is not None and other[0] + IMITATE[k][state] < held[0]
                                        for k, other in enumerate(self.best)):
                self.best[state] = None
                self._release(held[1])
        return self._settled() if self.root.users == 1 else iter(())

    def _settled(self) -> Iterator[Node]:
        """The edits behind the root that all states share; the last of them becomes the root."""
        node, way = next(held[1] for held in self.best if held is not None), []
        while node is not self.root:
            way.append(node)
            node = node.parent
        while way and self.root.users == 1:
            self.root = way.pop()
            self.root.parent = None
            yield self.root

    def finish(self) -> Iterator[Node]:
        """The remaining edits once all rows are read."""
        ends = [held for held in (self.best[START], self.best[ASSISTANT]) if held is not None]
        if len(ends) == 2 and (ends[1][0] < ends[0][0] or ends[1][0] == ends[0][0]
                               and _precedes((ends[1][1], ""), (ends[0][1], ""))):
            ends.reverse()
        node, way = ends[0][1], []
        while node is not self.root:
            way.append(node)
            node = node.parent
        return reversed(way)


def find_fault(role: str, text: str, key: int, seen: set[int]) -> str | None:
    """The first of a row's faults: blank, duplicate of an earlier row, or truncated."""
    again = key in seen
    seen.add(key)
    if not _VISIBLE.search(text):
        return "blank"
    if again:
        return "duplicate"
    return None if text.rstrip(_BLANKS)[-1] in ".!?" else "truncated"


def repair_stream(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Node]]:
    """Each conversation's edits in order, from batches of its rows in order (conv_id, turn, role, text, key)."""
    current, repair, seen = None, None, set()
    for batch in batches:
        for conv_id, turn, role, text, key in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if repair is None or conv_id != current:
                if repair is not None:
                    yield from ((current, node) for node in repair.finish())
                current, repair, seen = conv_id, Repair(), set()
            row = Turn(turn, role, text, find_fault(role, text, key, seen))
            for node in repair.add(row):
                yield current, node
    if repair is not None:
        yield from ((current, node) for node in repair.finish())


def edit_cost(node: Node) -> int:
    cost = {KEEP: 0, REROLE: REROLE_COST, DELETE: DELETE_COST, INSERT: INSERT_COST}[node.edit]
    return cost + (TRUNCATED_COST if node.edit in (KEEP, REROLE) and node.row.fault == "truncated" else 0)


def in_order(rows: DataFrame) -> DataFrame:
    """Each conversation's rows in one partition, by turn (nulls first), then role and text."""
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
    plain = rows.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), text("role"), text("text"))
    return (plain.withColumn("key", F.xxhash64("role", "text")).repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "text"))


def repair_conversations(rows: DataFrame) -> DataFrame:
    """Every edit of every conversation in ``rows`` (conv_id, turn, role, text).

    Returns conv_id, step (from 0), edit (K, R, D or I), its cost, the fault of
    the row it concerns (blank, duplicate, truncated or null), that row's turn
    and given role, and the role and text of the repaired turn (null for deleted
    rows).  Rows of a conversation come by turn, nulls first; equal turns by role
    and text.  Null roles and texts count as one space, so such a row is
    blank or needs a role.  A role counts by its first letter.  Rows without a
    conv_id form one conversation.  Of equally cheap repairs, the one whose edits
    come first in ASCII order is taken.  Other columns are ignored.

    One task reads a conversation as a stream.  It holds the texts of rows still
    in question and one hash for each row.
    """

    def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in EDITS.split(", ")]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string()]
        held, chars, step, last = [], 0, 0, ()
        flush = lambda: pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(zip(*held, strict=True), kinds, strict=True)], names)
        for conv_id, node in repair_stream(batches):
            step = step + 1 if last == (conv_id,) else 0
            last, row = (conv_id,), node.row
            text = None if node.edit == DELETE else row.text if row else ""
            held.append((conv_id, step, node.edit, edit_cost(node), row and row.fault, row and row.turn, row and row.role, node.role, text))
            chars += len(text or "")
            if len(held) >= BATCH_ROWS or chars >= BATCH_CHARS:
                yield flush()
                held, chars = [], 0
        if held:
            yield flush()

    return in_order(rows).mapInArrow(edits, EDITS)


class Report:
    """What was wrong with a conversation and how it was repaired, gathered from its edits in order."""

    def __init__(self):
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.illegal = self.cost = self.turns = 0
        self.first = self.last = self.initial = None
        self.audit, self.digest, self.empty = [], hashlib.sha256(), True

    def add(self, node: Node) -> None:
        row = node.row
        self.cost += edit_cost(node)
        self.audit.append(node.edit)
        if row is not None:
            if row.fault:
                self.faults[row.fault] += 1
            if row.turn is not None and row.turn != self.last:
                self.first = row.turn if self.first is None else self.first
                self.turns, self.last = self.turns + 1, row.turn
            if self.initial is not None:
                self.illegal += self.initial + row.role[:1] not in LEGAL_PAIRS
            self.initial = row.role[:1]
        if node.edit != DELETE:
            self.digest.update(f"{'' if self.empty else chr(10)}{node.role}:{row.text if row else ''}".encode())
            self.empty = False

    def values(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        return (gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


LEGAL_PAIRS = {a + b for a, b in pairwise("suau")}


def report_repairs(rows: DataFrame) -> DataFrame:
    """One row for each conversation of ``rows``: its faults, and a digest of its repair.

    Returns conv_id, gaps (turn numbers missing between the first and the last),
    blank, duplicate and truncated (rows by their first fault), illegal (adjacent
    rows whose roles don't follow each other), cost, audit (the letters of all
    edits) and repaired_sha256 (of the repaired ``role:text`` lines).  Rows are
    read as by :func:`repair_conversations`.
    """

    def reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in REPORT.split(", ")]
        done, current, report = [], None, None
        flush = lambda: pa.RecordBatch.from_arrays([pa.array(column) if names[k] in ("audit", "repaired_sha256") else pa.array(column, pa.int64())
                                                    for k, column in enumerate(zip(*done, strict=True))], names)
        for conv_id, node in repair_stream(batches):
            if report is None or conv_id != current:
                if report is not None:
                    done.append((current, *report.values()))
                current, report = conv_id, Report()
                if len(done) >= BATCH_ROWS:
                    yield flush()
                    done = []
            report.add(node)
        if report is not None:
            done.append((current, *report.values()))
        if done:
            yield flush()

    return in_order(rows).mapInArrow(reports, REPORT)

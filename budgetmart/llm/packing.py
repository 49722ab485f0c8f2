"""Pack documents into as few fixed-length token sequences as possible.

Which lengths share a sequence is decided on the length histogram alone, whose
size is bounded by the sequence length: a configuration linear program over
patterns of lengths is solved by multiplicative weights.  Each round prices the
best pattern by a knapsack dynamic program.  The fractional solution is rounded
down and what is left is packed best-fit, again on counts.  Documents then find
their place from their length and their rank among documents of that length.
"""

from __future__ import annotations

import heapq
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from budgetmart.llm.batches import bounded, extended, stage
from budgetmart.llm.tokens import END_ID, encoder, share_vocabulary
from budgetmart.sources.tables import table_path

SEQUENCE_TOKENS = 1024
ROUNDS = 600
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def best_pattern(values: np.ndarray, capacity: int) -> Counter:
    """Lengths (repeats allowed) with the largest total value that fit ``capacity``; ``values[k]`` is of length k."""
    best, last = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        total = values[1:room + 1] + best[room - 1::-1][:room]
        pick = int(total.argmax())
        best[room], last[room] = total[pick], pick + 1
    pattern, room = Counter(), capacity
    while room > 0:
        if values[last[room]] > 0:  # else so much room stays free
            pattern[int(last[room])] += 1
        room -= int(last[room])
    return pattern


def solve_patterns(counts: dict[int, int], capacity: int, rounds: int = ROUNDS) -> dict[tuple, float]:
    """Fractional numbers of each pattern that together cover ``counts`` (length: number of pieces).

    Lengths that are still little covered weigh more.  Each round adds the
    pattern of the highest weight, as often as one tenth of its scarcest
    length allows in the first rounds, and less later.
    """
    need = np.zeros(capacity + 1)
    for length, count in counts.items():
        need[length] = count
    has = need > 0
    covered, chosen = np.zeros(capacity + 1), defaultdict(float)
    rate = np.log(max(2, has.sum())) * 4
    for _ in range(rounds):
        done = np.where(has, covered / np.maximum(need, 1), np.inf)
        weight = np.where(has, np.exp(-rate * (done - done.min())) / np.maximum(need, 1), 0)
        pattern = best_pattern(weight, capacity)
        step = 0.1 * min(need[length] / times for length, times in pattern.items())
        for length, times in pattern.items():
            covered[length] += step * times
        chosen[tuple(sorted(pattern.items(), reverse=True))] += step
        if (covered[has] >= need[has]).all():
            break
    scale = min(1.0, 1 / max(1e-9, (covered[has] / need[has]).min()))
    return {pattern: times * scale for pattern, times in chosen.items()}


def round_patterns(fractional: dict[tuple, float], counts: dict[int, int], capacity: int) -> list[tuple[tuple, int]]:
    """Whole numbers of patterns that hold each piece exactly once.

    Patterns that fill a sequence come first; the rest of the pieces is packed
    best-fit in descending length, equal bins being handled together.
    """
    left, out = Counter(counts), []
    fill = lambda pattern: sum(length * times for length, times in pattern)
    for pattern, times in sorted(fractional.items(), key=lambda x: (-fill(x[0]), -x[1], x[0])):
        whole = min([int(times), *(left[length] // n for length, n in pattern)])
        if whole:
            out.append((pattern, whole))
            for length, n in pattern:
                left[length] -= whole * n
    bins: dict[int, Counter] = defaultdict(Counter)  # free room: contents: number of bins
    for length in sorted((k for k, n in left.items() if n), reverse=True):
        todo, rooms = left[length], [room for room in bins if room >= length]
        heapq.heapify(rooms)
        while todo and rooms:
            room = heapq.heappop(rooms)
            for content, there in list(bins[room].items()):
                used = min(there, todo)
                bins[room][content] -= used
                if not bins[room][content]:
                    del bins[room][content]
                if room - length >= length and room - length not in bins:
                    heapq.heappush(rooms, room - length)
                bins[room - length][(*content, length)] += used
                todo -= used
                if not todo:
                    break
            if not bins[room]:
                del bins[room]
            elif todo:
                heapq.heappush(rooms, room)
        each = capacity // length
        for size, number in ((each, todo // each), (todo % each, 1)):
            if size and number:
                bins[capacity - size * length][(length,) * size] += number
    for contents in bins.values():
        out += [(tuple(sorted(Counter(content).items(), reverse=True)), n) for content, n in contents.items()]
    return out


def layout(patterns: list[tuple[tuple, int]]) -> dict[int, np.ndarray]:
    """For each length, rows (first rank, first sequence, offset): where its pieces go, in rank order."""
    places, rank, sequence = defaultdict(list), Counter(), 0
    for pattern, number in patterns:
        offset = 0
        for length, times in pattern:
            for _ in range(times):
                places[length].append((rank[length], sequence, offset))
                rank[length] += number
                offset += length
        sequence += number
    return {length: np.array(rows, np.int64) for length, rows in places.items()}


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (both long) to rows with a ``length`` from 1 to ``capacity``.

    Offsets in a sequence are gapless from 0.  The names ``sequence_id``,
    ``offset``, ``_part`` and ``_rank`` are replaced if present.  No rows give
    no rows.
    """
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset", "_part", "_rank")]
    pieces = pieces.select(*names)
    schema = extended(pieces.schema, _part=IntegerType(), _rank=LongType())

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, part = np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        for batch in batches:
            length = batch.column("length").to_numpy(zero_copy_only=False)
            order = np.argsort(length, kind="stable")
            ordered = length[order]
            run = np.arange(len(order)) - np.searchsorted(ordered, ordered)
            local = np.empty(len(order), np.int64)
            local[order] = seen[ordered] + run
            seen += np.bincount(length, minlength=capacity + 1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(order), part, np.int32)), pa.array(local)], schema.names)

    ranked = stage(pieces.mapInArrow(rank, schema), "packing")
    parts = ranked.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = parts.select(
        "length", "_part", "_n",
        (F.sum("_n").over(Window.partitionBy("length").orderBy("_part")) - F.col("_n")).alias("_before"))
    counts = {row["length"]: row["n"] for row in parts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    places = pieces.sparkSession.sparkContext.broadcast(
        layout(round_patterns(solve_patterns(counts, capacity), counts, capacity)) if counts else {})
    placed = ranked.join(before.drop("_n"), ["length", "_part"])
    final = extended(pieces.schema, sequence_id=LongType(), offset=LongType())
    return (placed.select(*names, (F.col("_rank") + F.col("_before")).alias("_rank"))
            .mapInArrow(lambda batches: _place(batches, places), final))


def _place(batches: Iterator[pa.RecordBatch], places: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        length = batch.column("length").to_numpy(zero_copy_only=False)
        rank = batch.column("_rank").to_numpy(zero_copy_only=False)
        sequence, offset = np.empty(len(rank), np.int64), np.empty(len(rank), np.int64)
        for one in np.unique(length):
            rows, table = np.flatnonzero(length == one), places.value[int(one)]
            slot = table[np.searchsorted(table[:, 0], rank[rows], side="right") - 1]
            sequence[rows] = slot[:, 1] + rank[rows] - slot[:, 0]
            offset[rows] = slot[:, 2]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], pa.array(sequence), pa.array(offset)],
            [*batch.schema.names[:-1], "sequence_id", "offset"])


def token_pieces(docs: DataFrame, vocabulary: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut each document's ids (the end id included) into pieces of at most ``capacity``.

    Only documents longer than ``capacity`` are cut, and only their first piece
    may be shorter.  Null text counts as empty: its piece holds the end id.
    The pieces are written once, so that a later Python step doesn't run in the
    same tasks, with a second process beside each one that holds a vocabulary.
    """
    shared = share_vocabulary(docs.sparkSession, vocabulary)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(shared.value).encode, END_ID.to_bytes(4, "little")
        for batch in bounded(batches, "text", 2 << 20):
            rows = []
            for doc_id, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                ids = encode(text) + end
                size = len(ids) // 4
                cuts = [0, *range(size % capacity or capacity, size + 1, capacity)]
                rows += [(doc_id, piece, a, b - a, zlib.crc32(ids[4 * a:4 * b]))
                         for piece, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
            columns = zip(*rows, strict=True)
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return stage(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES), "pieces")


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces with their place in sequences of at most 1024 tokens."""
    return pack_pieces(token_pieces(spark.read.parquet(table_path(tables_dir, "documents"))))

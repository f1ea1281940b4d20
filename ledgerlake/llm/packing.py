"""Packing documents into sequences of a fixed number of tokens.

Only the number of pieces of each length decides which lengths share a sequence,
so the driver plans on that histogram, which never has more entries than a
sequence has tokens. The plan rounds large lengths up within groups of equal
cardinality, fills sequences with the best configurations of the few rounded
lengths, puts the actual lengths in their places and best-fits the small ones.
Executors then look up each piece's place by its rank among those of its length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.tables import stored
from ledgerlake.llm.tokens import text_tokenizer, read_spec
from ledgerlake.llm.words import text_batches

CAPACITY = 1024
GROUPS = 1000  # rounded lengths; more of them waste less and take longer to plan
SMALL_SHARES = (2, 3, 4)  # lengths up to capacity / share are small; the share that needs the fewest sequences is taken

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"


def group_large(counts: np.ndarray, groups: int, small: int) -> list[tuple[int, list[list[int]]]]:
    """Groups of equal cardinality, longest first: the length they are rounded up to, and [length, count] of their members."""
    lengths = [n for n in range(len(counts) - 1, small, -1) if counts[n]]
    each = max(1, -(-int(sum(counts[n] for n in lengths)) // groups))
    found: list[tuple[int, list[list[int]]]] = []
    room = 0
    for n in lengths:
        left = int(counts[n])
        while left:
            if not room:
                found.append((n, []))
                room = each
            take = min(left, room)
            found[-1][1].append([n, take])
            left, room = left - take, room - take
    return found


def best_configuration(sizes: list[int], left: list[int], first: int, capacity: int) -> dict[int, int]:
    """The groups (with multiplicity) that, together with ``first``, fill the capacity best; groups run from large to small."""
    room = capacity - sizes[first]
    used: list[tuple[int, int] | None] = [None] * (room + 1)  # last group added, and what was filled before
    reach = np.zeros(room + 1, bool)
    reach[0] = True
    for g in range(first, len(sizes)):
        size, most = sizes[g], left[g] - (g == first)
        if size > room or most <= 0:
            continue
        for _ in range(min(most, room // size)):
            new = np.zeros(room + 1, bool)
            new[size:] = reach[:-size]
            new &= ~reach
            at = np.flatnonzero(new)
            if not len(at):
                break
            for c in at:
                used[c] = (g, int(c) - size)
            reach |= new
        if reach[room]:
            break
    picked: dict[int, int] = defaultdict(int, {first: 1})
    at = int(np.flatnonzero(reach)[-1])
    while at:
        g, at = used[at]
        picked[g] += 1
    return picked


def plan_packing(counts: np.ndarray, capacity: int = CAPACITY, groups: int = GROUPS) -> list[tuple[int, list[int]]]:
    """Sequences as (how many, lengths in order), given the number of pieces of each length from 0 to the capacity."""
    plans = [_plan(counts, capacity, groups, capacity // share) for share in SMALL_SHARES]
    return min(plans, key=lambda plan: sum(times for times, _ in plan))


def _plan(counts: np.ndarray, capacity: int, groups: int, small: int) -> list[tuple[int, list[int]]]:
    grouped = group_large(counts, groups, small)
    sizes, members = [g[0] for g in grouped], [g[1][::-1] for g in grouped]
    left = [sum(n for _, n in m) for m in members]
    runs: dict[int, list[tuple[int, list[int]]]] = defaultdict(list)  # by the tokens still free
    first = 0
    while first < len(sizes):
        if not left[first]:
            first += 1
            continue
        picked = best_configuration(sizes, left, first, capacity)
        times = min(left[g] // n for g, n in picked.items())
        for g, n in picked.items():
            left[g] -= n * times
        slots = [g for g, n in picked.items() for _ in range(n)]
        while times:  # put the actual lengths in place of the rounded ones
            # Slots of the same group draw from one list, so a step may take only its share of the last entry.
            step = min([times, *(max(1, members[g][-1][1] // picked[g]) for g in picked)])
            lengths = []
            for g in slots:
                got = members[g]
                lengths.append(got[-1][0])
                got[-1][1] -= step
                if not got[-1][1]:
                    got.pop()
            times -= step
            runs[capacity - sum(lengths)].append((step, lengths))
    for n in range(min(small, capacity), 0, -1):
        todo = int(counts[n]) if n < len(counts) else 0
        while todo:
            free = min((r for r in runs if r >= n and runs[r]), default=None)
            if free is None:
                each = capacity // n
                whole, rest = divmod(todo, each)
                if whole:
                    runs[capacity - each * n].append((whole, [n] * each))
                if rest:
                    runs[capacity - rest * n].append((1, [n] * rest))
                break
            times, lengths = runs[free].pop()
            each = min(free // n, -(-todo // times))
            take = min(times, todo // each)
            if take < times:
                runs[free].append((times - take, lengths))
            runs[free - each * n].append((take, lengths + [n] * each))
            todo -= take * each
    return [run for same in runs.values() for run in same]


def places(plan: list[tuple[int, list[int]]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The plan by piece: sorted keys (length, then first rank), the first piece's sequence, and the offset there."""
    seen: dict[int, int] = defaultdict(int)
    rows, base = [], 0
    for times, lengths in plan:
        offset = 0
        for n in lengths:
            rows.append(((n << 48) + seen[n], base, offset))
            seen[n] += times
            offset += n
        base += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 3)
    return table[:, 0], table[:, 1], table[:, 2]


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """Every document's tokens with the end id, cut into pieces of ``capacity``; only the first may be shorter.

    part and nth number the pieces of a length within their task.
    """
    spec = read_spec(tokenizer_file)

    def run(batches):
        tokenizer, end = text_tokenizer(spec), end_id.to_bytes(4, "little")
        seen, part = np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        for batch in text_batches(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = tokenizer.encode(text or "") + end
                total = len(ids) // 4
                start, stop = 0, total % capacity or capacity
                piece = 0
                while start < total:
                    length = stop - start
                    rows.append((doc_id, piece, start, length, zlib.crc32(ids[4 * start : 4 * stop]), part, int(seen[length])))
                    seen[length] += 1
                    start, stop, piece = stop, stop + capacity, piece + 1
            columns = list(zip(*rows)) or [()] * 7
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [x.split()[0] for x in _PIECES.split(", ")])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, _PIECES)


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """Each piece of each document with its sequence and its offset there.

    A null text counts as empty and packs as its end id alone; repeated rows are
    packed each for itself; an empty table gives no rows. Columns: doc_id, piece,
    start, length, ids_crc32, sequence_id, offset.
    """
    pieces = stored(token_pieces(docs, tokenizer_file, end_id, capacity), "token-pieces")
    by_task = stored(pieces.groupBy("length", "part").count(), "piece-counts")
    counts = np.zeros(capacity + 1, np.int64)
    for n, total in by_task.groupBy("length").agg(F.sum("count")).collect():  # at most one row for each length
        counts[n] = total
    keys, sequences, offsets = places(plan_packing(counts, capacity))
    before = F.sum("count").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    ranked = pieces.join(by_task.select("length", "part", F.coalesce(before, F.lit(0)).alias("before")), ["length", "part"])

    def run(batches):
        for batch in batches:
            wanted = (batch.column("length").to_numpy() << 48) + batch.column("rank").to_numpy()
            at = np.searchsorted(keys, wanted, side="right") - 1
            batch = batch.drop_columns(["rank"])
            yield batch.append_column("sequence_id", pa.array(sequences[at] + wanted - keys[at])).append_column("offset", pa.array(offsets[at]))

    columns = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return ranked.selectExpr("doc_id", "piece", "start", "length", "ids_crc32", "nth + before rank").mapInArrow(run, f"{columns}, sequence_id long, offset long")

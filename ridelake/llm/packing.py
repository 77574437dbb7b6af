"""Documents packed into training windows by multiway differencing.

A document longer than a window first fills windows of its own.  The remainders
of a run of documents are then partitioned by the Karmarkar-Karp method: partial
partitions are merged with opposing imbalances, the fullest window of one on the
emptiest of the other, until one near-equal partition is left.  If its fullest
window exceeds the capacity, it is repeated with one window more.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.text import text_slices
from ridelake.llm.tokens import ENCODED_BYTES, encoder, returning_memory

END_ID = 2
# Windows that are balanced together: more leave less padding and take longer.
RUN_WINDOWS = 64


def differenced(sizes: list[int], windows: int) -> list[list[int]]:
    """Items (by index) of each of ``windows`` sets with near-equal sums."""
    # A partial partition: its imbalance, loads from high to low above the lowest, and their items.
    heap = [(-size, i, [size], [[i]]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    order = len(heap)
    while len(heap) > 1:
        (_, _, loads, items), (_, _, more, added) = heapq.heappop(heap), heapq.heappop(heap)
        # Absent windows are empty: only where both reach a window do loads add up.
        clash = max(0, len(loads) + len(more) - windows)
        pairs = list(zip(loads[: len(loads) - clash], items, strict=False))
        pairs += zip(more[: len(more) - clash], added, strict=False)
        for k in range(clash):
            a, b = len(loads) - 1 - k, len(more) - clash + k
            pairs.append((loads[a] + more[b], items[a] + added[b]))
        pairs.sort(key=lambda p: -p[0])
        low = pairs[-1][0] if len(pairs) == windows else 0
        loads = [load - low for load, _ in pairs]
        heapq.heappush(heap, (-loads[0], order, loads, [own for _, own in pairs]))
        order += 1
    return heap[0][3] if heap else []


def packed(sizes: list[int], capacity: int) -> list[list[int]]:
    """As few near-equal sets as differencing can keep within ``capacity``."""
    windows = max(1, -(-sum(sizes) // capacity))
    while True:
        sets = differenced(sizes, windows)
        if all(sum(sizes[i] for i in own) <= capacity for own in sets):
            return sets
        windows += 1


@returning_memory
def _pack(batches: Iterator[pa.RecordBatch], tokenizer: str, capacity: int) -> Iterator[pa.RecordBatch]:
    encode, task = encoder(tokenizer).encode, TaskContext.get().partitionId()
    number, waiting, total = task << 36, [], 0
    names = ("key", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")

    def batch_of(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        types = (kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    def settle(pieces: list[tuple]) -> list[tuple]:
        nonlocal number
        rows = []
        for own in packed([p[2] for p in pieces], capacity):
            offset = 0
            for i in own:
                rows.append((*pieces[i], number, offset))
                offset += pieces[i][2]
            number += 1
        return rows

    kind = pa.int64()
    for batch in batches:
        kind = batch.schema.field("key").type
        for part in text_slices(batch, limit=ENCODED_BYTES):
            rows = []
            for key, ids in zip(part.column("key").to_pylist(), encode(part.column("text")), strict=True):
                ids += np.array([END_ID], "<u4").tobytes()
                size = len(ids) // 4
                whole = size // capacity * capacity
                for start in range(0, whole, capacity):
                    rows.append((key, start, capacity, ids[4 * start : 4 * (start + capacity)], size, number, 0))
                    number += 1
                if whole < size:
                    waiting.append((key, whole, size - whole, ids[4 * whole :], size))
                    total += size - whole
                # Twice the run, so that the last one is never short.
                if total >= 2 * RUN_WINDOWS * capacity:
                    run, held = [], 0
                    while held < RUN_WINDOWS * capacity:
                        run.append(waiting[len(run)])
                        held += run[-1][2]
                    if held > RUN_WINDOWS * capacity:
                        held -= run.pop()[2]
                    waiting, total = waiting[len(run) :], total - held
                    rows += settle(run)
            if rows:
                yield batch_of(rows, kind)
    if waiting:
        yield batch_of(settle(waiting), kind)


def pack_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id", capacity: int = 4096) -> DataFrame:
    """Pieces of all documents, each in one place of one sequence of at most ``capacity`` tokens.

    Gives ``(key, start, length, ids, doc_tokens, sequence_id, offset)``: ``ids`` are
    little-endian unsigned 32-bit; an end token closes every document, and a null or
    empty text is only that.  Sequences never cross the partitions of ``docs``, so
    nothing is shuffled.  Repeated and null keys keep their rows; other columns are
    ignored.
    """
    kind = docs.schema[key].dataType.simpleString()
    columns = f"key {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    pieces = docs.select(F.col(key).alias("key"), "text").mapInArrow(partial(_pack, tokenizer=tokenizer, capacity=capacity), columns)
    return pieces.withColumnRenamed("key", key)

"""Token files: ids in canonical, length-limited Huffman codes.

A file is a list of segments.  Each has the keys and token counts of its
documents, the bit offset of every block of ``BLOCK`` ids, and the bits.  A block
can be decoded on its own from its offset, and all blocks of a segment are decoded
side by side with one table lookup per id.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.text import text_slices
from ridelake.llm.tokens import ENCODED_BYTES, encoder, returning_memory
from ridelake.session import new_work_dir

END_ID = 2
MAX_BITS = 16
BLOCK = 1024
SEGMENT_IDS = 1 << 20
MAGIC = b"HUFTOK01"
_HEAD = struct.Struct("<QQQ")  # documents, ids, bytes of codes


def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """Optimal code length of each id with none above ``limit`` bits (package-merge); unused ids have 0."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) <= 1:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[order].astype(np.float64)
    level, levels = leaves, [np.ones(len(leaves), bool)]
    for _ in range(limit - 1):
        packages = level[: len(level) // 2 * 2].reshape(-1, 2).sum(axis=1)
        merged = np.concatenate([leaves, packages])
        rank = np.argsort(merged, kind="stable")
        level = merged[rank]
        levels.append(rank < len(leaves))
    take = 2 * len(leaves) - 2
    for is_leaf in reversed(levels):
        own = int(is_leaf[:take].sum())
        lengths[order[:own]] += 1
        take = 2 * (take - own)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then id."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    steps = 1 << (MAX_BITS - lengths[order].astype(np.int64))
    codes = np.zeros(len(lengths), np.int64)
    codes[order] = (np.cumsum(steps) - steps) >> (MAX_BITS - lengths[order].astype(np.int64))
    return codes


def decoding_table(lengths: np.ndarray) -> np.ndarray:
    """The id for each possible run of ``MAX_BITS`` bits."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    table = np.repeat(order, 1 << (MAX_BITS - lengths[order].astype(np.int64)))
    return np.pad(table, (0, (1 << MAX_BITS) - len(table)))


def encode_ids(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The codes of ``ids`` as bytes, and the bit offset of each block."""
    size = lengths[ids].astype(np.int64)
    ends = np.cumsum(size)
    starts = ends - size
    total = int(ends[-1]) if len(ends) else 0
    word = codes[ids] << (32 - size - (starts & 7))
    out = np.zeros(total // 8 + 5)
    for k in range(3):
        # Codes share bytes but no bits, so sums are unions.
        out += np.bincount((starts >> 3) + k, (word >> (24 - 8 * k)) & 255, minlength=len(out))
    return out.astype(np.uint8).tobytes(), starts[::BLOCK]


def decode_ids(data: bytes, offsets: np.ndarray, count: int, table: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ``count`` ids of a segment, all blocks in step."""
    raw = np.frombuffer(data, np.uint8).astype(np.int64)
    words = (raw[:-2] << 16) | (raw[1:-1] << 8) | raw[2:]
    at, out = offsets.astype(np.int64).copy(), np.zeros((len(offsets), BLOCK), np.uint32)
    sizes = lengths.astype(np.int64)
    for k in range(min(BLOCK, count)):
        live = len(at) if k < count - (len(at) - 1) * BLOCK else len(at) - 1
        now = at[:live]
        ids = table[(words[now >> 3] >> (8 - (now & 7))) & 0xFFFF]
        out[:live, k] = ids
        now += sizes[ids]
    return out.ravel()[:count]


def write_segment(sink: BinaryIO, keys: list, sizes: list[int], ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> None:
    data, offsets = encode_ids(ids, codes, lengths)
    sink.write(_HEAD.pack(len(keys), len(ids), len(data)))
    sink.write(np.array([k is not None for k in keys], np.uint8).tobytes())
    sink.write(np.array([k or 0 for k in keys], "<i8").tobytes())
    sink.write(np.array(sizes, "<i8").tobytes())
    sink.write(offsets.astype("<u8").tobytes())
    sink.write(data)


def read_segments(source: BinaryIO, lengths: np.ndarray) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Keys, token counts and ids of each segment."""
    table = decoding_table(lengths)
    while head := source.read(_HEAD.size):
        docs, count, size = _HEAD.unpack(head)
        known = np.frombuffer(source.read(docs), np.uint8)
        keys = np.frombuffer(source.read(8 * docs), "<i8")
        sizes = np.frombuffer(source.read(8 * docs), "<i8")
        offsets = np.frombuffer(source.read(8 * -(-count // BLOCK)), "<u8")
        ids = decode_ids(source.read(size), offsets, count, table, lengths)
        yield [int(k) if n else None for k, n in zip(keys, known, strict=True)], sizes, ids


@returning_memory
def _encode(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    encode, end = encoder(tokenizer).encode, np.array([END_ID], "<u4").tobytes()
    for batch in batches:
        for rows in text_slices(batch, limit=ENCODED_BYTES):
            texts = [x + end for x in encode(rows.column("text"))]
            ids = np.frombuffer(b"".join(texts), "<u4")
            # Two bytes an id where the vocabulary allows it.
            wide = bool(ids.max() > 0xFFFF)
            cuts = np.cumsum([0, *map(len, texts)]).astype(np.int32) // (1 if wide else 2)
            data = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(cuts), pa.py_buffer(ids if wide else ids.astype("<u2"))])
            yield pa.record_batch({"key": rows.column("key"), "wide": [wide] * len(texts), "ids": data})


def _arrays(batch: pa.RecordBatch) -> list[np.ndarray]:
    rows = zip(batch.column("ids"), batch.column("wide").to_pylist(), strict=True)
    return [np.frombuffer(x.as_buffer(), "<u4" if wide else "<u2") for x, wide in rows]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            more = np.bincount(np.concatenate(_arrays(batch.slice(at, 500))))
            size = max(len(total), len(more))
            total = np.pad(total, (0, size - len(total))) + np.pad(more, (0, size - len(more)))
    used = np.flatnonzero(total)
    yield pa.record_batch({"id": used, "n": total[used]})


def _write(batches: Iterator[pa.RecordBatch], folder: str, lengths: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One file per task, named by attempt, so a repeated task harms nothing."""
    codes, part = canonical_codes(lengths), TaskContext.get().partitionId()
    system, base = FileSystem.from_uri(folder)
    system.create_dir(base, recursive=True)
    name, tokens = f"part-{part:06d}-{uuid.uuid4().hex}.huf", 0
    with system.open_output_stream(f"{base}/{name}", compression=None) as sink:
        sink.write(MAGIC + struct.pack("<I", len(lengths)) + lengths.tobytes())
        keys, arrays, held = [], [], 0
        for batch in batches:
            for key, ids in zip(batch.column("key").to_pylist(), _arrays(batch), strict=True):
                keys.append(key)
                arrays.append(ids)
                held += len(ids)
                if held >= SEGMENT_IDS:
                    write_segment(sink, keys, list(map(len, arrays)), np.concatenate(arrays), codes, lengths)
                    tokens, keys, arrays, held = tokens + held, [], [], 0
            # Arrays point into the batch; what is left over is copied out of it.
            arrays = [x.copy() for x in arrays]
        if keys:
            write_segment(sink, keys, list(map(len, arrays)), np.concatenate(arrays), codes, lengths)
    yield pa.record_batch({"part": [part], "file": [name], "tokens": [tokens + held]})


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, key: str = "doc_id") -> DataFrame:
    """Write the ids of all texts below ``folder`` in ascending order of ``key`` (long, nulls first).

    Each text ends with an end token; a null text is only that.  Returns the list of
    files, ``(part, file, tokens, before)``, which names only files of finished tasks.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "tokens")
    texts = docs.select(F.col(key).cast("long").alias("key"), "text")
    texts.mapInArrow(partial(_encode, tokenizer=tokenizer), "key long, wide boolean, ids binary").write.parquet(f"{work}/ids")
    ids = spark.read.parquet(f"{work}/ids")
    # One row for each id of the vocabulary.
    totals = ids.select("wide", "ids").mapInArrow(_count, "id long, n long").groupBy("id").agg(F.sum("n")).collect()
    counts = np.zeros(1 + max((r[0] for r in totals), default=0), np.int64)
    for token, n in totals:
        counts[token] = n
    write = partial(_write, folder=f"{folder}/files", lengths=code_lengths(counts))
    ids.orderBy("key").mapInArrow(write, "part long, file string, tokens long").write.parquet(f"{folder}/list")
    files = spark.read.parquet(f"{folder}/list")
    before = F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")
    return files.withColumn("before", before)


def _read(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    system, base = FileSystem.from_uri(folder)
    for batch in batches:
        for row in batch.to_pylist():
            with system.open_input_stream(f"{base}/{row['file']}", compression=None) as source:
                if source.read(len(MAGIC)) != MAGIC:
                    raise ValueError(f"{row['file']} is not a token file")
                lengths = np.frombuffer(source.read(struct.unpack("<I", source.read(4))[0]), np.uint8)
                start = row["before"]
                for keys, sizes, ids in read_segments(source, lengths):
                    cuts = np.concatenate([[0], np.cumsum(sizes)])
                    data = [ids[a:b].astype("<u4").tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                    yield pa.record_batch(
                        {"key": pa.array(keys, pa.int64()), "start": start + cuts[:-1], "n_tokens": sizes, "ids": pa.array(data, pa.binary()),
                         "ids_crc32": pa.array(list(map(zlib.crc32, data)), pa.int64())}
                    )
                    start += int(cuts[-1])


def read_token_files(files: DataFrame, folder: str, key: str = "doc_id") -> DataFrame:
    """Documents of the listed files: ``(key, start, n_tokens, ids, ids_crc32)``.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian
    unsigned 32-bit.
    """
    rows = files.select("file", "before").repartition(max(1, files.count()))
    columns = "key long, start long, n_tokens long, ids binary, ids_crc32 long"
    return rows.mapInArrow(partial(_read, folder=f"{folder}/files"), columns).withColumnRenamed("key", key)

"""Exact Jaccard join of documents on word shingles, and its connected groups.

Two documents link when their shingle sets have a Jaccard similarity of at
least ``similarity``.  The join is exact but for hash collisions:

1. Each text becomes a sorted array of 48-bit shingle hashes and a bitmap
   signature.
2. Documents that agree on a minimum hash are compared with one member of
   their group.  This joins large groups of near copies in linear work.
3. In any common order of all shingles, two linked documents share some of
   their first ones (shingles that many documents have come last).  A bit map
   of bounded size marks the first shingles that several groups have.  Documents
   with too few marked ones have no further links and need no more work.
4. The others form tiles by shingle and size band.  In a tile, differing signature
   bits bound the overlap of two sets from above; pairs that pass are
   intersected exactly.

A tile holds a bounded number of rows: a larger one is split into blocks that
meet pairwise.  Two sets that share many shingles meet in many tiles, but only
the tile of an early one reports them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.components import connected_components
from ridelake.llm.text import SLICE_BYTES, mix, shingle_sets, text_slices
from ridelake.operators.joins import bounded_broadcast
from ridelake.session import new_work_dir

HASH_BYTES = 6
MINIMUMS = 12
TILE_ROWS = 1024
# Pairs whose signatures are compared at a time.
PAIRS = 100_000
# Lowest shingles of a set that its rows carry, to tell which tile reports a pair.
EARLY = 12
# Stands after the last shingle; shingles have 48 bits.
NO_SHINGLE = 1 << 62
MAX_FREQUENT = 100_000
# Documents with one minimum hash from which on they aren't gathered in one task.
LARGE_GROUP = 1000
# Rows of two or three longs, so at most some tens of megabytes per broadcast.
BROADCAST_ROWS = 1_000_000

# Bits of the map of shared shingles for each shingle of the corpus, and at most (128 MB).
MAP_BITS, MAX_MAP_BITS = 1, 1 << 30
MARK = np.uint64(0xFFFFFFFFFF000000)
# Shingles unpacked at a time.
RUN_SHINGLES = 1 << 17
# Shingles that one part of the map covers on average.
PART_SHINGLES = 1_000_000

_SEEDS = np.random.default_rng(11).integers(1, 2**63, MINIMUMS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SET_TYPE = "row_key long, row long, n long, node long, minimums array<long>, bits binary, shingles binary, often binary"


def _short(hashes: np.ndarray) -> np.ndarray:
    return hashes >> np.uint64(17)


def _pack(values: np.ndarray) -> bytes:
    return values.view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes()


def _unpack(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // HASH_BYTES, 8), np.uint8)
    out[:, :HASH_BYTES] = np.frombuffer(data, np.uint8).reshape(-1, HASH_BYTES)
    return out.reshape(-1).view(np.uint64)


def extra_shared(size):
    """How many more first elements than needed are looked at, for a set of ``size``."""
    return size // 8


def prefix_length(size, similarity: float):
    """How many first elements of a set suffice to meet every similar set.

    With k more elements on both sides, similar sets share k more.
    """
    return size - np.ceil(similarity * size - 1e-9).astype(np.int64) + 1


def signature(values: np.ndarray) -> bytes:
    """One parity bit per hash bucket; the width is the power of two above the set's size."""
    width = max(64, 1 << int(len(values)).bit_length())
    odd = np.bincount((values & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def folded(bits: bytes, width: int) -> np.ndarray:
    """A signature reduced to ``width`` buckets (bytes of packed bits)."""
    out = np.frombuffer(bits, np.uint8)
    while len(out) * 8 > width:
        # Buckets are hashes modulo the width, so the halves hold the same residues.
        out = out[: len(out) // 2] ^ out[len(out) // 2 :]
    return out


def _often(values: np.ndarray, texts: int) -> bytes | None:
    """Shingles that several texts of a slice share, each followed by its count."""
    found, counts = np.unique(values, return_counts=True)
    often = counts >= max(3, texts // 200)
    return np.stack([found[often].astype(np.int64), counts[often]], axis=1).tobytes() if often.any() else None


def build_sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """A row with its number, sorted shingles, set digest, minimum hashes and signature for each text.

    The first row of each slice also carries the slice's common shingles.
    """
    number = TaskContext.get().partitionId() << 36
    for batch in batches:
        for rows in text_slices(batch):
            hashes, bounds = shingle_sets(rows, width)
            values = _short(hashes)
            full = np.flatnonzero(np.diff(bounds))
            nodes = np.zeros(rows.num_rows, np.uint64)
            lowest = np.zeros((rows.num_rows, MINIMUMS), np.uint64)
            if len(full):
                nodes[full] = mix(np.add.reduceat(mix(values), bounds[full]))
                for k, seed in enumerate(_SEEDS):
                    lowest[full, k] = np.minimum.reduceat(mix(hashes * seed), bounds[full])
            sets = [values[start:stop] for start, stop in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.record_batch(
                {
                    "row_key": rows.column("row_key"),
                    "row": np.arange(number, number + rows.num_rows),
                    "n": np.diff(bounds),
                    "node": nodes.view(np.int64),
                    "minimums": pa.ListArray.from_arrays(
                        np.arange(rows.num_rows + 1, dtype=np.int32) * MINIMUMS, lowest.reshape(-1).view(np.int64)
                    ),
                    "bits": pa.array([signature(x) for x in sets], pa.binary()),
                    "shingles": pa.array([_pack(x) for x in sets], pa.binary()),
                    "often": pa.array([_often(values, rows.num_rows), *[None] * (rows.num_rows - 1)], pa.binary()),
                }
            )
            number += rows.num_rows


def _is_in(values: np.ndarray, few: np.ndarray) -> np.ndarray:
    """Which values are among a few, most of them being none."""
    seen = np.zeros(1 << 22, dtype=bool)
    low = np.uint64(len(seen) - 1)
    seen[(few & low).astype(np.int64)] = True
    found = seen[(values & low).astype(np.int64)]
    maybe = np.flatnonzero(found)
    found[maybe] = np.isin(values[maybe], few)
    return found


def _ranked(batch: pa.RecordBatch, frequent: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of sets with all their shingles, each one's set, and its place there with frequent ones last."""
    ends = np.cumsum(batch.column("n").to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + RUN_SHINGLES, side="right")))
        part = batch.slice(start, stop - start)
        values = _unpack(b"".join(part.column("shingles").to_pylist()))
        sizes = part.column("n").to_numpy(zero_copy_only=False)
        own, first = np.repeat(np.arange(len(sizes)), sizes), np.cumsum(sizes) - sizes
        late = _is_in(values, frequent)
        lates = np.concatenate([[0], np.cumsum(late)])
        lates_before = lates[:-1] - lates[first][own]
        rare = sizes - (lates[first + sizes] - lates[first])
        place = np.where(late, rare[own] + lates_before, np.arange(len(values)) - first[own] - lates_before)
        yield part, values, own, place
        start = stop


def _distinct(values: np.ndarray) -> np.ndarray:
    """Sorted values without repeats."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def _marks(values: np.ndarray) -> np.ndarray:
    """40 hashed bits of each shingle, in the upper part of the word."""
    return mix(values) & MARK


def first_marks(batches: Iterator[pa.RecordBatch], similarity: float, frequent: np.ndarray, parts: int) -> Iterator[pa.RecordBatch]:
    """The first shingles of all sets by part of the map: 40 bits of the shingle, 24 of its group.

    Two groups look alike in one shingle with a chance of 2**-24, independently for each shingle.
    """
    shift = np.uint64(64 - parts.bit_length() + 1)
    for batch in batches:
        for part, values, own, place in _ranked(batch, frequent):
            sizes = part.column("n").to_numpy(zero_copy_only=False)
            keep = place < (prefix_length(sizes, similarity) + extra_shared(sizes))[own]
            groups = part.column("component").to_numpy(zero_copy_only=False).view(np.uint64)[own[keep]]
            mixed = mix(values[keep])
            marks = _distinct((mixed & MARK) | (mix(groups ^ mixed) >> np.uint64(40)))
            numbers = (marks >> shift).astype(np.int64) if parts > 1 else np.zeros(len(marks), np.int64)
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(numbers)) + 1, [len(marks)]])
            yield pa.record_batch(
                {
                    "part": numbers[cuts[:-1]],
                    "marks": pa.array([marks[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary()),
                }
            )


def map_parts(batches: Iterator[pa.RecordBatch], parts: int, bits: int) -> Iterator[pa.RecordBatch]:
    """Each part of the map, with a bit set for every shingle that several groups have."""
    own_bits = bits // parts
    for table in _grouped(batches, "part"):
        numbers = table.column("part").to_numpy()
        for number in np.unique(numbers):
            held = table.filter(pa.array(numbers == number)).column("marks").to_pylist()
            marks = _distinct(np.frombuffer(b"".join(held), np.uint64))
            shingles = marks >> np.uint64(24)
            shared = marks[1:][shingles[1:] == shingles[:-1]]
            out = np.zeros(own_bits, np.uint8)
            out[_map_place(shared, bits) - int(number) * own_bits] = 1
            yield pa.record_batch({"part": [int(number)], "bits": pa.array([np.packbits(out).tobytes()], pa.binary())})


def _map_place(marks: np.ndarray, bits: int) -> np.ndarray:
    return (marks >> np.uint64(65 - bits.bit_length())).astype(np.int64)


def shared_firsts(batches: Iterator[pa.RecordBatch], similarity: float, frequent: np.ndarray, shared: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row for each marked shingle in the prefix of each set that has enough marked ones."""
    for batch in batches:
        for part, values, own, place in _ranked(batch, frequent):
            sizes = part.column("n").to_numpy(zero_copy_only=False)
            lengths = prefix_length(sizes, similarity)
            near = np.flatnonzero(place < (lengths + extra_shared(sizes))[own])
            at = _map_place(_marks(values[near]), len(shared) * 8)
            near = near[(shared[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 == 1]
            # A similar set may be smaller, and looks at fewer more elements.
            needed = 1 + extra_shared(np.ceil(similarity * sizes - 1e-9).astype(np.int64))
            enough = np.bincount(own[near], minlength=len(sizes)) >= needed
            near = near[enough[own[near]] & (place[near] < lengths[own[near]])]
            if len(near):
                rows = pa.array(own[near])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values[near].view(np.int64)), *(part.column(c).take(rows) for c in ("node", "component", "n"))],
                    ["shingle", "node", "component", "n"],
                )


def _grouped(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Runs of whole groups from batches that are sorted by ``key``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        last = int(np.searchsorted(keys, keys[-1]))
        if last or (held and held[-1].column(key)[-1].as_py() != keys[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def _pairs_of_tiles(table: pa.Table, similarity: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row pairs of each tile that sizes, groups and places allow, ``PAIRS`` or more at a time."""
    share = (1 - similarity) / (1 + similarity)
    tiles = table.column("tile").to_numpy()
    starts = np.flatnonzero(np.concatenate([[True], tiles[1:] != tiles[:-1]]))
    left = np.repeat(np.append(starts[1:], len(tiles)), np.diff(np.append(starts, len(tiles)))) - np.arange(len(tiles))
    groups, n, shingles, blocks, at_home = (table.column(c).to_numpy() for c in ("component", "n", "shingle", "own", "at_home"))
    one_block = np.minimum.reduceat(blocks, starts) == np.maximum.reduceat(blocks, starts)
    one_block = np.repeat(one_block, np.diff(np.append(starts, len(tiles))))
    early = table.column("early").combine_chunks().flatten().to_numpy().reshape(-1, EARLY)
    held: list[tuple[np.ndarray, np.ndarray]] = []
    a, step = np.arange(len(tiles)), 0
    while len(a):
        # Each row with the one ``step`` places below, while that is in the same tile.
        step += 1
        a = a[left[a] > step]
        b = a + step
        fits = (groups[a] != groups[b]) & (at_home[a] | at_home[b]) & (one_block[a] | (blocks[a] != blocks[b]))
        fits &= np.abs(n[a] - n[b]) <= share * (n[a] + n[b]) + 1e-9
        x, y = a[fits], b[fits]
        earlier = np.zeros(len(x), dtype=bool)
        for k in range(EARLY):
            mark = early[x, k]
            earlier |= (mark < shingles[x]) & (early[y] == mark[:, None]).any(axis=1)
        held.append((x[~earlier], y[~earlier]))
        if sum(len(x) for x, _ in held) >= PAIRS or not len(a):
            yield tuple(np.concatenate(ends) for ends in zip(*held, strict=True))
            held = []


def tile_pairs(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """Pairs of each tile that its signatures can't rule out.

    A pair is left to another tile if both sets are guests of this size band,
    come from one block of two, or have a lower shingle in common.
    """
    share = (1 - similarity) / (1 + similarity)
    for table in _grouped(batches, "tile"):
        nodes, n = table.column("node").to_numpy(), table.column("n").to_numpy()
        bits = table.column("bits").combine_chunks()
        bytes_each = pc.binary_length(bits).to_numpy(zero_copy_only=False)
        for a, b in _pairs_of_tiles(table, similarity):
            narrow = np.minimum(bytes_each[a], bytes_each[b])
            for size in np.unique(narrow):
                x, y = a[narrow == size], b[narrow == size]
                used, place = np.unique(np.concatenate([x, y]), return_inverse=True)
                marks = np.stack([folded(bits[i].as_py(), int(size) * 8) for i in used])
                run = max(1, SLICE_BYTES // int(size))
                differ = np.concatenate(
                    [
                        np.bitwise_count(marks[place[k : min(k + run, len(x))]] ^ marks[place[len(x) + k : len(x) + k + run]]).sum(axis=1)
                        for k in range(0, len(x), run)
                    ]
                )
                # A differing bit is an element of only one of the sets.
                close = differ <= share * (n[x] + n[y]) + 1e-9
                ends = np.sort(np.stack([nodes[x[close]], nodes[y[close]]]), axis=0)
                if close.any():
                    yield pa.record_batch({"a": ends[0], "b": ends[1]})


def verified(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """The pairs whose sets are similar, by exact intersection of their arrays."""
    for batch in batches:
        keep = []
        for left, right in zip(batch.column("left"), batch.column("right"), strict=True):
            x, y = _unpack(left.as_py()), _unpack(right.as_py())
            both = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(both >= similarity * (len(x) + len(y) - both) - 1e-9)
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _one_row_each(sets: DataFrame, nodes: DataFrame) -> DataFrame:
    """One row of ``sets`` for each of ``nodes``, chosen by number, so that only numbers are compared and moved."""
    wanted = sets.select("node", "row").join(bounded_broadcast(nodes, BROADCAST_ROWS), "node", "left_semi")
    first = wanted.groupBy("node").agg(F.min("row").alias("row"))
    return sets.join(bounded_broadcast(first, BROADCAST_ROWS), ["node", "row"], "left_semi")


def _similar_pairs(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    own = _one_row_each(sets, ends).select("node", "shingles")
    rows = pairs.join(own.select(F.col("node").alias("a"), F.col("shingles").alias("left")), "a").join(
        own.select(F.col("node").alias("b"), F.col("shingles").alias("right")), "b"
    )
    return rows.select("a", "b", "left", "right").mapInArrow(partial(verified, similarity=similarity), "a long, b long")


def _join_groups(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members with their group's row; those of large groups stay where they are, as only few groups are large."""
    large = bounded_broadcast(groups.where(F.col("size") >= LARGE_GROUP), BROADCAST_ROWS)
    rest = members.join(large, ["k", "low"], "left_anti").join(groups.where(F.col("size") < LARGE_GROUP), ["k", "low"])
    return members.join(large, ["k", "low"]).unionByName(rest)


def _star_pairs(sets: DataFrame, similarity: float, path: str) -> DataFrame:
    """Each document with the most typical member of every group that shares a minimum hash.

    The most typical member agrees with most others on its minimum hashes.  In a
    group of edited copies that is the original or a text close to it, which
    similar copies link to even where they don't link to each other.  Those that
    share a minimum are written to ``path``.
    """
    nodes = sets.select("node", "n", "minimums").distinct()
    members = nodes.select("node", "n", F.posexplode("minimums").alias("k", "low"))
    sizes = members.groupBy("k", "low").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = _written(_join_groups(members, sizes), path)
    typical = members.groupBy("node").agg(F.sum("size").alias("met"))
    members = members.join(typical, "node")
    heads = members.groupBy("k", "low").agg(F.max(F.struct("met", "node", "n")).alias("head"), F.first("size").alias("size"))
    met = _join_groups(members.drop("size"), heads).where("node != head.node")
    close = F.least("n", "head.n") >= similarity * F.greatest("n", "head.n")
    return met.where(close).select(F.col("head.node").alias("a"), F.col("node").alias("b")).distinct()


def _tile_rows(rows: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Rows of shared shingles dealt to tiles of bounded size.

    Similar sets lie in one size band or in neighbouring ones, so each row goes
    to its own band and the next.  A tile above ``TILE_ROWS`` is cut into blocks
    by a hash of the node, and each pair of blocks becomes a tile.
    """
    lowest = F.concat(F.array_sort(F.collect_list("shingle")), F.array_repeat(F.lit(NO_SHINGLE), EARLY))
    early = rows.groupBy("node").agg(F.slice(lowest, 1, EARLY).alias("early"))
    band = F.floor(F.log("n") / -math.log(similarity) + 1e-9)
    rows = rows.select("*", F.explode(F.array(band, band + 1)).alias("band")).withColumn("at_home", F.col("band") == band)
    sizes = rows.groupBy("shingle", "band").agg(
        F.ceil(F.count(F.lit(1)) / TILE_ROWS).alias("blocks"), F.min("component").alias("c0"), F.max("component").alias("c1"), F.bool_or("at_home").alias("needed")
    )
    sizes = sizes.where("c0 != c1 AND needed").select("shingle", "band", "blocks")
    rows = rows.join(sizes, ["shingle", "band"]).withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    rows = rows.select("*", other.alias("other"))
    tile = F.xxhash64("shingle", "band", F.least("own", "other"), F.greatest("own", "other"))
    bits = _one_row_each(sets, rows.select("node").distinct()).select("node", "bits").join(early, "node")
    return rows.select(tile.alias("tile"), "shingle", "own", "at_home", "node", "component", "n").join(bits, "node")


def _frequent_shingles(table: DataFrame) -> np.ndarray:
    """The shingles that most texts have, at most ``MAX_FREQUENT``."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = np.frombuffer(b"".join(batch.column("often").to_pylist()), np.int64).reshape(-1, 2)
            yield pa.record_batch({"shingle": both[:, 0].copy(), "n": both[:, 1].copy()})

    counts = table.where("often IS NOT NULL").select("often").mapInArrow(pairs, "shingle long, n long")
    top = counts.groupBy("shingle").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "shingle").limit(MAX_FREQUENT)
    return np.sort(np.array([r[0] for r in top.select("shingle").collect()], np.int64).astype(np.uint64))


def _power_above(value: float) -> int:
    return 1 << max(0, math.ceil(math.log2(max(1, value))))


def _shared_map(sets: DataFrame, similarity: float, frequent: np.ndarray) -> np.ndarray:
    """The bit map of first shingles that several groups have, packed; its size has a fixed bound."""
    total = sets.agg(F.sum("n")).first()[0] or 0
    bits = min(MAX_MAP_BITS, max(1 << 16, _power_above(MAP_BITS * total)))
    parts = min(bits >> 10, max(16, _power_above(total / PART_SHINGLES)))
    marks = sets.select("n", "component", "shingles").mapInArrow(
        partial(first_marks, similarity=similarity, frequent=frequent, parts=parts), "part long, marks binary"
    )
    marks = marks.repartition("part").sortWithinPartitions("part")
    out = np.zeros((parts, bits // parts // 8), np.uint8)
    for part, packed in marks.mapInArrow(partial(map_parts, parts=parts, bits=bits), "part long, bits binary").collect():
        out[part] = np.frombuffer(packed, np.uint8)
    return out.reshape(-1)


def _with_component(sets: DataFrame, groups: DataFrame) -> DataFrame:
    known = sets.join(bounded_broadcast(groups, BROADCAST_ROWS), "node", "left")
    return known.withColumn("component", F.coalesce("component", "node"))


def similar_groups(docs: DataFrame, key: str = "doc_id", width: int = 5, similarity: float = 0.75) -> DataFrame:
    """``(key, n_shingles, component_id)`` for every row of ``docs``, which has ``key`` (long) and ``text``.

    ``n_shingles`` counts distinct runs of ``width`` words; a shorter text has
    its whole sequence as one.  ``component_id`` is the smallest key that links
    reach, the row's own included.  A null, empty or blank text has no shingles,
    links with nothing and keeps its own key.  Rows with equal sets are linked,
    whatever their keys; a null key never becomes a group's id unless all are
    null.  Other columns are ignored; an empty table gives an empty result.
    """
    spark: SparkSession = docs.sparkSession
    work = new_work_dir(spark, "similar")
    docs = docs.select(F.col(key).cast("long").alias("row_key"), "text")
    table = _written(docs.mapInArrow(partial(build_sets, width=width), _SET_TYPE), f"{work}/sets")
    frequent = _frequent_shingles(table)
    sets = table.where("n > 0")

    stars = _written(_star_pairs(sets, similarity, f"{work}/members"), f"{work}/stars")
    near = _written(_similar_pairs(stars, sets, similarity), f"{work}/near")
    groups = connected_components(near)

    known = _with_component(sets, groups).select("node", "component", "n", "shingles")
    firsts = partial(shared_firsts, similarity=similarity, frequent=frequent, shared=_shared_map(known, similarity, frequent))
    rows = known.mapInArrow(firsts, "shingle long, node long, component long, n long").distinct()
    rows = _written(rows, f"{work}/rows")
    tiles = _tile_rows(rows, sets, similarity).repartition("tile").sortWithinPartitions("tile")
    pairs = tiles.mapInArrow(partial(tile_pairs, similarity=similarity), "a long, b long").distinct()
    pairs = _written(pairs, f"{work}/pairs")
    links = _written(near.union(_similar_pairs(pairs, sets, similarity)), f"{work}/links")

    labelled = _with_component(sets.select("row_key", "n", "node"), connected_components(links))
    smallest = labelled.groupBy("component").agg(F.min("row_key").alias("component_id"))
    linked = labelled.join(smallest, "component").select("row_key", "n", "component_id")
    alone = table.where("n = 0").select("row_key", "n", F.col("row_key").alias("component_id"))
    return linked.union(alone).select(F.col("row_key").alias(key), F.col("n").alias("n_shingles"), "component_id")

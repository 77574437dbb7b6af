"""Benchmark passages in documents, found by spaced seeds.

A seed is a fixed mask over neighbouring words that ignores some positions.  Its
hash is equal for two passages even where they differ at an ignored position.
Hashes that documents and benchmark share give alignments, and each alignment
is checked word by word: a document contains a passage if some stretch of it
agrees in all but a few words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.operators.joins import bounded_broadcast
from ridelake.session import new_work_dir

# Words of the stretch that is compared, and the share of them that must agree.
STRETCH = 13
AGREE = 0.75
# Wherever the words that differ lie in a stretch that agrees, some seed fits between them.
SEEDS = ("111011", "1101000011", "1110000011")
# The same for items shorter than a stretch; texts under the least number of words match nothing.
SHORT_SEEDS = ("11101", "100111", "11000011")
LEAST_WORDS = 8
BROADCAST_ROWS = 2_000_000
# 128 MB of long integers.
BROADCAST_NUMBERS = 16_000_000


def _words(text: str = "text") -> Column:
    """Hashes of the lower-case runs of letters and digits."""
    plain = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "")
    return F.transform(F.split(plain, r"[^\p{L}\p{N}]+"), lambda w: F.xxhash64(w))


def _bound(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """``rows`` with a column that is computed once for each row.

    The one-row generator keeps later filters and lambdas from repeating it.
    """
    return rows.select("*", F.explode_outer(F.array(value)).alias(name))


def _seed_hashes(words: str, seeds: tuple[str, ...]) -> Column:
    """The hashes of all seeds at each position, as structs of position and hashes; null where a seed passes the end."""

    def at(i: Column, seed: str) -> Column:
        value = F.xxhash64(F.lit(seed), *[F.get(words, i + k) for k, bit in enumerate(seed) if bit == "1"])
        return F.when(i + len(seed) <= F.size(words), value)

    places = F.when(F.size(words) >= LEAST_WORDS, F.sequence(F.lit(0), F.size(words) - min(map(len, seeds))))
    return F.transform(places, lambda i: F.struct(i.alias("at"), F.array(*[at(i, s) for s in seeds]).alias("hashes")))


def _seeds(rows: DataFrame, key: str, seeds: tuple[str, ...]) -> DataFrame:
    places = rows.select(key, F.explode_outer(_seed_hashes("words", seeds)).alias("p"))
    return places.select(key, "p.at", F.explode_outer("p.hashes").alias("hash"))


def _broadcast_if_small(rows: DataFrame, numbers: Column) -> DataFrame:
    """``rows`` with a broadcast hint if they hold at most ``BROADCAST_NUMBERS`` numbers in all."""
    total = rows.agg(F.sum(numbers + 2)).first()[0] or 0
    return F.broadcast(rows) if total <= BROADCAST_NUMBERS else rows


def _best(hit: Column) -> Column:
    """The stretch of an item that agrees best with the text, as ``(n, i, shift)``; ``i`` is minus its first word."""
    words = hit["item_words"]
    stretch = F.least(F.size(words), F.lit(STRETCH))
    starts = F.sequence(F.lit(0), F.size(words) - stretch)

    def at(shift: Column) -> Column:
        equal = F.transform(words, lambda w, i: F.when(F.get("words", i + shift) == w, 1).otherwise(0))
        total = lambda flags, i: F.aggregate(F.slice(flags, i + 1, stretch), F.lit(0), lambda a, b: a + b)
        each = lambda flags: F.transform(starts, lambda i: F.struct(total(flags, i).alias("n"), (-i).alias("i"), shift.alias("shift")))
        # The array of one binds the flags, which would be computed for each start otherwise.
        return F.array_max(F.flatten(F.transform(F.array(equal), each)))

    return F.array_max(F.transform(hit["shifts"], at))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", item: str = "item_id") -> DataFrame:
    """``(key, item, doc_word, item_word, agreeing)`` for each passage of an item in a document.

    ``doc_word`` and ``item_word`` are where the best stretch begins, counted from 0,
    and ``agreeing`` how many of its words agree.  Items shorter than a stretch are
    compared whole; texts under eight words, null and empty ones match nothing.
    Repeated rows give one row; other columns are ignored.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "overlaps")
    # Rows are named by content, which is the same in every scan.
    docs = docs.select(F.col(key).alias("doc"), F.xxhash64(key, "text").alias("row"), "text")
    items = benchmark.select(F.col(item).alias("item"), _words().alias("item_words")).distinct()
    whole = items.select("item", F.col("item_words").alias("words"))
    short = whole.where(F.size("words").between(LEAST_WORDS, STRETCH - 1))
    wanted, seeds = _seeds(whole.where(F.size("words") >= STRETCH), "item", SEEDS), SEEDS
    if not short.isEmpty():
        wanted, seeds = wanted.unionByName(_seeds(short, "item", SHORT_SEEDS)), SEEDS + SHORT_SEEDS
    wanted = wanted.withColumnRenamed("at", "item_at").distinct()
    hits = _seeds(_bound(docs, "words", _words()).select("row", "words"), "row", seeds).join(bounded_broadcast(wanted, BROADCAST_ROWS), "hash")
    hits = hits.groupBy("row", "item").agg(F.collect_set(F.col("at") - F.col("item_at")).alias("shifts"))
    items_found = hits.join(_broadcast_if_small(items, F.size("item_words")), "item")
    # All hits of a text meet in one row, so that its words are split once.
    items_found.groupBy("row").agg(F.collect_list(F.struct("item", "item_words", "shifts")).alias("hits")).write.parquet(f"{work}/hits")
    found = spark.read.parquet(f"{work}/hits")
    size = F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + F.size(h["item_words"]) + F.size(h["shifts"]))

    aligned = _bound(docs.join(_broadcast_if_small(found, size), "row"), "words", _words())
    best = F.transform("hits", lambda h: F.struct(h["item"].alias("item"), F.size(h["item_words"]).alias("size"), _best(h).alias("best")))
    aligned = aligned.select("doc", F.explode(best).alias("b")).select("doc", "b.item", "b.size", "b.best")
    aligned = aligned.where(F.col("best.n") >= AGREE * F.least("size", F.lit(STRETCH)))
    top = aligned.groupBy("doc", "item").agg(F.max("best").alias("b"))
    return top.select(
        F.col("doc").alias(key),
        F.col("item").alias(item),
        (F.col("b.shift") - F.col("b.i")).cast("long").alias("doc_word"),
        (-F.col("b.i")).cast("long").alias("item_word"),
        F.col("b.n").cast("long").alias("agreeing"),
    )

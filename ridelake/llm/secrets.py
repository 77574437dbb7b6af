"""Secrets in whole texts, found through a trigram index.

Each rule's pattern gives a Boolean query over trigrams that every match must
contain.  An inverted index lists the texts of each such trigram; intersecting
and uniting the lists leaves few candidates, whose whole texts the pattern then
checks.  A rule whose pattern needs no trigram scans all texts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import product
from re import _constants as op
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.operators.joins import bounded_broadcast
from ridelake.session import new_work_dir

# All of these must hold; each holds if all trigrams of one of its sets occur.
Query = list[list[frozenset[str]]]
BLOCK_TEXTS = 4096
MAX_STRINGS = 64


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and the group that must have at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    # Matches of this class are whole runs, so the bound can stand in the pattern.
    Rule("hex", r"[0-9a-f]{24,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("repository", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{20,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)


def _strings(item: tuple) -> set[str] | None:
    """All lower-case texts that a parsed part can match, or None if there are many."""
    kind, value = item
    if kind is op.LITERAL:
        return {chr(value).lower()}
    if kind is op.SUBPATTERN:
        return _joined(value[-1])
    if kind is op.BRANCH:
        parts = [_joined(x) for x in value[1]]
        return None if None in parts else set().union(*parts)
    if kind is op.IN and all(x[0] is op.LITERAL for x in value):
        return {chr(x[1]).lower() for x in value}
    if kind is op.MAX_REPEAT and value[1] == 1:
        once = _joined(value[2])
        return once if value[0] or once is None else once | {""}
    return None


def _joined(items) -> set[str] | None:
    out = {""}
    for item in items:
        more = _strings(item)
        if more is None or len(out) * len(more) > MAX_STRINGS:
            return None
        out = {a + b for a, b in product(out, more)}
    return out


def trigram_query(pattern: str) -> Query:
    """The trigrams that every match of ``pattern`` contains, letters in lower case."""
    runs, run = [], {""}
    for item in _parser.parse(pattern):
        more = _strings(item)
        if more is None or len(run) * len(more) > MAX_STRINGS:
            runs.append(run)
            run = more or {""}
        else:
            run = {a + b for a, b in product(run, more)}
    query = []
    for run in [*runs, run]:
        sets = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in run}
        if all(sets):
            query.append(sorted((s for s in sets if not any(t < s for t in sets)), key=sorted))
    return query


def build_index(texts: DataFrame, trigrams: list[str], blocks: int) -> DataFrame:
    """``(block, postings)``: for each block of texts a map from trigram to the texts that contain it.

    ``texts`` has ``id`` and ``text``.  A block holds the texts of one hash bucket,
    so a trigram that all texts share is never one list.
    """
    low = texts.select("id", F.lower("text").alias("low"))
    held = F.filter(F.array(*map(F.lit, trigrams)), lambda t: F.contains(F.col("low"), t))
    # An outer explode, because the inner one would search each text twice.
    pairs = low.select("id", F.explode_outer(held).alias("trigram"))
    lists = pairs.where("trigram IS NOT NULL").groupBy(F.pmod("id", F.lit(blocks)).alias("block"), "trigram").agg(F.collect_set("id").alias("ids"))
    return lists.groupBy("block").agg(F.map_from_entries(F.collect_list(F.struct("trigram", "ids"))).alias("postings"))


def _answer(query: Query) -> Column:
    """Texts of a block that satisfy the query."""
    none = F.array().cast("array<long>")
    listed = lambda t: F.coalesce(F.element_at("postings", F.lit(t)), none)
    every = lambda columns: reduce(F.array_intersect, columns)
    return every([reduce(F.array_union, [every([listed(t) for t in sorted(s)]) for s in sets]) for sets in query])


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _blocks(items: Column) -> Column:
    """``items`` cut into about as many runs as each run has items.

    Arrays and texts can't grow in place, so whatever is built item by item is copied
    for each of them.  Building it run by run keeps these copies short.
    """

    def cut(all_items: Column) -> Column:
        size = F.ceil(F.sqrt(F.size(all_items))).cast("int")
        starts = F.sequence(F.lit(1), F.size(all_items), size)
        return F.when(F.size(all_items) > 0, F.transform(starts, lambda i: F.slice(all_items, i, size))).otherwise(F.array())

    return _let(items, cut)


def _running(items: Column, advance: Callable[[Column, Column], Column], emit: Callable[[Column, Column], Column], kind: str) -> Column:
    """``emit(at, item)`` for each item, where ``at`` starts at 0 and each item moves it to ``advance(at, item)``."""
    zero = F.lit(0).cast("long")
    state = lambda at, kind: F.struct(at.alias("at"), F.array().cast(f"array<{kind}>").alias("out"))

    def collect(parts: Column, at: Column, move: Callable, made: Callable, kind: str) -> Column:
        step = lambda done, x: F.struct(move(done["at"], x).alias("at"), F.concat(done["out"], F.array(made(done["at"], x))).alias("out"))
        return F.aggregate(parts, state(at, kind), step, lambda done: done["out"])

    def spread(blocks: Column) -> Column:
        firsts = collect(blocks, zero, lambda at, block: F.aggregate(block, at, advance), lambda at, _: at, "long")
        return F.flatten(F.zip_with(blocks, firsts, lambda block, at: collect(block, at, advance, emit, kind)))

    return _let(_blocks(items), spread)


def _spans(rule: Rule, order: int) -> Column:
    """Matches of a rule as ``(start, rank, end)`` in code points: leftmost, without overlap, short ones dropped."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split("text", rule.pattern, -1).alias("gap"),
        F.regexp_extract_all("text", pattern, F.lit(0)).alias("hit"),
        F.regexp_extract_all("text", pattern, F.lit(rule.group)).alias("value"),
    )
    size = lambda c: F.coalesce(F.char_length(c), F.lit(0)).cast("long")
    sizes = F.transform(parts, lambda p: F.struct(*[size(p[c]).alias(c) for c in ("gap", "hit", "value")]))
    matched = lambda at, p: F.struct((at + p["gap"]).alias("start"), (at + p["gap"] + p["hit"]).alias("end"), p["value"].alias("value"))
    matches = _running(sizes, lambda at, p: at + p["gap"] + p["hit"], matched, "struct<start:long,end:long,value:long>")
    long_enough = F.filter(matches, lambda m: m["value"] >= rule.least)
    return F.transform(long_enough, lambda m: F.struct(m["start"].alias("start"), F.lit(order).alias("rank"), m["end"].alias("end")))


def _masked(text: str, spans: Column, mask: str) -> Column:
    """``text`` with ``mask`` in place of the sorted ``spans``; overlapping ones share one mask."""
    between = lambda at, s: F.struct(at.alias("start"), s["start"].alias("end"))
    # The end of the text closes the last gap.
    end = F.char_length(text).cast("long")
    stops = F.concat(spans, F.array(F.struct(end.alias("start"), F.lit(0).alias("rank"), end.alias("end"))))
    gaps = _running(stops, lambda at, s: F.greatest(at, s["end"]), between, "struct<start:long,end:long>")
    gaps = F.filter(gaps, lambda g: g["end"] >= g["start"])
    cut = lambda whole, offset, g: F.substring(whole, (g["start"] - offset + 1).cast("int"), (g["end"] - g["start"]).cast("int"))

    def pieces(block: Column) -> Column:
        first = F.get(block, F.lit(0))["start"]
        stretch = F.struct(first.alias("start"), F.element_at(block, -1)["end"].alias("end"))
        return _let(cut(F.col(text), F.lit(0), stretch), lambda part: F.transform(block, lambda g: cut(part, first, g)))

    return F.array_join(F.flatten(F.transform(_blocks(gaps), pieces)), mask)


_SPANS = "array<struct<start:long,rank:int,end:long>>"


def _checked(texts: DataFrame, rules: list[Rule]) -> DataFrame:
    """``texts`` (with ``text`` and its ``id``) with a column of spans for each rule."""
    spark = texts.sparkSession
    work = new_work_dir(spark, "secrets")
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    trigrams = sorted({t for q in queries.values() for sets in q for s in sets for t in s})
    build_index(texts, trigrams, texts.count() // BLOCK_TEXTS + 1).write.parquet(f"{work}/index")
    index = spark.read.parquet(f"{work}/index")

    answers = [F.struct(F.lit(k).alias("kind"), _answer(q).alias("ids")) for k, q in queries.items() if q]
    found = index.select(F.explode(F.array(*answers)).alias("a")).select("a.kind", F.explode("a.ids").alias("id"))
    found.groupBy("id").agg(F.collect_set("kind").alias("kinds")).write.parquet(f"{work}/candidates")
    candidates = bounded_broadcast(spark.read.parquet(f"{work}/candidates"), 1_000_000)

    none = F.array().cast(_SPANS)
    chosen = lambda r: F.array_contains("kinds", r.kind) if queries[r.kind] else F.lit(True)
    spans = [F.when(chosen(r), _spans(r, i)).otherwise(none).alias(r.kind) for i, r in enumerate(rules)]
    return texts.join(candidates, "id", "left").select(*[c for c in texts.columns if c != "id"], *spans)


def find_secrets(docs: DataFrame, key: str = "doc_id", more: tuple[Rule, ...] = MORE_RULES) -> DataFrame:
    """One row per row of ``docs`` with the spans of secrets in its whole ``text``.

    ``n_assign``, ``n_access``, ``n_hex`` and ``base_sha256`` describe the base rules;
    ``spans`` (``kind:start:end``, code points, end exclusive) has those of all rules.
    A null text counts as empty.  Repeated or null keys keep their rows; other
    columns are ignored.
    """
    rules = [*BASE_RULES, *more]
    texts = docs.select(F.col(key).alias("key"), F.coalesce("text", F.lit("")).alias("text"), F.xxhash64(key).alias("id"))
    names = F.array(*[F.lit(r.kind) for r in rules])
    text = lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"], s["end"])
    listed = lambda kinds: F.array_join(F.transform(F.sort_array(F.concat(*kinds)), text), ",")
    base = [r.kind for r in BASE_RULES]
    return _checked(texts, rules).select(
        F.col("key").alias(key),
        *[F.size(k).cast("long").alias(f"n_{k}") for k in base],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed([r.kind for r in rules]).alias("spans"),
    )


def mask_secrets(docs: DataFrame, more: tuple[Rule, ...] = MORE_RULES, mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; all else stays as it is."""
    rules = [*BASE_RULES, *more]
    texts = docs.select(F.struct("*").alias("row"), "text", F.xxhash64("text").alias("id"))
    spans = F.sort_array(F.concat(*[F.col(r.kind) for r in rules]))
    rows = _checked(texts, rules).select("row", "text", spans.alias("found"))
    rows = rows.select("row", F.when(F.size("found") > 0, _masked("text", F.col("found"), mask)).otherwise(F.col("text")).alias("masked"))
    return rows.select(*[F.col("masked").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])

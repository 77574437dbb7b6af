"""Quality rules with a cutoff that bounds how many good texts it rejects.

Each text gets counts of words, symbols, repeated lines and repeated passages.
Fixed rules reject fragments and texts that mostly repeat themselves.  A further
rule compares one badness score with a cutoff that differs by stratum, such as
the language.  A cutoff is used only if labelled texts show, by an exact binomial
bound corrected for the strata tested, that it rejects at most a small share of
the good ones.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.operators.joins import bounded_broadcast
from ridelake.session import new_work_dir

SPACES = " \t\n\x0b\f\r"
PASSAGE_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Share of good texts that a cutoff may reject on top of the fixed rules, and the chance to exceed it anywhere.
RISK = 0.01
FAILURE = 0.05
# Cutoffs of the badness from loosest to tightest: half powers of two.
CUTOFFS = tuple(2.0 ** (k / 2) for k in range(8, -13, -1))


def _badness() -> Column:
    """The worst ratio of the counts, each in units of a level that prose seldom passes."""
    words = F.greatest("n_words", F.lit(1))
    length = F.col("word_chars") / words
    return F.greatest(
        F.col("n_symbols") / words / 0.1,
        F.col("n_shouts") / words / 0.1,
        F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)) / 0.3,
        F.col("n_repeat_words") / words / 0.12,
        length / 10,
        3 / F.greatest(length, F.lit(0.1)),
    )


def _base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def text_counts(docs: DataFrame) -> DataFrame:
    """``docs`` (with ``text``) with the counts of each whole text instead of the text."""
    others = [c for c in docs.columns if c != "text"]
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    rows = docs.select(
        *others,
        words.alias("words"),
        lines.alias("lines"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"[!?]{2}")).cast("long").alias("n_shouts"),
    )
    last = F.size("words") - PASSAGE_WORDS + 1
    passages = F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice("words", i, PASSAGE_WORDS)))
    rows = rows.select(
        *others,
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        "n_shouts",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(last > 0, passages).otherwise(F.array().cast("array<long>")).alias("passages"),
    )
    # Equal passages are neighbours once sorted; only texts that have any are sorted.
    numbered = F.transform("passages", lambda p, i: F.struct(p.alias("p"), i.alias("i")))
    repeats = F.size(F.array_distinct("passages")) < F.size("passages")
    rows = rows.select("*", F.when(repeats, F.sort_array(numbered)).alias("ordered")).drop("passages")
    again = lambda x, k: (F.get("ordered", k - 1)["p"] == x["p"]) | (F.get("ordered", k + 1)["p"] == x["p"])
    same = F.filter("ordered", lambda x, k: F.coalesce(again(x, k), (F.get("ordered", F.greatest(k - 1, F.lit(0)))["p"] == x["p"]) & (k > 0), F.lit(False)))
    rows = rows.withColumn("at", F.sort_array(F.transform(same, lambda x: x["i"])))
    start = F.struct(F.lit(-PASSAGE_WORDS).alias("last"), F.lit(0).alias("total"))
    covered = F.aggregate(
        "at",
        start,
        lambda done, i: F.struct(i.alias("last"), (done["total"] + F.least(F.lit(PASSAGE_WORDS), i - done["last"])).alias("total")),
        lambda done: done["total"],
    )
    return rows.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("ordered", "at")


def chance_at_most(k: int, n: int, p: float) -> float:
    """Exact probability of at most ``k`` successes in ``n`` trials."""
    logs = (math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p) + (n - i) * math.log1p(-p) for i in range(k + 1))
    return min(1.0, math.fsum(map(math.exp, logs)))


def proven_cutoffs(rejected: Sequence[int], n: int, failure: float) -> list[float]:
    """The cutoffs, loosest first, up to the first that isn't proven to reject at most ``RISK``.

    ``rejected`` has how many of ``n`` good texts each of ``CUTOFFS`` rejects.  As the
    order is fixed and the first failure ends it, trying many needs no correction.
    """
    passed = []
    for cutoff, k in zip(CUTOFFS, rejected, strict=True):
        if k > RISK * n or chance_at_most(k, n, RISK) > failure:
            break
        passed.append(cutoff)
    return passed


def safe_cutoffs(counts: DataFrame, labels: DataFrame, key: str, stratum: str) -> dict[str, float]:
    """For each stratum the tightest cutoff proven to reject few good texts.

    A stratum that fails its own test gets none.  Those with too few labels for a
    test take the tightest cutoff that is proven for all texts together and that
    rejects no more than ``RISK`` of their own good texts; the bound then holds for
    all good texts, not for each such stratum.  One without good labels gets none.
    """
    good = labels.groupBy(key).agg(F.min("quality").alias("quality")).where("quality = 1").select(key)
    over = F.array(*[F.count_if(~_base_failed() & (_badness() > c)) for c in CUTOFFS])
    # One row per stratum with a fixed number of counts.
    strata = counts.join(good, key, "left_semi").groupBy(F.coalesce(stratum, F.lit("")).alias("s"))
    rows = strata.agg(F.count(F.lit(1)).alias("n"), over.alias("over")).orderBy(F.desc("n"), "s").collect()
    # Tested are all texts together and the largest strata, as many as can pass; their number depends on the sizes alone.
    own = next((k for k, row in enumerate(rows) if chance_at_most(0, row["n"], RISK) > FAILURE / (k + 2)), len(rows))
    failure = FAILURE / (own + 1)
    together = [sum(column) for column in zip(*[row["over"] for row in rows], strict=True)] or [0] * len(CUTOFFS)
    common = proven_cutoffs(together, sum(row["n"] for row in rows), failure)
    found = {}
    for k, row in enumerate(rows):
        if k < own:
            passed = proven_cutoffs(row["over"], row["n"], failure)
        else:
            passed = [c for c, rejected in zip(common, row["over"], strict=False) if rejected <= RISK * row["n"]]
        if passed:
            found[row["s"]] = passed[-1]
    return found


def judge_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", stratum: str = "lang", carried: tuple[str, ...] = ()) -> DataFrame:
    """One row per row of ``docs`` with its counts, ``base_failed``, ``kept`` and the ``carried`` columns.

    ``labels`` has ``key`` and ``quality`` (1 good, 0 bad); null labels are ignored
    and a text with differing labels counts as bad.  A null text has no words and
    fails.  Repeated and null keys keep their rows, a null stratum is one of its
    own, and other columns are ignored.
    """
    work = f"{new_work_dir(docs.sparkSession, 'quality')}/counts"
    text_counts(docs.select(key, stratum, "text", *carried)).write.parquet(work)
    counts = docs.sparkSession.read.parquet(work)
    cutoffs = safe_cutoffs(counts, labels, key, stratum)
    limits = docs.sparkSession.createDataFrame(sorted(cutoffs.items()), "s string, cutoff double")
    rows = counts.withColumn("s", F.coalesce(stratum, F.lit(""))).join(bounded_broadcast(limits), "s", "left")
    failed, beyond = _base_failed(), F.coalesce(_badness() > F.col("cutoff"), F.lit(False))
    counted = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return rows.select(key, *counted, failed.alias("base_failed"), (~failed & ~beyond).alias("kept"), *carried)

"""Documents cleaned and packed for training, in stages.

Each stage takes the documents that its predecessor kept and is written as Parquet
before the next one reads it, so a lost executor or a failed run costs one stage.
Stages take whole texts of any length, accept empty tables and keep extra columns;
each says what it does with null, blank and repeated rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm import contamination, packing, quality, secrets, similar
from ridelake.operators.joins import bounded_broadcast
from ridelake.session import new_work_dir
from ridelake.sources.tables import table_path

# Names a row by its content, which is the same in every scan.
ROW = "_content_key"
BROADCAST_ROWS = 1_000_000


def _named(docs: DataFrame) -> DataFrame:
    return docs.withColumn(ROW, F.xxhash64("doc_id", "text"))


def _without(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """The named documents that ``rows`` doesn't list."""
    return docs.join(bounded_broadcast(rows.select(ROW).distinct(), BROADCAST_ROWS), ROW, "left_anti")


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules.

    Null, blank and very short texts don't; repeated rows are judged alike.
    """
    named = _named(docs)
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    verdicts = quality.judge_quality(named, labels, carried=(ROW,))
    return _without(named, verdicts.where(~F.col("kept"))).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies, and all others.

    Null and blank texts resemble nothing and stay; of repeated rows one stays.
    """
    named, work = _named(docs), new_work_dir(spark, "groups")
    similar.similar_groups(named, key=ROW).write.parquet(f"{work}/groups")
    groups = spark.read.parquet(f"{work}/groups")
    left = _without(named, groups.where(F.col("component_id") != F.col(ROW)))
    repeated = groups.groupBy(ROW).count().where("count > 1")
    again = bounded_broadcast(repeated.select(ROW), BROADCAST_ROWS)
    once = left.join(again, ROW, "left_semi").dropDuplicates([ROW])
    return _without(left, repeated).unionByName(once).select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark item.

    Null, blank and very short texts have none; repeated rows go or stay together.
    """
    named = _named(docs)
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    return _without(named, contamination.benchmark_overlaps(named, benchmark, key=ROW)).select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with credentials masked.

    Null texts stay null and repeated rows stay repeated.
    """
    masked = secrets.mask_secrets(docs)
    length = F.coalesce(F.char_length("text").cast("long"), F.col("n_chars"))
    return masked.withColumn("n_chars", length).select(docs.columns)


def pack_windows(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces of all documents, placed in training windows.

    A null or empty text is only its end token; each repeated row is packed.
    """
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", drop_benchmark_passages),
    ("secrets", mask_secrets),
    ("packing", pack_windows),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs, work = spark.read.parquet(table_path(data_dir, "documents")), new_work_dir(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs

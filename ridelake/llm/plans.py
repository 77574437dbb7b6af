"""Jobs on the tables of a data folder: ``job(spark, data_dir)`` returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm import archives, centroids, contamination, language_model, packing, private_data, quality, secrets, shards, similar, token_files, top_products
from ridelake.session import new_work_dir
from ridelake.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def documents_private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of mail addresses, IP addresses, card and phone numbers in every document."""
    docs = _table(spark, data_dir, "documents")
    field = private_data.fit(private_data.pattern_examples(docs) + private_data.loose_examples())
    return private_data.find_private_data(docs, field)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt to 16 shards of near-equal bytes, with each one's place there."""
    placed = shards.balanced_shards(_table(spark, data_dir, "documents"), 16)
    return placed.select(
        "doc_id",
        shards.text_bytes().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of credentials in every document."""
    return secrets.find_secrets(_table(spark, data_dir, "documents"))


def page_archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written as WARC archives and read back: one row per record."""
    folder = new_work_dir(spark, "page_archives")
    files = archives.write_archives(_table(spark, data_dir, "pages"), folder)
    return archives.read_chunks(files, folder).where("last").select(
        F.col("record_id").cast("long").alias("page_id"),
        F.col("bytes_so_far").alias("payload_bytes"),
        F.col("digest_so_far").alias("payload_digest"),
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def document_log_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unigram and recurrent-model scores of every document; about a fifth is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return language_model.score_texts(_table(spark, data_dir, "documents"), held_out)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document, with cutoffs per language from the labelled ones."""
    return quality.judge_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token pieces in sequences of at most 4096."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written as Huffman-coded token files in key order and read back."""
    folder = new_work_dir(spark, "token_files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = token_files.write_token_files(_table(spark, data_dir, "documents"), folder, tokenizer)
    return token_files.read_token_files(files, folder).select("doc_id", "start", "n_tokens", "ids_crc32")


def documents_with_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a passage of a benchmark item, small edits included."""
    return contamination.benchmark_overlaps(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near copies: five-word shingles, similarity 0.75 or more."""
    return similar.similar_groups(_table(spark, data_dir, "documents"))


def most_similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings with the largest inner product, for every fiftieth one."""
    return top_products.top_products(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's cluster of 16, with its distance and the clusters' total distances."""
    labelled, final = centroids.cluster_vectors(_table(spark, data_dir, "embeddings"))
    folder = new_work_dir(spark, "embedding_clusters")
    labelled.write.parquet(f"{folder}/labelled")
    labelled = spark.read.parquet(f"{folder}/labelled")
    totals = {row["cluster"]: row["total"] for row in labelled.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    inertia = sum(totals.values())
    rows = [(cluster, total, inertia, centroids.centroid_digest(final[cluster])) for cluster, total in totals.items()]
    clusters = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return labelled.join(F.broadcast(clusters), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )

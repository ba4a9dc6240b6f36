"""The operators with production settings, each over a whole table of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.contamination import mark_contaminated
from tidemark.llm.filter_audit import audit_filters
from tidemark.llm.language_model import score_texts
from tidemark.llm.line_rules import clean_lines, text_measures
from tidemark.llm.mixing import mix_sources
from tidemark.llm.near_duplicates import group_near_duplicates
from tidemark.llm.passages import cut_repeated_passages
from tidemark.llm.phrases import mine_phrases
from tidemark.llm.quality_model import fit_quality
from tidemark.llm.shards import shard_by_bytes, text_bytes
from tidemark.llm.tables import read_documents
from tidemark.llm.token_counts import token_count

KEEP_SCORE = 0.3
TOKEN_LIMIT = 4096
SHARDS = 24


def fold(key: str = "doc_id") -> Column:
    """The fold from 0 to 4 that a document belongs to."""
    return F.crc32(F.col(key).cast("string")) % 5


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; fold 0 is held out from the labels."""
    docs = read_documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(fold() != 0)
    score = fit_quality(docs, labels).score(F.col("text"))
    return (docs.select("doc_id", F.coalesce(fold() == 0, F.lit(False)).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int")))


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed the context length."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return (read_documents(spark, data_dir)
            .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                    token_count(F.col("text"), model).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT))


def mix_document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents repeated so that small sources weigh more, in random order."""
    return mix_sources(read_documents(spark, data_dir)).select("doc_id", "source", "copy", "copies", "place", "text")


def check_line_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of every document and whether it outlasts the line rules."""
    docs = clean_lines(read_documents(spark, data_dir))
    m = F.col("measures")
    failed = (m.n_words < 10) | (100 * m.n_repeat_words > 20 * m.n_words)
    return text_measures(docs).select(
        "doc_id", "measures.*", failed.alias("base_failed"), (~failed & F.col("keep")).alias("kept"),
        F.round("lost_share", 4).alias("lost_share"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, shards near equal in bytes."""
    return shard_by_bytes(read_documents(spark, data_dir), SHARDS).select(
        "doc_id", text_bytes(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def score_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 probability of every document; fold 1 is held out from the training."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    scored = score_texts(read_documents(spark, data_dir), model, F.coalesce(fold() != 1, F.lit(True)))
    return scored.withColumn("held_out", F.coalesce(fold() == 1, F.lit(False)))


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group, group size and least document of every document."""
    grouped = group_near_duplicates(read_documents(spark, data_dir)).select("doc_id", "copy_group")
    groups = grouped.groupBy("copy_group").agg(F.min("doc_id").alias("group_id"), F.count("*").alias("group_size"))
    alone = F.col("copy_group").isNull()
    return (grouped.join(groups, "copy_group", "left")
            .select("doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("group_id")).alias("group_id"),
                    F.when(alone, 1).otherwise(F.col("group_size")).alias("group_size")))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items: a row for each document and item."""
    marked = mark_contaminated(read_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return marked.select("doc_id", F.inline("leaks")).withColumnRenamed("item", "item_id")


def audit_text_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each source, in every order."""
    return audit_filters(read_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))


def find_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collocations of each language of the documents."""
    return mine_phrases(read_documents(spark, data_dir))


def find_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in earlier ones, and a digest of the rest."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cut_repeated_passages(read_documents(spark, data_dir).select("doc_id", "text")).select(
        "doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))

"""From raw documents to training shards, in five stages.

Each stage is a function of (spark, docs, sf_dir).  Its result is written as
Parquet, and the next stage starts from those files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.contamination import mark_contaminated
from tidemark.llm.mixing import mix_sources
from tidemark.llm.near_duplicates import drop_near_duplicates
from tidemark.llm.quality_model import fit_quality
from tidemark.llm.queries import KEEP_SCORE, SHARDS
from tidemark.llm.shards import shard_by_bytes
from tidemark.llm.tables import free_name, read_documents
from tidemark.sources.tables import stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    score = free_name(docs, "score")
    return docs.withColumn(score, model.score(F.col("text"))).filter(F.col(score) >= KEEP_SCORE).drop(score)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    marked = mark_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    leaks = marked.columns[-1]
    return marked.filter(F.size(leaks) == 0).drop(leaks)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that small sources weigh more, in random order.

    The last column is the copy's number, by which the shards part the copies."""
    mixed = mix_sources(docs)
    return mixed.select(*(F.col(f"`{c}`") for c in mixed.columns[:len(docs.columns) + 1]))


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal the documents and their copies into training shards of near-equal bytes."""
    copy = docs.columns[-1]
    return shard_by_bytes(docs, SHARDS, copy=copy).drop(copy)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicate removal", keep_one_copy),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_to_weights),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

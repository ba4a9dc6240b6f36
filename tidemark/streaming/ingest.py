"""Incremental ingest of landed post files with Structured Streaming.

The raw zone is a file stream: each new ``*.csv`` file under the root is
read once, cleaned (``edited`` values that are not booleans become NULL,
since a stream has no batch-wide mode), enriched and appended to a Parquet
table partitioned by post_year and post_month.  The checkpoint records which
files were processed, so a stopped job resumes where it left off and a run
with nothing new adds nothing.  ``availableNow`` processes everything that
is there and then stops, which suits a scheduled or file-triggered run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.cleaning import clean_posts
from tidemark.operators.enrichment import enrich_posts
from tidemark.schemas import PARTITION_COLUMNS, RAW_POST_DDL
from tidemark.session import use_utc
from tidemark.sources.files import csv_read_options


def landed_post_stream(spark: SparkSession, raw_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of raw post rows from every new ``*.csv`` file under ``raw_root``."""
    options = csv_read_options(recursive=True, glob="*.csv", check_header=True)
    reader = spark.readStream.schema(RAW_POST_DDL).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.csv(raw_root)


def enriched_stream(stream: DataFrame) -> DataFrame:
    """Clean and enrich each row on its own; keeps the row's file_id."""
    return enrich_posts(clean_posts(stream, edited_policy="null"), keep=("file_id",))


def start_ingest(spark: SparkSession, raw_root: str, out_path: str, checkpoint: str,
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the ingest; with ``availableNow`` it stops once all files present are done."""
    use_utc(spark)
    rows = enriched_stream(landed_post_stream(spark, raw_root, max_files_per_trigger))
    return (rows.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint)
            .partitionBy(*PARTITION_COLUMNS)
            .trigger(availableNow=True)
            .start(out_path))


def run_ingest(spark: SparkSession, raw_root: str, out_path: str, checkpoint: str,
               max_files_per_trigger: int | None = None) -> None:
    """Process every file not yet ingested, then return."""
    query = start_ingest(spark, raw_root, out_path, checkpoint, max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()

"""Keeping the stored enriched table up to date by rebuilding only the months that change."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.cleaning import clean_posts
from tidemark.operators.enrichment import enrich_posts
from tidemark.schemas import ENRICHED_COLUMNS, PARTITION_COLUMNS
from tidemark.session import use_utc
from tidemark.sources.tables import stored
from tidemark.sources.versions import read_or_none

COMPARED = [c for c in ENRICHED_COLUMNS if c not in (*PARTITION_COLUMNS, "processed_timestamp")]
#: The name that Spark gives the folder of rows whose partition column is NULL.
NO_DATE = "__HIVE_DEFAULT_PARTITION__"


def _month_digests(rows: DataFrame, side: str) -> DataFrame:
    """Rows of every month and two sums of row hashes: months with equal sums hold equal rows."""
    nulls = [F.col(c).isNull() for c in COMPARED]  # a hash passes over NULL
    digest = lambda seed: F.sum(F.xxhash64(F.lit(seed), *COMPARED, *nulls).cast("decimal(20,0)"))
    return rows.groupBy(*PARTITION_COLUMNS).agg(
        F.count("*").alias(f"rows_{side}"), F.struct(digest(1), digest(2)).alias(f"digest_{side}"))


def _by_month(left: DataFrame, right: DataFrame) -> DataFrame:
    """The columns of both, which have at most one row for each month, side by side."""
    both = left.unionByName(right, allowMissingColumns=True)
    return both.groupBy(*PARTITION_COLUMNS).agg(*(F.max(c).alias(c) for c in both.columns if c not in PARTITION_COLUMNS))


def _differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per month, rows of each side without a counterpart on the other, repeats counted."""
    key = [*PARTITION_COLUMNS, *COMPARED]
    more = (before.select(*key, F.lit(-1).alias("more")).union(after.select(*key, F.lit(1)))
            .groupBy(*key).agg(F.sum("more").alias("more")))
    return more.groupBy(*PARTITION_COLUMNS).agg(
        F.sum(F.greatest(-F.col("more"), F.lit(0))).alias("rows_removed"),
        F.sum(F.greatest("more", F.lit(0))).alias("rows_added"))


def refresh_enriched(spark: SparkSession, raw: DataFrame, table_path: str,
                     processed_at: dt.datetime | None = None) -> DataFrame:
    """Bring the enriched table at ``table_path`` to the state of the ``raw`` rows.

    Digests of each month tell which months differ; only their rows are compared,
    and only they are written.  All other months keep their files.  A run that dies
    half way leaves some months as they were; the next run finds and rebuilds them.
    Returns a row for every month: its rows before and after, how many went and
    came, and whether it was rebuilt.
    """
    use_utc(spark)
    fresh = enrich_posts(clean_posts(raw), processed_at=processed_at or dt.datetime.now(dt.timezone.utc)).select(*ENRICHED_COLUMNS)
    before = read_or_none(spark, table_path)
    before = fresh.where(F.lit(False)) if before is None else before.select(
        *(F.col(c).cast("int").alias(c) if c in PARTITION_COLUMNS else F.col(c) for c in ENRICHED_COLUMNS))

    zero = lambda *columns: (F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in columns)
    months = stored(_by_month(_month_digests(before, "before"), _month_digests(fresh, "after")).select(
        *PARTITION_COLUMNS, *zero("rows_before", "rows_after"),
        (~F.col("digest_before").eqNullSafe(F.col("digest_after"))).alias("rebuilt")), "months")
    # One row for each calendar month: few, however many posts there are.
    changed = [tuple(row) for row in months.where("rebuilt").select(*PARTITION_COLUMNS, "rows_after").collect()]
    in_changed = F.lit(False)
    for year, month, _ in changed:
        in_changed |= F.col("post_year").eqNullSafe(F.lit(year)) & F.col("post_month").eqNullSafe(F.lit(month))

    rebuilt = stored(fresh.where(in_changed), "changed-months")
    differences = stored(_differences(before.where(in_changed), rebuilt), "differences")
    if changed:
        (rebuilt.hint("rebalance", *PARTITION_COLUMNS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .option("compression", "snappy").partitionBy(*PARTITION_COLUMNS).parquet(table_path))
    for year, month, rows in changed:
        if rows == 0:  # a dynamic overwrite leaves months without new rows as they are
            folder = "/".join(f"{c}={NO_DATE if v is None else v}" for c, v in zip(PARTITION_COLUMNS, (year, month)))
            rebuilt.where(F.lit(False)).drop(*PARTITION_COLUMNS).write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/{folder}")
    return _by_month(months, differences).select(
        *PARTITION_COLUMNS, *zero("rows_before", "rows_after", "rows_removed", "rows_added"), "rebuilt")

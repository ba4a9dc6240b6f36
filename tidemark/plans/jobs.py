"""End-to-end jobs that read and write storage.

* ``convert_csv_to_parquet``: any headed CSV folder to Parquet, stamped with
  the load time, counting rows during the write.
* ``ingest_daily_top_posts``: per enabled request and run date, the top
  posts of the extract, cleaned and landed as one CSV per day.
* ``enrich_raw_zone``: the whole raw zone to the checked, enriched table,
  partitioned by year and month; a rerun replaces it.
* ``restate_month``: one month of that table rebuilt in place.
* ``merge_batch``: upsert of a batch of landed extracts into the stored
  current-post table.

Every job takes its locations as arguments and writes only there.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.cleaning import clean_posts, edited_mode_over
from tidemark.operators.enrichment import enrich_posts
from tidemark.operators.quality import DEFAULT_RULES, observe_rules, report_from_observation
from tidemark.operators.relational import bounded_broadcast, pick_per_key, top_n_per_group
from tidemark.plans.posts import CURRENT_COLUMNS, MAX_BROADCAST_FILES, accepted
from tidemark.schemas import (CLEAN_POST_DDL, ENRICHED_COLUMNS, PARTITION_COLUMNS, POST_FIELDS,
                              RAW_POST_DDL)
from tidemark.session import checkpoint_root, use_utc
from tidemark.sources.files import read_csv, read_csv_inferred, write_csv
from tidemark.sources.versions import read_or_none


class UsageError(ValueError):
    """Wrong job arguments; nothing was read or written."""


# ------------------------------------------------------- CSV to Parquet

def convert_csv_to_parquet(spark: SparkSession, args: Sequence[str],
                           overwrite: bool = False, multiline: bool = True) -> tuple[DataFrame, int]:
    """``args`` = (input folder, output folder).

    Reads headed CSV with inferred types, adds ``current_date``: the clock
    at the start of the run, equal on every row; writes Parquet (failing
    when the output exists unless ``overwrite``).  The row count is taken
    by an observation during the write, so the data is scanned once after
    inference.  ``multiline`` allows line breaks inside quoted fields, but then
    each file is one task; turn it off for large files that hold none.  Returns
    the written table and the count.
    """
    if len(args) != 2 or not all(isinstance(a, str) and a.strip() for a in args):
        raise UsageError("usage: convert_csv_to_parquet <input-folder> <output-folder>")
    source, target = args
    started = dt.datetime.now(dt.timezone.utc)
    stamped = read_csv_inferred(spark, source, multiline=multiline).withColumn(
        "current_date", F.lit(started).cast("timestamp"))
    counter = Observation("converted_rows")
    counted = stamped.observe(counter, F.count(F.lit(1)).alias("rows"))
    counted.write.mode("overwrite" if overwrite else "errorifexists").parquet(target)
    return spark.read.parquet(target), int(counter.get["rows"])


# ------------------------------------------------------- daily ingest

EXTRACT_KEYS = ("community", "time_filter", "run_date")
LANDED_DDL = CLEAN_POST_DDL + ", community string, time_filter string, run_date date"


def request_limits(requests: DataFrame) -> DataFrame:
    """Enabled requests per (community, time_filter): the largest limit, or
    NULL (no limit) when any of them has none."""
    enabled = requests.where(F.col("enabled"))
    return enabled.groupBy("community", "time_filter").agg(
        F.when(F.count_if(F.col("post_limit").isNull()) > 0, F.lit(None).cast("int"))
        .otherwise(F.max("post_limit")).alias("post_limit"))


def select_daily_top_posts(zone: DataFrame, requests: DataFrame) -> DataFrame:
    """Top posts of every requested extract, cleaned (edited mode per extract).

    The zone is clustered once on the extract keys; removing exact repeats,
    ranking and the per-extract edited mode are windows on that clustering,
    so the rows are shuffled once before the landing.
    """
    limits = bounded_broadcast(request_limits(requests))
    taken = zone.join(limits, ["community", "time_filter"], "inner").repartition(*EXTRACT_KEYS)
    copies = Window.partitionBy(*EXTRACT_KEYS, *[c for c in zone.columns if c not in EXTRACT_KEYS])
    extracts = (taken.withColumn("_copy", F.row_number().over(copies.orderBy("id")))
                .where(F.col("_copy") == 1).drop("_copy"))
    ranked = top_n_per_group(extracts, list(EXTRACT_KEYS),
                             [F.col("score").desc_nulls_last(), F.col("id").asc()], None, "_pos")
    kept = ranked.where(F.col("post_limit").isNull() | (F.col("_pos") <= F.col("post_limit")))
    with_mode = kept.withColumn("_edited_mode", edited_mode_over(EXTRACT_KEYS))
    cleaned = clean_posts(with_mode, mode_column="_edited_mode")
    return cleaned.select(*POST_FIELDS, *EXTRACT_KEYS)


def _daily_runs(out_root: str) -> str:
    return f"{out_root.rstrip('/')}/_runs"


def land_daily_csv(rows: DataFrame, out_root: str, run_dates: Sequence[dt.date] | None = None) -> None:
    """One headed CSV per (community, time_filter, run_date) folder.

    Each run writes below a folder of its own and then records which run dates it
    covers (all when ``run_dates`` is None).  For those dates readers take this run
    alone, so an extract that no longer gets rows disappears.

    Rows are clustered on a hash of the extract keys into a fixed number of
    tasks (one per shuffle partition): each extract lands in exactly one
    task, so it becomes one file, and the many small files are created in
    parallel.  Clustering on the keys themselves would be folded into the
    ranking's shuffle and then coalesced into few tasks for small days.
    """
    spark = rows.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    clustered = rows.repartition(tasks, F.xxhash64(*EXTRACT_KEYS))
    run = uuid.uuid4().hex
    write_csv(clustered, f"{out_root.rstrip('/')}/run={run}", partition_by=EXTRACT_KEYS)
    log = read_or_none(spark, _daily_runs(out_root))
    number = 1 if log is None else log.agg(F.max("number")).first()[0] + 1
    covered = [(number, run, day) for day in (run_dates if run_dates is not None else [None])]
    (spark.createDataFrame(covered, "number int, run string, run_date date").coalesce(1)
     .write.mode("append").parquet(_daily_runs(out_root)))


def read_landed_daily(spark: SparkSession, out_root: str) -> DataFrame:
    """The landed rows of each run date's latest run."""
    whole, dated = None, {}
    for entry in sorted(spark.read.parquet(_daily_runs(out_root)).collect(), key=lambda r: r.number):
        if entry.run_date is None:
            whole, dated = entry.run, {}
        else:
            dated[entry.run_date] = entry.run
    landed = read_csv(spark, out_root, LANDED_DDL + ", run string").where(F.col("run").isin(*{whole, *dated.values()} - {None}))
    latest = F.lit(whole)
    if dated:  # a row per run date
        days = spark.createDataFrame(list(dated.items()), "run_date date, _latest string")
        landed = landed.join(F.broadcast(days), "run_date", "left")
        latest = F.coalesce("_latest", F.lit(whole))
    return landed.where(F.col("run") == latest).select(*POST_FIELDS, *EXTRACT_KEYS)


def ingest_daily_top_posts(spark: SparkSession, zone: DataFrame, requests: DataFrame,
                           out_root: str, run_dates: Sequence[dt.date] | None = None) -> DataFrame:
    """Select, clean and land the top posts of each requested extract;
    returns the landed rows.  ``run_dates`` limits the run to those days (a
    daily run passes its own date; the filter reaches the snapshot scan);
    by default every run date present is (re)landed."""
    use_utc(spark)
    if run_dates is not None:
        zone = zone.where(F.col("run_date").isin(list(run_dates)))
    land_daily_csv(select_daily_top_posts(zone, requests), out_root, run_dates)
    return read_landed_daily(spark, out_root)


# ---------------------------------------------------- enriched table

def scan_raw_zone(spark: SparkSession, root: str) -> DataFrame:
    """Every ``*.csv`` file under ``root``, recursively, as raw post rows."""
    return read_csv(spark, root, RAW_POST_DDL, recursive=True, glob="*.csv", check_header=True)


def quality_path(out_path: str) -> str:
    return out_path.rstrip("/") + "_quality"


def enrich_raw_zone(spark: SparkSession, raw: DataFrame, out_path: str,
                    processed_at: dt.datetime | None = None, rules=DEFAULT_RULES) -> DataFrame:
    """Clean and enrich the raw rows, write Snappy Parquet partitioned by
    post_year and post_month (replacing earlier output), and publish the
    quality report beside it.  The rules are observed during the write, so
    they see exactly the written rows and never block it.  Returns the report.
    """
    use_utc(spark)
    stamp = processed_at or dt.datetime.now(dt.timezone.utc)
    enriched = enrich_posts(clean_posts(raw), processed_at=stamp)
    # Observed after the exchange, in the tasks that write: rows that a lost
    # executor makes Spark shuffle again are not counted twice.
    observed, obs = observe_rules(enriched.hint("rebalance", *PARTITION_COLUMNS), rules)
    (observed.write.mode("overwrite").option("compression", "snappy")
     .partitionBy(*PARTITION_COLUMNS).parquet(out_path))
    report = report_from_observation(spark, obs, len(enriched.columns), rules)
    report.write.mode("overwrite").parquet(quality_path(out_path))
    return report


def read_enriched(spark: SparkSession, path: str) -> DataFrame:
    """The partitioned table with its columns in enriched order."""
    return spark.read.parquet(path).select(*ENRICHED_COLUMNS)


def read_enriched_month(spark: SparkSession, path: str, year: int, month: int) -> DataFrame:
    """One month of the partitioned table; the filter prunes all other folders."""
    df = spark.read.parquet(path)
    return df.where((F.col("post_year") == year) & (F.col("post_month") == month)).select(*ENRICHED_COLUMNS)


def restate_month(spark: SparkSession, raw: DataFrame, table_path: str, year: int, month: int,
                  processed_at: dt.datetime | None = None) -> DataFrame:
    """Rebuild one month of the partitioned table from the raw rows.

    The edited mode is taken over the whole raw zone, as in a full rebuild;
    only the chosen month's rows are written, through a static partition
    overwrite, so every other month stays untouched and an emptied month
    ends up empty.
    """
    use_utc(spark)
    stamp = processed_at or dt.datetime.now(dt.timezone.utc)
    enriched = enrich_posts(clean_posts(raw), processed_at=stamp)
    month_rows = enriched.where((F.col("post_year") == year) & (F.col("post_month") == month))
    suffix = uuid.uuid4().hex[:12]
    view = f"tidemark_restate_rows_{suffix}"
    table = f"tidemark_restate_target_{suffix}"
    month_rows.drop(*PARTITION_COLUMNS).createOrReplaceTempView(view)
    # An external entry over the folder, made here and dropped below (the
    # folder itself stays).
    try:
        spark.catalog.createTable(table, path=table_path, source="parquet")
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
        data_cols = ", ".join(f"`{c}`" for c in ENRICHED_COLUMNS if c not in PARTITION_COLUMNS)
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (post_year={int(year)}, "
                  f"post_month={int(month)}) SELECT {data_cols} FROM {view}")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.catalog.dropTempView(view)
    return read_enriched(spark, table_path)


def register_catalog_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Name the partitioned folder as a catalog table and register every
    partition present; call ``refresh_partitions`` after later writes.

    An existing external entry of that name is re-pointed (only its catalog
    entry is dropped); a managed table of that name is left alone and the
    call fails, since dropping it would delete its data.
    """
    existing = [t for t in spark.catalog.listTables() if t.name == name and not t.isTemporary]
    if existing:
        if existing[0].tableType != "EXTERNAL":
            raise ValueError(f"{name} exists as a {existing[0].tableType} table; not replacing it")
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=path, source="parquet")
    refresh_partitions(spark, name)
    return spark.table(name)


def refresh_partitions(spark: SparkSession, name: str) -> None:
    spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


# --------------------------------------------------- current-post upsert

def _merge_log(table_path: str) -> str:
    return table_path.rstrip("/") + "/_merged_files"


def _version_path(table_path: str, version: int) -> str:
    return f"{table_path.rstrip('/')}/version={version}"


def current_version(spark: SparkSession, table_path: str) -> int | None:
    log = read_or_none(spark, _merge_log(table_path))
    if log is None:
        return None
    return log.agg(F.max("version")).first()[0]


def read_current_posts(spark: SparkSession, table_path: str) -> DataFrame:
    """The latest committed version of the current-post table."""
    version = current_version(spark, table_path)
    if version is None:
        raise FileNotFoundError(f"no current-post table at {table_path}")
    return spark.read.parquet(_version_path(table_path, version)).select(*CURRENT_COLUMNS)


def merge_batch(spark: SparkSession, table_path: str, snapshots: DataFrame,
                landed_files: DataFrame) -> int | None:
    """Upsert a batch of landed extract rows into the current-post table.

    Rows of files already merged are skipped (the merged-file log makes a
    replay a no-op).  Per post the newest fetch wins (fetched_at, then
    landed_at, then file_id) and ``n_fetches`` grows by the batch's new
    distinct files.  Each merge writes a complete new version folder and
    then records its files in the log; a run that dies before the log entry
    leaves the previous version current and is simply repeated.  Returns the
    current version.
    """
    use_utc(spark)
    checkpoint_root(spark)
    version = current_version(spark, table_path)
    files = landed_files.where(accepted(F.col("path"))).select("file_id", "landed_at")
    log = read_or_none(spark, _merge_log(table_path))
    if log is not None:
        files = files.join(log.select("file_id"), "file_id", "left_anti")
    batch = snapshots.join(bounded_broadcast(files, MAX_BROADCAST_FILES, bound_by=landed_files),
                           "file_id", "inner")
    new_files = batch.select("file_id").distinct()
    new_files = new_files.checkpoint()
    if new_files.isEmpty():
        return version
    # The distinct count below would shuffle the rows by (id, file_id) and again by id.
    cleaned = clean_posts(batch, edited_policy="null").repartition("id")
    values = [c for c in CURRENT_COLUMNS if c not in ("id", "n_fetches")] + ["landed_at"]
    order = [F.col("fetched_at"), F.col("landed_at"), F.col("file_id")]
    fresh = pick_per_key(cleaned, ["id"], order, values,
                         extra_aggs=[F.count_distinct("file_id").alias("n_fetches")])
    if version is not None:
        state = spark.read.parquet(_version_path(table_path, version))
        fresh = fresh.unionByName(state.select(*fresh.columns))
        fresh = pick_per_key(fresh, ["id"], order, values,
                             extra_aggs=[F.sum("n_fetches").alias("n_fetches")])
    nxt = 0 if version is None else version + 1
    fresh.select(*CURRENT_COLUMNS, "landed_at").write.mode("overwrite").parquet(
        _version_path(table_path, nxt))
    new_files.select(F.lit(nxt).alias("version"), "file_id").coalesce(1).write.mode("append").parquet(
        _merge_log(table_path))
    return nxt

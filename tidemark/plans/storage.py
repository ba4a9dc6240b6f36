"""Queries that persist their result and return what storage holds.

Each writes under a fresh folder below the session's shared checkpoint
root (``spark.checkpoint.dir``) and reads the stored rows back, so the
returned DataFrame is what a later reader sees.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans import history, jobs, maintenance
from tidemark.plans.devices import DEVICE_LOG_TIME_SQL, log_lines
from tidemark.plans.posts import CURRENT_POSTS_SQL, ENRICHED_ROWS_SQL, clean_rows, enriched_rows, load_posts, raw_zone_rows
from tidemark.plans.refresh import refresh_enriched
from tidemark.schemas import CLEAN_POST_ROW_DDL
from tidemark.session import work_dir
from tidemark.sources.files import read_csv, read_orc, write_csv, write_orc
from tidemark.sources.tables import read_table
from tidemark.sources.versions import read_current

CATALOG_TABLE = "posts_enriched"


def build_enriched_table(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Write the enriched, partitioned table from the raw zone of the stored
    tables; returns the quality report."""
    ps, lf = load_posts(spark, data_dir)
    return jobs.enrich_raw_zone(spark, raw_zone_rows(ps, lf), out_path)


def posts_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality report published beside the enriched table, over exactly
    the rows that were written."""
    path = work_dir(spark, "enriched")
    build_enriched_table(spark, data_dir, path)
    return spark.read.parquet(jobs.quality_path(path))


def read_enriched_month_partition(spark: SparkSession, data_dir: str, year: int = 2024,
                                  month: int = 3) -> DataFrame:
    """One month of the enriched table, read through partition pruning."""
    path = work_dir(spark, "enriched")
    build_enriched_table(spark, data_dir, path)
    return jobs.read_enriched_month(spark, path, year, month)


def restate_month_partition(spark: SparkSession, data_dir: str, year: int = 2024,
                            month: int = 3) -> DataFrame:
    """Build the enriched table, then rebuild one month from the raw zone."""
    path = work_dir(spark, "enriched")
    build_enriched_table(spark, data_dir, path)
    ps, lf = load_posts(spark, data_dir)
    return jobs.restate_month(spark, raw_zone_rows(ps, lf), path, year, month)


def refresh_changed_months(spark: SparkSession, data_dir: str,
                           as_of: dt.datetime = dt.datetime(2024, 12, 1, 4, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Build the enriched table from what had landed by ``as_of``, then bring it up to
    date with all later landings; returns what changed in each month."""
    path = work_dir(spark, "enriched")
    ps, lf = load_posts(spark, data_dir)
    jobs.enrich_raw_zone(spark, raw_zone_rows(ps, lf.where(F.col("landed_at") <= F.lit(as_of))), path)
    return refresh_enriched(spark, raw_zone_rows(ps, lf), path)


def register_posts_catalog_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched folder exposed as the catalog table ``posts_enriched``."""
    path = work_dir(spark, "enriched")
    build_enriched_table(spark, data_dir, path)
    return jobs.register_catalog_table(spark, CATALOG_TABLE, path)


def posts_orc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched rows written as ORC and read back."""
    ps, lf = load_posts(spark, data_dir)
    path = work_dir(spark, "orc")
    write_orc(enriched_rows(ps, lf, processed_at=dt.datetime.now(dt.timezone.utc)), path)
    return read_orc(spark, path)


def posts_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows written as headed CSV and read back with the declared schema."""
    ps, _ = load_posts(spark, data_dir)
    path = work_dir(spark, "csv")
    write_csv(clean_rows(ps), path)
    return read_csv(spark, path, CLEAN_POST_ROW_DDL)


def ingest_daily_top_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily extract job over the raw zone; returns the landed CSV rows."""
    ps, lf = load_posts(spark, data_dir)
    requests = read_table(spark, data_dir, "extract_requests")
    return jobs.ingest_daily_top_posts(spark, raw_zone_rows(ps, lf), requests,
                                       work_dir(spark, "daily"))


def landing_batches(landed_files: DataFrame, batches: int) -> Iterator[DataFrame]:
    """The manifest in up to ``batches`` parts by landing time."""
    cuts = []
    if batches > 1:
        secs = landed_files.select(F.unix_seconds("landed_at").cast("double").alias("s"))
        cuts = sorted(set(secs.approxQuantile("s", [i / batches for i in range(1, batches)], 0.01)))
    landed_secs = F.unix_seconds("landed_at")
    lower = None
    for cut in cuts + [None]:
        part = landed_files
        if lower is not None:
            part = part.where(landed_secs > F.lit(lower))
        if cut is not None:
            part = part.where(landed_secs <= F.lit(cut))
        yield part
        lower = cut


def merge_snapshots_into_current_posts(spark: SparkSession, data_dir: str,
                                       batches: int = 2) -> DataFrame:
    """The stored current-post table after merging every landing, in
    ``batches`` landing-time batches (the result does not depend on the split)."""
    ps, lf = load_posts(spark, data_dir)
    table = work_dir(spark, "current_posts")
    for part in landing_batches(lf, batches):
        jobs.merge_batch(spark, table, ps, part)
    return jobs.read_current_posts(spark, table)


def build_post_version_history(spark: SparkSession, data_dir: str, batches: int = 3) -> DataFrame:
    """Every post's dated versions from the stored history, after taking in every
    landing in ``batches`` batches (the result does not depend on the split)."""
    ps, lf = load_posts(spark, data_dir)
    table = work_dir(spark, "post_history")
    for part in landing_batches(lf, batches):
        history.merge_history(spark, table, ps, part)
    return history.read_history(spark, table)


def compact_raw_zone(spark: SparkSession, data_dir: str, batches: int = 2) -> DataFrame:
    """The rows of all accepted landings from few Parquet files a month."""
    ps, lf = load_posts(spark, data_dir)
    table = work_dir(spark, "compacted_zone")
    for part in landing_batches(lf, batches):
        maintenance.compact_landings(spark, table, ps, part)
    return maintenance.read_compacted(spark, table)


def purge_withdrawn_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored snapshot table after every row of withdrawn posts was removed."""
    ps, _ = load_posts(spark, data_dir)
    table = work_dir(spark, "snapshots")
    maintenance.store_snapshots(spark, ps, table)
    maintenance.purge_withdrawn(spark, table)
    return read_current(spark, table, "rows")


def load_device_log_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The device log's distinct readable lines, typed and stored by day."""
    table = work_dir(spark, "device_log")
    maintenance.load_device_log(spark, log_lines(spark, data_dir), table)
    return maintenance.read_device_log(spark, table)


COMPACT_RAW_ZONE_SQL = """
SELECT p.*, l.path, l.landed_at, CAST(date_trunc('month', p.run_date) AS DATE) AS run_month
FROM post_snapshots p JOIN landed_files l ON p.file_id = l.file_id WHERE l.path LIKE '%.csv'"""

PURGE_WITHDRAWN_POSTS_SQL = """
SELECT * FROM post_snapshots p
WHERE NOT EXISTS (SELECT 1 FROM post_snapshots w WHERE w.id = p.id AND w.author IN ('[deleted]', '[removed]'))"""

LOAD_DEVICE_LOG_TABLE_SQL = f"""
SELECT registration_id, logged_at, CAST(logged_at AS DATE) AS log_date, component, level, message, duration_ms
FROM (SELECT DISTINCT *, {DEVICE_LOG_TIME_SQL} AS logged_at FROM device_log) WHERE logged_at IS NOT NULL"""

BUILD_POST_VERSION_HISTORY_SQL = "WITH " + CURRENT_POSTS_SQL + """,
single AS (
  SELECT id, fetched_at, {'title': title, 'score': score, 'num_comments': num_comments, 'author': author,
    'created_utc': created_utc, 'url': url, 'over_18': over_18, 'edited': edited, 'spoiler': spoiler,
    'stickied': stickied, 'community': community} AS fields
  FROM ccand QUALIFY row_number() OVER (PARTITION BY id, fetched_at ORDER BY landed_at DESC, file_id DESC) = 1),
marked AS (
  SELECT *, CASE WHEN lag(fetched_at) OVER w IS NULL OR fields IS DISTINCT FROM lag(fields) OVER w THEN 1 ELSE 0 END AS start
  FROM single WINDOW w AS (PARTITION BY id ORDER BY fetched_at)),
starts AS (SELECT * FROM marked WHERE start = 1)
SELECT id, CAST(row_number() OVER w AS INTEGER) AS version, fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to,
       lead(fetched_at) OVER w IS NULL AS is_current, unnest(fields)
FROM starts WINDOW w AS (PARTITION BY id ORDER BY fetched_at)"""


POSTS_QUALITY_REPORT_SQL = ENRICHED_ROWS_SQL + """,
s AS (SELECT count(*) AS n, count(id) AS c_id, count(title) AS c_title, count(author) AS c_author,
             count(created_utc) AS c_created FROM enriched)
SELECT 'ColumnCount' AS rule, CAST(NULL AS VARCHAR) AS column_name, 28.0 AS observed, true AS passed FROM s
UNION ALL SELECT 'RowCount', NULL, CAST(n AS DOUBLE), n > 0 FROM s
UNION ALL SELECT 'IsComplete', 'id', CASE WHEN n = 0 THEN 1.0 ELSE c_id / n END,
                 n = 0 OR c_id = n FROM s
UNION ALL SELECT 'IsComplete', 'title', CASE WHEN n = 0 THEN 1.0 ELSE c_title / n END,
                 n = 0 OR c_title = n FROM s
UNION ALL SELECT 'IsComplete', 'author', CASE WHEN n = 0 THEN 1.0 ELSE c_author / n END,
                 n = 0 OR c_author = n FROM s
UNION ALL SELECT 'IsComplete', 'created_utc', CASE WHEN n = 0 THEN 1.0 ELSE c_created / n END,
                 n = 0 OR c_created = n FROM s"""

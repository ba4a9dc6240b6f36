"""Queries over community post extracts.

Inputs are the stored tables ``post_snapshots`` (one row per post per landed
extract file) and ``landed_files`` (the landing manifest).  Three row sets
recur:

* the raw zone: rows of the latest landing of every ``.csv`` path, which is
  what a scan of the raw folder sees;
* clean rows: every snapshot row typed and cleaned;
* current posts: one row per post id, its newest accepted fetch.

Every function takes ``(spark, data_dir, ...)`` and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.times import epoch_seconds_to_utc, ntz_literal
from tidemark.operators.cleaning import MISSING_TEXT, clean_posts
from tidemark.operators.enrichment import (ENGAGEMENT_DECIMALS, SYSTEM_AUTHORS, author_status, content_type, engagement_rate,
                                           enrich_posts, title_length_category)
from tidemark.operators.ranking import rank_by_value
from tidemark.operators.relational import (average_numeric, bounded_broadcast, describe_numbers,
                                           number_within_groups, pick_per_key, pivot_sum, top_n_per_group)
from tidemark.operators.udfs import center_by_group, engagement_rate_batches, title_band_row
from tidemark.schemas import CLEAN_POST_COLUMNS, CLEAN_POST_ROW_DDL, POST_FIELDS
from tidemark.session import checkpoint_root, use_utc
from tidemark.sources.tables import read_table

ACCEPTED_SUFFIX = ".csv"
CONTENT_TYPES = ("image", "video", "text_post", "external_link")


# ---------------------------------------------------------------- row sets

def accepted(path: Column) -> Column:
    """Ingest takes a landed file only when its path ends in ``.csv`` (case-sensitive)."""
    return path.endswith(ACCEPTED_SUFFIX)


def latest_landing_ids(landed_files: DataFrame) -> DataFrame:
    """file_id of the latest landing (greatest landed_at, then file_id) of each path."""
    latest = landed_files.groupBy("path").agg(
        F.max(F.struct("landed_at", "file_id")).alias("last"))
    return latest.select("path", F.col("last.file_id").alias("file_id"))


# The landing manifest grows with the number of files, not of rows: up to
# this many file ids are broadcast to filter the snapshot rows in place
# (about 100 MB of hash table); a larger manifest falls back to a shuffle join.
MAX_BROADCAST_FILES = 2_000_000


def raw_zone_rows(post_snapshots: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Snapshot rows of the latest landing of every accepted path, repeats kept."""
    current = latest_landing_ids(landed_files).where(accepted(F.col("path"))).select("file_id")
    # At most one file id per landing: the manifest's row count bounds it.
    small = bounded_broadcast(current, MAX_BROADCAST_FILES, bound_by=landed_files)
    return post_snapshots.join(small, "file_id", "left_semi")


def accepted_files(landed_files: DataFrame, *columns: str) -> DataFrame:
    """file_id (and ``columns``) of every accepted landing, broadcast when bounded."""
    files = landed_files.where(accepted(F.col("path"))).select("file_id", *columns)
    return bounded_broadcast(files, MAX_BROADCAST_FILES, bound_by=landed_files)


def accepted_candidates(post_snapshots: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Snapshot rows of every accepted landing (re-landings included), with landed_at."""
    return post_snapshots.join(accepted_files(landed_files, "landed_at"), "file_id", "inner")


def load_posts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    return read_table(spark, data_dir, "post_snapshots"), read_table(spark, data_dir, "landed_files")


def clean_rows(post_snapshots: DataFrame) -> DataFrame:
    return clean_posts(post_snapshots).select(*CLEAN_POST_COLUMNS)


def enriched_rows(post_snapshots: DataFrame, landed_files: DataFrame,
                  keep: Sequence[str] = (), processed_at: dt.datetime | None = None) -> DataFrame:
    """The enriched table's rows, computed from the raw zone (mode over the zone)."""
    zone = raw_zone_rows(post_snapshots, landed_files)
    return enrich_posts(clean_posts(zone), processed_at=processed_at, keep=keep)


CURRENT_COLUMNS = POST_FIELDS + ("community", "run_date", "fetched_at", "file_id", "n_fetches")


def current_posts(post_snapshots: DataFrame, landed_files: DataFrame,
                  columns: Sequence[str] = CURRENT_COLUMNS) -> DataFrame:
    """One row per post id: its newest accepted fetch (fetched_at, then
    landed_at, then file_id), with non-boolean ``edited`` as NULL.

    Only ``columns`` are read and shuffled.  ``n_fetches``, the number of
    distinct files a post was fetched in, is counted if it is among them."""
    candidates = clean_posts(accepted_candidates(post_snapshots, landed_files), edited_policy="null")
    values = [c for c in columns if c not in ("id", "n_fetches")]
    counted = []
    if "n_fetches" in columns:
        # The distinct count would shuffle the rows by (id, file_id) and again by id.
        candidates = candidates.repartition("id")
        counted = [F.count_distinct("file_id").alias("n_fetches")]
    picked = pick_per_key(candidates, ["id"],
                          [F.col("fetched_at"), F.col("landed_at"), F.col("file_id")], values,
                          extra_aggs=counted)
    return picked.select(*columns)


def current_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, score) of the current posts, computed once and kept for several reads."""
    ps, lf = load_posts(spark, data_dir)
    checkpoint_root(spark)
    return current_posts(ps, lf, ("id", "score")).checkpoint()


# ------------------------------------------------------------ clean queries

def clean_raw_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every snapshot row typed and cleaned like the daily ingest."""
    ps, _ = load_posts(spark, data_dir)
    return clean_rows(ps)


def append_manual_posts(spark: SparkSession, data_dir: str, rows: Sequence | None = None) -> DataFrame:
    """Clean rows followed by hand-entered rows (positional, declared schema)."""
    ps, _ = load_posts(spark, data_dir)
    clean = clean_rows(ps)
    if not rows:
        return clean
    manual = spark.createDataFrame(list(rows), CLEAN_POST_ROW_DDL)
    return clean.union(manual)


def clean_then_dedupe_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows of accepted files, one per (id, run_date): the latest fetch
    (fetched_at, then file_id) of the day."""
    ps, lf = load_posts(spark, data_dir)
    clean = clean_posts(ps)
    kept = clean.join(accepted_files(lf), "file_id", "left_semi")
    values = [c for c in CLEAN_POST_COLUMNS if c not in ("id", "run_date")]
    picked = pick_per_key(kept, ["id", "run_date"], [F.col("fetched_at"), F.col("file_id")], values)
    return picked.select(*CLEAN_POST_COLUMNS)


def describe_post_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, stddev, min and max of clean score and num_comments."""
    ps, _ = load_posts(spark, data_dir)
    return describe_numbers(clean_rows(ps), ["score", "num_comments"])


def community_numeric_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of every numeric measure of the raw rows per community (the
    file key is an identifier, not a measure)."""
    ps, _ = load_posts(spark, data_dir)
    return average_numeric(ps, ["community"], exclude=("file_id",))


def posts_join_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows joined to the extraction settings of their community (inner)."""
    ps, _ = load_posts(spark, data_dir)
    requests = read_table(spark, data_dir, "extract_requests")
    # The settings table is small configuration: broadcast it after a size check.
    settings = (requests.select("community", "request_id", "time_filter", "post_limit", "enabled")
                .withColumnsRenamed({"time_filter": "request_filter"}))
    req = bounded_broadcast(settings)
    joined = clean_rows(ps).join(req, "community", "inner")
    return joined.select("community", "id", "run_date", "time_filter", "score",
                         "request_id", "request_filter", "post_limit", "enabled")


def requests_left_join_post_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request with its community's number of snapshot rows (NULL when none)."""
    ps, _ = load_posts(spark, data_dir)
    requests = read_table(spark, data_dir, "extract_requests")
    counts = ps.groupBy("community").agg(F.count(F.lit(1)).alias("post_rows"))
    return (requests.join(counts, "community", "left")
            .select("request_id", "community", "time_filter", "post_limit", "enabled", "post_rows"))


def late_post_arrivals(spark: SparkSession, data_dir: str, threshold_days: int = 7) -> DataFrame:
    """Fetch lag (run_date minus UTC creation date) per community and time filter."""
    ps, _ = load_posts(spark, data_dir)
    lag = F.datediff(F.col("run_date"), F.to_date(epoch_seconds_to_utc(F.col("created_utc"))))
    with_lag = ps.select("community", "time_filter", lag.alias("lag")).where(F.col("lag").isNotNull())
    return with_lag.groupBy("community", "time_filter").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("lag") > threshold_days).alias("late_rows"),
        F.max("lag").cast("int").alias("max_lag_days"))


def approx_distinct_authors_per_community(spark: SparkSession, data_dir: str,
                                          relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL authors per community."""
    ps, _ = load_posts(spark, data_dir)
    return ps.groupBy("community").agg(
        F.approx_count_distinct("author", relative_sd).alias("approx_authors"))


# ------------------------------------------------------- python functions

def title_length_band_row_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title length and band from a per-row Python function."""
    ps, _ = load_posts(spark, data_dir)
    banded = clean_rows(ps).select("id", "file_id", title_band_row(F.col("title")).alias("b"))
    return banded.select("id", "file_id", F.col("b.title_length").alias("title_length"),
                         F.col("b.band").alias("band"))


def engagement_rate_vectorized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engagement rate from a vectorized pandas function over column batches."""
    ps, _ = load_posts(spark, data_dir)
    return clean_rows(ps).select(
        "id", "file_id", engagement_rate_batches(F.col("num_comments"), F.col("score"))
        .alias("engagement_rate"))


def score_centered_by_community(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score minus the community's mean score, computed in a pandas function."""
    ps, _ = load_posts(spark, data_dir)
    rows = clean_rows(ps).select("id", "file_id", "community", "score")
    return center_by_group(rows, "community", "score")


# ------------------------------------------------------ current-post queries

def merge_snapshots_into_current_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current posts, one row per id (see ``tidemark.plans.jobs.merge_batch``
    for the stored, batch-by-batch upsert that yields the same rows)."""
    ps, lf = load_posts(spark, data_dir)
    return current_posts(ps, lf)


def author_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author of current posts: posts, total and best score, communities, status."""
    ps, lf = load_posts(spark, data_dir)
    cur = current_posts(ps, lf, ("id", "author", "score", "community"))
    return cur.groupBy("author").agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum("score").alias("total_score"),
        F.max("score").alias("max_score"),
        F.count_distinct("community").alias("communities"),
    ).withColumn("author_status", F.when(F.col("author").isin(*SYSTEM_AUTHORS), "system")
                 .otherwise("active"))


def author_churn_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per community and month of current posts: authors, those who post there for
    the first time and those not seen there again.

    Deleted, missing and system authors are left out.  An author's months in a
    community are gathered first; their number is bounded by the time covered.
    """
    ps, lf = load_posts(spark, data_dir)
    cur = (current_posts(ps, lf, ("id", "author", "community", "created_utc"))
           .filter(F.col("created_utc").isNotNull() & ~F.col("author").isin(*SYSTEM_AUTHORS, "None")))
    month = F.trunc("created_utc", "month")
    spans = cur.groupBy("community", "author").agg(F.collect_set(month).alias("months"))
    seen = spans.select("community", F.array_min("months").alias("first"), F.array_max("months").alias("last"),
                        F.explode("months").alias("month"))
    return seen.groupBy("community", "month").agg(
        F.count("*").alias("authors"),
        F.count_if(F.col("month") == F.col("first")).alias("new_authors"),
        F.count_if(F.col("month") == F.col("last")).alias("last_seen_authors"))


def author_post_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author, the sorted ids of their current posts.

    Ids are unique among current posts, so the list is built from already
    distinct rows with a partial ``collect_list`` and sorted once per author.
    """
    ps, lf = load_posts(spark, data_dir)
    cur = current_posts(ps, lf, ("id", "author"))
    return (cur.groupBy("author").agg(F.sort_array(F.collect_list("id")).alias("post_ids"))
            .withColumn("n_posts", F.size("post_ids").cast("bigint")))


def author_post_id_parts(spark: SparkSession, data_dir: str, part_posts: int = 10_000) -> DataFrame:
    """Per author, the sorted ids of their current posts in parts of ``part_posts``.

    Part 0 has an author's first ids, and only the last part may be shorter.  No
    row or task holds all ids of an author, however many posts they have.
    """
    ps, lf = load_posts(spark, data_dir)
    numbered = number_within_groups(current_posts(ps, lf, ("id", "author")), ["author"], [F.col("id")], name="number")
    part = F.floor((F.col("number") - 1) / part_posts).cast("int")
    return (numbered.groupBy("author", part.alias("part")).agg(F.sort_array(F.collect_list("id")).alias("post_ids"))
            .withColumn("n_posts", F.size("post_ids").cast("bigint")))


def rank_posts_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global rank of current posts by score (gaps after ties, NULL last)."""
    return rank_by_value(current_scores(spark, data_dir), "score", descending=True, dense=False, rank_name="rank")


def dense_rank_posts_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global dense rank of current posts by score (no gaps, NULL last)."""
    return rank_by_value(current_scores(spark, data_dir), "score", descending=True, dense=True, rank_name="dense_rank")


def top_k_posts_by_score(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k highest-scoring current posts (ties by id; NULL scores last)."""
    ps, lf = load_posts(spark, data_dir)
    cur = current_posts(ps, lf, ("id", "title", "community", "score"))
    return (cur.orderBy(F.col("score").desc_nulls_last(), F.col("id").asc()).limit(k))


PERIOD_DAYS = {"day": 1, "week": 7, "month": 30, "year": 365}


def top_posts_in_period(spark: SparkSession, data_dir: str, period: str = "day",
                        as_of: dt.datetime = dt.datetime(2024, 12, 31, 23, 59, 59),
                        n: int | None = 100) -> DataFrame:
    """Top n current posts per community created in the trailing period up to as_of."""
    ps, lf = load_posts(spark, data_dir)
    cur = current_posts(ps, lf, ("id", "community", "score", "created_utc"))
    end = ntz_literal(as_of)
    start = ntz_literal(as_of - dt.timedelta(days=PERIOD_DAYS[period]))
    window_rows = cur.where((F.col("created_utc") > start) & (F.col("created_utc") <= end))
    ranked = top_n_per_group(window_rows, ["community"],
                             [F.col("score").desc_nulls_last(), F.col("id").asc()], n,
                             split_groups=True)
    return ranked.select("community", F.col("rank").cast("int").alias("rank"), "id", "score",
                         "created_utc")


def post_score_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post, raw score and comments at the first and last accepted fetch."""
    ps, lf = load_posts(spark, data_dir)
    rows = ps.join(accepted_files(lf), "file_id", "left_semi").select(
        "id", "fetched_at", "file_id",
        F.col("score").try_cast("bigint").alias("score"),
        F.col("num_comments").try_cast("bigint").alias("num_comments"))
    # First fetch: smallest fetched_at; ties go to the greatest file_id, then score.
    first = F.min(F.struct(F.col("fetched_at"), (-F.col("file_id")).alias("nf"),
                           F.col("score").isNull().alias("sn"), (-F.col("score")).alias("ns"),
                           F.col("score").alias("score"), F.col("num_comments").alias("nc")))
    last = F.max(F.struct(F.col("fetched_at"), F.col("file_id"),
                          F.col("score").isNotNull().alias("sn"), F.col("score").alias("score"),
                          F.col("num_comments").alias("nc")))
    agg = rows.groupBy("id").agg(F.count_distinct("fetched_at").alias("fetches"),
                                 first.alias("f"), last.alias("l"))
    return agg.select(
        "id", "fetches",
        F.col("f.fetched_at").alias("first_fetched_at"), F.col("l.fetched_at").alias("last_fetched_at"),
        F.col("f.score").alias("first_score"), F.col("l.score").alias("last_score"),
        F.col("f.nc").alias("first_comments"), F.col("l.nc").alias("last_comments"),
        (F.col("l.score") - F.col("f.score")).alias("score_growth"))


# -------------------------------------------------------- enriched queries

def report_viral_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Viral posts (score above 1000), highest score first."""
    ps, lf = load_posts(spark, data_dir)
    e = enriched_rows(ps, lf)
    return (e.where(F.col("is_viral"))
            .select("title", "score", "num_comments", "engagement_rate")
            .orderBy(F.col("score").desc()))


def report_best_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score per posting hour, best first."""
    ps, lf = load_posts(spark, data_dir)
    e = enriched_rows(ps, lf)
    return (e.groupBy("post_hour").agg(F.avg("score").alias("avg_score"))
            .orderBy(F.col("avg_score").desc_nulls_last()))


def report_content_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, mean score and mean comments per content type."""
    ps, lf = load_posts(spark, data_dir)
    e = enriched_rows(ps, lf)
    return e.groupBy("content_type").agg(
        F.count(F.lit(1)).alias("post_count"),
        F.avg("score").alias("avg_score"),
        F.avg("num_comments").alias("avg_comments"))


def report_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume and mean score per creation month, oldest first (NULL month first)."""
    ps, lf = load_posts(spark, data_dir)
    e = enriched_rows(ps, lf)
    return (e.groupBy("post_year", "post_month")
            .agg(F.count(F.lit(1)).alias("total_posts"), F.avg("score").alias("avg_score"))
            .orderBy(F.col("post_year").asc_nulls_first(), F.col("post_month").asc_nulls_first()))


def hourly_posting_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, mean score and viral share per weekday and hour of creation."""
    ps, lf = load_posts(spark, data_dir)
    e = enriched_rows(ps, lf)
    return e.groupBy("post_day_of_week", "post_hour").agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg("score").alias("avg_score"),
        F.avg(F.when(F.col("popularity_category") == "viral", 1.0).otherwise(0.0)).alias("viral_share"))


def community_content_score_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total score per community and year, one column per content type."""
    ps, lf = load_posts(spark, data_dir)
    e = enriched_rows(ps, lf, keep=("community",))
    return pivot_sum(e, ["community", "post_year"], "content_type", CONTENT_TYPES, "score")


def approx_score_quantiles_by_content_type(spark: SparkSession, data_dir: str,
                                           accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of score per content type (relative
    rank error about 1/accuracy), from mergeable per-task sketches."""
    ps, lf = load_posts(spark, data_dir)
    e = enriched_rows(ps, lf).where(F.col("score").isNotNull())
    q = F.percentile_approx("score", [0.5, 0.9, 0.99], accuracy)
    return (e.groupBy("content_type").agg(q.alias("q"))
            .select("content_type", *[F.col("q")[i].cast("double").alias(name)
                                      for i, name in enumerate(("p50", "p90", "p99"))]))


def remote_top_listing(spark: SparkSession, data_dir: str, time_filter: str | None = None) -> DataFrame:
    """The service's top listing per extract, as received: the raw rows of
    each (community, time_filter, run_date) in the raw zone, each post once,
    with its position in the listing (raw score descending, then id)."""
    ps, lf = load_posts(spark, data_dir)
    zone = raw_zone_rows(ps, lf)
    if time_filter is not None:
        zone = zone.where(F.col("time_filter") == time_filter)
    listing = pick_per_key(zone, ["community", "time_filter", "run_date", "id"],
                           [F.col("fetched_at"), F.col("file_id")],
                           ["title", "score", "num_comments", "author", "created_utc", "url",
                            "fetched_at", "file_id"])
    ranked = top_n_per_group(listing, ["community", "time_filter", "run_date"],
                             [F.col("score").desc_nulls_last(), F.col("id").asc()], None,
                             rank_name="position")
    return ranked.select("community", "time_filter", "run_date",
                         F.col("position").cast("int").alias("position"), "id", "title", "score",
                         "num_comments", "author", "created_utc", "url", "fetched_at", "file_id")


def raw_zone_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing: accepted by ingest, superseded by a later landing, row counts."""
    ps, lf = load_posts(spark, data_dir)
    latest = lf.groupBy("path").agg(F.max(F.struct("landed_at", "file_id")).alias("last"))
    per_file = ps.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows"),
                                         F.count_distinct("id").alias("distinct_posts"))
    audited = (lf.join(latest, "path", "left").join(per_file, "file_id", "left")
               .select("file_id", "path", "landed_at",
                       accepted(F.col("path")).alias("accepted"),
                       (F.struct("landed_at", "file_id") < F.col("last")).alias("superseded"),
                       F.coalesce("rows", F.lit(0)).alias("rows"),
                       F.coalesce("distinct_posts", F.lit(0)).alias("distinct_posts")))
    return audited.withColumn("empty", F.col("rows") == 0)


def superseded_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paths landed more than once: first versus latest landing."""
    ps, lf = load_posts(spark, data_dir)
    per_path = lf.groupBy("path").agg(
        F.count(F.lit(1)).alias("landings"),
        F.min(F.struct("landed_at", "file_id")).file_id.alias("first_file_id"),
        F.max(F.struct("landed_at", "file_id")).file_id.alias("latest_file_id"),
    ).where(F.col("landings") >= 2)
    compared = per_path.select(F.explode(F.array("first_file_id", "latest_file_id")).alias("file_id")).distinct()
    # At most one file id per landing: the manifest's row count bounds it.
    ps = ps.join(bounded_broadcast(compared, MAX_BROADCAST_FILES, bound_by=lf), "file_id", "left_semi")
    rows = ps.groupBy("file_id").agg(F.count(F.lit(1)).alias("n"))
    # Within one file a post appears once or as exact copies: one value per (file, id).
    values = ps.select("file_id", "id", "score", "num_comments").dropDuplicates(["file_id", "id"])
    first_v = values.select(F.col("file_id").alias("first_file_id"), "id",
                            F.col("score").alias("s1"), F.col("num_comments").alias("c1"))
    latest_v = values.select(F.col("file_id").alias("latest_file_id"), "id",
                             F.col("score").alias("s2"), F.col("num_comments").alias("c2"))
    pairs = per_path.select("path", "first_file_id", "latest_file_id")
    changed = (pairs.join(first_v, "first_file_id").join(latest_v, ["latest_file_id", "id"])
               .where(~(F.col("s1").eqNullSafe(F.col("s2")) & F.col("c1").eqNullSafe(F.col("c2"))))
               .groupBy("path").agg(F.count(F.lit(1)).alias("changed_posts")))
    first_rows = rows.select(F.col("file_id").alias("first_file_id"), F.col("n").alias("first_rows"))
    latest_rows = rows.select(F.col("file_id").alias("latest_file_id"), F.col("n").alias("latest_rows"))
    return (per_path.join(first_rows, "first_file_id", "left")
            .join(latest_rows, "latest_file_id", "left")
            .join(changed, "path", "left")
            .select("path", "landings", "first_file_id", "latest_file_id",
                    F.coalesce("first_rows", F.lit(0)).alias("first_rows"),
                    F.coalesce("latest_rows", F.lit(0)).alias("latest_rows"),
                    F.coalesce("changed_posts", F.lit(0)).alias("changed_posts")))



def missing_daily_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps in the daily extracts: for each enabled (community, time_filter)
    request, every run date between its first and last accepted landing that
    has no accepted landing.  One row per missing (community, time_filter,
    run_date); the calendar is generated per request, so its size follows
    the number of requests and days, not the number of posts."""
    use_utc(spark)
    lf = read_table(spark, data_dir, "landed_files")
    requests = read_table(spark, data_dir, "extract_requests")
    wanted = requests.where(F.col("enabled")).select("community", "time_filter").distinct()
    landed = (lf.where(accepted(F.col("path")))
              .select("community", "time_filter", "run_date").distinct())
    spans = (landed.join(wanted, ["community", "time_filter"], "left_semi")
             .groupBy("community", "time_filter")
             .agg(F.min("run_date").alias("first"), F.max("run_date").alias("last")))
    calendar = spans.select("community", "time_filter",
                            F.explode(F.sequence("first", "last")).alias("run_date"))
    return calendar.join(landed, ["community", "time_filter", "run_date"], "left_anti")



def landing_latency_by_community(spark: SparkSession, data_dir: str, late_hours: float = 24.0) -> DataFrame:
    """How long after its run date each accepted extract file lands, per
    community and time filter: landings, mean and worst delay in hours after
    the end of the run date (UTC), and landings later than ``late_hours``."""
    use_utc(spark)
    lf = read_table(spark, data_dir, "landed_files").where(accepted(F.col("path")))
    day_end = F.to_timestamp(F.date_add("run_date", 1))
    hours = (F.unix_micros("landed_at") - F.unix_micros(day_end)) / F.lit(3_600_000_000)
    delays = lf.select("community", "time_filter", hours.alias("hours"))
    return delays.groupBy("community", "time_filter").agg(
        F.count(F.lit(1)).alias("landings"),
        F.avg("hours").alias("mean_hours"),
        F.max("hours").alias("max_hours"),
        F.count_if(F.col("hours") > late_hours).alias("late_landings"))



def score_velocity_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fastest-rising post per community and run date.

    Each post's accepted fetches (one value per file) are ordered by fetch
    time; between consecutive fetches at different times the raw score gain
    per hour is measured and credited to the later fetch's community and run
    date.  Per (community, run_date): the post with the highest gain per hour
    (ties: smallest id), that rate, and how many gains were measured.  The
    per-post window holds one post's fetches; the per-day pick is a partial
    aggregate.
    """
    ps, lf = load_posts(spark, data_dir)
    fetches = (ps.join(accepted_files(lf), "file_id", "left_semi")
               .select("id", "file_id", "fetched_at", "score", "community", "run_date")
               .dropDuplicates(["id", "file_id"]))
    w = Window.partitionBy("id").orderBy("fetched_at", "file_id")
    prev_at, prev_score = F.lag("fetched_at").over(w), F.lag("score").over(w)
    hours = (F.unix_micros("fetched_at") - F.unix_micros(prev_at)) / F.lit(3_600_000_000)
    gains = (fetches.select("community", "run_date", "id", "fetched_at", "score",
                            prev_at.alias("prev_at"), prev_score.alias("prev_score"),
                            ((F.col("score") - prev_score) / hours).alias("rate"))
             .where(F.col("prev_at").isNotNull() & (F.col("fetched_at") > F.col("prev_at"))
                    & F.col("score").isNotNull() & F.col("prev_score").isNotNull()))
    best = gains.groupBy("community", "run_date").agg(
        F.min(F.struct((-F.col("rate")).alias("neg_rate"), F.col("id"))).alias("b"),
        F.count(F.lit(1)).alias("pairs"))
    return best.select("community", "run_date", F.col("b.id").alias("id"),
                       (-F.col("b.neg_rate")).alias("score_per_hour"), "pairs")


def related_communities_by_authors(spark: SparkSession, data_dir: str, slice_communities: int = 1000) -> DataFrame:
    """Pairs of communities that share authors, with the Jaccard similarity of their
    authors, to find communities worth extracting.

    An author counts once per community; withdrawn, missing and bot authors don't
    count.  Pairs are counted in each task before the exchange.  An author in very
    many communities is dealt over several tasks, in slices of ``slice_communities``."""
    ps, lf = load_posts(spark, data_dir)
    checkpoint_root(spark)
    members = (current_posts(ps, lf, ("id", "author", "community"))
               .where(~F.col("author").isin(*SYSTEM_AUTHORS, MISSING_TEXT) & F.col("community").isNotNull())
               .select("author", "community").distinct().checkpoint())
    authors = members.groupBy("community").agg(F.count("*").alias("n"))
    shared = (members.groupBy("author").agg(F.count("*").alias("k")).where("k > 1")
              .select("author", F.ceil(F.col("k") / slice_communities).cast("int").alias("slices")))
    several = members.join(shared, "author")
    left = several.select("author", F.pmod(F.xxhash64("community"), "slices").cast("int").alias("slice"), F.col("community").alias("community_a"))
    right = several.select("author", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"), F.col("community").alias("community_b"))
    pairs = (left.join(right, ["author", "slice"]).where("community_a < community_b")
             .groupBy("community_a", "community_b").agg(F.count("*").alias("shared_authors")))
    size = lambda side: authors.select(F.col("community").alias(f"community_{side}"), F.col("n").alias(f"authors_{side}"))
    return (pairs.join(size("a"), "community_a").join(size("b"), "community_b")
            .select("community_a", "community_b", "authors_a", "authors_b", "shared_authors",
                    (F.col("shared_authors") / (F.col("authors_a") + F.col("authors_b") - F.col("shared_authors"))).alias("similarity")))


def title_word_trend_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of creation and title word, the posts with that word, their share of
    the month's posts and the word's share in the month before.

    Words are runs of letters, marks and digits in lower case.  The earlier share is
    0 if that month has posts without the word and NULL if it has no posts at all."""
    ps, lf = load_posts(spark, data_dir)
    checkpoint_root(spark)
    titles = (current_posts(ps, lf, ("id", "title", "created_utc"))
              .where(F.col("created_utc").isNotNull() & (F.col("title") != MISSING_TEXT))
              .select(F.trunc(F.to_date("created_utc"), "month").alias("month"), "title").checkpoint())
    months = titles.groupBy("month").agg(F.count("*").alias("all_posts"))
    words = F.array_distinct(F.regexp_extract_all(F.lower("title"), F.lit(r"([\p{L}\p{M}\p{Nd}]+)")))
    counts = titles.select("month", F.explode(words).alias("word")).groupBy("month", "word").agg(F.count("*").alias("posts"))
    known = months.join(months.select(F.add_months("month", 1).alias("month"), F.lit(0.0).alias("no_word")), "month", "left")
    shares = counts.join(bounded_broadcast(known), "month").withColumn("share", F.col("posts") / F.col("all_posts"))
    earlier = Window.partitionBy("word").orderBy("month")
    follows = F.lag("month").over(earlier) == F.add_months("month", -1)
    return shares.select("month", "word", "posts", "share",
                         F.when(follows, F.lag("share").over(earlier)).otherwise(F.col("no_word")).alias("previous_share"))


CUBE_DIMENSIONS = ("month", "community", "content_type", "title_length_category")


def engagement_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post figures for every combination of month, community, content type and title
    length, with totals, so that dashboards only look rows up.

    A dimension that a row sums over is NULL; ``by_month`` tells a total over months
    from the posts without a creation time.  ``active_authors`` is exact in every row.
    Posts are summed by author first, so the 16 groupings work on fewer rows and the
    distinct authors of a large group are counted by many tasks."""
    ps, lf = load_posts(spark, data_dir)
    rate_unit = 10 ** ENGAGEMENT_DECIMALS  # whole numbers have the same sum in any order
    current = current_posts(ps, lf, ("id", "title", "score", "num_comments", "author", "created_utc", "url", "community"))
    posts = current.select(
        F.trunc(F.to_date("created_utc"), "month").alias("month"), "community", content_type(F.col("url")).alias("content_type"),
        title_length_category(F.length("title")).alias("title_length_category"),
        F.when(author_status(F.col("author")) == "active", F.col("author")).alias("author"),
        "score", F.round(engagement_rate(F.col("num_comments"), F.col("score")) * rate_unit).cast("long").alias("rate"))
    sums = ("posts", "scores", "score_sum", "rates", "rate_sum")
    by_author = posts.groupBy(*CUBE_DIMENSIONS, "author").agg(
        F.count("*").alias("posts"), F.count("score").alias("scores"), F.sum("score").alias("score_sum"),
        F.count("rate").alias("rates"), F.sum("rate").alias("rate_sum"))
    groupings = [[*chosen, "author"] for n in range(len(CUBE_DIMENSIONS) + 1) for chosen in combinations(CUBE_DIMENSIONS, n)]
    cells = by_author.groupingSets(groupings, *CUBE_DIMENSIONS, "author").agg(
        F.grouping_id().alias("grouping"), (F.grouping("month") == 0).alias("by_month"), *(F.sum(c).alias(c) for c in sums))
    return (cells.groupBy("grouping", "by_month", *CUBE_DIMENSIONS)
            .agg(F.count("author").alias("active_authors"), *(F.sum(c).alias(c) for c in sums))
            .select("by_month", *CUBE_DIMENSIONS, "posts", "active_authors",
                    F.try_divide("score_sum", "scores").alias("avg_score"),
                    F.try_divide("rate_sum", F.col("rates") * rate_unit).alias("avg_engagement_rate")))


# ----------------------------------------------------------------------
# Reference SQL (DuckDB) for the post queries, over a view per table.
# Shared pieces: the raw zone, the clean projection and the enrichment rules.

_LATEST_LANDINGS = """latest AS (
  SELECT file_id, path FROM landed_files
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY landed_at DESC, file_id DESC) = 1)"""

_ZONE = _LATEST_LANDINGS + """,
zone AS (SELECT p.* FROM post_snapshots p JOIN latest l ON p.file_id = l.file_id
         WHERE l.path LIKE '%.csv')"""

_EDITED_NUMBER = ("CASE WHEN lower(edited) = 'true' THEN 1.0 WHEN lower(edited) = 'false' THEN 0.0 "
                  "ELSE TRY_CAST(edited AS DOUBLE) END")


def _clean_sql(src: str, name: str, edited: str = "mode") -> str:
    """CTEs ``<name>_mode`` and ``<name>``: ``src`` cleaned."""
    if edited == "mode":
        mode = (f"{name}_mode AS (SELECT v FROM (SELECT {_EDITED_NUMBER} AS v FROM {src}) "
                f"WHERE v IS NOT NULL GROUP BY v ORDER BY count(*) DESC, v ASC LIMIT 1),\n")
        edited_expr = (f"CASE WHEN lower(edited) IN ('true', 'false') THEN lower(edited) = 'true' "
                       f"ELSE coalesce((SELECT v FROM {name}_mode) <> 0, false) END")
    else:
        mode = ""
        edited_expr = "CASE WHEN lower(edited) IN ('true', 'false') THEN lower(edited) = 'true' END"
    return mode + f"""{name} AS (
  SELECT id, coalesce(title, 'None') AS title, CAST(trunc(score) AS BIGINT) AS score,
         CAST(trunc(num_comments) AS BIGINT) AS num_comments, coalesce(author, 'None') AS author,
         make_timestamp(CAST(trunc(created_utc * 1000000) AS BIGINT)) AS created_utc, url,
         coalesce(over_18, false) AS over_18, {edited_expr} AS edited, spoiler, stickied,
         community, time_filter, run_date, file_id, fetched_at
  FROM {src})"""


_CLEAN_COLUMNS_SQL = ("id, title, score, num_comments, author, created_utc, url, over_18, edited, "
                      "spoiler, stickied, community, time_filter, run_date, file_id")

_ENRICHED_SELECT = """
  SELECT id, title, CAST(length(title) AS INTEGER) AS title_length,
    CASE WHEN length(title) < 50 THEN 'short' WHEN length(title) < 100 THEN 'medium' ELSE 'long' END
      AS title_length_category,
    score, num_comments, author,
    CASE WHEN author IN ('[deleted]', '[removed]', 'AutoModerator') THEN 'system' ELSE 'active' END
      AS author_status,
    created_utc, CAST(created_utc AS DATE) AS post_date, CAST(year(created_utc) AS INTEGER) AS post_year,
    CAST(month(created_utc) AS INTEGER) AS post_month, CAST(day(created_utc) AS INTEGER) AS post_day,
    CAST(hour(created_utc) AS INTEGER) AS post_hour,
    CAST(dayofweek(created_utc) + 1 AS INTEGER) AS post_day_of_week, url,
    CASE WHEN contains(url, 'i.redd.it') OR contains(url, 'imgur') THEN 'image'
         WHEN contains(url, 'v.redd.it') OR contains(url, 'youtube') THEN 'video'
         WHEN contains(url, 'reddit.com/r/') THEN 'text_post' ELSE 'external_link' END AS content_type,
    over_18, edited, spoiler, stickied,
    CASE WHEN score >= 1000 THEN 'viral' WHEN score >= 100 THEN 'popular'
         WHEN score >= 10 THEN 'normal' ELSE 'low_engagement' END AS popularity_category,
    CASE WHEN score > 0 THEN CAST((20000 * num_comments + score) // (2 * score) AS DOUBLE) / 10000
         ELSE 0.0 END AS engagement_rate,
    num_comments > 50 AS is_highly_commented, score < 100 AND num_comments > 50 AS is_controversial,
    score > 1000 AS is_viral, community, file_id
  FROM zclean"""

ENRICHED_ROWS_SQL = "WITH " + _ZONE + ",\n" + _clean_sql("zone", "zclean") + ",\nenriched AS (" + _ENRICHED_SELECT + ")\n"

CURRENT_POSTS_SQL = """cand AS (
  SELECT p.*, l.landed_at FROM post_snapshots p JOIN landed_files l ON p.file_id = l.file_id
  WHERE l.path LIKE '%.csv'),
""" + _clean_sql("cand", "ccand", edited="null").replace(
    "community, time_filter, run_date, file_id, fetched_at\n  FROM cand)",
    "community, time_filter, run_date, file_id, fetched_at, landed_at\n  FROM cand)") + """,
fetches AS (SELECT id, count(DISTINCT file_id) AS n_fetches FROM cand GROUP BY id),
cur AS (
  SELECT c.id, title, score, num_comments, author, created_utc, url, over_18, edited, spoiler,
         stickied, community, run_date, fetched_at, file_id, n_fetches
  FROM ccand c JOIN fetches f ON c.id = f.id
  QUALIFY row_number() OVER (PARTITION BY c.id ORDER BY fetched_at DESC, landed_at DESC,
                                                        file_id DESC) = 1)
"""

CLEAN_RAW_POSTS_SQL = ("WITH " + _clean_sql("post_snapshots", "clean")
                       + f"\nSELECT {_CLEAN_COLUMNS_SQL} FROM clean")

APPEND_MANUAL_POSTS_SQL = CLEAN_RAW_POSTS_SQL

CLEAN_THEN_DEDUPE_POSTS_SQL = ("WITH " + _clean_sql("post_snapshots", "clean") + f"""
SELECT {_CLEAN_COLUMNS_SQL} FROM clean
WHERE file_id IN (SELECT file_id FROM landed_files WHERE path LIKE '%.csv')
QUALIFY row_number() OVER (PARTITION BY id, run_date ORDER BY fetched_at DESC, file_id DESC) = 1""")

DESCRIBE_POST_NUMBERS_SQL = ("WITH " + _clean_sql("post_snapshots", "clean") + """
SELECT 'count' AS summary, CAST(count(score) AS DOUBLE) AS score,
       CAST(count(num_comments) AS DOUBLE) AS num_comments FROM clean
UNION ALL SELECT 'mean', avg(score), avg(num_comments) FROM clean
UNION ALL SELECT 'stddev', stddev_samp(score), stddev_samp(num_comments) FROM clean
UNION ALL SELECT 'min', CAST(min(score) AS DOUBLE), CAST(min(num_comments) AS DOUBLE) FROM clean
UNION ALL SELECT 'max', CAST(max(score) AS DOUBLE), CAST(max(num_comments) AS DOUBLE) FROM clean""")

COMMUNITY_NUMERIC_AVERAGES_SQL = """
SELECT community, avg(score) AS avg_score, avg(num_comments) AS avg_num_comments,
       avg(created_utc) AS avg_created_utc
FROM post_snapshots GROUP BY community"""

POSTS_JOIN_REQUESTS_SQL = ("WITH " + _clean_sql("post_snapshots", "clean") + """
SELECT c.community, c.id, c.run_date, c.time_filter, c.score, r.request_id,
       r.time_filter AS request_filter, r.post_limit, r.enabled
FROM clean c JOIN extract_requests r ON c.community = r.community""")

REQUESTS_LEFT_JOIN_POST_COUNTS_SQL = """
SELECT r.request_id, r.community, r.time_filter, r.post_limit, r.enabled, c.post_rows
FROM extract_requests r
LEFT JOIN (SELECT community, count(*) AS post_rows FROM post_snapshots GROUP BY community) c
  ON r.community = c.community"""

LATE_POST_ARRIVALS_SQL = """
WITH lagged AS (
  SELECT community, time_filter,
         run_date - CAST(make_timestamp(CAST(trunc(created_utc * 1000000) AS BIGINT)) AS DATE) AS lag
  FROM post_snapshots WHERE created_utc IS NOT NULL)
SELECT community, time_filter, count(*) AS rows, count(*) FILTER (WHERE lag > 7) AS late_rows,
       CAST(max(lag) AS INTEGER) AS max_lag_days
FROM lagged GROUP BY 1, 2"""

TITLE_LENGTH_BAND_ROW_FUNCTION_SQL = ("WITH " + _clean_sql("post_snapshots", "clean") + """
SELECT id, file_id, CAST(length(title) AS INTEGER) AS title_length,
       CASE WHEN length(title) < 50 THEN 'short' WHEN length(title) < 100 THEN 'medium'
            ELSE 'long' END AS band
FROM clean""")

ENGAGEMENT_RATE_VECTORIZED_SQL = ("WITH " + _clean_sql("post_snapshots", "clean") + """
SELECT id, file_id,
       CASE WHEN score > 0 THEN CAST((20000 * num_comments + score) // (2 * score) AS DOUBLE) / 10000
            ELSE 0.0 END AS engagement_rate
FROM clean""")

SCORE_CENTERED_BY_COMMUNITY_SQL = ("WITH " + _clean_sql("post_snapshots", "clean") + """
SELECT id, file_id, community, score,
       score - avg(score) OVER (PARTITION BY community) AS centered_score
FROM clean""")

MERGE_SNAPSHOTS_INTO_CURRENT_POSTS_SQL = "WITH " + CURRENT_POSTS_SQL + "SELECT * FROM cur"

AUTHOR_ACTIVITY_SUMMARY_SQL = "WITH " + CURRENT_POSTS_SQL + """
SELECT author, count(*) AS posts, CAST(sum(score) AS BIGINT) AS total_score, max(score) AS max_score,
       count(DISTINCT community) AS communities,
       CASE WHEN author IN ('[deleted]', '[removed]', 'AutoModerator') THEN 'system'
            ELSE 'active' END AS author_status
FROM cur GROUP BY author"""

AUTHOR_CHURN_BY_MONTH_SQL = "WITH " + CURRENT_POSTS_SQL + """,
active AS (
  SELECT DISTINCT community, author, CAST(date_trunc('month', created_utc) AS DATE) AS month FROM cur
  WHERE created_utc IS NOT NULL AND author NOT IN ('[deleted]', '[removed]', 'AutoModerator', 'None'))
SELECT community, month, count(*) AS authors,
       count(*) FILTER (NOT EXISTS (SELECT 1 FROM active e WHERE e.community IS NOT DISTINCT FROM a.community
                                    AND e.author = a.author AND e.month < a.month)) AS new_authors,
       count(*) FILTER (NOT EXISTS (SELECT 1 FROM active e WHERE e.community IS NOT DISTINCT FROM a.community
                                    AND e.author = a.author AND e.month > a.month)) AS last_seen_authors
FROM active a GROUP BY community, month"""

AUTHOR_POST_IDS_SQL = "WITH " + CURRENT_POSTS_SQL + """
SELECT author, list_sort(list(id)) AS post_ids, CAST(count(*) AS BIGINT) AS n_posts
FROM cur GROUP BY author"""

AUTHOR_POST_ID_PARTS_SQL = "WITH " + CURRENT_POSTS_SQL + """,
numbered AS (SELECT author, id, row_number() OVER (PARTITION BY author ORDER BY id) AS number FROM cur)
SELECT author, CAST((number - 1) // 10000 AS INTEGER) AS part, list_sort(list(id)) AS post_ids,
       CAST(count(*) AS BIGINT) AS n_posts
FROM numbered GROUP BY ALL"""

RANK_POSTS_BY_SCORE_SQL = "WITH " + CURRENT_POSTS_SQL + """
SELECT id, score, CAST(rank() OVER (ORDER BY score DESC NULLS LAST) AS INTEGER) AS rank FROM cur"""

DENSE_RANK_POSTS_BY_SCORE_SQL = "WITH " + CURRENT_POSTS_SQL + """
SELECT id, score, CAST(dense_rank() OVER (ORDER BY score DESC NULLS LAST) AS INTEGER) AS dense_rank
FROM cur"""

TOP_K_POSTS_BY_SCORE_SQL = "WITH " + CURRENT_POSTS_SQL + """
SELECT id, title, community, score FROM cur ORDER BY score DESC NULLS LAST, id ASC LIMIT 10"""

TOP_POSTS_IN_PERIOD_SQL = "WITH " + CURRENT_POSTS_SQL + """
SELECT community, CAST(rn AS INTEGER) AS rank, id, score, created_utc FROM (
  SELECT *, row_number() OVER (PARTITION BY community ORDER BY score DESC NULLS LAST, id ASC) AS rn
  FROM cur
  WHERE created_utc > TIMESTAMP '2024-12-30 23:59:59' AND created_utc <= TIMESTAMP '2024-12-31 23:59:59')
WHERE rn <= 100"""

POST_SCORE_GROWTH_SQL = """
WITH c AS (
  SELECT p.id, p.fetched_at, p.file_id, CAST(trunc(p.score) AS BIGINT) AS score,
         CAST(trunc(p.num_comments) AS BIGINT) AS nc
  FROM post_snapshots p JOIN landed_files l ON p.file_id = l.file_id WHERE l.path LIKE '%.csv'),
f AS (SELECT * FROM c QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY fetched_at ASC, file_id DESC, score DESC NULLS LAST) = 1),
la AS (SELECT * FROM c QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY fetched_at DESC, file_id DESC, score DESC NULLS LAST) = 1),
n AS (SELECT id, count(DISTINCT fetched_at) AS fetches FROM c GROUP BY id)
SELECT n.id, n.fetches, f.fetched_at AS first_fetched_at, la.fetched_at AS last_fetched_at,
       f.score AS first_score, la.score AS last_score, f.nc AS first_comments, la.nc AS last_comments,
       la.score - f.score AS score_growth
FROM n JOIN f ON n.id = f.id JOIN la ON n.id = la.id"""

REPORT_VIRAL_POSTS_SQL = ENRICHED_ROWS_SQL + """
SELECT title, score, num_comments, engagement_rate FROM enriched WHERE is_viral ORDER BY score DESC"""

REPORT_BEST_HOUR_SQL = ENRICHED_ROWS_SQL + """
SELECT post_hour, avg(score) AS avg_score FROM enriched GROUP BY post_hour
ORDER BY avg_score DESC NULLS LAST"""

REPORT_CONTENT_PERFORMANCE_SQL = ENRICHED_ROWS_SQL + """
SELECT content_type, count(*) AS post_count, avg(score) AS avg_score,
       avg(num_comments) AS avg_comments
FROM enriched GROUP BY content_type"""

REPORT_MONTHLY_TREND_SQL = ENRICHED_ROWS_SQL + """
SELECT post_year, post_month, count(*) AS total_posts, avg(score) AS avg_score
FROM enriched GROUP BY 1, 2 ORDER BY post_year ASC NULLS FIRST, post_month ASC NULLS FIRST"""

HOURLY_POSTING_HEATMAP_SQL = ENRICHED_ROWS_SQL + """
SELECT post_day_of_week, post_hour, count(*) AS posts, avg(score) AS avg_score,
       avg(CASE WHEN popularity_category = 'viral' THEN 1.0 ELSE 0.0 END) AS viral_share
FROM enriched GROUP BY 1, 2"""

COMMUNITY_CONTENT_SCORE_PIVOT_SQL = ENRICHED_ROWS_SQL + """
SELECT community, post_year,
  CAST(sum(score) FILTER (WHERE content_type = 'image') AS BIGINT) AS image,
  CAST(sum(score) FILTER (WHERE content_type = 'video') AS BIGINT) AS video,
  CAST(sum(score) FILTER (WHERE content_type = 'text_post') AS BIGINT) AS text_post,
  CAST(sum(score) FILTER (WHERE content_type = 'external_link') AS BIGINT) AS external_link
FROM enriched GROUP BY 1, 2"""

RAW_ZONE_FILE_AUDIT_SQL = """
WITH per_file AS (SELECT file_id, count(*) AS rows, count(DISTINCT id) AS distinct_posts
                  FROM post_snapshots GROUP BY file_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY path ORDER BY landed_at DESC, file_id DESC) AS rn
           FROM landed_files)
SELECT r.file_id, r.path, r.landed_at, r.path LIKE '%.csv' AS accepted, r.rn > 1 AS superseded,
       coalesce(p.rows, 0) AS rows, coalesce(p.distinct_posts, 0) AS distinct_posts,
       coalesce(p.rows, 0) = 0 AS empty
FROM ranked r LEFT JOIN per_file p ON r.file_id = p.file_id"""

SUPERSEDED_LANDINGS_SQL = """
WITH ranked AS (
  SELECT path, file_id,
         row_number() OVER (PARTITION BY path ORDER BY landed_at ASC, file_id ASC) AS first_rn,
         row_number() OVER (PARTITION BY path ORDER BY landed_at DESC, file_id DESC) AS last_rn,
         count(*) OVER (PARTITION BY path) AS landings
  FROM landed_files),
pairs AS (
  SELECT path, max(landings) AS landings, max(CASE WHEN first_rn = 1 THEN file_id END) AS first_file_id,
         max(CASE WHEN last_rn = 1 THEN file_id END) AS latest_file_id
  FROM ranked GROUP BY path HAVING max(landings) >= 2),
rows AS (SELECT file_id, count(*) AS n FROM post_snapshots GROUP BY file_id),
vals AS (SELECT DISTINCT file_id, id, score, num_comments FROM post_snapshots),
changed AS (
  SELECT p.path, count(*) AS changed_posts
  FROM pairs p JOIN vals a ON a.file_id = p.first_file_id
  JOIN vals b ON b.file_id = p.latest_file_id AND a.id = b.id
  WHERE NOT (a.score IS NOT DISTINCT FROM b.score AND a.num_comments IS NOT DISTINCT FROM b.num_comments)
  GROUP BY p.path)
SELECT p.path, p.landings, p.first_file_id, p.latest_file_id, coalesce(r1.n, 0) AS first_rows,
       coalesce(r2.n, 0) AS latest_rows, coalesce(c.changed_posts, 0) AS changed_posts
FROM pairs p LEFT JOIN rows r1 ON r1.file_id = p.first_file_id
LEFT JOIN rows r2 ON r2.file_id = p.latest_file_id LEFT JOIN changed c ON c.path = p.path"""

POSTS_CSV_ROUND_TRIP_SQL = CLEAN_RAW_POSTS_SQL

_DAILY_EXTRACTS = "WITH " + _ZONE + """,
limits AS (
  SELECT community, time_filter,
         CASE WHEN count(*) FILTER (WHERE post_limit IS NULL) > 0 THEN NULL ELSE max(post_limit) END
           AS post_limit
  FROM extract_requests WHERE enabled GROUP BY 1, 2),
extracts AS (SELECT DISTINCT * FROM zone),
kept AS (
  SELECT e.* FROM extracts e JOIN limits l ON e.community = l.community AND e.time_filter = l.time_filter
  QUALIFY l.post_limit IS NULL OR row_number() OVER (
    PARTITION BY e.community, e.time_filter, e.run_date ORDER BY e.score DESC NULLS LAST, e.id ASC)
    <= l.post_limit),
vcounts AS (
  SELECT community, time_filter, run_date, v, count(*) AS n FROM (
    SELECT community, time_filter, run_date, """ + _EDITED_NUMBER + """ AS v FROM kept)
  WHERE v IS NOT NULL GROUP BY community, time_filter, run_date, v),
modes AS (
  SELECT community, time_filter, run_date, v FROM vcounts
  QUALIFY row_number() OVER (PARTITION BY community, time_filter, run_date
                             ORDER BY n DESC, v ASC) = 1)
"""

INGEST_DAILY_TOP_POSTS_SQL = _DAILY_EXTRACTS + """
SELECT k.id, coalesce(k.title, 'None') AS title, CAST(trunc(k.score) AS BIGINT) AS score,
       CAST(trunc(k.num_comments) AS BIGINT) AS num_comments, coalesce(k.author, 'None') AS author,
       make_timestamp(CAST(trunc(k.created_utc * 1000000) AS BIGINT)) AS created_utc, k.url,
       coalesce(k.over_18, false) AS over_18,
       CASE WHEN lower(k.edited) IN ('true', 'false') THEN lower(k.edited) = 'true'
            ELSE coalesce(m.v <> 0, false) END AS edited,
       k.spoiler, k.stickied, k.community, k.time_filter, k.run_date
FROM kept k LEFT JOIN modes m
  ON k.community = m.community AND k.time_filter = m.time_filter AND k.run_date = m.run_date"""

MISSING_DAILY_EXTRACTS_SQL = """
WITH wanted AS (SELECT DISTINCT community, time_filter FROM extract_requests WHERE enabled),
landed AS (SELECT DISTINCT community, time_filter, run_date FROM landed_files WHERE path LIKE '%.csv'),
spans AS (
  SELECT l.community, l.time_filter, min(run_date) AS first_day, max(run_date) AS last_day
  FROM landed l JOIN wanted w ON l.community = w.community AND l.time_filter = w.time_filter
  GROUP BY 1, 2),
calendar AS (
  SELECT community, time_filter, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE)
    AS run_date
  FROM spans)
SELECT c.community, c.time_filter, c.run_date FROM calendar c
WHERE NOT EXISTS (SELECT 1 FROM landed l WHERE l.community = c.community
                  AND l.time_filter = c.time_filter AND l.run_date = c.run_date)"""

LANDING_LATENCY_BY_COMMUNITY_SQL = """
WITH d AS (
  SELECT community, time_filter,
         (epoch_us(landed_at) - epoch_us(CAST(run_date + 1 AS TIMESTAMP))) / 3600000000.0 AS hours
  FROM landed_files WHERE path LIKE '%.csv')
SELECT community, time_filter, count(*) AS landings, avg(hours) AS mean_hours,
       max(hours) AS max_hours, count(*) FILTER (WHERE hours > 24) AS late_landings
FROM d GROUP BY 1, 2"""

SCORE_VELOCITY_BY_DAY_SQL = """
WITH c AS (
  SELECT p.id, p.file_id, any_value(p.fetched_at) AS fetched_at, any_value(p.score) AS score,
         any_value(p.community) AS community, any_value(p.run_date) AS run_date
  FROM post_snapshots p JOIN landed_files l ON p.file_id = l.file_id
  WHERE l.path LIKE '%.csv' GROUP BY p.id, p.file_id),
pairs AS (
  SELECT id, community, run_date, fetched_at, score,
         lag(score) OVER w AS prev_score, lag(fetched_at) OVER w AS prev_at
  FROM c WINDOW w AS (PARTITION BY id ORDER BY fetched_at, file_id)),
v AS (
  SELECT community, run_date, id,
         (score - prev_score)
           / (CAST(epoch_us(fetched_at) - epoch_us(prev_at) AS DOUBLE) / CAST(3600000000 AS DOUBLE)) AS rate
  FROM pairs
  WHERE prev_at IS NOT NULL AND fetched_at > prev_at AND score IS NOT NULL AND prev_score IS NOT NULL)
SELECT community, run_date, id, rate AS score_per_hour, n AS pairs FROM (
  SELECT *, count(*) OVER (PARTITION BY community, run_date) AS n,
         row_number() OVER (PARTITION BY community, run_date ORDER BY rate DESC, id ASC) AS rn
  FROM v)
WHERE rn = 1"""

RELATED_COMMUNITIES_BY_AUTHORS_SQL = "WITH " + CURRENT_POSTS_SQL + """,
m AS (SELECT DISTINCT author, community FROM cur WHERE author NOT IN ('[deleted]', '[removed]', 'AutoModerator', 'None')),
n AS (SELECT community, count(*) AS n FROM m GROUP BY 1),
p AS (SELECT a.community AS community_a, b.community AS community_b, count(*) AS shared_authors
      FROM m a JOIN m b ON a.author = b.author AND a.community < b.community GROUP BY 1, 2)
SELECT community_a, community_b, a.n AS authors_a, b.n AS authors_b, shared_authors,
       shared_authors / (a.n + b.n - shared_authors) AS similarity
FROM p JOIN n a ON a.community = community_a JOIN n b ON b.community = community_b"""

TITLE_WORD_TREND_BY_MONTH_SQL = "WITH " + CURRENT_POSTS_SQL + r""",
t AS (SELECT id, title, CAST(date_trunc('month', created_utc) AS DATE) AS month FROM cur
      WHERE created_utc IS NOT NULL AND title <> 'None'),
m AS (SELECT month, count(*) AS n FROM t GROUP BY 1),
w AS (SELECT DISTINCT id, month, unnest(regexp_extract_all(lower(title), '[\p{L}\p{M}\p{Nd}]+')) AS word FROM t),
c AS (SELECT month, word, count(*) AS posts, count(*) / any_value(n) AS share FROM w JOIN m USING (month) GROUP BY 1, 2)
SELECT c.month, c.word, c.posts, c.share, CASE WHEN m.month IS NOT NULL THEN coalesce(e.share, 0.0) END AS previous_share
FROM c LEFT JOIN m ON m.month = c.month - INTERVAL 1 MONTH
       LEFT JOIN c e ON e.word = c.word AND e.month = c.month - INTERVAL 1 MONTH"""

ENGAGEMENT_CUBE_SQL = "WITH " + CURRENT_POSTS_SQL + ",\nzclean AS (SELECT * FROM cur),\nenriched AS (" + _ENRICHED_SELECT + """),
p AS (SELECT *, CAST(date_trunc('month', created_utc) AS DATE) AS month FROM enriched)
SELECT grouping(month) = 0 AS by_month, month, community, content_type, title_length_category, count(*) AS posts,
       count(DISTINCT author) FILTER (WHERE author_status = 'active') AS active_authors,
       avg(score) AS avg_score,
       sum(CAST(round(engagement_rate * 10000) AS BIGINT)) / (count(engagement_rate) * 10000) AS avg_engagement_rate
FROM p GROUP BY CUBE (month, community, content_type, title_length_category)"""

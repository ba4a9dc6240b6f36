"""Jobs that write storage: reruns, upserts, restatement, catalog tables,
round trips and the incremental stream."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck, spark_rows
from tidemark.plans import jobs, posts, storage
from tidemark.plans.posts import load_posts, raw_zone_rows
from tidemark.schemas import ENRICHED_COLUMNS, RAW_POST_DDL
from tidemark.sources.files import read_csv, write_csv
from tidemark.streaming.ingest import run_ingest

NOW = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _dated_landings(lf, lo=None, hi=None):
    secs = F.unix_seconds("landed_at")
    if lo is not None:
        lf = lf.where(secs > lo)
    if hi is not None:
        lf = lf.where(secs <= hi)
    return lf


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_daily_ingest_matches_sql_and_rerun_adds_nothing(spark, data_root, scratch, dataset):
    path = os.path.join(data_root, dataset)
    ps, lf = load_posts(spark, path)
    requests = spark.read.parquet(f"{path}/extract_requests.parquet")
    out = f"{scratch}/daily"
    first = jobs.ingest_daily_top_posts(spark, raw_zone_rows(ps, lf), requests, out)
    assert_same_rows(first, duck(path), posts.INGEST_DAILY_TOP_POSTS_SQL)
    landed = first.count()
    again = jobs.ingest_daily_top_posts(spark, raw_zone_rows(ps, lf), requests, out)
    assert again.count() == landed
    run = [d for d in os.listdir(out) if d.startswith("run=")][0]
    one_extract = [d for d in os.listdir(f"{out}/{run}") if d.startswith("community=")][0]
    day_dirs = os.listdir(f"{out}/{run}/{one_extract}")
    files = [f for f in os.listdir(f"{out}/{run}/{one_extract}/{day_dirs[0]}")
             if not f.startswith(".")]
    assert files  # each extract folder holds its CSV


def test_daily_rerun_leaves_no_stale_extract(spark, sf001, scratch):
    ps, lf = load_posts(spark, sf001)
    zone, out = raw_zone_rows(ps, lf).where("run_date < '2023-01-15'"), f"{scratch}/daily"
    requests = spark.read.parquet(f"{sf001}/extract_requests.parquet").where("enabled")
    first = spark_rows(jobs.ingest_daily_top_posts(spark, zone, requests, out))
    community, day = first[0][11], first[0][13]
    fewer = requests.where(F.col("community") != community)
    one_day = spark_rows(jobs.ingest_daily_top_posts(spark, zone, fewer, out, [day]))
    assert Counter(one_day) == Counter(r for r in first if (r[11], r[13]) != (community, day))
    every_day = spark_rows(jobs.ingest_daily_top_posts(spark, zone, fewer, out))
    assert Counter(every_day) == Counter(r for r in first if r[11] != community)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_merge_batches_equal_single_merge_and_replay_is_noop(spark, data_root, scratch, dataset):
    sf001 = os.path.join(data_root, dataset)
    ps, lf = load_posts(spark, sf001)
    bounds = lf.select(F.unix_seconds("landed_at").alias("s")).approxQuantile("s", [0.3, 0.7], 0.0)
    table = f"{scratch}/current"
    lo = None
    for hi in bounds + [None]:
        jobs.merge_batch(spark, table, ps, _dated_landings(lf, lo, hi))
        lo = hi
    batched = jobs.read_current_posts(spark, table)
    assert_same_rows(batched, duck(sf001), posts.MERGE_SNAPSHOTS_INTO_CURRENT_POSTS_SQL)
    version = jobs.current_version(spark, table)
    assert jobs.merge_batch(spark, table, ps, _dated_landings(lf, None, bounds[0])) == version
    assert jobs.merge_batch(spark, table, ps, lf) == version
    assert Counter(spark_rows(jobs.read_current_posts(spark, table))) == Counter(spark_rows(batched))


def test_enrich_rerun_replaces_and_reports_quality(spark, sf001, scratch):
    ps, lf = load_posts(spark, sf001)
    out = f"{scratch}/enriched"
    report = jobs.enrich_raw_zone(spark, raw_zone_rows(ps, lf), out, processed_at=NOW)
    n = jobs.read_enriched(spark, out).count()
    jobs.enrich_raw_zone(spark, raw_zone_rows(ps, lf), out, processed_at=NOW)
    assert jobs.read_enriched(spark, out).count() == n
    rules = {(r.rule, r.column_name): r for r in report.collect()}
    assert rules[("RowCount", None)].observed == n and rules[("ColumnCount", None)].observed == 28
    assert set(os.listdir(out)) >= {"post_year=2023", "post_year=2024"}
    stored = jobs.read_enriched(spark, out)
    fresh = posts.enriched_rows(ps, lf, processed_at=NOW).select(*ENRICHED_COLUMNS)
    assert stored.exceptAll(fresh).count() == 0 and fresh.exceptAll(stored).count() == 0


def test_read_month_prunes_partitions(spark, sf001, scratch):
    ps, lf = load_posts(spark, sf001)
    out = f"{scratch}/enriched"
    jobs.enrich_raw_zone(spark, raw_zone_rows(ps, lf), out, processed_at=NOW)
    month = jobs.read_enriched_month(spark, out, 2024, 3)
    plan = month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(post_year" in plan and "post_month" in plan
    assert month.where("post_year <> 2024 OR post_month <> 3").count() == 0
    assert month.count() == jobs.read_enriched(spark, out).where("post_year = 2024 AND post_month = 3").count()


def test_restate_month_leaves_other_months(spark, sf001, scratch):
    ps, lf = load_posts(spark, sf001)
    out = f"{scratch}/enriched"
    # A stale table: built from the zone without one community.
    stale_zone = raw_zone_rows(ps, lf).where(F.col("community") != "sqlgarden")
    jobs.enrich_raw_zone(spark, stale_zone, out, processed_at=NOW)
    before = spark_rows(jobs.read_enriched(spark, out).where("NOT (post_year = 2024 AND post_month = 3)"))
    restated = jobs.restate_month(spark, raw_zone_rows(ps, lf), out, 2024, 3, processed_at=NOW)
    after_other = spark_rows(restated.where("NOT (post_year = 2024 AND post_month = 3)"))
    assert Counter(after_other) == Counter(before)
    fresh = posts.enriched_rows(ps, lf, processed_at=NOW).where("post_year = 2024 AND post_month = 3")
    month = restated.where("post_year = 2024 AND post_month = 3")
    assert month.exceptAll(fresh.select(*ENRICHED_COLUMNS)).count() == 0
    assert fresh.count() == month.count()
    total = restated.count()
    jobs.restate_month(spark, raw_zone_rows(ps, lf), out, 2024, 3, processed_at=NOW)
    assert jobs.read_enriched(spark, out).count() == total


def test_catalog_table_sees_all_and_later_partitions(spark, sf001, scratch):
    ps, lf = load_posts(spark, sf001)
    out = f"{scratch}/enriched"
    zone = raw_zone_rows(ps, lf)
    jobs.enrich_raw_zone(spark, zone.where("run_date < DATE'2024-06-01'"), out, processed_at=NOW)
    table = jobs.register_catalog_table(spark, "posts_enriched_test", out)
    assert table.columns[-2:] == ["post_year", "post_month"]
    assert table.count() == jobs.read_enriched(spark, out).count() > 0
    late = posts.enriched_rows(ps, lf, processed_at=NOW).where("post_year = 2030")
    extra = late.union(posts.enriched_rows(ps, lf, processed_at=NOW).limit(3)
                       .withColumn("post_year", F.lit(2031)))
    extra.write.mode("append").partitionBy("post_year", "post_month").parquet(out)
    jobs.refresh_partitions(spark, "posts_enriched_test")
    assert spark.table("posts_enriched_test").where("post_year = 2031").count() == 3


def test_orc_and_csv_round_trips_are_exact(spark, sf001):
    ps, lf = load_posts(spark, sf001)
    orc = storage.posts_orc_round_trip(spark, sf001)
    assert orc.columns == list(ENRICHED_COLUMNS)
    # Each run stamps its own processing time.
    stored, rows = (df.drop("processed_timestamp") for df in (orc, posts.enriched_rows(ps, lf)))
    assert stored.exceptAll(rows).count() == 0 and rows.exceptAll(stored).count() == 0
    csv_rows = storage.posts_csv_round_trip(spark, sf001)
    clean = posts.clean_rows(ps)
    assert csv_rows.exceptAll(clean).count() == 0 and clean.exceptAll(csv_rows).count() == 0


def test_csv_keeps_awkward_text(spark, scratch):
    # Made-up rows for the test: commas, quotes, line breaks, outer spaces, empty text.
    rows = [("a", 'x, "quoted"\nnext line', "  both  "), ("b", "", None), ("c", None, ""),
            ("d", "é😀", ",")]
    df = spark.createDataFrame(rows, "k string, t string, u string")
    write_csv(df, f"{scratch}/c")
    back = read_csv(spark, f"{scratch}/c", "k string, t string, u string")
    assert sorted(back.collect()) == sorted(df.collect())


def _raw_csv(spark, rows, path):
    df = spark.createDataFrame(rows, RAW_POST_DDL)
    write_csv(df, path)


def _raw(i, file_id, edited="False", score=5.0):
    return (f"id{i}", f"title {i}", score, 3.0, "someone", 1704067200.0 + i, "https://imgur.com/x",
            False, edited, False, False, "c1", "day", dt.date(2024, 1, 1), file_id,
            dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc))


def test_stream_processes_each_csv_once_across_restarts(spark, scratch):
    raw, out, ckpt = f"{scratch}/raw", f"{scratch}/out", f"{scratch}/ckpt"
    _raw_csv(spark, [_raw(1, 1), _raw(2, 1, edited="1703001234.0")], f"{raw}/a")
    os.makedirs(f"{raw}/notes", exist_ok=True)
    with open(f"{raw}/notes/readme.txt", "w") as fh:
        fh.write("id,title\nx,y\n")
    run_ingest(spark, raw, out, ckpt)
    _raw_csv(spark, [_raw(3, 2, edited="TRUE"), _raw(1, 2, score=9.0)], f"{raw}/b")
    run_ingest(spark, raw, out, ckpt)
    run_ingest(spark, raw, out, ckpt)
    got = spark.read.parquet(out)
    assert got.count() == 4
    assert sorted((r.id, r.file_id, r.edited) for r in got.collect()) == [
        ("id1", 1, False), ("id1", 2, False), ("id2", 1, None), ("id3", 2, True)]
    assert set(got.columns) >= set(ENRICHED_COLUMNS) | {"file_id"}


def test_convert_job_arguments_and_overwrite(spark, scratch):
    src = f"{scratch}/in"
    spark.createDataFrame([(1, "a,b", None), (2, "", "x")], "n int, s string, t string").write.option(
        "header", "true").csv(src)
    with pytest.raises(jobs.UsageError):
        jobs.convert_csv_to_parquet(spark, [src])
    assert not os.path.exists(f"{scratch}/out")
    df, count = jobs.convert_csv_to_parquet(spark, [src, f"{scratch}/out"])
    assert count == 2 == df.count()
    assert df.select("current_date").distinct().count() == 1
    assert dict(df.dtypes)["n"] == "bigint"
    with pytest.raises(Exception):
        jobs.convert_csv_to_parquet(spark, [src, f"{scratch}/out"])
    _, again = jobs.convert_csv_to_parquet(spark, [src, f"{scratch}/out"], overwrite=True)
    assert again == 2


def test_catalog_registration_never_drops_a_managed_table(spark, scratch):
    spark.createDataFrame([(1,)], "x int").write.saveAsTable("tidemark_managed_guard")
    try:
        with pytest.raises(ValueError):
            jobs.register_catalog_table(spark, "tidemark_managed_guard", f"{scratch}/nothing")
        assert spark.table("tidemark_managed_guard").count() == 1
    finally:
        spark.sql("DROP TABLE IF EXISTS tidemark_managed_guard")


def test_daily_run_for_one_date_replaces_only_that_date(spark, sf001, scratch):
    ps, lf = load_posts(spark, sf001)
    requests = spark.read.parquet(f"{sf001}/extract_requests.parquet")
    out = f"{scratch}/daily"
    everything = jobs.ingest_daily_top_posts(spark, raw_zone_rows(ps, lf), requests, out)
    per_day = {r.run_date: r["count"] for r in everything.groupBy("run_date").count().collect()}
    day = max(per_day)
    plan = jobs.select_daily_top_posts(
        raw_zone_rows(ps, lf).where(F.col("run_date").isin([day])), requests)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "In(run_date" in plan or "EqualTo(run_date" in plan
    again = jobs.ingest_daily_top_posts(spark, raw_zone_rows(ps, lf), requests, out, run_dates=[day])
    after = {r.run_date: r["count"] for r in again.groupBy("run_date").count().collect()}
    assert after == per_day


def test_merge_recovers_from_a_version_written_without_log_entry(spark, sf001, scratch):
    ps, lf = load_posts(spark, sf001)
    cut = lf.select(F.unix_seconds("landed_at").alias("s")).approxQuantile("s", [0.5], 0.0)[0]
    table = f"{scratch}/current"
    assert jobs.merge_batch(spark, table, ps, _dated_landings(lf, None, cut)) == 0
    # A run that died after writing its version folder but before logging it.
    jobs.read_current_posts(spark, table).limit(5).write.parquet(f"{table}/version=1")
    assert jobs.current_version(spark, table) == 0
    assert jobs.merge_batch(spark, table, ps, _dated_landings(lf, cut, None)) == 1
    assert_same_rows(jobs.read_current_posts(spark, table), duck(sf001),
                     posts.MERGE_SNAPSHOTS_INTO_CURRENT_POSTS_SQL)

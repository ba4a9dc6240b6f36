"""Queries whose answer is approximate or open: checked against exact or
brute-force computations on the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck
from tidemark.plans import customers, devices, posts


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def path(request, data_root):
    return os.path.join(data_root, request.param)


def test_approx_distinct_authors_within_five_percent(spark, path):
    got = {r.community: r.approx_authors
           for r in posts.approx_distinct_authors_per_community(spark, path).collect()}
    exact = dict(duck(path).execute(
        "SELECT community, count(DISTINCT author) FROM post_snapshots GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for community, n in exact.items():
        assert abs(got[community] - n) <= 0.05 * n, (community, got[community], n)


def test_approx_quantiles_within_one_percent_of_rank(spark, path):
    got = posts.approx_score_quantiles_by_content_type(spark, path).collect()
    con = duck(path)
    rows = con.execute(posts.ENRICHED_ROWS_SQL + "SELECT content_type, score FROM enriched WHERE score IS NOT NULL").fetchall()
    by_type: dict[str, list[int]] = {}
    for ctype, score in rows:
        by_type.setdefault(ctype, []).append(score)
    assert {r.content_type for r in got} == set(by_type)
    for r in got:
        values = sorted(by_type[r.content_type])
        n = len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (r.content_type, q, v)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_dedup_by_city_keeps_one_whole_row_per_city(spark, path):
    out = customers.dedup_customers_by_city(spark, path)
    src = spark.read.parquet(f"{path}/customer_records.parquet")
    assert out.count() == src.select("city").distinct().count()
    kept = out.collect()
    assert len({r.city for r in kept}) == len(kept)
    source_rows = set(src.collect())
    assert all(r in source_rows for r in kept)


def test_remote_listing_matches_brute_force(spark, path):
    got = {(r.community, r.time_filter, r.run_date, r.position): r.id
           for r in posts.remote_top_listing(spark, path).collect()}
    con = duck(path)
    zone = con.execute("WITH " + posts._ZONE + " SELECT community, time_filter, run_date, id, score, "
                       "fetched_at, file_id FROM zone").fetchall()
    newest: dict = {}
    for community, tf, run_date, pid, score, fetched, file_id in zone:
        key = (community, tf, run_date, pid)
        if key not in newest or (fetched, file_id) > newest[key][1:]:
            newest[key] = (score, fetched, file_id)
    groups: dict = {}
    for (community, tf, run_date, pid), (score, _f, _i) in newest.items():
        groups.setdefault((community, tf, run_date), []).append((score, pid))
    want = {}
    for key, members in groups.items():
        members.sort(key=lambda m: (m[0] is None, -(m[0] or 0), m[1]))
        for pos, (_score, pid) in enumerate(members, start=1):
            want[key + (pos,)] = pid
    assert got == want


@pytest.mark.parametrize("period,n", [("year", None), ("week", 3), ("month", 1)])
def test_top_posts_in_period_parameters(spark, path, period, n):
    days = posts.PERIOD_DAYS[period]
    start = dt.datetime(2024, 12, 31, 23, 59, 59) - dt.timedelta(days=days)
    limit = "" if n is None else f"WHERE rn <= {n}"
    sql = posts.TOP_POSTS_IN_PERIOD_SQL.replace(
        "TIMESTAMP '2024-12-30 23:59:59'", f"TIMESTAMP '{start:%Y-%m-%d %H:%M:%S}'").replace(
        "WHERE rn <= 100", limit)
    df = posts.top_posts_in_period(spark, path, period=period, n=n)
    assert_same_rows(df, duck(path), sql)


def test_city_index_parameters(spark, path):
    assert customers.customers_in_city_with_index(spark, path, index="x1").count() == 0
    row = spark.read.parquet(f"{path}/customer_records.parquet").where("city IS NOT NULL").first()
    hit = customers.customers_in_city_with_index(spark, path, city=row.city, index=str(row.customer_index))
    assert [r.customer_index for r in hit.collect()] == [row.customer_index]


def test_range_count_with_inclusive_upper_bound(spark, path):
    lo, hi = "2025-07-01 00:00:00.000", "2025-07-31 12:28:13.266"
    got = devices.device_log_range_count(spark, path, lo, hi).first().n
    local = ("try_strptime(trim(devicetime), ['%Y-%m-%d %H:%M:%S.%g', '%Y-%m-%d %H:%M:%S'])")
    want = duck(path).execute(
        f"SELECT count(*) FROM device_log WHERE {local} >= TIMESTAMP '2025-07-01 00:00:00' "
        f"AND {local} <= TIMESTAMP '2025-07-31 12:28:13.266'").fetchone()[0]
    assert got == want


def test_age_days_with_fixed_reference_date(spark, path):
    as_of = dt.date(2023, 3, 1)
    rows = customers.subscription_age_days(spark, path, as_of=as_of).collect()
    for r in rows:
        assert r.age_days == (None if r.subscription_date is None else (as_of - r.subscription_date).days)


def test_remote_listing_filter_and_positions(spark, path):
    week = posts.remote_top_listing(spark, path, time_filter="week")
    assert {r.time_filter for r in week.select("time_filter").distinct().collect()} <= {"week"}
    per_extract = week.groupBy("community", "time_filter", "run_date").agg(
        F.count(F.lit(1)).alias("n"), F.max("position").alias("last"), F.min("position").alias("first"))
    assert per_extract.where("n <> last OR first <> 1").count() == 0

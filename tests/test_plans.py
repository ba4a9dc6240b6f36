"""Physical plans: pushdown, pruning, no shuffle or Python in enrichment,
no single-partition exchange of the input when ranking; and row order of
the queries whose order is part of the result."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tidemark.operators.cleaning import clean_posts
from tidemark.operators.enrichment import enrich_posts
from tidemark.plans import customers, devices, posts


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_device_lookup_pushes_the_filter(spark, sf001):
    plan = _plan(devices.device_events_for_device(spark, sf001))
    assert "PushedFilters: [IsNotNull(registration_id), EqualTo(registration_id,KQZVD40517)]" in plan


def test_reports_read_only_needed_columns(spark, sf001):
    plan = _plan(posts.report_content_performance(spark, sf001))
    assert "ReadSchema: struct<score:double,num_comments:double,url:string,file_id:bigint>" in plan
    assert "StringEndsWith(path,.csv)" in plan


def test_current_post_queries_read_only_needed_columns(spark, sf001):
    for df in (posts.top_k_posts_by_score(spark, sf001), posts.author_post_ids(spark, sf001)):
        assert "url:string" not in _plan(df)
    ps, lf = posts.load_posts(spark, sf001)
    assert "title:string" not in _plan(posts.current_posts(ps, lf, ("id", "score")))
    merged = _plan(posts.current_posts(ps, lf))
    assert merged.count("Exchange hashpartitioning(id") == 1 and "hashpartitioning(id#" in merged


def test_long_id_lists_come_in_parts_of_bounded_length(spark, sf001):
    lists, sizes = {}, {}
    for r in posts.author_post_id_parts(spark, sf001, part_posts=7).orderBy("author", "part").collect():
        lists.setdefault(r.author, []).extend(r.post_ids)
        sizes.setdefault(r.author, []).append(r.n_posts)
    assert lists == {r.author: r.post_ids for r in posts.author_post_ids(spark, sf001).collect()}
    assert max(map(len, sizes.values())) > 1
    assert all(0 < own[-1] <= 7 and set(own[:-1]) <= {7} for own in sizes.values())


def test_enrichment_is_one_narrow_projection(spark, sf001):
    raw = spark.read.parquet(os.path.join(sf001, "post_snapshots.parquet"))
    enriched = enrich_posts(clean_posts(raw, edited_policy="null"))
    plan = _plan(enriched)
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_rank_has_no_single_partition_exchange_of_rows(spark, sf001):
    plan = _plan(posts.rank_posts_by_score(spark, sf001))
    # The only single-partition exchange is under the per-bucket offsets
    # (one row per bucket), never above the row-level join.
    top = plan.split("BroadcastExchange")[0]
    assert "SinglePartition" not in top


def test_sorted_outputs_are_in_order(spark, sf001):
    cities = [r.city for r in customers.customers_sorted_by_city(spark, sf001).collect()]
    non_null = [c for c in cities if c is not None]
    assert non_null == sorted(non_null, reverse=True)
    assert all(c is None for c in cities[len(non_null):])
    scores = [r.score for r in posts.report_viral_posts(spark, sf001).collect()]
    assert scores == sorted(scores, reverse=True) and all(s > 1000 for s in scores)
    hours = [r.avg_score for r in posts.report_best_hour(spark, sf001).collect()]
    assert [h for h in hours if h is not None] == sorted([h for h in hours if h is not None], reverse=True)
    months = [(r.post_year, r.post_month) for r in posts.report_monthly_trend(spark, sf001).collect()]
    keyed = [(-1, -1) if y is None else (y, m) for y, m in months]
    assert keyed == sorted(keyed)
    top = posts.top_k_posts_by_score(spark, sf001).collect()
    assert [(-r.score, r.id) for r in top] == sorted((-r.score, r.id) for r in top)


def test_group_limit_is_pushed_below_the_shuffle(spark, sf001):
    plan = _plan(posts.top_posts_in_period(spark, sf001, period="year", n=5))
    assert "WindowGroupLimit" in plan


def test_describe_matches_builtin(spark, sf001):
    mine = {r.summary: (r.score, r.num_comments) for r in posts.describe_post_numbers(spark, sf001).collect()}
    clean = posts.clean_raw_posts(spark, sf001).select("score", "num_comments")
    builtin = {r.summary: (float(r.score), float(r.num_comments)) for r in clean.describe().collect()}
    for key, (a, b) in builtin.items():
        assert abs(mine[key][0] - a) <= 1e-9 * max(1, abs(a)) and abs(mine[key][1] - b) <= 1e-9 * max(1, abs(b))
    assert posts.describe_post_numbers(spark, sf001).where(F.col("summary") == "count").count() == 1

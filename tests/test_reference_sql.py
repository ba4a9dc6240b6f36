"""Each query equals its DuckDB reference SQL on the sf0.01 tables and on
the odd tables (nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import os

import pytest

from tests.conftest import assert_same_rows, duck
from tidemark.plans import customers, devices, posts, storage

CASES = [
    (customers, n) for n in (
        "customer_contact_columns", "customer_full_name", "drop_customer_city",
        "customer_index_as_text", "customers_in_city_with_index", "customers_without_nulls",
        "customers_fill_unknown", "customers_sorted_by_city", "customer_last_name_upper",
        "customer_city_initcap", "company_first_word", "company_name_parts",
        "customers_with_company_word", "subscription_age_days", "subscription_week_window",
        "subscription_date_us_format", "customer_dedup_by_identity", "customer_country_counts")
] + [
    (devices, n) for n in (
        "device_events_for_device", "device_events_with_view", "drop_empty_device_events",
        "device_log_range_count", "unified_device_timeline", "device_clock_drift",
        "device_daily_event_counts", "dedup_device_events", "device_event_type_pivot",
        "device_most_common_package", "device_log_error_rate", "device_sessions",
        "errors_with_last_app_event", "app_usage_time_by_day", "release_health_by_version")
] + [
    (posts, n) for n in (
        "clean_raw_posts", "append_manual_posts", "clean_then_dedupe_posts",
        "describe_post_numbers", "community_numeric_averages", "posts_join_requests",
        "requests_left_join_post_counts", "late_post_arrivals", "title_length_band_row_function",
        "engagement_rate_vectorized", "score_centered_by_community",
        "merge_snapshots_into_current_posts", "author_activity_summary", "author_churn_by_month",
        "author_post_ids", "author_post_id_parts",
        "rank_posts_by_score", "dense_rank_posts_by_score", "top_k_posts_by_score",
        "top_posts_in_period", "post_score_growth", "report_viral_posts",
        "report_best_hour", "report_content_performance", "report_monthly_trend",
        "hourly_posting_heatmap", "community_content_score_pivot", "raw_zone_file_audit",
        "superseded_landings", "missing_daily_extracts", "landing_latency_by_community",
        "score_velocity_by_day", "related_communities_by_authors", "title_word_trend_by_month",
        "engagement_cube")
] + [
    (storage, n) for n in (
        "posts_quality_report", "build_post_version_history", "compact_raw_zone", "purge_withdrawn_posts",
        "load_device_log_table")
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, data_root):
    path = os.path.join(data_root, request.param)
    return path, duck(path)


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_matches_reference_sql(spark, dataset, module, name):
    path, con = dataset
    df = getattr(module, name)(spark, path)
    assert_same_rows(df, con, getattr(module, name.upper() + "_SQL"))

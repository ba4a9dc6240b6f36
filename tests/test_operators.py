"""Boundary cases of the cleaning, enrichment and helper rules, on small
rows built here (including NULLs and exact thresholds)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.functions.times import epoch_seconds_to_utc, parse_bound, parse_local_time, within_local_range
from tidemark.operators.cleaning import clean_posts
from tidemark.operators.enrichment import enrich_posts

RAW_DDL = ("id string, title string, score double, num_comments double, author string, "
           "created_utc double, url string, over_18 boolean, edited string, spoiler boolean, "
           "stickied boolean")


def raw_rows(spark, rows):
    base = dict(id="p", title="t", score=1.0, num_comments=1.0, author="a", created_utc=0.0,
                url="u", over_18=False, edited="False", spoiler=False, stickied=False)
    cols = [c.split(" ")[0] for c in RAW_DDL.split(", ")]
    data = [tuple({**base, **r}[c] for c in cols) for r in rows]
    return spark.createDataFrame(data, RAW_DDL)


SCORE_CASES = [
    # score, comments, popularity, rate, highly_commented, controversial, viral
    (1001, 0, "viral", 0.0, False, False, True),
    (1000, 51, "viral", 0.051, True, False, False),
    (999, 50, "popular", 0.0501, False, False, False),
    (800, 57, "popular", 0.0713, True, False, False),
    (100, 51, "popular", 0.51, True, False, False),
    (99, 51, "normal", 0.5152, True, True, False),
    (10, 50, "normal", 5.0, False, False, False),
    (9, 3, "low_engagement", 0.3333, False, False, False),
    (0, 4, "low_engagement", 0.0, False, False, False),
    (-5, 60, "low_engagement", 0.0, True, True, False),
    (None, 60, "low_engagement", 0.0, True, None, None),
    (None, 2, "low_engagement", 0.0, False, False, None),
    (200, None, "popular", None, None, False, False),
]


def test_score_and_comment_rules(spark):
    rows = [dict(id=str(i), score=None if s is None else float(s),
                 num_comments=None if c is None else float(c))
            for i, (s, c, *_rest) in enumerate(SCORE_CASES)]
    out = enrich_posts(clean_posts(raw_rows(spark, rows))).orderBy(F.col("id").cast("int")).collect()
    for row, (_s, _c, pop, rate, hc, contro, viral) in zip(out, SCORE_CASES):
        assert row.popularity_category == pop
        assert row.engagement_rate == rate
        assert (row.is_highly_commented, row.is_controversial, row.is_viral) == (hc, contro, viral)


def test_date_parts_weekday_and_hour(spark):
    saturday = dt.datetime(2024, 1, 6, 23, 59, 59, tzinfo=dt.timezone.utc).timestamp()
    rows = [dict(id="1", created_utc=saturday), dict(id="2", created_utc=saturday + 1)]
    out = enrich_posts(clean_posts(raw_rows(spark, rows))).orderBy("id").collect()
    assert (out[0].post_day_of_week, out[0].post_hour, out[0].post_day) == (7, 23, 6)
    assert (out[1].post_day_of_week, out[1].post_hour, out[1].post_day) == (1, 0, 7)
    assert out[1].created_utc == dt.datetime(2024, 1, 7, 0, 0, 0)


@pytest.mark.parametrize("url,expected", [
    ("https://www.reddit.com/r/x/imgur_is_down", "image"),
    ("https://youtu.be/a", "external_link"),
    ("https://IMGUR.com/a", "external_link"),
    (None, "external_link"),
    ("https://v.redd.it/abc", "video"),
    ("https://www.reddit.com/r/data/comments/1", "text_post"),
])
def test_content_type(spark, url, expected):
    out = enrich_posts(clean_posts(raw_rows(spark, [dict(url=url)]))).first()
    assert out.content_type == expected


def test_author_status_and_missing_author(spark):
    authors = ["[deleted]", "automoderator", "None", None, "AutoModerator", "[removed]"]
    rows = [dict(id=str(i), author=a) for i, a in enumerate(authors)]
    out = enrich_posts(clean_posts(raw_rows(spark, rows))).orderBy("id").collect()
    assert [r.author_status for r in out] == ["system", "active", "active", "active", "system", "system"]
    assert out[3].author == "None"


def test_title_length_bands(spark):
    titles = ["", "x" * 49, "x" * 50, "x" * 99, "x" * 100, None, "é" * 49 + "😀"]
    rows = [dict(id=str(i), title=t) for i, t in enumerate(titles)]
    out = enrich_posts(clean_posts(raw_rows(spark, rows))).orderBy(F.col("id").cast("int")).collect()
    assert [r.title_length_category for r in out] == ["short", "short", "medium", "medium", "long",
                                                      "short", "medium"]
    assert out[5].title == "None" and out[5].title_length == 4
    assert out[6].title_length == 50


def test_strict_flag_and_integer_truncation(spark):
    rows = [dict(id="1", over_18=True, score=2.7), dict(id="2", over_18=False, score=-2.7),
            dict(id="3", over_18=None, score=None)]
    out = clean_posts(raw_rows(spark, rows)).orderBy("id").collect()
    assert [r.over_18 for r in out] == [True, False, False]
    assert [r.score for r in out] == [2, -2, None]


@pytest.mark.parametrize("values,expected", [
    (["false", "False", "true", "1703001234.0", None], [False, False, True, False, False]),
    (["True", "true", "false", "1703001234.0"], [True, True, False, True]),
    (["1703001234.0", "1703001234.0", "false"], [True, True, False]),
    (["true", "false", "1703001234.0"], [True, False, False]),
    ([None, None], [False, False]),
    (["TRUE", "1.0", "1.0"], [True, True, True]),
])
def test_edited_mode_imputation(spark, values, expected):
    rows = [dict(id=f"{i:02d}", edited=v) for i, v in enumerate(values)]
    out = clean_posts(raw_rows(spark, rows)).orderBy("id").collect()
    assert [r.edited for r in out] == expected


def test_edited_null_policy(spark):
    rows = [dict(id="1", edited="TRUE"), dict(id="2", edited="1703001234.0"), dict(id="3", edited=None)]
    out = clean_posts(raw_rows(spark, rows), edited_policy="null").orderBy("id").collect()
    assert [r.edited for r in out] == [True, None, None]


def test_hour_24_upper_bound(spark):
    lo, hi = "2025-12-29 17:49:03.000", "2025-12-29 24:00:00.000"
    assert parse_bound(hi) == (dt.datetime(2025, 12, 30), False)
    texts = ["2025-12-29 17:49:03.000", "2025-12-29 23:59:59.999", "2025-12-30 00:00:00.000",
             "2025-12-29 17:49:02.999", " 2025-12-29 20:00:00 ", "29/12/2025 20:00:00", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    flags = df.select(within_local_range(parse_local_time(F.col("t")), lo, hi).alias("k")).collect()
    assert [r.k for r in flags] == [True, True, False, False, True, None, None]


def test_epoch_conversion_is_zone_independent(spark):
    df = spark.createDataFrame([(1709636400.0,)], "x double")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = df.select(epoch_seconds_to_utc(F.col("x")).alias("t")).first().t
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == dt.datetime(2024, 3, 5, 11, 0, 0)


def test_quality_rules_on_empty_and_incomplete_tables(spark, scratch):
    from tidemark.operators.quality import evaluate_rules, observe_rules, report_from_observation
    empty = enrich_posts(clean_posts(raw_rows(spark, [dict()]).limit(0), edited_policy="null"))
    report = {(r.rule, r.column_name): (r.observed, r.passed) for r in evaluate_rules(empty).collect()}
    assert report[("RowCount", None)] == (0.0, False)
    assert report[("ColumnCount", None)] == (28.0, True)
    assert all(report[("IsComplete", c)] == (1.0, True) for c in ("id", "title", "author", "created_utc"))
    observed, obs = observe_rules(empty)
    observed.write.parquet(f"{scratch}/empty")
    written = {(r.rule, r.column_name): (r.observed, r.passed)
               for r in report_from_observation(spark, obs, len(empty.columns)).collect()}
    assert written == report
    rows = enrich_posts(clean_posts(raw_rows(spark, [dict(id=None), dict(id="b")])))
    half = {(r.rule, r.column_name): (r.observed, r.passed) for r in evaluate_rules(rows).collect()}
    assert half[("IsComplete", "id")] == (0.5, False)
    assert half[("IsComplete", "author")] == (1.0, True)


def test_text_helpers_treat_separators_literally(spark):
    from tidemark.functions.text import has_word, nth_part, split_keep_empty
    df = spark.createDataFrame([("a.b..c", "x|y"), (" lead", "Group, Inc"), (None, None)], "s string, t string")
    out = df.select(split_keep_empty(F.col("s"), ".").alias("parts"), nth_part(F.col("s"), " ", 0).alias("first"),
                    split_keep_empty(F.col("t"), "|").alias("bars"), has_word(F.col("t"), "Group").alias("w"))
    rows = out.collect()
    assert rows[0].parts == ["a", "b", "", "c"] and rows[0].bars == ["x", "y"]
    assert rows[1].first == "" and rows[1].w is False
    assert rows[2].parts is None and rows[2].w is None


def test_index_text_is_read_as_a_number(spark, sf001):
    from tidemark.plans import customers

    rows = [customers.customers_in_city_with_index(spark, sf001, index=i).collect() for i in ("1", "1.0", "1.5", "x")]
    assert rows[0] == rows[1] and rows[2] == rows[3] == []

"""Post enrichment: 17 derived columns computed in one projection.

All rules are column expressions, so enrichment is a single narrow
``Project`` inside whole-stage codegen: no shuffle and no Python.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.rules import band_at_least, band_below, guarded_rounded_ratio, substring_rules
from tidemark.schemas import ENRICHED_COLUMNS

# Popularity by score: at least 1000 viral, 100 popular, 10 normal, else low_engagement.
POPULARITY_BANDS = ((1000, "viral"), (100, "popular"), (10, "normal"))
POPULARITY_DEFAULT = "low_engagement"

# Content type by case-sensitive URL substrings, first match wins, else external_link.
CONTENT_TYPE_RULES = (
    (("i.redd.it", "imgur"), "image"),
    (("v.redd.it", "youtube"), "video"),
    (("reddit.com/r/",), "text_post"),
)
CONTENT_TYPE_DEFAULT = "external_link"

# Authors that are accounts of the service itself.
SYSTEM_AUTHORS = ("[deleted]", "[removed]", "AutoModerator")

# Title length bands: under 50 short, under 100 medium, else long.
TITLE_LENGTH_BANDS = ((50, "short"), (100, "medium"))
TITLE_LENGTH_DEFAULT = "long"

# Flag thresholds: comments above 50; controversial below score 100; viral above score 1000.
HIGHLY_COMMENTED_ABOVE = 50
CONTROVERSIAL_SCORE_BELOW = 100
VIRAL_SCORE_ABOVE = 1000

# Rounding of the comments-per-vote rate.
ENGAGEMENT_DECIMALS = 4

DEFAULT_SOURCE_TAG = "community_api"


def popularity_category(score):
    return band_at_least(score, POPULARITY_BANDS, POPULARITY_DEFAULT)


def content_type(url):
    return substring_rules(url, CONTENT_TYPE_RULES, CONTENT_TYPE_DEFAULT)


def title_length_category(length):
    return band_below(length, TITLE_LENGTH_BANDS, TITLE_LENGTH_DEFAULT)


def engagement_rate(num_comments, score):
    return guarded_rounded_ratio(num_comments, score, ENGAGEMENT_DECIMALS, 0.0)


def author_status(author):
    return F.when(author.isin(*SYSTEM_AUTHORS), "system").otherwise("active")


def enrich_posts(clean: DataFrame, processed_at: dt.datetime | None = None,
                 source_tag: str = DEFAULT_SOURCE_TAG, keep: Sequence[str] = ()) -> DataFrame:
    """Clean posts to the 28 enriched columns (plus ``keep`` columns at the end).

    ``processed_at`` fixes the processing time; by default it is the query's
    ``current_timestamp()``, one value per run.
    """
    score, comments = F.col("score"), F.col("num_comments")
    created = F.col("created_utc")
    title_len = F.length(F.col("title"))
    processed = (F.current_timestamp() if processed_at is None
                 else F.lit(processed_at).cast("timestamp"))
    derived = {
        "title_length": title_len,
        "title_length_category": title_length_category(title_len),
        "author_status": author_status(F.col("author")),
        "post_date": F.to_date(created),
        "post_year": F.year(created),
        "post_month": F.month(created),
        "post_day": F.dayofmonth(created),
        "post_hour": F.hour(created),
        "post_day_of_week": F.dayofweek(created),
        "content_type": content_type(F.col("url")),
        "popularity_category": popularity_category(score),
        "engagement_rate": engagement_rate(comments, score),
        "is_highly_commented": comments > HIGHLY_COMMENTED_ABOVE,
        "is_controversial": (score < CONTROVERSIAL_SCORE_BELOW) & (comments > HIGHLY_COMMENTED_ABOVE),
        "is_viral": score > VIRAL_SCORE_ABOVE,
        "processed_timestamp": processed,
        "data_source": F.lit(source_tag),
    }
    cols = [derived[c].alias(c) if c in derived else F.col(c) for c in ENRICHED_COLUMNS]
    return clean.select(*cols, *[F.col(k) for k in keep])

"""Property tests: cleaning and enrichment of random raw rows equal a plain
Python model of the rules; repartitioning the input changes nothing."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.operators.cleaning import clean_posts
from tidemark.operators.enrichment import enrich_posts
from tidemark.plans import posts

RAW_DDL = ("id string, title string, score double, num_comments double, author string, "
           "created_utc double, url string, over_18 boolean, edited string, spoiler boolean, "
           "stickied boolean")

edited_values = st.one_of(st.none(), st.sampled_from(["True", "False", "true", "FALSE", "None", ""]),
                          st.integers(1_600_000_000, 1_700_000_000).map(lambda x: f"{x}.0"))
rows = st.lists(st.tuples(
    st.one_of(st.none(), st.text(max_size=120)),
    st.one_of(st.none(), st.integers(-50, 3000).map(float), st.floats(-10, 2000, allow_nan=False)),
    st.one_of(st.none(), st.integers(0, 200).map(float)),
    st.one_of(st.none(), st.sampled_from(["[deleted]", "AutoModerator", "automoderator", "None", "u1"])),
    st.one_of(st.none(), st.integers(1_600_000_000, 1_750_000_000).map(float)),
    st.one_of(st.none(), st.sampled_from(["https://i.redd.it/a", "https://youtube.com/b", "https://x.org/imgur",
                                          "https://www.reddit.com/r/a/", "https://v.redd.it/c", "https://a.b/"])),
    st.one_of(st.none(), st.booleans()),
    edited_values,
), min_size=1, max_size=25)


def _number(text):
    if text is None:
        return None
    low = text.lower()
    if low in ("true", "false"):
        return 1.0 if low == "true" else 0.0
    try:
        return float(text)
    except ValueError:
        return None


def model(raw):
    values = [v for v in (_number(r[7]) for r in raw) if v is not None]
    counts = Counter(values)
    mode = min(counts, key=lambda v: (-counts[v], v)) if counts else None
    out = []
    for title, score, comments, author, created, url, over_18, edited in raw:
        s = None if score is None else int(score)
        c = None if comments is None else int(comments)
        t = "None" if title is None else title
        low = None if edited is None else edited.lower()
        e = (low == "true") if low in ("true", "false") else (mode is not None and mode != 0)
        if s is not None and s > 0:
            rate = None if c is None else float((Decimal(c) / Decimal(s)).quantize(
                Decimal("0.0001"), rounding=ROUND_HALF_UP))
        else:
            rate = 0.0
        pop = ("low_engagement" if s is None else "viral" if s >= 1000 else "popular" if s >= 100
               else "normal" if s >= 10 else "low_engagement")
        if url is None:
            ctype = "external_link"
        elif "i.redd.it" in url or "imgur" in url:
            ctype = "image"
        elif "v.redd.it" in url or "youtube" in url:
            ctype = "video"
        elif "reddit.com/r/" in url:
            ctype = "text_post"
        else:
            ctype = "external_link"
        n = len(t)
        band = "short" if n < 50 else "medium" if n < 100 else "long"
        when = None if created is None else dt.datetime(1970, 1, 1) + dt.timedelta(seconds=created)
        status = "system" if author in ("[deleted]", "[removed]", "AutoModerator") else "active"
        out.append((t, s, c, "None" if author is None else author, when, ctype, over_18 is True, e,
                    rate, pop, n, band, status,
                    None if when is None else (when.isoweekday() % 7) + 1,
                    None if when is None else when.hour))
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(raw=rows)
def test_clean_and_enrich_match_model(spark, raw):
    data = [(f"p{i}", *r[:5], r[5], r[6], r[7], False, False) for i, r in enumerate(raw)]
    data = [(d[0], d[1], d[2], d[3], d[4], d[5], d[6], d[7], d[8], d[9], d[10]) for d in data]
    df = spark.createDataFrame(data, RAW_DDL)
    got = enrich_posts(clean_posts(df)).select(
        "title", "score", "num_comments", "author", "created_utc", "content_type", "over_18", "edited",
        "engagement_rate", "popularity_category", "title_length", "title_length_category",
        "author_status", "post_day_of_week", "post_hour").collect()
    assert Counter(tuple(r) for r in got) == Counter(model(raw))


def test_repartitioning_changes_nothing(spark, sf001):
    ps, lf = posts.load_posts(spark, sf001)
    base = posts.current_posts(ps, lf)
    shuffled = posts.current_posts(ps.repartition(13), lf.repartition(3))
    assert base.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(base).count() == 0

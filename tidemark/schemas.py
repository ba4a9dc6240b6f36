"""Column lists and declared schemas of the raw, clean and enriched tables."""

from __future__ import annotations

# The eleven fields an extract keeps from each post, in landing order.
POST_FIELDS = ("id", "title", "score", "num_comments", "author", "created_utc",
               "url", "over_18", "edited", "spoiler", "stickied")

# Extract metadata carried beside the post fields.
EXTRACT_FIELDS = ("community", "time_filter", "run_date", "file_id")

RAW_POST_DDL = (
    "id string, title string, score double, num_comments double, author string, "
    "created_utc double, url string, over_18 boolean, edited string, spoiler boolean, "
    "stickied boolean, community string, time_filter string, run_date date, "
    "file_id bigint, fetched_at timestamp")

CLEAN_POST_DDL = (
    "id string, title string, score bigint, num_comments bigint, author string, "
    "created_utc timestamp_ntz, url string, over_18 boolean, edited boolean, "
    "spoiler boolean, stickied boolean")

CLEAN_POST_COLUMNS = POST_FIELDS + EXTRACT_FIELDS

CLEAN_POST_ROW_DDL = (CLEAN_POST_DDL + ", community string, time_filter string, "
                      "run_date date, file_id bigint")

# The enriched table, in output order.
ENRICHED_COLUMNS = (
    "id", "title", "title_length", "title_length_category", "score", "num_comments",
    "author", "author_status", "created_utc", "post_date", "post_year", "post_month",
    "post_day", "post_hour", "post_day_of_week", "url", "content_type", "over_18",
    "edited", "spoiler", "stickied", "popularity_category", "engagement_rate",
    "is_highly_commented", "is_controversial", "is_viral", "processed_timestamp",
    "data_source")

PARTITION_COLUMNS = ("post_year", "post_month")

CUSTOMER_COLUMNS = (
    "customer_index", "customer_id", "first_name", "last_name", "company", "city",
    "country", "phone_1", "phone_2", "email", "subscription_date", "website")

DEVICE_EVENT_DDL = (
    "registration_id string, event_class string, event_type string, event_time bigint, "
    "device_time string, event_text string, source_text string, content_desc string, "
    "view_id string, node_index string, package_name string, timestamp bigint, "
    "app_version string, app_version_name string")

DEVICE_EVENT_COLUMNS = tuple(part.strip().split(" ")[0] for part in DEVICE_EVENT_DDL.split(","))

DEVICE_LOG_DDL = ("registration_id string, devicetime string, component string, "
                  "level string, message string, duration_ms bigint")

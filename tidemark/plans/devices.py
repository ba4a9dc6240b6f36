"""Queries over the device logs (``device_events`` and ``device_log``).

Phones upload events out of order, late and sometimes twice.  Times come
as epoch milliseconds (UTC) and as local text 5 h 30 min ahead of UTC.
Each function takes ``(spark, data_dir, ...)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.times import (DAY_FIRST_FORMAT, epoch_millis_to_utc, parse_local_time,
                                      shift, within_local_range)
from tidemark.operators.relational import count_matching, distinct_with_copies, mode_per_key, sessionize
from tidemark.operators.timelines import last_event_before, with_next_time
from tidemark.schemas import DEVICE_EVENT_DDL
from tidemark.session import use_utc
from tidemark.sources.files import read_csv
from tidemark.sources.tables import read_table

# Offset of the phones' local clock from UTC.
LOCAL_OFFSET_HOURS, LOCAL_OFFSET_MINUTES = 5, 30

# User-interface payload columns of an event.
PAYLOAD_COLUMNS = ("event_class", "event_type", "event_text", "source_text", "content_desc",
                   "view_id", "node_index")

# Event types counted per device, as (output column, event_type).
EVENT_TYPE_COLUMNS = (
    ("notification", "TYPE_NOTIFICATION_STATE_CHANGED"),
    ("clicked", "TYPE_VIEW_CLICKED"),
    ("window", "TYPE_WINDOW_STATE_CHANGED"),
    ("text_changed", "TYPE_VIEW_TEXT_CHANGED"),
    ("scrolled", "TYPE_VIEW_SCROLLED"),
    ("focused", "TYPE_VIEW_FOCUSED"),
)


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "device_events")


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "device_log")


def device_log_time(devicetime: Column) -> Column:
    """UTC wall-clock time of a log line's local time text, which is written year
    first, with or without milliseconds, or day first; NULL if it can't be read."""
    local = F.coalesce(parse_local_time(devicetime), parse_local_time(devicetime, DAY_FIRST_FORMAT))
    return shift(local, hours=-LOCAL_OFFSET_HOURS, minutes=-LOCAL_OFFSET_MINUTES)


def device_events_for_device(spark: SparkSession, data_dir: str,
                             registration_id: str = "KQZVD40517") -> DataFrame:
    """All events of one device, through a named view and parameterized SQL."""
    events(spark, data_dir).createOrReplaceTempView("device_events")
    return spark.sql("SELECT * FROM device_events WHERE registration_id = :rid",
                     args={"rid": registration_id})


def device_events_with_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events naming both the view and its node position (empty text counts)."""
    return events(spark, data_dir).na.drop(how="any", subset=["view_id", "node_index"])


def drop_empty_device_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop events whose whole payload is NULL."""
    e = events(spark, data_dir)
    return e.na.drop(how="all", subset=list(PAYLOAD_COLUMNS))


def device_log_range_count(spark: SparkSession, data_dir: str,
                           lower: str = "2025-12-29 17:49:03.000",
                           upper: str = "2025-12-29 24:00:00.000") -> DataFrame:
    """Log lines whose local device time lies in [lower, upper] (hour 24 is
    the next midnight, exclusive)."""
    lines = log_lines(spark, data_dir).select(parse_local_time(F.col("devicetime")).alias("t"))
    return lines.where(within_local_range(F.col("t"), lower, upper)).agg(F.count(F.lit(1)).alias("n"))


def unified_device_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both logs in one UTC timeline (union by position, repeats kept)."""
    from_events = events(spark, data_dir).select(
        "registration_id", epoch_millis_to_utc(F.col("timestamp")).alias("event_at"),
        F.lit("events").alias("origin"), F.col("event_type").alias("detail"))
    local = parse_local_time(F.col("devicetime"))
    from_log = log_lines(spark, data_dir).select(
        "registration_id",
        shift(local, hours=-LOCAL_OFFSET_HOURS, minutes=-LOCAL_OFFSET_MINUTES).alias("event_at"),
        F.lit("log").alias("origin"), F.col("message").alias("detail"))
    return from_events.union(from_log)


def device_clock_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device: unreadable local times and local times off the epoch clock."""
    e = events(spark, data_dir)
    expected = shift(epoch_millis_to_utc(F.floor(F.col("timestamp") / 1000) * 1000),
                     hours=LOCAL_OFFSET_HOURS, minutes=LOCAL_OFFSET_MINUTES)
    local = parse_local_time(F.col("device_time"), DAY_FIRST_FORMAT, trim=False)
    drift = F.abs(F.unix_micros(local.cast("timestamp")) - F.unix_micros(expected.cast("timestamp"))) / 1_000_000
    rows = e.select("registration_id", local.alias("local"), drift.alias("drift"))
    readable = F.col("local").isNotNull()
    drifted = readable & (F.col("drift") != 0)
    return rows.groupBy("registration_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(~readable).alias("unreadable"),
        F.count_if(drifted).alias("drifted"),
        F.max(F.when(drifted, F.col("drift"))).cast("bigint").alias("max_drift_seconds"))


def device_daily_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct events per device and UTC day, with first and last event time."""
    e = events(spark, data_dir).dropDuplicates()
    at = epoch_millis_to_utc(F.col("timestamp"))
    return (e.select("registration_id", at.alias("at"))
            .groupBy("registration_id", F.to_date("at").alias("event_date"))
            .agg(F.count(F.lit(1)).alias("events"), F.min("at").alias("first_event_at"),
                 F.max("at").alias("last_event_at")))


def dedup_device_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct event row with its number of copies."""
    return distinct_with_copies(events(spark, data_dir), "copies")


def device_event_type_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device, a count column per event type (NULL when none)."""
    e = events(spark, data_dir)
    cases = [(name, F.col("event_type") == F.lit(kind)) for name, kind in EVENT_TYPE_COLUMNS]
    cases.append(("no_type", F.col("event_type").isNull()))
    return count_matching(e, ["registration_id"], cases)


def device_most_common_package(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device, its most frequent package (ties: smallest name) and count."""
    return mode_per_key(events(spark, data_dir), ["registration_id"], "package_name")


def device_log_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of ERROR lines per component and month of local device time."""
    lines = log_lines(spark, data_dir)
    month = F.trunc(F.to_date(parse_local_time(F.col("devicetime"))), "month")
    return (lines.groupBy("component", month.alias("month"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.col("level") == "ERROR").alias("errors"))
            .withColumn("error_rate", F.col("errors") / F.col("lines")))


def scan_device_event_csv(spark: SparkSession, path: str) -> DataFrame:
    """The device event log from quoted CSV with the declared 14-column
    schema; a quoted empty field reads as '' and only an empty field as NULL."""
    return read_csv(spark, path, DEVICE_EVENT_DDL, keep_empty_text=True)



def device_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Usage sessions per device: distinct events whose UTC times follow each
    other by less than ``gap_minutes`` form one session.  One row per session
    with its first and last event time and its number of events.

    Sessions are numbered with ``sessionize`` (range partitions on device and
    time, stitched at partition boundaries), so a device that sends a large
    share of all events is spread over many tasks; repeated uploads are
    removed first by a partial aggregate.
    """
    e = events(spark, data_dir).dropDuplicates()
    rows = e.select("registration_id", epoch_millis_to_utc(F.col("timestamp")).alias("event_at"))
    numbered = sessionize(rows, "registration_id", "event_at", gap_minutes * 60)
    return numbered.groupBy("registration_id", "session").agg(
        F.min("event_at").alias("session_start"), F.max("event_at").alias("last_event_at"),
        F.count(F.lit(1)).alias("events")).drop("session")


def errors_with_last_app_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every error line with the last event of its device before it, to find the
    app behind the error.

    Of events at the same time the one with the greatest event_time counts, then
    the smallest package and type.  Lines without a readable time or an earlier
    event stay, with NULLs."""
    lines = log_lines(spark, data_dir).where(F.col("level") == "ERROR").select(
        "registration_id", device_log_time(F.col("devicetime")).alias("at"), "component", "message")
    typed = events(spark, data_dir).where(F.col("event_type").isNotNull()).select(
        "registration_id", epoch_millis_to_utc(F.col("timestamp")).alias("at"), "event_time", "package_name", "event_type")
    preferred = [F.col("event_time").asc(), F.col("package_name").desc_nulls_first(), F.col("event_type").desc()]
    found = last_event_before(lines, typed, "registration_id", "at", preferred)
    millis = lambda c: F.unix_millis(F.col(c).cast("timestamp"))
    return found.select("registration_id", F.col("at").alias("logged_at"), "component", "message",
                        F.col("event.at").alias("event_at"), "event.package_name", "event.event_type",
                        (millis("at") - millis("event.at")).alias("gap_ms"))


DAY_MS = 86_400_000


def app_usage_time_by_day(spark: SparkSession, data_dir: str, longest_minutes: int = 30) -> DataFrame:
    """Per device, UTC day and app, how long the app was on screen.

    An app is in use from its window change until the device's next one, for
    ``longest_minutes`` at most; use across midnight counts for both days.  Of
    changes at the same time the smallest package counts."""
    changes = (events(spark, data_dir)
               .where((F.col("event_type") == "TYPE_WINDOW_STATE_CHANGED") & F.col("package_name").isNotNull())
               .groupBy("registration_id", F.col("timestamp").alias("start")).agg(F.min("package_name").alias("package_name")))
    latest = F.col("start") + longest_minutes * 60_000
    used = with_next_time(changes, "registration_id", "start").withColumn("end", F.least(latest, "next_at"))  # skips NULL
    day = lambda ms: F.floor(ms / DAY_MS).cast("int")
    by_day = used.withColumn("day", F.explode(F.sequence(day(F.col("start")), day(F.col("end") - 1))))
    begins = F.col("day").cast("long") * DAY_MS
    return (by_day.groupBy("registration_id", F.date_from_unix_date("day").alias("usage_date"), "package_name")
            .agg(F.sum(F.least(F.col("end"), begins + DAY_MS) - F.greatest(F.col("start"), begins)).alias("used_ms"),
                 F.count_if(F.col("start") >= begins).alias("screen_changes")))


def release_health_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per app version, the share of its device days on which the device logged an error,
    to stop a bad release early.

    A device day is a UTC day on which a device sent events; if it reported two versions
    that day, the day counts for both.  Errors without a readable time count for no day."""
    device_day = ["registration_id", "day"]
    used = (events(spark, data_dir).where(F.col("app_version").isNotNull())
            .select("app_version", "registration_id", F.to_date(epoch_millis_to_utc(F.col("timestamp"))).alias("day")).distinct())
    failing = (log_lines(spark, data_dir).where(F.col("level") == "ERROR")
               .select("registration_id", F.to_date(device_log_time(F.col("devicetime"))).alias("day"))
               .distinct().withColumn("failed", F.lit(1)))
    by_device = used.join(failing, device_day, "left").groupBy("app_version", "registration_id").agg(
        F.min("day").alias("first_day"), F.count("*").alias("device_days"), F.count("failed").alias("failing_days"))
    return (by_device.groupBy("app_version")
            .agg(F.min("first_day").alias("first_day"), F.count("*").alias("devices"),
                 F.sum("device_days").alias("device_days"), F.sum("failing_days").alias("failing_days"))
            .withColumn("failing_share", F.col("failing_days") / F.col("device_days")))


# ----------------------------------------------------------------------
# Reference SQL (DuckDB) for the device queries, over a view per table.

_LOCAL = ("try_strptime(trim(devicetime), ['%Y-%m-%d %H:%M:%S.%g', '%Y-%m-%d %H:%M:%S'])")

DEVICE_EVENTS_FOR_DEVICE_SQL = """
SELECT * FROM device_events WHERE registration_id = 'KQZVD40517'
"""

DEVICE_EVENTS_WITH_VIEW_SQL = """
SELECT * FROM device_events WHERE view_id IS NOT NULL AND node_index IS NOT NULL
"""

DROP_EMPTY_DEVICE_EVENTS_SQL = """
SELECT * FROM device_events
WHERE NOT (event_class IS NULL AND event_type IS NULL AND event_text IS NULL AND source_text IS NULL
           AND content_desc IS NULL AND view_id IS NULL AND node_index IS NULL)
"""

DEVICE_LOG_RANGE_COUNT_SQL = f"""
SELECT count(*) AS n FROM device_log
WHERE {_LOCAL} >= TIMESTAMP '2025-12-29 17:49:03' AND {_LOCAL} < TIMESTAMP '2025-12-30 00:00:00'
"""

UNIFIED_DEVICE_TIMELINE_SQL = f"""
SELECT registration_id, make_timestamp("timestamp" * 1000) AS event_at, 'events' AS origin,
       event_type AS detail
FROM device_events
UNION ALL
SELECT registration_id, {_LOCAL} - INTERVAL '5 hours 30 minutes' AS event_at, 'log' AS origin,
       message AS detail
FROM device_log
"""

DEVICE_CLOCK_DRIFT_SQL = """
WITH e AS (
  SELECT registration_id, try_strptime(device_time, '%d/%m/%Y %H:%M:%S') AS local_at,
         make_timestamp(("timestamp" // 1000) * 1000000) + INTERVAL '5 hours 30 minutes' AS expected
  FROM device_events)
SELECT registration_id, count(*) AS events,
       count(*) FILTER (WHERE local_at IS NULL) AS unreadable,
       count(*) FILTER (WHERE local_at IS NOT NULL AND local_at <> expected) AS drifted,
       CAST(max(abs(epoch(local_at) - epoch(expected)))
            FILTER (WHERE local_at IS NOT NULL AND local_at <> expected) AS BIGINT) AS max_drift_seconds
FROM e GROUP BY registration_id
"""

DEVICE_DAILY_EVENT_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM device_events)
SELECT registration_id, CAST(make_timestamp("timestamp" * 1000) AS DATE) AS event_date,
       count(*) AS events, min(make_timestamp("timestamp" * 1000)) AS first_event_at,
       max(make_timestamp("timestamp" * 1000)) AS last_event_at
FROM d GROUP BY 1, 2
"""

DEDUP_DEVICE_EVENTS_SQL = """
SELECT *, count(*) AS copies FROM device_events GROUP BY ALL
"""

DEVICE_EVENT_TYPE_PIVOT_SQL = """
SELECT registration_id,
  CAST(sum(CASE WHEN event_type = 'TYPE_NOTIFICATION_STATE_CHANGED' THEN 1 END) AS BIGINT) AS notification,
  CAST(sum(CASE WHEN event_type = 'TYPE_VIEW_CLICKED' THEN 1 END) AS BIGINT) AS clicked,
  CAST(sum(CASE WHEN event_type = 'TYPE_WINDOW_STATE_CHANGED' THEN 1 END) AS BIGINT) AS "window",
  CAST(sum(CASE WHEN event_type = 'TYPE_VIEW_TEXT_CHANGED' THEN 1 END) AS BIGINT) AS text_changed,
  CAST(sum(CASE WHEN event_type = 'TYPE_VIEW_SCROLLED' THEN 1 END) AS BIGINT) AS scrolled,
  CAST(sum(CASE WHEN event_type = 'TYPE_VIEW_FOCUSED' THEN 1 END) AS BIGINT) AS focused,
  CAST(sum(CASE WHEN event_type IS NULL THEN 1 END) AS BIGINT) AS no_type
FROM device_events GROUP BY registration_id
"""

DEVICE_MOST_COMMON_PACKAGE_SQL = """
WITH c AS (SELECT registration_id, package_name, count(*) AS n FROM device_events
           WHERE package_name IS NOT NULL GROUP BY 1, 2)
SELECT registration_id, package_name, n FROM c
QUALIFY row_number() OVER (PARTITION BY registration_id ORDER BY n DESC, package_name ASC) = 1
"""

DEVICE_LOG_ERROR_RATE_SQL = f"""
SELECT component, CAST(date_trunc('month', {_LOCAL}) AS DATE) AS month, count(*) AS lines,
       count(*) FILTER (WHERE level = 'ERROR') AS errors,
       CAST(count(*) FILTER (WHERE level = 'ERROR') AS DOUBLE) / count(*) AS error_rate
FROM device_log GROUP BY 1, 2
"""

SCAN_DEVICE_EVENTS_CSV_SQL = "SELECT * FROM device_events"

DEVICE_SESSIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM device_events),
e AS (SELECT registration_id, make_timestamp("timestamp" * 1000) AS event_at FROM d),
g AS (
  SELECT *, CASE WHEN lag(event_at) OVER w IS NULL
                   OR event_at - lag(event_at) OVER w >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_session
  FROM e WINDOW w AS (PARTITION BY registration_id ORDER BY event_at)),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY registration_id ORDER BY event_at
                                        ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT registration_id, min(event_at) AS session_start, max(event_at) AS last_event_at,
       count(*) AS events
FROM s GROUP BY registration_id, sid"""

DEVICE_LOG_TIME_SQL = """(try_strptime(trim(devicetime), ['%Y-%m-%d %H:%M:%S.%g', '%Y-%m-%d %H:%M:%S', '%d/%m/%Y %H:%M:%S'])
  - INTERVAL '5 hours 30 minutes')"""

ERRORS_WITH_LAST_APP_EVENT_SQL = f"""
WITH e AS (
  SELECT registration_id, "timestamp" AS ts, package_name, event_type FROM device_events WHERE event_type IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY registration_id, "timestamp"
                             ORDER BY event_time DESC, package_name ASC NULLS LAST, event_type) = 1),
l AS (SELECT registration_id, {DEVICE_LOG_TIME_SQL} AS logged_at, component, message FROM device_log WHERE level = 'ERROR')
SELECT l.registration_id, logged_at, component, message, make_timestamp(ts * 1000) AS event_at, package_name, event_type,
       epoch_ms(logged_at) - ts AS gap_ms
FROM l ASOF LEFT JOIN e ON l.registration_id = e.registration_id AND epoch_ms(l.logged_at) >= e.ts
"""

APP_USAGE_TIME_BY_DAY_SQL = """
WITH c AS (SELECT registration_id, "timestamp" AS s, min(package_name) AS package_name FROM device_events
           WHERE event_type = 'TYPE_WINDOW_STATE_CHANGED' AND package_name IS NOT NULL GROUP BY 1, 2),
u AS (SELECT *, least(s + 1800000, lead(s) OVER (PARTITION BY registration_id ORDER BY s)) AS e FROM c),
d AS (SELECT *, unnest(range(s // 86400000, (e - 1) // 86400000 + 1)) AS day FROM u)
SELECT registration_id, DATE '1970-01-01' + CAST(day AS INTEGER) AS usage_date, package_name,
       CAST(sum(least(e, (day + 1) * 86400000) - greatest(s, day * 86400000)) AS BIGINT) AS used_ms,
       count(*) FILTER (WHERE s >= day * 86400000) AS screen_changes
FROM d GROUP BY 1, 2, 3
"""

RELEASE_HEALTH_BY_VERSION_SQL = f"""
WITH d AS (SELECT DISTINCT app_version, registration_id, CAST(make_timestamp("timestamp" * 1000) AS DATE) AS day
           FROM device_events WHERE app_version IS NOT NULL),
f AS (SELECT DISTINCT registration_id, CAST({DEVICE_LOG_TIME_SQL} AS DATE) AS day, true AS failed FROM device_log WHERE level = 'ERROR')
SELECT app_version, min(day) AS first_day, count(DISTINCT registration_id) AS devices, count(*) AS device_days,
       count(failed) AS failing_days, count(failed) / count(*) AS failing_share
FROM d LEFT JOIN f USING (registration_id, day) GROUP BY 1
"""

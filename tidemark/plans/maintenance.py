"""Jobs that keep stored raw data in order.

* ``compact_landings``: the raw zone's many small extracts as few Parquet files a month.
* ``purge_withdrawn``: every row of posts that were deleted at the source.
* ``load_device_log``: the device log as a typed table by day, unreadable lines apart.

Each run writes to new folders and counts only once its log entry is written, so a
run that dies half way is simply repeated.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.relational import bounded_broadcast
from tidemark.plans.devices import device_log_time
from tidemark.plans.posts import MAX_BROADCAST_FILES, accepted
from tidemark.schemas import RAW_POST_DDL
from tidemark.session import use_utc
from tidemark.sources.versions import commit, current_folder, new_folder, read_current, read_or_none

# --------------------------------------------------------- compact raw zone

COMPACTED_DDL = RAW_POST_DDL + ", path string, landed_at timestamp, batch string, run_month date"


def _record(out_path: str) -> str:
    return f"{out_path.rstrip('/')}/_compacted_landings"


def compact_landings(spark: SparkSession, out_path: str, snapshots: DataFrame, landed_files: DataFrame) -> int:
    """Add the rows of all accepted landings that are not in the table at ``out_path``
    yet; returns their number.

    Rows are gathered by month before the write, so a month gets few files of the
    session's advisory partition size.  A batch is read only once the record names
    its landings, each with its number of stored rows."""
    use_utc(spark)
    files = landed_files.where(accepted(F.col("path"))).select("file_id", "path", "landed_at")
    record = read_or_none(spark, _record(out_path))
    if record is not None:
        files = files.join(record.select("file_id"), "file_id", "left_anti")
    taken = files.count()
    if not taken:
        return 0
    batch = uuid.uuid4().hex
    folder = f"{out_path.rstrip('/')}/batch={batch}"
    rows = snapshots.join(bounded_broadcast(files, MAX_BROADCAST_FILES, bound_by=landed_files), "file_id")
    (rows.select(*snapshots.columns, "path", "landed_at", F.trunc("run_date", "month").alias("run_month"))
     .hint("rebalance", "run_month").write.partitionBy("run_month").parquet(folder))
    stored = spark.read.schema("file_id bigint").parquet(folder).groupBy("file_id").agg(F.count("*").alias("n_rows"))
    (files.select("file_id").join(stored, "file_id", "left")
     .select("file_id", F.coalesce("n_rows", F.lit(0)).alias("n_rows"), F.lit(batch).alias("batch"))
     .coalesce(1).write.mode("append").parquet(_record(out_path)))
    return taken


def compacted_landings(spark: SparkSession, out_path: str) -> DataFrame:
    """The record: file_id, number of stored rows and batch of every compacted landing."""
    return spark.read.parquet(_record(out_path))


def read_compacted(spark: SparkSession, out_path: str) -> DataFrame:
    """The compacted rows with their landing's path and time."""
    batches = [r.batch for r in compacted_landings(spark, out_path).select("batch").distinct().collect()]
    root = out_path.rstrip("/")
    return (spark.read.schema(COMPACTED_DDL).option("basePath", root)
            .parquet(*[f"{root}/batch={b}" for b in batches]).drop("batch"))


# --------------------------------------------------------- withdrawn posts

#: What the source writes for the author of a post that was taken back.
WITHDRAWN_AUTHORS = ("[deleted]", "[removed]")


def store_snapshots(spark: SparkSession, snapshots: DataFrame, table_path: str) -> None:
    """Make ``snapshots`` the current version of the stored snapshot table."""
    folder = new_folder(table_path)
    snapshots.write.parquet(f"{folder}/rows")
    commit(spark, table_path, folder)


def purge_withdrawn(spark: SparkSession, table_path: str) -> bool:
    """Replace the stored snapshot table by one without the posts that some row shows
    as withdrawn; returns whether there were any.

    The purge log, stored with the rows, counts removed rows per landed file and names
    no post.  The ids stay a distributed table: a large set is joined like any other.
    The version before still holds the rows until the storage's owner removes it (see
    ``sources.versions.superseded_folders``)."""
    rows = read_current(spark, table_path, "rows")
    withdrawn = rows.where(F.col("author").isin(*WITHDRAWN_AUTHORS) & F.col("id").isNotNull()).select("id").distinct()
    if withdrawn.isEmpty():
        return False
    folder = new_folder(table_path)
    rows.join(withdrawn, "id", "left_anti").select(*rows.columns).write.parquet(f"{folder}/rows")
    removed = (rows.select("id", "file_id").join(withdrawn, "id", "left_semi")
               .groupBy("file_id").agg(F.count("*").alias("rows_removed")))
    earlier = read_or_none(spark, f"{current_folder(spark, table_path)}/purge_log")
    if earlier is not None:
        removed = removed.union(earlier).groupBy("file_id").agg(F.sum("rows_removed").alias("rows_removed"))
    removed.write.parquet(f"{folder}/purge_log")
    commit(spark, table_path, folder)
    return True


# --------------------------------------------------------- device log

LINE_COLUMNS = ("registration_id", "logged_at", "log_date", "component", "level", "message", "duration_ms")
RAW_LINE_COLUMNS = ("registration_id", "devicetime", "component", "level", "message", "duration_ms")
STORED_LINE_DDL = ("registration_id string, devicetime string, component string, level string, message string, "
                   "duration_ms bigint, logged_at timestamp_ntz, readable int, log_date date")


def load_device_log(spark: SparkSession, lines: DataFrame, table_path: str) -> None:
    """Store the distinct log lines by day, and those without a readable time apart.

    One pass writes both, and one log entry replaces both.  Repeats are found by
    all columns, so a device with many lines is spread over all tasks."""
    use_utc(spark)
    typed = lines.select(*RAW_LINE_COLUMNS).distinct().withColumn("logged_at", device_log_time(F.col("devicetime")))
    folder = new_folder(table_path)
    (typed.withColumn("devicetime", F.when(F.col("logged_at").isNull(), F.col("devicetime")))
     .withColumn("readable", F.col("logged_at").isNotNull().cast("int")).withColumn("log_date", F.to_date("logged_at"))
     .hint("rebalance", "log_date").write.partitionBy("readable", "log_date").parquet(folder))
    commit(spark, table_path, folder)


def read_device_log(spark: SparkSession, table_path: str) -> DataFrame:
    """The typed lines; a filter on ``log_date`` reads only those days."""
    return read_current(spark, table_path, schema=STORED_LINE_DDL).where("readable = 1").select(*LINE_COLUMNS)


def read_unreadable_lines(spark: SparkSession, table_path: str) -> DataFrame:
    """The lines set aside, as they came."""
    return read_current(spark, table_path, schema=STORED_LINE_DDL).where("readable = 0").select(*RAW_LINE_COLUMNS)

"""Every post's history as dated versions, kept in a stored table.

The table is a set of change sets, one a batch.  A change set holds the whole
history of each post that its batch touched, so readers take a post from its
newest change set and a batch costs what it touches, not the whole table.
``fold_history`` joins the change sets to one from time to time.

A version is a run of fetches that agree in all fields.  Each keeps its fetches
(time, landing and file), so that a late fetch can split, extend or join versions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.cleaning import clean_posts
from tidemark.operators.relational import bounded_broadcast
from tidemark.plans.posts import MAX_BROADCAST_FILES, accepted
from tidemark.schemas import POST_FIELDS
from tidemark.session import use_utc
from tidemark.sources.versions import read_or_none

FIELDS = tuple(c for c in POST_FIELDS if c != "id") + ("community",)
VERSION_COLUMNS = ("id", "version", "valid_from", "valid_to", "is_current") + FIELDS
FETCH = ("fetched_at", "landed_at", "file_id")


def _log(table_path: str) -> str:
    return f"{table_path.rstrip('/')}/_change_sets"


def _stored(spark: SparkSession, table_path: str) -> DataFrame | None:
    """Each post's newest stored history: the versions with their fetches."""
    log = read_or_none(spark, _log(table_path))
    if log is None:
        return None
    sets = sorted({(r.number, r.folder) for r in log.select("number", "folder").distinct().collect()})
    folds = [i for i, (_, folder) in enumerate(sets) if folder.startswith("fold-")]
    sets = sets[folds[-1]:] if folds else sets
    parts = [spark.read.parquet(f"{table_path.rstrip('/')}/{folder}").withColumn("_set", F.lit(number)) for number, folder in sets]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    if len(parts) == 1:
        return rows.drop("_set")
    newest = rows.groupBy("id").agg(F.max("_set").alias("_newest"))
    return rows.join(newest, "id").where(F.col("_set") == F.col("_newest")).drop("_set", "_newest")


def _commit(spark: SparkSession, table_path: str, rows: DataFrame, files: DataFrame, kind: str) -> None:
    """Write a change set, then log it together with the files it took in."""
    log = read_or_none(spark, _log(table_path))
    number = 1 if log is None else log.agg(F.max("number")).first()[0] + 1
    folder = f"{kind}-{uuid.uuid4().hex}"
    rows.write.parquet(f"{table_path.rstrip('/')}/{folder}")
    (files.select(F.lit(number).alias("number"), F.lit(folder).alias("folder"), "file_id")
     .coalesce(1).write.mode("append").parquet(_log(table_path)))


def dated_versions(fetches: DataFrame) -> DataFrame:
    """The versions of posts, from one row per fetch: id, fields, fetched_at,
    landed_at and file_id.

    Of fetches at the same time the last landing counts, then the greatest file."""
    fields = F.struct(*FIELDS)
    single = (fetches.groupBy("id", "fetched_at")
              .agg(F.max(F.struct("landed_at", "file_id", fields.alias("fields"))).alias("last"))
              .select("id", "fetched_at", "last.*"))
    in_order = Window.partitionBy("id").orderBy("fetched_at")
    before = F.lag("fields").over(in_order)
    starts = F.when(before.isNull() | ~F.col("fields").eqNullSafe(before), 1).otherwise(0)
    numbered = single.withColumn("_start", starts).withColumn("version", F.sum("_start").over(in_order).cast("int"))
    versions = numbered.groupBy("id", "version").agg(
        F.min("fetched_at").alias("valid_from"), F.first("fields").alias("fields"), F.collect_list(F.struct(*FETCH)).alias("fetches"))
    return versions.select("id", "version", "valid_from", "fields.*", "fetches")


def merge_history(spark: SparkSession, table_path: str, snapshots: DataFrame, landed_files: DataFrame) -> int:
    """Take a batch of landed extracts into the history; returns the number of new files.

    Files that an earlier batch took in are skipped, so a replay changes nothing.
    A run that dies before its log entry leaves the table as it was."""
    use_utc(spark)
    files = landed_files.where(accepted(F.col("path"))).select("file_id", "landed_at")
    log = read_or_none(spark, _log(table_path))
    if log is not None:
        files = files.join(log.select("file_id"), "file_id", "left_anti")
    taken = files.count()
    if not taken:
        return 0
    batch = snapshots.join(bounded_broadcast(files, MAX_BROADCAST_FILES, bound_by=landed_files), "file_id")
    fetches = clean_posts(batch, edited_policy="null").select("id", *FIELDS, *FETCH)
    stored = _stored(spark, table_path)
    if stored is not None:
        touched = stored.join(fetches.select("id").distinct(), "id", "left_semi")
        fetches = fetches.unionByName(touched.select("id", *FIELDS, F.inline("fetches")))
    _commit(spark, table_path, dated_versions(fetches), files, "batch")
    return taken


def fold_history(spark: SparkSession, table_path: str) -> None:
    """Join all change sets to one, so that readers no longer search for the newest."""
    rows = _stored(spark, table_path)
    if rows is not None:
        _commit(spark, table_path, rows, spark.createDataFrame([(None,)], "file_id long"), "fold")


def read_history(spark: SparkSession, table_path: str) -> DataFrame:
    """One row per post and version, valid from ``valid_from`` until before ``valid_to``."""
    rows = _stored(spark, table_path)
    if rows is None:
        raise FileNotFoundError(f"no post history at {table_path}")
    following = F.lead("valid_from").over(Window.partitionBy("id").orderBy("version"))
    return rows.withColumn("valid_to", following).withColumn("is_current", F.col("valid_to").isNull()).select(*VERSION_COLUMNS)


def posts_as_of(spark: SparkSession, table_path: str, moment) -> DataFrame:
    """The posts as they were known at ``moment`` (a UTC time)."""
    at = F.lit(moment).cast("timestamp")
    return read_history(spark, table_path).where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))

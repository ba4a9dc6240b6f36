"""Neighbours in time: the last event before a row, and the time of the next one.

Rows are range-partitioned on key and time, so a key with a large share of all
rows spans many tasks.  Neighbours are found inside each partition; one small row
per key and partition then carries them across the partition boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import checkpoint_root


def in_time_order(df: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """``df`` with ``_part``: parts in ascending (key, order), equal rows in one part.

    The assignment is checkpointed, so all later steps see the same one."""
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return (df.repartitionByRange(parts, F.col(key), *order)
            .withColumn("_part", F.spark_partition_id()).checkpoint())


def last_event_before(rows: DataFrame, events: DataFrame, key: str, at: str, preferred: Sequence[Column] = (),
                      name: str = "event") -> DataFrame:
    """As-of join: add to each row the last of ``events`` with the same ``key`` at or
    before its time ``at``, as the struct ``name`` (NULL without such an event).

    Of events at the same time the last by ``preferred`` counts, a sort order over
    columns of ``events``.  Rows with a NULL time or key get no event.  Both tables
    need the columns ``key`` and ``at``."""
    timed = rows.where(F.col(at).isNotNull() & F.col(key).isNotNull())
    both = (events.where(F.col(at).isNotNull()).withColumn("_kind", F.lit(0))
            .unionByName(timed.select(key, at, F.lit(1).alias("_kind"), F.struct(*rows.columns).alias("_row")), allowMissingColumns=True))
    order = [F.col(at), F.col("_kind"), *preferred]
    inside = Window.partitionBy(key, "_part").orderBy(*order)
    event = F.when(F.col("_kind") == 0, F.struct(*events.columns))
    carried = in_time_order(both, key, order).select(
        key, "_part", "_row", F.row_number().over(inside).alias("_place"),
        F.last(event, ignorenulls=True).over(inside.rowsBetween(Window.unboundedPreceding, 0)).alias("_last"))
    ends = carried.groupBy(key, "_part").agg(F.max_by("_last", "_place").alias("_end"))
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = ends.select(key, "_part", F.last("_end", ignorenulls=True).over(earlier).alias("_before"))
    found = (carried.where(F.col("_row").isNotNull()).join(before, [key, "_part"])
             .select("_row.*", F.coalesce("_last", "_before").alias(name)))
    untimed = rows.where(F.col(at).isNull() | F.col(key).isNull())
    return found.unionByName(untimed, allowMissingColumns=True)


def with_next_time(df: DataFrame, key: str, at: str, name: str = "next_at") -> DataFrame:
    """Add ``name``, the time of the key's next row (NULL for its last).  A key must
    not have two rows at one time."""
    placed = in_time_order(df, key, [F.col(at)])
    inside = Window.partitionBy(key, "_part").orderBy(at)
    local = placed.withColumn(name, F.lead(at).over(inside))
    starts = placed.groupBy(key, "_part").agg(F.min(at).alias("_start"))
    after = starts.select(key, "_part", F.lead("_start").over(Window.partitionBy(key).orderBy("_part")).alias("_after"))
    return (local.join(after, [key, "_part"])
            .select(*df.columns, F.coalesce(name, "_after").alias(name)))

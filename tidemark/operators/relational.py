"""Relational building blocks expressed with DataFrame operators.

Per-key selection uses ``max``/``min`` over structs instead of a sorted
window, so it runs as a partial (map-side) aggregate: a hot key is reduced
inside every task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import checkpoint_root


def pick_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                 values: Sequence[str], largest: bool = True,
                 extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """One row per key: the ``values`` of the row with the largest (or
    smallest) ``order`` tuple, compared left to right.  Ties on the whole
    tuple pick the largest (smallest) values."""
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                      *[F.col(v).alias(v) for v in values])
    agg = F.max(packed) if largest else F.min(packed)
    out = df.groupBy(*keys).agg(agg.alias("_pick"), *extra_aggs)
    return out.select(*keys, *[F.col(f"_pick.{v}").alias(v) for v in values],
                      *[c for c in out.columns if c not in set(keys) | {"_pick"}])


def mode_per_key(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Most frequent non-NULL ``value`` per key (ties: smallest value), with its count ``n``."""
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).count()
    best = F.min(F.struct((-F.col("count")).alias("neg"), F.col(value).alias("v")))
    return (counts.groupBy(*keys).agg(best.alias("b"))
            .select(*keys, F.col("b.v").alias(value), (-F.col("b.neg")).alias("n")))


def distinct_with_copies(df: DataFrame, name: str = "copies") -> DataFrame:
    """One row per distinct row (NULLs equal) with its number of copies."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name))


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                    n: int | None, rank_name: str = "rank", split_groups: bool = False) -> DataFrame:
    """First ``n`` rows per group by ``order`` (all when ``n`` is None).

    With a limit, Spark plans a ``WindowGroupLimit`` before the shuffle, so
    each task forwards at most ``n`` rows per group and a hot group stays
    small.  Spark does so up to a threshold only.  Above it and without a
    limit, ``split_groups`` numbers the rows with ``number_within_groups`` so
    no group has to fit in one task.
    """
    most = int(df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold", "1000"))
    if split_groups and (n is None or n > most):
        ranked = number_within_groups(df, group, order, rank_name)
        return ranked if n is None else ranked.where(F.col(rank_name) <= n)
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_name, F.row_number().over(w))
    return ranked if n is None else ranked.where(F.col(rank_name) <= n)


def number_within_groups(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                         name: str = "rank") -> DataFrame:
    """``row_number()`` per group by ``order``, without one task per group.

    Rows are range-partitioned on (group, order), so a large group spans many
    partitions in order.  The partition assignment is checkpointed, making it
    the same for every branch below.  Each row's number is the count of its
    group's rows in earlier partitions (a running sum over one small row per
    (group, partition)) plus its position inside its partition.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = max(spark.sparkContext.defaultParallelism,
                int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = df.repartitionByRange(parts, *[F.col(g) for g in group], *order)
    tagged = ranged.withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    counts = tagged.groupBy(*group, "_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*[F.col(g).alias(f"_g_{g}") for g in group],
                            F.col("_part").alias("_o_part"),
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    local = F.row_number().over(Window.partitionBy(*group, "_part").orderBy(*order))
    numbered = tagged.withColumn("_local", local)
    cond = [numbered[g].eqNullSafe(offsets[f"_g_{g}"]) for g in group]
    cond.append(numbered["_part"] == offsets["_o_part"])
    joined = numbered.join(offsets, cond, "inner")
    return (joined.withColumn(name, (F.col("_offset") + F.col("_local")).cast("int"))
            .drop("_part", "_local", "_offset", "_o_part", *[f"_g_{g}" for g in group]))


def average_numeric(df: DataFrame, by: Sequence[str], exclude: Sequence[str] = (),
                    prefix: str = "avg_") -> DataFrame:
    """Mean of every numeric column per group (NULLs ignored)."""
    numeric = [f.name for f in df.schema.fields
               if isinstance(f.dataType, T.NumericType) and f.name not in set(by) | set(exclude)]
    return df.groupBy(*by).agg(*[F.avg(c).alias(prefix + c) for c in numeric])


def describe_numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, stddev (sample), min and max of each column, as doubles,
    one row per statistic - ``describe()`` with numeric cells."""
    stats = ("count", "mean", "stddev", "min", "max")
    funcs = {"count": F.count, "mean": F.avg, "stddev": F.stddev_samp, "min": F.min, "max": F.max}
    row = df.agg(*[funcs[s](F.col(c)).cast("double").alias(f"{s}__{c}")
                   for s in stats for c in columns])
    entries = [F.struct(F.lit(s).alias("summary"),
                        *[F.col(f"{s}__{c}").alias(c) for c in columns]) for s in stats]
    return row.select(F.inline(F.array(*entries)))


def pivot_sum(df: DataFrame, keys: Sequence[str], pivot: str, values: Sequence[str],
              measure: str, names: Sequence[str] | None = None) -> DataFrame:
    """Long to wide: one column per listed pivot value holding the sum of
    ``measure`` (NULL when the cell has no rows or only NULLs).  Listing the
    values avoids the extra job that discovers them."""
    wide = df.groupBy(*keys).pivot(pivot, list(values)).agg(F.sum(measure))
    if names:
        wide = wide.select(*keys, *[F.col(f"`{v}`").alias(n) for v, n in zip(values, names)])
    return wide


def count_matching(df: DataFrame, keys: Sequence[str], cases: Sequence[tuple[str, Column]]) -> DataFrame:
    """Per key, one column per (name, condition) counting matching rows; NULL when none."""
    return df.groupBy(*keys).agg(*[F.sum(F.when(cond, F.lit(1))).cast("bigint").alias(name)
                                   for name, cond in cases])


def bounded_broadcast(df: DataFrame, max_rows: int = 100_000,
                      bound_by: DataFrame | None = None) -> DataFrame:
    """``F.broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else
    ``df`` unchanged so the join falls back to a shuffle join.

    The check is one small counting job.  ``bound_by`` counts a table that
    ``df`` cannot outgrow instead (for example the stored manifest that
    ``df`` filters or aggregates), which needs no shuffle to count."""
    source = df if bound_by is None else bound_by
    n = source.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def sessionize(df: DataFrame, key: str, time_col: str, gap_seconds: int,
               session_name: str = "session") -> DataFrame:
    """Assign each row a session number per ``key``: rows whose times follow
    each other (in time order) by less than ``gap_seconds`` share a session.

    The rows are range-partitioned on (key, time), so one key with a large
    share of all rows spans many partitions.  Sessions are numbered inside
    each partition, then stitched across partition boundaries with one small
    row per (key, partition): a partition's first session continues the
    previous partition's last one when the gap between them is short.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = max(spark.sparkContext.defaultParallelism,
                int(spark.conf.get("spark.sql.shuffle.partitions")))
    t = F.col(time_col)
    ranged = df.repartitionByRange(parts, F.col(key), t)
    tagged = ranged.withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    in_part = Window.partitionBy(key, "_part").orderBy(time_col)
    gap = F.unix_micros(t.cast("timestamp")) - F.unix_micros(F.lag(t).over(in_part).cast("timestamp"))
    starts = F.when(F.lag(t).over(in_part).isNull() | (gap >= gap_seconds * 1_000_000), 1).otherwise(0)
    local = (tagged.withColumn("_start", starts)
             .withColumn("_local", F.sum("_start").over(in_part.rowsBetween(Window.unboundedPreceding, 0))))
    bounds = local.groupBy(key, "_part").agg(F.min(time_col).alias("_first"), F.max(time_col).alias("_last"),
                                            F.max("_local").alias("_n"))
    by_part = Window.partitionBy(key).orderBy("_part")
    prev_gap = (F.unix_micros(F.col("_first").cast("timestamp"))
                - F.unix_micros(F.lag("_last").over(by_part).cast("timestamp")))
    cont = F.when(F.lag("_last").over(by_part).isNotNull() & (prev_gap < gap_seconds * 1_000_000), 1).otherwise(0)
    summary = bounds.withColumn("_cont", cont)
    before = by_part.rowsBetween(Window.unboundedPreceding, -1)
    offsets = summary.select(
        F.col(key).alias("_k"), F.col("_part").alias("_p"), "_cont",
        F.coalesce(F.sum(F.col("_n") - F.col("_cont")).over(before), F.lit(0)).alias("_before"))
    joined = local.join(offsets, local[key].eqNullSafe(offsets["_k"]) & (local["_part"] == offsets["_p"]))
    # Sessions started before this partition, plus the local number; when the
    # partition's first session continues the previous one, all shift by one.
    number = F.col("_before") + F.col("_local") - F.col("_cont")
    return (joined.withColumn(session_name, number.cast("bigint"))
            .drop("_part", "_start", "_local", "_k", "_p", "_cont", "_before"))

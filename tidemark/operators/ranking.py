"""Global rank and dense rank without a single-partition window.

``Window.orderBy`` with no partition moves every row into one task.  Here
the rank of a row depends only on its value, so the work is done on the
histogram of distinct values:

1. ``counts``: rows per distinct value (a partial aggregate), written once
   to the checkpoint folder because every later step reads it.
2. Distinct values are cut into ordered buckets at approximate quantile
   boundaries; equal values always share a bucket.
3. Per bucket, the number of rows and of distinct values (one small row per
   bucket); a running sum over that small table gives each bucket's offset.
4. Inside each bucket a window over its distinct values gives the local
   rank; offset + local rank is the global rank of the value.
5. Rows are joined back to the ranked values on the value.  That join is
   planned by adaptive execution: broadcast when the ranked-value table
   measures small, otherwise a shuffle join with skew splitting, so a value
   shared by a third of all rows does not land in one task.

NULL values rank after all others and share one rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import checkpoint_root


def rank_by_value(df: DataFrame, value: str, descending: bool = True, dense: bool = False,
                  rank_name: str = "rank", buckets: int = 256,
                  relative_error: float = 0.001) -> DataFrame:
    """Add ``rank_name``: 1 + rows with a strictly better value (``dense``:
    1 + distinct better values).  NULLs come last."""
    # The histogram feeds the quantile job, the offsets and the local ranks:
    # materialize it once (it has one row per distinct value) so the input
    # is aggregated once for it rather than three times.
    checkpoint_root(df.sparkSession)
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n")).checkpoint(eager=True)
    non_null = counts.where(F.col(value).isNotNull())
    probs = [i / buckets for i in range(1, buckets)]
    bounds = sorted(set(non_null.approxQuantile(value, probs, relative_error))) if buckets > 1 else []
    v = F.col(value)
    if bounds:
        arr = F.array(*[F.lit(b) for b in bounds])
        if descending:
            bucket = F.size(F.filter(arr, lambda b: b > v))
        else:
            bucket = F.size(F.filter(arr, lambda b: b < v))
    else:
        bucket = F.lit(0)
    null_bucket = len(bounds) + 1
    bucketed = counts.withColumn("_b", F.when(v.isNull(), F.lit(null_bucket)).otherwise(bucket))

    per_bucket = bucketed.groupBy("_b").agg(F.sum("_n").alias("_rows"),
                                             F.count(F.lit(1)).alias("_values"))
    # One row per bucket: at most buckets + 1 rows, so this window is tiny.
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        "_b",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_row_off"),
        F.coalesce(F.sum("_values").over(before), F.lit(0)).alias("_val_off"))

    order = v.desc() if descending else v.asc()
    inside = Window.partitionBy("_b").orderBy(order)
    inside_before = inside.rowsBetween(Window.unboundedPreceding, -1)
    local = bucketed.select(
        value, "_b",
        F.coalesce(F.sum("_n").over(inside_before), F.lit(0)).alias("_row_local"),
        F.row_number().over(inside).alias("_val_local"))
    ranked_values = local.join(F.broadcast(offsets), "_b").select(
        F.col(value).alias("_v"),
        ((F.col("_val_off") + F.col("_val_local")) if dense
         else (F.col("_row_off") + F.col("_row_local") + 1)).cast("int").alias(rank_name))
    joined = df.join(ranked_values, df[value].eqNullSafe(ranked_values["_v"]), "left")
    return joined.drop("_v")

"""Python functions on Spark rows, each with an equal native form.

* ``title_band_row``: a per-row function, run as an Arrow-batched UDF.
* ``engagement_rate_batches``: a vectorized pandas function over column batches.
* ``center_by_group``: a grouped-map pandas function.

The native forms (``F.when`` ladders, ``F.round``, window averages) are what
the library uses by default; these exist for callers that need Python logic
in the same place, and tests check that both forms agree row by row.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.enrichment import ENGAGEMENT_DECIMALS, TITLE_LENGTH_BANDS, TITLE_LENGTH_DEFAULT

# Ship this module's functions by value, so Python workers need not have
# the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TITLE_BAND_TYPE = T.StructType([T.StructField("title_length", T.IntegerType()),
                                T.StructField("band", T.StringType())])


def title_band(title: str | None) -> tuple[int, str] | None:
    """Length in code points and its band; None for a missing title."""
    if title is None:
        return None
    length = len(title)
    for bound, label in TITLE_LENGTH_BANDS:
        if length < bound:
            return length, label
    return length, TITLE_LENGTH_DEFAULT


title_band_row = F.udf(title_band, TITLE_BAND_TYPE, useArrow=True)


def _rounded_rate(comments: pd.Series, score: pd.Series) -> pd.Series:
    """Half-up rounding of comments/score in exact integer arithmetic."""
    scale = 10 ** ENGAGEMENT_DECIMALS
    positive = (score.fillna(0) > 0).to_numpy(dtype=bool)
    s = score.fillna(1).to_numpy(dtype="int64")
    s = np.where(positive, s, 1)
    n = comments.fillna(0).to_numpy(dtype="int64")
    magnitude = (2 * scale * np.abs(n) + s) // (2 * s)
    rate = np.sign(n) * magnitude / scale
    rate = np.where(positive, rate, 0.0)
    rate = np.where(positive & comments.isna().to_numpy(), np.nan, rate)
    return pd.Series(rate, index=score.index, dtype="float64")


@F.pandas_udf(T.DoubleType())
def engagement_rate_batches(num_comments: pd.Series, score: pd.Series) -> pd.Series:
    """comments/score rounded half-up to 4 decimals when score > 0, else 0.0;
    NULL when score > 0 and comments are missing."""
    return _rounded_rate(num_comments.astype("Int64"), score.astype("Int64"))


def center_by_group(df: DataFrame, group: str, value: str, out: str = "centered_score") -> DataFrame:
    """Subtract the group mean of ``value`` from every row in a pandas function.

    The mean of each group is a native partial aggregate.  Every group is cut
    into as many hash slices as there are shuffle partitions, and each slice
    reaches pandas in batches, so a group holding a large share of all rows
    is spread over the cluster and never has to fit one Python worker.
    """
    slices = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    means = df.groupBy(group).agg(F.avg(value).alias("_group_mean"))
    sliced = (df.join(means, df[group].eqNullSafe(means[group]), "left").drop(means[group])
              .withColumn("_slice", F.pmod(F.xxhash64(*df.columns), F.lit(slices))))
    schema = T.StructType(list(df.schema.fields) + [T.StructField(out, T.DoubleType())])
    names = list(df.columns)

    def subtract_mean(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            centered = rows[value].astype("float64") - rows["_group_mean"].astype("float64")
            yield rows[names].assign(**{out: centered})

    return sliced.groupBy(group, "_slice").applyInPandas(subtract_mean, schema)

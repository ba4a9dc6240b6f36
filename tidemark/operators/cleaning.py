"""Post cleaning: typed counts, UTC times, strict flags, text fallbacks and
the imputed ``edited`` flag.

The raw ``edited`` field holds ``true``/``false`` texts (any case) or the
epoch of the last edit.  Booleans are kept; every other value is replaced by
the truth of the most frequent raw value, where the booleans count as 1/0
and epochs as their number.  That mode is a batch-wide aggregate, planned as
a scalar subquery (or a per-group aggregate joined back), so no rows reach
the Spark driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.text import text_or
from tidemark.functions.times import epoch_seconds_to_utc

# Text that missing author and title values become, as Python's str(None) gives.
MISSING_TEXT = "None"


def edited_is_boolean(edited: Column) -> Column:
    return F.lower(edited).isin("true", "false")


def edited_as_number(edited: Column) -> Column:
    """true/false texts as 1/0 (any case), epoch texts as their number."""
    low = F.lower(edited)
    return (F.when(low == "true", F.lit(1.0))
            .when(low == "false", F.lit(0.0))
            .otherwise(edited.try_cast("double")))


def _mode_struct(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    # Largest count first, then the lowest value: the minimum of (-count, value).
    best = F.min(F.struct((-F.col("count")).alias("neg_count"), F.col("v").alias("v")))
    return counts.groupBy(*keys).agg(best.alias("best")).select(*keys, F.col("best.v").alias("mode"))


def edited_mode(raw: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Most frequent numeric ``edited`` value, per group when ``by`` is given."""
    values = (raw.select(*by, edited_as_number(F.col("edited")).alias("v"))
              .where(F.col("v").isNotNull()))
    counts = values.groupBy(*by, "v").count()
    return _mode_struct(counts, by)


def edited_mode_over(by: Sequence[str]) -> Column:
    """The ``edited`` mode of each ``by`` group as a window expression.

    Useful when the rows are already clustered on ``by`` (for example by a
    ranking window): both windows reuse that clustering, so no extra shuffle
    or second pass over the input is needed.
    """
    v = edited_as_number(F.col("edited"))
    count_same = F.count(F.lit(1)).over(Window.partitionBy(*by, v))
    candidate = F.when(v.isNotNull(), F.struct((-count_same).alias("neg_count"), v.alias("v")))
    return F.min(candidate).over(Window.partitionBy(*by))["v"]


def clean_posts(raw: DataFrame, edited_policy: str = "mode", mode_by: Sequence[str] = (),
                null_text: str | None = MISSING_TEXT, mode_column: str | None = None) -> DataFrame:
    """Type and clean raw post rows; other columns pass through in place.

    ``edited_policy``: ``"mode"`` imputes non-boolean values from the mode of
    the whole input (or of each ``mode_by`` group, or the numeric mode held
    in ``mode_column``); ``"null"`` turns them into NULL, for incremental
    runs where no batch-wide mode exists.
    """
    edited = F.col("edited")
    keep_bool = F.when(edited_is_boolean(edited), F.lower(edited) == "true")
    df = raw
    if edited_policy == "null":
        edited_clean = keep_bool
    elif edited_policy == "mode":
        if mode_column:
            mode_value = F.col(mode_column)
        elif mode_by:
            modes = edited_mode(raw, mode_by).withColumnRenamed("mode", "_edited_mode")
            df = raw.join(modes, on=list(mode_by), how="left")
            mode_value = F.col("_edited_mode")
        else:
            mode_value = edited_mode(raw).scalar()
        edited_clean = keep_bool.otherwise(F.coalesce(mode_value != 0, F.lit(False)))
    else:
        raise ValueError(f"unknown edited policy {edited_policy!r}")

    replaced = {
        "title": text_or(F.col("title"), null_text),
        "score": F.col("score").try_cast("bigint"),
        "num_comments": F.col("num_comments").try_cast("bigint"),
        "author": text_or(F.col("author"), null_text),
        "created_utc": epoch_seconds_to_utc(F.col("created_utc")),
        "over_18": F.col("over_18").eqNullSafe(F.lit(True)),
        "edited": edited_clean,
    }
    return df.select(*[replaced.get(c, F.col(c)).alias(c) for c in raw.columns])

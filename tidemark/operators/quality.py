"""Data-quality rules that report without blocking.

Rules are plain objects.  All of them are evaluated in one aggregation over
the rows (``evaluate_rules``) or, during a write, through ``observe`` so the
rows are scanned once (``observe_rules`` / ``report_from_observation``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

REPORT_DDL = "rule string, column_name string, observed double, passed boolean"


@dataclass(frozen=True)
class Rule:
    """``kind`` is ColumnCount, RowCount or IsComplete (``column`` names the column)."""
    kind: str
    column: str | None = None


# The default rule set: the table has columns and rows; key fields are complete.
DEFAULT_RULES = (
    Rule("ColumnCount"),
    Rule("RowCount"),
    Rule("IsComplete", "id"),
    Rule("IsComplete", "title"),
    Rule("IsComplete", "author"),
    Rule("IsComplete", "created_utc"),
)


def _metric_name(rule: Rule) -> str:
    return "rows" if rule.kind != "IsComplete" else f"filled_{rule.column}"


def _metrics(rules) -> list[Column]:
    exprs = {"rows": F.count(F.lit(1))}
    for rule in rules:
        if rule.kind == "IsComplete":
            exprs[_metric_name(rule)] = F.count(F.col(rule.column))
    return [e.alias(name) for name, e in exprs.items()]


def _report_columns(rules, n_columns: int, metric) -> Column:
    rows = []
    for rule in rules:
        if rule.kind == "ColumnCount":
            observed = F.lit(float(n_columns))
            passed = observed > 0
        elif rule.kind == "RowCount":
            observed = metric("rows").cast("double")
            passed = observed > 0
        elif rule.kind == "IsComplete":
            total = metric("rows")
            observed = F.when(total == 0, F.lit(1.0)).otherwise(
                metric(_metric_name(rule)).cast("double") / total.cast("double"))
            passed = observed == F.lit(1.0)
        else:
            raise ValueError(f"unknown rule kind {rule.kind!r}")
        rows.append(F.struct(F.lit(rule.kind).alias("rule"),
                             F.lit(rule.column).cast("string").alias("column_name"),
                             observed.alias("observed"), passed.alias("passed")))
    return F.inline(F.array(*rows))


def evaluate_rules(df: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """One row per rule: (rule, column_name, observed, passed)."""
    stats = df.agg(*_metrics(rules))
    return stats.select(_report_columns(rules, len(df.columns), F.col))


def observe_rules(df: DataFrame, rules=DEFAULT_RULES) -> tuple[DataFrame, Observation]:
    """Attach the rule metrics to ``df``; they fill in when ``df`` is written."""
    obs = Observation("quality_rules")
    return df.observe(obs, *_metrics(rules)), obs


def report_from_observation(spark: SparkSession, obs: Observation, n_columns: int,
                            rules=DEFAULT_RULES) -> DataFrame:
    """Build the rule report from metrics collected during a write."""
    metrics = obs.get
    one = spark.range(1).select(*[F.lit(v).alias(k) for k, v in metrics.items()])
    return one.select(_report_columns(rules, n_columns, F.col))

"""Generic rule expressions: threshold bands, ordered substring rules and a
guarded, rounded ratio.  The enrichment rules are built from these."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def band_at_least(value: Column, bands: Sequence[tuple[float, str]], otherwise: str) -> Column:
    """First band whose lower bound ``value`` reaches; NULL falls to ``otherwise``."""
    expr = None
    for bound, label in bands:
        cond = value >= F.lit(bound)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(otherwise) if expr is not None else F.lit(otherwise)


def band_below(value: Column, bands: Sequence[tuple[float, str]], otherwise: str) -> Column:
    """First band whose upper bound ``value`` is under; NULL falls to ``otherwise``."""
    expr = None
    for bound, label in bands:
        cond = value < F.lit(bound)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(otherwise) if expr is not None else F.lit(otherwise)


def substring_rules(text: Column, rules: Sequence[tuple[Sequence[str], str]], otherwise: str) -> Column:
    """Ordered, case-sensitive ``contains`` rules; the first match wins."""
    expr = None
    for needles, label in rules:
        cond = None
        for needle in needles:
            hit = text.contains(needle)
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(otherwise) if expr is not None else F.lit(otherwise)


def guarded_rounded_ratio(numerator: Column, denominator: Column, scale: int = 4,
                          default: float = 0.0) -> Column:
    """``round(numerator / denominator, scale)`` (half-up) when the
    denominator is positive, else ``default``.  A NULL numerator over a
    positive denominator stays NULL."""
    ratio = F.round(numerator.cast("double") / denominator.cast("double"), scale)
    return F.when(denominator > 0, ratio).otherwise(F.lit(default))

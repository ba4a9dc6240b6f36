"""Mixing document sources to target weights by Poisson replication."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import free_name
from tidemark.operators.relational import bounded_broadcast
from tidemark.sources.tables import stored


def uniform(*values: Column, seed: int) -> Column:
    """A number in [0, 1) that depends on the values and the seed alone."""
    top = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *values), 11)
    return top.cast("double") * F.lit(2.0 ** -53)


def repetition_rates(docs: DataFrame, source: str = "source", weights: Mapping[str | None, float] | None = None,
                     flatten: float = 0.7, epochs: float = 1.0) -> DataFrame:
    """Mean number of copies per document of each source: (source, rate).

    ``weights`` are the wanted shares of documents by source; a source that it
    doesn't name gets none.  Without them a source of n documents weighs
    n ** ``flatten``, which lifts small sources.  The mix has ``epochs`` times as
    many documents as ``docs`` in expectation.  NULL is a source like any other.
    """
    sizes = docs.groupBy(F.col(source).alias("source")).agg(F.count("*").alias("n"))
    if weights is None:
        share = F.pow(F.col("n").cast("double"), F.lit(flatten))
    else:
        if any(w < 0 for w in weights.values()):
            raise ValueError("weights can't be negative")
        share = F.lit(0.0)
        for name, weight in weights.items():
            share = F.when(F.col("source").eqNullSafe(F.lit(name)), F.lit(float(weight))).otherwise(share)
    rows, shares = sizes.agg(F.sum("n"), F.sum(share)).first()
    rate = F.lit(epochs * (rows or 0) / shares if shares else 0.0) * share / F.col("n")
    return sizes.select("source", rate.alias("rate"))


def poisson_count(u: Column, rate: Column) -> Column:
    """The smallest k with P(X <= k) > u for X ~ Poisson(rate).

    Rates over 30 are sums of equal parts of at most 30, which keeps exp(-rate)
    well above the smallest double; each part has its own number from ``u``.
    """
    parts = F.greatest(F.ceil(rate / 30.0), F.lit(1)).cast("int")

    def invert(part: Column) -> Column:
        mean = rate / parts
        v = F.when(part == 0, u).otherwise(uniform(u, part, seed=1))
        start = F.struct(F.exp(-mean).alias("p"), F.exp(-mean).alias("below"), F.lit(0).alias("k"))
        # 30 + 18 standard deviations: what lies beyond has no share of a double's 53 bits.
        steps = F.sequence(F.lit(1), F.ceil(mean + 12 * F.sqrt(mean) + 20).cast("int"))
        return F.aggregate(steps, start, lambda s, k: F.struct(
            (s.p * mean / k).alias("p"), (s.below + s.p * mean / k).alias("below"),
            (s.k + F.when(s.below <= v, 1).otherwise(0)).alias("k")), lambda s: s.k)

    return F.aggregate(F.sequence(F.lit(0), parts - 1), F.lit(0), lambda n, part: n + invert(part))


def mix_sources(docs: DataFrame, key: str = "doc_id", source: str = "source",
                weights: Mapping[str | None, float] | None = None, flatten: float = 0.7,
                epochs: float = 1.0, seed: int = 17) -> DataFrame:
    """Repeat or leave out documents so that sources have their target shares,
    in a random order over the whole table.

    A document's count is drawn from the Poisson distribution of its source's
    mean rate, by a number that hangs on the seed and the key alone, so a
    rerun or a lost executor gives the same copies.  Repeated rows draw the same
    count.  Returns the columns of ``docs`` followed by the copy's number from 0,
    the document's count of copies and its place in the random order (``copy``,
    ``copies``, ``place``; with underscores before them where ``docs`` has such
    columns).  An empty table gives an empty table.
    """
    rates = repetition_rates(docs, source, weights, flatten, epochs)
    named = [free_name(docs, x) for x in ("copy", "copies", "place")]
    rate, own = free_name(docs, "rate"), free_name(docs, "rate_source")
    rates = rates.select(F.col("source").alias(own), F.col("rate").alias(rate))
    joined = docs.join(bounded_broadcast(stored(rates, "rates")), docs[source].eqNullSafe(F.col(own)))
    copies = poisson_count(uniform(F.col(key), seed=seed), F.col(rate))
    return (joined.withColumn(named[1], copies).filter(F.col(named[1]) > 0)
            .withColumn(named[0], F.explode(F.sequence(F.lit(0), F.col(named[1]) - 1)))
            .withColumn(named[2], F.xxhash64(F.lit(seed + 1), F.col(key), F.col(named[0])))
            .select(*(F.col(f"`{c}`") for c in docs.columns), *named)
            .orderBy(named[2]))

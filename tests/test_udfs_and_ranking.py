"""Python functions equal their native forms; the distributed global rank
equals a single-window rank, with ties and NULLs."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.operators.enrichment import engagement_rate, title_length_category
from tidemark.operators.ranking import rank_by_value
from tidemark.operators.relational import top_n_per_group
from tidemark.operators.udfs import center_by_group, engagement_rate_batches, title_band_row


def test_row_function_matches_native(spark):
    titles = [None, "", "a" * 49, "b" * 50, "c" * 99, "d" * 100, "é😀" * 30, "  spaced  "]
    df = spark.createDataFrame([(t,) for t in titles], "title string")
    out = df.select(title_band_row("title").alias("b"),
                    F.length("title").alias("n"), title_length_category(F.length("title")).alias("c"))
    for r in out.collect():
        if r.b is None:
            continue
        assert (r.b.title_length, r.b.band) == (r.n, r.c)


def test_vectorized_rate_matches_native(spark):
    rng = random.Random(7)
    pairs = [(rng.randint(0, 99), rng.randint(-5, 2000)) for _ in range(3000)]
    pairs += [(None, 10), (None, 0), (None, None), (5, None), (57, 800), (1, 3)]
    df = spark.createDataFrame(pairs, "n bigint, s bigint")
    out = df.select(engagement_rate_batches("n", "s").alias("v"),
                    engagement_rate(F.col("n"), F.col("s")).alias("native"))
    bad = out.where(~F.col("v").eqNullSafe(F.col("native"))).count()
    assert bad == 0


def test_grouped_centering_matches_window(spark):
    rows = [("red", 1), ("red", 3), ("red", 5), ("red", 7), ("red", 8), ("blue", 1), ("blue", 2),
            ("green", 9), ("green", None), ("grey", None)]
    df = spark.createDataFrame(rows, "community string, score bigint")
    out = center_by_group(df, "community", "score")
    native = df.withColumn("expected", F.col("score") - F.avg("score").over(Window.partitionBy("community")))
    joined = out.join(native, ["community", "score"]).collect()
    for r in joined:
        if r.expected is None:
            assert r.centered_score is None
        else:
            assert abs(r.centered_score - r.expected) < 1e-12
    assert sorted(r.centered_score for r in out.where("community = 'blue'").collect()) == [-0.5, 0.5]


def test_distributed_rank_matches_window(spark):
    rng = random.Random(3)
    values = [rng.choice([None] + list(range(60))) for _ in range(5000)] + [1000] * 40
    df = spark.createDataFrame([(str(i), v) for i, v in enumerate(values)], "id string, score bigint")
    order = F.col("score").desc_nulls_last()
    expected = df.select("id", F.rank().over(Window.orderBy(order)).alias("r"),
                         F.dense_rank().over(Window.orderBy(order)).alias("d"))
    dense = rank_by_value(df, "score", dense=True, rank_name="d", buckets=16).select("id", "d")
    got = rank_by_value(df, "score", dense=False, rank_name="r", buckets=16).join(dense, "id")
    diff = got.select("id", "r", "d").exceptAll(expected)
    assert diff.count() == 0
    assert got.count() == df.count()


def test_distributed_rank_all_null_and_single_value(spark):
    df = spark.createDataFrame([("a", None), ("b", None), ("c", 5), ("d", 5)], "id string, score bigint")
    ranks = {r.id: r.rank for r in rank_by_value(df, "score").collect()}
    assert ranks == {"c": 1, "d": 1, "a": 3, "b": 3}
    dense = {r.id: r.dense for r in rank_by_value(df, "score", dense=True, rank_name="dense").collect()}
    assert dense == {"c": 1, "d": 1, "a": 2, "b": 2}


def test_numbering_within_groups_matches_row_number(spark):
    from tidemark.operators.relational import number_within_groups
    rng = random.Random(11)
    rows = [(rng.choice(["hot"] * 8 + ["a", "b", None]), rng.choice([None, 1, 2, 3, 5, 8]), f"id{i:05d}")
            for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, score bigint, id string")
    order = [F.col("score").desc_nulls_last(), F.col("id").asc()]
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    got = number_within_groups(df, ["g"], order)
    assert got.count() == df.count()
    assert got.exceptAll(want).count() == 0


def test_sessionize_matches_brute_force(spark):
    import datetime as dt
    from collections import defaultdict

    from tidemark.operators.relational import sessionize
    rng = random.Random(5)
    base = dt.datetime(2025, 6, 1)
    rows = [(rng.choice(["hot"] * 12 + ["a", "b", None]), base + dt.timedelta(minutes=rng.randint(0, 40000)))
            for _ in range(4000)]
    rows += [("edge", base), ("edge", base + dt.timedelta(minutes=30)),
             ("edge", base + dt.timedelta(minutes=59))]
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz")
    got = (sessionize(df, "k", "t", 1800).groupBy("k", "session")
           .agg(F.min("t").alias("s"), F.max("t").alias("e"), F.count(F.lit(1)).alias("n")).drop("session"))
    by_key = defaultdict(list)
    for k, t in rows:
        by_key[k].append(t)
    want = []
    for k, ts in by_key.items():
        ts.sort()
        start, count = ts[0], 1
        for prev, cur in zip(ts, ts[1:]):
            if (cur - prev).total_seconds() >= 1800:
                want.append((k, start, prev, count))
                start, count = cur, 0
            count += 1
        want.append((k, start, ts[-1], count))
    assert sorted(tuple(r) for r in got.collect() if r.k is not None) == sorted(w for w in want if w[0] is not None)
    assert sorted((r.s, r.n) for r in got.collect() if r.k is None) == sorted((w[1], w[3]) for w in want if w[0] is None)
    assert sorted(r.n for r in got.where("k = 'edge'").collect()) == [1, 2]


def test_long_top_lists_number_each_group(spark):
    df = spark.range(3000).select((F.col("id") % 2).alias("g"), "id")
    top = top_n_per_group(df, ["g"], [F.col("id").desc()], 1001, split_groups=True)
    got = top.groupBy("g").agg(F.count("*").alias("n"), F.min("id").alias("least"), F.max("rank").alias("last"))
    assert sorted(map(tuple, got.collect())) == [(0, 1001, 998, 1001), (1, 1001, 999, 1001)]

"""Corpus operators on small made-up rows, compared with plain Python.  All texts,
ids and labels are invented for the tests."""

import os
import random
import tracemalloc
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.llm.contamination import mark_contaminated
from tidemark.llm.language_model import score_texts
from tidemark.llm.licenses import scan_licenses
from tidemark.llm.line_rules import clean_lines, text_measures
from tidemark.llm.mixing import mix_sources
from tidemark.llm.near_duplicates import (
    SKETCH_BYTES, Weights, band_keys, drop_near_duplicates, frequent_shingles, group_near_duplicates, shingle_weights, similar_pairs,
    weighted_jaccard)
from tidemark.llm.quality_model import BUCKETS, DIMS, fit_quality, pooled
from tidemark.llm.shards import shard_by_bytes
from tidemark.llm.token_counts import token_count
from tidemark.llm.words import chunks

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, source string, score double, shard int"
RANDOM = random.Random(4)
WORDS = ["".join(RANDOM.choices("abcdefghijklmnopqrstuvwxyzéü", k=RANDOM.randint(2, 9))) for _ in range(2000)]


def prose(n: int) -> str:
    return " ".join(RANDOM.choices(WORDS, k=n)) + "."


BASE = prose(120)
NEAR = " ".join(w if i != 60 else "other" for i, w in enumerate(BASE.split(" "))).upper()
ODD = [(None, None, None, None, None), (1, "", "a", 1.0, 3), (1, "", "a", 1.0, 3), (2, " \n\t ", None, None, None),
       (3, BASE, "a", 0.0, 1), (4, BASE, "b", 0.0, 1), (5, NEAR, "b", None, 1), (6, "one two", "a", 0.0, 1),
       (None, prose(50), "c", 0.0, 1), (7, "x" * 70_000, "a", 0.0, 1), (8, prose(30_000), "a", 0.0, 1)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ODD, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_join_equal_and_similar_texts(docs, empty):
    groups = {r.doc_id: r.copy_group for r in group_near_duplicates(docs).collect() if r.doc_id}
    assert groups[3] == groups[4] == groups[5]
    assert len({groups[i] for i in (1, 2, 3, 6, 7, 8)}) == 6
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == {None: 2, 1: 1, 2: 1, 3: 1, 6: 1, 7: 1, 8: 1}
    assert drop_near_duplicates(empty).count() == 0


def test_every_similar_pair_of_a_large_family_is_grouped(spark):
    # Made-up pages on one template: most pairs lie below the similarity, some above it.
    rng = random.Random(8)
    frame = [prose(8)[:-1] for _ in range(30)]
    pages = [" ".join(part if rng.random() < 0.9 else prose(8)[:-1] for part in frame) for _ in range(300)]
    rows = [(i, page) for i, page in enumerate(pages)]
    groups = {r.doc_id: r.copy_group for r in group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    texts = pa.array(pages)
    weights = shingle_weights(spark.createDataFrame(rows, "doc_id long, text string"))
    pairs = list(similar_pairs(texts, np.triu(np.ones((300, 300), bool), 1), weights, 0.8))
    left, right = (texts.take(pa.array(side)) for side in zip(*combinations(range(300), 2)))
    assert len(pairs) == (weighted_jaccard(left, right, weights) >= 0.8).sum() > 100
    parted = [p for p in pairs if groups[p[0]] != groups[p[1]]]
    assert len(parted) <= 0.01 * len(pairs)


def test_small_partitions_name_few_frequent_shingles(spark):
    shared = prose(10)
    texts = [f"{prose(20)} {shared}" if i % 20 == 0 else prose(30) for i in range(1000)]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").repartition(40)
    assert 6 <= frequent_shingles(rows, 1000).count() < 50
    assert 6 <= len(shingle_weights(rows).common) < 50


def test_leaks_survive_edits_and_case(spark, docs, empty):
    item = prose(40)
    edited = item.split(" ")
    edited[20] = "changed"
    rows = [(10, prose(70) + " " + " ".join(edited).upper() + " " + prose(30), "a", 0.0, 1), (11, prose(200), "a", 0.0, 1)]
    bench = spark.createDataFrame([(5, item), (6, None), (None, item), (7, "too short")], "item_id long, text string")
    marked = mark_contaminated(docs.union(spark.createDataFrame(rows, SCHEMA)), bench)
    assert {(r.doc_id, x["item"]) for r in marked.collect() for x in r.leaks} == {(10, 5)}
    assert mark_contaminated(empty, bench).count() == 0
    assert mark_contaminated(docs, bench.limit(0)).filter(F.size("leaks") > 0).count() == 0


def test_token_counts_equal_the_library_on_whole_texts(docs):
    import sentencepiece

    encoder = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    for text, n in docs.select("text", token_count(F.col("text"), MODEL)).collect():
        assert n == len(encoder.encode(text or ""))


def test_shards_are_even_and_slots_gapless(spark, docs, empty):
    many = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("ab"), (F.col("id") % 90).cast("int")).alias("text"))
    rows = shard_by_bytes(many, 7, part_bytes=20_000).collect()
    sizes = Counter()
    for r in rows:
        sizes[r.shard] += len(r.text) + 8
    assert len(rows) == 3000 and max(sizes.values()) - min(sizes.values()) < 2000
    for shard in range(7):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    odd = shard_by_bytes(docs, 3)
    assert odd.count() == len(ODD) and odd.columns == [*docs.columns, "_shard", "slot"]
    assert shard_by_bytes(empty, 3).count() == 0


def test_copies_of_a_document_spread_over_the_shards(spark):
    rows = [(i, f"text {i}", "a", n) for i in range(20) for n in range(40)]
    mixed = spark.createDataFrame(rows, "doc_id long, text string, source string, copy int")
    out = corpus_pipeline.cut_into_shards(spark, mixed, "")
    assert out.columns == ["doc_id", "text", "source", "shard", "slot"]
    shards = {}
    for r in out.collect():
        shards.setdefault(r.doc_id, []).append(r.shard)
    assert all(len(own) == 40 and len(set(own)) > 3 for own in shards.values())


def test_mixing_reaches_the_target_shares(spark, docs, empty):
    many = spark.range(20_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 == 0, "rare").otherwise("hot").alias("source"))
    n = Counter(r.source for r in mix_sources(many, weights={"rare": 1, "hot": 1}).collect())
    assert abs(n["rare"] - 10_000) < 600 and abs(n["hot"] - 10_000) < 600
    assert mix_sources(docs, epochs=50.0).select("doc_id").distinct().count() == 9
    assert mix_sources(empty).count() == 0


def test_measures_and_line_rules(spark, docs):
    text = "a b c d e f\na b c d e g\n\na b c d e f\nhome | about | news | shop"
    row = text_measures(spark.createDataFrame([(text,)], "text string")).first().measures
    words = text.split()
    runs = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    covered = {k for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1 for k in range(i, i + 5)}
    assert tuple(row) == (len(words), sum(map(len, words)), 3, 1, len(covered))
    cleaned = clean_lines(spark.createDataFrame([(text,)], "text string")).first()
    assert "home" not in cleaned.clean_text
    assert not cleaned.keep and cleaned.lost_share > 0.5  # the menu had most of the characters
    assert clean_lines(docs).filter("keep").count() == len(ODD)


def test_language_model_base_score_and_odd_rows(docs, empty):
    from math import isfinite, log10

    rows = score_texts(docs, MODEL, F.lit(True), common_words=100).collect()
    count = Counter(w for r in ODD for w in [*"".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in r[1] or "").split(), None])
    norm = sum(count.values()) + 0.5 * (len(count) + 1)
    blank = [r for r in rows if r.n_tokens == 1]
    assert len(rows) == len(ODD) and len(blank) == 4 and all(isfinite(r.score) and r.score < 0 for r in rows)
    assert all(abs(r.base_score - log10((count[None] + 0.5) / norm)) < 1e-9 for r in blank)
    assert all(r.n_known == r.n_tokens for r in rows)
    assert score_texts(empty, MODEL, F.lit(True)).count() == 0


def test_quality_model_tells_held_out_noise_from_prose(spark, docs):
    rows = [(i, prose(60) if i % 2 else " ".join(w + "%%%" for w in prose(60).split()), i % 2) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = fit_quality(table.drop("quality"), table.filter("doc_id < 400").select("doc_id", "quality"))
    held = table.filter("doc_id >= 400").select("quality", model.score(F.col("text")).alias("s")).collect()
    assert sum((r.s >= 0.5) == r.quality for r in held) >= 0.97 * len(held)
    assert docs.select(model.score(F.col("text")).alias("s")).filter("s between 0 and 1").count() == len(ODD)
    assert fit_quality(docs, table.limit(0)).temperature == 1.0


def test_texts_take_little_memory_beside_their_own():
    texts = pa.array([" ".join(row) for row in np.random.default_rng(1).choice(WORDS, (1000, 300))])
    vectors, weights = np.ones((BUCKETS, DIMS), np.float32), Weights(np.zeros(0, np.uint64), np.zeros(0))
    for work in (lambda: pooled(texts, vectors), lambda: [band_keys(*c, weights) for c in chunks(texts, SKETCH_BYTES, lower=True)]):
        work()  # tables that are made once
        tracemalloc.start()
        work()
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert most < 32e6


def test_lower_case_chunks_hold_every_text():
    texts = pa.array(["skipped", "ÀB c", None, "", "İX" * 9, "Z"]).slice(1)
    found = [bytes(data[a:b]).decode() for data, bounds in chunks(texts, 8, lower=True) for a, b in zip(bounds, bounds[1:])]
    assert found == ["àb c", "", "", "ix" * 9, "z"]


def test_licences_come_from_the_file_or_the_nearest_folder(spark):
    notice = "Licensed under the Apache License, Version 2.0."
    rows = [("a/LICENSE", "Released under the MIT License."), ("a/b/x.py", prose(40)), ("a/b/y.py", f"# {notice}\n{prose(40)}"),
            ("a/b/c/COPYING", notice), ("a/b/c/d/z.py", ""), ("q.py", None), (None, prose(9))]
    got = {r.path: (r.license, r.license_from) for r in scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got == {"a/LICENSE": ("MIT", "file"), "a/b/x.py": ("MIT", "a"), "a/b/y.py": ("Apache-2.0", "file"),
                   "a/b/c/COPYING": ("Apache-2.0", "file"), "a/b/c/d/z.py": ("Apache-2.0", "a/b/c"), "q.py": (None, None), None: (None, None)}

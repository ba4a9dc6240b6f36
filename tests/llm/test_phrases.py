"""Phrase mining against plain Python, on texts made up for the test."""

import random
import re
from collections import Counter

import numpy as np

from tidemark.llm import phrases
from tidemark.llm.phrases import Trie, mine_phrases

RANDOM = random.Random(6)


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def expected(rows: list[tuple], least: int, top: int) -> set[tuple]:
    counts, totals = Counter(), Counter()
    for lang, text in ((lang if lang is not None else "und", text) for _, lang, text in rows):
        for piece in re.split("[.,;:!?\n-\r]", lower(text or "")):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    frequent, found = {p: a for p, a in counts.items() if a >= least and len(p) > 2}, {}
    inside = {(lang, *words[i:j]) for (lang, *words), a in frequent.items() for i in range(len(words)) for j in range(i + 1, len(words) + 1)
              if j - i < len(words) and counts[(lang, *words[i:j])] <= a}
    for (lang, *words), a in frequent.items():
        if (lang, *words) not in inside:
            cuts = [(1000 * a * totals[lang] // (counts[(lang, *words[:k])] * counts[(lang, *words[k:])]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), counts[(lang, *words[:k])], counts[(lang, *words[k:])]))
    return {(lang, i, p.decode(), -a, left, right, totals[lang], -score) for lang, own in found.items()
            for i, (score, a, p, left, right) in enumerate(sorted(own)[:top], 1)}


def test_equals_plain_python(spark, monkeypatch):
    monkeypatch.setattr(phrases, "BLOCK_PHRASES", 50)  # several passes
    words = ["a", "B", "b", "É", "é", "of", "the", "new\x85york", "x" * 30, "😀", "#1"]
    rows = [(i, RANDOM.choice(["en", "de", None, ""]), " ".join(
        RANDOM.choice(words) + RANDOM.choice(["", "", "", "", "\t", ".", ", ", "\n", "!?"]) for _ in range(RANDOM.choice([0, 1, 3, 40]))))
        for i in range(900)] + [(1, "en", None), (1, "en", "of the new")] + [(2, "en", "in New York City hall")] * 30
    docs = spark.createDataFrame(rows, "rank long, lang string, text string").repartition(4)
    assert {tuple(r) for r in mine_phrases(docs, least=12, top=60).collect()} == expected(rows, 12, 60)


def test_empty_table_has_no_phrases(spark):
    assert mine_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_trie_knows_its_phrases_only():
    rng = np.random.default_rng(1)
    rows = np.unique((rng.pareto(0.6, (40_000, 3)) * 5).astype(np.int64) % 70_000, axis=0)
    known, other = rows[::2], rows[1::2]
    trie = Trie.of(known, 70_000)
    for asked, found in ((known, np.arange(len(known))), (other, np.full(len(other), -1))):
        states = np.zeros(len(asked), np.int64)
        for k in range(3):
            states = trie.step(states, asked[:, k])
        assert np.array_equal(np.where(states >= 0, trie.accepted[states], -1), found)
    assert len(trie.base) < 64 * len(known)

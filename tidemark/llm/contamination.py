"""Benchmark items inside documents, found by edit-distance hashing.

A CGK walk reads a run of words with a pointer that moves on or stays by a
random bit of the word under it.  Two runs that differ by a few edits fall back
into step, so their outputs agree in most places: edit distance has become
Hamming distance.  Sampling a few of those places gives a hash key.  Each item has
as many walks as a simulation needs to find edited copies with the target recall.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import free_name
from tidemark.llm.words import PUNCTUATION, WHITE, Alphabet, Words, chunks, find_words, mixed

ALPHABET = Alphabet(WHITE + PUNCTUATION)
#: Shorter items are common speech.
MIN_WORDS = 5
#: Longer items are cut into windows of up to so many words, each searched on its own.
LONGEST_WINDOW = 40
SAMPLES = 2
MOST_WALKS = 64
#: Few places are walked from, so their arrays are worth more text at a time.
CHUNK_BYTES = 4 << 20
#: Items that the tasks hold at a time; more items take more passes.
BLOCK_ITEMS = 20_000


def allowed_edits(words: int, similarity: float) -> int:
    return int(words * (1 - similarity) + 1e-9)


@lru_cache(maxsize=None)
def _steps(walk: int, size: int) -> list[int]:
    """The steps whose outputs make the key, one from each part of the walk.

    A walk moves on in every second step, so 1.5 steps a word stay inside the window."""
    place = np.random.default_rng([walk, size]).uniform(0.05, 0.95, SAMPLES)
    return [int(x) for x in (np.arange(SAMPLES) + place) * 1.5 * size / SAMPLES]


def _step_bits(words: np.ndarray, salt: np.uint64, step: int) -> np.ndarray:
    """Whether a walk moves on, by word.  Word hashes are random, so one turn of mixing parts the walks."""
    turned = (words + salt) * np.uint64(0xD6E8FEB86659FD93)
    turned ^= turned >> np.uint64(32)
    turned >>= np.uint64(step)
    turned &= np.uint64(1)
    return turned.view(np.int64)


def window_keys(words: np.ndarray, at: np.ndarray, size: int, walk: int) -> np.ndarray:
    """Keys of the windows of ``size`` words that start ``at`` the given words.

    ``words`` must reach ``size`` words beyond the last start."""
    salt, steps = mixed(np.array([walk + 1]))[0], _steps(walk, size)
    keys = np.full(len(at), walk * 64 + size, np.uint64)
    here = at.copy()
    for step in range(steps[-1] + 1):
        now = words[here]
        for _ in range(steps.count(step)):
            keys = mixed(keys + now)
        here += _step_bits(now, salt, step)
    return keys


@lru_cache(maxsize=None)
def walks_for(size: int, similarity: float, recall: float) -> int:
    """How many walks find windows with as many edits as ``similarity`` allows with
    probability ``recall``, by trying them on random windows."""
    rng, trials = np.random.default_rng(size), 1000
    room = 2 * size + 2
    left = rng.integers(1, 1 << 62, (trials, room), dtype=np.uint64)
    right = left.copy()
    for row in right:
        for _ in range(allowed_edits(size, similarity)):
            place, kind = rng.integers(size), rng.integers(3)
            if kind == 0:
                row[place] = rng.integers(1, 1 << 62, dtype=np.uint64)
            elif kind == 1:
                row[place + 1:] = row[place:-1].copy()
                row[place] = rng.integers(1, 1 << 62, dtype=np.uint64)
            else:
                row[place:-1] = row[place + 1:].copy()
    found, at = np.zeros(trials, bool), np.arange(trials) * room
    for walk in range(MOST_WALKS):
        found |= window_keys(left.ravel(), at, size, walk) == window_keys(right.ravel(), at, size, walk)
        if found.mean() >= recall:
            return walk + 1
    return MOST_WALKS


def edit_distance_within(items: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """For each row, the fewest word edits that turn some run of the window into the item."""
    places = np.arange(windows.shape[1] + 1, dtype=np.int32)
    best = np.zeros((len(windows), len(places)), np.int32)
    for i, words in enumerate(items.T, 1):
        now = best + 1
        np.minimum(now[:, 1:], best[:, :-1] + (windows != words[:, None]), out=now[:, 1:])
        now[:, 0] = i
        now -= places
        best = np.minimum.accumulate(now, axis=1, out=now)
        best += places
    return best.min(axis=1)


def word_pairs(words: np.ndarray) -> np.ndarray:
    """A hash of each word and the next one."""
    return mixed(words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:])


class Items(NamedTuple):
    """Benchmark items as word hashes, and the window keys that point to them."""

    ids: list
    words: list[np.ndarray]
    keys: np.ndarray  # sorted
    item: np.ndarray  # per key
    offset: np.ndarray  # per key: the window's first word in the item
    pairs: np.ndarray  # which low bits the hash of some word pair has
    walks: dict[int, int]  # by window size
    similarity: float

    @classmethod
    def of(cls, ids: list, texts: list[str], similarity: float = 0.8, recall: float = 0.97) -> Items:
        words = []
        for data, bounds in chunks(pa.array(texts, pa.string()), lower=True):
            found = find_words(data, bounds, ALPHABET)
            words += np.split(found.hashes, found.first[1:-1])
        keep = [i for i, own in enumerate(words) if len(own) >= MIN_WORDS]
        ids, words = [ids[i] for i in keep], [words[i] for i in keep]
        windows: dict[int, list[tuple[int, int]]] = {}  # size -> (item, offset)
        for i, own in enumerate(words):
            cuts = np.linspace(0, len(own), ceil(len(own) / LONGEST_WINDOW) + 1).astype(int)
            for a, b in zip(cuts, cuts[1:]):
                windows.setdefault(int(b - a), []).append((i, int(a)))
        first = np.cumsum([0, *map(len, words)])
        joined = np.concatenate([*words, np.zeros(2 * LONGEST_WINDOW, np.uint64)])
        walks = {size: walks_for(size, similarity, recall) for size in windows}
        keys, item, offset = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for size, own in windows.items():
            i, at = np.array(own).T
            for walk in range(walks[size]):
                keys.append(window_keys(joined, first[i] + at, size, walk))
                item.append(i)
                offset.append(at)
        keys, item, offset = map(np.concatenate, (keys, item, offset))
        order = np.argsort(keys, kind="stable")
        pairs = np.zeros(1 << (max(len(joined), 2048).bit_length() + 5), bool)
        pairs[(word_pairs(joined) & np.uint64(len(pairs) - 1)).astype(np.int64)] = True
        return cls(ids, words, keys[order], item[order], offset[order], pairs, walks, similarity)

    def starts(self, words: Words) -> Iterator[tuple[int, np.ndarray]]:
        """(size, places) where a window of that size may be an edited item.

        An edit breaks two word pairs at most, so the others of an item must stand
        there: few places in other texts have as many known pairs."""
        if len(words.hashes) < 2:
            return
        known = np.append(self.pairs[(word_pairs(words.hashes) & np.uint64(len(self.pairs) - 1)).astype(np.int64)], False)
        count = np.concatenate([[0], np.cumsum(known, dtype=np.int32)])
        sizes, last = sorted(self.walks), len(known)
        for group in (sizes[k:k + 6] for k in range(0, len(sizes), 6)):
            need = [size - 1 - 2 * allowed_edits(size, self.similarity) for size in group]
            reach = [size + allowed_edits(size, self.similarity) for size in group]
            ends = count[max(reach):]
            inside = np.concatenate([ends, np.full(last + 1 - len(ends), count[-1], np.int32)])[:last] - count[:-1]
            some = np.flatnonzero(inside >= min(need))
            for size, least, far in zip(group, need, reach):
                yield size, some[count[np.minimum(some + far, last)] - count[some] >= least]

    def search(self, texts: pa.Array) -> Iterator[list[dict]]:
        """The items in each text, with the best similarity and place of each."""
        for data, bounds in chunks(texts, CHUNK_BYTES, lower=True):
            words = find_words(data, bounds, ALPHABET)
            hits: list[dict] = [{} for _ in range(len(bounds) - 1)]
            padded = np.concatenate([words.hashes, np.zeros(2 * LONGEST_WINDOW, np.uint64)])
            found = [np.zeros((3, 0), np.int64)]
            for size, at in self.starts(words):
                text = np.searchsorted(words.first, at, "right") - 1
                for walk in range(self.walks[size] if len(at) else 0):
                    keys = window_keys(padded, at, size, walk)
                    low = np.searchsorted(self.keys, keys)
                    known = np.flatnonzero(self.keys[np.minimum(low, len(self.keys) - 1)] == keys)
                    low = low[known]
                    n = np.searchsorted(self.keys, keys[known], "right") - low
                    entry = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
                    window = np.repeat(known, n)
                    found.append(np.stack([self.item[entry], text[window], at[window] - self.offset[entry]]))
            for own in self._by_length(np.unique(np.concatenate(found, axis=1), axis=1)):
                for item, owner, place, score in self._verify(own, words):
                    if score > hits[owner].get(item, (0, 0))[0]:
                        hits[owner][item] = (score, place)
            yield from ([{"item": self.ids[i], "similarity": s, "first_word": p} for i, (s, p) in sorted(h.items())] for h in hits)

    def _by_length(self, found: np.ndarray) -> Iterator[np.ndarray]:
        """Parts of the columns (item, text, first word), each of items of one length."""
        length = np.array([len(x) for x in self.words], np.int64)[found[0]]
        order = np.argsort(length, kind="stable")
        lengths, first = np.unique(length[order], return_index=True)
        for size, own in zip(lengths, np.split(found[:, order], first[1:], axis=1)):
            most = max(1, (1 << 18) // int(size))
            for at in range(0, own.shape[1], most):
                yield own[:, at:at + most]

    def _verify(self, found: np.ndarray, words: Words) -> Iterator[tuple[int, int, int, float]]:
        """Compare items of one length with the item-sized windows at (text, first word)."""
        item, text, start = found
        own = np.stack([self.words[i] for i in item])
        size = own.shape[1]
        most = allowed_edits(size, self.similarity)
        place = np.arange(-most - 1, size + most + 1) + start[:, None]
        inside = (place >= words.first[text][:, None]) & (place < words.first[text + 1][:, None])
        windows = np.where(inside, words.hashes[np.clip(place, 0, len(words.hashes) - 1)], np.uint64(0))
        edits = edit_distance_within(own, windows)
        for k in np.flatnonzero(edits <= most):
            yield int(item[k]), int(text[k]), int(max(0, start[k] - words.first[text[k]])), float(1 - edits[k] / size)


def find_items(text: Column, items: Items) -> Column:
    """Array of the benchmark items in a text: (item, similarity, first_word)."""

    @F.arrow_udf("array<struct<item:long,similarity:double,first_word:long>>")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("item", pa.int64()), ("similarity", pa.float64()), ("first_word", pa.int64())]))
        for texts in batches:
            yield pa.array(list(items.search(texts)), kind)

    return search(text)


def mark_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                      item_text: str = "text", similarity: float = 0.8) -> DataFrame:
    """Add ``leaks``, the benchmark items that a document contains (with
    underscores before the name where ``docs`` has such a column).

    An item counts as contained when a run of the document's words turns into it
    with edits of at most ``1 - similarity`` of its words; case and punctuation
    don't count.  Exact copies are always found, copies with as many edits as allowed
    with a probability of 0.95 or more.  Items of fewer than 5 words are too short to
    tell a leak from common speech and are left out, as are NULL items.  NULL and
    empty texts have no leaks.  Tasks hold up to 20,000 items at a time; with more,
    every document is searched once for each such block.
    """
    leaks = free_name(docs, "leaks")
    wanted = benchmark.filter(F.col(item).isNotNull() & F.col(item_text).isNotNull())
    blocks = max(1, ceil(wanted.count() / BLOCK_ITEMS * 1.1))
    found = []
    for block in range(blocks):
        rows = wanted.filter(F.pmod(F.xxhash64(item), F.lit(blocks)) == block).select(item, item_text).distinct().collect()
        found.append(find_items(F.col(text), Items.of([r[0] for r in rows], [r[1] for r in rows], similarity)))
    return docs.withColumn(leaks, F.concat(*found) if len(found) > 1 else found[0])

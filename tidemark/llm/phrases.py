"""Phrases whose words stand together more often than by chance."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.words import Alphabet, chunks, find_words, mixed
from tidemark.sources.tables import stored

#: Marks that end a piece of text; phrases don't reach across them.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
ALPHABET = Alphabet(b" \t" + PIECE_ENDS)
LONGEST = 5
#: Phrases that tasks hold at a time; more phrases take more passes.
BLOCK_PHRASES = 2_000_000
DIGIT_BITS = 8


class Vocabulary(NamedTuple):
    """Frequent words of all languages.  A word's number is its place here."""

    hashes: np.ndarray  # of language and word, sorted

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The words' numbers, -1 for other words."""
        if not len(self.hashes):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, at, -1)


class Trie(NamedTuple):
    """A double-array trie: the child of state s by digit d is ``base[s] + d``
    if ``check`` there is s.  A word's number is read as digits of 8 bits, so a
    state has at most 256 children.  State 0 is the root."""

    base: np.ndarray
    check: np.ndarray
    accepted: np.ndarray  # number of the phrase that ends in a state, or -1
    digits: int  # of a word

    @classmethod
    def of(cls, phrases: np.ndarray, words: int) -> Trie:
        """``phrases``: a row of word numbers each, all different."""
        digits = max(1, -(-max(words - 1, 1).bit_length() // DIGIT_BITS))
        shifts = DIGIT_BITS * np.arange(digits - 1, -1, -1)
        steps = ((phrases[:, :, None] >> shifts) & ((1 << DIGIT_BITS) - 1)).reshape(len(phrases), -1)
        # Nodes are numbered level by level; a node's edge is (parent, digit).
        node, parents, codes, count = np.zeros(len(phrases), np.int64), [], [], 1
        for digit in steps.T:
            edges, inverse = np.unique(node << DIGIT_BITS | digit, return_inverse=True)
            parents.append(edges >> DIGIT_BITS)
            codes.append(edges & ((1 << DIGIT_BITS) - 1))
            node = count + inverse
            count += len(edges)
        parents, codes = np.concatenate(parents), np.concatenate(codes)
        first = np.searchsorted(parents, np.arange(count + 1))  # parents are in order
        offset, size = _fit_rows(first, codes)
        state = np.zeros(count, np.int64)
        state[1:] = offset[parents] + codes
        base, check, accepted = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
        base[state] = offset
        check[state[1:]] = state[parents]
        accepted[state[node]] = np.arange(len(phrases))
        return cls(base, check, accepted, digits)

    def step(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The states after one more word each, -1 where the trie has none."""
        for k in range(self.digits - 1, -1, -1):
            to = self.base[states] + ((words >> (DIGIT_BITS * k)) & ((1 << DIGIT_BITS) - 1))
            states = np.where((states >= 0) & (words >= 0) & (self.check[to] == states), to, -1)
        return states


def _fit_rows(first: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, int]:
    """An offset for each node so that no two children share a slot, and the number of slots.

    Nodes with many children go first.  All open nodes of a class try a random
    offset at once; those whose slots are free and not wanted by another stay
    there.  The array grows when few find a place."""
    children, rng = np.diff(first), np.random.default_rng(5)
    offset = np.zeros(len(children), np.int64)
    size = 1024 + 4 * len(codes)
    taken = np.zeros(size + (1 << DIGIT_BITS), bool)
    taken[0] = True  # the root
    claim = np.zeros(len(taken), np.int32)
    for low, high in ((65, 257), (17, 65), (5, 17), (2, 5), (1, 2)):
        left = np.flatnonzero((children >= low) & (children < high))
        tries = 0
        while len(left):
            some = left[:1 + size // (4 * high)]
            at = rng.integers(0, size, len(some))
            owner = np.repeat(np.arange(len(some)), children[some])
            edge = np.arange(len(owner)) + np.repeat(first[some] - np.cumsum(children[some]) + children[some], children[some])
            slots = at[owner] + codes[edge]
            claim[slots] = owner
            clash = taken[slots] | (claim[slots] != owner)
            fits = np.bincount(owner[clash], minlength=len(some)) == 0
            offset[some[fits]] = at[fits]
            taken[slots[fits[owner]]] = True
            left = np.concatenate([left[len(some):], some[~fits]])
            tries += 1
            if tries % 50 == 0:
                taken, claim = np.concatenate([taken, np.zeros(size, bool)]), np.zeros(len(taken) + size, np.int32)
                size *= 2
    return offset, len(taken)


def _language_hash(language: str) -> int:
    return int.from_bytes(blake2b(language.encode(), digest_size=8).digest(), "little")


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Runs of texts from (language, text) batches: their bytes, the words, the
    words' hashes with their language, the number of words that follow in the same
    piece (4 at most) and each text's language."""
    for batch in batches:
        languages = batch.column(0).to_pylist()
        tags = {name: _language_hash(name) for name in set(languages)}
        tag = np.array([tags[name] for name in languages], np.uint64)
        done = 0
        for data, bounds in chunks(batch.column(1)):
            found = find_words(data, bounds, ALPHABET)
            texts = len(bounds) - 1
            hashes = mixed(found.hashes + np.repeat(tag[done:done + texts], np.diff(found.first)))
            piece = np.cumsum(np.isin(data, np.frombuffer(PIECE_ENDS, np.uint8)))[found.starts] + found.owner()
            follow = np.zeros(len(hashes), np.int8)
            for k in range(1, LONGEST):
                follow[:-k][piece[k:] == piece[:-k]] = k
            yield data, found, hashes, follow, languages[done:done + texts]
            done += texts


def count_words(texts: DataFrame) -> DataFrame:
    """(language, word, hash, n) of the words of ``texts`` (language, text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for data, found, hashes, _, languages in _words(batches):
            kinds, at, n = np.unique(hashes, return_index=True, return_counts=True)
            order = np.argsort(at)
            at = at[order]
            # Every second of these slices is a word, the others are what lies between.
            cuts = np.append(np.stack([found.starts[at], found.ends[at]], axis=1).ravel(), len(data)).astype(np.int64)
            slices = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(ALPHABET.lower[data])])
            words = slices.take(pa.array(2 * np.arange(len(at)))).cast(pa.large_string()).cast(pa.string())
            language = pa.array(languages, pa.string()).take(pa.array(found.owner()[at]))
            yield pa.RecordBatch.from_arrays([language, words, pa.array(kinds[order].view(np.int64)), pa.array(n[order])],
                                             ["language", "word", "hash", "n"])

    return (texts.mapInArrow(count, "language string, word string, hash long, n long")
            .groupBy("language", "word", "hash").agg(F.sum("n").alias("n")))


def _longer_phrases(texts: DataFrame, vocabulary: Vocabulary, phrases: np.ndarray, least: int) -> np.ndarray:
    """Rows (phrase, next word, count) for the phrases that occur ``least`` times
    with that word after them.

    The states of all places in a text advance together, one word a step.  A place
    whose state is accepted and whose next word is frequent holds a candidate: no
    other longer phrase can be frequent.  Tasks count their candidates, and an
    exchange adds the counts up."""
    length, found = phrases.shape[1], []
    for block in range(0, len(phrases), BLOCK_PHRASES):
        shared = texts.sparkSession.sparkContext.broadcast(
            (vocabulary, Trie.of(phrases[block:block + BLOCK_PHRASES], len(vocabulary.hashes))))

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            vocabulary, trie = shared.value
            for _, _, hashes, follow, _ in _words(batches):
                numbers = vocabulary.numbers(hashes)
                place = np.flatnonzero((follow >= length) & (numbers >= 0))
                states = np.zeros(len(place), np.int64)
                for k in range(length):
                    states = trie.step(states, numbers[place + k])
                    place, states = place[states >= 0], states[states >= 0]
                after = numbers[place + length]
                known = after >= 0
                candidates, n = np.unique(trie.accepted[states[known]].astype(np.int64) << 32 | after[known], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(candidates), pa.array(n)], ["candidate", "n"])

        counts = (texts.mapInArrow(count, "candidate long, n long").groupBy("candidate").agg(F.sum("n").alias("n"))
                  .filter(F.col("n") >= least).toArrow())
        candidate, n = (counts.column(k).to_numpy() for k in range(2))
        found.append(np.stack([(candidate >> 32) + block, candidate & 0xFFFFFFFF, n], axis=1))
        shared.unpersist()
    return np.concatenate(found) if found else np.zeros((0, 3), np.int64)


def frequent_phrases(texts: DataFrame, least: int = 100) -> tuple[DataFrame, DataFrame]:
    """Phrases of 1 to 5 words that occur ``least`` times in a language of ``texts``
    (language, text): (language, phrase, words, n); and the words of each language
    (language, total)."""
    counted = stored(count_words(texts), "word-counts")
    frequent = counted.filter(F.col("n") >= least).orderBy("hash").toArrow()
    order = np.argsort(frequent.column("hash").to_numpy().view(np.uint64))
    frequent = frequent.take(pa.array(order))
    vocabulary = Vocabulary(frequent.column("hash").to_numpy().view(np.uint64))
    spark = texts.sparkSession
    phrases, tables = np.arange(len(order))[:, None], []
    n = frequent.column("n").to_numpy()
    while len(phrases):
        text = frequent.column("word").combine_chunks()
        parts = [text.take(pa.array(phrases[:, k])) for k in range(phrases.shape[1])]
        tables.append(pa.table({
            "language": frequent.column("language").combine_chunks().take(pa.array(phrases[:, 0])),
            "words": pa.ListArray.from_arrays(np.arange(len(phrases) + 1) * len(parts), pa.concat_arrays(parts).take(
                pa.array(np.arange(len(phrases) * len(parts)).reshape(len(parts), -1).T.ravel()))),
            "n": n}))
        if phrases.shape[1] == LONGEST:
            break
        longer = _longer_phrases(texts, vocabulary, phrases, least)
        phrases, n = np.concatenate([phrases[longer[:, 0]], longer[:, 1:2]], axis=1), longer[:, 2]
    schema = "language string, words array<string>, n long"
    found = spark.createDataFrame(pa.concat_tables(tables), schema) if tables else spark.createDataFrame([], schema)
    return stored(found, "phrases"), counted.groupBy("language").agg(F.sum("n").alias("total"))


def mine_phrases(docs: DataFrame, language: str = "lang", text: str = "text", least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` collocations of each language.

    A-Z count as a-z.  Punctuation and line ends part a text into pieces; phrases
    are 2 to 5 words in a row of a piece and must occur ``least`` times.  A phrase
    that occurs a times is cut in two after each of its words but the last.  With l
    and r as the two parts' counts and n as the words of the language, a cut scores
    floor(1000 * a * n / (l * r)); the lowest score counts, the first cut among equals.
    Phrases that always stand inside the same longer phrase are left out.

    Returns lang, rank, phrase, a, l, r, n and score, ordered by score and a, then
    by phrase.  A NULL language is 'und'; NULL and empty texts hold no words.
    """
    texts = docs.select(F.coalesce(F.col(language).cast("string"), F.lit("und")).alias("language"), F.col(text).alias("text"))
    phrases, totals = frequent_phrases(texts, least)
    length = F.size("words")
    longer = phrases.filter(length > 2)
    inner = (longer.select("language", F.explode(F.array(F.expr("slice(words, 1, size(words) - 1)"), F.expr("slice(words, 2, size(words) - 1)"))).alias("words"), "n")
             .groupBy("language", "words").agg(F.max("n").alias("inside")))
    kept = (phrases.filter(length > 1).join(inner, ["language", "words"], "left")
            .filter(F.col("inside").isNull() | (F.col("inside") < F.col("n"))))
    cuts = kept.select("language", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), length - 1)).alias("cut"))
    cuts = cuts.select("*", F.expr("slice(words, 1, cut)").alias("left"), F.expr("slice(words, cut + 1, size(words) - cut)").alias("right"))
    part = lambda side, count: phrases.select("language", F.col("words").alias(side), F.col("n").alias(count))
    scored = (cuts.join(part("left", "l"), ["language", "left"]).join(part("right", "r"), ["language", "right"])
              .join(totals, "language")
              .withColumn("score", F.expr("(cast(1000 * a as decimal(19, 0)) * cast(total as decimal(18, 0))) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")))
    lowest = scored.groupBy("language", "words").agg(F.min(F.struct("score", "cut", "a", "l", "r", "total")).alias("best"))
    rows = lowest.select(F.col("language").alias("lang"), F.array_join("words", " ").alias("phrase"), "best.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score"))

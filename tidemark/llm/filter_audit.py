"""How text filters interact: what each removes at every place of every order."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import WHITE, chunks, mixed
from tidemark.sources.tables import stored

#: What the transducer puts out for a byte.
POINT, CAPITAL, SYMBOL, OPENS = 1, 2, 4, 8
CHUNK_BYTES = 1 << 18
#: Words longer than this are compared as slices, not 8 bytes at a time.
LONG_WORD = 32


class TextFilters(NamedTuple):
    """Limits of the filters; a document fails

    * A with fewer than ``min_words`` words
    * B with fewer than ``min_distinct`` percent different words
    * C with more than ``max_capitals`` percent capitals A-Z among its characters
    * D with any of ``symbols``
    * E if its text equals that of a document with a smaller key
    """

    min_words: int = 200
    min_distinct: int = 50
    max_capitals: int = 2
    symbols: bytes = b"#$%&*|"

    def transducer(self) -> tuple[np.ndarray, np.ndarray]:
        """The state after each byte (1 inside a word, 0 between words) and the
        outputs by state and byte.  Continuation bytes of UTF-8 put out nothing."""
        after = np.ones(256, np.uint8)
        after[list(WHITE)] = 0
        out = np.zeros((2, 256), np.uint8)
        out[:, :128] = out[:, 192:] = POINT
        out[:, 65:91] |= CAPITAL
        out[:, list(self.symbols)] |= SYMBOL
        out[0, after == 1] |= OPENS
        return after, out.ravel()


def distinct_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """The number of different words of each text, by a hash table of word places.

    All words try their slot at once.  A word that meets an equal one of its own
    text is a repeat; equality is checked on the bytes.  The others move on to
    the next slot."""
    size = ends - starts
    eights = np.ndarray(len(data) + 1, "<u8", np.concatenate([data, np.zeros(8, np.uint8)]).tobytes(), strides=(1,))
    masks = np.append(np.uint64(0xFFFFFFFFFFFFFFFF) >> np.uint64(8) * np.arange(8, 0, -1, dtype=np.uint64).clip(max=7), np.uint64(0xFFFFFFFFFFFFFFFF))
    masks[0] = 0

    def piece(word: np.ndarray, k: int) -> np.ndarray:
        """Bytes k to k+8 of words, zeros after their ends."""
        return eights[np.minimum(starts[word] + k, len(data))] & masks[np.clip(size[word] - k, 0, 8)]

    word = np.arange(len(starts))
    head = piece(word, 0)
    tag = head + mixed(owner.astype(np.uint64) << np.uint64(32) | np.minimum(size, 1 << 31).astype(np.uint64))
    for k in range(8, LONG_WORD, 8):
        longer = np.flatnonzero(size > k)
        tag[longer] = mixed(tag[longer]) + piece(longer, k)
    longest = np.flatnonzero(size > LONG_WORD)
    tag[longest] += np.array([hash(data[starts[w]:ends[w]].tobytes()) for w in longest], np.int64).astype(np.uint64)
    slots = 1 << max(4, (2 * len(starts)).bit_length())
    slot = (mixed(tag) & np.uint64(slots - 1)).astype(np.int64)
    table = np.full(slots, -1, np.int64)
    new = np.zeros(len(starts), bool)
    while len(word):
        at = slot[word]
        free = table[at] < 0
        table[at[free]] = word[free]
        holder = table[at]
        new[word[holder == word]] = True
        same = (owner[word] == owner[holder]) & (size[word] == size[holder]) & (head[word] == head[holder])
        for k in range(8, LONG_WORD, 8):
            check = np.flatnonzero(same & (size[word] > k) & (holder != word))
            same[check] = piece(word[check], k) == piece(holder[check], k)
        for i in np.flatnonzero(same & (size[word] > LONG_WORD) & (holder != word)):
            a, b = word[i], holder[i]
            same[i] = np.array_equal(data[starts[a]:ends[a]], data[starts[b]:ends[b]])
        word = word[~same]
        slot[word] = (slot[word] + 1) & (slots - 1)
    return np.bincount(owner[new], minlength=texts)


def failed_filters(data: np.ndarray, bounds: np.ndarray, filters: TextFilters, tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """For each text, the sum of 1, 2, 4 and 8 for failing A, B, C and D."""
    after, outputs = tables
    texts, some = len(bounds) - 1, np.flatnonzero(np.diff(bounds))
    state = after[data]
    before = np.zeros(len(data), np.uint16)
    before[1:] = state[:-1]
    before[bounds[some]] = 0
    out = outputs[(before << 8) + data]
    closes = np.append(state[1:] == 0, True)
    closes[bounds[some + 1] - 1] = True
    starts, ends = np.flatnonzero(out & OPENS), np.flatnonzero(closes & (state == 1)) + 1
    first = np.searchsorted(starts, bounds)
    words = np.diff(first)
    distinct = distinct_words(data, starts, ends, np.repeat(np.arange(texts), words), texts)
    points, capitals, symbols = (np.zeros(texts, np.int64) for _ in range(3))
    if len(some):
        at = bounds[some]
        points[some] = np.add.reduceat(out & POINT, at, dtype=np.int64)
        capitals[some] = np.add.reduceat((out & CAPITAL) >> 1, at, dtype=np.int64)
        symbols[some] = np.bitwise_or.reduceat(out, at) & SYMBOL
    return ((words < filters.min_words) + 2 * (100 * distinct < filters.min_distinct * words)
            + 4 * (100 * capitals > filters.max_capitals * points) + 8 * (symbols > 0)).astype(np.int32)


def failures(text: Column, filters: TextFilters) -> Column:
    """:func:`failed_filters` as a column; a NULL text counts as empty."""

    @F.arrow_udf("int")
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tables = filters.transducer()
        for texts in batches:
            found = [failed_filters(*chunk, filters, tables) for chunk in chunks(texts, CHUNK_BYTES)]
            yield pa.array(np.concatenate(found) if found else np.zeros(0, np.int32))

    return judge(text)


def _filter_sets(docs: DataFrame, labels: DataFrame, key: str, text: str, part: str, filters: TextFilters) -> DataFrame:
    """(part, fails, n, good, toxic): documents by the set of filters they fail.

    First all documents count as failing E; then the first document of each text
    moves to the same set without E.  No document has to be joined with its copies."""
    marks = labels.groupBy(F.col(key).alias("key")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                       F.unhex(F.md5(F.coalesce(text, F.lit("")))).alias("text_key"), failures(F.col(text), filters).alias("fails"))
    rows = stored(rows.join(marks, "key", "left").fillna(0, ["good", "toxic"]), "failed-filters")
    sums = [F.sum(c).alias(c) for c in ("n", "good", "toxic")]
    every = rows.groupBy("part", (F.col("fails") + 16).alias("fails")).agg(F.count("*").alias("n"), *sums[1:])
    firsts = (rows.groupBy("text_key").agg(F.min(F.struct(F.col("key").isNull().alias("none"), "key", "part", "fails", "good", "toxic")).alias("first"))
              .select("first.*").groupBy("part", "fails").agg(F.count("*").alias("n"), *sums[1:]))
    left = firsts.select("part", F.col("fails") + 16, *(-F.col(c) for c in ("n", "good", "toxic")))
    return every.union(firsts).union(left).groupBy("part", "fails").agg(*sums)


def audit_filters(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", part: str = "source",
                  filters: TextFilters = TextFilters()) -> DataFrame:
    """What each of the five filters of :class:`TextFilters` removes, for every
    part of ``docs``, every order of the filters and every step of the order.

    ``labels`` (key, quality, toxic) marks good and toxic documents; a missing or
    NULL label marks none.  Returns part, filter_order, step (from 1) and these
    counts of the part's documents:

    * kept after the step, and removed by it
    * redundant: failing the step's filter, but removed earlier
    * unique_fails: failing that filter only
    * good_lost and toxic_lost: removed by the step, with that label
    * shapley: removed by the step's filter, summed over all orders

    A NULL text counts as empty and a NULL part as ''.  A document with a NULL key
    comes after all others; of rows equal in key and text one counts as the first,
    the others as copies.  An empty table gives no rows.
    """
    cells = _filter_sets(docs, labels, key, text, part, filters)
    # A filter's part in an order depends only on which filters came before it.
    place = cells.select("*", F.explode(F.sequence(F.lit(0), F.lit(4))).alias("filter")).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(31))).alias("before"), F.expr("shiftleft(1, filter)").alias("bit"))
    place = place.filter(F.col("before").bitwiseAND(F.col("bit")) == 0)
    fails_it, gone = F.col("fails").bitwiseAND(F.col("bit")) != 0, F.col("fails").bitwiseAND(F.col("before")) != 0
    total = lambda name, where, what="n": F.sum(F.when(where, F.col(what)).otherwise(0)).alias(name)
    places = place.groupBy("part", "filter", "before").agg(
        total("kept", ~fails_it & ~gone), total("removed", fails_it & ~gone), total("redundant", fails_it & gone),
        total("unique_fails", F.col("fails") == F.col("bit")), total("good_lost", fails_it & ~gone, "good"),
        total("toxic_lost", fails_it & ~gone, "toxic"))
    places = stored(places, "filter-places")
    steps = [("".join("ABCDE"[f] for f in order), k + 1, f, sum(1 << g for g in order[:k]))
             for order in permutations(range(5)) for k, f in enumerate(order)]
    orders = docs.sparkSession.createDataFrame(steps, "filter_order string, step int, filter int, before int")
    times = F.element_at(F.array(*(F.lit(factorial(k) * factorial(4 - k)) for k in range(5))), F.bit_count("before") + 1)
    shapley = places.groupBy("part", "filter").agg(F.sum(F.col("removed") * times).alias("shapley"))
    return (places.join(F.broadcast(orders), ["filter", "before"]).join(shapley, ["part", "filter"])  # 600 rows
            .select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"))

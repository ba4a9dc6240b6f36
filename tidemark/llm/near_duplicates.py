"""Near-duplicate documents by weighted MinHash over TF-IDF shingles."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import free_name
from tidemark.llm.words import PUNCTUATION, WHITE, Alphabet, chunks, find_words, mixed, shingles, sums_by_text
from tidemark.operators.components import connected_groups
from tidemark.operators.relational import bounded_broadcast
from tidemark.sources.tables import stored

ALPHABET = Alphabet(WHITE + PUNCTUATION)
SHINGLE_WORDS = 5
BANDS, ROWS = 12, 4
TURNS = 3
#: Texts of a band that are compared with each other in one piece.
BLOCK_TEXTS = 128
BLOCK_COLUMNS = 4096
#: A shingle counts as common from this share of all documents on.
COMMON_SHARE = 0.01
#: What the inverse document frequency takes off the weight of a shingle in all documents.
IDF_PART = 0.2
SKETCH_BYTES = 1 << 17
SKETCH_ROWS = 4096


class Weights(NamedTuple):
    """Common shingles (sorted hashes) and their weights; all others weigh 1."""

    common: np.ndarray
    weight: np.ndarray

    def of(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.common):
            return np.ones(len(hashes))
        place = np.minimum(np.searchsorted(self.common, hashes), len(self.common) - 1)
        return np.where(self.common[place] == hashes, self.weight[place], 1.0)


def text_shingles(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: (text number, hash, times), sorted."""
    hashes, first = shingles(find_words(data, bounds, ALPHABET), SHINGLE_WORDS)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(new)
    return text[at], hashes[at], np.diff(np.append(at, len(hashes)))


def frequent_shingles(texts: DataFrame, total: int) -> DataFrame:
    """Hashes of all shingles that can be in ``COMMON_SHARE`` of the ``total`` texts.

    Each batch of texts names the shingles in half that share of it.  Where a
    shingle isn't named, it adds up to less than half the share of all texts, so a
    common one is named often enough to make up the other half.  With n shingles in
    a text on average, at most 200 n pass, however small the batches are.
    """

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [text_shingles(*c)[1] for c in chunks(batch.column(0), SKETCH_BYTES, lower=True)]
            hashes, times = np.unique(np.concatenate(own) if own else np.zeros(0, np.uint64), return_counts=True)
            named = times >= COMMON_SHARE / 2 * len(batch.column(0))
            yield pa.RecordBatch.from_arrays([pa.array(hashes[named].view(np.int64)), pa.array(times[named])], ["hash", "n"])

    return (texts.mapInArrow(frequent, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
            .filter(F.col("n") >= COMMON_SHARE / 2 * total).select("hash"))


def shingle_weights(docs: DataFrame, text: str = "text") -> Weights:
    """Exact document frequencies of all shingles in at least 1 % of the documents.

    A first pass names the few shingles that can be so common, and a second one
    counts those in all documents.
    """
    texts = docs.select(text)
    total = docs.count()
    hashes = np.sort(frequent_shingles(texts, total).toPandas()["hash"].to_numpy(np.int64).view(np.uint64))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = np.zeros(len(hashes), np.int64)
        for batch in batches:
            for chunk in chunks(batch.column(0), SKETCH_BYTES, lower=True):
                own = text_shingles(*chunk)[1]
                place = np.minimum(np.searchsorted(hashes, own), len(hashes) - 1)
                times += np.bincount(place[hashes[place] == own], minlength=len(hashes))
        seen = np.flatnonzero(times)
        yield pa.RecordBatch.from_arrays([pa.array(hashes[seen].view(np.int64)), pa.array(times[seen])], ["hash", "n"])

    if not len(hashes):
        return Weights(hashes, np.zeros(0))
    counts = (texts.mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
              .filter(F.col("n") >= COMMON_SHARE * total).toPandas())
    common = counts["hash"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(common)
    rarity = np.log(total / counts["n"].to_numpy(float)) / np.log(1 / COMMON_SHARE)
    return Weights(common[order], (1 - IDF_PART * (1 - rarity))[order])


@cache
def _draws() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random variables of the sampling for 2^14 kinds of shingles: r, ln c and beta."""
    rng, shape = np.random.default_rng(41), (1 << 14, BANDS * ROWS)
    r = rng.gamma(2, 1, shape).astype(np.float32)
    return r, np.log(rng.gamma(2, 1, shape)).astype(np.float32), rng.random(shape, np.float32)


def band_keys(data: np.ndarray, bounds: np.ndarray, weights: Weights) -> np.ndarray:
    """One key for each text and band, by improved consistent weighted sampling.

    Two texts agree in a sample with the probability of their weighted Jaccard
    similarity; a key joins ``ROWS`` samples.  Texts without words have zeros."""
    text, hashes, times = text_shingles(data, bounds)
    log_w = np.log(weights.of(hashes) * (1 + np.log(times))).astype(np.float32)[:, None]
    r_all, ln_c, beta_all = _draws()
    least = np.full((len(bounds) - 1, BANDS * ROWS), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(hashes), SKETCH_ROWS):
        own, part = slice(at, at + SKETCH_ROWS), text[at:at + SKETCH_ROWS]
        kind = (hashes[own] >> np.uint64(50)).astype(np.int64)
        r, beta = r_all[kind], beta_all[kind]
        t = np.floor(log_w[own] / r + beta)
        rank = ln_c[kind] - r * (t - beta + 1)
        # Floats as integers of the same order, then the sample's identity in the low half.
        bits = rank.view(np.int32)
        bits = np.where(bits < 0, ~bits, bits | np.int32(-2147483648)).view(np.uint32).astype(np.uint64)
        name = (hashes[own].astype(np.uint32)[:, None] + t.astype(np.int32).view(np.uint32) * np.uint32(2654435761)).astype(np.uint64)
        first = np.flatnonzero(np.diff(part, prepend=-1))
        found = np.minimum.reduceat((bits << np.uint64(32)) | name, first, axis=0)
        least[part[first]] = np.minimum(least[part[first]], found)
    samples = (least & np.uint64(0xFFFFFFFF)).reshape(-1, BANDS, ROWS)
    keys = np.arange(BANDS, dtype=np.uint64)[None, :] + np.uint64(1)
    for row in range(ROWS):
        keys = mixed(keys * np.uint64(31) + samples[:, :, row])
    keys[np.bincount(text, minlength=len(keys)) == 0] = 0
    return keys


def weighted_shingles(texts: pa.Array, weights: Weights) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: (text number, hash, weight), sorted."""
    at, found = 0, [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0))]
    for data, bounds in chunks(texts, SKETCH_BYTES, lower=True):
        text, hashes, times = text_shingles(data, bounds)
        found.append((text + at, hashes, weights.of(hashes) * (1 + np.log(times))))
        at += len(bounds) - 1
    text, hashes, weight = (np.concatenate(x) for x in zip(*found))
    return text, hashes, weight


def weighted_jaccard(left: pa.Array, right: pa.Array, weights: Weights) -> np.ndarray:
    """Exact similarity of the texts in each row; 1 for two texts without words."""
    sides = [weighted_shingles(texts, weights) for texts in (left, right)]
    row, hashes, weight = (np.concatenate(x) for x in zip(*sides))
    order = np.lexsort((hashes, row))
    row, hashes, weight = row[order], hashes[order], weight[order]
    same = np.flatnonzero((hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1]))
    first = np.searchsorted(row, np.arange(len(left) + 1))
    shared = np.zeros(len(row))
    shared[same] = np.minimum(weight[same], weight[same + 1])
    both, total = sums_by_text(shared, first), sums_by_text(weight, first)
    return np.where(total > 0, both / np.maximum(total - both, 1e-12), 1.0)


def _similar(left: Column, right: Column, weights: Weights) -> Column:
    @F.arrow_udf("double")
    def compare(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for a, b in batches:
            parts = [weighted_jaccard(a.slice(at, 256), b.slice(at, 256), weights) for at in range(0, len(a), 256)]
            yield pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return compare(left, right)


def similar_pairs(texts: pa.Array, wanted: np.ndarray, weights: Weights, similarity: float) -> Iterator[tuple[int, int]]:
    """The ``wanted`` pairs (a square of booleans) of similar texts.

    What two texts share, the sum of the lesser weights, is at most the sum of
    the weights' geometric means.  One matrix product gives that bound for all
    pairs, and those that it leaves are compared exactly."""
    text, hashes, weight = weighted_shingles(texts, weights)
    first = np.searchsorted(text, np.arange(len(texts) + 1))
    total = sums_by_text(weight, first)
    _, column, times = np.unique(hashes, return_inverse=True, return_counts=True)
    several = times > 1
    some = np.flatnonzero(several[column])
    some = some[np.argsort(column[some], kind="stable")]
    column = (np.cumsum(several) - 1)[column[some]]
    most = np.zeros(wanted.shape, np.float32)
    for at in range(0, int(several.sum()), BLOCK_COLUMNS):
        low, high = np.searchsorted(column, [at, at + BLOCK_COLUMNS])
        part = np.zeros((len(texts), min(BLOCK_COLUMNS, int(several.sum()) - at)), np.float32)
        part[text[some[low:high]], column[low:high] - at] = np.sqrt(weight[some[low:high]])
        most += part @ part.T
    least = similarity / (1 + similarity) * (total[:, None] + total[None, :])
    for a, b in np.argwhere(wanted & (most >= least * 0.999)):
        left, right = slice(first[a], first[a + 1]), slice(first[b], first[b + 1])
        _, i, j = np.intersect1d(hashes[left], hashes[right], assume_unique=True, return_indices=True)
        both = np.minimum(weight[left][i], weight[right][j]).sum()
        if both >= similarity * (total[a] + total[b] - both):
            yield int(a), int(b)


def text_key(text: Column) -> Column:
    """16 bytes that stand for a text; NULL for a NULL text."""
    return F.unhex(F.md5(text))


def similar_texts(docs: DataFrame, text: str = "text", similarity: float = 0.8) -> DataFrame:
    """Groups of different texts linked by weighted Jaccard similarity:
    (node, group), both text keys, for every text that has a link.

    Equal texts count once.  Texts that share a band key are compared with one
    leader among them: in the first turn with the least of their leaders, later
    with all of them.  Each further turn has other leaders and only the texts that
    share a key but not yet a group.  This joins most copies at little cost.  After
    ``TURNS`` turns all texts that still share a key but no group are compared with
    each other, so every similar pair with a common key ends up in one group.
    """
    weights = shingle_weights(docs, text)

    @F.arrow_udf("array<long>")
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            keys = [band_keys(*c, weights) for c in chunks(texts, SKETCH_BYTES, lower=True)]
            flat = np.concatenate(keys).ravel().view(np.int64) if keys else np.zeros(0, np.int64)
            yield pa.FixedSizeListArray.from_arrays(pa.array(flat), BANDS).cast(pa.list_(pa.int64()))

    keyed = docs.filter(F.col(text).isNotNull()).select(text_key(F.col(text)).alias("node"), F.col(text).alias("text"))
    bands = stored(keyed.select("node", F.explode(sketch("text")).alias("band")).filter("band != 0").distinct(), "bands")
    open_bands = _divided(bands.withColumn("group", F.col("node")))
    texts = stored(keyed.join(open_bands.select("node").distinct(), "node", "left_semi").dropDuplicates(["node"]), "texts")
    groups = texts.select("node", F.col("node").alias("group"))
    for turn in range(TURNS):
        order = F.col("node") if turn == 0 else F.xxhash64(F.lit(turn), "band", "node")
        leaders = (open_bands.groupBy("band").agg(F.min(F.struct(order.alias("order"), "node", "group")).alias("lead"))
                   .select("band", F.col("lead.node").alias("b"), F.col("lead.group").alias("b_group")))
        pairs = open_bands.join(leaders, "band").filter("group != b_group").withColumnsRenamed({"node": "a", "group": "a_group"})
        if turn == 0:
            pairs = pairs.groupBy("a", "a_group").agg(F.min(F.struct("b", "b_group")).alias("lead")).select("a", "a_group", "lead.*")
        else:
            pairs = pairs.select("a", "a_group", "b", "b_group").distinct()
        similar = (pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("a_text")), "a")
                   .join(texts.select(F.col("node").alias("b"), F.col("text").alias("b_text")), "b")
                   .withColumn("similarity", _similar(F.col("a_text"), F.col("b_text"), weights)))
        merged = connected_groups(similar.filter(F.col("similarity") >= similarity)
                                  .select(F.col("a_group").alias("a"), F.col("b_group").alias("b")))
        groups = _joined_up(groups, merged)
        open_bands = _divided(_joined_up(open_bands, merged))
    merged = connected_groups(_links_within_bands(open_bands, texts, weights, similarity))
    groups = stored(_joined_up(groups, merged), "groups")
    several = groups.groupBy("group").agg(F.count("*").alias("n")).filter("n > 1")
    return groups.join(several, "group").select("node", "group")


def _joined_up(rows: DataFrame, merged: DataFrame) -> DataFrame:
    """``rows`` with each group replaced by the one that it was merged into."""
    merged = merged.select(F.col("node").alias("group"), F.col("group").alias("new_group"))
    return rows.join(merged, "group", "left").withColumn("group", F.coalesce("new_group", "group")).drop("new_group")


def _links_within_bands(bands: DataFrame, texts: DataFrame, weights: Weights, similarity: float) -> DataFrame:
    """Links (a, b) between groups with similar texts in one of the ``bands``.

    The texts of a band are dealt into blocks, and each pair of blocks is one piece
    of work, so a crowded band spreads over many tasks.  A group of many texts has
    blocks of its own, which are not compared with each other.
    """
    sizes = bands.groupBy("band", "group").agg(F.count("*").alias("n"))
    sizes = sizes.withColumn("own", F.when(F.col("n") >= BLOCK_TEXTS, F.col("group")))
    sets = (sizes.groupBy("band", "own").agg(F.ceil(F.sum("n") / BLOCK_TEXTS).alias("blocks"))
            .groupBy("band").agg(F.collect_list(F.struct("own", "blocks")).alias("sets")))
    number = lambda own, part: F.xxhash64("band", F.coalesce(own, F.lit(b"")), part)
    mine = F.coalesce(*(F.get(F.filter("sets", own), F.lit(0)) for own in (
        lambda s: s.own == F.col("group"), lambda s: s.own.isNull())))
    rows = (bands.join(sets, "band").withColumn("mine", mine)
            .withColumn("block", number(F.col("mine.own"), F.pmod(F.xxhash64("node"), F.col("mine.blocks"))))
            .withColumn("set", F.explode(F.filter("sets", lambda s: s.own.isNull() | (s.own != F.col("group")))))
            .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("set.blocks") - 1)))
            .withColumn("other", number(F.col("set.own"), F.col("part"))))
    pieces = rows.select(F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "group")

    def compare(piece: pa.Table) -> pa.Table:
        piece = piece.combine_chunks()
        names = piece["group"].to_pylist()
        group = np.unique(np.array([n.hex() for n in names]), return_inverse=True)[1]
        block = piece["block"].to_numpy()
        wanted = np.triu(group[:, None] != group[None, :])
        if piece["low"][0] != piece["high"][0]:
            wanted &= block[:, None] != block[None, :]
        found = {(names[a], names[b]) for a, b in similar_pairs(piece["text"], wanted, weights, similarity)} if wanted.any() else set()
        return pa.table({"a": pa.array([a for a, _ in found], pa.binary()), "b": pa.array([b for _, b in found], pa.binary())})

    return pieces.join(texts, "node").groupBy("low", "high").applyInArrow(compare, "a binary, b binary")


def _divided(bands: DataFrame) -> DataFrame:
    """Rows (band, node, group) of the bands whose texts are in several groups."""
    several = bands.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low != high")
    return stored(bands.join(several.select("band"), "band").select("band", "node", "group"), "open-bands")


def group_near_duplicates(docs: DataFrame, text: str = "text", similarity: float = 0.8) -> DataFrame:
    """Add ``copy_group`` to every document: equal for equal and similar texts.

    Texts are compared as sets of five-word runs without case and punctuation,
    weighted by TF-IDF; a text of fewer words is one run.  A document whose text
    is NULL has a NULL group and is no copy of anything; empty texts are copies of
    each other.  The name gets underscores where ``docs`` has such a column.
    """
    group, node, linked = (free_name(docs, x) for x in ("copy_group", "text_key", "linked_group"))
    groups = similar_texts(docs, text, similarity).select(F.col("node").alias(node), F.col("group").alias(linked))
    return (docs.withColumn(node, text_key(F.col(text))).join(bounded_broadcast(groups), node, "left")
            .select(*(F.col(f"`{c}`") for c in docs.columns), F.hex(F.coalesce(linked, node)).alias(group)))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = 0.8) -> DataFrame:
    """One document of each group of equal or similar texts: the one with the least
    key.  Documents without a text all stay."""
    grouped = group_near_duplicates(docs, text, similarity)
    group, number = grouped.columns[-1], free_name(grouped, "number")
    # Spark keeps one row per group in each task before the exchange.
    first = Window.partitionBy(group).orderBy(F.col(key).asc_nulls_last(), F.col(text))
    kept = grouped.filter(F.col(group).isNotNull()).withColumn(number, F.row_number().over(first)).filter(F.col(number) == 1)
    return kept.drop(number).union(grouped.filter(F.col(group).isNull())).drop(group)

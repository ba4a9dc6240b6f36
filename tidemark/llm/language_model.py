"""Probability of texts under a subword unigram model, over all segmentations.

The pieces are those of an existing SentencePiece vocabulary.  Their
probabilities start from the ranks that the vocabulary file gives and are then
fitted to the word counts of the corpus.  A word's probability is the sum over
all ways to write it as pieces; a text is its words followed by one end mark.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import WHITE, Alphabet, Words, chunks, find_words, sums_by_text
from tidemark.sources.tables import stored

ALPHABET = Alphabet(WHITE)
WORD_CHUNK = 4 << 20
#: Cells of one block of the lattice: words times their bytes.
BLOCK_CELLS = 400_000
#: Words whose counts every task holds; the others are joined.
COMMON_WORDS = 1 << 19


class Pieces(NamedTuple):
    """A trie of the vocabulary's pieces as byte strings; a blank marks a word's start."""

    column: np.ndarray  # byte -> column of ``step``
    step: np.ndarray  # node, column -> node; 0 is no node, 1 the root
    piece: np.ndarray  # node -> number of the piece that ends there, or -1
    start: np.ndarray  # weights to start from


@cache
def load_pieces(path: str) -> Pieces:
    """Read the pieces that lower-case words can use, and every single byte."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    weight: dict[bytes, float] = {bytes([b]): 1e-6 for b in range(256) if b not in WHITE and not 65 <= b < 91}
    weight[b" "] = 1e-6
    for i in range(model.vocab_size()):
        if model.is_control(i) or model.is_unknown(i) or model.is_byte(i):
            continue
        piece = model.id_to_piece(i).replace("▁", " ").encode()
        if b" " not in piece[1:] and not any(65 <= b < 91 for b in piece) and (piece == b" " or piece.strip()):
            # The file ranks pieces by merge order: scores -1, -2, ...  Word parts follow Zipf's law.
            weight[piece] = weight.get(piece, 0) + 1 / (10 + min(-model.get_score(i), 1e6))
    used = sorted({b for piece in weight for b in piece})
    column = np.zeros(256, np.int64)
    column[used] = np.arange(1, len(used) + 1)
    nodes: list[dict[int, int]] = [{}, {}]
    ends = [-1, -1]
    for number, piece in enumerate(weight):
        node = 1
        for b in piece:
            if b not in nodes[node]:
                nodes[node][b] = len(nodes)
                nodes.append({})
                ends.append(-1)
            node = nodes[node][b]
        ends[node] = number
    step = np.zeros((len(nodes), len(used) + 1), np.int32)
    for node, after in enumerate(nodes):
        for b, to in after.items():
            step[node, column[b]] = to
    start = np.array(list(weight.values()))
    return Pieces(column, step, np.array(ends), start / start.sum())


def _blocks(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Words in blocks of similar length, longest first: (their numbers, bytes as
    [position, word] with a blank before each word, lengths with that blank)."""
    lengths = ends - starts + 1
    order = np.argsort(-lengths, kind="stable")
    at = 0
    while at < len(order):
        longest = int(lengths[order[at]])
        own = order[at:at + max(1, BLOCK_CELLS // longest)]
        place = np.arange(longest - 1)[:, None] + starts[own]
        letters = np.full((longest, len(own)), 32, np.uint8)
        letters[1:] = np.where(place < ends[own], ALPHABET.lower[data[np.minimum(place, len(data) - 1)]], 0)
        yield own, letters, lengths[own]
        at += len(own)


def _arcs(pieces: Pieces, letters: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """All pieces inside the words by start position: (start, end, words, piece numbers)."""
    columns = pieces.column[letters]
    longer = np.searchsorted(-lengths, -np.arange(len(letters)), "left")  # words longer than each position
    for start in range(len(letters)):
        words, node = np.arange(longer[start]), np.ones(longer[start], np.int64)
        for end in range(start, len(letters)):
            if end > start:
                inside = np.searchsorted(words, longer[end])
                words, node = words[:inside], node[:inside]
            node = pieces.step[node, columns[end, words]]
            words, node = words[node > 0], node[node > 0]
            if not len(words):
                break
            number = pieces.piece[node]
            if (found := number >= 0).any():
                yield start, end + 1, words[found], number[found]


def word_log_probabilities(pieces: Pieces, log_p: np.ndarray, data: np.ndarray, starts: np.ndarray,
                           ends: np.ndarray) -> np.ndarray:
    """Natural log of each word's probability summed over all its segmentations."""
    out = np.zeros(len(starts))
    for own, letters, lengths in _blocks(data, starts, ends):
        forward = np.full((len(letters) + 1, len(own)), -np.inf)
        forward[0] = 0
        for start, end, words, number in _arcs(pieces, letters, lengths):
            forward[end, words] = np.logaddexp(forward[end, words], forward[start, words] + log_p[number])
        out[own] = forward[lengths, np.arange(len(own))]
    return out


def expected_pieces(pieces: Pieces, log_p: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                    counts: np.ndarray) -> np.ndarray:
    """How often each piece is used in expectation, over ``counts`` of each word."""
    total = np.zeros(len(log_p))
    for own, letters, lengths in _blocks(data, starts, ends):
        forward = np.full((len(letters) + 1, len(own)), -np.inf)
        forward[0] = 0
        arcs = []
        for start, end, words, number in _arcs(pieces, letters, lengths):
            forward[end, words] = np.logaddexp(forward[end, words], forward[start, words] + log_p[number])
            arcs.append((start, end, words, number))
        whole = forward[lengths, np.arange(len(own))]
        backward = np.full_like(forward, -np.inf)
        backward[lengths, np.arange(len(own))] = 0
        for start, end, words, number in sorted(arcs, key=lambda a: -a[0]):
            after = log_p[number] + backward[end, words]
            backward[start, words] = np.logaddexp(backward[start, words], after)
            total += np.bincount(number, np.exp(forward[start, words] + after - whole[words]) * counts[own][words], len(total))
    return total


def _distinct(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the first of each distinct word, and each word's place among them."""
    _, first, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
    return first, inverse


def count_words(docs: DataFrame, text: str, train: Column) -> DataFrame:
    """Every distinct word of ``docs``: (hash, word, n, n_train), the counts in all
    documents and in those where ``train`` holds."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flags, at = batch.column(1).fill_null(False).to_numpy(zero_copy_only=False), 0
            for data, bounds in chunks(batch.column(0), WORD_CHUNK):
                words = find_words(data, bounds, ALPHABET)
                first, inverse = _distinct(words)
                own = flags[at:at + len(bounds) - 1][words.owner()]
                at += len(bounds) - 1
                # Words and the gaps between them as one array; every second entry is a word.
                ends = np.column_stack([words.starts, words.ends]).ravel()
                spans = pa.LargeBinaryArray.from_buffers(pa.large_binary(), max(0, len(ends) - 1), [
                    None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(ALPHABET.lower[data])])
                yield pa.RecordBatch.from_arrays([
                    pa.array(words.hashes[first].view(np.int64)), spans.take(pa.array(2 * first)).cast(pa.binary()),
                    pa.array(np.bincount(inverse, minlength=len(first))),
                    pa.array(np.bincount(inverse, own, len(first)).astype(np.int64))], ["hash", "word", "n", "n_train"])

    rows = docs.select(F.col(text).alias("text"), train.alias("train"))
    return (rows.mapInArrow(count, "hash long, word binary, n long, n_train long")
            .groupBy("hash", "word").agg(F.sum("n").alias("n"), F.sum("n_train").alias("n_train")))


class LanguageModel(NamedTuple):
    """Log probabilities of the pieces of a vocabulary file and of the end mark."""

    path: str
    log_p: np.ndarray
    log_end: float

    def text_scores(self, data: np.ndarray, words: Words, first: np.ndarray, inverse: np.ndarray) -> np.ndarray:
        """log10 probability of each text of a chunk."""
        by_word = word_log_probabilities(load_pieces(self.path), self.log_p, data, words.starts[first], words.ends[first])
        return (sums_by_text(by_word[inverse], words.first) + self.log_end) / np.log(10)


def fit_language_model(counts: DataFrame, n_texts: int, path: str, rounds: int = 3) -> LanguageModel:
    """Fit the piece probabilities to word counts (word, n_train) by expectation
    maximisation, and the end mark's to ``n_texts``.  ``path`` is the vocabulary
    file on the driver and every executor.  Without training words the
    vocabulary's own ranks decide."""
    log_p = np.log(load_pieces(path).start)
    log_end = float(np.log(1e-3))
    seen = counts.filter("n_train > 0").select("word", "n_train")
    for _ in range(rounds):
        def expect(batches: Iterator[pa.RecordBatch], now: np.ndarray = log_p) -> Iterator[pa.RecordBatch]:
            pieces, total = load_pieces(path), np.zeros(len(now))
            for batch in batches:
                words = batch.column(0).cast(pa.large_binary())
                _, offsets, data = words.buffers()
                bounds = np.frombuffer(offsets, np.int64)[words.offset:words.offset + len(words) + 1]
                total += expected_pieces(pieces, now, np.frombuffer(data, np.uint8), bounds[:-1], bounds[1:],
                                         batch.column(1).to_numpy().astype(float))
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["piece", "n"])

        found = seen.mapInArrow(expect, "piece long, n double").groupBy("piece").agg(F.sum("n").alias("n")).toPandas()
        if not len(found):
            break
        used = np.full(len(log_p), 0.1)  # every piece stays possible
        used[found["piece"].to_numpy(np.int64)] += found["n"].to_numpy()
        log_p = np.log(used / (used.sum() + n_texts + 1))
        log_end = float(np.log((n_texts + 1) / (used.sum() + n_texts + 1)))
    return LanguageModel(path, log_p, log_end)


def _common(counts: DataFrame, most: int) -> tuple[int, np.ndarray, np.ndarray]:
    """The least count such that at most ``most`` words have it, and those words'
    hashes (sorted) with their training counts."""
    steps = counts.groupBy(F.floor(F.log2("n") * 8).alias("step")).agg(F.count("*").alias("words")).collect()
    least, total = 1 << 62, 0
    for row in sorted(steps, reverse=True):
        total += row.words
        if total > most:
            break
        least = int(np.ceil(2 ** (row.step / 8) - 1e-9))
    found = counts.filter(F.col("n") >= least).select("hash", "n_train").toPandas()
    hashes = found["hash"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return least, hashes[order], found["n_train"].to_numpy(np.int64)[order]


def score_texts(docs: DataFrame, path: str, train: Column, key: str = "doc_id", text: str = "text",
                common_words: int = COMMON_WORDS) -> DataFrame:
    """Score every text with a model learnt from the documents where ``train`` holds.

    Words are runs without white space, A-Z lower-cased; every text has one end
    mark more.  Returns per row of ``docs``: the key, ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (whole-word
    unigram model with half a count added to every word and one unseen word) and
    ``score`` (subword lattice model), both log10 probabilities.  NULL and empty
    texts are an end mark alone.

    Counts of the ``common_words`` most frequent words are in every task; the
    other words of each text are looked up by a join, so no frequent word makes a
    join key.
    """
    counts = stored(count_words(docs, text, train), "word-counts")
    n_texts = docs.filter(train).count()
    sums = counts.agg(F.sum("n_train"), F.count_if(F.col("n_train") > 0)).first()
    total, distinct = (sums[0] or 0) + n_texts, sums[1] + (n_texts > 0)
    norm = total + 0.5 * (distinct + 1)
    model = fit_language_model(counts, n_texts, path)
    _, common, common_counts = _common(counts, common_words)
    shape = "n_tokens long, n_known long, base_score double, score double, rare array<long>"

    @F.arrow_udf(f"struct<{shape.replace(' ', ':').replace(',:', ',')}>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [[] for _ in range(6)]
            for data, bounds in chunks(texts, WORD_CHUNK):
                words = find_words(data, bounds, ALPHABET)
                first, inverse = _distinct(words)
                hashes = words.hashes[first]
                place = np.minimum(np.searchsorted(common, hashes), max(0, len(common) - 1))
                known = common[place] == hashes if len(common) else np.zeros(len(hashes), bool)
                seen = np.where(known, common_counts[place], 0) if len(common) else np.zeros(len(hashes), np.int64)
                log_base = np.where(known, np.log10((seen + 0.5) / norm), 0.0)
                rare = ~known[inverse]
                values = (np.diff(words.first) + 1, sums_by_text((seen > 0).astype(np.int64)[inverse], words.first) + (n_texts > 0),
                          sums_by_text(log_base[inverse], words.first) + np.log10((n_texts + 0.5) / norm),
                          model.text_scores(data, words, first, inverse),
                          sums_by_text(rare.astype(np.int64), words.first), words.hashes[rare].view(np.int64))
                for part, value in zip(parts, values):
                    part.append(value)
            tokens, known_tokens, base, lattice, n_rare, rare_words = (np.concatenate(p) if p else np.zeros(0, np.int64) for p in parts)
            ends = np.concatenate([[0], np.cumsum(n_rare)]).astype(np.int32)
            yield pa.StructArray.from_arrays([
                pa.array(tokens, pa.int64()), pa.array(known_tokens, pa.int64()), pa.array(base, pa.float64()),
                pa.array(lattice, pa.float64()), pa.ListArray.from_arrays(ends, pa.array(rare_words, pa.int64()))],
                ["n_tokens", "n_known", "base_score", "score", "rare"])

    scored = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"),
                                score(F.col(text)).alias("s")).select("row", "key", "s.*"), "text-scores")
    looked_up = (scored.select("row", F.explode("rare").alias("hash"))
                 .groupBy("row", "hash").agg(F.count("*").alias("times"))
                 .join(counts.select("hash", "n_train"), "hash")
                 .groupBy("row").agg(F.sum(F.when(F.col("n_train") > 0, F.col("times"))).alias("known"),
                                     F.sum(F.col("times") * F.log10((F.col("n_train") + 0.5) / norm)).alias("base")))
    return scored.join(looked_up, "row", "left").select(
        F.col("key").alias(key), "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("base", F.lit(0.0))).alias("base_score"), "score")

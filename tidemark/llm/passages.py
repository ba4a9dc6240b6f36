"""Passages that earlier documents hold too, found with suffix arrays.

No suffix array of a whole corpus fits one machine.  So each window of ``length``
bytes is sent to a task that its own content names: the least hash of the short
runs (grams) inside it.  Equal windows have the same name, neighbouring windows
mostly share one and travel together as a segment.  A first exchange of names alone
finds those that two documents share; only their segments move.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import free_name
from tidemark.llm.words import chunks, mixed
from tidemark.sources.tables import stored

GRAM = 20
CHUNK_BYTES = 1 << 18
#: A repeating text has one name for all its windows; its segments are cut after so many.
SEGMENT_WINDOWS = 256
#: Names that a task compares at a time, and bytes of segments.
BUCKET_NAMES, BATCH_BYTES = 1 << 16, 8 << 20
#: A name in more documents than this has each of its windows travel on its own.
CROWD = 100_000
LAST = (1 << 63) - 1


def eights(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from each place on as one number whose order is that of the bytes."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).tobytes()
    return np.ndarray(len(data) + 1, ">u8", padded, strides=(1,))


def _pieces(length: int) -> list[int]:
    """Places of 8-byte pieces that cover ``length`` bytes."""
    return [*range(0, length - 8, 8), length - 8]


class Segments(NamedTuple):
    """Runs of windows with one name: the name, the text, and the first and last window's place."""

    name: np.ndarray
    text: np.ndarray
    first: np.ndarray
    last: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, bounds: np.ndarray, length: int) -> Segments:
        count = len(data) - length + 1
        if count <= 0:
            return cls(np.zeros(0, np.int64), *(np.zeros(0, np.int64) for _ in range(3)))
        codes = mixed(np.arange(256, dtype=np.uint64) + np.uint64(1))[data]
        gram, size = None, 0
        for bit in range(GRAM.bit_length()):  # hashes of 1, 2, 4, ... bytes, joined to grams
            step = 1 << bit
            if GRAM & step:
                gram = codes if gram is None else gram[:len(codes) - size] * np.uint64(0x9E3779B97F4A7C15 + 2 * bit) + codes[size:]
                size += step
            if size == GRAM:
                break
            codes = codes[:-step] * np.uint64(0xD6E8FEB86659FD93 + 2 * bit) + codes[step:]
        least, size = mixed(gram), 1
        while 2 * size <= length - GRAM + 1:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        rest = length - GRAM + 1 - size
        least = np.minimum(least[:len(least) - rest], least[rest:])[:count]
        opens = np.append(True, least[1:] != least[:-1])
        opens[bounds[:-1][bounds[:-1] < count]] = True
        first = np.flatnonzero(opens)
        text = np.searchsorted(bounds, first, "right") - 1
        last = np.minimum(np.append(first[1:], count) - 1, bounds[text + 1] - length)
        whole = last >= first
        # 48 bits of the name are enough to bring equal windows together.
        return cls((least[first[whole]] >> np.uint64(16)).astype(np.int64), text[whole], first[whole], last[whole])

    def cut(self, windows: int | np.ndarray) -> Segments:
        """The same windows in segments of at most ``windows`` each."""
        parts = (self.last - self.first) // windows + 1
        row = np.repeat(np.arange(len(parts)), parts)
        most = windows[row] if isinstance(windows, np.ndarray) else windows
        first = self.first[row] + (np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)) * most
        return Segments(self.name[row], self.text[row], first, np.minimum(first + most - 1, self.last[row]))


def crowded_names(docs: DataFrame, length: int, crowd: int) -> np.ndarray:
    """Names in more than ``crowd`` and a thousandth of all documents (key, text).

    There are at most a thousand times as many as an average document has.  A task
    reports names that are as frequent in its own rows, and at least eight times."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for data, bounds in chunks(batch.column(1), CHUNK_BYTES):
                own = Segments.of(data, bounds, length)
                order = np.lexsort((own.text, own.name))
                name, text = own.name[order], own.text[order]
                found.append(name[np.append(True, (name[1:] != name[:-1]) | (text[1:] != text[:-1]))[:len(name)]])
            names, n = np.unique(np.concatenate(found or [np.zeros(0, np.int64)]), return_counts=True)
            often = n >= max(min(8, crowd), len(batch.column(1)) / 1000)
            yield pa.RecordBatch.from_arrays([pa.array(names[often]), pa.array(n[often])], ["name", "n"])

    least = max(crowd, docs.count() / 1000)
    found = docs.mapInArrow(count, "name long, n long").groupBy("name").agg(F.sum("n").alias("n")).filter(F.col("n") > least)
    return np.sort(found.select("name").toArrow().column(0).to_numpy())


def shared_names(docs: DataFrame, length: int, crowded: np.ndarray) -> DataFrame:
    """(key, name) for every name that stands in two documents or more (key, text),
    without the crowded ones."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(4, (int(total / 15) // BUCKET_NAMES).bit_length())

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, found, done = batch.column(0).to_numpy(), [], 0
            for data, bounds in chunks(batch.column(1), CHUNK_BYTES):
                own = Segments.of(data, bounds, length)
                found.append(np.stack([own.name, keys[done + own.text]]))
                done += len(bounds) - 1
            name, key = np.concatenate(found or [np.zeros((2, 0), np.int64)], axis=1)
            order = np.argsort(name)
            order = order[~_is_in(name[order], crowded)]
            name, key = name[order], key[order]
            first = np.flatnonzero(np.diff(name >> (48 - bits), prepend=-1))
            base = key.min(initial=LAST)
            narrow = len(key) > 0 and key.max() - base < 1 << 32
            six = np.ascontiguousarray(name).view(np.uint8).reshape(-1, 8)[:, :6]
            rows = [(int(name[a] >> (48 - bits)), six[a:b].tobytes(), (key[a:b] - base).astype(np.uint32).tobytes() if narrow else key[a:b].tobytes())
                    for a, b in zip(first, np.append(first[1:], len(name)))]
            bucket, names, keys = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(bucket, pa.int64()), pa.array(names, pa.binary()), pa.array(keys, pa.binary()),
                                              pa.array([int(base)] * len(rows), pa.int64())], ["bucket", "names", "keys", "base"])

    def compare(names: list[bytes], keys: list[bytes], bases: list[int]) -> pa.RecordBatch:
        six = np.frombuffer(b"".join(names), np.uint8).reshape(-1, 6)
        name = np.zeros((len(six), 8), np.uint8)
        name[:, :6] = six
        name = name.view(np.int64).ravel()
        key = np.concatenate([np.frombuffer(k, np.uint32).astype(np.int64) + b if len(k) * 6 == len(n) * 4 else np.frombuffer(k, np.int64)
                              for n, k, b in zip(names, keys, bases)])
        order = np.lexsort((key, name))
        name, key = name[order], key[order]
        new = np.append(True, name[1:] != name[:-1])
        first = np.flatnonzero(new)
        run = np.cumsum(new) - 1
        last = np.append(first[1:], len(name)) - 1
        keep = (key[first] < key[last])[run] & np.append(True, new[1:] | (key[1:] != key[:-1]))
        return pa.RecordBatch.from_arrays([pa.array(key[keep]), pa.array(name[keep])], ["key", "name"])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, held = None, ([], [], [])
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if row[0] != bucket and held[0]:
                    yield compare(*held)
                    held = ([], [], [])
                bucket = row[0]
                for column, value in zip(held, row[1:]):
                    column.append(value)
        if held[0]:
            yield compare(*held)

    return (docs.mapInArrow(gather, "bucket long, names binary, keys binary, base long").repartition("bucket")
            .sortWithinPartitions("bucket").mapInArrow(match, "key long, name long"))


def _is_in(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


SEGMENT = "place long, key long, row long, at long, upto long, bytes binary"


def _segments(texts: DataFrame, length: int, crowded: np.ndarray) -> DataFrame:
    """Segments with shared names, from (key, text, row, names, first) rows.

    ``place`` names the task that compares a segment.  Segments that an earlier
    document of the same batch has too need no comparing: their bytes are NULL, as
    are those of whole copies of an earlier text."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, rows = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            names = np.unique(batch.column(3).flatten().to_numpy())
            first = batch.column(4).to_numpy(zero_copy_only=False)
            found, texts, done = [], [], 0
            for data, bounds in chunks(batch.column(1), CHUNK_BYTES):
                size, some = np.diff(bounds), first[done:done + len(bounds) - 1]
                copies = np.flatnonzero(~some & (size >= length))
                found.append(np.stack([rows[done + copies] & LAST, done + copies, 0 * copies, size[copies]]))
                texts.append(pa.nulls(len(copies), pa.large_binary()))
                own = Segments.of(data, bounds, length)
                crowd = _is_in(own.name, crowded)
                keep = some[own.text] & (crowd | _is_in(own.name, names))
                own = Segments(*(c[keep] for c in own)).cut(np.where(crowd[keep], 1, SEGMENT_WINDOWS))
                place = own.name.copy()
                alone, eight = np.flatnonzero(_is_in(place, crowded)), eights(data)
                code = np.zeros(len(alone), np.uint64)
                for k in _pieces(length):
                    code = mixed(code + eight[own.first[alone] + k])
                place[alone] = (code >> np.uint64(1)).astype(np.int64)
                begin, end = own.first - bounds[own.text], own.last + length - bounds[own.text]
                found.append(np.stack([place, done + own.text, begin, end]))
                texts.append(_slices(data, own.first, own.last + length))
                done += len(bounds) - 1
            if not found:
                continue
            (place, text, begin, end), segments = np.concatenate(found, axis=1), pa.concat_arrays(texts)
            kind = segments.dictionary_encode().indices.fill_null(-1).to_numpy()
            key = keys[text]
            known = kind >= 0
            earliest = np.full(kind.max(initial=0) + 1, LAST)
            np.minimum.at(earliest, kind[known], key[known])
            again = known & (key > earliest[kind])
            place[again] = (mixed(rows[text[again]].astype(np.uint64) + begin[again].astype(np.uint64)) >> np.uint64(1)).astype(np.int64)
            segments = [segments.filter(pa.array(~again)), pa.nulls(int(again.sum()), pa.large_binary())]
            order = np.concatenate([np.flatnonzero(~again), np.flatnonzero(again)])
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c[order]) for c in (place, key, rows[text], begin, end)), pa.concat_arrays(segments).cast(pa.binary())],
                ["place", "key", "row", "at", "upto", "bytes"])

    return texts.mapInArrow(find, SEGMENT)


def _slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """``data[start:end]`` for each pair; the slices may overlap."""
    size = ends - starts
    offsets = np.concatenate([[0], np.cumsum(size)])
    place = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], size)
    return pa.Array.from_buffers(pa.large_binary(), len(size), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[place])])


def earlier_matches(data: np.ndarray, windows: np.ndarray, document: np.ndarray, length: int) -> np.ndarray:
    """Which windows a smaller document has too; ``document`` is each window's.

    The windows are sorted as suffixes.  A window's longest match in smaller
    documents is with the nearest of these before or after it in that order, so it
    reaches ``length`` if such a neighbour lies in the same stretch of suffixes that
    agree in ``length`` bytes."""
    eight = eights(data)
    pieces = [eight[windows + k].astype(np.uint64) for k in _pieces(length)]
    order = np.lexsort(pieces[::-1])
    new = np.zeros(len(order), bool)
    new[:1] = True
    for piece in pieces:
        ordered = piece[order]
        new[1:] |= ordered[1:] != ordered[:-1]
    stretch = np.cumsum(new)
    _, rank = np.unique(document, return_inverse=True)
    rank, most = rank[order], rank.max(initial=0) + 1
    falling, rising = rank - stretch * most, rank + stretch * most
    previous_smaller = np.minimum.accumulate(falling) < falling
    next_smaller = np.minimum.accumulate((rising)[::-1])[::-1] < rising
    found = np.zeros(len(order), bool)
    found[order] = previous_smaller | next_smaller
    return found


def _repeats(segments: pa.Table, length: int) -> pa.RecordBatch:
    """(key, row, at, upto) of the bytes of ``segments`` that smaller documents hold."""
    key, row, at, upto = (segments.column(k).to_numpy() for k in range(1, 5))
    kinds = segments.column(5).combine_chunks().cast(pa.large_binary()).dictionary_encode()
    kind, texts = kinds.indices.to_numpy(), kinds.dictionary
    earliest = np.full(len(texts), LAST)
    np.minimum.at(earliest, kind, key)
    # Of equal segments the earliest is compared with the other kinds; all others repeat it.
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8)
    count = np.diff(offsets) - length + 1
    owner = np.repeat(np.arange(len(texts)), count)
    inside = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    found = earlier_matches(data, offsets[owner] + inside, earliest[owner], length)
    owner, inside = owner[found], inside[found]
    opens = np.append(True, (owner[1:] != owner[:-1]) | (inside[1:] > inside[:-1] + length))[:len(owner)]
    first = np.flatnonzero(opens)
    span_kind, begin, end = owner[first], inside[first], inside[np.append(first[1:], len(owner))[:len(first)] - 1] + length
    low, high = (np.searchsorted(span_kind, kind, side) for side in ("left", "right"))
    later = key > earliest[kind]
    n = np.where(later, 0, high - low)
    segment = np.repeat(np.arange(len(kind)), n)
    span = np.arange(len(segment)) + np.repeat(low - np.cumsum(n) + n, n)
    columns = [np.concatenate([key[later], key[segment]]), np.concatenate([row[later], row[segment]]),
               np.concatenate([at[later], at[segment] + begin[span]]), np.concatenate([upto[later], at[segment] + end[span]])]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "row", "at", "upto"])


def _compare(segments: DataFrame, length: int) -> DataFrame:
    """(key, row, at, upto) of the repeats among segments that share a place."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            decided = batch.column(5).is_null()
            yield pa.RecordBatch.from_arrays([c.filter(decided) for c in batch.columns[1:5]], ["key", "row", "at", "upto"])
            fresh = pa.Table.from_batches([batch]).filter(batch.column(5).is_valid())
            held = fresh if held is None else pa.concat_tables([held, fresh])
            if held.nbytes > BATCH_BYTES:
                place = held.column(0).to_numpy()
                whole = int(np.searchsorted(place, place[-1]))  # the last place may go on
                if whole:
                    yield _repeats(held.slice(0, whole).combine_chunks(), length)
                    held = held.slice(whole)
        if held is not None and len(held):
            yield _repeats(held.combine_chunks(), length)

    return segments.repartition("place").sortWithinPartitions("place").mapInArrow(judge, "key long, row long, at long, upto long")


def without_spans(text: Column, spans: Column) -> Column:
    """(removed, kept): the spans of a text joined to the longest ones, and the bytes outside them."""

    @F.arrow_udf("struct<removed:array<struct<at:long,upto:long>>,kept:binary>")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        kind = pa.struct([("removed", pa.list_(pa.struct([("at", pa.int64()), ("upto", pa.int64())]))), ("kept", pa.binary())])
        for texts, lists in batches:
            rows = []
            for value, own in zip(texts, lists):
                data, removed, kept, done = memoryview(value.as_buffer() or b"") if value.is_valid else b"", [], [], 0
                for span in sorted((s["at"], s["upto"]) for s in own.as_py() or []):
                    if removed and span[0] <= removed[-1]["upto"]:
                        removed[-1]["upto"] = max(removed[-1]["upto"], span[1])
                    else:
                        removed.append({"at": span[0], "upto": span[1]})
                for span in removed:
                    kept.append(data[done:span["at"]])
                    done = span["upto"]
                rows.append({"removed": removed, "kept": b"".join([*kept, data[done:]])})
            yield pa.array(rows, kind)

    return cut(text, spans)


def cut_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 50, crowd: int = CROWD) -> DataFrame:
    """Cut every passage of ``length`` bytes or more that a document with a smaller
    ``key`` (a whole number) holds too; the first copy stays.

    Texts are compared as UTF-8 bytes, as they are before any cut, and matches end
    with their document.  Adds ``removed``, the spans cut (at, upto: byte places),
    and ``kept``, the other bytes, which may hold parts of characters (with
    underscores before the names where ``docs`` has such columns).  A NULL text
    counts as empty.  Rows with a NULL key have no place in the order: nothing is cut
    from them or because of them.  Rows with equal keys count as one document, so
    they leave each other alone.
    """
    if length < GRAM + 8:
        raise ValueError(f"passages must have {GRAM + 8} bytes or more")
    slim = docs.filter(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    crowded = crowded_names(slim, length, crowd)
    firsts = (slim.groupBy(F.unhex(F.md5("text"))).agg(F.min("key").alias("key"))
              .select("key", F.lit(None).cast("long").alias("name"), F.lit(True).alias("first")))
    facts = (shared_names(slim, length, crowded).withColumn("first", F.lit(False)).unionByName(firsts)
             .groupBy("key").agg(F.collect_list("name").alias("names"), F.max("first").alias("first")))
    facts = stored(facts, "shared-names")
    # Both uses of the texts below start from this one exchange, so neither filters them.
    placed = docs.repartition(F.col(key))
    texts = placed.join(facts, placed[key] == facts["key"], "left").select(
        F.coalesce(placed[key].cast("long"), F.lit(LAST)).alias("key"), F.coalesce(placed[text], F.lit("")).alias("text"), F.xxhash64(placed[text]).alias("row"),
        F.coalesce("names", F.array().cast("array<long>")).alias("names"), F.coalesce("first", F.lit(False)).alias("first"))
    spans = (_compare(_segments(texts, length, crowded), length)
             .groupBy("key").agg(F.collect_list(F.struct("row", "at", "upto")).alias("spans")))
    own_key, own_spans, cut = (free_name(docs, x) for x in ("span_key", "spans", "cut"))
    joined = placed.join(spans.toDF(own_key, own_spans), placed[key] == F.col(own_key), "left")
    own = F.filter(own_spans, lambda span: span.row == F.xxhash64(F.col(text)))
    return joined.withColumn(cut, without_spans(F.col(text), own)).select(
        *(F.col(f"`{c}`") for c in docs.columns), F.col(f"{cut}.removed").alias(free_name(docs, "removed")),
        F.col(f"{cut}.kept").alias(free_name(docs, "kept")))

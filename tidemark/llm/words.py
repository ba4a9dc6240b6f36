"""Words of many texts at once, as 64-bit hashes in numpy arrays.

Python tasks get texts as Arrow arrays.  The functions here cut those arrays
into chunks of bounded size and find and hash all words of a chunk with array
operations on its UTF-8 bytes, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
WHITE = b" \t\n\x0b\x0c\r"
PUNCTUATION = bytes(c for c in range(33, 127) if not chr(c).isalnum())

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit integers whose output bits look random."""
    x = x.astype(np.uint64, copy=True)
    for _ in range(2):
        x ^= x >> np.uint64(32)
        x *= _MIX
    return x ^ (x >> np.uint64(32))


class Alphabet:
    """What a byte means to the word finder.

    ``separators`` end a word.  ``symbols`` form words of their own, so
    ``end.%%`` is the words ``end`` and ``.%%``.  With ``fold`` A-Z count as
    a-z.  Bytes over 127 are letters, which keeps UTF-8 characters whole.
    """

    def __init__(self, separators: bytes = WHITE, symbols: bytes = b"", fold: bool = True):
        self.kind = np.ones(256, np.uint8)
        self.kind[list(symbols)] = 2
        self.kind[list(separators)] = 0
        self.lower = np.arange(256, dtype=np.uint8)
        if fold:
            self.lower[65:91] += 32
        self.value = mixed(self.lower.astype(np.uint64) + np.uint64(1))
        self.value[self.kind == 0] = 0


class Words(NamedTuple):
    """Words of a run of texts: hash, first and last-plus-one byte of each, and
    for each text the number of its first word (one more entry at the end)."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def owner(self) -> np.ndarray:
        """The text number of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        inverse = np.uint64(pow(int(_ODD), -1, 1 << 64))
        for k, base in enumerate((_ODD, inverse)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers[0][:n], _powers[1][:n]


def find_words(data: np.ndarray, bounds: np.ndarray, alphabet: Alphabet) -> Words:
    """Words of the texts ``data[bounds[i]:bounds[i + 1]]``."""
    kind = alphabet.kind[data]
    before = np.zeros_like(kind)
    before[1:] = kind[:-1]
    opening = bounds[:-1]
    before[opening[opening < len(data)]] = 0
    is_start = (kind != before) & (kind > 0)
    after = np.ones(len(data), bool)
    after[:-1] = is_start[1:] | (kind[1:] == 0)
    starts = np.flatnonzero(is_start)
    ends = np.flatnonzero(after & (kind > 0)) + 1
    power, inverse = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(alphabet.value[data] * power[:-1], out=total[1:])
    hashes = mixed((total[ends] - total[starts]) * inverse[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, bounds))


def _bytes_and_bounds(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a ``large_string`` array and where in them each text begins and ends."""
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), bounds


def chunks(texts: pa.Array, most: int = CHUNK_BYTES, lower: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Runs of whole texts as (bytes, bounds), each run of about ``most`` bytes
    or one longer text.  NULL is an empty text.  ``lower`` lower-cases all
    letters, accented ones too, one run at a time."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    texts = texts.cast(pa.large_string())
    data, bounds = _bytes_and_bounds(texts)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + most, "right")) - 1)
        if lower:
            own, ends = _bytes_and_bounds(pc.utf8_lower(texts.slice(at, to - at)))
            yield own[ends[0]:ends[-1]], ends - ends[0]
        else:
            yield data[bounds[at]:bounds[to]], bounds[at:to + 1] - bounds[at]
        at = to


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and the number of each
    text's first run.  A text of fewer words has one run of all its words; a text
    without words has none."""
    n = np.diff(words.first)
    weights = mixed(np.arange(1, size + 1, dtype=np.uint64) + np.uint64(77)) | np.uint64(1)
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    runs = np.zeros(len(words.hashes), np.uint64)
    for k in range(size):
        runs += padded[k:k + len(runs)] * weights[k]
    for text in np.flatnonzero((n > 0) & (n < size)):
        own = words.hashes[words.first[text]:words.first[text + 1]]
        runs[words.first[text]] = (own * weights[:len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))
    counts = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    first = np.concatenate([[0], np.cumsum(counts)])
    keep = np.arange(first[-1]) - np.repeat(first[:-1] - words.first[:-1], counts)
    return mixed(runs[keep]), first


def sums_by_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of each text's values; 0 for a text without any."""
    total = np.concatenate([np.zeros((1, *values.shape[1:]), values.dtype), np.cumsum(values, axis=0)])
    return total[first[1:]] - total[first[:-1]]

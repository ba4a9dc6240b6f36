"""Token counts of whole texts with a public SentencePiece vocabulary."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: A single space between other characters: no piece of the vocabulary reaches across it.
_SAFE = re.compile(r"(?<=[^ ▁]) (?=[^ ▁])")
PART_CHARS = 32_768
BATCH_CHARS = 1 << 19


@cache
def _encoder(path: str):
    import sentencepiece

    encoder = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = (encoder.id_to_piece(i) for i in range(encoder.vocab_size()))
    if any(re.search("[^▁]▁", p) for p in pieces) or encoder.encode("a b") != encoder.encode("a") + encoder.encode("b"):
        raise ValueError("this vocabulary has pieces that reach across spaces; long texts can't be split for it")
    return encoder


def split_safely(text: str, part_chars: int = PART_CHARS) -> list[str]:
    """Parts of ``text`` whose token counts add up to the count of the whole.

    A part ends at the first safe space after ``part_chars`` characters.  The
    space itself is left out, since the encoder puts one before every part.
    """
    parts, at = [], 0
    while len(text) - at > part_chars and (cut := _SAFE.search(text, at + part_chars)):
        parts.append(text[at:cut.start()])
        at = cut.end()
    return [*parts, text[at:]]


def _lengths(encoder, texts: list[str]) -> np.ndarray:
    """Tokens of each text, encoded in batches of about equal size."""
    parts, owner = [], []
    for i, text in enumerate(texts):
        own = split_safely(text)
        parts += own
        owner += [i] * len(own)
    counts = np.zeros(len(texts), np.int64)
    at = 0
    while at < len(parts):
        to, size = at, 0
        while to < len(parts) and (to == at or size + len(parts[to]) <= BATCH_CHARS):
            size += len(parts[to])
            to += 1
        ids = encoder.encode(parts[at:to], num_threads=1)
        np.add.at(counts, owner[at:to], [len(x) for x in ids])
        at = to
    return counts


def token_count(text: Column, model_path: str) -> Column:
    """Number of tokens of a text column, without begin, end or other added tokens.

    Nothing is cut off: a long text is encoded in parts that end at safe
    boundaries.  NULL and empty texts have 0 tokens.  ``model_path`` is the
    SentencePiece file on every executor.
    """

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(model_path)
        for texts in batches:
            out = [_lengths(encoder, texts.slice(at, 500).fill_null("").to_pylist()) for at in range(0, len(texts), 500)]
            yield pa.array(np.concatenate(out) if out else [], pa.int64())

    return count(text)

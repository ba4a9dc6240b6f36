"""Benchmark items with edits against brute force, on words made up for the test."""

import random

import pyarrow as pa
import pytest

from tidemark.llm.contamination import Items, allowed_edits

RANDOM = random.Random(21)
WORDS = ["".join(RANDOM.choices("abcdefghijklmnoprstuvw", k=RANDOM.randint(2, 9))) for _ in range(1500)]


def edited(words: list[str], edits: int) -> list[str]:
    words = list(words)
    for _ in range(edits):
        place, kind = RANDOM.randrange(len(words)), RANDOM.randrange(3)
        words[place:place + (kind != 1)] = [] if kind == 2 else [RANDOM.choice(WORDS)]
    return words


@pytest.mark.parametrize("size", [5, 8, 10, 13, 15, 20, 25, 40, 90])
def test_edited_items_are_found(size):
    items = [RANDOM.choices(WORDS, k=size) for _ in range(300)]
    index = Items.of(list(range(300)), [" ".join(x) for x in items])
    for edits in {0, 1, allowed_edits(size, 0.8)}:
        texts = [" ".join(RANDOM.choices(WORDS, k=30) + edited(x, edits) + RANDOM.choices(WORDS, k=30)).upper() for x in items]
        found = [{leak["item"] for leak in leaks} for leaks in index.search(pa.array(texts))]
        share = sum(i in own for i, own in enumerate(found)) / 300
        assert share >= (0.95 if edits else 1), (size, edits, share)
        assert sum(len(own - {i}) for i, own in enumerate(found)) <= 3  # nothing else


def test_short_items_and_odd_texts():
    index = Items.of([1, 2, 3], ["one two three four", "", "one, two: three four FIVE"])
    assert [[leak["item"] for leak in leaks] for leaks in index.search(pa.array(["one two", None, "", "x", "One two three four five."]))] == [[], [], [], [], [3]]
    assert list(Items.of([], []).search(pa.array(["one two"]))) == [[]]

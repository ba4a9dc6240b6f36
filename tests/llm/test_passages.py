"""Repeated passages against plain Python, on texts made up for the test."""

import random

import pyarrow as pa
import pytest

from tidemark.llm import passages
from tidemark.llm.passages import cut_repeated_passages

RANDOM = random.Random(3)


def noise(n: int) -> str:
    return "".join(RANDOM.choices("abcdefghij é😀\n", k=n))


def expected(rows: list[tuple], length: int) -> set[tuple]:
    """(key, text, removed spans, kept bytes), from a table of the first document of each window."""
    first, found = {}, set()
    texts = [(key, text, (text or "").encode()) for key, text, *_ in rows]
    for key, _, data in texts:
        for i in range(len(data) - length + 1 if key is not None else 0):
            window = data[i:i + length]
            first[window] = min(first.get(window, key), key)
    for key, text, data in texts:
        spans = []
        for i in range(len(data) - length + 1 if key is not None else 0):
            if first[data[i:i + length]] < key:
                if spans and i <= spans[-1][1]:
                    spans[-1][1] = i + length
                else:
                    spans.append([i, i + length])
        kept = b"".join(data[a:b] for a, b in zip([0, *(s[1] for s in spans)], [*(s[0] for s in spans), len(data)]))
        found.add((key, text, tuple(map(tuple, spans)), kept))
    return found


def made_up_rows() -> list[tuple]:
    shared = [noise(n) for n in (49, 50, 51, 80, 300, 2000)] + ["An " * 300, "x" * 700]
    rows = [(i, "".join(RANDOM.choice([noise(RANDOM.randint(0, 60)), RANDOM.choice(shared)]) for _ in range(RANDOM.randint(0, 6)))) for i in range(400)]
    rows += [(i, rows[i % 7][1]) for i in range(400, 460)]  # copies
    edited = shared[5]
    rows += [(500 + i, edited[:i * 90] + "EDIT" + edited[i * 90:]) for i in range(20)]
    rows += [(-5, shared[5]), (None, shared[5]), (None, None), (7, None), (1, shared[4]), (1, shared[4]), (1, "x" * 50), (600, noise(60_000) + shared[4])]
    return rows


@pytest.mark.parametrize("crowd", [10 ** 6, 3])
def test_equals_plain_python(spark, crowd):
    rows = [(key, text, 1) for key, text in made_up_rows()]
    RANDOM.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, removed int").repartition(5)
    got = cut_repeated_passages(docs, crowd=crowd).collect()
    assert len(got) == len(rows)
    assert {(r.doc_id, r.text, tuple(map(tuple, r._removed)), bytes(r.kept)) for r in got} == expected(rows, 50)


def test_overlapping_segments():
    shared = noise(90).encode()[:80]
    table = pa.table({"place": [1, 1, 2], "key": [4, 3, 9], "row": [0, 0, 0], "at": [10, 0, 0], "upto": [90, 70, 50],
                      "bytes": pa.array([shared, shared[5:75], shared[:50]], pa.binary())})
    found = passages._repeats(table.slice(0, 2), 50).to_pylist()
    assert found == [{"key": 4, "row": 0, "at": 15, "upto": 85}]


def test_empty_table(spark):
    assert cut_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0

"""The filter audit against plain Python, on rows made up for the test."""

import random
import re
from itertools import permutations

import numpy as np
import pyarrow as pa

from tidemark.llm.filter_audit import TextFilters, audit_filters, failed_filters
from tidemark.llm.words import chunks

WORD = re.compile("[^\x20\x09-\x0d]+")
RANDOM = random.Random(8)


def random_text() -> str:
    alphabet = RANDOM.choice(["abc ", "aé€😀 \n", "xyzXYZ  ", "ab#\t \x0b", "a\x85  "])
    text = "".join(RANDOM.choices(alphabet, k=RANDOM.choice([0, 1, 5, 60, 900])))
    return text + RANDOM.choice(["", " " + "w" * 40 + " " + "w" * 40 + " " + "w" * 39 + "v", " abcdefgh1 abcdefgh2 abcdefgh1"])


def fails(text: str) -> set[str]:
    words = WORD.findall(text)
    return {f for f, bad in (("A", len(words) < 200), ("B", 100 * len(set(words)) < 50 * len(words)),
                             ("C", 100 * len(re.findall("[A-Z]", text)) > 2 * len(text)), ("D", re.search("[#$%&*|]", text))) if bad}


def test_byte_pass_equals_plain_python():
    texts = ["", None, " ", "#", "A", "é" * 3] + [random_text() for _ in range(600)]
    tables = TextFilters().transducer()
    found = np.concatenate([failed_filters(*c, TextFilters(), tables) for c in chunks(pa.array(texts), 5000)])
    assert [{f for k, f in enumerate("ABCD") if n >> k & 1} for n in found.tolist()] == [fails(t or "") for t in texts]


def test_audit_equals_plain_python(spark):
    texts = [random_text() for _ in range(60)]
    rows = [(i, RANDOM.choice(texts + [None]), RANDOM.choice(["a", "b", None, ""]), 1) for i in range(400)]
    labels = [(i, RANDOM.choice([0, 1, None]), RANDOM.choice([0, 1])) for i in range(0, 500, 2)]
    got = {(r.part, r.filter_order, r.step): tuple(r[3:]) for r in audit_filters(
        spark.createDataFrame(rows, "doc_id long, text string, source string, part int").repartition(5),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()}
    marks, seen, docs = {i: (q == 1, t == 1) for i, q, t in labels}, set(), []
    for i, text, part, _ in rows:
        docs.append((part or "", fails(text or "") | ({"E"} if (text or "") in seen else set()), *marks.get(i, (False, False))))
        seen.add(text or "")
    want, removed_by = {}, {}
    for part in ("a", "b", ""):
        for order in permutations("ABCDE"):
            left = [d for d in docs if d[0] == part]
            for step, f in enumerate(order, 1):
                gone, had = [d for d in left if f in d[1]], left
                left = [d for d in left if f not in d[1]]
                failing = [d for d in docs if d[0] == part and f in d[1]]
                removed_by[part, f] = removed_by.get((part, f), 0) + len(gone)
                want[part, "".join(order), step] = [len(left), len(gone), len(failing) - len(gone), sum(d[1] == {f} for d in failing),
                                                    sum(d[2] for d in gone), sum(d[3] for d in gone)]
    assert got == {k: (*v, removed_by[k[0], k[1][k[2] - 1]]) for k, v in want.items()}


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "x", "a"), (1, "x", "a"), (1, "x", "a")], "doc_id long, text string, source string")
    labels = spark.createDataFrame([(1, 1, 0), (1, 1, 0)], "doc_id long, quality int, toxic int")
    rows = audit_filters(docs, labels).filter("filter_order = 'EABCD' and step = 1").collect()
    assert [(r.kept, r.removed, r.good_lost) for r in rows] == [(1, 2, 1)]
    assert audit_filters(docs.limit(0), labels).count() == 0

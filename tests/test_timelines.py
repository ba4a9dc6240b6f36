"""As-of joins and next times against plain Python, with one device that holds most
rows.  All rows are made up for the test."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from tidemark.functions.times import parse_local_time
from tidemark.operators.timelines import last_event_before, with_next_time
from tidemark.plans.devices import device_log_time

RANDOM = random.Random(2)


def device() -> str:
    return RANDOM.choice(["hot"] * 8 + ["b", "c"])


def test_last_event_before_equals_plain_python(spark):
    events = [(device(), RANDOM.choice([None, *range(300)]), RANDOM.choice([None, "x", "y"]), RANDOM.randint(0, 3)) for _ in range(500)]
    rows = [(RANDOM.choice([None, device(), "d"]), RANDOM.choice([None, *range(-5, 320)]), i % 40) for i in range(400)]
    found = last_event_before(
        spark.createDataFrame(rows, "device string, at int, n int").repartition(3),
        spark.createDataFrame(events, "device string, at int, app string, clock int").repartition(3),
        "device", "at", [F.col("clock").asc(), F.col("app").desc_nulls_first()])
    want = Counter()
    for name, at, n in rows:
        earlier = [e for e in events if e[0] == name and at is not None and e[1] is not None and e[1] <= at]
        best = max(earlier, key=lambda e: (e[1], e[3], e[2] is not None, -ord(e[2] or "z")), default=None)
        want[name, at, n, best] += 1
    assert Counter((r.device, r.at, r.n, r.event and tuple(r.event)) for r in found.collect()) == want


def test_next_time_crosses_partitions(spark):
    rows = {(device(), RANDOM.randint(0, 5000)) for _ in range(900)}
    got = {(r.device, r.at): r.next_at for r in with_next_time(spark.createDataFrame(list(rows), "device string, at int"), "device", "at").collect()}
    assert got == {(d, t): min((u for e, u in rows if e == d and u > t), default=None) for d, t in rows}


def test_log_times(spark):
    texts = {" 2025-06-01 05:30:00.250 ": "2025-06-01 00:00:00.25", "2025-06-01 05:30:00": "2025-06-01 00:00:00", "01/06/2025 05:29:59": "2025-05-31 23:59:59",
             "2025-06-32 05:30:00": None, "2025-06-01 24:00:00": None, "32/06/2025 05:30:00": None, "2025-02-30 05:30:00": None, "": None, "soon": None, None: None}
    rows = spark.createDataFrame([(t,) for t in texts], "devicetime string")
    got = rows.select("devicetime", device_log_time(F.col("devicetime")).cast("string").alias("at")).collect()
    assert {r.devicetime: r.at for r in got} == texts
    assert rows.where(parse_local_time("devicetime").isNotNull()).count() == 2

"""Refreshing changed months and resolving identities, against plain Python.
The posts and customers of the small cases are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tidemark.operators import components
from tidemark.plans import customers, jobs
from tidemark.plans.posts import enriched_rows, load_posts, raw_zone_rows
from tidemark.plans.refresh import COMPARED, refresh_enriched
from tidemark.schemas import RAW_POST_DDL

UTC = dt.timezone.utc
AS_OF = dt.datetime(2024, 12, 1, 4, tzinfo=UTC)
MONTH = ("post_year", "post_month")


def counted(df) -> dict[tuple, Counter]:
    found = defaultdict(Counter)
    for row in df.select(*MONTH, *COMPARED).collect():
        found[tuple(row[:2])][tuple(row[2:])] += 1
    return found


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_refresh_rebuilds_the_changed_months_only(spark, data_root, scratch, dataset):
    ps, lf = load_posts(spark, os.path.join(data_root, dataset))
    early = lf.where(F.col("landed_at") <= F.lit(AS_OF))
    table, first, second = f"{scratch}/enriched", dt.datetime(2025, 1, 1, tzinfo=UTC), dt.datetime(2025, 2, 1, tzinfo=UTC)
    jobs.enrich_raw_zone(spark, raw_zone_rows(ps, early), table, processed_at=first)
    before, after = (counted(enriched_rows(ps, files, processed_at=first)) for files in (early, lf))
    report = {(r.post_year, r.post_month): tuple(r)[2:] for r in refresh_enriched(spark, raw_zone_rows(ps, lf), table, second).collect()}

    assert report == {m: (before[m].total(), after[m].total(), (before[m] - after[m]).total(), (after[m] - before[m]).total(),
                          before[m] != after[m]) for m in {*before, *after}}
    assert counted(jobs.read_enriched(spark, table)) == {m: rows for m, rows in after.items() if rows}
    stamps = spark.read.parquet(table).groupBy(*MONTH).agg(F.collect_set(F.month("processed_timestamp")).alias("m")).collect()
    assert all(r.m == [2 if report[r.post_year, r.post_month][-1] else 1] for r in stamps)
    assert not any(r.rebuilt for r in refresh_enriched(spark, raw_zone_rows(ps, lf), table).collect())


def test_refresh_empties_months_and_starts_without_a_table(spark, scratch):
    day = dt.date(2024, 1, 1)
    post = lambda name, created: (name, "t", 1.0, 1.0, "ann", created, "u", False, "false", False, False, "c", "day", day, 1, dt.datetime(2024, 1, 1, tzinfo=UTC))
    rows = [post("a", 0.0), post("b", 4e6), post("b", 4e6), post("c", None)]
    table = f"{scratch}/enriched"
    run = lambda kept: sorted((tuple(r) for r in refresh_enriched(spark, spark.createDataFrame(kept, RAW_POST_DDL), table).collect()), key=str)
    assert run(rows) == [(1970, 1, 0, 1, 0, 1, True), (1970, 2, 0, 2, 0, 2, True), (None, None, 0, 1, 0, 1, True)]
    assert run(rows[:2]) == [(1970, 1, 1, 1, 0, 0, False), (1970, 2, 2, 1, 1, 0, True), (None, None, 1, 0, 1, 0, True)]
    assert sorted(r.id for r in jobs.read_enriched(spark, table).collect()) == ["a", "b"]


def persons(rows) -> dict[int, tuple[int, int]]:
    """Merges the sets of records that share a value, one value after the other."""
    digits = lambda p: "".join(c for c in p.lower().split("x")[0].replace("(", "").strip().removeprefix("+1") if c in "0123456789")
    holders = defaultdict(set)
    for r in rows:
        for value in (("id", r.customer_id or ""), ("email", (r.email or "").strip(" ").lower()),
                      ("phone", digits(r.phone_1 or "")), ("phone", digits(r.phone_2 or ""))):
            if value[1]:
                holders[value].add(r.customer_index)
    person = {r.customer_index: {r.customer_index} for r in rows}
    for members in holders.values():
        merged = set().union(*(person[m] for m in members))
        for m in merged:
            person[m] = merged
    sizes = Counter(r.customer_index for r in rows)
    return {i: (min(group), sum(sizes[m] for m in group)) for i, group in person.items()}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_identities_of_stored_customers(spark, data_root, dataset):
    records = customers.customers(spark, os.path.join(data_root, dataset))
    found = customers.resolve_identities(records).collect()
    assert len(found) == records.count()
    assert {r.customer_index: (r.person_index, r.records) for r in found} == persons(records.collect())


def test_identities_chain_and_ignore_empty_values(spark):
    rows = [(i, f"id{i}", f"m{i}@x.org", f"555-{i:04}", f"+1(555) {i + 1:04}x{i}") for i in range(40)]
    rows += [(50, "p", " A@b.c ", None, "x12"), (51, "q", "a@B.C", "", "+1"), (52, "r", None, " ", None), (53, "s", "", "x1", None)]
    records = spark.createDataFrame(rows, "customer_index long, customer_id string, email string, phone_1 string, phone_2 string")
    found = {r.customer_index: (r.person_index, r.records) for r in customers.resolve_identities(records).collect()}
    assert found == {**{i: (0, 40) for i in range(40)}, 50: (50, 2), 51: (50, 2), 52: (52, 1), 53: (53, 1)}
    assert found == persons(records.collect())
    assert customers.resolve_identities(records.limit(0)).count() == 0


def test_identities_stay_off_the_driver(spark, monkeypatch):
    """No step broadcasts, also where the tables are small: with more records, each round would send them all to the driver."""
    plans, stored = [], components.stored
    explain = lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString())
    monkeypatch.setattr(components, "stored", lambda df, purpose: explain(df) or stored(df, purpose))
    rows = [(i, f"id{i // 2}", f"m{i // 3}@x.org", None, None) for i in range(30)]
    explain(customers.resolve_identities(spark.createDataFrame(rows, "customer_index long, customer_id string, email string, phone_1 string, phone_2 string")))
    assert len(plans) > 3 and any("SortMergeJoin" in plan for plan in plans) and not any("Broadcast" in plan for plan in plans)

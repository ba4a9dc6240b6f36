"""Stored tables under reruns, late data and runs that die half way.  The posts and
log lines are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import spark_rows
from tidemark.plans import history, maintenance
from tidemark.plans.posts import load_posts
from tidemark.plans.storage import landing_batches
from tidemark.schemas import RAW_POST_DDL
from tidemark.sources.versions import read_current, superseded_folders

UTC = dt.timezone.utc


def at(day: int) -> dt.datetime:
    return dt.datetime(2024, 1, day, tzinfo=UTC)


def snapshot(post: str, day: int, score: float, file_id: int, author: str = "ann") -> tuple:
    return (post, "t", float(score), 1.0, author, 0.0, "u", False, "false", False, False, "c", "day", at(day).date(), file_id, at(day))


def landings(spark, *files: tuple[int, int]):
    return spark.createDataFrame([(i, f"raw/{i}.csv", at(day)) for i, day in files], "file_id bigint, path string, landed_at timestamp")


@pytest.fixture()
def posts(spark):
    rows = [snapshot("a", 1, 5, 1), snapshot("a", 5, 5, 2), snapshot("a", 3, 9, 3), snapshot("b", 1, 1, 1), snapshot("a", 3, 7, 4)]
    return spark.createDataFrame(rows + rows[:1], RAW_POST_DDL)


def spans(spark, table: str, post: str = "a") -> list[tuple]:
    rows = history.read_history(spark, table).where(F.col("id") == post).orderBy("version").collect()
    return [(r.version, r.valid_from.day, r.valid_to and r.valid_to.day, r.score, r.is_current) for r in rows]


def test_late_fetch_splits_a_version_and_a_later_landing_replaces_it(spark, posts, scratch):
    table = f"{scratch}/history"
    assert history.merge_history(spark, table, posts, landings(spark, (1, 1), (2, 5))) == 2
    assert spans(spark, table) == [(1, 1, None, 5, True)]
    late = landings(spark, (1, 1), (2, 5), (3, 6))
    assert history.merge_history(spark, table, posts, late) == 1
    assert spans(spark, table) == [(1, 1, 3, 5, False), (2, 3, 5, 9, False), (3, 5, None, 5, True)]
    assert history.merge_history(spark, table, posts, late) == 0  # a replay
    history.fold_history(spark, table)
    history.merge_history(spark, table, posts, landings(spark, (4, 7)))
    assert spans(spark, table) == [(1, 1, 3, 5, False), (2, 3, 5, 7, False), (3, 5, None, 5, True)]
    assert spans(spark, table, "b") == [(1, 1, None, 1, True)]
    assert [r.score for r in history.posts_as_of(spark, table, at(4)).where("id = 'a'").collect()] == [7]


def test_history_does_not_depend_on_the_batches(spark, sf001, scratch):
    ps, lf = load_posts(spark, sf001)
    found = []
    for n in (1, 4):
        for part in landing_batches(lf, n):
            history.merge_history(spark, f"{scratch}/{n}", ps, part)
        found.append(Counter(spark_rows(history.read_history(spark, f"{scratch}/{n}"))))
    assert found[0] == found[1]


def test_compaction_adds_each_landing_once(spark, posts, scratch):
    table = f"{scratch}/compact"
    assert maintenance.compact_landings(spark, table, posts, landings(spark, (1, 1), (9, 1))) == 2
    # A run that died before its record leaves rows that nobody reads.
    posts.withColumn("run_month", F.col("run_date")).write.partitionBy("run_month").parquet(f"{table}/batch=dead")
    everything = landings(spark, (1, 1), (9, 1), (2, 5), (3, 6), (4, 7))
    assert maintenance.compact_landings(spark, table, posts, everything) == 3
    assert maintenance.compact_landings(spark, table, posts, everything) == 0
    stored = maintenance.read_compacted(spark, table)
    assert Counter(spark_rows(stored.select(*posts.columns))) == Counter(spark_rows(posts))
    record = maintenance.compacted_landings(spark, table)
    assert {(r.file_id, r.n_rows) for r in record.collect()} == {(1, 3), (9, 0), (2, 1), (3, 1), (4, 1)}


def test_compacted_zone_has_few_files(spark, sf001, scratch):
    ps, lf = load_posts(spark, sf001)
    maintenance.compact_landings(spark, f"{scratch}/zone", ps, lf)
    files = Counter(folder for folder, _, names in os.walk(f"{scratch}/zone") for n in names if n.endswith(".parquet") and "run_month=" in folder)
    assert files and max(files.values()) <= 2


def test_purge_removes_every_row_of_a_withdrawn_post(spark, scratch):
    rows = [snapshot("a", 1, 1, 1), snapshot("a", 2, 1, 2, "[deleted]"), snapshot("a", 3, 1, 3, None), snapshot("b", 1, 1, 1),
            snapshot("b", 1, 1, 1), snapshot("c", 1, 1, 1, "[Deleted]"), snapshot("d", 1, 1, 1, "[removed]"), snapshot("a", 1, 1, 1)]
    table = f"{scratch}/snapshots"
    maintenance.store_snapshots(spark, spark.createDataFrame(rows, RAW_POST_DDL), table)
    assert maintenance.purge_withdrawn(spark, table)
    assert sorted(r.id for r in read_current(spark, table, "rows").collect()) == ["b", "b", "c"]
    log = read_current(spark, table, "purge_log")
    assert log.columns == ["file_id", "rows_removed"] and {tuple(r) for r in log.collect()} == {(1, 3), (2, 1), (3, 1)}
    assert not maintenance.purge_withdrawn(spark, table)
    assert len(superseded_folders(spark, table)) == 1


def test_device_log_parts_add_up_and_a_rerun_adds_nothing(spark, sf001, scratch):
    lines = spark.read.parquet(f"{sf001}/device_log.parquet")
    for _ in range(2):
        maintenance.load_device_log(spark, lines, f"{scratch}/log")
    unreadable = maintenance.read_unreadable_lines(spark, f"{scratch}/log")
    assert maintenance.read_device_log(spark, f"{scratch}/log").count() + unreadable.count() == lines.distinct().count()
    assert unreadable.count() and unreadable.exceptAll(lines.distinct().select(*unreadable.columns)).isEmpty()
    maintenance.load_device_log(spark, lines.limit(0), f"{scratch}/log")
    assert maintenance.read_device_log(spark, f"{scratch}/log").isEmpty()

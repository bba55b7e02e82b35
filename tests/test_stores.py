import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tallyframe.plans import stores
from tallyframe.sources.snapshots import SnapshotTable
from tests.test_traffic import traffic_lines
from tests.test_weblog import SCHEMA


def test_traffic_merge_is_idempotent_and_order_free(spark, scratch):
    lines = traffic_lines(spark)
    a = lines.where(F.col("byte_offset") < 200)
    b = lines.where(F.col("byte_offset") >= 200)
    path = os.path.join(scratch, "totals")
    assert stores.merge_traffic_batch(spark, path, a, "a")
    assert stores.merge_traffic_batch(spark, path, b, "b")
    assert not stores.merge_traffic_batch(spark, path, b, "b")
    got = {tuple(r) for r in stores.stored_totals(spark, path).collect()}
    from tallyframe.plans.traffic import phone_totals
    assert got == {tuple(r) for r in phone_totals(lines).collect()}


def test_a_merge_writes_only_the_parts_of_its_keys(spark, scratch):
    table = SnapshotTable(spark, scratch + "/t", "k string, n long", parts=8)
    rows = lambda *pairs: spark.createDataFrame(pairs, "k string, n long")
    assert table.merge_by_key(rows(*[(f"k{i}", i) for i in range(100)], (None, 7)), "a")
    before = set(table.current().inputFiles())
    assert table.merge_by_key(rows(("k5", 500), ("k5 ", 1)), "b") and not table.merge_by_key(rows(("k5", 0)), "b")
    after = set(table.current().inputFiles())
    assert len(before & after) >= 6 and before != after
    want = {f"k{i}": i for i in range(100)} | {None: 7, "k5": 500, "k5 ": 1}
    assert {r.k: r.n for r in table.current().collect()} == want and table.current().count() == len(want)
    # the number of parts is fixed once a table exists
    assert SnapshotTable(spark, scratch + "/t", "k string, n long", parts=3).merge_by_key(rows(("k6", 1)), "c", n=F.sum("n"))
    assert {r.k: r.n for r in table.current().collect()} == want | {"k6": 7}
    assert table.merge_by_key(rows(), "empty") and table.current().count() == len(want)


def test_hourly_stats_replace_only_touched_days(spark, scratch):
    day1, day2 = dt.datetime(2026, 3, 2, 10), dt.datetime(2026, 3, 3, 11)
    # made up for the test: log lines on two days, one line arriving late for day one
    first = [("10:00:00", "u1", "q", "1 1", "a.example", day1, day1), ("11:00:00", "u2", "q", "1 1", "", day2, day2)]
    late = [("10:00:00", "u3", "q", "1 1", "b.example", day1, day2), first[0]]
    raw, stats = os.path.join(scratch, "raw"), os.path.join(scratch, "stats")
    stores.apply_log_batch(spark, raw, stats, spark.createDataFrame(first, SCHEMA))
    for _ in range(2):  # applying a batch again changes nothing
        stores.apply_log_batch(spark, raw, stats, spark.createDataFrame(late, SCHEMA))
    got = {tuple(r) for r in stores.read_hourly_stats(spark, stats).collect()}
    assert got == {(day1, 2, 2), (day2, 0, 1)}


def test_word_upsert(spark):
    rows = spark.createDataFrame([(1, "a", 5), (2, "b", 1), (3, "a", None), (4, "A", 2)],
                                 "id bigint, word string, number int")
    once = {tuple(r) for r in stores.upsert_words(None, rows).collect()}
    assert once == {("a", None, 3), ("b", 1, 2), ("A", 2, 4)}
    again = stores.upsert_words(stores.upsert_words(None, rows), rows)
    assert {tuple(r) for r in again.collect()} == once

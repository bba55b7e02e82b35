import os
import random
import shutil
from datetime import datetime, timedelta

from tallyframe.plans.weblog import search_sessions
from tallyframe.sources.snapshots import SnapshotTable
from tallyframe.streaming import jobs
from tallyframe.streaming.sinks import read_epoch_folders, read_upserted


def _land(folder, name, text):
    tmp = os.path.join(folder, "..", "tmp-" + name)
    with open(tmp, "w", encoding="utf-8") as fh:
        fh.write(text)
    shutil.move(tmp, os.path.join(folder, name))


def test_word_count_survives_restart_and_relanded_files(spark, scratch):
    src, sink, ck = (os.path.join(scratch, p) for p in ("in", "sink", "ck"))
    os.makedirs(src)
    _land(src, "a.txt", "red blue red\n\nRed  blue \n")
    jobs.start_word_count(spark, src, sink, ck).awaitTermination()
    _land(src, "b.txt", "blue green,\n")
    jobs.start_word_count(spark, src, sink, ck).awaitTermination()
    _land(src, "a.txt", "red blue red\n\nRed  blue \n")  # lands again under the same name
    jobs.start_word_count(spark, src, sink, ck).awaitTermination()
    got = {tuple(r) for r in read_upserted(spark, sink, jobs.WORD_COUNTS_SCHEMA).collect()}
    assert got == {("red", 2), ("blue", 3), ("Red", 1), ("green,", 1)}


def test_flow_ingest_keeps_offsets_per_file(spark, scratch):
    src, sink, ck = (os.path.join(scratch, p) for p in ("in", "sink", "ck"))
    os.makedirs(src)
    good = "\t".join(["1700000000000", "1590001", "AP", "ip", "h", "c", "1", "2", "3", "4", "200"])
    _land(src, "x.dat", "﻿" + good + "\n\nshort\n" + good + "\n")
    jobs.start_flow_ingest(spark, src, sink, ck).awaitTermination()
    records = sorted((r.file_name, r.byte_offset) for r in read_epoch_folders(spark, sink, "records", jobs.RECORD_SCHEMA).collect())
    step = len(good.encode()) + 1
    assert records == [("x.dat", 0), ("x.dat", 3 + step + 1 + 6)]
    reasons = sorted(r.reason for r in read_epoch_folders(spark, sink, "quarantine", jobs.QUARANTINE_SCHEMA).collect())
    assert reasons == ["blank", "too_few_fields"]


def test_sessions_of_any_arrival_order_equal_those_of_the_whole_log(spark, scratch):
    # made up for the test: three users' searches over three days, some twice, in random order
    rnd = random.Random(5)
    start = datetime(2026, 3, 2, 22)
    times = [start + timedelta(minutes=rnd.randrange(0, 2400)) for _ in range(150)]
    rows = [("10:00:00", rnd.choice("aab") + "c" * (i % 2), rnd.choice(["x", "y", None]), "1 1", None, t, t) for i, t in enumerate(times)]
    rows += rnd.sample(rows, 30)
    rnd.shuffle(rows)
    src, store = scratch + "/in", scratch + "/store"
    for i in range(0, len(rows), 60):
        spark.createDataFrame(rows[i:i + 60], jobs.LOG_SCHEMA).coalesce(1).write.mode("append").parquet(src)
        jobs.start_user_sessions(spark, src, store, scratch + "/ck").awaitTermination()
    got = SnapshotTable(spark, store + "/sessions", jobs.SESSION_SCHEMA).current()
    want = search_sessions(spark.createDataFrame(rows, jobs.LOG_SCHEMA))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))

import os
import time
from datetime import datetime

import pytest

from tallyframe.operators.aggregate import tokenize
from tallyframe.operators.graph import components, hop_distances
from tallyframe.plans import weblog
from tallyframe.plans.traffic import daily_phone_totals, phone_totals
from tallyframe.sources.snapshots import SnapshotTable
from tallyframe.streaming.jobs import RECORD_SCHEMA, SESSION_SCHEMA, WORD_COUNTS_SCHEMA, line_stream, start_flow_ingest, start_user_sessions, start_word_count
from tallyframe.streaming.sinks import read_epoch_folders, read_upserted


def test_files_of_any_age_are_counted(spark, scratch):
    for name, days in (("new", 0), ("old", 10), ("ancient", 400)):
        with open(f"{scratch}/{name}.txt", "w") as f:
            f.write(name + "\n")
        then = time.time() - days * 86_400
        os.utime(f"{scratch}/{name}.txt", (then, then))
    query = (line_stream(spark, scratch, 1).writeStream.format("memory").queryName("ages")
             .option("checkpointLocation", scratch + "-progress").trigger(availableNow=True).start())
    query.awaitTermination()
    assert sorted(r.value for r in spark.table("ages").collect()) == ["ancient", "new", "old"]


def test_graph_jobs_never_return_unfinished_results(spark):
    chain = spark.createDataFrame([(f"h{i:02}", f"h{i + 1:02}") for i in range(12)], "src string, dst string")
    assert {r.component for r in components(chain).collect()} == {"h00"}
    with pytest.raises(RuntimeError):
        components(chain, max_rounds=1)
    with pytest.raises(RuntimeError):
        hop_distances(chain, "h00", max_rounds=3)


def test_a_half_written_commit_record_is_replaced(spark, scratch):
    table = SnapshotTable(spark, scratch + "/t", "k long")
    os.makedirs(scratch + "/t/_commits/1")  # what a merge leaves that stops while recording
    assert table.commit(spark.range(3).toDF("k"), "a") and not table.commit(spark.range(9).toDF("k"), "a")
    assert table.current().count() == 3


def test_samples_do_not_depend_on_file_splits(spark, data_dir):
    log = spark.read.parquet(f"{data_dir}/sf0.01/query_log.parquet")
    first = sorted(map(str, weblog.sample_log(log, 0.02).collect()))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        again = sorted(map(str, weblog.sample_log(spark.read.parquet(f"{data_dir}/sf0.01/query_log.parquet"), 0.02).collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert first == again and 0.01 < len(first) / log.count() < 0.03


def test_a_new_progress_folder_does_not_hide_batches_from_an_old_sink(spark, scratch):
    src, sink = scratch + "/in", scratch + "/sink"
    os.makedirs(src)
    for name, progress in (("a", "one"), ("b", "two"), ("b", "two")):
        with open(f"{src}/{name}.txt", "w") as f:
            f.write("red\n")
        start_word_count(spark, src, sink, f"{scratch}/{progress}").awaitTermination()
    assert [tuple(r) for r in read_upserted(spark, sink, WORD_COUNTS_SCHEMA).collect()] == [("red", 2)]


def test_numbers_that_are_no_times_do_not_stop_the_daily_totals(spark):
    line = lambda ms: "\t".join([str(ms), "159", "AP", "ip", "h", "c", "1", "2", "3", "4", "200"])
    stamps = (1700000000000, 253402300799999, 253402300800000, 2**63 - 1, -2**63)
    lines = spark.createDataFrame([("f", i, line(ms)) for i, ms in enumerate(stamps)], "file_name string, byte_offset long, line string")
    assert sorted(str(r.day) for r in daily_phone_totals(lines).collect()) == ["2023-11-14", "9999-12-31"]
    assert phone_totals(lines).first().up_packets == 5


def test_a_stream_that_starts_anew_neither_doubles_nor_loses_lines(spark, scratch):
    src, sink = scratch + "/in", scratch + "/sink"
    os.makedirs(src)
    line = "\t".join(["1700000000000", "1590001", "AP", "ip", "h", "c", "1", "2", "3", "4", "200"])
    for name, progress in (("a", "one"), ("b", "one"), ("c", "two"), ("c", "two")):
        with open(f"{src}/{name}.dat", "w") as f:
            f.write(line + "\n")
        start_flow_ingest(spark, src, sink, f"{scratch}/{progress}").awaitTermination()
        landed = sorted(os.listdir(src))
        assert sorted(r.file_name for r in read_epoch_folders(spark, sink, "records", RECORD_SCHEMA).collect()) == landed


def test_sessions_of_an_earlier_stream_are_continued(spark, scratch):
    store, at = scratch + "/store", lambda minute: datetime(2026, 3, 2, 10, minute)
    rows = lambda *minutes: [("10:00:00", "u", "q", "1 1", None, at(m), at(m)) for m in minutes]
    shape = "log_time string, user_id string, query string, rank_click string, url string, event_ts timestamp_ntz, received_at timestamp_ntz"
    for name, minutes in (("one", (0, 10)), ("two", (20,))):
        spark.createDataFrame(rows(*minutes), shape).coalesce(1).write.parquet(f"{scratch}/{name}")
        start_user_sessions(spark, f"{scratch}/{name}", store, f"{scratch}/{name}-progress").awaitTermination()
    (session,) = SnapshotTable(spark, f"{store}/sessions", SESSION_SCHEMA).current().collect()
    assert (session.session_start, session.session_end, session.lines) == (at(0), at(20), 3)

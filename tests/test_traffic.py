import glob
import os

import pytest
from pyspark.errors import AnalysisException

from tallyframe.plans import traffic
from tests.conftest import lines_df

# made up for the test: phones, measures and filler fields of traffic records
ROWS = [("1590001", 1, 2, 900, 40), ("1590001", 2, 3, 100, 60), ("1360002", 9, 1, 50, 10),
        ("1380003", 4, 4, 70, 20), ("1770004", 5, 0, 80, 0), ("1880005", 5, 1, 80, 5)]


def _line(phone, a, b, c, d, status="200"):
    fields = ["1700000000000 ", phone, "AA:NET1", "10.0.0.1", "h.example", "cat", str(a), str(b), str(c), str(d)]
    return "\t".join(fields + ([status] if status else []))


def traffic_lines(spark):
    lines = ["﻿" + _line(*ROWS[0])] + [_line(*r) for r in ROWS[1:]] + [_line("1990006", 7, 7, 7, 7, status="")]
    return lines_df(spark, lines, "t.dat")


def test_legal_counts_and_totals(spark):
    lines = traffic_lines(spark)
    q = traffic.line_quality(lines).first()
    assert (q.legal, q.illegal, q.total) == (6, 1, 7)
    totals = {r.phone: tuple(r)[1:] for r in traffic.phone_totals(lines).collect()}
    assert totals["1590001"] == (3, 5, 1000, 100)
    assert "1990006" not in totals


def test_ranking_and_buckets(spark):
    report = traffic.report_rows(traffic_lines(spark)).orderBy("position").collect()
    assert [r.phone for r in report] == ["1360002", "1770004", "1880005", "1380003", "1590001"]
    assert [r.position for r in report] == [1, 2, 3, 4, 5]
    assert {r.phone: r.bucket for r in report} == {"1590001": 0, "1360002": 1, "1380003": 1,
                                                   "1770004": 2, "1880005": 2}


def test_routed_export_files_are_ordered(spark, scratch):
    out = os.path.join(scratch, "routed")
    counts = traffic.run_routed_export(traffic_lines(spark), out).first()
    assert (counts.legal, counts.illegal) == (6, 1)
    written = {}
    for bucket in (0, 1, 2):
        rows = []
        for f in sorted(glob.glob(os.path.join(out, f"bucket={bucket}", "part-*"))):
            rows += [ln.split("\t")[0] for ln in open(f, encoding="utf-8").read().splitlines()]
        written[bucket] = rows
    assert written == {0: ["1590001"], 1: ["1360002", "1380003"], 2: ["1770004", "1880005"]}


def test_report_outputs_are_whole_and_never_replace_others(spark, scratch):
    for name in ("first", "report"):
        out = os.path.join(scratch, name)
        traffic.run_report(traffic_lines(spark), out)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        traffic.run_report(traffic_lines(spark), out)
    ranking = []
    for f in sorted(glob.glob(os.path.join(out, "ranking", "part-*"))):
        ranking += [ln.split("\t")[0] for ln in open(f, encoding="utf-8").read().splitlines()]
    assert ranking == ["1360002", "1770004", "1880005", "1380003", "1590001"]
    assert spark.read.parquet(os.path.join(out, "totals")).count() == 5


def test_a_stopped_report_can_be_repeated(spark, scratch, monkeypatch):
    out = os.path.join(scratch, "report")
    with monkeypatch.context() as patch:
        patch.setattr(traffic, "write_routed", lambda *a, **k: 1 / 0)  # stops after the first outputs
        with pytest.raises(ZeroDivisionError):
            traffic.run_report(traffic_lines(spark), out)
    assert os.listdir(scratch) == []
    assert tuple(traffic.run_report(traffic_lines(spark), out).first()) == (6, 1, 7)
    assert sorted(n for n in os.listdir(out) if n[0] != ".") == ["counts", "ranking", "routed", "totals"]


def test_totals_and_quality_come_from_one_pass(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    lines = traffic_lines(spark)
    totals, quality = traffic.totals_and_quality(lines.mapInArrow(counted, lines.schema))
    assert sorted(map(tuple, totals.collect())) == sorted(map(tuple, traffic.phone_totals(lines).collect()))
    assert tuple(quality.first()) == tuple(traffic.line_quality(lines).first()) and seen.value == 7
    totals, quality = traffic.totals_and_quality(lines.limit(0))
    assert totals.count() == 0 and tuple(quality.first()) == (0, 0, 0)


def test_quarantine_reasons(spark):
    lines = lines_df(spark, ["", "a\tb", "\t".join(["x"] * 6 + ["1", "2", "3a", "4", "5"]), _line(*ROWS[0])])
    got = {r.reason: r.lines for r in traffic.quarantine_report(lines).collect()}
    assert got == {"blank": 1, "too_few_fields": 1, "bad_measure": 1}


def test_epoch_hours_do_not_depend_on_session_time_zone(spark):
    lines = traffic_lines(spark)
    before = sorted(tuple(r) for r in traffic.hourly_traffic(lines).collect())
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        after = sorted(tuple(r) for r in traffic.hourly_traffic(lines).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
    assert str(before[0][0]) == "2023-11-14 22:00:00"


def test_totals_plan_combines_before_the_shuffle(spark):
    plan = traffic.phone_totals(traffic_lines(spark))._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in plan and "PythonUDF" not in plan


def test_allowance_is_reached_at_the_first_time_that_fills_it(spark):
    hour = 3_600_000
    # made up for the test: times in hours since 1970, phones and upload bytes; 744 hours make January
    uses = [(0, "a", 40), (1, "a", 30), (1, "a", 30), (2, "a", 500), (743, "b", 99), (744, "b", 99), (745, "b", 1),
            (5, "c", 150), (6, "c", -100), (7, "c", 60), ("x", "d", 999), (3, "e", 99)]
    line = lambda t, phone, n: "\t".join([str(t * hour if t != "x" else t), phone, "", "", "", "", "0", "0", str(n), "0", "200"])
    got = traffic.allowance_reached(lines_df(spark, [line(*u) for u in reversed(uses)]), 100).collect()
    assert sorted((r.phone, str(r.month), str(r.reached_at), r.used_bytes) for r in got) == [
        ("a", "1970-01-01", "1970-01-01 01:00:00", 100), ("b", "1970-02-01", "1970-02-01 01:00:00", 100), ("c", "1970-01-01", "1970-01-01 05:00:00", 150)]

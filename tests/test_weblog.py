import datetime as dt
import random

import pytest

from tallyframe.plans import weblog

SCHEMA = ("log_time string, user_id string, query string, rank_click string, url string, "
          "event_ts timestamp_ntz, received_at timestamp_ntz")


def _row(time, user, query, url):
    ts = dt.datetime(2026, 3, 2, int(time[:2]), int(time[3:5]), int(time[6:8]))
    return (time, user, query, "1 1", url, ts, ts + dt.timedelta(seconds=2))


@pytest.fixture
def log(spark):
    # made up for the test: eight search-log lines of four users
    rows = [_row("00:00:01", "u1", "tea", "a.example"), _row("00:10:00", "u1", "tea", "b.example"),
            _row("00:20:00", "u2", "jam", " "), _row("01:00:00", "u1", "jam", "a.example"),
            _row("01:05:00", "u3", "oat milk", "a.example"), _row("01:06:00", "u3", "oat milk", "c.example"),
            _row("01:07:00", "u2", "tea", "c.example"), _row("23:59:59", "u4", "rye", "")]
    return spark.createDataFrame(rows, SCHEMA)


def test_views_and_visitors(spark, log):
    assert {tuple(r) for r in weblog.hourly_views(log).collect()} == {("00", 2), ("01", 4)}
    assert {tuple(r) for r in weblog.hourly_visitors(log).collect()} == {("00", 2), ("01", 3), ("23", 1)}
    both = {tuple(r) for r in weblog.hourly_views_and_visitors(log).collect()}
    assert both == {("00", 2, 2), ("01", 4, 3), ("23", 0, 1)}


def test_terms_and_top_terms(spark, log):
    assert {tuple(r) for r in weblog.term_counts(log).collect()} == {("tea", 3), ("jam", 2), ("oat milk", 2), ("rye", 1)}
    assert {(r.query, r.rank) for r in weblog.top_terms(log, 2).collect()} == {("tea", 1), ("jam", 2), ("oat milk", 2)}


def test_first_query_per_user(spark, log):
    assert {(r.user_id, r.query) for r in weblog.first_queries(log).collect()} == {
        ("u1", "tea"), ("u2", "jam"), ("u3", "oat milk"), ("u4", "rye")}


def test_normalized_terms(spark):
    rows = [_row("00:00:01", "u1", q, "") for q in ["Tea  Time", "ｔｅａ　time", " tea\ttime ", "   ", None]]
    got = {tuple(r) for r in weblog.normalized_terms(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {("tea time", 3)}


def _brute_sessions(rows, gap):
    out = {}
    by_user = {}
    for r in set(rows):
        by_user.setdefault(r[1], []).append(r)
    for user, rs in by_user.items():
        rs.sort(key=lambda r: r[5])
        cur = [rs[0]]
        for r in rs[1:]:
            if r[5] - cur[-1][5] > gap:
                out[(user, cur[0][5])] = (cur[-1][5], len(cur), len({x[2] for x in cur if x[2] is not None}))
                cur = [r]
            else:
                cur.append(r)
        out[(user, cur[0][5])] = (cur[-1][5], len(cur), len({x[2] for x in cur if x[2] is not None}))
    return out


def test_sessions_match_a_direct_computation(spark):
    rnd = random.Random(5)
    base = dt.datetime(2026, 3, 2)
    rows = []
    for _ in range(400):
        ts = base + dt.timedelta(seconds=rnd.choice([0, 1800, 1801, 60]) * rnd.randint(0, 40) + rnd.randint(0, 3))
        rows.append(("00:00:00", rnd.choice(["a", "b", "c"]), rnd.choice(["x", "y", None]), "1 1", "", ts, ts))
    rows += rows[:20]  # repeated rows count once
    # a gap of exactly thirty minutes stays in the session
    rows += [("00:00:00", "z", "q", "1 1", "", base, base),
             ("00:00:00", "z", "q", "1 1", "", base + dt.timedelta(minutes=30), base)]
    got = {(r.user_id, r.session_start): (r.session_end, r.lines, r.queries)
           for r in weblog.search_sessions(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == _brute_sessions(rows, dt.timedelta(minutes=30))
    assert got[("z", base)][1] == 2


def test_late_bands(spark):
    base = dt.datetime(2026, 3, 2, 5)
    rows = [("05:00:00", "u", "q", "1 1", "", base, base + dt.timedelta(minutes=m)) for m in (5, 10, 11, 60, 360, 361)]
    got = {(r.band, r.rows, r.max_delay_s) for r in weblog.late_rows(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {("10m-1h", 1, 660), ("1h-6h", 1, 3600), ("6h+", 2, 21660)}


def test_users_and_hours_of_terms(spark, log):
    assert {tuple(r) for r in weblog.term_users(log).collect()} == {("tea", 2, 3), ("jam", 2, 2), ("oat milk", 1, 2), ("rye", 1, 1)}
    top = {tuple(r) for r in weblog.top_terms_by_hour_of_day(log, 1).collect()}
    assert top == {(0, "tea", 2, 1), (1, "oat milk", 2, 1), (23, "rye", 1, 1)}


def test_queries_per_user(spark, log):
    assert {(r.user_id, r.lines, r.queries) for r in weblog.user_activity(log).collect()} == {
        ("u1", 3, 2), ("u2", 2, 2), ("u3", 2, 1), ("u4", 1, 1)}
    top = {tuple(r) for r in weblog.top_queries_per_user(log, 1).collect()}
    assert top == {("u1", 1, "tea", 2), ("u2", 1, "jam", 1), ("u3", 1, "oat milk", 2), ("u4", 1, "rye", 1)}


def test_click_ranks_leave_out_malformed_values(spark):
    rows = [("1 1", "a"), ("1 2", "a"), ("3 1", "b"), ("x 1", "b"), ("1", "c"), (None, "d")]
    got = weblog.click_ranks(spark.createDataFrame(rows, "rank_click string, query string")).collect()
    assert {tuple(r) for r in got} == {(1, 2, 1, 1), (3, 1, 1, 1)}

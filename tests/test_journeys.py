import os
from collections import defaultdict
from datetime import datetime, timedelta

from tallyframe.plans import journeys, weblog

SCHEMA = "user_id string, query string, event_ts timestamp_ntz, received_at timestamp_ntz, url string"
NOON = datetime(2026, 3, 2, 12)


def direct(rows):
    """Follow-ups by walking through every user's rows."""
    users = defaultdict(list)
    for r in rows:
        term = " ".join(r.query.lower().split()) if r.query else ""
        if term:
            users[r.user_id].append((r.event_ts, r.received_at, term))
    made = defaultdict(list)
    for user, own in users.items():
        own.sort()
        for a, b in zip(own, own[1:]):
            if a[2] != b[2] and b[0] - a[0] <= timedelta(minutes=30):
                made[a[2], b[2]].append(user)
    return {k: (len(v), len(set(v))) for k, v in made.items()}


def test_followups_equal_a_walk_through_each_user(spark):
    at = lambda user, seconds, query: (user, query, NOON + timedelta(seconds=seconds), NOON + timedelta(seconds=seconds + 5), "")
    # one user has most rows, some of them in the same second; others search across minutes and gaps
    rows = [at("busy", i // 3, f"q{i * i % 7}") for i in range(2000)]
    rows += [at("u1", 0, "Red  Fox"), at("u1", 59, "red fox"), at("u1", 61, "den"), at("u1", 61 + 1800, "far"), at("u1", 61 + 3601, "lost"),
             at("u2", 10, "red fox"), at("u2", 10, "red fox"), at("u2", 70, "den"), at("u2", 71, None), at("u2", 72, " "), at("u2", 73, "red fox")]
    log = spark.createDataFrame(rows, SCHEMA)
    got = {(r.term, r.next_term): (r.times, r.users) for r in journeys.followups(log).collect()}
    assert got == direct(log.collect())
    assert got["red fox", "den"] == (2, 2) and got["den", "far"] == (1, 1) and ("far", "lost") not in got


def test_followups_of_the_log_keep_their_laws(spark, data_dir):
    log = weblog.search_log(spark, os.path.join(data_dir, "sf0.001"))
    got = journeys.followups(log).collect()
    assert got and all(r.term != r.next_term and 1 <= r.users <= r.times for r in got)
    twice = {(r.term, r.next_term): (r.times, r.users) for r in journeys.followups(log.union(log)).collect()}
    assert twice == {(r.term, r.next_term): (r.times, r.users) for r in got}


def test_retention_counts_each_user_once_per_day(spark):
    day = lambda user, *days: [(user, "q", NOON + timedelta(days=d, hours=h), NOON, "") for d in days for h in (0, 1)]
    log = spark.createDataFrame(day("a", 0, 1, 3) + day("b", 0) + day("c", 1, 3), SCHEMA)
    got = {(r.first_day.day, r.days_later): (r.users, r.share) for r in journeys.retention(log).collect()}
    assert got == {(2, 0): (2, 1.0), (2, 1): (1, 0.5), (2, 3): (1, 0.5), (3, 0): (1, 1.0), (3, 2): (1, 1.0)}

import os
import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from tallyframe.plans import searches, weblog

SCHEMA = "user_id string, query string, rank_click string, url string, event_ts timestamp_ntz"
NOON = datetime(2026, 3, 2, 12)


def fold(query):
    return " ".join(query.lower().split()) if query else ""


def clicked(rows):
    """Clicks by walking through the distinct rows."""
    pairs, terms = defaultdict(list), defaultdict(int)
    for r in set(rows):
        if fold(r.query) and r.url and r.url.strip():
            pairs[fold(r.query), r.url].append(r)
            terms[fold(r.query)] += 1
    out = {}
    for (term, url), own in pairs.items():
        ranks = [int(r.rank_click.split(" ")[0]) for r in own if r.rank_click and len(r.rank_click.split(" ")) == 2]
        mean = sum(ranks) / len(ranks) if ranks else None
        out[term, url] = (len(own), len({r.user_id for r in own}), len(own) / terms[term], mean)
    return out


def trending(rows, k=10):
    """Gains from sets of users per day and term."""
    users, days = defaultdict(set), set()
    for r in rows:
        if fold(r.query):
            users[r.event_ts.date(), fold(r.query)].add(r.user_id)
            days.add(r.event_ts.date())
    by_day = defaultdict(list)
    for (day, term), own in users.items():
        before = len(users.get((day - timedelta(days=1), term), ()))
        if day - timedelta(days=1) in days and len(own) > before:
            by_day[day].append((len(own) - before, term, len(own), before))
    out = {}
    for day, found in by_day.items():
        levels = sorted({g for g, *_ in found}, reverse=True)[:k]
        out |= {(day, term): (levels.index(g) + 1, n, before, g) for g, term, n, before in found if g in levels}
    return out


@pytest.fixture(scope="module")
def log(spark):
    rng = random.Random(3)
    queries = ["Red  Fox", "red fox", " den ", "den", "owl", "", " ", None]
    urls = ["a.example/1", "a.example/2", "A.example/1", "", "  　", None]
    ranks = ["1 1", "3 2", "12 1", "1", "1 2 3", "", None]
    # one term has most rows; the fourth day has no searches
    rows = [(f"u{rng.randrange(30)}", rng.choice(queries + ["red fox"] * 8), rng.choice(ranks), rng.choice(urls),
             NOON + timedelta(days=rng.choice([0, 1, 2, 4, 5]))) for _ in range(600)]
    return spark.createDataFrame(rows + rows[:50], SCHEMA)


def test_clicked_addresses_equal_a_walk_through_the_rows(log):
    want = clicked(log.collect())
    got = {(r.term, r.url): (r.clicks, r.users, r.share, r.mean_rank) for r in searches.clicked_addresses(log).collect()}
    assert got.keys() == want.keys() and len(got) == 9
    assert all(got[k] == pytest.approx(want[k]) for k in want)
    assert searches.clicked_addresses(log.limit(0)).count() == 0


def test_an_address_without_ranks_has_no_mean(spark):
    log = spark.createDataFrame([("u", "q", "1", "x", NOON), ("u", "q", None, "x", NOON)], SCHEMA)
    assert [tuple(r) for r in searches.clicked_addresses(log).collect()] == [("q", "x", 2, 1, 1.0, None)]


@pytest.mark.parametrize("k", [1, 10])
def test_trending_terms_equal_sets_of_users(log, k):
    found = searches.trending_terms(log, k).collect()
    got = {(r.day, r.term): (r.rank, r.users, r.users_before, r.gain) for r in found}
    assert got == trending(log.collect(), k) and len(got) == len(found) > 0
    assert {day.day for day, _ in got} <= {3, 4, 7}


def test_both_on_a_whole_log(spark, data_dir):
    log = weblog.search_log(spark, os.path.join(data_dir, "sf0.001"))
    rows = log.collect()
    assert {(r.term, r.url): r.clicks for r in searches.clicked_addresses(log).collect()} == {k: v[0] for k, v in clicked(rows).items()}
    assert {(r.day, r.term): r.gain for r in searches.trending_terms(log).collect()} == {k: v[3] for k, v in trending(rows).items()}


def test_suggestions_equal_a_direct_search(spark):
    # made up for the test: few letters, so that beginnings are shared and counts tie
    rnd = random.Random(3)
    queries = ["".join(rnd.choice("ab \U0001F600") for _ in range(rnd.randrange(0, 6))) for _ in range(60)] + ["\uff21B", "A  b", None, " ", "once"]
    rows = [(f"u{rnd.randrange(9)}", q, "1 1", None, NOON) for q in queries[:-1] for _ in range(4)] + [("u1", "once", "1 1", None, NOON)] * 3
    users = defaultdict(set)
    for user, query, *_ in rows:
        if fold(query):
            users[fold(query.replace("\uff21", "A"))].add(user)
    want = set()
    for prefix in {t[:n] for t, u in users.items() if len(u) > 1 for n in range(1, len(t) + 1)}:
        found = sorted((t for t, u in users.items() if len(u) > 1 and t.startswith(prefix)), key=lambda t: (-len(users[t]), t))
        want |= {(prefix, i, t, len(users[t])) for i, t in enumerate(found[:3], 1)}
    got = searches.suggestions(spark.createDataFrame(rows, SCHEMA), k=3)
    assert "WindowGroupLimit" in got._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in got.collect()} == want and any(i == 3 for _, i, _, _ in want)

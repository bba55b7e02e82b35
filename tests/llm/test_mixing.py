import heapq
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyframe.llm.mixing import apportion, mix, target_sizes


def by_quotients(targets, seats, most):
    """One seat at a time to the highest quotient."""
    out = [0] * len(targets)
    queue = [(-t, i) for i, t in enumerate(targets) if t > 0 and most[i]]
    heapq.heapify(queue)
    while seats and queue:
        _, i = heapq.heappop(queue)
        out[i] += 1
        seats -= 1
        if out[i] < most[i]:
            heapq.heappush(queue, (-targets[i] / (2 * out[i] + 1), i))
    return out


@given(st.lists(st.tuples(st.integers(0, 500), st.integers(0, 40)), max_size=12), st.integers(0, 200))
def test_seats_go_by_highest_quotients(entries, seats):
    targets, most = [t for t, _ in entries], [m for _, m in entries]
    got, want = apportion(targets, seats, most), by_quotients(targets, seats, most)
    assert sum(got) == sum(want) and all(g <= m for g, m in zip(got, most))
    # equal quotients may go either way, so compare the sorted quotients that won a seat
    won = lambda s: sorted(t / (2 * k + 1) for t, n in zip(targets, s) for k in range(n))
    assert won(got) == pytest.approx(won(want))


def test_excess_over_three_times_the_size_is_reshared():
    assert target_sizes([10, 100, 1000], [1, 2, 3]) == [30, 300, 780]
    assert target_sizes([0, 0], [1, 2]) == [0, 0]
    assert target_sizes([], []) == []


def test_sources_come_near_their_targets(spark):
    rows = [(i, "w " * (i % 37), ["b", "a", None, "é", "B"][i % 5 if i % 3 else 0]) for i in range(3000)]
    rows += [(None, None, "a"), (7, "", None), rows[40], rows[40]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    first = mix(docs, block=8, stream_rows=500).collect()
    assert len(first) == len(rows)
    taken, size, target = defaultdict(int), defaultdict(int), {}
    for r in first:
        assert 0 <= r.mixed.taken <= 3 * r.mixed.size
        taken[r.source] += r.mixed.taken
        size[r.source] += r.mixed.size
        target[r.source] = r.mixed.target
    names = ["B", "a", "b", "é", None]
    assert [target[n] for n in names] == pytest.approx(target_sizes([size[n] for n in names], [1, 2, 3, 1, 2]))
    assert all(abs(taken[n] - target[n]) <= 8 * 6 for n in names)
    key = lambda r: (r.doc_id or -1, r.mixed.taken)
    again = mix(docs.repartition(7), block=8, stream_rows=500).collect()
    assert sorted(map(key, again)) == sorted(map(key, first))


def test_small_sources_beside_a_large_one_have_one_stream_each(spark, monkeypatch):
    streams = []
    monkeypatch.setattr("tallyframe.llm.mixing.apportion", lambda targets, *more: streams.append(len(targets)) or apportion(targets, *more))
    rows = [(i, f"w{i} w", "large" if i < 2000 else f"s{i % 100}") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert mix(docs, stream_rows=50).count() == len(rows)
    assert streams == [2000 // 50 + 100]


def test_empty_table(spark):
    assert mix(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0

import zlib
from collections import defaultdict

from hypothesis import given
from hypothesis import strategies as st

from tallyframe.llm.sharding import assign, difference


@given(st.lists(st.integers(0, 1000), max_size=60), st.integers(1, 7))
def test_differencing_keeps_every_item_and_balances(sizes, n):
    parts = difference([[(s, [i])] for i, s in enumerate(sizes)], n)
    assert sorted(i for _, members in parts for i in members) == list(range(len(sizes)))
    assert all(total == sum(sizes[i] for i in members) for total, members in parts)
    sums = [total for total, _ in parts] + [0] * (n - len(parts))
    assert len(parts) <= n and max(sums) - min(sums) <= max(sizes, default=0)


def test_differencing_beats_filling_the_lightest_first():
    # largest-first filling gives 16 and 14 here
    assert sorted(t for t, _ in difference([[(s, [s])] for s in (8, 7, 6, 5, 4)], 2)) == [14, 16]
    assert sorted(t for t, _ in difference([[(s, [i])] for i, s in enumerate((5, 5, 4, 3, 3))], 2)) == [9, 11]


def test_groups_stay_together_and_slots_have_no_gaps(spark):
    texts = [None, None, "", ""] + [f"text {i % 150} " * (i % 13 + 1) for i in range(600)] + ["same"] * 40
    rows = [(i if i % 50 else None, t, "x") for i, t in enumerate(texts)]
    rows.append(rows[10])
    docs = spark.createDataFrame(rows, "doc_id long, text string, size string")
    out = assign(docs, 5).collect()
    assert len(out) == len(rows)
    homes, slots, load = defaultdict(set), defaultdict(list), defaultdict(int)
    for r in out:
        p = r.placed
        assert p.size == len((r.text or "").encode()) + 8
        assert p.text_crc32 == (None if r.text is None else zlib.crc32(r.text.encode()))
        homes[r.text].add(p.shard)
        slots[p.shard].append(p.slot)
        load[p.shard] += p.size
    assert all(len(h) == 1 for h in homes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(load) == 5 and max(load.values()) - min(load.values()) < 0.02 * sum(load.values())


def test_empty_table(spark):
    assert assign(spark.createDataFrame([], "doc_id long, text string"), 3).count() == 0

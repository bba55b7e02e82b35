import random
from collections import Counter
from itertools import combinations

from tallyframe.plans.shop import bought_together


def direct(orders, per_mille):
    """Counts of all pairs, both ways, by listing them."""
    held = [set(o) for o in orders]
    single = Counter(p for o in held for p in o)
    both = Counter(pair for o in held for a, b in combinations(sorted(o), 2) for pair in ((a, b), (b, a)))
    return {pair: (n, n / single[pair[0]]) for pair, n in both.items() if 1000 * n >= per_mille * len(held)}


def found(spark, orders, per_mille, wide):
    rows = [(f"o{i}", p) for i, order in enumerate(orders) for p in order]
    out = bought_together(spark.createDataFrame(rows, "order_id string, product_id string"), per_mille, wide).collect()
    lifts = {(r.product_id, r.also_bought): r.lift for r in out}
    assert all(lifts[b, a] == lift for (a, b), lift in lifts.items()) and len(lifts) == len(out)
    return {(r.product_id, r.also_bought): (r.orders, r.confidence) for r in out}


def test_pairs_equal_a_direct_count(spark):
    rng = random.Random(3)
    orders = [[f"p{int(rng.paretovariate(0.7)) % 60}" for _ in range(rng.randrange(1, 8))] for _ in range(400)]
    assert found(spark, orders, 10, 128) == direct(orders, 10)
    # three wide orders, fewer than the four that a pair needs
    orders += [[f"p{i}" for i in range(60)]] * 3
    assert found(spark, orders, 10, 16) == direct(orders, 10)
    # as many wide orders as a pair needs must be searched for pairs of their own
    orders += [[f"q{i}" for i in range(40)]] * 6
    assert found(spark, orders, 10, 16) == direct(orders, 10)
    assert found(spark, [], 10, 16) == {}


def test_an_order_of_thousands_of_products_lists_no_pairs_of_its_own(spark):
    orders = [["a", "b"]] * 40 + [["a", "c"]] * 5 + [["a", "b", *[f"x{i}" for i in range(5000)]]] + [[f"x{i}"] for i in range(5000)] * 2
    want = {("a", "b"): (41, 41 / 46), ("b", "a"): (41, 1.0)}
    assert found(spark, orders, 3, 64) == want

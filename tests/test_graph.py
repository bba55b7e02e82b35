import collections
import random

import pytest

from tallyframe.operators.graph import _dealt_edges, components, degrees, hop_distances, pagerank, reciprocal_pairs, suggest_links

# made up for the test: follow edges between invented handles
EDGES = [("ann", "bob"), ("ann", "bob"), ("ann", "cat"), ("bob", "dan"), ("cat", "dan"), ("bob", "cat"),
         ("zed", "cat"), ("dan", "bob")]


@pytest.fixture
def edges(spark):
    return spark.createDataFrame(EDGES, "src string, dst string")


def test_suggestions(spark, edges):
    got = {tuple(r) for r in suggest_links(edges).collect()}
    assert got == {("ann", "dan", 2), ("cat", "bob", 1), ("dan", "cat", 1), ("zed", "dan", 1)}


def test_symmetric_suggestions_are_mirrored(spark, edges):
    got = {tuple(r) for r in suggest_links(edges, symmetric=True).collect()}
    assert all((b, a, m) in got for a, b, m in got)
    assert ("ann", "dan", 2) in got and ("ann", "cat", 1) not in got


@pytest.mark.parametrize("symmetric", [False, True])
def test_suggestions_equal_a_direct_count_and_exchange_no_paths(spark, monkeypatch, symmetric):
    for limit in ("BLOCK_PATHS", "BLOCK_LINKS", "PATHS"):
        monkeypatch.setattr(f"tallyframe.operators.graph.{limit}", 300)
    rng = random.Random(4)
    rows = [(f"h{int(rng.paretovariate(0.6)) % 70}", f"h{rng.randrange(90)}") for _ in range(400)]
    follows = collections.defaultdict(set)
    for a, b in rows + [(b, a) for a, b in rows if symmetric]:
        if a != b or not symmetric:
            follows[a].add(b)
    want = collections.Counter((a, c) for a in list(follows) for b in follows[a] for c in follows.get(b, ()) if c != a and c not in follows[a])
    found = suggest_links(spark.createDataFrame(rows, "src string, dst string"), symmetric)
    got = [tuple(r) for r in found.collect()]
    assert {(a, b): n for a, b, n in got} == want and len(got) == len(want)
    # paths arise above the last exchange
    steps = found._jdf.queryExecution().executedPlan().toString().split("Exchange")[0]
    assert "Generate explode" in steps or "MapInArrow" in steps


def test_degrees_and_reciprocal(spark, edges):
    d = {r.handle: (r.in_degree, r.out_degree) for r in degrees(edges).collect()}
    assert d["bob"] == (2, 2) and d["zed"] == (0, 1)
    assert {tuple(r) for r in reciprocal_pairs(edges).collect()} == {("bob", "dan")}


def _random_edges(seed, n=60, m=90):
    rnd = random.Random(seed)
    names = [f"h{i:02d}" for i in range(n)] + ["", "h01 "]
    return [(rnd.choice(names), rnd.choice(names)) for _ in range(m)]


@pytest.mark.parametrize("seed", [1, 2])
def test_components_and_hops_match_a_direct_search(spark, seed):
    e = _random_edges(seed)
    df = spark.createDataFrame(e, "src string, dst string")
    adj = collections.defaultdict(set)
    out = collections.defaultdict(set)
    for a, b in e:
        adj[a].add(b)
        adj[b].add(a)
        out[a].add(b)
    want = {}
    for v in adj:
        if v in want:
            continue
        seen, stack = {v}, [v]
        while stack:
            for y in adj[stack.pop()]:
                if y not in seen:
                    seen.add(y)
                    stack.append(y)
        for x in seen:
            want[x] = min(seen)
    assert {r.handle: r.component for r in components(df).collect()} == want
    src = e[0][0]
    dist, queue = {src: 0}, collections.deque([src])
    while queue:
        x = queue.popleft()
        for y in out[x]:
            if y not in dist:
                dist[y] = dist[x] + 1
                queue.append(y)
    assert {r.handle: r.hops for r in hop_distances(df, src).collect()} == dist


def test_hops_from_an_unknown_handle(spark, edges):
    assert [tuple(r) for r in hop_distances(edges, "nobody").collect()] == [("nobody", 0)]


@pytest.mark.parametrize("piece", [2, 1000])
def test_pagerank_fixed_point(spark, piece):
    e = [(a, b) for a, b in _random_edges(3) if a != b]
    got = {r.handle: r.score for r in pagerank(spark.createDataFrame(e, "src string, dst string"), piece=piece).collect()}
    nodes = sorted({x for pair in e for x in pair})
    n = len(nodes)
    es = set(e)
    od = collections.Counter(a for a, _ in es)
    pr = {v: 1 / n for v in nodes}
    for _ in range(400):
        dangling = sum(pr[v] for v in nodes if od[v] == 0)
        new = {v: 0.15 / n + 0.85 * dangling / n for v in nodes}
        for a, b in es:
            new[b] += 0.85 * pr[a] / od[a]
        pr = new
    assert abs(sum(got.values()) - 1) < 1e-9
    assert max(abs(got[v] - pr[v]) / pr[v] for v in nodes) < 1e-5
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("pagerank")]


def test_stored_edges_are_joined_without_an_exchange(spark, edges):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with _dealt_edges(edges.distinct(), "edges", piece=1) as links:
            scores = links.groupBy("src", "piece").count().select("src", "piece").distinct().repartition(3)
            plan = links.join(scores, ["src", "piece"])._jdf.queryExecution().executedPlan().toString()
            assert links.where("src = 'ann'").count() == 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    side = plan[plan.index("SortMergeJoin"):].split("+- Sort")[0]
    assert "FileScan" in side and "Exchange" not in side


def test_pagerank_of_no_edges(spark, edges):
    assert pagerank(edges.limit(0)).count() == 0

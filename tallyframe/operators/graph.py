"""Graph operators on edge tables ``(src, dst)`` of string handles.

Friend-of-friend suggestions follow two steps within blocks of people, as there are far more
paths than edges. Iterative algorithms (components, PageRank,
hop distances) run one join and aggregation per round and write each round as a table in
the shared checkpoint folder, which cuts the lineage.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.session import checkpoint_root, new_work_dir, one_row


def distinct_edges(edges: DataFrame, drop_self: bool = False) -> DataFrame:
    out = edges.select("src", "dst").distinct()
    return out.where(F.col("src") != F.col("dst")) if drop_self else out


def undirected_edges(edges: DataFrame) -> DataFrame:
    """Each edge in both directions, once, without self-edges."""
    e = edges.select("src", "dst").where(F.col("src") != F.col("dst"))
    return e.union(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


#: Paths, and links, of the people in one block of suggestions.
BLOCK_PATHS, BLOCK_LINKS = 4_000_000, 50_000
#: Paths that a task follows at once.
PATHS = 1 << 20


def _block(person: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(person), F.lit(blocks)).cast("int").alias("block")


def suggest_links(edges: DataFrame, symmetric: bool = False) -> DataFrame:
    """Pairs (person, suggestion) two steps apart that are not yet linked, with the number
    of distinct middle handles as ``mutual``.

    There are far more paths than links. So people are dealt into blocks, and each block gets the links of its
    people and of those that they are linked to: paths are followed and counted where they arise.
    """
    if symmetric:
        return _suggest_friends(edges)
    rounds = _Rounds(edges.sparkSession, "suggestions")
    e = rounds.keep(distinct_edges(edges))
    lists = rounds.keep(e.groupBy(F.col("src").alias("mid")).agg(F.collect_list("dst").alias("ends")))
    paths = e.join(lists.select(F.col("mid").alias("dst"), F.size("ends").alias("n")), "dst").agg(F.sum("n")).first()[0] or 0
    blocks = max(int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-paths // BLOCK_PATHS))

    people = e.select(_block("src", blocks), F.col("dst").alias("mid"), F.lit(False).alias("linked"), F.col("src").alias("person"))
    middle = people.select("block", "mid").distinct().join(lists, "mid")
    # people themselves and those whom they follow are no suggestions
    known = lists.select(_block("mid", blocks), "mid", F.lit(True), F.col("mid").alias("person"), F.array_append("ends", F.col("mid")))
    dealt = (people.withColumn("ends", F.lit(None).cast("array<string>")).union(known)
             .union(middle.select("block", "mid", F.lit(False), F.lit(None).cast("string"), "ends"))).repartitionById(blocks, F.col("block"))
    met = dealt.groupBy("block", "mid", "linked").agg(F.collect_list("person").alias("people"), F.first("ends", ignorenulls=True).alias("ends"))
    steps = met.select("block", "linked", "ends", F.explode("people").alias("person"))
    steps = steps.select("block", "linked", "person", F.explode("ends").alias("suggestion"))
    found = steps.groupBy("block", "person", "suggestion").agg(F.count("*").alias("mutual"), F.max("linked").alias("linked"))
    return found.where(~F.col("linked")).select("person", "suggestion", "mutual")


def _suggest_friends(edges: DataFrame) -> DataFrame:
    """Suggestions among mutual friends.

    Popular people have the square of their friends as paths, too many to count even in blocks of rows. Here a
    block's links are arrays, and its people are taken a few at a time.
    """
    spark = edges.sparkSession
    rounds = _Rounds(spark, "suggestions")
    e = rounds.keep(undirected_edges(edges))
    handles = rounds.keep(e.select(F.col("src").alias("name")).distinct().withColumn("id", F.monotonically_increasing_id()))
    of = lambda c: handles.select(F.col("name").alias(c), F.col("id").alias(f"{c}_id"))
    links = rounds.keep(e.join(of("src"), "src").join(of("dst"), "dst").select(F.col("src_id").alias("a"), F.col("dst_id").alias("b")))
    blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-links.count() // BLOCK_LINKS))

    own = links.select("a", "b", _block("a", blocks))
    middle = own.select("block", F.col("b").alias("a")).distinct()
    further = rounds.keep(links.join(middle, "a").select("a", "b", "block"))
    named = further.select("block", F.col("b").alias("id")).distinct().join(handles, "id")
    none = F.lit(None).cast("string").alias("name")
    dealt = (own.select("block", "a", "b", F.lit(0).alias("step"), none)
             .union(further.select("block", "a", "b", F.lit(1), none))
             .union(named.select("block", "id", "id", F.lit(2), "name")))
    return dealt.repartitionById(blocks, F.col("block")).select("a", "b", "step", "name").mapInArrow(
        _follow, "person string, suggestion string, mutual long")


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The suggestions for the people of one block."""
    parts = [[], [], []]
    for batch in batches:
        for step, part in enumerate(parts):
            part.append(batch.filter(pc.equal(batch["step"], step)))
    if not parts[0]:
        return
    own, further, named = (pa.Table.from_batches(part).sort_by("a") for part in parts)
    names, ids = named["name"].combine_chunks(), named["a"].to_numpy()
    person, middle = np.searchsorted(ids, own["a"].to_numpy()), own["b"].to_numpy()
    start, end = (np.searchsorted(further["a"].to_numpy(), middle, side) for side in ("left", "right"))
    ends = np.searchsorted(ids, further["b"].to_numpy())
    # a link to somebody whom no path reaches blocks nothing
    linked = np.searchsorted(ids, middle).clip(0, len(ids) - 1)
    linked = np.where(ids[linked] == middle, linked, person)
    reach = np.concatenate([[0], np.cumsum(end - start)])
    firsts = np.append(np.flatnonzero(np.diff(person, prepend=-1)), len(person))
    at = 0
    while at < len(firsts) - 1:
        # whole people, as many as have PATHS paths together, or one
        to = max(at + 1, int(np.searchsorted(reach[firsts], reach[firsts[at]] + PATHS, "right")) - 1)
        i, j = firsts[at], firsts[to]
        at = to
        sizes = end[i:j] - start[i:j]
        steps = np.arange(reach[j] - reach[i]) + np.repeat(start[i:j] - (reach[i:j] - reach[i]), sizes)
        pairs, mutual = np.unique(np.repeat(person[i:j], sizes) * len(ids) + ends[steps], return_counts=True)
        known = np.concatenate([person[i:j] * len(ids) + linked[i:j], person[i:j] * (len(ids) + 1)])
        place = np.searchsorted(pairs, known)
        place = place[place < len(pairs)]
        new = np.ones(len(pairs), bool)
        new[place[np.isin(pairs[place], known)]] = False
        who, whom = np.divmod(pairs[new], len(ids))
        for k in range(0, len(who), 1 << 16):
            piece = slice(k, k + (1 << 16))
            yield pa.RecordBatch.from_arrays([names.take(pa.array(who[piece])), names.take(pa.array(whom[piece])), pa.array(mutual[new][piece])],
                                             ["person", "suggestion", "mutual"])


def degrees(edges: DataFrame) -> DataFrame:
    """``handle, in_degree, out_degree`` over distinct non-self edges."""
    e = distinct_edges(edges, drop_self=True)
    out_deg = e.groupBy(F.col("src").alias("handle")).agg(F.count(F.lit(1)).alias("out_degree"))
    in_deg = e.groupBy(F.col("dst").alias("handle")).agg(F.count(F.lit(1)).alias("in_degree"))
    return in_deg.join(out_deg, "handle", "full").select(
        "handle", F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree"),
        F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"))


def reciprocal_pairs(edges: DataFrame) -> DataFrame:
    """Unordered pairs linked in both directions, smaller handle first."""
    e = distinct_edges(edges, drop_self=True)
    fwd = e.where(F.col("src") < F.col("dst")).select(F.col("src").alias("handle_a"), F.col("dst").alias("handle_b"))
    back = e.where(F.col("src") > F.col("dst")).select(F.col("dst").alias("handle_a"), F.col("src").alias("handle_b"))
    return fwd.join(back, ["handle_a", "handle_b"], "left_semi")


class _Rounds:
    """Each round's result written as a parquet table in a fresh folder of the shared
    checkpoint folder and read back. This cuts the lineage like a checkpoint, and the next
    round is planned from the real file sizes rather than from size estimates that multiply
    from round to round."""

    def __init__(self, spark, purpose: str):
        self.spark = spark
        self.folder = new_work_dir(spark, purpose)
        self.n = 0

    def keep(self, df: DataFrame) -> DataFrame:
        self.n += 1
        path = f"{self.folder}/round-{self.n}"
        df.write.parquet(path)
        return self.spark.read.parquet(path)


def components(edges: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """``handle, component`` where component is the smallest handle connected to it.

    Minimum-label propagation with pointer jumping: each round every handle takes the
    smallest label among itself and its neighbours, and then the label of its label, which
    roughly halves the remaining distance to the minimum on long chains.
    """
    checkpoint_root(edges.sparkSession)
    e = edges.select("src", "dst")
    nodes = e.select(F.col("src").alias("handle")).union(e.select(F.col("dst").alias("handle"))).distinct()
    rounds = _Rounds(edges.sparkSession, "components")
    links = rounds.keep(undirected_edges(e))
    labels = rounds.keep(nodes.select("handle", F.col("handle").alias("label")))
    for round_no in range(1, max_rounds + 1):
        pulled = (links.join(labels, links["dst"] == labels["handle"])
                  .groupBy(links["src"].alias("handle")).agg(F.min("label").alias("_n")))
        step = (labels.join(pulled, "handle", "left")
                .select("handle", F.least("label", F.coalesce("_n", "label")).alias("label")))
        jumped = (step.alias("a").join(step.alias("b"), F.col("a.label") == F.col("b.handle"), "left")
                  .select(F.col("a.handle").alias("handle"),
                          F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label"))).alias("label")))
        jumped = rounds.keep(jumped)
        changed = (jumped.join(labels.withColumnRenamed("label", "_old"), "handle")
                   .where(F.col("label") != F.col("_old")).limit(1).count())
        labels = jumped
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    return labels.select("handle", F.col("label").alias("component"))


#: Edges of one handle beyond this number are spread over several pieces of the stored edge table.
PIECE = 1_000_000


@contextmanager
def _dealt_edges(edges: DataFrame, purpose: str, piece: int) -> Iterator[DataFrame]:
    """``src, piece, dst, degree`` of distinct edges as a table in buckets of (src, piece).

    Joins on these two columns read the edges where they are; only the other side is exchanged. The
    edges of a very popular handle are spread over pieces. The table's name is dropped at the end, its
    files stay with the other files of the run.
    """
    spark = edges.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    degree = edges.groupBy("src").agg(F.count(F.lit(1)).alias("degree"))
    dealt = edges.join(degree, "src").select(
        "src", F.pmod(F.xxhash64("dst"), _pieces("degree", piece)).cast("int").alias("piece"), "dst", "degree")
    name = f"{purpose}_{uuid.uuid4().hex}"
    (dealt.repartition(n, "src", "piece").write.bucketBy(n, "src", "piece").format("parquet")
     .option("path", f"{new_work_dir(spark, purpose)}/edges").saveAsTable(name))
    try:
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


def _pieces(degree: str, piece: int) -> Column:
    return F.ceil(F.col(degree) / piece).cast("int")


def pagerank(edges: DataFrame, damping: float = 0.85, rel_tol: float = 1e-5,
             max_rounds: int = 500, check_every: int = 4, piece: int = PIECE) -> DataFrame:
    """``handle, score``: the stationary ranking of the directed graph of distinct non-self
    edges, with the mass of handles without out-edges spread evenly over all handles.

    Each round is one aggregation: every handle sends ``score / out_degree`` along its
    edges; the scores of handles without any are summed and spread. Scores are exchanged, edges are
    not: they are stored by their source once.

    If no score changes by more than a share ``r`` in a round, none is further than ``r * depth``
    from its final value, where ``depth`` bounds the mean length of the paths that a score comes from and
    grows with the logarithm of the number of handles. Iteration stops once this is
    below ``rel_tol`` (checked every ``check_every`` rounds).
    """
    checkpoint_root(edges.sparkSession)
    rounds = _Rounds(edges.sparkSession, "pagerank")
    e = rounds.keep(distinct_edges(edges, drop_self=True))
    # every handle with its number of out-edges, 0 for none; the rounds exchange short ids instead of handles
    ends = e.groupBy(F.col("src").alias("name")).agg(F.count(F.lit(1)).alias("degree"))
    names = ends.union(e.select(F.col("dst").alias("name"), F.lit(0).cast("long")).distinct())
    names = rounds.keep(names.groupBy("name").agg(F.max("degree").alias("degree")).withColumn("handle", F.monotonically_increasing_id()))
    n = names.count()
    if n == 0:
        return names.select(F.col("name").alias("handle"), F.lit(0.0).alias("score"))
    of = lambda c: names.select(F.col("name").alias(c), F.col("handle").alias(f"{c}_id"))
    numbered = e.join(of("src"), "src").join(of("dst"), "dst").select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst"))
    nodes = names.select("handle", "degree")
    with _dealt_edges(numbered, "pagerank", piece) as links:
        longest = math.log(n) / -math.log(damping)
        depth = 1 + longest + damping / (1 - damping) * (longest + 1 / (1 - damping))
        ranks = nodes.withColumn("score", F.lit(1.0 / n))
        for round_no in range(1, max_rounds + 1):
            senders = ranks.where("degree > 0").select(
                F.col("handle").alias("src"), "score", F.explode(F.sequence(F.lit(0), _pieces("degree", piece) - 1)).alias("piece"))
            shares = links.join(senders, ["src", "piece"]).select(F.col("dst").alias("handle"), (F.col("score") / links["degree"]).alias("_share"))
            sent = shares.groupBy("handle").agg(F.sum("_share").alias("_in"))
            # the mass of handles without out-edges: one row
            spread = ranks.where("degree = 0").agg(F.sum("score").alias("_d"), F.max(F.lit(1)).alias("_one"))
            base = (F.lit((1 - damping) / n)
                    + F.lit(damping) * (F.coalesce(F.col("_in"), F.lit(0.0))
                                        + F.coalesce(F.col("_d"), F.lit(0.0)) / F.lit(n)))
            new = (ranks.withColumnRenamed("score", "_old").join(sent, "handle", "left")
                   .withColumn("_one", F.lit(1)).join(F.broadcast(spread), "_one", "left")
                   .select("handle", "degree", base.alias("score"), "_old"))
            new = rounds.keep(new)
            if round_no % check_every == 0:
                worst = new.agg(F.max(F.abs(F.col("score") - F.col("_old")) / F.col("score"))).first()[0]
                if worst * depth < rel_tol:
                    return new.join(names, "handle").select(F.col("name").alias("handle"), "score")
            ranks = new.drop("_old")
    raise RuntimeError(f"scores did not settle in {max_rounds} rounds")


def hop_distances(edges: DataFrame, source: str, max_rounds: int = 100_000) -> DataFrame:
    """``handle, hops``: fewest directed edges from ``source`` to each reachable handle."""
    spark = edges.sparkSession
    checkpoint_root(spark)
    rounds = _Rounds(spark, "hops")
    e = rounds.keep(distinct_edges(edges))
    reached = rounds.keep(one_row(spark, handle=source, hops=0).select("handle", F.col("hops").cast("int")))
    frontier = reached
    for hops in range(1, max_rounds + 1):
        nxt = (frontier.join(e, frontier["handle"] == e["src"])
               .select(F.col("dst").alias("handle")).distinct()
               .join(reached, "handle", "left_anti")
               .select("handle", F.lit(hops).cast("int").alias("hops")))
        nxt = rounds.keep(nxt)
        if nxt.limit(1).count() == 0:
            break
        reached = rounds.keep(reached.union(nxt))
        frontier = nxt
    else:
        raise RuntimeError(f"handles were still being reached after {max_rounds} hops")
    return reached

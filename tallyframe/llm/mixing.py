"""Mixing sources to target weights by Sainte-Lague apportionment.

The words of every source are dealt in seeded order into streams of equal blocks. Blocks go
to the streams by highest quotients, so each stream gets a whole number of blocks close to its
share, and the first blocks of a stream are the ones taken. A stream that owes more than it
holds is read again from its start.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.llm.columns import beside, field, numbered, read, words
from tallyframe.llm.staging import stored


def target_sizes(sizes: Sequence[int], weights: Sequence[float], most: float = 3.0) -> list[float]:
    """Shares of the total by weight, none above ``most`` times its size; the excess is reshared."""
    targets, left, open_ = [0.0] * len(sizes), float(sum(sizes)), set(range(len(sizes)))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] > most * sizes[i]}
        for i in full or open_:
            targets[i] = most * sizes[i] if full else unit * weights[i]
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def apportion(targets: Sequence[float], seats: int, most: Sequence[int]) -> list[int]:
    """Whole seats by highest quotients ``target / (2 * given + 1)``, at most ``most`` each.

    The common divisor is found by bisection; seats that tie at it go one by one, the earlier
    entry first.
    """
    want, cap = np.asarray(targets, float), np.asarray(most, np.int64)
    seats = int(min(seats, cap[want > 0].sum())) if len(want) else 0

    def given(divisor: float) -> np.ndarray:
        return np.minimum(np.ceil(want / divisor - 0.5).clip(0), cap).astype(np.int64)

    if not seats:
        return [0] * len(want)
    low, high = want[want > 0].min() / (2.0 * cap.max() + 2), 2 * want.max() + 1
    for _ in range(200):
        middle = (low + high) / 2
        low, high = (middle, high) if given(middle).sum() > seats else (low, middle)
    out = given(high)
    queue = [(-t / (2 * g + 1), i) for i, (t, g, c) in enumerate(zip(want, out, cap)) if g < c and t > 0]
    heapq.heapify(queue)
    for _ in range(seats - int(out.sum())):
        _, i = heapq.heappop(queue)
        out[i] += 1
        if out[i] < cap[i]:
            heapq.heappush(queue, (-want[i] / (2 * out[i] + 1), i))
    return out.tolist()


def mix(docs: DataFrame, text: str = "text", source: str = "source", weights: Sequence[float] = (1, 2, 3),
        most: float = 3.0, block: int = 32, seed: int = 7, stream_rows: int = 20_000,
        keep: Sequence[str] | None = None) -> DataFrame:
    """``docs`` with a struct column ``mixed``: size, source_size, target and taken, in words.

    Sources in code-point order, NULL last, get ``weights`` in turn. ``taken`` counts the words
    that the mix takes from the row, repeats included, never over ``most`` times its size. Rows
    without words take nothing. The same rows and seed always give the same mix. The driver
    handles one number per stream; a source has one for every ``stream_rows`` of its own rows, and
    at least one. ``keep`` names the input columns to return, by default all; one called ``mixed`` is replaced.
    """
    spark = docs.sparkSession
    dealt = F.xxhash64(F.lit(seed), F.xxhash64(*[field(docs, c) for c in docs.columns]))
    kept = [f"_{docs.columns.index(c)}" for c in (docs.columns if keep is None else keep)]
    rows = stored(numbered(docs).select(
        *kept, field(docs, source).cast("string").alias("_source"),
        F.size(words(field(docs, text))).cast("long").alias("_size"), dealt.alias("_order")), "mix-rows")
    by_source = {s: (size, n) for s, size, n in rows.groupBy("_source").agg(F.sum("_size"), F.count("*")).collect()}
    names = sorted(by_source, key=lambda s: (s is None, s or ""))
    targets = target_sizes([by_source[s][0] for s in names], [weights[i % len(weights)] for i in range(len(names))], most)
    target = dict(zip(names, targets))
    # at most one source per ``stream_rows`` rows needs several streams
    several = spark.createDataFrame([(s, -(-n // stream_rows)) for s, (_, n) in by_source.items() if n > stream_rows], "_large string, _streams long")
    rows = rows.join(F.broadcast(several), rows._source.eqNullSafe(several._large), "left").withColumn(
        "_stream", F.pmod("_order", F.coalesce("_streams", F.lit(1))).cast("int")).drop("_large", "_streams")
    held = sorted(rows.groupBy("_source", "_stream").agg(F.sum("_size")).collect(), key=lambda r: (r[0] is None, r[0] or "", r[1]))
    shares = [target[s] * n / by_source[s][0] if n else 0.0 for s, _, n in held]
    blocks = apportion(shares, round(sum(shares) / block), [int(-(-most * n // block)) for *_, n in held])
    plan = [(s, k, n, by_source[s][0], target[s], int(min(b * block, most * n))) for (s, k, n), b in zip(held, blocks)]
    quotas = spark.createDataFrame(plan, "_s string, _k int, _held long, source_size long, target double, _quota long")
    joined = rows.join(quotas, rows._source.eqNullSafe(quotas._s) & (rows._stream == quotas._k))
    start = F.sum("_size").over(Window.partitionBy("_s", "_k").orderBy("_order").rowsBetween(Window.unboundedPreceding, -1))
    joined = joined.withColumn("_start", F.coalesce(start, F.lit(0)))
    rest = F.expr("_quota % greatest(_held, 1)")
    taken = F.expr("_quota div greatest(_held, 1)") * F.col("_size") + F.greatest(
        F.lit(0), F.least(F.col("_size"), rest - F.col("_start")))
    return joined.select(*beside(docs, "mixed", keep), F.struct(
        F.col("_size").alias("size"), "source_size", "target", taken.cast("long").alias("taken")).alias("mixed"))


def document_mix(spark: SparkSession, tables: str) -> DataFrame:
    """The words that a mix of all sources takes from every document."""
    docs = read(spark, tables, "documents").select("doc_id", "text", "source")
    return mix(docs, keep=["doc_id"]).select("doc_id", "mixed.size", "mixed.source_size", "mixed.target", "mixed.taken")

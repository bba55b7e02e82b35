"""Balanced shards of indivisible groups by Karmarkar-Karp differencing.

Texts that are equal form a group and stay together. Each task differences its groups batch
by batch into one partial partition, and the tasks' partial partitions, one row of byte sums
each, are combined in the same way.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.llm.columns import beside, field, numbered, read
from tallyframe.llm.staging import stored


def difference(partials: list[list[tuple[int, list]]], n: int) -> list[tuple[int, list]]:
    """Combine partial partitions into one of ``n`` subsets.

    A partial partition lists up to ``n`` subsets as ``(sum, members)``; absent ones are empty.
    The two with the largest spread are merged, the largest subset of one with the smallest of
    the other, until one is left.
    """
    def entry(parts, at):
        parts = sorted(parts, key=lambda p: -p[0])
        return parts[0][0] - (parts[-1][0] if len(parts) == n else 0), at, parts

    heap = [(-spread, at, parts) for spread, at, parts in (entry(p, i) for i, p in enumerate(partials) if p)]
    heapq.heapify(heap)
    at = len(partials)
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        if len(a) < len(b):
            a, b = b, a
        both = max(0, len(a) + len(b) - n)  # subsets that meet; the others meet an empty one
        kept, alone = len(a) - both, len(b) - both
        merged = a[:kept] + b[:alone]
        merged += [(x + y, _joined(own, other)) for (x, own), (y, other) in zip(a[kept:], reversed(b[alone:]))]
        spread, at, parts = entry(merged, at + 1)
        heapq.heappush(heap, (-spread, at, parts))
    return heap[0][2] if heap else []


def _joined(own: list, other: list) -> list:
    if len(own) < len(other):
        own, other = other, own
    own.extend(other)
    return own


def assign(docs: DataFrame, n_shards: int, text: str = "text", overhead: int = 8,
           keep: Sequence[str] | None = None) -> DataFrame:
    """``docs`` with a struct column ``placed``: size, text_crc32, shard and slot.

    ``keep`` names the input columns to return, by default all; one called ``placed`` is replaced.

    The size of a row is its text in UTF-8 bytes plus ``overhead``; NULL texts count as empty
    and form one group, as do all empty texts. Slots number the rows of a shard from 0 without
    gaps. A shard can only be as even as the largest group allows. Repeated rows keep their
    number, an empty table gives an empty result.
    """
    spark = docs.sparkSession
    body = field(docs, text)
    size = F.coalesce(F.octet_length(body), F.lit(0)).cast("long") + overhead
    key = F.struct(F.xxhash64(body).alias("h"), F.coalesce(F.crc32(body), F.lit(-1)).alias("crc"), size.alias("size"))
    kept = [f"_{docs.columns.index(c)}" for c in (docs.columns if keep is None else keep)]
    rows = numbered(docs).select(*kept, key.alias("_key"))
    groups = rows.groupBy("_key").agg(F.count("*").alias("n")).select(
        "_key.*", (F.col("n") * F.col("_key.size")).alias("bytes"))

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = [0] * n_shards
        for batch in batches:
            sizes = batch["bytes"].tolist()
            parts = difference([[(s, [i])] for i, s in enumerate(sizes)], n_shards)
            part = [0] * len(sizes)
            light = sorted(range(n_shards), key=lambda k: sums[k])
            for k, (total, members) in zip(light, parts):
                sums[k] += total
                for i in members:
                    part[i] = k
            yield batch.assign(part=part)

    shape = "h long, crc long, size long, bytes long, part int"
    parted = stored(groups.repartition("h", "crc", "size").sortWithinPartitions("h", "crc", "size")
                    .mapInPandas(split, shape).withColumn("task", F.spark_partition_id()), "shard-groups")
    # one row per task and subset
    sums: dict[int, list] = {}
    for task, part, total in parted.groupBy("task", "part").agg(F.sum("bytes")).collect():
        sums.setdefault(task, []).append((total, [(task, part)]))
    final = difference([sums[t] for t in sorted(sums)], n_shards)
    moves = [(task, part, shard) for shard, (_, members) in enumerate(final) for task, part in members]
    shards = F.broadcast(spark.createDataFrame(moves, "task int, part int, shard int"))
    where = parted.join(shards, ["task", "part"]).select(F.struct("h", "crc", "size").alias("_key"), "shard")
    # blocks of written rows number themselves, so a shard or a group of any size stays spread
    placed = stored(rows.join(where, "_key").withColumn("_at", F.monotonically_increasing_id())
                    .withColumn("_block", F.shiftright("_at", 16)), "shard-rows")
    blocks = placed.groupBy("shard", "_block").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("_block")) - F.col("n")
    starts = blocks.select("shard", "_block", before.alias("_before"))
    slot = F.row_number().over(Window.partitionBy("shard", "_block").orderBy("_at")) - 1 + F.col("_before")
    crc = F.when(F.col("_key.crc") >= 0, F.col("_key.crc"))
    return placed.join(starts, ["shard", "_block"]).select(*beside(docs, "placed", keep), F.struct(
        F.col("_key.size").alias("size"), crc.alias("text_crc32"), "shard", slot.cast("long").alias("slot")).alias("placed"))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    placed = assign(read(spark, tables, "documents"), 24, keep=["doc_id"])
    return placed.select("doc_id", "placed.size", "placed.text_crc32", F.lit("bytes").alias("law"), "placed.shard",
                         "placed.slot", F.lit(None).cast("int").alias("grown_shard"))

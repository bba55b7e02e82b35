"""Ordering, top-k and one-row-per-key selection.

Selections that keep one row per key are written as ``min``/``max`` over a struct, which
Spark aggregates partially inside each task, so a key holding a large share of the rows
is reduced before the shuffle. Ranks within groups use window functions whose group
limit Spark applies before and after the exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column],
                  columns: Sequence[str]) -> DataFrame:
    """One row per key: the row smallest under ``order_by`` (ascending sort-key columns).

    ``order_by`` must be non-NULL expressions; ties beyond them are broken by ``columns``.
    """
    key_struct = F.struct(*[c.alias(f"_k{i}") for i, c in enumerate(order_by)],
                          *[F.col(c).alias(c) for c in columns])
    best = F.min(key_struct).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in columns])


def top_n_per_group(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int,
                    position: str = "position", dense: bool = False) -> DataFrame:
    """Rows ranked 1 to ``n`` within each group by ``order_by``.

    With ``dense=False`` rows get distinct positions (``row_number``); with ``dense=True`` every
    row whose value is among the ``n`` highest distinct values is kept (``dense_rank``).
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    rank = F.dense_rank() if dense else F.row_number()
    return df.withColumn(position, rank.over(w)).filter(F.col(position) <= n)


def top_distinct_values(df: DataFrame, value: str, k: int, rank: str = "rank") -> DataFrame:
    """Every row whose ``value`` is among the ``k`` highest distinct non-NULL values.

    The k thresholds (at most k rows) are computed first and broadcast back, so the ranked
    rows are never gathered into one partition, however many rows tie.
    """
    top = (df.select(value).where(F.col(value).isNotNull()).distinct()
           .orderBy(F.col(value).desc()).limit(k))
    ranked = top.withColumn(rank, F.row_number().over(Window.orderBy(F.col(value).desc())).cast("int"))
    return df.join(F.broadcast(ranked), value)


def top_distinct_per_group(df: DataFrame, keys: Sequence[str], value: str, k: int,
                           rank: str = "rank") -> DataFrame:
    """Per group, every row whose ``value`` is among the group's ``k`` highest distinct values.

    Ranks are computed over the distinct (group, value) pairs, which are far fewer than
    rows, and joined back to the rows.
    """
    levels = df.select(*keys, value).distinct()
    w = Window.partitionBy(*keys).orderBy(F.col(value).desc())
    levels = levels.withColumn(rank, F.dense_rank().over(w).cast("int")).filter(F.col(rank) <= k)
    return df.join(levels, [*keys, value])


def sort_rows(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Total order over all rows (range-partitioned parallel sort)."""
    return df.orderBy(*order_by)


def cluster_sort(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column],
                 partitions: int | None = None) -> DataFrame:
    """Hash-distribute on ``keys`` and sort inside each partition, so each group is
    contiguous and ordered without a global sort."""
    parted = df.repartition(partitions, *keys) if partitions else df.repartition(*keys)
    return parted.sortWithinPartitions(*keys, *order_by)


def with_global_position(df: DataFrame, order_by: Sequence[Column], position: str = "position") -> DataFrame:
    """Number all rows from 1 in ``order_by`` order without gathering them in one task.

    The rows are range-partitioned and sorted, then checkpointed to the shared checkpoint
    folder so that partition numbers are fixed. Each row's position is the number of rows in
    earlier partitions (from a table with one row per partition) plus its index inside its
    own partition. The result keeps the sorted order and partitioning.
    """
    from tallyframe.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    ordered = (df.orderBy(*order_by)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_before"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    out = ordered.join(F.broadcast(starts), "_pid").withColumn(
        position, (F.col("_before") + local + 1).cast("bigint"))
    return out.drop("_pid", "_mid", "_before").sortWithinPartitions(position)


def running_total(df: DataFrame, keys: Sequence[str], block: str, order: Column, value: str, name: str) -> DataFrame:
    """Add ``name``: per ``keys``, the sum of ``value`` over all rows up to and including this one and its ties.

    ``block`` is a column that rises with ``order`` and splits the rows of a key into pieces. Only a
    piece has to fit into one task; of the others it needs no more than a total each.
    """
    pieces = df.groupBy(*keys, block).agg(F.sum(value).alias("_whole"))
    before = (F.sum("_whole").over(Window.partitionBy(*keys).orderBy(block)) - F.col("_whole")).alias("_before")
    own = F.sum(value).over(Window.partitionBy(*keys, block).orderBy(order))
    joined = df.withColumn("_own", own).join(pieces.select(*keys, block, before), [*keys, block])
    return joined.select(*df.columns, (F.col("_before") + F.col("_own")).alias(name))


def _local_positions(keys: Sequence[str]):
    """Per-partition numbering of rows within runs of equal keys, continued across batches."""

    def run(batches):
        prev_key, prev_n = None, 0
        for b in batches:
            if b.empty:
                yield b.assign(_local=pd.Series(dtype="int64"))
                continue
            key = pd.Series(list(zip(*[b[k] for k in keys])), index=b.index)
            starts = key.ne(key.shift())
            starts.iloc[0] = key.iloc[0] != prev_key
            runs = starts.cumsum()
            local = runs.groupby(runs).cumcount() + 1
            if not starts.iloc[0]:
                local[runs == runs.iloc[0]] += prev_n
            prev_key, prev_n = key.iloc[-1], int(local.iloc[-1])
            yield b.assign(_local=local.astype("int64"))

    return run


def positions_within_groups(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column],
                            position: str = "position") -> DataFrame:
    """Number the rows of every group from 1 in ``order_by`` order, without sending a group
    to one task.

    Rows are range-partitioned on (keys, order), so a very large group is spread over several
    partitions and each partition is sorted. Inside each partition a group's rows are numbered
    in order; a group that began in earlier partitions then gets the counts of its rows there
    added. Only the first and last group of each partition can cross a boundary, so the
    correction table has at most one row per partition and is broadcast.
    """
    from tallyframe.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    ordered = (df.orderBy(*[F.col(k) for k in keys], *order_by)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id()))
    # Arrow reads a pandas NaN back as NULL, so floating columns travel with a NaN flag
    floats = [f.name for f in ordered.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    for c in floats:
        ordered = ordered.withColumn(f"_nan_{c}", F.isnan(c))
    schema = T.StructType(ordered.schema.fields + [T.StructField("_local", T.LongType())])
    local = ordered.mapInPandas(_local_positions(list(keys)), schema)
    for c in floats:
        local = local.withColumn(c, F.when(F.col(f"_nan_{c}"), F.lit(float("nan"))).otherwise(F.col(c))).drop(f"_nan_{c}")
    local = local.checkpoint(eager=True)
    ends = local.groupBy("_pid").agg(
        F.min(F.struct("_mid", *keys)).alias("_first"),
        F.max(F.struct("_mid", *keys, "_local")).alias("_last"))
    firsts = ends.select("_pid", *[F.col(f"_first.{k}").alias(k) for k in keys])
    lasts = ends.select(F.col("_pid").alias("_p"), *[F.col(f"_last.{k}").alias(k) for k in keys],
                        F.col("_last._local").alias("_c"))
    offsets = (firsts.join(lasts, list(keys)).where(F.col("_p") < F.col("_pid"))
               .groupBy("_pid", *keys).agg(F.sum("_c").alias("_before")))
    out = local.join(F.broadcast(offsets), ["_pid", *keys], "left").withColumn(
        position, (F.col("_local") + F.coalesce(F.col("_before"), F.lit(0))).cast("bigint"))
    return out.drop("_pid", "_mid", "_local", "_before")

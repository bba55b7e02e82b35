"""Pairs of items that often occur in the same group, such as products of one order.

A pair can only be frequent if both of its items are, so rare items go before any pair is
formed. Very wide groups never list their own pairs: while there are fewer of them than a
frequent pair needs, every such pair also stands in a narrower group, and the wide ones are
only asked for the pairs found there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.session import new_work_dir
from tallyframe.sources.tables import store_table


def _wide_from(frequent: DataFrame, group: str, needed: int, least: int) -> int | None:
    """The smallest power of two, at least ``least``, that fewer than ``needed`` groups reach; NULL if none is that wide."""
    width = F.floor(F.log2(F.count("*"))).cast("int").alias("width")
    widths = frequent.groupBy(group).agg(width).groupBy("width").count().collect()
    reached = lambda k: sum(n for width, n in widths if width >= k)
    k = (least - 1).bit_length()
    while reached(k) >= needed:
        k += 1
    return 1 << k if reached(k) else None


def frequent_pairs(rows: DataFrame, group: str, item: str, per_mille: int = 1, wide: int = 128) -> DataFrame:
    """``item_a``, ``item_b`` (the greater one) and ``together``, ``groups_a``, ``groups_b``, ``groups``.

    ``together`` counts the groups that hold both items, and is at least ``per_mille`` thousandths
    of ``groups``, the number of all groups; ``groups_a`` and ``groups_b`` count those of either
    item. Repeated rows count once, NULL items never. Groups of ``wide`` or more frequent items
    are searched only for pairs that narrower groups hold, as far as that finds all of them.
    """
    folder = new_work_dir(rows.sparkSession, "pairs")
    held = store_table(rows.select(F.col(group).alias("group"), F.col(item).alias("item")).distinct(), f"{folder}/held")
    groups = held.select("group").distinct().count()
    needed = max(1, -(-groups * per_mille // 1000))
    counts = held.where("item is not null").groupBy("item").agg(F.count("*").alias("n")).where(F.col("n") >= needed)
    counts = store_table(counts, f"{folder}/items")
    frequent = store_table(held.join(counts, "item", "left_semi"), f"{folder}/frequent")

    narrow, cut = frequent, _wide_from(frequent, "group", needed, wide)
    if cut:
        wide_groups = frequent.groupBy("group").agg(F.count("*").alias("n")).where(F.col("n") >= cut)
        wide_groups = store_table(wide_groups, f"{folder}/wide")
        narrow = frequent.join(wide_groups, "group", "left_anti")
    a, b = (narrow.select("group", F.col("item").alias(f"item_{x}")) for x in "ab")
    pairs = a.join(b, "group").where("item_a < item_b").groupBy("item_a", "item_b").agg(F.count("*").alias("together"))
    if cut:
        pairs = store_table(pairs.where(F.col("together") + wide_groups.count() >= needed), f"{folder}/candidates")
        large = frequent.join(wide_groups, "group", "left_semi")
        a, b = (large.select("group", F.col("item").alias(f"item_{x}")) for x in "ab")
        more = pairs.select("item_a", "item_b").join(a, "item_a").join(b, ["group", "item_b"])
        more = more.groupBy("item_a", "item_b").agg(F.count("*").alias("together"))
        pairs = pairs.unionByName(more).groupBy("item_a", "item_b").agg(F.sum("together").alias("together"))
    of = lambda x: counts.select(F.col("item").alias(f"item_{x}"), F.col("n").alias(f"groups_{x}"))
    return pairs.where(F.col("together") >= needed).join(of("a"), "item_a").join(of("b"), "item_b").select(
        "item_a", "item_b", "together", "groups_a", "groups_b", F.lit(groups).cast("bigint").alias("groups"))

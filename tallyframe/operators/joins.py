"""Joins between fact rows and dimensions, co-groups and tagged unions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(fact: DataFrame, dim: DataFrame, on: str | Sequence[str],
                on_missing: str = "keep") -> DataFrame:
    """Many-to-one join of ``fact`` to a dimension that is unique on ``on``.

    Spark broadcasts the dimension if its bytes, as estimated or as measured while the job
    runs, are below ``spark.sql.autoBroadcastJoinThreshold``, and shuffles both sides if not.

    ``on_missing``: ``keep`` keeps unmatched fact rows with NULL dimension columns, ``drop``
    removes them, ``error`` fails the job on the first unmatched row.
    """
    keys = [on] if isinstance(on, str) else list(on)
    marked = dim.withColumn("_matched", F.lit(True))
    how = "inner" if on_missing == "drop" else "left"
    out = fact.join(marked, keys, how)
    if on_missing == "error":
        out = out.filter(F.when(F.col("_matched").isNotNull(), F.lit(True)).otherwise(
            F.raise_error(F.lit("lookup join: a fact row has no matching dimension row"))))
    elif on_missing not in ("keep", "drop"):
        raise ValueError(f"on_missing must be keep, drop or error, not {on_missing!r}")
    return out.drop("_matched")


def shuffle_join(left: DataFrame, right: DataFrame, on: str | Sequence[str],
                 how: str = "inner") -> DataFrame:
    """Equi-join of two large inputs; both sides are hash-partitioned on the key."""
    return left.join(right, on, how)


def anti_join(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Rows of ``left`` whose key is NULL or absent from ``right``."""
    keys = right.select(on).where(F.col(on).isNotNull()).distinct()
    return left.join(keys, left[on].eqNullSafe(keys[on]), "left_anti")


def cogroup(left: DataFrame, right: DataFrame, on: str, left_name: str,
            right_name: str) -> DataFrame:
    """One row per key on either side with the sorted array of each side's rows.

    Each side is collected per key after its own shuffle and the two are joined key to key,
    so no cross product is formed. A missing side gives an empty array.
    """

    def side(df: DataFrame, name: str) -> DataFrame:
        payload = [c for c in df.columns if c != on]
        return (df.filter(F.col(on).isNotNull())
                .groupBy(on)
                .agg(F.sort_array(F.collect_list(F.struct(*payload))).alias(name)))

    a = side(left, left_name)
    b = side(right, right_name)
    empty_a = F.array().cast(a.schema[left_name].dataType)
    empty_b = F.array().cast(b.schema[right_name].dataType)
    return a.join(b, on, "full").select(
        on,
        F.coalesce(F.col(left_name), empty_a).alias(left_name),
        F.coalesce(F.col(right_name), empty_b).alias(right_name),
    )


def union_tagged(parts: dict[str, DataFrame], tag: str = "source") -> DataFrame:
    """Stack differently shaped inputs by column name, NULL-padding, with a source label."""
    out = None
    for label, df in parts.items():
        tagged = df.select(F.lit(label).alias(tag), *df.columns)
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out

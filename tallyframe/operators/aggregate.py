"""Counting and summing by key. Every aggregate here is decomposable, so Spark combines
rows inside each task before the shuffle and a hot key costs one row per task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.fields import split_fields
from tallyframe.functions.text import space_tokens


def count_by(df: DataFrame, *keys: str, name: str = "n") -> DataFrame:
    """Rows per distinct key."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_by(df: DataFrame, keys: Sequence[str], measures: Sequence[str],
           count_as: str | None = None) -> DataFrame:
    """Per key, the sum of each measure (and optionally the row count)."""
    aggs = [F.sum(m).cast("bigint").alias(m) for m in measures]
    if count_as:
        aggs.insert(0, F.count(F.lit(1)).alias(count_as))
    return df.groupBy(*keys).agg(*aggs)


def tokenize(df: DataFrame, col: str = "line", keep_empty: bool = False) -> DataFrame:
    """One row per U+0020-separated token: ``word`` and its ``length`` in code points.

    With ``keep_empty`` the empty tokens of leading or doubled spaces and of empty lines are
    kept, as a Java ``split`` produces them (trailing empty tokens are still dropped). The
    explode is a narrow step, so this listing never shuffles.
    """
    tokens = split_fields(col, " ") if keep_empty else space_tokens(col)
    return (df.select(F.explode(tokens).alias("word"))
            .select("word", F.length("word").cast("int").alias("length")))


def word_count(df: DataFrame, col: str = "line", with_length: bool = False) -> DataFrame:
    """Occurrences per exact word (and its length when asked)."""
    words = tokenize(df, col)
    keys = ["word", "length"] if with_length else ["word"]
    return count_by(words, *keys)

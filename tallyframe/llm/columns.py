"""Column helpers shared by the text operators. All of them run inside the JVM."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words are runs of anything but the space and the control characters U+0009 to U+000D.
WORD_GAP = r"[ \x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text in order; NULL and blank texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_GAP), "")


def computed(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with further columns that are evaluated once per row.

    The optimizer would otherwise copy a costly expression into every place that reads it; a
    generator of exactly one row keeps the value instead.
    """
    row = F.struct(*[value.alias(name) for name, value in columns.items()])
    return df.select("*", F.inline(F.array(row)))


def read(spark, tables: str, name: str) -> DataFrame:
    """The table ``name`` of the folder ``tables``."""
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with its columns named by position, so that no working column can clash."""
    return docs.toDF(*[f"_{i}" for i in range(len(docs.columns))])


def field(docs: DataFrame, name: str) -> Column:
    """The column ``name`` of ``docs`` in its numbered form."""
    return F.col(f"_{docs.columns.index(name)}")


def beside(docs: DataFrame, result: str, keep: Sequence[str] | None = None) -> list[Column]:
    """The numbered columns under their own names: all, or ``keep``; never one called ``result``."""
    names = docs.columns if keep is None else keep
    return [field(docs, c).alias(c) for c in names if c.lower() != result]

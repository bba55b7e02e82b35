"""Routing rows to numbered outputs by a value list or by string prefixes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bucket_by_values(col: str, groups: dict[int, Sequence[str]], default: int) -> Column:
    """Bucket number of ``col``: the first group listing the exact value, else ``default``."""
    out = F.lit(default)
    for bucket, values in reversed(list(groups.items())):
        out = F.when(F.col(col).isin(list(values)), F.lit(bucket)).otherwise(out)
    return out.cast("int")


def bucket_by_prefix(col: str, groups: dict[int, Sequence[str]], default: int) -> Column:
    """Bucket number of ``col``: the first group with a matching prefix wins."""
    out = F.lit(default)
    for bucket, prefixes in reversed(list(groups.items())):
        hit = F.lit(False)
        for p in prefixes:
            hit = hit | F.col(col).startswith(p)
        out = F.when(hit, F.lit(bucket)).otherwise(out)
    return out.cast("int")


def write_routed(df: DataFrame, path: str, columns: Sequence[str],
                 order_by: Sequence[Column] = (), bucket: str = "bucket",
                 mode: str = "errorifexists", sep: str = "\t", free_text: str | None = None) -> None:
    """Write each bucket to ``path/bucket=<n>/`` as separator-joined text.

    With ``order_by``, rows are range-partitioned on (bucket, order) and sorted, so a large
    bucket is spread over several files that follow one another in order, instead of one
    task per bucket.
    """
    from tallyframe.sources.delimited import to_text_line

    if order_by:
        df = (df.repartitionByRange(F.col(bucket), *order_by)
              .sortWithinPartitions(F.col(bucket), *order_by))
    (df.select(bucket, to_text_line(columns, sep, free_text=free_text).alias("value"))
     .write.mode(mode).partitionBy(bucket).text(path))

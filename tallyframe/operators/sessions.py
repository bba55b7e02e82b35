"""Gap-based sessions that stay balanced when one key holds a large share of the rows.

Rows are first reduced to one row per (key, time bucket) holding the bucket's first and last
time and row count (the reduction happens inside each task before any shuffle). A gap longer than the bucket width can only fall between two occupied
buckets, so sessions are found by a window over the buckets of each key, whose size is
bounded by the time span rather than by the key's row count. Rows never have to meet in one
task for the window; they only join their bucket's session start, key by (key, bucket).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.times import epoch_micros, micros_between


def bucket_of(ts: str, bucket_seconds: int = 60):
    return F.floor(epoch_micros(ts) / F.lit(bucket_seconds * 1_000_000))


def bucket_sessions(buckets: DataFrame, key: str, gap_seconds: int) -> DataFrame:
    """From ``key, _bucket, _first, _last`` rows (one per occupied bucket), the start of the
    session each bucket belongs to: ``key, _bucket, session_start``."""
    w = Window.partitionBy(key).orderBy("_bucket")
    prev_last = F.lag("_last").over(w)
    gap = micros_between(prev_last, "_first") > F.lit(gap_seconds * 1_000_000)
    starts = buckets.withColumn("_new", F.when(prev_last.isNull() | gap, 1).otherwise(0))
    starts = starts.withColumn("_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return starts.select(key, "_bucket", F.min("_first").over(Window.partitionBy(key, "_sid")).alias("session_start"))


def sessionize(rows: DataFrame, key: str, ts: str, gap_seconds: int, distinct_of: str | None = None,
               bucket_seconds: int = 60) -> DataFrame:
    """One row per session: ``key, session_start, session_end, lines`` and, when
    ``distinct_of`` is given, ``distinct`` = the number of distinct non-NULL values of that
    column within the session.

    One aggregate per (key, bucket, value) carries everything needed: it feeds the bucket
    table that places session boundaries and, joined to those boundaries, the final
    per-session aggregate. Both uses share one exchange.
    """
    if bucket_seconds > gap_seconds:
        raise ValueError("bucket width must not exceed the session gap")
    value = F.col(distinct_of) if distinct_of else F.lit(None).cast("string")
    fine = rows.groupBy(key, bucket_of(ts, bucket_seconds).alias("_bucket"), value.alias("_v")).agg(
        F.min(ts).alias("_first"), F.max(ts).alias("_last"), F.count(F.lit(1)).alias("_lines"))
    buckets = fine.groupBy(key, "_bucket").agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"))
    starts = bucket_sessions(buckets, key, gap_seconds)
    out = fine.join(starts, [key, "_bucket"]).groupBy(key, "session_start").agg(
        F.max("_last").alias("session_end"), F.sum("_lines").cast("bigint").alias("lines"),
        F.count_distinct("_v").alias("distinct"))
    cols = [key, "session_start", "session_end", "lines"]
    return out.select(*cols, "distinct") if distinct_of else out.select(*cols)

"""Stored tables that are kept current as new batches arrive.

* Per-phone traffic totals merged batch by batch into a table split by phone: atomic, a batch
  merged before is ignored, and only the parts with phones of the batch are written.
* Hourly views and visitors stored per event day: a batch replaces only the days it touches,
  recomputed from every raw row received so far, which is kept partitioned by day too.
* A word table upserted by word, the row with the greatest id winning.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.plans.traffic import MEASURES, phone_totals
from tallyframe.plans.weblog import LOG_COLUMNS, views_by_calendar_hour
from tallyframe.sources.snapshots import SnapshotTable
from tallyframe.sources.tables import read_table

TOTALS_SCHEMA = "phone string, up_packets bigint, down_packets bigint, up_bytes bigint, down_bytes bigint"


def merge_traffic_batch(spark: SparkSession, table_path: str, lines: DataFrame, batch_id: str) -> bool:
    """Add the per-phone sums of ``lines`` to the stored totals; False when already merged."""
    table = SnapshotTable(spark, table_path, TOTALS_SCHEMA)
    return table.merge_by_key(phone_totals(lines), batch_id, **{m: F.sum(m).cast("bigint") for m in MEASURES})


def stored_totals(spark: SparkSession, table_path: str) -> DataFrame:
    return SnapshotTable(spark, table_path, TOTALS_SCHEMA).current()


# --- hourly statistics replaced per event day ----------------------------------------------

def _dynamic_write(df: DataFrame, path: str) -> None:
    (df.hint("rebalance", "event_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(path))


def apply_log_batch(spark: SparkSession, raw_path: str, stats_path: str, batch: DataFrame) -> None:
    """Fold a batch of search-log rows into the raw store and recompute the touched days.

    Only the event days present in the batch are read, rewritten and recomputed; their list
    (one value per day) is the only thing brought to the driver, to prune partitions.
    """
    rows = batch.select(*LOG_COLUMNS).withColumn("event_date", F.to_date("event_ts"))
    days = [r[0] for r in rows.select("event_date").distinct().collect()]
    if not days:
        return
    try:
        old = spark.read.parquet(raw_path).where(F.col("event_date").isin(days)).select(*LOG_COLUMNS, "event_date")
        merged = old.unionByName(rows)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
        merged = rows
    # the rewritten days are read from the same folder, so lineage is cut before the write
    merged = merged.distinct().checkpoint(eager=True)
    _dynamic_write(merged, raw_path)
    stats = views_by_calendar_hour(merged.select(*LOG_COLUMNS))
    _dynamic_write(stats.withColumn("event_date", F.to_date("hour_start")), stats_path)


def read_hourly_stats(spark: SparkSession, stats_path: str) -> DataFrame:
    return spark.read.parquet(stats_path).select("hour_start", "pv", "uv")


# --- word table upsert ---------------------------------------------------------------------

def upsert_words(current: DataFrame | None, rows: DataFrame) -> DataFrame:
    """Apply ``(id, word, number)`` rows in ascending id order to a table keyed by word: the
    greatest id per word wins, even with a NULL number. Re-applying rows changes nothing."""
    both = rows.select("id", "word", "number")
    if current is not None:
        both = current.select("id", "word", "number").unionByName(both)
    best = F.max_by(F.struct("number", "id"), "id")
    return both.groupBy("word").agg(best.alias("_w")).select(
        "word", F.col("_w.number").alias("number"), F.col("_w.id").alias("id"))


def write_word_target(spark: SparkSession, target: str, rows: DataFrame) -> DataFrame:
    """Upsert ``rows`` into the stored table at ``target`` and return the new version."""
    table = SnapshotTable(spark, target, "word string, number int, id bigint")
    # rows may come again: the greatest id wins, so that applying them twice changes nothing
    table.merge_by_key(upsert_words(None, rows), f"upsert-{uuid.uuid4().hex}", number=F.max_by("number", "id"), id=F.max("id"))
    return table.current()


def word_tally_upsert(spark: SparkSession, root: str) -> DataFrame:
    from tallyframe.session import new_work_dir

    return write_word_target(spark, new_work_dir(spark, "word-target"), read_table(spark, root, "word_tally"))


WORD_TALLY_UPSERT_SQL = """
SELECT word, number, id FROM (
  SELECT *, row_number() OVER (PARTITION BY word ORDER BY id DESC) AS rn FROM word_tally) WHERE rn = 1"""

"""Sinks for ``foreachBatch`` that tolerate a micro-batch being delivered again."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.session import empty_frame
from tallyframe.sources.snapshots import SnapshotTable


def batch_tag(batch: DataFrame, epoch_id: int) -> str:
    """A name for a micro-batch that no other stream uses.

    A stream keeps its id over restarts. One with a new progress folder has a new id, so a sink
    that is used again does not take its first batches for old ones.
    """
    return f"{batch.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}-{epoch_id}"


def keyed_upsert(path: str, keys: Sequence[str], schema: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that replaces the stored rows whose keys occur in the
    micro-batch and inserts the others, writing only the parts of the table that hold such keys. An epoch that
    was committed before is read but changes nothing, which makes the sink exactly-once: Spark
    still has to compute the batch to commit its own state."""

    def apply(batch: DataFrame, epoch_id: int) -> None:
        table = SnapshotTable(batch.sparkSession, path, schema, keys)
        if not table.merge_by_key(batch, batch_tag(batch, epoch_id)):
            batch.write.format("noop").mode("overwrite").save()

    return apply


def read_upserted(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return SnapshotTable(spark, path, schema).current()


def stored_rows(spark: SparkSession, path: str) -> DataFrame | None:
    """Everything that streams stored below ``path``, with the ``epoch`` it came from, or None."""
    try:
        return spark.read.parquet(path).withColumn("epoch", F.col("epoch").cast("string"))
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
        return None


def epoch_folders(path: str, transform: Callable[[DataFrame], dict[str, DataFrame]],
                  prepare: Callable[[DataFrame], DataFrame] = lambda batch: batch) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each output of ``transform(prepare(batch))`` to
    ``<path>/<name>/epoch=<stream and batch>``.

    A replayed batch replaces its own folder, so it adds nothing twice. A stream that starts anew on a
    used sink reads its files from the beginning; rows that another stream stored are left out then.
    The rows of an output must differ from each other, as lines with their file and offset do.
    """

    def apply(batch: DataFrame, epoch_id: int) -> None:
        tag = batch_tag(batch, epoch_id)
        prepared = prepare(batch).persist()
        try:
            for name, df in transform(prepared).items():
                folder = f"{path.rstrip('/')}/{name}"
                stored = stored_rows(batch.sparkSession, folder)
                others = None if stored is None else stored.where(~F.col("epoch").startswith(tag.rpartition("-")[0]))
                # the folders' names tell whether there are any; a sink with one stream reads none of its rows
                if others is not None and not others.select("epoch").isEmpty():
                    df = df.subtract(others.select(df.columns))
                df.write.mode("overwrite").parquet(f"{folder}/epoch={tag}")
        finally:
            prepared.unpersist()

    return apply


def read_epoch_folders(spark: SparkSession, path: str, name: str, schema: str) -> DataFrame:
    cols = [part.strip().split(" ")[0] for part in schema.split(",")]
    rows = stored_rows(spark, f"{path.rstrip('/')}/{name}")
    return empty_frame(spark, schema) if rows is None else rows.select(*cols)

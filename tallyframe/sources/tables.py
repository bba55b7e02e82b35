"""Parquet tables stored as ``<root>/<name>.parquet``."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root``."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def store_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as a new parquet table and return the table; an existing folder is refused.

    With ``partition_by``, rows are first brought together by that column, so that each of its
    values gets few files; values with very many rows are still spread over several tasks.
    """
    if partition_by:
        df.hint("rebalance", partition_by).write.partitionBy(partition_by).parquet(path)
    else:
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


@contextmanager
def whole_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """A new folder beside ``path`` to write several outputs into; it is renamed to ``path`` at the end.

    ``path`` so holds all outputs or doesn't exist, and a run that was stopped can be repeated with the
    same ``path``. One that exists is refused. If the block fails, its own folder is removed. Stores
    without folders, such as S3, copy the files when they rename.
    """
    parent, _, name = path.rstrip("/").rpartition("/")
    work = f"{parent}/_{name}-{uuid.uuid4().hex}" if "/" in path.rstrip("/") else f"_{name}-{uuid.uuid4().hex}"
    target, made = (spark._jvm.org.apache.hadoop.fs.Path(p) for p in (path, work))
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())

    def refuse_existing() -> None:
        if files.exists(target):
            raise AnalysisException(message=f"[PATH_ALREADY_EXISTS] Path {path} already exists.")

    refuse_existing()
    try:
        yield work
        refuse_existing()
        if not files.rename(made, target):
            raise OSError(f"cannot rename {work} to {path}")
    except BaseException:
        files.delete(made, True)
        raise

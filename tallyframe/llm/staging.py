"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tallyframe.session import checkpoint_root


def new_path(spark: SparkSession, purpose: str) -> str:
    """A path below ``spark.checkpoint.dir`` that no other run uses."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


#: With this setting Spark removes shuffle files when their query ends, not when the driver next collects garbage.
CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _write(df: DataFrame, path: str) -> None:
    conf = df.sparkSession.conf
    before = conf.get(CLEAN_SHUFFLES)
    conf.set(CLEAN_SHUFFLES, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        conf.set(CLEAN_SHUFFLES, before)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as a table and read back.

    Later steps then start from committed files: they repeat no work, and a lost executor
    takes nothing with it.
    """
    path = new_path(df.sparkSession, purpose)
    _write(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Intermediate tables of one run of an operator, removed once its result is stored.

    ``clear`` removes just the folders that this object made itself.
    """

    def __init__(self, spark: SparkSession):
        self._spark, self._paths = spark, []

    def stored(self, df: DataFrame, purpose: str) -> DataFrame:
        """As the function of that name, for a table that no result reads."""
        path = new_path(self._spark, purpose)
        self._paths.append(path)
        _write(df, path)
        return self._spark.read.schema(df.schema).parquet(path)

    def clear(self, *purposes: str) -> None:
        """Remove the tables written for ``purposes``, by default all."""
        done = [p for p in self._paths if not purposes or p.rpartition("/")[2].rpartition("-")[0] in purposes]
        for name in done:
            path = self._spark._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
        self._paths = [p for p in self._paths if p not in done]

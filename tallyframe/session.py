"""Session construction and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # session windows merge partial sessions before their shuffle, so a busy key is
    # reduced map-side instead of arriving whole at one task
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


def build_session(master: str | None = None, app_name: str = "tallyframe",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs assume (UTC, AQE, no web UI)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set, because every executor has to see the files written
    there. Only when the session runs in local mode and the setting is missing does this
    create a private folder and register it, which is what tests rely on.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="tallyframe-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder inside the shared checkpoint folder."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def empty_frame(spark: SparkSession, ddl: str):
    """An empty DataFrame with the DDL schema, planned in the JVM (no Python rows)."""
    from pyspark.sql import functions as F

    return spark.range(0).select(F.from_json(F.lit("{}"), ddl).alias("_r")).select("_r.*")


def one_row(spark: SparkSession, **values):
    """A one-row DataFrame of literal values, planned in the JVM."""
    from pyspark.sql import functions as F

    return spark.range(1).select(*[F.lit(v).alias(k) for k, v in values.items()])

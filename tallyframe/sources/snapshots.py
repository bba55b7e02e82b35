"""Tables split by the hash of their key, for merges that are atomic, cheap and safe to re-run.

``<path>/snapshots/<version>/part=<n>/`` holds parts as parquet. Every merge writes the parts that
its rows belong to into a folder of its own, and then a one-row JSON record below
``<path>/_commits/``: ``(seq, batch_id, folders)``, where ``folders`` names the current folder of
each part. Parts that a merge doesn't touch keep their folder. Readers follow the record with the highest
``seq``; folders without a record are ignored, so a merge stopped half-way changes nothing. The records
also say which batches were merged, so merging a batch again is a no-op. One writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.session import empty_frame, one_row

RECORD_SCHEMA = "seq long, batch_id string, folders array<string>"


class SnapshotTable:
    """``keys`` are by default the first column. ``parts`` counts for a new table; one per few
    hundred MB of its expected rows keeps both merges and files small enough."""

    def __init__(self, spark: SparkSession, path: str, schema: str, keys: Sequence[str] | None = None, parts: int = 32):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.columns = [part.strip().split(" ")[0] for part in schema.split(",")]
        self.keys = list(keys or self.columns[:1])
        self.parts = parts

    def _latest(self, batch_id: str | None = None) -> tuple[int, list[str], bool]:
        """The last version, its folder per part, and whether ``batch_id`` was merged."""
        records = self.spark.read.schema(RECORD_SCHEMA).option("recursiveFileLookup", "true")
        try:
            found = records.json(f"{self.path}/_commits").agg(
                F.max(F.struct("seq", "folders")).alias("last"), F.count_if(F.col("batch_id") == F.lit(batch_id)).alias("n")).first()
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
            found = None
        if found is None or found["last"] is None:
            return 0, [""] * self.parts, False
        return found["last"].seq, found["last"].folders, found["n"] > 0

    def _read(self, folders: Sequence[str], wanted: Sequence[int]) -> DataFrame:
        paths = [f"{self.path}/snapshots/{folders[i]}/part={i}" for i in wanted if folders[i]]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else empty_frame(self.spark, self.schema)

    def _write(self, df: DataFrame, batch_id: str, seq: int, folders: list[str], touched: Sequence[int]) -> None:
        """Store ``df``, which has a column ``part``, as the whole content of the parts ``touched``."""
        version = f"{seq}-{uuid.uuid4().hex}"
        df.select(*self.columns, "part").write.partitionBy("part").parquet(f"{self.path}/snapshots/{version}")
        files = self.spark.read.schema(self.schema).parquet(f"{self.path}/snapshots/{version}").inputFiles()
        filled = {int(n) for f in files for n in re.findall(r"/part=(\d+)/[^/]*$", f)}
        now = [(version if i in filled else "") if i in set(touched) else folder for i, folder in enumerate(folders)]
        record = one_row(self.spark, seq=seq, batch_id=batch_id, folders=now).select(F.col("seq").cast("long"), "batch_id", "folders")
        record.coalesce(1).write.json(f"{self.path}/_commits/{version}")

    def _part(self, parts: int) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(parts)).cast("int").alias("part")

    def has_merged(self, batch_id: str) -> bool:
        return self._latest(batch_id)[2]

    def current(self) -> DataFrame:
        """The latest committed version, or an empty table."""
        _, folders, _ = self._latest()
        return self._read(folders, range(len(folders)))

    def commit(self, df: DataFrame, batch_id: str) -> bool:
        """Replace the table by ``df`` and record ``batch_id``; returns False and writes nothing
        when the batch was merged before."""
        seq, folders, merged = self._latest(batch_id)
        if merged:
            return False
        dealt = df.select(*self.columns, self._part(len(folders))).repartition("part")
        self._write(dealt, batch_id, seq + 1, folders, range(len(folders)))
        return True

    def merge(self, rows: DataFrame, batch_id: str, combine: Callable[[DataFrame], DataFrame]) -> bool:
        """Merge ``rows`` into the parts that their keys belong to; the other parts are neither read nor written.

        ``combine`` gets the stored rows of these parts and the new ones, told apart by ``is_new``, and returns
        what the parts hold from now on. Rows come dealt by the column ``part``: grouping by it and the keys
        needs no further exchange, and the result must keep it. Returns False when the batch was merged before.
        """
        seq, folders, merged = self._latest(batch_id)
        if merged:
            return False
        part = self._part(len(folders))
        new = rows.select(*self.columns, part, F.lit(True).alias("is_new")).persist()
        try:
            touched = sorted(r.part for r in new.select("part").distinct().collect())  # at most one value per part
            stored = self._read(folders, touched).select(*self.columns, part, F.lit(False).alias("is_new"))
            self._write(combine(stored.union(new).repartition("part")), batch_id, seq + 1, folders, touched)
        finally:
            new.unpersist()
        return True

    def merge_by_key(self, rows: DataFrame, batch_id: str, **values: Column) -> bool:
        """As ``merge``, with one row per key whose other columns are the aggregates ``values``; a column
        without one takes its value from the new row."""
        others = [values.get(c, F.max_by(c, "is_new")).alias(c) for c in self.columns if c not in self.keys]
        return self.merge(rows, batch_id, lambda both: both.groupBy("part", *self.keys).agg(*others))

"""From raw documents to balanced training shards.

Five stages run over the ``documents`` table, each on all that the one before kept. Every
stage but the last returns the columns of ``documents``; its result is written as a table and
read again, so a lost executor never takes more than one stage's work with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.columns import read
from tallyframe.llm.decontamination import contamination
from tallyframe.llm.mixing import mix
from tallyframe.llm.quality import keep_good
from tallyframe.llm.sharding import assign
from tallyframe.llm.similarity import similar_documents
from tallyframe.llm.staging import stored


def quality_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that fail, and failing lines from the others."""
    return keep_good(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the first row of every group of documents that share 80% of their five-word shingles.

    Rows are told apart by their place in the table, so repeated or missing ids do no harm. The
    places are written once: a second reading may split the files in another way.
    """
    rows = stored(docs.withColumn("_place", F.monotonically_increasing_id()), "placed-documents")
    groups = similar_documents(rows, ngram=5, percent=80, key="_place")
    copies = groups.where(F.col("component_id") != F.col("_place")).select("_place")
    return rows.join(copies, "_place", "left_anti").select(docs.columns)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item, or a shorter item whole."""
    found = contamination(docs, read(spark, tables, "benchmark"))
    return found.where("leaks.n_hit = 0").select(docs.columns)


def source_mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeat or leave out documents so that the sources come near their target weights.

    A document is taken whole, as many times as the mix takes its words, rounded.
    """
    times = F.round(F.col("mixed.taken") / F.greatest("mixed.size", F.lit(1))).cast("int")
    copies = F.explode(F.array_repeat(F.lit(True), times)).alias("_copy")
    return mix(docs).select(*docs.columns, copies).select(docs.columns)


def balanced_shards(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Deal the documents into 24 shards of nearly equal bytes; adds size, text_crc32, shard and slot."""
    return assign(docs, 24).select(*docs.columns, "placed.*")


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("benchmark_leaks", benchmark_leaks),
    ("source_mix", source_mix),
    ("balanced_shards", balanced_shards),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents in ``tables``."""
    docs = read(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name)
    return docs

"""A word index of text files, and the words that set each file apart.

Words are compared in Unicode NFKC form and lower case, without the punctuation around them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.text import folded_words
from tallyframe.plans.text import text_lines
from tallyframe.session import new_work_dir
from tallyframe.sources.tables import store_table


def word_postings(lines: DataFrame) -> DataFrame:
    """``word, file_name, n, lines``: occurrences in the file, and the offsets of its lines that hold the word."""
    words = lines.select("file_name", "byte_offset", F.explode(folded_words("line")).alias("word"))
    # one row per line and word first, so a word repeated within a line is not listed again and again
    by_line = words.groupBy("word", "file_name", "byte_offset").agg(F.count("*").alias("n"))
    return by_line.groupBy("word", "file_name").agg(
        F.sum("n").alias("n"), F.sort_array(F.collect_list("byte_offset")).alias("lines"))


def store_word_index(lines: DataFrame, output: str) -> DataFrame:
    """Write the index of ``lines`` as a new table and return it.

    Its files cover separate ranges of words, sorted, so looking up a word skips all others.
    """
    postings = word_postings(lines).repartitionByRange("word", "file_name")
    return store_table(postings.sortWithinPartitions("word", "file_name"), output)


def lines_with_all(index: DataFrame, words: Sequence[str]) -> DataFrame:
    """``file_name, byte_offset`` of every line that holds all of ``words``, given in folded form."""
    wanted = sorted(set(words))
    found = index.where(F.col("word").isin(wanted)).select("file_name", F.explode("lines").alias("byte_offset"))
    return found.groupBy("file_name", "byte_offset").agg(F.count("*").alias("_n")).where(F.col("_n") == len(wanted)).drop("_n")


def text_inverted_index(spark: SparkSession, root: str) -> DataFrame:
    return store_word_index(text_lines(spark, root), f"{new_work_dir(spark, 'word-index')}/index")


def keywords(lines: DataFrame, k: int = 10, near: float = 1e-9) -> DataFrame:
    """``file_name, word, n, files, score``: per file, the words with its ``k`` highest scores.

    The score is a word's count in the file times the logarithm of all files to those that hold
    the word. Scores within ``near`` of each other, relatively, count as one, and ties are all
    kept. Words that every file holds are left out.
    """
    all_files = lines.select("file_name").distinct().count()
    words = lines.select("file_name", F.explode(folded_words("line")).alias("word"))
    counts = words.groupBy("word", "file_name").agg(F.count("*").alias("n"))
    counts = counts.withColumn("files", F.count("*").over(Window.partitionBy("word"))).where(F.col("files") < all_files)
    scored = counts.withColumn("score", F.col("n") * F.log(F.lit(float(all_files)) / F.col("files")))
    scored = store_table(scored, f"{new_work_dir(lines.sparkSession, 'keywords')}/scored")
    # a file has far fewer different scores than words; its least kept score then decides for every word
    down = Window.partitionBy("file_name").orderBy(F.desc("score"))
    above = F.lag("score").over(down)
    new = F.when(above.isNull() | (above - F.col("score") > near * above), 1).otherwise(0)
    levels = scored.select("file_name", "score").distinct().withColumn("_new", new)
    levels = levels.withColumn("_level", F.sum("_new").over(down.rowsBetween(Window.unboundedPreceding, 0)))
    least = levels.where(F.col("_level") <= k).groupBy("file_name").agg(F.min("score").alias("_least"))
    return scored.join(least, "file_name").where(F.col("score") >= F.col("_least")).select("file_name", "word", "n", "files", "score")


def file_keywords(spark: SparkSession, root: str) -> DataFrame:
    return keywords(text_lines(spark, root))

"""Word statistics over free-text lines (``text_lines``: file_name, byte_offset, line).

Words are the pieces of a line between single U+0020 spaces, with empty pieces dropped;
case, punctuation, tabs and Unicode forms stay inside the word. The normalised count
folds case, width forms, white space and edge punctuation instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.text import folded_words, space_tokens
from tallyframe.operators.aggregate import tokenize, word_count
from tallyframe.operators.ranking import top_distinct_values
from tallyframe.sources.delimited import write_delimited
from tallyframe.sources.tables import read_table


def text_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "text_lines")


def text_word_count(spark: SparkSession, root: str) -> DataFrame:
    return word_count(text_lines(spark, root), "line")


def word_token_listing(spark: SparkSession, root: str) -> DataFrame:
    return tokenize(text_lines(spark, root), "line")


def word_length_count(spark: SparkSession, root: str) -> DataFrame:
    return word_count(text_lines(spark, root), "line", with_length=True)


def top_words_of(lines: DataFrame, k: int = 10) -> DataFrame:
    return top_distinct_values(word_count(lines, "line"), "n", k).select("word", "n", "rank")


def top_words(spark: SparkSession, root: str) -> DataFrame:
    return top_words_of(text_lines(spark, root), 10)


def normalized_words(lines: DataFrame) -> DataFrame:
    """``word, n`` over NFKC lower-cased words with edge punctuation removed.

    Equal lines are counted first, so the Python fold runs once per distinct line, and each
    word of a line is weighted by the line's count.
    """
    exact = lines.groupBy("line").agg(F.count(F.lit(1)).alias("_n"))
    words = exact.select(F.explode(folded_words("line")).alias("word"), "_n")
    return words.groupBy("word").agg(F.sum("_n").cast("bigint").alias("n"))


def normalized_word_count(spark: SparkSession, root: str) -> DataFrame:
    return normalized_words(text_lines(spark, root))


def file_stats(lines: DataFrame) -> DataFrame:
    """Per file: lines, empty lines, words and distinct words.

    Distinct words are counted from (file, word) pairs that are first reduced inside each
    task, so a large file is never handled by one task.
    """
    per_line = lines.select("file_name", F.col("line"), space_tokens("line").alias("_w"))
    basic = per_line.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("line") == "").alias("empty_lines"),
        F.sum(F.size("_w")).cast("bigint").alias("words"))
    distinct = (per_line.select("file_name", F.explode("_w").alias("word")).distinct()
                .groupBy("file_name").agg(F.count(F.lit(1)).alias("distinct_words")))
    return (basic.join(distinct, "file_name", "left")
            .select("file_name", "lines", "empty_lines", "words",
                    F.coalesce("distinct_words", F.lit(0)).cast("bigint").alias("distinct_words")))


def words_per_file(spark: SparkSession, root: str) -> DataFrame:
    return file_stats(text_lines(spark, root))


def run_word_count(lines: DataFrame, output: str) -> None:
    """Write ``word<TAB>count`` text; refuses an existing output folder. A word may hold a
    tab, so a reader splits each line on its last tab."""
    write_delimited(word_count(lines, "line"), output, mode="errorifexists", free_text="word")


def run_word_length_count(lines: DataFrame, output: str) -> None:
    write_delimited(word_count(lines, "line", with_length=True), output, mode="errorifexists", free_text="word")


def run_token_listing(lines: DataFrame, output: str) -> None:
    """Map-only listing: ``word<TAB>length<TAB>1`` per occurrence, no shuffle."""
    write_delimited(tokenize(lines, "line").withColumn("one", F.lit(1)), output, mode="errorifexists",
                    free_text="word")


# --- SQL statements of the same results, used as checks ------------------------------------

_TOKENS = """
WITH t AS (SELECT file_name, unnest(string_split(line, ' ')) AS word FROM text_lines),
w AS (SELECT * FROM t WHERE word <> '')
"""

TEXT_WORD_COUNT_SQL = _TOKENS + "SELECT word, count(*)::BIGINT AS n FROM w GROUP BY 1"

WORD_TOKEN_LISTING_SQL = _TOKENS + "SELECT word, length(word)::INTEGER AS length FROM w"

WORD_LENGTH_COUNT_SQL = _TOKENS + """
SELECT word, length(word)::INTEGER AS length, count(*)::BIGINT AS n FROM w GROUP BY 1, 2"""

TOP_WORDS_SQL = _TOKENS + """
SELECT word, n, rank::INTEGER AS rank FROM (
  SELECT word, n, dense_rank() OVER (ORDER BY n DESC) AS rank
  FROM (SELECT word, count(*)::BIGINT AS n FROM w GROUP BY 1)) WHERE rank <= 10"""

WORDS_PER_FILE_SQL = """
WITH l AS (SELECT file_name, line, list_filter(string_split(line, ' '), lambda x: x <> '') AS ws FROM text_lines),
a AS (SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE line = '') AS empty_lines,
             sum(len(ws)) AS words FROM l GROUP BY 1),
d AS (SELECT file_name, count(DISTINCT w) AS distinct_words
      FROM (SELECT file_name, unnest(ws) AS w FROM l) GROUP BY 1)
SELECT a.file_name, lines::BIGINT AS lines, empty_lines::BIGINT AS empty_lines, words::BIGINT AS words,
       coalesce(distinct_words, 0)::BIGINT AS distinct_words
FROM a LEFT JOIN d USING (file_name)"""

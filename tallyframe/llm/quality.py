"""Line-first quality rules.

Each line is judged on its own by punctuation, navigation and boilerplate rules. Lines that
fail are removed, and a document that loses too much of its text that way is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.columns import WORD_GAP, beside, computed, field, numbered, read, words

#: Phrases of web-page furniture; a short line holding one is boilerplate.
BOILERPLATE = (
    "all rights reserved", "privacy policy", "terms of use", "terms of service", "cookie policy",
    "accept cookies", "click here", "sign in", "log in", "subscribe to our newsletter",
    "skip to content", "back to top", "javascript is disabled", "share this page",
)


@dataclass(frozen=True)
class LineRules:
    """Limits of the rules. Shares are of a line's words, or of a document's word characters."""

    symbol_share: float = 0.3        # words with one of # * $ % & | < >
    shouted_share: float = 0.3       # words ending in a doubled ! or ?
    separators: int = 3              # menu separators between the entries of a navigation line
    boilerplate_words: int = 25      # longer lines may mention such a phrase in prose
    least_text_kept: float = 0.5     # a document that keeps less is rejected
    least_words: int = 10
    most_repeated_percent: int = 20  # words in repeated five-word windows


def line_passes(line: Column, rules: LineRules = LineRules()) -> Column:
    """True where a line passes every rule. Blank lines pass; they carry no text."""
    n = F.size(F.split(F.trim(line), WORD_GAP))
    symbols = F.regexp_count(line, F.lit(r"[^ \x09-\x0D]*[#*$%&|<>][^ \x09-\x0D]*"))
    shouted = F.regexp_count(line, F.lit(r"[!?]{2,}(?=[ \x09-\x0D]|$)"))
    menu = F.regexp_count(line, F.lit(r" [|>»•·] "))
    furniture = (n <= rules.boilerplate_words) & F.lower(line).rlike("|".join(BOILERPLATE))
    return ~((symbols > n * rules.symbol_share) | (shouted > n * rules.shouted_share)
             | ((menu >= rules.separators) & (menu * 4 >= n)) | furniture)


def _repeated_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside five-word windows that the text holds twice or more.

    Windows are compared by 64-bit hash. Only texts with a repeated window are sorted.
    """
    n = F.size("words")
    windows = F.when(n >= 5, F.transform(F.sequence(F.lit(1), n - 4), lambda i: F.xxhash64(F.slice("words", i, 5))))
    df = computed(df, _windows=windows)
    repeated = F.size(F.array_distinct("_windows")) < F.size("_windows")
    df = computed(df, _sorted=F.when(repeated, F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    twice = F.filter("_sorted", lambda x, k: (x.h == F.get("_sorted", k + 1).h) | (x.h == F.get("_sorted", k - 1).h))
    df = computed(df, _starts=F.sort_array(F.transform(twice, lambda x: x.i)))
    covered = F.transform("_starts", lambda p, k: F.least(F.lit(5), F.coalesce(F.get("_starts", k + 1) - p, F.lit(5))))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x)
    return df.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("long"))).drop("_windows", "_sorted", "_starts")


def judge(docs: DataFrame, text: str = "text", rules: LineRules = LineRules()) -> DataFrame:
    """Text measures, the cleaned text and the verdict for every row of ``docs``.

    Returns one struct column ``quality`` beside the columns of ``docs`` (one of that name is
    replaced), so no other column can clash with the measures: n_words, word_chars, n_symbols, n_dup_lines (lines equal to an
    earlier one), n_repeat_words, base_failed, cleaned (the lines that passed), kept.
    NULL and blank texts have no words, fail the base rule and are not kept.
    """
    body = F.coalesce(field(docs, text), F.lit(""))
    df = computed(numbered(docs), words=words(body), lines=F.split(body, "\n"))
    df = computed(df, word_chars=F.length(F.array_join("words", "")).cast("long"),
                  passed=F.filter("lines", lambda x: line_passes(x, rules)),
                  filled=F.filter("lines", lambda x: x.rlike(r"[^ \x09-\x0D]")))
    df = _repeated_words(df)
    df = computed(df, cleaned=F.array_join("passed", "\n"))
    n = F.size("words").cast("long")
    failed = (n < rules.least_words) | (100 * F.col("n_repeat_words") > rules.most_repeated_percent * n)
    left = F.length(F.regexp_replace("cleaned", WORD_GAP, ""))
    return df.select(*beside(docs, "quality"), F.struct(
        n.alias("n_words"), "word_chars",
        F.regexp_count(body, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("filled") - F.size(F.array_distinct("filled"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words", failed.alias("base_failed"), "cleaned",
        (~failed & (left >= F.col("word_chars") * rules.least_text_kept)).alias("kept"),
    ).alias("quality"))


def keep_good(docs: DataFrame, text: str = "text", rules: LineRules = LineRules()) -> DataFrame:
    """The rows of ``docs`` that are kept, their text reduced to the lines that passed."""
    judged = judge(numbered(docs), f"_{docs.columns.index(text)}", rules).where("quality.kept")
    return judged.select(*[(F.col("quality.cleaned") if c == text else field(docs, c)).alias(c) for c in docs.columns])


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Measures and verdict for every document."""
    fields = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return judge(read(spark, tables, "documents")).select("doc_id", *[f"quality.{f}" for f in fields])

"""Benchmark phrases in training texts, found by a positional inverted index.

Only the rarest terms of each benchmark phrase are looked up. Their postings are stored once;
lists shifted by the terms' offsets in the phrase are intersected, and the words around each
surviving position decide whether the phrase itself stands there or just its rare terms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.columns import beside, computed, field, numbered, read
from tallyframe.llm.staging import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Terms are runs of digits, Latin letters and characters beyond ASCII.
TERM_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
KEY = ["text_a", "text_b"]


def terms(text: Column) -> Column:
    """The terms of a text in order, A to Z in lower case."""
    # texts of one byte per character take the faster way
    plain = F.octet_length(text) == F.length(text)
    return _split(F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER)))


def _split(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), TERM_GAP), "")


def _keyed(text: Column) -> list[Column]:
    """Two hashes that stand for a text, so copies are searched once."""
    return [F.xxhash64(text).alias("text_a"), F.xxhash64(F.lit(1), text).alias("text_b")]


def phrases(items: DataFrame, window: int, text: str = "text", key: str = "item_id") -> DataFrame:
    """``item_id`` and ``phrase`` (terms with spaces between) for every window of an item's terms.

    Items with fewer terms are one phrase; items without terms have none.
    """
    found = computed(items.select(F.col(key).alias("item_id"), F.col(text).alias("text")), terms=terms(F.col("text")))
    last = F.greatest(F.size("terms") - window + 1, F.lit(1))
    starts = found.where(F.size("terms") > 0).select("item_id", "terms", F.explode(F.sequence(F.lit(1), last)).alias("at"))
    return starts.select("item_id", F.array_join(F.slice("terms", F.col("at"), window), " ").alias("phrase")).distinct()


def find_phrases(docs: DataFrame, wanted: DataFrame, window: int, text: str = "text", slack: int = 0) -> DataFrame:
    """Where the phrases of ``wanted`` (phrase) stand in the texts of ``docs``.

    Returns text_a, text_b (the text's hashes), phrase, start (from 0), n (terms) and exact. With
    ``slack``, phrases whose two rarest terms stand up to that many words closer or wider apart
    are returned too, with ``exact`` false.
    """
    split = F.split("phrase", " ")
    wanted = wanted.select("phrase", split.alias("own")).distinct()
    known = stored(wanted.select(F.explode("own").alias("term")).distinct(), "phrase-terms")
    body = docs.select(F.col(text).alias("text")).where("text is not null")
    # rarity in the corpus decides which postings are worth storing
    seen = body.select(F.explode(terms(F.col("text"))).alias("term")).join(known, "term").groupBy("term").agg(F.count("*").alias("seen"))
    listed = wanted.select("phrase", F.size("own").alias("n"), F.posexplode("own").alias("offset", "term"))
    ranked = listed.join(seen, "term").groupBy("phrase", "n", "term").agg(F.min(F.struct("seen", "term", "offset")).alias("t"))
    ranked = ranked.groupBy("phrase", "n").agg(F.sort_array(F.collect_list("t")).alias("t"), F.count("*").alias("present"))
    distinct_terms = listed.groupBy("phrase").agg(F.countDistinct("term").alias("needed"))
    # a phrase with a term that no text holds stands nowhere
    plan = stored(ranked.join(distinct_terms, "phrase").where("present = needed").select(
        "phrase", "n", F.col("t")[0].alias("a"), F.coalesce(F.get("t", F.lit(1)), F.col("t")[0]).alias("b")), "phrase-plan")
    rare = stored(plan.select(F.explode(F.array("a.term", "b.term")).alias("term")).distinct(), "phrase-rare-terms")

    # the words around a position; only functions that compile keep the long array out of the joined rows
    lead = F.least("at", F.lit(window - 1))
    around = F.slice("terms", F.col("at") - lead + 1, lead + window)
    index = computed(body.select("text", *_keyed(F.col("text"))), terms=terms(F.col("text")))
    index = index.select(*KEY, "terms", F.posexplode("terms").alias("at", "term")).join(rare, "term")
    index = stored(index.select(*KEY, "term", "at", around.alias("around")), "postings")

    here = F.array_join(F.slice("around", F.greatest(lead - F.col("a.offset") + 1, F.lit(1)), F.col("n")), " ")
    first = index.join(plan, index.term == plan.a.term).where(F.col("at") >= F.col("a.offset")).select(
        *KEY, "phrase", "n", (F.col("at") - F.col("a.offset")).alias("start"), (here == F.col("phrase")).alias("exact"))
    shifted = F.col("at") - F.col("b.offset")
    second = index.join(plan, index.term == plan.b.term).select(
        *KEY, "phrase", F.explode(F.sequence(shifted - slack, shifted + slack)).alias("start"))
    return first.distinct().join(second.distinct(), [*KEY, "phrase", "start"]).select(*KEY, "phrase", "start", "n", "exact")


def contamination(docs: DataFrame, items: DataFrame, window: int = 10, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``leaks``: n_words, n_hit and items.

    A word is hit if it lies inside an occurrence of ``window`` consecutive words of an item, or
    of a whole shorter item; ``items`` lists their ids. Texts that are NULL or hold no words have
    no hits. An input column called ``leaks`` is replaced.
    """
    listed = stored(phrases(items, window), "phrases")
    hits = stored(find_phrases(docs, listed, window, text).where("exact"), "phrase-hits")
    spans = F.sort_array(F.collect_set(F.struct("start", (F.col("start") + F.col("n")).alias("end"))))
    covered = F.aggregate("spans", F.struct(F.lit(0).alias("reach"), F.lit(0).alias("hit")), lambda a, s: F.struct(
        F.greatest(a.reach, s.end).alias("reach"), (a.hit + F.greatest(F.lit(0), s.end - F.greatest(s.start, a.reach))).alias("hit")),
        lambda a: a.hit.cast("long"))
    by_text = hits.groupBy(*KEY).agg(spans.alias("spans")).select(*KEY, covered.alias("n_hit"))
    ids = hits.select(*KEY, "phrase").distinct().join(listed, "phrase").groupBy(*KEY).agg(F.collect_set("item_id").alias("items"))
    found = by_text.join(ids, KEY)
    rows = numbered(docs).select("*", *_keyed(field(docs, text)), F.size(_split(field(docs, text))).cast("long").alias("n_words"))
    none = F.array().cast(ids.schema["items"].dataType)
    return rows.join(found, KEY, "left").select(*beside(docs, "leaks"), F.struct(
        "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", none).alias("items")).alias("leaks"))


def document_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Words and benchmark items that every document shares with the benchmark."""
    found = contamination(read(spark, tables, "documents").select("doc_id", "text"), read(spark, tables, "benchmark"))
    names = F.array_join(F.sort_array(F.transform("leaks.items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "leaks.n_words", "leaks.n_hit", F.size("leaks.items").cast("long").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), (F.col("leaks.n_hit") > 0).alias("contaminated"))

"""What search terms lead to: the addresses that users open, the terms that win users, and suggestions while typing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.text import fold_spaces
from tallyframe.operators.ranking import top_distinct_per_group, top_n_per_group
from tallyframe.plans.weblog import search_log
from tallyframe.session import new_work_dir
from tallyframe.sources.tables import store_table

#: A character that is not white space in any script, no-break spaces and separators included.
VISIBLE = r"(?U)[^\s\x1C-\x1F]"


def clicked_addresses(log: DataFrame) -> DataFrame:
    """``term, url, clicks, users, share, mean_rank``: the addresses opened for each folded search term.

    Copies of a row count once. ``share`` is the address's part of the term's clicks; ``mean_rank`` averages
    the first number of ``rank_click`` where that holds two integers, and is NULL without any. Totals
    per term are joined, not windowed, so a term with very many addresses fills no single task.
    """
    place = F.when(F.col("rank_click").rlike(r"^-?[0-9]+ -?[0-9]+\z"), F.substring_index("rank_click", " ", 1)).cast("double")
    exact = log.distinct().where(F.col("query").isNotNull() & F.col("url").rlike(VISIBLE)).groupBy("query", "url", "user_id").agg(
        F.count("*").alias("n"), F.sum(place).alias("places"), F.count(place).alias("placed"))
    folded = exact.withColumn("term", fold_spaces("query")).where("term <> ''")
    sums = [F.sum(c).alias(c) for c in ("n", "places", "placed")]
    pairs = folded.groupBy("term", "url", "user_id").agg(*sums).groupBy("term", "url").agg(*sums, F.count("*").alias("users"))
    totals = pairs.groupBy("term").agg(F.sum("n").alias("all"))
    return pairs.join(totals, "term").select(
        "term", "url", F.col("n").alias("clicks"), "users", (F.col("n") / F.col("all")).alias("share"),
        F.when(F.col("placed") > 0, F.col("places") / F.col("placed")).alias("mean_rank"))


def query_clicked_addresses(spark: SparkSession, root: str) -> DataFrame:
    return clicked_addresses(search_log(spark, root))


def trending_terms(log: DataFrame, k: int = 10) -> DataFrame:
    """``day, term, rank, users, users_before, gain``: terms with the day's ``k`` highest gains in users, ties kept.

    The gain is over the calendar day before; days that follow one without searches are left out.
    Every count is also handed to the next day, so both days meet in one aggregation.
    """
    exact = log.where("query is not null").select(F.to_date("event_ts").alias("day"), "query", "user_id").distinct()
    folded = exact.select("day", fold_spaces("query").alias("term"), "user_id").where("term <> ''").distinct()
    counts = folded.groupBy("day", "term").agg(F.count("*").alias("n"))
    none = F.lit(0).cast("long")
    both = counts.select("term", F.inline(F.array(
        F.struct("day", F.col("n").alias("users"), none.alias("users_before")),
        F.struct(F.date_add("day", 1).alias("day"), none.alias("users"), F.col("n").alias("users_before")))))
    gains = both.groupBy("day", "term").agg(F.sum("users").alias("users"), F.sum("users_before").alias("users_before"))
    gains = gains.withColumn("gain", F.col("users") - F.col("users_before")).where("gain > 0")
    followed = counts.select(F.date_add("day", 1).alias("day")).distinct()
    top = top_distinct_per_group(gains.join(followed, "day", "left_semi"), ["day"], "gain", k)
    return top.select("day", "term", "rank", "users", "users_before", "gain")


def trending_search_terms(spark: SparkSession, root: str) -> DataFrame:
    return trending_terms(search_log(spark, root))


def suggestions(log: DataFrame, k: int = 10, least_users: int = 2) -> DataFrame:
    """``prefix, position, term, users``: for every beginning of a folded search term, the ``k`` terms most users searched.

    Terms with fewer than ``least_users`` users are left out, to keep private searches private. The first ``k`` of a
    beginning are also picked inside each task, before rows are exchanged, so short beginnings fill no task.
    """
    exact = log.where("query is not null").select("query", "user_id").distinct()
    folded = exact.select(fold_spaces("query").alias("term"), "user_id").where("term <> ''").distinct()
    terms = folded.groupBy("term").agg(F.count("user_id").alias("users")).where(F.col("users") >= least_users)
    begun = terms.select("term", "users", F.explode(F.sequence(F.lit(1), F.length("term"))).alias("n"))
    begun = begun.select(F.substring("term", F.lit(1), F.col("n")).alias("prefix"), "term", "users")
    return top_n_per_group(begun, ["prefix"], [F.desc("users"), F.col("term")], k).select("prefix", "position", "term", "users")


def search_autocomplete(spark: SparkSession, root: str) -> DataFrame:
    """The suggestions as a table, to look up what a user has typed so far."""
    return store_table(suggestions(search_log(spark, root)), f"{new_work_dir(spark, 'suggestions')}/prefixes")

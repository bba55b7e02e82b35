"""What search users do next: related searches, and visits on later days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.text import fold_spaces
from tallyframe.functions.times import micros_between
from tallyframe.operators.sessions import bucket_of
from tallyframe.plans.weblog import search_log


def followups(log: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """``term, next_term, times, users``: searches that a user typed within ``gap_seconds`` after another one.

    Terms are compared in folded form; a user's rows are ordered by event time, arrival and term.
    Rows are compared with the one before them inside each minute of a user. Across minutes only the
    first and last row of each count, so even a user with a third of the log is spread over many
    tasks. Copies of a row stand next to each other and make no follow-up.
    """
    order = ["event_ts", "received_at", "term"]
    rows = log.where("query is not null").select(
        "user_id", bucket_of("event_ts").alias("_minute"), "event_ts", "received_at", fold_spaces("query").alias("term"))
    rows = rows.where("term <> ''")
    minute = Window.partitionBy("user_id", "_minute").orderBy(*order)
    rows = rows.select("*", F.lag(F.struct(*order)).over(minute).alias("before"), F.lead("event_ts").over(minute).isNull().alias("_last"))
    row = F.struct(*order)
    ends = rows.where(F.col("before").isNull() | F.col("_last")).groupBy("user_id", "_minute").agg(F.min(row).alias("first"), F.max(row).alias("last"))
    ends = ends.withColumn("before", F.lag("last").over(Window.partitionBy("user_id").orderBy("_minute")))
    steps = rows.select("user_id", "before", row.alias("row")).union(ends.select("user_id", "before", "first"))
    steps = steps.where((F.col("before.term") != F.col("row.term"))
                        & (micros_between("before.event_ts", "row.event_ts") <= gap_seconds * 1_000_000))
    by_user = steps.groupBy(F.col("before.term").alias("term"), F.col("row.term").alias("next_term"), "user_id").agg(F.count("*").alias("n"))
    return by_user.groupBy("term", "next_term").agg(F.sum("n").alias("times"), F.count("*").alias("users"))


def query_followups(spark: SparkSession, root: str) -> DataFrame:
    return followups(search_log(spark, root))


def retention(log: DataFrame) -> DataFrame:
    """``first_day, days_later, users, share``: users by their first day in the log who came back so many days later."""
    days = log.select("user_id", F.to_date("event_ts").alias("day")).distinct()
    first = F.min("day").over(Window.partitionBy("user_id"))
    later = days.withColumn("first_day", first).groupBy("first_day", F.datediff("day", "first_day").alias("days_later")).agg(
        F.count("*").alias("users"))
    everyone = F.max(F.when(F.col("days_later") == 0, F.col("users"))).over(Window.partitionBy("first_day"))
    return later.withColumn("share", F.col("users") / everyone)


def visitor_retention(spark: SparkSession, root: str) -> DataFrame:
    return retention(search_log(spark, root))


# --- SQL statement of the same result, used as a check --------------------------------------

VISITOR_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT user_id, event_ts::DATE AS day FROM query_log),
f AS (SELECT day, min(day) OVER (PARTITION BY user_id) AS first_day FROM d),
n AS (SELECT first_day, (day - first_day)::INTEGER AS days_later, count(*)::BIGINT AS users FROM f GROUP BY 1, 2)
SELECT n.first_day, n.days_later, n.users, n.users / a.users AS share
FROM n JOIN n AS a ON a.first_day = n.first_day AND a.days_later = 0"""

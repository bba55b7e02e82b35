"""Search-log analytics over ``query_log``.

A search-log row is one search: ``log_time`` as typed in the log line, ``user_id``,
``query``, ``rank_click``, the clicked ``url`` (blank when no page was opened),
``event_ts`` and ``received_at``. Page views are rows with a non-blank url; the hour of
day is the first two characters of ``log_time`` as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.text import fold_spaces, hour_prefix, is_not_blank
from tallyframe.functions.times import hour_start, micros_between
from tallyframe.operators.aggregate import count_by
from tallyframe.operators.ranking import first_per_key, top_distinct_per_group, top_distinct_values, top_n_per_group
from tallyframe.operators.sessions import sessionize
from tallyframe.sources.tables import read_table

LOG_COLUMNS = ["log_time", "user_id", "query", "rank_click", "url", "event_ts", "received_at"]

# Java's white-space set written as an RE2 class, for the SQL checks below.
_WS = "\\t-\\r\\x{1C}-\\x{20}\\x{1680}\\x{2000}-\\x{2006}\\x{2008}-\\x{200A}\\x{2028}\\x{2029}\\x{205F}\\x{3000}"
_VIEW = f"coalesce(regexp_matches(url, '[^{_WS}]'), false)"
_HOUR = "CASE WHEN length(log_time) >= 2 THEN substr(log_time, 1, 2) END"


def search_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "query_log")


def with_hour(log: DataFrame) -> DataFrame:
    """Rows with a usable ``log_time`` and their ``hour`` prefix."""
    return log.withColumn("hour", hour_prefix("log_time")).where(F.col("hour").isNotNull())


# --- hour-of-day views and visitors -------------------------------------------------------

def hourly_views(log: DataFrame) -> DataFrame:
    """``hour, pv``: rows with a non-blank url per hour prefix of ``log_time``."""
    return count_by(with_hour(log).where(is_not_blank("url")), "hour", name="pv")


def hourly_visitors(log: DataFrame) -> DataFrame:
    """``hour, uv``: distinct users per hour prefix, blank urls included."""
    return with_hour(log).groupBy("hour").agg(F.count_distinct("user_id").alias("uv"))


def hourly_views_and_visitors(log: DataFrame) -> DataFrame:
    """``hour, pv, uv``; pv is 0 for hours that have no views.

    Views are counted per (hour, user) first and then summed per hour, so the distinct
    count needs no row expansion and both levels are combined inside tasks before their
    shuffles.
    """
    per_user = with_hour(log).groupBy("hour", "user_id").agg(F.count_if(is_not_blank("url")).alias("_pv"))
    return per_user.groupBy("hour").agg(F.sum("_pv").cast("bigint").alias("pv"),
                                        F.count(F.lit(1)).alias("uv"))


def hourly_page_views(spark: SparkSession, root: str) -> DataFrame:
    return hourly_views(search_log(spark, root))


def hourly_unique_visitors(spark: SparkSession, root: str) -> DataFrame:
    return hourly_visitors(search_log(spark, root))


def hourly_views_and_visitors_job(spark: SparkSession, root: str) -> DataFrame:
    return hourly_views_and_visitors(search_log(spark, root))


HOURLY_PAGE_VIEWS_SQL = f"""
SELECT {_HOUR} AS hour, count(*)::BIGINT AS pv FROM query_log
WHERE {_VIEW} AND length(log_time) >= 2 GROUP BY 1"""

HOURLY_UNIQUE_VISITORS_SQL = f"""
SELECT {_HOUR} AS hour, count(DISTINCT user_id)::BIGINT AS uv FROM query_log
WHERE length(log_time) >= 2 GROUP BY 1"""

HOURLY_VIEWS_AND_VISITORS_SQL = f"""
SELECT {_HOUR} AS hour, count(*) FILTER (WHERE {_VIEW})::BIGINT AS pv,
       count(DISTINCT user_id)::BIGINT AS uv
FROM query_log WHERE length(log_time) >= 2 GROUP BY 1"""


# --- calendar hours ------------------------------------------------------------------------

def views_by_calendar_hour(log: DataFrame) -> DataFrame:
    """``hour_start, pv, uv`` per calendar hour of ``event_ts`` over distinct rows."""
    per_user = (log.distinct()
                .groupBy(hour_start("event_ts").alias("hour_start"), "user_id")
                .agg(F.count_if(is_not_blank("url")).alias("_pv")))
    return per_user.groupBy("hour_start").agg(F.sum("_pv").cast("bigint").alias("pv"),
                                              F.count(F.lit(1)).alias("uv"))


def hourly_views_by_day(spark: SparkSession, root: str) -> DataFrame:
    return views_by_calendar_hour(search_log(spark, root))


HOURLY_VIEWS_BY_DAY_SQL = f"""
SELECT date_trunc('hour', event_ts) AS hour_start,
       count(*) FILTER (WHERE {_VIEW})::BIGINT AS pv, count(DISTINCT user_id)::BIGINT AS uv
FROM (SELECT DISTINCT * FROM query_log) GROUP BY 1"""


# --- terms ---------------------------------------------------------------------------------

def term_counts(log: DataFrame) -> DataFrame:
    """``query, n`` per exact query string; partial counts are combined before the shuffle."""
    return count_by(log.where(F.col("query").isNotNull()), "query")


def search_term_frequency(spark: SparkSession, root: str) -> DataFrame:
    return term_counts(search_log(spark, root))


SEARCH_TERM_FREQUENCY_SQL = """
SELECT query, count(*)::BIGINT AS n FROM query_log WHERE query IS NOT NULL GROUP BY 1"""


def top_terms(log: DataFrame, k: int = 10) -> DataFrame:
    """Terms whose count is among the ``k`` highest distinct counts, with the dense rank."""
    return top_distinct_values(term_counts(log), "n", k).select("query", "n", "rank")


def top_search_terms(spark: SparkSession, root: str) -> DataFrame:
    return top_terms(search_log(spark, root), 10)


TOP_SEARCH_TERMS_SQL = """
SELECT query, n, rank::INTEGER AS rank FROM (
  SELECT query, n, dense_rank() OVER (ORDER BY n DESC) AS rank
  FROM (SELECT query, count(*)::BIGINT AS n FROM query_log WHERE query IS NOT NULL GROUP BY 1))
WHERE rank <= 10"""


def term_users(log: DataFrame) -> DataFrame:
    """``query, users, lines``: distinct users and rows per exact query."""
    per_user = log.where(F.col("query").isNotNull()).groupBy("query", "user_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_user.groupBy("query").agg(F.count(F.lit(1)).alias("users"),
                                         F.sum("_n").cast("bigint").alias("lines"))


def term_distinct_users(spark: SparkSession, root: str) -> DataFrame:
    return term_users(search_log(spark, root))


TERM_DISTINCT_USERS_SQL = """
SELECT query, count(DISTINCT user_id)::BIGINT AS users, count(*)::BIGINT AS lines
FROM query_log WHERE query IS NOT NULL GROUP BY 1"""


def term_counts_per_hour(log: DataFrame) -> DataFrame:
    """``hour_start, query, n`` per calendar hour of ``event_ts``."""
    return (log.where(F.col("query").isNotNull())
            .groupBy(hour_start("event_ts").alias("hour_start"), "query")
            .agg(F.count(F.lit(1)).alias("n")))


def term_frequency_per_hour(spark: SparkSession, root: str) -> DataFrame:
    return term_counts_per_hour(search_log(spark, root))


TERM_FREQUENCY_PER_HOUR_SQL = """
SELECT date_trunc('hour', event_ts) AS hour_start, query, count(*)::BIGINT AS n
FROM query_log WHERE query IS NOT NULL GROUP BY 1, 2"""


def top_terms_by_hour_of_day(log: DataFrame, k: int = 3) -> DataFrame:
    """Per hour of day of ``event_ts``, terms whose count is among the k highest distinct."""
    counts = (log.where(F.col("query").isNotNull())
              .groupBy(F.hour("event_ts").cast("int").alias("hour"), "query")
              .agg(F.count(F.lit(1)).alias("n")))
    return top_distinct_per_group(counts, ["hour"], "n", k).select("hour", "query", "n", "rank")


def top_terms_per_hour(spark: SparkSession, root: str) -> DataFrame:
    return top_terms_by_hour_of_day(search_log(spark, root), 3)


TOP_TERMS_PER_HOUR_SQL = """
SELECT hour, query, n, rank::INTEGER AS rank FROM (
  SELECT hour, query, n, dense_rank() OVER (PARTITION BY hour ORDER BY n DESC) AS rank
  FROM (SELECT hour(event_ts)::INTEGER AS hour, query, count(*)::BIGINT AS n
        FROM query_log WHERE query IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 3"""


def normalized_terms(log: DataFrame) -> DataFrame:
    """``term, n`` after NFKC, lower-casing and white-space folding; empty terms dropped.

    Exact query strings are counted first (combined inside each task), so the Python fold
    runs once per distinct string rather than once per row, and the counts are summed by
    folded term.
    """
    exact = term_counts(log)
    folded = exact.select(fold_spaces("query").alias("term"), "n").where(F.col("term") != "")
    return folded.groupBy("term").agg(F.sum("n").cast("bigint").alias("n"))


def normalized_term_frequency(spark: SparkSession, root: str) -> DataFrame:
    return normalized_terms(search_log(spark, root))


# --- users ---------------------------------------------------------------------------------

def first_queries(log: DataFrame) -> DataFrame:
    """Per user, the non-NULL query with the smallest ``event_ts`` (then smallest query)."""
    rows = log.where(F.col("query").isNotNull())
    return first_per_key(rows, ["user_id"], [F.col("event_ts"), F.col("query")],
                         ["query", "event_ts"])


def first_query_per_user(spark: SparkSession, root: str) -> DataFrame:
    return first_queries(search_log(spark, root))


FIRST_QUERY_PER_USER_SQL = """
SELECT user_id, arg_min(query, (event_ts, query)) AS query, min(event_ts) AS event_ts
FROM query_log WHERE query IS NOT NULL GROUP BY 1"""


def user_activity(log: DataFrame) -> DataFrame:
    """Per user: rows, distinct non-NULL queries, first and last ``event_ts``."""
    per_query = log.groupBy("user_id", "query").agg(
        F.count(F.lit(1)).alias("_n"), F.min("event_ts").alias("_first"), F.max("event_ts").alias("_last"))
    return per_query.groupBy("user_id").agg(
        F.sum("_n").cast("bigint").alias("lines"), F.count("query").alias("queries"),
        F.min("_first").alias("first_ts"), F.max("_last").alias("last_ts"))


def user_query_counts(spark: SparkSession, root: str) -> DataFrame:
    return user_activity(search_log(spark, root))


USER_QUERY_COUNTS_SQL = """
SELECT user_id, count(*)::BIGINT AS lines, count(DISTINCT query)::BIGINT AS queries,
       min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM query_log GROUP BY 1"""


def top_queries_per_user(log: DataFrame, k: int = 3) -> DataFrame:
    """Each user's ``k`` most frequent queries, ties broken by the smaller query."""
    counts = (log.where(F.col("query").isNotNull()).groupBy("user_id", "query")
              .agg(F.count(F.lit(1)).alias("n")))
    ranked = top_n_per_group(counts, ["user_id"], [F.col("n").desc(), F.col("query")], k)
    return ranked.select("user_id", F.col("position").cast("int").alias("position"), "query", "n")


def user_top_queries(spark: SparkSession, root: str) -> DataFrame:
    return top_queries_per_user(search_log(spark, root), 3)


USER_TOP_QUERIES_SQL = """
SELECT user_id, position::INTEGER AS position, query, n FROM (
  SELECT user_id, query, n, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, query) AS position
  FROM (SELECT user_id, query, count(*)::BIGINT AS n FROM query_log
        WHERE query IS NOT NULL GROUP BY 1, 2))
WHERE position <= 3"""


def search_sessions(log: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Per user, sessions of distinct rows split where ``event_ts`` jumps by more than the gap."""
    s = sessionize(log.distinct(), "user_id", "event_ts", gap_minutes * 60, distinct_of="query")
    return s.select("user_id", "session_start", "session_end", "lines",
                    F.col("distinct").alias("queries"))


def user_search_sessions(spark: SparkSession, root: str) -> DataFrame:
    return search_sessions(search_log(spark, root), 30)


USER_SEARCH_SESSIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM query_log),
g AS (SELECT *, CASE WHEN lag(event_ts) OVER w IS NULL
                       OR event_ts - lag(event_ts) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s
      FROM d WINDOW w AS (PARTITION BY user_id ORDER BY event_ts)),
k AS (SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY event_ts
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT user_id, min(event_ts) AS session_start, max(event_ts) AS session_end,
       count(*)::BIGINT AS lines, count(DISTINCT query)::BIGINT AS queries
FROM k GROUP BY user_id, sid"""


# --- delivery delays and filters -----------------------------------------------------------

def late_rows(log: DataFrame, late_minutes: int = 10) -> DataFrame:
    """Late rows (stored more than ``late_minutes`` after the event) per event day and band."""
    minute, hour = 60_000_000, 3_600_000_000
    us = F.col("_us")
    band = F.when(us >= 6 * hour, "6h+").when(us >= hour, "1h-6h").otherwise("10m-1h")
    late = log.distinct().select(F.to_date("event_ts").alias("event_date"),
                                 micros_between("event_ts", "received_at").alias("_us"))
    late = late.where(us > late_minutes * minute).withColumn("band", band)
    return late.groupBy("event_date", "band").agg(
        F.count(F.lit(1)).alias("rows"),
        F.floor(F.max("_us") / F.lit(1_000_000)).cast("bigint").alias("max_delay_s"))


def late_search_rows(spark: SparkSession, root: str) -> DataFrame:
    return late_rows(search_log(spark, root))


LATE_SEARCH_ROWS_SQL = """
WITH d AS (SELECT DISTINCT * FROM query_log),
l AS (SELECT event_ts::DATE AS event_date, epoch_us(received_at) - epoch_us(event_ts) AS us FROM d)
SELECT event_date,
       CASE WHEN us >= 21600000000 THEN '6h+' WHEN us >= 3600000000 THEN '1h-6h' ELSE '10m-1h' END AS band,
       count(*)::BIGINT AS rows, (max(us) // 1000000)::BIGINT AS max_delay_s
FROM l WHERE us > 600000000 GROUP BY 1, 2"""


def non_blank_urls(log: DataFrame) -> DataFrame:
    """Rows whose url has a character that is not white space, unchanged."""
    return log.where(is_not_blank("url"))


def non_blank_url_filter(spark: SparkSession, root: str) -> DataFrame:
    return non_blank_urls(search_log(spark, root))


NON_BLANK_URL_FILTER_SQL = f"SELECT * FROM query_log WHERE {_VIEW}"


def sample_log(log: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each row kept independently with probability ``fraction``; same files and seed,
    same sample, however the files are split. ``log`` reads parquet files."""
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return log.where(F.pmod(place, F.lit(1 << 30)) < int(fraction * (1 << 30)))


def search_log_sample(spark: SparkSession, root: str) -> DataFrame:
    return sample_log(search_log(spark, root), 0.01, 42)


# --- bounded-memory estimates --------------------------------------------------------------

def approx_visitors_by_hour(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``hour, uv_estimate``: HyperLogLog++ distinct users per hour prefix; each hour keeps a
    fixed-size register array, merged across tasks."""
    return with_hour(log).groupBy("hour").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("uv_estimate"))


def approx_hourly_visitors(spark: SparkSession, root: str) -> DataFrame:
    return approx_visitors_by_hour(search_log(spark, root))


def approx_distinct_per_day(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``event_date, terms_estimate, users_estimate`` by HyperLogLog++."""
    return log.groupBy(F.to_date("event_ts").alias("event_date")).agg(
        F.approx_count_distinct("query", rsd).cast("double").alias("terms_estimate"),
        F.approx_count_distinct("user_id", rsd).cast("double").alias("users_estimate"))


def approx_distinct_terms_per_day(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_per_day(search_log(spark, root))


def heavy_hitters(log: DataFrame, share: float = 0.0075, k: int = 512,
                  tracked: int = 65536) -> DataFrame:
    """``query, n_estimate`` for terms whose estimated count is at least ``share`` of the
    non-NULL rows, in one pass with a mergeable frequent-items sketch of ``tracked`` slots.

    The sketch's count error is a few times ``N / tracked``, far below the gap between the
    1% of rows that must be reported and the 0.5% that must not.
    """
    rows = log.where(F.col("query").isNotNull())
    agg = rows.agg(F.count(F.lit(1)).alias("_n"),
                   F.expr(f"approx_top_k(query, {k}, {tracked})").alias("_top"))
    items = agg.select("_n", F.explode("_top").alias("_t"))
    return items.where(F.col("_t.count") >= F.col("_n") * F.lit(share)).select(
        F.col("_t.item").alias("query"), F.col("_t.count").cast("double").alias("n_estimate"))


def approx_top_search_terms(spark: SparkSession, root: str) -> DataFrame:
    return heavy_hitters(search_log(spark, root))


# --- validated, deduplicated, day-partitioned store ----------------------------------------

def validated_rows(log: DataFrame) -> DataFrame:
    """Distinct rows with ``event_date`` and ``time_ok`` (log_time is ``HH:mm:ss`` and equals
    the time of day of ``event_ts`` to the second)."""
    shaped = F.col("log_time").rlike("^[0-9]{2}:[0-9]{2}:[0-9]{2}\\z")
    same = F.col("log_time") == F.format_string("%02d:%02d:%02d", F.hour("event_ts"), F.minute("event_ts"), F.second("event_ts"))
    return log.select(*LOG_COLUMNS).distinct().select(
        *LOG_COLUMNS, F.to_date("event_ts").alias("event_date"),
        F.coalesce(shaped & same, F.lit(False)).alias("time_ok"))


def ingest_search_log(log: DataFrame, output: str) -> DataFrame:
    """Store distinct validated rows partitioned by ``event_date``, replacing only the days
    present in ``log``, and return the rows whose ``time_ok`` is false.

    Rows are brought together by day before the write, so a day gets few files; a day with very
    many rows is still spread over several tasks.
    """
    rows = validated_rows(log)
    (rows.hint("rebalance", "event_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(output))
    return read_search_store(log.sparkSession, output).where(~F.col("time_ok"))


def read_search_store(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*LOG_COLUMNS, "event_date", "time_ok")


def search_log_ingest(spark: SparkSession, root: str) -> DataFrame:
    from tallyframe.session import new_work_dir

    out = new_work_dir(spark, "search-store")
    ingest_search_log(search_log(spark, root), out)
    return read_search_store(spark, out)


SEARCH_LOG_INGEST_SQL = """
SELECT *, event_ts::DATE AS event_date,
       coalesce(regexp_matches(log_time, '^[0-9]{2}:[0-9]{2}:[0-9]{2}$') AND log_time = strftime(event_ts, '%H:%M:%S'), false) AS time_ok
FROM (SELECT DISTINCT * FROM query_log)"""


# --- click positions -----------------------------------------------------------------------

def click_ranks(log: DataFrame) -> DataFrame:
    """``rank, clicks, first_clicks, distinct_queries``: per result rank (the first number of
    ``rank_click``), the rows that clicked it, those that were the user's first click on the
    result page (click order 1) and the distinct queries involved. Lines whose ``rank_click``
    is not two integers are left out."""
    parts = F.split(F.col("rank_click"), " ", -1)
    shaped = F.coalesce(F.col("rank_click").rlike("^[0-9]+ [0-9]+\\z"), F.lit(False))
    rows = log.where(shaped).select(F.get(parts, 0).try_cast("int").alias("rank"),
                                    F.get(parts, 1).try_cast("int").alias("_order"), "query")
    rows = rows.where(F.col("rank").isNotNull() & F.col("_order").isNotNull())
    return rows.groupBy("rank").agg(
        F.count(F.lit(1)).alias("clicks"), F.count_if(F.col("_order") == 1).alias("first_clicks"),
        F.count_distinct("query").alias("distinct_queries"))


def click_rank_counts(spark: SparkSession, root: str) -> DataFrame:
    return click_ranks(search_log(spark, root))


CLICK_RANK_COUNTS_SQL = """
WITH r AS (SELECT TRY_CAST(split_part(rank_click, ' ', 1) AS INTEGER) AS rank,
                  TRY_CAST(split_part(rank_click, ' ', 2) AS INTEGER) AS o, query
           FROM query_log WHERE regexp_matches(rank_click, '^[0-9]+ [0-9]+$'))
SELECT rank, count(*)::BIGINT AS clicks, count(*) FILTER (WHERE o = 1)::BIGINT AS first_clicks,
       count(DISTINCT query)::BIGINT AS distinct_queries
FROM r WHERE rank IS NOT NULL AND o IS NOT NULL GROUP BY 1"""

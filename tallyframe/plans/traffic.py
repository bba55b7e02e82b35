"""Mobile-traffic analytics over raw tab-separated records (``flow_lines``).

A record line has 11 tab-separated fields: 0 epoch milliseconds, 1 phone, 2 access point,
3 IPv4, 4 host, 5 category, 6 up packets, 7 down packets, 8 up bytes, 9 down bytes,
10 HTTP status. A line is legal when, split on tab with trailing empty fields dropped, it has
at least 11 fields and fields 6 to 9 are integers (spaces trimmed, 64-bit range). Totals
are computed once per phone and feed the ranking, the routed export and the reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.fields import is_integer_text, strip_bom, to_integer, with_split
from tallyframe.functions.times import FIRST_MILLIS, LAST_MILLIS, utc_from_millis, utc_hour_from_millis
from tallyframe.operators.aggregate import sum_by
from tallyframe.operators.ingest import filter_width, quality_counts, store_with_quarantine
from tallyframe.operators.ranking import running_total, top_distinct_per_group, with_global_position
from tallyframe.operators.routing import bucket_by_prefix, write_routed
from tallyframe.session import checkpoint_root, new_work_dir
from tallyframe.sources.delimited import write_delimited
from tallyframe.sources.tables import read_table, store_table, whole_folder

MEASURES = ["up_packets", "down_packets", "up_bytes", "down_bytes"]
MIN_FIELDS = 11
# Phone-prefix routes of the traffic export: bucket 0 for 159, bucket 1 for 136 or 138,
# every other phone to bucket 2.
PREFIX_ROUTES = {0: ["159"], 1: ["136", "138"]}
DEFAULT_BUCKET = 2
# File layouts by name suffix: traffic records are tab-separated ``.dat`` files, housing
# listings comma-separated ``.csv`` files.
FILE_LAYOUTS = {".dat": ("traffic", "\t"), ".csv": ("listing", ",")}
RECORD_COLUMNS = ["file_name", "byte_offset", "epoch_ms", "phone", "access_point", "ip", "host",
                  "category", *MEASURES, "status"]


def flow_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "flow_lines")


def with_fields(lines: DataFrame, col: str = "line") -> DataFrame:
    """Add ``_f`` (the split fields) and ``legal`` to raw record lines."""
    df = with_split(lines, col, "\t")
    legal = F.size("_f") >= MIN_FIELDS
    for i in range(6, 10):
        legal = legal & is_integer_text(F.get(F.col("_f"), i))
    return df.withColumn("legal", legal)


def parse_records(lines: DataFrame) -> DataFrame:
    """Legal lines as ``phone`` and the four measures (plus ``_f`` for further fields)."""
    df = with_fields(lines).where("legal")
    return df.select("*", F.get(F.col("_f"), 1).alias("phone"),
                     *[to_integer(F.get(F.col("_f"), 6 + i)).alias(m) for i, m in enumerate(MEASURES)])


def phone_totals(lines: DataFrame) -> DataFrame:
    """``phone`` and the sums of the four measures over legal lines."""
    return sum_by(parse_records(lines), ["phone"], MEASURES)


def totals_and_quality(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``phone_totals`` and ``line_quality`` from one pass over ``lines``.

    What is kept between the two is one row per phone and one for all illegal lines.
    """
    checkpoint_root(lines.sparkSession)
    field = lambda i: F.when(F.col("legal"), F.get(F.col("_f"), i))
    parsed = with_fields(lines).select("legal", field(1).alias("phone"), *[to_integer(field(6 + i)).alias(m) for i, m in enumerate(MEASURES)])
    kept = sum_by(parsed, ["legal", "phone"], MEASURES, count_as="_lines").checkpoint()
    count = lambda ok: F.coalesce(F.sum(F.when(ok, F.col("_lines"))), F.lit(0)).cast("bigint")
    quality = kept.agg(count(F.col("legal")).alias("legal"), count(~F.col("legal")).alias("illegal"), count(F.lit(True)).alias("total"))
    return kept.where("legal").select("phone", *MEASURES), quality


def bucket_column(phone: str = "phone") -> Column:
    return bucket_by_prefix(phone, PREFIX_ROUTES, DEFAULT_BUCKET)


def rank_order() -> list[Column]:
    """Ranking order: up packets descending, then phone ascending."""
    return [F.col("up_packets").desc(), F.col("phone").asc()]


def line_quality(lines: DataFrame) -> DataFrame:
    """One row: ``legal``, ``illegal`` and ``total`` line counts."""
    return quality_counts(with_fields(lines), F.col("legal"))


# --- registered jobs -----------------------------------------------------------------------

def traffic_totals_per_phone(spark: SparkSession, root: str) -> DataFrame:
    return phone_totals(flow_lines(spark, root))


def traffic_ranking(spark: SparkSession, root: str) -> DataFrame:
    return with_global_position(phone_totals(flow_lines(spark, root)), rank_order())


def routed_totals(lines: DataFrame) -> DataFrame:
    """Per-phone totals with their routing bucket and the input's legal/illegal counts."""
    totals, quality = totals_and_quality(lines)
    counts = quality.select("legal", "illegal").withColumn("_one", F.lit(1))
    # the counts are a single row
    return (totals.withColumn("bucket", bucket_column()).withColumn("_one", F.lit(1)).join(F.broadcast(counts), "_one")
            .select("phone", *MEASURES, "bucket", "legal", "illegal"))


def traffic_routed_export(spark: SparkSession, root: str) -> DataFrame:
    return routed_totals(flow_lines(spark, root))


def report_rows(lines: DataFrame) -> DataFrame:
    """Totals, computed once, with their ranking position and routing bucket."""
    ranked = with_global_position(phone_totals(lines), rank_order())
    return ranked.select("phone", *MEASURES, "position", bucket_column().alias("bucket"))


def traffic_report(spark: SparkSession, root: str) -> DataFrame:
    return report_rows(flow_lines(spark, root))


def flow_quality_counts(spark: SparkSession, root: str) -> DataFrame:
    return line_quality(flow_lines(spark, root))


def quarantine(lines: DataFrame) -> DataFrame:
    """Illegal lines with ``file_name, byte_offset, line`` and the first failing ``reason``."""
    df = with_fields(lines).where(~F.col("legal"))
    reason = (F.when(strip_bom("line") == "", "blank")
              .when(F.size("_f") < MIN_FIELDS, "too_few_fields")
              .otherwise("bad_measure"))
    return df.select("file_name", "byte_offset", "line", reason.alias("reason"))


def quarantine_report(lines: DataFrame) -> DataFrame:
    return count_reasons(quarantine(lines))


def count_reasons(rejected: DataFrame) -> DataFrame:
    """Per reason, the lines in the quarantine and the files that they came from."""
    return rejected.groupBy("reason").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("file_name").alias("files"))


def flow_quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    """Keep the rejected lines as a table and report on it."""
    path = f"{new_work_dir(spark, 'flow-quarantine')}/lines"
    return count_reasons(store_table(quarantine(flow_lines(spark, root)), path))


def typed_records(lines: DataFrame) -> DataFrame:
    """One typed row per legal line, keyed by ``file_name, byte_offset``."""
    df = with_fields(lines).where("legal")

    def f(i: int) -> Column:
        return F.get(F.col("_f"), i)

    return df.select(
        "file_name", "byte_offset",
        to_integer(strip_bom(f(0))).alias("epoch_ms"),
        f(1).alias("phone"), f(2).alias("access_point"), f(3).alias("ip"),
        f(4).alias("host"), f(5).alias("category"),
        *[to_integer(f(6 + i)).alias(m) for i, m in enumerate(MEASURES)],
        to_integer(f(10), "int").alias("status"))


def store_records(lines: DataFrame, output: str) -> DataFrame:
    """Write typed records and rejected lines below ``output``; returns their counts."""
    return store_with_quarantine(typed_records(lines), quarantine(lines), output)


def flow_record_ingest(spark: SparkSession, root: str) -> DataFrame:
    out = f"{new_work_dir(spark, 'flow-records')}/stored"
    store_records(flow_lines(spark, root), out)
    return spark.read.parquet(f"{out}/records")


def flow_width_filter(spark: SparkSession, root: str) -> DataFrame:
    """Lines with at least as many fields as a record has."""
    return filter_width(flow_lines(spark, root), "\t", MIN_FIELDS).select("file_name", "byte_offset", "line")


def timed_records(lines: DataFrame) -> DataFrame:
    """Legal records whose field 0 is an epoch in milliseconds, with ``_ms``.

    Numbers outside the years 1 to 9999 are no times; their lines are left out like those
    without a number.
    """
    df = parse_records(lines)
    return df.withColumn("_ms", to_integer(strip_bom(F.get(F.col("_f"), 0)))).where(
        F.col("_ms").between(FIRST_MILLIS, LAST_MILLIS))


def daily_phone_totals(lines: DataFrame) -> DataFrame:
    df = timed_records(lines).withColumn("day", F.to_date(utc_from_millis("_ms")))
    return sum_by(df, ["phone", "day"], MEASURES, count_as="lines").select(
        "phone", "day", "lines", *MEASURES)


def phone_daily_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Daily totals, stored as a table partitioned by day."""
    return store_table(daily_phone_totals(flow_lines(spark, root)), f"{new_work_dir(spark, 'phone-days')}/totals", "day")


def bucket_totals(lines: DataFrame) -> DataFrame:
    totals = phone_totals(lines).withColumn("bucket", bucket_column())
    return totals.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("phones"), *[F.sum(m).cast("bigint").alias(m) for m in MEASURES])


def prefix_bucket_totals(spark: SparkSession, root: str) -> DataFrame:
    return bucket_totals(flow_lines(spark, root))


def host_totals(lines: DataFrame) -> DataFrame:
    df = parse_records(lines).withColumn("host", F.get(F.col("_f"), 4))
    return _per_phone_then(df, "host")


def _per_phone_then(df: DataFrame, key: str) -> DataFrame:
    """Lines, distinct phones and byte sums per ``key``, aggregated per (key, phone) first so
    that the distinct count needs no row expansion."""
    per_phone = df.groupBy(key, "phone").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("up_bytes").alias("_up"), F.sum("down_bytes").alias("_down"))
    return per_phone.groupBy(key).agg(
        F.sum("_n").cast("bigint").alias("lines"), F.count(F.lit(1)).alias("phones"),
        F.sum("_up").cast("bigint").alias("up_bytes"), F.sum("_down").cast("bigint").alias("down_bytes"))


def traffic_totals_by_host(spark: SparkSession, root: str) -> DataFrame:
    return host_totals(flow_lines(spark, root))


def hourly_traffic(lines: DataFrame) -> DataFrame:
    df = timed_records(lines).withColumn("hour_start", utc_hour_from_millis("_ms"))
    return _per_phone_then(df, "hour_start")


def traffic_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return hourly_traffic(flow_lines(spark, root))


def daily_top_hosts(lines: DataFrame, k: int = 10) -> DataFrame:
    """Per day, every host whose traffic is among the day's ``k`` highest distinct totals, with its dense rank."""
    df = timed_records(lines).select(F.to_date(utc_from_millis("_ms")).alias("day"), F.get(F.col("_f"), 4).alias("host"), "up_bytes", "down_bytes")
    totals = sum_by(df.where("host <> ''"), ["day", "host"], ["up_bytes", "down_bytes"]).withColumn("total_bytes", F.col("up_bytes") + F.col("down_bytes"))
    return top_distinct_per_group(totals, ["day"], "total_bytes", k).select("day", "host", "rank", "up_bytes", "down_bytes", "total_bytes")


def traffic_daily_top_hosts(spark: SparkSession, root: str) -> DataFrame:
    return daily_top_hosts(flow_lines(spark, root))


def allowance_reached(lines: DataFrame, allowance: int = 100_000) -> DataFrame:
    """``phone, month, reached_at, used_bytes``: when each phone had used its monthly ``allowance`` of bytes.

    Lines of the same time count together. Use is added up hour by hour, so a phone
    with a large share of all lines is spread over many tasks.
    """
    time = utc_from_millis("_ms")
    used = timed_records(lines).select(
        "phone", F.trunc(time, "month").alias("month"), F.floor(F.col("_ms") / 3_600_000).alias("hour"), time.alias("reached_at"),
        (F.col("up_bytes") + F.col("down_bytes")).alias("bytes"))
    used = sum_by(used, ["phone", "month", "hour", "reached_at"], ["bytes"])
    total = running_total(used, ["phone", "month"], "hour", F.col("reached_at"), "bytes", "used_bytes")
    first = F.min(F.struct("reached_at", "used_bytes")).alias("first")
    return total.where(F.col("used_bytes") >= allowance).groupBy("phone", "month").agg(first).select("phone", "month", "first.*")


def phone_allowance_reached(spark: SparkSession, root: str) -> DataFrame:
    return allowance_reached(flow_lines(spark, root))


def upload_quantiles(lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per routing bucket, exact phone count and approximate p50/p90/p99 of per-phone up
    bytes; ``percentile_approx`` keeps a bounded sketch per bucket with rank error about
    ``1 / accuracy``, and returns values that occur in the data."""
    totals = phone_totals(lines).withColumn("bucket", bucket_column())
    q = F.percentile_approx("up_bytes", [0.5, 0.9, 0.99], accuracy)
    return totals.groupBy("bucket").agg(F.count(F.lit(1)).alias("phones"), q.alias("_q")).select(
        "bucket", "phones", *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def approx_traffic_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return upload_quantiles(flow_lines(spark, root))


# --- standalone jobs that write their results ----------------------------------------------

def run_totals(lines: DataFrame, output: str) -> None:
    """Write ``phone<TAB>four totals`` text."""
    write_delimited(phone_totals(lines), output)


def run_ranking(lines: DataFrame, output: str) -> None:
    """Write the ranking as one globally ordered tab-separated output (part files in order)."""
    ranked = with_global_position(phone_totals(lines), rank_order())
    write_delimited(ranked, output, ["phone", *MEASURES])


def run_routed_export(lines: DataFrame, output: str) -> DataFrame:
    """Write one folder per bucket, each ordered by up packets, and return the line counts."""
    totals, quality = totals_and_quality(lines)
    write_routed(totals.withColumn("bucket", bucket_column()), output, ["phone", *MEASURES], rank_order())
    return quality


def run_report(lines: DataFrame, output: str) -> DataFrame:
    """The whole chain: one pass over the lines, then the ranking and the routed export of its totals.

    Outputs go to ``output/totals`` (parquet), ``output/ranking`` (ordered text),
    ``output/routed/bucket=<n>`` (ordered text) and ``output/counts``. ``output`` appears when all are
    complete, so a stopped run is simply repeated; one that exists is refused.
    """
    totals, quality = totals_and_quality(lines)
    ranked = with_global_position(totals, rank_order()).withColumn("bucket", bucket_column())
    with whole_folder(lines.sparkSession, output) as out:
        ranked.select("phone", *MEASURES).write.parquet(f"{out}/totals")
        write_delimited(ranked, f"{out}/ranking", ["phone", *MEASURES])
        write_routed(ranked, f"{out}/routed", ["phone", *MEASURES], rank_order())
        quality.write.json(f"{out}/counts")
    return quality


# --- SQL statements of the same results, used as checks ------------------------------------

def _ok(i: int) -> str:
    return (f"(regexp_matches(trim(f[{i}], ' '), '^-?[0-9]+$') "
            f"AND TRY_CAST(trim(f[{i}], ' ') AS BIGINT) IS NOT NULL)")


def _num(i: int) -> str:
    return f"TRY_CAST(trim(f[{i}], ' ') AS BIGINT)"


_FLOW = f"""
WITH s AS (
  SELECT *, CASE WHEN line = '' THEN ['']
                 WHEN rtrim(line, chr(9)) = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS f
  FROM flow_lines),
v AS (SELECT *, coalesce(len(f) >= 11 AND {_ok(7)} AND {_ok(8)} AND {_ok(9)} AND {_ok(10)}, false) AS legal FROM s),
r AS (SELECT *, f[2] AS phone, {_num(7)} AS up_packets, {_num(8)} AS down_packets,
             {_num(9)} AS up_bytes, {_num(10)} AS down_bytes,
             CASE WHEN regexp_matches(trim(regexp_replace(f[1], '^\\x{{FEFF}}', ''), ' '), '^-?[0-9]+$')
                  THEN TRY_CAST(trim(regexp_replace(f[1], '^\\x{{FEFF}}', ''), ' ') AS BIGINT) END AS ms
      FROM v WHERE legal),
t AS (SELECT phone, sum(up_packets)::BIGINT AS up_packets, sum(down_packets)::BIGINT AS down_packets,
             sum(up_bytes)::BIGINT AS up_bytes, sum(down_bytes)::BIGINT AS down_bytes FROM r GROUP BY 1),
b AS (SELECT *, CASE WHEN starts_with(phone, '159') THEN 0
                     WHEN starts_with(phone, '136') OR starts_with(phone, '138') THEN 1 ELSE 2 END AS bucket
      FROM t)
"""

TRAFFIC_TOTALS_PER_PHONE_SQL = _FLOW + "SELECT * FROM t"

TRAFFIC_RANKING_SQL = _FLOW + """
SELECT *, row_number() OVER (ORDER BY up_packets DESC, phone)::BIGINT AS position FROM t"""

TRAFFIC_ROUTED_EXPORT_SQL = _FLOW + """
SELECT phone, up_packets, down_packets, up_bytes, down_bytes, bucket::INTEGER AS bucket,
       (SELECT count(*) FROM v WHERE legal)::BIGINT AS legal,
       (SELECT count(*) FROM v WHERE NOT legal)::BIGINT AS illegal
FROM b"""

TRAFFIC_REPORT_SQL = _FLOW + """
SELECT phone, up_packets, down_packets, up_bytes, down_bytes,
       row_number() OVER (ORDER BY up_packets DESC, phone)::BIGINT AS position, bucket::INTEGER AS bucket
FROM b"""

FLOW_QUALITY_COUNTS_SQL = _FLOW + """
SELECT count(*) FILTER (WHERE legal)::BIGINT AS legal, count(*) FILTER (WHERE NOT legal)::BIGINT AS illegal,
       count(*)::BIGINT AS total FROM v"""

FLOW_QUARANTINE_REPORT_SQL = _FLOW + """
SELECT reason, count(*)::BIGINT AS lines, count(DISTINCT file_name)::BIGINT AS files FROM (
  SELECT file_name, CASE WHEN regexp_replace(line, '^\\x{FEFF}', '') = '' THEN 'blank'
                         WHEN len(f) < 11 THEN 'too_few_fields' ELSE 'bad_measure' END AS reason
  FROM v WHERE NOT legal) GROUP BY 1"""

FLOW_RECORD_INGEST_SQL = _FLOW + """
SELECT file_name, byte_offset, ms AS epoch_ms, phone, f[3] AS access_point, f[4] AS ip, f[5] AS host,
       f[6] AS category, up_packets, down_packets, up_bytes, down_bytes,
       CASE WHEN regexp_matches(trim(f[11], ' '), '^-?[0-9]+$') THEN TRY_CAST(trim(f[11], ' ') AS INTEGER) END AS status
FROM r"""

FLOW_WIDTH_FILTER_SQL = _FLOW + "SELECT file_name, byte_offset, line FROM v WHERE len(f) >= 11"

PHONE_DAILY_TRAFFIC_SQL = _FLOW + """
SELECT phone, make_timestamp(ms * 1000)::DATE AS day, count(*)::BIGINT AS lines,
       sum(up_packets)::BIGINT AS up_packets, sum(down_packets)::BIGINT AS down_packets,
       sum(up_bytes)::BIGINT AS up_bytes, sum(down_bytes)::BIGINT AS down_bytes
FROM r WHERE ms IS NOT NULL GROUP BY 1, 2"""

PREFIX_BUCKET_TOTALS_SQL = _FLOW + """
SELECT bucket::INTEGER AS bucket, count(*)::BIGINT AS phones, sum(up_packets)::BIGINT AS up_packets,
       sum(down_packets)::BIGINT AS down_packets, sum(up_bytes)::BIGINT AS up_bytes,
       sum(down_bytes)::BIGINT AS down_bytes FROM b GROUP BY 1"""

TRAFFIC_TOTALS_BY_HOST_SQL = _FLOW + """
SELECT f[5] AS host, count(*)::BIGINT AS lines, count(DISTINCT phone)::BIGINT AS phones,
       sum(up_bytes)::BIGINT AS up_bytes, sum(down_bytes)::BIGINT AS down_bytes FROM r GROUP BY 1"""

TRAFFIC_BY_HOUR_SQL = _FLOW + """
SELECT date_trunc('hour', make_timestamp(ms * 1000)) AS hour_start, count(*)::BIGINT AS lines,
       count(DISTINCT phone)::BIGINT AS phones, sum(up_bytes)::BIGINT AS up_bytes,
       sum(down_bytes)::BIGINT AS down_bytes
FROM r WHERE ms IS NOT NULL GROUP BY 1"""

PHONE_ALLOWANCE_REACHED_SQL = _FLOW + """
, used AS (SELECT phone, date_trunc('month', make_timestamp(ms * 1000))::DATE AS month, make_timestamp(ms * 1000) AS reached_at,
                  sum(up_bytes + down_bytes) AS bytes FROM r WHERE ms IS NOT NULL GROUP BY 1, 2, 3),
so_far AS (SELECT *, (sum(bytes) OVER (PARTITION BY phone, month ORDER BY reached_at))::BIGINT AS used_bytes FROM used)
SELECT phone, month, min(reached_at) AS reached_at, arg_min(used_bytes, reached_at) AS used_bytes
FROM so_far WHERE used_bytes >= 100000 GROUP BY 1, 2"""

TRAFFIC_DAILY_TOP_HOSTS_SQL = _FLOW + """
, day_hosts AS (SELECT make_timestamp(ms * 1000)::DATE AS day, f[5] AS host, sum(up_bytes)::BIGINT AS up_bytes, sum(down_bytes)::BIGINT AS down_bytes
        FROM r WHERE ms IS NOT NULL AND f[5] <> '' GROUP BY 1, 2),
day_totals AS (SELECT *, up_bytes + down_bytes AS total_bytes FROM day_hosts)
SELECT day, host, rank, up_bytes, down_bytes, total_bytes FROM (
  SELECT *, (dense_rank() OVER (PARTITION BY day ORDER BY total_bytes DESC))::INTEGER AS rank FROM day_totals) WHERE rank <= 10"""


# --- usage profiles ------------------------------------------------------------------------

def usage_clusters(lines: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Group phones into ``k`` usage profiles by k-means on their traffic totals.

    Features are ``log1p`` of the four totals (negative totals count as 0), standardised, so
    that heavy and light users separate by mix rather than by one huge byte count. k-means
    runs as Spark ML's distributed k-means|| on the per-phone rows. Returns the totals with
    ``cluster`` (0 to k-1) and the cluster's mean up and down bytes.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    checkpoint_root(lines.sparkSession)
    totals = phone_totals(lines)
    # one row per phone, reused by every pass of the scaler and of k-means
    feats = totals.select("phone", *MEASURES,
                          *[F.log1p(F.greatest(F.col(m), F.lit(0)).cast("double")).alias(f"_{m}") for m in MEASURES]
                          ).checkpoint(eager=True)
    vec = VectorAssembler(inputCols=[f"_{m}" for m in MEASURES], outputCol="_raw").transform(feats)
    scaled = StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True).fit(vec).transform(vec)
    model = KMeans(k=k, seed=seed, featuresCol="_x", predictionCol="cluster").fit(scaled)
    out = model.transform(scaled).select("phone", *MEASURES, F.col("cluster").cast("int"))
    means = out.groupBy("cluster").agg(F.avg("up_bytes").alias("cluster_up_bytes"),
                                       F.avg("down_bytes").alias("cluster_down_bytes"))
    # one row per cluster, k rows
    return out.join(F.broadcast(means), "cluster").select("phone", *MEASURES, "cluster",
                                                          "cluster_up_bytes", "cluster_down_bytes")


def phone_usage_clusters(spark: SparkSession, root: str) -> DataFrame:
    return usage_clusters(flow_lines(spark, root))

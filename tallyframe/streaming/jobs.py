"""Streaming jobs. Each ``start_*`` function returns a started ``StreamingQuery``; with
``available_now=True`` it processes everything that has landed and stops, which is how a
scheduled run catches up, and a later start on the same checkpoint resumes from there."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyframe.functions.text import hour_prefix, is_not_blank, space_tokens
from tallyframe.functions.times import as_instant, as_wall_clock, micros_between
from tallyframe.plans import traffic
from tallyframe.plans.weblog import LOG_COLUMNS, search_sessions
from tallyframe.session import checkpoint_root
from tallyframe.sources.lines import scan_columns, with_offsets
from tallyframe.sources.snapshots import SnapshotTable
from tallyframe.streaming.sinks import batch_tag, epoch_folders, keyed_upsert, stored_rows

LOG_SCHEMA = ("log_time string, user_id string, query string, rank_click string, url string, "
              "event_ts timestamp_ntz, received_at timestamp_ntz")
HOURLY_VIEWS_SCHEMA = "hour string, pv bigint"
TERM_COUNTS_SCHEMA = "query string, n bigint"
TOTALS_SCHEMA = "phone string, up_packets bigint, down_packets bigint, up_bytes bigint, down_bytes bigint"
WORD_COUNTS_SCHEMA = "word string, n bigint"
SESSION_SCHEMA = ("user_id string, session_start timestamp_ntz, session_end timestamp_ntz, "
                  "lines bigint, queries bigint")
RECORD_SCHEMA = ("file_name string, byte_offset bigint, epoch_ms bigint, phone string, access_point string, "
                 "ip string, host string, category string, up_packets bigint, down_packets bigint, "
                 "up_bytes bigint, down_bytes bigint, status int")
QUARANTINE_SCHEMA = "file_name string, byte_offset bigint, line string, reason string"


#: Spark forgets, and ignores, files this much older than the newest one; its default is a week.
FILE_AGE = "36500d"


def log_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Search-log rows from parquet files landing in ``folder``. Each micro-batch takes every
    file that has landed, or at most ``files_per_batch`` of them."""
    r = spark.readStream.schema(LOG_SCHEMA).option("maxFileAge", FILE_AGE)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(folder)


def line_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Lines of text files landing in ``folder``; a file name is read once, however old the file is."""
    r = spark.readStream.option("lineSep", "\n").option("maxFileAge", FILE_AGE)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.text(folder)


def _start(df: DataFrame, checkpoint: str, available_now: bool, mode: str, batch_fn=None,
           sink: str | None = None, name: str | None = None) -> StreamingQuery:
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    if batch_fn is not None:
        return w.foreachBatch(batch_fn).start()
    return w.format("parquet").start(sink)


def start_hourly_page_views(spark, source, sink, checkpoint, available_now=True) -> StreamingQuery:
    """Running page views per hour prefix of log_time, upserted by hour after every batch."""
    rows = log_stream(spark, source).withColumn("hour", hour_prefix("log_time"))
    views = rows.where(F.col("hour").isNotNull() & is_not_blank("url"))
    counts = views.groupBy("hour").agg(F.count(F.lit(1)).alias("pv"))
    return _start(counts, checkpoint, available_now, "update", keyed_upsert(sink, ["hour"], HOURLY_VIEWS_SCHEMA))


def start_term_counts(spark, source, sink, checkpoint, available_now=True) -> StreamingQuery:
    """Running counts per exact query string, upserted by query."""
    counts = (log_stream(spark, source).where(F.col("query").isNotNull())
              .groupBy("query").agg(F.count(F.lit(1)).alias("n")))
    return _start(counts, checkpoint, available_now, "update", keyed_upsert(sink, ["query"], TERM_COUNTS_SCHEMA))


def start_search_dedup(spark, source, sink, checkpoint, available_now=True,
                       delay: str = "1 hour") -> StreamingQuery:
    """Append each distinct log row once.

    Copies of a line are equal in every column, so they share ``received_at``; the stream
    arrives in ``received_at`` order, so once the watermark on it has passed a row no copy of
    it can follow and its state is dropped. Memory is bounded by the rows of the last
    ``delay`` of arrivals.
    """
    rows = log_stream(spark, source).withColumn("_arrived", as_instant("received_at"))
    distinct = rows.withWatermark("_arrived", delay).dropDuplicates([*LOG_COLUMNS, "_arrived"])
    return _start(distinct.select(*LOG_COLUMNS), checkpoint, available_now, "append", sink=sink)


def start_windowed_counts(spark, source, sink, checkpoint, available_now=True,
                          window: str = "10 minutes", delay: str = "10 minutes") -> StreamingQuery:
    """Search counts per event-time window, each written once, after the watermark on
    ``event_ts`` has passed its end; rows later than the watermark are dropped."""
    rows = log_stream(spark, source).withColumn("_event", as_instant("event_ts"))
    counts = (rows.withWatermark("_event", delay).groupBy(F.window("_event", window).alias("w"))
              .agg(F.count(F.lit(1)).alias("lines")))
    out = counts.select(as_wall_clock("w.start").alias("window_start"),
                        as_wall_clock("w.end").alias("window_end"), "lines")
    return _start(out, checkpoint, available_now, "append", sink=sink)


def start_traffic_totals(spark, source, sink, checkpoint, available_now=True) -> StreamingQuery:
    """Per-phone totals of traffic files as they land, upserted by phone. Legal and illegal
    line counts of every batch are reported as the observed metric ``flow_quality``."""
    lines = line_stream(spark, source).select(F.col("value").alias("line"))
    checked = traffic.with_fields(lines).observe(
        "flow_quality", F.count_if("legal").alias("legal"), F.count_if(~F.col("legal")).alias("illegal"))
    parsed = checked.where("legal").select(
        F.get(F.col("_f"), 1).alias("phone"),
        *[traffic.to_integer(F.get(F.col("_f"), 6 + i)).alias(m) for i, m in enumerate(traffic.MEASURES)])
    totals = parsed.groupBy("phone").agg(*[F.sum(m).cast("bigint").alias(m) for m in traffic.MEASURES])
    return _start(totals, checkpoint, available_now, "update", keyed_upsert(sink, ["phone"], TOTALS_SCHEMA))


def start_word_count(spark, source, sink, checkpoint, available_now=True) -> StreamingQuery:
    """Running counts of U+0020-separated words of text files as they land."""
    words = line_stream(spark, source).select(F.explode(space_tokens("value")).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return _start(counts, checkpoint, available_now, "update", keyed_upsert(sink, ["word"], WORD_COUNTS_SCHEMA))


def start_flow_ingest(spark, source, sink, checkpoint, available_now=True) -> StreamingQuery:
    """Typed traffic records and quarantined lines of files as they land.

    The file source hands whole files to a micro-batch, so byte offsets are rebuilt inside
    each batch; every batch writes a folder of its own below ``records`` and ``quarantine``.
    """
    raw = scan_columns(line_stream(spark, source))

    def outputs(lines: DataFrame) -> dict[str, DataFrame]:
        return {"records": traffic.typed_records(lines), "quarantine": traffic.quarantine(lines)}

    return _start(raw, checkpoint, available_now, "append", epoch_folders(sink, outputs, with_offsets))


def start_user_sessions(spark, source, store, checkpoint, available_now=True,
                        gap_minutes: int = 30) -> StreamingQuery:
    """Search sessions per user, kept current while rows arrive; late rows are never dropped.

    Every batch stores its new distinct rows by day under ``<store>/rows/epoch=<stream and batch>``, finds
    the sessions among these alone and joins them to the stored ones of the same users. Earlier rows are
    read for the days of the batch, to leave out copies, and for the days of sessions that grew,
    to count their distinct queries again. Sessions are kept in ``<store>/sessions``, split by
    user; a replayed batch changes nothing.
    """
    rows_path = f"{store.rstrip('/')}/rows"

    def apply(batch: DataFrame, epoch_id: int) -> None:
        s = batch.sparkSession
        table = SnapshotTable(s, f"{store.rstrip('/')}/sessions", SESSION_SCHEMA)
        tag = batch_tag(batch, epoch_id)
        if table.has_merged(tag):
            return
        new = batch.select(*LOG_COLUMNS).distinct().withColumn("day", F.to_date("event_ts")).persist()
        try:
            days = [r.day for r in new.select("day").distinct().collect()]
            stored = stored_rows(s, rows_path)
            # rows that other batches stored; EXCEPT compares NULLs as equal
            fresh = new if stored is None else new.subtract(
                stored.where((F.col("epoch") != tag) & F.col("day").isin(days)).select(*LOG_COLUMNS, "day"))
            fresh.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(f"{rows_path}/epoch={tag}")
        finally:
            new.unpersist()
        history = stored_rows(s, rows_path)
        if history is not None:
            found = search_sessions(history.where((F.col("epoch") == tag) & F.col("day").isin(days)).select(*LOG_COLUMNS), gap_minutes)
            table.merge(found, tag, lambda both: join_sessions(both, history, gap_minutes))

    return _start(log_stream(spark, source), checkpoint, available_now, "append", apply)


def join_sessions(both: DataFrame, history: DataFrame, gap_minutes: int) -> DataFrame:
    """Join sessions of a user that lie no further apart than the gap.

    ``both`` holds stored and new sessions of disjoint rows, ``history`` all rows by ``day``. The window runs over
    sessions, whose number is bounded by the time span, however many rows a user has.
    """
    checkpoint_root(both.sparkSession)
    in_order = Window.partitionBy("part", "user_id").orderBy("session_start", "session_end")
    reached = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = reached.isNull() | (micros_between(reached, "session_start") > gap_minutes * 60_000_000)
    placed = both.withColumn("_apart", apart.cast("int")).withColumn("_session", F.sum("_apart").over(in_order))
    joined = placed.groupBy("part", "user_id", "_session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("lines").alias("lines"), F.max("queries").alias("queries"), F.count("*").alias("_pieces")).checkpoint()
    days = F.explode(F.sequence(F.to_date("session_start"), F.to_date("session_end"))).alias("day")
    grown = joined.where("_pieces > 1").select("user_id", "_session", "session_start", "session_end", days)
    read = history.where(F.col("day").isin([r.day for r in grown.select("day").distinct().collect()]))
    counted = (read.select("user_id", "day", "event_ts", "query").join(grown, ["user_id", "day"])
               .where(F.col("event_ts").between(F.col("session_start"), F.col("session_end")))
               .groupBy("user_id", "_session").agg(F.count_distinct("query").alias("_counted")))
    return joined.join(counted, ["user_id", "_session"], "left").withColumn("queries", F.coalesce("_counted", "queries")).repartition("part")

"""Streaming jobs: tables read as file streams, run to completion, output read back.

Each job reads its input folder as a Structured Streaming source with an
explicit schema, writes through a checkpointed sink, and returns the
committed output as a batch DataFrame. ``availableNow`` makes a run process
everything present and stop. Output, checkpoint and state live under
``root``, by default a fresh folder in the shared work area; calling a job
again with the same ``root`` resumes where its last run committed, with no
row lost or repeated. The jobs over message-log records also take a stream of
``records``, for instance a subscription made by
:func:`gaugeflow.sources.message_log.read_topics`; ``folder`` is then not read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.functions.integers import parse_int
from gaugeflow.functions.lines import parse_lines
from gaugeflow.operators.combine import co_map, spread_join
from gaugeflow.operators.running import tokens_in_order
from gaugeflow.operators.windows import utc_text
from gaugeflow.plans import feed as feed_plans
from gaugeflow.plans import topics as topic_plans
from gaugeflow.plans.devices import JOIN_COLUMNS
from gaugeflow.plans.feed import LINE_CHECKS_SQL
from gaugeflow.plans.readings import (COUNT_WINDOW_REDUCE_SQL, ERROR_LEVEL, RUNNING_REDUCE_SQL,
                                      count_window_sql, firings_sql, lateness_cte,
                                      on_time_counts_sql)
from gaugeflow.plans.text import RUNNING_WORD_COUNT_IN_LINE_ORDER_SQL, WORD_COUNT_SQL
from gaugeflow.session import work_root
from gaugeflow.sinks.rolling_text import FORMAT as ROLLING_TEXT
from gaugeflow.sinks.rolling_text import read_rolled_lines
from gaugeflow.sinks.rolling_text import register as register_rolling_text
from gaugeflow.sinks.search_index import FileBulkSender
from gaugeflow.sources.message_log import SeenOffsets, value_strings
from gaugeflow.sources.tables import read_table_stream
from gaugeflow.sources.text_files import number_lines, stream_text_lines
from gaugeflow.streaming.lateness_stream import EventTimeWindowJob
from gaugeflow.streaming.record_stream import RecordLevelJob
from gaugeflow.streaming.running_stream import CountWindowJob, RunningCountJob, RunningFoldJob
from gaugeflow.streaming.runner import BatchVersions, append_parquet, for_each_batch, run

# Window size, disorder bound and allowed lateness of the event-time jobs, in seconds.
WINDOW_SECONDS = 10
DISORDER_SECONDS = 3
LATENESS_SECONDS = 2
CUSTOM_WATERMARK_DELAY_SECONDS = 5
NATIVE_WATERMARK_DELAY = "3 seconds"
IDLE_SECONDS = 3
CHECKPOINT_INTERVAL = "2 seconds"
# Parts that the stream join deals one device's calibrations out to.
JOIN_PARTS = 8


def _sink(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/out")


def _ordered_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` as a stream for jobs that depend on the order of its rows."""
    return read_table_stream(spark, folder, name, max_files_per_trigger=None)


def _parsed_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The sensor line feed as a stream of valid ``seq, received_at, sensor_id, ts, vc``."""
    return parse_lines(_ordered_stream(spark, folder, "sensor_lines"),
                       keep=("seq", "received_at"))


def _log_records(spark: SparkSession, folder: str, records: DataFrame | None) -> DataFrame:
    """The stream ``records``, such as ``read_topics`` gives, or else the landed records."""
    return _ordered_stream(spark, folder, "feed_records") if records is None else records


def _tokens(lines: DataFrame, keep: list[str]) -> DataFrame:
    return tokens_in_order(lines, keep=tuple(keep))


# ----------------------------------------------------- keyed running state

def running_reduce_stream(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Per-sensor running fold over the readings stream, one row per reading."""
    root = root or work_root(spark, "running_reduce_stream")
    job = RunningFoldJob(spark, f"{root}/job")
    for_each_batch(_ordered_stream(spark, folder, "readings"), job.process,
                   f"{root}/checkpoint")
    return job.output().select("seq", "sensor_id", "ts", "vc_sum")


def _count_windows(spark: SparkSession, stream: DataFrame, name: str,
                   root: str | None = None) -> DataFrame:
    root = root or work_root(spark, name)
    job = CountWindowJob(spark, f"{root}/job")
    for_each_batch(stream, job.process, f"{root}/checkpoint")
    return job.output().select("sensor_id", "window_no", "ts", "vc_sum")


def count_window_reduce_stream(spark: SparkSession, folder: str,
                               root: str | None = None) -> DataFrame:
    """Count windows of 5 readings per sensor over the readings stream."""
    return _count_windows(spark, _ordered_stream(spark, folder, "readings"),
                          "count_window_reduce_stream", root)


def feed_count_window_reduce(spark: SparkSession, folder: str,
                             root: str | None = None) -> DataFrame:
    """Parsed line feed: every 5 readings of a sensor give its last time and level sum."""
    return _count_windows(spark, _parsed_feed(spark, folder), "feed_count_window_reduce",
                          root)


def feed_count_window_aggregate(spark: SparkSession, folder: str,
                                root: str | None = None) -> DataFrame:
    """Parsed line feed: every 5 readings of a sensor give the level sum as text."""
    windows = _count_windows(spark, _parsed_feed(spark, folder), "feed_count_window_aggregate",
                             root)
    return windows.select("sensor_id", "window_no",
                          F.col("vc_sum").cast("string").alias("vc_sum_text"))


def feed_word_count(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Running per-word count for every token of the line stream, in line order."""
    root = root or work_root(spark, "feed_word_count")
    job = RunningCountJob(spark, f"{root}/job", "word", ["line_id", "pos"], ["line_id", "pos"], expand=_tokens)
    for_each_batch(_ordered_stream(spark, folder, "text_lines"), job.process, f"{root}/checkpoint")
    return job.output().select("line_id", "pos", "word", "n")


def record_level_alerts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """An alert for every reading above all earlier levels of its sensor."""
    root = root or work_root(spark, "record_level_alerts")
    job = RecordLevelJob(spark, f"{root}/job")
    levels = _ordered_stream(spark, folder, "readings").where(F.col("vc") != ERROR_LEVEL)
    for_each_batch(levels, job.process, f"{root}/checkpoint")
    return job.alerts()


RECORD_LEVEL_ALERTS_SQL = """
WITH l AS (SELECT * FROM readings WHERE vc <> -1),
p AS (SELECT *, max(vc) OVER before AS previous_vc,
             (max(struct_pack(vc := vc, earliest := -seq, since := ts)) OVER before).since AS previous_ts
      FROM l WINDOW before AS (PARTITION BY sensor_id ORDER BY seq
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT seq, sensor_id, ts, vc, previous_vc, previous_ts FROM p WHERE vc > previous_vc
"""


# ------------------------------------------------- exact event-time windows

def _run_window_job(spark: SparkSession, stream: DataFrame, name: str, disorder: int,
                    lateness: int, finish: bool, columns: list[str],
                    root: str | None = None) -> EventTimeWindowJob:
    root = root or work_root(spark, name)
    job = EventTimeWindowJob(spark, f"{root}/job", WINDOW_SECONDS, disorder, lateness,
                             columns=columns)
    for_each_batch(stream, job.process, f"{root}/checkpoint")
    if finish:
        job.finish()
    return job


def window_firings_stream(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Exact firings over the readings stream; the dropped rows go to a late-row table."""
    stream = _ordered_stream(spark, folder, "readings")
    job = _run_window_job(spark, stream, "window_firings_stream", DISORDER_SECONDS,
                          LATENESS_SECONDS, False,
                          ["seq", "sensor_id", "ts", "vc", "arrived_at", "feed"], root)
    return job.firings()


def _feed_job(spark: SparkSession, folder: str, name: str, disorder: int,
              lateness: int, root: str | None = None) -> EventTimeWindowJob:
    stream = _parsed_feed(spark, folder).select("seq", "sensor_id", "ts", "vc")
    return _run_window_job(spark, stream, name, disorder, lateness, True,
                           ["seq", "sensor_id", "ts", "vc"], root)


def feed_out_of_order_window_report(spark: SparkSession, folder: str,
                                    root: str | None = None) -> DataFrame:
    """Every firing of 10 s windows with 3 s disorder and 2 s lateness over the line feed."""
    job = _feed_job(spark, folder, "feed_out_of_order_window_report", DISORDER_SECONDS,
                    LATENESS_SECONDS, root)
    return job.firings()


def feed_closed_window_rows(spark: SparkSession, folder: str,
                            root: str | None = None) -> DataFrame:
    """The late-row output of the out-of-order feed job."""
    job = _feed_job(spark, folder, "feed_closed_window_rows", DISORDER_SECONDS,
                    LATENESS_SECONDS, root)
    return job.late_rows().select("seq", "sensor_id", "ts", "vc")


def _first_firings(job: EventTimeWindowJob) -> DataFrame:
    return (job.firings().where(F.col("firing") == 1)
            .select("sensor_id", "window_start", "window_end", "n"))


def feed_monotonic_window_report(spark: SparkSession, folder: str,
                                 root: str | None = None) -> DataFrame:
    """Window counts assuming in-order time; rows behind the watermark vanish."""
    return _first_firings(_feed_job(spark, folder, "feed_monotonic_window_report", 0, 0,
                                    root))


def feed_custom_watermark_window_report(spark: SparkSession, folder: str,
                                        root: str | None = None) -> DataFrame:
    """Window counts under a per-row watermark 5 s behind the largest time seen."""
    return _first_firings(_feed_job(spark, folder, "feed_custom_watermark_window_report",
                                    CUSTOM_WATERMARK_DELAY_SECONDS, 0, root))


def topic_event_time_windows(spark: SparkSession, folder: str, root: str | None = None,
                             records: DataFrame | None = None) -> DataFrame:
    """Final per-sensor window counts from message-log records after lateness handling."""
    root = root or work_root(spark, "topic_event_time_windows")
    seen = SeenOffsets(spark, f"{root}/seen")
    job = EventTimeWindowJob(spark, f"{root}/job", WINDOW_SECONDS, DISORDER_SECONDS,
                             LATENESS_SECONDS,
                             order=["record_time", "topic", "partition", "offset"],
                             columns=["topic", "partition", "offset", "record_time",
                                      "sensor_id", "ts", "vc"])

    def process(batch: DataFrame, batch_id: int) -> None:
        fresh = seen.fresh(batch, batch_id)
        accepted = topic_plans.accepted_readings(topic_plans.with_decoded_reading(fresh))
        job.process(accepted, batch_id)

    for_each_batch(_log_records(spark, folder, records), process,
                   f"{root}/checkpoint")
    job.finish()
    return (job.firings().groupBy("sensor_id", "window_start", "window_end")
            .agg(F.max("n").alias("n")))


def native_watermark_window_counts(spark: SparkSession, folder: str,
                                   root: str | None = None) -> DataFrame:
    """Cheap streaming window counts with Spark's watermark (3 s delay), appended when closed.

    The watermark moves between micro-batches, so counts can include rows
    the per-row rule would drop; each window is appended once.
    """
    root = root or work_root(spark, "native_watermark_window_counts")
    stream = read_table_stream(spark, folder, "readings")
    counts = _native_window_counts(stream, NATIVE_WATERMARK_DELAY)
    append_parquet(counts, f"{root}/out", f"{root}/checkpoint")
    return _sink(spark, root)


def _native_window_counts(stream: DataFrame, delay: str) -> DataFrame:
    timed = stream.select("sensor_id", F.timestamp_seconds("ts").alias("event_time"))
    return (timed.withWatermark("event_time", delay)
            .groupBy("sensor_id", F.window("event_time", f"{WINDOW_SECONDS} seconds").alias("w"))
            .agg(F.count(F.lit(1)).alias("n"))
            .select("sensor_id", F.unix_seconds(F.col("w.start")).alias("window_start"),
                    F.unix_seconds(F.col("w.end")).alias("window_end"), "n"))


def multi_feed_idle_windows(spark: SparkSession, folder: str,
                            root: str | None = None) -> DataFrame:
    """Window counts over several gateway feeds, each with its own progress in event time.

    A window closes once every active gateway is past its end by the allowed
    disorder. A gateway not heard from for ``IDLE_SECONDS`` before the newest
    arrival is idle and holds no window back; a slow one that still sends loses
    nothing. Readings of closed windows are dropped, and windows still open at
    the end of the input are left out.
    """
    root = root or work_root(spark, "multi_feed_idle_windows")
    gateways = BatchVersions(spark, f"{root}/gateways", "feed string, newest long, heard long")
    closed = BatchVersions(spark, f"{root}/closed", "until long")

    def process(batch: DataFrame, batch_id: int) -> None:
        heard = batch.select("feed", F.col("ts").alias("newest"),
                             F.unix_micros("arrived_at").alias("heard"))
        gateways.write(heard.unionByName(gateways.read(batch_id - 1)).groupBy("feed").agg(
            F.max("newest").alias("newest"), F.max("heard").alias("heard")), batch_id)
        start = F.floor(F.col("ts") / WINDOW_SECONDS) * WINDOW_SECONDS
        before = closed.read(batch_id - 1).agg(F.max("until")).first()[0]
        counts = (batch.groupBy("sensor_id", start.alias("window_start"))
                  .agg(F.count(F.lit(1)).alias("n")))
        if before is not None:
            counts = counts.where(F.col("window_start") + WINDOW_SECONDS > before)
        counts.write.mode("overwrite").parquet(f"{root}/partials/batch={batch_id}")

        known = gateways.read(batch_id)
        now = known.agg(F.max("heard")).first()[0]
        slowest = (known.where(F.col("heard") >= F.lit(now) - IDLE_SECONDS * 1_000_000)
                   .agg(F.min("newest") - DISORDER_SECONDS).first()[0])
        reached = [t for t in (before, slowest) if t is not None]
        closed.write(spark.createDataFrame([(max(reached, default=None),)], closed.schema), batch_id)

    for_each_batch(read_table_stream(spark, folder, "readings"), process, f"{root}/checkpoint")
    until = closed.read(closed.latest_id()).agg(F.max("until")).first()[0]
    end = F.col("window_start") + WINDOW_SECONDS
    return (spark.read.parquet(f"{root}/partials").groupBy("sensor_id", "window_start")
            .agg(F.sum("n").alias("n")).where(end <= F.lit(until))
            .select("sensor_id", "window_start", end.alias("window_end"), "n"))


# ------------------------------------------------- processing-time windows

def _clock_window_counts(spark: SparkSession, stream: DataFrame, clock, name: str,
                         root: str | None = None) -> DataFrame:
    """Per-sensor counts per 10 s of ``clock``, summed over the micro-batches' partials."""
    root = root or work_root(spark, name)
    stamped = stream.withColumn("_clock", clock)

    def process(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy("sensor_id", F.window("_clock", f"{WINDOW_SECONDS} seconds").alias("w"))
         .agg(F.count(F.lit(1)).alias("n"))
         .select("sensor_id", F.col("w.start").alias("window_start"),
                 F.col("w.end").alias("window_end"), "n")
         .write.mode("overwrite").parquet(f"{root}/partials/batch={batch_id}"))

    for_each_batch(stamped, process, f"{root}/checkpoint")
    return (spark.read.parquet(f"{root}/partials")
            .groupBy("sensor_id", "window_start", "window_end").agg(F.sum("n").alias("n")))


def feed_processing_time_window_report(spark: SparkSession, folder: str,
                                       clock: str = "received_at",
                                       root: str | None = None) -> DataFrame:
    """Per-sensor counts per 10 s of arrival time over the parsed line feed."""
    return _clock_window_counts(spark, _parsed_feed(spark, folder), F.col(clock),
                                "feed_processing_time_window_report", root)


def processing_time_window_stream(spark: SparkSession, folder: str,
                                  root: str | None = None) -> DataFrame:
    """Per-sensor counts per 10 s of the wall clock while the line feed streams in."""
    return _clock_window_counts(spark, _parsed_feed(spark, folder), F.current_timestamp(),
                                "processing_time_window_stream", root)


# ------------------------------------------------------------ ingest, sinks

def sensor_line_ingest_stream(spark: SparkSession, folder: str,
                              root: str | None = None) -> DataFrame:
    """Landed sensor lines ingested into a typed table and a quarantine, once each."""
    root = root or work_root(spark, "sensor_line_ingest_stream")

    def process(batch: DataFrame, batch_id: int) -> None:
        valid, rejects = feed_plans.ingest_lines(batch)
        valid.write.mode("overwrite").parquet(f"{root}/readings/batch={batch_id}")
        rejects.write.mode("overwrite").parquet(f"{root}/quarantine/batch={batch_id}")

    for_each_batch(read_table_stream(spark, folder, "sensor_lines"), process,
                   f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/readings").drop("batch")


def topic_reading_ingest(spark: SparkSession, folder: str, root: str | None = None,
                         records: DataFrame | None = None) -> DataFrame:
    """Both topics decoded and parsed into typed readings once per record.

    Rejected records (null, invalid UTF-8 or a malformed line) go to a
    quarantine table with their reason.
    """
    root = root or work_root(spark, "topic_reading_ingest")
    seen = SeenOffsets(spark, f"{root}/seen")

    def process(batch: DataFrame, batch_id: int) -> None:
        decoded = topic_plans.with_decoded_reading(seen.fresh(batch, batch_id))
        decoded.write.mode("overwrite").parquet(f"{root}/decoded/batch={batch_id}")
        stored = spark.read.parquet(f"{root}/decoded/batch={batch_id}")
        topic_plans.accepted_readings(stored).write.mode("overwrite").parquet(
            f"{root}/readings/batch={batch_id}")
        topic_plans.rejected_records(stored).write.mode("overwrite").parquet(
            f"{root}/quarantine/batch={batch_id}")

    for_each_batch(_log_records(spark, folder, records), process,
                   f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/readings").drop("batch")


def topic_value_stream(spark: SparkSession, folder: str,
                       topic: str = topic_plans.MAIN_TOPIC, root: str | None = None,
                       records: DataFrame | None = None) -> DataFrame:
    """Values of one topic as strings, once per record, in arrival order."""
    root = root or work_root(spark, "topic_value_stream")
    seen = SeenOffsets(spark, f"{root}/seen")
    records = _log_records(spark, folder, records).where(F.col("topic") == topic)

    def process(batch: DataFrame, batch_id: int) -> None:
        value_strings(seen.fresh(batch, batch_id)).write.mode("overwrite").parquet(
            f"{root}/out/batch={batch_id}")

    for_each_batch(records, process, f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/out").select("partition", "offset", "value")


def hourly_bucketed_file_sink(spark: SparkSession, folder: str,
                              root: str | None = None) -> DataFrame:
    """Raw feed lines written as text, one folder per arrival hour, exactly once.

    Part files roll after 1 MiB or 1 minute and are named
    ``part-<batch>-<task>-<n>.log``; they become visible when their
    micro-batch commits.
    """
    root = root or work_root(spark, "hourly_bucketed_file_sink")
    lines = read_table_stream(spark, folder, "sensor_lines").select(
        F.col("line").alias("value"),
        F.date_format("received_at", "yyyy-MM-dd HH").alias("bucket"))
    hourly_text_archive(lines, f"{root}/out", f"{root}/checkpoint")
    return read_rolled_lines(spark, f"{root}/out")


def hourly_text_archive(lines: DataFrame, out: str, checkpoint: str,
                        available_now: bool = True):
    """Write a stream of ``value, bucket`` rows as rolled ``.log`` files per bucket.

    Run continuously (``available_now=False``), each micro-batch commits every
    2 seconds, like a checkpoint interval; otherwise the query processes what
    is there and stops.
    """
    register_rolling_text(lines.sparkSession)
    writer = (lines.writeStream.format(ROLLING_TEXT).outputMode("append")
              .option("path", out).option("prefix", "part").option("suffix", ".log"))
    return run(writer, checkpoint, available_now=available_now,
               processing_time=CHECKPOINT_INTERVAL)


def topic_hourly_file_sink(spark: SparkSession, folder: str, root: str | None = None,
                           records: DataFrame | None = None) -> DataFrame:
    """Message-log records archived as text lines in hourly folders of record time."""
    root = root or work_root(spark, "topic_hourly_file_sink")
    register_rolling_text(spark)
    seen = SeenOffsets(spark, f"{root}/seen")

    def process(batch: DataFrame, batch_id: int) -> None:
        fresh = seen.fresh(batch, batch_id).where(F.col("value").isNotNull())
        seconds = F.unix_seconds(F.col("timestamp"))
        (fresh.select(F.make_valid_utf8(F.col("value").cast("string")).alias("value"),
                      utc_text(seconds - F.pmod(seconds, F.lit(3600)), "yyyy-MM-dd HH")
                      .alias("bucket"))
         .write.format(ROLLING_TEXT).mode("append").option("path", f"{root}/out")
         .option("batch_id", str(batch_id)).save())

    for_each_batch(_log_records(spark, folder, records), process,
                   f"{root}/checkpoint")
    return read_rolled_lines(spark, f"{root}/out")


def sensor_index_upsert_stream(spark: SparkSession, folder: str, root: str | None = None,
                               index: str = feed_plans.INDEX_NAME,
                               sender=None) -> DataFrame | None:
    """Streaming index upsert: each micro-batch sends only the latest reading per sensor.

    ``index`` and ``sender`` are as for the batch job.
    """
    root = root or work_root(spark, "sensor_index_upsert_stream")
    files = FileBulkSender(f"{root}/index")

    def process(batch: DataFrame, batch_id: int) -> None:
        feed_plans.index_latest_readings(batch, sender or files, batch_id, index)

    for_each_batch(read_table_stream(spark, folder, "readings"), process,
                   f"{root}/checkpoint")
    return None if sender else feed_plans.index_rows(spark, files.content(spark))


def word_count_totals_stream(spark: SparkSession, folder: str,
                             root: str | None = None) -> DataFrame:
    """A per-word total kept up to date every micro-batch; the latest total per word wins."""
    root = root or work_root(spark, "word_count_totals_stream")
    tokens = tokens_in_order(read_table_stream(spark, folder, "text_lines"), keep=())
    totals = tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"))

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/updates/batch={batch_id}")

    for_each_batch(totals, process, f"{root}/checkpoint", output_mode="update")
    updates = spark.read.parquet(f"{root}/updates")
    return updates.groupBy("word").agg(F.max_by("n", "batch").alias("n"))


# ----------------------------------------------------------- joins, merges

def keyed_join_stream(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Registrations and calibrations joined as two streams; state never expires.

    The calibrations of a busy device are spread over ``JOIN_PARTS`` partitions of the state.
    """
    root = root or work_root(spark, "keyed_join_stream")
    pairs = spread_join(
        read_table_stream(spark, folder, "registrations").select("reg_id", "device_no", "name"),
        read_table_stream(spark, folder, "calibrations").select("cal_id", "device_no", "label", "amount"),
        "device_no", JOIN_COLUMNS, spread_by="cal_id", parts=JOIN_PARTS)
    append_parquet(pairs, f"{root}/out", f"{root}/checkpoint")
    return _sink(spark, root)


def connected_co_map(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """A number feed and a text feed merged, then merged with a live line feed.

    Each output row carries its origin chain: ``outer`` is ``merged`` or
    ``live`` and ``inner`` is ``number``, ``letter`` or null.
    """
    root = root or work_root(spark, "connected_co_map")
    numbers = read_table_stream(spark, folder, "number_lines")
    number_feed = numbers.where(F.col("feed") == "odd-gauge")
    letter_feed = numbers.where(F.col("feed") == "manual")
    live = read_table_stream(spark, folder, "text_lines")

    def as_number(df: DataFrame) -> DataFrame:
        value = parse_int("line")
        return (df.where(value.isNotNull())
                .select(F.col("seq").alias("source_id"), F.lit("number").alias("inner"),
                        value.cast("string").alias("value")))

    def as_letter(df: DataFrame) -> DataFrame:
        return df.select(F.col("seq").alias("source_id"), F.lit("letter").alias("inner"),
                         F.col("line").alias("value"))

    first = co_map(number_feed, letter_feed, as_number, as_letter)
    merged = co_map(
        first, live,
        lambda df: df.select("source_id", F.lit("merged").alias("outer"), "inner", "value"),
        lambda df: df.select(F.col("line_id").alias("source_id"), F.lit("live").alias("outer"),
                             F.lit(None).cast("string").alias("inner"),
                             F.col("line").alias("value")))
    append_parquet(merged, f"{root}/out", f"{root}/checkpoint")
    return _sink(spark, root)


# ------------------------------------------------------------------- SQL
# Plain SQL for what the streaming jobs return, over the tables registered
# under their own names. A stream must end with the same rows as these.

PARSED_FEED_SQL = "(" + LINE_CHECKS_SQL.format(table="sensor_lines") + """
SELECT seq, received_at, parts[1] AS sensor_id, CAST(parts[2] AS BIGINT) AS ts,
       CAST(parts[3] AS INTEGER) AS vc
FROM g WHERE reason IS NULL)"""

RUNNING_REDUCE_STREAM_SQL = RUNNING_REDUCE_SQL
COUNT_WINDOW_REDUCE_STREAM_SQL = COUNT_WINDOW_REDUCE_SQL
FEED_COUNT_WINDOW_REDUCE_SQL = count_window_sql(PARSED_FEED_SQL)
FEED_COUNT_WINDOW_AGGREGATE_SQL = f"""
SELECT sensor_id, window_no, CAST(vc_sum AS VARCHAR) AS vc_sum_text
FROM ({count_window_sql(PARSED_FEED_SQL)})
"""
FEED_WORD_COUNT_SQL = RUNNING_WORD_COUNT_IN_LINE_ORDER_SQL
WINDOW_FIRINGS_STREAM_SQL = firings_sql("readings", 3, 2, end_of_input=False)
FEED_OUT_OF_ORDER_WINDOW_REPORT_SQL = firings_sql(PARSED_FEED_SQL, 3, 2)
FEED_CLOSED_WINDOW_ROWS_SQL = lateness_cte(PARSED_FEED_SQL, 3, 2) + """
SELECT seq, sensor_id, ts, vc FROM c WHERE cls = 'dropped'
"""
FEED_MONOTONIC_WINDOW_REPORT_SQL = on_time_counts_sql(PARSED_FEED_SQL, 0)
FEED_CUSTOM_WATERMARK_WINDOW_REPORT_SQL = on_time_counts_sql(PARSED_FEED_SQL, 5)

_ACCEPTED_RECORDS_SQL = """(
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM feed_records),
t AS (SELECT * FROM (SELECT *, try(decode(value)) AS line FROM d WHERE value IS NOT NULL)
      WHERE line IS NOT NULL),
f AS (SELECT *, string_split(line, ',') AS parts FROM t)
SELECT topic, "partition", "offset", "timestamp" AS record_time, parts[1] AS sensor_id,
       CAST(parts[2] AS BIGINT) AS ts, CAST(parts[3] AS INTEGER) AS vc
FROM f
WHERE len(parts) >= 3
  AND regexp_full_match(parts[2], '[+-]?[0-9]+') AND TRY_CAST(parts[2] AS BIGINT) IS NOT NULL
  AND regexp_full_match(parts[3], '[+-]?[0-9]+') AND TRY_CAST(parts[3] AS INTEGER) IS NOT NULL)"""

TOPIC_EVENT_TIME_WINDOWS_SQL = lateness_cte(
    _ACCEPTED_RECORDS_SQL, 3, 2, order='record_time, topic, "partition", "offset"') + """
SELECT sensor_id, ws AS window_start, ws + 10 AS window_end, count(*) AS n
FROM c WHERE cls <> 'dropped' GROUP BY 1, 2, 3
"""

FEED_PROCESSING_TIME_WINDOW_REPORT_SQL = """
WITH p AS (SELECT sensor_id, CAST(floor(epoch(received_at) / 10) AS BIGINT) * 10 AS w
           FROM """ + PARSED_FEED_SQL + """)
SELECT sensor_id, to_timestamp(w) AS window_start, to_timestamp(w + 10) AS window_end,
       count(*) AS n
FROM p GROUP BY sensor_id, w
"""

SENSOR_LINE_INGEST_STREAM_SQL = feed_plans.SENSOR_LINE_INGEST_SQL
TOPIC_READING_INGEST_SQL = topic_plans.TOPIC_READING_INGEST_SQL

HOURLY_BUCKETED_FILE_SINK_SQL = """
SELECT strftime(received_at, '%Y-%m-%d %H') AS bucket, line FROM sensor_lines
"""

SENSOR_INDEX_UPSERT_STREAM_SQL = """
WITH l AS (SELECT sensor_id AS id, arg_max(ts, seq) AS ts, arg_max_null(vc, seq) AS vc
           FROM readings GROUP BY sensor_id)
SELECT id AS doc_id, ts, vc,
       '{"data":{"id":' || to_json(id) || ',"ts":' || CAST(ts AS VARCHAR)
       || ',"vc":' || coalesce(CAST(vc AS VARCHAR), 'null') || '}}' AS document
FROM l
"""

WORD_COUNT_TOTALS_STREAM_SQL = WORD_COUNT_SQL

KEYED_JOIN_STREAM_SQL = """
SELECT r.reg_id, c.cal_id, r.device_no, r.name, c.label, c.amount
FROM registrations r JOIN calibrations c ON r.device_no = c.device_no
"""

CONNECTED_CO_MAP_SQL = """
SELECT seq AS source_id, 'merged' AS outer, 'number' AS inner,
       CAST(CAST(line AS INTEGER) AS VARCHAR) AS value
FROM number_lines
WHERE feed = 'odd-gauge' AND regexp_full_match(line, '[+-]?[0-9]+')
  AND TRY_CAST(line AS INTEGER) IS NOT NULL
UNION ALL
SELECT seq, 'merged', 'letter', line FROM number_lines WHERE feed = 'manual'
UNION ALL
SELECT line_id, 'live', NULL, line FROM text_lines
"""


# ------------------------------------------------------------ text files

def stream_file_lines(spark: SparkSession, inbox: str, root: str) -> DataFrame:
    """Lines of text files landing under ``inbox`` written unchanged with file and line number.

    Each micro-batch numbers the lines of its files and overwrites its own
    folder ``<root>/lines/batch=<id>``, so a restart neither loses nor repeats
    lines. Returns ``file_name, line_no, line``.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        raw = batch.withColumn("_row", F.monotonically_increasing_id())
        number_lines(raw, inbox).write.mode("overwrite").parquet(
            f"{root}/lines/batch={batch_id}")

    for_each_batch(stream_text_lines(spark, inbox), process, f"{root}/checkpoint-lines")
    return spark.read.parquet(f"{root}/lines").select("file_name", "line_no", "line")


def bounded_file_word_count(spark: SparkSession, inbox: str, root: str) -> DataFrame:
    """For every token of the text files under ``inbox``: its word's running count.

    A finite stream: the files are read until consumed, their numbered lines
    are streamed on to a keyed running count in (file name, line, position)
    order. One row per token: ``file_name, line_no, pos, word, n``.
    """
    stream_file_lines(spark, inbox, root)
    schema = "file_name string, line_no int, line string"
    lines = (spark.readStream.schema(schema).option("recursiveFileLookup", "true")
             .parquet(f"{root}/lines"))
    order = ["file_name", "line_no", "pos"]
    job = RunningCountJob(spark, f"{root}/count", "word", order, order, expand=_tokens)
    for_each_batch(lines, job.process, f"{root}/checkpoint-count")
    return job.output().select("file_name", "line_no", "pos", "word", "n")

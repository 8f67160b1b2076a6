"""Batch jobs over the typed ``readings`` table.

Every job takes the folder holding the tables and returns a DataFrame. Jobs
whose output is a written artefact (a late-row table, a sorted file, text
lines) write it under the shared work folder and return what was written.
Next to a job, a ``*_SQL`` constant states the same result in plain SQL over
tables registered under their own names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.functions import render
from gaugeflow.operators import count_windows as cw
from gaugeflow.operators import layout, lateness, routing, windows
from gaugeflow.operators import running as run_ops
from gaugeflow.operators.combine import keyed_join
from gaugeflow.operators.ordered import running_max
from gaugeflow.session import work_root
from gaugeflow.sources.tables import read_table

READING_COLUMNS = ["seq", "sensor_id", "ts", "vc", "arrived_at", "feed"]

# Window size, disorder bound, allowed lateness and watermark delay, in seconds.
WINDOW_SECONDS = 10
DISORDER_SECONDS = 3
LATENESS_SECONDS = 2
WATERMARK_DELAY_SECONDS = 5

# Sensors that the expansion job emits rows for.
LEVEL_ONLY_SENSOR = "ws-00000017"
LEVEL_AND_TIME_SENSOR = "ws-00000001"


def readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "readings")


# ---------------------------------------------------------------- windows

def event_time_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per sensor per 10-second event-time window (the flagship report)."""
    return windows.event_time_window_counts(readings(spark, folder), "sensor_id", "ts",
                                            WINDOW_SECONDS)


EVENT_TIME_WINDOW_COUNTS_SQL = """
SELECT sensor_id, CAST(floor(ts / 10.0) AS BIGINT) * 10 AS window_start,
       CAST(floor(ts / 10.0) AS BIGINT) * 10 + 10 AS window_end, count(*) AS n
FROM readings GROUP BY 1, 2, 3
"""


def _classified(spark: SparkSession, folder: str, disorder: int, lateness_s: int,
                columns: list[str]) -> DataFrame:
    return lateness.classify_lateness(readings(spark, folder).select(*columns),
                                      WINDOW_SECONDS, disorder, lateness_s)


def lateness_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading labelled on_time, late or dropped (S=10, B=3, L=2)."""
    classified = _classified(spark, folder, DISORDER_SECONDS, LATENESS_SECONDS,
                             ["seq", "sensor_id", "ts"])
    return classified.select("seq", "sensor_id", "ts", "window_start", "class")


_LATENESS_CTE = """
WITH m AS (
  SELECT *, max(ts) OVER (ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb,
         CAST(floor(ts / 10.0) AS BIGINT) * 10 AS ws
  FROM {table}),
c AS (
  SELECT *, CASE WHEN mb IS NULL OR mb - {b} < ws + 10 THEN 'on_time'
                 WHEN mb - {b} < ws + 10 + {l} THEN 'late' ELSE 'dropped' END AS cls
  FROM m)
"""


def lateness_cte(table: str, disorder: int, lateness_s: int, order: str = "seq") -> str:
    """SQL common table expressions ``m`` and ``c`` that classify ``table`` rows."""
    return _LATENESS_CTE.format(table=table, b=disorder, l=lateness_s, order=order)


LATENESS_CLASSES_SQL = lateness_cte("readings", 3, 2) + """
SELECT seq, sensor_id, ts, ws AS window_start, cls AS class FROM c
"""


def window_firings(spark: SparkSession, folder: str) -> DataFrame:
    """Every firing of per-sensor windows, late rows re-firing their window."""
    classified = _classified(spark, folder, DISORDER_SECONDS, LATENESS_SECONDS,
                             ["seq", "sensor_id", "ts"])
    return lateness.window_firings(classified)


def firings_sql(table: str, disorder: int, lateness_s: int, end_of_input: bool = True) -> str:
    """SQL for the firings of the windows of ``table`` under the lateness rule.

    Without ``end_of_input``, a window's first firing is kept only if the
    largest event time, less the disorder, reached its end (windows still open
    when the input stops have not fired yet).
    """
    passed = "" if end_of_input else (
        f"HAVING ws + 10 <= (SELECT max(ts) FROM m) - {disorder}")
    return lateness_cte(table, disorder, lateness_s) + """,
k AS (
  SELECT *, sum(CASE WHEN cls = 'on_time' THEN 1 ELSE 0 END)
              OVER (PARTITION BY sensor_id, ws) AS n_on,
            sum(CASE WHEN cls = 'late' THEN 1 ELSE 0 END)
              OVER (PARTITION BY sensor_id, ws ORDER BY seq
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS late_rank
  FROM c WHERE cls <> 'dropped')
SELECT sensor_id, ws AS window_start, ws + 10 AS window_end, 1 AS firing, count(*) AS n
FROM k WHERE cls = 'on_time' GROUP BY sensor_id, ws """ + passed + """
UNION ALL
SELECT sensor_id, ws, ws + 10,
       CAST(late_rank + CASE WHEN n_on > 0 THEN 1 ELSE 0 END AS INTEGER), n_on + late_rank
FROM k WHERE cls = 'late'
"""


WINDOW_FIRINGS_SQL = firings_sql("readings", 3, 2)


def closed_window_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The late-row output: readings too late even for allowed lateness, unchanged.

    Written as a table of its own, which is returned.
    """
    out = work_root(spark, "closed_window_rows")
    classified = _classified(spark, folder, DISORDER_SECONDS, LATENESS_SECONDS, READING_COLUMNS)
    lateness.dropped_rows(classified, READING_COLUMNS).write.parquet(f"{out}/late_rows")
    return spark.read.parquet(f"{out}/late_rows")


CLOSED_WINDOW_ROWS_SQL = lateness_cte("readings", 3, 2) + """
SELECT seq, sensor_id, ts, vc, arrived_at, feed FROM c WHERE cls = 'dropped'
"""


def bounded_disorder_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Window counts that wait 3 s for out-of-order rows and discard later ones."""
    classified = _classified(spark, folder, DISORDER_SECONDS, 0, ["seq", "sensor_id", "ts"])
    return lateness.on_time_window_counts(classified).select(
        "sensor_id", "window_start", "window_end", "n")


def on_time_counts_sql(table: str, disorder: int) -> str:
    return lateness_cte(table, disorder, 0) + """
SELECT sensor_id, ws AS window_start, ws + 10 AS window_end, count(*) AS n
FROM c WHERE cls = 'on_time' GROUP BY 1, 2, 3
"""


BOUNDED_DISORDER_WINDOW_COUNTS_SQL = on_time_counts_sql("readings", 3)


def per_row_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """The watermark after each reading: largest event time so far minus 5 s, in ms."""
    base = readings(spark, folder).select("seq", "sensor_id", "ts")
    marked = running_max(base, "seq", "ts", "_max_ts", inclusive=True)
    return marked.select("seq", "sensor_id", "ts",
                         (F.col("_max_ts") * 1000 - WATERMARK_DELAY_SECONDS * 1000 - 1)
                         .alias("watermark_ms"))


PER_ROW_WATERMARK_SQL = """
SELECT seq, sensor_id, ts,
       max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) * 1000
         - 5001 AS watermark_ms
FROM readings
"""


# ------------------------------------------------------- row operators

def reading_id_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading mapped to its sensor id, exactly as stored."""
    return readings(spark, folder).select("seq", "sensor_id")


READING_ID_PROJECTION_SQL = "SELECT seq, sensor_id FROM readings"


def level_one_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Readings whose water level equals 1."""
    return routing.keep_level(readings(spark, folder), 1).select(*READING_COLUMNS)


LEVEL_ONE_FILTER_SQL = "SELECT seq, sensor_id, ts, vc, arrived_at, feed FROM readings WHERE vc = 1"


def level_time_expand(spark: SparkSession, folder: str) -> DataFrame:
    """Zero, one or two rows per reading depending on its sensor."""
    return routing.expand_by_sensor(readings(spark, folder), LEVEL_ONLY_SENSOR,
                                    LEVEL_AND_TIME_SENSOR)


LEVEL_TIME_EXPAND_SQL = """
SELECT seq, sensor_id, 0 AS pos, 'vc' AS kind, CAST(vc AS BIGINT) AS value FROM readings
WHERE sensor_id IN ('ws-00000017', 'ws-00000001')
UNION ALL
SELECT seq, sensor_id, 1, 'ts', ts FROM readings WHERE sensor_id = 'ws-00000001'
"""


def labelled_readings(spark: SparkSession, folder: str, label: str = "main") -> DataFrame:
    """Every reading as one labelled text line, also written as UTF-8 text files."""
    rendered = readings(spark, folder).select(
        "seq", render.labelled(label, render.reading_text()).alias("text"))
    out = work_root(spark, "labelled_readings")
    rendered.select("text").write.mode("overwrite").text(out)
    return rendered


LABELLED_READINGS_SQL = """
SELECT seq, 'main> WaterSensor{id=''' || sensor_id || ''', ts=' || CAST(ts AS VARCHAR)
       || ', vc=' || coalesce(CAST(vc AS VARCHAR), 'null') || '}' AS text
FROM readings
"""


# ---------------------------------------------------------------- layout

def keyed_passthrough(spark: SparkSession, folder: str) -> DataFrame:
    """Readings hash-partitioned by sensor id; rows unchanged."""
    return layout.by_key(readings(spark, folder), "sensor_id")


def random_partition(spark: SparkSession, folder: str, partitions: int = 10,
                     seed: int = 17) -> DataFrame:
    """Readings spread over ten partitions by a seeded hash of the row."""
    return layout.seeded_random(readings(spark, folder), partitions, seed, READING_COLUMNS)


def round_robin_partition(spark: SparkSession, folder: str, partitions: int = 10) -> DataFrame:
    """Readings dealt out evenly over ten partitions."""
    return layout.round_robin(readings(spark, folder), partitions)


def compact_partitions(spark: SparkSession, folder: str, partitions: int = 2) -> DataFrame:
    """Readings merged into at most two partitions without a shuffle."""
    return layout.compact(readings(spark, folder), partitions)


def replicate_to_shards(spark: SparkSession, folder: str, shards: int = 10) -> DataFrame:
    """Every reading copied to each of ten partitions."""
    base = readings(spark, folder).select("seq", "sensor_id", "ts", "vc")
    return layout.replicate(base, shards)


REPLICATE_TO_SHARDS_SQL = """
SELECT seq, sensor_id, ts, vc, CAST(s.shard AS INTEGER) AS shard
FROM readings, range(10) AS s(shard)
"""


def gather_result(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per sensor computed in parallel, written as one sorted file."""
    per_sensor = (readings(spark, folder).groupBy("sensor_id")
                  .agg(F.count(F.lit(1)).alias("n"),
                       F.sum(F.col("vc").cast("bigint")).alias("vc_sum")))
    out = work_root(spark, "gather_result")
    layout.gather_sorted(per_sensor, "sensor_id").write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


GATHER_RESULT_SQL = """
SELECT sensor_id, count(*) AS n, CAST(sum(vc) AS BIGINT) AS vc_sum FROM readings GROUP BY 1
"""


# ------------------------------------------------------ running results

def running_reduce(spark: SparkSession, folder: str) -> DataFrame:
    """Per-sensor fold in arrival order: own time and running level sum per row."""
    return run_ops.running_reduce(readings(spark, folder))


RUNNING_REDUCE_SQL = """
SELECT seq, sensor_id, ts,
       CAST(sum(vc) OVER (PARTITION BY sensor_id ORDER BY seq
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS vc_sum
FROM readings
"""


def count_window_reduce(spark: SparkSession, folder: str) -> DataFrame:
    """For every 5 readings of a sensor: last reading's time and the level sum."""
    base = readings(spark, folder).select("seq", "sensor_id", "ts", "vc")
    return cw.count_windows(base, "sensor_id", "seq", 5, cw.reduce_aggregates()).select(
        "sensor_id", "window_no", "ts", "vc_sum")


def count_window_sql(table: str) -> str:
    return f"""
WITH r AS (
  SELECT *, (row_number() OVER (PARTITION BY sensor_id ORDER BY seq) - 1) // 5 AS window_no
  FROM {table})
SELECT sensor_id, CAST(window_no AS BIGINT) AS window_no, arg_max(ts, seq) AS ts,
       CAST(sum(vc) AS BIGINT) AS vc_sum
FROM r GROUP BY 1, 2 HAVING count(*) = 5
"""


COUNT_WINDOW_REDUCE_SQL = count_window_sql("readings")


# ------------------------------------------------------------------ joins

def reading_registration_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading paired with every registration of exactly its sensor id."""
    regs = read_table(spark, folder, "registrations").select("reg_id", "sensor_id", "name", "site")
    reads = readings(spark, folder).select("seq", "sensor_id", "ts", "vc")
    return keyed_join(reads, regs, "sensor_id",
                      ["seq", "reg_id", "sensor_id", "ts", "vc", "name", "site"])


READING_REGISTRATION_JOIN_SQL = """
SELECT r.seq, g.reg_id, r.sensor_id, r.ts, r.vc, g.name, g.site
FROM readings r JOIN registrations g ON r.sensor_id = g.sensor_id
"""


# ---------------------------------------------------------- data quality

# Level reported by a sensor that failed to measure.
ERROR_LEVEL = -1


def reading_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor: readings, null and error levels, re-sends, late and dropped rows.

    A re-send repeats the ``(sensor_id, ts, vc)`` of an earlier reading; late
    and dropped follow the lateness rule with 10 s windows, 3 s disorder and
    2 s allowed lateness. All counts are partial aggregates keyed by sensor
    (re-sends by reading content first), so a hot sensor is pre-aggregated
    in every task before the shuffle.
    """
    base = readings(spark, folder).select("seq", "sensor_id", "ts", "vc")
    levels = base.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("vc").isNull(), 1)).alias("null_vc"),
        F.count(F.when(F.col("vc") == ERROR_LEVEL, 1)).alias("error_vc"))
    resends = (base.groupBy("sensor_id", "ts", "vc").agg(F.count(F.lit(1)).alias("_copies"))
               .groupBy("sensor_id").agg(F.sum(F.col("_copies") - 1).alias("resends")))
    classified = lateness.classify_lateness(base.select("seq", "sensor_id", "ts"),
                                            WINDOW_SECONDS, DISORDER_SECONDS, LATENESS_SECONDS)
    classes = classified.groupBy("sensor_id").agg(
        F.count(F.when(F.col("class") == lateness.LATE, 1)).alias("late"),
        F.count(F.when(F.col("class") == lateness.DROPPED, 1)).alias("dropped"))
    return (levels.join(resends, "sensor_id").join(classes, "sensor_id")
            .select("sensor_id", "n", "null_vc", "error_vc", "resends", "late", "dropped"))


READING_QUALITY_REPORT_SQL = lateness_cte("readings", 3, 2) + """,
r AS (SELECT sensor_id, sum(copies - 1) AS resends
      FROM (SELECT sensor_id, ts, vc, count(*) AS copies FROM readings GROUP BY ALL)
      GROUP BY sensor_id)
SELECT c.sensor_id, count(*) AS n, count(*) FILTER (WHERE vc IS NULL) AS null_vc,
       count(*) FILTER (WHERE vc = -1) AS error_vc, CAST(any_value(r.resends) AS BIGINT) AS resends,
       count(*) FILTER (WHERE cls = 'late') AS late,
       count(*) FILTER (WHERE cls = 'dropped') AS dropped
FROM c JOIN r ON c.sensor_id = r.sensor_id GROUP BY c.sensor_id
"""

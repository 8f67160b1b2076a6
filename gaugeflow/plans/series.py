"""Reports on the course of each sensor's level over event time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeflow.operators.ordered import Running, running, running_max
from gaugeflow.operators.windows import window_start
from gaugeflow.plans.levels import measured
from gaugeflow.plans.readings import WINDOW_SECONDS, readings

HOUR = 3600
# Longer silences than this are not bridged.
MOST_BRIDGED = 6 * HOUR
# Share of a sensor's readings, in percent, that its usual range holds at least.
USUAL_PERCENT = 95
# Shares of readings, in thousandths, for which the wait is reported.
ON_TIME_SHARES = {"wait_90": 900, "wait_99": 990, "wait_999": 999, "wait_all": 1000}


def one_per_time(levels: DataFrame) -> DataFrame:
    """``sensor_id``, ``ts`` and ``vc`` of the last reading to arrive for each sensor and time."""
    return measured(levels).groupBy("sensor_id", "ts").agg(F.max_by("vc", "seq").alias("vc"))


def lowest_covering(counts: DataFrame, keys: list[str], value: str, shares: dict[str, int]) -> DataFrame:
    """For each name in ``shares``, the lowest ``value`` that so many thousandths do not exceed.

    ``counts`` has the number ``n`` of rows for each value of a key.
    """
    upto = F.sum("n").over(Window.partitionBy(*keys).orderBy(value))
    everything = F.sum("n").over(Window.partitionBy(*keys))
    covered = counts.withColumn("upto", upto).withColumn("everything", everything)
    return covered.groupBy(*keys).agg(F.sum("n").alias("readings"), *(
        F.min(F.when(F.col("upto") * 1000 >= F.col("everything") * share, F.col(value))).alias(name)
        for name, share in shares.items()))


def disorder_waits(readings: DataFrame, size: int = WINDOW_SECONDS, partitions: int | None = None) -> DataFrame:
    """The shortest waits that keep given shares of readings on time, per gateway and (null) overall.

    A reading is on time if the largest event time before it, less the wait, has
    not reached the end of its window.
    """
    marked = running_max(readings.select("seq", "feed", "ts"), "seq", "ts", "newest", inclusive=False,
                         partitions=partitions)
    needed = F.greatest(F.col("newest") - window_start("ts", size) - size + 1, F.lit(0))
    counts = marked.groupBy("feed", F.coalesce(needed, F.lit(0)).cast("bigint").alias("wait")).agg(
        F.count("*").alias("n"))
    both = counts.withColumn("overall", F.lit(False)).unionByName(counts.groupBy("wait").agg(
        F.sum("n").alias("n")).select(F.lit(None).cast("string").alias("feed"), "wait", "n",
                                      F.lit(True).alias("overall")))
    return lowest_covering(both, ["overall", "feed"], "wait", ON_TIME_SHARES).drop("overall")


def disorder_wait_report(spark: SparkSession, folder: str) -> DataFrame:
    """How long event-time windows must wait for late readings, per gateway."""
    return disorder_waits(readings(spark, folder))


DISORDER_WAIT_REPORT_SQL = """
WITH m AS (SELECT feed, coalesce(greatest(max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                    - (CAST(floor(ts / 10.0) AS BIGINT) * 10 + 10) + 1, 0), 0) AS wait FROM readings)
SELECT feed, count(*) AS readings, quantile_disc(wait, 0.9) AS wait_90, quantile_disc(wait, 0.99) AS wait_99,
       quantile_disc(wait, 0.999) AS wait_999, max(wait) AS wait_all
FROM (SELECT * FROM m UNION ALL SELECT NULL, wait FROM m) GROUP BY feed
"""


def hourly_levels(readings: DataFrame, most_bridged: int = MOST_BRIDGED,
                  partitions: int | None = None) -> DataFrame:
    """The level of each sensor at every full hour, on the line between the readings around it.

    Hours in a silence of more than ``most_bridged`` seconds have no row.
    """
    levels = running(one_per_time(readings).withColumn("own", F.struct("ts", "vc")), "ts",
                     [Running("before", "max_before", "own")], keys=["sensor_id"], partitions=partitions)
    here = levels.where(F.col("ts") % HOUR == 0).select(
        "sensor_id", F.col("ts").alias("hour_ts"), F.col("vc").cast("double").alias("level"),
        F.lit(0).cast("bigint").alias("gap_seconds"))
    gap = F.col("ts") - F.col("before.ts")
    first = (F.floor(F.col("before.ts") / F.lit(HOUR)) + 1) * HOUR
    last = (F.ceil(F.col("ts") / F.lit(HOUR)) - 1) * HOUR
    between = levels.where((gap <= most_bridged) & (first <= last)).select(
        "sensor_id", "ts", "vc", "before", gap.alias("gap_seconds"),
        F.explode(F.sequence(first.cast("bigint"), last.cast("bigint"), F.lit(HOUR).cast("bigint"))).alias("hour_ts"))
    rise = F.col("vc").cast("bigint") - F.col("before.vc")
    level = F.col("before.vc") + rise * (F.col("hour_ts") - F.col("before.ts")) / F.col("gap_seconds")
    return here.unionByName(between.select("sensor_id", "hour_ts", level.alias("level"), "gap_seconds"))


def hourly_level_series(spark: SparkSession, folder: str) -> DataFrame:
    """A regular hourly level series of each sensor."""
    return hourly_levels(readings(spark, folder))


_ONE_PER_TIME_SQL = """
WITH l AS (SELECT sensor_id, ts, arg_max(vc, seq) AS vc FROM readings WHERE vc <> -1 GROUP BY ALL)"""

HOURLY_LEVEL_SERIES_SQL = _ONE_PER_TIME_SQL + """,
b AS (SELECT *, lag(ts) OVER w AS t0, lag(vc) OVER w AS v0 FROM l WINDOW w AS (PARTITION BY sensor_id ORDER BY ts)),
h AS (SELECT *, unnest(range(CAST(floor(t0 / 3600) AS BIGINT) * 3600 + 3600, ts, 3600)) AS hour_ts
      FROM b WHERE ts - t0 <= 21600)
SELECT sensor_id, ts AS hour_ts, CAST(vc AS DOUBLE) AS level, 0 AS gap_seconds FROM l WHERE ts % 3600 = 0
UNION ALL
SELECT sensor_id, hour_ts, v0 + (CAST(vc AS BIGINT) - v0) * (hour_ts - t0) / (ts - t0), ts - t0 FROM h
"""


def episodes_above(readings: DataFrame, usual_percent: int = USUAL_PERCENT,
                   partitions: int | None = None) -> DataFrame:
    """Unbroken runs of readings above the level that ``usual_percent`` of a sensor's readings keep to."""
    levels = one_per_time(readings)
    counts = levels.groupBy("sensor_id", "vc").agg(F.count("*").alias("n"))
    marks = lowest_covering(counts, ["sensor_id"], "vc", {"high_mark": 10 * usual_percent}).drop("readings")
    # Readings in the usual range so far: the same number all through a run above it.
    rated = levels.join(marks, "sensor_id").withColumn("usual", (F.col("vc") <= F.col("high_mark")).cast("int"))
    runs = running(rated, "ts", [Running("run", "sum", "usual")], keys=["sensor_id"], partitions=partitions)
    return runs.where("usual = 0").groupBy("sensor_id", "high_mark", "run").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count("*").alias("readings"),
        F.max(F.struct("vc", (-F.col("ts")).alias("earliest"))).alias("top")).select(
        "sensor_id", "high_mark", "start_ts", "end_ts", "readings", F.col("top.vc").alias("peak"),
        (-F.col("top.earliest")).alias("peak_ts"))


def high_water_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """When each sensor's level left its usual range, for how long and how high it rose."""
    return episodes_above(readings(spark, folder))


HIGH_WATER_EPISODES_SQL = _ONE_PER_TIME_SQL + """,
m AS (SELECT sensor_id, quantile_disc(vc, 0.95) AS high_mark FROM l GROUP BY 1),
r AS (SELECT l.*, high_mark, sum(CASE WHEN vc <= high_mark THEN 1 ELSE 0 END)
                               OVER (PARTITION BY sensor_id ORDER BY ts) AS run
      FROM l JOIN m USING (sensor_id))
SELECT sensor_id, high_mark, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS readings, max(vc) AS peak,
       arg_max(ts, (vc, -ts)) AS peak_ts
FROM r WHERE vc > high_mark GROUP BY sensor_id, high_mark, run
"""

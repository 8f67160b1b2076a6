"""Reports that set readings against what is known about their sensors at the time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.operators.asof import asof_join
from gaugeflow.operators.ordered import Running, running
from gaugeflow.plans.readings import ERROR_LEVEL, readings
from gaugeflow.sources.tables import read_table

DAY_SECONDS = 86_400


def measured(df: DataFrame) -> DataFrame:
    """Readings with a level: neither null nor the code that a failed sensor sends."""
    return df.where(F.col("vc") != ERROR_LEVEL)


def first_second_from(time: str) -> Column:
    """The first whole epoch second at or after a timestamp."""
    return F.unix_seconds(F.col(time) + F.expr("INTERVAL 999999 MICROSECONDS"))


def daily_levels(readings: DataFrame, registrations: DataFrame,
                 partitions: int | None = None) -> DataFrame:
    """Levels per site and UTC day, each reading placed where its sensor was registered then.

    A reading sent again counts once. Readings from before the first
    registration of their sensor, or of sensors without one, have a null site.
    """
    placed = asof_join(measured(readings).select("sensor_id", "ts", "vc"), registrations, "sensor_id",
                       F.col("ts"), first_second_from("registered_at"),
                       ["registered_at", "reg_id"], ["site"], partitions=partitions, once=True)
    day = F.floor(F.col("ts") / F.lit(DAY_SECONDS)) * DAY_SECONDS
    dated = placed.select(F.col("match.site").alias("site"), day.cast("bigint").alias("day_start"),
                          "sensor_id", "vc")
    # By sensor first, so that a site's day is summed from few rows.
    by_sensor = dated.groupBy("site", "day_start", "sensor_id").agg(
        F.count("*").alias("n"), F.min("vc").alias("low"), F.max("vc").alias("high"),
        F.sum(F.col("vc").cast("bigint")).alias("total"))
    return by_sensor.groupBy("site", "day_start").agg(
        F.count("*").alias("sensors"), F.sum("n").alias("readings"), F.min("low").alias("min_level"),
        F.max("high").alias("max_level"), (F.sum("total") / F.sum("n")).alias("mean_level"))


def site_daily_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Daily water levels of each site."""
    return daily_levels(readings(spark, folder), read_table(spark, folder, "registrations"))


SITE_DAILY_LEVELS_SQL = """
WITH r AS (SELECT DISTINCT sensor_id, ts, vc FROM readings WHERE vc <> -1),
p AS (SELECT r.*, (SELECT arg_max(struct_pack(s := g.site), (g.registered_at, g.reg_id)) FROM registrations g
                   WHERE g.sensor_id = r.sensor_id AND epoch_us(g.registered_at) <= r.ts * 1000000).s AS site
      FROM r)
SELECT site, CAST(floor(ts / 86400) AS BIGINT) * 86400 AS day_start, count(DISTINCT sensor_id) AS sensors,
       count(*) AS readings, min(vc) AS min_level, max(vc) AS max_level, sum(vc) / count(*) AS mean_level
FROM p GROUP BY ALL
"""


def levels_around(calibrations: DataFrame, registrations: DataFrame, readings: DataFrame,
                  partitions: int | None = None) -> DataFrame:
    """For each calibration, the last level of its device before it and the first one after it.

    A device's readings come from every sensor ever registered for it. The
    calibrations stay whole: without a known device or a reading on a side, the
    columns of that side are null.
    """
    sensors = registrations.select("device_no", "sensor_id").distinct()
    done = calibrations.select("cal_id", "device_no", F.unix_seconds("done_at").alias("done")).join(
        sensors, "device_no").select("cal_id", "sensor_id", "done")
    levels = measured(readings).select("sensor_id", "seq", "ts", "vc").join(
        done.select("sensor_id").distinct(), "sensor_id", "left_semi")
    nearest, order = done, ["ts", "seq"]
    for name, after in (("before", False), ("after", True)):
        nearest = asof_join(nearest, levels, "sensor_id", F.col("done"), F.col("ts"), order,
                            [*order, "vc"], after=after, match=name, partitions=partitions)
    found = nearest.groupBy("cal_id").agg(F.max("before").alias("before"), F.min("after").alias("after"))
    level = {side: F.col(f"{side}.vc") for side in ("before", "after")}
    return calibrations.join(found, "cal_id", "left").select(
        "cal_id", "device_no", "label", "amount",
        F.col("before.ts").alias("ts_before"), level["before"].alias("level_before"),
        F.col("after.ts").alias("ts_after"), level["after"].alias("level_after"),
        (level["after"].cast("bigint") - level["before"]).alias("level_change"))


def calibration_effect(spark: SparkSession, folder: str) -> DataFrame:
    """What each calibration changed: the levels right before and after it."""
    return levels_around(read_table(spark, folder, "calibrations"),
                         read_table(spark, folder, "registrations"), readings(spark, folder))


CALIBRATION_EFFECT_SQL = """
WITH r AS (SELECT DISTINCT g.device_no, r.seq, r.ts, r.vc
           FROM readings r JOIN registrations g USING (sensor_id) WHERE r.vc <> -1),
b AS (SELECT cal_id, arg_max(struct_pack(ts := r.ts, vc := r.vc), (r.ts, r.seq)) AS x
      FROM calibrations c JOIN r ON c.device_no = r.device_no AND r.ts * 1000000 <= epoch_us(c.done_at)
      GROUP BY 1),
a AS (SELECT cal_id, arg_min(struct_pack(ts := r.ts, vc := r.vc), (r.ts, r.seq)) AS x
      FROM calibrations c JOIN r ON c.device_no = r.device_no AND r.ts * 1000000 > epoch_us(c.done_at)
      GROUP BY 1)
SELECT c.cal_id, c.device_no, c.label, c.amount, b.x.ts AS ts_before, b.x.vc AS level_before,
       a.x.ts AS ts_after, a.x.vc AS level_after,
       CAST(a.x.vc AS BIGINT) - b.x.vc AS level_change
FROM calibrations c LEFT JOIN b USING (cal_id) LEFT JOIN a USING (cal_id)
"""


def silences(readings: DataFrame, registrations: DataFrame, partitions: int | None = None) -> DataFrame:
    """Per sensor its last arrival, the silence since then and its longest gap between arrivals.

    Sensors that are registered but were never heard from have no readings and
    nulls. Silence is measured up to the latest arrival of any sensor.
    """
    arrivals = readings.select("sensor_id", F.unix_micros("arrived_at").alias("at"))
    now = arrivals.agg(F.max("at")).first()[0]
    spaced = running(arrivals, "at", [Running("previous", "max_before", "at")], keys=["sensor_id"],
                     partitions=partitions)
    heard = spaced.groupBy("sensor_id").agg(
        F.count("*").alias("readings"), F.max("at").alias("last"),
        F.max(F.col("at") - F.col("previous")).alias("gap"), F.lit(False).alias("registered"))
    known = registrations.select("sensor_id", F.lit(0).cast("bigint").alias("readings"),
                                 F.lit(True).alias("registered")).distinct()
    sensors = heard.unionByName(known, allowMissingColumns=True).groupBy("sensor_id").agg(
        *(F.max(c).alias(c) for c in ("registered", "readings", "last", "gap")))

    def seconds(micros: Column) -> Column:
        return F.floor(micros / F.lit(1_000_000)).cast("bigint")

    return sensors.select(
        "sensor_id", "registered", "readings", F.timestamp_micros("last").alias("last_arrival"),
        seconds(F.lit(now).cast("bigint") - F.col("last")).alias("silent_seconds"),
        seconds(F.col("gap")).alias("longest_gap_seconds"))


def sensor_silence_report(spark: SparkSession, folder: str) -> DataFrame:
    """Which sensors have gone quiet, and for how long they were before."""
    return silences(readings(spark, folder), read_table(spark, folder, "registrations"))


SENSOR_SILENCE_REPORT_SQL = """
WITH g AS (SELECT sensor_id, arrived_at,
                  arrived_at - lag(arrived_at) OVER (PARTITION BY sensor_id ORDER BY arrived_at) AS gap
           FROM readings),
h AS (SELECT sensor_id, count(*) AS n, max(arrived_at) AS last, max(gap) AS gap FROM g GROUP BY 1),
s AS (SELECT DISTINCT sensor_id FROM registrations)
SELECT sensor_id, s.sensor_id IS NOT NULL AS registered, coalesce(n, 0) AS readings, last AS last_arrival,
       (epoch_us((SELECT max(arrived_at) FROM readings)) - epoch_us(last)) // 1000000 AS silent_seconds,
       CAST(floor(epoch(gap)) AS BIGINT) AS longest_gap_seconds
FROM h FULL JOIN s USING (sensor_id)
"""

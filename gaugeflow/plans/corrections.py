"""A reading history whose levels are free of the adjustments made by calibrations.

An adjustment shifts all later levels of a device, so levels from before and
after it can only be compared once it is taken out again. Readings and
calibrations arrive as streams. A calibration may arrive long after the
readings it concerns; the stored readings are then corrected too.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.operators.ordered import Running, running
from gaugeflow.paths import remove_folder
from gaugeflow.plans.history import day_of
from gaugeflow.plans.levels import first_second_from
from gaugeflow.plans.readings import ERROR_LEVEL
from gaugeflow.session import work_root
from gaugeflow.sinks.bucketed_table import BucketedTable
from gaugeflow.sources.tables import read_table, read_table_stream
from gaugeflow.streaming.runner import for_each_batch

READING = "seq long, sensor_id string, ts long, vc int"
CORRECTED = ["seq", "sensor_id", "ts", "vc", "calibrations", "adjustment", "level"]
SENSOR_PARTS = 16


def corrected(readings: DataFrame, adjustments: DataFrame, partitions: int | None = None) -> DataFrame:
    """Add ``calibrations``, ``adjustment`` and ``level`` to every reading.

    ``adjustments`` has a row for each calibration and sensor it concerns: ``sensor_id``,
    ``done`` (epoch seconds) and ``amount``. Those done at or before a reading are
    counted and summed as a running total, so a sensor costs the sum of its
    readings and calibrations, not their product. A null amount counts as 0. The
    level is null where the reading has none or holds the code of a failed sensor.
    """
    changes = adjustments.select("sensor_id", F.col("done").alias("_at"), F.lit(0).alias("_side"),
                                 F.lit(1).alias("_one"), "amount")
    both = readings.select("*", F.col("ts").alias("_at"), F.lit(1).alias("_side")).unionByName(
        changes, allowMissingColumns=True)
    summed = running(both, ["_at", "_side"], [Running("calibrations", "sum", "_one"),
                                              Running("adjustment", "sum", "amount")],
                     keys=["sensor_id"], partitions=partitions).where("_side = 1")
    totals = {c: F.coalesce(c, F.lit(0).cast("long")) for c in ("calibrations", "adjustment")}
    level = F.when(F.col("vc") != ERROR_LEVEL, F.col("vc").cast("long") - F.col("adjustment"))
    return summed.select(*readings.columns, *(total.alias(c) for c, total in totals.items())).withColumn(
        "level", level)


class CorrectedHistory:
    """Micro-batch job that keeps corrected readings and the calibrations seen so far under ``root``.

    Readings are kept by sensor part and day. A batch rewrites the buckets that its
    readings fall into, and those that its calibrations reach: the parts of their
    sensors, from the day of the calibration on. Rewritten buckets are computed
    from all calibrations known, and rows carry the number of their batch, so
    a batch that runs again changes nothing. ``registrations`` tells which
    sensors a device has had.
    """

    def __init__(self, spark: SparkSession, root: str, registrations: DataFrame,
                 parts: int = SENSOR_PARTS, partitions: int | None = None):
        self.spark, self.root, self.parts, self.partitions = spark, root, parts, partitions
        self.sensors = registrations.select("device_no", "sensor_id").distinct()
        self.readings = BucketedTable(
            spark, f"{root}/readings",
            f"{READING}, calibrations long, adjustment long, level long, batch long")
        self.calibrations = BucketedTable(
            spark, f"{root}/calibrations", "device_no long, amount int, done long, batch long")

    def _part(self, key: str) -> Column:
        return F.format_string("%04d", F.pmod(F.xxhash64(key), F.lit(self.parts)))

    def _adjustments(self, calibrations: DataFrame) -> DataFrame:
        return calibrations.join(self.sensors, "device_no").select("sensor_id", "done", "amount")

    def _reached(self, calibrations: DataFrame) -> list[str]:
        """The stored buckets that may hold readings which ``calibrations`` concern."""
        day = F.date_format(F.timestamp_seconds("done"), "yyyy-MM-dd")
        first = {row.part: row.day for row in self._adjustments(calibrations).groupBy(
            self._part("sensor_id").alias("part")).agg(F.min(day).alias("day")).collect()}
        # The bucket of implausible times is named so that it comes after every day.
        return [name for name in self.readings.buckets()
                if name[:4] in first and name[5:] >= first[name[:4]]]

    def process(self, readings: DataFrame, calibrations: DataFrame, batch_id: int) -> None:
        """Take in the new rows of both tables."""
        number = F.lit(batch_id).cast("long")
        steps = f"{self.root}/steps/{uuid.uuid4().hex}"

        def stored_once(rows: DataFrame, name: str) -> DataFrame:
            """A small table that several steps need, so that none of them reads the batch again for it."""
            rows.write.parquet(f"{steps}/{name}")
            return self.spark.read.schema(rows.schema).parquet(f"{steps}/{name}")

        def replaced(known: DataFrame, new: DataFrame) -> DataFrame:
            return known.where(F.col("batch") != number).unionByName(new.select(known.columns))

        done = stored_once(calibrations.where("device_no is not null and done_at is not null").select(
            "device_no", "amount", first_second_from("done_at").alias("done"), number.alias("batch"),
            self._part("device_no").alias("bucket")), "calibrations")
        self.calibrations.merge(done, replaced)
        known = self._adjustments(self.calibrations.read())

        def correct(stored: DataFrame, new: DataFrame) -> DataFrame:
            rows = replaced(stored.select(new.columns), new)
            wanted = stored_once(
                known.join(rows.select("sensor_id").distinct(), "sensor_id", "left_semi"), "adjustments")
            # Gathers a bucket's rows into few files and splits the buckets of busy sensors.
            return corrected(rows, wanted, self.partitions).hint("rebalance", "bucket")

        new = readings.select("seq", "sensor_id", "ts", "vc", number.alias("batch"), F.concat_ws(
            "-", self._part("sensor_id"), day_of(F.col("ts"))).alias("bucket"))
        self.readings.merge(new, correct, self._reached(done))
        remove_folder(self.spark, steps)

    def read(self) -> DataFrame:
        return self.readings.read().select(CORRECTED)


def drift_corrected_levels(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """All readings with the calibration adjustments before them taken out of their levels."""
    root = root or work_root(spark, "drift_corrected_levels")
    history = CorrectedHistory(spark, root, read_table(spark, folder, "registrations"))
    readings = read_table_stream(spark, folder, "readings").select("seq", "sensor_id", "ts", "vc")
    calibrations = read_table_stream(spark, folder, "calibrations").select(
        "cal_id", "device_no", "amount", "done_at")

    def process(batch: DataFrame, batch_id: int) -> None:
        history.process(batch.where("seq is not null"), batch.where("cal_id is not null"), batch_id)

    for_each_batch(readings.unionByName(calibrations, allowMissingColumns=True), process,
                   f"{root}/checkpoint")
    return history.read()


DRIFT_CORRECTED_LEVELS_SQL = """
WITH s AS (SELECT DISTINCT device_no, sensor_id FROM registrations),
c AS (SELECT sensor_id, epoch_us(done_at) AS done, coalesce(amount, 0) AS amount
      FROM calibrations JOIN s USING (device_no)),
a AS (SELECT seq, count(*) AS n, CAST(sum(amount) AS BIGINT) AS total
      FROM readings r JOIN c ON c.sensor_id = r.sensor_id AND c.done <= r.ts * 1000000 GROUP BY seq)
SELECT seq, sensor_id, ts, vc, coalesce(n, 0) AS calibrations, coalesce(total, 0) AS adjustment,
       CASE WHEN vc <> -1 THEN CAST(vc AS BIGINT) - coalesce(total, 0) END AS level
FROM readings LEFT JOIN a USING (seq)
"""

"""Exact late-row handling on a stream, independent of micro-batch cuts.

Spark's native watermark moves once per micro-batch and filters one batch
behind, so it admits rows that a per-row watermark would drop; its state
operators also stop seeing late rows once event-time timeouts are on. This
job applies the per-row rule of :mod:`gaugeflow.operators.lateness` inside
``foreachBatch`` instead, carrying between batches:

* a one-row clock: the largest event time seen so far, and
* the open windows: on-time count, late rows so far and whether the first
  firing was emitted.

A window's first firing is emitted in the batch where the largest event time,
the newest row's included, less ``B`` reaches its end; each late row emits a firing at once. A window leaves the
state when no later row can reach it (``max_ts - B >= end + L``) and its
first firing is out. Batch ``n`` reads state version ``n - 1`` and
overwrites version ``n`` and its own output folders, so a retried or
replayed batch writes the same rows. :meth:`EventTimeWindowJob.finish`
fires the windows still open when a bounded input ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeflow.operators.lateness import DROPPED, LATE, ON_TIME
from gaugeflow.operators.ordered import Running, running
from gaugeflow.operators.windows import window_start
from gaugeflow.streaming.runner import BatchVersions

WINDOW_STATE = "key string, window_start long, n_on long, n_late long, fired boolean"
CLOCK_STATE = "max_ts long"


class EventTimeWindowJob:
    """Per-key tumbling windows with disorder ``B`` and lateness ``L`` over micro-batches.

    ``order`` lists the arrival-order columns (compared left to right);
    ``columns`` are the row columns kept in the late-row output.
    """

    def __init__(self, spark: SparkSession, root: str, size: int, disorder: int,
                 lateness: int, key: str = "sensor_id", ts: str = "ts",
                 order: list[str] | tuple = ("seq",), columns: list[str] | None = None,
                 partitions: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.size, self.disorder, self.lateness = size, disorder, lateness
        self.key, self.ts, self.order = key, ts, list(order)
        self.columns = columns
        self.partitions = partitions
        self.windows = BatchVersions(spark, f"{self.root}/state/windows", WINDOW_STATE)
        self.clock = BatchVersions(spark, f"{self.root}/state/clock", CLOCK_STATE)

    # ------------------------------------------------------------ outputs
    @property
    def firings_path(self) -> str:
        return f"{self.root}/firings"

    @property
    def late_rows_path(self) -> str:
        return f"{self.root}/late_rows"

    def firings(self) -> DataFrame:
        """All firings written so far, end-of-input ones included if finished."""
        return self.spark.read.parquet(self.firings_path).select(
            F.col("key").alias(self.key), "window_start", "window_end", "firing", "n")

    def late_rows(self) -> DataFrame:
        return self.spark.read.parquet(self.late_rows_path).drop("batch")

    # ------------------------------------------------------------ batches
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Classify one micro-batch and write its firings, late rows and state."""
        spark = self.spark
        size, b, l = self.size, self.disorder, self.lateness
        keep = self.columns or list(dict.fromkeys([*self.order, self.key, self.ts]))
        prev_clock = self.clock.read(batch_id - 1).first()
        prev_max = prev_clock["max_ts"] if prev_clock else None

        rows = batch.select(*dict.fromkeys([*keep, *self.order]))
        marked = running(rows, self.order, [Running("_mb", "max_before", self.ts)],
                         partitions=self.partitions)
        # Read several times below, so the running pass is kept for this batch.
        marked.write.mode("overwrite").parquet(f"{self.root}/marked/batch={batch_id}")
        marked = spark.read.schema(marked.schema).parquet(f"{self.root}/marked/batch={batch_id}")
        carried = F.lit(prev_max).cast("bigint")
        m = F.greatest(F.col("_mb"), carried) if prev_max is not None else F.col("_mb")
        end = window_start(self.ts, size) + size
        cls = (F.when(m.isNull() | (m - b < end), F.lit(ON_TIME))
               .when(m - b < end + l, F.lit(LATE)).otherwise(F.lit(DROPPED)))
        classified = (marked
                      .withColumn("window_start", window_start(self.ts, size))
                      .withColumn("class", cls))

        newest = marked.agg(F.max(self.ts)).first()[0]
        new_max = max((t for t in (prev_max, newest) if t is not None), default=None)

        dropped = classified.where(F.col("class") == DROPPED).select(*keep)
        dropped.write.mode("overwrite").parquet(f"{self.late_rows_path}/batch={batch_id}")

        counted = classified.where(F.col("class") != DROPPED).select(
            F.col(self.key).alias("key"), "window_start", "class", *self.order)
        batch_windows = (counted.groupBy("key", "window_start")
                         .agg(F.sum((F.col("class") == ON_TIME).cast("bigint")).alias("b_on"),
                              F.sum((F.col("class") == LATE).cast("bigint")).alias("b_late")))
        prev_windows = self.windows.read(batch_id - 1)
        zero = F.lit(0)
        merged = (prev_windows.join(batch_windows, ["key", "window_start"], "full_outer")
                  .select("key", "window_start",
                          (F.coalesce("n_on", zero) + F.coalesce("b_on", zero)).alias("n_on"),
                          F.coalesce("n_late", zero).alias("late_before"),
                          (F.coalesce("n_late", zero) + F.coalesce("b_late", zero)).alias("n_late"),
                          F.coalesce("fired", F.lit(False)).alias("was_fired")))
        merged.write.mode("overwrite").parquet(f"{self.root}/merged/batch={batch_id}")
        merged = spark.read.parquet(f"{self.root}/merged/batch={batch_id}")

        passed = F.coalesce(F.lit(new_max).cast("bigint") - b >= F.col("window_start") + size,
                            F.lit(False))
        first = (merged.where(~F.col("was_fired") & (F.col("n_on") > 0) & passed)
                 .select("key", "window_start", F.lit(1).alias("firing"), F.col("n_on").alias("n")))
        order_in_window = Window.partitionBy("key", "window_start").orderBy(*self.order)
        late = (counted.where(F.col("class") == LATE)
                .withColumn("_rank", F.row_number().over(order_in_window))
                .join(merged.select("key", "window_start", "n_on", "late_before"),
                      ["key", "window_start"])
                .select("key", "window_start",
                        (F.col("late_before") + F.col("_rank")
                         + F.when(F.col("n_on") > 0, 1).otherwise(0)).cast("int").alias("firing"),
                        (F.col("n_on") + F.col("late_before") + F.col("_rank")).alias("n")))
        fired_now = first.unionByName(late).withColumn(
            "window_end", F.col("window_start") + size)
        fired_now.select("key", "window_start", "window_end", F.col("firing").cast("int"),
                         "n").write.mode("overwrite").parquet(
            f"{self.firings_path}/batch={batch_id}")

        fired = F.col("was_fired") | ((F.col("n_on") > 0) & passed)
        still_open = ~((fired | (F.col("n_on") == 0))
                       & (F.lit(new_max).cast("bigint") - b >= F.col("window_start") + size + l))
        state = (merged.withColumn("fired", fired).where(still_open)
                 .select("key", "window_start", "n_on", "n_late", "fired"))
        self.windows.write(state, batch_id)
        self.clock.write(spark.createDataFrame([(new_max,)], CLOCK_STATE), batch_id)

    def finish(self) -> None:
        """End of a bounded input: fire every window whose first firing is still due."""
        last = self.clock.latest_id()
        if last < 0:
            return
        open_windows = self.windows.read(last)
        due = (open_windows.where(~F.col("fired") & (F.col("n_on") > 0))
               .select("key", "window_start", (F.col("window_start") + self.size).alias("window_end"),
                       F.lit(1).alias("firing"), F.col("n_on").alias("n")))
        due.write.mode("overwrite").parquet(f"{self.firings_path}/batch=end")


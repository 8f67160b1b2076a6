"""Per-key running results over a stream, exact for any micro-batch cuts.

Each micro-batch runs the block-split running aggregates of
:mod:`gaugeflow.operators.ordered` over its rows plus one *prefix row* per
key it touches, carrying that key's state from earlier batches: the count
so far for words, the sum so far for a sensor fold, the rows seen and the
open partial window for count windows. The prefix row has null order
columns, so it sorts first in its key and starts the key's prefix; the
rows of a hot key still spread over many blocks, and no key's rows are ever
gathered in one task or one pandas frame. (A per-key state callback such as
``applyInPandasWithState`` would call Python once per key and batch and hold
a key's whole batch in one frame.)

A batch writes the state of the keys it touched (see ``KeyedState``) and its own
output folder, so a replayed batch writes the same rows. State never expires.
Micro-batches are taken in arrival order: files land in the order of the
rows they hold.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeflow.operators.ordered import PART, Running, in_parts, running
from gaugeflow.streaming.runner import KeyedState


class RunningCountJob:
    """Micro-batch job: ``n`` = occurrences of the row's key at or before it in ``order``.

    ``expand`` turns the rows of a batch into those to count, such as lines into words; it
    gets the rows and the columns to keep. The rows are dealt out in parts of ``order``
    before that, so a task holds one stretch of words and no word is shuffled. What its
    key has had before a part enters the part as a prefix row.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, order: list[str],
                 keep: list[str], partitions: int | None = None,
                 expand: Callable[[DataFrame, list[str]], DataFrame] = DataFrame.select):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key, self.order, self.keep = key, list(order), list(keep)
        self.partitions, self.expand = partitions, expand
        self.state = KeyedState(spark, f"{self.root}/state", key, "total long")

    @property
    def output_path(self) -> str:
        return f"{self.root}/out"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        key = self.key
        held = [c for c in dict.fromkeys([*self.keep, *self.order, key]) if c in batch.columns]
        dealt, parts = in_parts(batch, [c for c in self.order if c in held], self.expand, self.partitions)
        rows = self.expand(dealt, [*held, PART])

        stage = f"{self.root}/counts/batch={batch_id}"
        rows.groupBy(key, PART).agg(F.count("*").alias("more")).write.mode("overwrite").parquet(stage)
        counts = self.spark.read.schema(f"{key} string, {PART} int, more long").parquet(stage)
        before = self.state.read(batch_id - 1).withColumnRenamed("total", "before")
        known = F.coalesce("before", F.lit(0))
        self.state.write(counts.groupBy(key).agg(F.sum("more").alias("more")).join(before, key, "left")
                         .select(key, (F.col("more") + known).alias("total")), batch_id)

        earlier = Window.partitionBy(key).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
        if parts > 1:  # a part has fewer different keys than rows
            counts = counts.repartition(parts // 4 + 1, key)
        touched = before.join(self.state.touched(batch_id), key, "left_semi")
        prefix = counts.join(touched, key, "left").select(
            key, PART, (known + F.coalesce(F.sum("more").over(earlier), F.lit(0))).alias("_w"),
            F.lit(False).alias("_real")).where("_w > 0")
        if parts > 1:
            prefix = prefix.repartition(parts, PART)
        combined = rows.withColumns({"_w": F.lit(1).cast("bigint"), "_real": F.lit(True)}).unionByName(
            prefix, allowMissingColumns=True)
        counted = running(combined, self.order, [Running("n", "sum", "_w")], keys=[key, PART], partitions=1)
        counted.where("_real").select(*self.keep, key, "n").write.mode("overwrite") \
            .parquet(f"{self.output_path}/batch={batch_id}")

    def output(self) -> DataFrame:
        return self.spark.read.parquet(self.output_path).drop("batch")


class RunningFoldJob:
    """Micro-batch job: after every row, its own time and the key's running sum.

    The prefix row of a key carries the sum so far (null while every value
    was null), so the block-split running sum continues it exactly.
    """

    def __init__(self, spark: SparkSession, root: str, key: str = "sensor_id",
                 order: str = "seq", ts: str = "ts", value: str = "vc",
                 partitions: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key, self.order, self.ts, self.value = key, order, ts, value
        self.partitions = partitions
        self.state = KeyedState(spark, f"{self.root}/state", key, "total long")

    @property
    def output_path(self) -> str:
        return f"{self.root}/out"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        key, order, ts, value = self.key, self.order, self.ts, self.value
        rows = batch.select(order, key, ts, F.col(value).cast("bigint").alias(value),
                            F.lit(True).alias("_real"))
        known = self.state.read(batch_id - 1).join(rows.select(key).distinct(), key, "left_semi")
        prefix = known.select(F.lit(None).cast("bigint").alias(order), key,
                              F.lit(None).cast("bigint").alias(ts), F.col("total").alias(value),
                              F.lit(False).alias("_real"))
        name = f"{value}_sum"
        folded = running(rows.unionByName(prefix), order, [Running(name, "sum", value)],
                         keys=[key], partitions=self.partitions)
        folded = folded.where("_real")
        folded.select(order, key, ts, name).write.mode("overwrite").parquet(
            f"{self.output_path}/batch={batch_id}")
        totals = (rows.select(key, F.col(value).alias("total")).unionByName(known)
                  .groupBy(key).agg(F.sum("total").alias("total")))
        self.state.write(totals, batch_id)

    def output(self) -> DataFrame:
        return self.spark.read.parquet(self.output_path).drop("batch")


class CountWindowJob:
    """Micro-batch job: every full window of ``size`` consecutive rows of a key, once.

    The prefix row of a key carries the rows seen so far (which continues the
    numbering) and the count, sum and non-null count of the key's open,
    partial window, which joins the window its next rows complete.
    """

    def __init__(self, spark: SparkSession, root: str, size: int = 5, key: str = "sensor_id",
                 order: str = "seq", ts: str = "ts", value: str = "vc",
                 partitions: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.size = size
        self.key, self.order, self.ts, self.value = key, order, ts, value
        self.partitions = partitions
        self.state = KeyedState(spark, f"{self.root}/state", key,
                                "rows long, part_rows long, part_sum long, part_filled long")

    @property
    def output_path(self) -> str:
        return f"{self.root}/out"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        key, order, ts, value, size = self.key, self.order, self.ts, self.value, self.size
        rows = batch.select(order, key, ts, F.lit(1).cast("bigint").alias("_w"),
                            F.lit(1).cast("bigint").alias("_c"),
                            F.coalesce(F.col(value).cast("bigint"), F.lit(0)).alias("_v"),
                            F.col(value).isNotNull().cast("bigint").alias("_f"))
        previous = self.state.read(batch_id - 1)
        prefix = (previous.join(rows.select(key).distinct(), key, "left_semi")
                  .select(F.lit(None).cast("bigint").alias(order), key,
                          F.lit(None).cast("bigint").alias(ts), F.col("rows").alias("_w"),
                          F.col("part_rows").alias("_c"), F.col("part_sum").alias("_v"),
                          F.col("part_filled").alias("_f")))
        numbered = running(rows.unionByName(prefix), order, [Running("_rn", "sum", "_w")],
                           keys=[key], partitions=self.partitions)
        windows = (numbered.withColumn("window_no", F.floor((F.col("_rn") - 1) / size)
                                       .cast("bigint"))
                   .groupBy(key, "window_no")
                   .agg(F.sum("_c").alias("_c"), F.sum("_v").alias("_v"),
                        F.sum("_f").alias("_f"), F.max_by(ts, order).alias(ts),
                        F.max("_rn").alias("_rn")))
        stage = f"{self.root}/windows/batch={batch_id}"
        windows.write.mode("overwrite").parquet(stage)
        windows = self.spark.read.parquet(stage)
        (windows.where(F.col("_c") == size)
         .select(key, "window_no", ts,
                 F.when(F.col("_f") > 0, F.col("_v")).alias(f"{value}_sum"))
         .write.mode("overwrite").parquet(f"{self.output_path}/batch={batch_id}"))
        open_part = F.when(F.col("_c") < size, F.col("_c")).otherwise(F.lit(0))
        latest = (windows.groupBy(key)
                  .agg(F.max("_rn").alias("rows"),
                       F.max_by(F.struct(open_part.alias("part_rows"),
                                         F.when(F.col("_c") < size, F.col("_v"))
                                         .otherwise(F.lit(0)).alias("part_sum"),
                                         F.when(F.col("_c") < size, F.col("_f"))
                                         .otherwise(F.lit(0)).alias("part_filled")),
                                "window_no").alias("_p"))
                  .select(key, "rows", "_p.part_rows", "_p.part_sum", "_p.part_filled"))
        self.state.write(latest, batch_id)

    def output(self) -> DataFrame:
        return self.spark.read.parquet(self.output_path).drop("batch")

"""Alerts for levels higher than any before, over a stream of readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.operators.ordered import Running, running
from gaugeflow.paths import remove_folder
from gaugeflow.streaming.runner import KeyedState


class RecordLevelJob:
    """Micro-batch job: every reading above all earlier ones of its key, with the record it broke.

    The record of a key is its largest value with the time of the reading that
    first had it. It is carried through a batch as a running maximum, over ranges
    of a busy key, and between batches as that key's state. The first value of a
    key sets a record but breaks none. Rows without a value are skipped.

    A value that its key has had before breaks no record, so a batch is read once
    for the first reading of each value, and only these are compared.
    """

    def __init__(self, spark: SparkSession, root: str, key: str = "sensor_id", order: str = "seq",
                 ts: str = "ts", value: str = "vc", partitions: int | None = None,
                 snapshot_every: int = 20):
        self.spark, self.root, self.partitions = spark, root.rstrip("/"), partitions
        self.key, self.order, self.ts, self.value = key, order, ts, value
        self.state = KeyedState(spark, f"{self.root}/state", key,
                                "top bigint, earliest bigint, since bigint", snapshot_every)

    def _first_of_each_value(self, batch: DataFrame) -> DataFrame:
        order, ts = self.order, self.ts
        # Rows without an order come before all others and stay apart from them.
        return batch.where(F.col(self.value).isNotNull()).groupBy(
            self.key, self.value, F.col(order).isNull().alias("_unordered")).agg(
            F.min(order).alias(order),
            F.when(F.min(order).isNull(), F.max(ts)).otherwise(F.min_by(ts, order)).alias(ts)).drop("_unordered")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        key, order = self.key, self.order
        first, stage = self._first_of_each_value(batch), f"{self.root}/levels/batch={batch_id}"
        first.write.mode("overwrite").parquet(stage)
        # The largest value wins, and among equal ones the first to arrive.
        record = F.struct(F.col(self.value).cast("bigint").alias("top"), (-F.col(order)).alias("earliest"),
                          F.col(self.ts).alias("since"))
        rows = self.spark.read.schema(first.schema).parquet(stage).select(
            order, key, self.ts, self.value, record.alias("record"))
        known = self.state.read(batch_id - 1).join(rows.select(key).distinct(), key, "left_semi").select(
            key, F.struct("top", "earliest", "since").alias("record"))
        both = rows.unionByName(known, allowMissingColumns=True)
        marked = running(both, order, [Running("broken", "max_before", "record")], keys=[key],
                         partitions=self.partitions)
        previous = F.col("broken.top").cast(rows.schema[self.value].dataType)
        (marked.where(F.col(order).isNotNull() & (F.col(self.value) > F.col("broken.top")))
         .select(order, key, self.ts, self.value, previous.alias(f"previous_{self.value}"),
                 F.col("broken.since").alias(f"previous_{self.ts}"))
         .write.mode("overwrite").parquet(f"{self.root}/alerts/batch={batch_id}"))
        self.state.write(both.groupBy(key).agg(F.max("record").alias("record")).select(key, "record.*"),
                         batch_id)
        remove_folder(self.spark, stage)

    def alerts(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/alerts").drop("batch")

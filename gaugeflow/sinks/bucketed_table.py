"""A stored table that loads merge into, rewriting only the buckets they touch.

Each load writes the buckets it changes as new files and then appends one file to
the table's log, which says where every changed bucket now lies. Readers follow
the log, so they see a load whole or not at all, and an interrupted one leaves
the table as it was. Files are only ever added; older versions of a bucket stay
until someone removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gaugeflow.paths import exists

LOG = "bucket string, load string, number long"


class BucketedTable:
    """Rows of ``schema`` under ``root``, kept by the text in their ``bucket`` column.

    One load may run at a time. The number of buckets should stay in the
    thousands: their names pass through the driver.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, bucket: str = "bucket"):
        self.spark, self.root, self.bucket = spark, root.rstrip("/"), bucket
        fields = T.StructType.fromDDL(schema).fields
        self.schema = T.StructType([*fields, T.StructField(bucket, T.StringType())])

    def _log(self) -> DataFrame:
        path = f"{self.root}/log"
        if not exists(self.spark, path):
            return self.spark.createDataFrame([], LOG)
        return self.spark.read.schema(LOG).parquet(path)

    def buckets(self) -> list[str]:
        """The names of all buckets that hold rows or once did."""
        return sorted(row.bucket for row in self._log().select("bucket").distinct().collect())

    def read(self, buckets: list[str] | None = None) -> DataFrame:
        """The current rows, of all buckets or of some."""
        log = self._log()
        if buckets is not None:
            log = log.where(F.col("bucket").isin(buckets))
        current = log.groupBy("bucket").agg(F.max_by("load", "number").alias("load")).collect()
        if not current:
            return self.spark.createDataFrame([], self.schema)
        paths = [f"{self.root}/loads/{row.load}/{self.bucket}={row.bucket}" for row in current]
        parts = [self.spark.read.schema(self.schema).option("basePath", f"{self.root}/loads/{load}")
                 .parquet(*(p for p in paths if f"/loads/{load}/" in p))
                 for load in sorted({row.load for row in current})]
        merged = parts[0]
        for part in parts[1:]:
            merged = merged.unionByName(part)
        return merged

    def merge(self, rows: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame],
              also: list[str] | tuple = ()) -> list[str]:
        """Replace the buckets of ``rows`` by ``combine(current rows, rows)``; return their names.

        ``also`` names further buckets to rewrite.
        """
        touched = sorted({r[0] for r in rows.select(self.bucket).distinct().collect()} | set(also))
        if touched:
            load = uuid.uuid4().hex
            columns = [field.name for field in self.schema.fields]
            combine(self.read(touched), rows).select(columns).write.partitionBy(self.bucket).parquet(
                f"{self.root}/loads/{load}")
            last = self._log().agg(F.max("number")).first()[0] or 0
            self.spark.createDataFrame([(b, load, last + 1) for b in touched], LOG).coalesce(1).write.mode(
                "append").parquet(f"{self.root}/log")
        return touched

"""Generated rows: index ``i`` mapped to a row, as a batch or as a rate-limited stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def numbered_text(index: Column, prefix: str = "Number:") -> Column:
    """The generator function of the examples: ``prefix`` followed by the index."""
    return F.concat(F.lit(prefix), index.cast("string"))


def generated_rows(spark: SparkSession, count: int, partitions: int | None = None,
                   fn=numbered_text) -> DataFrame:
    """``count`` rows ``value = fn(i)`` for ``i`` in ``[0, count)``, split over partitions."""
    ids = spark.range(0, count, 1, partitions) if partitions else spark.range(count)
    return ids.select(F.col("id").alias("index"), fn(F.col("id")).alias("value"))


def generated_stream(spark: SparkSession, rows_per_second: int = 10, partitions: int = 3,
                     fn=numbered_text) -> DataFrame:
    """An unbounded stream of ``fn(i)`` at ``rows_per_second`` over ``partitions`` tasks.

    Spark's rate source numbers rows from 0 in ``value``; a checkpointed
    query resumes the numbering after a restart.
    """
    rate = (spark.readStream.format("rate").option("rowsPerSecond", str(rows_per_second))
            .option("numPartitions", str(partitions)).load())
    return rate.select(F.col("value").alias("index"), fn(F.col("value")).alias("value"))

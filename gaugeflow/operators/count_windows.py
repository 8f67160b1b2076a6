"""Count windows: every ``size`` consecutive rows of a key, in arrival order.

Rows of a key are numbered 1, 2, ... by the order column and window ``k``
holds numbers ``k*size+1 .. (k+1)*size``. Only full windows are emitted; a
key's incomplete last window never is. Numbering uses the block-split
running count, and the windows are then a plain aggregation on
``(key, window_no)``: a hot key spreads over its many windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.operators.ordered import Running, running


def number_rows(df: DataFrame, key: str, order: str, name: str = "row_no",
                partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of the row within its key by ``order``."""
    return running(df, order, [Running(name, "count")], keys=[key], partitions=partitions)


def count_windows(df: DataFrame, key: str, order: str, size: int, aggregates: list[Column],
                  partitions: int | None = None) -> DataFrame:
    """One row per full window: ``key``, ``window_no`` and the ``aggregates``."""
    numbered = number_rows(df, key, order, "_row_no", partitions)
    windows = (numbered
               .withColumn("window_no", F.floor((F.col("_row_no") - 1) / size).cast("bigint"))
               .groupBy(key, "window_no")
               .agg(F.count(F.lit(1)).alias("_rows"), *aggregates))
    return windows.where(F.col("_rows") == size).drop("_rows")


def reduce_aggregates(order: str = "seq", ts: str = "ts", value: str = "vc") -> list[Column]:
    """The window reducer: time of the last row to arrive and the 64-bit level sum."""
    return [F.max_by(ts, order).alias(ts),
            F.sum(F.col(value).cast("bigint")).alias(f"{value}_sum")]

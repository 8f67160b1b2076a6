"""Event-time windows with bounded disorder, allowed lateness and late rows.

The watermark advances after every row and is shared by all keys. For a row
in arrival order, with window size ``S``, disorder bound ``B`` and allowed
lateness ``L`` (all in seconds):

* ``E = floor(ts / S) * S + S`` is the end of the row's window;
* ``M`` is the largest ``ts`` among strictly earlier rows of any key.

The row is ``on_time`` if there is no earlier row or ``M - B < E``; ``late``
if ``E <= M - B < E + L``; otherwise ``dropped``. A window fires once with its
on-time rows when the watermark passes its end, and again with the updated
count for every late row; dropped rows go to a separate late-row output.

``M`` is a running maximum over the whole table in arrival order. It is
computed by :func:`gaugeflow.operators.ordered.running`, which splits the
order into ranges instead of running one global window in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.operators.ordered import Running, running
from gaugeflow.operators.windows import window_start

ON_TIME = "on_time"
LATE = "late"
DROPPED = "dropped"


def classify_lateness(df: DataFrame, size: int, disorder: int, lateness: int,
                      order: str = "seq", ts: str = "ts",
                      partitions: int | None = None) -> DataFrame:
    """Add ``window_start``, ``window_end``, ``max_before`` and ``class`` to each row.

    ``df`` should hold only the columns the caller needs afterwards: they all
    travel through the running-maximum pass.
    """
    with_max = running(df, order, [Running("max_before", "max_before", ts)],
                       partitions=partitions)
    end = window_start(ts, size) + size
    mark = F.col("max_before") - disorder
    cls = (F.when(F.col("max_before").isNull() | (mark < end), F.lit(ON_TIME))
           .when(mark < end + lateness, F.lit(LATE))
           .otherwise(F.lit(DROPPED)))
    return (with_max
            .withColumn("window_start", window_start(ts, size))
            .withColumn("window_end", F.col("window_start") + size)
            .withColumn("class", cls))


def window_firings(classified: DataFrame, key: str = "sensor_id",
                   order: str = "seq") -> DataFrame:
    """Every firing of every window from classified rows.

    Firing 1 carries the on-time count if there are on-time rows; each late
    row, in arrival order, adds a firing with the on-time plus late rows so
    far. On-time rows of a window always arrive before its late rows, since
    the watermark never goes back.

    Only aggregates and late rows move: on-time rows are counted per window
    with a map-side partial aggregate, and just the (few) late rows are
    shuffled to be numbered within their window. Both sides end up
    partitioned on ``(key, window_start)``, so joining them adds no exchange.
    """
    on_counts = (classified.where(F.col("class") == ON_TIME)
                 .groupBy(key, "window_start")
                 .agg(F.count(F.lit(1)).alias("_on"), F.max("window_end").alias("window_end")))
    first = on_counts.select(key, "window_start", "window_end", F.lit(1).alias("firing"),
                             F.col("_on").alias("n"))
    in_window = Window.partitionBy(key, "window_start").orderBy(order)
    late_rows = (classified.where(F.col("class") == LATE)
                 .select(key, "window_start", "window_end", order)
                 .withColumn("_rank", F.row_number().over(in_window)))
    on = F.coalesce(F.col("_on"), F.lit(0))
    late = (late_rows.join(on_counts.select(key, "window_start", "_on"), [key, "window_start"],
                           "left")
            .select(key, "window_start", "window_end",
                    (F.col("_rank") + F.when(on > 0, 1).otherwise(0)).cast("int").alias("firing"),
                    (on + F.col("_rank")).alias("n")))
    return first.unionByName(late)


def on_time_window_counts(classified: DataFrame, key: str = "sensor_id") -> DataFrame:
    """Per key and window, the count of on-time rows (windows without any give none)."""
    return (classified.where(F.col("class") == ON_TIME)
            .groupBy(key, "window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("n")))


def final_window_counts(classified: DataFrame, key: str = "sensor_id") -> DataFrame:
    """Per key and window, the last firing's count: on-time plus late rows."""
    return (classified.where(F.col("class") != DROPPED)
            .groupBy(key, "window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("n")))


def dropped_rows(classified: DataFrame, columns: list[str]) -> DataFrame:
    """The late-row output: dropped rows with ``columns`` unchanged."""
    return classified.where(F.col("class") == DROPPED).select(*columns)

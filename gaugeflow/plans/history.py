"""One reading history out of the socket line feed and the message log.

The same reading can come several times: sent again by its sensor, through
both feeds, or delivered twice by the log. The history holds it once, with its
first arrival and the number of times it was sent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.functions.lines import with_parsed_line
from gaugeflow.plans.feed import LINE_CHECKS_SQL, sensor_lines
from gaugeflow.plans.topics import TOPIC_READING_INGEST_SQL, feed_records, with_decoded_reading
from gaugeflow.session import work_root
from gaugeflow.sinks.bucketed_table import BucketedTable

# What names one arrival: the feed or topic, its partition there, and the position.
ARRIVAL_ID = ["origin", "part", "position"]
READING = ["sensor_id", "ts", "vc"]
ARRIVALS = "origin string, part int, position long, arrived_at timestamp, sensor_id string, ts long, vc int"
HISTORY = "sensor_id string, ts long, vc int, first_arrival timestamp, copies long"
LINE_FEED = "lines"
# Event times outside these years come from broken clocks or lines; they share one bucket.
FIRST_SECOND, LAST_SECOND = 946_684_800, 4_102_444_800  # 2000-01-01 and 2100-01-01


def day_of(seconds: Column) -> Column:
    """The UTC day of an epoch second as text; ``other`` for times that no working clock sends."""
    date = F.date_format(F.timestamp_seconds(seconds), "yyyy-MM-dd")
    return F.when(seconds.between(FIRST_SECOND, LAST_SECOND - 1), date).otherwise("other")


def line_arrivals(lines: DataFrame) -> DataFrame:
    """Every sensor line as an arrival, with a ``reason`` if it holds no valid reading."""
    return with_parsed_line(lines).select(
        F.lit(LINE_FEED).alias("origin"), F.lit(0).alias("part"), F.col("seq").alias("position"),
        F.col("received_at").alias("arrived_at"), *READING, F.col("line").cast("binary").alias("raw"), "reason")


def record_arrivals(records: DataFrame) -> DataFrame:
    """Every message-log record as an arrival, with a ``reason`` if it holds no valid reading."""
    return with_decoded_reading(records).select(
        F.col("topic").alias("origin"), F.col("partition").alias("part"), F.col("offset").alias("position"),
        F.col("timestamp").alias("arrived_at"), *READING, F.col("value").alias("raw"), "reason")


class ReadingHistory:
    """The history under ``root``: the readings, the arrivals behind them, and what was set aside.

    Arrivals are known by their position in their feed, so loading one again
    changes nothing. Both tables are kept by the day of the reading; a load
    rewrites the days it brings news of. A load that stopped half way is put
    right by running it again.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.arrivals = BucketedTable(spark, f"{root}/arrivals", ARRIVALS, "day")
        self.readings = BucketedTable(spark, f"{root}/readings", HISTORY, "day")
        self.rejects = BucketedTable(
            spark, f"{root}/rejects",
            "origin string, part int, position long, arrived_at timestamp, raw binary, reason string", "day")

    def load(self, arrivals: DataFrame) -> None:
        """Merge arrivals into the history; those with a ``reason`` go to the rejects."""
        def once(known: DataFrame, new: DataFrame) -> DataFrame:
            return known.unionByName(new.select(known.columns)).dropDuplicates(ARRIVAL_ID)

        self.rejects.merge(arrivals.where("reason is not null").withColumn(
            "day", day_of(F.unix_seconds("arrived_at"))), once)
        valid = arrivals.where("reason is null").withColumn("day", day_of(F.col("ts")))
        touched = self.arrivals.merge(valid, once)
        readings = self.arrivals.read(touched).groupBy("day", *READING).agg(
            F.min("arrived_at").alias("first_arrival"), F.count("*").alias("copies"))
        self.readings.merge(readings, lambda known, new: new)


def reading_history_load(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load the line feed and the message log into one history and return its readings."""
    history = ReadingHistory(spark, root or work_root(spark, "reading_history"))
    history.load(line_arrivals(sensor_lines(spark, folder)).unionByName(
        record_arrivals(feed_records(spark, folder))))
    return history.readings.read().select("sensor_id", "ts", "vc", "first_arrival", "copies")


READING_HISTORY_LOAD_SQL = f"""
WITH lines AS ({LINE_CHECKS_SQL.format(table="sensor_lines")}
  SELECT parts[1] AS sensor_id, CAST(parts[2] AS BIGINT) AS ts, CAST(parts[3] AS INTEGER) AS vc,
         received_at AS arrived FROM g WHERE reason IS NULL),
records AS ({TOPIC_READING_INGEST_SQL}),
every AS (SELECT * FROM lines UNION ALL SELECT sensor_id, ts, vc, record_time FROM records)
SELECT sensor_id, ts, vc, min(arrived) AS first_arrival, count(*) AS copies FROM every GROUP BY ALL
"""

"""Jobs over sensor lines consumed from a message log (``feed_records``).

Records have the shape of Spark's Kafka source: ``key``, ``value`` (bytes),
``topic``, ``partition``, ``offset``, ``timestamp``, ``timestampType``. A
record is identified by ``(topic, partition, offset)``; a consumer restart
can deliver a record twice, so jobs keep one copy per identity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.functions.lines import with_parsed_line
from gaugeflow.sources.tables import read_table

RECORD_ID = ["topic", "partition", "offset"]
MAIN_TOPIC = "sensor-readings"
RETRY_TOPIC = "sensor-readings-retry"

REASON_NULL = "null"
REASON_UTF8 = "utf8"


def feed_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_records")


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record identity; redelivered copies are identical rows."""
    return records.dropDuplicates(RECORD_ID)


def value_text(value: str = "value") -> Column:
    """The value's bytes decoded as UTF-8, each invalid sequence as U+FFFD."""
    return F.make_valid_utf8(F.col(value).cast("string"))


def with_decoded_reading(records: DataFrame) -> DataFrame:
    """Add ``line``, the parsed ``sensor_id, ts, vc`` and a ``reason`` for rejects.

    A record is rejected if its value is null (a delete) or not valid UTF-8,
    or if the decoded line fails the sensor line checks.
    """
    raw = F.col("value").cast("string")
    decoded = records.withColumn(
        "_why", F.when(F.col("value").isNull(), F.lit(REASON_NULL))
        .when(~F.is_valid_utf8(raw), F.lit(REASON_UTF8))).withColumn(
        "line", F.when(F.col("_why").isNull(), raw))
    parsed = with_parsed_line(decoded, "line")
    return (parsed.withColumn("reason", F.coalesce(F.col("_why"), F.col("reason")))
            .drop("_why"))


def accepted_readings(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNull()).select(
        "topic", "partition", "offset", F.col("timestamp").alias("record_time"),
        "sensor_id", "ts", "vc")


def rejected_records(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", F.col("timestamp").alias("record_time"),
        value_text().alias("value"), "reason")


def topic_reading_ingest_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted readings from both topics, once per record (batch form)."""
    return accepted_readings(with_decoded_reading(distinct_records(feed_records(spark, folder))))


TOPIC_READING_INGEST_SQL = """
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM feed_records),
t AS (SELECT * FROM (SELECT *, try(decode(value)) AS line FROM d WHERE value IS NOT NULL)
      WHERE line IS NOT NULL),
f AS (SELECT *, string_split(line, ',') AS parts FROM t)
SELECT topic, "partition", "offset", "timestamp" AS record_time, parts[1] AS sensor_id,
       CAST(parts[2] AS BIGINT) AS ts, CAST(parts[3] AS INTEGER) AS vc
FROM f
WHERE len(parts) >= 3
  AND regexp_full_match(parts[2], '[+-]?[0-9]+') AND TRY_CAST(parts[2] AS BIGINT) IS NOT NULL
  AND regexp_full_match(parts[3], '[+-]?[0-9]+') AND TRY_CAST(parts[3] AS INTEGER) IS NOT NULL
"""

"""Jobs over the shared tables: events, customers and orders, documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gaugeflow.functions.tokens import split_file_lines, split_tokens
from gaugeflow.operators import windows
from gaugeflow.operators.combine import keyed_join


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def epoch_seconds(df: DataFrame, ts: str) -> Column:
    """Whole epoch seconds of ``ts``, rounded down (also before 1970).

    A ``timestamp_ntz`` column is read as UTC wall-clock time, independent
    of the session time zone; a zoned timestamp is an instant already.
    """
    if isinstance(df.schema[ts].dataType, T.TimestampNTZType):
        epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
        micros = F.timestamp_diff("MICROSECOND", epoch, F.col(ts))
    else:
        micros = F.unix_micros(F.col(ts))
    return ((micros - F.pmod(micros, F.lit(1_000_000))) / 1_000_000).cast("bigint")


def event_type_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Events of each type per one-hour event-time window, bounds as UTC strings."""
    events = _table(spark, folder, "events").where(F.col("ts").isNotNull())
    events = events.select(F.col("event_type").alias("id"), epoch_seconds(events, "ts").alias("s"))
    return windows.window_report(events, "id", "s", 3600)


EVENT_TYPE_HOURLY_COUNTS_SQL = """
WITH r AS (SELECT event_type AS id, epoch_us(ts) // 1000000 // 3600 * 3600 AS w
           FROM events WHERE ts IS NOT NULL)
SELECT id,
       strftime(make_timestamp(w * 1000000), '%Y-%m-%d %H:%M:%S.%g') AS window_start,
       strftime(make_timestamp((w + 3600) * 1000000), '%Y-%m-%d %H:%M:%S.%g') AS window_end,
       count(*) AS n
FROM r GROUP BY id, w
"""


def customer_order_join(spark: SparkSession, folder: str) -> DataFrame:
    """Orders paired with their customer on the customer key."""
    customers = _table(spark, folder, "customer").select(
        F.col("c_custkey").alias("custkey"), "c_name")
    orders = _table(spark, folder, "orders").select(
        "o_orderkey", F.col("o_custkey").alias("custkey"), "o_totalprice")
    joined = keyed_join(orders, customers, "custkey",
                        ["o_orderkey", "custkey", "c_name", "o_totalprice"])
    return joined.withColumnRenamed("custkey", "c_custkey")


CUSTOMER_ORDER_JOIN_SQL = """
SELECT o.o_orderkey, c.c_custkey, c.c_name, o.o_totalprice
FROM orders o JOIN customer c ON c.c_custkey = o.o_custkey
"""


def click_purchase_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every click paired with every purchase of the same user."""
    events = _table(spark, folder, "events").select("event_id", "user_id", "event_type")
    clicks = events.where(F.col("event_type") == "click").select(
        "user_id", F.col("event_id").alias("click_id"))
    purchases = events.where(F.col("event_type") == "purchase").select(
        "user_id", F.col("event_id").alias("purchase_id"))
    return keyed_join(clicks, purchases, "user_id", ["user_id", "click_id", "purchase_id"])


CLICK_PURCHASE_JOIN_SQL = """
SELECT c.user_id, c.event_id AS click_id, p.event_id AS purchase_id
FROM events c JOIN events p ON c.user_id = p.user_id
WHERE c.event_type = 'click' AND p.event_type = 'purchase'
"""


def text_word_counts(lines: DataFrame, line: str = "line") -> DataFrame:
    """Occurrences of every space-separated token over all ``lines``."""
    return (lines.select(F.explode(split_tokens(line)).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def document_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word count over all documents, each text read as the lines of a file."""
    lines = (_table(spark, folder, "documents")
             .select(F.explode(split_file_lines("text")).alias("line")))
    return text_word_counts(lines)


def _token_sql(lines_table: str) -> str:
    # Tokens of each line: split on single spaces after removing trailing
    # spaces; a non-empty line of only spaces has no tokens.
    return f"""
SELECT unnest(CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
                   ELSE string_split(rtrim(line, ' '), ' ') END) AS word
FROM {lines_table}
"""


DOCUMENT_WORD_COUNT_SQL = """
WITH d AS (
  SELECT CASE WHEN text LIKE '%' || chr(10) THEN text[1:length(text) - 1] ELSE text END AS body
  FROM documents WHERE text IS NOT NULL AND text <> ''),
l AS (SELECT unnest(string_split(body, chr(10))) AS line FROM d),
t AS (""" + _token_sql("l") + """)
SELECT word, count(*) AS n FROM t GROUP BY word
"""

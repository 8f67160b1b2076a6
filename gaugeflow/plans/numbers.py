"""Jobs over the three integer line feeds (``number_lines``).

A line is an integer only if it is an optional sign and ASCII digits within
signed 32 bits; see :mod:`gaugeflow.functions.integers`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.functions.integers import parse_int
from gaugeflow.operators import layout, routing
from gaugeflow.operators.combine import union_all
from gaugeflow.session import work_root
from gaugeflow.sources.tables import read_table

FEEDS = ("odd-gauge", "even-gauge", "manual")


def number_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "number_lines")


def write_routes(routed: DataFrame, out: str) -> None:
    """Write each route as its own output folder, ``route=<name>`` under ``out``."""
    routed.write.mode("overwrite").partitionBy("route").parquet(out)


def read_routes(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).select("seq", "route", "line")


def half_zero_side_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Main output plus two side outputs by the rule ``v / 2 == 0`` (truncating)."""
    routed = routing.route_integer_lines(number_lines(spark, folder), routing.half_zero_route)
    out = work_root(spark, "half_zero_side_outputs")
    write_routes(routed, out)
    return read_routes(spark, out)


_INT_LINE = r"regexp_full_match(line, '[+-]?[0-9]+') AND TRY_CAST(line AS INTEGER) IS NOT NULL"

HALF_ZERO_SIDE_OUTPUTS_SQL = f"""
SELECT seq,
       CASE WHEN NOT ({_INT_LINE}) THEN 'main'
            WHEN trunc(TRY_CAST(line AS BIGINT) / 2) = 0 THEN 'odd' ELSE 'even' END AS route,
       line
FROM number_lines
"""


def parity_side_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Odd numbers, even numbers and everything else, as three outputs."""
    routed = routing.route_integer_lines(number_lines(spark, folder), routing.parity_route)
    out = work_root(spark, "parity_side_outputs")
    write_routes(routed, out)
    return read_routes(spark, out)


PARITY_SIDE_OUTPUTS_SQL = f"""
SELECT seq,
       CASE WHEN NOT ({_INT_LINE}) THEN 'main'
            WHEN TRY_CAST(line AS BIGINT) % 2 <> 0 THEN 'odd' ELSE 'even' END AS route,
       line
FROM number_lines
"""


def feed_integers(df: DataFrame, feed: str) -> DataFrame:
    """The integer lines of one feed as ``seq, feed, value``; other lines left out."""
    return (df.where(F.col("feed") == feed)
            .select("seq", "feed", parse_int("line").alias("value"))
            .where(F.col("value").isNotNull()))


def three_feed_union(spark: SparkSession, folder: str) -> DataFrame:
    """The odd-gauge, even-gauge and manual feeds merged into one stream of integers."""
    lines = number_lines(spark, folder)
    return union_all(*[feed_integers(lines, feed) for feed in FEEDS])


THREE_FEED_UNION_SQL = f"""
SELECT seq, feed, CAST(line AS INTEGER) AS value FROM number_lines
WHERE feed IN ('odd-gauge', 'even-gauge', 'manual') AND {_INT_LINE}
"""


def mod_two_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Integer lines placed in partition ``value mod 2`` of exactly two partitions."""
    ints = (number_lines(spark, folder)
            .select("seq", "line", parse_int("line").alias("value"))
            .where(F.col("value").isNotNull()))
    return layout.by_modulo(ints, "value", 2)


MOD_TWO_PARTITION_SQL = f"""
SELECT seq, line, CAST(line AS INTEGER) AS value,
       CAST(((CAST(line AS BIGINT) % 2) + 2) % 2 AS INTEGER) AS partition
FROM number_lines WHERE {_INT_LINE}
"""

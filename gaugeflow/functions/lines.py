"""Parsing ``id,ts,vc`` sensor lines into typed columns.

The line is split at every comma. It needs at least three fields, not counting
empty ones at its end; the second must be a strict 64-bit integer (event time, epoch seconds) and the third a
strict 32-bit integer (water level). Nothing is trimmed, extra fields are
ignored and the id is the first field exactly, possibly empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.integers import parse_int, parse_long

# Reject reasons, in the order the checks run.
REASON_FIELDS = "fields"
REASON_TS = "ts"
REASON_VC = "vc"


def line_fields(line: Column | str) -> Column:
    line = F.col(line) if isinstance(line, str) else line
    return F.split(line, ",", -1)


def with_parsed_line(df: DataFrame, line: str = "line", prefix: str = "_p_") -> DataFrame:
    """Add ``sensor_id``, ``ts``, ``vc`` and ``reason`` parsed from ``line``.

    ``reason`` is null for a valid line, else the first failed check:
    ``fields``, ``ts`` or ``vc``. Parsed values of an invalid line are null.
    """
    fields = f"{prefix}fields"
    out = df.withColumn(fields, line_fields(line))
    ts = parse_long(F.get(F.col(fields), 1))
    vc = parse_int(F.get(F.col(fields), 2))
    filled = F.size(F.split(F.rtrim(F.col(line), F.lit(",")), ","))
    reason = (F.when(F.col(line).isNull() | (filled < 3), F.lit(REASON_FIELDS))
              .when(ts.isNull(), F.lit(REASON_TS))
              .when(vc.isNull(), F.lit(REASON_VC)))
    out = out.withColumn("reason", reason)
    valid = F.col("reason").isNull()
    return (out
            .withColumn("sensor_id", F.when(valid, F.get(F.col(fields), 0)))
            .withColumn("ts", F.when(valid, ts))
            .withColumn("vc", F.when(valid, vc))
            .drop(fields))


def parse_lines(df: DataFrame, line: str = "line", keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Valid lines of ``df`` as ``keep`` columns plus ``sensor_id, ts, vc``."""
    parsed = with_parsed_line(df, line)
    return (parsed.where(F.col("reason").isNull())
            .select(*keep, "sensor_id", "ts", "vc"))


def reject_lines(df: DataFrame, line: str = "line", keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Invalid lines of ``df`` with the line itself and the first failed check."""
    parsed = with_parsed_line(df, line)
    return (parsed.where(F.col("reason").isNotNull())
            .select(*keep, F.col(line).alias("line"), "reason"))

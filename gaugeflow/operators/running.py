"""Running folds per key in arrival order, one output per input row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.tokens import split_tokens
from gaugeflow.operators.ordered import Running, running


def running_reduce(df: DataFrame, key: str = "sensor_id", order: str = "seq",
                   ts: str = "ts", value: str = "vc",
                   partitions: int | None = None) -> DataFrame:
    """After every row: its own ``ts`` and the 64-bit running sum of ``value``.

    This is the fold ``(acc, row) -> (row.id, row.ts, acc.vc + row.vc)``: the
    time is that of the last row to arrive, not the largest. Nulls are
    skipped, and the sum stays null while every value so far is null.
    """
    base = df.select(order, key, ts, value)
    out = running(base, order, [Running(f"{value}_sum", "sum", value)], keys=[key],
                  partitions=partitions)
    return out.select(order, key, ts, f"{value}_sum")


def tokens_in_order(lines: DataFrame, line: str = "line",
                    keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per token: ``keep`` columns, 0-based ``pos`` and the ``word``."""
    return lines.select(*keep, F.posexplode(split_tokens(line)).alias("pos", "word"))


def running_word_count(tokens: DataFrame, order: list[str], word: str = "word",
                       partitions: int | None = None) -> DataFrame:
    """Add ``n``: occurrences of the token's word at or before it in ``order``.

    ``order`` lists the columns that sort tokens (file, line, position),
    compared left to right.
    """
    return running(tokens, order, [Running("n", "count")], keys=[word], partitions=partitions)

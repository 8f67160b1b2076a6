"""As-of joins: for each row, the one row of another table that is nearest in time.

An equi-join on the key with a condition on time compares every row with all
rows of its key. Here both sides are lined up by key and time instead, and the
nearest match so far is carried along by :mod:`gaugeflow.operators.ordered`.
The work grows with the rows of both sides, however many share a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.operators.ordered import Running, running

_AT, _SIDE, _FOUND = "_at", "_side", "_found"


def asof_join(left: DataFrame, right: DataFrame, key: str, left_time: Column, right_time: Column,
              order: list[str], columns: list[str], after: bool = False, match: str = "match",
              partitions: int | None = None, once: bool = False) -> DataFrame:
    """Add ``match``, a struct of the ``columns`` of the nearest ``right`` row, to every ``left`` row.

    Rows match within the same ``key``. The nearest is the latest right row at or
    before ``left_time``, or with ``after`` the first one later than it. Times are
    whole numbers in one unit; right rows of equal time are ranked by ``order``,
    which decides alone (it must agree with the time). A left row without a match,
    a key or a time keeps a null ``match``. With ``once``, one of equal left rows stays;
    they lie next to each other anyway, so this takes no further shuffle.
    """
    sign = -1 if after else 1
    found = F.struct(*order, *(c for c in columns if c not in order))
    events = (right.where(F.col(key).isNotNull() & right_time.isNotNull())
              .select(F.col(key), (right_time * sign).alias(_AT), F.lit(1 if after else 0).alias(_SIDE),
                      found.alias(_FOUND)))
    rows = left.select("*", F.when(F.col(key).isNotNull(), left_time * sign).alias(_AT),
                       F.lit(0 if after else 1).alias(_SIDE), F.lit(True).alias("_left"))
    nearest = Running(match, "min" if after else "max", _FOUND)
    lines, specs = [_AT, _SIDE], [nearest]
    if once:
        lines += [c for c in left.columns if c != key]
        rows = rows.withColumn("_row", F.struct(*lines))
        specs.append(Running("_previous", "max_before", "_row"))
    lined_up = running(rows.unionByName(events, allowMissingColumns=True), lines, specs,
                       keys=[key], partitions=partitions)
    if once:
        lined_up = lined_up.where(~F.col("_row").eqNullSafe(F.col("_previous")))
    known = F.col(_AT).isNotNull() & F.col(match).isNotNull()
    return lined_up.where("_left").select(*left.columns, F.when(known, F.struct(
        *(F.col(f"{match}.{c}").alias(c) for c in columns))).alias(match))

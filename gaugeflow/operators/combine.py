"""Merging and joining inputs: unions, two-function merges and keyed joins."""

from __future__ import annotations

from functools import reduce
from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(*inputs: DataFrame) -> DataFrame:
    """N-way union by column name; duplicates kept, no order across inputs.

    All inputs must be batch or all streaming: Spark rejects a mix.
    """
    if not inputs:
        raise ValueError("union_all needs at least one input")
    kinds = {df.isStreaming for df in inputs}
    if len(kinds) > 1:
        raise ValueError("union_all inputs must be all batch or all streaming")
    return reduce(lambda a, b: a.unionByName(b), inputs)


def co_map(first: DataFrame, second: DataFrame,
           first_fn: Callable[[DataFrame], DataFrame],
           second_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Map two differently typed inputs to one type, each with its own function.

    ``first_fn`` and ``second_fn`` are projections giving the same columns;
    the results are merged as one DataFrame.
    """
    return union_all(first_fn(first), second_fn(second))


def keyed_join(left: DataFrame, right: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Inner equi-join on ``key`` over all rows of both sides, many to many.

    Null keys never match. The strategy (broadcast of a side under the size
    threshold, else sort-merge with adaptive skew splitting) is left to the
    planner, which checks the sizes at run time.
    """
    l = left.where(F.col(key).isNotNull()).alias("l")
    r = right.where(F.col(key).isNotNull()).alias("r")
    joined = l.join(r, F.col(f"l.{key}") == F.col(f"r.{key}"), "inner")
    out = []
    for name in columns:
        if name == key:
            out.append(F.col(f"l.{key}").alias(key))
        elif name in left.columns:
            out.append(F.col(f"l.{name}").alias(name))
        else:
            out.append(F.col(f"r.{name}").alias(name))
    return joined.select(*out)


def spread_join(left: DataFrame, right: DataFrame, key: str, columns: list[str], spread_by: str,
                parts: int) -> DataFrame:
    """:func:`keyed_join` that deals the ``right`` rows of each key out over ``parts`` tasks.

    Each ``left`` row goes to all of them, so ``left`` should be the side with few
    rows for a key. ``spread_by`` is a column of ``right`` that differs within a
    key. Meant for streams, whose join state can't be split at run time.
    """
    part = "_part"
    keyed = F.struct(key, part)
    everywhere = left.where(F.col(key).isNotNull()).withColumn(
        part, F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    dealt = right.where(F.col(key).isNotNull()).withColumn(
        part, F.pmod(F.hash(spread_by), F.lit(parts)))
    joined = keyed_join(everywhere.withColumn("_keyed", keyed), dealt.withColumn("_keyed", keyed),
                        "_keyed", ["_keyed", *(c for c in columns if c != key)])
    return joined.select(*(F.col(f"_keyed.{key}").alias(key) if c == key else F.col(c) for c in columns))

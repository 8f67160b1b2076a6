"""Stateless row operators: projections, filters, expansions and routing.

These are plain column expressions, so the same call works on batch and
streaming DataFrames and stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.integers import parse_int

ROUTE_ODD = "odd"
ROUTE_EVEN = "even"
ROUTE_MAIN = "main"


def keep_level(df: DataFrame, level: int = 1, column: str = "vc") -> DataFrame:
    """Rows whose ``column`` equals ``level``; a null never matches."""
    return df.where(F.col(column).eqNullSafe(level))


def expand_by_sensor(df: DataFrame, level_only: str, level_and_time: str,
                     key: str = "sensor_id", seq: str = "seq") -> DataFrame:
    """Zero, one or two rows per reading, chosen by its sensor id.

    A reading of ``level_only`` gives ``(0, 'vc', vc)``; one of
    ``level_and_time`` gives that row and then ``(1, 'ts', ts)``; any other
    gives nothing. Ids match exactly.
    """
    level = F.struct(F.lit("vc").alias("kind"), F.col("vc").cast("bigint").alias("value"))
    time = F.struct(F.lit("ts").alias("kind"), F.col("ts").cast("bigint").alias("value"))
    items = (F.when(F.col(key) == level_only, F.array(level))
             .when(F.col(key) == level_and_time, F.array(level, time)))
    return (df.where(F.col(key).isin(level_only, level_and_time))
            .select(seq, key, F.posexplode(items).alias("pos", "item"))
            .select(seq, key, "pos", F.col("item.kind").alias("kind"),
                    F.col("item.value").alias("value")))


def parity_route(value: Column) -> Column:
    """``odd``/``even`` by true parity of an integer column, ``main`` when null."""
    return (F.when(value.isNull(), F.lit(ROUTE_MAIN))
            .when(F.pmod(value, F.lit(2)) == 1, F.lit(ROUTE_ODD))
            .otherwise(F.lit(ROUTE_EVEN)))


def half_zero_route(value: Column) -> Column:
    """``odd`` when ``value / 2`` truncated toward zero is 0 (so -1, 0, 1), else ``even``.

    This mirrors a split rule that tests ``v / 2 == 0``; non-integers go to ``main``.
    """
    return (F.when(value.isNull(), F.lit(ROUTE_MAIN))
            .when((value.cast("bigint") / 2).cast("bigint") == 0, F.lit(ROUTE_ODD))
            .otherwise(F.lit(ROUTE_EVEN)))


def route_integer_lines(df: DataFrame, rule, line: str = "line",
                        seq: str = "seq") -> DataFrame:
    """Tag each line with the route ``rule`` gives its strict 32-bit integer."""
    return df.select(seq, rule(parse_int(line)).alias("route"), line)


def split_routes(routed: DataFrame, routes: tuple[str, ...] = (ROUTE_MAIN, ROUTE_ODD, ROUTE_EVEN),
                 column: str = "route") -> dict[str, DataFrame]:
    """One DataFrame per route: the side outputs of a routing step."""
    return {name: routed.where(F.col(column) == name) for name in routes}

"""Exact running aggregates in arrival order, without a single hot task.

Running results (a running sum per sensor, the row number inside a key, the
largest event time seen so far across all sensors) are prefix computations
over an order column. A plain window puts a whole key, or the whole table for
a prefix over all rows, into one task, so a hot key holding a third of the
rows would run on one core.

Here the order is cut into ranges of about equally many rows. The rows of a
hot key (or all rows, without a key) are windowed range by range. What a range
misses are the totals of its key over earlier ranges; these come from a
map-side aggregate and enter the range as one more row that sorts before all
others, so the same window carries on from them. The rows are shuffled once,
and no row passes through Python or is written anywhere. A large table is dealt
over more tasks than usual, so that what one of them sorts does not grow with it.

Only the cut points and the hashes of the hot keys are fixed beforehand, from
a count and a small sample. There are at most as many of each as ranges, and
wherever the cuts fall, the results are the same.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A range of fewer rows than this is not worth a task of its own.
ROWS_PER_RANGE = 200_000
# The cut points are part of the query's plan, which this keeps small.
MOST_RANGES = 4000
SAMPLES_PER_RANGE = 50
_RANGE, _CARRIED = "_range", "_carried"
# Parts are dealt out by hash, so one task can get several; small ones even that out.
ROWS_PER_PART = 50_000
PART = "_part"


@dataclass(frozen=True)
class Running:
    """One running aggregate.

    ``kind`` is ``count`` (rows so far), ``sum`` (64-bit sum of non-null values
    so far; null while all are null), ``max`` or ``min`` (largest or smallest
    value so far) or ``max_before`` (largest value among strictly earlier rows;
    null for the first row). The column of these three may have any type that can
    be compared, also a struct whose first field decides and whose others come
    along. ``column`` is unused for ``count``.
    """

    name: str
    kind: str
    column: str | None = None

    def value(self) -> Column:
        """What one row adds."""
        if self.kind == "count":
            return F.lit(1).cast("bigint")
        if self.kind == "sum":
            return F.col(self.column).cast("bigint")
        if self.kind in ("max", "min", "max_before"):
            return F.col(self.column)
        raise ValueError(f"unknown running aggregate kind {self.kind!r}")

    def total(self, value: str) -> Column:
        return {"max": F.max, "max_before": F.max, "min": F.min}.get(self.kind, F.sum)(value)


def range_of(order: Column, cuts: list) -> Column:
    """How many of the sorted ``cuts`` are at or below ``order`` (null: none), by binary search."""
    if not cuts:
        return F.lit(0)
    known = F.array(*(F.lit(cut) for cut in cuts))
    steps = [1 << bit for bit in reversed(range(len(cuts).bit_length()))]
    return F.aggregate(
        F.array(*(F.lit(step) for step in steps)), F.lit(0),
        lambda at, step: at + F.when(F.get(known, at + step - 1) <= order, step).otherwise(0))


def cut_points(df: DataFrame, order: str, ranges: int, rows: int) -> list:
    """Values that cut ``order`` into at most ``ranges`` parts of about equally many of its ``rows``."""
    share = min(1.0, SAMPLES_PER_RANGE * ranges / rows)
    seen = sorted(r[0] for r in df.select(order).sample(share, seed=1).where(F.col(order).isNotNull())
                  .collect())
    return sorted({seen[len(seen) * i // ranges] for i in range(1, ranges)}) if seen else []


def in_parts(df: DataFrame, order: list[str], expand: Callable[[DataFrame, list[str]], DataFrame],
             parts: int | None = None) -> tuple[DataFrame, int]:
    """Add ``_part``, which rises with ``order``, and bring the rows of a part together.

    For rows that ``expand`` turns into many, such as lines into words. Parts hold about
    equally many expanded rows, and only the few rows before that are shuffled: what is
    then worked out by part, or by part and key, stays in its task. ``expand`` gets the
    rows and the columns to keep. Also tells the number of parts; a single one is not
    dealt out.
    """
    expanded = expand(df, order)
    rows = expanded.count()
    if parts is None:
        parts = min(MOST_RANGES, rows // ROWS_PER_PART + 1)
    if parts < 2 or rows == 0:
        return df.withColumn(PART, F.lit(0)), 1
    place = F.struct(*order)
    kind = df.select(place.alias("place")).schema["place"].dataType
    cuts = cut_points(expanded.dropna(subset=order).select(place.alias("place")), "place", parts, rows)
    literals = [F.struct(*(F.lit(value) for value in cut)).cast(kind) for cut in cuts]
    return df.withColumn(PART, range_of(place, literals)).repartition(parts, PART), parts


def with_ranges(df: DataFrame, keys: list[str], order: str,
                partitions: int | None = None) -> tuple[DataFrame, bool, int]:
    """Add ``_range``: the part of ``order`` in which a row of a hot key falls, else -1.

    A key is hot if it has more rows than a range. No key and range together
    hold many more rows than an even share, except where ``order`` itself ties.
    Also tells whether any key is cut at all, and the number of ranges.
    """
    rows = 0 if partitions == 1 else df.count()
    if partitions is None:
        partitions = min(MOST_RANGES, rows // ROWS_PER_RANGE + 1)
    whole = df.withColumn(_RANGE, F.lit(-1)), False, partitions
    if partitions < 2 or rows == 0:
        return whole
    hot = F.lit(True)
    if keys:
        key = F.xxhash64(*keys)
        # At most `partitions` keys can have more than an even share of the rows.
        largest = (df.groupBy(key.alias("key")).count().orderBy(F.desc("count")).limit(partitions)
                   .where(F.col("count") > rows // partitions).collect())
        if not largest:
            return whole
        hot = key.isin([r["key"] for r in largest])
    cuts = cut_points(df, order, partitions, rows)
    return df.withColumn(_RANGE, F.when(hot, range_of(F.col(order), cuts)).otherwise(-1)), True, partitions


def running(df: DataFrame, order: str | list[str], specs: list[Running],
            keys: list[str] | tuple = (), partitions: int | None = None) -> DataFrame:
    """Add the running aggregates ``specs`` to every row of ``df``.

    Rows are taken in ascending ``order`` (one column or a list compared
    left to right, nulls first) within each combination of ``keys`` (all rows
    together when ``keys`` is empty). ``order`` must be unique within a key. The
    input's columns are kept; select what you need first, since every kept
    column is shuffled.

    ``partitions`` is the number of ranges, by default as many as the rows
    need. For a stream, call this on each micro-batch inside ``foreachBatch``.
    """
    if df.isStreaming:
        raise ValueError("running() needs a batch DataFrame; apply it per micro-batch")
    keys, order = list(keys), [order] if isinstance(order, str) else list(order)
    values = [f"_value{i}" for i in range(len(specs))]
    named = list(zip(specs, values, strict=True))
    ranged, cut, ranges = with_ranges(df, keys, order[0], partitions)
    rows = ranged.select("*", *(spec.value().alias(v) for spec, v in named), F.lit(False).alias(_CARRIED))
    if cut:
        totals = rows.where(F.col(_RANGE) >= 0).groupBy(*keys, _RANGE).agg(
            *(spec.total(v).alias(v) for spec, v in named))
        earlier = Window.partitionBy(*keys).orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
        carried = totals.select(*keys, _RANGE, *(spec.total(v).over(earlier).alias(v) for spec, v in named),
                                F.lit(True).alias(_CARRIED)).where(F.col(_RANGE) > 0)
        rows = rows.unionByName(carried, allowMissingColumns=True)
    if ranges > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        rows = rows.repartition(ranges, *keys, _RANGE)

    upto = Window.partitionBy(*keys, _RANGE).orderBy(F.desc(_CARRIED), *order)
    before = upto.rowsBetween(Window.unboundedPreceding, -1)
    upto = upto.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.select("*", *(
        spec.total(v).over(before if spec.kind == "max_before" else upto).alias(spec.name)
        for spec, v in named)).where(~F.col(_CARRIED)).select(
        *df.columns, *(spec.name for spec in specs))


def running_max(df: DataFrame, order: str, column: str, name: str, inclusive: bool = True,
                partitions: int | None = None) -> DataFrame:
    """Add ``name``: the largest ``column`` among rows up to (or before) this one."""
    kind = "max" if inclusive else "max_before"
    return running(df, order, [Running(name, kind, column)], partitions=partitions)

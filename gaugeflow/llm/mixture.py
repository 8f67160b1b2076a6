"""Mixing sources to target weights: which documents a training mix takes, and how often.

Every document gets a fixed random hash. A source's documents below a threshold
are taken, so a larger budget only adds to a smaller one and no table is sorted.
The threshold is found from a histogram of words by hash; only the bucket that
holds the boundary is split further.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeflow.llm.storage import stored, table

WORD = r"[^\x20\x09-\x0D]+"
HASH_BITS = 60
LEVEL_BITS = 12
MOST_COPIES = 3
SOURCE_WEIGHTS = (5, 2, 1)


def sized(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          source_col: str = "source") -> DataFrame:
    """``id``, ``source``, ``size`` in words (null text: 0) and the ``hash`` of every row.

    The hash depends on id and text alone. Rows equal in both are copies that a
    mix takes or leaves together.
    """
    words = F.regexp_count(F.col(text_col), F.lit(WORD))
    mixed = F.xxhash64(F.col(id_col), F.col(text_col))
    return documents.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        F.coalesce(words, F.lit(0)).cast("long").alias("size"),
        F.shiftrightunsigned(mixed, 64 - HASH_BITS).alias("hash"))


def repeating_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """``sources`` with a ``weight``: the given ones in turn, by name in code point order, null last.

    One row for each source is numbered in one task.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.array(*(F.lit(float(w)) for w in weights))
    return sources.withColumn("weight", F.get(turn, F.pmod(place, F.lit(len(weights)))))


def source_targets(sources: DataFrame, budget: float = 1.0,
                   most_copies: int = MOST_COPIES) -> DataFrame:
    """Add the ``target`` of each source: words by ``weight``, at most ``most_copies`` its ``size``.

    All targets sum to ``budget`` times all words. What a small source can't give
    is shared by the weights of the others. The common level (target per unit of
    weight) is the highest that any source, in order of how soon it is used up,
    would set for itself and all later ones.
    """
    most = F.col("size") * F.lit(float(most_copies))
    soonest = Window.orderBy(most / F.col("weight"), F.col("source").asc_nulls_last())
    spent = F.coalesce(F.sum(most).over(soonest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(soonest.rowsBetween(0, Window.unboundedFollowing))
    everything = F.sum("size").over(Window.partitionBy())
    levels = sources.withColumn("own_level", (everything * F.lit(float(budget)) - spent) / left)
    level = F.max("own_level").over(Window.partitionBy())
    return levels.withColumn("target", F.least(most, level * F.col("weight"))).drop("own_level")


def _bucket(bits: int) -> Column:
    return F.shiftright("hash", HASH_BITS - bits)


def thresholds(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """``source`` and ``below``: documents with a smaller hash sum to about ``rest`` words.

    Each round splits one bucket of each source, the one in which the sum passes
    ``rest``, until it holds a single hash. That last document is taken if this
    comes closer to ``rest``.
    """
    edges = sources.where("rest > 0").select("source", "rest", F.lit(0).cast("long").alias("bucket"))
    bits = 0
    while bits < HASH_BITS:
        inside = rows.withColumnRenamed("source", "s").join(
            edges, F.col("s").eqNullSafe(F.col("source")) & (_bucket(bits) == F.col("bucket")))
        bits += LEVEL_BITS
        histogram = inside.groupBy("source", "rest", _bucket(bits).alias("bucket")).agg(
            F.sum("size").alias("words"), F.min("hash").alias("low"), F.max("hash").alias("high"))
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("bucket")) - F.col("words")
        last = F.max(F.struct("bucket", (F.col("rest") - F.col("before")).alias("rest"),
                              "words", "low", "high"))
        edges = stored(histogram.withColumn("before", upto).where("before < rest")
                       .groupBy("source").agg(last.alias("edge")).select("source", "edge.*"),
                       "mixture-edges")
        if edges.where("low < high").isEmpty():
            break
    return edges.select("source", (F.col("low") + (2 * F.col("rest") >= F.col("words")).cast("long"))
                        .alias("below"))


def mix(documents: DataFrame, weights: DataFrame | tuple[float, ...], budget: float = 1.0,
        most_copies: int = MOST_COPIES, id_col: str = "doc_id", text_col: str = "text",
        source_col: str = "source") -> DataFrame:
    """How many words of each document a mix with the given source weights takes.

    ``weights`` is a table of ``source`` and a positive ``weight`` (sources that it
    lacks are left out of the mix), or weights that sources get in turn by name.
    Returns one row per input row: ``id_col``, ``size``, ``source_size``,
    ``target`` and ``taken``, a multiple of ``size``. A source whose target
    exceeds its size is taken whole as often as it fits, then up to its
    threshold once more. A null source is one of its own; null and empty texts
    have size 0. Other columns are not read.
    """
    rows = stored(sized(documents, id_col, text_col, source_col), "mixture-sizes")
    sources = rows.groupBy("source").agg(F.sum("size").alias("size"))
    if isinstance(weights, DataFrame):
        named = weights.select(F.col("source").alias("s"), F.col("weight").cast("double").alias("weight"))
        sources = sources.join(named, F.col("s").eqNullSafe(F.col("source"))).drop("s")
    else:
        sources = repeating_weights(sources, weights)
    whole = F.when(F.col("size") > 0, F.floor(F.col("target") / F.col("size"))).otherwise(0)
    sources = stored(source_targets(sources, budget, most_copies).withColumn("copies", whole)
                     .withColumn("rest", F.col("target") - F.col("copies") * F.col("size")),
                     "mixture-targets")
    limits = thresholds(rows, sources).withColumnRenamed("source", "t")
    plan = sources.join(limits, F.col("t").eqNullSafe(F.col("source")), "left").select(
        F.col("source").alias("s"), F.col("size").alias("source_size"), "target", "copies",
        F.coalesce("below", F.lit(0)).alias("below"))
    times = F.coalesce(F.col("copies") + (F.col("hash") < F.col("below")).cast("long"), F.lit(0))
    return rows.join(plan, F.col("s").eqNullSafe(F.col("source")), "left").select(
        F.col("id").alias(id_col), "size", "source_size", F.coalesce("target", F.lit(0.0)).alias("target"),
        (F.col("size") * times).cast("long").alias("taken"))


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources, weighted 5, 2 and 1 in turn, takes of each document."""
    return mix(table(spark, folder, "documents"), SOURCE_WEIGHTS)

"""Benchmark passages inside documents, found through a positional inverted index.

Plain DataFrame operations throughout. The index lists where each word of the
benchmark stands in the corpus. A benchmark window is looked up by its rarest
word; the lists of its other words, shifted by their place in the window, are
then intersected with the places found.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.storage import stored, table

WINDOW_WORDS = 10
BROADCAST_ROWS = 1_000_000
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def folded(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    text = F.coalesce(text, F.lit(""))
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``rows`` rows, else left to a shuffle join."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def benchmark_windows(benchmark: DataFrame, size: int, id_col: str = "item_id",
                      text_col: str = "text") -> DataFrame:
    """The distinct runs of ``size`` words, each with the items that hold it.

    A shorter item is one window; an item without words, text or id has none.
    """
    words = F.filter(F.split(folded(F.col(text_col)), SEPARATORS), lambda w: w != "")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    return (benchmark.where(F.col(id_col).isNotNull())
            .select(F.col(id_col).cast("string").alias("item"), words.alias("words"))
            .where(F.size("words") > 0)
            .select("item", F.explode(F.transform(
                starts, lambda s: F.slice("words", s, size))).alias("window"))
            .groupBy("window").agg(F.collect_set("item").alias("items"))
            .select(F.monotonically_increasing_id().alias("window_id"), "window", "items"))


def positional_index(documents: DataFrame, terms: DataFrame, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Postings ``term_id``, ``doc_id``, ``position`` of the words in ``terms``, in every text.

    The empty term marks where a text ends, and the gaps at its ends where
    separators stand outside any word, so that texts can be measured.
    """
    words = F.array_append(F.split(folded(F.col(text_col)), SEPARATORS), F.lit(""))
    return (documents.select(F.col(id_col).alias("doc_id"), F.posexplode(words)
                             .alias("position", "term"))
            .join(small(terms), "term").select("term_id", "doc_id", "position"))


def find_contamination(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS,
                       near: float = 0.8, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Per document id, how much of it repeats windows of the benchmark.

    Returns ``id_col``, ``n_words``, ``n_hit`` (words inside any exact
    window), ``items`` (sorted ids of the items with exact windows, as text)
    and ``n_near`` (places where a window's rarest word and at least ``near``
    of all its words stand right, but not all). A null text has no words, and
    an empty benchmark hits nothing. Rows that repeat an id are taken as
    copies of one document; rows without an id are left out.
    """
    windows = stored(benchmark_windows(benchmark, size), "benchmark-windows")
    places = windows.select("window_id", F.size("window").alias("length"),
                            F.posexplode("window").alias("offset", "term"))
    terms = stored(places.select("term").union(
        documents.sparkSession.createDataFrame([("",)], "term string")).distinct()
        .select("term", F.monotonically_increasing_id().alias("term_id")), "benchmark-terms")
    documents = documents.where(F.col(id_col).isNotNull())
    index = stored(positional_index(documents, terms, id_col, text_col), "benchmark-index")
    end = terms.where("term = ''").first().term_id

    known = places.join(terms, "term").select("window_id", "length", "offset", "term_id")
    found = index.where(F.col("term_id") != end).groupBy("term_id").agg(F.count("*").alias("n"))
    rarest = (known.join(found, "term_id").groupBy("window_id", "length")
              .agg(F.min(F.struct("n", "offset", "term_id")).alias("rarest"), F.count("*").alias("k"))
              .where(F.col("k") >= near * F.col("length"))
              .select("window_id", "length", "rarest.offset", "rarest.term_id"))
    spots = stored(index.join(small(rarest), "term_id").select(
        "window_id", "length", "doc_id", (F.col("position") - F.col("offset")).alias("start"))
        .distinct(), "benchmark-spots")

    wanted = (spots.join(small(known.drop("length")), "window_id")
              .withColumn("position", F.col("start") + F.col("offset")))
    nearby = index.join(small(spots.select("doc_id").distinct()), "doc_id", "left_semi")
    matched = (wanted.join(nearby, ["doc_id", "position", "term_id"], "left_semi")
               .groupBy("doc_id", "window_id", "start", "length").agg(F.count("*").alias("k"))
               .where(F.col("k") >= near * F.col("length")))
    matched = stored(matched, "benchmark-matches")
    exact = matched.where("k = length")

    hit = (exact.select("doc_id", F.explode(F.sequence(
        "start", F.col("start") + F.col("length") - 1)).alias("position")).distinct()
        .groupBy("doc_id").agg(F.count("*").alias("n_hit")))
    items = (exact.select("doc_id", "window_id").distinct().join(windows, "window_id")
             .select("doc_id", F.explode("items").alias("item"))
             .groupBy("doc_id").agg(F.array_sort(F.collect_set("item")).alias("items")))
    missed = (matched.where("k < length").groupBy("doc_id").agg(F.count("*").alias("n_near")))
    # Where a text ends, less the gaps outside its words.
    lengths = (index.where(F.col("term_id") == end).distinct().groupBy("doc_id")
               .agg((F.max("position") - F.count("*") + 1).alias("n_words")))
    return (lengths.join(hit.join(items, "doc_id"), "doc_id", "left").join(missed, "doc_id", "left")
            .select(F.col("doc_id").alias(id_col), "n_words",
                    F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near")))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats ten-word windows of the benchmark."""
    found = find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "n_near")

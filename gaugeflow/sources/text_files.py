"""Text files read as lines, with the file name and 1-based line number.

Lines are cut at line feeds only (``lineSep="\\n"``), so a carriage return
before a line feed stays part of its line; a final line feed does not start
another line. Spark's text reader gives no line numbers, so they are
derived: within a file split the rows come in file order, and
``monotonically_increasing_id`` numbers them consecutively inside a task. A
line's number is its position in its split plus the line count of the
file's earlier splits, taken from a small per-split table (one row per split,
not per line).
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gaugeflow.sources.tables import FILES_PER_BATCH

LINE_SCHEMA = T.StructType([T.StructField("value", T.StringType())])


def _relative(path_col, root: str):
    """``path_col``, a file's URI, as a plain path with everything up to ``root/`` removed."""
    tail = re.escape(root.rstrip("/").split(":", 1)[-1].lstrip("/"))
    path = F.url_decode(F.replace(path_col, F.lit("+"), F.lit("%2B")))
    return F.regexp_extract(path, f"(?s){tail}/(.*)$", 1)


def raw_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every file under ``root`` with its split and scan position."""
    return (spark.read.schema(LINE_SCHEMA).option("lineSep", "\n")
            .option("recursiveFileLookup", "true").text(root)
            .select(F.col("value").alias("line"),
                    F.col("_metadata.file_path").alias("_path"),
                    F.col("_metadata.file_block_start").alias("_block"),
                    F.monotonically_increasing_id().alias("_row")))


def number_lines(raw: DataFrame, root: str) -> DataFrame:
    """Add ``file_name`` (relative to ``root``) and ``line_no`` to ``raw_lines`` rows."""
    splits = (raw.groupBy("_path", "_block")
              .agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    numbered = raw.join(splits.select("_path", "_block", "_first", "_before"),
                        ["_path", "_block"])
    return numbered.select(
        _relative(F.col("_path"), root).alias("file_name"),
        (F.col("_before") + F.col("_row") - F.col("_first") + 1).cast("int").alias("line_no"),
        "line")


def read_text_lines(spark: SparkSession, root: str) -> DataFrame:
    """``file_name, line_no, line`` for every line of every file under ``root``."""
    return number_lines(raw_lines(spark, root), root)


def stream_text_lines(spark: SparkSession, root: str,
                      max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    """Files landing under ``root`` as a stream of raw lines with file metadata.

    Each file enters exactly one micro-batch, which takes at most
    ``max_files_per_trigger`` of them; :func:`number_lines` numbers a batch's
    lines inside ``foreachBatch``.
    """
    reader = (spark.readStream.schema(LINE_SCHEMA).option("lineSep", "\n")
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(root).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"))

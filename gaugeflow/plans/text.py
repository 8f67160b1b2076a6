"""Jobs over lines of text: tokens, word counts, running word counts.

Tokens follow :mod:`gaugeflow.functions.tokens`: cut at single spaces, empty
tokens kept except trailing ones, exact comparison (case and Unicode form
matter).
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeflow.operators.running import running_word_count, tokens_in_order
from gaugeflow.plans.shared import text_word_counts
from gaugeflow.sources.tables import read_table
from gaugeflow.sources.text_files import raw_lines, read_text_lines


def text_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "text_lines")


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token of every line, with its 0-based position."""
    return tokens_in_order(text_lines(spark, folder)).withColumnRenamed("word", "token")


TOKENS_SQL = """
WITH s AS (
  SELECT line_id, file_name, line_no,
         CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS toks
  FROM text_lines),
t AS (SELECT line_id, file_name, line_no, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos,
             unnest(toks) AS token FROM s)
"""

TOKENIZE_LINES_SQL = TOKENS_SQL + "SELECT line_id, pos, token FROM t"

WORD_COUNT_SQL = TOKENS_SQL + "SELECT token AS word, count(*) AS n FROM t GROUP BY token"

RUNNING_WORD_COUNT_IN_FILE_ORDER_SQL = TOKENS_SQL + """
SELECT line_id, pos, token AS word,
       row_number() OVER (PARTITION BY token ORDER BY file_name, line_no, pos) AS n
FROM t
"""

RUNNING_WORD_COUNT_IN_LINE_ORDER_SQL = TOKENS_SQL + """
SELECT line_id, pos, token AS word,
       row_number() OVER (PARTITION BY token ORDER BY line_id, pos) AS n
FROM t
"""


def folder_word_count(spark: SparkSession, inbox: str) -> DataFrame:
    """Word count over all lines of all text files under ``inbox``, in one batch."""
    return text_word_counts(raw_lines(spark, inbox).select("line"))


def folder_running_word_count(spark: SparkSession, inbox: str) -> DataFrame:
    """For every token of the files under ``inbox``: its word's running count.

    Order is file name, then line number, then token position.
    """
    lines = read_text_lines(spark, inbox)
    tokens = tokens_in_order(lines, keep=("file_name", "line_no"))
    counted = running_word_count(tokens, ["file_name", "line_no", "pos"])
    return counted.select("file_name", "line_no", "pos", "word", "n")


def table_running_word_count(lines: DataFrame) -> DataFrame:
    """Running per-word count over lines taken in ``line_id`` order."""
    tokens = tokens_in_order(lines, keep=("line_id",))
    return running_word_count(tokens, ["line_id", "pos"]).select("line_id", "pos", "word", "n")


KEYWORDS_PER_FILE = 10


def keywords(lines: DataFrame, most: int = KEYWORDS_PER_FILE) -> DataFrame:
    """The words that set each file apart: frequent in it and found in few others.

    A word is a run of letters and combining marks in composed, lower-case text.
    ``score`` is its count in the file times the log of how rare files with it are,
    so a word of every file never shows up.
    """

    def compose(batches):
        for batch in batches:
            composed = [line and unicodedata.normalize("NFC", line) for line in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(composed, batch.schema.field(1).type)], ["file_name", "line"])

    plain = lines.select("file_name", "line").mapInArrow(compose, "file_name string, line string")
    words = F.explode(F.regexp_extract_all(F.lower("line"), F.lit(r"[\p{L}\p{M}]+"), F.lit(0)))
    counts = plain.select("file_name", words.alias("word")).groupBy("file_name", "word").agg(
        F.count("*").alias("n"))
    files = counts.groupBy("word").agg(F.count("*").alias("files"))
    everything = lines.select("file_name").distinct().count()
    score = F.round(F.col("n") * F.log(F.lit(float(everything)) / F.col("files")), 6)
    best = Window.partitionBy("file_name").orderBy(F.desc("score"), "word")
    return (counts.join(files, "word").withColumn("score", score).where("score > 0")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
            .select("file_name", "rank", "word", "n", "files", "score"))


def file_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Ten search terms for each text file of the inbox."""
    return keywords(text_lines(spark, folder))


FILE_KEYWORDS_SQL = r"""
WITH w AS (SELECT file_name, unnest(regexp_extract_all(lower(nfc_normalize(line)), '[\p{L}\p{M}]+')) AS word
           FROM text_lines),
c AS (SELECT file_name, word, count(*) AS n FROM w GROUP BY ALL),
d AS (SELECT word, count(*) AS files FROM c GROUP BY 1),
s AS (SELECT file_name, word, n, files,
             round(n * ln((SELECT count(DISTINCT file_name) FROM text_lines) / files), 6) AS score
      FROM c JOIN d USING (word)),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY file_name ORDER BY score DESC, word) AS INTEGER) AS rank
      FROM s WHERE score > 0)
SELECT file_name, rank, word, n, files, score FROM r WHERE rank <= 10
"""

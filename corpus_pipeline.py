"""Preparing a text corpus for training, in stages that each read the one before.

Texts of poor quality go, then boilerplate lines, all but one of each group of
near duplicates, and texts that repeat benchmark passages. What is left is
encoded into token ids.
"""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.byte_bpe import RANKS_FILE, encode, read_ranks
from gaugeflow.llm.decontamination import find_contamination, small
from gaugeflow.llm.line_templates import drop_boilerplate
from gaugeflow.llm.ngram_join import near_duplicates
from gaugeflow.llm.quality import GOOD, quality_of, train_quality
from gaugeflow.llm.storage import settled, stored, table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, taught by ``labels``, rejects.

    Every row is judged by its own text, also one without an id or with a
    repeated one; a null text counts as empty.
    """
    model = train_quality(docs, table(spark, sf_dir, "labels"))
    return docs.where(quality_of(F.col("text"), model) >= GOOD)


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take boilerplate lines out of every document and count its characters anew.

    Null texts stay null. Rows that repeat an id lose the same lines; a row without an id loses none.
    """
    cleaned = drop_boilerplate(docs).drop("n_dropped")
    return cleaned.withColumn("n_chars", F.char_length("text").cast(
        docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id of each group of near duplicates.

    Texts without words are like nothing else and stay, as do rows without an
    id. Of rows with the same id and text, one stays: the first in the order of its
    other columns.
    """
    marked = stored(near_duplicates(docs).groupBy("doc_id").agg(
        F.max(F.col("doc_id") != F.col("component_id")).alias("copy"), F.count("*").alias("k"))
        .where("copy or k > 1").select("doc_id", "copy"), "corpus-marked")
    repeated = marked.where("not copy").select("doc_id")
    others = F.struct(*(c for c in docs.columns if c not in ("doc_id", "text")))
    once = (docs.join(small(repeated), "doc_id", "left_semi").groupBy("doc_id", "text")
            .agg(F.min(others).alias("others")).select("doc_id", "text", "others.*"))
    return (docs.join(small(marked.select("doc_id")), "doc_id", "left_anti")
            .unionByName(once).select(docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a ten-word window of a benchmark item.

    Null and empty texts hold none, and rows without an id stay. Rows that
    repeat an id go together.
    """
    found = find_contamination(docs, table(spark, sf_dir, "benchmark"))
    hit = stored(found.where("n_hit > 0").select("doc_id"), "corpus-contaminated")
    return docs.join(small(hit), "doc_id", "left_anti").select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each remaining row: ``doc_id``, ``n_tokens`` and ``ids`` (null text: none)."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    return encode(docs, ranks).select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("byte-level BPE", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written before the next stage reads it.

    The results stay in the shared work folder; what a stage stores on its way there is removed.
    """
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = settled(partial(stage, spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, sf_dir)

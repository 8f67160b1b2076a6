"""Quality scores from histogram gradient-boosted trees over document statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.labelled import fold_of, labelled_sample
from gaugeflow.llm.storage import table
from gaugeflow.llm.textarrays import (
    SPACE_BYTES, byte_codes, hash_spans, slices, spans, text_buffer, word_bytes)

FOLDS, HELD_OUT_FOLD = 4, 2
GOOD = 0.7
BINS = 64
# Byte classes whose shares are statistics, besides line breaks (counted as lines).
CLASSES = {"lower": b"abcdefghijklmnopqrstuvwxyz", "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
           "digit": b"0123456789", "blank": b" \t\r\v\f", "line": b"\n", "stop": b".,;:?'\"-()",
           "bang": b"!", "bar": b"|<>{}[]\\/=_", "symbol": b"#$%&*+@^`~"}


@dataclass
class Trees:
    """Boosted trees of equal depth, flattened: node ``i`` has children ``2i+1`` and ``2i+2``."""

    base: float
    depth: int
    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray
    leaf: np.ndarray  # trees x leaves

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``, all trees and rows at once."""
        rows, trees = np.arange(len(x))[:, None], np.arange(len(self.leaf))[None, :]
        node = np.zeros((len(x), len(self.leaf)), np.int64)
        for _ in range(self.depth):
            right = x[rows, self.feature[trees, node]] > self.threshold[trees, node]
            node = 2 * node + 1 + right
        total = self.leaf[trees, node - (2 ** self.depth - 1)].sum(axis=1) + self.base
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.15,
              penalty: float = 2.0) -> Trees:
    """Fit boosted trees to 0/1 labels by logistic loss, with splits found on histograms.

    With no rows, or rows of one label only, there is nothing to split and
    every text gets the smoothed share of label 1.
    """
    share = (y.sum() + 1) / (len(y) + 2)
    model = Trees(float(np.log(share / (1 - share))), depth, np.zeros((trees, 2 ** depth - 1), int),
                  np.full((trees, 2 ** depth - 1), np.inf), np.zeros((trees, 2 ** depth)))
    if len(np.unique(y)) < 2:
        return model
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T, strict=True)])
    slots = binned + BINS * np.arange(len(cuts))[:, None]
    raw = np.full(len(y), model.base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-raw))
        gradient, curvature = p - y, p * (1 - p)
        node = np.zeros(len(y), int)
        for i in range(2 ** depth - 1):
            rows = np.flatnonzero(node == i)
            if len(rows) < 2:
                node[rows] = 2 * i + 1
                continue
            g, h = (np.bincount(slots[:, rows].ravel(), np.tile(v[rows], len(cuts)),
                                BINS * len(cuts)).reshape(-1, BINS).cumsum(axis=1)
                    for v in (gradient, curvature))
            all_g, all_h = g[:, -1:], h[:, -1:]
            gain = (g ** 2 / (h + penalty) + (all_g - g) ** 2 / (all_h - h + penalty)
                    - all_g ** 2 / (all_h + penalty))
            gain[(h < 1e-3) | (all_h - h < 1e-3)] = 0
            column, cut = np.unravel_index(np.argmax(gain), gain.shape)
            if gain[column, cut] > 1e-6 and cut < len(cuts[column]):
                model.feature[t, i], model.threshold[t, i] = column, cuts[column][cut]
            right = x[rows, model.feature[t, i]] > model.threshold[t, i]
            node[rows] = 2 * i + 1 + right
        leaf = node - (2 ** depth - 1)
        g, h = (np.bincount(leaf, v, 2 ** depth) for v in (gradient, curvature))
        model.leaf[t] = -rate * g / (h + penalty)
        raw += model.leaf[t][leaf]
    return model


def statistics(column: pa.Array) -> np.ndarray:
    """One row of numbers per text: length, character shares, and how varied its words are."""
    data, offsets = text_buffer(column)
    sizes, texts = np.diff(offsets), len(column)
    kinds = np.full(256, len(CLASSES), np.int64)
    for number, members in enumerate(CLASSES.values()):
        kinds[list(members)] = number
    width = len(CLASSES) + 1
    text_of = np.repeat(np.arange(texts) * width, sizes)
    shares = np.bincount(text_of + kinds[data], minlength=texts * width).reshape(texts, width)
    starts, ends, bounds = spans(data, offsets, word_bytes(SPACE_BYTES))
    words = hash_spans(data, starts, ends, byte_codes())
    counts = np.diff(bounds)
    again = np.zeros(len(words), np.int64)
    again[1:] = words[1:] == words[:-1]
    again[bounds[:-1][counts > 0]] = 0
    repeats = np.diff(np.concatenate([[0], np.cumsum(again)])[bounds])
    distinct, most = np.zeros(texts), np.zeros(texts)
    for i in np.flatnonzero(counts):
        own = np.sort(words[bounds[i]:bounds[i + 1]])
        edges = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1], [True]]))
        distinct[i], most[i] = len(edges) - 1, np.diff(edges).max()
    some, letters = np.maximum(counts, 1), np.maximum(sizes, 1)
    lines = shares[:, list(CLASSES).index("line")] + 1
    return np.column_stack([
        np.log1p(sizes), np.log1p(counts), shares / letters[:, None],
        np.diff(np.concatenate([[0], np.cumsum(ends - starts)])[bounds]) / some,
        distinct / some, np.log1p(distinct) / np.log1p(some), most / some, repeats / some,
        counts / lines])


def score_quality(documents: DataFrame, model: Trees, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col`` and ``score`` from 0 to 1, higher for better texts.

    A null text scores like an empty one; other columns are not read.
    """
    kind = documents.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(model.score(statistics(batch.column("text"))))],
                ["id", "score"])

    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_col)


def quality_of(text: Column, model: Trees) -> Column:
    """The score of each text as a column; only texts go to Python, the rest of a row stays put."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        rows = pa.RecordBatch.from_arrays([texts], ["text"])
        return pa.array(np.concatenate([np.empty(0), *(
            model.score(statistics(part.column("text"))) for part in slices([rows], "text"))]))

    return score(text)


def train_quality(documents: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> Trees:
    """Fit the trees to ``labels.quality`` on at most about ``max_rows`` documents.

    The held-out fold is never learnt from. Only statistics of the sampled
    texts reach the driver. Without labelled rows every text scores 0.5.
    """
    usable = fold_of("doc_id", FOLDS) != HELD_OUT_FOLD
    sample = labelled_sample(documents, labels, "quality", usable, max_rows)

    def run(batches):
        for batch in slices(batches, "text"):
            x = statistics(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(x), pa.list_(pa.float64())), batch.column("label")], ["x", "label"])

    rows = (sample.select("text", F.col("label").cast("int"))
            .mapInArrow(run, "x array<double>, label int").toArrow())
    width = statistics(pa.array([""])).shape[1]
    x = rows.column("x").combine_chunks().values.to_numpy().reshape(len(rows), width)
    y = rows.column("label").to_numpy().astype(float)
    order = np.lexsort([*x.T, y])  # the same trees whatever order the rows arrive in
    return fit_trees(x[order], y[order])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, with the fold kept out of training marked."""
    documents = table(spark, folder, "documents")
    model = train_quality(documents, table(spark, folder, "labels"))
    return score_quality(documents, model).select(
        "doc_id", (fold_of("doc_id", FOLDS) == HELD_OUT_FOLD).alias("held_out"), "score",
        (F.col("score") >= GOOD).cast("int").alias("predicted"))

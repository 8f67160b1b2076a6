"""Toxic passages: the segments of a text whose words speak most for the toxic class."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.labelled import fold_of, labelled_sample
from gaugeflow.llm.storage import stored, table
from gaugeflow.llm.textarrays import (
    byte_codes, hash_spans, shingles, slices, spans, text_buffer, word_bytes)

FOLDS, HELD_OUT_FOLD = 5, 0
TOXIC = 0.5
# Words are runs of ASCII letters and digits and of all non-ASCII characters.
WORD_SEPARATORS = [*range(0, 48), *range(58, 65), *range(91, 97), *range(123, 128)]
# Besides whole words, these first bytes of longer words count as tokens, so
# that a toxic stem is known whatever ending it takes.
STEM_BYTES = (4, 5, 6, 7)
# Labelled documents that word odds are learnt from, at most about so many.
LABELLED_ROWS = 200_000


@dataclass
class ToxicityModel:
    """Log-odds of the words and stems that mark toxic text, and how clean texts score by chance."""

    tokens: np.ndarray  # sorted hashes of words and stems
    odds: np.ndarray
    other: float  # score of any other word, below zero
    scale: float = 0.5
    location: float = 0.0
    prior: float = 0.5

    def reduced(self, weight: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """Total weight of a text's passages in scales, less what its length gives by chance."""
        return weight / self.scale - np.log(np.maximum(n_words, 1))

    def score(self, weight: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """Probability that a text is toxic, from the weight of its passages and its length.

        The chance that a clean text of this length reaches the weight follows
        an extreme-value law; it is held against the share of toxic texts.
        """
        above = np.clip(self.reduced(weight, n_words) - self.location, -50, 50)
        chance = np.where(weight > 0, -np.expm1(-np.exp(-above)), 1.0)
        return self.prior / (self.prior + (1 - self.prior) * chance)


def best_segments(values: list[float], positions: list[int],
                  other: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments ``(first, last, score)``, in one pass.

    ``values`` are the positive scores at ``positions``; every position
    between them scores ``other``, which is negative. Segments are disjoint
    and none can be made better by growing or shrinking it.
    """
    found: list[tuple[int, int, float, float]] = []  # first, last, sum before, sum after
    total, previous = 0.0, -1
    for value, at in zip(values, positions, strict=True):
        total += other * (at - previous - 1)
        previous = at
        first, low, high = at, total, total + value
        total = high
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= low:
                k -= 1
            if k < 0 or found[k][3] >= high:
                break
            first, low = found[k][0], found[k][2]
            del found[k:]
        found.append((first, at, low, high))
    return [(first, last, high - low) for first, last, low, high in found]


def token_hashes(column: pa.Array, stems: tuple[int, ...] = STEM_BYTES,
                 ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words and of their stems (0: too short), with where each word stands.

    The other results are the first word of each text (``n + 1``) and the
    first and last byte of each word within its text.
    """
    data, offsets = text_buffer(column)
    starts, ends, bounds = spans(data, offsets, word_bytes(WORD_SEPARATORS))
    codes = byte_codes()
    hashes = [hash_spans(data, starts, ends, codes)]
    for size in stems:
        stem = np.zeros(len(starts), np.uint64)
        long = ends - starts > size
        stem[long] = hash_spans(data, starts[long], starts[long] + size, codes) ^ np.uint64(size)
        hashes.append(stem)
    base = np.repeat(offsets[:-1], np.diff(bounds))
    return hashes, bounds, starts - base, ends - base


def without_copies(sample: DataFrame) -> DataFrame:
    """The ``doc_id`` and ``label`` of one document of each group of near copies with one label.

    Near copies share the two smallest hashes among their three-word runs. Without
    this, the chance words of a text copied a thousand times would look toxic.
    """
    kind = sample.schema["doc_id"].dataType.simpleString()

    def run(batches):
        for batch in slices(batches, "text"):
            hashes, bounds, _, _ = token_hashes(batch.column("text"), stems=())
            runs, firsts = shingles(hashes[0], bounds, 3)
            lowest = [np.unique(runs[a:b])[:2].view(np.int64).tolist()
                      for a, b in zip(firsts[:-1], firsts[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label"), pa.array(lowest, pa.list_(pa.int64()))],
                ["doc_id", "label", "lowest"])

    marked = sample.select("doc_id", F.col("label").cast("int"), "text").mapInArrow(
        run, f"doc_id {kind}, label int, lowest array<long>")
    return marked.groupBy("lowest", "label").agg(F.min("doc_id").alias("doc_id")).select(
        "doc_id", "label")


def count_tokens(rows: DataFrame, wanted: np.ndarray | None = None) -> DataFrame:
    """``token``, ``label`` and the number ``n`` of texts with both; a token counts once for each text.

    With ``wanted``, a sorted array of hashes, all other tokens are counted together as token 0.
    """

    def run(batches):
        for batch in slices(batches, "text", 4 << 20):
            hashes, bounds, _, _ = token_hashes(batch.column("text"))
            own = [np.unique(np.concatenate([h[low:high] for h in hashes]))
                   for low, high in zip(bounds[:-1], bounds[1:], strict=True)]
            label = np.repeat(batch.column("label").to_numpy(), [len(tokens) for tokens in own])
            tokens = np.concatenate(own)
            if wanted is not None:
                known = np.append(wanted, np.uint64(0))[np.searchsorted(wanted, tokens)] == tokens
                tokens = np.where(known, tokens, np.uint64(0))
            found, place = np.unique(tokens, return_inverse=True)
            for one in np.unique(label):
                counts = np.bincount(place[label == one], minlength=len(found))
                there = counts > 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[there].view(np.int64)), pa.array(np.full(there.sum(), one)),
                     pa.array(counts[there])], ["token", "label", "n"])

    return (rows.select(F.col("label").cast("long"), "text")
            .mapInArrow(run, "token long, label long, n long")
            .groupBy("token", "label").agg(F.sum("n").alias("n")))


def token_odds(documents: DataFrame, labels: DataFrame, least_z: float = 4.0,
               max_rows: int = LABELLED_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and log-odds of the words and stems that mark toxic texts.

    The classes are counted over about ``max_rows`` labelled documents outside the
    held-out fold, the Dirichlet prior over every document. The prior spreads as
    many pseudo-counts as the toxic texts have over the tokens, in the proportions
    of the corpus. Tokens enter if their log-odds lie ``least_z`` standard errors
    above zero. What is learnt is bounded by the words of the labelled documents,
    and no text is shuffled.
    """
    usable = fold_of("doc_id", FOLDS) != HELD_OUT_FOLD
    chosen = without_copies(labelled_sample(documents, labels, "toxic", usable, max_rows))
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    classes = stored(count_tokens(texts).groupBy("token").agg(
        *(F.coalesce(F.sum(F.when(F.col("label") == value, F.col("n"))), F.lit(0)).alias(name)
          for value, name in enumerate(("clean", "toxic")))), "toxicity-classes")
    totals = classes.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("clean", "toxic"))).first()
    rows = classes.where("toxic > 0 and token <> 0").toArrow()
    tokens = rows.column("token").to_numpy().view(np.uint64)
    order = np.argsort(tokens)
    tokens, clean, toxic = (tokens[order], *(rows.column(c).to_numpy()[order] for c in ("clean", "toxic")))

    everything = count_tokens(documents.select("text", F.lit(0).alias("label")), tokens).toArrow()
    counted = everything.column("token").to_numpy().view(np.uint64)
    n = everything.column("n").to_numpy()
    seen = np.zeros(len(tokens))
    seen[np.searchsorted(tokens, counted[counted != 0])] = n[counted != 0]
    share = seen * (totals.toxic / max(int(n.sum()), 1))

    def odds(hits: np.ndarray, total: int) -> np.ndarray:
        return np.log(hits / (total + totals.toxic - hits))

    value = odds(toxic + share, totals.toxic) - odds(clean + share, totals.clean)
    marks = value > least_z * np.sqrt(1 / (toxic + share) + 1 / (clean + share))
    return tokens[marks], value[marks]


def find_passages(documents: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col``, ``n_words``, ``score`` and ``passages``.

    ``passages`` lists every segment as byte offsets ``start`` and ``stop`` in
    the UTF-8 text with its ``weight``. A null text counts as empty: it has no
    passages and the score of a text without evidence. Other columns are not read.
    """
    kind = documents.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes, bounds, starts, stops = token_hashes(batch.column("text"))
            texts = batch.num_rows
            weight, passages = np.zeros(texts), [[] for _ in range(texts)]
            if len(model.tokens):
                odds = np.zeros(len(starts))
                for tokens in hashes:
                    place = np.searchsorted(model.tokens[:-1], tokens)
                    np.maximum(odds, model.odds[place] * (model.tokens[place] == tokens), out=odds)
                marked = np.flatnonzero(odds)
                text_of = np.searchsorted(bounds, marked, side="right") - 1
                edges = np.flatnonzero(np.diff(text_of, prepend=-1, append=texts))
                for low, high in zip(edges[:-1], edges[1:], strict=True):
                    text, own = text_of[low], marked[low:high]
                    found = best_segments(odds[own].tolist(),
                                          (own - bounds[text]).tolist(), model.other)
                    weight[text] = sum(score for _, _, score in found)
                    passages[text] = [
                        {"start": int(starts[bounds[text] + first]),
                         "stop": int(stops[bounds[text] + last]),
                         "weight": score} for first, last, score in found]
            n_words = np.diff(bounds)
            spot = pa.struct([("start", pa.int64()), ("stop", pa.int64()), ("weight", pa.float64())])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(n_words), pa.array(model.score(weight, n_words)),
                 pa.array(passages, pa.list_(spot))], ["id", "n_words", "score", "passages"])

    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(
        run, f"id {kind}, n_words long, score double, "
             "passages array<struct<start: long, stop: long, weight: double>>"
    ).withColumnRenamed("id", id_col)


def train_toxicity(documents: DataFrame, labels: DataFrame, max_rows: int = 20_000,
                   other: float = -0.5) -> ToxicityModel:
    """Word log-odds from labelled rows, calibrated on about ``max_rows`` clean and toxic texts.

    The passages of clean texts follow an extreme-value law that grows with the
    log of the text length; it is placed by the weight that one clean text in a
    hundred exceeds. The held-out fold is never learnt from.
    """
    model = ToxicityModel(*token_odds(documents, labels), other)
    usable = fold_of("doc_id", FOLDS) != HELD_OUT_FOLD
    sample = labelled_sample(documents, labels, "toxic", usable, max_rows)
    weight = F.aggregate("passages", F.lit(0.0), lambda total, p: total + p["weight"])
    rows = (find_passages(sample, model, id_col="label")
            .select("label", "n_words", weight.alias("weight")).toArrow())
    label, n_words, weight = (rows.column(c).to_numpy() for c in ("label", "n_words", "weight"))
    model.prior = float((label.sum() + 1) / (len(label) + 2))
    if (label == 0).any():
        clean = model.reduced(weight, n_words)[label == 0]
        model.location = max(0.0, float(np.quantile(clean, 0.99)) + float(np.log(-np.log(0.99))))
    return model


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, with the fold kept out of training marked."""
    documents = table(spark, folder, "documents")
    model = train_toxicity(documents, table(spark, folder, "labels"))
    return find_passages(documents, model).select(
        "doc_id", (fold_of("doc_id", FOLDS) == HELD_OUT_FOLD).alias("held_out"), "score",
        (F.col("score") >= TOXIC).cast("int").alias("predicted"), "passages")

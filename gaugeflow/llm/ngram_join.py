"""Near-duplicate documents: a similarity join on rare word runs.

Each text is the set of its five-word runs, sorted so that runs rare in the
corpus come first. Two sets of which three quarters agree must share a run
among the first quarter or so of each, so only those prefixes are joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeflow.llm.components import connected_components
from gaugeflow.llm.decontamination import small
from gaugeflow.llm.storage import settled, stored, table
from gaugeflow.llm.textarrays import (
    SPACE_BYTES, byte_codes, hash_spans, mix, shingles, slices, spans, text_buffer, word_bytes)

WORDS = 5
PERCENT = 75
COUNTERS = 1 << 22
COUNTER_ROW = 1 << 12
HOT = 40
SPREAD = 16
BLOCK_ROWS = 1_000


def run_hashes(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word runs of each text (A-Z folded) and each text's first one."""
    data, offsets = text_buffer(column)
    starts, ends, bounds = spans(data, offsets, word_bytes(SPACE_BYTES))
    return shingles(hash_spans(data, starts, ends, byte_codes()), bounds, size)


def run_counts(batches: Iterator[pa.RecordBatch], size: int) -> np.ndarray:
    """How many word runs of the column ``text`` fall into each of ``COUNTERS`` hash slots."""
    total = np.zeros(COUNTERS, np.int32)
    for batch in slices(batches, "text"):
        runs, _ = run_hashes(batch.column("text"), size)
        slots, n = np.unique((runs % np.uint64(COUNTERS)).astype(np.int32), return_counts=True)
        total[slots] += n.astype(np.int32)
    return total


def commonness(texts: DataFrame, size: int) -> np.ndarray:
    """How common runs are, from 0 (like most) up to 63, for each of ``COUNTERS`` hash slots.

    Every run of every text is counted. A slot holds many runs, so what counts
    is by how much it exceeds the usual slot. A rare run that chance puts into
    a full slot only comes later in the order, which may be any. The result has
    a fixed size.
    """
    def count(batches):
        total = run_counts(batches, size)
        if total.any():
            yield pa.RecordBatch.from_pydict({
                "part": np.arange(COUNTERS // COUNTER_ROW, dtype=np.int32),
                "n": [row.astype(np.uint8 if row.max() < 256 else np.int32).tobytes()
                      for row in total.reshape(-1, COUNTER_ROW)]})

    def add(key, rows):
        total = np.zeros(COUNTER_ROW, np.int64)
        for n in rows.column("n").to_pylist():
            total += np.frombuffer(n, np.uint8 if len(n) == COUNTER_ROW else np.int32)
        return pa.table({"part": [key[0]], "n": [total.tobytes()]})

    parts = (texts.select("text").mapInArrow(count, "part int, n binary")
             .groupBy("part").applyInArrow(add, "part int, n binary").collect())
    total = np.zeros((COUNTERS // COUNTER_ROW, COUNTER_ROW))
    for part in parts:
        total[part.part] = np.frombuffer(part.n, np.int64)
    # What chance often adds to a slot: twice the spread of a count of its size.
    usual = float(np.median(total))
    excess = (total.ravel() - usual) / (2 * usual ** 0.5 + 2)
    ranks = np.ceil(3 * np.log2(np.maximum(excess, 1)))
    return np.clip(ranks, 0, 63).astype(np.uint8)


def prefix_entries(texts: DataFrame, size: int, percent: int, common: np.ndarray) -> DataFrame:
    """The rows to join on: for each text its rarest runs, and one row for the whole set.

    ``position`` is a run's rank in its text, ``n`` the size of the set. The
    row of the whole set has position -1, a hash of the set as ``token`` and
    in ``bands`` how many runs fall into each part of the hash range, with more
    parts for larger sets. Tokens that very many texts may share get a
    ``salt`` other than zero.
    """
    kind = texts.schema["doc_id"].dataType.simpleString()

    def run(batches):
        for batch in slices(batches, "text"):
            runs, firsts = run_hashes(batch.column("text"), size)
            ranks = common[(runs % np.uint64(COUNTERS)).astype(np.int64)].astype(np.uint64)
            tokens = (ranks << np.uint64(58)) | (runs >> np.uint64(6))
            rows, sizes, positions, found, bands = [], [], [], [], []
            for i in range(batch.num_rows):
                own = np.unique(tokens[firsts[i]:firsts[i + 1]])
                n = len(own)
                prefix = own[:n - -(-percent * n // 100) + 1]  # a set without runs has none
                whole = mix(mix(own).sum(dtype=np.uint64, keepdims=True) + np.uint64(n))
                found += [whole, prefix]
                positions += [[-1], np.arange(len(prefix))]
                rows.append(len(prefix) + 1)
                sizes.append(n)
                bits = max(3, (n // 4).bit_length())
                parts = (own << np.uint64(6)) >> np.uint64(64 - bits)
                counts = np.bincount(parts.astype(np.int64), minlength=1 << bits)
                bands += [np.minimum(counts, 255).astype(np.uint8).tobytes(), *[None] * len(prefix)]
            index = np.repeat(np.arange(batch.num_rows), rows)
            token, position = np.concatenate(found), np.concatenate(positions).astype(np.int32)
            salted = (position < 0) | ((token >> np.uint64(58)) >= HOT)
            whole = token[np.concatenate([[0], np.cumsum(rows)[:-1]])]
            lot = mix(index.astype(np.uint64) + whole[index])
            salt = np.where(salted, 1 + (lot % np.uint64(SPREAD)).astype(np.int32), 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(index)),
                 pa.array(np.array(sizes, np.int32)[index]), pa.array(position),
                 pa.array(token.view(np.int64)), pa.array(salt.astype(np.int32)),
                 pa.array(bands, pa.binary())],
                ["doc_id", "n", "position", "token", "salt", "bands"])

    return texts.mapInArrow(run, f"doc_id {kind}, n int, position int, token long, salt int, "
                                 "bands binary")


def may_agree(percent: int, a: Column, b: Column) -> Column:
    """Length and positional filter: whether sets that share a run at these ranks can link.

    Runs before and after the shared one can at most agree as far as the
    shorter side goes.
    """
    before = F.least(a["position"], b["position"])
    after = F.least(a["n"] - a["position"], b["n"] - b["position"])
    return (100 + percent) * (before + after) >= percent * (a["n"] + b["n"])


def may_agree_from(percent: int, a: Column, b: Column) -> Column:
    """Positional filter for the first run that two sets share: only runs from there on can agree.

    Two sets that link pass it at the first run they share, so a pair that
    passes at none of its shared runs cannot link.
    """
    after = F.least(a["n"] - a["position"], b["n"] - b["position"])
    return (100 + percent) * after >= percent * (a["n"] + b["n"])


def bands_agree(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Suffix filter: drop pairs whose sets differ too much in some parts of the hash range.

    The differences in how many runs fall into each part add up to no more
    than the runs that only one of the sets has.
    """
    def run(batches):
        for batch in batches:
            keep = []
            for n_a, n_b, a, b in zip(*(batch.column(c).to_pylist() for c in (
                    "n_a", "n_b", "bands_a", "bands_b")), strict=True):
                a, b = (np.frombuffer(x, np.uint8).astype(np.int64) for x in (a, b))
                parts = min(len(a), len(b))
                apart = np.abs(a.reshape(parts, -1).sum(1) - b.reshape(parts, -1).sum(1)).sum()
                both = n_a + n_b
                keep.append((100 + percent) * (both - apart) >= 2 * percent * both)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    schema = pairs.select("a", "b").schema
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("doc_id").alias(side), F.col("n").alias(f"n_{side}"),
                                       F.col("bands").alias(f"bands_{side}")), side)
    return pairs.mapInArrow(run, schema)


def verified(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """``pairs`` with ``linked``: whether the sets of both whole texts agree to ``percent``."""
    kind = texts.schema["doc_id"].dataType.simpleString()
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = stored(texts.join(small(wanted), "doc_id", "left_semi").dropDuplicates(["doc_id"]),
                   "ngram-texts")

    def run(batches):
        for batch in slices(slices(batches, "text_a"), "text_b"):
            (a, first_a), (b, first_b) = (run_hashes(batch.column(c), size)
                                          for c in ("text_a", "text_b"))
            linked = []
            for i in range(batch.num_rows):
                x, y = (np.unique(runs[firsts[i]:firsts[i + 1]])
                        for runs, firsts in ((a, first_a), (b, first_b)))
                shared = len(x) + len(y) - len(np.union1d(x, y))
                linked.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b"), pa.array(linked, pa.bool_())],
                ["a", "b", "linked"])

    for side in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("doc_id").alias(side),
                                        F.col("text").alias(f"text_{side}")), side)
    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(
        run, f"a {kind}, b {kind}, linked boolean")


def sharing_pairs(shared: DataFrame, percent: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Pairs ``x``, ``y`` of rows of ``shared`` with the same ``token``, similar in ``x.n``.

    ``x`` has the larger set, or the larger id among equal ones. The length filter is part of
    the join: sizes fall into classes so wide that sets which link lie in the
    same class or in neighbouring ones. The ``k`` rows of a token are dealt
    into blocks of about ``block_rows``, and every two blocks are joined by
    themselves, so the pairs of a common run spread over many tasks.
    """
    width = math.log(101 / percent)
    blocks = F.ceil(F.col("k") / block_rows).cast("int")
    own, every = F.pmod(F.hash("x.doc_id"), blocks), F.sequence(F.lit(0), blocks - 1)
    rows = shared.withColumn("class", F.floor(F.log("x.n") / width)).withColumn("own", own)
    larger = rows.select("token", "class", F.col("own").alias("i"), F.explode(every).alias("j"),
                         "x", "c", "s")
    smaller = (rows.select("token", F.explode(F.array("class", F.col("class") + 1)).alias("class"),
                           "k", "own", "x", "c", "s")
               .select("token", "class", F.explode(every).alias("i"), F.col("own").alias("j"),
                       F.col("x").alias("y"), F.col("c").alias("d"), F.col("s").alias("r")))
    return larger.join(smaller, ["token", "class", "i", "j"]).where(
        F.struct("x.n", "x.doc_id") > F.struct("y.n", "y.doc_id")).where(
        100 * F.col("y.n") >= percent * F.col("x.n"))


def near_duplicates(documents: DataFrame, size: int = WORDS, percent: int = PERCENT,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_shingles`` and ``component_id`` for every row with an id.

    Texts link if their sets of ``size``-word runs agree to ``percent`` of
    their union; a component holds all that chains of links join and is named
    by its lowest id. A shorter text is one run; a text without words, or a
    null, has none and links with nothing. Repeated rows are alike, so they
    link; rows without an id are left out.

    Within the texts that share a run, each is first compared with the one of
    the lowest id. That joins groups of copies without pairing them all; only
    texts that are then still in different components are paired.
    """
    return settled(lambda: _near_duplicates(documents, size, percent, id_col, text_col), "ngram-groups")


def _near_duplicates(documents: DataFrame, size: int, percent: int, id_col: str,
                     text_col: str) -> DataFrame:
    texts = documents.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    entries = prefix_entries(texts, size, percent, commonness(texts, size))
    alike = Window.partitionBy("token", "salt")
    me = F.struct("doc_id", "n", "position")
    entries = stored(
        entries.withColumn("first", F.min(me).over(alike)).withColumn("k", F.count("*").over(alike))
        .where("k > 1 or salt > 0"), "ngram-entries")

    # Equal sets are one node, named by its lowest id.
    sets = entries.where("position < 0")
    lowest = stored(sets.where("n > 0").groupBy("token").agg(
        F.min("first.doc_id").alias("node"), F.count("*").alias("k")).where("k > 1").drop("k"),
        "ngram-equal-sets")
    sets = stored(sets.join(small(lowest), "token", "left").select(
        "doc_id", "n", "bands", F.coalesce("node", "doc_id").alias("node")), "ngram-sets")
    nodes = sets.where("n > 0").select("doc_id", "node").distinct()
    kept = sets.where("doc_id = node").dropDuplicates(["doc_id"])
    copies = small(nodes.where("doc_id <> node").select("doc_id"))
    shared = stored(entries.where("position >= 0").join(copies, "doc_id", "left_anti")
                    .select("token", "salt", me.alias("x"), F.col("first").alias("y")), "ngram-shared")

    # Each text with the one of the lowest id that shares most of its rare runs.
    hot = shared.where("salt > 0")
    leads = stored(hot.groupBy("token").agg(F.min("x").alias("y")), "ngram-leads")
    led = (shared.where("salt = 0").select("x", "y")
           .union(hot.select("token", "x").join(small(leads), "token").select("x", "y"))
           .where("x.doc_id <> y.doc_id").where(may_agree(percent, F.col("x"), F.col("y")))
           .groupBy(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"))
           .agg(F.count("*").alias("k")).groupBy("a")
           .agg(F.max(F.struct("k", "b")).alias("best")).select("a", "best.b"))
    led = stored(bands_agree(led, kept, percent), "ngram-led")
    links = settled(lambda: verified(led, texts, size, percent), "ngram-links")
    groups = connected_components(links.where("linked").select("a", "b"))

    placed = shared.withColumn("doc_id", F.col("x.doc_id")).join(
        groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "token", "x", F.coalesce("component", "doc_id").alias("c"))
    split = stored(placed.groupBy("token").agg(
        F.min("c").alias("low"), F.max("c").alias("high"), F.count("*").alias("k"))
        .where("low <> high").select("token", "k"), "ngram-tokens")
    placed = stored(placed.join(small(split), "token"), "ngram-split")

    # What is left is paired, but only where both texts have shared runs enough: all
    # but these must lie beyond the prefixes.
    runs = placed.groupBy("x.doc_id").agg(F.count("*").alias("s"))
    placed = placed.withColumn("doc_id", F.col("x.doc_id")).join(runs, "doc_id")
    beyond = F.ceil(F.col("x.n") * percent / 100) - 1
    rest = (sharing_pairs(placed, percent).where("c <> d")
            .where((100 + percent) * (F.least("s", "r") + beyond)
                   >= percent * (F.col("x.n") + F.col("y.n")))
            .where(may_agree_from(percent, F.col("x"), F.col("y")))
            .select(F.greatest("x.doc_id", "y.doc_id").alias("a"),
                    F.least("x.doc_id", "y.doc_id").alias("b")).distinct()
            .join(links.select("a", "b"), ["a", "b"], "left_anti"))
    rest = stored(bands_agree(rest, kept, percent), "ngram-rest")
    more = settled(lambda: verified(rest, texts, size, percent), "ngram-more-links")
    groups = connected_components(links.union(more).where("linked").select("a", "b"))
    return (sets.join(groups.withColumnRenamed("component", "c"), "node", "left")
            .select(F.col("doc_id").alias(id_col), F.col("n").cast("long").alias("n_shingles"),
                    F.coalesce("c", "node").alias("component_id")))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates(table(spark, folder, "documents"))

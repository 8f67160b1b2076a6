"""Ranked search over a length-stratified index, exact to the last point.

A word counts less in a long text. All documents whose length weighs the same
form a stratum; within it a word's occurrences in a text decide alone what it
adds to the score, so that is worked out once for each count. The most that a
stratum could score orders the visits and ends them early.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeflow.llm.storage import stored, table
from gaugeflow.llm.textarrays import distinct_words, ranges, slices, word_bytes

# Terms are runs of ASCII letters and digits and of all non-ASCII characters.
TERM_BYTES = word_bytes([*range(0, 48), *range(58, 65), *range(91, 97), *range(123, 128)])
LENGTH_PERCENT = 75  # how far the length of a text counts
DOCUMENTS_PER_SHARD = 1 << 13
QUERIES_AT_ONCE = 50_000
KNOWN_TERMS = 1 << 22
BEST = 10


@dataclass
class StratifiedIndex:
    """Postings of a corpus by shard and stratum, and in how many documents each term stands."""

    documents: int
    strata: DataFrame  # shard, norm, terms, tfs, docs: one row for each stratum of a shard
    frequencies: DataFrame  # term, df


def term_lists(texts: DataFrame, id_col: str, text_col: str,
               wanted: np.ndarray | None = None) -> DataFrame:
    """Per row its ``id``, its number of terms ``n``, and the hashes and counts of distinct terms.

    With ``wanted``, a sorted array of hashes, only those are listed; ``n`` counts all.
    """
    kind = texts.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            terms, owner, counts, _, _, sizes = distinct_words(batch.column("text"), TERM_BYTES)
            if wanted is not None:
                there = np.append(wanted, np.uint64(0))[np.searchsorted(wanted, terms)] == terms
                terms, owner, counts = terms[there], owner[there], counts[there]
            ends = pa.array(np.searchsorted(owner, np.arange(batch.num_rows + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes),
                 pa.ListArray.from_arrays(ends, pa.array(terms.view(np.int64))),
                 pa.ListArray.from_arrays(ends, pa.array(counts.astype(np.int32)))],
                ["id", "n", "terms", "tfs"])

    return texts.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {kind}, n long, terms array<long>, tfs array<int>")


def to_strata(shard: pa.Table) -> pa.Table:
    """One row for each ``norm`` in a shard; its postings come by term, the highest count first."""
    shard = shard.combine_chunks()
    sizes = pc.list_value_length(shard["terms"]).to_numpy()
    norm, doc = (np.repeat(shard[c].to_numpy(), sizes) for c in ("norm", "id"))
    term, tf = (pc.list_flatten(shard[c]).to_numpy() for c in ("terms", "tfs"))
    order = np.lexsort((doc, -tf, term, norm))
    norms, starts = np.unique(norm[order], return_index=True)
    ends = pa.array(np.append(starts, len(order)).astype(np.int32))
    lists = [pa.ListArray.from_arrays(ends, pa.array(values[order])) for values in (term, tf, doc)]
    return pa.table([pa.array(np.full(len(norms), shard["shard"][0].as_py())), pa.array(norms), *lists],
                    ["shard", "norm", "terms", "tfs", "docs"])


def build_index(documents: DataFrame, wanted: np.ndarray | None = None, id_col: str = "doc_id",
                text_col: str = "text") -> StratifiedIndex:
    """Index every document that has an integer id and at least one term.

    ``wanted`` limits the postings, not the statistics, to terms that will be
    asked for. A null text has no terms. Rows that repeat an id are documents
    of their own.
    """
    lists = stored(term_lists(documents.where(F.col(id_col).isNotNull()), id_col, text_col, wanted)
                   .where("n > 0"), "search-lists")
    total = lists.agg(F.count("*").alias("documents"), F.sum("n").alias("terms")).first()
    part = F.call_function("div", F.col("n") * LENGTH_PERCENT * total.documents, F.lit(total.terms or 1))
    shards = total.documents // DOCUMENTS_PER_SHARD + 1
    rows = lists.where(F.size("terms") > 0).select(
        F.pmod(F.xxhash64("id"), F.lit(shards)).alias("shard"), F.col("id").cast("long").alias("id"),
        (100 - LENGTH_PERCENT + part).alias("norm"), "terms", "tfs")
    strata = stored(rows.groupBy("shard").applyInArrow(
        to_strata, "shard long, norm long, terms array<long>, tfs array<int>, docs array<long>"),
        "search-strata")
    seen = lists.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    return StratifiedIndex(total.documents, strata, stored(seen, "search-frequencies"))


@dataclass
class Queries:
    """The terms of several queries: which known term each holds, and how often."""

    ids: pa.Array
    bounds: np.ndarray  # first entry of each query, and the end
    term: np.ndarray
    repeats: np.ndarray
    known: np.ndarray  # sorted hashes
    weights: np.ndarray


def best_in_shard(queries: Queries, k: int, shard: pa.Table) -> pa.Table:
    """The ``k`` best documents of one shard for each query."""
    shard = shard.combine_chunks()
    norm = shard["norm"].to_numpy()
    sizes = pc.list_value_length(shard["terms"]).to_numpy()
    term, tf, doc = (pc.list_flatten(shard[c]).to_numpy() for c in ("terms", "tfs", "docs"))
    stratum = np.repeat(np.arange(len(norm)), sizes)
    place = np.searchsorted(queries.known[:-1], term)
    asked = queries.known[place] == term
    term, tf, doc, stratum = place[asked], tf[asked].astype(np.int64), doc[asked], stratum[asked]
    docs, doc = np.unique(doc, return_inverse=True)

    # One impact for each count of a term in a stratum; the first of a list is its highest.
    new = np.ones(len(term), bool)
    new[1:] = (term[1:] != term[:-1]) | (stratum[1:] != stratum[:-1])
    step = new.copy()
    step[1:] |= tf[1:] != tf[:-1]
    first = np.flatnonzero(step)
    impact = queries.weights[term[first]] * (
        1_000_000_000 * tf[first] // (1000 * tf[first] + 8 * norm[stratum[first]]))
    impact = np.repeat(impact, np.diff(first, append=len(term)))
    starts = np.flatnonzero(new)
    by_term = np.argsort(term[starts], kind="stable")
    starts, ends = starts[by_term], np.append(starts, len(term))[by_term + 1]
    lists = np.searchsorted(term[starts], np.arange(len(queries.known) + 1))

    found = []
    for query in range(len(queries.ids)):
        own = slice(queries.bounds[query], queries.bounds[query + 1])
        low, high = lists[queries.term[own]], lists[queries.term[own] + 1]
        entry, repeats = ranges(low, high), np.repeat(queries.repeats[own], high - low)
        most = np.zeros(len(norm), np.int64)
        np.add.at(most, stratum[starts[entry]], impact[starts[entry]] * repeats)
        visits = np.argsort(-most, kind="stable")
        turn = np.empty(len(norm), np.int64)
        turn[visits] = np.arange(len(norm))
        turns = turn[stratum[starts[entry]]]
        order = np.argsort(turns, kind="stable")
        entry, repeats, turns = entry[order], repeats[order], turns[order]
        score, enough, at, many = np.zeros(len(docs), np.int64), 1, 0, 16
        while at < len(visits) and most[visits[at]] >= enough:
            now = slice(*np.searchsorted(turns, [at, at + many]))
            begin, end = starts[entry[now]], ends[entry[now]]
            postings = ranges(begin, end)
            np.add.at(score, doc[postings], impact[postings] * np.repeat(repeats[now], end - begin))
            if len(score) >= k:
                enough = max(1, int(np.partition(score, -k)[-k]))
            at, many = at + many, 2 * many
        top = np.flatnonzero(score >= enough)
        top = top[np.lexsort((docs[top], -score[top]))][:k]
        found.append((np.full(len(top), query), docs[top], score[top]))
    query, best, score = (np.concatenate(column) for column in zip(*found, strict=True))
    return pa.table([queries.ids.take(pa.array(query)), pa.array(best), pa.array(score)],
                    ["item", "doc_id", "score"])


def ranker(queries: Queries, k: int) -> Callable[[pa.Table], pa.Table]:
    """``best_in_shard`` for given queries, as a function of the shard alone."""

    def run(shard: pa.Table) -> pa.Table:
        return best_in_shard(queries, k, shard)

    return run


def search(index: StratifiedIndex, queries: DataFrame, k: int = BEST, id_col: str = "item_id",
           text_col: str = "text") -> DataFrame:
    """The ``k`` highest-scoring documents of every query: ``id_col``, ``rank``, ``doc_id``, ``score``.

    A query is the text of one row; repeated terms count each time. Equal scores
    rank by id, and documents without any of the terms are not listed, so a null
    or empty query has no rows. Queries are worked off in blocks of about
    ``QUERIES_AT_ONCE``. Rows that repeat a query's id share one ranking.
    """
    asked = stored(term_lists(queries, id_col, text_col), "search-queries")
    blocks = asked.count() // QUERIES_AT_ONCE + 1
    lists = asked.select("id", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"),
                         F.explode(F.arrays_zip("terms", "tfs")).alias("t"))
    lists = lists.groupBy("block", "id", F.col("t.terms").alias("term")).agg(
        F.sum("t.tfs").alias("repeats")).join(index.frequencies, "term")
    kind = queries.schema[id_col].dataType.simpleString()
    results = []
    for block in range(blocks):
        rows = lists.where(F.col("block") == block).orderBy("id", "term").select(
            "id", "term", "repeats", "df").toArrow().combine_chunks()
        if not rows.num_rows:
            continue
        known, first, term = np.unique(rows["term"].to_numpy(), return_index=True, return_inverse=True)
        weights = [math.floor(1000 * math.log((2 * index.documents + 2) / (2 * df + 1)))
                   for df in rows["df"].to_numpy()[first].tolist()]
        encoded = rows["id"].combine_chunks().dictionary_encode(null_encoding="encode")
        owner = encoded.indices.to_numpy()
        packed = Queries(encoded.dictionary, np.searchsorted(owner, np.arange(len(encoded.dictionary) + 1)),
                         term, rows["repeats"].to_numpy(), known, np.array(weights, np.int64))
        results.append(index.strata.groupBy("shard").applyInArrow(
            ranker(packed, k),
            f"item {kind}, doc_id long, score long"))
    if not results:
        return asked.sparkSession.createDataFrame([], f"{id_col} {kind}, rank int, doc_id long, score long")
    best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return (reduce(DataFrame.union, results).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k).select(F.col("item").alias(id_col), "rank", "doc_id", "score"))


BENCHMARK_SEARCH_SQL = r"""
WITH d AS (SELECT doc_id, unnest(regexp_extract_all(
             translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
             '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM documents),
q AS (SELECT item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM benchmark),
c AS (SELECT CAST(count(DISTINCT doc_id) AS BIGINT) AS docs, count(*) AS terms FROM d),
m AS (SELECT doc_id, 25 + (75 * count(*) * (SELECT docs FROM c)) // (SELECT terms FROM c) AS norm
      FROM d GROUP BY 1),
p AS (SELECT doc_id, term, count(*) AS tf FROM d GROUP BY ALL),
w AS (SELECT term, CAST(floor(1000 * ln((2 * (SELECT docs FROM c) + 2) / (2 * count(*) + 1))) AS BIGINT)
               AS weight FROM p GROUP BY 1),
s AS (SELECT item_id, doc_id,
             CAST(sum(weight * ((1000000000 * tf) // (1000 * tf + 8 * norm))) AS BIGINT) AS score
      FROM q JOIN w USING (term) JOIN p USING (term) JOIN m USING (doc_id) GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER)
               AS rank FROM s WHERE score > 0)
SELECT item_id, rank, doc_id, score FROM r WHERE rank <= 10
"""


def query_terms(queries: DataFrame, id_col: str = "item_id", text_col: str = "text",
                most: int = KNOWN_TERMS) -> np.ndarray | None:
    """Hashes of all terms in the queries, or None (index every term) if there are over ``most``."""
    terms = term_lists(queries, id_col, text_col).select(F.explode("terms").alias("term")).distinct()
    terms = terms.limit(most + 1).toArrow().column("term").to_numpy().view(np.uint64)
    return np.sort(terms) if len(terms) <= most else None


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    items = table(spark, folder, "benchmark")
    index = build_index(table(spark, folder, "documents"), query_terms(items))
    return search(index, items)

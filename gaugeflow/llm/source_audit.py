"""How far the word use of sources diverges within a language.

The corpus becomes a term-major index: for each term the sources that use it,
with their shares. A source is compared with all others of its language at once:
it walks its own terms through the index and adds what each holder's share
changes to one number for that holder. No pair of postings is ever written.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeflow.llm.storage import stored, table
from gaugeflow.llm.textarrays import distinct_words, ranges, slices, text_buffer, word_bytes

LEAST_DOCUMENTS = 30
TOP_TERMS = 50
SHARE_UNIT = 1_000_000_000
PRIOR_COUNT = 5
# Terms are runs of ASCII letters and of all non-ASCII characters.
TERM_BYTES = word_bytes([*range(0, 65), *range(91, 97), *range(123, 128)])
SLICE_BYTES = 8 << 20


def count_terms(documents: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, its occurrences ``n`` and the ``docs`` that hold it.

    A term can have several rows: one for each slice of texts that a task counts at once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            groups = {}
            group = np.array([groups.setdefault(pair, len(groups)) for pair in zip(
                batch.column("lang").to_pylist(), batch.column("source").to_pylist(), strict=True)],
                np.int64)
            texts = batch.column("text")
            words, owner, counts, starts, ends, _ = distinct_words(texts, TERM_BYTES)
            order = np.lexsort((words, group[owner]))
            words, owner, counts = words[order], group[owner[order]], counts[order]
            new = np.ones(len(words), bool)
            new[1:] = (words[1:] != words[:-1]) | (owner[1:] != owner[:-1])
            first = np.flatnonzero(new)
            if not len(first):
                continue
            text = text_buffer(texts)[0].tobytes().lower()
            terms = [text[a:b] for a, b in zip(starts[order[first]].tolist(),
                                               ends[order[first]].tolist(), strict=True)]
            langs, sources = (pa.array(names, pa.string()) for names in zip(*groups, strict=True))
            own = pa.array(owner[first])
            yield pa.RecordBatch.from_arrays(
                [langs.take(own), sources.take(own), pa.array(terms, pa.binary()).cast(pa.string()),
                 pa.array(np.add.reduceat(counts, first)),
                 pa.array(np.diff(first, append=len(words)))],
                ["lang", "source", "term", "n", "docs"])

    return documents.select("lang", "source", "text").mapInArrow(
        run, "lang string, source string, term string, n long, docs long")


def share(n: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term that occurs ``n`` times, in billionths, in whole numbers."""
    wide = "decimal(20,0)"
    part = (n + PRIOR_COUNT).cast(wide) * F.lit(SHARE_UNIT).cast("decimal(10,0)")
    whole = (total + terms * PRIOR_COUNT).cast(wide)
    return 1 + F.call_function("div", part, whole)


def distances(index: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang``, ``peer``, ``other`` and ``value``: parts of their summed share differences.

    ``index`` has for each ``lang`` and term its ``holders`` (``peer``, ``share``);
    ``groups`` the ``base`` share of each ``peer`` for terms it lacks. The parts
    of a pair sum to its distance, less what the bases differ by over all terms.
    """
    # The report has a row for each two of the groups, so their own table is small beside it.
    known = groups.orderBy("lang", "peer").select("lang", "peer", "base").toPandas()
    bases = {lang: rows["base"].to_numpy() for lang, rows in known.groupby("lang")}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch.column("lang")).to_pylist():
                rows = batch.filter(pc.equal(batch.column("lang"), lang)).column("holders")
                peer, part = (rows.flatten().field(k).to_numpy() for k in (0, 1))
                ends = np.cumsum(pc.list_value_length(rows).to_numpy())
                starts = np.concatenate([[0], ends[:-1]])
                term = np.repeat(np.arange(len(ends)), ends - starts)
                base = bases[lang]
                by_peer = np.argsort(peer, kind="stable")
                bounds = np.searchsorted(peer[by_peer], np.arange(len(base) + 1))
                for own in range(len(base)):
                    mine = by_peer[bounds[own]:bounds[own + 1]]
                    if not len(mine):
                        continue
                    gap = np.abs(base - base[own])
                    # Own terms against peers that lack them, from sorted shares and their sums.
                    sums = np.concatenate([[0], np.cumsum(np.sort(part[mine]))])
                    less = np.searchsorted(np.sort(part[mine]), base)
                    alone = (base * (2 * less - len(mine)) + sums[-1] - 2 * sums[less]
                             - gap * len(mine))
                    # Scatter: every holder of an own term has its share instead of its base.
                    held = ranges(starts[term[mine]], ends[term[mine]])
                    share_own = np.repeat(part[mine], ends[term[mine]] - starts[term[mine]])
                    there, other = part[held], peer[held]
                    met = np.zeros(len(base), np.int64)
                    np.add.at(met, other, np.abs(share_own - there) - np.abs(share_own - base[other])
                              - np.abs(base[own] - there) + gap[other])
                    peers = np.arange(len(base))
                    fixed = np.full(len(base), own)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * (2 * len(base)), pa.string()),
                         pa.array(np.concatenate([fixed, peers])),
                         pa.array(np.concatenate([peers, fixed])),
                         pa.array(np.concatenate([met + alone, alone]))],
                        ["lang", "peer", "other", "value"])

    return index.select("lang", "holders").mapInArrow(
        run, "lang string, peer long, other long, value long")


def audit_sources(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS,
                  top_terms: int = TOP_TERMS, text_col: str = "text", lang_col: str = "lang",
                  source_col: str = "source") -> DataFrame:
    """Distances between the sources of each language, and the terms that mark each source.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. In
    part ``pair``, ``item`` is every other source of the language and ``value``
    the summed difference of their term shares; in part ``term``, ``item`` is a
    term that the source uses more than its language does, for the ``top_terms``
    with the largest excess. Only terms in at least ``least_documents`` documents
    of the language count. Nulls in any of the three columns are read as empty
    texts; a repeated row counts as another document. Other columns are not read.
    """
    texts = documents.select(*(F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in (
        (lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    kept = stored(
        count_terms(texts).groupBy("lang", "term", "source")
        .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")).groupBy("lang", "term")
        .agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"),
             F.collect_list(F.struct("source", "n")).alias("holders"))
        .where(F.col("docs") >= least_documents), "audit-terms")

    langs = kept.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count("*").alias("terms"))
    uses = kept.select("lang", "term", F.explode("holders").alias("h")).select("lang", "term", "h.*")
    totals = uses.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    zero = F.lit(0).cast("long")
    groups = (texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
              .join(langs, "lang", "left")
              .select("lang", "source", F.coalesce("total", zero).alias("total"),
                      F.coalesce("terms", zero).alias("terms"), "lang_total",
                      (F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1)
                      .cast("long").alias("peer")))
    base = F.when(F.col("terms") > 0, share(zero, F.col("total"), F.col("terms"))).otherwise(zero)
    groups = stored(groups.withColumn("base", base), "audit-groups")

    shares = stored(uses.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "peer",
        share(F.col("n"), F.col("total"), F.col("terms")).alias("share")), "audit-shares")
    index = shares.groupBy("lang", "term").agg(
        F.collect_list(F.struct("peer", "share")).alias("holders"))
    parts = distances(index, groups).groupBy("lang", "peer", "other").agg(F.sum("value").alias("value"))

    others = groups.select("lang", F.col("source").alias("item"), F.col("peer").alias("other"),
                           F.col("base").alias("other_base"))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = (groups.join(others, "lang").where("peer <> other")
             .join(parts, ["lang", "peer", "other"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item",
                     (F.coalesce("value", zero) + F.col("terms") * F.abs(F.col("base") - F.col("other_base")))
                     .alias("value"))
             .withColumn("rank", F.row_number().over(by_value)))
    usual = kept.join(langs, "lang").select(
        "lang", "term", share(F.col("n"), F.col("lang_total"), F.col("terms")).alias("usual"))
    marks = (shares.join(usual, ["lang", "term"]).where("share > usual")
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                     (F.col("share") - F.col("usual")).alias("value"))
             .withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top_terms))
    return pairs.union(marks)


def document_source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Distances between the sources of each language in ``documents``, with their marking terms."""
    return audit_sources(table(spark, folder, "documents"))


DOCUMENT_SOURCE_AUDIT_SQL = r"""
WITH d AS (SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
                  translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
           FROM documents),
t AS (SELECT id, lang, source,
             unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM d),
k AS (SELECT lang, term, count(*) AS n FROM t GROUP BY ALL HAVING count(DISTINCT id) >= 30),
v AS (SELECT lang, count(*) AS terms, CAST(sum(n) AS BIGINT) AS total FROM k GROUP BY 1),
c AS (SELECT lang, source, term, count(*) AS n FROM t SEMI JOIN k USING (lang, term) GROUP BY ALL),
g AS (SELECT g.lang, g.source, CAST(coalesce(sum(n), 0) AS BIGINT) AS total
      FROM (SELECT DISTINCT lang, source FROM d) g LEFT JOIN c USING (lang, source) GROUP BY ALL),
p AS (SELECT g.lang, g.source, k.term, coalesce(c.n, 0) AS n,
             1 + (1000000000 * (coalesce(c.n, 0) + 5)) // (g.total + 5 * v.terms) AS share,
             1 + (1000000000 * (k.n + 5)) // (v.total + 5 * v.terms) AS usual
      FROM g JOIN v USING (lang) JOIN k USING (lang) LEFT JOIN c USING (lang, source, term)),
pairs AS (SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
                 CAST(sum(abs(a.share - b.share)) AS BIGINT) AS value
          FROM p a JOIN p b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL
          UNION ALL
          SELECT a.lang, a.source, 'pair', b.source, 0 FROM g a JOIN g b USING (lang)
          WHERE a.source <> b.source AND a.lang NOT IN (SELECT lang FROM v)),
terms AS (SELECT lang, source, 'term' AS part, term AS item, share - usual AS value
          FROM p WHERE n > 0 AND share > usual),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS INTEGER)
               AS rank FROM (SELECT * FROM pairs UNION ALL SELECT * FROM terms))
SELECT lang, source, part, item, value, rank FROM r WHERE part = 'pair' OR rank <= 50
"""

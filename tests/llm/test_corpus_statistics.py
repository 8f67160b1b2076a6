"""Ranked search, source mixtures and the source audit against plain SQL and brute force.

All rows are made up; they hold nulls, empty texts, ties, repeats and extra columns.
"""

from __future__ import annotations

import numpy as np
import pytest

from gaugeflow.llm import mixture, ranked_search, source_audit
from tests.helpers import assert_matches_sql

COLUMNS = "doc_id long, text string, lang string, source string, term string, n int"


def rows(n: int, seed: int = 3) -> list[tuple]:
    rng = np.random.default_rng(seed)
    vocabulary = [f"{a}{b}" for a in "abcdefgh" for b in "aeiouéß"]
    out = [(i, " ".join(rng.choice(vocabulary, rng.integers(1, 60))), f"l{i % 2}", f"s{i % 5}", "x", 0)
           for i in range(n)]
    return out + [(n, None, "l0", "s0", "x", 0), (n + 1, "", "l1", None, "x", 0), (n + 2, " ,;\n", None, "s1", "x", 0),
                  (n + 3, "Aa AA aa, bé-BÉ 7x", "l0", "only", "x", 0), (n + 4, out[0][1], "l0", "s0", "x", 0),
                  (n + 5, out[0][1], None, None, "x", 0), (n + 6, "ba " * 5000, "l1", "s1", "x", 0)]


def written(spark, scratch: str, documents: list[tuple], items: list[tuple] = ()) -> str:
    spark.createDataFrame(documents, COLUMNS).coalesce(1).write.parquet(f"{scratch}/all")
    spark.createDataFrame(list(items), "item_id long, text string").coalesce(1).write.parquet(f"{scratch}/asked")
    import glob
    import shutil
    for folder, name in (("all", "documents"), ("asked", "benchmark")):
        shutil.copy(glob.glob(f"{scratch}/{folder}/*.parquet")[0], f"{scratch}/{name}.parquet")
    return scratch


ITEMS = [(1, "ba be ba qq"), (2, "AA aa bé"), (3, None), (4, ""), (5, "nothing-here"), (6, "7x"), (7, "ba be ba qq")]


@pytest.mark.parametrize("per_shard, at_once, known", [(1 << 13, 50_000, 1 << 22), (7, 2, 1)])
def test_search_equals_scores_of_all_documents(spark, scratch, monkeypatch, per_shard, at_once, known):
    monkeypatch.setattr(ranked_search, "DOCUMENTS_PER_SHARD", per_shard)
    monkeypatch.setattr(ranked_search, "QUERIES_AT_ONCE", at_once)
    folder = written(spark, scratch, rows(90), ITEMS)
    documents, items = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    index = ranked_search.build_index(documents, ranked_search.query_terms(items, most=known))
    assert_matches_sql(ranked_search.search(index, items), folder, ranked_search.BENCHMARK_SEARCH_SQL)


def test_search_of_nothing(spark):
    none = spark.createDataFrame([], COLUMNS)
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert ranked_search.search(ranked_search.build_index(none), items).count() == 0
    some = spark.createDataFrame(rows(5), COLUMNS)
    assert ranked_search.search(ranked_search.build_index(some), items.limit(0)).count() == 0


@pytest.mark.parametrize("least", [2, 12, 1000])
def test_audit_equals_sum_over_all_terms(spark, scratch, least):
    folder = written(spark, scratch, rows(60))
    audit = source_audit.audit_sources(spark.read.parquet(f"{folder}/documents.parquet"), least_documents=least)
    assert_matches_sql(audit, folder, source_audit.DOCUMENT_SOURCE_AUDIT_SQL.replace(">= 30", f">= {least}"))


def test_audit_of_nothing(spark):
    assert source_audit.audit_sources(spark.createDataFrame([], COLUMNS)).count() == 0


def filled(sizes: dict, weights: dict, total: float) -> dict:
    """Targets by handing the excess of full sources to the others until none is above its bound."""
    full: dict = {}
    while True:
        rest = total - sum(full.values())
        left = {s: w for s, w in weights.items() if s not in full}
        targets = {s: rest * w / sum(left.values()) for s, w in left.items()}
        over = {s: 3.0 * sizes[s] for s, t in targets.items() if t > 3 * sizes[s]}
        if not over:
            return full | targets
        full |= over


def test_mixture_meets_targets(spark):
    table = rows(900) + [(5000 + i, *row[1:]) for i, row in enumerate(rows(40))]
    got = mixture.mix(spark.createDataFrame(table, COLUMNS), (5, 2, 1)).toPandas().set_index("doc_id")
    own: dict = {}
    for doc_id, text, _, source, *_ in table:
        assert got["size"][doc_id] == len((text or "").split())
        own.setdefault(source, []).append(doc_id)
    assert len(got) == len(table) and (got.taken <= 3 * got["size"]).all()

    sizes = {source: int(got["size"][ids].sum()) for source, ids in own.items()}
    order = sorted(s for s in sizes if s is not None) + [None]
    want = filled(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, sum(sizes.values()))
    for source, ids in own.items():
        part = got.loc[ids]
        assert np.allclose(part.target, want[source]) and (part.source_size == sizes[source]).all()
        assert abs(part.taken.sum() - want[source]) <= part["size"].max() / 2


def test_mixture_is_repeatable_and_nested(spark):
    documents = spark.createDataFrame(rows(300), COLUMNS)
    weights = spark.createDataFrame([("s0", 3.0), ("s1", 1.0), (None, 1.0)], "source string, weight double")
    taken = [{r.doc_id: r.taken for r in mixture.mix(d, weights, budget).collect()} for d, budget in (
        (documents, 0.2), (documents.repartition(7), 0.2), (documents, 0.5))]
    assert taken[0] == taken[1] and sum(taken[0].values()) < sum(taken[2].values())
    assert all(taken[2][i] >= n for i, n in taken[0].items())
    assert all(taken[2][i] == 0 for i, _, _, source, *_ in rows(300) if source == "s2")
    assert mixture.mix(documents.limit(0), (5, 2, 1)).count() == 0

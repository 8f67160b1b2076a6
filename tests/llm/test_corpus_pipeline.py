"""The chained corpus stages over small made-up tables."""

from __future__ import annotations

import os

import numpy as np
import pytest

import corpus_pipeline
from gaugeflow.llm import byte_bpe

WORDS = [f"{a}{b}{c}" for a in ("ba", "de", "ki", "lo") for b in ("ma", "ne", "ri", "so", "tu")
         for c in ("l", "n", "r", "st", "")]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
NOTICE = "Subscribe to our weekly letter and never miss another story again"


def prose(seed: int, n: int = 90) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def write_tables(spark, folder, documents, labels, benchmark):
    for name, rows, schema in (("documents", documents, SCHEMA),
                               ("labels", labels, "doc_id long, quality int, toxic int"),
                               ("benchmark", benchmark, "item_id long, text string")):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_each_stage_takes_out_what_it_should(spark, scratch):
    texts = {i: prose(i) for i in range(100)}
    junk = {i: "$$ 0 0 0 !! " * (5 + i % 9) for i in range(100, 160)}
    texts |= junk
    texts |= {i: f"{prose(i)}\n{NOTICE}\n{prose(i + 1000)}" for i in range(200, 220)}
    texts[300], texts[301] = texts[5], texts[5] + " more"
    item = prose(4000, 12)
    texts[400] = f"{prose(401)} {item} {prose(402)}"
    rows = [(i, text, "en", "web", len(text)) for i, text in texts.items()]
    rows += [rows[7], (None, prose(500), None, None, None), (None, None, None, None, None)]
    write_tables(spark, scratch, rows, [(i, int(i not in junk), 0) for i in texts], [(1, item), (2, None)])

    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE))
    encoded = corpus_pipeline.run(spark, scratch)
    got = [(r.doc_id, bytes(r.decoded).decode()) for r in byte_bpe.decode(encoded, ranks).collect()]
    kept = {i: t.replace(f"\n{NOTICE}", "") for i, t in texts.items() if i < 100 or 200 <= i < 220}
    named = sorted((i, text) for i, text in got if i is not None)
    assert named == sorted(kept.items())
    assert (None, prose(500)) in got


@pytest.mark.parametrize("labels", [[], [(1, 1, 0), (2, None, None)]])
def test_no_documents_give_no_rows(spark, scratch, labels):
    write_tables(spark, scratch, [], labels, [])
    assert corpus_pipeline.run(spark, scratch).isEmpty()


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_near_duplicates, corpus_pipeline.drop_contaminated])
def test_texts_are_not_shuffled_to_drop_a_few(spark, scratch, capsys, stage):
    texts = [prose(1), prose(1), prose(2), prose(3)]
    rows = [(i, text, "en", "web", len(text)) for i, text in enumerate(texts)]
    write_tables(spark, scratch, rows + rows[2:3], [], [(1, prose(3, 12))])
    kept = stage(spark, spark.read.parquet(f"{scratch}/documents.parquet"), scratch)
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as if every table were large
    try:
        kept.explain()
    finally:
        spark.conf.set(threshold, before)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan

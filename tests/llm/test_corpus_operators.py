"""Corpus operators against brute force, exact round trips and held-out labels.

All texts, pages and vectors here are made up for the tests; the odd rows hold
nulls, empty and long texts, repeats and columns with clashing names.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugeflow.llm import (byte_bpe, components, decontamination, line_templates, ngram_join, quality,
                           storage, token_counts, toxicity, url_filter, vector_search, warc)

WORDS = [f"w{i}" for i in range(400)]


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def texts(spark):
    base = prose(1, 120)
    rows = [(1, base), (2, base), (3, base + " one more"), (4, base.replace("w1 ", "x ")),
            (5, prose(2, 80)), (6, None), (7, ""), (8, "two words"), (9, "Two  WORDS"),
            (10, prose(3, 5000)), (11, "🙂é\n\n漢字 " * 40), (12, " \t\n")]
    return spark.createDataFrame([(i, t, "x", 0) for i, t in rows],
                                 "doc_id long, text string, id string, n int")


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE))


def test_chunked_counts_equal_whole_text(spark, texts):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.MODEL_FILE)
    with open(path, "rb") as file:
        model = file.read()
    whole = SentencePieceProcessor(model_proto=model)
    got = {r.doc_id: r for r in token_counts.count_tokens(texts, model, chunk=200, overlap=8).collect()}
    for row in texts.collect():
        text = row.text or ""
        assert (got[row.doc_id].n_tokens, got[row.doc_id].n_bytes) == (
            len(whole.encode(text)), len(text.encode()))


def test_word_groups_follow_the_text():
    assert [byte_bpe.groups_for(n << 30) for n in (0, 1, 100, 10_000)] == [64, 64, 640, 6400]


def test_byte_bpe_equals_library_and_decodes(texts, ranks):
    import tiktoken

    coder = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks,
                              special_tokens={})
    got = {r.doc_id: r for r in byte_bpe.decode(byte_bpe.encode(texts, ranks), ranks).collect()}
    for row in texts.collect():
        assert got[row.doc_id].ids == coder.encode_ordinary(row.text or "")
        assert bytes(got[row.doc_id].decoded) == (row.text or "").encode()


def test_ngram_join_equals_brute_force(texts):
    sets = {}
    for row in texts.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", (row.text or "").lower())
        sets[row.doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(texts).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}


def test_rows_of_a_common_run_pair_once_for_any_blocks(spark):
    rng = np.random.default_rng(12)
    rows = [(t, (i, int(n), 0), i, 1, 90) for t in (1, 2) for i, n in enumerate(rng.integers(1, 60, 90))]
    shared = spark.createDataFrame(rows, "token long, x struct<doc_id:long,n:int,position:int>, "
                                         "c long, s int, k long")
    want = sorted((t, *sorted((x[0], y[0]))) for t, x, *_ in rows for u, y, *_ in rows
                  if t == u and (x[1], x[0]) > (y[1], y[0]) and 100 * y[1] >= 75 * x[1])
    for block in (7, 1000):
        got = ngram_join.sharing_pairs(shared, 75, block).select("token", "x.doc_id", "y.doc_id").collect()
        assert sorted((t, *sorted((a, b))) for t, a, b in got) == want


def test_components_of_a_busy_node_a_long_chain_and_loops(spark):
    edges = ([(500, i) for i in range(501, 900)] + [(i, i + 1) for i in range(1000, 1060)]
             + [(7, 7), (3, 2), (2, 3), (2, 3)])
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert {(r.node, r.component) for r in found.collect()} == (
        {(i, 500) for i in range(500, 900)} | {(i, 1000) for i in range(1000, 1061)} | {(2, 2), (3, 2)})


def test_settling_removes_only_the_tables_stored_on_the_way(spark):
    outside, inside = storage.stored(spark.range(3), "test"), []

    def make():
        inside.append(storage.stored(spark.range(5), "test"))
        return inside[0].join(outside, "id")

    result = storage.settled(make, "test")
    left = [os.path.exists(df.inputFiles()[0].removeprefix("file://")) for df in (outside, result, *inside)]
    assert result.count() == outside.count() == 3 and left == [True, True, False]


def test_archives_round_trip(spark, scratch):
    long = "<p>" + "é" * 100
    rows = [(3, "http://b.org/x", long), (1, "http://a.b.org/", long), (2, None, "short"),
            (4, "http://b.org/x", "short"), (5, "x\ny", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    index = warc.archive_pages(pages, scratch)
    got = {r.id: r for r in warc.read_archives(index, scratch).collect()}
    for page, _, html in rows:
        data = (html or "").encode()
        assert got[page].payload_bytes == len(data)
        assert got[page].payload_digest == hashlib.sha256(data).hexdigest()
        assert got[page].refers_to == (1 if page == 3 else None)


def test_captures_of_a_url_follow_each_other(spark, scratch):
    # Made-up captures: few URLs, many times, dealt over several archives.
    start = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    random = np.random.default_rng(4)
    rows = [(i, f"http://{'abc'[int(u)]}.org/é", f"<p>{i % 50} {'x' * 120}",
             None if i == 7 else start + dt.timedelta(hours=int(h)))
            for i, (u, h) in enumerate(zip(random.integers(0, 3, 900), random.integers(0, 300, 900)))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, seen timestamp").repartition(6)
    index = warc.archive_pages(pages, scratch, captured_col="seen", range_rows=60)
    files = {}
    for r in index.select("*", F.input_file_name().alias("file")).collect():
        files.setdefault(r.file, []).append((r.url_key, r.captured, r.id))
    got = [key for name in sorted(files) for key in files[name]]
    now = next(time for _, time, page in got if page == 7)
    assert len(files) > 8 and now > "2026-06"
    assert got == sorted((f"org,{url[7]})/é", seen.strftime("%Y-%m-%dT%H:%M:%SZ") if seen else now, i)
                         for i, url, _, seen in rows)
    records = warc.read_archives(index, scratch).collect()
    assert {r.id: (r.record_type, r.refers_to) for r in records} == {
        i: ("response", None) if i < 50 else ("revisit", i % 50) for i in range(900)}


@pytest.mark.parametrize("runs", [[], [[1, 4]], [[1, 3, 3], [], [2, 3], [0]]])
def test_loser_tree_merges_runs(runs):
    runs = [[(x,) for x in run] for run in runs]
    assert list(warc.merge_runs(runs)) == sorted(x for run in runs for x in run)


def test_trees_learn_a_rule_that_no_single_cut_makes():
    x = np.random.default_rng(5).random((2000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality.fit_trees(x[:1500], y[:1500])
    assert ((model.score(x[1500:]) > 0.5) == y[1500:]).mean() > 0.95
    assert quality.fit_trees(x[:0], y[:0]).score(x[:2]).tolist() == [0.5, 0.5]


@pytest.mark.parametrize("job,label", [(quality.document_quality, "quality"),
                                       (toxicity.document_toxicity, "toxic")])
def test_held_out_accuracy(spark, data_root, job, label):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    right = job(spark, folder).where("held_out").join(labels, "doc_id").agg(
        F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]
    assert right > 0.97


def test_best_segments_join_over_short_gaps_only():
    assert toxicity.best_segments([3.0, 3.0, 1.0], [0, 2, 40], -0.5) == [(0, 2, 5.5), (40, 40, 1.0)]


def test_url_rules_and_parts(spark):
    urls = ["http://A.Example.org/es/1?q", "http://example.org/en/12", "http://example.org/fr/",
            "http://notorg", "http://x.com/de/#a", "http://x.com/en/", None, "no scheme", "ftp://h?x/y"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    got = [tuple(r)[1:5] for r in url_filter.judge_urls(pages, url_filter.RULES).orderBy("page_id").collect()]
    assert [g[:3] for g in got] == [
        ("a.example.org", "/es/1", "example.org/es/"), ("example.org", "/en/12", "example.org/en/1"),
        ("example.org", "/fr/", "org/"), ("notorg", "", None), ("x.com", "/de/", "com/de/"),
        ("x.com", "/en/", None), ("", "", None), ("", "", None), ("h", "", None)]
    assert [g[3] for g in got][:3] == ["block", "block", "allow"]
    assert {g[3] for g in got} == {"allow", "block"}


def test_model_verdicts_equal_brute_force(spark):
    # Made-up addresses: the allowed and the blocked ones favour other letters.
    rng = np.random.default_rng(6)
    urls = [f"http://{''.join(rng.choice(list(letters), 6))}.{top}" for letters, top in (
        ("abcde", "org/a"), ("dexyz", "com/de/x"), ("abcdexyz", "net/q")) for _ in range(40)] * 2
    pages = spark.createDataFrame([*enumerate(urls), (999, None)], "page_id int, url string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages, url_filter.RULES).collect()}
    order, smoothing = url_filter.ORDER, url_filter.SMOOTHING
    sites = {r.host + r.path: r.rule and r.verdict for r in got.values()}
    padded = {site: "\x02" * order + site + "\x03" for site in sites}
    counts = {"allow": Counter(), "block": Counter()}
    for site, verdict in sites.items():
        for i in range(order, len(padded[site])) if verdict else ():
            for k in range(order + 1):
                whole = padded[site][i - k:i + 1]
                counts[verdict].update([("whole", k, whole), ("context", k, whole[:-1])])

    def ratio(site):
        total = 0.0
        for i in range(order, len(padded[site])):
            for verdict, sign in (("allow", 1), ("block", -1)):
                p, seen = 1 / 256, counts[verdict]
                for k in range(order + 1):
                    whole = padded[site][i - k:i + 1]
                    p = (seen["whole", k, whole] + smoothing * p) / (
                        seen["context", k, whole[:-1]] + smoothing)
                total += sign * math.log(p)
        return total / (len(site) + 1)

    ratios = {site: ratio(site) for site in sites}
    middle = sum(np.mean([ratios[s] for s, v in sites.items() if v == side])
                 for side in ("allow", "block")) / 2
    for row in got.values():
        margin = ratios[row.host + row.path] - middle
        assert row.margin == pytest.approx(margin)
        assert row.rule or row.verdict == ("allow" if margin >= 0 else "block")
    assert {r.verdict for r in got.values() if not r.rule} == {"allow", "block"}


def test_vectors_equal_brute_force(spark):
    random = np.random.default_rng(3)
    centres = random.normal(size=(40, 16))
    vectors = np.repeat(centres, 8, axis=0) + random.normal(size=(320, 16)) * 0.15
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, vectors[0].tolist(), [1.0, 2.0]]
    rows = spark.createDataFrame(list(enumerate([*vectors.tolist(), *odd])),
                                 "vec_id long, embedding array<double>")
    unit = np.vstack([vectors, vectors[:1]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    got = {r.vec_id: r for r in vector_search.near_vectors(rows).collect()}
    ids = [*range(320), 324]
    assert [got[i].n_links for i in ids] == links.tolist()
    group = np.arange(len(unit))
    for _ in group:
        group = np.where(unit @ unit.T >= 0.9, group, len(unit)).min(axis=1)
    assert [got[i].component_id for i in ids] == [ids[g] for g in group]
    assert all(got[i].n_links == 0 and got[i].kept for i in (320, 321, 322, 323, 325))


def test_links_count_for_both_vectors():
    # Two shards of random vectors and partners just above the limit: no link may be one-sided.
    random = np.random.default_rng(8)
    base = random.normal(size=(3000, 64))
    base[2400:2700] = base[:300] + random.normal(size=(300, 64)) * 0.4
    base[2701:] = base[:299] + random.normal(size=(299, 64)) * 0.4
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    shards = [vector_search.Graph.build(base[i::2]) for i in range(2)]
    for a, b in ((0, 0), (0, 1)):
        true = base[a::2] @ base[b::2].T >= 0.9
        if a == b:
            np.fill_diagonal(true, False)
        left, right = vector_search.linked_pairs(shards[a], shards[b], 0.9)
        assert true.any() and set(zip(left.tolist(), right.tolist())) == set(zip(*map(list, np.nonzero(true))))


def test_benchmark_windows_are_found_exactly(spark):
    item = " ".join(WORDS[:14])
    docs = [(1, "Intro. " + item.upper() + " end"), (2, " ".join(WORDS[:9])), (3, "so: Tiny, item!"),
            (4, None), (5, "..."), (6, " ".join([*WORDS[:5], "gap", *WORDS[6:14]]))]
    documents = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, "tiny item"), (9, None), (10, item)],
                                      "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r.items) for r in
           decontamination.find_contamination(documents, benchmark).collect()}
    assert got == {1: (16, 14, ["10", "7"]), 2: (9, 0, []), 3: (3, 2, ["8"]), 4: (0, 0, []),
                   5: (0, 0, []), 6: (14, 0, [])}


def test_contamination_equals_brute_force(spark):
    # Few words and short windows, so that windows overlap, repeat and nearly match everywhere.
    rng, size = np.random.default_rng(11), 4

    def some(n):
        return "".join(w + s for w, s in zip(rng.choice(["ab", "Cd", "é", "7", "xY"], n),
                                             rng.choice([" ", ", ", "\n"], n)))

    docs = [(i, some(int(rng.integers(0, 40)))) for i in range(120)] + [(200, None), (201, " .")]
    items = [(i, some(int(rng.integers(0, 7)))) for i in range(25)]
    items += [(30, None), (31, items[3][1])]
    cut = {name: {i: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower()) for i, t in rows}
           for name, rows in (("docs", docs), ("items", items))}
    want = {}
    for doc, words in cut["docs"].items():
        hit, found = set(), set()
        for item, asked in cut["items"].items():
            n = min(size, len(asked))
            for a in range(len(asked) - n + 1) if n else ():
                for b in range(len(words) - n + 1):
                    if words[b:b + n] == asked[a:a + n]:
                        hit.update(range(b, b + n))
                        found.add(str(item))
        want[doc] = (len(words), len(hit), sorted(found))
    documents = spark.createDataFrame([*docs, docs[3]], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.find_contamination(documents, benchmark, size).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.items) for r in got} == want and len(got) == len(want)


def test_recurring_lines_go_and_copies_stay(spark):
    notice = "This page was served to visitor number {} on our busy site today, thank you"
    rows = [(i, f"{prose(i, 60)}\n{notice.format(i)}\n{prose(i + 100, 60)}") for i in range(20)]
    copy = f"{prose(900, 60)}\n{prose(901, 60)}"
    rows += [(i, copy) for i in range(20, 40)] + [(40, None), (41, "")]
    documents = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n_dropped int")
    got = {r.doc_id: (r.text, r.n_dropped) for r in line_templates.drop_boilerplate(documents).collect()}
    for i, text in rows:
        kept = text if i >= 20 else "\n".join(line for line in text.split("\n") if "visitor" not in line)
        assert got[i] == (kept, int(i < 20))


def lines_left(spark, rows, part):
    """How many of the texts still hold ``part`` once boilerplate is gone, and lines dropped in all."""
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    got = line_templates.drop_boilerplate(documents).collect()
    return sum(part in r.text for r in got), sum(r.n_dropped for r in got)


def test_copies_and_repeats_do_not_save_a_line(spark):
    notice = "All prices on this page include the usual sales tax"
    rows = [(i, f"{prose(i, 60)}\n{notice}") for i in range(20)]
    rows += [(i, rows[0][1]) for i in range(20, 120)]
    assert lines_left(spark, rows, notice) == (0, 120)
    rows = [(i, f"{notice}\n{prose(i, 60)}\n{notice}\n{prose(i + 50, 60)}\n{notice}") for i in range(20)]
    assert lines_left(spark, rows, notice) == (0, 60)


def test_long_passages_go_from_short_texts(spark):
    rows = [(i, f"{prose(i, 20)}\n{prose(1000 + i // 8, 60)}") for i in range(96)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_templates.drop_boilerplate(documents).collect()}
    assert got == {i: prose(i, 20) for i in range(96)}


def test_notices_of_one_length_and_opening_all_go(spark):
    names = [a + b for a in ("an", "be", "ca", "do", "el") for b in ("na", "ra", "la", "mi", "so", "tu")]
    notices = ["This page was written by our friend {} for the weekly city paper",
               "This page was written in the town of {} and belongs to them"]
    rows = [(i, f"{prose(i, 60)}\n{notices[i % 3 == 0].format(names[i])}") for i in range(30)]
    assert lines_left(spark, rows, "This page") == (0, 30)


def test_two_unlike_texts_are_enough_for_long_lines(spark):
    passage, short = prose(1000, 60), prose(1001, 12)
    copies = [f"{prose(5, 60)}\n{prose(6, 60)}\n{prose(7, 60)} {end}" for end in ("", "more", "and more")]
    rows = [(i, f"{prose(i, 60)}\n{passage}\n{short}") for i in range(2)]
    rows += [(i + 2, text) for i, text in enumerate(copies)]
    assert lines_left(spark, rows, passage) == (0, 2)
    assert lines_left(spark, rows, short) == (2, 2)


def test_empty_tables(spark, texts, ranks, scratch):
    none = texts.where("false")
    assert ngram_join.near_duplicates(none).isEmpty() and byte_bpe.encode(none, ranks).isEmpty()
    assert line_templates.drop_boilerplate(none).isEmpty()
    benchmark = none.select(F.col("doc_id").alias("item_id"), "text")
    assert decontamination.find_contamination(texts, benchmark).where("n_hit > 0").isEmpty()
    pages = none.select(F.col("doc_id").alias("page_id"), F.col("text").alias("url"),
                        F.col("text").alias("html"))
    assert warc.archive_pages(pages, scratch).isEmpty()
    assert url_filter.judge_urls(pages, url_filter.RULES).isEmpty()
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert vector_search.near_vectors(vectors).isEmpty()


@pytest.mark.parametrize("job", [quality.document_quality, toxicity.document_toxicity,
                                 token_counts.document_token_counts])
def test_jobs_over_empty_tables(spark, scratch, job):
    for name, schema in (("documents", "doc_id long, text string, lang string"),
                         ("labels", "doc_id long, quality int, toxic int")):
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/{name}.parquet")
    assert job(spark, scratch).isEmpty()

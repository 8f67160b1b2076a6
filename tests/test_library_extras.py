"""Library functions used outside the registered jobs, against SQL or brute force."""

from __future__ import annotations

import os

import pytest
from gaugeflow.operators import lateness, routing
from gaugeflow.plans import text
from gaugeflow.plans.readings import lateness_cte
from gaugeflow.sources.generator import generated_rows, generated_stream
from gaugeflow.sources.tables import read_table
from tests.helpers import assert_matches_sql


def test_table_running_word_count(spark, small):
    out = text.table_running_word_count(read_table(spark, small, "text_lines"))
    assert_matches_sql(out, small, text.RUNNING_WORD_COUNT_IN_LINE_ORDER_SQL)


def test_folder_running_word_count(spark, scratch):
    # Made-up text files: names out of order, empty lines, a trailing carriage return.
    files = {"b/2.txt": "hot a hot\n\n  \nx\r\n", "a/1.txt": "hot  b\nhot", "a/0.txt": ""}
    for name, body in files.items():
        os.makedirs(os.path.dirname(f"{scratch}/in/{name}"), exist_ok=True)
        with open(f"{scratch}/in/{name}", "w", encoding="utf-8", newline="") as handle:
            handle.write(body)
    got = sorted(tuple(r) for r in text.folder_running_word_count(spark, f"{scratch}/in").collect())
    seen, want = {}, []
    for name in sorted(files):
        body = files[name]
        lines = body[:-1].split("\n") if body.endswith("\n") else (body.split("\n") if body else [])
        for number, line in enumerate(lines, start=1):
            trimmed = line.rstrip(" ")
            tokens = [] if line and not trimmed else trimmed.split(" ")
            for pos, token in enumerate(tokens):
                seen[token] = seen.get(token, 0) + 1
                want.append((name, number, pos, token, seen[token]))
    assert got == sorted(want)


def test_final_window_counts(spark, small):
    classified = lateness.classify_lateness(
        read_table(spark, small, "readings").select("seq", "sensor_id", "ts"), 10, 3, 2)
    out = lateness.final_window_counts(classified).select(
        "sensor_id", "window_start", "window_end", "n")
    sql = lateness_cte("readings", 3, 2) + """
SELECT sensor_id, ws AS window_start, ws + 10 AS window_end, count(*) AS n
FROM c WHERE cls <> 'dropped' GROUP BY 1, 2, 3
"""
    assert_matches_sql(out, small, sql)


def test_split_routes_cover_every_row(spark, small):
    routed = routing.route_integer_lines(read_table(spark, small, "number_lines"),
                                         routing.parity_route)
    parts = routing.split_routes(routed)
    assert sum(df.count() for df in parts.values()) == routed.count()


def test_generated_rows(spark):
    rows = generated_rows(spark, 5, partitions=3).orderBy("index").collect()
    assert [r["value"] for r in rows] == [f"Number:{i}" for i in range(5)]
    stream = generated_stream(spark, rows_per_second=10, partitions=3)
    assert stream.isStreaming and stream.columns == ["index", "value"]


def test_paths(spark, scratch):
    from gaugeflow.paths import filesystem, is_directory
    assert is_directory(spark, scratch)
    for missing in (f"{scratch}/missing", "unknownscheme://bucket/x"):
        with pytest.raises(Exception):
            is_directory(spark, missing)
    _, root = filesystem(f"file://{scratch}/")
    assert root == scratch

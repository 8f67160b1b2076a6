"""Column functions and small operators on rows built here, odd cases included."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gaugeflow.functions.integers import parse_int, parse_long
from gaugeflow.functions.lines import with_parsed_line
from gaugeflow.functions.render import labelled, reading_text
from gaugeflow.functions.tokens import split_file_lines, split_tokens
from gaugeflow.operators import routing
from gaugeflow.operators.lateness import classify_lateness
from gaugeflow.operators.ordered import Running, running


def one_col(spark, values, name="v", kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"{name} {kind}")


def test_tokens_follow_java_split(spark):
    cases = {"a  b ": ["a", "", "b"], " a": ["", "a"], "": [""], "  ": [],
             "a\tb": ["a\tb"], "x\r": ["x\r"], "Chim chim": ["Chim", "chim"]}
    df = one_col(spark, list(cases)).select("v", split_tokens("v").alias("t"))
    assert {r["v"]: r["t"] for r in df.collect()} == cases


def test_file_lines(spark):
    cases = {"a\nb\n": ["a", "b"], "a\nb": ["a", "b"], "\n": [""], "a\n\n": ["a", ""],
             "a\r\nb": ["a\r", "b"], "": []}
    df = one_col(spark, list(cases)).select("v", split_file_lines("v").alias("l"))
    assert {r["v"]: r["l"] for r in df.collect()} == cases
    assert one_col(spark, [None]).select(split_file_lines("v").alias("l")).first()["l"] == []


def test_strict_integers(spark):
    good = {"+1": 1, "-0": 0, "007": 7, "2147483647": 2147483647, "-2147483648": -2147483648}
    bad = [" 1", "1 ", "1.5", "0x1F", "1e3", "", "+", "2147483648", "１２", "1\r", "1\n"]
    df = one_col(spark, list(good) + bad).select("v", parse_int("v").alias("i"))
    got = {r["v"]: r["i"] for r in df.collect()}
    assert {k: got[k] for k in good} == good
    assert all(got[k] is None for k in bad)
    longs = one_col(spark, ["9223372036854775807", "9223372036854775808"]).select(
        parse_long("v").alias("i"))
    assert [r["i"] for r in longs.collect()] == [9223372036854775807, None]


def test_sensor_line_checks(spark):
    cases = {"s1,1,2": None, "s1,+1,2": None, "s1,1,2,extra": None, ",1,2": None,
             "": "fields", "a,1": "fields", "a, 1,2": "ts", "a,1,2.5": "vc", "a,1,2\r": "vc",
             "a,1,2147483648": "vc", "a;1;2": "fields", "a,1,": "fields",
             "a,1,,": "fields", ",,,": "fields", "a,,2": "ts", "a,1,,x": "vc"}
    df = with_parsed_line(one_col(spark, list(cases), "line"), "line")
    got = {r["line"]: r["reason"] for r in df.collect()}
    assert got == cases
    parsed = {r["line"]: (r["sensor_id"], r["ts"], r["vc"]) for r in df.collect()}
    assert parsed["s1,+1,2"] == ("s1", 1, 2)
    assert parsed[",1,2"] == ("", 1, 2)


def test_routes(spark):
    df = one_col(spark, ["-1", "0", "1", "2", "3", "abc", "-3", "-0"], "line").withColumn(
        "seq", F.monotonically_increasing_id())
    parity = {r["line"]: r["route"] for r in
              routing.route_integer_lines(df, routing.parity_route).collect()}
    assert parity == {"-1": "odd", "0": "even", "1": "odd", "2": "even", "3": "odd",
                      "abc": "main", "-3": "odd", "-0": "even"}
    half = {r["line"]: r["route"] for r in
            routing.route_integer_lines(df, routing.half_zero_route).collect()}
    assert half == {"-1": "odd", "0": "odd", "1": "odd", "2": "even", "3": "even",
                    "abc": "main", "-3": "even", "-0": "odd"}


def test_reading_text(spark):
    df = spark.createDataFrame([("ws-1", 5, None), ("A b ", -1, 7)], "sensor_id string, ts long, vc int")
    got = [r[0] for r in df.select(labelled("main", reading_text())).collect()]
    assert got == ["main> WaterSensor{id='ws-1', ts=5, vc=null}",
                   "main> WaterSensor{id='A b ', ts=-1, vc=7}"]


def test_lateness_walkthrough(spark):
    rows = [(1, 1), (2, 9), (3, 12), (4, 13), (5, 5), (6, 15), (7, 6), (8, 7), (9, 23)]
    df = spark.createDataFrame(rows, "seq long, ts long").withColumn("sensor_id", F.lit("s"))
    got = {r["seq"]: r["class"] for r in classify_lateness(df, 10, 3, 2, partitions=3).collect()}
    assert [got[i] for i in range(1, 10)] == ["on_time"] * 4 + ["late", "on_time", "dropped",
                                                               "dropped", "on_time"]
    strict = {r["seq"]: r["class"] for r in classify_lateness(df, 10, 0, 0).collect()}
    assert sorted(k for k, v in strict.items() if v == "dropped") == [5, 7, 8]


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "hot", "hot", "hot", None]),
                          st.one_of(st.none(), st.integers(-5, 5))), min_size=1, max_size=60),
       st.integers(1, 9))
def test_running_matches_row_by_row(spark, rows, blocks):
    order = list(range(len(rows)))
    random.Random(len(rows)).shuffle(order)
    data = [(seq, key, value) for seq, (key, value) in zip(order, rows)]
    df = spark.createDataFrame(data, "seq long, k string, v int")
    out = running(df, "seq", [Running("rn", "count"), Running("s", "sum", "v"),
                              Running("mb", "max_before", "v")], keys=["k"], partitions=blocks)
    got = {r["seq"]: (r["rn"], r["s"], r["mb"]) for r in out.collect()}
    want, state = {}, {}
    for seq, key, value in sorted(data):
        n, total, filled, best = state.get(key, (0, 0, 0, None))
        before = best
        n += 1
        if value is not None:
            total, filled = total + value, filled + 1
            best = value if best is None else max(best, value)
        state[key] = (n, total, filled, best)
        want[seq] = (n, total if filled else None, before)
    assert got == want


@pytest.mark.parametrize("blocks", [1, 4])
def test_global_running_max_before(spark, blocks):
    df = spark.createDataFrame([(3, 5), (1, 2), (2, 9), (4, 1)], "seq long, ts long")
    out = running(df, "seq", [Running("m", "max_before", "ts")], partitions=blocks)
    assert {r["seq"]: r["m"] for r in out.collect()} == {1: None, 2: 2, 3: 9, 4: 9}


def test_strict_ingest_fails_on_bad_lines(spark, scratch):
    from gaugeflow.plans.feed import run_line_ingest

    lines = spark.createDataFrame([(1, "s1,1,2"), (2, "s1,x,2")], "seq long, line string") \
        .withColumn("received_at", F.current_timestamp())
    with pytest.raises(ValueError, match="seq 2"):
        run_line_ingest(lines, f"{scratch}/t", f"{scratch}/q", strict=True)
    run_line_ingest(lines, f"{scratch}/t", f"{scratch}/q")
    assert [r["reason"] for r in spark.read.parquet(f"{scratch}/q").collect()] == ["ts"]


def test_running_keeps_large_integers_and_nulls_exact(spark):
    big = 2 ** 62
    rows = [(big + 1, "k", big + 11, None), (big + 3, "k", None, big + 7), (big + 2, None, 5, 1)]
    df = spark.createDataFrame(rows, "seq long, k string, v long, extra long")
    out = running(df, "seq", [Running("s", "sum", "v"), Running("m", "max", "v")], keys=["k"],
                  partitions=2)
    got = sorted(tuple(r) for r in out.collect())
    assert got == sorted([(big + 1, "k", big + 11, None, big + 11, big + 11),
                          (big + 3, "k", None, big + 7, big + 11, big + 11),
                          (big + 2, None, 5, 1, 5, 5)])

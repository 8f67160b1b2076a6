"""Golden cases: small inputs with results worked out by hand."""

from __future__ import annotations

from pyspark.sql import functions as F

from gaugeflow.functions.integers import parse_int
from gaugeflow.operators.combine import union_all
from gaugeflow.operators.running import running_reduce, running_word_count, tokens_in_order
from gaugeflow.plans.feed import index_latest_readings, index_rows
from gaugeflow.plans.shared import text_word_counts
from gaugeflow.schemas import PARSED_READING
from gaugeflow.sinks.search_index import FileBulkSender

# Made up for the tests: mixed case, repeated and empty words, an empty line.
LINES = ["ebb  flood ebb", "", "Flood ebb", "slack"]


def test_word_counts(spark):
    lines = spark.createDataFrame(list(enumerate(LINES)), "line_id long, line string")
    counts = {r["word"]: r["n"] for r in text_word_counts(lines).collect() if r["word"]}
    assert counts == {"ebb": 3, "flood": 1, "Flood": 1, "slack": 1}
    running = running_word_count(tokens_in_order(lines), ["line_id", "pos"], partitions=3)
    ordered = [(r["word"], r["n"]) for r in running.orderBy("line_id", "pos").collect() if r["word"]]
    assert ordered == [("ebb", 1), ("flood", 1), ("ebb", 2), ("Flood", 1), ("ebb", 3), ("slack", 1)]


# A busy sensor with a tied time, an error level and a large one; a lone reading.
LEVELS = [(10, "ws-7", 50, 2_000_000_000), (11, "ws-7", 50, -1), (14, "ws-7", 40, 2_000_000_000),
          (15, "ws-9", 45, 0), (20, "ws-7", 61, 3)]


def test_running_reduce(spark):
    out = running_reduce(spark.createDataFrame(LEVELS, PARSED_READING), partitions=2)
    assert [tuple(r) for r in out.orderBy("seq").collect()] == [
        (10, "ws-7", 50, 2_000_000_000), (11, "ws-7", 50, 1_999_999_999),
        (14, "ws-7", 40, 3_999_999_999), (15, "ws-9", 45, 0), (20, "ws-7", 61, 4_000_000_002)]


def test_index_keeps_last_reading(spark, scratch):
    sender = FileBulkSender(f"{scratch}/index")
    index_latest_readings(spark.createDataFrame(LEVELS, PARSED_READING), sender)
    docs = {r["doc_id"]: (r["ts"], r["vc"], r["document"])
            for r in index_rows(spark, sender.content(spark)).collect()}
    assert docs == {"ws-7": (61, 3, '{"data":{"id":"ws-7","ts":61,"vc":3}}'),
                    "ws-9": (45, 0, '{"data":{"id":"ws-9","ts":45,"vc":0}}')}


def test_union_casts_the_text_feed(spark):
    gauge = spark.createDataFrame([(-4,), (-4,), (None,)], "value int")
    typed = spark.createDataFrame([("12",), ("twelve",), ("",)], "line string").select(
        parse_int("line").alias("value"))
    merged = union_all(gauge, typed)
    assert merged.count() == 6 and merged.agg(F.sum("value")).first()[0] == 4


def test_labelled_lines(spark):
    from gaugeflow.functions.render import reading_text
    from gaugeflow.sinks.console import labelled_lines

    df = spark.createDataFrame([("s1", 1, None)], "sensor_id string, ts long, vc int")
    assert [r["value"] for r in labelled_lines(df, "err", reading_text()).collect()] == [
        "err> WaterSensor{id='s1', ts=1, vc=null}"]

"""Message-log jobs whose decoding SQL cannot state, checked against Python."""

from __future__ import annotations

import pyarrow.parquet as pq

from gaugeflow.plans import streams
from gaugeflow.sources.tables import read_table_stream


def _records(folder):
    table = pq.read_table(f"{folder}/feed_records.parquet").to_pylist()
    once = {}
    for row in table:
        once.setdefault((row["topic"], row["partition"], row["offset"]), row)
    return list(once.values())


def _decode(value):
    return None if value is None else value.decode("utf-8", errors="replace")


def test_topic_value_stream(spark, small):
    want = sorted((r["partition"], r["offset"],
                   "<null>" if r["value"] is None else _decode(r["value"]))
                  for r in _records(small) if r["topic"] == "sensor-readings")
    got = sorted((r["partition"], r["offset"], r["value"] if r["value"] is not None else "<null>")
                 for r in streams.topic_value_stream(spark, small).collect())
    assert got == want


def test_topic_hourly_file_sink(spark, small):
    want = sorted((r["timestamp"].strftime("%Y-%m-%d %H"), _decode(r["value"]))
                  for r in _records(small) if r["value"] is not None)
    got = sorted((r["bucket"], r["line"]) for r in streams.topic_hourly_file_sink(spark, small).collect())
    assert got == want


class _Reader:
    """Stands in for a session's stream reader and keeps what it is told."""

    def __init__(self):
        self.readStream, self.told = self, {}

    def format(self, name):
        self.told["format"] = name
        return self

    def option(self, key, value):
        self.told[key] = value
        return self

    def load(self):
        return self.told


def test_jobs_take_a_given_stream_of_records(spark, small):
    records = read_table_stream(spark, small, "feed_records").where("partition = 0")
    got = streams.topic_value_stream(spark, "/not/read", records=records)
    want = [r for r in _records(small) if r["topic"] == "sensor-readings" and r["partition"] == 0]
    assert got.count() == len(want) > 0

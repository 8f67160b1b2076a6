"""The merged reading history: each reading once, however often and however it is loaded."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from gaugeflow.plans.history import ReadingHistory, line_arrivals, record_arrivals
from gaugeflow.schemas import FEED_RECORDS

NOON = dt.datetime(2026, 11, 3, 12, tzinfo=dt.timezone.utc)
TS = int(NOON.timestamp())


def minute(n: int) -> dt.datetime:
    return NOON + dt.timedelta(minutes=n)


def lines(spark, rows):
    return line_arrivals(spark.createDataFrame(rows, "seq long, received_at timestamp, line string"))


def record(offset, value, n, topic="t"):
    return None, value, topic, 0, offset, minute(n), 0


def history_rows(history):
    return {(r.sensor_id, r.ts, r.vc): (r.first_arrival.astimezone(dt.timezone.utc), r.copies)
            for r in history.readings.read().collect()}


def test_loads_add_up_and_repeat_without_effect(spark, scratch):
    history = ReadingHistory(spark, scratch)
    # Made-up lines and records, some of them malformed.
    first = lines(spark, [(1, minute(5), f"s,{TS},4"), (2, minute(6), f"s,{TS},4,extra"), (3, minute(6), "s,x,4"),
                          (4, minute(7), "old,5,1"), (5, minute(7), ""), (6, minute(8), f"s,{TS + 86400},4")])
    second = record_arrivals(spark.createDataFrame(
        [record(1, f"s,{TS},4".encode(), 1), record(1, f"s,{TS},4".encode(), 1), record(2, None, 2),
         record(3, b"\xff,1,2", 2), record(1, f"s,{TS},5".encode(), 9, "other")], FEED_RECORDS))
    history.load(first)

    def files_of_next_day():
        return {r[0] for r in history.readings.read().where("day = '2026-11-04'").select(F.input_file_name())
                .collect()}

    untouched = files_of_next_day()
    history.load(second)
    want = {("s", TS, 4): (minute(1), 3), ("old", 5, 1): (minute(7), 1), ("s", TS + 86400, 4): (minute(8), 1),
            ("s", TS, 5): (minute(9), 1)}
    assert history_rows(history) == want
    # The second load rewrote only the day it had news of.
    assert len(untouched) == 1 and untouched == files_of_next_day()
    again = ReadingHistory(spark, scratch)
    again.load(first.unionByName(second))
    assert history_rows(again) == want
    rejects = sorted((r.origin, r.position, r.reason) for r in again.rejects.read().collect())
    assert rejects == [("lines", 3, "ts"), ("lines", 5, "fields"), ("t", 2, "null"), ("t", 3, "utf8")]


def test_interrupted_load_leaves_the_table_as_it_was(spark, scratch):
    history = ReadingHistory(spark, scratch)
    rows = lines(spark, [(1, minute(5), f"s,{TS},4")])
    history.load(rows)
    # Files of a load that never reached the log, made up for the test.
    os.makedirs(f"{scratch}/readings/loads/unfinished/day=2026-11-03")
    with open(f"{scratch}/readings/loads/unfinished/day=2026-11-03/part.parquet", "wb") as file:
        file.write(b"half a file")
    assert history_rows(history) == {("s", TS, 4): (minute(5), 1)}


def test_nothing_to_load(spark, scratch):
    history = ReadingHistory(spark, scratch)
    history.load(lines(spark, []))
    assert history_rows(history) == {} and history.rejects.read().count() == 0

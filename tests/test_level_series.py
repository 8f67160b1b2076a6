"""Level reports on made-up readings with values worked out by hand."""

from __future__ import annotations

import pytest

from gaugeflow.plans.series import disorder_waits, episodes_above, hourly_levels
from gaugeflow.plans.text import keywords

SCHEMA = "seq long, sensor_id string, ts long, vc int, feed string"


@pytest.mark.parametrize("partitions", [None, 4])
def test_hours_lie_on_the_line_between_readings(spark, partitions):
    rows = [(1, "s", 1800, 10, "g"), (2, "s", 9000, 50, "g"), (3, "s", 9000, 30, "g"), (4, "s", 5000, -1, "g"),
            (5, "s", 10800, 7, "g"), (6, "s", 10800 + 21601, 9, "g"), (7, "t", 3600, 4, "g"), (8, "t", 1, None, "g")]
    got = sorted(tuple(r) for r in hourly_levels(spark.createDataFrame(rows, SCHEMA), partitions=partitions).collect())
    assert got == [("s", 3600, 15.0, 7200), ("s", 7200, 25.0, 7200), ("s", 10800, 7.0, 0), ("t", 3600, 4.0, 0)]


@pytest.mark.parametrize("partitions", [None, 4])
def test_episodes_are_unbroken_runs(spark, partitions):
    high = {30: 9, 31: 12, 32: 12, 70: 8}
    rows = [(i, "s", i, high.get(i, i % 5), "g") for i in range(80)] + [(100 + i, "flat", i, 3, "g") for i in range(9)]
    got = sorted(tuple(r) for r in episodes_above(spark.createDataFrame(rows[::-1], SCHEMA), partitions=partitions)
                 .collect())
    assert got == [("s", 4, 30, 32, 3, 12, 31), ("s", 4, 70, 70, 1, 8, 70)]


def test_waits_that_keep_readings_on_time(spark):
    # Nine in ten come in order; the tenth is 25 s behind the newest.
    rows = [(i, "s", 1000 + i - (25 if i % 10 == 9 else 0), 1, "ab"[i % 2]) for i in range(100)]
    got = {r.feed: tuple(r)[1:] for r in disorder_waits(spark.createDataFrame(rows, SCHEMA), partitions=3).collect()}
    assert got["a"] == (50, 0, 0, 0, 0) and got[None][:2] == (100, 0)
    # The late ones end in 4: at 1000 + i their window ends at 990 + i // 10 * 10 - 10 + ... + 10.
    assert got["b"][-1] == got[None][-1] == 1008 - (980 + 10) + 1


def test_keywords_set_files_apart(spark):
    rows = [("a", "Fe\u0301e f\u00e9e! weir-42 the"), ("b", "the THE lock"), ("c", "the"), ("d", "")]
    got = [tuple(r)[:5] for r in keywords(spark.createDataFrame(rows, "file_name string, line string"))
           .orderBy("file_name", "rank").collect()]
    assert got == [("a", 1, "f\u00e9e", 2, 1), ("a", 2, "weir", 1, 1), ("a", 3, "the", 1, 3), ("b", 1, "lock", 1, 1),
                   ("b", 2, "the", 2, 3), ("c", 1, "the", 1, 3)]

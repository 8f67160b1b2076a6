"""As-of joins and the reports built on them, against brute force over made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from gaugeflow.operators import ordered
from gaugeflow.operators.asof import asof_join
from gaugeflow.plans import levels

START = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)
SECOND = int(START.timestamp())


def at(seconds: float) -> dt.datetime:
    return START + dt.timedelta(seconds=seconds)


@pytest.mark.parametrize("partitions", [None, 5])
@pytest.mark.parametrize("after", [False, True])
def test_nearest_row_equals_brute_force(spark, partitions, after):
    rng = random.Random(5)
    left = [(i, rng.choice(["hot", "hot", "a", "b", None]), rng.randint(0, 50)) for i in range(300)]
    right = [(i, rng.choice(["hot", "hot", "hot", "a", "c", None]), rng.randint(0, 50)) for i in range(200)]
    # A clashing column name and rows without a time stay what they are.
    left += [(900, "hot", None)]
    joined = asof_join(spark.createDataFrame(left, "id int, k string, t long"),
                       spark.createDataFrame(right, "id int, k string, t long"),
                       "k", F.col("t"), F.col("t"), ["t", "id"], ["id"], after=after, partitions=partitions)
    got = {row.id: row.match and row.match.id for row in joined.collect()}
    for i, key, time in left:
        near = [(t, j) for j, k, t in right
                if k == key and None not in (key, time) and (t > time if after else t <= time)]
        assert got[i] == ((min(near) if after else max(near))[1] if near else None)
    assert len(got) == len(left)


def test_readings_count_at_the_site_of_their_time(spark):
    registrations = spark.createDataFrame(
        [(1, "s", "weir", at(100.5)), (2, "s", "lock", at(200)), (3, "s", None, at(300)),
         (4, "s", "quay", at(200)), (5, "idle", "weir", at(0))],
        "reg_id long, sensor_id string, site string, registered_at timestamp")
    readings = spark.createDataFrame(
        [("s", SECOND + t, vc) for t, vc in [(100, 1), (101, 2), (101, 2), (199, 4), (200, 8), (299, -1),
                                             (299, None), (300, 16), (86400, 32)]] + [("S", SECOND + 150, 64)],
        "sensor_id string, ts long, vc int")
    got = {(r.site, r.day_start - SECOND): (r.sensors, r.readings, r.min_level, r.max_level, r.mean_level)
           for r in levels.daily_levels(readings, registrations, partitions=3).collect()}
    assert got == {(None, 0): (2, 3, 1, 64, 27.0), ("weir", 0): (1, 2, 2, 4, 3.0),
                   ("quay", 0): (1, 1, 8, 8, 8.0), (None, 86400): (1, 1, 32, 32, 32.0)}


def test_calibration_keeps_its_row_and_nearest_levels(spark):
    registrations = spark.createDataFrame([(7, "a"), (7, "a"), (7, "b"), (8, "c")],
                                          "device_no long, sensor_id string")
    calibrations = spark.createDataFrame(
        [(1, 7, "span", 5, at(10.5)), (2, 7, "zero", None, at(0)), (3, 7, "zero", 1, at(99)),
         (4, None, "span", 2, at(10)), (5, 9, "span", 3, at(10)), (6, 8, "clean", 0, at(10))],
        "cal_id long, device_no long, label string, amount int, done_at timestamp")
    readings = spark.createDataFrame(
        [(1, "a", SECOND + 5, 50), (2, "b", SECOND + 10, 60), (3, "a", SECOND + 10, 61), (4, "a", SECOND + 11, -1),
         (5, "b", SECOND + 12, 2147483647), (6, "a", SECOND + 12, 70)],
        "seq long, sensor_id string, ts long, vc int")
    got = {r.cal_id: (r.level_before, r.level_after, r.level_change)
           for r in levels.levels_around(calibrations, registrations, readings, partitions=2).collect()}
    assert got == {1: (61, 2147483647, 2147483586), 2: (None, 50, None), 3: (70, None, None),
                   4: (None, None, None), 5: (None, None, None), 6: (None, None, None)}


def test_silence_since_the_last_arrival(spark):
    heard = [("hot", at(t)) for t in range(0, 600, 3)] + [("hot", at(700.9)), ("once", at(50)), ("new", at(701))]
    readings = spark.createDataFrame(heard, "sensor_id string, arrived_at timestamp")
    registrations = spark.createDataFrame([("once",), ("once",), ("never",)], "sensor_id string")
    got = {r.sensor_id: (r.registered, r.readings, r.silent_seconds, r.longest_gap_seconds)
           for r in levels.silences(readings, registrations, partitions=6).collect()}
    assert got == {"hot": (False, 201, 0, 103), "once": (True, 1, 651, None), "new": (False, 1, 0, None),
                   "never": (True, 0, None, None)}


def test_reports_without_readings(spark):
    none = spark.createDataFrame([], "seq long, sensor_id string, ts long, vc int, arrived_at timestamp")
    registrations = spark.createDataFrame([(1, 7, "s", "weir", at(0))],
                                          "reg_id long, device_no long, sensor_id string, site string, "
                                          "registered_at timestamp")
    assert levels.daily_levels(none, registrations).count() == 0
    assert [r.readings for r in levels.silences(none, registrations).collect()] == [0]


def test_equal_left_rows_stay_once_also_across_ranges(spark):
    left = [(k, t, v) for k, t, v in [("a", 1, 1), ("a", 1, 2), ("a", 1, None), (None, 1, 1), ("a", None, 1)]
            for _ in range(3)] + [("a", t, t % 2) for t in range(2, 40)] * 2
    right = spark.createDataFrame([("a", 1), ("a", 20)], "k string, at long")
    joined = asof_join(spark.createDataFrame(left, "k string, t long, v int"), right, "k", F.col("t"), F.col("at"),
                       ["at"], ["at"], partitions=5, once=True).collect()
    assert len(joined) == len(set(left)) and {(r.k, r.t, r.v) for r in joined} == set(left)
    assert all((r.match and r.match.at) == (None if r.k is None or r.t is None else 20 if r.t >= 20 else 1)
               for r in joined)


def test_tasks_that_sort_grow_in_number_and_not_in_size(spark, monkeypatch):
    monkeypatch.setattr(ordered, "ROWS_PER_RANGE", 20)
    rows = spark.range(2000).select(F.col("id").alias("seq"), (F.col("id") % 50).alias("k"))
    counted = ordered.running(rows, "seq", [ordered.Running("n", "count")], keys=["k"])
    assert counted.rdd.getNumPartitions() > 100
    assert counted.where(F.col("n") != F.floor(F.col("seq") / 50) + 1).count() == 0

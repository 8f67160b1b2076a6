"""Levels without calibration adjustments, whatever arrives first."""

from __future__ import annotations

import datetime as dt

import pytest

from gaugeflow.plans.corrections import (
    CORRECTED, DRIFT_CORRECTED_LEVELS_SQL, CorrectedHistory, drift_corrected_levels)
from tests.helpers import assert_matches_sql

START = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)
SECOND = int(START.timestamp())
DAY = 86_400

# Made-up rows. Device 7 has had two sensors and one registration twice.
REGISTRATIONS = [(7, "a"), (7, "a"), (7, "b"), (8, "c")]
READINGS = [(1, "a", SECOND + 10, 100), (2, "a", SECOND + 11, 100), (3, "b", SECOND + DAY, -1),
            (4, "b", SECOND + DAY, None), (5, "c", SECOND + DAY, 2147483647), (6, "A", SECOND + DAY, 5),
            (7, "a", 5, 9), (8, "a", SECOND + 11, 100)]
CALIBRATIONS = [(1, 7, 3, 10.5), (2, 7, None, 0), (3, 7, 4, DAY), (4, None, 50, 0), (5, 8, -9, DAY), (6, 9, 1, 0)]
WANT = {1: (1, 0, 100), 2: (2, 3, 97), 3: (3, 7, None), 4: (3, 7, None), 5: (1, -9, 2147483656),
        6: (0, 0, 5), 7: (0, 0, 9), 8: (2, 3, 97)}


def tables(spark, readings, calibrations):
    return (spark.createDataFrame(readings, "seq long, sensor_id string, ts long, vc int"),
            spark.createDataFrame([(i, device, amount, START + dt.timedelta(seconds=at))
                                   for i, device, amount, at in calibrations],
                                  "cal_id long, device_no long, amount int, done_at timestamp"))


@pytest.mark.parametrize("batches", [
    [(READINGS, CALIBRATIONS)],
    [(READINGS, []), ([], CALIBRATIONS)],
    [([], CALIBRATIONS), (READINGS, [])],
    [(READINGS[5:], CALIBRATIONS[3:]), (READINGS[:5], CALIBRATIONS[:3])],
])
def test_order_of_arrival_changes_nothing(spark, scratch, batches):
    registrations = spark.createDataFrame(REGISTRATIONS, "device_no long, sensor_id string")
    for number, batch in enumerate(batches):
        # Each batch runs twice, as after a failure, and in a new process.
        for _ in range(2):
            history = CorrectedHistory(spark, scratch, registrations, parts=2, partitions=3)
            history.process(*tables(spark, *batch), number)
    assert history.read().columns == CORRECTED
    rows = history.read().collect()
    assert len(rows) == len(READINGS)
    assert {r.seq: (r.calibrations, r.adjustment, r.level) for r in rows} == WANT


def test_late_calibration_leaves_earlier_days_alone(spark, scratch):
    registrations = spark.createDataFrame(REGISTRATIONS, "device_no long, sensor_id string")
    history = CorrectedHistory(spark, scratch, registrations, parts=1)
    history.process(*tables(spark, READINGS, []), 0)
    before = set(history.readings.read().where("bucket like '%2026-11-02'").inputFiles())
    history.process(*tables(spark, [], CALIBRATIONS[2:3]), 1)
    after = history.readings.read()
    assert {r.level for r in after.where("seq in (1, 2)").collect()} == {100}
    assert len(before & set(after.inputFiles())) > 0


def test_a_batch_is_read_few_times(spark, scratch):
    registrations = spark.createDataFrame(REGISTRATIONS, "device_no long, sensor_id string")
    read = [spark.sparkContext.accumulator(0) for _ in range(2)]

    def counted(table, total):
        def count(batches):
            for batch in batches:
                total.add(batch.num_rows)
                yield batch

        return table.mapInArrow(count, table.schema)

    history = CorrectedHistory(spark, scratch, registrations, parts=2, partitions=3)
    history.process(*map(counted, tables(spark, READINGS, CALIBRATIONS), read), 0)
    assert read[0].value <= 7 * len(READINGS)
    assert read[1].value == len(CALIBRATIONS)
    assert {r.seq: (r.calibrations, r.adjustment, r.level) for r in history.read().collect()} == WANT


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_stream_matches_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    assert_matches_sql(drift_corrected_levels(spark, folder), folder, DRIFT_CORRECTED_LEVELS_SQL)

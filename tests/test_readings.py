"""Readings jobs against their SQL statements, on the small and the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gaugeflow.plans import history, levels
from gaugeflow.plans import readings as plans
from gaugeflow.plans import series, text
from tests.helpers import assert_matches_sql

CASES = [
    (plans.event_time_window_counts, plans.EVENT_TIME_WINDOW_COUNTS_SQL),
    (plans.lateness_classes, plans.LATENESS_CLASSES_SQL),
    (plans.window_firings, plans.WINDOW_FIRINGS_SQL),
    (plans.closed_window_rows, plans.CLOSED_WINDOW_ROWS_SQL),
    (plans.bounded_disorder_window_counts, plans.BOUNDED_DISORDER_WINDOW_COUNTS_SQL),
    (plans.per_row_watermark, plans.PER_ROW_WATERMARK_SQL),
    (plans.reading_id_projection, plans.READING_ID_PROJECTION_SQL),
    (plans.level_one_filter, plans.LEVEL_ONE_FILTER_SQL),
    (plans.level_time_expand, plans.LEVEL_TIME_EXPAND_SQL),
    (plans.labelled_readings, plans.LABELLED_READINGS_SQL),
    (plans.replicate_to_shards, plans.REPLICATE_TO_SHARDS_SQL),
    (plans.gather_result, plans.GATHER_RESULT_SQL),
    (plans.running_reduce, plans.RUNNING_REDUCE_SQL),
    (plans.count_window_reduce, plans.COUNT_WINDOW_REDUCE_SQL),
    (plans.reading_registration_join, plans.READING_REGISTRATION_JOIN_SQL),
    (plans.reading_quality_report, plans.READING_QUALITY_REPORT_SQL),
    (levels.site_daily_levels, levels.SITE_DAILY_LEVELS_SQL),
    (levels.calibration_effect, levels.CALIBRATION_EFFECT_SQL),
    (levels.sensor_silence_report, levels.SENSOR_SILENCE_REPORT_SQL),
    (series.disorder_wait_report, series.DISORDER_WAIT_REPORT_SQL),
    (series.hourly_level_series, series.HOURLY_LEVEL_SERIES_SQL),
    (series.high_water_episodes, series.HIGH_WATER_EPISODES_SQL),
    (history.reading_history_load, history.READING_HISTORY_LOAD_SQL),
    (text.file_keywords, text.FILE_KEYWORDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(job(spark, folder), folder, sql)


def test_layout_jobs_keep_rows(spark, small):
    base = plans.readings(spark, small)
    total = base.count()
    for job, most in [(plans.keyed_passthrough, None), (plans.random_partition, 10),
                      (plans.round_robin_partition, 10), (plans.compact_partitions, 2)]:
        out = job(spark, small)
        assert out.count() == total
        assert out.select("seq").distinct().count() == total
        parts = out.select("partition").distinct().count()
        if most:
            assert parts <= most


def test_keyed_passthrough_colocates(spark, small):
    out = plans.keyed_passthrough(spark, small)
    spread = out.groupBy("sensor_id").agg(F.countDistinct("partition").alias("p"))
    assert spread.where("p > 1").count() == 0


def test_random_partition_is_balanced_and_stable(spark, small):
    first = plans.random_partition(spark, small).select("seq", "partition")
    again = plans.random_partition(spark, small).select("seq", "partition")
    assert first.exceptAll(again).count() == 0
    counts = [r["n"] for r in first.groupBy("partition").agg(F.count("*").alias("n")).collect()]
    total = sum(counts)
    assert len(counts) == 10
    assert all(abs(c - total / 10) <= 5 * (total * 0.09) ** 0.5 for c in counts)


def test_round_robin_is_even(spark, small):
    out = plans.round_robin_partition(spark, small)
    counts = [r["n"] for r in out.groupBy("partition").agg(F.count("*").alias("n")).collect()]
    total = sum(counts)
    k = plans.readings(spark, small).rdd.getNumPartitions()
    assert all(total // 10 - k <= c <= -(-total // 10) + k for c in counts)


def test_replicas_sit_in_their_partition(spark, small):
    out = plans.replicate_to_shards(spark, small)
    assert out.where(F.col("shard") != F.spark_partition_id()).count() == 0


def test_gather_result_is_one_sorted_file(spark, small):
    out = plans.gather_result(spark, small)
    assert out.rdd.getNumPartitions() == 1
    ids = [r["sensor_id"] for r in out.collect()]
    assert ids == sorted(ids, key=lambda s: s.encode("utf-8"))

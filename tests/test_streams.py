"""Streaming jobs end with the same rows as their batch SQL."""

from __future__ import annotations

import pytest

from gaugeflow.plans import streams
from tests.helpers import assert_matches_sql

CASES = [
    (streams.running_reduce_stream, streams.RUNNING_REDUCE_STREAM_SQL),
    (streams.count_window_reduce_stream, streams.COUNT_WINDOW_REDUCE_STREAM_SQL),
    (streams.feed_count_window_reduce, streams.FEED_COUNT_WINDOW_REDUCE_SQL),
    (streams.feed_count_window_aggregate, streams.FEED_COUNT_WINDOW_AGGREGATE_SQL),
    (streams.feed_word_count, streams.FEED_WORD_COUNT_SQL),
    (streams.window_firings_stream, streams.WINDOW_FIRINGS_STREAM_SQL),
    (streams.feed_out_of_order_window_report, streams.FEED_OUT_OF_ORDER_WINDOW_REPORT_SQL),
    (streams.feed_closed_window_rows, streams.FEED_CLOSED_WINDOW_ROWS_SQL),
    (streams.feed_monotonic_window_report, streams.FEED_MONOTONIC_WINDOW_REPORT_SQL),
    (streams.feed_custom_watermark_window_report,
     streams.FEED_CUSTOM_WATERMARK_WINDOW_REPORT_SQL),
    (streams.topic_event_time_windows, streams.TOPIC_EVENT_TIME_WINDOWS_SQL),
    (streams.feed_processing_time_window_report,
     streams.FEED_PROCESSING_TIME_WINDOW_REPORT_SQL),
    (streams.sensor_line_ingest_stream, streams.SENSOR_LINE_INGEST_STREAM_SQL),
    (streams.topic_reading_ingest, streams.TOPIC_READING_INGEST_SQL),
    (streams.hourly_bucketed_file_sink, streams.HOURLY_BUCKETED_FILE_SINK_SQL),
    (streams.sensor_index_upsert_stream, streams.SENSOR_INDEX_UPSERT_STREAM_SQL),
    (streams.word_count_totals_stream, streams.WORD_COUNT_TOTALS_STREAM_SQL),
    (streams.keyed_join_stream, streams.KEYED_JOIN_STREAM_SQL),
    (streams.connected_co_map, streams.CONNECTED_CO_MAP_SQL),
    (streams.record_level_alerts, streams.RECORD_LEVEL_ALERTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_stream_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(job(spark, folder), folder, sql)

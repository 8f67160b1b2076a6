"""Jobs over number lines, sensor lines, message-log records, devices and shared tables."""

from __future__ import annotations

import pytest

from gaugeflow.plans import devices, feed, numbers, shared, text, topics
from tests.helpers import assert_matches_sql

CASES = [
    (numbers.half_zero_side_outputs, numbers.HALF_ZERO_SIDE_OUTPUTS_SQL),
    (numbers.parity_side_outputs, numbers.PARITY_SIDE_OUTPUTS_SQL),
    (numbers.three_feed_union, numbers.THREE_FEED_UNION_SQL),
    (numbers.mod_two_partition, numbers.MOD_TWO_PARTITION_SQL),
    (devices.connected_keyed_join, devices.CONNECTED_KEYED_JOIN_SQL),
    (shared.event_type_hourly_counts, shared.EVENT_TYPE_HOURLY_COUNTS_SQL),
    (shared.customer_order_join, shared.CUSTOMER_ORDER_JOIN_SQL),
    (shared.click_purchase_join, shared.CLICK_PURCHASE_JOIN_SQL),
    (shared.document_word_count, shared.DOCUMENT_WORD_COUNT_SQL),
    (feed.sensor_line_ingest, feed.SENSOR_LINE_INGEST_SQL),
    (feed.sensor_line_rejects, feed.SENSOR_LINE_REJECTS_SQL),
    (feed.sensor_index_upsert, feed.SENSOR_INDEX_UPSERT_SQL),
    (topics.topic_reading_ingest_batch, topics.TOPIC_READING_INGEST_SQL),
    (text.tokenize_lines, text.TOKENIZE_LINES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(job(spark, folder), folder, sql)


def test_mod_two_rows_sit_in_their_partition(spark, small):
    out = numbers.mod_two_partition(spark, small)
    assert out.rdd.getNumPartitions() == 2
    assert out.where("partition <> spark_partition_id()").count() == 0

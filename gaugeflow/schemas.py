"""Explicit schemas of the input tables and of the typed outputs.

Nothing is inferred from data: streams need a schema up front, and batch
reads use the same one so that both paths see identical types.
"""

from pyspark.sql import types as T

READINGS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("sensor_id", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("vc", T.IntegerType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("feed", T.StringType()),
])

SENSOR_LINES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

FEED_RECORDS = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

TEXT_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

NUMBER_LINES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("feed", T.StringType()),
    T.StructField("line", T.StringType()),
])

REGISTRATIONS = T.StructType([
    T.StructField("reg_id", T.LongType()),
    T.StructField("device_no", T.LongType()),
    T.StructField("sensor_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("site", T.StringType()),
    T.StructField("registered_at", T.TimestampType()),
])

CALIBRATIONS = T.StructType([
    T.StructField("cal_id", T.LongType()),
    T.StructField("device_no", T.LongType()),
    T.StructField("label", T.StringType()),
    T.StructField("amount", T.IntegerType()),
    T.StructField("done_at", T.TimestampType()),
])

TABLE_SCHEMAS = {
    "readings": READINGS,
    "sensor_lines": SENSOR_LINES,
    "feed_records": FEED_RECORDS,
    "text_lines": TEXT_LINES,
    "number_lines": NUMBER_LINES,
    "registrations": REGISTRATIONS,
    "calibrations": CALIBRATIONS,
}

# A typed sensor reading as parsed from an ``id,ts,vc`` line.
PARSED_READING = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("sensor_id", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("vc", T.IntegerType()),
])

"""Plan checks: native paths stay in the JVM and no hot key lands in one task."""

from __future__ import annotations

from pyspark.sql import functions as F

from gaugeflow.operators.count_windows import count_windows, reduce_aggregates
from gaugeflow.operators.ordered import Running, running
from gaugeflow.plans import devices, readings, shared
from gaugeflow.schemas import PARSED_READING


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_run_without_python(spark, small):
    for job in [readings.event_time_window_counts, readings.level_time_expand,
                readings.reading_registration_join, shared.document_word_count,
                devices.connected_keyed_join]:
        plan = _plan(job(spark, small))
        assert "Python" not in plan and "ArrowEval" not in plan, job.__name__


def test_scan_reads_only_needed_columns(spark, small):
    plan = _plan(readings.event_time_window_counts(spark, small))
    assert "ReadSchema: struct<sensor_id:string,ts:bigint>" in plan


def test_hot_key_spreads_over_blocks(spark):
    # Made-up rows: one key holds nine tenths of them.
    rows = spark.range(20000).select(
        F.col("id").alias("seq"),
        F.when(F.col("id") % 10 == 0, F.concat(F.lit("k"), (F.col("id") % 7).cast("string")))
        .otherwise(F.lit("hot")).alias("sensor_id"),
        F.lit(1).cast("bigint").alias("ts"), F.lit(1).alias("vc"))
    out = running(rows, "seq", [Running("rn", "count")], keys=["sensor_id"], partitions=8)
    per_task = (out.where(F.col("sensor_id") == "hot")
                .groupBy(F.spark_partition_id().alias("p")).count().collect())
    assert len(per_task) >= 6
    assert max(r["count"] for r in per_task) < 0.3 * 18000
    hot = out.where(F.col("sensor_id") == "hot").agg(F.min("rn"), F.max("rn")).first()
    assert tuple(hot) == (1, 18000)


def test_count_window_takes_last_arrival_not_largest_time(spark):
    # Twelve rows of s1 with falling ts, four rows of s2: size-5 windows.
    rows = [(i, "s1", 13 - i, i) for i in range(1, 13)] + [(20 + i, "s2", i, i) for i in range(4)]
    df = spark.createDataFrame(rows, PARSED_READING)
    out = count_windows(df, "sensor_id", "seq", 5, reduce_aggregates(), partitions=3)
    assert sorted(tuple(r) for r in out.select("sensor_id", "window_no", "ts", "vc_sum").collect()) \
        == [("s1", 0, 8, 15), ("s1", 1, 3, 40)]


def test_keyed_join_many_to_many(spark):
    from gaugeflow.operators.combine import keyed_join
    # Device 17 has three names and two jobs; 40 has no job, 41 no name, and nulls never pair.
    left = spark.createDataFrame([(17, "weir"), (17, "weir"), (17, "Weir"), (40, "lock"),
                                  (None, "spare")], "id int, name string")
    right = spark.createDataFrame([(17, "span", 4), (17, "clean", None), (41, "span", 2),
                                   (None, "span", 9)], "id int, label string, amount int")
    out = keyed_join(left, right, "id", ["id", "name", "label", "amount"])
    assert out.count() == 6 and out.where("id <> 17").isEmpty()


def test_level_filter_reaches_the_scan(spark, small):
    plan = _plan(readings.level_one_filter(spark, small))
    assert "PushedFilters: [EqualNullSafe(vc,1)]" in plan or "EqualTo(vc,1)" in plan


def test_spread_join_deals_a_busy_key_out(spark):
    from gaugeflow.operators.combine import keyed_join, spread_join
    names = spark.createDataFrame([(17, "weir"), (17, "Weir"), (3, "lock"), (None, "spare")], "id int, name string")
    jobs = spark.range(400).select(F.when(F.col("id") % 50 > 0, 17).alias("id"), F.col("id").alias("job"))
    columns = ["id", "name", "job"]
    out = spread_join(names, jobs.hint("merge"), "id", columns, "job", 8)
    assert sorted(out.collect()) == sorted(keyed_join(names, jobs, "id", columns).collect())
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        sizes = out.groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(sizes) > 1 and out.columns == columns

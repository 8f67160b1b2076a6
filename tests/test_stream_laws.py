"""Laws for streaming jobs whose exact output depends on micro-batch timing."""

from __future__ import annotations

from datetime import datetime, timedelta

from gaugeflow.plans import readings as reading_plans
from gaugeflow.plans import streams
from tests.helpers import duck

EXACT_BOUNDS_SQL = reading_plans.lateness_cte("readings", 3, 0) + """
SELECT sensor_id, ws AS window_start, count(*) FILTER (WHERE cls = 'on_time') AS lo,
       count(*) AS hi, (SELECT max(ts) FROM readings) AS x
FROM c GROUP BY sensor_id, ws
"""


def test_native_windows_within_exact_bounds(spark, small):
    bounds = {(r.sensor_id, r.window_start): (r.lo, r.hi, r.x)
              for r in duck(small, EXACT_BOUNDS_SQL).itertuples()}
    x = next(iter(bounds.values()))[2]
    emitted = {(r["sensor_id"], r["window_start"]): r["n"] for r in
               streams.native_watermark_window_counts(spark, small).collect()}
    for key, n in emitted.items():
        lo, hi, _ = bounds[key]
        assert lo <= n <= hi
        assert key[1] + 10 <= x - 3
    must = {k for k, (lo, _, _) in bounds.items() if lo > 0 and k[1] >= 0 and k[1] + 10 <= x - 3}
    assert must <= set(emitted)


def test_wall_clock_windows_count_every_valid_line(spark, small):
    valid = duck(small, streams.SENSOR_LINE_INGEST_STREAM_SQL).shape[0]
    out = streams.processing_time_window_stream(spark, small)
    assert out.agg({"n": "sum"}).first()[0] == valid
    assert out.where("window_end <> window_start + interval 10 seconds").count() == 0


def test_slow_gateways_lose_nothing_and_silent_ones_hold_nobody_back(spark, scratch):
    start = datetime(2026, 11, 2)

    def land(*rows):
        spark.createDataFrame(
            [(i, sensor, ts, 1, start + timedelta(seconds=arrived), feed)
             for i, (feed, sensor, ts, arrived) in enumerate(rows)],
            "seq long, sensor_id string, ts long, vc int, arrived_at timestamp, feed string",
        ).coalesce(1).write.mode("append").parquet(f"{scratch}/in/readings.parquet")
        out = streams.multi_feed_idle_windows(spark, f"{scratch}/in", f"{scratch}/work")
        return sorted((r["sensor_id"], r["window_start"], r["n"]) for r in out.collect())

    # "slow" is 40 s behind "fast" but still sends; "quiet" stops after its first reading.
    assert land(("fast", "a", 105, 0), ("slow", "b", 65, 0), ("quiet", "c", 5, 0)) == []
    assert land(("fast", "a", 125, 2), ("slow", "b", 66, 2)) == []
    assert land(("fast", "a", 145, 9), ("slow", "b", 68, 9), ("slow", "b", 84, 9)) == [
        ("b", 60, 3), ("c", 0, 1)]
    # What "quiet" sends for a closed window comes too late; "slow" is now idle.
    assert land(("quiet", "c", 6, 20), ("fast", "a", 146, 20)) == [("b", 60, 3), ("c", 0, 1)]

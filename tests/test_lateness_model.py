"""The lateness rule and its streaming form against a row-by-row model."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeflow.operators.lateness import classify_lateness, window_firings
from gaugeflow.schemas import PARSED_READING
from gaugeflow.sources.tables import read_landing_stream
from gaugeflow.streaming.lateness_stream import EventTimeWindowJob
from gaugeflow.streaming.runner import for_each_batch
from tests.test_stream_state import cut, land


def model(rows, size, b, l):
    """Classes and firings, one row at a time, as a per-row watermark gives them."""
    classes, firings, on, late = {}, [], {}, {}
    best = None
    for seq, sensor, ts in rows:
        end = ts - ts % size + size
        if best is None or best - b < end:
            cls = "on_time"
        elif best - b < end + l:
            cls = "late"
        else:
            cls = "dropped"
        classes[seq] = cls
        key = (sensor, end - size)
        if cls == "on_time":
            on[key] = on.get(key, 0) + 1
        elif cls == "late":
            late[key] = late.get(key, 0) + 1
            firings.append((sensor, end - size, late[key] + (1 if on.get(key) else 0),
                            on.get(key, 0) + late[key]))
        best = ts if best is None else max(best, ts)
    for (sensor, start), n in on.items():
        firings.append((sensor, start, 1, n))
    return classes, sorted(firings), best


events = st.lists(st.tuples(st.sampled_from(["a", "b", "hot", "hot"]), st.integers(-5, 60)),
                  min_size=1, max_size=40)


@settings(max_examples=15, deadline=None)
@given(events, st.integers(0, 6), st.integers(0, 4))
def test_batch_rule_matches_model(spark, rows, b, l):
    data = [(i * 3 + 1, sensor, ts) for i, (sensor, ts) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, sensor_id string, ts long")
    classified = classify_lateness(df, 10, b, l, partitions=3)
    classes, firings, _ = model(data, 10, b, l)
    assert {r["seq"]: r["class"] for r in classified.collect()} == classes
    got = sorted(tuple(r) for r in window_firings(classified)
                 .select("sensor_id", "window_start", "firing", "n").collect())
    assert got == firings


def test_stream_engine_matches_model_for_random_cuts(spark, scratch):
    rng = random.Random(7)
    # Made-up readings: a hot sensor, disorder up to 25 s, a few far-late rows.
    data, clock = [], 100
    for i in range(60):
        clock += rng.randint(0, 4)
        ts = clock - rng.choice([0, 0, 1, 2, 5, 12, 25])
        data.append((i + 1, rng.choice(["hot", "hot", "a", "b"]), ts, 1))
    _, firings, newest = model([(s, k, t) for s, k, t, _ in data], 10, 3, 2)
    # On a stream a window's on-time firing appears only once the largest
    # time, less the disorder, reaches its end; late firings always appear.
    on_time_first = {(f[0], f[1]) for f in firings if f[2] == 1 and f[3] > 0}
    expected = sorted(f for f in firings
                      if not (f[2] == 1 and (f[0], f[1]) in on_time_first
                              and f[1] + 10 > newest - 3))
    for attempt, sizes in enumerate([[60], [1, 1, 1, 2, 55], [7, 13, 1, 20, 19]]):
        landing = f"{scratch}/in{attempt}"
        land(landing, cut(data, sizes))
        job = EventTimeWindowJob(spark, f"{scratch}/job{attempt}", 10, 3, 2, partitions=2)
        stream = read_landing_stream(spark, landing, PARSED_READING, max_files_per_trigger=1)
        for_each_batch(stream, job.process, f"{scratch}/ckpt{attempt}")
        got = sorted(tuple(r) for r in job.firings()
                     .select("sensor_id", "window_start", "firing", "n").collect())
        assert got == expected, sizes

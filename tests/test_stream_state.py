"""Stateful streams: same rows for any micro-batch cuts, and across a restart.

Inputs are small tables built here and landed as one Parquet file per
micro-batch, in arrival order.
"""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

from gaugeflow.operators.count_windows import count_windows, reduce_aggregates
from gaugeflow.operators.running import running_reduce
from gaugeflow.schemas import PARSED_READING
from gaugeflow.sources.tables import read_landing_stream
from gaugeflow.streaming.lateness_stream import EventTimeWindowJob
from gaugeflow.streaming.running_stream import CountWindowJob, RunningFoldJob
from gaugeflow.streaming.runner import append_parquet, for_each_batch

ARROW_READING = pa.schema([("seq", pa.int64()), ("sensor_id", pa.string()),
                           ("ts", pa.int64()), ("vc", pa.int32())])


def land(folder: str, batches: list[list[tuple]], start: int = 0) -> None:
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(batches, start=start):
        path = os.path.join(folder, f"part-{i:05d}.parquet")
        columns = list(zip(*rows)) if rows else [[], [], [], []]
        table = pa.table([pa.array(list(c), type=f.type) for c, f in zip(columns, ARROW_READING)],
                         schema=ARROW_READING)
        pq.write_table(table, path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


# Made-up readings: a hot key, nulls, repeated keys, a sensor with few rows.
READINGS = [(i, "hot" if i % 3 else f"s{i % 4}", 100 + (i * 7) % 13,
             None if i % 11 == 0 else (i * 5) % 9 - 2) for i in range(1, 61)]


def cut(rows, sizes):
    out, at = [], 0
    for size in sizes:
        out.append(rows[at:at + size])
        at += size
    return out


def _run_job(spark, make_job, landing, ckpt, max_files):
    job = make_job()
    stream = read_landing_stream(spark, landing, PARSED_READING, max_files_per_trigger=max_files)
    for_each_batch(stream, job.process, ckpt)
    return job


def test_running_fold_stream_any_cuts_and_restart(spark, scratch):
    expected = rows_of(running_reduce(spark.createDataFrame(READINGS, PARSED_READING)))
    landing, ckpt = f"{scratch}/in", f"{scratch}/ckpt"

    def make():
        return RunningFoldJob(spark, f"{scratch}/job", partitions=3)

    land(landing, cut(READINGS[:25], [1, 7, 17]))
    _run_job(spark, make, landing, ckpt, 1)
    land(landing, cut(READINGS[25:], [20, 15]), start=3)
    job = _run_job(spark, make, landing, ckpt, 2)
    assert rows_of(job.output().select("seq", "sensor_id", "ts", "vc_sum")) == expected


def test_count_window_stream_any_cuts_and_restart(spark, scratch):
    batch = spark.createDataFrame(READINGS, PARSED_READING)
    expected = rows_of(count_windows(batch, "sensor_id", "seq", 5, reduce_aggregates())
                       .select("sensor_id", "window_no", "ts", "vc_sum"))
    landing, ckpt = f"{scratch}/in", f"{scratch}/ckpt"

    def make():
        return CountWindowJob(spark, f"{scratch}/job", partitions=2)

    land(landing, cut(READINGS[:13], [2, 11]))
    _run_job(spark, make, landing, ckpt, 1)
    land(landing, cut(READINGS[13:], [3, 30, 14]), start=2)
    job = _run_job(spark, make, landing, ckpt, 1)
    assert rows_of(job.output().select("sensor_id", "window_no", "ts", "vc_sum")) == expected


# One sensor; window 10 s, disorder 3 s, lateness 2 s: rows in arrival order.
LATE_DATA = [(1, "s", 1, 1), (2, "s", 9, 1), (3, "s", 12, 1), (4, "s", 13, 1), (5, "s", 5, 1),
             (6, "s", 15, 1), (7, "s", 6, 1), (8, "s", 7, 1), (9, "s", 23, 1)]


def _run_exact(spark, scratch, batches, finish):
    landing = f"{scratch}/in"
    land(landing, batches)
    job = EventTimeWindowJob(spark, f"{scratch}/job", 10, 3, 2)
    stream = read_landing_stream(spark, landing, PARSED_READING, max_files_per_trigger=1)
    for_each_batch(stream, job.process, f"{scratch}/ckpt")
    if finish:
        job.finish()
    return job


def test_exact_windows_one_row_per_batch(spark, scratch):
    job = _run_exact(spark, scratch, [[r] for r in LATE_DATA], finish=True)
    firings = rows_of(job.firings().select("window_start", "firing", "n"))
    assert firings == [(0, 1, 2), (0, 2, 3), (10, 1, 3), (20, 1, 1)]
    assert sorted(r["seq"] for r in job.late_rows().collect()) == [7, 8]


def test_exact_windows_same_for_other_cuts(spark, scratch):
    job = _run_exact(spark, scratch, cut(LATE_DATA, [4, 1, 4]), finish=False)
    firings = rows_of(job.firings().select("window_start", "firing", "n"))
    # The last row (ts 23, less 3 s) still fires [10, 20); only [20, 30) stays open.
    assert firings == [(0, 1, 2), (0, 2, 3), (10, 1, 3)]


def test_newest_row_fires_the_window_before_it(spark, scratch):
    job = _run_exact(spark, scratch, [[(1, "s", 5, 1), (2, "s", 23, 1)]], finish=False)
    assert rows_of(job.firings().select("window_start", "firing", "n")) == [(0, 1, 1)]


def test_exact_windows_restart_keeps_state(spark, scratch):
    landing = f"{scratch}/in"
    land(landing, cut(LATE_DATA[:5], [2, 3]))
    job = EventTimeWindowJob(spark, f"{scratch}/job", 10, 3, 2)
    stream = read_landing_stream(spark, landing, PARSED_READING, max_files_per_trigger=1)
    for_each_batch(stream, job.process, f"{scratch}/ckpt")
    land(landing, [LATE_DATA[5:]], start=2)
    job = EventTimeWindowJob(spark, f"{scratch}/job", 10, 3, 2)
    stream = read_landing_stream(spark, landing, PARSED_READING, max_files_per_trigger=1)
    for_each_batch(stream, job.process, f"{scratch}/ckpt")
    job.finish()
    firings = rows_of(job.firings().select("window_start", "firing", "n"))
    assert firings == [(0, 1, 2), (0, 2, 3), (10, 1, 3), (20, 1, 1)]


def test_native_watermark_counts_stay_within_bounds(spark, scratch):
    from gaugeflow.plans.streams import _native_window_counts
    landing = f"{scratch}/in"
    land(landing, [[r] for r in LATE_DATA])
    stream = read_landing_stream(spark, landing, PARSED_READING, max_files_per_trigger=1)
    append_parquet(_native_window_counts(stream, "3 seconds"), f"{scratch}/out",
                   f"{scratch}/ckpt")
    emitted = {r["window_start"]: r["n"] for r in spark.read.parquet(f"{scratch}/out").collect()}
    # Largest ts is 23, so only windows ending at or before 20 may close.
    assert set(emitted) <= {0, 10}
    assert 2 <= emitted[0] <= 5


def test_running_count_job_any_cuts_and_restart(spark, scratch):
    from gaugeflow.operators.running import running_word_count
    from gaugeflow.streaming.running_stream import RunningCountJob

    # Made-up tokens: one hot word, repeats, the empty token.
    words = ["hot", "a", "hot", "", "b", "hot", "a", "hot", "", "hot", "c", "hot"] * 4
    rows = [(i // 3, i % 3, w) for i, w in enumerate(words)]
    schema = "line_id long, pos int, word string"
    expected = rows_of(running_word_count(spark.createDataFrame(rows, schema),
                                          ["line_id", "pos"]).select("line_id", "pos", "word", "n"))
    landing = f"{scratch}/in"
    arrow = pa.schema([("line_id", pa.int64()), ("pos", pa.int32()), ("word", pa.string())])
    os.makedirs(landing, exist_ok=True)

    def land_tokens(parts, start):
        for i, part in enumerate(parts, start=start):
            path = os.path.join(landing, f"part-{i:05d}.parquet")
            cols = list(zip(*part))
            pq.write_table(pa.table([pa.array(list(c), type=f.type) for c, f in zip(cols, arrow)],
                                    schema=arrow), path)
            os.utime(path, (2_000_000 + i, 2_000_000 + i))

    from pyspark.sql import types as T
    token_schema = T.StructType([T.StructField("line_id", T.LongType()),
                                 T.StructField("pos", T.IntegerType()),
                                 T.StructField("word", T.StringType())])
    land_tokens(cut(rows, [5, 13]), 0)
    job = RunningCountJob(spark, f"{scratch}/job", "word", ["line_id", "pos"], ["line_id", "pos"],
                          partitions=3)
    stream = read_landing_stream(spark, landing, token_schema, max_files_per_trigger=1)
    for_each_batch(stream, job.process, f"{scratch}/ckpt")
    land_tokens(cut(rows[18:], [1, 29]), 2)
    job = RunningCountJob(spark, f"{scratch}/job", "word", ["line_id", "pos"], ["line_id", "pos"],
                          partitions=2)
    stream = read_landing_stream(spark, landing, token_schema, max_files_per_trigger=1)
    for_each_batch(stream, job.process, f"{scratch}/ckpt")
    assert rows_of(job.output().select("line_id", "pos", "word", "n")) == expected


def test_registered_stream_resumes_from_its_root(spark, scratch):
    import pyarrow.parquet as pq_

    from gaugeflow.plans.streams import running_reduce_stream
    from gaugeflow.schemas import READINGS

    # Two landings of the small readings table; the second run resumes.
    source = pq_.read_table(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "readings.parquet"))
    half = source.num_rows // 2
    folder = f"{scratch}/tables"
    os.makedirs(f"{folder}/readings.parquet")
    pq_.write_table(source.slice(0, half), f"{folder}/readings.parquet/part-0.parquet")
    first = running_reduce_stream(spark, folder, root=f"{scratch}/job").count()
    pq_.write_table(source.slice(half), f"{folder}/readings.parquet/part-1.parquet")
    os.utime(f"{folder}/readings.parquet/part-1.parquet", (4_000_000_000, 4_000_000_000))
    whole = spark.createDataFrame(source.to_pandas(), READINGS)
    out = running_reduce_stream(spark, folder, root=f"{scratch}/job")
    assert first == half and out.count() == source.num_rows
    assert rows_of(out) == rows_of(running_reduce(whole))


def record_alerts(rows):
    """The alerts that one pass over the readings gives."""
    records, alerts = {}, []
    for seq, sensor, ts, vc in rows:
        if vc is None:
            continue
        if sensor in records and vc > records[sensor][0]:
            alerts.append((seq, sensor, ts, vc, *records[sensor]))
        if sensor not in records or vc > records[sensor][0]:
            records[sensor] = vc, ts
    return sorted(alerts)


def test_record_levels_any_cuts_and_restart(spark, scratch):
    from gaugeflow.streaming.record_stream import RecordLevelJob

    # Made-up levels that rise slowly, so that records fall in every part.
    rows = [(i, "hot" if i % 3 else f"s{i % 4}", 500 - i, None if i % 11 == 0 else i // 4 + (i * 5) % 9)
            for i in range(1, 61)]
    expected = record_alerts(rows)
    assert len(expected) > 10
    landing, ckpt = f"{scratch}/in", f"{scratch}/ckpt"

    def make():
        return RecordLevelJob(spark, f"{scratch}/job", partitions=3, snapshot_every=2)

    land(landing, cut(rows[:32], [1, 5, 9, 17]))
    _run_job(spark, make, landing, ckpt, 1)
    land(landing, cut(rows[32:], [3, 1, 24]), start=4)
    job = _run_job(spark, make, landing, ckpt, 1)
    assert rows_of(job.alerts()) == expected
    # Superseded versions of the first run's own state are gone; the newest ones stay.
    assert not os.path.exists(f"{scratch}/job/state/changes/v=0")
    assert os.path.exists(f"{scratch}/job/state/snapshots/v=5")


def test_many_files_landed_in_any_order(spark, scratch):
    from gaugeflow.plans.streams import count_window_reduce_stream, record_level_alerts, running_reduce_stream

    rows = [(i, "hot" if i % 2 else f"s{i % 5}", i, i // 9 + i % 7) for i in range(1, 1501)]
    results = []
    for files in (1, 1500):
        folder = f"{scratch}/tables{files}"
        parts = cut(rows, [len(rows) // files] * files)
        land(f"{folder}/readings.parquet", parts[::-1])
        results.append([rows_of(job(spark, folder)) for job in (
            running_reduce_stream, count_window_reduce_stream, record_level_alerts)])
    assert results[0] == results[1]
    assert results[0][2] == record_alerts(rows)


def test_running_counts_read_a_batch_few_times(spark, scratch):
    from gaugeflow.streaming.running_stream import RunningCountJob

    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    job = RunningCountJob(spark, f"{scratch}/few", "word", ["at"], ["at"])
    for number in range(2):
        rows = spark.range(number * 300, number * 300 + 300).selectExpr("id AS at", "concat('w', id % 7) AS word")
        job.process(rows.mapInArrow(counted, rows.schema), number)
    assert read.value <= 3 * 600
    assert job.output().where("n <> floor(at / 7) + 1").count() == 0
    assert job.output().count() == 600


def test_words_are_counted_where_their_lines_lie(spark, scratch):
    from gaugeflow.operators.ordered import PART, Running, in_parts, running
    from gaugeflow.operators.running import running_word_count, tokens_in_order
    from gaugeflow.streaming.running_stream import RunningCountJob

    # Made-up lines: a hot word, empty tokens, lines without any token, a repeated line, two files.
    texts = ["hot a hot", "", "  b hot ", "   ", None, "hot hot", "hot hot", "a\tb c"] * 6
    rows = [(f"f{i // 30}", i % 30, text) for i, text in enumerate(texts)]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string").coalesce(2)
    order = ["file_name", "line_no", "pos"]
    expected = rows_of(running_word_count(tokens_in_order(lines, keep=("file_name", "line_no")), order)
                       .select(*order, "word", "n"))

    job = RunningCountJob(spark, f"{scratch}/job", "word", order, order, partitions=5, expand=tokens_in_lines)
    first = "file_name = 'f0' AND line_no < 20"
    job.process(lines.where(first), 0)
    job.process(lines.where(f"NOT ({first})"), 1)
    assert rows_of(job.output().select(*order, "word", "n")) == expected

    dealt, parts = in_parts(lines, order[:2], tokens_in_lines, 5)
    counted = running(tokens_in_lines(dealt, [*order[:2], PART]), order, [Running("n", "count")],
                      keys=["word", PART], partitions=1)
    plan = counted._jdf.queryExecution().executedPlan().toString()
    assert parts == 5 and plan.count("Exchange") == 1
    assert plan.index("Generate") < plan.index("Exchange")  # the lines are shuffled, not the words


def tokens_in_lines(lines, keep):
    from gaugeflow.operators.running import tokens_in_order

    return tokens_in_order(lines, keep=tuple(keep))


def test_record_levels_read_a_batch_once(spark, scratch):
    from gaugeflow.streaming.record_stream import RecordLevelJob

    # Made-up readings: repeated levels and rows, a row without a number, one without a sensor, missing times.
    rows = [(i, "a", 100 - i, (i // 3) % 5) for i in range(1, 31)] + [
        (None, "b", 7, 4), (31, "b", 8, 4), (32, "b", None, 5), (32, "b", None, 5), (33, "b", 9, 5), (34, "b", 10, 6),
        (35, None, 1, 1), (36, None, 2, 2), (37, "c", 1, None)]
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    readings = spark.createDataFrame(rows, PARSED_READING.simpleString())
    job = RecordLevelJob(spark, f"{scratch}/once")
    job.process(readings.mapInArrow(counted, readings.schema), 0)
    assert read.value == len(rows)
    alerts = {row.seq: (row.previous_vc, row.previous_ts) for row in job.alerts().collect()}
    assert alerts == {3: (0, 99), 6: (1, 97), 9: (2, 94), 12: (3, 91), 32: (4, 8), 34: (5, None), 36: (1, 1)}
    assert job.alerts().count() == len(alerts)

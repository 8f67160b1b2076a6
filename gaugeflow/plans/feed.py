"""Batch jobs over the raw ``id,ts,vc`` sensor line feed (``sensor_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.functions.lines import parse_lines, reject_lines
from gaugeflow.session import work_root
from gaugeflow.sinks.search_index import FileBulkSender, latest_per_id, upsert_actions
from gaugeflow.sources.tables import read_table

INDEX_NAME = "sensors"


def sensor_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sensor_lines")


def ingest_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw lines into typed readings and quarantined rejects with a reason."""
    valid = parse_lines(lines, keep=("seq", "received_at"))
    rejects = reject_lines(lines, keep=("seq",))
    return valid, rejects


def run_line_ingest(lines: DataFrame, table: str, quarantine: str, strict: bool = False) -> None:
    """Write valid readings to ``table`` and invalid lines to ``quarantine``.

    In strict mode any invalid line fails the job before anything is written.
    """
    valid, rejects = ingest_lines(lines)
    if strict:
        bad = rejects.limit(1).collect()
        if bad:
            raise ValueError(f"invalid sensor line (seq {bad[0]['seq']}): {bad[0]['reason']}")
    valid.write.mode("overwrite").parquet(table)
    rejects.write.mode("overwrite").parquet(quarantine)


def sensor_line_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines parsed into the typed readings table; bad lines set aside."""
    out = work_root(spark, "sensor_line_ingest")
    run_line_ingest(sensor_lines(spark, folder), f"{out}/readings", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/readings")


# Validity of an id,ts,vc line: at least three fields (empty ones at the end don't count), the second a strict
# 64-bit integer and the third a strict 32-bit integer.
LINE_CHECKS_SQL = """
WITH f AS (SELECT *, string_split(line, ',') AS parts FROM {table}),
g AS (
  SELECT *,
    CASE WHEN len(string_split(rtrim(line, ','), ',')) < 3 THEN 'fields'
         WHEN NOT regexp_full_match(parts[2], '[+-]?[0-9]+')
              OR TRY_CAST(parts[2] AS BIGINT) IS NULL THEN 'ts'
         WHEN NOT regexp_full_match(parts[3], '[+-]?[0-9]+')
              OR TRY_CAST(parts[3] AS INTEGER) IS NULL THEN 'vc' END AS reason
  FROM f)
"""

SENSOR_LINE_INGEST_SQL = LINE_CHECKS_SQL.format(table="sensor_lines") + """
SELECT seq, received_at, parts[1] AS sensor_id, CAST(parts[2] AS BIGINT) AS ts,
       CAST(parts[3] AS INTEGER) AS vc
FROM g WHERE reason IS NULL
"""


def sensor_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine output: every malformed line with the first failed check."""
    out = work_root(spark, "sensor_line_rejects")
    run_line_ingest(sensor_lines(spark, folder), f"{out}/readings", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


SENSOR_LINE_REJECTS_SQL = LINE_CHECKS_SQL.format(table="sensor_lines") + """
SELECT seq, line, reason FROM g WHERE reason IS NOT NULL
"""


def index_latest_readings(readings: DataFrame, sender, batch_id: int = 0,
                          index: str = INDEX_NAME) -> None:
    """Send the latest reading of each sensor as its document in ``index``."""
    latest = latest_per_id(readings, "sensor_id", "seq", ["sensor_id", "ts", "vc"])
    actions = upsert_actions(latest.withColumnRenamed("sensor_id", "id"), index, "id",
                             ["id", "ts", "vc"], order="seq")
    sender.send(actions, batch_id)


def index_rows(spark: SparkSession, content: DataFrame) -> DataFrame:
    """Index documents as rows: ``doc_id``, ``ts``, ``vc`` and the JSON ``document``."""
    body = F.from_json("document", "data struct<id: string, ts: bigint, vc: int>")
    return content.select("doc_id", body.alias("_b"), "document").select(
        "doc_id", F.col("_b.data.ts").alias("ts"), F.col("_b.data.vc").alias("vc"), "document")


def sensor_index_upsert(spark: SparkSession, folder: str, index: str = INDEX_NAME,
                        sender=None) -> DataFrame | None:
    """Valid readings indexed under their sensor id; the last reading per sensor wins.

    Without a ``sender`` the documents go to a folder and the index's content is
    returned; a given one delivers them to ``index`` and nothing is returned.
    """
    valid, _ = ingest_lines(sensor_lines(spark, folder))
    if sender is not None:
        return index_latest_readings(valid, sender, index=index)
    files = FileBulkSender(work_root(spark, "sensor_index_upsert"))
    index_latest_readings(valid, files, index=index)
    return index_rows(spark, files.content(spark))


SENSOR_INDEX_UPSERT_SQL = LINE_CHECKS_SQL.format(table="sensor_lines") + """,
v AS (SELECT seq, parts[1] AS id, CAST(parts[2] AS BIGINT) AS ts, CAST(parts[3] AS INTEGER) AS vc
      FROM g WHERE reason IS NULL),
l AS (SELECT id, arg_max(ts, seq) AS ts, arg_max(vc, seq) AS vc FROM v GROUP BY id)
SELECT id AS doc_id, ts, vc,
       '{"data":{"id":' || to_json(id) || ',"ts":' || CAST(ts AS VARCHAR)
       || ',"vc":' || coalesce(CAST(vc AS VARCHAR), 'null') || '}}' AS document
FROM l
"""

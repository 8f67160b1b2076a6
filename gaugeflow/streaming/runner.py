"""Running streaming queries to completion and versioned micro-batch state.

Every query gets a checkpoint folder, so a stopped job resumes from its
offset log and commits each micro-batch once. ``availableNow`` processes
everything present when the query starts (in as many micro-batches as the
source's rate limits make) and then stops, which suits scheduled runs and
tests; continuous deployments use a processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gaugeflow.paths import remove_folder


def run(writer: DataStreamWriter, checkpoint: str, available_now: bool = True,
        processing_time: str | None = None) -> StreamingQuery:
    """Start ``writer`` with ``checkpoint``; with ``available_now`` wait until it ends."""
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
        error = query.exception()
        if error is not None:
            raise RuntimeError(f"streaming query failed: {error}")
    return query


def append_parquet(stream: DataFrame, out: str, checkpoint: str,
                   partition_by: list[str] | None = None,
                   available_now: bool = True) -> StreamingQuery:
    """Append a stream to a Parquet folder, exactly once per micro-batch.

    The file sink's ``_spark_metadata`` log lists committed files only, so a
    reader of ``out`` never sees files from a failed or retried batch.
    """
    writer = stream.writeStream.format("parquet").outputMode("append").option("path", out)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return run(writer, checkpoint, available_now)


def for_each_batch(stream: DataFrame, fn, checkpoint: str, output_mode: str = "append",
                   available_now: bool = True) -> StreamingQuery:
    """Run ``fn(batch_df, batch_id)`` on every micro-batch of ``stream``."""
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(fn)
    return run(writer, checkpoint, available_now)


class BatchVersions:
    """State kept as one Parquet version per micro-batch id under ``root``.

    Batch ``n`` reads version ``n - 1`` and writes version ``n`` with
    overwrite, so re-running a batch after a failure or a restart gives the
    same state and outputs. Versions are complete tables, small by design:
    open windows, a clock, the offsets seen per log partition.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def path(self, batch_id: int) -> str:
        return f"{self.root}/v={batch_id}"

    def read(self, batch_id: int) -> DataFrame:
        """Version ``batch_id``; an empty table before the first batch."""
        if batch_id < 0:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path(batch_id))

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(self.path(batch_id))

    def latest_id(self) -> int:
        """Largest version id holding rows, or -1 when none was written.

        Meant for tables that always have rows, such as a one-row clock.
        """
        try:
            found = self.spark.read.parquet(self.root).agg(F.max("v")).first()[0]
        except AnalysisException:
            return -1
        return -1 if found is None else int(found)


class KeyedState:
    """State per key under ``root``, of which a micro-batch writes only the keys it touched.

    Batch ``n`` writes its changes as ``changes/v=n``. Every ``snapshot_every``
    batches all keys are written together, so a reader needs one snapshot and the
    changes after it. A batch that runs again replaces its own files. Versions that
    no batch can need again are removed if this object wrote them. ``columns`` is
    the schema besides the key.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, columns: str, snapshot_every: int = 20):
        self.spark, self.root, self.key = spark, root.rstrip("/"), key
        self.schema = f"{key} string, {columns}"
        self.snapshot_every = snapshot_every
        self._written: list[tuple[int, str]] = []

    def _save(self, rows: DataFrame, kind: str, batch_id: int) -> None:
        path = f"{self.root}/{kind}/v={batch_id}"
        rows.write.mode("overwrite").parquet(path)
        self._written.append((batch_id, path))

    def _remove_before(self, batch_id: int) -> None:
        for version, path in self._written:
            if version < batch_id:
                remove_folder(self.spark, path)
        self._written = [(version, path) for version, path in self._written if version >= batch_id]

    @staticmethod
    def _newest(rows: DataFrame, key: str) -> DataFrame:
        fields = [c for c in rows.columns if c not in (key, "v")]
        return rows.groupBy(key).agg(F.max_by(F.struct(*fields), "v").alias("s")).select(key, "s.*")

    def _versions(self, kind: str, first: int, last: int) -> DataFrame:
        schema = f"{self.schema}, v int"
        versions = range(first, last + 1)
        if not versions:
            return self.spark.createDataFrame([], schema)
        return (self.spark.read.schema(schema).option("basePath", f"{self.root}/{kind}")
                .parquet(*(f"{self.root}/{kind}/v={n}" for n in versions)))

    def read(self, batch_id: int) -> DataFrame:
        """The latest state of every key after batch ``batch_id`` (-1: before the first)."""
        snapshot = (batch_id + 1) // self.snapshot_every * self.snapshot_every - 1
        rows = self._versions("changes", snapshot + 1, batch_id)
        if snapshot >= 0:
            rows = rows.unionByName(self._versions("snapshots", snapshot, snapshot))
        return self._newest(rows, self.key)

    def touched(self, batch_id: int) -> DataFrame:
        """The keys whose state batch ``batch_id`` wrote."""
        return self._versions("changes", batch_id, batch_id).select(self.key)

    def write(self, changed: DataFrame, batch_id: int) -> None:
        """Keep the new state of the keys that batch ``batch_id`` touched."""
        self._save(changed, "changes", batch_id)
        if (batch_id + 1) % self.snapshot_every == 0:
            before = self.read(batch_id - 1).withColumn("v", F.lit(batch_id - 1))
            changes = self._versions("changes", batch_id, batch_id)
            self._save(self._newest(before.unionByName(changes), self.key), "snapshots", batch_id)
            # If this batch runs again it still starts from the snapshot before.
            self._remove_before(batch_id - self.snapshot_every)

"""Appending rows to a relational table through JDBC.

Rows are inserted in batches (100 rows by default); nothing is updated or
deleted, so a table with a key constraint fails the job visibly on a
violating insert instead of skipping it. The caller supplies the URL, the
driver class and credentials. For streams, :func:`jdbc_batch_writer` is used
with ``foreachBatch`` and a processing-time trigger (3 seconds by default),
which bounds how long a row waits before its batch is inserted.

A failed partition is retried by Spark as a task (``spark.task.maxFailures``);
an append is not idempotent, so a retry after a partial commit can repeat
rows. Use ``isolationLevel`` with transactions (the default) to keep a
partition's inserts atomic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str],
                batch_size: int = 100, connect_timeout_s: int = 60) -> None:
    """Insert every row of ``df`` into ``table`` at ``url``."""
    props = {"batchsize": str(batch_size), "loginTimeout": str(connect_timeout_s),
             **properties}
    df.write.jdbc(url, table, mode="append", properties=props)


def jdbc_batch_writer(url: str, table: str, properties: dict[str, str], batch_size: int = 100):
    """A ``foreachBatch`` function that appends each micro-batch to ``table``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        append_jdbc(batch, url, table, properties, batch_size)

    return write

"""Upserting documents into a search index keyed by document id.

Each document is written under an id so that the last write per id wins.
Rows become bulk-API actions: an ``index`` action line naming the index and
id, and the JSON body. A sender delivers a DataFrame of actions partition by
partition: :class:`HttpBulkSender` posts them to an index's ``_bulk``
endpoint, :class:`FileBulkSender` writes them to a folder (for offline runs
and tests). Since the last write wins, only the latest row per id needs to
be sent; :func:`latest_per_id` reduces with a map-side partial aggregate.
"""

from __future__ import annotations

import json
import urllib.request
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def document_body(columns: list[str], wrapper: str = "data") -> Column:
    """JSON body ``{"<wrapper>": {col: value, ...}}`` of one row; nulls written as null."""
    return F.to_json(F.struct(F.struct(*[F.col(c) for c in columns]).alias(wrapper)),
                     {"ignoreNullFields": "false"})


def latest_per_id(df: DataFrame, id_col: str, order: str, columns: list[str]) -> DataFrame:
    """The row with the largest ``order`` per ``id_col``: what the index keeps."""
    latest = (df.groupBy(id_col)
              .agg(F.max_by(F.struct(order, *[c for c in columns if c != id_col]), order)
                   .alias("_last")))
    return latest.select(id_col, *[F.col(f"_last.{c}").alias(c)
                                   for c in [order, *columns] if c != id_col])


def upsert_actions(df: DataFrame, index: str, id_col: str, columns: list[str],
                   order: str | None = None) -> DataFrame:
    """Bulk-API actions: ``doc_id``, ``action`` line and ``document`` body."""
    action = F.to_json(F.struct(F.struct(F.lit(index).alias("_index"),
                                         F.col(id_col).alias("_id")).alias("index")))
    cols = [F.col(id_col).alias("doc_id"), action.alias("action"),
            document_body(columns).alias("document")]
    if order:
        cols.append(F.col(order).alias("seq"))
    return df.select(*cols)


def post(url: str, body: bytes, timeout: float) -> bytes:
    """POST newline-delimited JSON and return the reply's body."""
    request = urllib.request.Request(url, data=body, method="POST",
                                     headers={"Content-Type": "application/x-ndjson"})
    with urllib.request.urlopen(request, timeout=timeout) as response:
        return response.read()


class HttpBulkSender:
    """Posts actions to ``<url>/_bulk``, flushing every ``flush_actions`` actions.

    Runs on the executors through ``foreachPartition``; each partition opens
    its own requests, so no data passes through the driver. An action that the
    index rejects fails the task. ``transport`` sends one request, as
    :func:`post` does; give your own for authentication or another client.
    """

    def __init__(self, url: str, flush_actions: int = 1, timeout: float = 60.0,
                 transport: Callable[[str, bytes, float], bytes] = post):
        self.url = url.rstrip("/")
        self.flush_actions = flush_actions
        self.timeout = timeout
        self.transport = transport

    def _post(self, lines: list[str]) -> None:
        body = ("\n".join(lines) + "\n").encode("utf-8")
        reply = json.loads(self.transport(f"{self.url}/_bulk", body, self.timeout))
        if reply.get("errors"):
            raise RuntimeError(f"bulk request had failures: {reply}")

    def send(self, actions: DataFrame, batch_id: int | None = None) -> None:
        sender, flush = self, self.flush_actions

        def deliver(rows):
            pending: list[str] = []
            for row in rows:
                pending += [row["action"], row["document"]]
                if len(pending) >= 2 * flush:
                    sender._post(pending)
                    pending = []
            if pending:
                sender._post(pending)

        actions.select("action", "document").foreachPartition(deliver)


class FileBulkSender:
    """Writes each delivery of actions to ``<folder>/batch=<id>``.

    Rewriting a delivery with the same id replaces it, so a retried
    micro-batch does not add documents twice.
    """

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")

    def send(self, actions: DataFrame, batch_id: int = 0) -> None:
        out = actions
        if "seq" not in out.columns:
            out = out.withColumn("seq", F.lit(None).cast("bigint"))
        out.write.mode("overwrite").parquet(f"{self.folder}/batch={batch_id}")

    def content(self, spark: SparkSession) -> DataFrame:
        """Index content after all deliveries: the last action per document id."""
        sent = spark.read.parquet(self.folder)
        last = (sent.groupBy("doc_id")
                .agg(F.max_by(F.struct("document"), F.struct("batch", "seq")).alias("_d")))
        return last.select("doc_id", F.col("_d.document").alias("document"))

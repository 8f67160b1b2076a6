"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold_of(id_col: str, folds: int) -> Column:
    """The document's fold: CRC-32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(folds))


def labelled_sample(documents: DataFrame, labels: DataFrame, label_col: str, usable: Column,
                    max_rows: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of about ``max_rows`` usable labelled documents.

    ``usable`` is a condition on ``doc_id``. Rows without a 0 or 1 label are
    left out, and a repeated label row counts once. The choice depends only on
    the ids, so every run takes the same rows; with fewer labelled rows than
    ``max_rows``, all are taken. Its size is bounded, so it is broadcast.
    """
    known = (labels.where(usable & F.col(label_col).isin(0, 1))
             .groupBy("doc_id").agg(F.max(label_col).alias("label")))
    share = max_rows / max(known.count(), 1)
    lot = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("sample")), F.lit(1 << 20))
    chosen = known.where(lot < int(share * (1 << 20)) + 1) if share < 1 else known
    return (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))

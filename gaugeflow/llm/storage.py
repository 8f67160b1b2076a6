"""Intermediate tables in the shared work folder."""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.paths import remove_folder
from gaugeflow.session import work_root


class _Written(threading.local):
    """Folders of the tables that this thread stored and that still exist."""

    def __init__(self) -> None:
        self.paths: list[str] = []


_written = _Written()


def stored(df: DataFrame, job: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` once as Parquet under ``spark.checkpoint.dir`` and read it back.

    Later passes then read the same rows, the lineage stops here, and a lost
    executor costs only its own unfinished tasks.
    """
    spark: SparkSession = df.sparkSession
    path = work_root(spark, job)
    df.write.parquet(path, partitionBy=partition_by, compression="zstd")
    _written.paths.append(path)
    return spark.read.schema(df.schema).parquet(path)


def settled(make: Callable[[], DataFrame], job: str) -> DataFrame:
    """Store the table that ``make`` returns and remove those it stored on the way there.

    Only the result may be read afterwards, so ``make`` must not hand out any
    other table that depends on those.
    """
    before = len(_written.paths)
    result = stored(make(), job)
    for path in _written.paths[before:-1]:
        remove_folder(result.sparkSession, path)
    del _written.paths[before:-1]
    return result


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table kept as ``<folder>/<name>.parquet`` (a file or a folder of files)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")

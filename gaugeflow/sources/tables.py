"""Parquet tables as batch DataFrames or as file streams.

A table lives either as ``<folder>/<name>.parquet`` (one file or a folder of
part files) or as a landing folder that keeps receiving files. Our own tables
are read with their explicit schema; shared tables keep their stored one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gaugeflow.paths import is_directory
from gaugeflow.schemas import TABLE_SCHEMAS

# Files that one micro-batch takes at most, so that a backlog is worked off in steps.
FILES_PER_BATCH = 1000


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of table ``name`` in ``folder`` with its declared schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def read_table_stream(spark: SparkSession, folder: str, name: str,
                      schema: T.StructType | None = None,
                      max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    """Streaming read of table ``name`` kept as ``<folder>/<name>.parquet``.

    If ``<name>.parquet`` is a folder, it is the table's landing folder and
    every part file that lands in it is read; if it is a single file, the
    stream holds that file. Each file enters exactly one micro-batch, and
    the source's offset log makes restarts exact. ``max_files_per_trigger``
    bounds a micro-batch; None takes all files present.

    Files enter by the time they landed. Jobs whose result depends on the order
    of rows pass None: one Spark job writes its files in no fixed order, so only
    a batch that holds all of them can put their rows in order. Files that land
    later must hold later rows.
    """
    schema = schema or TABLE_SCHEMAS[name]
    path = table_path(folder, name)
    if is_directory(spark, path):
        return read_landing_stream(spark, path, schema, max_files_per_trigger)
    reader = (spark.readStream.schema(schema)
              .option("pathGlobFilter", f"{name}.parquet"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def read_landing_stream(spark: SparkSession, folder: str, schema: T.StructType,
                        max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    """Streaming read of every Parquet file landing in ``folder``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)

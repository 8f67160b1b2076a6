"""Readings and other values rendered as labelled text lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from gaugeflow.functions.render import labelled


def labelled_lines(df: DataFrame, label: str, text: Column) -> DataFrame:
    """One ``value`` per row: ``label> `` followed by the rendered text."""
    return df.select(labelled(label, text).alias("value"))

"""Rendering records as display text lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text form of one sensor reading, as the record's toString renders it.
READING_TEMPLATE = "WaterSensor{id='%s', ts=%s, vc=%s}"


def reading_text(sensor_id: str = "sensor_id", ts: str = "ts", vc: str = "vc") -> Column:
    """``WaterSensor{id='…', ts=…, vc=…}``; a null value is written ``null``."""
    return F.format_string(
        READING_TEMPLATE,
        F.col(sensor_id),
        F.coalesce(F.col(ts).cast("string"), F.lit("null")),
        F.coalesce(F.col(vc).cast("string"), F.lit("null")))


def labelled(label: str, text: Column) -> Column:
    """Prefix ``label> `` as a labelled print sink does; no prefix for an empty label."""
    if not label:
        return text
    return F.concat(F.lit(f"{label}> "), text)

"""Jobs joining device registrations with calibrations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.operators.combine import keyed_join
from gaugeflow.sources.tables import read_table

JOIN_COLUMNS = ["reg_id", "cal_id", "device_no", "name", "label", "amount"]


def registration_calibration_pairs(registrations: DataFrame, calibrations: DataFrame) -> DataFrame:
    """Every registration paired with every calibration of the same device number."""
    return keyed_join(registrations.select("reg_id", "device_no", "name"),
                      calibrations.select("cal_id", "device_no", "label", "amount"),
                      "device_no", JOIN_COLUMNS)


def connected_keyed_join(spark: SparkSession, folder: str) -> DataFrame:
    """Registrations and calibrations paired on device number over all history."""
    return registration_calibration_pairs(read_table(spark, folder, "registrations"),
                                          read_table(spark, folder, "calibrations"))


CONNECTED_KEYED_JOIN_SQL = """
SELECT r.reg_id, c.cal_id, r.device_no, r.name, c.label, c.amount
FROM registrations r JOIN calibrations c ON r.device_no = c.device_no
"""

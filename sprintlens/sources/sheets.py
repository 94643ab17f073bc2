"""Reading presented time and speed sheets back as typed samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sprintlens.functions.time import parse_timestamp


def samples_from_sheets(sheets: DataFrame, key: str = "export_id") -> DataFrame:
    """``KEY, seq, ts, speed_kmh`` from the texts ``Excel Timestamp`` and ``Speed``.

    Every line gives a row. A blank or unreadable time is null, and so is a
    speed shown as ``nan``.
    """
    speed = F.col("Speed").try_cast("double")
    return sheets.select(
        F.col(key).cast("long").alias(key),
        F.col("seq").cast("long").alias("seq"),
        parse_timestamp(F.col("Excel Timestamp")).alias("ts"),
        F.when(~F.isnan(speed), speed).alias("speed_kmh"),
    )

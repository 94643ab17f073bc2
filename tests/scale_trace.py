"""A generated tracker table of long 10 Hz recordings with a known answer.

Every block of 600 samples holds a 21-sample run and a 5-sample run at
8 m/s; the rest is 3 m/s. Each 72,000-sample recording therefore has 3,120
fast samples, 240 sprints and 120 long ones. Serials sit 0.25 ms past
their millisecond so truncation is exact.
"""

from pyspark.sql import functions as F

ROWS = 72_000
BASE_MS = 1_704_103_200_000  # 2024-01-01 10:00:00


def scale_tracker(spark, recordings: int, rows: int = ROWS):
    pos = F.col("id") % rows
    in_block = pos % 600
    fast = (in_block <= 20) | ((in_block >= 300) & (in_block <= 304))
    ms = F.lit(BASE_MS) + pos * 100 + F.lit(0.25)
    return spark.range(recordings * rows).select(
        (F.floor(F.col("id") / rows) + 1).alias("export_id"),
        (pos + 1).alias("seq"),
        (F.lit(25569.0) + ms / F.lit(86_400_000.0)).alias("excel_timestamp"),
        F.when(fast, 8.0).otherwise(3.0).alias("speed"),
    )

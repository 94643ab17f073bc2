"""Streaming sources over Parquet files landing in a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LIVE_SCHEMA = T.StructType(
    [
        T.StructField("recording_id", T.LongType()),
        T.StructField("player_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("speed", T.DoubleType()),
        T.StructField("heart_rate", T.DoubleType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)
LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)
# Recording id of the end-of-feed marker; no real session uses it.
END_OF_FEED_ID = -1
END_OF_FEED_TS = "9000-01-01 00:00:00"


def folder_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
    file_filter: str | None = None,
) -> DataFrame:
    """Parquet files in ``path`` as a stream, oldest files first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    return reader.parquet(path)


def table_stream(spark: SparkSession, data_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """Table ``name`` of ``data_dir`` (a ``NAME.parquet`` file) read as a stream."""
    return folder_stream(spark, data_dir, schema, file_filter=f"{name}.parquet")


def close_feed(spark: SparkSession, landing_dir: str) -> None:
    """Append the end-of-feed marker to a live landing folder.

    The marker is a slow sample far in the future. Its time moves the
    watermark past every open sprint, so the sprint jobs emit them and the
    feed is closed: later samples count as late.
    """
    marker = spark.createDataFrame(
        [(END_OF_FEED_ID,)], "recording_id BIGINT"
    ).selectExpr(
        "recording_id",
        "CAST(NULL AS BIGINT) AS player_id",
        f"TIMESTAMP'{END_OF_FEED_TS}' AS ts",
        "CAST(NULL AS DOUBLE) AS speed",
        "CAST(NULL AS DOUBLE) AS heart_rate",
        f"TIMESTAMP'{END_OF_FEED_TS}' AS received_at",
    )
    marker.coalesce(1).write.mode("append").parquet(landing_dir)


def checkpoint_path(base: str, name: str) -> str:
    return os.path.join(base, "_checkpoints", name)

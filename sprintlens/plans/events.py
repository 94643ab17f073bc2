"""Sprint detection over traces built from a generic ``events`` table.

These plans show the detector on other inputs and with other parameters:
a 10 Hz stand-in trace keyed by blocks of event ids, and irregular event
times per user with gaps and durations measured in hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlens.config import DEFAULT, SprintParams
from sprintlens.functions import ms_to_timestamp, speed_kmh
from sprintlens.operators.sessionize import number_sprints, sprint_table, with_is_long
from sprintlens.plans import oracle
from sprintlens.sources.tables import read_table

TRACE_ROWS = 500
TRACE_START = "2024-01-01 10:00:00"
TRACE_STEP_MS = 100
SPEED_DIVISOR = 25.0
USER_PARAMS = DEFAULT.with_(max_gap_ms=21_600_000, min_ms=3_600_000, bucket_ms=86_400_000)


def _fast(samples: DataFrame, params: SprintParams, key: str) -> DataFrame:
    return samples.where(
        F.col("ts").isNotNull() & (F.col("speed_kmh") >= F.lit(params.min_kmh))
    ).select(key, "seq", "ts")


def event_trace(events: DataFrame) -> DataFrame:
    """A 10 Hz trace: blocks of 500 event ids form a recording, 100 ms apart."""
    start_ms = F.timestamp_diff(
        "MILLISECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), F.lit(TRACE_START).cast("timestamp_ntz")
    )
    return events.select(
        F.floor(F.col("event_id") / F.lit(TRACE_ROWS)).cast("long").alias("recording_id"),
        F.col("event_id").alias("seq"),
        ms_to_timestamp(start_ms + F.pmod(F.col("event_id"), F.lit(TRACE_ROWS)) * TRACE_STEP_MS).alias("ts"),
        speed_kmh(F.col("value") / F.lit(SPEED_DIVISOR)).alias("speed_kmh"),
    )


def event_trace_long_sprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long sprints (at least 1 s) of the 10 Hz stand-in trace, per recording."""
    trace = event_trace(read_table(spark, data_dir, "events"))
    keys = ["recording_id"]
    sprints = sprint_table(number_sprints(_fast(trace, DEFAULT, "recording_id"), keys, DEFAULT), keys, DEFAULT)
    return sprints.where(F.col("duration_ms") >= F.lit(DEFAULT.min_ms))


def user_trace(events: DataFrame) -> DataFrame:
    """Irregular samples per user: event times cut to the millisecond, value in m/s."""
    micros = F.timestamp_diff(
        "MICROSECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), F.col("ts").cast("timestamp_ntz")
    )
    return events.select(
        "user_id",
        F.col("event_id").alias("seq"),
        ms_to_timestamp(F.floor(micros / F.lit(1000))).alias("ts"),
        speed_kmh(F.col("value")).alias("speed_kmh"),
    )


def event_user_sprints(
    spark: SparkSession, data_dir: str, params: SprintParams = USER_PARAMS
) -> DataFrame:
    """Sprints per user with a 6 h gap limit; long means at least 1 h."""
    trace = user_trace(read_table(spark, data_dir, "events"))
    keys = ["user_id"]
    sprints = sprint_table(number_sprints(_fast(trace, params, "user_id"), keys, params), keys, params)
    return with_is_long(sprints, params)


# Reference SQL (DuckDB, tables as views under their names).
EVENT_TRACE_LONG_SPRINTS_SQL = (
    oracle.with_ctes(
        """
fast AS (
  SELECT CAST(floor(event_id / 500) AS BIGINT) AS recording_id, event_id AS seq,
    TIMESTAMP '2024-01-01 10:00:00' + to_milliseconds(CAST((event_id % 500) * 100 AS BIGINT)) AS ts,
    CAST(printf('%.3f', (value / 25.0::DOUBLE) * 3.6::DOUBLE) AS DOUBLE) AS speed_kmh
  FROM events
),
fast2 AS (SELECT *, epoch_us(ts) // 1000 AS ms FROM fast WHERE speed_kmh >= 25.2::DOUBLE)""",
        oracle.numbered_cte(keys="recording_id").replace("FROM fast", "FROM fast2"),
        oracle.sprints_cte(keys="recording_id"),
    )
    + "SELECT * FROM sprint_rows WHERE duration_ms >= 1000"
)

EVENT_USER_SPRINTS_SQL = (
    oracle.with_ctes(
        """
fast AS (
  SELECT user_id, event_id AS seq,
    TIMESTAMP '1970-01-01' + to_milliseconds(CAST(floor(epoch_us(ts) / 1000) AS BIGINT)) AS ts,
    CAST(printf('%.3f', value * 3.6::DOUBLE) AS DOUBLE) AS speed_kmh
  FROM events
),
fast2 AS (SELECT *, epoch_us(ts) // 1000 AS ms FROM fast
  WHERE ts IS NOT NULL AND speed_kmh >= 25.2::DOUBLE)""",
        oracle.numbered_cte(keys="user_id", max_gap_ms=21_600_000).replace("FROM fast", "FROM fast2"),
        oracle.sprints_cte(keys="user_id"),
    )
    + "SELECT *, duration_ms >= 3600000 AS is_long FROM sprint_rows"
)

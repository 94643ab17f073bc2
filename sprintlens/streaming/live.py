"""Sprints and status from the live vest feed.

Samples arrive in any order within a lateness allowance (15 minutes by
default). Repeated deliveries of a sample (same recording, time, speed and
heart rate) count once. A sprint is a session of fast samples per
recording with a 5 s gap: Spark's ``session_window`` with a gap that is
5 s for fast samples and zero for slow ones, so slow samples move the
watermark and close sprints without joining them. Closed sprints are
appended once to a Parquet sink whose commit log makes restarts exact.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState

from sprintlens.config import DEFAULT, SprintParams
from sprintlens.functions import speed_kmh
from sprintlens.streaming.sources import END_OF_FEED_ID, LIVE_SCHEMA, checkpoint_path, folder_stream

LATENESS = "15 minutes"
SAMPLE_KEYS = ["recording_id", "ts", "speed", "heart_rate"]

LIVE_SPRINTS_SCHEMA = T.StructType(
    [
        T.StructField("recording_id", T.LongType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("end_time", T.TimestampType()),
        T.StructField("duration_ms", T.LongType()),
    ]
)
LIVE_LONG_SCHEMA = T.StructType(
    [
        T.StructField("recording_id", T.LongType()),
        T.StructField("sprint", T.LongType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("end_time", T.TimestampType()),
        T.StructField("duration_ms", T.LongType()),
    ]
)


def live_sprint_stream(
    samples: DataFrame, params: SprintParams = DEFAULT, lateness: str = LATENESS
) -> DataFrame:
    """Closed sprints of a live sample stream (append mode)."""
    s = samples.withWatermark("ts", lateness).dropDuplicates(SAMPLE_KEYS)
    kmh = speed_kmh(F.col("speed"))
    fast = kmh.isNotNull() & (kmh >= F.lit(params.min_kmh))
    gap_s = params.max_gap_ms / 1000
    gap = F.when(fast, F.lit(f"{gap_s} seconds")).otherwise(F.lit("0 seconds"))
    sessions = s.groupBy("recording_id", F.session_window("ts", gap)).agg(
        F.min("ts").alias("start_time"), F.max("ts").alias("end_time")
    )
    return sessions.select(
        "recording_id",
        "start_time",
        "end_time",
        # Instants are differenced in epoch milliseconds; a zoned difference
        # would follow the session's daylight-saving shifts.
        (F.unix_millis(F.col("end_time")) - F.unix_millis(F.col("start_time"))).alias("duration_ms"),
    ).where(F.col("recording_id") != F.lit(END_OF_FEED_ID))


def run_live_sprints(
    spark: SparkSession, landing_dir: str, out_dir: str, max_files_per_trigger: int | None = 1
) -> str:
    """Process every file landed so far and append closed sprints to ``out_dir/sprints``."""
    samples = folder_stream(spark, landing_dir, LIVE_SCHEMA, max_files_per_trigger)
    sink = os.path.join(out_dir, "sprints")
    q = (
        live_sprint_stream(samples)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_path(out_dir, "sprints"))
        .trigger(availableNow=True)
        .start(sink)
    )
    q.awaitTermination()
    return sink


def _number_sprints(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Number one recording's closed sprints in start order, across micro-batches."""
    seen = state.get[0] if state.exists else 0
    rows = pd.concat(list(batches), ignore_index=True).sort_values("start_time", kind="stable")
    rows["sprint"] = range(seen + 1, seen + 1 + len(rows))
    state.update((seen + len(rows),))
    yield rows[["recording_id", "sprint", "start_time", "end_time", "duration_ms"]]


def live_long_sprint_stream(closed: DataFrame, params: SprintParams = DEFAULT) -> DataFrame:
    """Number closed sprints per recording and keep those of at least ``min_ms``.

    A recording's sprints close in start order, so a running count kept in
    state numbers them exactly; short sprints are counted, then dropped.
    """
    numbered = closed.groupBy("recording_id").applyInPandasWithState(
        _number_sprints,
        LIVE_LONG_SCHEMA,
        T.StructType([T.StructField("n", T.LongType())]),
        "append",
        "NoTimeout",
    )
    return numbered.where(F.col("duration_ms") >= F.lit(params.min_ms))


def run_live_long_sprints(spark: SparkSession, sprints_dir: str, out_dir: str) -> str:
    """Number the closed sprints appended so far and append the long ones."""
    closed = folder_stream(spark, sprints_dir, LIVE_SPRINTS_SCHEMA)
    sink = os.path.join(out_dir, "long_sprints")
    q = (
        live_long_sprint_stream(closed)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_path(out_dir, "long_sprints"))
        .trigger(availableNow=True)
        .start(sink)
    )
    q.awaitTermination()
    return sink


def live_status_stream(samples: DataFrame, params: SprintParams = DEFAULT) -> DataFrame:
    """Running per-recording status (update mode); no sample is dropped for lateness.

    Distinct samples are counted, so the deduplication keeps every sample
    key it has seen; use the RocksDB state store for a long-running feed.
    """
    s = samples.where(F.col("recording_id") != F.lit(END_OF_FEED_ID)).dropDuplicates(SAMPLE_KEYS)
    kmh = speed_kmh(F.col("speed"))
    return s.groupBy("recording_id").agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.count_if(kmh >= F.lit(params.min_kmh)).alias("n_fast"),
        F.max(kmh).alias("max_kmh"),
        F.max("ts").alias("last_ts"),
    ).withColumn("has_sprints", F.col("n_fast") > 0)


def _write_batch(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Overwriting the batch's own folder makes a re-run of a batch after
        # a restart replace its first attempt instead of adding to it.
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            os.path.join(sink, f"batch={batch_id:09d}")
        )

    return write


def latest_per_key(updates: DataFrame, key: str = "recording_id") -> DataFrame:
    """The newest update row of each key from a folder of per-batch updates."""
    cols = [c for c in updates.columns if c not in (key, "batch", "batch_id")]
    best = updates.groupBy(key).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("_r"))
    return best.select(key, *[F.col(f"_r.{c}").alias(c) for c in cols])


def run_live_status(spark: SparkSession, landing_dir: str, out_dir: str, max_files_per_trigger: int | None = 1) -> str:
    """Update the per-recording status with every file landed so far."""
    samples = folder_stream(spark, landing_dir, LIVE_SCHEMA, max_files_per_trigger)
    sink = os.path.join(out_dir, "status_updates")
    q = (
        live_status_stream(samples)
        .writeStream.outputMode("update")
        .foreachBatch(_write_batch(sink))
        .option("checkpointLocation", checkpoint_path(out_dir, "status"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return sink


#: A vest from which nothing has arrived for so long no longer counts as sprinting.
SILENT_AFTER_MS = 30_000

OPEN_SCHEMA = T.StructType(
    [
        T.StructField("recording_id", T.LongType()),
        T.StructField("player_id", T.LongType()),
        T.StructField("sprinting", T.BooleanType()),
        T.StructField("sprint_start", T.TimestampType()),
        T.StructField("last_fast_ts", T.TimestampType()),
        T.StructField("sprint_ms", T.LongType()),
        T.StructField("as_of", T.TimestampType()),
    ]
)
OPEN_STATE = T.StructType(
    [
        T.StructField("player_id", T.LongType()),
        T.StructField("start_ms", T.LongType()),
        T.StructField("last_fast_ms", T.LongType()),
        T.StructField("last_ms", T.LongType()),
    ]
)


def _open_sprint(max_gap_ms: int, min_kmh: float, silent_after_ms: int = SILENT_AFTER_MS):
    def step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        player, start, last_fast, last = state.get if state.exists else (None, None, None, None)
        silent = state.hasTimedOut
        pdf = pd.DataFrame({"player_id": [], "ms": [], "speed_kmh": [], "seen_ms": []}) if silent else pd.concat(list(batches), ignore_index=True)
        players = pdf["player_id"].dropna()
        if len(players):
            player = int(players.iloc[-1])
        if len(pdf):
            top = int(pdf["ms"].max())
            last = top if last is None else max(last, top)
        fast = np.sort(pdf.loc[pdf["speed_kmh"] >= min_kmh, "ms"].to_numpy(dtype="int64"))
        if len(fast):
            # Late samples lie before the latest fast one and start nothing.
            before = -np.inf if last_fast is None else float(last_fast)
            prev = np.maximum.accumulate(np.concatenate([[before], fast[:-1].astype("float64")]))
            starts = np.nonzero(fast - prev > max_gap_ms)[0]
            if len(starts):
                start = int(fast[starts[-1]])
            top_fast = int(fast[-1])
            last_fast = top_fast if last_fast is None else max(last_fast, top_fast)
        state.update((player, start, last_fast, last))
        if not silent:
            state.setTimeoutTimestamp(int(pdf["seen_ms"].max()) + silent_after_ms)
        sprinting = not silent and last_fast is not None and last - last_fast <= max_gap_ms

        def to_ts(v):
            return pd.Timestamp(v, unit="ms", tz="UTC") if v is not None else None

        yield pd.DataFrame(
            {
                "recording_id": [key[0]],
                "player_id": [player],
                "sprinting": [sprinting],
                "sprint_start": [to_ts(start) if sprinting else None],
                "last_fast_ts": [to_ts(last_fast) if sprinting else None],
                "sprint_ms": [(last_fast - start) if sprinting else None],
                "as_of": [to_ts(last)],
            }
        )

    return step


def live_open_sprint_stream(
    samples: DataFrame, params: SprintParams = DEFAULT, silent_after_ms: int = SILENT_AFTER_MS
) -> DataFrame:
    """At each refresh, whether each live session is sprinting now and since when.

    A session is sprinting when its latest fast sample is within the gap of
    its latest sample, by its own vest's clock, until nothing has arrived from
    it for a while. Time without arrivals is measured from when samples are
    read, so no sample is too late to count, however far a vest lags behind
    the others. State holds four numbers per session.
    """
    current = samples.withColumn("seen_at", F.current_timestamp()).withWatermark("seen_at", "1 second")
    s = current.where(F.col("recording_id") != F.lit(END_OF_FEED_ID)).select(
        "recording_id",
        "seen_at",
        "player_id",
        F.unix_millis(F.col("seen_at")).alias("seen_ms"),
        F.unix_millis(F.col("ts")).alias("ms"),
        speed_kmh(F.col("speed")).alias("speed_kmh"),
    )
    return s.groupBy("recording_id").applyInPandasWithState(
        _open_sprint(params.max_gap_ms, params.min_kmh, silent_after_ms), OPEN_SCHEMA, OPEN_STATE, "update", "EventTimeTimeout"
    )


def run_live_open_sprints(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    max_files_per_trigger: int | None = 1,
    silent_after_ms: int = SILENT_AFTER_MS,
) -> str:
    """Write one snapshot of the open sprints per micro-batch."""
    samples = folder_stream(spark, landing_dir, LIVE_SCHEMA, max_files_per_trigger)
    sink = os.path.join(out_dir, "open_sprints")
    q = (
        live_open_sprint_stream(samples, silent_after_ms=silent_after_ms)
        .writeStream.outputMode("update")
        .foreachBatch(_write_batch(sink))
        .option("checkpointLocation", checkpoint_path(out_dir, "open"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return sink


# Reference SQL (DuckDB, tables as views under their names): the batch rule
# each stream must equal once the feed has ended.
_LIVE_CTE = """WITH _s AS (
  SELECT DISTINCT recording_id, ts, speed, heart_rate FROM live_samples
),
_f AS (
  SELECT recording_id, ts, epoch_us(ts) // 1000 AS ms FROM _s
  WHERE speed IS NOT NULL AND NOT isnan(speed)
    AND CAST(printf('%.3f', speed * 3.6::DOUBLE) AS DOUBLE) >= 25.2::DOUBLE
),
_g AS (
  SELECT *, ms - lag(ms) OVER (PARTITION BY recording_id ORDER BY ms) AS gap FROM _f
),
_n AS (
  SELECT *, sum(CASE WHEN gap IS NULL OR gap > 5000 THEN 1 ELSE 0 END)
    OVER (PARTITION BY recording_id ORDER BY ms ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sprint
  FROM _g
),
_sp AS (
  SELECT recording_id, CAST(sprint AS BIGINT) AS sprint, min(ts) AS start_time, max(ts) AS end_time,
    CAST(max(ms) - min(ms) AS BIGINT) AS duration_ms
  FROM _n GROUP BY recording_id, sprint
)
"""

LIVE_SPRINTS_SQL = _LIVE_CTE + "SELECT recording_id, start_time, end_time, duration_ms FROM _sp"

LIVE_LONG_SPRINTS_SQL = _LIVE_CTE + "SELECT * FROM _sp WHERE duration_ms >= 1000"

LIVE_RECORDING_STATUS_SQL = """WITH _s AS (
  SELECT DISTINCT recording_id, ts, speed, heart_rate FROM live_samples
),
_k AS (
  SELECT *, CASE WHEN speed IS NULL OR isnan(speed) THEN NULL
    ELSE CAST(printf('%.3f', speed * 3.6::DOUBLE) AS DOUBLE) END AS kmh FROM _s
)
SELECT recording_id, CAST(count(*) AS BIGINT) AS n_samples,
  CAST(count(*) FILTER (WHERE kmh >= 25.2::DOUBLE) AS BIGINT) AS n_fast,
  max(kmh) AS max_kmh, max(ts) AS last_ts,
  count(*) FILTER (WHERE kmh >= 25.2::DOUBLE) > 0 AS has_sprints
FROM _k GROUP BY recording_id"""

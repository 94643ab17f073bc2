"""Batch views of the live feed, and its reconciliation with the exports.

The live feed's sprints follow the same rule in batch as in the stream:
distinct samples, fast at 25.2 km/h, a new sprint after more than 5 s.
Live times are instants; read as UTC wall-clock times they line up with
the serial times of the session's export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sprintlens.config import DEFAULT, SprintParams
from sprintlens.functions import epoch_ms, ms_to_timestamp, speed_kmh
from sprintlens.operators.sessionize import number_sprints, sprint_table
from sprintlens.plans import common, oracle
from sprintlens.plans.sessions import _ALL as _EXPORT_CTES
from sprintlens.plans.sessions import latest_exports
from sprintlens.sources.tables import read_table
from sprintlens.streaming.live import SAMPLE_KEYS


def live_wall_clock(live: DataFrame) -> DataFrame:
    """Distinct live samples with ``ts`` as a UTC wall-clock TIMESTAMP_NTZ."""
    instant_ms = F.unix_millis(F.col("ts"))
    return (
        live.dropDuplicates(SAMPLE_KEYS)
        .select(
            "recording_id",
            ms_to_timestamp(instant_ms).alias("ts"),
            speed_kmh(F.col("speed")).alias("speed_kmh"),
        )
    )


def live_sprints_batch(live: DataFrame, params: SprintParams = DEFAULT) -> DataFrame:
    """Sprints of the live feed per recording, with wall-clock times."""
    s = live_wall_clock(live)
    fast = s.where(F.col("speed_kmh") >= F.lit(params.min_kmh)).select(
        "recording_id", epoch_ms(F.col("ts")).alias("seq"), "ts"
    )
    keys = ["recording_id"]
    return sprint_table(number_sprints(fast, keys, params), keys, params)


def live_vs_export_sprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per live session: live sprints, export sprints over the same stretch, and matches.

    A live sprint matches when its interval overlaps an export sprint's,
    bounds included. An export's sprints are disjoint and ordered, so the
    only candidate is the last export sprint starting at or before the live
    sprint's end; a window over both sprint lists, ordered by time, finds it
    without pairing every live sprint with every export sprint.
    """
    live = read_table(spark, data_dir, "live_samples")
    span = live_wall_clock(live).groupBy("recording_id").agg(
        F.min("ts").alias("_first"), F.max("ts").alias("_last")
    )
    cur = latest_exports(spark, data_dir).select("recording_id", "export_id")
    sessions = span.join(cur, "recording_id", "inner")
    exp = common.sprints(spark, data_dir).join(sessions, "export_id").where(
        (F.col("start_time") >= F.col("_first")) & (F.col("start_time") <= F.col("_last"))
    )
    lsp = live_sprints_batch(live).join(sessions.select("recording_id"), "recording_id", "left_semi")
    events = exp.select(
        "recording_id",
        F.col("start_time").alias("_t"),
        F.lit(0).alias("_kind"),
        F.col("end_time").alias("_exp_end"),
        F.lit(None).cast("timestamp_ntz").alias("_live_start"),
    ).unionByName(
        lsp.select(
            "recording_id",
            F.col("end_time").alias("_t"),
            F.lit(1).alias("_kind"),
            F.lit(None).cast("timestamp_ntz").alias("_exp_end"),
            F.col("start_time").alias("_live_start"),
        )
    )
    w = Window.partitionBy("recording_id").orderBy("_t", "_kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    marked = events.withColumn("_cand_end", F.last("_exp_end", ignorenulls=True).over(w))
    counts = marked.groupBy("recording_id").agg(
        F.count_if(F.col("_kind") == 0).alias("n_export"),
        F.count_if(F.col("_kind") == 1).alias("n_live"),
        F.count_if((F.col("_kind") == 1) & (F.col("_cand_end") >= F.col("_live_start"))).alias(
            "n_matched"
        ),
    )
    out = sessions.join(counts, "recording_id", "left")
    return common.zero_fill(out, ["n_live", "n_export", "n_matched"]).select(
        "recording_id", "export_id", "n_live", "n_export", "n_matched"
    )


# Reference SQL (DuckDB, tables as views under their names).
LIVE_VS_EXPORT_SPRINTS_SQL = (
    _EXPORT_CTES.rstrip()
    + """,
_ls AS (SELECT DISTINCT recording_id, ts, speed, heart_rate FROM live_samples),
_lw AS (
  SELECT recording_id, CAST(ts AT TIME ZONE 'UTC' AS TIMESTAMP) AS ts,
    CASE WHEN speed IS NULL OR isnan(speed) THEN NULL
      ELSE CAST(printf('%.3f', speed * 3.6::DOUBLE) AS DOUBLE) END AS kmh FROM _ls
),
_lspan AS (SELECT recording_id, min(ts) AS first_ts, max(ts) AS last_ts FROM _lw GROUP BY recording_id),
_lf AS (SELECT recording_id, ts, epoch_us(ts) // 1000 AS ms FROM _lw WHERE kmh >= 25.2::DOUBLE),
_lg AS (SELECT *, ms - lag(ms) OVER (PARTITION BY recording_id ORDER BY ms) AS gap FROM _lf),
_ln AS (SELECT *, sum(CASE WHEN gap IS NULL OR gap > 5000 THEN 1 ELSE 0 END)
  OVER (PARTITION BY recording_id ORDER BY ms ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sprint FROM _lg),
_lsp AS (SELECT recording_id, sprint, min(ts) AS start_time, max(ts) AS end_time FROM _ln GROUP BY ALL),
_sess AS (SELECT l.recording_id, c.export_id, l.first_ts, l.last_ts
  FROM _lspan l JOIN latest c USING (recording_id)),
_ex AS (SELECT s.recording_id, r.start_time, r.end_time FROM _sess s JOIN sprint_rows r
  ON r.export_id = s.export_id AND r.start_time BETWEEN s.first_ts AND s.last_ts)
SELECT s.recording_id, s.export_id,
  CAST((SELECT count(*) FROM _lsp l WHERE l.recording_id = s.recording_id) AS BIGINT) AS n_live,
  CAST((SELECT count(*) FROM _ex e WHERE e.recording_id = s.recording_id) AS BIGINT) AS n_export,
  CAST((SELECT count(*) FROM _lsp l WHERE l.recording_id = s.recording_id AND EXISTS (
    SELECT 1 FROM _ex e WHERE e.recording_id = l.recording_id
      AND e.start_time <= l.end_time AND e.end_time >= l.start_time)) AS BIGINT) AS n_matched
FROM _sess s"""
)

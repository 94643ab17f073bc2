"""The season's one sprint table, from typed and raw text exports alike."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlens.config import DEFAULT, SprintParams
from sprintlens.operators.sessionize import number_sprints, sprint_table, with_is_long
from sprintlens.plans import sessions, sprints
from sprintlens.plans.csv_exports import CSV_SPRINT_REPORT_SQL, csv_sprints
from sprintlens.session import new_work_dir
from sprintlens.sinks.report import read_report, write_report
from sprintlens.sources import export_lines as el
from sprintlens.sources.tables import read_table
from sprintlens.sources.tracker import typed_samples

SESSION = ["recording_id", "export_id", "player_id", "session_date"]


def current_exports(recordings: DataFrame) -> DataFrame:
    """The latest typed or raw text export of every recording, with its session columns."""
    known = recordings.where(F.col("delivery").isin("typed", "csv"))
    latest = F.max_by(F.struct(*SESSION[1:], "delivery", "file_name"), sessions.rank_key())
    return known.groupBy("recording_id").agg(latest.alias("export")).select("recording_id", "export.*")


def build_archive(
    recordings: DataFrame, tracker: DataFrame, lines: DataFrame, params: SprintParams = DEFAULT
) -> dict[str, DataFrame]:
    """The archive's tables, each with a ``recording_id``.

    ``sprints`` holds the sprints of the current exports, ``exports`` those
    exports with what they lack (data, times, speeds), and ``quarantine`` the
    unreadable lines of raw ones.
    """
    current = current_exports(recordings)
    typed, raw = (current.where(F.col("delivery") == d) for d in ("typed", "csv"))
    tracker = tracker.join(typed.select("export_id"), "export_id", "left_semi")
    fast = typed_samples(tracker, params, fast_only=True).select("export_id", "seq", "ts")
    typed_sprints = with_is_long(sprint_table(number_sprints(fast, ["export_id"], params), ["export_id"], params), params)

    lines = lines.join(raw.select("file_name"), "file_name", "left_semi")
    rows, bad = el.parse_export_lines(lines)
    found = typed.join(typed_sprints, "export_id").unionByName(raw.join(csv_sprints(rows, params), "file_name"))

    has = {"has_data": F.lit(True), "has_time": F.max(F.col("excel_timestamp").isNotNull()), "has_speed": F.max(F.col("speed").isNotNull())}
    typed_state = tracker.groupBy("export_id").agg(*[value.alias(name) for name, value in has.items()])
    raw_state = el.profile(lines).select("file_name", (F.col("n_rows") > 0).alias("has_data"), "has_time", "has_speed")
    exports = typed.join(typed_state, "export_id", "left").unionByName(raw.join(raw_state, "file_name", "left"))
    return {
        "sprints": found.select(*SESSION, "sprint", "start_time", "end_time", "duration_ms", "is_long"),
        "quarantine": raw.select("recording_id", "file_name").join(bad, "file_name"),
        "exports": exports.select(*SESSION, "delivery", *[F.coalesce(name, F.lit(False)).alias(name) for name in has]),
    }


def write_archive(tables: dict[str, DataFrame], out_dir: str) -> None:
    """Write the archive under ``out_dir``; it replaces what an earlier run said of the same recordings."""
    write_report(tables, out_dir, commit="exports")


def read_archive(spark: SparkSession, out_dir: str, name: str, tables: dict[str, DataFrame]) -> DataFrame:
    return read_report(spark, out_dir, name, tables[name].schema, "recording_id", commit="exports")


def season_sprint_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sprint of the season with its session and player, written to a fresh folder and read back."""
    tables = build_archive(*(read_table(spark, data_dir, name) for name in ("recordings", "tracker_samples", "export_lines")))
    out = new_work_dir(spark, "sprint-archive")
    write_archive(tables, out)
    return read_archive(spark, out, "sprints", tables)


# Reference SQL (DuckDB, tables as views under their names).
SEASON_SPRINT_ARCHIVE_SQL = f"""WITH current_ AS (
  SELECT * FROM recordings WHERE delivery IN ('typed', 'csv')
  QUALIFY row_number() OVER (PARTITION BY recording_id ORDER BY exported_at DESC NULLS LAST, export_id DESC) = 1
), typed_ AS ({sprints.SPRINTS_SQL}), csv_ AS ({CSV_SPRINT_REPORT_SQL})
SELECT recording_id, export_id, player_id, session_date, sprint, start_time, end_time, duration_ms, duration_ms >= 1000 AS is_long
FROM current_ JOIN typed_ USING (export_id) WHERE delivery = 'typed'
UNION ALL
SELECT recording_id, export_id, player_id, session_date, sprint, start_time, end_time, duration_ms, is_long
FROM current_ JOIN csv_ USING (file_name) WHERE delivery = 'csv'"""

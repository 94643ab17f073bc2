"""Plans over raw comma-separated exports (the ``export_lines`` table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlens.config import DEFAULT, SprintParams
from sprintlens.functions import serial_to_timestamp, speed_kmh
from sprintlens.operators.sessionize import number_sprints, sprint_table, with_is_long
from sprintlens.sources import export_lines as el
from sprintlens.plans import oracle
from sprintlens.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_lines")


def csv_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed sample rows of every raw export, matched to columns by header name."""
    typed, _ = el.parse_export_lines(_lines(spark, data_dir))
    return typed


def bad_value_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw export lines that cannot be read as samples, with the reason."""
    _, bad = el.parse_export_lines(_lines(spark, data_dir))
    return bad


def ingest_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw export file: its columns, data line counts and time/speed presence."""
    return el.profile(_lines(spark, data_dir))


def csv_samples(typed: DataFrame, params: SprintParams = DEFAULT) -> DataFrame:
    """Typed CSV rows as samples keyed by file: file_name, seq, ts, speed_kmh."""
    return typed.select(
        "file_name",
        F.col("line_no").alias("seq"),
        serial_to_timestamp(F.col("excel_timestamp"), params.time_rounding).alias("ts"),
        speed_kmh(F.col("speed")).alias("speed_kmh"),
    )


def csv_sprints(typed: DataFrame, params: SprintParams = DEFAULT) -> DataFrame:
    """Sprints per file from typed CSV rows, with is_long."""
    s = csv_samples(typed, params)
    fast = s.where(F.col("ts").isNotNull() & (F.col("speed_kmh") >= F.lit(params.min_kmh))).select(
        "file_name", "seq", "ts"
    )
    keys = ["file_name"]
    return with_is_long(sprint_table(number_sprints(fast, keys, params), keys, params), params)


def csv_sprint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sprints and long-sprint flags of every raw export, from its text lines."""
    typed, _ = el.parse_export_lines(_lines(spark, data_dir))
    return csv_sprints(typed)


# Reference SQL (DuckDB, tables as views under their names) for the queries above.
_KNOWN_LIST = "[" + ", ".join(f"'{n}'" for n, _ in el.KNOWN_COLUMNS) + "]"
_TOKENS = ", ".join(f"'{t}'" for t in el.MISSING_TOKENS)
_TRIM = r"regexp_replace({x}, '^\s+|\s+$', '', 'g')"

_LINES_CTE = f"""
_d AS (
  SELECT file_name, line_no, any_value(line) AS line FROM export_lines GROUP BY file_name, line_no
),
_h AS (
  SELECT file_name, list_transform(string_split(regexp_replace(line, '^﻿', ''), ','),
    lambda x: {_TRIM.format(x="x")}) AS columns
  FROM _d WHERE line_no = 1
),
_data AS (
  SELECT d.file_name, d.line_no, d.line, h.columns,
    list_transform(string_split(d.line, ','), lambda x: {_TRIM.format(x="x")}) AS fields
  FROM _d d LEFT JOIN _h h USING (file_name)
  WHERE d.line_no > 1 AND NOT regexp_full_match(d.line, '\\s*')
),
_classified AS (
  SELECT *, CASE
    WHEN columns IS NULL OR len(fields) <> len(columns) THEN 'field_count'
    WHEN list_bool_or(list_transform(fields, lambda f: NOT (f IN ({_TOKENS})
         OR regexp_full_match(f, '{el.NUMBER_PATTERN[1:-1]}')))) THEN 'bad_value'
    END AS reason
  FROM _data
),
_ok AS (
  SELECT file_name, line_no, columns,
    list_transform(fields, lambda f: CASE WHEN f IN ({_TOKENS}) THEN NULL
      ELSE TRY_CAST(f AS DOUBLE) END) AS vals
  FROM _classified WHERE reason IS NULL
)"""

_TYPED_SELECT = (
    "SELECT file_name, line_no, "
    + ", ".join(
        f"CASE WHEN list_position(columns, '{n}') > 0 THEN vals[list_position(columns, '{n}')] END AS {c}"
        for n, c in el.KNOWN_COLUMNS
    )
    + f""",
  map_from_entries(list_transform(
    list_filter(range(1, len(columns) + 1), lambda i: NOT list_contains({_KNOWN_LIST}, columns[i])
      AND list_position(columns, columns[i]) = i),
    lambda i: {{'k': columns[i], 'v': vals[i]}})) AS other
FROM _ok"""
)

CSV_EXPORT_INGEST_SQL = "WITH " + _LINES_CTE + "\n" + _TYPED_SELECT

BAD_VALUE_LINES_SQL = (
    "WITH " + _LINES_CTE + "\nSELECT file_name, line_no, reason, line FROM _classified"
    " WHERE reason IS NOT NULL"
)

INGEST_PROFILE_SQL = (
    "WITH "
    + _LINES_CTE
    + """
SELECT f.file_name, CAST(coalesce(c.n_rows, 0) AS BIGINT) AS n_rows,
  CAST(coalesce(c.n_quarantined, 0) AS BIGINT) AS n_quarantined, h.columns,
  coalesce(list_contains(h.columns, 'Excel Timestamp'), false) AS has_time,
  coalesce(list_contains(h.columns, 'Speed'), false) AS has_speed
FROM (SELECT DISTINCT file_name FROM _d) f
LEFT JOIN _h h USING (file_name)
LEFT JOIN (SELECT file_name, count(*) AS n_rows,
             count(*) FILTER (WHERE reason IS NOT NULL) AS n_quarantined
           FROM _classified GROUP BY file_name) c USING (file_name)"""
)

CSV_SPRINT_REPORT_SQL = (
    "WITH "
    + _LINES_CTE
    + ", _typed AS ("
    + _TYPED_SELECT
    + "),"
    + oracle.samples_cte(source="(SELECT file_name AS export_id, line_no AS seq, excel_timestamp, speed FROM _typed)")
    + ","
    + ",".join([oracle.fast_cte(), oracle.numbered_cte(), oracle.sprints_cte()])
    + "\nSELECT export_id AS file_name, sprint, start_time, end_time, duration_ms,"
    " duration_ms >= 1000 AS is_long FROM sprint_rows"
)

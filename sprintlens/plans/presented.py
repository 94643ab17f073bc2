"""Presented sheets: the report tables as text, and their display widths.

The spreadsheet report shows each table as text: times as
``yyyy-MM-dd HH:mm:ss.SSS``, speeds and durations with exactly three
decimals, sprints as ``Sprint 3``. Sheet names and headers are those the
report has always used, so existing spreadsheets and macros keep working.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sprintlens.config import DEFAULT
from sprintlens.functions import (
    epoch_ms,
    format_fixed3,
    format_millis,
    millis_text,
    ms_to_timestamp,
    sprint_label,
)
from sprintlens.operators.ordered import with_row_number
from sprintlens.operators.sessionize import long_only
from sprintlens.plans import common, oracle
from sprintlens.sources.tracker import typed_samples

# Sheet names of the spreadsheet report, in workbook order, and their text columns.
SHEETS = {
    "time_speed": ("Cas a Rychlost", ["Excel Timestamp", "Speed"]),
    "sprint_samples": (">=25,2_kmh", ["Excel Timestamp", "Speed", "Sprint", "Cas_trvani_sprintu_s"]),
    "sprints": ("Pocet sprintu", ["Sprint", "Start_time", "End_time", "Total_time"]),
    "long_sprints": (">=1s", ["Sprint", "Start_time", "End_time", "Total_time"]),
}
RAW_SHEET = "Puvodni data"
# A missing cell is read back as None and measured as those 4 characters.
NULL_WIDTH = 4
PADDING = 2


def time_speed_text(samples: DataFrame, key: str = "export_id") -> DataFrame:
    """``KEY, seq, Excel Timestamp, Speed`` as text, from typed samples; a missing speed prints ``nan``."""
    return samples.select(
        key,
        "seq",
        format_millis(F.col("ts")).alias("Excel Timestamp"),
        format_fixed3(F.col("speed_kmh")).alias("Speed"),
    )


def presented_time_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The time and speed sheet of every typed export, in file order by seq."""
    return time_speed_text(typed_samples(common.tracker(spark, data_dir)))


def sprint_sample_cells() -> list[Column]:
    """The text columns of the per-sample sprint sheet."""
    return [
        format_millis(F.col("ts")).alias("Excel Timestamp"),
        format_fixed3(F.col("speed_kmh")).alias("Speed"),
        sprint_label(F.col("sprint")).alias("Sprint"),
        millis_text(F.col("to_next_ms")).alias("Cas_trvani_sprintu_s"),
    ]


def sprint_cells() -> list[Column]:
    """The text columns of the sprint summary sheet."""
    return [
        sprint_label(F.col("sprint")).alias("Sprint"),
        format_millis(F.col("start_time")).alias("Start_time"),
        format_millis(F.col("end_time")).alias("End_time"),
        millis_text(F.col("duration_ms")).alias("Total_time"),
    ]


def present_sprint_samples(
    numbered: DataFrame, key: str = "export_id", bucket_ms: int = DEFAULT.bucket_ms
) -> DataFrame:
    """The per-sample sprint sheet, rows numbered by sprint, then time.

    Sprint numbers rise with time, so the row number is the sample's rank in
    (time, seq) order; it is computed per time slice with slice offsets, so
    no task has to order a whole export or a whole sprint.
    """
    ms = epoch_ms(F.col("ts"))
    rows = with_row_number(
        numbered.withColumn("_ms", ms), [key], ["_ms", "seq"], F.floor(F.col("_ms") / F.lit(bucket_ms))
    )
    return rows.select(key, "row_no", *sprint_sample_cells())


def presented_sprint_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-sample sprint sheet of every typed export."""
    return present_sprint_samples(common.numbered(spark, data_dir))


def present_sprints(sprints: DataFrame, key: str = "export_id") -> DataFrame:
    """The sprint summary sheet, rows numbered by end time, then sprint number.

    The window orders one export's sprints, at most one per 5 s of session.
    """
    w = Window.partitionBy(key).orderBy("end_time", "sprint")
    return sprints.select(key, F.row_number().over(w).cast("long").alias("row_no"), *sprint_cells())


def presented_sprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sprint summary sheet of every typed export."""
    return present_sprints(common.sprints(spark, data_dir))


def presented_long_sprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sheet of sprints lasting at least one second, labels keeping their numbers."""
    return present_sprints(long_only(common.sprints(spark, data_dir), DEFAULT))


def _cell_width(cell: Column) -> Column:
    return F.coalesce(F.length(cell), F.lit(NULL_WIDTH))


def _width_rows(widths: DataFrame, sheets: dict[str, dict[str, Column]], key: str = "export_id") -> DataFrame:
    """One row for each column of ``sheets``, from the width of its widest cell (null: none)."""
    entries = [
        F.struct(
            F.lit(sheet).alias("sheet"),
            F.lit(column).alias("column_name"),
            (F.greatest(F.coalesce(widest, F.lit(0)), F.lit(len(column))) + PADDING).cast("int").alias("width"),
        )
        for sheet, columns in sheets.items()
        for column, widest in columns.items()
    ]
    return widths.select(key, F.inline(F.array(*entries)))


def _widths(sheet_df: DataFrame, sheet: str, columns: list[str], key: str = "export_id") -> DataFrame:
    """Per export and column: 2 + the longest text, header included; NULL counts 4."""
    widest = sheet_df.groupBy(key).agg(*[F.max(_cell_width(F.col(c))).alias(f"_w{i}") for i, c in enumerate(columns)])
    return _width_rows(widest, {sheet: {c: F.col(f"_w{i}") for i, c in enumerate(columns)}}, key)


def column_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display width of every presented sheet column, per export.

    All samples are read once for the time and speed sheet, and the fast ones
    once for the three sprint sheets: their cells are measured per sprint, then
    per export. Row order does not matter, and repeated lines are equally wide.
    """
    lines = time_speed_text(typed_samples(common.tracker(spark, data_dir), copies=True))
    names = {k: SHEETS[k] for k in ("sprint_samples", "sprints", "long_sprints")}
    samples = common.numbered(spark, data_dir)
    cells = dict(zip(names["sprint_samples"][1], sprint_sample_cells()))
    widest = {f"sample_{i}": F.max(_cell_width(cell)) for i, cell in enumerate(cells.values())}
    per_sprint = samples.groupBy("export_id", "sprint").agg(
        F.min(epoch_ms(F.col("ts"))).alias("start"), F.max(epoch_ms(F.col("ts"))).alias("end"), *[w.alias(c) for c, w in widest.items()]
    )
    per_sprint = per_sprint.withColumns(
        {"start_time": ms_to_timestamp(F.col("start")), "end_time": ms_to_timestamp(F.col("end")), "duration_ms": F.col("end") - F.col("start")}
    )
    is_long = F.col("duration_ms") >= F.lit(DEFAULT.min_ms)
    widths = [F.max(c).alias(c) for c in widest]
    for i, cell in enumerate(sprint_cells()):
        widths += [F.max(_cell_width(cell)).alias(f"sprint_{i}"), F.max(F.when(is_long, _cell_width(cell))).alias(f"long_{i}")]
    sheets = {
        sheet: {column: F.col(f"{prefix}_{i}") for i, column in enumerate(columns)}
        for prefix, (sheet, columns) in zip(("sample", "sprint", "long"), names.values())
    }
    sprint_sheets = _width_rows(per_sprint.groupBy("export_id").agg(*widths), sheets)
    return _widths(lines, *SHEETS["time_speed"]).unionByName(sprint_sheets)


def raw_column_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display width of every raw sheet column, per export.

    The raw sheet is the export's rows with all their columns; values are
    measured in Spark's text form of each value.
    """
    tracker = common.tracker(spark, data_dir)
    columns = [c for c in tracker.columns if c != "export_id"]
    text = tracker.select("export_id", *[F.col(c).cast("string").alias(c) for c in columns])
    return _widths(text, RAW_SHEET, columns)


# Reference SQL (DuckDB, tables as views under their names) for the sheets above.
def _ms_text(col: str) -> str:
    return f"printf('%.3f', {col} / 1000.0)"


_BASE = oracle.with_ctes(
    oracle.samples_cte(), oracle.fast_cte(), oracle.numbered_cte(), oracle.sprints_cte()
)
_SHEET_CTES = """,
pts AS (
  SELECT export_id, seq, strftime(ts, '%Y-%m-%d %H:%M:%S.%g') AS "Excel Timestamp",
    CASE WHEN _v IS NULL OR isnan(_v) THEN 'nan' ELSE printf('%.3f', _v * 3.6::DOUBLE) END AS "Speed"
  FROM time_speed JOIN _dedup USING (export_id, seq)
),
pss AS (
  SELECT export_id, row_number() OVER (PARTITION BY export_id ORDER BY sprint, ts, seq) AS row_no,
    strftime(ts, '%Y-%m-%d %H:%M:%S.%g') AS "Excel Timestamp", printf('%.3f', speed_kmh) AS "Speed",
    'Sprint ' || sprint AS "Sprint", {to_next} AS "Cas_trvani_sprintu_s"
  FROM numbered
),
ps AS (
  SELECT export_id, row_number() OVER (PARTITION BY export_id ORDER BY end_time, sprint) AS row_no,
    'Sprint ' || sprint AS "Sprint", strftime(start_time, '%Y-%m-%d %H:%M:%S.%g') AS "Start_time",
    strftime(end_time, '%Y-%m-%d %H:%M:%S.%g') AS "End_time", {total} AS "Total_time"
  FROM sprint_rows
),
pls AS (
  SELECT export_id, row_number() OVER (PARTITION BY export_id ORDER BY end_time, sprint) AS row_no,
    'Sprint ' || sprint AS "Sprint", strftime(start_time, '%Y-%m-%d %H:%M:%S.%g') AS "Start_time",
    strftime(end_time, '%Y-%m-%d %H:%M:%S.%g') AS "End_time", {total} AS "Total_time"
  FROM sprint_rows WHERE duration_ms >= 1000
)
""".format(to_next=_ms_text("to_next_ms"), total=_ms_text("duration_ms"))
_Q = _BASE.rstrip() + _SHEET_CTES

PRESENTED_TIME_SPEED_SQL = _Q + 'SELECT export_id, seq, "Excel Timestamp", "Speed" FROM pts'
PRESENTED_SPRINT_SAMPLES_SQL = _Q + "SELECT * FROM pss"
PRESENTED_SPRINTS_SQL = _Q + "SELECT * FROM ps"
PRESENTED_LONG_SPRINTS_SQL = _Q + "SELECT * FROM pls"


def _widths_sql(rel: str, sheet: str, columns: list[str], exports: str | None = None) -> str:
    parts = []
    for c in columns:
        width = f'max(coalesce(length(x."{c}"), {NULL_WIDTH}))'
        src = f"{rel} x"
        if exports:
            src = f"{exports} e LEFT JOIN {rel} x USING (export_id)"
        parts.append(
            f"SELECT export_id, '{sheet}' AS sheet, '{c}' AS column_name,"
            f" CAST(greatest(coalesce({width}, 0), {len(c)}) + {PADDING} AS INTEGER) AS width"
            f" FROM {src} GROUP BY export_id"
        )
    return "\nUNION ALL\n".join(parts)


COLUMN_WIDTHS_SQL = _Q + "\nUNION ALL\n".join(
    [
        _widths_sql("pts", *SHEETS["time_speed"]),
        _widths_sql("pss", *SHEETS["sprint_samples"]),
        _widths_sql("ps", *SHEETS["sprints"]),
        _widths_sql(
            "pls", *SHEETS["long_sprints"], exports="(SELECT DISTINCT export_id FROM sprint_rows)"
        ),
    ]
)

"""Raw comma-separated exports stored as one row per text line.

A file is every ``(file_name, line_no, line)`` row of one file name; a
repeated ``(file_name, line_no)`` pair is the same line delivered twice.
Line 1 is the header. Columns are matched to their values by trimmed name
per file, never by position, so files with different column orders mix
safely. Each data line is either parsed into a typed sample row or set
aside with a reason:

- ``field_count``: it has more or fewer fields than its header;
- ``bad_value``: a field is neither a missing token nor a decimal number.

Everything is column expressions over arrays; the header reaches its data
lines through a join on the file name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Header names the tracker software writes and the typed columns they fill.
KNOWN_COLUMNS = (
    ("Excel Timestamp", "excel_timestamp"),
    ("Latitude", "latitude"),
    ("Longitude", "longitude"),
    ("Speed", "speed"),
    ("Accel X", "accel_x"),
    ("Accel Y", "accel_y"),
    ("Accel Z", "accel_z"),
    ("Heart Rate", "heart_rate"),
    ("Odometer", "odometer"),
    ("Player Load", "player_load"),
    ("Satellites", "satellites"),
    ("HDOP", "hdop"),
)
# Field texts that mean "no value".
MISSING_TOKENS = ("", "NA", "nan", "NaN")
# A plain decimal number, optionally signed, optionally with an exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
BLANK_PATTERN = r"^\s*$"
TIME_COLUMN = "Excel Timestamp"
SPEED_COLUMN = "Speed"

TYPED_COLUMNS = ["file_name", "line_no", *[c for _, c in KNOWN_COLUMNS], "other"]


def _trim(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no); repeats are copies of one line."""
    return lines.groupBy("file_name", "line_no").agg(F.first("line").alias("line"))


def header_names(line: Column) -> Column:
    """Names of a header line: leading byte-order mark dropped, split at commas, trimmed."""
    text = F.regexp_replace(line, "^﻿", "")
    return F.transform(F.split(text, ",", -1), _trim)


def headers(lines: DataFrame) -> DataFrame:
    """``file_name, columns`` from line 1 of each file.

    Taken with a conditional aggregate rather than a filter, so it reads the
    same de-duplicated lines as the data lines and both share one scan.
    """
    first_line = F.first(F.when(F.col("line_no") == 1, F.col("line")), ignorenulls=True)
    return (
        lines.groupBy("file_name")
        .agg(first_line.alias("_header"))
        .where(F.col("_header").isNotNull())
        .select("file_name", header_names(F.col("_header")).alias("columns"))
    )


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines after the header that are not empty or blank.

    The ``line`` test in the first condition never keeps a row (every line
    has text) but keeps Spark from pushing the line-number filter below the
    de-duplication, which would read the lines a second time.
    """
    after_header = (F.col("line_no") > 1) | F.col("line").isNull()
    return lines.where(after_header & ~F.col("line").rlike(BLANK_PATTERN))


def _is_missing(f: Column) -> Column:
    return f.isin(*MISSING_TOKENS)


def classify(data: DataFrame, heads: DataFrame) -> DataFrame:
    """Data lines with their header: adds ``columns``, ``fields`` and ``reason``.

    ``reason`` is NULL for a readable line. A line of a file without a
    header counts as having the wrong number of fields.
    """
    joined = data.join(heads, "file_name", "left")
    fields = F.transform(F.split(F.col("line"), ",", -1), _trim)
    bad_field = F.exists(F.col("fields"), lambda f: ~(_is_missing(f) | f.rlike(NUMBER_PATTERN)))
    return joined.withColumn("fields", fields).withColumn(
        "reason",
        F.when(
            F.col("columns").isNull() | (F.size("fields") != F.size("columns")),
            F.lit("field_count"),
        ).when(bad_field, F.lit("bad_value")),
    )


def typed_rows(classified: DataFrame) -> DataFrame:
    """Readable lines as typed rows; unknown header names go to ``other``."""
    ok = classified.where(F.col("reason").isNull())
    values = F.transform(
        F.col("fields"), lambda f: F.when(~_is_missing(f), f.try_cast("double"))
    )
    ok = ok.withColumn("_values", values)
    cols = []
    for name, out in KNOWN_COLUMNS:
        pos = F.array_position(F.col("columns"), F.lit(name))
        cols.append(F.when(pos > 0, F.element_at(F.col("_values"), pos.cast("int"))).alias(out))
    known = F.array(*[F.lit(n) for n, _ in KNOWN_COLUMNS])
    pairs = F.zip_with(
        F.col("columns"), F.col("_values"), lambda n, v: F.struct(n.alias("k"), v.alias("v"))
    )
    # Keep each unknown name once, at its first position.
    unknown = F.filter(
        pairs,
        lambda e, i: ~F.array_contains(known, e["k"])
        & (F.array_position(F.col("columns"), e["k"]) == i + 1),
    )
    other = F.map_from_entries(unknown)
    return ok.select("file_name", "line_no", *cols, other.alias("other"))


def quarantined(classified: DataFrame) -> DataFrame:
    """Unreadable lines: ``file_name, line_no, reason, line``."""
    return classified.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "reason", "line"
    )


def parse_export_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw lines into (typed rows, quarantined lines)."""
    distinct = distinct_lines(lines)
    classified = classify(data_lines(distinct), headers(distinct))
    return typed_rows(classified), quarantined(classified)


def profile(lines: DataFrame) -> DataFrame:
    """Per file: header names, data line count, quarantined count, time and speed present."""
    distinct = distinct_lines(lines)
    heads = headers(distinct)
    classified = classify(data_lines(distinct), heads)
    counts = classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("reason").isNotNull()).alias("n_quarantined"),
    )
    files = distinct.select("file_name").distinct()
    out = files.join(heads, "file_name", "left").join(counts, "file_name", "left")
    return out.select(
        "file_name",
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce("n_quarantined", F.lit(0)).cast("long").alias("n_quarantined"),
        "columns",
        F.coalesce(F.array_contains("columns", TIME_COLUMN), F.lit(False)).alias("has_time"),
        F.coalesce(F.array_contains("columns", SPEED_COLUMN), F.lit(False)).alias("has_speed"),
    )

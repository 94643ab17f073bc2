"""The sprint report: five tables per recording, plus status and text copies.

``build_report`` assembles the tables lazily. ``write_report`` gives every
run a folder of its own in each table and writes the table that lists the
run's exports last. That table commits the run: ``read_report`` returns, for
each export, only the rows of the latest run that lists it. A stopped run is
therefore never seen, and running an export again replaces all its earlier
output, also when it no longer has a sprint.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sprintlens.config import DEFAULT, SprintParams
from sprintlens.operators.sessionize import long_only, number_sprints, sprint_table, with_is_long
from sprintlens.plans import presented
from sprintlens.plans import sprints as plan_sprints
from sprintlens.plans.csv_exports import CSV_SPRINT_REPORT_SQL, csv_samples
from sprintlens.session import new_work_dir
from sprintlens.sources import export_lines as el
from sprintlens.sources.tables import read_table
from sprintlens.sources.tracker import typed_samples

MAX_RECORDS_PER_FILE = 5_000_000
TABLES = ("raw", "time_speed", "sprint_samples", "sprints", "long_sprints")
TEXT_TABLES = ("presented_time_speed", "presented_sprint_samples", "presented_sprints", "presented_long_sprints")


def build_report(tracker: DataFrame, params: SprintParams = DEFAULT) -> dict[str, DataFrame]:
    """All report tables of typed exports, keyed by ``export_id``.

    The de-duplicated samples and the numbered fast samples feed several
    tables each; ``write_report`` keeps them on local disk while writing.
    """
    key = ["export_id"]
    samples = typed_samples(tracker, params)
    fast = samples.where(F.col("ts").isNotNull() & (F.col("speed_kmh") >= F.lit(params.min_kmh)))
    numbered = number_sprints(fast, key, params)
    sprints = sprint_table(numbered, key, params)
    status = samples.groupBy("export_id").agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.count_if(F.col("ts").isNotNull() & F.col("speed_kmh").isNotNull()).alias("n_complete"),
        F.count_if(F.col("ts").isNotNull() & (F.col("speed_kmh") >= F.lit(params.min_kmh))).alias(
            "n_fast"
        ),
    ).withColumn("has_sprints", F.col("n_fast") > 0)
    return {
        "raw": tracker,
        "time_speed": samples,
        "sprint_samples": numbered.select("export_id", "seq", "ts", "speed_kmh", "sprint", "to_next_ms"),
        "sprints": sprints,
        "long_sprints": long_only(sprints, params),
        "status": status,
        "presented_time_speed": presented.time_speed_text(samples),
        "presented_sprint_samples": presented.present_sprint_samples(numbered),
        "presented_sprints": presented.present_sprints(sprints),
        "presented_long_sprints": presented.present_sprints(long_only(sprints, params)),
        "_shared": [samples, numbered],
    }


def write_report(tables: dict[str, DataFrame], out_dir: str, commit: str = "status") -> None:
    """Write each table under ``out_dir/NAME/run=...``, table ``commit`` last.

    Typed tables are Parquet; ``presented_*`` tables are CSV with a header
    for spreadsheet users. Run names sort by time.
    """
    run = f"r{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    shared = tables.get("_shared", [])
    for df in shared:
        df.persist(StorageLevel.DISK_ONLY)
    try:
        for name in sorted(tables, key=lambda n: n == commit):
            if name.startswith("_"):
                continue
            writer = tables[name].write.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
            path = os.path.join(out_dir, name, f"run={run}")
            if name.startswith("presented_"):
                writer.option("header", True).csv(path)
            else:
                writer.parquet(path)
    finally:
        for df in shared:
            df.unpersist()


def read_report(
    spark: SparkSession, out_dir: str, name: str, schema: T.StructType, key: str = "export_id", commit: str = "status"
) -> DataFrame:
    """Table ``name`` of a report: each export's rows from its latest finished run."""
    key_type = schema[key].dataType
    commits = spark.read.schema(T.StructType([T.StructField(key, key_type), T.StructField("run", T.StringType())]))
    latest = commits.parquet(os.path.join(out_dir, commit)).groupBy(key).agg(F.max("run").alias("run"))
    with_run = T.StructType([*schema.fields, T.StructField("run", T.StringType())])
    reader = spark.read.schema(with_run)
    path = os.path.join(out_dir, name)
    rows = reader.option("header", True).csv(path) if name.startswith("presented_") else reader.parquet(path)
    return rows.join(latest, [key, "run"], "left_semi").select(*schema.fieldNames())


def run_sprint_report(spark: SparkSession, tracker: DataFrame, out_dir: str, params: SprintParams = DEFAULT) -> DataFrame:
    """Write the full report of typed exports and return the sprints with is_long."""
    tables = build_report(tracker, params)
    write_report(tables, out_dir)
    sprints = read_report(spark, out_dir, "sprints", tables["sprints"].schema)
    return with_is_long(
        sprints.select("export_id", "sprint", "start_time", "end_time", "duration_ms"), params
    )


def sprint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full report of every typed export, written to a fresh folder under the shared folder."""
    out = new_work_dir(spark, "sprint-report")
    return run_sprint_report(spark, read_table(spark, data_dir, "tracker_samples"), out)


def build_csv_report(lines: DataFrame, params: SprintParams = DEFAULT) -> dict[str, DataFrame]:
    """Report tables of raw comma-separated exports, keyed by ``file_name``.

    Files whose header lacks ``Excel Timestamp`` or ``Speed`` are flagged
    in ``files`` and get only the raw and time-speed tables.
    """
    key = ["file_name"]
    typed, bad = el.parse_export_lines(lines)
    prof = el.profile(lines).withColumn("complete", F.col("has_time") & F.col("has_speed"))
    ok_files = prof.where("complete").select("file_name")
    samples = csv_samples(typed, params)
    usable = samples.join(ok_files, "file_name", "left_semi")
    fast = usable.where(F.col("ts").isNotNull() & (F.col("speed_kmh") >= F.lit(params.min_kmh)))
    numbered = number_sprints(fast, key, params)
    sprints = sprint_table(numbered, key, params)
    return {
        "raw": typed,
        "quarantine": bad,
        "files": prof,
        "time_speed": samples,
        "sprint_samples": numbered.select("file_name", "seq", "ts", "speed_kmh", "sprint", "to_next_ms"),
        "sprints": sprints,
        "long_sprints": long_only(sprints, params),
        "presented_time_speed": presented.time_speed_text(samples, "file_name"),
        "presented_sprint_samples": presented.present_sprint_samples(numbered, "file_name"),
        "presented_sprints": presented.present_sprints(sprints, "file_name"),
        "presented_long_sprints": presented.present_sprints(long_only(sprints, params), "file_name"),
        "_shared": [typed, numbered],
    }


def run_csv_report(spark: SparkSession, lines: DataFrame, out_dir: str, params: SprintParams = DEFAULT) -> DataFrame:
    tables = build_csv_report(lines, params)
    write_report(tables, out_dir, commit="files")
    sprints = read_report(spark, out_dir, "sprints", tables["sprints"].schema, "file_name", commit="files")
    return with_is_long(
        sprints.select("file_name", "sprint", "start_time", "end_time", "duration_ms"), params
    )


def csv_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full report of every raw export, written to a fresh folder under the shared folder."""
    out = new_work_dir(spark, "csv-report")
    return run_csv_report(spark, read_table(spark, data_dir, "export_lines"), out)


# Reference SQL (DuckDB, tables as views under their names) for the rows the
# report queries return.

SPRINT_REPORT_SQL = (
    plan_sprints.sprint_ctes_sql() + "SELECT *, duration_ms >= 1000 AS is_long FROM sprint_rows"
)
CSV_REPORT_SQL = CSV_SPRINT_REPORT_SQL

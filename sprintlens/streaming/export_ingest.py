"""Continuous ingest of raw export lines into the typed sample table.

Lines arrive in any order and may be delivered twice. Repeats are dropped by
(file_name, line_no). Headers go to a small stored table, and data lines are
joined with it; those whose header has not arrived yet wait in a table of
their own until it does. So every line is parsed with its own file's header,
by the same expressions as in the batch ingest, and the lines of one file are
spread over many tasks. Each micro-batch writes its own folder of every table
and reads only those of the batches before it. A re-run of a batch after a
restart overwrites its folders; the checkpoint records which batches are done.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlens.sources import export_lines as el
from sprintlens.streaming.sources import LINES_SCHEMA, checkpoint_path, folder_stream

TABLES = {"headers": "file_name string, columns array<string>", "waiting": "file_name string, line_no long, line string"}
#: Batch number of the lines that are given up when a feed is closed.
CLOSING_BATCH = 999_999_999


def _write(df: DataFrame, out_dir: str, table: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(os.path.join(out_dir, table, f"batch={batch_id:09d}"))


def _stored(spark: SparkSession, out_dir: str, table: str, before: int) -> DataFrame:
    """The rows of ``table`` from batches below ``before``."""
    rows = spark.read.schema(f"{TABLES[table]}, batch int").parquet(os.path.join(out_dir, table))
    return rows.where(F.col("batch") < before).drop("batch")


def _ingest(out_dir: str) -> Callable[[DataFrame, int], None]:
    def ingest(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        arrived = batch.where("line_no = 1").select("file_name", el.header_names(F.col("line")).alias("columns"))
        _write(arrived, out_dir, "headers", batch_id)
        heads = _stored(spark, out_dir, "headers", batch_id + 1)
        lines = el.data_lines(batch)
        _write(lines.join(heads, "file_name", "left_anti"), out_dir, "waiting", batch_id)
        released = _stored(spark, out_dir, "waiting", batch_id).join(arrived, "file_name", "left_semi")
        ready = lines.join(heads, "file_name", "left_semi").unionByName(released)
        classified = el.classify(ready, heads).persist()
        try:
            _write(el.typed_rows(classified), out_dir, "typed", batch_id)
            _write(el.quarantined(classified), out_dir, "quarantine", batch_id)
        finally:
            classified.unpersist()
            batch.unpersist()

    return ingest


def run_export_ingest(
    spark: SparkSession, landing_dir: str, out_dir: str, max_files_per_trigger: int | None = 1
) -> tuple[str, str]:
    """Ingest every file landed so far; returns the typed and quarantine folders."""
    lines = folder_stream(spark, landing_dir, LINES_SCHEMA, max_files_per_trigger)
    q = (
        lines.dropDuplicates(["file_name", "line_no"])
        .writeStream.outputMode("append")
        .foreachBatch(_ingest(out_dir))
        .option("checkpointLocation", checkpoint_path(out_dir, "ingest"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return os.path.join(out_dir, "typed"), os.path.join(out_dir, "quarantine")


def close_export_ingest(spark: SparkSession, out_dir: str) -> None:
    """Quarantine the lines whose header never came, once no more lines will arrive.

    Closing a feed again changes nothing.
    """
    heads = _stored(spark, out_dir, "headers", CLOSING_BATCH)
    lines = _stored(spark, out_dir, "waiting", CLOSING_BATCH).join(heads, "file_name", "left_anti")
    _write(el.quarantined(el.classify(lines, heads)), out_dir, "quarantine", CLOSING_BATCH)


def read_typed(spark: SparkSession, typed_dir: str) -> DataFrame:
    """The typed table written so far, without the batch folder column."""
    return spark.read.parquet(typed_dir).select(*el.TYPED_COLUMNS)


def read_quarantine(spark: SparkSession, bad_dir: str) -> DataFrame:
    return spark.read.parquet(bad_dir).select("file_name", "line_no", "reason", "line")

"""Building blocks shared by the query plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlens.config import DEFAULT, SprintParams
from sprintlens.operators.sessionize import number_sprints, sprint_table
from sprintlens.sources.tables import read_table
from sprintlens.sources.tracker import typed_samples

KEY = ["export_id"]
#: Samples that one task puts in order; a larger table gets more tasks, not larger ones.
TASK_SAMPLES = 200_000


def tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tracker_samples")


def sample_tasks(spark: SparkSession, data_dir: str) -> int:
    """How many tasks share the work when every sample has to be put in order.

    Spark merges small shuffled parts up to a size in compressed bytes. Samples
    compress so well that a task would then sort millions of them, so such
    shuffles are given this number. Counting reads only the files' footers.
    """
    rows = tracker(spark, data_dir).count()
    return max(spark.sparkContext.defaultParallelism, -(-rows // TASK_SAMPLES))


def samples(spark: SparkSession, data_dir: str, params: SprintParams = DEFAULT) -> DataFrame:
    """Every distinct sample: export_id, seq, ts, speed_kmh."""
    return typed_samples(tracker(spark, data_dir), params)


def fast(spark: SparkSession, data_dir: str, params: SprintParams = DEFAULT) -> DataFrame:
    """Distinct samples with a time and a rounded speed of at least min_kmh."""
    return typed_samples(tracker(spark, data_dir), params, fast_only=True)


def numbered(
    spark: SparkSession, data_dir: str, params: SprintParams = DEFAULT, with_speed: bool = True
) -> DataFrame:
    """Fast samples with gap_ms, sprint and to_next_ms.

    Pass ``with_speed=False`` when speed_kmh is not used afterwards: the
    numbering shares one shuffle between its two branches only when every
    column it is given is used downstream.
    """
    cols = [*KEY, "seq", "ts"] + (["speed_kmh"] if with_speed else [])
    return number_sprints(fast(spark, data_dir, params).select(*cols), KEY, params)


def sprints(spark: SparkSession, data_dir: str, params: SprintParams = DEFAULT) -> DataFrame:
    """export_id, sprint, start_time, end_time, duration_ms."""
    return sprint_table(numbered(spark, data_dir, params, with_speed=False), KEY, params)


def export_totals(sprint_rows: DataFrame, params: SprintParams = DEFAULT) -> DataFrame:
    """Per export: n_sprints, n_long, sprint_ms_total, longest_ms."""
    return sprint_rows.groupBy("export_id").agg(
        F.count(F.lit(1)).alias("n_sprints"),
        F.count_if(F.col("duration_ms") >= F.lit(params.min_ms)).alias("n_long"),
        F.sum("duration_ms").alias("sprint_ms_total"),
        F.max("duration_ms").alias("longest_ms"),
    )


def zero_fill(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.fillna(0, subset=cols)

"""Sprint tables of the typed exports: one row per sprint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlens.config import DEFAULT, SprintParams
from sprintlens.functions import epoch_ms
from sprintlens.operators.sessionize import long_only, number_sprints, sprint_table
from sprintlens.plans import common, oracle
from sprintlens.sources.tracker import typed_samples

SWEEP_KMH = (19.8, 21.6, 25.2, 28.8)


def sprints(spark: SparkSession, data_dir: str, params: SprintParams = DEFAULT) -> DataFrame:
    """Each export's sprints: runs of fast samples split by gaps over 5 s."""
    return common.sprints(spark, data_dir, params)


def long_sprints(spark: SparkSession, data_dir: str, params: SprintParams = DEFAULT) -> DataFrame:
    """Sprints lasting at least a second, with their original numbers."""
    return long_only(common.sprints(spark, data_dir, params), params)


def sprints_file_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sprints with samples taken in file order, as the spreadsheet tool does."""
    return sprints(spark, data_dir, DEFAULT.with_(order="input"))


def sprints_nearest_ms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sprints with serial dates rounded to the nearest millisecond instead of truncated."""
    return sprints(spark, data_dir, DEFAULT.with_(time_rounding="nearest"))


def sprint_peak_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sprint's number of fast samples, top speed and mean speed."""
    rows = sprint_table(common.numbered(spark, data_dir), common.KEY, with_speed=True)
    return rows.select("export_id", "sprint", "n_samples", "peak_kmh", "mean_kmh")


def sprint_recovery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time from the end of each sprint to the start of the next one in its export."""
    fast = common.numbered(spark, data_dir, with_speed=False)
    # The gap before a sprint's first sample is the recovery after the sprint before it.
    return fast.where(F.col("gap_ms") > F.lit(DEFAULT.max_gap_ms)).select(
        "export_id", (F.col("sprint") - 1).alias("sprint"), F.col("gap_ms").alias("recovery_ms")
    )


def sprint_threshold_sweep(
    spark: SparkSession, data_dir: str, thresholds: tuple[float, ...] = SWEEP_KMH
) -> DataFrame:
    """Fast samples, sprints and long sprints per export at several speed thresholds.

    Samples are read once at the lowest threshold; each fast sample is
    repeated once per threshold it reaches, and sprints are numbered per
    (export, threshold) in one pass.
    """
    params = DEFAULT.with_(min_kmh=min(thresholds))
    raw = common.tracker(spark, data_dir)
    fast = typed_samples(raw, params, fast_only=True)
    levels = F.array(*[F.lit(float(t)) for t in thresholds])
    per_level = fast.select(
        "export_id",
        "seq",
        "ts",
        F.explode(F.filter(levels, lambda t: F.col("speed_kmh") >= t)).alias("min_kmh"),
    )
    keys = ["export_id", "min_kmh"]
    numbered = number_sprints(per_level, keys, params)
    ms = epoch_ms(F.col("ts"))
    per_sprint = numbered.groupBy(*keys, "sprint").agg(F.count(F.lit(1)).alias("n"), (F.max(ms) - F.min(ms)).alias("duration_ms"))
    counts = per_sprint.groupBy(*keys).agg(
        F.sum("n").alias("n_fast"),
        F.count(F.lit(1)).alias("n_sprints"),
        F.count_if(F.col("duration_ms") >= F.lit(params.min_ms)).alias("n_long"),
    )
    grid = (
        raw.select("export_id")
        .distinct()
        .withColumn("min_kmh", F.explode(levels))
    )
    out = grid.join(counts, keys, "left")
    return common.zero_fill(out, ["n_fast", "n_sprints", "n_long"]).select(
        "export_id", "min_kmh", "n_fast", "n_sprints", "n_long"
    )


# Reference SQL (DuckDB, tables as views under their names) for the queries above.
def sprint_ctes_sql(order: str = "ms, seq", rounding: str = "truncate") -> str:
    """CTEs ending in ``numbered`` and ``sprint_rows`` for the typed exports."""
    return oracle.with_ctes(
        oracle.samples_cte(rounding),
        oracle.fast_cte(),
        oracle.numbered_cte(order=order),
        oracle.sprints_cte(),
    )


SPRINTS_SQL = sprint_ctes_sql() + "SELECT * FROM sprint_rows"

LONG_SPRINTS_SQL = sprint_ctes_sql() + "SELECT * FROM sprint_rows WHERE duration_ms >= 1000"

SPRINTS_FILE_ORDER_SQL = sprint_ctes_sql(order="seq") + "SELECT * FROM sprint_rows"

SPRINTS_NEAREST_MS_SQL = sprint_ctes_sql(rounding="nearest") + "SELECT * FROM sprint_rows"

SPRINT_PEAK_SPEED_SQL = (
    sprint_ctes_sql()
    + """SELECT export_id, sprint, CAST(count(*) AS BIGINT) AS n_samples,
  max(speed_kmh) AS peak_kmh, avg(speed_kmh) AS mean_kmh
FROM numbered GROUP BY export_id, sprint"""
)

SPRINT_RECOVERY_GAPS_SQL = (
    sprint_ctes_sql()
    + """SELECT a.export_id, a.sprint,
  CAST(epoch_us(b.start_time) // 1000 - epoch_us(a.end_time) // 1000 AS BIGINT) AS recovery_ms
FROM sprint_rows a JOIN sprint_rows b
  ON a.export_id = b.export_id AND b.sprint = a.sprint + 1"""
)


def _sweep_sql(thresholds: tuple[float, ...] = SWEEP_KMH) -> str:
    parts = []
    for t in thresholds:
        ctes = oracle.with_ctes(
            oracle.samples_cte(), oracle.fast_cte(t), oracle.numbered_cte(), oracle.sprints_cte()
        )
        parts.append(
            f"""SELECT * FROM (
{ctes}SELECT e.export_id, {t}::DOUBLE AS min_kmh,
  CAST(coalesce(f.n_fast, 0) AS BIGINT) AS n_fast,
  CAST(coalesce(s.n_sprints, 0) AS BIGINT) AS n_sprints,
  CAST(coalesce(s.n_long, 0) AS BIGINT) AS n_long
FROM (SELECT DISTINCT export_id FROM tracker_samples) e
LEFT JOIN (SELECT export_id, count(*) AS n_fast FROM fast GROUP BY export_id) f USING (export_id)
LEFT JOIN (SELECT export_id, count(*) AS n_sprints,
             count(*) FILTER (WHERE duration_ms >= 1000) AS n_long
           FROM sprint_rows GROUP BY export_id) s USING (export_id))"""
        )
    return "\nUNION ALL\n".join(parts)


SPRINT_THRESHOLD_SWEEP_SQL = _sweep_sql()

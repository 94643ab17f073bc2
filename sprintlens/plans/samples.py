"""Per-sample tables of the typed exports and their data-quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlens.config import DEFAULT, SprintParams
from sprintlens.functions import elapsed_ms, epoch_ms, serial_to_timestamp
from sprintlens.operators.ordered import with_previous
from sprintlens.plans import common, oracle
from sprintlens.sources.tracker import typed_samples


def time_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct sample with its millisecond time and 3-decimal km/h speed."""
    return common.samples(spark, data_dir)


def complete_samples(spark: SparkSession, data_dir: str, copies: bool = False) -> DataFrame:
    """Samples with both a time and a speed: the input of sprint detection.

    With ``copies``, repeated lines stay.
    """
    raw = common.tracker(spark, data_dir).where(
        F.col("excel_timestamp").isNotNull() & F.col("speed").isNotNull()
    )
    return typed_samples(raw, copies=copies).where(F.col("ts").isNotNull() & F.col("speed_kmh").isNotNull())


def fast_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete samples whose rounded speed is at least 25.2 km/h."""
    return common.fast(spark, data_dir)


def sample_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fast sample with the time since the previous fast sample of its export."""
    return common.numbered(spark, data_dir, with_speed=False).select("export_id", "seq", "ts", "gap_ms")


def sprint_samples(
    spark: SparkSession, data_dir: str, params: SprintParams = DEFAULT
) -> DataFrame:
    """Each fast sample with its sprint number and time to the next sample of its sprint."""
    return common.numbered(spark, data_dir, params).select(
        "export_id", "seq", "ts", "speed_kmh", "sprint", "to_next_ms"
    )


def sprint_samples_file_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sample sprint table in file order; backward clock jumps give negative times."""
    return sprint_samples(spark, data_dir, DEFAULT.with_(order="input"))


def recording_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export: distinct samples, complete ones, fast ones, and whether any is fast."""
    s = common.samples(spark, data_dir)
    complete = F.col("ts").isNotNull() & F.col("speed_kmh").isNotNull()
    fast = complete & (F.col("speed_kmh") >= F.lit(DEFAULT.min_kmh))
    return (
        s.groupBy("export_id")
        .agg(
            F.count(F.lit(1)).alias("n_samples"),
            F.count_if(complete).alias("n_complete"),
            F.count_if(fast).alias("n_fast"),
        )
        .withColumn("has_sprints", F.col("n_fast") > 0)
    )


def duplicate_sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export: stored rows, distinct samples, repeated rows, samples sharing a time."""
    raw = common.tracker(spark, data_dir)
    lines = raw.select("export_id", "seq", serial_to_timestamp(F.col("excel_timestamp")).alias("ts"))
    samples = lines.groupBy("export_id", "seq").agg(F.first("ts").alias("ts"), F.count(F.lit(1)).alias("copies"))
    times = samples.groupBy("export_id", "ts").agg(F.count(F.lit(1)).alias("n"), F.sum("copies").alias("rows"))
    shared = F.when(F.col("ts").isNotNull() & (F.col("n") > 1), F.col("n")).otherwise(0)
    return times.groupBy("export_id").agg(
        F.sum("rows").alias("n_rows"),
        F.sum("n").alias("n_samples"),
        (F.sum("rows") - F.sum("n")).alias("n_repeated_rows"),
        F.sum(shared).alias("n_shared_time"),
    )


def _timed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored lines with a time and its epoch milliseconds, repeated lines included."""
    raw = common.tracker(spark, data_dir).where(F.col("excel_timestamp").isNotNull())
    lines = raw.select("export_id", "seq", serial_to_timestamp(F.col("excel_timestamp")).alias("ts"))
    return lines.where(F.col("ts").isNotNull()).withColumn("_ms", epoch_ms(F.col("ts")))


def out_of_order_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exports whose times run backward in file order, with the count and largest drop."""
    s = _timed(spark, data_dir).drop("ts")
    prev = with_previous(
        s,
        ["export_id"],
        ["seq"],
        F.floor(F.col("seq") / F.lit(DEFAULT.bucket_rows)),
        "_ms",
        "_prev",
        copies=True,
        tasks=common.sample_tasks(spark, data_dir),
    )
    back = prev.where(F.col("_ms") < F.col("_prev"))
    return back.groupBy("export_id").agg(
        F.count(F.lit(1)).alias("n_backward"),
        F.min("seq").alias("first_seq"),
        F.max(F.col("_prev") - F.col("_ms")).alias("max_back_ms"),
    )


def signal_gaps(spark: SparkSession, data_dir: str, min_gap_ms: int = 1000) -> DataFrame:
    """Stretches of more than ``min_gap_ms`` without a sample, in time order."""
    s = _timed(spark, data_dir)
    prev = with_previous(
        s,
        ["export_id"],
        ["_ms", "seq"],
        F.floor(F.col("_ms") / F.lit(DEFAULT.bucket_ms)),
        "ts",
        "gap_start",
        copies=True,
        tasks=common.sample_tasks(spark, data_dir),
    )
    return (
        prev.withColumn("gap_ms", elapsed_ms(F.col("gap_start"), F.col("ts")))
        .where(F.col("gap_ms") > F.lit(min_gap_ms))
        .select("export_id", "seq", "gap_start", "ts", "gap_ms")
    )


# Reference SQL (DuckDB, tables as views under their names) restating each
# query above, used by the tests to check the Spark plans.
_S = oracle.with_ctes(oracle.samples_cte())
_F = oracle.with_ctes(oracle.samples_cte(), oracle.fast_cte(), oracle.numbered_cte())

TIME_SPEED_SQL = _S + "SELECT export_id, seq, ts, speed_kmh FROM time_speed"

COMPLETE_SAMPLES_SQL = (
    _S
    + "SELECT export_id, seq, ts, speed_kmh FROM time_speed"
    " WHERE ts IS NOT NULL AND speed_kmh IS NOT NULL"
)

FAST_SAMPLES_SQL = (
    oracle.with_ctes(oracle.samples_cte(), oracle.fast_cte())
    + "SELECT export_id, seq, ts, speed_kmh FROM fast"
)

SAMPLE_GAPS_SQL = _F + "SELECT export_id, seq, ts, CAST(gap_ms AS BIGINT) AS gap_ms FROM numbered"

SPRINT_SAMPLES_SQL = (
    _F + "SELECT export_id, seq, ts, speed_kmh, sprint, to_next_ms FROM numbered"
)

SPRINT_SAMPLES_FILE_ORDER_SQL = (
    oracle.with_ctes(oracle.samples_cte(), oracle.fast_cte(), oracle.numbered_cte(order="seq"))
    + "SELECT export_id, seq, ts, speed_kmh, sprint, to_next_ms FROM numbered"
)

RECORDING_STATUS_SQL = (
    _S
    + """SELECT export_id,
  CAST(count(*) AS BIGINT) AS n_samples,
  CAST(count(*) FILTER (WHERE ts IS NOT NULL AND speed_kmh IS NOT NULL) AS BIGINT) AS n_complete,
  CAST(count(*) FILTER (WHERE ts IS NOT NULL AND speed_kmh >= 25.2::DOUBLE) AS BIGINT) AS n_fast,
  count(*) FILTER (WHERE ts IS NOT NULL AND speed_kmh >= 25.2::DOUBLE) > 0 AS has_sprints
FROM time_speed GROUP BY export_id"""
)

DUPLICATE_SAMPLE_ROWS_SQL = (
    _S
    + """, stored AS (
  SELECT export_id, count(*) AS n_rows FROM tracker_samples GROUP BY export_id
), distinct_samples AS (
  SELECT export_id, count(*) AS n_samples FROM time_speed GROUP BY export_id
), shared AS (
  SELECT export_id, sum(n) AS n_shared_time FROM (
    SELECT export_id, ts, count(*) AS n FROM time_speed WHERE ts IS NOT NULL
    GROUP BY export_id, ts HAVING count(*) > 1) GROUP BY export_id
)
SELECT s.export_id, CAST(s.n_rows AS BIGINT) AS n_rows,
  CAST(d.n_samples AS BIGINT) AS n_samples,
  CAST(s.n_rows - d.n_samples AS BIGINT) AS n_repeated_rows,
  CAST(coalesce(h.n_shared_time, 0) AS BIGINT) AS n_shared_time
FROM stored s JOIN distinct_samples d USING (export_id)
LEFT JOIN shared h USING (export_id)"""
)

OUT_OF_ORDER_EXPORTS_SQL = (
    _S
    + """, t AS (
  SELECT export_id, seq, epoch_us(ts) // 1000 AS ms,
    lag(epoch_us(ts) // 1000) OVER (PARTITION BY export_id ORDER BY seq) AS prev_ms
  FROM time_speed WHERE ts IS NOT NULL
)
SELECT export_id, CAST(count(*) AS BIGINT) AS n_backward, min(seq) AS first_seq,
  CAST(max(prev_ms - ms) AS BIGINT) AS max_back_ms
FROM t WHERE ms < prev_ms GROUP BY export_id"""
)

SIGNAL_GAPS_SQL = (
    _S
    + """, t AS (
  SELECT export_id, seq, ts,
    lag(ts) OVER (PARTITION BY export_id ORDER BY ts, seq) AS gap_start
  FROM time_speed WHERE ts IS NOT NULL
)
SELECT export_id, seq, gap_start, ts,
  CAST(epoch_us(ts) // 1000 - epoch_us(gap_start) // 1000 AS BIGINT) AS gap_ms
FROM t WHERE epoch_us(ts) // 1000 - epoch_us(gap_start) // 1000 > 1000"""
)

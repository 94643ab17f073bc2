"""Cleaned speeds, hard accelerations, and samples on an even time grid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sprintlens.config import DEFAULT
from sprintlens.functions import epoch_ms, ms_to_timestamp, speed_kmh
from sprintlens.functions.time import serial_to_epoch_ms
from sprintlens.operators.ordered import in_slices, with_row_number
from sprintlens.plans import common, oracle
from sprintlens.plans.samples import complete_samples
from sprintlens.plans.sprint_detail import known

#: A speed further above the median of its neighbourhood is a spike.
SPIKE_KMH = 10.8
#: Samples before and after that form the neighbourhood.
NEAR_ROWS = 2
#: Speed change that counts as hard, in km/h per second: 3 m/s2.
HARD_KMH_S = 10.8
#: An acceleration compares two samples so many milliseconds apart.
LEAST_SPAN_MS, MOST_SPAN_MS = 500, 1000
GRID_MS = 100
#: Longer signal losses stay open.
BRIDGED_MS = 1000


def thousandths(kmh: Column) -> Column:
    """A 3-decimal speed as a whole number of thousandths, so differences are exact."""
    return F.round(kmh * 1000).cast("long")


def cleaned_samples(samples: DataFrame, tasks: int) -> DataFrame:
    """Add ``row_no`` (by time, then seq)``, is_spike`` and ``clean_kmh`` to complete samples.

    A speed is compared with the median of five samples around it (the lower
    middle one near an export's ends). Numbered rows are cut into slices that
    share two rows at each border, so results do not depend on the slices.
    They are dealt to so many ``tasks``.
    """
    rows = samples.withColumn("ms", epoch_ms(F.col("ts")))
    slices = F.floor(F.col("ms") / F.lit(DEFAULT.bucket_ms))
    rows = with_row_number(rows, ["export_id"], ["ms", "seq"], slices, copies=True, tasks=tasks)
    rows = in_slices(rows, "row_no", DEFAULT.bucket_rows, NEAR_ROWS, NEAR_ROWS).repartition(tasks, "export_id", "slice")
    near = Window.partitionBy("export_id", "slice").orderBy("row_no").rowsBetween(-NEAR_ROWS, NEAR_ROWS)
    rows = rows.withColumn("near", F.sort_array(F.collect_list("speed_kmh").over(near))).where("not guest")
    rows = rows.withColumn("median", F.element_at("near", F.expr("(size(near) + 1) div 2").cast("int")))
    spike = thousandths(F.col("speed_kmh")) - thousandths(F.col("median")) > round(SPIKE_KMH * 1000)
    clean = F.when(spike, F.col("median")).otherwise(F.col("speed_kmh"))
    return rows.select("export_id", "seq", "ts", "ms", "row_no", "speed_kmh", spike.alias("is_spike"), clean.alias("clean_kmh"))


def speed_spike_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete sample, with one-sample speed spikes replaced by the median around them."""
    found = cleaned_samples(complete_samples(spark, data_dir, copies=True), common.sample_tasks(spark, data_dir))
    return found.select("export_id", "seq", "ts", "speed_kmh", "is_spike", "clean_kmh")


def acceleration_efforts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken stretches of hard speeding up or braking, over cleaned speeds.

    Each sample is compared with the last one at least half a second and at
    most a second before it. Stretches are told apart by the difference of two
    row numbers: among all samples, and among those of the same kind.
    """
    tasks = common.sample_tasks(spark, data_dir)
    rows = cleaned_samples(complete_samples(spark, data_dir, copies=True), tasks)
    speed = thousandths(F.col("clean_kmh")).alias("speed")
    rows = in_slices(rows.select("export_id", "ms", "seq", "row_no", speed), "ms", DEFAULT.bucket_ms, MOST_SPAN_MS)
    rows = rows.repartition(tasks, "export_id", "slice")
    earlier = Window.partitionBy("export_id", "slice").orderBy("ms").rangeBetween(-MOST_SPAN_MS, -LEAST_SPAN_MS)
    rows = rows.withColumn("past", F.max(F.struct("ms", "seq", "speed")).over(earlier)).where("not guest and past is not null")
    change, span = F.col("speed") - F.col("past.speed"), F.col("ms") - F.col("past.ms")
    # Thousandths of km/h per millisecond are km/h per second; both sides are whole numbers.
    hard = F.abs(change) * 10 >= span * round(HARD_KMH_S * 10)
    kind = F.when(change > 0, "accelerate").otherwise("brake")
    strength = F.abs(change) * 10 / (span * 36)
    rows = rows.where(hard).select("export_id", "ms", "row_no", kind.alias("kind"), strength.alias("strength"))
    slices = F.floor(F.col("row_no") / F.lit(DEFAULT.bucket_rows))
    rows = with_row_number(rows, ["export_id", "kind"], ["row_no"], slices, "kind_no", tasks=tasks)
    efforts = rows.groupBy("export_id", "kind", F.col("row_no") - F.col("kind_no")).agg(
        F.min("row_no").alias("first"), F.min("ms").alias("start"), F.max("ms").alias("end"), F.max("strength").alias("peak_ms2")
    )
    in_order = Window.partitionBy("export_id").orderBy("first")  # one row per effort, not per sample
    return efforts.select(
        "export_id",
        F.row_number().over(in_order).cast("long").alias("effort"),
        "kind",
        ms_to_timestamp(F.col("start")).alias("start_time"),
        ms_to_timestamp(F.col("end")).alias("end_time"),
        "peak_ms2",
    )


def regular_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed and position of every export at whole tenths of a second.

    Values are read off the line between the nearest samples that have them,
    at most :data:`BRIDGED_MS` apart. The grid has no holes inside a stretch of
    samples, and none of it lies in a longer gap. Slices of an export share
    the samples within that reach, so one shuffle serves all steps.
    """
    values = ["speed_kmh", "latitude", "longitude"]
    raw = common.tracker(spark, data_dir)
    rows = raw.select(
        "export_id", "seq", serial_to_epoch_ms(F.col("excel_timestamp")).alias("ms"),
        speed_kmh(F.col("speed")).alias("speed_kmh"), "latitude", "longitude",
    ).where("ms is not null")
    rows = in_slices(rows, "ms", DEFAULT.bucket_ms, BRIDGED_MS, BRIDGED_MS)
    rows = rows.repartition(common.sample_tasks(spark, data_dir), "export_id", "slice")
    times = rows.groupBy("export_id", "slice", "guest", "ms").agg(
        *[F.min_by(c, F.when(known(c), F.col("seq"))).alias(c) for c in values]
    )
    order = Window.partitionBy("export_id", "slice").orderBy("ms")
    past, coming = order.rangeBetween(-BRIDGED_MS, 0), order.rangeBetween(1, BRIDGED_MS)
    point = {c: F.when(F.col(c).isNotNull(), F.struct("ms", F.col(c).alias("value"))) for c in values}
    times = times.select(
        "export_id", "guest", "ms", F.min("ms").over(coming).alias("next"),
        *[F.max(p).over(past).alias(f"{c}_before") for c, p in point.items()],
        *[F.min(p).over(coming).alias(f"{c}_after") for c, p in point.items()],
    ).where("not guest")
    first = F.ceil(F.col("ms") / GRID_MS) * GRID_MS
    last = F.floor(F.coalesce(F.col("next") - 1, F.col("ms")) / GRID_MS) * GRID_MS
    grid = times.where(first <= last).withColumn("at", F.explode(F.sequence(first, last, F.lit(GRID_MS).cast("long"))))

    def read_off(name: str) -> Column:
        before, after = F.col(f"{name}_before"), F.col(f"{name}_after")
        span = after["ms"] - before["ms"]
        line = before["value"] + (after["value"] - before["value"]) * (F.col("at") - before["ms"]) / span
        return F.when(before["ms"] == F.col("at"), before["value"]).when(span <= BRIDGED_MS, line)

    return grid.select("export_id", ms_to_timestamp(F.col("at")).alias("ts"), *[read_off(c).alias(c) for c in values])


# Reference SQL (DuckDB, tables as views under their names) restating the queries.
_CLEAN = oracle.with_ctes(oracle.samples_cte()) + """, near AS (
  SELECT export_id, seq, ts, epoch_us(ts) // 1000 AS ms, speed_kmh,
    list_sort(list(speed_kmh) OVER (PARTITION BY export_id ORDER BY ts, seq ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)) AS v
  FROM time_speed WHERE ts IS NOT NULL AND speed_kmh IS NOT NULL
), clean AS (
  SELECT *, round(speed_kmh * 1000) - round(v[(len(v) + 1) // 2] * 1000) > 10800 AS is_spike,
    CASE WHEN is_spike THEN v[(len(v) + 1) // 2] ELSE speed_kmh END AS clean_kmh
  FROM near
)
"""

SPEED_SPIKE_FILTER_SQL = _CLEAN + "SELECT export_id, seq, ts, speed_kmh, is_spike, clean_kmh FROM clean"

ACCELERATION_EFFORTS_SQL = (
    _CLEAN
    + """, past AS (
  SELECT *, max({'ms': ms, 'seq': seq, 'v': clean_kmh}) OVER (PARTITION BY export_id ORDER BY ms
    RANGE BETWEEN 1000 PRECEDING AND 500 PRECEDING) AS p
  FROM clean
), change AS (
  SELECT *, CAST(round(clean_kmh * 1000) - round(p.v * 1000) AS BIGINT) AS d, ms - p.ms AS span FROM past
), signs AS (
  SELECT *, CASE WHEN d * 10 >= 108 * span THEN 'accelerate' WHEN -d * 10 >= 108 * span THEN 'brake' ELSE 'none' END AS kind
  FROM change
), starts AS (
  SELECT *, kind IS DISTINCT FROM lag(kind) OVER (PARTITION BY export_id ORDER BY ms, seq) AS begins FROM signs
), runs AS (
  SELECT *, count_if(begins) OVER (PARTITION BY export_id ORDER BY ms, seq ROWS UNBOUNDED PRECEDING) AS run FROM starts
)
SELECT export_id, row_number() OVER (PARTITION BY export_id ORDER BY run) AS effort, any_value(kind) AS kind,
  min(ts) AS start_time, max(ts) AS end_time, max(abs(d) * 10 / (span * 36)) AS peak_ms2
FROM runs WHERE kind <> 'none' GROUP BY export_id, run"""
)

REGULAR_SAMPLES_SQL = (
    oracle.with_ctes(oracle.samples_cte())
    + """, rows_ AS (
  SELECT t.export_id, t.seq, epoch_us(t.ts) // 1000 AS ms, t.speed_kmh, r.latitude, r.longitude
  FROM time_speed t JOIN (
    SELECT export_id, seq, any_value(latitude) AS latitude, any_value(longitude) AS longitude
    FROM tracker_samples GROUP BY ALL) r USING (export_id, seq)
  WHERE t.ts IS NOT NULL
), breaks AS (
  SELECT *, coalesce(ms - lag(ms) OVER (PARTITION BY export_id ORDER BY ms) > 1000, true) AS begins FROM rows_
), parts AS (
  SELECT *, count_if(begins) OVER (PARTITION BY export_id ORDER BY ms, seq ROWS UNBOUNDED PRECEDING) AS part FROM breaks
), spans AS (
  SELECT export_id, part, min(ms) AS a, max(ms) AS b FROM parts GROUP BY ALL
), grid AS (
  SELECT export_id, unnest(range((a + 99) // 100 * 100, b + 1, 100)) AS tick FROM spans
), long_ AS (
  SELECT export_id, ms, name, arg_min(v, seq) AS v FROM (
    SELECT export_id, seq, ms, unnest(['speed_kmh', 'latitude', 'longitude']) AS name,
      unnest([speed_kmh, latitude, longitude]) AS v FROM rows_)
  WHERE v IS NOT NULL AND NOT isnan(v) GROUP BY ALL
), asked AS (
  SELECT export_id, tick, unnest(['speed_kmh', 'latitude', 'longitude']) AS name FROM grid
), lines AS (
  SELECT q.export_id, q.tick, q.name, CASE WHEN b.ms = q.tick THEN b.v WHEN a.ms - b.ms <= 1000
    THEN b.v + (a.v - b.v) * (q.tick - b.ms) / (a.ms - b.ms) END AS v
  FROM asked q
  ASOF LEFT JOIN long_ b ON q.export_id = b.export_id AND q.name = b.name AND q.tick >= b.ms
  ASOF LEFT JOIN long_ a ON q.export_id = a.export_id AND q.name = a.name AND q.tick <= a.ms
)
SELECT export_id, TIMESTAMP '1970-01-01' + to_milliseconds(tick) AS ts, any_value(v) FILTER (name = 'speed_kmh') AS speed_kmh,
  any_value(v) FILTER (name = 'latitude') AS latitude, any_value(v) FILTER (name = 'longitude') AS longitude
FROM lines GROUP BY export_id, tick"""
)

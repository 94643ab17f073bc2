"""Where players were on the pitch, in metres along its own axes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sprintlens.config import DEFAULT
from sprintlens.functions.time import serial_to_epoch_ms
from sprintlens.operators.ordered import in_slices
from sprintlens.plans import common, oracle
from sprintlens.plans.sprint_detail import known

#: Metres of a degree of latitude.
DEGREE_M = 111_320.0
CELL_M = 5.0
#: A position says nothing about a longer time without one.
HELD_MS = 1000


def positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """``export_id, seq, ms, latitude, longitude`` of every sample with a time and a position.

    Rows come in slices of time, each with the guests just past its end (see
    :func:`in_slices`). A repeated line counts once.
    """
    ms = serial_to_epoch_ms(F.col("excel_timestamp")).alias("ms")
    rows = common.tracker(spark, data_dir).select("export_id", "seq", ms, "latitude", "longitude")
    rows = rows.where(F.col("ms").isNotNull() & known("latitude") & known("longitude"))
    rows = in_slices(rows, "ms", DEFAULT.bucket_ms, after=HELD_MS)
    rows = rows.repartition(common.sample_tasks(spark, data_dir), "export_id", "slice")
    return rows.dropDuplicates(["export_id", "slice", "seq"])


def mean_degrees(column: str) -> Column:
    """The mean, summed in exact decimals: the same in whatever order rows are added."""
    return F.avg(F.col(column).try_cast("decimal(30,14)")).cast("double")


def pitch_axes(rows: DataFrame) -> DataFrame:
    """Per export: its mean position, metres of a degree of longitude, and the long axis.

    The axis is the direction of the positions' largest variance, as the
    cosine and sine of its angle from east towards north, pointing north-east
    rather than south-west.
    """
    means = rows.where("not guest").groupBy("export_id").agg(
        mean_degrees("latitude").alias("mean_latitude"),
        mean_degrees("longitude").alias("mean_longitude"),
        F.var_pop("latitude").alias("var_n"),
        F.var_pop("longitude").alias("var_e"),
        F.covar_pop("latitude", "longitude").alias("both"),
    )
    means = means.withColumn("longitude_m", F.cos(F.radians("mean_latitude")) * DEGREE_M)
    east, north = F.col("longitude_m") * F.col("longitude_m") * F.col("var_e"), F.col("var_n") * DEGREE_M**2
    angle = F.atan2(F.col("both") * F.col("longitude_m") * DEGREE_M * 2, east - north) / 2
    means = means.withColumn("angle", angle)
    ahead = F.when(F.cos("angle") + F.sin("angle") < 0, -1.0).otherwise(1.0)
    return means.select(
        "export_id", "mean_latitude", "mean_longitude", "longitude_m",
        (F.cos("angle") * ahead).alias("axis_e"), (F.sin("angle") * ahead).alias("axis_n"),
    )


def in_metres(rows: DataFrame, axes: DataFrame) -> DataFrame:
    """Add ``north`` and ``east``, metres from the export's mean position, and the axes' columns."""
    rows = rows.join(F.broadcast(axes), "export_id")  # one row per export, so samples stay where they are
    return rows.withColumns(
        {
            "north": (F.col("latitude") - F.col("mean_latitude")) * DEGREE_M,
            "east": (F.col("longitude") - F.col("mean_longitude")) * F.col("longitude_m"),
        }
    )


def pitch_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time that each export's player spent in every 5 m cell of the pitch."""
    placed = positions(spark, data_dir)
    order = Window.partitionBy("export_id", "slice").orderBy("ms", "seq")
    held = F.lead("ms").over(order) - F.col("ms")
    rows = placed.withColumn("held", F.when(held <= HELD_MS, held).otherwise(0))
    rows = in_metres(rows.where("not guest"), pitch_axes(placed))
    along = F.col("east") * F.col("axis_e") + F.col("north") * F.col("axis_n")
    across = F.col("north") * F.col("axis_e") - F.col("east") * F.col("axis_n")
    cells = [F.round(metres / CELL_M).cast("int").alias(name) for name, metres in (("along", along), ("across", across))]
    return rows.groupBy("export_id", *cells).agg(F.sum("held").cast("long").alias("time_ms"))


def places_by_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """``export_id, second, north, east``: where the player was first in each second since the export's start."""
    ms = serial_to_epoch_ms(F.col("excel_timestamp"))
    start = common.tracker(spark, data_dir).groupBy("export_id").agg(F.min(ms).alias("start"))
    rows = positions(spark, data_dir)
    placed = in_metres(rows.where("not guest"), pitch_axes(rows).join(start, "export_id"))
    second = F.floor((F.col("ms") - F.col("start")) / 1000).alias("second")
    first = placed.groupBy("export_id", second).agg(F.min_by(F.struct("north", "east"), F.struct("ms", "seq")).alias("at"))
    return first.select("export_id", "second", "at.*")


# Reference SQL (DuckDB, tables as views under their names) restating the queries.
POSITIONS_CTE = """positions AS (
  SELECT t.export_id, t.seq, epoch_us(t.ts) // 1000 AS ms, r.latitude, r.longitude
  FROM time_speed t JOIN (
    SELECT export_id, seq, any_value(latitude) AS latitude, any_value(longitude) AS longitude
    FROM tracker_samples GROUP BY ALL) r USING (export_id, seq)
  WHERE t.ts IS NOT NULL AND r.latitude IS NOT NULL AND NOT isnan(r.latitude)
    AND r.longitude IS NOT NULL AND NOT isnan(r.longitude)
), metres AS (
  SELECT *, (latitude - favg(latitude) OVER e) * 111320 AS north,
    (longitude - favg(longitude) OVER e) * 111320 * cos(radians(favg(latitude) OVER e)) AS east
  FROM positions WINDOW e AS (PARTITION BY export_id)
)"""

PITCH_HEATMAP_SQL = (
    oracle.with_ctes(oracle.samples_cte(), POSITIONS_CTE)
    + """, spread AS (
  SELECT export_id, atan2(2 * covar_pop(north, east), var_pop(east) - var_pop(north)) / 2 AS a FROM metres GROUP BY 1
), axis AS (
  SELECT export_id, CASE WHEN cos(a) + sin(a) < 0 THEN a + pi() ELSE a END AS a FROM spread
), held AS (
  SELECT *, lead(ms) OVER (PARTITION BY export_id ORDER BY ms, seq) - ms AS d FROM metres
)
SELECT export_id, CAST(round((east * cos(a) + north * sin(a)) / 5) AS INTEGER) AS along,
  CAST(round((north * cos(a) - east * sin(a)) / 5) AS INTEGER) AS across,
  CAST(sum(CASE WHEN d <= 1000 THEN d ELSE 0 END) AS BIGINT) AS time_ms
FROM held JOIN axis USING (export_id) GROUP BY ALL"""
)

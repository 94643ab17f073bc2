"""What happened during and after each sprint: its route, and how the heart recovered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sprintlens.functions import epoch_ms, ms_to_timestamp
from sprintlens.functions.time import serial_to_epoch_ms
from sprintlens.plans import common, oracle

#: Samples and sprints meet in slices of this length, so no join key holds a whole export.
SLICE_MS = 10_000
#: A heart rate older than this says nothing about an instant.
STALE_MS = 5000
RECOVERY_MS = 60_000


def time_slice(ms: Column) -> Column:
    return F.floor(ms / SLICE_MS)


def timed_lines(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """``export_id, seq, ms, slice`` and further columns of every stored line with a time."""
    raw = common.tracker(spark, data_dir)
    lines = raw.select("export_id", "seq", serial_to_epoch_ms(F.col("excel_timestamp")).alias("ms"), *columns)
    lines = lines.where("ms is not null").withColumn("slice", time_slice(F.col("ms")))
    return lines.repartition(common.sample_tasks(spark, data_dir), "export_id", "slice")


def known(column: str) -> Column:
    """Whether a number is there; NaN is none."""
    return F.col(column).isNotNull() & ~F.isnan(column)


def routes_of(sprints: DataFrame, spark: SparkSession, data_dir: str) -> DataFrame:
    """``export_id, sprint, route, distance_m`` for the given rows of the sprint table."""
    spans = sprints.select(
        "export_id", "sprint", epoch_ms(F.col("start_time")).alias("start"), epoch_ms(F.col("end_time")).alias("end")
    )
    spans = spans.withColumn("slice", F.explode(F.sequence(time_slice(F.col("start")), time_slice(F.col("end")))))
    lines = timed_lines(spark, data_dir, "latitude", "longitude", "odometer")
    inside = lines.join(spans, ["export_id", "slice"]).where("ms between start and end")
    point = F.struct("ms", "seq", "latitude", "longitude")
    metres = F.when(known("odometer"), F.col("odometer"))
    # Copies of a line are equal, so the set holds each line once.
    found = inside.groupBy("export_id", "sprint").agg(
        F.array_sort(F.collect_set(F.when(known("latitude") & known("longitude"), point))).alias("points"),
        (F.max(metres) - F.min(metres)).alias("distance_m"),
    )
    route = F.transform(
        "points", lambda p: F.struct(ms_to_timestamp(p["ms"]).alias("ts"), p["latitude"].alias("latitude"), p["longitude"].alias("longitude"))
    )
    return found.select("export_id", "sprint", route.alias("route"), "distance_m")


def sprint_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sprint's points on the pitch in order of time, and the metres covered."""
    return routes_of(common.sprints(spark, data_dir), spark, data_dir)


def sprint_heart_rate_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heart rate at each sprint's start and end and a minute later, and how far it fell."""
    in_order = Window.partitionBy("export_id").orderBy("sprint")
    start, end = epoch_ms(F.col("start_time")), epoch_ms(F.col("end_time"))
    sprints = common.sprints(spark, data_dir).select("export_id", "sprint", start.alias("start"), end.alias("end"))
    follows = F.lead("start").over(in_order) <= F.col("end") + RECOVERY_MS
    sprints = sprints.withColumn("interrupted", F.coalesce(follows, F.lit(False)))
    instants = {"hr_start": F.col("start"), "hr_end": F.col("end"), "hr_after": F.col("end") + RECOVERY_MS}
    asked = sprints.select(
        "export_id", "sprint", "interrupted", F.explode(F.array(*[F.struct(F.lit(k).alias("name"), v.alias("at")) for k, v in instants.items()])).alias("i")
    ).select("export_id", "sprint", "interrupted", "i.*")
    asked = asked.withColumn("slice", F.explode(F.sequence(time_slice(F.col("at") - STALE_MS), time_slice(F.col("at")))))
    beats = timed_lines(spark, data_dir, "heart_rate").where(known("heart_rate"))
    recent = (beats["ms"] <= asked["at"]) & (beats["ms"] >= asked["at"] - STALE_MS)
    same = (beats["export_id"] == asked["export_id"]) & (beats["slice"] == asked["slice"])
    met = asked.join(beats.withColumn("beat", F.struct("ms", "seq", "heart_rate")), same & recent, "left")
    latest = [F.max(F.when(F.col("name") == k, F.col("beat")))["heart_rate"].alias(k) for k in instants]
    found = met.groupBy(asked["export_id"], "sprint", "interrupted").agg(*latest)
    return found.select(
        "export_id", "sprint", *instants, (F.col("hr_end") - F.col("hr_after")).alias("drop_bpm"), "interrupted"
    )


_SPRINTS = oracle.with_ctes(oracle.samples_cte(), oracle.fast_cte(), oracle.numbered_cte(), oracle.sprints_cte())

SPRINT_ROUTES_SQL = (
    _SPRINTS
    + """, lines AS (
  SELECT DISTINCT t.export_id, t.seq, t.ts, r.latitude AS lat, r.longitude AS lon, r.odometer AS o
  FROM time_speed t JOIN tracker_samples r USING (export_id, seq)
)
SELECT s.export_id, s.sprint,
  coalesce(list({'ts': ts, 'latitude': lat, 'longitude': lon} ORDER BY ts, seq)
    FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)), []) AS route,
  max(o) FILTER (WHERE NOT isnan(o)) - min(o) FILTER (WHERE NOT isnan(o)) AS distance_m
FROM sprint_rows s JOIN lines l ON l.export_id = s.export_id AND l.ts BETWEEN s.start_time AND s.end_time
GROUP BY s.export_id, s.sprint"""
)

SPRINT_HEART_RATE_RECOVERY_SQL = (
    _SPRINTS
    + """, beats AS (
  SELECT DISTINCT t.export_id, t.seq, t.ts, r.heart_rate AS hr
  FROM time_speed t JOIN tracker_samples r USING (export_id, seq) WHERE r.heart_rate IS NOT NULL AND NOT isnan(r.heart_rate)
), asked AS (
  SELECT export_id, sprint, unnest([start_time, end_time, end_time + INTERVAL 60 SECONDS]) AS at, unnest([1, 2, 3]) AS k FROM sprint_rows
), found AS (
  SELECT a.export_id, a.sprint, a.k, arg_max(hr, (ts, seq)) AS hr
  FROM asked a JOIN beats b ON b.export_id = a.export_id AND b.ts BETWEEN a.at - INTERVAL 5 SECONDS AND a.at GROUP BY ALL
)
SELECT s.export_id, s.sprint, a.hr, b.hr, c.hr, b.hr - c.hr,
  coalesce(lead(s.start_time) OVER (PARTITION BY s.export_id ORDER BY s.sprint) <= s.end_time + INTERVAL 60 SECONDS, false)
FROM sprint_rows s
LEFT JOIN found a ON a.export_id = s.export_id AND a.sprint = s.sprint AND a.k = 1
LEFT JOIN found b ON b.export_id = s.export_id AND b.sprint = s.sprint AND b.k = 2
LEFT JOIN found c ON c.export_id = s.export_id AND c.sprint = s.sprint AND c.k = 3"""
)

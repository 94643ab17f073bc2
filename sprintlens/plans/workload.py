"""How hard players worked: speed zones, session load, weekly load and peak periods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sprintlens.config import DEFAULT
from sprintlens.functions import epoch_ms, ms_to_timestamp
from sprintlens.operators.ordered import with_previous
from sprintlens.plans import common, oracle
from sprintlens.plans.samples import complete_samples
from sprintlens.plans.sessions import LATEST_EXPORTS_SQL, current_sessions
from sprintlens.sources.tracker import typed_samples

#: Zones and the speed in km/h from which each begins.
ZONES = {"walk": 0.0, "jog": 7.2, "run": 14.4, "high_speed": 19.8, "sprint": 25.2}
#: A sample whose next one comes later than this lasts no time, as the signal was lost.
LOST_MS = 1000
#: Speeds in km/h from which running counts as high-speed running.
HIGH_SPEED_KMH = 19.8
#: Lengths in minutes of the periods searched for a session's peak.
PEAK_MINUTES = (1, 3, 5, 10)
#: Thousandths of km/h times milliseconds in a metre; whole numbers add up exactly.
UNITS_PER_METRE = 3_600_000.0


def speed_zone(speed: Column, zones: dict[str, float] = ZONES) -> Column:
    """The highest zone that begins at or below ``speed``."""
    first, *others = sorted(zones, key=zones.get, reverse=True)
    zone = F.when(speed >= zones[first], first)
    for name in others[:-1]:
        zone = zone.when(speed >= zones[name], name)
    return zone.otherwise(others[-1])


def sprint_speed_zones(spark: SparkSession, data_dir: str, zones: dict[str, float] = ZONES) -> DataFrame:
    """Milliseconds that each export spends in each zone, a row for every zone.

    A sample lasts until the next one, by time, then by line.
    """
    s = complete_samples(spark, data_dir, copies=True).withColumn("_ms", epoch_ms(F.col("ts")))
    s = s.select("export_id", "seq", "_ms", F.struct("_ms", "speed_kmh").alias("_now"))
    slices = F.floor(F.col("_ms") / F.lit(DEFAULT.bucket_ms))
    tasks = common.sample_tasks(spark, data_dir)
    steps = with_previous(s, ["export_id"], ["_ms", "seq"], slices, "_now", "_before", copies=True, tasks=tasks)
    lasted = F.col("_ms") - F.col("_before._ms")
    spent = (
        steps.where(lasted <= LOST_MS)
        .groupBy("export_id", speed_zone(F.col("_before.speed_kmh"), zones).alias("zone"))
        .agg(F.sum(lasted).alias("time_ms"))
    )
    exports = common.tracker(spark, data_dir).select("export_id").distinct()
    every = exports.select("export_id", F.explode(F.array(*map(F.lit, zones))).alias("zone"))
    return every.join(spent, ["export_id", "zone"], "left").select(
        "export_id", "zone", F.coalesce("time_ms", F.lit(0)).cast("long").alias("time_ms")
    )


SPRINT_SPEED_ZONES_SQL = (
    oracle.with_ctes(oracle.samples_cte())
    + """, _z AS (
  SELECT export_id, speed_kmh, lead(ts) OVER (PARTITION BY export_id ORDER BY ts, seq) - ts AS step
  FROM time_speed WHERE ts IS NOT NULL AND speed_kmh IS NOT NULL
),
_t AS (
  SELECT export_id, CASE WHEN speed_kmh >= 25.2 THEN 'sprint' WHEN speed_kmh >= 19.8 THEN 'high_speed'
    WHEN speed_kmh >= 14.4 THEN 'run' WHEN speed_kmh >= 7.2 THEN 'jog' ELSE 'walk' END AS zone,
    epoch_ms(step) AS ms
  FROM _z WHERE step <= INTERVAL 1000 MILLISECONDS
)
SELECT e.export_id, z.zone, CAST(coalesce(sum(_t.ms), 0) AS BIGINT) AS time_ms
FROM (SELECT DISTINCT export_id FROM tracker_samples) e
CROSS JOIN (SELECT unnest(['walk', 'jog', 'run', 'high_speed', 'sprint']) AS zone) z
LEFT JOIN _t ON _t.export_id = e.export_id AND _t.zone = z.zone
GROUP BY e.export_id, z.zone"""
)


def known(column: str) -> Column:
    """The column with NaN as null."""
    return F.nullif(F.col(column), F.lit(float("nan")))


#: Slices of lines that lack a time or a speed come after all slices of time.
TIMELESS_SLICE = 1 << 40


def run_lines(samples: DataFrame, tasks: int) -> DataFrame:
    """Typed lines, each once, with ``ms`` and ``run``, the distance run until the next complete sample.

    ``run`` counts in :data:`UNITS_PER_METRE`, and is 0 for the last sample and
    where the signal was lost. Lines without a time or a speed have a null ``ms``
    and run nothing. The work is dealt to so many ``tasks``.
    """
    complete = F.col("ts").isNotNull() & F.col("speed_kmh").isNotNull()
    # Walked backwards, so that the previous row is the next sample.
    back = samples.select("*", F.when(complete, -epoch_ms(F.col("ts"))).alias("_back"), (-F.col("seq")).alias("_line")).drop("ts", "seq")
    untimed = TIMELESS_SLICE - F.floor(F.col("_line") / F.lit(DEFAULT.bucket_rows))
    slices = F.coalesce(F.floor(F.col("_back") / F.lit(DEFAULT.bucket_ms)), untimed)
    steps = with_previous(back, ["export_id"], ["_back", "_line"], slices, "_back", "_next", copies=True, tasks=tasks)
    lasted = F.col("_back") - F.col("_next")
    run = F.round(F.col("speed_kmh") * 1000).cast("long") * F.when(lasted <= LOST_MS, lasted).otherwise(0)
    return steps.select("*", (-F.col("_back")).alias("ms"), run.alias("run")).drop("_back", "_line", "_next")


def session_workload_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per session's current export: distance, fast running, top speed, load, heart rate, sprints."""
    readings = ("odometer", "player_load", "heart_rate")
    lines = run_lines(typed_samples(common.tracker(spark, data_dir), extra=readings, copies=True), common.sample_tasks(spark, data_dir))

    def metres_from(kmh: float) -> Column:
        return F.sum(F.when(F.col("speed_kmh") >= kmh, F.col("run")).otherwise(0)) / UNITS_PER_METRE

    totals = lines.groupBy("export_id").agg(
        F.max(known("odometer")).alias("distance_m"),
        metres_from(HIGH_SPEED_KMH).alias("high_speed_m"),
        metres_from(DEFAULT.min_kmh).alias("sprint_m"),
        F.max(F.when(F.col("ms").isNotNull(), F.col("speed_kmh"))).alias("top_kmh"),
        F.max(known("player_load")).alias("player_load"),
        F.avg(known("heart_rate")).alias("mean_hr"),
        F.max(known("heart_rate")).alias("max_hr"),
    )
    sprints = common.export_totals(common.sprints(spark, data_dir)).select("export_id", "n_sprints", "n_long")
    out = current_sessions(spark, data_dir).join(totals, "export_id", "left").join(sprints, "export_id", "left")
    return common.zero_fill(out, ["high_speed_m", "sprint_m", "n_sprints", "n_long"]).select(
        "recording_id", "export_id", "player_id", "session_date", "distance_m", "high_speed_m", "sprint_m",
        "top_kmh", "player_load", "mean_hr", "max_hr", "n_sprints", "n_long",
    )


def player_workload_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's load by day: the last 7 days against a week's share of the last 28.

    The ratio is null until a player has four weeks of history.
    """
    load = common.tracker(spark, data_dir).groupBy("export_id").agg(F.max(known("player_load")).alias("load"))
    sessions = current_sessions(spark, data_dir).where("player_id is not null and session_date is not null")
    worked = (
        sessions.join(load, "export_id", "left")
        .groupBy("player_id", F.col("session_date").alias("day"))
        .agg(F.sum(F.coalesce("load", F.lit(0.0))).alias("day_load"))
    )
    span = worked.groupBy("player_id").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    days = span.select("player_id", "first", F.explode(F.sequence("first", "last")).alias("day"))
    days = days.join(worked, ["player_id", "day"], "left").fillna(0.0, ["day_load"])
    by_day = Window.partitionBy("player_id").orderBy("day")
    week, month = F.col("week_load"), F.col("four_week_load")
    return days.select(
        "player_id",
        "day",
        "day_load",
        F.sum("day_load").over(by_day.rowsBetween(-6, 0)).alias("week_load"),
        (F.sum("day_load").over(by_day.rowsBetween(-27, 0)) / 4).alias("four_week_load"),
        F.date_diff("day", "first").alias("_history"),
    ).select(
        "player_id", "day", "day_load", "week_load", "four_week_load",
        F.when((F.col("_history") >= 27) & (month != 0), week / month).alias("ratio"),
    )


def peak_running_periods(spark: SparkSession, data_dir: str, minutes: tuple[int, ...] = PEAK_MINUTES) -> DataFrame:
    """The most metres run in any period of each length, per export, and when it began.

    Periods begin at every sample; of equal ones the earliest is given. A
    slice as long as the longest period also gets the samples of the slice
    after it, so no task needs a whole export. There, a period's metres are
    the running total at its end less that at its start.
    """
    width = max(minutes) * 60_000
    own = F.floor(F.col("ms") / width)
    tasks = common.sample_tasks(spark, data_dir)
    s = run_lines(complete_samples(spark, data_dir, copies=True), tasks).select("export_id", "ms", "run", own.alias("_own"))
    s = s.withColumn("_slice", F.explode(F.array(F.col("_own"), F.col("_own") - 1)))
    # Each sample stands in two slices and marks the end of a period of each length.
    s = s.repartition(tasks * len(minutes), "export_id", "_slice")
    earlier = Window.partitionBy("export_id", "_slice").orderBy("ms").rangeBetween(Window.unboundedPreceding, -1)
    s = s.withColumn("_before", F.coalesce(F.sum("run").over(earlier), F.lit(0)))

    def mark(at: Column, run: Column, length: Column) -> Column:
        return F.struct(at.alias("ms"), run.alias("run"), length.alias("minutes"), F.col("ms").alias("start"), F.col("_before").alias("before"))

    sample = mark(F.col("ms"), F.col("run"), F.lit(None).cast("int"))
    ends = [mark(F.col("ms") + m * 60_000, F.lit(0).cast("long"), F.lit(m)) for m in minutes]
    marks = F.when(F.col("_own") == F.col("_slice"), F.array(sample, *ends)).otherwise(F.array(sample))
    marks = s.select("export_id", "_slice", F.inline(marks))
    marks = marks.withColumn("distance", F.coalesce(F.sum("run").over(earlier), F.lit(0)) - F.col("before"))
    best = F.max(F.struct("distance", (-F.col("start")).alias("back")))
    peaks = marks.where("minutes is not null").groupBy("export_id", "minutes").agg(best.alias("best"))
    return peaks.select(
        "export_id",
        "minutes",
        (F.col("best.distance") / UNITS_PER_METRE).alias("distance_m"),
        ms_to_timestamp(-F.col("best.back")).alias("start_time"),
    )


_RUN_CTE = """
_steps AS (
  SELECT export_id, seq, ts, epoch_ms(ts) AS ms, speed_kmh,
    epoch_ms(lead(ts) OVER (PARTITION BY export_id ORDER BY ts, seq)) - epoch_ms(ts) AS lasted
  FROM time_speed WHERE ts IS NOT NULL AND speed_kmh IS NOT NULL
),
run AS (
  SELECT *, CAST(round(speed_kmh * 1000) AS BIGINT) * CASE WHEN lasted <= 1000 THEN lasted ELSE 0 END AS run FROM _steps
)"""

SESSION_WORKLOAD_REPORT_SQL = (
    oracle.with_ctes(
        oracle.samples_cte(), oracle.fast_cte(), oracle.numbered_cte(), oracle.sprints_cte(), _RUN_CTE,
        f" cur AS ({LATEST_EXPORTS_SQL})",
    )
    + """, lines AS (
  SELECT export_id, seq, any_value(nullif(odometer, 'nan'::DOUBLE)) AS o,
    any_value(nullif(player_load, 'nan'::DOUBLE)) AS l, any_value(nullif(heart_rate, 'nan'::DOUBLE)) AS h
  FROM tracker_samples GROUP BY export_id, seq
), t AS (
  SELECT export_id, max(o) AS o, max(l) AS l, avg(h) AS mean_hr, max(h) AS max_hr FROM lines GROUP BY export_id
), r AS (
  SELECT export_id, sum(run) FILTER (WHERE speed_kmh >= 19.8) / 3.6e6 AS fast_m,
    sum(run) FILTER (WHERE speed_kmh >= 25.2) / 3.6e6 AS sprint_m, max(speed_kmh) AS top FROM run GROUP BY export_id
), n AS (
  SELECT export_id, count(*) AS n, count(*) FILTER (WHERE duration_ms >= 1000) AS n_long FROM sprint_rows GROUP BY export_id
)
SELECT c.recording_id, c.export_id, e.player_id, e.session_date, t.o, coalesce(r.fast_m, 0), coalesce(r.sprint_m, 0),
  r.top, t.l, t.mean_hr, t.max_hr, coalesce(n.n, 0), coalesce(n.n_long, 0)
FROM cur c JOIN recordings e USING (export_id) LEFT JOIN t USING (export_id) LEFT JOIN r USING (export_id) LEFT JOIN n USING (export_id)"""
)

PLAYER_WORKLOAD_RATIO_SQL = f"""WITH cur AS ({LATEST_EXPORTS_SQL}),
load AS (
  SELECT export_id, max(player_load) FILTER (WHERE NOT isnan(player_load)) AS load FROM tracker_samples GROUP BY export_id
), worked AS (
  SELECT e.player_id, e.session_date AS day, sum(coalesce(load, 0)) AS load
  FROM cur JOIN recordings e USING (export_id) LEFT JOIN load USING (export_id)
  WHERE e.player_id IS NOT NULL AND e.session_date IS NOT NULL GROUP BY ALL
), days AS (
  SELECT player_id, first, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS day
  FROM (SELECT player_id, min(day) AS first, max(day) AS last FROM worked GROUP BY player_id)
), sums AS (
  SELECT d.player_id, d.day, d.first,
    sum(w.load) FILTER (WHERE w.day = d.day) AS today,
    sum(w.load) FILTER (WHERE w.day > d.day - 7) AS week, sum(w.load) / 4 AS month
  FROM days d LEFT JOIN worked w ON w.player_id = d.player_id AND w.day BETWEEN d.day - 27 AND d.day GROUP BY ALL
)
SELECT player_id, day, coalesce(today, 0)::DOUBLE, coalesce(week, 0)::DOUBLE, coalesce(month, 0)::DOUBLE,
  CASE WHEN day - first >= 27 AND month <> 0 THEN coalesce(week, 0) / month END FROM sums"""

PEAK_RUNNING_PERIODS_SQL = (
    oracle.with_ctes(oracle.samples_cte(), _RUN_CTE)
    + ", periods AS ("
    + " UNION ALL ".join(
        f"""SELECT export_id, {m} AS minutes, ts,
  sum(run) OVER (PARTITION BY export_id ORDER BY ms RANGE BETWEEN CURRENT ROW AND {m * 60_000 - 1} FOLLOWING) AS run FROM run"""
        for m in PEAK_MINUTES
    )
    + """)
SELECT export_id, minutes, run / 3.6e6, ts FROM periods
QUALIFY row_number() OVER (PARTITION BY export_id, minutes ORDER BY run DESC, ts) = 1"""
)

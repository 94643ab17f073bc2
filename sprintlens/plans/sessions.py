"""Session-level reports: current exports, per-player and per-squad sprint load.

Recordings hold one row per export file; a session exported twice has two.
The current export of a session is the latest by ``exported_at`` (ties go
to the larger export id, a missing time ranks lowest). Sprints are computed
per export and reduced to per-export totals before any join, so the joins
with recordings and players move one row per export or sprint, never
samples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sprintlens.config import DEFAULT
from sprintlens.functions import clean_name, epoch_ms, normalise_session_kind, serial_to_timestamp
from sprintlens.operators.ordered import top_k
from sprintlens.operators.sessionize import number_sprints, sprint_table
from sprintlens.plans import common, oracle
from sprintlens.sources.tables import read_table
from sprintlens.sources.tracker import typed_samples

TOP_K = 5


def rank_key():
    """Order of exports within a session: latest exported_at, then larger id."""
    return F.struct(
        F.col("exported_at").isNotNull(),
        F.coalesce(F.col("exported_at"), F.lit(0).cast("timestamp")),
        F.col("export_id"),
    )


def typed_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "recordings").where(F.col("delivery") == "typed")


SESSION_COLUMNS = ("export_id", "exported_at", "player_id", "session_date", "session_kind")


def _current_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One aggregate over typed recordings: each session's current export row."""
    rec = typed_recordings(spark, data_dir)
    return rec.groupBy("recording_id").agg(
        F.max_by(F.struct(*SESSION_COLUMNS), rank_key()).alias("_cur"),
        F.count(F.lit(1)).alias("n_exports"),
    )


def latest_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current typed export of each recorded session."""
    return _current_rows(spark, data_dir).select(
        "recording_id",
        F.col("_cur.export_id").alias("export_id"),
        F.col("_cur.exported_at").alias("exported_at"),
        "n_exports",
    )


def current_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current exports with their session columns, from a single pass over recordings."""
    return _current_rows(spark, data_dir).select(
        "recording_id", *[F.col(f"_cur.{c}").alias(c) for c in SESSION_COLUMNS]
    )


def _totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.export_totals(common.sprints(spark, data_dir))


def recording_sprint_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sprint count and totals of every typed export, with its session and player."""
    rec = typed_recordings(spark, data_dir).select(
        "export_id", "recording_id", "player_id", "session_date"
    )
    out = rec.join(_totals(spark, data_dir), "export_id", "left")
    return common.zero_fill(out, ["n_sprints", "n_long", "sprint_ms_total"]).select(
        "export_id",
        "recording_id",
        "player_id",
        "session_date",
        "n_sprints",
        "n_long",
        "sprint_ms_total",
        "longest_ms",
    )


def _current_with_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current_sessions(spark, data_dir)
    out = cur.join(_totals(spark, data_dir), "export_id", "left")
    return common.zero_fill(out, ["n_sprints", "n_long", "sprint_ms_total"])


def player_daily_sprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's sprints per session day over current exports."""
    s = _current_with_totals(spark, data_dir).where(F.col("player_id").isNotNull())
    return s.groupBy("player_id", "session_date").agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.sum("n_sprints").cast("long").alias("n_sprints"),
        F.sum("n_long").cast("long").alias("n_long"),
        F.sum("sprint_ms_total").cast("long").alias("sprint_ms_total"),
    )


def _players(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "players")


def player_season_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One season line per rostered player: sessions, sprints, longest, dates."""
    players = _players(spark, data_dir)
    s = _current_with_totals(spark, data_dir).where(F.col("player_id").isNotNull())
    per_player = s.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.sum("n_sprints").cast("long").alias("n_sprints"),
        F.sum("n_long").cast("long").alias("n_long"),
        F.max("longest_ms").alias("longest_ms"),
        F.min("session_date").alias("first_date"),
        F.max("session_date").alias("last_date"),
    )
    out = players.join(per_player, "player_id", "left")
    return common.zero_fill(out, ["n_sessions", "n_sprints", "n_long"]).select(
        "player_id",
        clean_name(F.col("player_name")).alias("name"),
        "squad",
        "n_sessions",
        "n_sprints",
        "n_long",
        "longest_ms",
        "first_date",
        "last_date",
    )


def squad_weekly_sprint_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sprint load per squad and training week (weeks start on Monday)."""
    players = _players(spark, data_dir).select("player_id", "squad")
    s = _current_with_totals(spark, data_dir).join(players, "player_id", "inner")
    monday = F.date_sub(F.col("session_date"), F.pmod(F.dayofweek("session_date") + 5, F.lit(7)))
    return (
        s.withColumn("week_start", monday)
        .groupBy("squad", "week_start")
        .agg(
            F.countDistinct("player_id").alias("n_players"),
            F.count(F.lit(1)).alias("n_sessions"),
            F.sum("n_sprints").cast("long").alias("n_sprints"),
            F.sum("n_long").cast("long").alias("n_long"),
        )
        .withColumn("long_per_session", F.col("n_long") / F.col("n_sessions"))
    )


def top_long_sprints_per_player(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Each player's k longest sprints of the season across current exports.

    Candidates are cut to k per player and salt of the export id first, so a
    player with a very large share of all sessions is still ranked in
    parallel.
    """
    cur = current_sessions(spark, data_dir).where(F.col("player_id").isNotNull())
    s = common.sprints(spark, data_dir).join(cur.select("export_id", "player_id"), "export_id")
    order = [
        F.col("duration_ms").desc(),
        F.col("start_time").asc(),
        F.col("export_id").asc(),
        F.col("sprint").asc(),
    ]
    ranked = top_k(s, "player_id", order, k, spread="export_id")
    return ranked.select(
        "player_id",
        F.col("rank").cast("int").alias("rank"),
        "export_id",
        "sprint",
        "start_time",
        "duration_ms",
    )


def approx_speed_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median, 90th and 99th percentile speed per player.

    ``percentile_approx`` keeps a mergeable sketch per map task, so a player
    holding a large share of all samples still aggregates in parallel.
    """
    cur = current_sessions(spark, data_dir).where(F.col("player_id").isNotNull())
    raw = common.tracker(spark, data_dir).where(
        F.col("excel_timestamp").isNotNull() & F.col("speed").isNotNull()
    )
    s = typed_samples(raw).where(F.col("ts").isNotNull() & F.col("speed_kmh").isNotNull())
    s = s.join(cur.select("export_id", "player_id"), "export_id", "inner")
    q = F.percentile_approx("speed_kmh", [0.5, 0.9, 0.99], accuracy)
    agg = s.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("n_samples"), q.alias("_q"), F.max("speed_kmh").alias("max_kmh")
    )
    return agg.select(
        "player_id",
        "n_samples",
        F.col("_q")[0].alias("p50_kmh"),
        F.col("_q")[1].alias("p90_kmh"),
        F.col("_q")[2].alias("p99_kmh"),
        "max_kmh",
    )


def approx_sprint_duration_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median and 90th percentile sprint duration per session kind."""
    cur = current_sessions(spark, data_dir).select(
        "export_id", normalise_session_kind(F.col("session_kind")).alias("session_kind")
    )
    s = common.sprints(spark, data_dir).join(cur, "export_id", "inner")
    q = F.percentile_approx("duration_ms", [0.5, 0.9], accuracy)
    agg = s.groupBy("session_kind").agg(F.count(F.lit(1)).alias("n_sprints"), q.alias("_q"))
    return agg.select(
        "session_kind",
        "n_sprints",
        F.col("_q")[0].cast("long").alias("p50_ms"),
        F.col("_q")[1].cast("long").alias("p90_ms"),
    )


def _time_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export: earliest and latest non-null sample time in epoch ms."""
    raw = common.tracker(spark, data_dir).where(F.col("excel_timestamp").isNotNull())
    ts = typed_samples(
        raw.select("export_id", "seq", "excel_timestamp", F.lit(None).cast("double").alias("speed"))
    ).where(F.col("ts").isNotNull())
    return ts.groupBy("export_id").agg(
        F.min(epoch_ms(F.col("ts"))).alias("_first_ms"),
        F.max(epoch_ms(F.col("ts"))).alias("_last_ms"),
    )


def sprint_minute_profile(spark: SparkSession, data_dir: str, bin_minutes: int = 15) -> DataFrame:
    """When sprints happen within a session: 15-minute bins per session kind."""
    cur = current_sessions(spark, data_dir).select(
        "export_id", normalise_session_kind(F.col("session_kind")).alias("session_kind")
    )
    origin = _time_span(spark, data_dir).select("export_id", "_first_ms")
    s = common.sprints(spark, data_dir).join(cur, "export_id").join(origin, "export_id")
    bin_ms = bin_minutes * 60_000
    b = F.floor((epoch_ms(F.col("start_time")) - F.col("_first_ms")) / F.lit(bin_ms))
    return (
        s.withColumn("bin_start_min", (b * bin_minutes).cast("int"))
        .groupBy("session_kind", "bin_start_min")
        .agg(
            F.count(F.lit(1)).alias("n_sprints"),
            F.count_if(F.col("duration_ms") >= F.lit(DEFAULT.min_ms)).alias("n_long"),
        )
    )


def session_kind_sprint_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sprints per recorded hour for each session kind."""
    cur = _current_with_totals(spark, data_dir).select(
        "export_id",
        normalise_session_kind(F.col("session_kind")).alias("session_kind"),
        "n_sprints",
        "n_long",
    )
    span = _time_span(spark, data_dir)
    s = cur.join(span, "export_id", "left").withColumn(
        "_hours", F.coalesce((F.col("_last_ms") - F.col("_first_ms")) / F.lit(3_600_000.0), F.lit(0.0))
    )
    agg = s.groupBy("session_kind").agg(
        F.count(F.lit(1)).alias("n_exports"),
        F.sum("_hours").alias("hours"),
        F.sum("n_sprints").cast("long").alias("n_sprints"),
        F.sum("n_long").cast("long").alias("n_long"),
    )
    return agg.withColumn(
        "sprints_per_hour",
        F.when(F.col("hours") > 0, F.col("n_sprints") / F.col("hours")),
    )


def export_revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a re-export changed: the previous and current export's sprints compared."""
    rec = typed_recordings(spark, data_dir)
    w = Window.partitionBy("recording_id").orderBy(rank_key().desc())
    ranked = rec.select("recording_id", "export_id", F.row_number().over(w).alias("_r"))
    pairs = ranked.where("_r <= 2").groupBy("recording_id").agg(
        F.max(F.when(F.col("_r") == 2, F.col("export_id"))).alias("earlier_export_id"),
        F.max(F.when(F.col("_r") == 1, F.col("export_id"))).alias("later_export_id"),
    ).where("earlier_export_id is not null")
    roles = pairs.select(
        "recording_id",
        F.posexplode(F.array("earlier_export_id", "later_export_id")).alias("is_later", "export_id"),
    )
    # Only re-exported sessions' samples are looked at, before any sprint is found.
    raw = common.tracker(spark, data_dir).join(roles.select("export_id"), "export_id", "left_semi")
    ms = epoch_ms(serial_to_timestamp(F.col("excel_timestamp")))
    span = raw.groupBy("export_id").agg(F.min(ms).alias("_first_ms"), F.max(ms).alias("_last_ms"))
    span = span.join(pairs.select("recording_id", F.col("earlier_export_id").alias("export_id")), "export_id").drop("export_id")
    fast = typed_samples(raw, fast_only=True).select("export_id", "seq", "ts")
    found = sprint_table(number_sprints(fast, common.KEY), common.KEY).join(roles, "export_id").join(span, "recording_id", "left")
    starts = epoch_ms(F.col("start_time"))
    in_span = (F.col("is_later") == 1) & (starts >= F.col("_first_ms")) & (starts <= F.col("_last_ms"))
    # One row per distinct sprint of a session, with the exports that have it.
    times = found.groupBy("recording_id", "start_time", "end_time").agg(
        F.count_if(F.col("is_later") == 0).alias("earlier"), F.count_if(F.col("is_later") == 1).alias("later"), F.count_if(in_span).alias("in_span")
    )
    counts = times.groupBy("recording_id").agg(
        F.sum("earlier").alias("n_earlier"),
        F.sum("in_span").alias("n_later"),
        F.sum(F.when(F.col("later") > 0, F.col("earlier")).otherwise(0)).alias("n_shared"),
    )
    return common.zero_fill(pairs.join(counts, "recording_id", "left"), ["n_earlier", "n_later", "n_shared"]).select(
        "recording_id", "earlier_export_id", "later_export_id", "n_earlier", "n_later", "n_shared"
    )


# Reference SQL (DuckDB, tables as views under their names) for the queries above.
_LATEST = """
_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY recording_id
      ORDER BY exported_at DESC NULLS LAST, export_id DESC) AS _rn,
    count(*) OVER (PARTITION BY recording_id) AS _n
  FROM recordings WHERE delivery = 'typed'
),
latest AS (
  SELECT recording_id, export_id, exported_at, CAST(_n AS BIGINT) AS n_exports
  FROM _ranked WHERE _rn = 1
),
cur AS (
  SELECT r.* FROM recordings r JOIN latest l USING (export_id)
)"""

_TOTALS = """
totals AS (
  SELECT export_id, count(*) AS n_sprints,
    count(*) FILTER (WHERE duration_ms >= 1000) AS n_long,
    sum(duration_ms) AS sprint_ms_total, max(duration_ms) AS longest_ms
  FROM sprint_rows GROUP BY export_id
),
cur_totals AS (
  SELECT c.*, coalesce(t.n_sprints, 0) AS n_sprints, coalesce(t.n_long, 0) AS n_long,
    coalesce(t.sprint_ms_total, 0) AS sprint_ms_total, t.longest_ms
  FROM cur c LEFT JOIN totals t USING (export_id)
)"""

_SPAN = """
span AS (
  SELECT export_id, min(epoch_us(ts) // 1000) AS first_ms, max(epoch_us(ts) // 1000) AS last_ms
  FROM time_speed WHERE ts IS NOT NULL GROUP BY export_id
)"""

_ALL = oracle.with_ctes(
    oracle.samples_cte(),
    oracle.fast_cte(),
    oracle.numbered_cte(),
    oracle.sprints_cte(),
    _LATEST,
    _TOTALS,
    _SPAN,
)

LATEST_EXPORTS_SQL = oracle.with_ctes(_LATEST) + "SELECT * FROM latest"

RECORDING_SPRINT_SUMMARY_SQL = (
    _ALL
    + """SELECT r.export_id, r.recording_id, r.player_id, r.session_date,
  CAST(coalesce(t.n_sprints, 0) AS BIGINT) AS n_sprints,
  CAST(coalesce(t.n_long, 0) AS BIGINT) AS n_long,
  CAST(coalesce(t.sprint_ms_total, 0) AS BIGINT) AS sprint_ms_total,
  CAST(t.longest_ms AS BIGINT) AS longest_ms
FROM recordings r LEFT JOIN totals t USING (export_id) WHERE r.delivery = 'typed'"""
)

PLAYER_DAILY_SPRINTS_SQL = (
    _ALL
    + """SELECT player_id, session_date, CAST(count(*) AS BIGINT) AS n_sessions,
  CAST(sum(n_sprints) AS BIGINT) AS n_sprints, CAST(sum(n_long) AS BIGINT) AS n_long,
  CAST(sum(sprint_ms_total) AS BIGINT) AS sprint_ms_total
FROM cur_totals WHERE player_id IS NOT NULL GROUP BY player_id, session_date"""
)

PLAYER_SEASON_REPORT_SQL = (
    _ALL
    + """, per_player AS (
  SELECT player_id, count(*) AS n_sessions, sum(n_sprints) AS n_sprints, sum(n_long) AS n_long,
    max(longest_ms) AS longest_ms, min(session_date) AS first_date, max(session_date) AS last_date
  FROM cur_totals WHERE player_id IS NOT NULL GROUP BY player_id
)
SELECT p.player_id, regexp_replace(trim(p.player_name), ' {2,}', ' ', 'g') AS name, p.squad,
  CAST(coalesce(n_sessions, 0) AS BIGINT) AS n_sessions,
  CAST(coalesce(n_sprints, 0) AS BIGINT) AS n_sprints,
  CAST(coalesce(n_long, 0) AS BIGINT) AS n_long,
  CAST(longest_ms AS BIGINT) AS longest_ms, first_date, last_date
FROM players p LEFT JOIN per_player USING (player_id)"""
)

SQUAD_WEEKLY_SPRINT_LOAD_SQL = (
    _ALL
    + """SELECT p.squad, CAST(date_trunc('week', c.session_date) AS DATE) AS week_start,
  CAST(count(DISTINCT c.player_id) AS BIGINT) AS n_players,
  CAST(count(*) AS BIGINT) AS n_sessions,
  CAST(sum(n_sprints) AS BIGINT) AS n_sprints, CAST(sum(n_long) AS BIGINT) AS n_long,
  sum(n_long) / count(*) AS long_per_session
FROM cur_totals c JOIN players p USING (player_id)
GROUP BY p.squad, week_start"""
)

TOP_LONG_SPRINTS_PER_PLAYER_SQL = (
    _ALL
    + """, r AS (
  SELECT c.player_id, s.export_id, s.sprint, s.start_time, s.duration_ms,
    row_number() OVER (PARTITION BY c.player_id
      ORDER BY s.duration_ms DESC, s.start_time, s.export_id, s.sprint) AS rank
  FROM sprint_rows s JOIN cur c USING (export_id) WHERE c.player_id IS NOT NULL
)
SELECT player_id, CAST(rank AS INTEGER) AS rank, export_id, sprint, start_time, duration_ms
FROM r WHERE rank <= 5"""
)

SPRINT_MINUTE_PROFILE_SQL = (
    _ALL
    + """SELECT coalesce(lower(trim(c.session_kind)), 'unknown') AS session_kind,
  CAST(floor((epoch_us(s.start_time) // 1000 - sp.first_ms) / 900000) * 15 AS INTEGER)
    AS bin_start_min,
  CAST(count(*) AS BIGINT) AS n_sprints,
  CAST(count(*) FILTER (WHERE s.duration_ms >= 1000) AS BIGINT) AS n_long
FROM sprint_rows s JOIN cur c USING (export_id) JOIN span sp USING (export_id)
GROUP BY 1, 2"""
)

SESSION_KIND_SPRINT_RATES_SQL = (
    _ALL
    + """, k AS (
  SELECT coalesce(lower(trim(c.session_kind)), 'unknown') AS session_kind, c.n_sprints,
    c.n_long, coalesce((sp.last_ms - sp.first_ms) / 3600000.0, 0.0) AS hours
  FROM cur_totals c LEFT JOIN span sp USING (export_id)
)
SELECT session_kind, CAST(count(*) AS BIGINT) AS n_exports, sum(hours) AS hours,
  CAST(sum(n_sprints) AS BIGINT) AS n_sprints, CAST(sum(n_long) AS BIGINT) AS n_long,
  CASE WHEN sum(hours) > 0 THEN sum(n_sprints) / sum(hours) END AS sprints_per_hour
FROM k GROUP BY session_kind"""
)

EXPORT_REVISION_DIFF_SQL = (
    _ALL
    + """, pairs AS (
  SELECT a.recording_id, b.export_id AS earlier_export_id, a.export_id AS later_export_id
  FROM _ranked a JOIN _ranked b ON a.recording_id = b.recording_id AND a._rn = 1 AND b._rn = 2
), e AS (
  SELECT p.recording_id, s.* FROM pairs p JOIN sprint_rows s ON s.export_id = p.earlier_export_id
), l AS (
  SELECT p.recording_id, s.*, sp.first_ms, sp.last_ms FROM pairs p
  JOIN sprint_rows s ON s.export_id = p.later_export_id
  LEFT JOIN span sp ON sp.export_id = p.earlier_export_id
)
SELECT p.recording_id, p.earlier_export_id, p.later_export_id,
  CAST((SELECT count(*) FROM e WHERE e.recording_id = p.recording_id) AS BIGINT) AS n_earlier,
  CAST((SELECT count(*) FROM l WHERE l.recording_id = p.recording_id
        AND epoch_us(l.start_time) // 1000 BETWEEN l.first_ms AND l.last_ms) AS BIGINT) AS n_later,
  CAST((SELECT count(*) FROM e WHERE e.recording_id = p.recording_id AND EXISTS (
        SELECT 1 FROM l WHERE l.recording_id = e.recording_id
        AND l.start_time = e.start_time AND l.end_time = e.end_time)) AS BIGINT) AS n_shared
FROM pairs p"""
)

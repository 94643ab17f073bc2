"""DuckDB SQL fragments that restate the sample conversions, for checking plans.

The queries' reference SQL reads the tables as views under their own names.
``SAMPLES_CTE`` defines ``time_speed`` (one row per export and seq) with the
same exact truncation of serial dates and the same 3-decimal rounding as
the Spark functions: ``printf('%.3f')`` rounds the exact binary value.
"""

from __future__ import annotations


def samples_cte(rounding: str = "truncate", source: str = "tracker_samples") -> str:
    """CTE text ending in a relation named ``time_speed``."""
    adjust = "0.5" if rounding == "nearest" else "0.0"
    return f"""
_dedup AS (
  SELECT export_id, seq, any_value(excel_timestamp) AS _x, any_value(speed) AS _v
  FROM {source} GROUP BY export_id, seq
),
_p1 AS (
  SELECT *, CASE WHEN isnan(_x) THEN NULL ELSE _x END AS _xx FROM _dedup
),
_p2 AS (
  SELECT *, floor(_xx) AS _d, _xx - floor(_xx) AS _f FROM _p1
),
_p3 AS (
  SELECT *, _f * 84375.0::DOUBLE AS _p, _f * 134217729.0::DOUBLE AS _c FROM _p2
),
_p4 AS (
  SELECT *, _c - (_c - _f) AS _hi FROM _p3
),
_p5 AS (
  SELECT *, (_hi * 84375.0::DOUBLE - _p) + (_f - _hi) * 84375.0::DOUBLE AS _e,
         _p * 1024.0::DOUBLE + {adjust}::DOUBLE AS _sc FROM _p4
),
time_speed AS (
  SELECT export_id, seq,
    TIMESTAMP '1970-01-01' + to_milliseconds(CAST(
      (_d - 25569) * 86400000 + floor(_sc)
      - CASE WHEN floor(_sc) = _sc AND _e < 0 THEN 1 ELSE 0 END AS BIGINT)) AS ts,
    CASE WHEN _v IS NULL OR isnan(_v) THEN NULL
         ELSE CAST(printf('%.3f', _v * 3.6::DOUBLE) AS DOUBLE) END AS speed_kmh
  FROM _p5
)"""


def fast_cte(min_kmh: float = 25.2) -> str:
    return f"""
fast AS (
  SELECT export_id, seq, ts, speed_kmh, epoch_us(ts) // 1000 AS ms
  FROM time_speed WHERE ts IS NOT NULL AND speed_kmh >= {min_kmh}::DOUBLE
)"""


def numbered_cte(order: str = "ms, seq", max_gap_ms: int = 5000, keys: str = "export_id") -> str:
    """Relation ``numbered``: fast rows with gap_ms, sprint and to_next_ms."""
    return f"""
_g AS (
  SELECT *, ms - lag(ms) OVER (PARTITION BY {keys} ORDER BY {order}) AS gap_ms FROM fast
),
_n AS (
  SELECT *, CAST(sum(CASE WHEN gap_ms IS NULL OR gap_ms > {max_gap_ms} THEN 1 ELSE 0 END)
    OVER (PARTITION BY {keys} ORDER BY {order}
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS sprint FROM _g
),
numbered AS (
  SELECT *, CAST(CASE
      WHEN lead(sprint) OVER (PARTITION BY {keys} ORDER BY {order}) = sprint
      THEN lead(ms) OVER (PARTITION BY {keys} ORDER BY {order}) - ms
      ELSE 0 END AS BIGINT) AS to_next_ms
  FROM _n
)"""


def sprints_cte(keys: str = "export_id") -> str:
    return f"""
sprint_rows AS (
  SELECT {keys}, sprint, min(ts) AS start_time, max(ts) AS end_time,
         CAST(max(ms) - min(ms) AS BIGINT) AS duration_ms
  FROM numbered GROUP BY {keys}, sprint
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"

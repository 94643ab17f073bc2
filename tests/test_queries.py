"""Every query with reference SQL, checked against DuckDB over the same tables."""

import pytest

from sprintlens.plans import csv_exports, events, live, motion, pitch, presented, samples, sessions, sprint_detail, sprints, workload
from sprintlens.sinks import history, report
from sprintlens.streaming import live as live_stream
from tests.compare import assert_same, duck, rows_of_spark
from tests.conftest import data_dir, data_root

CASES = [
    (m, name)
    for m in (samples, sprints, sessions, events, csv_exports, presented, live, workload, sprint_detail, motion, pitch)
    for name in sorted(dir(m))
    if name.endswith("_SQL") and callable(getattr(m, name[:-4].lower(), None))
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    import os

    return os.path.join(data_root(), request.param)


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_query_matches_sql(spark, folder, module, name):
    fn = getattr(module, name[:-4].lower())
    assert_same(fn(spark, folder), duck(folder), getattr(module, name))


def test_entry_counts(spark):
    assert events.event_trace_long_sprints(spark, data_dir("0.001")).count() == 4
    assert events.event_trace_long_sprints(spark, data_dir("0.01")).count() == 47
    user = events.event_user_sprints(spark, data_dir("0.001"))
    assert user.count() == 541 and user.where("is_long").count() == 172


def test_report_and_history_match_sql(spark):
    d = data_dir("0.001")
    con = duck(d)
    assert_same(report.sprint_report(spark, d), con, report.SPRINT_REPORT_SQL)
    assert_same(report.csv_report(spark, d), con, report.CSV_REPORT_SQL)
    assert_same(history.sprint_history_upsert(spark, d), con, history.SPRINT_HISTORY_UPSERT_SQL)


def test_live_batch_rule_matches_stream_sql(spark):
    d = data_dir("0.001")
    from sprintlens.sources.tables import read_table

    got = live.live_sprints_batch(read_table(spark, d, "live_samples"))
    want = duck(d).execute(live_stream.LIVE_SPRINTS_SQL).fetchall()
    assert len(rows_of_spark(got)) == len(want)


def test_quantiles_are_within_rank_bounds(spark):
    import math

    d = data_dir("0.01")
    q = {r.player_id: r for r in sessions.approx_speed_quantiles(spark, d).collect()}
    con = duck(d)
    base = sessions._ALL + """SELECT c.player_id, t.speed_kmh FROM time_speed t
      JOIN cur c USING (export_id) WHERE c.player_id IS NOT NULL
      AND t.ts IS NOT NULL AND t.speed_kmh IS NOT NULL"""
    by_player = {}
    for pid, v in con.execute(base).fetchall():
        by_player.setdefault(pid, []).append(v)
    assert set(by_player) == set(q)
    for pid, values in by_player.items():
        values.sort()
        n = len(values)
        r = q[pid]
        assert r.n_samples == n and r.max_kmh == values[-1]
        for p, got in ((0.5, r.p50_kmh), (0.9, r.p90_kmh), (0.99, r.p99_kmh)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n
        assert r.p50_kmh <= r.p90_kmh <= r.p99_kmh <= r.max_kmh

"""Report rewrites and sprint-history merges: replacement and idempotence."""

import math
import os

import pytest
from pyspark.sql import functions as F

from sprintlens.plans import samples, sessions, sprints
from sprintlens.sinks import archive, history, report, speed_sketches
from sprintlens.sources.tables import read_table
from tests.compare import assert_same, duck, rows_of_spark
from tests.conftest import data_dir, data_root


def _tracker(spark, speeds):
    """Made-up exports of a sample a second: ``{export_id: [m/s, ...]}``; times lie just past their millisecond."""
    rows = [
        (export, None, n + 1, 45292.5 + (n + 0.00025) / 86400, float(v)) for export, vs in speeds.items() for n, v in enumerate(vs)
    ]
    return spark.createDataFrame(rows, "export_id long, player_id long, seq long, excel_timestamp double, speed double")


def _sprints(df):
    assert dict(df.dtypes)["export_id"] == "bigint"
    return sorted((r.export_id, r.sprint, r.duration_ms) for r in df.collect())


def test_rerun_replaces_all_earlier_output(spark, scratch_dir):
    out = os.path.join(scratch_dir, "report")
    first = report.run_sprint_report(spark, _tracker(spark, {1: [8, 8, 8], 2: [9, 9]}), out)
    assert _sprints(first) == [(1, 1, 2000), (2, 1, 1000)]
    # A corrected export without any sprint; the other export is not in the run.
    again = report.run_sprint_report(spark, _tracker(spark, {1: [1, 2]}), out)
    assert _sprints(again) == [(2, 1, 1000)]


def test_report_without_any_sprint(spark, scratch_dir):
    out = os.path.join(scratch_dir, "report")
    assert _sprints(report.run_sprint_report(spark, _tracker(spark, {1: [1, 2]}), out)) == []


def test_stopped_run_is_not_seen(spark, scratch_dir):
    out = os.path.join(scratch_dir, "report")
    report.run_sprint_report(spark, _tracker(spark, {1: [8, 8, 8]}), out)
    tables = report.build_report(_tracker(spark, {1: [9, 9]}))
    broken = dict(tables, long_sprints=tables["long_sprints"].withColumn("sprint", F.raise_error(F.lit("stop")).cast("long")))
    with pytest.raises(Exception, match="stop"):
        report.write_report(broken, out)
    schema = tables["sprints"].schema
    assert _sprints(report.read_report(spark, out, "sprints", schema)) == [(1, 1, 2000)]


def test_report_tables_hold_their_rows(spark, scratch_dir):
    out = os.path.join(scratch_dir, "report")
    tracker = _tracker(spark, {1: [8, 8, 1], 2: [1]})
    tables = report.build_report(tracker)
    report.write_report(tables, out)
    for name in report.TABLES + ("status",):
        got = report.read_report(spark, out, name, tables[name].schema)
        assert rows_of_spark(got) == rows_of_spark(tables[name]), name
    sheet = tables["presented_time_speed"]
    assert rows_of_spark(report.read_report(spark, out, "presented_time_speed", sheet.schema)) == rows_of_spark(sheet)
    assert rows_of_spark(report.read_report(spark, out, "raw", tracker.schema)) == rows_of_spark(tracker)


def _want(spark, d):
    cur = sessions.latest_exports(spark, d).select("recording_id", "export_id")
    return rows_of_spark(
        sprints.sprints(spark, d)
        .join(cur, "export_id")
        .select("recording_id", "export_id", "sprint", "start_time", "end_time", "duration_ms")
    )


def test_history_is_idempotent_and_ignores_older_exports(spark, scratch_dir):
    d = data_dir("0.01")
    rec = read_table(spark, d, "recordings").where("delivery = 'typed'")
    tracker = read_table(spark, d, "tracker_samples")
    h = history.SprintHistory(spark, os.path.join(scratch_dir, "history"))
    history.merge_in_order(h, rec, tracker, batches=3)
    want = _want(spark, d)
    assert rows_of_spark(h.table()) == want
    h.merge(rec, tracker)
    assert rows_of_spark(h.table()) == want
    cur_ids = sessions.latest_exports(spark, d).select("export_id")
    older = rec.join(cur_ids, "export_id", "left_anti")
    assert older.count() > 0
    h.merge(older, tracker)
    assert rows_of_spark(h.table()) == want


def test_merge_writes_only_new_exports(spark, scratch_dir):
    h = history.SprintHistory(spark, os.path.join(scratch_dir, "history"))

    def merge(exports, speeds):
        rows = spark.createDataFrame(exports, "recording_id long, export_id long, day int")
        before = h._read("rows", f"{h.COLUMNS}, version long").count()
        h.merge(rows.withColumn("exported_at", F.timestamp_seconds(F.col("day") * 86400)), _tracker(spark, speeds))
        return h._read("rows", f"{h.COLUMNS}, version long").count() - before

    assert h.table().count() == 0
    assert merge([(1, 10, 1), (2, 20, 1)], {10: [8, 8], 20: [8, 8, 8]}) == 2
    assert merge([(1, 11, 2), (2, 20, 1)], {11: [9, 9, 9], 20: [8, 8, 8]}) == 1
    assert _sprints(h.table()) == [(11, 1, 2000), (20, 1, 2000)]
    assert merge([(1, 10, 1)], {10: [8, 8]}) == 0
    # Exported again under the same id, at a later time: read anew, counted once.
    assert merge([(2, 20, 2)], {20: [8, 8]}) == 1
    assert _sprints(h.table()) == [(11, 1, 2000), (20, 1, 1000)]
    # The newest export has no sprint, so its recording has none any more.
    assert merge([(1, 12, 3)], {12: [1, 1]}) == 0
    assert _sprints(h.table()) == [(20, 1, 1000)]


def test_readers_open_few_folders_after_many_merges(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(history, "SNAPSHOT_EVERY", 3)
    h = history.SprintHistory(spark, os.path.join(scratch_dir, "history"))
    for k in range(8):
        rows = spark.createDataFrame([(k % 5, k, k)], "recording_id long, export_id long, day int")
        h.merge(rows.withColumn("exported_at", F.timestamp_seconds(F.col("day") * 86400)), _tracker(spark, {k: [8] * (k + 2)}))
        assert len(h.folders()) <= 3
    assert _sprints(h.table()) == [(k, 1, (k + 1) * 1000) for k in (3, 4, 5, 6, 7)]


def test_season_sketches_stay_within_their_rank_error(spark, scratch_dir):
    d = data_dir("0.01")
    season = {(r.player_id, r.session_date): r for r in speed_sketches.season_speed_sketches(spark, d).collect()}
    current = sessions.current_sessions(spark, d).dropna(subset=["player_id", "session_date"])
    speeds = {}
    for r in samples.complete_samples(spark, d).join(current, "export_id").select("player_id", "session_date", "speed_kmh").collect():
        speeds.setdefault((r.player_id, r.session_date), []).append(r.speed_kmh)
    assert season.keys() == speeds.keys()
    for (player, day), row in season.items():
        values = sorted(v for (p, at), vs in speeds.items() if p == player and at <= day for v in vs)
        assert (row.n_samples, row.max_kmh) == (len(values), values[-1])
        for q, found in ((0.5, row.p50_kmh), (0.9, row.p90_kmh), (0.99, row.p99_kmh)):
            ranks = [k + 1 for k, v in enumerate(values) if v == found]
            assert min(abs(k - math.ceil(q * len(values))) for k in ranks) <= 0.01 * len(values)


def test_a_session_is_sketched_once_and_replaced_when_exported_again(spark, scratch_dir):
    store = speed_sketches.SpeedSketches(spark, os.path.join(scratch_dir, "sketches"))

    def merge(recording, export, day, speeds):
        rows = spark.sql(
            f"SELECT {recording}L AS recording_id, {export}L AS export_id, 7L AS player_id,"
            f" DATE'2024-01-01' + {recording} AS session_date, timestamp_seconds({day} * 86400) AS exported_at"
        )
        store.merge(rows, _tracker(spark, {export: speeds}))
        return [(r.n_samples, r.p50_kmh, r.max_kmh) for r in store.season().orderBy("session_date").collect()]

    assert merge(1, 10, 1, [1, 2, 3]) == [(3, 7.2, 10.8)]
    assert merge(1, 10, 1, [1, 2, 3]) == [(3, 7.2, 10.8)]
    assert merge(2, 20, 1, [5, 5]) == [(3, 7.2, 10.8), (5, 10.8, 18.0)]
    assert merge(1, 11, 2, [4]) == [(1, 14.4, 14.4), (3, 18.0, 18.0)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_archive_matches_sql(spark, folder):
    d = os.path.join(data_root(), folder)
    assert_same(archive.season_sprint_archive(spark, d), duck(d), archive.SEASON_SPRINT_ARCHIVE_SQL)


def test_archive_replaces_recordings_and_tells_what_exports_lack(spark, scratch_dir):
    def run(exports):
        schema = "recording_id long, export_id long, player_id long, session_date date, delivery string, file_name string, exported_at timestamp"
        recordings = spark.createDataFrame([(r, e, 7, None, d, f, None) for r, e, d, f in exports], schema)
        # Made-up lines: one file lacks its speeds, one has an unreadable line.
        lines = [("a.csv", 1, "Speed, Excel Timestamp"), ("a.csv", 2, "8,45292.5"), ("a.csv", 3, "fast,45292.5"), ("b.csv", 1, "Excel Timestamp")]
        tracker = _tracker(spark, {1: [8, 8, 8], 2: [9, 9]})
        tables = archive.build_archive(recordings, tracker, spark.createDataFrame(lines, "file_name string, line_no long, line string"))
        archive.write_archive(tables, os.path.join(scratch_dir, "archive"))
        return [archive.read_archive(spark, os.path.join(scratch_dir, "archive"), name, tables) for name in ("sprints", "exports", "quarantine")]

    found, exports, bad = run([(10, 1, "typed", "x"), (20, 5, "csv", "a.csv"), (30, 6, "csv", "b.csv"), (40, 9, "typed", "y")])
    assert _sprints(found) == [(1, 1, 2000), (5, 1, 0)]
    state = {r.recording_id: (r.has_data, r.has_time, r.has_speed) for r in exports.collect()}
    assert state == {10: (True,) * 3, 20: (True,) * 3, 30: (False, True, False), 40: (False,) * 3}
    assert [(r.recording_id, r.line_no) for r in bad.collect()] == [(20, 3)]
    again, _, bad = run([(10, 2, "typed", "x"), (20, 6, "csv", "b.csv")])
    assert _sprints(again) == [(2, 1, 1000)] and bad.count() == 0

"""Live streams over small invented feeds: closing, lateness and restarts."""

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from sprintlens.streaming import export_ingest, live
from sprintlens.streaming.sources import LIVE_SCHEMA, close_feed

T0 = dt.datetime(2024, 1, 1, 10, 0, 0, tzinfo=dt.timezone.utc)


def _land(spark, landing, rows):
    """Write one arrival file of (recording_id, offset_ms, m/s) samples."""
    data = [
        (rid, 7, T0 + dt.timedelta(milliseconds=ms), v, 150.0, T0 + dt.timedelta(milliseconds=ms + 500))
        for rid, ms, v in rows
    ]
    spark.createDataFrame(data, LIVE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def _sprints(spark, path):
    """(recording, start offset ms, end offset ms) of the sprints in a sink."""
    t0 = F.lit(T0.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")
    rows = spark.read.parquet(path).select(
        "recording_id",
        F.timestamp_diff("MILLISECOND", t0, F.col("start_time")).alias("s"),
        F.timestamp_diff("MILLISECOND", t0, F.col("end_time")).alias("e"),
    )
    return sorted((r.recording_id, r.s, r.e) for r in rows.collect())


def test_slow_samples_close_sprints(spark, scratch_dir):
    landing, out = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    # One sample per arrival file: fast, fast 5 s later, slow, fast 5.001 s on, slow much later.
    for rid, ms, v in [(1, 0, 8.0), (1, 5000, 8.0), (1, 8000, 1.0), (1, 10_001, 8.0), (1, 3_600_000, 1.0)]:
        _land(spark, landing, [(rid, ms, v)])
    sink = live.run_live_sprints(spark, landing, out)
    assert _sprints(spark, sink) == [(1, 0, 5000), (1, 10_001, 10_001)]


def test_restart_neither_loses_nor_repeats(spark, scratch_dir):
    landing, out = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    _land(spark, landing, [(1, 0, 8.0), (1, 300, 8.0), (2, 100, 9.0)])
    _land(spark, landing, [(1, 1300, 8.0), (1, 1300, 8.0)])  # a sample delivered twice
    live.run_live_sprints(spark, landing, out)
    # A late sample (2 minutes) and more data arrive after the first run stopped.
    _land(spark, landing, [(2, 900, 9.0), (1, 120_000, 8.0)])
    _land(spark, landing, [(1, 120_400, 8.0)])
    close_feed(spark, landing)
    sink = live.run_live_sprints(spark, landing, out)
    assert _sprints(spark, sink) == [(1, 0, 1300), (1, 120_000, 120_400), (2, 100, 900)]
    long_sink = live.run_live_long_sprints(spark, sink, out)
    got = sorted((r.recording_id, r.sprint, r.duration_ms) for r in spark.read.parquet(long_sink).collect())
    assert got == [(1, 1, 1300)]
    status = live.latest_per_key(spark.read.parquet(live.run_live_status(spark, landing, out)))
    s = {r.recording_id: (r.n_samples, r.n_fast, r.has_sprints) for r in status.collect()}
    assert s == {1: (5, 5, True), 2: (2, 2, True)}


def test_lines_wait_for_their_header(spark, scratch_dir):
    landing, out = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    schema = "file_name STRING, line_no BIGINT, line STRING"
    # Invented export lines: data arrives before the header, one line twice, one bad value.
    spark.createDataFrame(
        [("a.csv", 2, "45292.5,7.5"), ("a.csv", 3, "45292.6,fast"), ("a.csv", 2, "45292.5,7.5")], schema
    ).coalesce(1).write.mode("append").parquet(landing)
    typed_dir, bad_dir = export_ingest.run_export_ingest(spark, landing, out)
    spark.createDataFrame([("a.csv", 1, "Speed, Excel Timestamp")], schema).coalesce(1).write.mode(
        "append"
    ).parquet(landing)
    export_ingest.run_export_ingest(spark, landing, out)
    typed = export_ingest.read_typed(spark, typed_dir).collect()
    assert [(r.line_no, r.speed, r.excel_timestamp) for r in typed] == [(2, 45292.5, 7.5)]
    bad = export_ingest.read_quarantine(spark, bad_dir).collect()
    assert [(r.line_no, r.reason) for r in bad] == [(3, "bad_value")]
    assert spark.read.parquet(typed_dir).where(F.col("line_no") == 2).count() == 1


def test_open_sprints_per_refresh(spark, scratch_dir):
    landing, out = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    _land(spark, landing, [(1, 0, 8.0), (1, 100, 8.0), (1, 200, 8.0)])
    _land(spark, landing, [(1, 6000, 1.0)])
    snaps = spark.read.parquet(live.run_live_open_sprints(spark, landing, out))
    got = sorted((r.batch_id, r.sprinting, r.sprint_ms) for r in snaps.collect())
    assert got == [(0, True, 200), (1, False, None)]


def test_late_fast_sample_keeps_the_running_sprint(spark, scratch_dir):
    landing, out = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    _land(spark, landing, [(1, t, 8.0) for t in range(60_000, 70_001, 2000)])
    _land(spark, landing, [(1, 1000, 8.0), (1, 70_100, 8.0)])  # the first is a minute late
    snaps = spark.read.parquet(live.run_live_open_sprints(spark, landing, out))
    assert [(r.batch_id, r.sprint_ms) for r in snaps.orderBy("batch_id").collect()] == [(0, 10_000), (1, 10_100)]


def test_a_vest_far_behind_the_others_is_shown(spark, scratch_dir):
    landing, out = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    _land(spark, landing, [(1, 600_000, 8.0), (1, 600_500, 8.0)])
    live.run_live_open_sprints(spark, landing, out)
    _land(spark, landing, [(1, 601_000, 8.0), (2, 0, 8.0), (2, 400, 8.0)])  # vest 2 is ten minutes behind
    _land(spark, landing, [(2, 900, 8.0)])
    snaps = spark.read.parquet(live.run_live_open_sprints(spark, landing, out)).where("recording_id = 2")
    assert [(r.sprinting, r.sprint_ms) for r in snaps.orderBy("batch_id").collect()] == [(True, 400), (True, 900)]


def test_silent_vest_stops_sprinting(spark, scratch_dir):
    landing, out = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    _land(spark, landing, [(1, 0, 8.0), (1, 500, 8.0)])
    live.run_live_open_sprints(spark, landing, out, silent_after_ms=1)
    time.sleep(2)
    _land(spark, landing, [(2, 0, 1.0)])
    snaps = spark.read.parquet(live.run_live_open_sprints(spark, landing, out, silent_after_ms=1))
    rows = snaps.where("recording_id = 1").orderBy("batch_id").collect()
    assert [r.sprinting for r in rows] == [True, False] and rows[-1].sprint_start is None


def test_lines_without_a_header_are_quarantined_at_the_end(spark, scratch_dir):
    landing, out = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    schema = "file_name STRING, line_no BIGINT, line STRING"
    # Invented lines: one file has no header, the other's comes last and its lines in many pieces.
    pieces = [[("a.csv", n, f"{n}"), ("b.csv", n, f"{n}.5"), ("b.csv", 2, "2.5")] for n in (2, 3, 4)] + [[("b.csv", 1, "Speed")]]
    for piece in pieces:
        spark.createDataFrame(piece, schema).coalesce(1).write.mode("append").parquet(landing)
        typed_dir, bad_dir = export_ingest.run_export_ingest(spark, landing, out)
    for _ in range(2):
        export_ingest.close_export_ingest(spark, out)
    assert sorted((r.line_no, r.speed) for r in export_ingest.read_typed(spark, typed_dir).collect()) == [(2, 2.5), (3, 3.5), (4, 4.5)]
    bad = export_ingest.read_quarantine(spark, bad_dir).collect()
    assert sorted((r.file_name, r.line_no, r.reason) for r in bad) == [("a.csv", n, "field_count") for n in (2, 3, 4)]

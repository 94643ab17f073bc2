"""End-to-end report of a small hand-made export, read from a CSV file.

The trace is invented: each serial sits 0.25 ms past its millisecond, and
each row sits on one side of a threshold (rounded speed, gap, duration).
"""

import os

from pyspark.sql import functions as F

from sprintlens.functions import format_millis, millis_text
from sprintlens.plans.presented import SHEETS, _widths, present_sprints
from sprintlens.sinks.report import build_csv_report
from sprintlens.sources.csv_files import read_export_files

GOLDEN_CSV = """Excel Timestamp, Speed
45292.4166666696,6.0
45292.4166678270,6.9998
45292.4166689844,6.9999
45292.4166701418,7.0
45292.4166712992,5.0
45292.4166724566,
,9.0
45292.4166805584,8.0
45292.4167384404,7.5
45292.4167500029,7.25
45292.4168981510,9.0
45292.4170138918,7.1
45292.4170717622,7.2
"""

DAY = "2024-01-01 "


def _report(spark, tmp):
    path = os.path.join(tmp, "golden session.csv")
    with open(path, "w") as fh:
        fh.write(GOLDEN_CSV)
    return build_csv_report(read_export_files(spark, path))


def test_time_speed_keeps_every_row(spark, scratch_dir):
    t = _report(spark, scratch_dir)
    rows = t["time_speed"].orderBy("seq").collect()
    assert len(rows) == 13
    assert rows[0].file_name.endswith("/golden session.csv")
    assert rows[5].speed_kmh is None and rows[5].ts is not None
    assert rows[6].ts is None and rows[6].speed_kmh == 32.4


def test_sprint_samples(spark, scratch_dir):
    t = _report(spark, scratch_dir)
    got = [
        (r.t, r.speed_kmh, r.sprint, r.n)
        for r in t["sprint_samples"]
        .select(
            format_millis(F.col("ts")).alias("t"), "speed_kmh", "sprint",
            millis_text(F.col("to_next_ms")).alias("n"),
        )
        .orderBy("sprint", "t")
        .collect()
    ]
    assert got == [
        (DAY + "10:00:00.200", 25.2, 1, "0.100"),
        (DAY + "10:00:00.300", 25.2, 1, "0.900"),
        (DAY + "10:00:01.200", 28.8, 1, "0.000"),
        (DAY + "10:00:06.201", 27.0, 2, "0.999"),
        (DAY + "10:00:07.200", 26.1, 2, "0.000"),
        (DAY + "10:00:20.000", 32.4, 3, "0.000"),
        (DAY + "10:00:30.000", 25.56, 4, "5.000"),
        (DAY + "10:00:35.000", 25.92, 4, "0.000"),
    ]


def test_sprints_and_long_sprints(spark, scratch_dir):
    t = _report(spark, scratch_dir)
    sheet = present_sprints(t["sprints"], "file_name").orderBy("row_no").collect()
    assert [(r.Sprint, r.Start_time, r.End_time, r.Total_time) for r in sheet] == [
        ("Sprint 1", DAY + "10:00:00.200", DAY + "10:00:01.200", "1.000"),
        ("Sprint 2", DAY + "10:00:06.201", DAY + "10:00:07.200", "0.999"),
        ("Sprint 3", DAY + "10:00:20.000", DAY + "10:00:20.000", "0.000"),
        ("Sprint 4", DAY + "10:00:30.000", DAY + "10:00:35.000", "5.000"),
    ]
    assert sorted(r.sprint for r in t["long_sprints"].collect()) == [1, 4]
    widths = _widths(
        present_sprints(t["sprints"], "file_name"), *SHEETS["sprints"], key="file_name"
    ).collect()
    assert [r.width for r in widths] == [10, 25, 25, 12]


def test_file_profile(spark, scratch_dir):
    t = _report(spark, scratch_dir)
    f = t["files"].first()
    assert (f.n_rows, f.n_quarantined, f.has_time, f.has_speed) == (13, 0, True, True)
    assert f.columns == ["Excel Timestamp", "Speed"]

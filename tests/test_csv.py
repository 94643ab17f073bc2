"""Raw export lines with degraded content (all lines invented for the tests)."""

from sprintlens.sinks.report import build_csv_report
from sprintlens.sources import export_lines as el

SCHEMA = "file_name STRING, line_no BIGINT, line STRING"


def _lines(spark, files):
    rows = []
    for name, text in files.items():
        for i, line in enumerate(text.split("\n"), start=1):
            rows.append((name, i, line))
    return spark.createDataFrame(rows, SCHEMA)


def test_layouts_reasons_and_profiles(spark):
    files = {
        "a.csv": "﻿Speed ,  Excel Timestamp, Odometer, Extra\n7.5,45292.5,1,2\nNA,45292.6,,\n",
        "b.csv": "Excel Timestamp, speed\n45292.5,8.0\n45292.6,fast\n45292.7,7,5\n",
        "c.csv": "Excel Timestamp, Speed",
        "d.csv": "Latitude, Speed\n1e-3,+.5\n",
    }
    lines = _lines(spark, files)
    typed, bad = el.parse_export_lines(lines.unionByName(lines.limit(2)))
    t = {(r.file_name, r.line_no): r for r in typed.collect()}
    assert t[("a.csv", 2)].speed == 7.5 and t[("a.csv", 2)].excel_timestamp == 45292.5
    assert t[("a.csv", 2)].odometer == 1.0 and t[("a.csv", 2)].other == {"Extra": 2.0}
    assert t[("a.csv", 3)].speed is None and t[("a.csv", 3)].other == {"Extra": None}
    assert t[("b.csv", 2)].speed is None and t[("b.csv", 2)].other == {"speed": 8.0}
    assert t[("d.csv", 2)].latitude == 0.001 and t[("d.csv", 2)].speed == 0.5
    assert sorted((r.file_name, r.line_no, r.reason) for r in bad.collect()) == [
        ("b.csv", 3, "bad_value"),
        ("b.csv", 4, "field_count"),
    ]
    prof = {r.file_name: r for r in el.profile(lines).collect()}
    assert prof["a.csv"].columns == ["Speed", "Excel Timestamp", "Odometer", "Extra"]
    assert (prof["b.csv"].n_rows, prof["b.csv"].n_quarantined, prof["b.csv"].has_speed) == (3, 2, False)
    assert prof["c.csv"].n_rows == 0 and prof["c.csv"].has_time


def test_files_without_time_or_speed_get_no_sprints(spark):
    files = {
        "fast.csv": "Excel Timestamp,Speed\n45292.5,8.0\n45292.50001,8.0\n",
        "lower.csv": "Excel Timestamp,speed\n45292.5,8.0\n45292.50001,8.0\n",
    }
    t = build_csv_report(_lines(spark, files))
    assert sorted(r.file_name for r in t["sprints"].collect()) == ["fast.csv"]
    flags = {r.file_name: r.complete for r in t["files"].collect()}
    assert flags == {"fast.csv": True, "lower.csv": False}
    assert t["time_speed"].where("file_name = 'lower.csv'").count() == 2


def test_line_numbers_across_file_splits(spark, scratch_dir):
    import os

    from sprintlens.sources.csv_files import read_export_files

    path = os.path.join(scratch_dir, "long export.csv")
    with open(path, "w") as fh:
        fh.write("Excel Timestamp,Speed\n")
        for i in range(2, 6001):
            fh.write(f"{45292 + i / 864000:.10f},{i % 9}.0\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        assert spark.read.text(path).rdd.getNumPartitions() > 4
        rows = read_export_files(spark, path).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    by_no = {r.line_no: r.line for r in rows}
    assert sorted(by_no) == list(range(1, 6001))
    assert by_no[1] == "Excel Timestamp,Speed"
    assert all(by_no[i].endswith(f",{i % 9}.0") for i in range(2, 6001))
    assert {r.file_name for r in rows} == {path}


def test_same_names_in_two_folders_stay_apart(spark, scratch_dir):
    import os

    from sprintlens.sources.csv_files import read_export_files

    names = ["a+b.csv", "50% load.csv", "two words.csv"]
    paths = [os.path.join(scratch_dir, folder, name) for folder in ("s1", "s2") for name in names]
    for n, path in enumerate(paths):
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as out:
            out.write(f"Excel Timestamp,Speed\n45292.{n + 1},7.5\n45292.9,8.5\n")
    rows = read_export_files(spark, [os.path.join(scratch_dir, folder) for folder in ("s1", "s2")]).collect()
    assert sorted({r.file_name for r in rows}) == sorted(paths)
    assert len(rows) == 3 * len(paths)

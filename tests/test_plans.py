"""Plan shape: pushed-down filters, pruned scans, no Python in batch plans, shared shuffles."""

import re

import pytest

from sprintlens.plans import common, motion, pitch, presented, samples, sessions, sprint_detail, sprints, workload
from tests.conftest import data_dir


def _executed(df) -> str:
    """The final adaptive plan after running the query."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


def _formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


def test_speed_filter_and_columns_reach_the_scan(spark):
    plan = _formatted(sprints.sprints(spark, data_dir("0.001")))
    assert "GreaterThanOrEqual(speed," in plan
    assert "ReadSchema: struct<export_id:bigint,seq:bigint,excel_timestamp:double,speed:double>" in plan


def test_batch_plans_have_no_python(spark):
    d = data_dir("0.001")
    for df in (
        sprints.sprints(spark, d),
        samples.sprint_samples(spark, d),
        sessions.player_season_report(spark, d),
    ):
        plan = _formatted(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_samples_are_scanned_and_shuffled_once(spark):
    plan = _executed(samples.sprint_samples(spark, data_dir("0.001")))
    assert plan.count("FileScan parquet") == 1
    assert "ReusedExchange" in plan


def test_windows_are_partitioned(spark):
    plan = _formatted(samples.sprint_samples(spark, data_dir("0.001")))
    assert "SinglePartition" not in plan


def test_session_reports_scan_each_table_once(spark):
    d = data_dir("0.001")
    plan = _executed(sessions.player_season_report(spark, d))
    for table in ("players", "recordings", "tracker_samples"):
        assert plan.count(f"{table}.parquet") == 1, table
    plan = _executed(sprints.sprints(spark, d))
    assert plan.count("FileScan parquet") == 1


def test_ordered_samples_are_scanned_and_shuffled_once(spark):
    for query in (samples.signal_gaps, samples.out_of_order_exports, workload.peak_running_periods):
        plan = _executed(query(spark, data_dir("0.001")))
        assert plan.count("FileScan parquet") == 1, query.__name__
        assert "ReusedExchange" in plan, query.__name__


IN_ORDER = [
    motion.regular_samples,
    workload.peak_running_periods,
    motion.speed_spike_filter,
    workload.sprint_speed_zones,
    pitch.pitch_heatmap,
    motion.acceleration_efforts,
    pitch.places_by_second,
    sprint_detail.timed_lines,
    samples.signal_gaps,
    samples.out_of_order_exports,
]


@pytest.mark.parametrize("query", IN_ORDER)
def test_more_samples_get_more_tasks(spark, monkeypatch, query):
    monkeypatch.setattr(common, "TASK_SAMPLES", 50)
    d = data_dir("0.001")
    least = common.tracker(spark, d).count() / 50
    assert least > 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    by_slice = re.findall(r"Exchange hashpartitioning\([^\n]*(?:slice|_b)#\d+L?, (\d+)\), (\w+)", _executed(query(spark, d)))
    assert by_slice
    assert all(int(tasks) >= least and kind == "REPARTITION_BY_NUM" for tasks, kind in by_slice), by_slice


def test_workload_lines_get_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(common, "TASK_SAMPLES", 50)
    d = data_dir("0.001")
    least = common.tracker(spark, d).count() / 50
    plan = _executed(workload.session_workload_report(spark, d))
    dealt = re.findall(r"_b#\d+L?, (\d+)\), REPARTITION_BY_NUM", plan)
    assert dealt and all(int(tasks) >= least for tasks in dealt)


def test_repeated_lines_are_counted_in_one_scan(spark):
    assert _executed(samples.duplicate_sample_rows(spark, data_dir("0.001"))).count("FileScan parquet") == 1


def test_widths_read_all_samples_once_and_fast_ones_once(spark):
    plan = _executed(presented.column_widths(spark, data_dir("0.001")))
    assert plan.count("FileScan parquet") == 2


def test_workload_reads_all_samples_once_and_fast_ones_once(spark):
    plan = _executed(workload.session_workload_report(spark, data_dir("0.001")))
    assert plan.count("tracker_samples.parquet") == 2

"""Invariants the sample and sprint tables keep on the stored tables."""

from pyspark.sql import functions as F

from sprintlens.plans import samples, sprints
from sprintlens.sources.tables import read_table
from tests.compare import rows_of_spark
from tests.conftest import data_dir


def test_an_export_alone_gives_its_rows_of_the_full_run(spark, scratch_dir):
    import os

    d = data_dir("0.01")
    export = read_table(spark, d, "tracker_samples").groupBy("export_id").count().orderBy(
        F.desc("count")
    ).first()["export_id"]
    alone_dir = os.path.join(scratch_dir, "one")
    os.makedirs(alone_dir)
    read_table(spark, d, "tracker_samples").where(F.col("export_id") == export).write.parquet(
        os.path.join(alone_dir, "tracker_samples.parquet")
    )
    full = sprints.sprints(spark, d).where(F.col("export_id") == export)
    assert rows_of_spark(sprints.sprints(spark, alone_dir)) == rows_of_spark(full)


def test_sample_and_sprint_laws(spark):
    d = data_dir("0.01")
    s = sprints.sprints(spark, d)
    long_rows = sprints.long_sprints(spark, d)
    assert long_rows.where("duration_ms < 1000").count() == 0
    assert long_rows.join(s, list(s.columns), "left_anti").count() == 0

    gaps = samples.sample_gaps(spark, d)
    assert gaps.where("gap_ms < 0").count() == 0
    nulls = gaps.groupBy("export_id").agg(F.count_if(F.col("gap_ms").isNull()).alias("n"))
    assert nulls.where("n != 1").count() == 0

    status = samples.recording_status(spark, d)
    assert status.where("n_fast > n_complete OR n_complete > n_samples").count() == 0
    with_sprints = s.select("export_id").distinct()
    flagged = status.where("has_sprints").select("export_id")
    assert rows_of_spark(flagged) == rows_of_spark(with_sprints)

    assert sprints.sprint_recovery_gaps(spark, d).where("recovery_ms <= 5000").count() == 0
    assert samples.duplicate_sample_rows(spark, d).where(
        "n_shared_time = 1 OR n_repeated_rows < 0"
    ).count() == 0
    assert samples.out_of_order_exports(spark, d).where("max_back_ms <= 0").count() == 0


def test_threshold_sweep_laws(spark):
    d = data_dir("0.01")
    sweep = {(r.export_id, r.min_kmh): r for r in sprints.sprint_threshold_sweep(spark, d).collect()}
    levels = sorted({k[1] for k in sweep})
    for export in {k[0] for k in sweep}:
        fast = [sweep[(export, t)].n_fast for t in levels]
        assert fast == sorted(fast, reverse=True)
        for t in levels:
            r = sweep[(export, t)]
            assert (r.n_sprints == 0) == (r.n_fast == 0)
    base = {(r.export_id): (r.n_sprints, r.n_long) for r in sprints.sprints(spark, d).groupBy("export_id").agg(
        F.count(F.lit(1)).alias("n_sprints"), F.count_if(F.col("duration_ms") >= 1000).alias("n_long")
    ).collect()}
    for (export, t), r in sweep.items():
        if t == 25.2:
            assert (r.n_sprints, r.n_long) == base.get(export, (0, 0))


def test_partition_count_does_not_change_results(spark):
    d = data_dir("0.001")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows_of_spark(samples.sprint_samples(spark, d))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = rows_of_spark(samples.sprint_samples(spark, d))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert one == many

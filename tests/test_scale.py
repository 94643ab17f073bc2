"""Long recordings spanning many slices give the known sprint counts."""

from pyspark.sql import functions as F

from sprintlens.config import DEFAULT
from sprintlens.operators.sessionize import number_sprints, sprint_table
from sprintlens.sources.tracker import typed_samples
from tests.scale_trace import scale_tracker


def test_known_counts_on_long_recordings(spark):
    tracker = scale_tracker(spark, recordings=2)
    fast = typed_samples(tracker, fast_only=True)
    numbered = number_sprints(fast, ["export_id"], DEFAULT)
    sprints = sprint_table(numbered, ["export_id"], DEFAULT)
    per = {
        r.export_id: (r.n, r.long, r.top)
        for r in sprints.groupBy("export_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("duration_ms") >= 1000).alias("long"),
            F.max("sprint").alias("top"),
        )
        .collect()
    }
    assert per == {1: (240, 120, 240), 2: (240, 120, 240)}
    assert fast.count() == 2 * 3120
    durations = sorted({r.duration_ms for r in sprints.select("duration_ms").distinct().collect()})
    assert durations == [400, 2000]

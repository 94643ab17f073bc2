"""Sprint numbering: ordering modes, slice stitching and invariants."""

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sprintlens.config import SprintParams
from sprintlens.functions import ms_to_timestamp
from sprintlens.operators.sessionize import number_sprints, sprint_table

BASE_MS = 1_704_103_200_000  # 2024-01-01 10:00:00


def _frame(spark, rows):
    df = spark.createDataFrame(rows, "k BIGINT, seq BIGINT, ms BIGINT")
    return df.select("k", "seq", ms_to_timestamp(F.col("ms") + F.lit(BASE_MS)).alias("ts"))


def brute_force(rows, max_gap, order="time"):
    """Plain Python sprint numbering: (k, seq) -> (sprint, gap, to_next)."""
    out = {}
    by_key = {}
    for k, seq, ms in rows:
        by_key.setdefault(k, []).append((seq, ms))
    for k, items in by_key.items():
        items.sort(key=(lambda r: (r[1], r[0])) if order == "time" else (lambda r: r[0]))
        sprint, prev = 0, None
        numbered = []
        for seq, ms in items:
            gap = None if prev is None else ms - prev
            if gap is None or gap > max_gap:
                sprint += 1
            numbered.append([seq, ms, sprint, gap])
            prev = ms
        for i, (seq, ms, s, gap) in enumerate(numbered):
            nxt = numbered[i + 1] if i + 1 < len(numbered) else None
            to_next = nxt[1] - ms if nxt and nxt[2] == s else 0
            out[(k, seq)] = (s, gap, to_next)
    return out


def _check(spark, rows, params):
    got = number_sprints(_frame(spark, rows), ["k"], params).collect()
    want = brute_force(rows, params.max_gap_ms, params.order)
    assert len(got) == len(want)
    for r in got:
        assert (r.sprint, r.gap_ms, r.to_next_ms) == want[(r.k, r.seq)], r


def test_out_of_order_rows_both_modes(spark):
    # Four fast samples whose times in file order are 10, 0, 1 and 7 s.
    rows = [(1, 1, 10_000), (1, 2, 0), (1, 3, 1_000), (1, 4, 7_000)]
    df = _frame(spark, rows)
    t = number_sprints(df, ["k"], SprintParams())
    assert sorted((r.sprint, r.seq, r.to_next_ms) for r in t.collect()) == [
        (1, 2, 1000), (1, 3, 0), (2, 1, 0), (2, 4, 3000)
    ]
    f = number_sprints(df, ["k"], SprintParams(order="input"))
    assert sorted((r.seq, r.sprint, r.to_next_ms) for r in f.collect()) == [
        (1, 1, -10_000), (2, 1, 1000), (3, 1, 0), (4, 2, 0)
    ]
    spans = sprint_table(f, ["k"]).orderBy("sprint").collect()
    assert [(r.sprint, r.duration_ms) for r in spans] == [(1, 10_000), (2, 0)]


def test_gap_boundaries(spark):
    rows = [(1, 1, 0), (1, 2, 5000), (1, 3, 10_001), (1, 4, 10_001), (2, 1, 0)]
    got = {(r.k, r.seq): (r.sprint, r.to_next_ms) for r in number_sprints(_frame(spark, rows), ["k"]).collect()}
    assert got == {(1, 1): (1, 5000), (1, 2): (1, 0), (1, 3): (2, 0), (1, 4): (2, 0), (2, 1): (1, 0)}


@settings(max_examples=8, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 3), st.integers(0, 60_000)), min_size=1, max_size=120
    ),
    st.sampled_from([700, 3_000, 50_000]),
    st.sampled_from(["time", "input"]),
)
def test_slices_do_not_change_results(spark, samples, bucket_ms, order):
    rows = [(k, i, ms) for i, (k, ms) in enumerate(samples)]
    params = SprintParams(max_gap_ms=2_000, bucket_ms=bucket_ms, bucket_rows=7, order=order)
    _check(spark, rows, params)


def test_long_recording_across_many_slices(spark):
    rng = random.Random(11)
    rows, ms = [], 0
    for seq in range(4000):
        ms += rng.choice([100, 100, 100, 300, 4_900, 5_000, 5_001, 40_000])
        rows.append((7, seq, ms))
    rows += [(7, 5000 + i, rows[i * 37][2]) for i in range(50)]  # shared times
    _check(spark, rows, SprintParams(bucket_ms=60_000, bucket_rows=64))
    _check(spark, rows, SprintParams(bucket_ms=60_000, bucket_rows=64, order="input"))


def test_invariants(spark):
    rng = random.Random(5)
    rows = [(k, s, rng.randint(0, 200_000)) for k in range(3) for s in range(300)]
    numbered = number_sprints(_frame(spark, rows), ["k"], SprintParams(bucket_ms=10_000))
    sprints = {(r.k, r.sprint): r.duration_ms for r in sprint_table(numbered, ["k"]).collect()}
    sums = {}
    for r in numbered.collect():
        sums[(r.k, r.sprint)] = sums.get((r.k, r.sprint), 0) + r.to_next_ms
        assert r.to_next_ms >= 0
    assert sums == sprints
    for k in range(3):
        nums = sorted(s for kk, s in sprints if kk == k)
        assert nums == list(range(1, len(nums) + 1))


def test_timestamps_are_naive(spark):
    df = number_sprints(_frame(spark, [(1, 1, 0)]), ["k"])
    assert df.first().ts == dt.datetime(2024, 1, 1, 10, 0)

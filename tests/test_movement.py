"""Phases and encounters against brute force."""

import random
from itertools import combinations

import numpy as np
import pytest

from sprintlens.operators.encounters import encounters
from sprintlens.plans import phases, samples
from tests.conftest import data_dir


def total_cost(values, cuts, phase_cost):
    return sum(phase_cost + ((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in zip(cuts, cuts[1:]))


def test_cuts_are_the_cheapest_of_all():
    draw = np.random.default_rng(1)
    for n in range(1, 11):
        values = draw.choice([2.0, 9.0], n) + draw.normal(size=n)
        every = [[0, *inner, n] for k in range(n) for inner in combinations(range(1, n), k)]
        best = min(total_cost(values, cuts, 8.0) for cuts in every)
        assert total_cost(values, phases.cheapest_cuts(values, 8.0), 8.0) == pytest.approx(best)


def test_known_phases_are_found():
    draw = np.random.default_rng(2)  # made-up warm-up, half, break and half
    values = np.concatenate([draw.normal(pace, 1, minutes) for pace, minutes in ((5, 15), (10, 45), (1, 15), (9, 45))])
    assert phases.cheapest_cuts(values, phases.PHASE_COST) == [0, 15, 60, 75, 120]


def test_each_minute_lies_in_one_phase(spark):
    found = phases.session_phases(spark, data_dir("0.001")).orderBy("export_id", "phase").collect()
    minutes = phases.minute_paces(samples.complete_samples(spark, data_dir("0.001"))).collect()
    for m in minutes:
        assert sum(p.export_id == m.export_id and p.first_minute <= m.minute <= p.last_minute for p in found) == 1
    assert {p.export_id for p in found} == {m.export_id for m in minutes}


def test_encounters_equal_all_pairs(spark):
    draw = random.Random(3)
    places = [
        (team, export, export // 2, second, draw.uniform(-12, 12), draw.uniform(-12, 12))
        for team in ("a", "b") for export in range(12) for second in range(8)
    ]
    places = [(team, export + 100 * (team == "b"), *rest) for team, export, *rest in places]
    want = {}
    for p, q in combinations(places, 2):
        apart = np.hypot(p[4] - q[4], p[5] - q[5])
        if p[0] == q[0] and p[3] == q[3] and p[2] != q[2] and apart <= 5:
            want.setdefault(tuple(sorted((p[1], q[1]))), []).append((p[3], apart))
    table = spark.createDataFrame(places, "team string, export_id long, player_id long, second long, north double, east double")
    found = {(r.export_a, r.export_b): (r.n_seconds, r.first_second, r.closest_m) for r in encounters(table).collect()}
    assert found == {k: (len(v), min(s for s, _ in v), pytest.approx(min(m for _, m in v))) for k, v in want.items()}
    dealt = encounters(table, tasks=300)
    assert sorted(dealt.collect()) == sorted(encounters(table).collect())
    assert ", 300), REPARTITION_BY_NUM" in dealt._jdf.queryExecution().executedPlan().toString()

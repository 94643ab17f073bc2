"""Similar runs against a plain comparison of all pairs."""

import math
import random
from functools import cache

import numpy as np
import pytest

from sprintlens.operators.similar_curves import frechet_distances, nearest_of_others
from sprintlens.plans.similar_routes import long_sprint_curves, similar_sprint_routes
from tests.conftest import data_dir

CURVES = "owner long, curve long, points array<struct<north: double, east: double>>"


def plain_distance(a, b):
    @cache
    def walk(i, j):
        apart = math.dist(a[i], b[j])
        ways = [walk(x, y) for x, y in ((i - 1, j), (i, j - 1), (i - 1, j - 1)) if x >= 0 and y >= 0]
        return max(apart, min(ways)) if ways else apart

    return walk(len(a) - 1, len(b) - 1)


def check(rows, found):
    """``rows`` are ``owner, curve, points``, ``found`` the answers for all of them."""
    curves = {(owner, curve): tuple(map(tuple, points)) for owner, curve, points in rows}
    answers = {(r[0], r[1]): ((r[2], r[3]), r[4]) for r in found}
    assert len(answers) == len(found)
    assert set(answers) == {k for k in curves if any(o[0] != k[0] for o in curves)}
    for run, (other, distance) in answers.items():
        assert other[0] != run[0]
        assert distance == pytest.approx(plain_distance(curves[run], curves[other]), abs=1e-6)
        least = min(plain_distance(curves[run], points) for o, points in curves.items() if o[0] != run[0])
        assert distance == pytest.approx(least, abs=1e-6)


def drawn_curve(draw, steps, pace):
    north = east = 0.0
    points = [(north, east)]
    for _ in range(steps):
        north, east = north + draw.gauss(pace, 0.3), east + draw.gauss(0, 0.5)
        points += [(north, east)] * draw.choice([1, 1, 2])
    return points


def test_distances_equal_the_definition():
    draw = random.Random(1)
    curves = [drawn_curve(draw, draw.randrange(0, 12), 0.8) for _ in range(600)]
    a, b = curves[:300], curves[300:]
    found = frechet_distances(*[[np.array([complex(*p) for p in c]) for c in side] for side in (a, b)])
    assert found == pytest.approx([plain_distance(x, y) for x, y in zip(a, b)])


def test_nearest_equals_all_pairs(spark):
    draw = random.Random(2)
    rows = [(k % 7, k, drawn_curve(draw, draw.randrange(1, 9), draw.choice([-0.8, 0.1, 0.8]))) for k in range(90)]
    rows += [(k % 3, 100 + k, rows[5][2]) for k in range(6)]  # the same run again and again
    rows += [(8, 200 + k, [(0.0, 0.0)] * (k + 2)) for k in range(3)]  # one owner standing still
    rows += [(9, 300, [(0.0, 0.0), (5e6, 1e6)]), (9, 301, [(0.0, 0.0), (300.0, -900.0)])]  # lost positions
    check(rows, nearest_of_others(spark.createDataFrame(rows, CURVES)).collect())


def test_one_owner_or_none_has_no_answer(spark):
    rows = [(1, k, [(0.0, 0.0), (1.0, float(k))]) for k in range(3)]
    assert nearest_of_others(spark.createDataFrame(rows, CURVES)).count() == 0
    assert nearest_of_others(spark.createDataFrame([], CURVES)).count() == 0


def test_routes_of_stored_sprints(spark):
    rows = long_sprint_curves(spark, data_dir("0.001")).collect()
    check(rows, similar_sprint_routes(spark, data_dir("0.001")).collect())

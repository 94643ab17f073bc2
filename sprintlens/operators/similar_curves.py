"""The most similar curve of another owner, by discrete Fréchet distance."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from sprintlens.session import stored

#: Width in metres of the finest grid; each further level doubles it.
FINEST_M = 1 / 16
#: The last level has one cell for everything; the one before it is 512 m wide.
LAST_LEVEL = 14
#: Curves compared first with each one, from the finest cells shared with another owner.
FIRST_TRIED = 4
#: Most parts that the curves of one cell are dealt into.
MOST_PARTS = 64
#: Pairs of curves walked at a time.
PAIRS = 256


def walked_together(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Discrete Fréchet distance of each row of ``a`` to the same row of ``b``; points are complex numbers.

    Steps along the diagonals of the table of point pairs, all rows at once.
    """
    n, m = a.shape[1], b.shape[1]
    before, last = np.full((len(a), n + 1), np.inf), np.full((len(a), n + 1), np.inf)
    before[:, 0] = 0
    for k in range(n + m - 1):
        low, high = max(0, k - m + 1), min(n - 1, k) + 1
        apart = np.abs(a[:, low:high] - b[:, k - high + 1 : k - low + 1][:, ::-1])
        so_far = np.minimum(np.minimum(last[:, low:high], last[:, low + 1 : high + 1]), before[:, low:high])
        here = np.full_like(last, np.inf)
        here[:, low + 1 : high + 1] = np.maximum(apart, so_far)
        before, last = last, here
    return last[:, n]


def frechet_distances(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Discrete Fréchet distances of pairs of curves, each an array of complex points.

    Curves of similar length are walked together. Shorter ones wait at their
    last point, which changes no distance.
    """

    def level(curves: list[np.ndarray]) -> np.ndarray:
        steps = np.arange(max(map(len, curves)))
        return np.stack([c[np.minimum(steps, len(c) - 1)] for c in curves])

    out = np.empty(len(a))
    order = np.argsort([max(len(x), len(y)) for x, y in zip(a, b)])
    for start in range(0, len(order), PAIRS):
        part = order[start : start + PAIRS]
        out[part] = walked_together(level([a[k] for k in part]), level([b[k] for k in part]))
    return out


@F.pandas_udf(DoubleType())
def frechet(a: pd.Series, b: pd.Series) -> pd.Series:
    """Distance of two curves, each a flat array of north and east in turn."""
    sides = [[np.ascontiguousarray(points, float).view(complex) for points in side] for side in (a, b)]
    return pd.Series(frechet_distances(*sides))


def marks(points: str) -> Column:
    """Numbers that differ between two curves by no more than their Fréchet distance.

    They are the end point, and how far the curve reaches in eight directions.
    """
    end = F.element_at(points, -1)
    slope = 0.5**0.5
    axes = [
        F.transform(points, lambda p: p["north"]),
        F.transform(points, lambda p: p["east"]),
        F.transform(points, lambda p: (p["north"] + p["east"]) * slope),
        F.transform(points, lambda p: (p["north"] - p["east"]) * slope),
    ]
    return F.array(end["north"], end["east"], *[f(axis) for axis in axes for f in (F.array_min, F.array_max)])


def other_run(low: Column, high: Column, owner: Column) -> Column:
    """Whichever of two runs is not the owner's; null if both are."""
    return F.when(low["owner"] != owner, low).when(high["owner"] != owner, high)


def shapes(curves: DataFrame) -> DataFrame:
    """``low, high, points, flat, marks``: each distinct curve once, with its smallest and largest run.

    A run is an ``owner`` and a ``curve``; ``low`` also serves as the shape's id.
    """
    run = F.struct("owner", "curve")
    found = curves.groupBy("points").agg(F.min(run).alias("low"), F.max(run).alias("high"))
    flat = F.flatten(F.transform("points", lambda p: F.array(p["north"], p["east"])))
    return found.select("low", "high", "points", flat.alias("flat"), marks("points").alias("marks"))


def measured(pairs: DataFrame, known: DataFrame) -> DataFrame:
    """``id, run, distance`` from ``id, other, run``, where ``id`` and ``other`` name shapes."""
    a = known.select(F.col("low").alias("id"), F.col("flat").alias("flat_a"))
    b = known.select(F.col("low").alias("other"), F.col("flat").alias("flat_b"))
    return pairs.join(b, "other").join(a, "id").select("id", "run", frechet("flat_a", "flat_b").alias("distance"))


def first_tries(known: DataFrame) -> DataFrame:
    """``id, other, run``: a few likely neighbours of every shape that only one owner has.

    Shapes are filed by their marks in grids of every width. A cell keeps only
    its smallest and largest run, so a crowded one is no burden. The last
    grid's only cell gives every shape some other owner's run, if there is one.
    """
    width = F.pow(F.lit(2.0), F.col("level")) * FINEST_M
    cell = F.when(F.col("level") < LAST_LEVEL, F.transform("marks", lambda m: F.floor(m / width)))
    filed = known.select("low", "high", "marks", F.explode(F.sequence(F.lit(0), F.lit(LAST_LEVEL))).alias("level"))
    filed = filed.select("low", "high", "level", F.coalesce(cell, F.array().cast("array<bigint>")).alias("cell"))
    ends = filed.groupBy("level", "cell").agg(
        F.min(F.struct(F.col("low").alias("run"), F.col("low").alias("other"))).alias("first"),
        F.max(F.struct(F.col("high").alias("run"), F.col("low").alias("other"))).alias("last"),
    )
    owner = F.col("low.owner")
    met = F.when(F.col("first.run.owner") != owner, F.col("first")).when(F.col("last.run.owner") != owner, F.col("last"))
    tried = filed.where("low.owner = high.owner").join(ends, ["level", "cell"]).select("low", "level", met.alias("met")).where("met is not null")
    finest = tried.groupBy("low", "met").agg(F.min("level").alias("level")).groupBy("low").agg(
        F.slice(F.array_sort(F.collect_list(F.struct("level", "met"))), 1, FIRST_TRIED).alias("tries")
    )
    return finest.select(F.col("low").alias("id"), F.explode("tries.met").alias("met")).select("id", "met.other", "met.run")


def end_cells(reach: Column) -> list[Column]:
    """First and last cell to look into along each axis, for the end point of ``marks`` and the grid ``level``."""
    width = F.pow(F.lit(2.0), F.col("level")) * FINEST_M
    one_cell = F.col("level") == LAST_LEVEL
    return [
        F.when(one_cell, 0).otherwise(F.floor((F.col("marks")[axis] + way * reach) / width))
        for axis in (0, 1) for way in (-1, 1)
    ]


def within_reach(known: DataFrame, reaches: DataFrame) -> DataFrame:
    """``id, other, run``: for each ``id, reach``, the shapes that their marks let be so near.

    End points are filed in grids of every width. A shape looks into the cells
    around its own end point, in a grid that suits its reach. The wider the
    cells, the more parts their shapes are dealt into, so none is a task of its own.
    """
    levels = F.explode(F.sequence(F.lit(0), F.lit(LAST_LEVEL))).alias("level")
    parts = F.least(F.pow(F.lit(2), F.col("level")), F.lit(MOST_PARTS)).cast("int")
    north, _, east, _ = end_cells(F.lit(0.0))
    filed = known.select("low", "high", "marks", levels).select(
        F.col("low").alias("other"), "high", F.col("marks").alias("other_marks"), "level",
        north.alias("north"), east.alias("east"), F.pmod(F.xxhash64("low"), parts).cast("int").alias("part"),
    )
    # Sums of rounded numbers may be off by a little.
    slack = F.col("reach") * (1 + 1e-9) + 1e-6
    level = F.least(F.greatest(F.ceil(F.log2(F.col("reach") / FINEST_M)), F.lit(0)), F.lit(LAST_LEVEL)).cast("int")
    asking = known.select(F.col("low").alias("id"), "marks").join(reaches, "id")
    asking = asking.withColumn("level", F.coalesce(level, F.lit(0))).withColumn("reach", slack)
    south, north, west, east = end_cells(F.col("reach"))
    asking = asking.withColumn("north", F.explode(F.sequence(south, north))).withColumn("east", F.explode(F.sequence(west, east)))
    asking = asking.withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
    near = F.forall(F.zip_with("marks", "other_marks", lambda a, b: F.abs(a - b)), lambda gap: gap <= F.col("reach"))
    met = asking.join(filed, ["level", "north", "east", "part"]).where(near)
    run = other_run(F.col("other"), F.col("high"), F.col("id.owner"))
    return met.select("id", "other", run.alias("run")).where("run is not null")


def nearest_of_others(curves: DataFrame) -> DataFrame:
    """``owner, curve, other_owner, other_curve, distance``: each curve's nearest one of another owner.

    ``curves`` holds ``owner, curve`` and ``points``, a non-empty array of
    ``north`` and ``east``. The distance is the discrete Fréchet distance: the
    smallest d for which both curves can be walked from end to end, a point at
    a time, without the walkers being more than d apart. Curves have no row if
    no other owner has any.

    The answer is exact. Equal curves are compared once, and if several owners
    have one, they are each other's nearest. For the others, a few likely
    neighbours give a first distance, then all curves are compared that may be
    nearer by their end points and extents. Equal distances go to the smaller
    owner and curve.
    """
    moved = F.filter("points", lambda p, k: (k == 0) | (p != F.get("points", F.greatest(k - 1, F.lit(0)))))
    curves = stored(curves.select("owner", "curve", moved.alias("points")), "curves")
    known = stored(shapes(curves), "curve-shapes")
    tries = stored(measured(first_tries(known), known), "first-distances")
    reaches = tries.groupBy("id").agg(F.min("distance").alias("reach"))
    found = tries.unionByName(measured(within_reach(known, reaches), known))
    best = found.groupBy("id").agg(F.min(F.struct("distance", "run")).alias("best"))
    answers = known.select("points", "low", "high").join(best.withColumnRenamed("id", "low"), "low", "left")
    shared = F.col("low.owner") != F.col("high.owner")
    answers = answers.select(
        "points", "low", "high",
        F.when(~shared, F.col("best.run")).alias("run"), F.when(shared, 0.0).otherwise(F.col("best.distance")).alias("distance"),
    )
    out = curves.join(answers, "points").withColumn("other", F.coalesce("run", other_run(F.col("low"), F.col("high"), F.col("owner"))))
    return out.where("other is not null").select(
        "owner", "curve", F.col("other.owner").alias("other_owner"), F.col("other.curve").alias("other_curve"), "distance"
    )

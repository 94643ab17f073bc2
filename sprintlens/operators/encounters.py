"""Pairs that came close to each other at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REACH_M = 5.0


def encounters(places: DataFrame, reach_m: float = REACH_M, tasks: int | None = None) -> DataFrame:
    """Which exports of different players came within ``reach_m`` metres, and for how many seconds.

    ``places`` holds ``team, export_id, player_id, second, north, east``, one
    row per export and second; ``second`` counts on one clock for the team.
    Places are filed in square cells as wide as the reach, and each is compared
    with those of its own and the eight cells around it, in its own second.
    ``tasks`` is the least number of tasks that the cells are dealt to.

    Returns one row per pair: ``export_a`` (the smaller id)``, export_b,
    n_seconds, first_second, closest_m``.
    """
    cells = [F.floor(F.col(c) / reach_m).alias(f"cell_{c}") for c in ("north", "east")]
    a = places.select("team", "second", *cells, *[F.col(c).alias(f"{c}_a") for c in ("export_id", "player_id", "north", "east")])
    b = places.select("team", "second", *cells, *[F.col(c).alias(f"{c}_b") for c in ("export_id", "player_id", "north", "east")])
    for c in ("cell_north", "cell_east"):
        b = b.withColumn(c, F.explode(F.array(*[F.col(c) + step for step in (-1, 0, 1)])))
    met_in = ["team", "second", "cell_north", "cell_east"]
    if tasks:
        a, b = a.repartition(tasks, *met_in), b.repartition(tasks, *met_in)
    apart = F.hypot(F.col("north_a") - F.col("north_b"), F.col("east_a") - F.col("east_b"))
    met = a.join(b, met_in).where("export_id_a < export_id_b and player_id_a != player_id_b")
    met = met.withColumn("apart", apart).where(F.col("apart") <= reach_m)
    return met.groupBy(F.col("export_id_a").alias("export_a"), F.col("export_id_b").alias("export_b")).agg(
        F.count(F.lit(1)).alias("n_seconds"), F.min("second").alias("first_second"), F.min("apart").alias("closest_m")
    )

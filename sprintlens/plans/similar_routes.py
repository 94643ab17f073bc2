"""Running patterns that come back in other sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlens.config import DEFAULT
from sprintlens.operators.similar_curves import nearest_of_others
from sprintlens.plans import common
from sprintlens.plans.sessions import latest_exports
from sprintlens.plans.sprint_detail import routes_of

#: Length of a degree of latitude.
DEGREE_M = 111_320.0


def long_sprint_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """``owner`` (an export)``, curve`` (a sprint)``, points``: metres north and east of each long sprint's first point.

    Only current exports count, and sprints with at least two points.
    """
    current = latest_exports(spark, data_dir).select("export_id")
    sprints = common.sprints(spark, data_dir).where(F.col("duration_ms") >= DEFAULT.min_ms)
    routes = routes_of(sprints.join(current, "export_id", "left_semi"), spark, data_dir).where(F.size("route") >= 2)
    first = F.col("route")[0]
    points = F.transform(
        "route",
        lambda p: F.struct(
            ((p["latitude"] - first["latitude"]) * DEGREE_M).alias("north"),
            ((p["longitude"] - first["longitude"]) * DEGREE_M * F.cos(F.radians(first["latitude"]))).alias("east"),
        ),
    )
    return routes.select(F.col("export_id").alias("owner"), F.col("sprint").alias("curve"), points.alias("points"))


def similar_sprint_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each long sprint, the most similar run of any other session and how far the two part at most."""
    found = nearest_of_others(long_sprint_curves(spark, data_dir))
    return found.select(
        F.col("owner").alias("export_id"),
        F.col("curve").alias("sprint"),
        F.col("other_owner").alias("other_export_id"),
        F.col("other_curve").alias("other_sprint"),
        F.col("distance").alias("distance_m"),
    )

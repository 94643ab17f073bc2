"""Speed distributions of the season, kept up to date session by session.

What is stored of a session is a sketch of a few kilobytes: a KLL summary of
its speeds. Sketches merge without loss of accuracy, so a player's season is
read from them, and earlier sessions' samples are never needed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sprintlens.session import new_work_dir
from sprintlens.sinks.history import ExportHistory, merge_in_order
from sprintlens.sources.tables import read_table
from sprintlens.sources.tracker import typed_samples

#: Size of a sketch; the rank error is about half a percent, whatever is merged.
SKETCH_SIZE = 1000
QUANTILES = {"p50_kmh": 0.5, "p90_kmh": 0.9, "p99_kmh": 0.99}


class SpeedSketches(ExportHistory):
    """A sketch of the speeds of every session that has a player and a date."""

    COLUMNS = (
        "recording_id long, export_id long, player_id long, session_date date, n_samples long, max_kmh double, speeds binary"
    )

    def kept(self, exports: DataFrame, tracker: DataFrame) -> DataFrame:
        samples = typed_samples(tracker).where("ts is not null and speed_kmh is not null")
        found = samples.groupBy("export_id").agg(
            F.count(F.lit(1)).alias("n_samples"),
            F.max("speed_kmh").alias("max_kmh"),
            F.kll_sketch_agg_double("speed_kmh", F.lit(SKETCH_SIZE)).alias("speeds"),
        )
        sessions = exports.select("recording_id", "export_id", "player_id", "session_date")
        sessions = sessions.dropna(subset=["player_id", "session_date"])
        return sessions.join(found, "export_id").select("recording_id", "export_id", "player_id", "session_date", "n_samples", "max_kmh", "speeds")

    def season(self) -> DataFrame:
        """Each player's speeds up to every date with a session, as count, largest and quantiles."""
        days = self.table().groupBy("player_id", "session_date").agg(
            F.sum("n_samples").alias("n"), F.max("max_kmh").alias("top"), F.kll_merge_agg_double("speeds").alias("day")
        )
        so_far = Window.partitionBy("player_id").orderBy("session_date").rowsBetween(Window.unboundedPreceding, 0)
        merged = days.select(
            "player_id",
            "session_date",
            F.sum("n").over(so_far).alias("n_samples"),
            F.kll_merge_agg_double("day").over(so_far).alias("speeds"),
            F.max("top").over(so_far).alias("max_kmh"),
        )
        quantiles = [F.kll_sketch_get_quantile_double("speeds", F.lit(q)).alias(name) for name, q in QUANTILES.items()]
        return merged.select("player_id", "session_date", "n_samples", *quantiles, "max_kmh")


def season_speed_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every player's speed quantiles over the season so far, by date, from merged session sketches."""
    sketches = SpeedSketches(spark, new_work_dir(spark, "speed-sketches"))
    merge_in_order(sketches, read_table(spark, data_dir, "recordings"), read_table(spark, data_dir, "tracker_samples"))
    return sketches.season()

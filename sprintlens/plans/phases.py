"""Session phases: where the running pace changes lastingly."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlens.functions import epoch_ms
from sprintlens.plans.samples import complete_samples

#: What one more phase costs, in squared km/h of a minute's distance from its phase's pace.
PHASE_COST = 50.0
MINUTE_MS = 60_000


def cheapest_cuts(values: np.ndarray, phase_cost: float) -> list[int]:
    """Where the phases of ``values`` start, and the end, at the smallest total cost.

    The cost is ``phase_cost`` for each phase and the squared distance of each
    value from its phase's mean. A start that can no longer be part of a
    cheapest cut is given up, so long sessions take little more than one pass.
    """
    sums = np.concatenate([[0.0], np.cumsum(values - values.mean())])
    squares = np.concatenate([[0.0], np.cumsum((values - values.mean()) ** 2)])
    cost, last = np.zeros(len(values) + 1), np.zeros(len(values) + 1, int)
    starts = np.array([0])
    for end in range(1, len(values) + 1):
        spread = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        total = cost[starts] + spread
        best = total.argmin()
        cost[end], last[end] = total[best] + phase_cost, starts[best]
        starts = np.append(starts[total <= cost[end]], end)
    cuts = [len(values)]
    while cuts[-1]:
        cuts.append(int(last[cuts[-1]]))
    return cuts[::-1]


def minute_paces(samples: DataFrame) -> DataFrame:
    """``export_id, minute, pace_kmh``: the mean speed of each minute that has complete samples."""
    start = samples.groupBy("export_id").agg(F.min(epoch_ms(F.col("ts"))).alias("start"))
    minute = F.floor((epoch_ms(F.col("ts")) - F.col("start")) / MINUTE_MS).alias("minute")
    return samples.join(start, "export_id").groupBy("export_id", minute).agg(F.avg("speed_kmh").alias("pace_kmh"))


def phases(paces: DataFrame, phase_cost: float = PHASE_COST) -> DataFrame:
    """Cut each export's minutes into phases at the smallest cost.

    A task holds the minutes of one export, one row for each 600 samples.
    """

    def cut(minutes: pd.DataFrame) -> pd.DataFrame:
        minutes = minutes.sort_values("minute", ignore_index=True)
        cuts = cheapest_cuts(minutes["pace_kmh"].to_numpy(), phase_cost)
        first, end = np.array(cuts[:-1]), np.array(cuts[1:])
        return pd.DataFrame(
            {
                "export_id": minutes["export_id"][0],
                "phase": np.arange(1, len(cuts)),
                "first_minute": minutes["minute"].to_numpy()[first],
                "last_minute": minutes["minute"].to_numpy()[end - 1],
                "pace_kmh": [minutes["pace_kmh"][a:b].mean() for a, b in zip(first, end)],
            }
        )

    schema = "export_id long, phase long, first_minute long, last_minute long, pace_kmh double"
    return paces.groupBy("export_id").applyInPandas(cut, schema)


def session_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phases of every typed export, such as warm-up, halves and breaks."""
    return phases(minute_paces(complete_samples(spark, data_dir)))

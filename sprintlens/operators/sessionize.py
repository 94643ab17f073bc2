"""Gap-based sessionization of fast samples into numbered sprints.

A sprint is a run of fast samples of one recording in which each sample is
at most ``max_gap_ms`` after the previous one. Numbering needs an ordered
pass over the recording, which a plain window partitioned by recording would
give to a single task per recording. To keep any one recording, however
long, from landing in one task, the pass runs in two levels:

1. Samples are cut into slices (``bucket_ms`` of time, or ``bucket_rows`` of
   file positions). A window per (recording, slice) finds the gaps and
   sprint starts inside each slice.
2. A one-row-per-slice summary (first and last time, local start count) is
   small; a window over it per recording stitches the slices: whether each
   slice's first sample starts a sprint, the sprint count before the slice,
   and the first time of the next slice.

Joining the summary back gives every sample its global sprint number, its
gap to the previous fast sample and its time to the next sample of the same
sprint. The result does not depend on the slice width.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sprintlens.config import DEFAULT, SprintParams
from sprintlens.functions import epoch_ms, ms_to_timestamp


def _order_and_bucket(params: SprintParams) -> tuple[list[Column], Column]:
    if params.order == "time":
        order = [F.col("_ms"), F.col("seq")]
        bucket = F.floor(F.col("_ms") / F.lit(params.bucket_ms))
    else:
        order = [F.col("seq")]
        bucket = F.floor(F.col("seq") / F.lit(params.bucket_rows))
    # A non-null slice keeps Spark from inferring a null filter on one side
    # of the join only, which would stop the two sides sharing a shuffle.
    return order, F.coalesce(bucket, F.lit(0))


def number_sprints(fast: DataFrame, keys: list[str], params: SprintParams = DEFAULT) -> DataFrame:
    """Number the sprints of fast samples.

    ``fast`` holds one row per sample: ``keys``, ``seq``, a non-null ``ts``
    and any other columns, already restricted to fast samples. Adds
    ``gap_ms`` (to the previous fast sample, NULL for the first), ``sprint``
    (1, 2, ... per key in the chosen order) and ``to_next_ms`` (to the next
    sample when it is in the same sprint, else 0).
    """
    gap = F.lit(params.max_gap_ms)
    order, bucket = _order_and_bucket(params)
    # One struct holds the keys: it is never null and struct equality treats
    # null fields as equal, so a missing key is a group like any other.
    local = (
        fast.withColumn("_key", F.struct(*keys))
        .withColumn("_ms", epoch_ms(F.col("ts")))
        .withColumn("_b", bucket)
    )

    w = Window.partitionBy("_key", "_b").orderBy(*order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = (
        local.withColumn("_lgap", F.col("_ms") - F.lag("_ms").over(w))
        .withColumn("_lstart", (F.col("_lgap").isNull() | (F.col("_lgap") > gap)).cast("int"))
        .withColumn("_lnum", F.sum("_lstart").over(running))
        .withColumn("_lnext", F.lead("_ms").over(w))
        .withColumn("_lnext_start", F.lead("_lstart").over(w))
    )

    # (order) is unique per row, so the other columns appended to the
    # ordering struct never change which row is first or last. They make the
    # summary read the same columns as the per-sample rows, so Spark reuses
    # one shuffle of the samples for both branches instead of two scans.
    others = [F.col(c) for c in fast.columns if c not in ("seq", "ts")]
    pos = F.struct(*order, F.col("ts"), *others)
    summary = local.groupBy("_key", "_b").agg(
        F.min_by("_ms", pos).alias("_first"),
        F.max_by("_ms", pos).alias("_last"),
        F.sum("_lstart").alias("_nstart"),
    )
    ws = Window.partitionBy("_key").orderBy("_b")
    before = ws.rowsBetween(Window.unboundedPreceding, -1)
    summary = (
        summary.withColumn("_bgap", F.col("_first") - F.lag("_last").over(ws))
        .withColumn("_fstart", (F.col("_bgap").isNull() | (F.col("_bgap") > gap)).cast("int"))
        .withColumn("_starts", F.col("_nstart") - 1 + F.col("_fstart"))
        .withColumn("_offset", F.coalesce(F.sum("_starts").over(before), F.lit(0)))
        .withColumn("_next_first", F.lead("_first").over(ws))
        .withColumn("_next_fstart", F.lead("_fstart").over(ws))
        .select("_key", "_b", "_bgap", "_fstart", "_offset", "_next_first", "_next_fstart")
        # Partitioned like the per-sample rows, so a sort-merge join never
        # moves the large side; adaptive execution broadcasts it when small.
        .repartition("_key", "_b")
    )

    joined = local.join(summary, on=["_key", "_b"], how="inner")
    to_next_local = F.when(F.col("_lnext_start") == 1, 0).otherwise(F.col("_lnext") - F.col("_ms"))
    to_next_across = F.when(
        F.col("_next_first").isNull() | (F.col("_next_fstart") == 1), 0
    ).otherwise(F.col("_next_first") - F.col("_ms"))
    out = joined.select(
        *fast.columns,
        F.coalesce(F.col("_lgap"), F.col("_bgap")).alias("gap_ms"),
        (F.col("_offset") + F.col("_lnum") - 1 + F.col("_fstart")).cast("long").alias("sprint"),
        F.when(F.col("_lnext").isNotNull(), to_next_local)
        .otherwise(to_next_across)
        .cast("long")
        .alias("to_next_ms"),
    )
    return out


def sprint_table(
    numbered: DataFrame,
    keys: list[str],
    params: SprintParams = DEFAULT,
    with_speed: bool = False,
) -> DataFrame:
    """One row per sprint: ``keys, sprint, start_time, end_time, duration_ms``.

    A partial aggregate per map task shrinks the samples to one row per
    sprint before the shuffle. ``with_speed`` adds ``n_samples``,
    ``peak_kmh`` and ``mean_kmh`` over the sprint's fast samples.
    """
    ms = epoch_ms(F.col("ts"))
    aggs = [F.min(ms).alias("_start"), F.max(ms).alias("_end")]
    if with_speed:
        aggs += [
            F.count(F.lit(1)).alias("n_samples"),
            F.max("speed_kmh").alias("peak_kmh"),
            F.avg("speed_kmh").alias("mean_kmh"),
        ]
    agg = numbered.groupBy(*keys, "sprint").agg(*aggs)
    cols = [
        *[F.col(k) for k in keys],
        F.col("sprint"),
        ms_to_timestamp(F.col("_start")).alias("start_time"),
        ms_to_timestamp(F.col("_end")).alias("end_time"),
        (F.col("_end") - F.col("_start")).alias("duration_ms"),
    ]
    if with_speed:
        cols += [F.col("n_samples"), F.col("peak_kmh"), F.col("mean_kmh")]
    return agg.select(*cols)


def long_only(sprints: DataFrame, params: SprintParams = DEFAULT) -> DataFrame:
    """Sprints lasting at least ``min_ms``, keeping their original numbers."""
    return sprints.where(F.col("duration_ms") >= F.lit(params.min_ms))


def with_is_long(sprints: DataFrame, params: SprintParams = DEFAULT) -> DataFrame:
    return sprints.withColumn("is_long", F.col("duration_ms") >= F.lit(params.min_ms))

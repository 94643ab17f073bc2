"""Typed tracker exports: one row per sample line, serial dates and m/s."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sprintlens.config import DEFAULT, SprintParams
from sprintlens.functions import serial_to_timestamp, speed_kmh


def typed_samples(
    tracker: DataFrame,
    params: SprintParams = DEFAULT,
    keys: tuple[str, ...] = ("export_id",),
    extra: tuple[str, ...] = (),
    fast_only: bool = False,
    copies: bool = False,
) -> DataFrame:
    """Samples as ``(*keys, seq, ts, speed_kmh, *extra)``, one row per (keys, seq).

    Rows repeating a (keys, seq) pair are copies of one line; they collapse
    in a map-side partial aggregate before any shuffle. With ``fast_only``
    only samples with a time and a speed at or above ``params.min_kmh`` are
    kept; a loose bound on the raw m/s column is added so the filter reaches
    the Parquet scan, and the exact test on the rounded speed follows. With
    ``copies`` repeated lines stay, for a caller whose next shuffle removes them.
    """
    df = tracker
    if fast_only:
        loose = (params.min_kmh - 0.01) / 3.6
        df = df.where((F.col("speed") >= F.lit(loose)) & F.col("excel_timestamp").isNotNull())
    df = df.select(
        *[F.col(k) for k in keys],
        F.col("seq"),
        serial_to_timestamp(F.col("excel_timestamp"), params.time_rounding).alias("ts"),
        speed_kmh(F.col("speed")).alias("speed_kmh"),
        *[F.col(c) for c in extra],
    )
    if fast_only:
        df = df.where(F.col("ts").isNotNull() & (F.col("speed_kmh") >= F.lit(params.min_kmh)))
    return df if copies else dedupe_samples(df, list(keys))


def dedupe_samples(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per (keys, seq); copies of a line carry equal values."""
    others = [c for c in df.columns if c not in (*keys, "seq")]
    return df.groupBy(*keys, "seq").agg(*[F.first(c).alias(c) for c in others]).select(*df.columns)

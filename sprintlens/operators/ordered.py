"""Previous-row lookups in a per-key order, split into slices like sprints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _together(df: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """Rows with equal ``keys`` in one task, of ``tasks`` in all if that is given."""
    return df.repartition(tasks, *keys) if tasks else df.repartition(*keys)


def with_previous(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    bucket: Column,
    value: str,
    out: str,
    copies: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Add ``out``: ``value`` of the previous row per ``keys`` in ``order``.

    ``bucket`` must not decrease along ``order`` (for example a time slice
    when ordering by time). Rows are windowed per (keys, bucket); the first
    row of a slice takes the last value of the previous non-empty slice from
    a one-row-per-slice summary, so no task holds a whole key. With
    ``copies``, rows that repeat ``keys`` and ``order`` are equal and count
    once; they share a slice, so the one shuffle by slice serves for this too.
    ``tasks`` says how many tasks the slices are dealt to.
    """
    # The keys travel as one never-null struct, so missing keys form a group.
    local = df.withColumn("_key", F.struct(*keys)).withColumn("_b", F.coalesce(bucket, F.lit(0)))
    if copies or tasks:
        local = _together(local, tasks, "_key", "_b")
    if copies:
        local = local.dropDuplicates(["_key", "_b", *order])
    w = Window.partitionBy("_key", "_b").orderBy(*order)
    local = local.withColumn("_lprev", F.lag(value).over(w)).withColumn(
        "_lfirst", F.lag(F.lit(1)).over(w).isNull()
    )
    # The order is unique per row; the other columns only make the summary
    # read what the rows read, so both share one shuffle.
    others = [F.col(c) for c in df.columns if c not in order]
    pos = F.struct(*[F.col(c) for c in order], *others)
    summary = local.groupBy("_key", "_b").agg(F.max_by(value, pos).alias("_blast"))
    ws = Window.partitionBy("_key").orderBy("_b")
    summary = summary.select("_key", "_b", F.lag("_blast").over(ws).alias("_bprev"))
    summary = _together(summary, tasks, "_key", "_b")
    joined = local.join(summary, on=["_key", "_b"], how="inner")
    return joined.select(
        *df.columns,
        F.when(F.col("_lfirst"), F.col("_bprev")).otherwise(F.col("_lprev")).alias(out),
    )


def with_row_number(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    bucket: Column,
    out: str = "row_no",
    copies: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Add ``out``: 1, 2, ... per ``keys`` in ``order``, without one task per key.

    ``bucket`` must not decrease along ``order``. Rows are numbered within
    each (keys, bucket); a running sum of the slice sizes per key gives each
    slice its offset. ``copies`` and ``tasks`` are those of :func:`with_previous`.
    """
    local = df.withColumn("_key", F.struct(*keys)).withColumn("_b", F.coalesce(bucket, F.lit(0)))
    if copies or tasks:
        local = _together(local, tasks, "_key", "_b")
    if copies:
        local = local.dropDuplicates(["_key", "_b", *order])
    w = Window.partitionBy("_key", "_b").orderBy(*order)
    local = local.withColumn("_r", F.row_number().over(w))
    sizes = local.groupBy("_key", "_b").agg(F.count(F.lit(1)).alias("_n"))
    ws = Window.partitionBy("_key").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_key", "_b", F.coalesce(F.sum("_n").over(ws), F.lit(0)).alias("_offset"))
    offsets = _together(offsets, tasks, "_key", "_b")
    joined = local.join(offsets, on=["_key", "_b"], how="inner")
    return joined.select(*df.columns, (F.col("_offset") + F.col("_r")).cast("long").alias(out))


def in_slices(df: DataFrame, place: str, width: int, before: int = 0, after: int = 0) -> DataFrame:
    """Cut rows into slices of ``width`` along ``place``, each with the rows around it.

    A slice also gets the rows up to ``before`` ahead of its start and up to
    ``after`` past its end, as guests. Adds ``slice`` and ``guest``. A window
    over a slice then finds every row within reach of the slice's own rows.
    """
    at = F.col(place)
    slices = F.array(*[F.floor(x / F.lit(width)) for x in (at, at + before, at - after)])
    spread = df.select("*", F.explode(F.array_distinct(slices)).alias("slice"))
    return spread.withColumn("guest", F.col("slice") != F.floor(at / F.lit(width)))


def top_k(
    df: DataFrame,
    key: str,
    order: list[Column],
    k: int,
    spread: str,
    salt_buckets: int = 64,
    out: str = "rank",
) -> DataFrame:
    """The first ``k`` rows per ``key`` in ``order``, ranked 1..k.

    Candidates are first cut to k per (key, hash of ``spread`` into
    ``salt_buckets``), so a key with very many rows is ranked from at most
    ``k * salt_buckets`` candidates in its final step.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(spread)), F.lit(salt_buckets)))
    first = Window.partitionBy(key, "_salt").orderBy(*order)
    cut = salted.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k)
    final = Window.partitionBy(key).orderBy(*order)
    ranked = cut.withColumn(out, F.row_number().over(final)).where(F.col(out) <= k)
    return ranked.drop("_salt", "_r")

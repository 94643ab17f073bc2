"""Text helpers for presented sheets and for cleaning free-text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sprint_label(sprint: Column) -> Column:
    """``Sprint 3`` for sprint number 3."""
    return F.concat(F.lit("Sprint "), sprint.cast("string"))


def millis_text(ms: Column) -> Column:
    """Whole milliseconds as seconds with exactly three decimals, e.g. ``1.000``."""
    return (ms.cast("decimal(20,0)") / F.lit(1000)).cast("decimal(20,3)").cast("string")


def normalise_session_kind(kind: Column) -> Column:
    """Trim outer blanks and lower-case; a missing kind is ``unknown``."""
    return F.coalesce(F.lower(F.trim(kind)), F.lit("unknown"))


def clean_name(name: Column) -> Column:
    """Trim outer blanks and collapse inner runs of blanks to one space."""
    return F.regexp_replace(F.trim(name), " {2,}", " ")

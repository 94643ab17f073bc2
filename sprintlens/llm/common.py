"""Helpers that the text operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Up to so many rows of a narrow table are copied to every task.
BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Mark a stored table for broadcasting only if its counted rows are few."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def text_or_empty(text: str) -> Column:
    """The text column as a string, a missing text being the empty one."""
    return F.coalesce(F.col(text).cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only; letters beyond ASCII keep their case."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def free_name(df: DataFrame) -> str:
    """A column name that ``df`` does not have: longer than any of its own."""
    return max(df.columns, key=len) + "_"

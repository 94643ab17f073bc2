"""Spreadsheet serial dates, millisecond timestamps and their text form.

Timestamps are ``TIMESTAMP_NTZ`` (wall-clock time with no zone), as the
vests record local time. All arithmetic goes through whole milliseconds
since 1970-01-01 with ``timestampadd``/``timestampdiff``, which do not
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
DAY_MS = 86_400_000
# Serial day number of 1970-01-01 in the 1899-12-30 based spreadsheet calendar.
SERIAL_OF_1970 = 25569
# DAY_MS = 84375 * 1024; the odd factor has 17 bits, so Dekker's product with
# it is exact, and the power of two scales without rounding.
_DAY_ODD = 84375.0
_DAY_POW2 = 1024.0
_SPLIT = 134217729.0


def _epoch() -> Column:
    return F.expr(EPOCH_NTZ)


def epoch_ms(ts: Column) -> Column:
    """Whole milliseconds since 1970-01-01 of a TIMESTAMP_NTZ, as BIGINT."""
    return F.timestamp_diff("MILLISECOND", _epoch(), ts)


def ms_to_timestamp(ms: Column) -> Column:
    """TIMESTAMP_NTZ at ``ms`` milliseconds after 1970-01-01."""
    return F.timestamp_add("MILLISECOND", ms, _epoch())


def elapsed_ms(start: Column, end: Column) -> Column:
    """Signed whole milliseconds from ``start`` to ``end``."""
    return F.timestamp_diff("MILLISECOND", start, end)


def serial_to_epoch_ms(serial: Column, rounding: str = "truncate") -> Column:
    """Milliseconds since 1970 of a serial date, from its exact binary value.

    ``truncate`` rounds toward the past; ``nearest`` rounds to the closest
    millisecond with halves going up. The day fraction is multiplied by the
    day length with its rounding error recovered exactly, so a serial just
    below a millisecond boundary is never pushed onto it.
    """
    if rounding not in ("truncate", "nearest"):
        raise ValueError(f"unknown rounding {rounding!r}")
    x = serial
    day = F.floor(x)
    frac = x - day.cast("double")
    p = frac * F.lit(_DAY_ODD)
    s = frac * F.lit(_SPLIT)
    hi = s - (s - frac)
    err = (hi * F.lit(_DAY_ODD) - p) + (frac - hi) * F.lit(_DAY_ODD)
    scaled = p * F.lit(_DAY_POW2)
    if rounding == "nearest":
        scaled = scaled + F.lit(0.5)
    # The product can only be one step too high when it lands exactly on a
    # whole millisecond; a negative exact error then means the true value
    # lies just below it, and a quarter step down makes floor exact.
    step = F.when((F.pmod(scaled, F.lit(1.0)) == F.lit(0.0)) & (err < 0), F.lit(0.25)).otherwise(
        F.lit(0.0)
    )
    ms = (day - F.lit(SERIAL_OF_1970)) * F.lit(DAY_MS) + F.floor(scaled - step)
    # Only finite serials within the calendar are converted; NaN is NULL.
    return F.when(~F.isnan(x) & (F.abs(x) < F.lit(3e6)), ms)


def serial_to_timestamp(serial: Column, rounding: str = "truncate") -> Column:
    """Spreadsheet serial days since 1899-12-30 to a millisecond TIMESTAMP_NTZ."""
    return ms_to_timestamp(serial_to_epoch_ms(serial, rounding))


def format_millis(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSS`` text of a timestamp; NULL stays NULL.

    Built from the zone-free string cast and the millisecond remainder, so a
    session time zone with daylight saving cannot shift the printed time.
    """
    ms = F.pmod(epoch_ms(ts), F.lit(1000))
    head = F.substring(ts.cast("timestamp_ntz").cast("string"), 1, 19)
    return F.when(ts.isNotNull(), F.format_string("%s.%03d", head, ms))


def parse_timestamp(text: Column) -> Column:
    """Read ``format_millis`` text back; unreadable text becomes NULL."""
    return text.try_cast("timestamp_ntz")


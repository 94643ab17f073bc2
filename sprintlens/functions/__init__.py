"""Column functions: conversions, exact rounding and text presentation.

Every function maps Columns to a Column built from Spark's native
expressions, so it runs inside whole-stage code generation.
"""

from sprintlens.functions.speed import format_fixed3, mps_to_kmh, nan_to_null, round3, speed_kmh
from sprintlens.functions.text import (
    clean_name,
    millis_text,
    normalise_session_kind,
    sprint_label,
)
from sprintlens.functions.time import (
    EPOCH_NTZ,
    elapsed_ms,
    epoch_ms,
    format_millis,
    ms_to_timestamp,
    parse_timestamp,
    serial_to_epoch_ms,
    serial_to_timestamp,
)

__all__ = [
    "EPOCH_NTZ",
    "clean_name",
    "elapsed_ms",
    "epoch_ms",
    "format_fixed3",
    "format_millis",
    "millis_text",
    "mps_to_kmh",
    "ms_to_timestamp",
    "nan_to_null",
    "normalise_session_kind",
    "parse_timestamp",
    "round3",
    "serial_to_epoch_ms",
    "serial_to_timestamp",
    "speed_kmh",
    "sprint_label",
]

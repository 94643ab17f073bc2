"""Parameters shared by every sprint job."""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class SprintParams:
    """Thresholds and ordering rules of sprint detection.

    min_kmh: a sample is fast when its rounded km/h speed is at least this.
    max_gap_ms: a fast sample more than this after the previous fast sample
        starts a new sprint; exactly this much continues the sprint.
    min_ms: a sprint is long when it lasts at least this many milliseconds.
    order: "time" orders samples by (ts, seq); "input" orders by seq alone,
        which is file order, so backward clock jumps continue a sprint.
    time_rounding: "truncate" cuts serial dates down to the millisecond;
        "nearest" rounds them, halves up.
    bucket_ms / bucket_rows: width of the slices a recording is split into
        while sprints are numbered, in time order and file order. They bound
        the rows a single task handles; results do not depend on them.
    """

    min_kmh: float = 25.2
    max_gap_ms: int = 5000
    min_ms: int = 1000
    order: str = "time"
    time_rounding: str = "truncate"
    bucket_ms: int = 600_000
    bucket_rows: int = 6000

    def __post_init__(self) -> None:
        if self.order not in ("time", "input"):
            raise ValueError(f"order must be 'time' or 'input', not {self.order!r}")
        if self.time_rounding not in ("truncate", "nearest"):
            raise ValueError(
                f"time_rounding must be 'truncate' or 'nearest', not {self.time_rounding!r}"
            )
        if self.bucket_ms <= 0 or self.bucket_rows <= 0:
            raise ValueError("bucket sizes must be positive")

    def with_(self, **changes) -> "SprintParams":
        return replace(self, **changes)


DEFAULT = SprintParams()

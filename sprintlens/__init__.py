"""sprintlens: sprint analytics over athlete-tracking exports, built on Spark.

Tracker vests record speed ten times a second. This package turns their
exports (typed tables, raw comma-separated lines or a live feed) into
per-sample and per-sprint tables with Spark DataFrame jobs that partition
by recording and scale with the number of recordings.
"""

from sprintlens.config import SprintParams

__all__ = ["SprintParams"]

"""Persistent tables per recording, where newer exports replace older ones.

Each merge appends two small tables to a folder of its own: ``heads`` names
the export that each changed recording now stands for, and ``rows`` holds what
is kept of those exports, such as their sprints. Nothing stored earlier is
read again or rewritten; a reader joins the rows with each recording's latest
head. A merge counts only once its commit marker is written, after both tables
are complete, so a merge stopped midway changes nothing, and running it again
gives the same table. Merging an export that is already stored, or one older
than the stored export, adds no rows.

Every :data:`SNAPSHOT_EVERY` merges the current state is written as one more
folder, and readers start from the last of these. They open a bounded number
of folders, however many merges there were.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sprintlens.config import DEFAULT, SprintParams
from sprintlens.operators.sessionize import number_sprints, sprint_table
from sprintlens.plans import sessions
from sprintlens.session import new_work_dir
from sprintlens.sources.tables import read_table
from sprintlens.sources.tracker import typed_samples

HEADS = "recording_id long, export_id long, exported_at timestamp, version long"
COMMITS_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("folder", T.StringType()),
        T.StructField("is_snapshot", T.BooleanType()),
    ]
)
SNAPSHOT_EVERY = 20


def _rank() -> F.Column:
    """Which of a recording's exports is current: the latest, then the larger id."""
    at = F.col("exported_at")
    return F.struct(at.isNotNull(), F.coalesce(at, F.lit(0).cast("timestamp")), F.col("export_id"))


class ExportHistory:
    """Append-only table of what is kept of each recording's current export.

    It lies under ``path``, a folder on shared storage. Subclasses say which
    columns are kept (``COLUMNS``, with a ``recording_id`` and an
    ``export_id``) and how they come from an export's samples (:meth:`kept`).
    """

    COLUMNS = "recording_id long, export_id long"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def kept(self, exports: DataFrame, tracker: DataFrame) -> DataFrame:
        """``COLUMNS`` of ``exports`` (recordings rows), from their samples alone."""
        raise NotImplementedError

    @property
    def _commits(self) -> str:
        return os.path.join(self.path, "commits")

    def _committed(self) -> list[Row]:
        """The marker of every merge and snapshot, in order; a snapshot follows the merge of its version."""
        try:
            rows = self.spark.read.schema(COMMITS_SCHEMA).parquet(self._commits).collect()
        except AnalysisException as exc:
            if exc.getCondition() == "PATH_NOT_FOUND":  # nothing merged yet
                return []
            raise
        return sorted(rows, key=lambda r: (r.version, bool(r.is_snapshot)))

    def folders(self) -> list[str]:
        """The folders that hold the current state: the last snapshot and the merges since."""
        rows = self._committed()
        last = max((k for k, r in enumerate(rows) if r.is_snapshot), default=0)
        return [os.path.join(self.path, r.folder) for r in rows[last:]]

    def _read(self, table: str, schema: str) -> DataFrame:
        paths = [os.path.join(folder, table) for folder in self.folders()]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def heads(self) -> DataFrame:
        """The export that each recording stands for, and the merge that stored it."""
        latest = self._read("heads", HEADS).groupBy("recording_id").agg(
            F.max_by(F.struct("export_id", "exported_at", "version"), "version").alias("head")
        )
        return latest.select("recording_id", "head.*")

    def _current(self) -> DataFrame:
        stored = self._read("rows", f"{self.COLUMNS}, version long")
        return stored.join(self.heads().select("export_id", "version"), ["export_id", "version"], "left_semi")

    def table(self) -> DataFrame:
        """What is kept of each recording's current export."""
        current = self._current().drop("version")
        return current.select(*[c.split()[0] for c in self.COLUMNS.split(", ")])

    def _commit(self, version: int, folder: str, is_snapshot: bool = False) -> None:
        marker = self.spark.createDataFrame([(version, folder, is_snapshot)], COMMITS_SCHEMA)
        marker.coalesce(1).write.mode("append").parquet(self._commits)

    def merge(self, exports: DataFrame, tracker: DataFrame) -> int:
        """Merge typed exports (recordings rows) and their samples; returns the new version.

        Per recording the stored and incoming exports compete by the
        current-export order (latest exported_at, then larger export id). Only
        the samples of incoming exports that win are read, and only their rows
        are written.
        """
        version = max((r.version for r in self._committed()), default=0) + 1
        folder = f"v{version:06d}-{uuid.uuid4().hex[:8]}"
        heads_path, rows_path = (os.path.join(self.path, folder, name) for name in ("heads", "rows"))
        version_col = F.lit(version).cast("long").alias("version")
        incoming = exports.select("recording_id", "export_id", F.col("exported_at").cast("timestamp"))
        candidates = self.heads().withColumn("stored", F.lit(True)).unionByName(incoming, allowMissingColumns=True)
        export = F.struct("export_id", "exported_at")
        best = candidates.groupBy("recording_id").agg(
            F.max_by(export, _rank()).alias("best"), F.max(F.when(F.col("stored"), export)).alias("stored")
        )
        won = best.where(~F.col("best").eqNullSafe(F.col("stored")))
        won.select("recording_id", "best.*", version_col).write.parquet(heads_path)

        fresh = self.spark.read.schema(HEADS).parquet(heads_path).select("export_id")
        won_exports = exports.join(fresh, "export_id", "left_semi")
        samples = tracker.join(fresh, "export_id", "left_semi")
        self.kept(won_exports, samples).select("*", version_col).write.parquet(rows_path)
        self._commit(version, folder)
        if version % SNAPSHOT_EVERY == 0:
            self.snapshot()
        return version

    def snapshot(self) -> None:
        """Write the current state as one folder, from which readers then start."""
        version = max(r.version for r in self._committed())
        folder = f"s{version:06d}-{uuid.uuid4().hex[:8]}"
        self.heads().write.parquet(os.path.join(self.path, folder, "heads"))
        self._current().write.parquet(os.path.join(self.path, folder, "rows"))
        self._commit(version, folder, is_snapshot=True)


class SprintHistory(ExportHistory):
    """The sprints of every recording's current export."""

    COLUMNS = (
        "recording_id long, export_id long, sprint long, start_time timestamp_ntz, end_time timestamp_ntz, duration_ms long"
    )

    def __init__(self, spark: SparkSession, path: str, params: SprintParams = DEFAULT):
        super().__init__(spark, path)
        self.params = params

    def kept(self, exports: DataFrame, tracker: DataFrame) -> DataFrame:
        samples = typed_samples(tracker, self.params, fast_only=True).select("export_id", "seq", "ts")
        found = sprint_table(number_sprints(samples, ["export_id"], self.params), ["export_id"], self.params)
        columns = ["sprint", "start_time", "end_time", "duration_ms"]
        return found.join(exports.select("recording_id", "export_id"), "export_id").select("recording_id", "export_id", *columns)


def merge_in_order(history: ExportHistory, recordings: DataFrame, tracker: DataFrame, batches: int = 3) -> int:
    """Merge typed exports in exported_at order, in ``batches`` slices of time."""
    typed = recordings.where(F.col("delivery") == "typed")
    probs = [i / batches for i in range(1, batches)]
    bounds = typed.where(F.col("exported_at").isNotNull()).select(
        F.unix_micros(F.col("exported_at")).cast("double").alias("t")
    ).approxQuantile("t", probs, 0.001) if probs else []
    t = F.unix_micros(F.col("exported_at"))
    lower = None
    version = 0
    for b in [*bounds, None]:
        cond = F.lit(True) if lower is None else (t > F.lit(lower))
        if b is not None:
            cond = cond & (t <= F.lit(b))
        if lower is None:
            cond = cond | F.col("exported_at").isNull()
        version = history.merge(typed.where(cond), tracker)
        lower = b
    return version


def sprint_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the per-recording sprint history from all typed exports, in export order."""
    history = SprintHistory(spark, new_work_dir(spark, "sprint-history"))
    merge_in_order(history, read_table(spark, data_dir, "recordings"), read_table(spark, data_dir, "tracker_samples"))
    return history.table()


# Reference SQL (DuckDB, tables as views under their names): the final table
# holds the sprints of each recording's current export.
SPRINT_HISTORY_UPSERT_SQL = (
    sessions._ALL
    + """SELECT l.recording_id, s.export_id, s.sprint, s.start_time, s.end_time, s.duration_ms
FROM sprint_rows s JOIN latest l USING (export_id)"""
)

"""The attribution export as a scheduled job: one location, refreshed again and again.

Each run replaces the export and appends its figures to a run log, failed runs included. The
log is a folder of JSON lines that only grows, so several jobs may share it.

An export that the same :class:`ScheduledExport` made is removed once it is replaced; then
nothing of a run is left but its log row and the current export. One that an earlier process
made is moved aside, and the log says where to, so that a retention rule can remove it.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from touchline.plans import jobs
from touchline.sources import files

RUN_LOG = (
    "run_id string, started_at timestamp, location string, outcome string, n_rows long, n_matched long, "
    "size_kib double, seconds double, replaced string, error string"
)


def read_run_log(spark: SparkSession, log_path: str) -> DataFrame:
    """One row per run, in no order; ``outcome`` is ``published`` or ``failed``."""
    return spark.read.schema(RUN_LOG).json(log_path)


class ScheduledExport:
    """The export at ``out_path`` with its run log at ``log_path``."""

    def __init__(self, spark: SparkSession, out_path: str, log_path: str):
        self.spark, self.log_path = spark, log_path
        self.out_path = files.resolved(spark, out_path.rstrip("/"))
        self._made_current = False

    def refresh(self, options: DataFrame, appointments: DataFrame, **settings) -> jobs.ExportFigures:
        """Export the report over raw rows, as :func:`touchline.plans.jobs.run_export` does.
        A failed run is logged, raises, and leaves the previous export as it was."""
        started = dt.datetime.now(dt.timezone.utc)
        try:
            done = jobs.run_export(options, appointments, self.out_path, **settings)
        except BaseException as stopped:
            self._log(started, "failed", (None,) * 4, None, f"{type(stopped).__name__}: {stopped}"[:1000])
            raise
        replaced = done.replaced
        if replaced and self._made_current:
            files.delete(self.spark, replaced)  # made by this object, a run earlier
            replaced = None
        self._made_current = True
        self._log(started, "published", done[:4], replaced, None)
        return done._replace(replaced=replaced)

    def _log(self, started: dt.datetime, outcome: str, figures: tuple, replaced: str | None, error: str | None) -> None:
        row = (uuid.uuid4().hex, started, self.out_path, outcome, *figures, replaced, error)
        self.spark.createDataFrame([row], RUN_LOG).coalesce(1).write.mode("append").json(self.log_path)

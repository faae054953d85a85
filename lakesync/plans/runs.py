"""Scheduled runs: which run takes which raw file (the bookmark of incremental loads).

A run at instant ``t`` takes every file that became visible after the previous run and
at or before ``t``. Assigning runs is a per-file column computation, so it needs no
shuffle; joining it onto change rows is a join against the file listing, one row per
file, which adaptive execution broadcasts once it has measured it.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MICROS = 1_000_000


@dataclass(frozen=True)
class Schedule:
    """Runs at ``first_run`` and every ``every`` after it (UTC)."""

    first_run: datetime
    every: timedelta = timedelta(days=1)

    @property
    def first_micros(self) -> int:
        start = self.first_run if self.first_run.tzinfo else self.first_run.replace(tzinfo=timezone.utc)
        return int(start.timestamp()) * _MICROS + start.microsecond

    @property
    def every_micros(self) -> int:
        return int(self.every / timedelta(microseconds=1))

    def run_index(self, instant: str | Column) -> Column:
        """0-based number of the first run at or after ``instant``."""
        t = F.col(instant) if isinstance(instant, str) else instant
        delta = F.unix_micros(t) - F.lit(self.first_micros)
        ceil = F.floor((delta + F.lit(self.every_micros - 1)) / F.lit(self.every_micros))
        return F.greatest(ceil.cast("long"), F.lit(0).cast("long"))

    def run_at(self, instant: str | Column) -> Column:
        """The instant of the first run at or after ``instant``."""
        return F.timestamp_micros(F.lit(self.first_micros) + self.run_index(instant) * F.lit(self.every_micros))


def assign_runs(files: DataFrame, schedule: Schedule, arrived: str = "arrived_at",
                name: str = "run_at") -> DataFrame:
    """Add the run that takes each file."""
    return files.withColumn(name, schedule.run_at(arrived))


def changes_with_runs(changes: DataFrame, files: DataFrame, schedule: Schedule,
                      file_key: str = "file_id") -> DataFrame:
    """Attach ``run_at`` (and ``arrived_at``) to change rows through their file."""
    listing = assign_runs(files.select(file_key, "arrived_at"), schedule)
    return changes.join(listing, file_key, "inner")


def is_due(run_at: datetime, now: datetime | None = None) -> bool:
    """Whether a run's time has come. A file may still arrive for a run until then, so an
    earlier start must leave the run to a later one."""
    return run_at.timestamp() <= (now or datetime.now(timezone.utc)).timestamp()


def runs_of(df: DataFrame, run: str = "run_at") -> list:
    """The distinct runs present, oldest first (one value per run: a short list)."""
    return [r[0] for r in df.select(run).distinct().orderBy(run).collect()]

"""Track a streaming job's progress using the state stored in its job folder.

::

    <job>/job.json                   job ID and first start time
    <job>/stream/                    Spark checkpoint, if a single query covers all dates
    <job>/dates/<yyyy-MM-dd>/        otherwise, one checkpoint per date
    <job>/arrivals/<number>          file manifest for each trigger, if the job only lists changed folders
    <job>/turns/<trigger>            the date whose checkpoint is active from that trigger onwards
    <job>/closed/<yyyy-MM-dd>        the date's file source log offset at the time it was closed

Spark numbers each checkpoint's batches from 0. The checkpoint runs recorded in ``turns/`` map those batch IDs to one
job-wide sequence of *trigger* numbers, which write IDs and table versions depend on. A run can only start once the
previous run has committed every batch it started.
"""

import json
from collections.abc import Iterable
from datetime import date, datetime
from posixpath import basename
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventsluice.filesystem import Folder, literal_glob
from eventsluice.functions import clock
from eventsluice.sources.folders import build_folder_glob


class CheckpointRun(NamedTuple):
    """Consecutive triggers on one checkpoint. ``day`` is None for the checkpoint that covers all dates."""

    day: date | None
    first_trigger: int
    first_batch: int

    def trigger(self, batch_id: int) -> int:
        return self.first_trigger + batch_id - self.first_batch


class JobProgress:
    """Progress persisted in a job's folder. Safe for concurrent readers while the job is running."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)
        self._own_turn: CheckpointRun | None = None

    def job_id(self) -> str | None:
        return self._memory().get("id")

    def first_start(self) -> datetime | None:
        return (
            datetime.fromisoformat(start)
            if (start := self._memory().get("first_start"))
            else None
        )

    def checkpoint(self, day: date | None) -> str:
        return self.folder.path(self._name(day))

    def has_begun(self, day: date | None) -> bool:
        return self._next_batch(day, "offsets") > 0

    def is_by_date(self) -> bool:
        return self.folder.exists("dates")

    def n_committed(self) -> int:
        """Return the number of committed triggers. The trigger with this number is uncommitted and may be replayed."""
        run = self._last_turn()
        return run.trigger(self._next_batch(run.day, "commits"))

    def unfinished_turn(self) -> CheckpointRun | None:
        """Return the latest checkpoint run if it has an uncommitted batch, otherwise None."""
        run = self._last_turn()
        return (
            run
            if self._next_batch(run.day, "offsets")
            > self._next_batch(run.day, "commits")
            else None
        )

    def check_turn(self, day: date | None) -> None:
        """Raise RuntimeError if a different checkpoint still has an uncommitted batch."""
        if (run := self.unfinished_turn()) and run.day != day:
            raise RuntimeError(
                f"{self.checkpoint(run.day)} must finish its last trigger first"
            )

    def trigger_number(self, day: date | None, batch_id: int) -> int:
        """Return a batch's job-wide trigger number, which is stable across replays. May start a new checkpoint run."""
        cached_run = self._own_turn
        if cached_run and not self.folder.exists(
            f"turns/{cached_run.trigger(batch_id)}"
        ):
            return cached_run.trigger(batch_id)
        run = self._last_turn()
        if run.day != day:
            self.check_turn(day)
            run = CheckpointRun(day, self.n_committed(), batch_id)
            self.folder.write_text(
                f"turns/{run.first_trigger}", json.dumps([day.isoformat(), batch_id])
            )
        self._own_turn = run
        return run.trigger(batch_id)

    def close(self, day: date) -> None:
        """Mark the date as closed. Files that its checkpoint ingests afterwards are flagged as ``swept``."""
        if not self.is_closed(day):
            self.folder.write_text(f"closed/{day}", str(self._last_entry(day)))

    def is_closed(self, day: date | None) -> bool:
        return day is not None and self.folder.exists(f"closed/{day}")

    def taken_files(
        self, dates: Iterable[date] | None = None, by_date: bool = True
    ) -> DataFrame:
        """Return ``folder_date``, ``file_name``, ``landed_at`` and ``swept`` for each file in a committed trigger.

        If ``by_date`` is False, only include files ingested before the job switched to per-date checkpoints.
        """
        dates = None if dates is None else list(dates)
        checkpoint_dirs = (
            self.folder.glob(f"dates/{build_folder_glob(dates)}") if by_date else []
        )
        days = [None, *(date.fromisoformat(basename(name)) for name in checkpoint_dirs)]
        offsets_by_day = {
            day: (offset, self._closing_entry(day))
            for day in days
            if (offset := self._last_entry(day)) >= 0
        }
        log_paths = [
            literal_glob(f"{self.checkpoint(day)}/sources/0") for day in offsets_by_day
        ]
        entries_df = (
            self.spark.read.schema("path string, timestamp long, batchId long")
            .format("json")
            .load(log_paths)
        )
        offsets_json = json.dumps(
            {
                basename(self._name(day)): offsets
                for day, offsets in offsets_by_day.items()
            }
        )
        checkpoint = F.element_at(F.split("_metadata.file_path", "/"), -4)
        offsets = F.from_json(F.lit(offsets_json), "map<string, array<long>>")[
            checkpoint
        ]
        path_parts = F.split("path", "/")
        committed_df = entries_df.filter(F.col("batchId") <= offsets[0]).select(
            F.regexp_extract("path", r".*/([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1)
            .try_cast("date")
            .alias("folder_date"),
            F.element_at(path_parts, -1).alias("file_name"),
            clock.from_epoch_micros(F.col("timestamp") * 1_000).alias("landed_at"),
            F.coalesce(F.col("batchId") > offsets[1], F.lit(False)).alias("swept"),
        )
        # Deduplicate, because Spark repeats earlier entries whenever it compacts the file source log.
        return (
            committed_df
            if dates is None
            else committed_df.filter(F.col("folder_date").isin(dates))
        ).distinct()

    def _memory(self) -> dict[str, str]:
        return (
            json.loads(self.folder.read_text("job.json"))
            if self.folder.exists("job.json")
            else {}
        )

    def _last_turn(self) -> CheckpointRun:
        if not (first_triggers := self.folder.numbers("turns")):
            return CheckpointRun(None, 0, 0)
        day, batch_id = json.loads(
            self.folder.read_text(f"turns/{max(first_triggers)}")
        )
        return CheckpointRun(date.fromisoformat(day), max(first_triggers), batch_id)

    def _next_batch(self, day: date | None, log_name: str) -> int:
        return max(self.folder.numbers(f"{self._name(day)}/{log_name}"), default=-1) + 1

    def _last_entry(self, day: date | None) -> int:
        """Return the checkpoint's last committed file source log offset, or -1 if nothing has been committed."""
        if not (next_batch_id := self._next_batch(day, "commits")):
            return -1
        offsets = self.folder.read_text(
            f"{self._name(day)}/offsets/{next_batch_id - 1}"
        )
        return json.loads(offsets.splitlines()[-1])["logOffset"]

    def _closing_entry(self, day: date | None) -> int | None:
        return (
            int(self.folder.read_text(f"closed/{day}")) if self.is_closed(day) else None
        )

    @staticmethod
    def _name(day: date | None) -> str:
        return f"dates/{day}" if day else "stream"

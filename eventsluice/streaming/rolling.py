"""Keep a long-running stream's file listing and file log bounded by using one checkpoint per date.

Spark lists all of a stream's input on every trigger and tracks the name of every file it has read. A job that watches
only the current date's folder and rolls over to a new checkpoint at midnight lists and tracks just one day's files,
however long it runs. A closed date's checkpoint stays on disk. A *sweep* reruns that checkpoint to pick up
late-arriving files, relying on Spark's own file log to ingest each exactly once. Where folder modification times are
available, a sweep skips unchanged folders without listing them.
"""

import time
from collections.abc import Callable, Iterable, Iterator
from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql.streaming import StreamingQuery

from eventsluice.filesystem import Folder
from eventsluice.functions import clock
from eventsluice.sources.folders import date_range, build_folder_glob
from eventsluice.streaming.runner import HighWaterMark, StreamJob, StreamOptions

_POLL_SECONDS = 0.1
# A folder's modification time may be too coarse to distinguish two changes within this period.
_GRACE_PERIOD = timedelta(minutes=1)


class RollingWatch:
    """Runs a stateless job one date at a time. ``start`` must start ``job`` with the options passed to it.

    A job can migrate from a single checkpoint to per-date checkpoints, but not back. The stream and the sweep must not
    run concurrently. A job that receives its stream from the caller, such as a monitor, doesn't know its input path:
    pass ``root`` and ``suffix``, and have ``start`` create the stream with the job's ``watch``.
    """

    def __init__(
        self,
        job: StreamJob,
        start: Callable[[StreamOptions], StreamingQuery],
        root: str = "",
        suffix: str = "",
    ):
        self.job, self._start = job, start
        self._input = Folder(job.spark, root or job.reads)
        self._suffix = suffix or job.suffix
        self._opened = HighWaterMark(job.progress.folder, "opened")

    def open_date(self) -> date:
        """Return the date the stream is watching. All earlier dates are closed."""
        return (self._opened.get() or self.job.first_start).date()

    def follow(self) -> StreamingQuery:
        """Drain and close past dates, then start streaming the current date.

        If interrupted at any point, calling this again resumes where it left off.
        """
        return self._start(
            replace(self.job.options, own_date=self._open_current_date())
        )

    def sweep(self, dates: Iterable[date] | None = None) -> None:
        """Ingest late-arriving files for some or all closed dates, loading one date's file names at a time."""
        self._finish_last_trigger()
        for day, mtime in self._unswept(dates):
            is_stable = (
                mtime
                and clock.from_epoch_millis(mtime) < clock.utc_now() - _GRACE_PERIOD
            )
            self.job.progress.close(day)
            self._drain(day)
            if is_stable:
                self.job.progress.folder.mark(f"swept/{day}/{mtime}")

    def run(
        self, recent_days: int = 3, sweep_seconds: float = clock.SECONDS_PER_HOUR / 4
    ) -> None:
        """Run until the stream is stopped. In drain mode, return after one sweep.

        The last ``recent_days`` closed dates are swept every ``sweep_seconds``, and all closed dates once a day.
        """
        if self.job.options.drain:
            self.follow().awaitTermination()
            self.sweep()
            return
        last_full_sweep = None
        while True:
            query, day = self.follow(), self.open_date()
            until_midnight = (
                datetime.combine(day + timedelta(days=1), datetime.min.time())
                - self.job.options.now()
            )
            if self._wait(
                query,
                max(min(sweep_seconds, until_midnight.total_seconds()), _POLL_SECONDS),
            ):
                return
            self._stop_between_triggers(query)
            self.sweep(
                date_range(day - timedelta(days=recent_days), day)
                if last_full_sweep == day
                else None
            )
            last_full_sweep = day

    def _open_current_date(self) -> date:
        self._finish_last_trigger()
        open_date = self.open_date()
        today = self.job.options.now().date()
        if open_date < today:
            for day in (
                day for day in self._with_folders(None) if open_date <= day < today
            ):
                self._drain(day)
                self.job.progress.close(day)
            self._opened.advance(datetime.combine(today, datetime.min.time()))
        return max(open_date, today)

    def _unswept(
        self, dates: Iterable[date] | None
    ) -> Iterator[tuple[date, int | None]]:
        """Yield each closed date that may have new files since its last sweep, with its folder's modification time."""
        open_date = self.open_date()
        for day in (day for day in self._with_folders(dates) if day < open_date):
            mtime = self._input.last_change(f"{day}/{self._suffix}")
            if not self.job.progress.folder.exists(f"swept/{day}/{mtime}"):
                yield day, mtime

    def _wait(self, query: StreamingQuery, timeout_seconds: float) -> bool:
        """Wait until the next sweep is due, and return whether the query terminated before then."""
        return query.awaitTermination(timeout_seconds)

    def _stop_between_triggers(self, query: StreamingQuery) -> None:
        """Stop the query once idle. A trigger still running after one interval is aborted, then replayed first."""
        deadline = time.monotonic() + self.job.options.interval_seconds
        while (
            query.isActive
            and query.status["isTriggerActive"]
            and time.monotonic() < deadline
        ):
            time.sleep(_POLL_SECONDS)
        query.stop()

    def _finish_last_trigger(self) -> None:
        if unfinished_run := self.job.progress.unfinished_turn():
            self._drain(unfinished_run.day)

    def _drain(self, day: date | None) -> None:
        query = self._start(replace(self.job.options, drain=True, own_date=day))
        query.awaitTermination()
        if query.status["isDataAvailable"]:
            raise InterruptedError(
                f"{query.name} was stopped before it had taken in {day}"
            )

    def _with_folders(self, dates: Iterable[date] | None) -> list[date]:
        return [
            date.fromisoformat(name)
            for name in self._input.glob(build_folder_glob(dates))
        ]

"""Track the streams that use a store and the files they still need.

A stream registers its checkpoint directory in ``<store>/_consumers/<job id>`` if it reads the store, and in
``<store>/_writers/<job id>`` if it appends to it. To deregister a stream, delete its entry.

A writer holds a *lease* on a micro-batch's files until it commits that batch, because a replay reads them back. Leases
are derived from the writer's checkpoint, so there is no acquire or release step for a crash to interrupt.

Compaction only selects files that are not leased and that all consumers have committed, and embeds those consumers' job
IDs in its output file names. Each consumer therefore skips rewritten files whose records it has already processed,
while a stream that registers later reads them.
"""

import json
from collections.abc import Sequence
from datetime import date
from posixpath import basename

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from eventsluice.filesystem import Folder
from eventsluice.sinks.dated import DataFile, new_write_id
from eventsluice.sources.progress import JobProgress

COMPACTION, RESTORATION = "compacted", "restored"


def is_rewritten_for(file_name: Column, job_id: str) -> Column:
    """Check whether a file is a rewrite containing only records that this job has consumed from other files."""
    return file_name.rlike(rf"[-.]({COMPACTION}|{RESTORATION})\.[^-]*{job_id}")


class _StreamRegistry:
    """A snapshot of the registered streams, with each stream's ``progress`` keyed by job ID."""

    folder_name: str

    def __init__(self, spark: SparkSession, store_root: str):
        store = Folder(spark, store_root)
        entries = [
            name
            for name in store.glob(f"{self.folder_name}/*")
            if "." not in basename(name)
        ]
        self.progress = {
            basename(name): JobProgress(spark, json.loads(store.read_text(name)))
            for name in entries
        }

    @classmethod
    def sign_up(cls, store: Folder, job_id: str, progress: JobProgress) -> None:
        if not store.exists(f"{cls.folder_name}/{job_id}"):
            store.write_text(
                f"{cls.folder_name}/{job_id}", json.dumps(progress.folder.root)
            )


class Writers(_StreamRegistry):
    """Registry of streams that append to a store. ``open_triggers`` maps each to its first uncommitted micro-batch."""

    folder_name = "_writers"

    def __init__(self, spark: SparkSession, store_root: str):
        super().__init__(spark, store_root)
        # A job whose checkpoint directory now belongs to another job will never replay.
        # A job whose directory is missing keeps its leases.
        active_jobs = {
            job_id: progress
            for job_id, progress in self.progress.items()
            if progress.job_id() in (job_id, None)
        }
        self.open_triggers = {
            job_id: progress.n_committed() for job_id, progress in active_jobs.items()
        }

    def is_leased(self, file: DataFile) -> bool:
        return (
            file.job_id in self.open_triggers
            and file.trigger >= self.open_triggers[file.job_id]
        )


class Consumers(_StreamRegistry):
    """Registry of streams that read a store."""

    folder_name = "_consumers"

    def compaction_id(self) -> str:
        return new_write_id(".".join([COMPACTION, *self.progress]))

    def taken_in(self, day: date, files: Sequence[DataFile]) -> list[DataFile]:
        """Filter a date partition's files to those whose records every registered stream has consumed."""
        decoded_name = F.url_decode(F.replace("file_name", F.lit("+"), F.lit("%2B")))
        for job_id, progress in self.progress.items():
            unconfirmed_names = {
                basename(file.name)
                for file in files
                if job_id not in (file.write_id or "").split(".")
            }
            if unconfirmed_names:
                unconfirmed_names -= {
                    name
                    for (name,) in progress.taken_files([day])
                    .select(decoded_name)
                    .collect()
                }
            files = [
                file for file in files if basename(file.name) not in unconfirmed_names
            ]
        return list(files)

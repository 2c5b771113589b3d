"""Test setup and fault injection helpers for the streaming jobs. All records and failures are synthetic."""

import os
from contextlib import contextmanager
from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from eventsluice.schemas import ENVELOPE_SCHEMA, PARSED_EVENT_SCHEMA
from eventsluice.sinks.dated import DatePartitionedDataset
from tests.support import DAY, DRAIN_OPTIONS, make_timestamp, make_record

NEXT_DAY = date(2024, 3, 5)
ONE_FILE_PER_TRIGGER = replace(DRAIN_OPTIONS, max_files_per_trigger=1)
A, B, C = (make_record(rid=name) for name in "abc")
INVALID_RECORD = make_record(rid="bad", data='{"ts_client_device":"soon"}')


def make_batch_rows(time_of_day, record_ids, day=DAY):
    return [(make_timestamp(time_of_day, day), record_id) for record_id in record_ids]


def crash_after_append(monkeypatch, call_number):
    """Crash the job after the given append call succeeds, before Spark commits the micro-batch."""
    original_append = DatePartitionedDataset.append
    results = []

    def failing_append(*args, **kwargs):
        results.append(original_append(*args, **kwargs))
        if len(results) == call_number:
            raise ConnectionError("made-up crash")
        return results[-1]

    monkeypatch.setattr(DatePartitionedDataset, "append", failing_append)


@contextmanager
def crashing(owner, method, after=False):
    """Inject a crash before or after the first call to ``method`` and assert that the block fails with it."""
    original = getattr(owner, method)

    def failing_method(*args, **kwargs):
        if after:
            original(*args, **kwargs)
        raise ConnectionError("made-up crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        (ConnectionError, StreamingQueryException)
    ) as exc_info:
        patch.setattr(owner, method, failing_method)
        yield
    assert "made-up crash" in str(exc_info.value)


def corrupt_byte(path, offset=-17):
    """Flip one byte of a file, preserving its mtime. The default offset is in the last block's checksum."""
    original_stat = path.stat()
    content = bytearray(path.read_bytes())
    content[offset] ^= 0xFF
    path.write_bytes(content)
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))

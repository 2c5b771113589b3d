"""Test incremental file discovery, which lists only changed folders. All records and files are synthetic."""

import os
from dataclasses import replace

import pytest
from eventsluice.schemas import ENVELOPE_SCHEMA
from eventsluice.sources import arrivals
from tests.streams import NEXT_DAY
from tests.support import DAY, DRAIN_OPTIONS, make_timestamp

LIVE_OPTIONS = replace(DRAIN_OPTIONS, drain=False, trigger_seconds=0.1)


def test_unchanged_folder_is_not_listed_until_a_file_is_added(tmp_path, monkeypatch):
    old_folder, new_folder = (
        tmp_path / str(day) / "staging" for day in (DAY, NEXT_DAY)
    )
    for folder in old_folder, new_folder:
        folder.mkdir(parents=True)
        for name in "1.avro", "_hidden", ".hidden", "2.avro._COPYING_":
            (folder / name).touch()
        os.utime(folder, (1, 1))
    scanner = arrivals.NewFileScanner(tmp_path.as_uri(), "staging")
    listed_paths = []
    original_listdir = os.listdir

    def scan_new_files():
        listed_paths.clear()
        return sorted(name for _, name, _ in scanner.new_files())

    monkeypatch.setattr(
        os, "listdir", lambda path: listed_paths.append(path) or original_listdir(path)
    )
    assert scan_new_files() == [f"{DAY}/staging/1.avro", f"{NEXT_DAY}/staging/1.avro"]
    (new_folder / "same tick.avro").touch()
    os.utime(new_folder, (1, 1))
    assert scan_new_files() == [f"{NEXT_DAY}/staging/same tick.avro"]
    monkeypatch.setattr(arrivals, "SETTLING_SECONDS", 0)
    assert scan_new_files() == [] and listed_paths == [str(tmp_path)]
    (old_folder / "late.avro.tmp").touch()
    assert scan_new_files() == [f"{DAY}/staging/late.avro.tmp"] and listed_paths == [
        str(tmp_path),
        str(old_folder),
    ]


def test_multiple_sessions_can_stream_new_files(spark, tmp_path):
    for session in spark, spark.newSession():
        assert arrivals.stream_new_files(
            session, tmp_path.as_uri(), tmp_path.as_uri(), "", make_timestamp("00:00")
        ).isStreaming

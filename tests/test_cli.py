import time

import pytest

from eventsluice.cli import QUERIES, main
from eventsluice.schemas import OLD_ENVELOPE_SCHEMA, PARSED_EVENT_SCHEMA
from eventsluice.sources.folders import read_folders
from eventsluice.streaming.monitors import PlayerState, SessionSummary
from tests.support import (
    DAY,
    assert_same_rows,
    make_timestamp,
    write_landed_file,
    make_record,
)

DRAIN_FROM_START_ARGS = ["--drain", "--first-start", "2024-01-01"]
SINGLE_DAY_ARGS = ["--first", str(DAY), "--last", str(DAY)]


def test_single_day_pipeline_from_staging_to_backfill(spark, tmp_path):
    root = str(tmp_path / "root")
    parsed_path = str(tmp_path / "parsed")
    for time_of_day in ("10:00", "11:00"):
        write_landed_file(
            spark,
            tmp_path / f"root/{DAY}/staging/{time_of_day[:2]}.avro",
            [make_record(), make_record(), make_record(chid=None)],
            make_timestamp(time_of_day),
        )

    def read_character_ids():
        return read_folders(spark, parsed_path, schema=PARSED_EVENT_SCHEMA).select(
            "chid"
        )

    main(["dedup-and-parse", root, root, parsed_path, *DRAIN_FROM_START_ARGS])
    assert_same_rows(read_character_ids(), [(1,), (1,)])
    main(["compact", root, *SINGLE_DAY_ARGS])
    main(["merge", root, root, *SINGLE_DAY_ARGS])
    main(["backfill", root, parsed_path, *SINGLE_DAY_ARGS])
    main(["replay", parsed_path])
    assert_same_rows(read_character_ids(), [(1,), (None,)])
    assert read_folders(spark, root).count() == 2


def test_dedup_parse_and_monitor_streams_run_from_cli(spark, tmp_path):
    root = str(tmp_path / "root")
    schema_path = tmp_path / "old.avsc"
    schema_path.write_text(OLD_ENVELOPE_SCHEMA)
    write_landed_file(
        spark,
        tmp_path / f"root/{DAY}/in/a.avro",
        [make_record(tsl=1), make_record(tsl=2)],
        make_timestamp("10:00"),
    )
    source_args = ["--staging-suffix", "in"]
    main(
        [
            "dedup",
            root,
            str(tmp_path / "old"),
            "--schema",
            str(schema_path),
            *source_args,
            *DRAIN_FROM_START_ARGS,
        ]
    )
    main(
        [
            "dedup-across",
            root,
            root,
            "--horizon",
            "60",
            *source_args,
            *DRAIN_FROM_START_ARGS,
        ]
    )
    # The store's files were just written, and their batch interval must end before the batch can be finalized.
    time.sleep(1)
    strict_args = ["--strict", "--interval", "1", "--grace", "0", "--recent-days", "2"]
    main(
        ["parse", root, str(tmp_path / "parsed"), *strict_args, *DRAIN_FROM_START_ARGS]
    )
    main(
        [
            "monitor",
            root,
            str(tmp_path / "players"),
            "--monitor",
            "player-state",
            *source_args,
            *DRAIN_FROM_START_ARGS,
        ]
    )
    assert [
        read_folders(spark, str(tmp_path / name)).count()
        for name in ("old", "root", "parsed")
    ] == [1, 2, 2]
    assert PlayerState(spark, str(tmp_path / "players")).read().count() == 1


def test_query_command_saves_named_query_result(spark, data_dir, tmp_path):
    assert "staged" not in QUERIES
    main(["query", "staging_file_audit", data_dir, "--output", str(tmp_path / "audit")])
    assert spark.read.parquet(str(tmp_path / "audit")).columns == [
        "file_id",
        "records",
        "status",
        "in_old_folder",
    ]

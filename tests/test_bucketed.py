"""Test upserts into a bucketed table without shuffling its existing data."""

import re

import pytest
from pyspark.sql import functions as F
from eventsluice.jobs.store import EventTable, compact, merge_new_records
from eventsluice.schemas import ENVELOPE_SCHEMA
from eventsluice.sinks import bucketed
from eventsluice.sinks.bucketed import BucketedTable
from tests.streams import A, B, C, crashing
from tests.support import (
    DAY,
    assert_same_rows,
    create_landed_df,
    get_executed_plan,
    make_record,
)


def get_operators_above_bucketed_scan(plan: str) -> list[str]:
    """Return the names of the operators between the bucketed table scan and the plan root."""
    nodes = [
        (len(match[1]), match[2], match[0])
        for match in re.finditer(r"^([ :+-]*)(\w+).*", plan, re.MULTILINE)
    ]
    [scan_index] = [
        index for index, (*_, line) in enumerate(nodes) if "Bucketed: true" in line
    ]
    depth, operators = nodes[scan_index][0], []
    for indent, name, _ in reversed(nodes[:scan_index]):
        if indent < depth:
            depth, operators = indent, [*operators, name]
    return operators


def test_upsert_does_not_shuffle_target_table(spark, tmp_path, monkeypatch):
    event_table = EventTable(spark, str(tmp_path / "it's [odd] 100%"), n_buckets=3)
    plans = []
    original_save = BucketedTable._save
    event_table.merge(create_landed_df(spark, [A, B]))
    monkeypatch.setattr(
        BucketedTable,
        "_save",
        lambda *args: plans.append(get_executed_plan(args[1])) or original_save(*args),
    )
    event_table.merge(create_landed_df(spark, [A, make_record(rid="b", tsl=1), C]))
    assert (
        "SortMergeJoin" in (operators := get_operators_above_bucketed_scan(*plans))
        and "Exchange" not in operators
    )
    assert_same_rows(
        event_table.read().select("rid", "action"),
        [("a", "kept"), ("b", "updated"), ("c", "inserted")],
    )
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("eventsluice_")
    ]


def test_rebucketing_recovers_from_crash_and_is_visible_to_other_instances(
    spark, tmp_path, monkeypatch
):
    table, other_instance = (
        BucketedTable(spark, str(tmp_path), "id long, n long", ["id"], {"n": F.sum}, 2)
        for _ in range(2)
    )
    increments_df = spark.range(500).withColumn("n", F.lit(1))
    table.upsert(increments_df, 0)
    table.grow()
    monkeypatch.setattr(bucketed, "BUCKET_BYTES", table.folder.n_bytes("") // 3 + 1)
    with crashing(bucketed, "write_bucketed", after=True):
        table.grow()
    assert (table.n_buckets, table.next_version()) == (2, 1)
    table.grow()
    other_instance.upsert(increments_df, other_instance.next_version())
    assert other_instance.n_buckets == 6 and "Exchange" not in get_executed_plan(
        table.read()
    )
    assert_same_rows(table.read(), [(key, 2) for key in range(500)])

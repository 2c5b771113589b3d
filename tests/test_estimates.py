"""Check that estimates, samples and models stay within their error bounds of the exact results."""

import bisect
from collections import Counter, defaultdict
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from eventsluice.operators.sampling import sample_distinct
from eventsluice.operators.seen_filter import SeenFilter
from eventsluice.operators.shapes import EventTypeModel, cluster_shapes
from eventsluice.plans import estimates, feeds, payloads, sql
from eventsluice.plans.sql import RECORD_COLUMNS, STAGED, STORED
from eventsluice.reports.estimates import estimate_duplicate_rate, find_heavy_senders
from eventsluice.sources.tables import read_staged_events
from tests import json_model
from tests.support import (
    assert_same_rows,
    make_timestamp,
    to_multiset,
    create_landed_df,
    make_record,
)


def approx_count(exact, rel_tolerance):
    return pytest.approx(exact, abs=max(2, rel_tolerance * exact))


def test_duplicate_rate(spark, data_dir, duck):
    exact = duck.execute(f"""
        SELECT CAST(landed_at AS DATE) AS dt, count(*), count(DISTINCT row({RECORD_COLUMNS}))
        FROM {STAGED} GROUP BY ROLLUP (dt)""").fetchall()
    actual = {
        row.dt: row
        for row in estimates.approx_duplicate_rate(spark, data_dir).collect()
    }
    assert set(actual) == {day for day, *_ in exact}
    for day, record_count, distinct_count in exact:
        row = actual[day]
        assert (row.records, row.distinct_estimate) == (
            record_count,
            approx_count(distinct_count, 0.03),
        )
        assert 0 <= row.duplicate_share == 1 - row.distinct_estimate / record_count


def test_duplicate_rate_distinguishes_null_positions(spark):
    records_df = create_landed_df(
        spark,
        [
            make_record(**{field: "x"})
            for field in ("bfg", "rid", "plt", "ver", "ip", "bld")
        ],
    )
    assert {
        row.distinct_estimate for row in estimate_duplicate_rate(records_df).collect()
    } == {6}


def test_duplicate_rate_returns_zero_total_for_empty_input(spark):
    assert [
        tuple(row)
        for row in estimate_duplicate_rate(create_landed_df(spark, [])).collect()
    ] == [(None, 0, 0, None)]


def test_active_players(spark, data_dir, duck):
    players_by_day = defaultdict(set)
    union_sql = (
        f"SELECT {sql.EVENT_DATE}, chid FROM (FROM {STAGED} UNION ALL FROM {STORED})"
    )
    for day, chid in duck.execute(
        f"{union_sql} WHERE chid IS NOT NULL AND {sql.IS_PLAUSIBLE_TSS}"
    ).fetchall():
        players_by_day[day].add(chid)
    actual = estimates.approx_active_players(spark, data_dir).collect()
    assert sorted(row.event_date for row in actual) == sorted(players_by_day)
    for day, daily, weekly in actual:
        weekly_players = set().union(
            *(
                players_by_day.get(day - timedelta(days=offset), ())
                for offset in range(7)
            )
        )
        assert (daily, weekly) == (
            approx_count(len(players_by_day[day]), 0.05),
            approx_count(len(weekly_players), 0.05),
        )


def test_lag_quantiles(spark, data_dir, duck):
    lags = defaultdict(list)
    for plt, hop, lag in duck.execute(f"""
        SELECT plt, 'client', tss - tsc FROM {STAGED} WHERE {sql.IS_PLAUSIBLE_TSS} AND tsc BETWEEN 0 AND 4102444799
        UNION ALL SELECT plt, 'landing', epoch_ms(landed_at) // 1000 - tss FROM {STAGED} WHERE {sql.IS_PLAUSIBLE_TSS}
        ORDER BY 3""").fetchall():
        lags[plt, hop].append(lag)
    actual = estimates.approx_lag_quantiles(spark, data_dir).collect()
    assert {(row.plt, row.hop): row.samples for row in actual} == {
        group: len(group_lags) for group, group_lags in lags.items()
    }
    for plt, hop, sample_count, *quantiles in actual:
        for probability, lag in zip((0.5, 0.9, 0.99), quantiles):
            lower_rank = bisect.bisect_left(lags[plt, hop], lag)
            upper_rank = bisect.bisect_right(lags[plt, hop], lag)
            assert (
                lower_rank < upper_rank
                and lower_rank <= (probability + 0.005) * sample_count
                and upper_rank >= (probability - 0.005) * sample_count
            )


def assert_heavy_hitters(actual_df, exact_counts):
    daily_totals = Counter()
    for (day, _), count in exact_counts.items():
        daily_totals[day] += count
    heavy_hitters = {(row.dt, row.chid): row for row in actual_df.collect()}
    assert {
        key
        for key, count in exact_counts.items()
        if count > 0.01 * daily_totals[key[0]]
    } <= set(heavy_hitters)
    for key, row in heavy_hitters.items():
        assert (
            row.day_records == daily_totals[key[0]]
            and exact_counts[key] >= 0.005 * row.day_records
        )
        assert abs(row.records_estimate - exact_counts[key]) <= 0.005 * row.day_records


def test_heavy_senders(spark, data_dir, duck):
    exact_counts = Counter(
        duck.execute(
            f"SELECT CAST(landed_at AS DATE), chid FROM {STAGED} WHERE chid IS NOT NULL"
        ).fetchall()
    )
    assert_heavy_hitters(estimates.approx_heavy_senders(spark, data_dir), exact_counts)


def test_heavy_senders_when_cardinality_exceeds_sketch_capacity(spark):
    chid = (
        F.when(F.col("id") % 99 == 0, -1)
        .when(F.col("id") % 211 == 0, -2)
        .otherwise(F.col("id"))
    )
    records_df = spark.range(100_000).select(
        chid.alias("chid"), F.lit("2024-03-04").cast("timestamp_ntz").alias("landed_at")
    )
    assert_heavy_hitters(
        find_heavy_senders(records_df),
        Counter(
            (make_timestamp("00:00").date(), row.chid) for row in records_df.collect()
        ),
    )


def test_key_cardinality(spark, data_dir, duck):
    exact = duck.execute(
        f"""
        SELECT evtt, json_key, count(*), count(DISTINCT {sql.text("item")})
        FROM {sql.explode_members(STAGED)} WHERE json_type = 'string' GROUP BY ALL"""
    ).fetchall()
    actual = {
        (evtt, key): counts
        for evtt, key, *counts in estimates.approx_key_cardinality(
            spark, data_dir
        ).collect()
    }
    assert actual == {
        (evtt, key): [value_count, approx_count(distinct_count, 0.05)]
        for evtt, key, value_count, distinct_count in exact
    }
    assert min(distinct_count for _, distinct_count in actual.values()) >= 1


def test_seen_filter_has_no_false_negatives_and_few_false_positives(
    spark, data_dir, duck
):
    stored_rows = set(duck.execute(f"SELECT {RECORD_COLUMNS} FROM {STORED}").fetchall())
    actual = estimates.approx_seen_before_filter(spark, data_dir).collect()
    assert_same_rows(
        [row[:-1] for row in actual],
        duck.execute(f"SELECT DISTINCT {RECORD_COLUMNS} FROM {STAGED}").fetchall(),
    )
    assert all(row.maybe_seen for row in actual if row[:-1] in stored_rows)
    new_row_flags = [row.maybe_seen for row in actual if row[:-1] not in stored_rows]
    assert (
        None not in new_row_flags
        and sum(new_row_flags) <= 0.01 * len(new_row_flags) + 5
    )


def test_saved_filter_is_compact_and_works_without_source_data(spark, tmp_path):
    SeenFilter.build(spark.range(60_000), str(tmp_path), ["id"])
    assert (
        sum(path.stat().st_size for path in Path(tmp_path).rglob("*.parquet"))
        < 4 * 60_000
    )
    flagged_ids = {
        row.id
        for row in SeenFilter.load(spark, str(tmp_path))
        .screen(spark.range(120_000))
        .filter("maybe_seen")
        .collect()
    }
    assert flagged_ids >= set(range(60_000)) and len(flagged_ids) < 60_000 * 1.005


def test_samples_are_distinct_deterministic_and_representative(spark, data_dir, duck):
    populations = defaultdict(set)
    for row in duck.execute(f"SELECT {RECORD_COLUMNS} FROM {STAGED}").fetchall():
        populations[row[0]].add(row)
    sampled_rows = feeds.sample_per_event_type(spark, data_dir).collect()
    assert to_multiset(sampled_rows) == to_multiset(
        sample_distinct(
            read_staged_events(spark, data_dir).repartition(5, "ip"), "evtt", 100
        )
    )
    for evtt, population in populations.items():
        stratum_rows = [row for row in sampled_rows if row.evtt == evtt]
        sample = {row[:-1] for row in stratum_rows}
        assert (
            len(stratum_rows) == len(sample) == min(100, len(population))
            and sample <= population
        )
        assert {row.population for row in stratum_rows} == {len(population)}
        ios_fractions = [
            sum(row[7] == "ios" for row in rows) / len(rows)
            for rows in (sample, population)
        ]
        assert abs(ios_fractions[0] - ios_fractions[1]) <= 0.25


def test_predictions_are_at_least_as_accurate_as_key_set_baseline(
    spark, data_dir, duck
):
    def get_key_set(data):
        return (
            frozenset(json_model.parse_raw_items(data))
            if json_model.is_object(data)
            else None
        )

    def get_most_common_label(label_counts):
        return min(label_counts, key=lambda label: (-label_counts[label], label))

    counts_by_key_set = defaultdict(Counter)
    overall_counts = Counter()
    for evtt, data in duck.execute(
        f"SELECT evtt, data FROM {STORED} WHERE evtt <> ''"
    ).fetchall():
        counts_by_key_set[get_key_set(data)][evtt] += 1
        overall_counts[evtt] += 1
    counts_by_key_set.pop(None, None)
    held_out = duck.execute(f"SELECT evtt, data FROM {STAGED}").fetchall()
    predictions = payloads.predict_missing_event_type(spark, data_dir).collect()
    assert sorted(row.data for row in predictions) == sorted(
        {data for _, data in held_out}
    )
    predicted_labels = dict(predictions)
    assert set(predicted_labels.values()) <= set(overall_counts)
    baseline_correct = sum(
        evtt
        == get_most_common_label(
            counts_by_key_set.get(get_key_set(data), overall_counts)
        )
        for evtt, data in held_out
    )
    assert (
        sum(evtt == predicted_labels[data] for evtt, data in held_out)
        >= baseline_correct
    )


def test_saved_model_falls_back_from_key_set_to_keys_to_most_common_type(
    spark, tmp_path
):
    training_records = (
        [make_record(evtt="spin", data='{"bet":1,"value":1}')] * 2
        + [make_record(data='{"value":1}')] * 3
        + [make_record(evtt="")] * 9
    )
    EventTypeModel.train(
        create_landed_df(spark, training_records), str(tmp_path / "model")
    )
    expected = {
        '{"value":"x"}': "lobby",
        '{"bet":1,"new":1}': "spin",
        '{"value":1,"bet":': "spin",
        "{}": "lobby",
        "": "lobby",
    }
    incoming_df = create_landed_df(spark, [make_record(data=data) for data in expected])
    assert_same_rows(
        EventTypeModel.load(spark, str(tmp_path / "model")).predict(incoming_df),
        expected.items(),
    )
    empty_model = EventTypeModel.train(
        create_landed_df(spark, [make_record(evtt=None)]), str(tmp_path / "empty")
    )
    assert_same_rows(
        empty_model.predict(incoming_df), [(data, None) for data in expected]
    )


def test_rare_shapes_cluster_with_common_shapes(spark):
    counts = {
        "abcd": 30,
        "abc": 3,
        "abcde": 2,
        "abcdef": 1,
        "abcx": 20,
        "abcdyz": 9,
        "PQ": 1,
        "pq": 9,
        "pqr": 1,
        "z": 1,
        "": 2,
    }
    records = [
        make_record(data="{" + ",".join(f'"{key}":1' for key in keys) + "}")
        for keys, n in counts.items()
        for _ in range(n)
    ]
    clusters = defaultdict(set)
    for row in cluster_shapes(
        create_landed_df(spark, [*records, make_record(data="broken")])
    ).collect():
        keys, core_keys = (
            "".join(filter(str.isalpha, key_list))
            for key_list in (row["keys"], row.core_keys)
        )
        assert row.records == counts[keys]
        clusters[core_keys].add(keys)
    singletons = {keys: {keys} for keys in ("abcx", "abcdyz", "z", "")}
    assert (
        clusters
        == {"abcd": {"abcd", "abc", "abcde", "abcdef"}, "pq": {"pq", "pqr", "PQ"}}
        | singletons
    )


def test_clusters_cover_all_valid_payloads_with_high_event_type_purity(
    spark, data_dir, duck
):
    shapes = payloads.payload_shape_clusters(spark, data_dir).collect()
    [(object_count,)] = duck.execute(
        f"SELECT count(*) FROM {sql.filter_json_objects(STAGED)}"
    ).fetchall()
    assert sum(row.records for row in shapes) == object_count
    type_counts_by_cluster = defaultdict(Counter)
    for row in shapes:
        type_counts_by_cluster[row.family_id][row.usual_evtt] += row.records
    assert len(type_counts_by_cluster) < len(shapes) / 2
    assert (
        sum(max(counts.values()) for counts in type_counts_by_cluster.values())
        > 0.95 * object_count
    )

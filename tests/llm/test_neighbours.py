import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventsluice.llm import queries
from eventsluice.llm.learned_partitions import partition_graph, build_knn_graph
from eventsluice.llm.neighbours import IndexOptions, build_index, read_index
from tests.support import assert_same_rows, to_multiset


def table(spark, rows):
    vectors = spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 3), "vec_id long, embedding array<double>"
    )
    return vectors.withColumns(
        dict.fromkeys(("part", "parts", "score", "rank", "query_id"), F.lit("extra"))
    )


def generate_clustered_vectors(n_rows: int, n_clusters: int = 40) -> np.ndarray:
    rng = np.random.default_rng(1)
    return rng.normal(size=(n_clusters, 16))[
        np.arange(n_rows) % n_clusters
    ] * 3 + rng.normal(size=(n_rows, 16))


def expected_neighbours(rows, query_rows, k=10):
    def is_valid(vec_id, vector):
        return (
            vec_id is not None
            and vector
            and None not in vector
            and all(map(math.isfinite, vector))
            and any(vector)
        )

    rows, neighbours = [row for row in rows if is_valid(*row)], []
    for query_id, query in (row for row in query_rows if is_valid(*row)):
        candidates = (
            (vec_id, vector)
            for vec_id, vector in rows
            if vec_id != query_id and len(vector) == len(query)
        )
        nearest = sorted(
            (math.dist(query, vector), vec_id) for vec_id, vector in candidates
        )[:k]
        neighbours += [
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(nearest, start=1)
        ]
    return neighbours


def recall(actual, expected) -> float:
    actual, expected = (
        to_multiset((query_id, vec_id, score) for query_id, _, vec_id, score in rows)
        for rows in (actual, expected)
    )
    return (actual & expected).total() / expected.total()


def test_partitions_are_balanced_and_preserve_most_edges():
    points = generate_clustered_vectors(1001, 16).astype(np.float32)
    graph = build_knn_graph(points, 10)
    assert set(graph[0]) == set(
        np.argsort(((points - points[0]) ** 2).sum(axis=1))[1:11]
    )
    partitions = partition_graph(points, graph, 16)
    assert (
        set(np.bincount(partitions)) == {62, 63}
        and (partitions[graph] == partitions[:, None]).mean() > 0.85
    )


def test_clustered_vectors_need_few_probes_when_trained_on_a_sample(spark):
    rows = list(enumerate(generate_clustered_vectors(6000).tolist()))
    index = build_index(table(spark, rows), IndexOptions(sample_rows=1500))
    query_rows = rows[::97]
    measured_recall = recall(
        index.search(table(spark, query_rows)).collect(),
        expected_neighbours(rows, query_rows),
    )
    assert (
        index.rows.count() == len(rows)
        and index.router.n_parts == 64
        and index.n_probes <= 6
    )
    assert measured_recall >= 0.93 and index.measure_recall(
        table(spark, query_rows)
    ) == pytest.approx(measured_recall)


def test_probing_all_partitions_is_exact_with_skew_and_small_blocks(spark):
    # Far from the origin, a matrix product alone lacks the precision to distinguish these distances.
    vectors = (generate_clustered_vectors(600) / 1000 + 1e6).tolist()
    rows = [
        (vec_id, vectors[0 if vec_id % 3 == 0 else vec_id]) for vec_id in range(600)
    ]
    index = build_index(table(spark, rows), IndexOptions(max_parts=4, block_rows=40))
    query_rows = rows[::10]
    neighbours = index.search(table(spark, query_rows), index.router.n_parts)
    assert_same_rows(neighbours, expected_neighbours(rows, query_rows))
    single_block_index = replace(index, options=IndexOptions())
    assert_same_rows(
        index.search(table(spark, query_rows)),
        single_block_index.search(table(spark, query_rows)),
    )


def test_index_round_trip_preserves_search_results(spark, tmp_path):
    vectors = table(spark, list(enumerate(generate_clustered_vectors(200).tolist())))
    index = build_index(vectors, IndexOptions(k=3))
    index.write(str(tmp_path))
    assert_same_rows(
        read_index(spark, str(tmp_path)).search(vectors), index.search(vectors)
    )


def test_extend_maintains_recall_for_out_of_distribution_vectors(spark):
    old_rows = list(enumerate(generate_clustered_vectors(1500).tolist()))
    new_rows = list(
        enumerate(
            np.random.default_rng(2).normal(size=(800, 16)).tolist(),
            start=len(old_rows),
        )
    )
    index = build_index(table(spark, old_rows))
    query_rows = new_rows[::20]
    extended = index.extend(table(spark, [*new_rows, (-1, None), (-2, [1.0])])).extend(
        table(spark, [])
    )
    assert extended.rows.count() == len(old_rows) + len(new_rows) + 1
    expected = expected_neighbours(old_rows + new_rows, query_rows)
    assert recall(extended.search(table(spark, query_rows)).collect(), expected) >= 0.93
    assert (
        recall(
            extended.search(table(spark, query_rows), index.n_probes).collect(),
            expected,
        )
        < 0.9
    )


def test_edge_case_rows_match_brute_force(spark):
    vectors = [
        [1.0, 0.0],
        [0.0, 1.0],
        [-1.0, 0.0],
        [0.0, -1.0],
        [1.0, 0.0],
        [2.0],
        [5.0],
        [1.0, 2.0, 3.0],
        [3e38, 1.0],
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [*enumerate(vectors + invalid_vectors), (None, [1.0, 1.0])]
    with_duplicates = table(spark, rows + rows[:2])
    assert_same_rows(
        build_index(with_duplicates).search(with_duplicates),
        expected_neighbours(rows + rows[:2], rows),
    )


@pytest.mark.parametrize(
    "rows", [[], [(0, None)], [(0, [1.0])]], ids=["empty", "unusable", "alone"]
)
def test_search_without_candidates_returns_no_rows(spark, rows):
    neighbours = build_index(table(spark, rows)).search(table(spark, [(0, [1.0])]))
    assert neighbours.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert neighbours.count() == 0


def test_recall_on_embeddings_table(spark, data_dir):
    rows = (
        spark.read.parquet(f"{data_dir}/embeddings.parquet")
        .select("vec_id", "embedding")
        .collect()
    )
    expected = expected_neighbours(rows, [row for row in rows if row.vec_id % 100 == 0])
    actual = queries.nearest_embeddings(spark, data_dir).collect()
    assert_same_rows([row[:2] for row in actual], [row[:2] for row in expected])
    assert recall(actual, expected) >= 0.9

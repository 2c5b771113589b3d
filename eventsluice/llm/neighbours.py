"""Approximate nearest neighbour search by Euclidean distance, using learned partitions.

A router fitted on a bounded sample assigns each vector to its most probable partition. A query probes several of its
most probable partitions, and the candidates are ranked by exact distance. The probe count is calibrated: held-out
vectors are searched by brute force against the whole table, and the index uses the smallest count that meets the target
recall. Poorly clustered vectors therefore increase search time rather than reduce recall.
"""

import json
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventsluice.filesystem import Folder, literal_glob
from eventsluice.llm.arrays import (
    combine_chunks,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)
from eventsluice.llm.learned_partitions import Router, fit_router
from eventsluice.session import materialize

_MIN_PARTITION_ROWS = 16
# Limits the number of matrix elements a task processes at once.
_MAX_MATRIX_CELLS = 1 << 21


@dataclass(frozen=True)
class IndexOptions:
    """Options for building an index.

    :param sample_rows: maximum number of vectors, sampled by hash, collected to fit and evaluate the router.
    :param test_rows: number of sampled vectors held out to calibrate the probe count, at most a quarter of the sample.
    :param max_parts: upper bound on the partition count, which is the largest power of two the sample can support.
    :param k: degree of the neighbour graph, and the number of neighbours a search returns.
    :param recall: target recall on the held-out vectors.
    :param block_rows: approximate number of vectors, and of queries, per task. Does not affect the result.
    """

    sample_rows: int = 8192
    test_rows: int = 256
    max_parts: int = 64
    k: int = 10
    recall: float = 0.97
    block_rows: int = 20_000


@dataclass(frozen=True)
class Index:
    """A vector index: materialized ``rows`` (``vec_id``, ``embedding``, ``part``), their router and the probe count."""

    rows: DataFrame
    router: Router
    n_probes: int
    options: IndexOptions

    def search(self, queries: DataFrame, n_probes: int | None = None) -> DataFrame:
        """Return each query's nearest candidates as ``query_id``, ``rank``, ``vec_id`` and ``score`` (exact distance).

        ``queries`` must have ``vec_id`` and ``embedding``. Rows with the query's own id are excluded, and ties are
        broken by the smaller id. Invalid queries (see ``build_index``) return no rows. If queries share an id, only the
        smallest vector is searched. Probing all partitions gives an exact search.

        Neither side is broadcast. Each partition's vectors and queries are hashed into blocks, and a task compares one
        pair of blocks, so a skewed partition needs more tasks but no more memory.
        """
        unique_queries = (
            _filter_valid_vectors(queries)
            .groupBy("vec_id")
            .agg(F.min("embedding").alias("embedding"))
        )
        probes = materialize(
            _route_vectors(unique_queries, self.router, n_probes or self.n_probes),
            "visits",
        )
        probes = probes.select("vec_id", "embedding", F.explode("parts").alias("part"))
        grid = materialize(self._grid(probes), "grid")
        block_keys = "part", "row_block", "query_block"
        row_groups = _replicate_across_blocks(
            self.rows.join(grid, "part"), "row_block", "query_block"
        ).groupBy(*block_keys)
        query_groups = _replicate_across_blocks(
            probes.join(grid, "part"), "query_block", "row_block"
        ).groupBy(*block_keys)
        k = self.options.k
        candidates = query_groups.cogroup(row_groups).applyInArrow(
            lambda queries, rows: _find_nearest_neighbours(queries, rows, k),
            "query_id long, vec_id long, part int, score double",
        )
        return _select_top_k(candidates, k).select(
            "query_id", "rank", "vec_id", "score"
        )

    def extend(self, vectors: DataFrame) -> "Index":
        """Return a new index with ``vectors`` added under the rules of ``build_index``. Existing rows aren't rewritten.

        The router is not refitted and may suit the new vectors less well, so ``test_rows`` of them are searched by
        brute force and the probe count is raised if needed to meet the target recall.
        """
        new_rows = _materialize_index(_filter_valid_vectors(vectors), self.router)
        rows = self.rows.union(new_rows)
        test_vectors = _sample_vectors(
            new_rows.filter("part >= 0"), self.options.test_rows
        )
        required_probes = _probes_for_recall(
            rows, self.router, test_vectors, self.options
        )
        return replace(self, rows=rows, n_probes=max(self.n_probes, required_probes))

    def measure_recall(self, queries: DataFrame) -> float:
        """Return the recall for ``queries`` against an exact search, or 1 if they have no true neighbours."""
        retrieved = (
            self.search(queries)
            .select("query_id", "vec_id", F.lit(1).alias("found"))
            .distinct()
        )
        ground_truth = self.search(queries, self.router.n_parts).join(
            retrieved, ["query_id", "vec_id"], "left"
        )
        n_true, n_found = ground_truth.agg(F.count("*"), F.count("found")).first()
        return n_found / n_true if n_true else 1.0

    def write(self, path: str) -> None:
        """Write the index to a new folder so that it outlives the Spark application; see ``read_index``."""
        folder = Folder(self.rows.sparkSession, path)
        self.rows.write.parquet(folder.path("rows"))
        metadata = {
            "router": self.router,
            "n_probes": self.n_probes,
            "options": asdict(self.options),
        }
        folder.write_text("index.json", json.dumps(metadata, default=np.ndarray.tolist))

    def _grid(self, probes: DataFrame) -> DataFrame:
        """Compute the number of vector blocks and query blocks for each probed partition."""
        is_row = F.col("is_row")
        combined = self.rows.select("part", F.lit(True).alias("is_row")).union(
            probes.select("part", F.lit(False))
        )
        row_blocks, query_blocks = (
            F.ceil(F.count_if(side) / self.options.block_rows)
            for side in (is_row, ~is_row)
        )
        grid = combined.groupBy("part").agg(
            row_blocks.alias("row_blocks"), query_blocks.alias("query_blocks")
        )
        return grid.filter("row_blocks > 0 AND query_blocks > 0")


def build_index(vectors: DataFrame, options: IndexOptions = IndexOptions()) -> Index:
    """Build an index from a DataFrame with ``vec_id`` and ``embedding`` columns.

    Rows with a null id are skipped, as are vectors that are null, empty or all zero, or contain a null or non-finite
    value. Duplicate rows remain separate candidates. Vectors whose dimension differs from the most common one get one
    partition per dimension, which is searched exactly. Empty input gives an index that returns no results.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    sample = _sample_vectors(valid_vectors, options.sample_rows)
    n_test_rows = min(options.test_rows, sample.num_rows // 4)
    test_vectors = sample[:n_test_rows]
    train_vectors = _to_matrix(sample[n_test_rows:]["embedding"])
    max_partitions = max(
        min(options.max_parts, len(train_vectors) // _MIN_PARTITION_ROWS), 1
    )
    router = fit_router(train_vectors, 1 << max_partitions.bit_length() - 1, options.k)
    rows = _materialize_index(valid_vectors, router)
    n_probes = max(
        _probes_for_recall(rows, router, test_vectors, options),
        _probes_for_size(router, train_vectors, options.k),
    )
    return Index(rows, router, n_probes, options)


def read_index(spark: SparkSession, path: str) -> Index:
    folder = Folder(spark, path)
    metadata = json.loads(folder.read_text("index.json"))
    centre, scale, weights = metadata["router"]
    router = Router(np.array(centre), scale, np.array(weights, np.float32))
    rows = spark.read.parquet(literal_glob(folder.path("rows")))
    return Index(
        rows, router, metadata["n_probes"], IndexOptions(**metadata["options"])
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    # Spark sorts NaN above infinity, and array_contains returns null instead of false if the array contains a null.
    min_value = F.array_min("embedding")
    max_value = F.array_max("embedding")
    infinity = float("inf")
    is_finite = (
        (min_value > -infinity)
        & (max_value < infinity)
        & ~F.array_contains("embedding", infinity)
    )
    is_valid = F.isnotnull("vec_id") & is_finite & ((min_value < 0) | (max_value > 0))
    return vectors.select(F.col("vec_id").cast("long"), "embedding").filter(is_valid)


def _materialize_index(valid_vectors: DataFrame, router: Router) -> DataFrame:
    rows = _route_vectors(valid_vectors, router, 1).select(
        "vec_id", "embedding", F.col("parts")[0].alias("part")
    )
    return materialize(rows, "vector-index")


def _sample_vectors(valid_vectors: DataFrame, n_rows: int) -> pa.Table:
    """Sample up to ``n_rows`` distinct vectors of the most common dimension, ordered by id hash."""
    hash_fraction = F.shiftrightunsigned(F.xxhash64("vec_id"), 1) / 2.0**63
    # Prefilter so that each task doesn't contribute a full sample's worth of rows to the limit.
    candidates = valid_vectors.filter(
        hash_fraction * valid_vectors.count() < 1.1 * n_rows
    )
    sample = candidates.orderBy(hash_fraction, "embedding").limit(n_rows).toArrow()
    if not sample.num_rows:
        return sample
    dims = combine_chunks(sample["embedding"]).value_lengths().to_numpy()
    sample = sample.filter(dims == np.bincount(dims).argmax())
    return sample.filter(_count_prior_duplicates(_to_matrix(sample["embedding"])) == 0)


def _probes_for_recall(
    rows: DataFrame, router: Router, test_vectors: pa.Table, options: IndexOptions
) -> int:
    """Return the minimum probe count that meets the target recall on the test vectors."""
    if router.n_parts == 1 or not test_vectors.num_rows:
        return 1
    # Copy the rows, because serializing a slice would send the whole sample to every task.
    test_vectors, k = test_vectors.take(np.arange(test_vectors.num_rows)), options.k

    def search_brute_force(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_nearest_neighbours(
                test_vectors, pa.table(batch), k
            ).to_batches()

    candidates = rows.filter("part >= 0").mapInArrow(
        search_brute_force, "query_id long, vec_id long, part int, score double"
    )
    ground_truth = _select_top_k(candidates, k).select("query_id", "part").collect()
    probe_ranks = (
        np.argsort(router.parts_in_order(_to_matrix(test_vectors["embedding"])), axis=1)
        + 1
    )
    probe_ranks = dict(zip(test_vectors["vec_id"].to_pylist(), probe_ranks))
    return int(
        np.quantile(
            [probe_ranks[query_id][part] for query_id, part in ground_truth],
            options.recall,
            method="higher",
        )
    )


def _probes_for_size(router: Router, train_vectors: np.ndarray, k: int) -> int:
    """Return the minimum probe count that covers more than ``k`` vectors, whichever partitions are probed."""
    sizes = np.sort(
        np.bincount(
            router.scores(train_vectors).argmax(axis=1), minlength=router.n_parts
        )
    )
    return int(min(np.searchsorted(np.cumsum(sizes), k + 1) + 1, router.n_parts))


def _route_vectors(vectors: DataFrame, router: Router, n_probes: int) -> DataFrame:
    """Add ``parts``: each vector's most probable partitions, or its negated dimension if that isn't the router's."""
    n_probes = min(n_probes, router.n_parts)

    def route_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch["embedding"].value_lengths().to_numpy()
            dim_matches = dims == len(router.centre)
            probe_counts = np.where(dim_matches, n_probes, 1)
            partitions = np.repeat(-dims, probe_counts)
            if dim_matches.any():
                ranked_partitions = router.parts_in_order(
                    _to_matrix(batch["embedding"].filter(dim_matches))
                )
                partitions[np.repeat(dim_matches, probe_counts)] = ranked_partitions[
                    :, :n_probes
                ].ravel()
            yield batch.append_column(
                "parts", list_array(partitions, lengths_to_offsets(probe_counts))
            )

    vector_type = vectors.schema["embedding"].dataType.simpleString()
    return vectors.mapInArrow(
        route_batches, f"vec_id long, embedding {vector_type}, parts array<int>"
    )


def _replicate_across_blocks(
    rows: DataFrame, block_col: str, other_block_col: str
) -> DataFrame:
    """Hash each row into a block on its own side and replicate it for every block on the other side."""
    own_block = F.pmod(F.xxhash64("vec_id", "embedding"), F.col(f"{block_col}s")).alias(
        block_col
    )
    other_blocks = F.explode(
        F.sequence(F.lit(0), F.col(f"{other_block_col}s") - 1)
    ).alias(other_block_col)
    return rows.select("vec_id", "embedding", "part", own_block, other_blocks)


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return candidates.withColumn("rank", rank).filter(F.col("rank") <= k)


def _find_nearest_neighbours(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Return each query's ``k`` nearest rows, pruning with a matrix product before computing exact distances."""
    rows = rows.sort_by("vec_id")
    ids, vectors = rows["vec_id"].to_numpy(), _to_matrix(rows["embedding"])
    # Ties are broken by the smaller id, so only the first few duplicates of a vector can be in any query's top k.
    eligible_idx = np.flatnonzero(
        _count_prior_duplicates(vectors)
        < k + np.diff(run_starts(ids), append=len(ids)).max(initial=0)
    )
    ids, vectors = ids[eligible_idx], vectors[eligible_idx]
    query_ids = queries["vec_id"].to_numpy()
    query_vectors = _to_matrix(queries["embedding"])
    results = []
    for chunk in _chunk_indices(len(query_ids), len(ids)):
        query_idx, row_idx = _find_candidate_pairs(
            query_vectors[chunk], vectors, query_ids[chunk, None] == ids, k
        )
        query_idx = chunk[query_idx]
        pair_chunks = _chunk_indices(len(row_idx), vectors.shape[1])
        scores = np.concatenate(
            [
                _distances(query_vectors[query_idx[pairs]], vectors[row_idx[pairs]])
                for pairs in pair_chunks
            ]
        )
        order = np.lexsort((row_idx, scores, query_idx))
        top_k = order[_positions_in_runs(query_idx[order]) < k]
        hits = rows.select(["vec_id", "part"]).take(eligible_idx[row_idx[top_k]])
        results.append(
            hits.add_column(0, "query_id", [query_ids[query_idx[top_k]]]).append_column(
                "score", [scores[top_k]]
            )
        )
    return pa.concat_tables(results)


def _find_candidate_pairs(
    queries: np.ndarray, vectors: np.ndarray, is_self_match: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the (query, vector) index pairs that may be in the top ``k``, allowing for floating-point error."""
    if len(vectors) <= k:
        return np.nonzero(~is_self_match)
    tolerance = 8 * (vectors.shape[1] + 2) * np.finfo(float).eps
    sq_norms = (vectors * vectors).sum(axis=1)
    query_sq_norms = (queries * queries).sum(axis=1, keepdims=True)
    upper_bounds = sq_norms * (1 + tolerance) - 2 * (queries @ vectors.T)
    upper_bounds[is_self_match] = np.inf
    thresholds = (
        np.partition(upper_bounds, k - 1, axis=1)[:, k - 1 : k]
        + 2 * tolerance * query_sq_norms
    )
    return np.nonzero(
        ~(upper_bounds - 2 * tolerance * sq_norms > thresholds) & ~is_self_match
    )


def _distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise Euclidean distances, summing left to right to match a plain loop or SQL."""
    return np.sqrt(np.cumsum((left - right) ** 2, axis=1)[:, -1])


def _chunk_indices(n_rows: int, width: int) -> list[np.ndarray]:
    return np.array_split(np.arange(n_rows), n_rows * width // _MAX_MATRIX_CELLS + 1)


def _count_prior_duplicates(vectors: np.ndarray) -> np.ndarray:
    """For each row, count the identical rows that precede it."""
    rows = (
        np.ascontiguousarray(vectors)
        .view(f"V{vectors.shape[1] * vectors.itemsize}")
        .ravel()
    )
    order = np.argsort(rows, kind="stable")
    counts = np.zeros(len(rows), np.int64)
    counts[order] = _positions_in_runs(rows[order])
    return counts


def _positions_in_runs(values: np.ndarray) -> np.ndarray:
    return concat_ranges(0, np.diff(run_starts(values), append=len(values)))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors of equal dimension to a float64 matrix with one row per vector."""
    values = combine_chunks(vectors).flatten().to_numpy().astype(float)
    return values.reshape(len(vectors), -1) if len(vectors) else values.reshape(0, 1)

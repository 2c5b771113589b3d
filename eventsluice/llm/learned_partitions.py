"""Learn a vector space partitioning from a sample (Dong, Indyk, Razenshteyn and Wagner, 2020).

The sample's k-nearest-neighbour (k-NN) graph is split into balanced partitions with as few cut edges as possible. A
softmax classifier is then trained to predict which partitions contain a vector's neighbours, which extends the
partitioning to the whole space and ranks the partitions to probe for a query.
"""

from typing import NamedTuple

import numpy as np

from eventsluice.llm.arrays import lengths_to_offsets

_GRAPH_BATCH_ROWS = 512
_SMOOTHING_STEPS, _SWAP_PASSES = 8, 12
_TRAINING_STEPS = 60
_LEARNING_RATE = 0.25
_MOMENTUM = 0.8
# In units of the typical deviation from the centre. Outliers are clipped so they cannot overflow or skew the fit.
_CLIP_LIMIT = 100.0


class Router(NamedTuple):
    """A linear classifier over vectors standardized with the training sample's centre and scale."""

    centre: np.ndarray
    scale: float
    weights: np.ndarray
    """One column per partition; the last row is the bias."""

    @property
    def n_parts(self) -> int:
        return self.weights.shape[1]

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        return (
            _standardize(vectors, self.centre, self.scale) @ self.weights[:-1]
            + self.weights[-1]
        )

    def parts_in_order(self, vectors: np.ndarray) -> np.ndarray:
        """Return all partition IDs for each vector, sorted by descending probability."""
        return np.argsort(-self.scores(vectors), axis=1, kind="stable")


def fit_router(sample: np.ndarray, n_parts: int, n_neighbours: int) -> Router:
    """Fit a router on the k-NN graph of a sample of distinct vectors. ``n_parts`` must be a power of two."""
    if n_parts == 1:
        return Router(
            np.zeros(sample.shape[1]),
            1.0,
            np.zeros((sample.shape[1] + 1, 1), np.float32),
        )
    centre = np.median(sample, axis=0)
    scale = float(np.median(np.abs(sample - centre).mean(axis=1)))
    points = _standardize(sample, centre, scale)
    graph = build_knn_graph(points, min(n_neighbours, len(points) - 1))
    part_ids = partition_graph(points, graph, n_parts)
    votes = _count_votes(
        np.arange(len(points))[:, None],
        np.column_stack([part_ids, part_ids[graph]]),
        n_parts,
    )
    return Router(
        centre,
        scale,
        _fit_softmax(points, (votes / (graph.shape[1] + 1)).astype(np.float32)),
    )


def build_knn_graph(points: np.ndarray, n_neighbours: int) -> np.ndarray:
    """Return the indices of each point's nearest neighbours, excluding the point itself."""
    half_sq_norms = (points * points).sum(axis=1) / 2
    neighbour_batches = []
    for start in range(0, len(points), _GRAPH_BATCH_ROWS):
        distances = half_sq_norms - points[start : start + _GRAPH_BATCH_ROWS] @ points.T
        np.fill_diagonal(distances[:, start:], np.inf)
        neighbour_batches.append(
            np.argpartition(distances, n_neighbours - 1, axis=1)[
                :, :n_neighbours
            ].copy()
        )
    return np.concatenate(neighbour_batches)


def partition_graph(points: np.ndarray, graph: np.ndarray, n_parts: int) -> np.ndarray:
    """Return each node's partition ID, using recursive spectral bisection followed by swap refinement.

    Partition sizes differ by at most one.
    """
    nodes = np.repeat(np.arange(len(graph)), graph.shape[1])
    src = np.concatenate([nodes, graph.ravel()])
    dst = np.concatenate([graph.ravel(), nodes])
    part_ids = np.zeros(len(graph), np.int64)
    for _ in range(n_parts.bit_length() - 1):
        is_internal = part_ids[src] == part_ids[dst]
        part_ids = 2 * part_ids + _bisect_partitions(
            points, part_ids, src[is_internal], dst[is_internal]
        )
    for _ in range(_SWAP_PASSES):
        refined_ids = _refine_by_swaps(
            part_ids, _count_votes(src, part_ids[dst], n_parts)
        )
        if np.count_nonzero(refined_ids[src] != refined_ids[dst]) >= np.count_nonzero(
            part_ids[src] != part_ids[dst]
        ):
            break
        part_ids = refined_ids
    return part_ids


def _bisect_partitions(
    points: np.ndarray, part_ids: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Split each partition at the median of an approximate Fiedler vector and return a mask of the upper halves.

    The vector is initialized by projecting onto the partition's principal axis. Averaging it over neighbours is a power
    iteration towards the graph's second eigenvector.
    """
    fiedler = np.zeros(len(part_ids))
    sizes = np.bincount(part_ids)
    for members in np.split(
        np.argsort(part_ids, kind="stable"), lengths_to_offsets(sizes)[1:-1]
    ):
        centred = points[members] - points[members].mean(axis=0)
        projection = centred @ centred[0]
        for _ in range(_SMOOTHING_STEPS):
            projection = centred @ (
                projection / (np.abs(projection).max() or 1) @ centred
            )
        fiedler[members] = projection
    degrees = np.bincount(src, minlength=len(part_ids)) + 1
    for _ in range(_SMOOTHING_STEPS):
        fiedler = (fiedler + np.bincount(src, fiedler[dst], len(part_ids))) / degrees
    order = np.lexsort((fiedler, part_ids))
    is_upper = np.zeros(len(part_ids), bool)
    is_upper[order] = (
        np.arange(len(part_ids))
        >= (lengths_to_offsets(sizes)[:-1] + sizes // 2)[part_ids[order]]
    )
    return is_upper


def _refine_by_swaps(part_ids: np.ndarray, votes: np.ndarray) -> np.ndarray:
    """Pair nodes whose best move is to each other's partition, highest gain first, and swap pairs with a net gain."""
    nodes = np.arange(len(part_ids))
    n_parts = votes.shape[1]
    gains = votes - votes[nodes, part_ids, None]
    gains[nodes, part_ids] = gains.min() - 1
    target_ids = gains.argmax(axis=1)
    gains = gains.max(axis=1)
    move_keys = part_ids * n_parts + target_ids
    order = np.lexsort((-gains, move_keys))
    move_keys = move_keys[order]
    reverse_keys = (target_ids * n_parts + part_ids)[order]
    partner_indices = (
        np.searchsorted(move_keys, reverse_keys)
        + nodes
        - np.searchsorted(move_keys, move_keys)
    )
    is_paired = partner_indices < np.searchsorted(move_keys, reverse_keys, side="right")
    candidates = order[is_paired]
    partners = order[partner_indices[is_paired]]
    return np.where(
        np.isin(nodes, candidates[gains[candidates] + gains[partners] > 0]),
        target_ids,
        part_ids,
    )


def _count_votes(nodes: np.ndarray, part_ids: np.ndarray, n_parts: int) -> np.ndarray:
    """Count the occurrences of each (node, partition) pair, as a matrix with one row per node."""
    return np.bincount(
        (nodes * n_parts + part_ids).ravel(), minlength=(nodes.max() + 1) * n_parts
    ).reshape(-1, n_parts)


def _fit_softmax(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Minimise cross-entropy by gradient descent with momentum, using input whitening to speed up convergence."""
    inputs = np.column_stack([points, np.ones(len(points), np.float32)])
    moments = inputs.T.astype(float) @ inputs / len(inputs)
    whitening = np.linalg.inv(
        moments + np.eye(len(moments)) * moments.trace() / len(moments) / 10
    ).astype(np.float32)
    weights = velocity = np.zeros((inputs.shape[1], targets.shape[1]), np.float32)
    for _ in range(_TRAINING_STEPS):
        logits = inputs @ weights
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        errors = exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets
        velocity = _MOMENTUM * velocity + whitening @ (inputs.T @ errors) / len(inputs)
        weights = weights - _LEARNING_RATE * targets.shape[1] ** 0.5 * velocity
    return weights


def _standardize(vectors: np.ndarray, centre: np.ndarray, scale: float) -> np.ndarray:
    return np.clip((vectors - centre) / scale, -_CLIP_LIMIT, _CLIP_LIMIT).astype(
        np.float32
    )

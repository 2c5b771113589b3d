"""Select the k-th smallest row without a sort or shuffle, using the weighted median of medians.

Each partition reports the median and count of its remaining keys. The pivot is the median of those medians, weighted by
count. It has at least a quarter of the remaining keys on either side, so every iteration discards that many regardless
of the key distribution. Each iteration runs a single job that both counts the keys on each side of the pivot and
computes each side's medians for the next iteration. Rows can be weighted to span any number of ranks, so the same
algorithm finds where a cumulative sum reaches a budget.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventsluice.session import CheckpointFunction

Key = tuple[int, ...]

# Partitions with more keys than this report multiple medians, to bound task memory.
_KEYS_PER_MEDIAN = 1 << 20
# Checkpoint the remaining keys once they have shrunk by this factor relative to the last saved table.
_SAVE_SHRINK_FACTOR = 8
_BELOW, _EQUAL, _ABOVE = -1, 0, 1


class _PivotSide(NamedTuple):
    """Statistics for one side of a pivot: per-partition medians and key counts, and the total number of ranks."""

    medians: list[tuple[Key, int]]
    n_ranks: int


def select_key_by_rank(
    keys: DataFrame, rank: int, save: CheckpointFunction, weight_col: str | None = None
) -> Key:
    """Return the ``rank``-th smallest row (1-based) of a saved table of non-null long columns. Duplicates are allowed.

    ``weight_col`` names a non-key column with the number of ranks (0 or more) that each row spans.
    """
    *_, (key, _) = iter_pivots(keys, rank, save, weight_col)
    return key


def iter_pivots(
    keys: DataFrame, rank: int, save: CheckpointFunction, weight_col: str | None = None
) -> Iterator[tuple[Key, int]]:
    """Yield each iteration's pivot and number of candidate keys. The last pivot is the key at ``rank``."""
    key_cols = [F.col(name) for name in keys.columns if name != weight_col]
    weight = F.col(weight_col) if weight_col else F.lit(1)
    medians, n_ranks = _collect_side_stats(keys, F.lit(_EQUAL), weight, key_cols)[
        _EQUAL
    ]
    n_saved = _size(medians)
    if not 1 <= rank <= n_ranks:
        raise ValueError(f"There is no rank {rank} among {n_ranks}")
    while True:
        pivot = weighted_median(medians)
        yield pivot, _size(medians)
        side = compare_to_key(key_cols, pivot)
        side_stats = _collect_side_stats(keys, side, weight, key_cols)
        n_below = side_stats[_BELOW].n_ranks
        n_equal = side_stats[_EQUAL].n_ranks
        if n_below < rank <= n_below + n_equal:
            return
        target_side, rank = (
            (_BELOW, rank) if rank <= n_below else (_ABOVE, rank - n_below - n_equal)
        )
        keys, medians = (
            keys.filter(side == target_side),
            side_stats[target_side].medians,
        )
        if _size(medians) * _SAVE_SHRINK_FACTOR <= n_saved:
            keys, n_saved = save(
                keys.coalesce(-(-len(medians) // _SAVE_SHRINK_FACTOR)), "remaining"
            ), _size(medians)


def compare_to_key(columns: list[Column], key: Key) -> Column:
    """Compare the columns to ``key`` lexicographically, returning -1 if less, 0 if equal and 1 if greater."""

    def compare_column(acc: Column, pair: tuple[Column, int]) -> Column:
        column, value = pair
        return (
            F.when(column < value, _BELOW).when(column > value, _ABOVE).otherwise(acc)
        )

    return reduce(compare_column, reversed(list(zip(columns, key))), F.lit(_EQUAL))


def weighted_median(medians: list[tuple[Key, int]]) -> Key:
    """Return the smallest key whose cumulative weight is at least half of the total."""
    keys, weights = zip(*sorted(medians))
    total = sum(weights)
    return next(
        key
        for key, cumulative in zip(keys, accumulate(weights))
        if 2 * cumulative >= total
    )


def _size(medians: list[tuple[Key, int]]) -> int:
    return sum(size for _, size in medians)


def _collect_side_stats(
    keys: DataFrame, side: Column, weight: Column, key_cols: list[Column]
) -> dict[int, _PivotSide]:
    df = keys.select(side.cast("long"), weight.cast("long"), *key_cols)
    df = df.toDF(*map(str, range(len(df.columns))))
    summaries = {_BELOW: [], _EQUAL: [], _ABOVE: []}
    for summary in df.mapInArrow(
        _summarize_partition, "side long, median array<long>, size long, n_ranks long"
    ).collect():
        summaries[summary.side].append(summary)
    return {
        side: _PivotSide(
            [(tuple(row.median), row.size) for row in side_rows],
            sum(row.n_ranks for row in side_rows),
        )
        for side, side_rows in summaries.items()
    }


def _summarize_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in _iter_chunks(batches):
        for side in np.unique(rows[:, 0]).tolist():
            side_rows = rows[rows[:, 0] == side]
            summary = {
                "side": side,
                "median": _median(side_rows[:, 2:]),
                "size": len(side_rows),
                "n_ranks": int(side_rows[:, 1].sum()),
            }
            yield pa.RecordBatch.from_pylist([summary])


def _iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    buffer = []
    for batch in batches:
        buffer.append(np.column_stack([column.to_numpy() for column in batch.columns]))
        if sum(map(len, buffer)) >= _KEYS_PER_MEDIAN:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)


def _median(keys: np.ndarray) -> list[int]:
    """Return the lower median row in linear time, narrowing column by column to the rows that tie with it."""
    position = (len(keys) - 1) // 2
    for column in range(keys.shape[1]):
        values = keys[:, column]
        value = np.partition(values, position)[position]
        keys = keys[values == value]
        position = position - np.count_nonzero(values < value)
    return keys[0].tolist()

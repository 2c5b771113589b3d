"""Pack documents into as few fixed-length sequences as possible, splitting only those that exceed the capacity.

Pieces are hash-partitioned into groups of bounded size. Each group is packed with best-fit decreasing and then refined
by local search. Underfull bins are repartitioned into new groups and refined again to consolidate free space across
groups, until a pass no longer reduces the bin count. The search uses only lengths: token ids stay in a bucketed table,
and the placements are joined back to them to avoid shuffling the ids.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventsluice.filesystem import literal_glob
from eventsluice.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    split_text_batches,
)
from eventsluice.llm.columns import (
    save_with_metrics,
    text_workspace,
    unique_column_name,
)
from eventsluice.llm.tokenizer import BroadcastTokenizer
from eventsluice.session import CheckpointFunction, materialize, new_scratch_path
from eventsluice.sinks.bucketed import read_bucketed, write_bucketed

_FRUITLESS_RESTARTS, _RESTART_BINS = 40, 25
# Placements for up to 2**_CHUNK_BITS consecutive pieces are shuffled as a single row.
_CHUNK_BITS = 16
_PLACEMENT_SCHEMA = "key long, length long, sequence_id long, offset long, fill long"


def tokenize_and_split(
    docs: DataFrame, tokenizer: BroadcastTokenizer, eos_id: int, capacity: int
) -> DataFrame:
    """Tokenize each document's ``text`` and split it into pieces of at most ``capacity`` tokens.

    Return ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian 32-bit integers as bytes) per piece.
    ``eos_id`` is appended to every document, so null or empty text yields one token. Rows with a duplicate or null
    ``doc_id`` are processed like any other.
    """

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            ids, offsets = tokenizer.encoder().encode(batch["text"], eos_id)
            n_pieces = -(-np.diff(offsets) // capacity)
            row_indices = np.repeat(np.arange(batch.num_rows), n_pieces)
            piece_indices = concat_ranges(0, n_pieces)
            piece_offsets = np.append(
                offsets[row_indices] + piece_indices * capacity, len(ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": np.diff(piece_offsets),
                    "ids": binary_array(ids, piece_offsets),
                }
            )

    text_df = docs.select(F.col("doc_id").cast("long"), "text")
    return text_df.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack(pieces: DataFrame, capacity: int, group_size: int = 20_000) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each row of ``pieces``, replacing any columns with those names.

    The pieces of a sequence are contiguous from offset 0, and their ``length`` values sum to at most ``capacity``.
    Every row is assigned, including duplicates, and empty input gives an empty result. A null or negative length counts
    as zero; a length above ``capacity`` raises ``ValueError``. Each task holds about ``group_size`` lengths. The
    packing is deterministic for the same input files.
    """
    key_col, chunk_col, placements_col = (
        unique_column_name(pieces, stem) for stem in ("key", "chunk", "places")
    )
    keyed_df = pieces.drop("sequence_id", "offset").withColumn(
        key_col, F.monotonically_increasing_id()
    )
    keyed_df = keyed_df.withColumn(chunk_col, _chunk_id(F.col(key_col)))
    length = F.greatest(F.col("length").cast("long"), F.lit(0))
    with text_workspace(pieces.sparkSession, "packing") as checkpoint:
        saved_df, metrics = save_with_metrics(
            keyed_df,
            _save_by_chunk,
            chunk_col,
            count=F.count("*"),
            longest=F.max("length"),
        )
        if metrics["longest"] > capacity:
            raise ValueError(
                f"A piece of length {metrics['longest']} doesn't fit into {capacity}"
            )
        lengths_df = saved_df.select(
            F.col(key_col).alias("key"), length.alias("length")
        )
        chunks = _search(
            lengths_df, metrics["count"], capacity, group_size, checkpoint
        ).groupBy(_chunk_id(F.col("key")))
        layout_df = chunks.agg(
            F.sort_array(F.collect_list(F.struct("key", "sequence_id", "offset")))
        )
        layout_df = materialize(layout_df.toDF(chunk_col, placements_col), "layout")
    placement = F.get(placements_col, (F.col(key_col) % (1 << _CHUNK_BITS)).cast("int"))
    joined_df = saved_df.join(layout_df.hint("shuffle_hash"), chunk_col)
    return joined_df.withColumns(
        {name: placement[name] for name in ("sequence_id", "offset")}
    ).drop(key_col, chunk_col, placements_col)


def _chunk_id(key: Column) -> Column:
    return F.shiftright(key, _CHUNK_BITS)


def _save_by_chunk(pieces: DataFrame, chunk: str) -> DataFrame:
    """Save and reload ``pieces`` bucketed by ``chunk``. Each task holds few chunks, so no repartition is needed."""
    spark = pieces.sparkSession
    path = new_scratch_path(pieces.sparkSession, "pieces")
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = min(
        n_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    write_bucketed(pieces, path, chunk, n_buckets)
    return read_bucketed(
        spark, literal_glob(path), pieces.schema.toNullable().toDDL(), chunk, n_buckets
    )


def _search(
    lengths_df: DataFrame,
    n_pieces: int,
    capacity: int,
    group_size: int,
    checkpoint: CheckpointFunction,
) -> DataFrame:
    """Return every piece's placement, iterating while the bin count drops and free space adds up to a whole bin."""
    pending_df = lengths_df.withColumn("sequence_id", F.col("key"))
    completed_dfs = []
    n_bins = n_pieces + 1
    is_underfull = F.col("fill") < capacity
    is_first_piece = F.col("key") == F.col("sequence_id")
    for iteration in count():
        group_id = F.pmod(
            F.xxhash64("sequence_id", F.lit(iteration)),
            F.lit(n_pieces // group_size + 1),
        )
        groups = pending_df.select(
            "key", "length", "sequence_id", group_id.alias("group")
        ).groupBy("group")
        placements_df, metrics = save_with_metrics(
            groups.applyInArrow(
                _make_group_packer(capacity, is_first=iteration == 0), _PLACEMENT_SCHEMA
            ),
            checkpoint,
            "places",
            bins=F.count_if(is_first_piece),
            loose_bins=F.count_if(is_first_piece & is_underfull),
            loose_pieces=F.count_if(is_underfull),
            room=F.sum(F.when(is_first_piece, capacity - F.col("fill"))),
        )
        if metrics["bins"] >= n_bins or metrics["room"] < capacity:
            return reduce(DataFrame.union, completed_dfs, placements_df)
        completed_dfs.append(placements_df.filter(~is_underfull))
        pending_df = placements_df.filter(is_underfull)
        n_pieces = metrics["loose_pieces"]
        n_bins = metrics["loose_bins"]


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``length``, ``ids``, and the ``doc_ids`` and ``offsets`` of its pieces."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), pieces.alias("pieces")
    )
    return sequences_df.select(
        "sequence_id",
        "length",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin id, placing items longest first in the bin where they leave the least free space."""
    order = np.argsort(-lengths, kind="stable")
    bins = np.zeros(len(lengths), np.int64)
    bins[order] = _best_fit(lengths[order], capacity)
    return bins


def _best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    bins = np.zeros(len(lengths), np.int64)
    free_spaces = []
    bins_by_free_space = {}
    n_bins = 0
    for item, length in enumerate(lengths.tolist()):
        index = bisect_left(free_spaces, length)
        if index == len(free_spaces):
            free_space = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        else:
            free_space = free_spaces[index]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[index], bins_by_free_space[free_space]
        bins[item] = bin_id
        if free_space - length not in bins_by_free_space:
            insort(free_spaces, free_space - length)
        bins_by_free_space.setdefault(free_space - length, []).append(bin_id)
    return bins


def refine_packing(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Refine bin assignments with a local search that increases the sum of squared bin fills.

    This objective concentrates free space in a few bins, which eventually empties them. If the search reaches a local
    optimum above the lower bound on the bin count, the emptiest bins and a random sample of bins are repacked in random
    order and searched again. The result is accepted if it improves the objective without adding bins. The search stops
    after ``_FRUITLESS_RESTARTS`` consecutive restarts fail to reduce the bin count.
    """
    bins = _hill_climb(lengths, bins, capacity)
    rng = np.random.default_rng(0)
    lower_bound = max(
        -(-lengths.sum() // capacity), np.count_nonzero(2 * lengths > capacity)
    )
    failed_restarts = 0
    while failed_restarts < _FRUITLESS_RESTARTS:
        fills = np.bincount(bins, lengths)
        used_bins = np.flatnonzero(fills)
        failed_restarts = failed_restarts + 1
        if len(used_bins) <= lower_bound:
            break
        emptiest = used_bins[
            np.argsort(fills[used_bins], kind="stable")[:_RESTART_BINS]
        ]
        selected = np.union1d(emptiest, rng.choice(used_bins, _RESTART_BINS))
        items = rng.permutation(np.flatnonzero(np.isin(bins, selected)))
        trial = _hill_climb(
            lengths[items], _best_fit(lengths[items], capacity), capacity
        )
        bin_ids, trial = np.unique(trial, return_inverse=True)
        if (
            len(bin_ids) <= len(selected)
            and (np.bincount(trial, lengths[items]) ** 2).sum()
            > (fills[selected] ** 2).sum()
        ):
            bins[items] = selected[trial]
            failed_restarts = 0 if len(bin_ids) < len(selected) else failed_restarts
    return bins


def _hill_climb(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Apply moves and 1-for-1 or 2-for-1 swaps until none improves the objective. Full bins are excluded."""
    bins = bins.copy()
    fills = np.bincount(bins, lengths).astype(np.int64)
    improved = True
    while improved:
        items = np.flatnonzero(fills[bins] < capacity)
        items = items[np.argsort(lengths[items], kind="stable")]
        search = _LocalSearchPass(lengths[items], bins[items], fills, capacity)
        improved = search.run()
        bins[items] = search.bins
    return bins


class _LocalSearchPass:
    """One pass over the underfull bins, fullest first. Items are sorted by length, so swap candidates form a slice."""

    def __init__(
        self, lengths: np.ndarray, bins: np.ndarray, fills: np.ndarray, capacity: int
    ):
        self.lengths = lengths
        self.bins = bins
        self.fills = fills
        self.capacity = capacity
        self._length_of = lengths.tolist()
        self._first_of_length = np.searchsorted(
            lengths, np.arange(capacity + 2)
        ).tolist()
        self._contents: dict[int, list[int]] = {}
        for item, bin_id in enumerate(bins.tolist()):
            self._contents.setdefault(bin_id, []).append(item)

    def run(self) -> bool:
        improved = False
        for bin_id in sorted(
            self._contents, key=lambda bin_id: (-self.fills[bin_id], bin_id)
        ):
            while 0 < self.fills[bin_id] < self.capacity and self._exchange(bin_id):
                improved = True
        return improved

    def _exchange(self, bin_id: int) -> bool:
        """Apply the best improving swap of up to two items for one from another bin. Return whether one was found."""
        fill = int(self.fills[bin_id])
        best_gain = 0
        best_swap = None
        for outgoing_length, outgoing in self._offers(bin_id).items():
            # Only a pair may be swapped for a shorter item; the other cases are evaluated from the other bin.
            min_length = 0 if len(outgoing) == 2 else outgoing_length + 1
            low = self._first_of_length[min_length]
            high = self._first_of_length[outgoing_length + self.capacity - fill + 1]
            if low == high:
                continue
            deltas = self.lengths[low:high] - outgoing_length
            other_bins = self.bins[low:high]
            other_fills = self.fills[other_bins] - deltas
            gains = (
                deltas
                * (fill - other_fills)
                * ((other_fills <= self.capacity) & (other_bins != bin_id))
            )
            best_index = int(gains.argmax())
            if gains[best_index] > best_gain:
                best_gain = gains[best_index]
                best_swap = (outgoing, low + best_index)
        if best_swap:
            outgoing, incoming = best_swap
            other_bin = int(self.bins[incoming])
            for item, source, target in [
                (incoming, other_bin, bin_id),
                *((item, bin_id, other_bin) for item in outgoing),
            ]:
                self._contents[source].remove(item)
                self._contents[target].append(item)
                self.bins[item] = target
                self.fills[source] -= self._length_of[item]
                self.fills[target] += self._length_of[item]
        return best_swap is not None

    def _offers(self, bin_id: int) -> dict[int, tuple[int, ...]]:
        """Map each possible total length of up to two of a bin's items to one subset with that total."""
        items_by_length: dict[int, list[int]] = {}
        for item in self._contents[bin_id]:
            items_by_length.setdefault(self._length_of[item], []).append(item)
        items = [item for group in items_by_length.values() for item in group[:2]]
        subsets = [(), *combinations(items, 1), *combinations(items, 2)]
        return {
            sum(self._length_of[item] for item in subset): subset for subset in subsets
        }


def _make_group_packer(capacity: int, is_first: bool):
    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("key")
        keys = group["key"].to_numpy()
        lengths = group["length"].to_numpy()
        if is_first:
            # Duplicate documents are adjacent in the input; randomize the order so they aren't packed side by side.
            permutation = np.random.default_rng(0).permutation(len(keys))
            keys = keys[permutation]
            lengths = lengths[permutation]
            bins = best_fit_decreasing(lengths, capacity)
        else:
            bins = np.unique(group["sequence_id"].to_numpy(), return_inverse=True)[1]
        bins = refine_packing(lengths, bins, capacity)
        order = np.lexsort((keys, -lengths, bins))
        keys, lengths = keys[order], lengths[order]
        bin_starts = run_starts(bins[order])
        global_offsets = lengths_to_offsets(lengths)
        piece_counts = np.diff(bin_starts, append=len(keys))
        first_indices = np.repeat(bin_starts, piece_counts)
        # Use the first piece's key as the sequence id, since it is unique across sequences.
        sequence_ids = keys[first_indices]
        offsets = global_offsets[:-1] - global_offsets[first_indices]
        fills = np.repeat(
            global_offsets[bin_starts + piece_counts] - global_offsets[bin_starts],
            piece_counts,
        )
        return pa.table(
            {
                "key": keys,
                "length": lengths,
                "sequence_id": sequence_ids,
                "offset": offsets,
                "fill": fills,
            }
        )

    return pack_group

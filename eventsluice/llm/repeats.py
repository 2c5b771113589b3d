"""Exact detection of windows that occur earlier in a corpus, using one index per bounded-size shard.

A *window* is a fixed number of consecutive units (bytes or words) in one text. Its *anchor* is its minimizer, the
smallest hash among its shorter n-grams, so identical windows have the same anchor. Consecutive windows usually share an
anchor; the text covered by such a *run* of windows is a *segment*.

1. Separate exact duplicates of earlier documents by SHA-256 digest, since all of their windows are repeats.
2. Count anchors to find those shared by multiple runs. Only four bytes per anchor are shuffled, once per block of
   documents. Windows with any other anchor are unique, which eliminates most of the text.
3. Extract the segments of shared anchors and partition them by anchor, so identical windows are co-located. Segments
   are deduplicated within each block before the shuffle.
4. Each task groups its segments into shards, and the caller's index finds the first occurrence of each window.

Anchors are only used for partitioning. The index compares the actual text, so hash collisions cost time but never
change the result. To handle skew, the runs of a hot (``crowded``) anchor are split into single windows and partitioned
by content hash, so even a passage that appears in every document is spread across all tasks. If such a window occurs
many times in one text, only the first occurrence (the ``leader``) is shuffled, and its followers reuse its result.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventsluice.llm.arrays import (
    binary_array,
    combine_chunks,
    hash_ngrams,
    hash_strings,
    isin_sorted,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    mix64,
)
from eventsluice.llm.columns import (
    let,
    join_lookup,
    save_with_metrics,
    with_shuffle_hint,
    text_key,
    text_or_empty,
    deduplicate_docs,
)
from eventsluice.session import materialize, workspace

_MAX_DOC_ID = 2**63 - 1
_CHUNK_UNITS, _STEP_ROWS = 1 << 16, 1000
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
_SPAN_SCHEMA = "doc_id long, text_key long, start int, stop int"
_SPAN_COLUMNS = ["doc_id", "text_key", "start", "stop"]
_SEGMENT_SCHEMA = f"{_SPAN_SCHEMA}, route long, segment binary, leader int"
_CENSUS = "bucket long, block long, entries binary"
_ANSWERS = "block long, shared binary, crowded binary"
_ENTRY_DTYPE = np.dtype([("key", "<u4"), ("count", "<u2")])


class TextUnits(NamedTuple):
    """The concatenated bytes or words of a batch of texts."""

    values: np.ndarray
    """One integer per unit. Identical units have the same value."""
    bounds: np.ndarray
    """The offset of each text's first unit."""
    cut: Callable[[np.ndarray, np.ndarray], pa.Array]
    """Takes start and stop offsets and returns the content of those ranges as a binary array."""


class Runs(NamedTuple):
    text: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray

    def take(self, indexer: np.ndarray) -> "Runs":
        return Runs(*(column[indexer] for column in self))


@dataclass(frozen=True)
class WindowOptions:
    """Options that define a window, what counts as an earlier occurrence, and the index used to find one."""

    width: int
    gram: int
    read: Callable[[pa.Array], TextUnits]
    first_equal: Callable[[pa.Array, int], np.ndarray]
    """Takes segments and the width and returns the index, across all segments, of each window's first occurrence."""
    within_text: bool
    """Whether an earlier offset in the same text counts as an earlier occurrence, or only a smaller ``doc_id``."""
    bytes_per_unit: int = 1
    known_repeats: Callable[[TextUnits, Runs, np.ndarray], np.ndarray] | None = None
    """Takes a block's units, runs and ids and flags the runs known to be fully repeated, which skip the shard search."""


@dataclass(frozen=True)
class PartitionSizes:
    """Partition sizing options, none of which affect the result. With the defaults, a task needs about 100 MB."""

    block_bytes: int = 3 << 20
    census_anchors: int = 500_000
    shard_bytes: int = 1 << 19
    crowded_runs: int = 4096


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text_key`` and ``text``, replacing null ids with the largest possible id."""
    return docs.select(
        *(column.alias(name) for name, column in _join_keys().items()),
        text_or_empty().alias("text"),
    )


def with_repeated_spans(
    docs: DataFrame, options: WindowOptions, sizes: PartitionSizes
) -> tuple[DataFrame, Column, Column, str]:
    """Join documents with their repeated spans.

    Return the joined DataFrame, array columns of span starts and stops, and the name of the temporary column to drop.
    The spans cover exactly the units in windows that occur earlier, and may overlap. Both arrays are null for documents
    with no repeats.
    """
    spark = docs.sparkSession
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    distinct_docs = deduplicate_docs(select_keyed_texts(docs), "text_key")
    with workspace(spark, "repeats") as save:
        digests = distinct_docs.select(
            "doc_id", "text_key", digest, F.octet_length("text").alias("size")
        )
        digests, metrics = save_with_metrics(
            digests, save, "digests", bytes=F.sum("size")
        )
        n_blocks = max(
            metrics["bytes"] // sizes.block_bytes + 1,
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        n_anchors = (
            2
            * metrics["bytes"]
            // options.bytes_per_unit
            // (options.width - options.gram + 2)
        )
        tasks = _TaskFunctions(
            options,
            sizes,
            max(n_anchors // sizes.census_anchors + 1, min(n_blocks, 64)),
        )
        block_id = F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(n_blocks)).alias(
            "block"
        )
        originals = digests.groupBy("digest").agg(
            F.min("doc_id").alias("first"), F.count("*").alias("count")
        )
        # Save before joining so Spark can split the skewed partition of a heavily duplicated text.
        duplicates = digests.join(
            save(originals.filter("count > 1"), "originals"), "digest"
        ).filter("doc_id > first")
        duplicates = save(duplicates.select(block_id, "doc_id", "text_key"), "copies")

        def apply_by_block(
            metadata: DataFrame,
            func: Callable[[pa.Table, pa.Table], pa.Table],
            schema: str,
        ) -> DataFrame:
            blocks = distinct_docs.select("*", block_id).groupBy("block")
            # Spark uses the parameter count to decide whether to pass the grouping key, so wrap methods in lambdas.
            return blocks.cogroup(metadata.groupBy("block")).applyInArrow(
                lambda left, right: func(left, right), schema
            )

        anchor_counts = apply_by_block(
            duplicates, tasks.count_anchors, _CENSUS
        ).groupBy("bucket")
        shared_anchors = save(
            anchor_counts.applyInArrow(
                lambda bucket: tasks.find_shared(bucket), _ANSWERS
            ),
            "anchors",
        )
        segments = apply_by_block(
            shared_anchors.unionByName(duplicates, allowMissingColumns=True),
            tasks.cut_segments,
            _SEGMENT_SCHEMA,
        )
        segments = save(segments, "segments")
        candidates = (
            segments.filter(F.isnotnull("segment"))
            .drop("leader")
            .repartition("route")
            .sortWithinPartitions("route")
        )
        local_spans = segments.filter(F.isnull("segment")).drop("route", "segment")
        spans = candidates.mapInArrow(tasks.search_shards, _SPAN_SCHEMA).unionByName(
            local_spans, allowMissingColumns=True
        )
        spans = materialize(_group_spans_by_text(spans, options.width), "spans")
    joined, spans_col = join_lookup(
        docs, with_shuffle_hint(spans), _join_keys(), "left"
    )
    return joined, F.col(spans_col)["starts"], F.col(spans_col)["stops"], spans_col


def span_positions(bounds: np.ndarray, spans: pa.Array) -> np.ndarray:
    """Flatten per-text lists of positions into offsets in the concatenated units."""
    return (
        np.repeat(bounds[:-1], spans.value_lengths().fill_null(0).to_numpy())
        + spans.flatten().to_numpy()
    )


def find_minimizer_runs(units: TextUnits, width: int, ngram_size: int) -> Runs:
    """Group all windows into runs that share a minimizer, the leftmost n-gram with the smallest hash."""
    parts = [(np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)]
    for offset in range(0, len(units.values) - width + 1, _CHUNK_UNITS):
        hashes = hash_ngrams(
            units.values[offset : offset + _CHUNK_UNITS + width - 1], ngram_size
        )
        minimizers = _sliding_minimum(
            hashes & ~_LOW_32_BITS_MASK | np.arange(len(hashes), dtype=np.uint64),
            width - ngram_size + 1,
        )
        starts = run_starts(minimizers)
        anchor_pos = (minimizers[starts] & _LOW_32_BITS_MASK).astype(np.int64)
        parts.append(
            (
                offset + starts,
                offset + np.append(starts[1:], len(minimizers)),
                offset + anchor_pos,
                hashes[anchor_pos],
            )
        )
    start, stop, anchor_pos, anchor = map(np.concatenate, zip(*parts))
    text_idx = np.searchsorted(units.bounds, anchor_pos, side="right") - 1
    start = np.maximum(start, units.bounds[text_idx])
    stop = np.minimum(stop, units.bounds[text_idx + 1] - width + 1)
    return Runs(text_idx, start, stop - start, mix64(anchor)).take(stop > start)


def _group_spans_by_text(spans: DataFrame, width: int) -> DataFrame:
    """Collect ``starts`` and ``stops`` per text. A follower window is included only if a span starts at its leader."""
    is_resolved = F.isnull("leader")
    grouped = spans.groupBy("doc_id", "text_key").agg(
        F.collect_list(F.when(is_resolved, F.col("start"))).alias("starts"),
        F.collect_list(F.when(is_resolved, F.col("stop"))).alias("stops"),
        F.collect_list(F.when(~is_resolved, F.struct("start", "leader"))).alias(
            "followers"
        ),
    )

    def get_follower_starts(mask: Column) -> Column:
        return F.filter(
            "followers",
            lambda x: F.substr(mask, x["leader"] + 1, F.lit(1)) == F.lit(b"x"),
        )["start"]

    repeated_leaders = F.sort_array(F.array_intersect("followers.leader", "starts"))
    grouped = grouped.withColumn(
        "more", let(let(repeated_leaders, _position_mask), get_follower_starts)
    )
    stops = F.concat("stops", F.transform("more", lambda start: start + width))
    return grouped.select(
        "doc_id",
        "text_key",
        F.concat("starts", "more").alias("starts"),
        stops.alias("stops"),
    )


def _position_mask(positions: Column) -> Column:
    """Build a byte mask with ``x`` at the given ascending positions, for O(1) lookups instead of array scans."""

    def pad_to_position(position: Column, index: Column) -> Column:
        return F.lpad(
            F.lit("x"),
            position - F.coalesce(F.get(positions, index - 1), F.lit(-1)),
            F.lit(" "),
        )

    return F.array_join(F.transform(positions, pad_to_position), "").cast("binary")


@dataclass(frozen=True)
class _TaskFunctions:
    """Arrow functions that run on the executors."""

    windows: WindowOptions
    sizes: PartitionSizes
    n_buckets: int

    def count_anchors(self, block: pa.Table, duplicates: pa.Table) -> pa.Table:
        block_id = block["block"][0].as_py()
        _, _, keys = self._read(_split_duplicates(block, duplicates)[0])
        keys, counts = np.unique(keys, return_counts=True)
        entries = np.empty(len(keys), _ENTRY_DTYPE)
        entries["key"], entries["count"] = keys & 0xFFFFFFFF, np.minimum(counts, 0xFFFF)
        bucket_starts = run_starts(keys >> 32)
        block_ids = np.full(len(bucket_starts), block_id)
        packed_entries = binary_array(
            entries.view(np.uint8),
            np.append(bucket_starts, len(keys)) * _ENTRY_DTYPE.itemsize,
        )
        return pa.table(
            {
                "bucket": keys[bucket_starts] >> 32,
                "block": block_ids,
                "entries": packed_entries,
            }
        )

    def find_shared(self, bucket: pa.Table) -> pa.Table:
        entries = _concat_buffers(bucket["entries"], _ENTRY_DTYPE)
        offsets = lengths_to_offsets(
            pc.binary_length(bucket["entries"]).to_numpy() // _ENTRY_DTYPE.itemsize
        )
        keys = entries["key"].astype(np.int64) | bucket["bucket"][0].as_py() << 32
        key_ids = pa.array(keys).dictionary_encode().indices.to_numpy()
        totals = np.bincount(key_ids, entries["count"])[key_ids]
        result = {"block": bucket["block"]}
        for name, mask in (
            ("shared", totals > 1),
            ("crowded", totals > min(self.sizes.crowded_runs, 0xFFFE)),
        ):
            result[name] = binary_array(keys[mask], lengths_to_offsets(mask)[offsets])
        result = pa.table(result)
        return result.filter(pc.greater(pc.binary_length(result["shared"]), 0))

    def cut_segments(self, block: pa.Table, metadata: pa.Table) -> pa.Table:
        """Return a block's candidate segments, plus its resolved and follower spans with a null ``segment``."""
        block, duplicates = _split_duplicates(
            block, metadata.filter(metadata["doc_id"].is_valid())
        )
        units, runs, keys = self._read(block)
        shared_keys, hot_keys = (
            np.sort(_concat_buffers(metadata[name].drop_null(), np.int64))
            for name in ("shared", "crowded")
        )
        is_shared = isin_sorted(keys, shared_keys)
        runs, keys = runs.take(is_shared), keys[is_shared]
        doc_ids = block["doc_id"].to_numpy()
        text_keys = block["text_key"].to_numpy()

        def build_segments(
            selected: Runs, partition_keys: np.ndarray | None = None
        ) -> pa.Table:
            stop = selected.start + selected.n_windows + self.windows.width - 1
            segments = units.cut(selected.start, stop)
            return pa.table(
                {
                    "doc_id": doc_ids[selected.text],
                    "text_key": text_keys[selected.text],
                    "start": (selected.start - units.bounds[selected.text]).astype(
                        np.int32
                    ),
                    "stop": (stop - units.bounds[selected.text]).astype(np.int32),
                    "route": (
                        hash_strings(segments).view(np.int64)
                        if partition_keys is None
                        else partition_keys
                    ),
                    "segment": segments,
                }
            )

        is_known_repeat = np.zeros(len(keys), bool)
        if self.windows.known_repeats:
            is_known_repeat = self.windows.known_repeats(units, runs, doc_ids)
        run_segments = build_segments(runs, keys)
        is_resolved = is_known_repeat | self._is_later_copy(run_segments)
        is_hot = isin_sorted(keys, hot_keys)
        hot_runs = runs.take(is_hot & ~is_resolved)
        run_idx = np.repeat(np.arange(len(hot_runs.start)), hot_runs.n_windows)
        hot_windows = build_segments(
            hot_runs.take(run_idx)._replace(
                start=concat_ranges(hot_runs.start, hot_runs.n_windows), n_windows=1
            )
        )
        is_duplicate_window = self._is_later_copy(hot_windows)
        resolved = _merge_spans(
            pa.concat_tables(
                [
                    run_segments.filter(is_resolved),
                    hot_windows.filter(is_duplicate_window),
                ]
            )
        )
        candidates = run_segments.filter(~is_hot & ~is_resolved)
        parts = (
            candidates,
            *_deduplicate_windows(hot_windows.filter(~is_duplicate_window)),
            resolved,
            self._whole_texts(duplicates),
        )
        return pa.concat_tables(parts, promote_options="default")

    def search_shards(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Search rows sorted by ``route`` shard by shard, flushing at a route boundary once a shard is large enough."""
        buffer: list[pa.RecordBatch] = []
        # Workers are reused, and memory that Arrow's pool retained from the previous stage is unavailable to NumPy.
        pa.default_memory_pool().release_unused()
        for chunk in (
            batch.slice(offset, _STEP_ROWS)
            for batch in batches
            for offset in range(0, len(batch), _STEP_ROWS)
        ):
            buffer.append(chunk)
            if sum(part["segment"].nbytes for part in buffer) < self.sizes.shard_bytes:
                continue
            rows = pa.Table.from_batches(buffer).combine_chunks()
            last_route_start = run_starts(rows["route"].to_numpy())[-1]
            yield from self._search(rows.slice(0, last_route_start)).to_batches()
            # The last route may be incomplete. If it is a window found in every block, buffer only its first occurrence.
            remainder = rows.slice(last_route_start)
            is_duplicate = (
                self._is_later_copy(remainder)
                if not last_route_start
                else np.zeros(len(remainder), bool)
            )
            yield from remainder.filter(is_duplicate).select(_SPAN_COLUMNS).to_batches()
            buffer = remainder.filter(~is_duplicate).to_batches()
        if buffer:
            yield from self._search(pa.Table.from_batches(buffer)).to_batches()

    def _whole_texts(self, duplicates: pa.Table) -> pa.Table:
        lengths = np.diff(
            self.windows.read(combine_chunks(duplicates["text"])).bounds
        ).astype(np.int32)
        spans = {
            "doc_id": duplicates["doc_id"],
            "text_key": duplicates["text_key"],
            "start": 0 * lengths,
            "stop": lengths,
        }
        return pa.table(spans).filter(pa.array(lengths >= self.windows.width))

    def _read(self, block: pa.Table) -> tuple[TextUnits, Runs, np.ndarray]:
        """Return a block's units, runs and run keys. Each key packs a bucket id and 32 bits of the run's anchor."""
        units = self.windows.read(combine_chunks(block["text"]))
        runs = find_minimizer_runs(units, self.windows.width, self.windows.gram)
        buckets = (runs.anchor >> np.uint64(32)) % np.uint64(self.n_buckets)
        return (
            units,
            runs,
            (buckets << np.uint64(32) | runs.anchor & _LOW_32_BITS_MASK).view(np.int64),
        )

    def _search(self, rows: pa.Table) -> pa.Table:
        """Return the spans of a shard's repeated windows. Each distinct segment is indexed once, in corpus order."""
        if not len(rows):
            return rows.select(_SPAN_COLUMNS)
        sort_keys = self._places(rows)
        order = np.argsort(sort_keys, kind="stable")
        rows = rows.take(order)
        sort_keys = sort_keys[order]
        encoded = combine_chunks(rows["segment"]).dictionary_encode()
        segment_ids = encoded.indices.to_numpy()
        start = rows["start"].to_numpy()
        stop = rows["stop"].to_numpy()
        n_windows = (stop - start - self.windows.width + 1).astype(np.int64)
        offsets = lengths_to_offsets(n_windows)
        window_idx = concat_ranges(0, n_windows)
        window_sort_keys = (
            np.repeat(sort_keys, n_windows) + window_idx * self.windows.within_text
        )
        indexed_rows = np.unique(segment_ids, return_index=True)[1]
        indexed_sort_keys = window_sort_keys[
            concat_ranges(offsets[indexed_rows], n_windows[indexed_rows])
        ]
        earliest = indexed_sort_keys[
            self.windows.first_equal(encoded.dictionary, self.windows.width)
        ]
        is_repeat = (
            earliest[
                concat_ranges(
                    lengths_to_offsets(n_windows[indexed_rows])[segment_ids], n_windows
                )
            ]
            < window_sort_keys
        )
        # All windows in a run overlap, so its repeats form a single span.
        first = np.minimum.reduceat(
            np.where(is_repeat, window_idx, self.windows.width), offsets[:-1]
        )
        last = np.maximum.reduceat(np.where(is_repeat, window_idx, -1), offsets[:-1])
        span_bounds = (start + first).astype(np.int32), (
            start + last + self.windows.width
        ).astype(np.int32)
        return pa.table(
            [rows["doc_id"], rows["text_key"], *span_bounds], _SPAN_COLUMNS
        ).filter(last >= 0)

    def _places(self, rows: pa.Table) -> np.ndarray:
        """Return corpus-order sort keys. With ``within_text``, consecutive starts in a text get consecutive keys."""
        doc_ranks = np.unique(rows["doc_id"].to_numpy(), return_inverse=True)[1]
        if not self.windows.within_text:
            return doc_ranks
        key_ranks = np.unique(rows["text_key"].to_numpy(), return_inverse=True)[1]
        return (
            np.unique(doc_ranks << 32 | key_ranks, return_inverse=True)[1] << 32
            | rows["start"].to_numpy()
        )

    def _is_later_copy(self, rows: pa.Table) -> np.ndarray:
        segment_ids = (
            combine_chunks(rows["segment"]).dictionary_encode().indices.to_numpy()
        )
        sort_keys = self._places(rows)
        earliest = np.full(len(rows), _MAX_DOC_ID)
        np.minimum.at(earliest, segment_ids, sort_keys)
        return sort_keys > earliest[segment_ids]


def _join_keys() -> dict[str, Column]:
    return {
        "doc_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID)),
        "text_key": text_key(),
    }


def _split_duplicates(
    block: pa.Table, duplicates: pa.Table
) -> tuple[pa.Table, pa.Table]:
    """Split a block into the rows not listed in ``duplicates`` and the rows that are."""
    duplicate_keys = set(
        zip(duplicates["doc_id"].to_pylist(), duplicates["text_key"].to_pylist())
    )
    keys = zip(block["doc_id"].to_pylist(), block["text_key"].to_pylist())
    is_duplicate = np.array([key in duplicate_keys for key in keys], bool)
    return block.filter(~is_duplicate), block.filter(is_duplicate)


def _deduplicate_windows(windows: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Return each window's first occurrence per text, and the spans of its duplicates with its start as ``leader``."""
    segment_ids = (
        combine_chunks(windows["segment"])
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )
    text_ids = np.unique(windows["text_key"].to_numpy(), return_inverse=True)[1]
    # Any remaining identical windows share a ``doc_id``, so ``text_key`` alone identifies the text.
    _, first_idx, group_ids = np.unique(
        segment_ids << 32 | text_ids, return_index=True, return_inverse=True
    )
    followers = windows.select(_SPAN_COLUMNS).append_column(
        "leader", windows["start"].take(first_idx[group_ids])
    )
    return windows.take(first_idx), followers.filter(
        first_idx[group_ids] != np.arange(len(windows))
    )


def _concat_buffers(column: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def _merge_spans(rows: pa.Table) -> pa.Table:
    """Merge overlapping or adjacent spans within each text."""
    rows = rows.select(_SPAN_COLUMNS)
    if not len(rows):
        return rows
    rows = rows.sort_by(
        [(name, "ascending") for name in ("doc_id", "text_key", "start")]
    )
    doc_id, key, start, stop = (column.to_numpy() for column in rows.columns)
    text_offset = (
        lengths_to_offsets((doc_id[1:] != doc_id[:-1]) | (key[1:] != key[:-1])) << 32
    )
    group_starts = np.flatnonzero(
        np.append(
            True,
            (text_offset + start)[1:] > np.maximum.accumulate(text_offset + stop)[:-1],
        )
    )
    return rows.take(group_starts).set_column(
        3, "stop", pa.array(np.maximum.reduceat(stop, group_starts))
    )


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values

"""Update token counts incrementally after edits, without re-encoding whole documents.

Each document has a segment tree. A leaf stores the code point and token counts of a run of pre-token pieces, and an
internal node stores the sums of its children. An edit locates the affected leaves by code point offset, re-encodes them
and updates their ancestors. The trees are ordinary columns, so they can be persisted and edited again later.
"""

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventsluice.llm.arrays import lengths_to_offsets, concat_ranges, split_text_batches
from eventsluice.llm.columns import with_shuffle_hint, text_or_empty
from eventsluice.llm.tokenizer import CachingEncoder, BroadcastTokenizer
from eventsluice.session import materialize, workspace

PIECES_PER_LEAF = 32

_TREES_SCHEMA = "doc_id long, text string, n_tokens long, char_tree array<int>, token_tree array<int>"
_EDITED_TREES_SCHEMA = (
    f"{_TREES_SCHEMA}, n_tokens_before long, n_edits long, n_chars_encoded long"
)


def build_trees(docs: DataFrame, tokenizer: BroadcastTokenizer) -> DataFrame:
    """Return each row's ``doc_id`` and ``text`` with its ``n_tokens``, ``char_tree`` and ``token_tree``.

    A null text becomes an empty string with zero tokens. Duplicate rows and null ids are processed like any other row.
    Empty input produces an empty result.
    """

    def build_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            trees = [
                SegmentTree.of(*leaves)
                for leaves in _compute_leaf_counts(tokenizer.encoder(), batch["text"])
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text": batch["text"],
                    **_build_tree_columns(trees),
                }
            )

    return docs.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    ).mapInArrow(build_partition, _TREES_SCHEMA)


def apply_edits(
    trees: DataFrame,
    edits: DataFrame,
    tokenizer: BroadcastTokenizer,
    edits_per_pass: int = 10_000,
) -> DataFrame:
    """Apply ``edits`` to ``trees`` and add ``n_tokens_before``, ``n_edits`` and ``n_chars_encoded``.

    An edit has ``doc_id``, ``step``, ``start``, ``n_deleted`` and ``inserted``. It replaces ``n_deleted`` code points
    at ``start``, a zero-based offset into the text produced by the earlier steps. Positions are clamped to the text,
    and nulls are treated as 0 or empty. Edits within a step are applied in ascending position order and are not
    deduplicated. An edit applies to every row with its id, and edits with a null or unmatched id are ignored. Trees
    without edits are unchanged.

    A task holds at most ``edits_per_pass`` edits per document at once. The few documents that exceed this limit are
    processed separately in multiple passes, each saved to the shared folder. The limit does not affect the result.
    """

    def edit_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            yield _edit_batch(batch, tokenizer.encoder())

    def run_pass(docs: DataFrame, scripts: DataFrame, pass_index: int) -> DataFrame:
        pass_scripts = scripts.filter(F.col("pass") == pass_index).drop("pass")
        return docs.join(with_shuffle_hint(pass_scripts), "doc_id", "left").mapInArrow(
            edit_partition, _EDITED_TREES_SCHEMA
        )

    edits = edits.filter(F.isnotnull("doc_id"))
    zero = F.lit(0).cast("long")
    docs = trees.select("doc_id", "text", "n_tokens", "char_tree", "token_tree")
    docs = docs.withColumns(
        {"n_tokens_before": F.col("n_tokens"), "n_edits": zero, "n_chars_encoded": zero}
    )
    scripts, hot_keys = _build_edit_scripts(edits, edits_per_pass), edits.groupBy(
        "doc_id"
    ).count().filter(F.col("count") > edits_per_pass)
    max_edit_count = hot_keys.agg(F.max("count")).first()[0]
    if not max_edit_count:
        return run_pass(docs, scripts, 0)
    scripts, hot_keys = materialize(scripts, "scripts"), materialize(
        hot_keys, "busy-documents"
    )
    pending = docs.join(hot_keys, "doc_id", "left_semi")
    last_pass = (max_edit_count - 1) // edits_per_pass
    with workspace(trees.sparkSession, "edits") as save:
        for pass_index in range(last_pass):
            pending = save(run_pass(pending, scripts, pass_index), "trees")
        finished = materialize(run_pass(pending, scripts, last_pass), "trees")
    return run_pass(docs.join(hot_keys, "doc_id", "left_anti"), scripts, 0).union(
        finished
    )


def _build_edit_scripts(edits: DataFrame, edits_per_pass: int) -> DataFrame:
    """Group edits into one ordered ``script`` per ``doc_id`` and ``pass``."""
    numeric_cols = [
        F.coalesce(F.col(name).cast("long"), F.lit(0)).alias(name)
        for name in ("step", "start", "n_deleted")
    ]
    edits = edits.select(
        "doc_id",
        F.struct(*numeric_cols, text_or_empty("inserted").alias("inserted")).alias(
            "edit"
        ),
    )
    edit_index = F.row_number().over(Window.partitionBy("doc_id").orderBy("edit")) - 1
    grouped = edits.withColumn("pass", F.floor(edit_index / edits_per_pass)).groupBy(
        "doc_id", "pass"
    )
    return grouped.agg(F.sort_array(F.collect_list("edit")).alias("script"))


class SegmentTree:
    """Code point and token count sums in heap order: the root is node 1, and the leaves fill the second half."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens

    @classmethod
    def of(cls, leaf_chars: list[int], leaf_tokens: list[int]) -> "SegmentTree":
        capacity = 1 << max(len(leaf_chars) - 1, 0).bit_length()
        tree = cls([0] * 2 * capacity, [0] * 2 * capacity)
        tree._set(capacity, 2 * capacity - 1, leaf_chars, leaf_tokens)
        return tree

    def leaf_at(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing a code point, or the nearest leaf if out of range."""
        position = min(position, self.chars[1] - 1)
        node = 1
        start = 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start

    def replace(
        self, first: int, last: int, leaf_chars: list[int], leaf_tokens: list[int]
    ) -> None:
        """Replace leaves ``first`` through ``last`` inclusive, rebuilding the tree if the new leaves don't fit."""
        if len(leaf_chars) <= last - first + 1:
            self._set(first, last, leaf_chars, leaf_tokens)
            return
        capacity = len(self.chars) // 2
        chars = self.chars[capacity:first] + leaf_chars + self.chars[last + 1 :]
        tokens = self.tokens[capacity:first] + leaf_tokens + self.tokens[last + 1 :]
        rebuilt = self.of(
            [size for size in chars if size],
            [n for n, size in zip(tokens, chars) if size],
        )
        self.chars, self.tokens = rebuilt.chars, rebuilt.tokens

    def _set(
        self, first: int, last: int, leaf_chars: list[int], leaf_tokens: list[int]
    ) -> None:
        padding = [0] * (last - first + 1 - len(leaf_chars))
        for sums, leaves in ((self.chars, leaf_chars), (self.tokens, leaf_tokens)):
            sums[first : last + 1] = leaves + padding
            low, high = first, last
            while low > 1:
                low, high = low // 2, high // 2
                for node in range(low, high + 1):
                    sums[node] = sums[2 * node] + sums[2 * node + 1]


def _compute_leaf_counts(
    encoder: CachingEncoder, texts: pa.Array, pieces_per_leaf: int = PIECES_PER_LEAF
) -> list[tuple[list[int], list[int]]]:
    """Return the per-leaf code point and token counts for each text."""
    pieces = encoder.pieces(texts)
    n_leaves = -(-np.diff(pieces.bounds) // pieces_per_leaf)
    leaf_starts = np.repeat(
        pieces.bounds[:-1], n_leaves
    ) + pieces_per_leaf * concat_ranges(0, n_leaves)
    leaf_bounds = np.append(leaf_starts, pieces.bounds[-1])
    continuation_bytes = np.flatnonzero(pieces.data & 0xC0 == 0x80)
    byte_bounds = pieces.byte_offsets[leaf_bounds]
    char_counts = np.diff(
        byte_bounds - np.searchsorted(continuation_bytes, byte_bounds)
    ).tolist()
    token_counts = np.diff(pieces.id_offsets[leaf_bounds]).tolist()
    offsets = lengths_to_offsets(n_leaves).tolist()
    return [
        (char_counts[start:stop], token_counts[start:stop])
        for start, stop in zip(offsets, offsets[1:])
    ]


def _edit_batch(batch: pa.RecordBatch, encoder: CachingEncoder) -> pa.RecordBatch:
    """Apply edit scripts in rounds of one edit per document, with a single encoder call per round."""
    texts = [
        text.decode(errors="replace")
        for text in batch["text"].cast(pa.binary()).to_pylist()
    ]
    trees = list(
        map(
            SegmentTree, batch["char_tree"].to_pylist(), batch["token_tree"].to_pylist()
        )
    )
    scripts = [script or [] for script in batch["script"].to_pylist()]
    n_chars_encoded, active_rows = batch["n_chars_encoded"].to_pylist(), range(
        len(texts)
    )
    for step in count():
        active_rows = [row for row in active_rows if step < len(scripts[row])]
        if not active_rows:
            break
        leaf_ranges, regions = [], []
        for row in active_rows:
            edit, text, tree = scripts[row][step], texts[row], trees[row]
            start = min(max(edit["start"], 0), len(text))
            stop = min(start + max(edit["n_deleted"], 0), len(text))
            # A piece boundary depends on both adjacent code points, so extend the range by one at each end.
            (first_leaf, first_start), (last_leaf, last_start) = tree.leaf_at(
                max(start - 1, 0)
            ), tree.leaf_at(stop)
            leaf_ranges.append((first_leaf, last_leaf))
            regions.append(
                text[first_start:start]
                + edit["inserted"]
                + text[stop : last_start + tree.chars[last_leaf]]
            )
            texts[row] = text[:start] + edit["inserted"] + text[stop:]
            n_chars_encoded[row] += len(regions[-1])
        # Allow edited leaves twice the usual number of pieces so that most edits avoid a tree rebuild.
        for row, leaf_range, leaves in zip(
            active_rows,
            leaf_ranges,
            _compute_leaf_counts(encoder, pa.array(regions), 2 * PIECES_PER_LEAF),
        ):
            trees[row].replace(*leaf_range, *leaves)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "text": pa.array(texts, pa.string()),
            **_build_tree_columns(trees),
            "n_tokens_before": batch["n_tokens_before"],
            "n_edits": batch["n_edits"].to_numpy() + list(map(len, scripts)),
            "n_chars_encoded": pa.array(n_chars_encoded, pa.int64()),
        }
    )


def _build_tree_columns(trees: list[SegmentTree]) -> dict[str, pa.Array]:
    return {
        "n_tokens": pa.array([tree.tokens[1] for tree in trees], pa.int64()),
        "char_tree": pa.array([tree.chars for tree in trees], pa.list_(pa.int32())),
        "token_tree": pa.array([tree.tokens for tree in trees], pa.list_(pa.int32())),
    }

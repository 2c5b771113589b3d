"""Cluster near-duplicate documents, directly or transitively, by the Jaccard similarity of their word shingles.

1. Compute a SuperMinHash signature for each document. Documents with identical shingle sets are linked immediately and
   reduced to one representative.
2. Documents that match on a signature band share an LSH bucket. Buckets with the same minimum document ID are merged
   into one *canopy*, so a group of near-duplicates is compared once rather than once per band.
3. A task verifies a canopy's candidate pairs on the full shingle sets and merges them with union-find. It emits one
   edge per document rather than every pair. A canopy too large for one task is split into *tiles*, and its lowest-ID
   and shortest documents are replicated to every tile.
4. Edges between the tiles of such canopies are found exactly by prefix filtering: similar sets share one of their
   rarest shingles. That shingle's position bounds the size of a match, so pages that share only a template produce no
   candidates. Documents already known to be connected are not paired again.
5. The edges are merged into connected components across the cluster.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventsluice.llm.arrays import (
    list_array,
    lengths_to_offsets,
    concat_ranges,
    split_text_batches,
)
from eventsluice.llm.columns import (
    join_lookup,
    save_with_metrics,
    with_shuffle_hint,
    text_key,
    text_workspace,
    deduplicate_docs,
)
from eventsluice.llm.superminhash import band_keys, shingle_sets, compute_signatures
from eventsluice.operators.graph import connected_components
from eventsluice.session import CheckpointFunction, materialize

_TEXT_KEY_COLUMNS = ["doc_id", "text_key"]
_MEMBER_COLUMNS = [*_TEXT_KEY_COLUMNS, "n_shingles"]
# Fixed cost added to each document's shingle count, which bounds the number of short documents in a tile.
_DOCUMENT_OVERHEAD = 500
# Shingles at or below this document frequency are treated as equally rare, which avoids joining their counts back.
_RARE_DOC_FREQUENCY = 8


@dataclass(frozen=True)
class SimilarityOptions:
    """Similarity threshold and LSH settings for matching documents.

    With 32 bands of 4 rows, the false negative rate for a pair at 75% similarity is about 5 in a million.
    """

    min_percent: int = 75
    shingle_words: int = 5
    bands: int = 32
    rows: int = 4
    tile_shingles: int = 250_000
    """Approximate number of shingles a task compares at once. Does not limit which matches are found."""

    def sketch(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            sets = shingle_sets(batch["text"], self.shingle_words)
            bucket_keys = band_keys(
                compute_signatures(sets, self.bands * self.rows), self.rows
            )
            sketches = {
                "n_shingles": pa.array(map(len, sets), pa.int64()),
                "digest": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
                "buckets": list_array(
                    bucket_keys.ravel(), np.arange(len(sets) + 1) * self.bands
                ),
            }
            yield pa.record_batch(
                {name: batch[name] for name in _TEXT_KEY_COLUMNS} | sketches
            )

    def count_shingles(self, block: pa.Table) -> pa.Table:
        """Return the document frequency of each shingle within a block of documents."""
        sets = shingle_sets(block["text"], self.shingle_words)
        shingles, doc_freqs = np.unique(np.concatenate(sets), return_counts=True)
        block_ids = np.full(len(shingles), block["block"][0].as_py())
        return pa.table(
            {
                "block": block_ids,
                "shingle": shingles.view(np.int64),
                "holders": doc_freqs,
            }
        )

    def prefixes(self, block: pa.Table, frequent_shingles: pa.Table) -> pa.Table:
        """Return one row for each shingle in a document's prefix (its rarest shingles).

        Prefix filtering finds all matches under any shingle ordering, as long as all documents use the same one.
        """
        order = np.argsort(
            shingles := frequent_shingles["shingle"].to_numpy().view(np.uint64)
        )
        # Append a zero-frequency sentinel for lookups that fall past the last shingle.
        shingles = np.append(shingles[order], np.uint64(0))
        doc_freqs = np.append(frequent_shingles["holders"].to_numpy()[order], 0)
        prefixes = []
        for doc_shingles in shingle_sets(block["text"], self.shingle_words):
            indices = np.searchsorted(shingles[:-1], doc_shingles)
            rarest_first = np.argsort(
                doc_freqs[indices] * (shingles[indices] == doc_shingles), kind="stable"
            )
            prefixes.append(
                doc_shingles[
                    rarest_first[
                        : _max_candidate_size(len(doc_shingles), self.min_percent)
                    ]
                ]
            )
        prefix_lengths = np.array(list(map(len, prefixes)))
        rows = block.select([*_MEMBER_COLUMNS, "label"]).take(
            np.repeat(np.arange(len(prefix_lengths)), prefix_lengths)
        )
        max_match_size = _reach(
            rows["n_shingles"].to_numpy(),
            concat_ranges(0, prefix_lengths),
            self.min_percent,
        )
        return rows.append_column(
            "bucket", [np.concatenate(prefixes).view(np.int64)]
        ).append_column("reach", [max_match_size])

    def confirm(self, tile: pa.Table) -> pa.Table:
        """Return edges linking each document to the minimum document ID in its component within the tile."""
        doc_ids = tile["doc_id"].to_numpy()
        roots = group_similar(
            shingle_sets(tile["text"], self.shingle_words), self.min_percent
        )
        min_ids = np.full(len(doc_ids), doc_ids.max())
        np.minimum.at(min_ids, roots, doc_ids)
        return pa.table({"a": min_ids[roots], "b": doc_ids}).filter(
            min_ids[roots] != doc_ids
        )


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityOptions = SimilarityOptions()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's minimum ID) and ``kept`` for each row.

    Shingles are compared by 64-bit hash; see ``shingle_sets`` for how short texts are handled. A text that is null or
    has no words never matches. Rows that share an ID form one node with the edges of all their texts. A row with a null
    ID never matches, has no component and is kept. Empty input yields an empty result.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), text_key().alias("text_key"), "text"
    )
    schema = "doc_id long, text_key long, n_shingles long, digest binary, buckets array<long>"
    with text_workspace(docs.sparkSession, "near-dedup") as checkpoint:
        sketches = checkpoint(texts.mapInArrow(similarity.sketch, schema), "sketches")
        valid_sketches = sketches.filter(
            F.isnotnull("doc_id") & (F.col("n_shingles") > 0)
        )
        representatives = valid_sketches.groupBy("digest").agg(
            F.min(F.struct(*_MEMBER_COLUMNS, "buckets")).alias("first")
        )
        representatives = checkpoint(
            representatives.select("digest", "first.*"), "sets"
        )
        exact_edges = valid_sketches.select("digest", F.col("doc_id").alias("b"))
        exact_edges = exact_edges.join(
            representatives.select("digest", F.col("doc_id").alias("a")), "digest"
        ).select("a", "b")
        similar_edges = _find_similar_pairs(
            representatives.select(
                *_MEMBER_COLUMNS, F.explode("buckets").alias("bucket")
            ),
            texts,
            similarity,
            checkpoint,
        )
        components = connected_components(
            exact_edges.union(similar_edges), checkpoint
        ).toDF("doc_id", "component_id")
        component_id = F.coalesce("component_id", "doc_id")
        result = sketches.join(components, "doc_id", "left").select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        )
        return materialize(result, "components")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityOptions = SimilarityOptions()
) -> DataFrame:
    """Keep the lowest-ID document in each component, with all its columns. Repeated rows are deduplicated."""
    duplicate_ids = with_shuffle_hint(
        find_near_duplicates(docs, similarity).filter(~F.col("kept")).select("doc_id")
    )
    return join_lookup(
        deduplicate_docs(docs, "text"),
        duplicate_ids,
        {"doc_id": F.col("doc_id")},
        "left_anti",
    )[0]


def group_similar(sets: list[np.ndarray], min_percent: int) -> np.ndarray:
    """Return each set's union-find root after merging all pairs that meet the Jaccard similarity threshold.

    Sets are processed in ascending size order. Each is compared only with earlier sets that pass the size filter, share
    one of its rarest elements and aren't already in its component. Candidate sets, posting lists and component members
    are stored as integer bitmasks with one bit per input set.
    """
    size_order = np.argsort([len(elements) for elements in sets], kind="stable")
    sets = [sets[index] for index in size_order]
    sizes = [len(elements) for elements in sets]
    _, element_ids, doc_freqs = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    ranks = np.empty(len(doc_freqs), np.int64)
    ranks[np.argsort(doc_freqs, kind="stable")] = np.arange(len(doc_freqs))
    ranked_sets = np.split(ranks[element_ids], lengths_to_offsets(sizes)[1:-1])
    n_singletons = np.count_nonzero(doc_freqs == 1)
    parents = list(range(len(sets)))
    component_masks = [1 << index for index in range(len(sets))]
    inverted_index = {}
    in_current_set = np.zeros(len(doc_freqs), bool)

    def find_root(index: int) -> int:
        while parents[index] != index:
            parents[index] = parents[parents[index]]
            index = parents[index]
        return index

    for index, (elements, size) in enumerate(zip(ranked_sets, sizes)):
        prefix = np.sort(elements)[: _max_candidate_size(size, min_percent)]
        candidates = 0
        current_bit = 1 << index
        n_prefix_singletons = int(np.searchsorted(prefix, n_singletons))
        for position, element in enumerate(
            prefix[n_prefix_singletons:].tolist(), n_prefix_singletons
        ):
            postings = inverted_index.get(element, 0)
            max_match_size = _reach(size, position, min_percent)
            if max_match_size >= size:
                inverted_index[element] = postings | current_bit
            else:
                postings &= (1 << bisect_right(sizes, max_match_size)) - 1
            candidates |= postings
        candidates &= -1 << bisect_left(sizes, size * min_percent / 100)
        in_current_set[elements] = True
        while candidates:
            candidate = candidates.bit_length() - 1
            candidates ^= 1 << candidate
            overlap = np.count_nonzero(in_current_set[ranked_sets[candidate]])
            if 100 * overlap >= min_percent * (size + sizes[candidate] - overlap):
                root = find_root(candidate)
                parents[root] = index
                component_masks[index] |= component_masks[root]
                candidates &= ~component_masks[index]
        in_current_set[elements] = False
    return size_order[[find_root(index) for index in np.argsort(size_order).tolist()]]


def _max_candidate_size(size: int, min_percent: int) -> int:
    """Return the prefix length: one more than the maximum number of elements a similar set can be missing.

    Any subset of this length must therefore contain a shared element.
    """
    return size * (100 - min_percent) // 100 + 1


def _reach(
    size: int | np.ndarray, position: int | np.ndarray, min_percent: int
) -> int | np.ndarray:
    """Return the maximum size of a set that can match one of ``size`` without its first ``position`` elements."""
    return (size - position) * (100 + min_percent) // min_percent - size


def _find_similar_pairs(
    doc_buckets: DataFrame,
    all_texts: DataFrame,
    similarity: SimilarityOptions,
    checkpoint: CheckpointFunction,
) -> DataFrame:
    buckets = doc_buckets.groupBy("bucket").agg(
        F.min("doc_id").alias("canopy"), F.count("*").alias("size")
    )
    members = _join_buckets(
        doc_buckets, buckets.filter("size > 1").drop("size"), checkpoint
    )
    members = checkpoint(
        members.select(*_MEMBER_COLUMNS, "canopy").distinct(), "canopies"
    )
    texts = checkpoint(
        all_texts.join(
            with_shuffle_hint(members), _TEXT_KEY_COLUMNS, "left_semi"
        ).dropDuplicates(_TEXT_KEY_COLUMNS),
        "candidates",
    )
    shortest_id = F.min(F.struct("n_shingles", *_TEXT_KEY_COLUMNS))["doc_id"].alias(
        "shortest"
    )
    tiling = members.groupBy("canopy").agg(
        _n_tiles(F.sum(_document_cost()), similarity).alias("n_tiles"), shortest_id
    )
    tiling, metrics = save_with_metrics(
        tiling, checkpoint, "tiling", most=F.max("n_tiles")
    )
    members = members.join(tiling, "canopy")
    n_tiles = F.col("n_tiles")
    is_replicated = F.col("doc_id").isin(F.col("canopy"), F.col("shortest"))
    tile_ids = F.when(is_replicated, F.sequence(F.lit(0), n_tiles - 1)).otherwise(
        F.array(_tile_id(n_tiles))
    )
    edges = checkpoint(
        _confirm(
            members.select(
                *_TEXT_KEY_COLUMNS, "canopy", F.explode(tile_ids).alias("cell")
            ),
            texts,
            similarity,
        ),
        "links",
    )
    if metrics["most"] <= 1:
        return edges
    labels = connected_components(edges, checkpoint).toDF("doc_id", "label")
    tiled_docs = (
        members.filter(n_tiles > 1)
        .join(labels, "doc_id", "left")
        .withColumn("label", F.coalesce("label", "doc_id"))
    )
    tiled_docs = checkpoint(tiled_docs, "tiled")
    unresolved_canopies = (
        tiled_docs.groupBy("canopy")
        .agg((F.min("label") != F.max("label")).alias("divided"))
        .filter("divided")
    )
    # Assign each document to one block, co-located with similar documents, so each block has few distinct shingles.
    block = F.xxhash64(F.max(F.struct(n_tiles, "canopy", _tile_id(n_tiles)))).alias(
        "block"
    )
    unresolved_docs = (
        tiled_docs.join(checkpoint(unresolved_canopies, "divided"), "canopy")
        .groupBy(*_MEMBER_COLUMNS, "label")
        .agg(block)
    )
    unresolved_docs = checkpoint(
        with_shuffle_hint(unresolved_docs).join(texts, _TEXT_KEY_COLUMNS), "crowd"
    )
    cells = _build_candidate_cells(
        _compute_prefixes(unresolved_docs, similarity, checkpoint),
        similarity,
        checkpoint,
    )
    return edges.union(
        checkpoint(
            _confirm(
                cells, unresolved_docs.select(*_TEXT_KEY_COLUMNS, "text"), similarity
            ),
            "links",
        )
    )


def _compute_prefixes(
    docs: DataFrame, similarity: SimilarityOptions, checkpoint: CheckpointFunction
) -> DataFrame:
    """Compute each document's prefix from the document frequencies of the shingles in ``docs``.

    Each block receives only the counts of its own frequent shingles, so nothing is broadcast.
    """
    blocks = docs.groupBy("block")
    block_counts = blocks.applyInArrow(
        lambda block: similarity.count_shingles(block),
        "block long, shingle long, holders long",
    )
    block_counts = checkpoint(block_counts, "shingles")
    frequent_shingles = (
        block_counts.groupBy("shingle")
        .agg(F.sum("holders").alias("holders"))
        .filter(F.col("holders") > _RARE_DOC_FREQUENCY)
    )
    frequent_by_block = (
        block_counts.drop("holders")
        .join(with_shuffle_hint(checkpoint(frequent_shingles, "common")), "shingle")
        .groupBy("block")
    )
    schema = "doc_id long, text_key long, n_shingles long, label long, bucket long, reach long"
    prefixes = blocks.cogroup(frequent_by_block).applyInArrow(
        lambda block, counts: similarity.prefixes(block, counts), schema
    )
    return checkpoint(prefixes, "prefixes")


def _build_candidate_cells(
    prefixes: DataFrame, similarity: SimilarityOptions, checkpoint: CheckpointFunction
) -> DataFrame:
    """Assign documents to cells (tile pairs) so every similar pair shares a cell unless it already shares a ``label``.

    In the bucket of a pair's rarest shared shingle, each document's size is at most the other's ``reach`` (maximum
    match size). The smaller one therefore satisfies ``reach >= n_shingles`` and is called a *lead* in that bucket. A
    document stays in a bucket only if it could match a lead with a different component label.
    """
    size = F.col("n_shingles")
    max_match_size = F.col("reach")
    label = F.col("label")
    is_lead = F.col("is_lead")
    prefixes = prefixes.withColumn("is_lead", max_match_size >= size)
    lead_bounds = (
        prefixes.filter(is_lead)
        .groupBy("bucket")
        .agg(F.min(size).alias("least"), F.max(max_match_size).alias("most"))
    )
    candidates = _join_buckets(prefixes, lead_bounds, checkpoint).filter(
        (max_match_size >= F.col("least")) & (size <= F.col("most"))
    )
    candidates = checkpoint(
        candidates.select(*_MEMBER_COLUMNS, "label", "is_lead", "bucket"), "fitting"
    )
    buckets = candidates.groupBy("bucket").agg(
        F.min("doc_id").alias("canopy"), F.min(label) != F.max(label)
    )
    buckets = (
        buckets.toDF("bucket", "canopy", "divided").filter("divided").drop("divided")
    )
    members = _join_buckets(candidates, buckets, checkpoint).groupBy(
        *_MEMBER_COLUMNS, "label", "canopy"
    )
    members = checkpoint(members.agg(F.max(is_lead).alias("is_lead")), "canopies")

    # No comparisons are needed among documents with the same label, or among non-leads. The most expensive such group
    # in a canopy ("idle") is assigned to the last tiles, which are paired only with the remaining ("busy") tiles.
    groups = members.select(
        "canopy",
        "n_shingles",
        F.explode(F.array(label, F.lit(None))).alias("idle"),
        "is_lead",
    )
    groups = groups.filter(F.isnotnull("idle") | ~is_lead).groupBy("canopy", "idle")
    groups = groups.agg(F.sum(_document_cost()).alias("weight"))
    weight = F.col("weight")
    tiling = groups.groupBy("canopy").agg(
        F.max(F.struct(weight, "idle"))["idle"].alias("idle"),
        _n_tiles(
            F.sum(F.when(F.isnotnull("idle"), weight)) - F.max(weight), similarity
        ).alias("n_busy"),
        _n_tiles(F.max(weight), similarity).alias("n_idle"),
    )
    n_busy = F.col("n_busy")
    n_idle = F.col("n_idle")
    tile = F.col("tile")
    is_idle = F.coalesce(label == F.col("idle"), ~is_lead)
    members = members.join(checkpoint(tiling, "tiling"), "canopy")
    members = members.withColumn(
        "tile", F.when(is_idle, n_busy + _tile_id(n_idle)).otherwise(_tile_id(n_busy))
    )
    paired_tiles = F.sequence(
        F.lit(0), F.when(is_idle, n_busy).otherwise(n_busy + n_idle) - 1
    )
    cells = F.transform(
        paired_tiles,
        lambda other: F.least(tile, other) * (n_busy + n_idle)
        + F.greatest(tile, other),
    )
    return members.select(*_TEXT_KEY_COLUMNS, "canopy", F.explode(cells).alias("cell"))


def _join_buckets(
    rows: DataFrame, buckets: DataFrame, checkpoint: CheckpointFunction
) -> DataFrame:
    """Join ``rows`` to ``buckets``, checkpointing ``buckets`` first so Spark can split a skewed bucket's rows."""
    return rows.join(with_shuffle_hint(checkpoint(buckets, "buckets")), "bucket")


def _confirm(
    cells: DataFrame, texts: DataFrame, similarity: SimilarityOptions
) -> DataFrame:
    tiles = (
        with_shuffle_hint(cells)
        .join(texts, _TEXT_KEY_COLUMNS)
        .select("canopy", "cell", "doc_id", "text")
        .groupBy("canopy", "cell")
    )
    return tiles.applyInArrow(lambda tile: similarity.confirm(tile), "a long, b long")


def _document_cost() -> Column:
    return F.col("n_shingles") + _DOCUMENT_OVERHEAD


def _n_tiles(weight: Column, similarity: SimilarityOptions) -> Column:
    return F.ceil(weight / similarity.tile_shingles)


def _tile_id(n_tiles: Column) -> Column:
    return F.pmod(F.xxhash64(*_TEXT_KEY_COLUMNS), n_tiles)

"""Find the roots of parent chains and connected components in a logarithmic number of iterations.

Each iteration is checkpointed to the shared scratch directory, so losing an executor costs at most one iteration. Both
sides of each join are then plain scans of known size, which lets Spark broadcast a small side or otherwise split the
skewed partitions caused by nodes with a high in-degree.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from eventsluice.session import CheckpointFunction, materialize

_HOPS_PER_PASS = 3


def find_roots(
    links_df: DataFrame, checkpoint: CheckpointFunction = materialize
) -> DataFrame:
    """Return each ``node`` with its ``root`` and ``depth``, both null if its parent chain ends in a cycle.

    The input must have one row per ``node``, with a ``parent`` that is either null (for a root) or itself a node. Uses
    pointer jumping: each node keeps a pointer to an ancestor, and each iteration quadruples the distance it covers.
    """
    is_root = F.isnull("parent")
    frontier_df, resolved_count, unresolved_count = _checkpoint_pointers(
        links_df.select(
            "node",
            F.coalesce("parent", "node").alias("ancestor"),
            F.when(is_root, 0).otherwise(1).cast("long").alias("depth"),
            is_root.alias("at_root"),
        ),
        checkpoint,
    )
    resolved_dfs = [frontier_df.filter("at_root")]
    # Each iteration resolves at least the unresolved node closest to a root, so no progress means only cycles remain.
    while resolved_count and unresolved_count:
        pointers_df = _union_all([*resolved_dfs, frontier_df.filter(~F.col("at_root"))])
        unresolved_df = frontier_df.filter(~F.col("at_root"))
        for _ in range(_HOPS_PER_PASS):
            unresolved_df = _jump_pointers(unresolved_df, pointers_df)
        frontier_df, resolved_count, unresolved_count = _checkpoint_pointers(
            unresolved_df, checkpoint
        )
        resolved_dfs.append(frontier_df.filter("at_root"))
    return _union_all([*resolved_dfs[:-1], frontier_df]).select(
        "node",
        F.when(F.col("at_root"), F.col("ancestor")).alias("root"),
        F.when(F.col("at_root"), F.col("depth")).alias("depth"),
    )


def connected_components(
    edges_df: DataFrame, checkpoint: CheckpointFunction = materialize
) -> DataFrame:
    """Label each ``node`` in the edge list (``a``, ``b``) with its ``component``, identified by its smallest node.

    Each node links to its smallest neighbour, if smaller than itself. The resulting trees are contracted to their roots,
    and the edges between trees form the next, smaller graph. Every two iterations at least halve the number of nodes
    that still have edges.
    """
    levels = []
    edges_df, edge_count = _checkpoint_edges(
        _normalize_edges(edges_df, F.col("a"), F.col("b")), checkpoint
    )
    while edge_count:
        endpoints = F.array(
            F.struct(F.col("a").alias("node"), F.lit(None).alias("parent")),
            F.struct(F.col("b").alias("node"), F.col("a").alias("parent")),
        )
        links_df = (
            edges_df.select(F.inline(endpoints))
            .groupBy("node")
            .agg(F.min("parent").alias("parent"))
        )
        levels.append(find_roots(links_df, checkpoint).select("node", "root"))
        edge_roots_df = edges_df.join(levels[-1].toDF("a", "root_a"), "a").join(
            levels[-1].toDF("b", "root_b"), "b"
        )
        edges_df, edge_count = _checkpoint_edges(
            _normalize_edges(edge_roots_df, F.col("root_a"), F.col("root_b")),
            checkpoint,
        )
    components_df = levels[0] if levels else edges_df.toDF("node", "root")
    for level_df in levels[1:]:
        joined_df = components_df.join(
            level_df.toDF("root", "next_root"), "root", "left"
        )
        components_df = joined_df.select(
            "node", F.coalesce("next_root", "root").alias("root")
        )
    return components_df.toDF("node", "component")


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.union(df), dfs)


def _jump_pointers(unresolved_df: DataFrame, pointers_df: DataFrame) -> DataFrame:
    next_hop_df = pointers_df.toDF(
        "ancestor", "next_ancestor", "next_depth", "next_at_root"
    )
    return unresolved_df.join(next_hop_df, "ancestor").select(
        "node",
        F.col("next_ancestor").alias("ancestor"),
        (F.col("depth") + F.col("next_depth")).alias("depth"),
        F.col("next_at_root").alias("at_root"),
    )


def _normalize_edges(edges_df: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b")
    return edges_df.filter(src != dst).select(*endpoints).distinct()


def _checkpoint_pointers(
    pointers_df: DataFrame, checkpoint: CheckpointFunction
) -> tuple[DataFrame, int, int]:
    counts = Observation()
    at_root = F.col("at_root")
    observed_df = pointers_df.observe(
        counts, F.count_if(at_root).alias("found"), F.count_if(~at_root).alias("open")
    )
    return checkpoint(observed_df, "pointers"), counts.get["found"], counts.get["open"]


def _checkpoint_edges(
    edges_df: DataFrame, checkpoint: CheckpointFunction
) -> tuple[DataFrame, int]:
    counts = Observation()
    return (
        checkpoint(edges_df.observe(counts, F.count("*").alias("edges")), "edges"),
        counts.get["edges"],
    )

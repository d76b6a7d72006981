"""Distributed connected components for graphs of any size.

Alternates the two steps from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014),
with the small-star step extended from one node's edges to all edges in a shard.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightfare.llm.corpus import shard_count, shard_id
from nightfare.operators.skew import join_summary
from nightfare.session import stage

EDGE_SCHEMA = "node long, root long"


def connected_components(links: DataFrame, shard_links: int = 500_000) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots get no row.

    ``links`` is an edge list with the same two columns and the smaller endpoint as ``root``. A task
    holds about ``shard_links`` edges regardless of component size: edges are sharded by their larger
    endpoint, and Spark can split skewed partitions in the join on their smaller endpoint.
    """
    links = stage(links)
    while True:
        shard = shard_id(shard_count(links.count(), shard_links), "node").alias("shard")
        links = stage(
            links.select("*", shard)
            .groupBy("shard")
            .applyInArrow(_merge_shard, EDGE_SCHEMA)
        )
        parents = links.groupBy(F.col("node").alias("root")).agg(
            F.min("root").alias("parent"), F.count("*").alias("n_parents")
        )
        multi_parent_nodes = parents.filter("n_parents > 1").select("root")
        intermediate_nodes = join_summary(links, parents, ["root"], "left_semi").select(
            "root"
        )
        if multi_parent_nodes.union(intermediate_nodes).isEmpty():
            return links
        with_parents = join_summary(links, parents, ["root"], "left")
        links = stage(
            with_parents.select("node", F.coalesce("parent", "root").alias("root"))
        )


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the ``left``/``right`` pairs by union-find; map each item to the smallest in its set."""
    roots = roots.copy()
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def build_star_edges(nodes: np.ndarray, roots: np.ndarray) -> pa.Table:
    """Return one edge from each non-root node to its root. ``nodes`` must be sorted."""
    is_child = roots != np.arange(len(nodes))
    return pa.table({"node": nodes[is_child], "root": nodes[roots[is_child]]})


def _merge_shard(links: pa.Table) -> pa.Table:
    endpoints = np.concatenate((links["node"].to_numpy(), links["root"].to_numpy()))
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    return build_star_edges(
        nodes, merge_roots(np.arange(len(nodes)), *node_indices.reshape(2, -1))
    )

"""Distributed union-find using only DataFrame operations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geneweft.operators.graph import add_reverse_edges
from geneweft.operators.joins import join_edge_endpoints, join_lookup
from geneweft.sources.scratch import materialize, release

# Near-duplicates form star graphs, which contract in two or three iterations under a fixed order.
_STEPS_PER_ORDER = 3


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return a materialized ``(node, root)`` table mapping each node to its component's root node.

    ``edges`` has integer ``src`` and ``dst`` columns. Nodes with no edge to another are omitted.

    Each iteration maps every node to the first-ranked node among itself and its neighbours, then
    contracts the edges. Periodically re-randomizing the order removes a constant fraction of the
    nodes for any topology, so even a long chain converges in a logarithmic number of iterations.
    Adjacency lists are never collected, so high-degree nodes cost no more than their edges.
    """
    parent_tables: list[DataFrame] = []
    edges = materialize(edges.select("src", "dst").filter("src != dst"))
    while not parent_tables or not edges.isEmpty():
        seed = len(parent_tables) // _STEPS_PER_ORDER
        src_priority = _node_priority("src", seed)
        dst_priority = _node_priority("dst", seed)
        parent = F.when(
            F.min(dst_priority) < src_priority, F.min_by("dst", dst_priority)
        ).otherwise(F.col("src"))
        parents = materialize(
            add_reverse_edges(edges).groupBy("src").agg(parent).toDF("node", "root")
        )
        parent_tables.append(parents)
        contracted = materialize(
            join_edge_endpoints(edges, parents, "node", ["src", "dst"])
            .filter("src_root != dst_root")
            .selectExpr("src_root AS src", "dst_root AS dst")
        )
        release(edges)
        edges = contracted

    # Compress paths in reverse order, since later parent tables are smaller.
    roots = parent_tables[-1]
    for parents in reversed(parent_tables[:-1]):
        roots = replace_with_roots(parents, "root", roots)
    roots = materialize(roots)
    release(edges, *parent_tables)
    return roots


def replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root, if it has one."""
    joined = join_lookup(
        df, roots.select("node", "root").toDF(column, "_root"), column, "left"
    )
    return joined.withColumn(column, F.coalesce("_root", column)).drop("_root")


def _node_priority(node_column: str, draw: int) -> Column:
    """Return a node's sort key for seed ``draw``. Hashing one 64-bit integer never causes ties."""
    return F.xxhash64(F.lit(draw), node_column) if draw else F.col(node_column)

"""Graph algorithms on ``(src, dst)`` edge lists.

No step collects a node's neighbours into an array, so a hub costs no more than its edges. Iterative
algorithms materialize each iteration in the shared scratch directory and run until convergence.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geneweft.operators.joins import join_edge_endpoints, salted_join, join_lookup
from geneweft.operators.partitioning import hash_repartition
from geneweft.sources.scratch import materialize, release

# Number of Arrow batches (10,000 edges each by default) that a task holds in memory at once.
_BATCHES_PER_STAR_SEARCH = 100


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return every edge and its reverse in a single scan, keeping duplicates and self-loops."""
    return edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")


def symmetrize(edges: DataFrame) -> DataFrame:
    """Add the reverse of every edge and deduplicate."""
    return add_reverse_edges(edges).distinct()


def compute_degrees(edges: DataFrame) -> DataFrame:
    """Return out-degrees as ``(src, degree)``. ``edges`` must be distinct."""
    return edges.groupBy("src").agg(F.count("*").alias("degree"))


def find_shared_neighbours(
    members: DataFrame, edges: DataFrame, group: str, member: str
) -> DataFrame:
    """Return ``(group, neighbour, support)`` for nodes adjacent to two or more members of a group.

    ``members`` and ``edges`` must be distinct and are scanned multiple times. A shared neighbour is
    always adjacent to some member other than the highest-degree one. That member's edges are
    therefore only looked up, never expanded, which keeps a hub that belongs to many groups cheap.
    """
    member_nodes = members.selectExpr(group, f"{member} AS src")
    hubs = (
        join_lookup(member_nodes, compute_degrees(edges), "src")
        .groupBy(group)
        .agg(
            F.max(F.struct("degree", "src"))["src"].alias("hub"),
            F.count("*").alias("linked"),
        )
        .filter("linked >= 2")
        .drop("linked")
    )
    non_hubs = join_lookup(member_nodes, hubs, group).filter("src != hub")
    neighbour_counts = (
        salted_join(hash_repartition(non_hubs), edges, "src")
        .groupBy(group, "hub", "dst")
        .count()
    )
    hub_edges = edges.selectExpr("src AS hub", "dst", "1 AS from_hub")
    return (
        join_lookup(neighbour_counts, hub_edges, ["hub", "dst"], "left")
        .selectExpr(
            group, "dst AS neighbour", "count + coalesce(from_hub, 0) AS support"
        )
        .filter("support >= 2")
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(node, component, size)`` for distinct ``nodes``, labelled by the minimum node ID.

    Nodes that appear only in ``edges`` provide connectivity but are not counted or used as labels.

    Each iteration assigns every node a pseudorandom priority and merges it into the node with the
    lowest value among itself and its neighbours. This removes a constant fraction of the nodes for
    any topology, so even a long chain converges in a logarithmic number of iterations (Bögeholz,
    Brand and Todor, "In-database connected component analysis", ICDE 2020).
    """
    # Rebalancing co-locates each node's edges while splitting the skewed partitions of hubs.
    edges = edges.hint("rebalance", "src")
    leader_maps = []
    to_release = []
    while not (
        star_edges := materialize(
            _contract_local_components(edges, draw=len(leader_maps))
        )
    ).isEmpty():
        release(*to_release)
        to_release = [star_edges]
        src_priority, dst_priority = (
            _node_priority(end, draw=len(leader_maps)) for end in ("src", "dst")
        )
        leaders = materialize(
            add_reverse_edges(star_edges)
            .groupBy("src")
            .agg(F.least(src_priority, F.min(dst_priority))["node"].alias("leader"))
            .withColumnRenamed("src", "node")
        )
        leader_maps.append(leaders)
        edges = (
            join_edge_endpoints(star_edges, leaders, "node", ["src", "dst"])
            .selectExpr("src_leader AS src", "dst_leader AS dst")
            .distinct()
        )

    # Later mappings are smaller, so compose them in reverse order back to the input nodes.
    *earlier_maps, final_leaders = [
        nodes.selectExpr("node", "node AS leader"),
        *leader_maps,
    ]
    for leaders in reversed(earlier_maps):
        leader_lookup = final_leaders.selectExpr("node AS leader", "leader AS last")
        final_leaders = join_lookup(
            leaders, leader_lookup, "leader", "left"
        ).selectExpr("node", "coalesce(last, leader) AS leader")
    final_leaders = materialize(final_leaders)
    release(star_edges, *to_release, *leader_maps)
    components = final_leaders.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return join_lookup(final_leaders, components, "leader").drop("leader")


def _node_priority(end: str, draw: int) -> Column:
    return F.expr(f"struct(xxhash64({draw}, {end}) AS number, {end} AS node)")


def _contract_local_components(edges: DataFrame, draw: int) -> DataFrame:
    """Link each node directly to the node with the lowest priority in its batch-local component.

    This preserves the components, needs no shuffle, and reduces the number of merge iterations.
    """

    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_STAR_SEARCH)):
            endpoints = pa.concat_arrays(
                [batch[end] for end in ("src", "dst") for batch in chunk]
            )
            nodes = pc.unique(endpoints.sort().field("node"))
            src, dst = (
                pc.index_in(endpoints.field("node"), value_set=nodes)
                .to_numpy()
                .reshape(2, -1)
            )
            root = label_components(src, dst, len(nodes))
            non_roots = np.flatnonzero(root != np.arange(len(nodes)))
            yield pa.record_batch(
                {"src": nodes.take(non_roots), "dst": nodes.take(root[non_roots])}
            )

    priorities = (_node_priority(end, draw).alias(end) for end in ("src", "dst"))
    non_loop_edges = edges.filter("src != dst").select("src", "dst")
    return non_loop_edges.select(*priorities).mapInArrow(
        contract_batches, non_loop_edges.schema
    )


def label_components(src: np.ndarray, dst: np.ndarray, size: int) -> np.ndarray:
    """Label each node in ``range(size)`` with the minimum node in its connected component."""
    root = np.arange(size)
    while (root[src] != root[dst]).any():
        lower, higher = np.sort([root[src], root[dst]], axis=0)
        np.minimum.at(root, higher, lower)
        while (root != root[root]).any():
            root = root[root]
    return root


def find_nearest_sources(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(node, hops, nearest)`` for nodes reachable from a source via undirected ``edges``.

    Ties for ``nearest`` go to the smallest source ID. Only nodes updated in one iteration propagate
    routes in the next, and unbranched chains are traversed in a single iteration. Each iteration
    materializes only its updated nodes, and the shortest route per node is selected at the end.
    """
    frontier = materialize(
        sources.distinct().selectExpr("node", "0 AS hops", "node AS nearest")
    )
    contracted_edges = _contract_chains(
        materialize(symmetrize(edges.filter("src != dst"))), frontier
    )
    known_routes = frontier
    while not frontier.isEmpty():
        frontier_edges = join_lookup(
            contracted_edges, frontier.withColumnRenamed("node", "dst"), "dst"
        )
        candidates = materialize(
            _select_shortest_routes(
                frontier_edges.selectExpr(
                    "src AS node", "hops + length AS hops", "nearest"
                )
            )
        )
        # A small candidate set is broadcast, which avoids shuffling the known routes.
        existing_routes = known_routes.join(
            candidates.select("node"), "node", "left_semi"
        ).selectExpr("node AS rival", "struct(hops, nearest) AS held")
        not_improved = F.expr("node = rival AND held <= struct(hops, nearest)")
        frontier = materialize(
            candidates.join(existing_routes, not_improved, "left_anti")
        )
        known_routes = known_routes.unionByName(frontier)
        release(candidates)
    return _select_shortest_routes(known_routes)


def _select_shortest_routes(routes: DataFrame) -> DataFrame:
    shortest = routes.groupBy("node").agg(
        F.min(F.struct("hops", "nearest")).alias("best")
    )
    return shortest.select("node", "best.*")


def _contract_chains(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Extend each symmetric edge along its chain to a source or a node whose degree is not 2.

    Returns ``(src, dst, length)``. Uses pointer jumping: a walk is keyed by its start and ``first``
    node and tracks its ``next`` node; appending the walk that continues there doubles its length.
    """
    chain_nodes = (
        edges.groupBy("dst")
        .agg(
            F.count("*").alias("degree"),
            F.min("src").alias("one"),
            F.max("src").alias("other"),
        )
        .filter("degree = 2")
        .join(sources.selectExpr("node AS dst"), "dst", "left_anti")
    )
    walks = materialize(
        join_lookup(edges, chain_nodes, "dst", "left").selectExpr(
            "src",
            "dst AS first",
            "dst",
            "1 AS length",
            "if(src = one, other, one) AS next",
        )
    )
    finished = walks.filter("next IS NULL")
    active = walks.filter("next IS NOT NULL")
    # Walks on an isolated cycle never finish or reach a source, so stop if the count is unchanged.
    previous_count = None
    active_count = active.count()
    while active_count not in (0, previous_count):
        prefixes = active.selectExpr(
            "src AS start",
            "first AS entered",
            "dst AS src",
            "next AS first",
            "length AS walked",
        )
        walks = materialize(
            prefixes.join(finished.unionByName(active), ["src", "first"]).selectExpr(
                "start AS src",
                "entered AS first",
                "dst",
                "walked + length AS length",
                "next",
            )
        )
        finished = finished.unionByName(walks.filter("next IS NULL"))
        active = walks.filter("next IS NOT NULL")
        previous_count = active_count
        active_count = active.count()
    return finished.select("src", "dst", "length")

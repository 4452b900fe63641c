"""Shared similarity join logic: from candidate keys to link counts and connected components.

Identical items are first deduplicated into one *member*. Members that share a key are candidate
matches. Near-duplicates share many keys, so keys are grouped into *neighbourhoods*: each key is
assigned to its smallest member, the leader. A member's content is then shuffled once per leader
rather than once per key. Large neighbourhoods are split into blocks, and each pair of blocks (a
*tile*) is a bounded unit of work. Pairs are never materialized as rows; a task returns one row per
linked member.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geneweft.llm.components import find_connected_components, replace_with_roots
from geneweft.operators.graph import label_components
from geneweft.operators.joins import join_lookup
from geneweft.operators.lists import collect_sorted_set
from geneweft.operators.partitioning import get_shuffle_partitions
from geneweft.sources.scratch import materialize, release

# Takes an array of member contents and two arrays of indices into it. Returns a boolean matrix
# marking which (left, right) pairs are similar.
Comparison = Callable[[pa.Array, np.ndarray, np.ndarray], np.ndarray]

# Split factor and maximum block count used to spread medium-sized neighbourhoods over more tasks.
_FINER, _MOST_FINE_BLOCKS = 6, 32


def find_shared_keys(postings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Materialize the keys shared by multiple members, given ``(key, member)`` rows.

    Each key has its ``leader``, its member count (``holders``) and any ``extra_aggs``.
    """
    leader = F.min("member").alias("leader")
    member_count = F.count("*").alias("holders")
    key_stats = postings.groupBy("key").agg(leader, member_count, *extra_aggs)
    return materialize(key_stats.filter("holders > 1"))


def leaders() -> Column:
    """Aggregate a member's distinct ``leaders`` in ascending order; at most one per key."""
    return collect_sorted_set("leader").alias("leaders")


def _plan_blocks(memberships: DataFrame) -> DataFrame:
    """Compute the number of ``fresh`` and ``settled`` blocks for each neighbourhood.

    Members whose first leader is the ``earliest`` one are already compared with each other in that
    neighbourhood, so they count as settled in later ones. This applies to most of a near-duplicate
    cluster in every neighbourhood but its first.
    """
    load = F.sum(F.least("load", F.lit(1)).cast("decimal(10, 9)")).alias("load")
    return (
        memberships.groupBy("leader", "first_leader")
        .agg(load, F.count("*").alias("members"))
        .groupBy("leader")
        .agg(
            F.min("first_leader").alias("earliest"),
            F.expr("min_by(if(first_leader < leader, load, 0), first_leader) AS met"),
            F.sum("load").alias("load"),
            F.sum("members").alias("members"),
        )
        .filter("members > 1 AND load > met")
        .select(
            "leader",
            "earliest",
            _num_blocks(F.col("load") - F.col("met")).alias("fresh"),
            F.ceil("met").cast("int").alias("settled"),
        )
    )


def _num_blocks(load: Column) -> Column:
    n_fine = F.least(
        F.floor(load) * _FINER, F.lit(_MOST_FINE_BLOCKS), F.floor(F.sqrt("members"))
    )
    return F.greatest(F.ceil(load), n_fine).cast("int")


def link_neighbours(
    members: DataFrame,
    with_content: Callable[[DataFrame], DataFrame],
    compare: Comparison,
) -> DataFrame:
    """Compare the members of each neighbourhood and materialize ``(member, root, partners)``.

    ``members`` is a materialized table ``(member, leaders, copies, load)``, where ``load`` is the
    fraction of a block that the member occupies. ``with_content`` adds the ``content`` column, and
    is applied last because that column is by far the largest. A member may appear in several output
    rows. Their ``partners`` sum to the total copies of all members it is linked to, and their
    ``root`` connects it to its component.
    """
    memberships = members.selectExpr(
        "*", "leaders[0] AS first_leader", "explode(leaders) AS leader"
    )
    block_plan = _plan_blocks(memberships)
    member_plans = (
        join_lookup(memberships, block_plan, "leader")
        .groupBy("member")
        .agg(F.collect_list(F.struct(*block_plan.columns)).alias("places"))
    )
    tile_keys = ["leader", "low", "high"]
    hash_sql = "xxhash64(leader, member)"
    tiles = (
        with_content(members.join(member_plans, "member"))
        .selectExpr("member", "copies", "content", "leaders", "inline(places)")
        .selectExpr("*", "settled > 0 AND leaders[0] = earliest AS met")
        .selectExpr(
            "*",
            f"if(met, fresh + pmod({hash_sql}, settled), pmod({hash_sql}, fresh)) AS block",
        )
        .selectExpr(
            "*", "explode(sequence(0, fresh + if(met, 0, settled) - 1)) AS other"
        )
        .selectExpr(
            "leader",
            "least(block, other) AS low",
            "greatest(block, other) AS high",
            "block",
            "member",
            "copies",
            "content",
            "slice(leaders, 1, int(array_position(leaders, leader)) - 1) AS earlier_leaders",
        )
        .repartition(get_shuffle_partitions(members.sparkSession), *tile_keys)
    )
    return materialize(
        tiles.groupBy(*tile_keys).applyInArrow(
            lambda tile: _link_tile(tile, compare),
            "member bigint, root bigint, partners bigint",
        )
    )


def _link_tile(tile: pa.Table, compare: Comparison) -> pa.Table:
    tile = tile.sort_by("member")
    member, copies, block = (
        tile[name].to_numpy() for name in ("member", "copies", "block")
    )
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)

    # Count each pair only in the first neighbourhood it shares, to avoid double counting.
    linked = ~_has_common_leader(tile["earlier_leaders"].combine_chunks(), left, right)
    if low == high:
        linked = np.triu(linked, 1)
    if linked.any():
        linked &= compare(tile["content"].combine_chunks(), left, right)

    partners = np.zeros(len(tile), np.int64)
    partners[left] += linked @ copies[right]
    partners[right] += copies[left] @ linked
    left_idx, right_idx = np.nonzero(linked)
    root = member[label_components(left[left_idx], right[right_idx], len(tile))]
    matched = partners > 0
    return pa.table(
        {
            "member": member[matched],
            "root": root[matched],
            "partners": partners[matched],
        }
    )


def _has_common_leader(
    leaders: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a boolean matrix marking which ``left`` and ``right`` rows share a leader."""
    leader = leaders.flatten().to_numpy()
    row_idx = leaders.value_parent_indices().to_numpy()
    order = np.argsort(leader, kind="stable")
    shares_leader = np.zeros((len(leaders), len(leaders)), bool)
    for group in np.split(row_idx[order], np.flatnonzero(np.diff(leader[order])) + 1):
        if len(group) > 1:
            shares_leader[np.ix_(group, group)] = True
    return shares_leader[left][:, right]


def summarize_links(members: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``n_links`` and ``component_first`` to rows of ``(member, copies, first, ...)``.

    ``n_links`` includes the member's own exact duplicates. ``component_first`` is the minimum
    ``first`` in the member's connected component.
    """
    roots = find_connected_components(links.selectExpr("member AS src", "root AS dst"))
    partner_counts = links.groupBy("member").agg(F.sum("partners").alias("partners"))
    linked = materialize(
        replace_with_roots(
            partner_counts.withColumn("root", F.col("member")), "root", roots
        ).join(members.select("member", "first"), "member")
    )
    release(roots)
    component_firsts = linked.groupBy("root").agg(
        F.min("first").alias("component_first")
    )
    link_stats = join_lookup(linked.drop("first"), component_firsts, "root")
    return members.join(link_stats, "member", "left").select(
        *members.columns,
        F.expr("copies - 1 + coalesce(partners, 0) AS n_links"),
        F.coalesce("component_first", "first").alias("component_first"),
    )

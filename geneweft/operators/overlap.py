"""Exact set similarity joins that avoid comparing all pairs.

If a match requires ``t`` shared elements, any ``t - 1`` elements of a set (its suffix) can be left
out of candidate generation, and every match is still found through the rest (its prefix). The
suffix holds the most frequent elements, which would generate the most candidates. They are checked
afterwards, for candidate pairs only (prefix filtering; Chaudhuri, Ganti and Kaushik, ICDE 2006).
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geneweft.operators.joins import salted_join, join_lookup
from geneweft.operators.partitioning import hash_repartition
from geneweft.sources.scratch import materialize

_NO_CUTOFF = 2**63 - 1


def with_element_frequency(
    members: DataFrame, set_col: str, element_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Materialize already distinct ``members`` with ``crowd``, the number of sets per element."""
    members = members.select(*within, set_col, element_col)
    frequencies = members.groupBy(*within, element_col).agg(F.count("*").alias("crowd"))
    return materialize(join_lookup(members, frequencies, [*within, element_col]))


def find_overlapping_sets(
    members: DataFrame,
    set_col: str,
    element_col: str,
    min_shared: int,
    min_jaccard: Fraction = Fraction(0),
    within: Sequence[str] = (),
) -> DataFrame:
    """Return ``(first, second, n_shared, n_either)`` for all set pairs that meet both thresholds.

    ``members`` is the output of ``with_element_frequency``; ``set_col`` identifies a set and
    ``first < second``. Only sets with equal ``within`` values are compared, and those columns are
    included in the result.
    """
    numerator, denominator = min_jaccard.as_integer_ratio()

    def meets_thresholds(overlap_expr: str) -> str:
        meets_jaccard = f"{numerator + denominator} * ({overlap_expr}) >= {numerator} * (size_x + size_y)"
        return f"{overlap_expr} >= {min_shared} AND {meets_jaccard}"

    min_overlap = f"greatest({min_shared}, ({numerator} * size + {denominator - 1}) DIV {denominator})"
    cutoffs = _compute_frequency_cutoffs(
        members, [*within, set_col], min_overlap
    ).filter(f"size >= {min_shared}")
    shared_elements = materialize(
        join_lookup(members.filter("crowd > 1"), cutoffs, [*within, set_col])
    )

    def select_prefixes(side: str) -> DataFrame:
        stat_exprs = (f"{stat} AS {stat}_{side}" for stat in ("size", "cut", "held"))
        return shared_elements.filter("crowd < cut").selectExpr(
            *within, element_col, f"{set_col} AS {side}", *stat_exprs
        )

    # x has the lower cutoff, so any shared element missed by the prefix join is in x's suffix.
    pair_cols = [*within, "x", "y", "size_x", "size_y"]
    candidates = materialize(
        salted_join(
            hash_repartition(select_prefixes("x")),
            select_prefixes("y"),
            [*within, element_col],
        )
        .filter("cut_x < cut_y OR (cut_x = cut_y AND x < y)")
        .filter(meets_thresholds("least(size_x, size_y)"))
        .groupBy(*pair_cols, "held_x")
        .agg(F.count("*").alias("shared"))
        .filter(meets_thresholds("shared + held_x"))
        .drop("held_x")
    )
    suffixes = shared_elements.filter("crowd >= cut").selectExpr(
        *within, f"{set_col} AS x", element_col
    )
    suffix_matches = join_lookup(
        salted_join(candidates.select(*pair_cols), suffixes, [*within, "x"]),
        shared_elements.selectExpr(*within, f"{set_col} AS y", element_col),
        [*within, "y", element_col],
        "left_semi",
    )
    return (
        candidates.unionByName(suffix_matches.selectExpr(*pair_cols, "1L AS shared"))
        .groupBy(*pair_cols)
        .agg(F.sum("shared").alias("n_shared"))
        .filter(meets_thresholds("n_shared"))
        .selectExpr(
            *within,
            "least(x, y) AS first",
            "greatest(x, y) AS second",
            "n_shared",
            "size_x + size_y - n_shared AS n_either",
        )
    )


def _compute_frequency_cutoffs(
    members: DataFrame, set_keys: list[str], min_overlap: str
) -> DataFrame:
    """Compute each set's ``size``, frequency cutoff ``cut`` and suffix length ``held``.

    The suffix contains the elements with a frequency of at least ``cut``. The windows run over a
    set's distinct frequencies, which are few even for a very large set.
    """
    set_window = Window.partitionBy(*set_keys)
    return (
        members.groupBy(*set_keys, "crowd")
        .count()
        .withColumn("size", F.sum("count").over(set_window))
        .withColumn("so_far", F.sum("count").over(set_window.orderBy(F.desc("crowd"))))
        .groupBy(*set_keys, "size")
        .agg(
            F.expr(f"min(if(so_far < {min_overlap}, crowd, {_NO_CUTOFF})) AS cut"),
            F.expr(f"max(if(so_far < {min_overlap}, so_far, 0)) AS held"),
        )
    )


def find_sets_containing_pairs(
    members: DataFrame, pairs: DataFrame, set_col: str, element_col: str
) -> DataFrame:
    """Return ``(set_col, first, second)`` for each set that contains both elements of a pair.

    Both inputs must be distinct and are scanned multiple times. Each member row is joined to
    whichever is smaller: its set's members or its entries in ``pairs``. This limits join fan-out
    from both very large sets and frequently paired elements.
    """
    first_members = members.selectExpr(set_col, f"{element_col} AS first")
    second_members = members.selectExpr(set_col, f"{element_col} AS second")
    set_sizes = first_members.groupBy(set_col).agg(F.count("*").alias("n_members"))
    pair_counts = pairs.groupBy("first").agg(F.count("*").alias("n_partners"))
    routed = materialize(
        join_lookup(
            join_lookup(first_members, pair_counts, "first"), set_sizes, set_col
        ).selectExpr(set_col, "first", "n_members <= n_partners AS small_holder")
    )
    set_candidates = salted_join(routed.filter("small_holder"), second_members, set_col)
    pair_candidates = salted_join(routed.filter("NOT small_holder"), pairs, "first")
    return (
        join_lookup(set_candidates, pairs, ["first", "second"], "left_semi")
        .unionByName(
            join_lookup(
                pair_candidates, second_members, [set_col, "second"], "left_semi"
            )
        )
        .drop("small_holder")
    )

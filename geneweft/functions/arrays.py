"""Expressions on array columns. Null arrays are treated as empty throughout."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def coalesce_to_empty(values: Column | str) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(values, F.array())


def append(values: Column | str, element: Column) -> Column:
    """Append a single element, which may be null or itself an array."""
    return F.concat(coalesce_to_empty(values), F.array(element))


def concat_arrays(*arrays: Column | str) -> Column:
    """Concatenate the arrays in order."""
    return F.concat(*(coalesce_to_empty(values) for values in arrays))


def distinct_lowercase(texts: Column | str) -> Column:
    """Lowercase and deduplicate the non-null elements, without trimming whitespace."""
    return F.array_distinct(
        F.transform(F.array_compact(coalesce_to_empty(texts)), lambda t: F.lower(t))
    )


def flatten_distinct(arrays: Column | str) -> Column:
    """Flatten an array of arrays into its distinct non-null elements, sorted ascending."""
    elements = F.flatten(F.array_compact(coalesce_to_empty(arrays)))
    return F.sort_array(F.array_compact(F.array_distinct(elements)))


def find_duplicate_elements(values: Column | str) -> Column:
    """Return the distinct non-null elements that occur more than once, sorted ascending."""
    sorted_values = F.sort_array(coalesce_to_empty(values))
    next_values = F.slice(sorted_values, 2, F.size(sorted_values))
    duplicates = F.zip_with(sorted_values, next_values, lambda x, y: F.when(x == y, x))
    return F.array_distinct(F.array_compact(duplicates))


def prepend_distinct(element: Column | str, values: Column | str) -> Column:
    """Prepend ``element`` to ``values`` and deduplicate, preserving first-occurrence order."""
    return F.array_union(F.array(element), coalesce_to_empty(values))


def scale_scores(scores: Column | str, weights: Column | str) -> Column:
    """Multiply two arrays element-wise, truncating to the length of the shorter one."""
    scores = coalesce_to_empty(scores)
    weights = coalesce_to_empty(weights)
    products = F.zip_with(scores, weights, lambda score, weight: score * weight)
    return F.slice(products, 1, F.least(F.size(scores), F.size(weights)))


def order_by_score(ids: Column | str, scores: Column | str) -> Column:
    """Stably sort ``ids`` by the parallel ``scores`` array, descending. Unscored ids come last."""
    ids = coalesce_to_empty(ids)
    scored = F.arrays_zip(
        ids.alias("id"),
        F.slice(coalesce_to_empty(scores), 1, F.size(ids)).alias("score"),
    )
    keyed = F.transform(
        scored,
        lambda pair, position: F.struct(
            pair["score"].isNull(), -pair["score"], position, pair["id"].alias("id")
        ),
    )
    return F.sort_array(keyed)["id"]


def seeded_shuffle(values: Column | str, seed: Column) -> Column:
    """Shuffle the array deterministically by sorting on a hash of ``seed`` and each element."""
    keyed = F.transform(
        coalesce_to_empty(values),
        lambda v: F.struct(F.xxhash64(seed, v), v.alias("value")),
    )
    return F.sort_array(keyed)["value"]

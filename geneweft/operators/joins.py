"""Skew-resistant joins for data in which a single key accounts for a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geneweft.sources.scratch import materialize

PARTNERS_PER_SLICE = 256
# Number of salt buckets used to spread a stream's rows for one key across tasks.
STREAM_SALT_BUCKETS = 16


def as_list(names: str | Sequence[str]) -> list[str]:
    """Normalize one or more column names to a list."""
    return [names] if isinstance(names, str) else list(names)


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may have skewed keys, to a ``lookup`` with few rows per key.

    Spark broadcasts the lookup if it is small enough. Otherwise adaptive query execution (AQE)
    splits skewed partitions, but only if neither of the join's shuffles is shared with another
    operator, such as a preceding aggregation of the lookup or a following aggregation of the result
    on the same key. Adding the key's hash to the join keys prevents both cases. It also makes the
    sort cheaper, because identifiers tend to share a long prefix.

    AQE does not apply to stateful streaming queries, so streaming rows are salted by a hash of
    their content and the lookup is replicated for each salt. Spark's size estimate ignores this
    replication, so the lookup is never broadcast in a streaming join.

    The result has the columns of ``df`` in their original order, followed by those of ``lookup``.
    """
    keys = as_list(on)
    for key in keys:
        # Equal values of different types would hash differently and silently fail to match.
        if dict(df.dtypes)[key] != dict(lookup.dtypes)[key]:
            raise TypeError(f"the join key {key} has a different type on each side")
    row_hash = lookup_hash = F.xxhash64(*keys)
    if df.isStreaming:
        row_hash = F.xxhash64(
            *keys, F.pmod(F.hash(*df.columns), F.lit(STREAM_SALT_BUCKETS))
        )
        salted_hashes = (
            F.xxhash64(*keys, F.lit(salt)) for salt in range(STREAM_SALT_BUCKETS)
        )
        lookup_hash = F.explode(F.array(*salted_hashes))
    lookup = lookup.withColumn("_key_hash", lookup_hash)
    joined = df.withColumn("_key_hash", row_hash).join(
        lookup.hint("merge") if df.isStreaming else lookup, ["_key_hash", *keys], how
    )
    lookup_cols = [name for name in joined.columns[1:] if name not in df.columns]
    return joined.selectExpr(*(f"`{name}`" for name in df.columns + lookup_cols))


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    partners_per_slice: int = PARTNERS_PER_SLICE,
) -> DataFrame:
    """Inner join on keys that may be heavily skewed on both sides, such as graph hubs.

    Such a key can have a small input but enough output to overload a task. ``right`` is therefore
    salted into buckets of about ``partners_per_slice`` rows, and ``left`` is replicated once per
    bucket. The salt is a hash of the row, so partitioning is deterministic across task retries.
    """
    keys = as_list(on)
    skewed_keys = materialize(
        right.groupBy(*keys)
        .agg(F.ceil(F.count("*") / partners_per_slice).alias("_slices"))
        .filter("_slices > 1")
    )
    n_buckets = F.coalesce("_slices", F.lit(1))
    salted_right = join_lookup(right, skewed_keys, keys, "left").select(
        *right.columns, F.pmod(F.xxhash64(*right.columns), n_buckets).alias("_slice")
    )
    replicated_left = join_lookup(left, skewed_keys, keys, "left").select(
        *left.columns, F.explode(F.sequence(F.lit(0), n_buckets - 1)).alias("_slice")
    )
    return join_lookup(replicated_left, salted_right, [*keys, "_slice"]).drop("_slice")


def join_edge_endpoints(
    edges: DataFrame, lookup: DataFrame, key: str, endpoints: Sequence[str]
) -> DataFrame:
    """Join each column in ``endpoints`` to ``lookup[key]``, adding ``<endpoint>_<column>``.

    Edges with an unmatched endpoint are dropped; multiple matches produce one row per match.
    """
    for endpoint in endpoints:
        renamed = lookup.toDF(
            *(endpoint if n == key else f"{endpoint}_{n}" for n in lookup.columns)
        )
        edges = join_lookup(edges, renamed, endpoint)
    return edges

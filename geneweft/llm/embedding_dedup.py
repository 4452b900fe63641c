"""Group near-duplicate embeddings by cosine similarity.

Each distinct vector is decoded to all the cap filters it passes (see ``cap_filters``). A join on
those filters generates candidate pairs, whose cosine similarity is verified in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geneweft.llm.cap_filters import CapFilters
from geneweft.llm.corpus import row_key
from geneweft.llm.linking import (
    leaders,
    link_neighbours,
    find_shared_keys,
    summarize_links,
)
from geneweft.operators.joins import join_lookup
from geneweft.operators.partitioning import hash_repartition
from geneweft.sources.scratch import materialize, materialize_with_row_ids, release

_VECTORS_PER_DECODE = 1024
# Vectors share filters if their lengths match when rounded up to this many significant bits. This
# caps the number of filter designs at 240, however many distinct lengths a table contains.
_LENGTH_DIGITS = 4
_VALID_EMBEDDING_SQL = """
    forall(embedding, x -> coalesce(abs(x) < double('infinity'), false))
    AND exists(embedding, x -> x != 0)
"""


def group_similar_embeddings(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.995,
    seed: int = 0,
    vectors_per_block: int = 512,
) -> DataFrame:
    """Link ``(vec_id, embedding)`` rows whose cosine similarity is at least ``threshold``.

    Returns ``(vec_id, n_links, component_id, kept)`` for every row. ``n_links`` counts the other
    directly linked rows, ``component_id`` is the minimum id in the connected component, and
    ``kept`` marks the first row of each component. Pairs below the threshold are never linked.
    A pair at the threshold is found with probability ``recall``, a more similar pair with higher
    probability, and identical vectors are always found.

    Vectors that are null, empty or zero, or that contain a null, NaN or infinite element, are never
    linked. Neither are vectors of different lengths. Duplicate rows link to each other and get
    identical results. A row with a null id links normally but never supplies the component id.
    Empty input gives an empty result, and other columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must lie in (0, 1], and recall in (0, 1)")
    digest = F.struct(F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding"))
    keyed_df = vectors.select(
        row_key("vec_id", "embedding"),
        "embedding",
        F.when(F.expr(_VALID_EMBEDDING_SQL), digest).alias("digest"),
    )
    members_df = materialize_with_row_ids(
        keyed_df.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("row_key").alias("first"),
            F.count("*").alias("copies"),
            F.first("embedding").alias("content"),
        ),
        "member",
    )
    filters = {
        length: CapFilters.design(length, count, threshold, recall, seed)
        for length, count in members_df.groupBy(padded_length(F.size("content")))
        .count()
        .collect()
    }
    postings_df = materialize(_build_postings(members_df, filters))
    shared_keys_df = find_shared_keys(postings_df)
    leaders_df = (
        postings_df.join(shared_keys_df, "key").groupBy("member").agg(leaders())
    )
    load = F.lit(1 / vectors_per_block).alias("load")
    candidates_df = materialize(
        members_df.select("member", "copies", load).join(leaders_df, "member")
    )
    release(postings_df, shared_keys_df)
    links_df = link_neighbours(
        candidates_df,
        lambda df: df.join(members_df.select("member", "content"), "member"),
        lambda tile, left, right: _cosine_similarities(tile, left, right) >= threshold,
    )
    link_summary_df = summarize_links(members_df.drop("content"), links_df)
    representative_key = F.coalesce("component_first", "row_key")
    groups_df = materialize(
        join_lookup(
            keyed_df.drop("embedding"), link_summary_df, "digest", "left"
        ).select(
            F.col("row_key.id").alias("vec_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            representative_key["id"].alias("component_id"),
            (F.col("row_key") == representative_key).alias("kept"),
        )
    )
    release(members_df, candidates_df, links_df)
    return groups_df


def padded_length(length: Column) -> Column:
    """Return the length a vector is zero-padded to before decoding, at most an eighth longer."""
    step = F.pow(
        F.lit(2), F.greatest(F.length(F.bin(length)) - _LENGTH_DIGITS, F.lit(0))
    )
    return (F.ceil(length / step) * step).cast("bigint")


def _group_by_length(vectors: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(indices, matrix)`` for the vectors of each distinct length.

    Each vector is scaled by a power of two, which is exact and prevents overflow when squaring.
    """
    lengths = vectors.value_lengths().to_numpy()
    for length in np.unique(lengths):
        indices = np.flatnonzero(lengths == length)
        matrix = (
            vectors.take(indices)
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, length)
        )
        _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
        yield indices, np.ldexp(matrix, -exponents)


def _build_postings(
    members_df: DataFrame, filters: Mapping[int, CapFilters]
) -> DataFrame:
    """Return a ``(key, member)`` row for every filter that a member passes."""

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for input_batch in batches:
            for batch in pa.table(input_batch).to_batches(_VECTORS_PER_DECODE):
                for indices, matrix in _group_by_length(batch["content"]):
                    unit_vectors = matrix / np.linalg.norm(
                        matrix, axis=1, keepdims=True
                    )
                    padded_dim = min(
                        length for length in filters if length >= matrix.shape[1]
                    )
                    rows, keys = filters[padded_dim].decode(unit_vectors)
                    yield pa.record_batch(
                        {"key": keys, "member": batch["member"].take(indices[rows])}
                    )

    repartitioned_df = hash_repartition(
        members_df.select("member", "content"), "member"
    )
    return repartitioned_df.mapInArrow(decode_batches, "key bigint, member bigint")


def _cosine_similarities(
    vectors: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return pairwise cosines of the vectors at ``left`` and ``right``; 0 where lengths differ."""
    similarities = np.zeros((len(left), len(right)))
    right_by_length = {
        matrix.shape[1]: (indices, matrix)
        for indices, matrix in _group_by_length(vectors.take(right))
    }
    for rows, left_matrix in _group_by_length(vectors.take(left)):
        if left_matrix.shape[1] in right_by_length:
            columns, right_matrix = right_by_length[left_matrix.shape[1]]
            squared_norm_products = np.outer(
                (left_matrix**2).sum(axis=1), (right_matrix**2).sum(axis=1)
            )
            similarities[np.ix_(rows, columns)] = (
                left_matrix @ right_matrix.T / np.sqrt(squared_norm_products)
            )
    return similarities

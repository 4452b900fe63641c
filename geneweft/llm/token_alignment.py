"""Align the output of two tokenizers over a corpus and count the aligned token id pairs.

Two tokens are *linked* if their byte ranges overlap. Token boundaries shared by both tokenizers
split a text into *groups*. An id pair is counted once per document in which it is linked.

The distinct pairs are indexed with a minimal perfect hash. Each task accumulates its counts in a
dense vector indexed by that hash, and the vectors are summed by tree aggregation. A second pass
realigns the documents and looks up each link's count. Links are therefore never shuffled, and a
pair that appears in every document causes no skew.

The number of pairs is bounded by the vocabularies, not by the corpus. Pairs are broadcast in
size-limited *shards*. One shard is usually enough, and each additional shard costs extra passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geneweft.llm.batches import (
    MEGABYTE,
    rebatch_by_size,
    from_bytes,
    sorted_distinct,
    to_bytes,
)
from geneweft.llm.perfect_hash import PerfectHash
from geneweft.llm.token_links import Alignment, GroupWriter, LinkChunk
from geneweft.llm.tokenizer_pair import TokenizerPair, Vocabulary
from geneweft.operators.partitioning import group_round_robin
from geneweft.session import broadcast_object
from geneweft.sources.scratch import materialize, release

# Each pair takes about 18 bytes in a shard.
PAIRS_PER_SHARD = 1 << 22
TREE_SUM_FAN_IN = 16
_SCORES_SCHEMA = "n_best bigint, count_sum bigint"
_SIZES_SCHEMA = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint"


@dataclass(frozen=True)
class TokenizedCorpus:
    """A materialized ``(doc_id, a_ids, b_ids)`` table of documents encoded by both tokenizers."""

    table: DataFrame
    a: Vocabulary
    b: Vocabulary

    @classmethod
    def of(cls, docs: DataFrame, tokenizers: TokenizerPair) -> TokenizedCorpus:
        """Encode once for all passes, since encoding costs far more than aligning."""
        return cls(materialize(tokenizers.encode(docs)), tokenizers.a, tokenizers.b)


@dataclass(frozen=True)
class PairCounts:
    """Materialized ``(a_id, b_id, n_docs, is_best)`` tables, sharded by ``a_id``.

    ``is_best`` marks the pairs with the highest count for their ``a_id``, including ties.
    """

    slabs: tuple[DataFrame, ...]

    def table(self) -> DataFrame:
        """Return the union of all shards. The ``is_best`` rows map vocabulary A to vocabulary B."""
        table, *other_shards = self.slabs
        for shard in other_shards:
            table = table.unionByName(shard)
        return table


def align_corpus(
    docs: DataFrame, tokenizers: TokenizerPair, pairs_per_slab: int = PAIRS_PER_SHARD
) -> DataFrame:
    """Return ``(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups)`` for each row.

    ``groups`` lists the token ids in each group, e.g. ``a1,a2|b1;a3|b2,b3``. ``count_sum`` is the
    sum of the pair counts over all links. ``n_best`` is the number of links whose pair has the
    highest count for its ``a_id``, including ties.

    Texts that are null, empty or altered by either tokenizer get zeros and empty ``groups``.
    Texts are never truncated. Each row is a separate document, even if it is a duplicate or has
    no id. Other columns are ignored, and empty input produces an empty result.
    """
    tokens = TokenizedCorpus.of(docs, tokenizers)
    return score_alignments(tokens, count_pairs(tokens, pairs_per_slab))


def token_links(tokens: TokenizedCorpus) -> DataFrame:
    """Return ``(doc_id, a_position, b_position, a_id, b_id)`` per link, with 0-based positions."""
    a_vocab, b_vocab = tokens.a, tokens.b

    def extract_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, alignment in _aligned(batches, a_vocab, b_vocab):
            for links in alignment.stretches():
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(links.rows),
                        "a_position": links.a_places - alignment.a_offsets[links.rows],
                        "b_position": links.b_places - alignment.b_offsets[links.rows],
                        "a_id": links.a_ids,
                        "b_id": links.b_ids,
                    }
                )

    schema = (
        "doc_id bigint, a_position bigint, b_position bigint, a_id bigint, b_id bigint"
    )
    return tokens.table.mapInArrow(extract_links, schema)


def count_pairs(
    tokens: TokenizedCorpus,
    pairs_per_slab: int = PAIRS_PER_SHARD,
    vectors_per_sum: int = TREE_SUM_FAN_IN,
) -> PairCounts:
    """Compute the document frequency of each linked pair. Tuning arguments do not affect counts.

    A shard holds at most ``pairs_per_slab`` pairs, plus the pairs of one ``a_id``.
    """
    if pairs_per_slab < 1 or vectors_per_sum < 2:
        raise ValueError("a slab must hold a pair, and a sum two vectors")
    spark = tokens.table.sparkSession
    pairs = _distinct_pairs(tokens)
    a_id = F.expr("pair >> 32")
    # Safe to collect: at most one row per token in vocabulary A.
    ids, sizes = pairs.groupBy(a_id.alias("id")).count().toArrow().sort_by("id").columns
    shard_ids = (np.cumsum(sizes) - sizes) // pairs_per_slab
    boundaries = [
        0,
        *ids.to_numpy()[1:][np.diff(shard_ids) > 0].tolist(),
        len(tokens.a),
    ]

    shards = []
    for start, end in pairwise(boundaries):
        keys = pairs.filter((a_id >= start) & (a_id < end)).toArrow()["pair"].to_numpy()
        index = PerfectHash.build(keys)
        broadcast_index = broadcast_object(spark, index)
        counts = _tree_sum(
            _build_count_vectors(tokens, broadcast_index), len(index), vectors_per_sum
        )
        broadcast_index.destroy()
        a_ids, b_ids = np.divmod(index.keys, 1 << 32)
        max_counts = np.zeros(len(tokens.a), np.int64)
        np.maximum.at(max_counts, a_ids, counts)
        shard = {
            "a_id": a_ids,
            "b_id": b_ids,
            "n_docs": counts,
            "is_best": counts == max_counts[a_ids],
        }
        shards.append(materialize(spark.createDataFrame(pa.table(shard))))
    release(pairs)
    return PairCounts(tuple(shards))


def score_alignments(tokens: TokenizedCorpus, counts: PairCounts) -> DataFrame:
    """Compute the ``align_corpus`` output using ``counts``, which may come from another corpus.

    Unseen pairs have a count of 0 and do not contribute to ``n_best``.
    """
    a_vocab, b_vocab = tokens.a, tokens.b
    scored = tokens.table.selectExpr("*", "0L AS n_best", "0L AS count_sum")
    *earlier_shards, last_shard = counts.slabs
    to_release = []
    for shard in map(_CountShard.broadcast, earlier_shards):
        scored = materialize(_add_shard_scores(scored, shard, a_vocab, b_vocab))
        shard.destroy()
        release(*to_release)
        to_release = [scored]
    return _finalize_alignments(
        scored, _CountShard.broadcast(last_shard), a_vocab, b_vocab
    )


def _aligned(
    batches: Iterator[pa.RecordBatch], a_vocab: Vocabulary, b_vocab: Vocabulary
) -> Iterator[tuple[pa.RecordBatch, Alignment]]:
    for batch in rebatch_by_size(batches, MEGABYTE, "a_ids"):
        yield batch, Alignment(batch, a_vocab, b_vocab)


def _distinct_pairs(tokens: TokenizedCorpus) -> DataFrame:
    """Materialize the distinct keys of all linked pairs."""
    a_vocab, b_vocab = tokens.a, tokens.b

    def extract_pair_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, alignment in _aligned(batches, a_vocab, b_vocab):
            if key_chunks := [links.pairs[0] for links in alignment.stretches()]:
                yield pa.record_batch(
                    {"pair": sorted_distinct(np.concatenate(key_chunks))}
                )

    return materialize(
        tokens.table.mapInArrow(extract_pair_keys, "pair bigint").distinct()
    )


def _build_count_vectors(tokens: TokenizedCorpus, index: Broadcast) -> DataFrame:
    """Return one ``(node, vector)`` row per task, with its document counts indexed by hash slot."""
    a_vocab, b_vocab = tokens.a, tokens.b

    def count_partition_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(index.value), "<i8")
        # Track the last document counted per slot to avoid double-counting one that spans chunks.
        last_counted = np.full(len(counts), -1)
        doc_offset = 0
        for batch, alignment in _aligned(batches, a_vocab, b_vocab):
            for links in alignment.stretches():
                keys, key_indices = links.pairs
                doc_pairs = sorted_distinct(links.rows << 32 | key_indices)
                doc_indices = doc_offset + (doc_pairs >> 32)
                slots = index.value.slots(keys)[doc_pairs & 0xFFFFFFFF]
                doc_indices = doc_indices[slots >= 0]
                slots = slots[slots >= 0]
                np.add.at(counts, slots[last_counted[slots] != doc_indices], 1)
                last_counted[slots[doc_indices == doc_offset + links.rows[-1]]] = (
                    doc_offset + links.rows[-1]
                )
            doc_offset += len(batch)
        partition_id = TaskContext.get().partitionId()
        yield pa.record_batch({"node": [partition_id], "vector": [counts.tobytes()]})

    return tokens.table.mapInArrow(count_partition_pairs, "node bigint, vector binary")


def _tree_sum(vectors: DataFrame, size: int, fan_in: int) -> np.ndarray:
    """Sum the per-task vectors by tree aggregation, so no task reads more than ``fan_in``."""

    def sum_vectors(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, "<i8")
        for batch in batches:
            for vector in batch["vector"]:
                total += np.frombuffer(vector.as_buffer(), "<i8")
        yield pa.record_batch({"node": [key[-1].as_py()], "vector": [total.tobytes()]})

    n_nodes = vectors.rdd.getNumPartitions()
    while n_nodes > 1:
        n_nodes = -(-n_nodes // fan_in)
        parents = vectors.withColumn("node", F.col("node") % n_nodes)
        vectors = group_round_robin(parents, "node", n_nodes).applyInArrow(
            sum_vectors, vectors.schema
        )
    # There is one root, unless a cluster resize has split a single task's input.
    roots = (np.frombuffer(row.vector, "<i8") for row in vectors.collect())
    return sum(roots, np.zeros(size, "<i8"))


@dataclass(frozen=True)
class _CountShard:
    """Pair counts by hash slot, with a trailing sentinel (slot -1) for pairs not in this shard."""

    index: PerfectHash
    counts: np.ndarray
    is_best: np.ndarray

    @classmethod
    def broadcast(cls, shard: DataFrame) -> Broadcast:
        a_ids, b_ids, n_docs, is_best = (
            column.to_numpy() for column in shard.toArrow().columns
        )
        index = PerfectHash.build(a_ids << 32 | b_ids)
        order = np.argsort(index.slots(a_ids << 32 | b_ids))
        lookup = cls(
            index, np.append(n_docs[order], 0), np.append(is_best[order], False)
        )
        return broadcast_object(shard.sparkSession, lookup)

    def score(self, links: LinkChunk, totals: dict[str, np.ndarray]) -> None:
        keys, key_indices = links.pairs
        slots = self.index.slots(keys)
        links.add_up(totals["n_best"], self.is_best[slots][key_indices])
        links.add_up(totals["count_sum"], self.counts[slots][key_indices])


def _copy_running_scores(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
    return {name: batch[name].to_numpy().copy() for name in ("n_best", "count_sum")}


def _add_shard_scores(
    df: DataFrame, shard: Broadcast, a_vocab: Vocabulary, b_vocab: Vocabulary
) -> DataFrame:
    """Add one shard's contribution to the running scores."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, alignment in _aligned(batches, a_vocab, b_vocab):
            scores = _copy_running_scores(batch)
            for links in alignment.stretches():
                shard.value.score(links, scores)
            yield pa.record_batch(
                {name: batch[name] for name in batch.column_names} | scores
            )

    return df.mapInArrow(
        score_batches, f"doc_id bigint, a_ids binary, b_ids binary, {_SCORES_SCHEMA}"
    )


def _finalize_alignments(
    df: DataFrame, shard: Broadcast, a_vocab: Vocabulary, b_vocab: Vocabulary
) -> DataFrame:
    """Add the last shard's contribution to the scores and replace token ids with their groups."""

    def finalize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = GroupWriter(max(len(a_vocab), len(b_vocab)))
        for batch, alignment in _aligned(batches, a_vocab, b_vocab):
            scores = _copy_running_scores(batch)
            buffers = [np.zeros(0, np.uint8)]
            n_groups, n_links, n_chars = np.zeros((3, len(batch)), np.int64)
            a_stops = b_stops = np.zeros(1, np.int64)
            for links in alignment.stretches():
                shard.value.score(links, scores)
                group_ends = np.flatnonzero(links.a_ends & links.b_ends)
                a_stops = np.append(a_stops[-1], links.a_places[group_ends] + 1)
                b_stops = np.append(b_stops[-1], links.b_places[group_ends] + 1)
                data, offsets = to_bytes(writer.write(alignment, a_stops, b_stops))
                buffers.append(data)
                link_offsets = np.searchsorted(links.rows, np.arange(len(batch) + 1))
                group_offsets = np.searchsorted(group_ends, link_offsets)
                n_links += np.diff(link_offsets)
                n_groups += np.diff(group_offsets)
                n_chars += np.diff(offsets[group_offsets])
            groups = from_bytes(np.concatenate(buffers), np.append(0, n_chars.cumsum()))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_a": np.diff(alignment.a_offsets),
                    "n_b": np.diff(alignment.b_offsets),
                    "n_groups": n_groups,
                    "n_links": n_links,
                    **scores,
                    "groups": pc.ascii_rtrim(groups, ";").cast(pa.string()),
                }
            )

    return df.mapInArrow(
        finalize_batches,
        f"doc_id bigint, {_SIZES_SCHEMA}, {_SCORES_SCHEMA}, groups string",
    )

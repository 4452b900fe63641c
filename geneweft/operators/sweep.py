"""Exact nearest-neighbour search for large tables where cell-based pruning is ineffective.

Sending each vector to all of its tiles and a top-k list back from each would make the shuffle size
quadratic in the table size. Instead, each task holds one query block and its top-k lists in memory
while scanning materialized candidate blocks. Compute and reads remain quadratic, but each vector is
stored once and shuffled once, and memory per task is bounded.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geneweft.operators.best_lists import PRECISION, as_lists, merge_lists
from geneweft.operators.partitioning import get_task_slots
from geneweft.operators.screened_tiles import STRIP_ROWS, Tile
from geneweft.session import changed_settings
from geneweft.sources.scratch import materialize, release

# Shuffle tiles if either their replication factor or their total size is within these limits.
MAX_SHUFFLED_COPIES = 3
SMALL_SHUFFLE_BYTES = 1 << 28
# Maximum vector elements or top-k entries per block, and maximum candidates scanned per task.
MAX_SWEPT_VALUES = 2_000_000
MAX_LANE_ROWS = 2_000_000
# Parquet and Arrow batch thousands of rows by default, but here each row is an entire block.
_BLOCK_FILE_CONF = {"spark.sql.files.maxRecordsPerFile": "2"}
_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
_BLOCK_SCHEMA = "n_rows bigint, block binary"


def should_shuffle(tile_rows: float, n_vectors: int, dimensions: int, k: int) -> bool:
    """Return whether shuffling ``tile_rows`` vectors and top-k lists is cheaper than a sweep."""
    is_small = tile_rows * (4 * dimensions + 24 * k) <= SMALL_SHUFFLE_BYTES
    return is_small or tile_rows <= MAX_SHUFFLED_COPIES * n_vectors


def max_sweep_rows(block_rows: int, dimensions: int, k: int) -> int:
    """Return how many vectors a task can hold with their top-k lists, capped at ``block_rows``."""
    return max(1, min(block_rows, MAX_SWEPT_VALUES // max(dimensions, k)))


def sweep_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_rows: int,
    screen: Broadcast,
    round_scores: bool,
    on_tile_complete: Callable[[Tile], None],
) -> DataFrame:
    """Return ``(item, neighbours)`` with each query's top ``k`` candidates, excluding itself.

    Candidates are split into partitions (*lanes*), and each task searches one lane for one query
    block. It calls ``on_tile_complete`` with the finished tile.
    """

    def serialize_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = math.ceil(len(batch) / math.ceil(len(batch) / block_rows))
            yield from (
                _serialize_block([batch.slice(offset, size)])
                for offset in range(0, len(batch), size)
            )

    def serialize_queries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if block := list(batches):
            yield _serialize_block(block)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = {}
        for batch in batches:
            for pair in zip(batch["asking"], batch["offered"]):
                query_block, candidate_block = map(_deserialize_block, pair)
                if (block_key := query_block["item"][0].as_py()) not in tiles:
                    # Request k + 1 neighbours, since a query may match itself.
                    tiles[block_key] = Tile(query_block, k + 1, screen.value)
                tiles[block_key].search_visitors(candidate_block)
        for tile in tiles.values():
            on_tile_complete(tile)
            yield from (
                _drop_self_matches(result, k, round_scores) for result in tile.results()
            )

    spark = queries.sparkSession
    n_slots = get_task_slots(queries.sparkSession)
    candidate_rows = candidates.selectExpr(
        "item", "vector", "1 AS side", "double(NULL) AS floor", "true AS offers"
    )
    with changed_settings(spark, _BLOCK_FILE_CONF):
        candidate_blocks = materialize(
            candidate_rows.mapInArrow(serialize_candidates, _BLOCK_SCHEMA)
        )
    (n_candidates,) = candidate_blocks.selectExpr("coalesce(sum(n_rows), 0)").first()
    n_queries = queries.count()
    n_waves = math.ceil(n_queries / block_rows / n_slots)
    n_blocks = max(
        1, min(n_waves * n_slots, math.ceil(n_queries / min(block_rows, STRIP_ROWS)))
    )
    n_lanes = max(1, n_slots // n_blocks, math.ceil(n_candidates / MAX_LANE_ROWS))

    query_blocks = (
        queries.selectExpr(
            "item", "vector", "0 AS side", "-1D AS floor", "false AS offers"
        )
        .repartition(n_blocks, F.xxhash64("item"))
        .mapInArrow(serialize_queries, _BLOCK_SCHEMA)
    )
    # This join needs no shuffle: each task buffers a right-side partition and streams the left.
    block_pairs = (
        candidate_blocks.selectExpr("block AS offered")
        .coalesce(n_lanes)
        .hint("shuffle_replicate_nl")
        .crossJoin(query_blocks.selectExpr("block AS asking"))
    )
    item_type = candidates.schema["item"].dataType.simpleString()
    schema = f"item {item_type}, neighbours array<struct<item: {item_type}, similarity: double>>"
    with changed_settings(spark, _ARROW_BATCH_CONF):
        neighbours = materialize(block_pairs.mapInArrow(search, schema))
    release(candidate_blocks)
    return neighbours if n_lanes == 1 else merge_lists(neighbours, k)


def _serialize_block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Serialize a block into a single row so Spark can pass it on without per-value conversion."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batches[0].schema) as writer:
        writer.write_table(pa.Table.from_batches(batches))
    block = pa.array([sink.getvalue().to_pybytes()], pa.binary())
    return pa.record_batch({"n_rows": [sum(map(len, batches))], "block": block})


def _deserialize_block(block: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(block.as_buffer()).read_all()


def _drop_self_matches(
    batch: pa.RecordBatch, k: int, round_scores: bool
) -> pa.RecordBatch:
    """Return ``(item, neighbours)`` with self-matches removed and each list truncated to ``k``."""
    row_indices = np.repeat(np.arange(len(batch)), batch["neighbours"].value_lengths())
    items, similarities = batch["neighbours"].flatten().flatten()
    non_self = np.flatnonzero(
        np.array(pc.not_equal(items, batch["item"].take(row_indices)))
    )
    lengths = np.bincount(row_indices[non_self], minlength=len(batch))
    top_k = non_self[
        np.arange(len(non_self)) < np.repeat(lengths.cumsum() - lengths + k, lengths)
    ]
    scores = similarities.to_numpy()[top_k]
    if round_scores:
        scores = np.rint(scores * PRECISION) / PRECISION
    neighbours = as_lists(np.minimum(lengths, k), items.take(top_k), scores)
    return pa.record_batch({"item": batch["item"], "neighbours": neighbours})

"""Monte Carlo significance thresholds for the likelihood-ratio test."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geneweft.operators.lists import collect_sorted_list
from geneweft.operators.partitioning import hash_repartition

REPLICATES = 1000
QUANTILE = 0.95
# Number of sampled counts per block of work. An entity with many events spans many blocks.
DRAWS_PER_BLOCK = 250_000


def compute_critical_values(
    scores: DataFrame,
    entity_col: str,
    replicates: int = REPLICATES,
    quantile: float = QUANTILE,
    seed: int = 0,
) -> DataFrame:
    """Return ``n_entity``, ``n_events`` and the critical value ``crit_val`` for each entity.

    ``scores`` has one row per entity-event pair, with the cells ``a`` to ``d``. Each replicate
    samples the entity's cases across its events from a multinomial weighted by overall event
    frequency and keeps the maximum score; ``crit_val`` is the ``quantile`` of these maxima.

    Events with the same marginal total are interchangeable, so an entity is represented by a
    histogram of margins. Distinct margins sum to at most the table size, so the histogram's length
    is below the square root of twice that size. Sampling depends only on ``seed`` and the entity,
    not on row order, partitioning or task retries.
    """
    if replicates < 1 or not 0 <= quantile <= 1:
        raise ValueError(
            "replicates must be positive and quantile must lie between 0 and 1"
        )
    histograms = (
        scores.selectExpr(
            entity_col, "a + c AS n_entity", "a + b + c + d AS total", "a + b AS margin"
        )
        .groupBy(entity_col, "n_entity", "total", "margin")
        .agg(F.count("*").alias("events"))
        .groupBy(entity_col, "n_entity", "total")
        .agg(
            collect_sorted_list(F.struct("margin", "events")).alias("histogram"),
            F.sum("events").alias("n_events"),
        )
    )
    block_size = f"greatest(1, {DRAWS_PER_BLOCK} DIV n_events)"
    blocks = histograms.selectExpr(
        "*", f"explode(sequence(0, {replicates - 1}, {block_size})) AS start"
    ).selectExpr(
        entity_col,
        "n_entity",
        "n_events",
        "total",
        "histogram",
        f"least({block_size}, {replicates} - start) AS replicates",
        f"xxhash64({int(seed)}L, {entity_col}, start) AS block_seed",
    )
    group_cols = [entity_col, "n_entity", "n_events"]
    schema = f"{blocks.select(*group_cols).schema.toDDL()}, maxima array<double>"

    def resample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(group_cols).append_column(
                "maxima", _resample_blocks(batch)
            )

    return (
        hash_repartition(blocks, "block_seed")
        .mapInArrow(resample, schema)
        .groupBy(*group_cols)
        .agg(F.sort_array(F.flatten(F.collect_list("maxima"))).alias("maxima"))
        .select(
            *group_cols,
            F.col("maxima")[round(quantile * (replicates - 1))].alias("crit_val"),
        )
    )


def _resample_blocks(batch: pa.RecordBatch) -> pa.Array:
    maxima = []
    block_params = batch.select(
        ["n_entity", "total", "replicates", "block_seed"]
    ).to_pylist()
    for block, histogram in zip(block_params, batch["histogram"]):
        margins, event_counts = (
            column.to_numpy() for column in histogram.values.flatten()
        )
        rng = np.random.default_rng(block["block_seed"] % 2**64)
        maxima.append(
            simulate_max_scores(
                np.repeat(margins, event_counts),
                block["n_entity"],
                block["total"],
                block["replicates"],
                rng,
            )
        )
    return pa.array(maxima, pa.list_(pa.float64()))


def simulate_max_scores(
    margins: np.ndarray,
    cases: int,
    total: int,
    replicates: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Return the maximum score of each multinomial replicate, treating undefined scores as 0."""
    hits = rng.multinomial(cases, margins / margins.sum(), size=replicates).astype(
        float
    )
    misses = cases - hits
    with np.errstate(divide="ignore", invalid="ignore"):
        scores = (
            hits * np.log(hits / margins)
            + misses * np.log(misses / (total - margins))
            - cases * np.log(cases / total)
        )
    return np.where(np.isfinite(scores), scores, 0.0).max(axis=1)

"""Evaluate hyperparameters by how many held-out associations the nearest neighbours recover."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geneweft.operators.joins import join_lookup
from geneweft.operators.skipgram import SkipGram
from geneweft.plans.similarity.subjects import (
    SUBJECT_NEIGHBOURS,
    SUBJECT_TRAINING,
    build_association_triples,
    complete,
    embed_subjects,
)
from geneweft.plans.similarity.synonyms import counted, with_synonyms
from geneweft.sources import files
from geneweft.sources.jsonl import write_dataset
from geneweft.sources.scratch import materialize, scratch_path
from geneweft.sources.tables import ASSOCIATIONS_TABLE

# Deterministic hash-based split that holds out about 3/16 of the pairs.
_HOLDOUT_PREDICATE = (
    "left(sha2(concat(subject, '|', object), 256), 1) IN ('0', '1', '2')"
)


def evaluate_holdout(
    triples: DataFrame, estimator: SkipGram, min_df: int, k: int
) -> DataFrame:
    """Return ``(subject, n_train, n_heldout, synonyms, n_synonyms, n_recovered)`` per subject.

    Object counts are distinct. A held-out object is recovered if it is paired with one of the
    subject's synonyms in the training set. Weighting and training both exclude held-out triples.
    """
    split_triples = materialize(
        complete(triples).withColumn("held_out", F.expr(_HOLDOUT_PREDICATE))
    )
    model = embed_subjects(split_triples.filter("NOT held_out"), estimator, min_df)
    pairs = split_triples.select("subject", "object", "held_out").distinct()
    subject_counts = pairs.groupBy("subject").agg(
        F.expr("count_if(NOT held_out) AS n_train"),
        F.expr("count_if(held_out) AS n_heldout"),
    )
    subject_synonyms = materialize(
        counted(with_synonyms(subject_counts, "subject", model, k))
    )

    neighbours = subject_synonyms.selectExpr("subject", "synonyms.item AS peers")
    train_pairs = pairs.filter("NOT held_out").selectExpr("subject AS peer", "object")
    recovered_counts = (
        join_lookup(pairs.filter("held_out"), neighbours, "subject")
        .selectExpr("subject", "object", "explode(peers) AS peer")
        .join(train_pairs, ["peer", "object"], "left_semi")
        .groupBy("subject")
        .agg(F.count_distinct("object").alias("n_recovered"))
    )
    return subject_synonyms.join(recovered_counts, "subject", "left").fillna(
        0, "n_recovered"
    )


def write_holdout_check(
    spark: SparkSession,
    associations: str,
    output: str,
    window: int = 20,
    min_count: int = 1,
    min_df: int = 2,
    neighbours: int = SUBJECT_NEIGHBOURS,
    passes: int = SkipGram.passes,
    seed: int = SkipGram.seed,
) -> DataFrame:
    """Evaluate target similarity on held-out direct associations and write the recovery counts."""
    files.require_absent(spark, output)
    triples = build_association_triples(
        ASSOCIATIONS_TABLE.read(spark, associations).filter("is_direct")
    )
    estimator = SkipGram(
        SUBJECT_TRAINING.dimensions, window, min_count, passes, seed=seed
    )
    return write_dataset(
        evaluate_holdout(triples, estimator, min_df, neighbours), output
    )


def similarity_holdout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the held-out diseases recovered by each target's 20 nearest neighbours."""
    associations_path = ASSOCIATIONS_TABLE.locate(spark, data_dir)
    return write_holdout_check(spark, associations_path, scratch_path(spark, "holdout"))

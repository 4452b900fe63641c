"""Learn subject similarity from arbitrary ``(subject, object, score)`` triples.

Subjects are grouped into one basket per object. Sorting a basket by score times TF-IDF makes
subjects with similar weights adjacent, and subjects with similar contexts get similar embeddings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geneweft.operators import segments
from geneweft.operators.contingency import filter_over_reported
from geneweft.operators.lists import collect_structs_by_group
from geneweft.operators.skipgram import SkipGram
from geneweft.operators.weighting import (
    compute_term_frequencies,
    tf_idf,
    weight_by_tf_idf,
)
from geneweft.plans.evidence.records import select_linked_evidence
from geneweft.plans.safety.reports import load_signal_inputs
from geneweft.plans.safety.signals import score_drugs
from geneweft.plans.similarity.synonyms import (
    counted,
    find_synonyms,
    save_model,
    with_synonyms,
)
from geneweft.sources import files
from geneweft.sources.jsonl import write_dataset
from geneweft.sources.scratch import materialize, scratch_path
from geneweft.sources.tables import ASSOCIATIONS_TABLE, EVIDENCE, TRIPLES_TABLE

SUBJECT_TRAINING = SkipGram(dimensions=100, window=5)
SUBJECT_NEIGHBOURS = 20
# Minimum number of reports for a reaction to be included in a drug's side-effect profile.
MIN_PROFILE_REPORTS = 2


def build_association_triples(associations: DataFrame) -> DataFrame:
    """Map direct and indirect associations to triples of target, disease and score."""
    return associations.selectExpr(
        "target.id AS subject", "disease.id AS object", "harmonic_sum.overall AS score"
    )


def complete(triples: DataFrame) -> DataFrame:
    """Drop triples with a null subject, object or score."""
    return triples.filter(
        "subject IS NOT NULL AND object IS NOT NULL AND score IS NOT NULL"
    )


def _weight_triples(triples: DataFrame, min_df: int = 1) -> DataFrame:
    return weight_by_tf_idf(complete(triples), "object", "subject", "score", min_df)


def rank_subjects(triples: DataFrame) -> DataFrame:
    """Return each object's top weight and ``subjects`` (one per triple) by descending weight."""
    weighted = _weight_triples(triples).selectExpr(
        "object", "-weight AS place", "subject", "weight"
    )
    baskets = collect_structs_by_group(
        weighted, "object", ["place", "subject", "weight"], "ranked"
    )
    return baskets.selectExpr(
        "object",
        "ranked.subject AS subjects",
        "size(ranked) AS n_subjects",
        "ranked[0].weight AS top_weight",
    )


def embed_subjects(
    triples: DataFrame, estimator: SkipGram = SUBJECT_TRAINING, min_df: int = 1
) -> DataFrame:
    """Train ``(item, occurrences, vector)`` embeddings on the full ``rank_subjects`` sequences.

    Subjects that appear in fewer than ``min_df`` sequences are removed before training.
    """
    order_by = [F.desc("weight"), "subject"]
    weighted = _weight_triples(triples, min_df)
    corpus = segments.from_ordered_rows(
        weighted, "object", "subject", order_by, estimator.window
    )
    return estimator.fit(corpus)


def write_subject_similarity(
    spark: SparkSession,
    input_file: str,
    output: str,
    neighbours: int = SUBJECT_NEIGHBOURS,
    from_associations: bool = False,
    approximate: bool = False,
    passes: int = SkipGram.passes,
    seed: int = SkipGram.seed,
    window: int = SUBJECT_TRAINING.window,
    min_count: int = 1,
    min_df: int = 1,
) -> DataFrame:
    """Train subject embeddings and write each subject's nearest neighbours.

    The input contains triples, or an association dump if ``from_associations`` is set. A subject
    is embedded if it occurs at least ``min_count`` times and with at least ``min_df`` objects.
    """
    files.require_absent(spark, output)
    if from_associations:
        triples = build_association_triples(ASSOCIATIONS_TABLE.read(spark, input_file))
    else:
        triples = TRIPLES_TABLE.read(spark, input_file)
    estimator = SkipGram(
        SUBJECT_TRAINING.dimensions, window, min_count, passes, seed=seed
    )
    model = embed_subjects(triples, estimator, min_df)
    synonyms = find_synonyms(model, neighbours, approximate)
    return write_dataset(synonyms.toDF("subject", "subject_synonyms"), output)


def _load_evidence_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    evidence = select_linked_evidence(EVIDENCE.load(spark, data_dir))
    return evidence.selectExpr("disease_id AS basket", "target_id AS item")


def basket_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the term frequency of each target in each disease's evidence."""
    return compute_term_frequencies(
        _load_evidence_baskets(spark, data_dir), "basket", "item"
    )


def basket_tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF weight of each target in each disease's evidence."""
    return tf_idf(_load_evidence_baskets(spark, data_dir), "basket", "item", min_df=2)


def ranked_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequences: each disease's targets ranked by score times TF-IDF."""
    return rank_subjects(
        build_association_triples(ASSOCIATIONS_TABLE.load(spark, data_dir))
    )


def subject_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an embedding for each associated target, read back from the saved model."""
    vectors = embed_subjects(
        build_association_triples(ASSOCIATIONS_TABLE.load(spark, data_dir))
    )
    saved_model = save_model(vectors, scratch_path(spark, "model"))
    return saved_model.withColumn("vector", F.col("vector").cast("array<double>"))


def subject_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target's 20 nearest neighbours, learned from ranked disease associations."""
    paths = ASSOCIATIONS_TABLE.locate(spark, data_dir), scratch_path(spark, "synonyms")
    synonyms = write_subject_similarity(spark, *paths, from_associations=True)
    return counted(synonyms, "subject_synonyms")


def drug_similarity_by_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find drugs with similar side-effect profiles, learned from their over-reported reactions."""
    signals = filter_over_reported(score_drugs(*load_signal_inputs(spark, data_dir)))
    triples = signals.filter(F.col("a") >= MIN_PROFILE_REPORTS).selectExpr(
        "drug_id AS subject", "reaction AS object", "llr AS score"
    )
    model = embed_subjects(materialize(triples))
    drugs = model.selectExpr("item AS drug_id", "occurrences AS n_reactions")
    return counted(with_synonyms(drugs, "drug_id", model, SUBJECT_NEIGHBOURS))

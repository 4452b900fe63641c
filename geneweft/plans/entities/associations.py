"""Scored associations between targets and diseases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from geneweft.functions.arrays import order_by_score, scale_scores
from geneweft.operators.reshape import flatten_and_sanitize
from geneweft.operators.weighting import inverse_document_frequency
from geneweft.sources.jsonl import write_dataset
from geneweft.sources.tables import (
    ASSOCIATIONS_TABLE,
    OPEN_ASSOCIATIONS_TABLE,
    is_parquet,
)

# Associations that score below this are treated as noise.
MIN_SCORE = 0.1
# Association fields excluded from exports.
EXCLUDED_FIELDS = ("id", "private", "_private")
TOP_K_SOURCES = 3


def filter_direct(associations: DataFrame) -> DataFrame:
    """Return direct associations as ``(score, target_id, disease_id, target_name, disease_name)``."""
    return associations.filter("is_direct").selectExpr(
        "harmonic_sum.overall AS score",
        "target.id AS target_id",
        "disease.id AS disease_id",
        "target.gene_info.symbol AS target_name",
        "disease.efo_info.label AS disease_name",
    )


def filter_direct_by_score(
    associations: DataFrame, inclusive: bool, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return direct associations with non-null ids and a score above ``min_score``.

    With ``inclusive``, scores equal to the threshold are also kept. Analyses that group targets use
    an exclusive threshold, while those that group diseases use an inclusive one.
    """
    score_filter = f"score {'>=' if inclusive else '>'} {float(min_score)}D"
    return (
        filter_direct(associations)
        .filter(score_filter)
        .dropna(subset=["target_id", "disease_id"])
    )


def with_scores(associations: DataFrame) -> DataFrame:
    """Add scores and target and disease names as top-level columns, and drop ``EXCLUDED_FIELDS``."""
    return associations.drop(*EXCLUDED_FIELDS).selectExpr(
        "*",
        "harmonic_sum.overall AS score",
        "target.gene_info.symbol AS target_name",
        "disease.efo_info.label AS disease_name",
        "harmonic_sum.datasources AS score_datasource",
        "harmonic_sum.datatypes AS score_datatype",
    )


def get_top_sources(associations: DataFrame, k: int = TOP_K_SOURCES) -> DataFrame:
    """Return ``(id, sources)`` with the top ``k`` data sources per association, highest first.

    Scores are weighted by inverse document frequency, so a source that supports nearly every
    association does not always rank first. Sources without a positive weight are excluded.
    """
    source_names = associations.select("harmonic_sum.datasources.*").columns
    scores = [F.col("harmonic_sum.datasources")[name] for name in source_names]
    idf_exprs = (
        inverse_document_frequency(F.count("*"), F.count_if(score > 0))
        for score in scores
    )
    with_idf = associations.withColumn(
        "rarities", associations.agg(F.array(*idf_exprs)).scalar()
    )
    weights = scale_scores(F.array(*scores), "rarities")
    n_sources = F.least(F.lit(k), F.size(F.filter(weights, lambda weight: weight > 0)))
    ranked_sources = order_by_score(F.lit(source_names), weights)
    return with_idf.select("id", F.slice(ranked_sources, 1, n_sources).alias("sources"))


def source_scores(associations: DataFrame) -> DataFrame:
    """Unpivot non-null scores into ``(id, target_id, disease_id, kind, name, score)`` rows.

    ``kind`` is datasource or datatype. Either group of scores may be a struct or a map.
    """

    def build_score_struct(kind: str) -> Column:
        scores = F.col(f"harmonic_sum.{kind}s")
        data_type = associations.select(scores).schema[0].dataType
        if not isinstance(data_type, MapType):
            values = (scores[name].try_cast("double") for name in data_type.names)
            scores = F.map_from_arrays(F.lit(data_type.names), F.array(*values))
        return F.struct(F.lit(kind).alias("kind"), scores.alias("scores"))

    pair_columns = F.col("target.id").alias("target_id"), F.col("disease.id").alias(
        "disease_id"
    )
    scores_by_kind = F.inline(
        F.array(build_score_struct("datasource"), build_score_struct("datatype"))
    )
    return (
        associations.select("id", *pair_columns, scores_by_kind)
        .selectExpr("* EXCEPT (scores)", "explode(scores) AS (name, score)")
        .filter("score IS NOT NULL")
    )


def write_source_scores(
    spark: SparkSession, associations: str, output: str
) -> DataFrame:
    """Write the scores of every data source and data type in an association dump in long format.

    Scores are read as maps, so a single pass captures even a source that appears in only one record.
    """
    records = OPEN_ASSOCIATIONS_TABLE.read(
        spark, associations, infer_schema=is_parquet(associations)
    )
    return write_dataset(source_scores(records), output)


def direct_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return direct target-disease associations with their scores."""
    return filter_direct(ASSOCIATIONS_TABLE.load(spark, data_dir))


def association_scores_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all direct and inherited associations with overall, per-source and per-type scores."""
    return flatten_and_sanitize(
        with_scores(ASSOCIATIONS_TABLE.load(spark, data_dir, infer_schema=True))
    )


def association_leading_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three data sources per association by IDF-weighted score."""
    return get_top_sources(ASSOCIATIONS_TABLE.load(spark, data_dir, infer_schema=True))

"""Diseases and their hierarchy, stored in each record as paths from the root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geneweft.functions.arrays import append, flatten_distinct
from geneweft.functions.text import last_segment
from geneweft.operators.joins import join_lookup
from geneweft.operators.lists import collect_distinct_by_group, unnest
from geneweft.sources.tables import DISEASES_TABLE

# Disease fields excluded from exports.
EXCLUDED_FIELDS = ("paths", "path", "private", "_private")


def with_disease_id(
    diseases: DataFrame, output_column: str = "disease_id"
) -> DataFrame:
    """Add the disease id (the last segment of its URI), which is the join key to other dumps."""
    return diseases.withColumn(output_column, last_segment("code"))


def extract_hierarchy(diseases: DataFrame) -> DataFrame:
    """Return ``(id, label, ancestors, areas)`` with each disease's ancestors and therapeutic areas."""
    return with_disease_id(diseases, "id").select(
        "id",
        "label",
        flatten_distinct("path_codes").alias("ancestors"),
        F.col("therapeutic_labels").alias("areas"),
    )


def explode_hierarchy(hierarchy: DataFrame) -> DataFrame:
    """Explode ``extract_hierarchy`` output to one row per ``path_code`` and ``therapeutic_label``."""
    return unnest(
        unnest(hierarchy, "ancestors", "path_code"), "areas", "therapeutic_label"
    )


def build_ancestor_rows(diseases: DataFrame) -> DataFrame:
    """Return ``(id, label, path_code, therapeutic_label)`` per distinct ancestor and listed area."""
    return explode_hierarchy(extract_hierarchy(diseases))


def build_transitive_closure(diseases: DataFrame) -> DataFrame:
    """Return distinct ``(ancestor, descendant)`` pairs with their minimum stored-path ``distance``."""
    return (
        with_disease_id(diseases, "descendant")
        .selectExpr("descendant", "explode(path_codes) AS path")
        .selectExpr("descendant", "posexplode(reverse(path)) AS (distance, ancestor)")
        .filter("ancestor IS NOT NULL")
        .groupBy("ancestor", "descendant")
        .agg(F.min("distance").alias("distance"))
    )


def with_relatives(diseases: DataFrame) -> DataFrame:
    """Add ``disease__id``, ``ancestors`` and ``descendants``; drop diseases that appear in no path.

    For a top-level area, ``descendants`` holds every disease below it. Analyses use
    ``build_transitive_closure`` instead, which returns the same data in fixed-size rows.
    """
    records = with_disease_id(
        diseases.drop(*EXCLUDED_FIELDS), "disease__id"
    ).withColumn("ancestors", flatten_distinct("path_codes"))
    ancestor_pairs = records.selectExpr(
        "disease__id AS descendant", "explode(ancestors) AS disease__id"
    )
    descendants = collect_distinct_by_group(
        ancestor_pairs, "disease__id", "descendant", "descendants"
    )
    return join_lookup(records, descendants, "disease__id")


def disease_ancestor_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each disease into one row per ancestor and therapeutic area."""
    return build_ancestor_rows(DISEASES_TABLE.load(spark, data_dir))


def disease_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every ancestor-descendant pair in the disease hierarchy with its distance."""
    return build_transitive_closure(DISEASES_TABLE.load(spark, data_dir))


def disease_list_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each disease's own label and id to its search arrays so it is searchable by both."""
    return DISEASES_TABLE.load(spark, data_dir).select(
        "code",
        append("therapeutic_labels", F.col("label")).alias("search_labels"),
        append("path_codes", F.array(last_segment("code"))).alias("search_paths"),
    )

"""Import saved MLlib ``Word2Vec`` models to serve lookups without retraining.

A model directory contains one line of JSON in ``metadata/`` and ``(word, vector)`` Parquet files
in ``data/``. MLlib's loader collects all vectors to the driver; here they stay in a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geneweft.operators.neighbours import usable_vectors
from geneweft.plans.similarity.synonyms import load_model, save_model
from geneweft.sources import files
from geneweft.sources.jsonl import read_jsonl

_METADATA_SCHEMA = (
    "paramMap struct<vectorSize: int>, defaultParamMap struct<vectorSize: int>"
)


def read_vector_size(spark: SparkSession, model_dir: str) -> int:
    """Read ``vectorSize`` from the model metadata, falling back to its default if unset."""
    metadata = read_jsonl(
        spark, files.join_path(model_dir, "metadata"), _METADATA_SCHEMA
    )
    size = F.coalesce("paramMap.vectorSize", "defaultParamMap.vectorSize")
    min_size, max_size = metadata.agg(F.min(size), F.max(size)).first()
    if min_size is None or min_size != max_size or min_size < 1:
        raise ValueError(
            f"the metadata in {model_dir} does not state one positive vectorSize"
        )
    return min_size


def write_imported_model(
    spark: SparkSession, legacy_model: str, output: str
) -> DataFrame:
    """Convert a saved MLlib Word2Vec model to the format used by the similarity jobs.

    A word's vector is imported unchanged if its length matches the metadata and its elements are
    all finite and not all zero. The source directory is not modified.

    Returns (item, imported, vector) for every word, with vectors read back from the new model.
    """
    files.require_absent(spark, output)
    dimensions = read_vector_size(spark, legacy_model)
    reader = spark.read.schema("word string, vector array<float>")
    word_vectors = reader.parquet(
        files.join_path(legacy_model, "data")
    ).withColumnRenamed("word", "item")
    valid_vectors = usable_vectors(word_vectors.filter("item IS NOT NULL"), dimensions)
    # MLlib does not save word counts.
    save_model(
        valid_vectors.selectExpr("item", "bigint(NULL) AS occurrences", "vector"),
        output,
    )
    return (
        word_vectors.select("item")
        .join(load_model(spark, output), "item", "left")
        .selectExpr(
            "item", "vector IS NOT NULL AS imported", "CAST(vector AS array<double>)"
        )
    )

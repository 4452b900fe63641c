"""Pipeline that turns raw documents into token files for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the corpus directory used to load the benchmark and train models. All stages but the
last return only the ``documents`` columns, unchanged. Every column is nullable, texts are never
truncated, and empty input produces empty output. Unless a stage says otherwise, duplicate rows are
kept or dropped together, and every copy is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geneweft.llm.corpus import BENCHMARK, DOCUMENT_COLUMNS, DOCUMENTS
from geneweft.llm.decontamination import drop_contaminated
from geneweft.llm.jaccard_join import drop_near_duplicates
from geneweft.llm.mixing import Mixture, resample
from geneweft.llm.queries import encode_and_index, language_classifier, toxicity_model
from geneweft.sources.scratch import materialize, release

# Mixing runs after deduplication, so languages are only downsampled, never upsampled.
# Only as much is dropped as balancing requires: at most 30% of the tokens, and far less for
# languages with under 10% of the tokens. Unlisted languages get the lowest weight.
MIXTURE = Mixture(
    {"en": 55, "de": 17, "fr": 17, "es": 11},
    other_weight=11,
    budget=None,
    max_rate=1.0,
    least_share=0.7,
    sizeable_share=0.1,
)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose own text has a toxicity score >= 0.5. Null text is scored as empty."""
    return toxicity_model(spark, sf_dir).drop_toxic(docs.select(*DOCUMENT_COLUMNS))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest id per duplicate group. Texts with no words are all kept."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose own text overlaps the benchmark. Rows with null text are kept."""
    return drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), BENCHMARK.load(spark, sf_dir)
    )


def balance_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample to ``MIXTURE``. Rows with the same id, including null, are sampled together."""
    return resample(
        docs.select(*DOCUMENT_COLUMNS), language_classifier(spark, sf_dir), MIXTURE
    )


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows to token files and read back their index. Null text is treated as empty."""
    return encode_and_index(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", balance_languages),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = DOCUMENTS.load(spark, sf_dir)
    to_release = []
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        release(*to_release)
        to_release = [docs]
    return docs

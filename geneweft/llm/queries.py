"""Queries that run the operators on a corpus directory's tables with production settings."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geneweft.llm.batches import configure_small_batches
from geneweft.llm.corpus import BENCHMARK, DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from geneweft.llm.decontamination import find_contamination
from geneweft.llm.domains import DomainClassifier
from geneweft.llm.embedding_dedup import group_similar_embeddings
from geneweft.llm.jaccard_join import group_by_jaccard
from geneweft.llm.licenses import scan_licenses
from geneweft.llm.line_dedup import drop_repeated_lines
from geneweft.llm.mixing import fit_rates
from geneweft.llm.pii import derive_corpus_secret, replace_personal_data
from geneweft.llm.token_alignment import align_corpus
from geneweft.llm.token_files import read_checksums, tokenizer_path, write_token_files
from geneweft.llm.tokenizer_pair import TokenizerPair
from geneweft.llm.toxicity import ToxicityModel, held_out
from geneweft.llm.url_filter import (
    ALLOW,
    BLOCK,
    DEFAULT_BLOCK_RULES,
    classify_urls,
    build_site_rules,
)
from geneweft.sources.scratch import scratch_path

END_OF_DOCUMENT = 2
# Session config keys for the PII surrogate secret and a new output directory for token files.
SECRET_CONF_KEY = "spark.geneweft.pii.secret"
TOKEN_DIR_CONF_KEY = "spark.geneweft.tokens.dir"
# Explicit site allow and block rules, as (verdict, host, path).
SITE_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)

# DuckDB equivalents of the queries expressible in SQL. They read views named after the tables.
NEAR_DUPLICATES_SQL = (
    Path(__file__).with_name("near_duplicate_documents.sql").read_text("utf-8")
)
CONTAMINATION_SQL = (
    Path(__file__).with_name("benchmark_contamination.sql").read_text("utf-8")
)
URL_VERDICTS_SQL = Path(__file__).with_name("url_verdicts.sql").read_text("utf-8")


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents with PII replaced by surrogates."""
    return pseudonymize(DOCUMENTS.load(spark, data_dir))


def pseudonymize(docs: DataFrame) -> DataFrame:
    """Replace PII using the session's secret, falling back to one derived from the corpus.

    Configure a secret to keep surrogates stable when the corpus changes.
    """
    secret = docs.sparkSession.conf.get(SECRET_CONF_KEY, None) or derive_corpus_secret(
        docs
    )
    return replace_personal_data(docs, secret)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents with exact and near duplicates of earlier lines removed."""
    return drop_repeated_lines(DOCUMENTS.load(spark, data_dir))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and read back each one's location, length and checksum."""
    return encode_and_index(DOCUMENTS.load(spark, data_dir))


def encode_and_index(docs: DataFrame) -> DataFrame:
    """Build ``token_file_index`` for ``docs``. Files are temporary unless a directory is set."""
    spark = docs.sparkSession
    output_dir = spark.conf.get(TOKEN_DIR_CONF_KEY, None) or scratch_path(
        spark, "tokens"
    )
    write_token_files(docs, output_dir, tokenizer_path(), END_OF_DOCUMENT)
    return read_checksums(spark, output_dir)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the corpus documents, excluding held-out labels."""
    configure_small_batches(spark)
    train_labels = LABELS.load(spark, data_dir).filter(~held_out())
    return ToxicityModel.fit(DOCUMENTS.load(spark, data_dir), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability as ``(doc_id, held_out, score, predicted)``."""
    scores = toxicity_model(spark, data_dir).score(DOCUMENTS.load(spark, data_dir))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select("doc_id", held_out().alias("held_out"), "score", predicted)


def language_classifier(spark: SparkSession, data_dir: str) -> DomainClassifier:
    """Train a domain classifier using each document's ``lang`` as its label."""
    documents = DOCUMENTS.load(spark, data_dir)
    return DomainClassifier.fit(documents, documents.select("doc_id", "lang"), "lang")


def language_mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document sampling rates that upsample rare languages at constant corpus size."""
    return fit_rates(
        DOCUMENTS.load(spark, data_dir), language_classifier(spark, data_dir)
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license notices found in each document."""
    return scan_licenses(DOCUMENTS.load(spark, data_dir))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links and connected component at a cosine threshold of 0.9."""
    return group_similar_embeddings(EMBEDDINGS.load(spark, data_dir))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's links and connected component (word 5-gram Jaccard threshold 0.8)."""
    return group_by_jaccard(DOCUMENTS.load(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    contamination = find_contamination(
        DOCUMENTS.load(spark, data_dir), BENCHMARK.load(spark, data_dir)
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def tokenizer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, hashing the ``groups`` column."""
    configure_small_batches(spark)
    tokenizers = TokenizerPair.load(
        spark, tokenizer_path(), tokenizer_path("piece_bpe_32k.model")
    )
    aligned = align_corpus(DOCUMENTS.load(spark, data_dir), tokenizers)
    digest = F.expr("if(groups = '', '', sha2(groups, 256))")
    return aligned.withColumn("groups_sha256", digest).drop("groups")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify pages by ``SITE_RULES``, falling back to default block rules with null ``rule``."""
    site_rules = build_site_rules(SITE_RULES)
    classified = classify_urls(
        PAGES.load(spark, data_dir), [*site_rules, *DEFAULT_BLOCK_RULES]
    )
    matched_site_rule = F.col("rule").isin([rule.name for rule in site_rules])
    return classified.withColumn("rule", F.when(matched_site_rule, F.col("rule")))

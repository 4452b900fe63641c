"""``python -m geneweft.llm``: run an operator on Parquet input, writing a new Parquet directory."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from geneweft.cli import main
from geneweft.llm.chat import format_conversations
from geneweft.llm.decontamination import drop_contaminated
from geneweft.llm.domains import DomainClassifier
from geneweft.llm.embedding_dedup import group_similar_embeddings
from geneweft.llm.jaccard_join import drop_near_duplicates
from geneweft.llm.licenses import scan_licenses
from geneweft.llm.line_dedup import LineSimilarity, drop_repeated_lines
from geneweft.llm.mixing import Mixture, resample
from geneweft.llm.queries import END_OF_DOCUMENT, pseudonymize
from geneweft.llm.spelling_variants import group_variants, extract_word_occurrences
from geneweft.llm.token_alignment import TokenizedCorpus, count_pairs, score_alignments
from geneweft.llm.token_files import write_token_files
from geneweft.llm.tokenizer_pair import TokenizerPair
from geneweft.llm.toxicity import ToxicityModel
from geneweft.llm.url_filter import ALLOW, drop_blocked, parse_rules
from geneweft.sources import files


def _apply_operator(
    spark: SparkSession,
    source: str,
    output: str,
    operator: Callable[[DataFrame], DataFrame],
) -> None:
    with files.publishing(spark, output) as staging_dir:
        operator(spark.read.parquet(source)).write.parquet(staging_dir)


def replace_pii(spark: SparkSession, documents: str, output: str) -> None:
    """Replace PII with surrogate values, keyed by the spark.geneweft.pii.secret setting."""
    _apply_operator(spark, documents, output, pseudonymize)


def dedup_lines(
    spark: SparkSession, documents: str, output: str, threshold: float = 0.8
) -> None:
    """Remove lines that are exact or near duplicates of an earlier line."""
    similarity = LineSimilarity(threshold)
    _apply_operator(
        spark, documents, output, lambda docs: drop_repeated_lines(docs, similarity)
    )


def dedup_texts(
    spark: SparkSession, documents: str, output: str, threshold: float = 0.8
) -> None:
    """Keep one document per near-duplicate group."""
    _apply_operator(
        spark, documents, output, lambda docs: drop_near_duplicates(docs, threshold)
    )


def group_vectors(
    spark: SparkSession, vectors: str, output: str, threshold: float = 0.9
) -> None:
    """Assign each embedding to a near-duplicate group."""
    _apply_operator(
        spark, vectors, output, lambda df: group_similar_embeddings(df, threshold)
    )


def drop_toxic(spark: SparkSession, documents: str, labels: str, output: str) -> None:
    """Train a toxicity model on the labelled documents and drop documents it scores as toxic."""
    labels_df = spark.read.parquet(labels)
    _apply_operator(
        spark,
        documents,
        output,
        lambda docs: ToxicityModel.fit(docs, labels_df).drop_toxic(docs),
    )


def decontaminate(
    spark: SparkSession, documents: str, benchmark: str, output: str
) -> None:
    """Drop documents that overlap any benchmark item."""
    benchmark_df = spark.read.parquet(benchmark)
    _apply_operator(
        spark, documents, output, lambda docs: drop_contaminated(docs, benchmark_df)
    )


def find_licenses(spark: SparkSession, documents: str, output: str) -> None:
    """List the license notices in each document."""
    _apply_operator(spark, documents, output, scan_licenses)


def mix(
    spark: SparkSession,
    documents: str,
    labels: str,
    label_column: str,
    weights: Sequence[str],
    output: str,
    budget: float = Mixture.budget,
    max_rate: float = Mixture.max_rate,
) -> None:
    """Train a domain classifier on the labels and resample documents to weights such as en=3."""
    domain_weights = {
        name: float(weight)
        for name, weight in (entry.rsplit("=", 1) for entry in weights)
    }
    mixture = Mixture(domain_weights, budget=budget, max_rate=max_rate)

    def fit_and_resample(docs: DataFrame) -> DataFrame:
        classifier = DomainClassifier.fit(
            docs, spark.read.parquet(labels), label_column
        )
        return resample(docs, classifier, mixture)

    _apply_operator(spark, documents, output, fit_and_resample)


def format_chats(spark: SparkSession, events: str, output: str) -> None:
    """Replay a chat event log and render the conversations with their loss masks."""
    _apply_operator(spark, events, output, format_conversations)


def tokenize(
    spark: SparkSession,
    documents: str,
    tokenizer: str,
    output: str,
    end_id: int = END_OF_DOCUMENT,
) -> None:
    """Write the documents as flat files of token ids."""
    write_token_files(spark.read.parquet(documents), output, tokenizer, end_id)


def align_tokenizers(
    spark: SparkSession,
    documents: str,
    byte_level: str,
    sentencepiece: str,
    output: str,
) -> None:
    """Align two tokenizers, writing document scores to documents/ and id pair counts to pairs/."""
    with files.publishing(spark, output) as staging_dir:
        tokenizers = TokenizerPair.load(spark, byte_level, sentencepiece)
        tokens = TokenizedCorpus.of(spark.read.parquet(documents), tokenizers)
        counts = count_pairs(tokens)
        counts.table().write.parquet(files.join_path(staging_dir, "pairs"))
        score_alignments(tokens, counts).write.parquet(
            files.join_path(staging_dir, "documents")
        )


def group_spellings(
    spark: SparkSession,
    documents: str,
    output: str,
    min_length: int = 6,
    min_count: int = 5,
) -> None:
    """Map each word to a much more frequent spelling at edit distance 1, if there is one."""

    def build_variant_groups(docs: DataFrame) -> DataFrame:
        return group_variants(
            extract_word_occurrences(docs, min_length), min_length, min_count
        )

    _apply_operator(spark, documents, output, build_variant_groups)


def filter_urls(
    spark: SparkSession, pages: str, rules: str, output: str, default: str = ALLOW
) -> None:
    """Filter pages by URL using a rules file. Example rule: block *.example.com/ads/**"""
    url_rules = parse_rules(files.read_text(spark, rules))
    _apply_operator(
        spark,
        pages,
        output,
        lambda df: drop_blocked(df, url_rules, default, normalize=True),
    )


JOBS = {
    "replace-pii": replace_pii,
    "dedup-lines": dedup_lines,
    "dedup-texts": dedup_texts,
    "group-vectors": group_vectors,
    "drop-toxic": drop_toxic,
    "decontaminate": decontaminate,
    "find-licenses": find_licenses,
    "mix": mix,
    "format-chats": format_chats,
    "tokenize": tokenize,
    "align-tokenizers": align_tokenizers,
    "group-spellings": group_spellings,
    "filter-urls": filter_urls,
}

if __name__ == "__main__":
    main(jobs=JOBS)

"""A naive Bayes classifier for soft domain assignment, built on Spark SQL functions."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geneweft.llm.corpus import sample_labelled_texts
from geneweft.sources.scratch import materialize, release

# Fallback domain for all documents when there are no labels.
OTHER_DOMAIN = "other"
# Words are hashed into this many buckets, so the model takes a quarter of a megabyte per domain.
_NUM_BUCKETS = 1 << 15
# Models with more domains use a shuffle join, unless Spark broadcasts them automatically.
_BROADCAST_DOMAINS = 256


@dataclass(frozen=True)
class DomainClassifier:
    domains: tuple[str, ...]
    log_priors: tuple[float, ...]
    # One row per bucket, with the log-likelihood of its words in each domain.
    weights: DataFrame

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int = 20_000
    ) -> DomainClassifier:
        """Train on at most ``max_rows`` rows of ``(doc_id, label_col)``; each label is a domain."""
        sample_df = materialize(
            sample_labelled_texts(docs, labels, label_col, max_rows).selectExpr(
                "text", "string(label) label"
            )
        )
        doc_counts = dict(sample_df.groupBy("label").count().collect())
        domains = sorted(doc_counts) or [OTHER_DOMAIN]
        indexed_df = sample_df.withColumn(
            "domain", F.array_position(F.lit(domains), sample_df.label) - 1
        )
        counts_df = materialize(
            _explode_word_buckets(indexed_df, "domain")
            .groupBy("bucket")
            .agg(
                *(
                    F.count_if(F.col("domain") == k).alias(f"n{k}")
                    for k in range(len(domains))
                )
            )
            .dropna()
        )
        totals = counts_df.drop("bucket").groupBy().sum().first()
        smoothed_weights = (
            F.log((F.col(f"n{k}") + 0.1) / ((total or 0) + 0.1 * _NUM_BUCKETS)).alias(
                f"weight{k}"
            )
            for k, total in enumerate(totals)
        )
        release(sample_df)
        log_priors = tuple(math.log(doc_counts.get(domain, 1)) for domain in domains)
        return cls(
            tuple(domains), log_priors, counts_df.select("bucket", *smoothed_weights)
        )

    def posteriors(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, n_tokens, posterior)`` per id, with one probability per domain.

        Tokens are split on whitespace. Words are not independent, so the log-likelihood is divided
        by the square root of the token count; otherwise the posteriors would saturate at 0 or 1.
        """
        logits = [
            F.coalesce(F.sum(f"weight{k}") / F.sqrt(F.count("bucket") + 1), F.lit(0))
            + log_prior
            for k, log_prior in enumerate(self.log_priors)
        ]
        should_broadcast = len(self.domains) <= _BROADCAST_DOMAINS
        return (
            _explode_word_buckets(
                docs.selectExpr("bigint(doc_id) AS doc_id", "text"), "doc_id"
            )
            .join(
                F.broadcast(self.weights) if should_broadcast else self.weights,
                "bucket",
                "left",
            )
            .groupBy("doc_id")
            .agg(F.count("bucket").alias("n_tokens"), F.array(*logits).alias("logits"))
            .selectExpr(
                "*", "transform(logits, x -> exp(x - array_max(logits))) AS odds"
            )
            .selectExpr(
                "doc_id",
                "n_tokens",
                "transform(odds, x -> x / aggregate(odds, 0D, (total, y) -> total + y)) posterior",
            )
        )


def _explode_word_buckets(df: DataFrame, key_col: str) -> DataFrame:
    """Return ``(key_col, bucket)`` per word; a text with no words keeps a row with a null bucket."""
    words_df = df.select(
        key_col, F.explode_outer(F.split("text", r"\s+")).alias("word")
    )
    return words_df.selectExpr(
        key_col, f"if(word != '', hash(word) & {_NUM_BUCKETS - 1}, NULL) AS bucket"
    )

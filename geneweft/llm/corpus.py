"""Table definitions for a corpus directory, and helpers to select and identify documents."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geneweft.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
LABELS = Table("labels", None)
BENCHMARK = Table("benchmark", None)
EMBEDDINGS = Table("embeddings", None)
PAGES = Table("pages", "page_id bigint, url string, html string")
CONVERSATIONS = Table(
    "conversations", "conv_id bigint, turn bigint, role string, text string"
)


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, converting invalid UTF-8 to the replacement character."""
    text = F.make_valid_utf8(F.col("text").cast("string"))
    return docs.select(F.col("doc_id").cast("bigint"), text.alias("text"))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def row_key(id_column: str = "doc_id", content_column: str = "text") -> Column:
    """Build a non-null composite key that distinguishes rows even with duplicate or null IDs.

    The key sorts by ID, nulls last. Rows with the same ID and content have the same key.
    """
    # Match the key's type in materialized tables to avoid a cast and an extra shuffle in joins.
    key = F.struct(F.isnull(id_column), id_column, F.xxhash64(content_column))
    return key.cast("struct<unnamed: boolean, id: bigint, content_hash: bigint>").alias(
        "row_key"
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_column: str, max_rows: int
) -> DataFrame:
    """Return ``(text, label)`` for at most ``max_rows`` rows of ``labels``, sampled by ID hash.

    Rows with a null ID, label or text cannot be used for training and are dropped. The limit keeps
    the labels small enough to broadcast, which avoids shuffling the corpus.
    """
    sampled_labels = (
        labels.select(
            F.col("doc_id").cast("bigint"), F.col(label_column).alias("label")
        )
        .dropna()
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(max_rows)
    )
    return (
        select_texts(docs)
        .dropna()
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("text", "label")
    )

"""Helpers for generating synthetic test documents."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ba ke mi no ru sha te vo len dar gis é ña fu wy pol".split()
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row_key",
    "row",
    "key",
    "member",
    "score",
    "size",
    "line",
    "kept",
    "spans",
    "rate",
)


def words(rng: random.Random, n_words: int, syllables=SYLLABLES) -> list[str]:
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_text(rng: random.Random, n_words: int, syllables=SYLLABLES) -> str:
    return " ".join(words(rng, n_words, syllables))


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    tokens = text.split(" ")
    for i in rng.sample(range(len(tokens)), n_edits):
        tokens[i] = generate_text(rng, 1)
    return " ".join(tokens)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a two-partition ``(doc_id, text)`` DataFrame with extra, conflicting column names."""
    df = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(2)
    return with_conflicting_columns(df)


def components(n_nodes: int, edges) -> list[int]:
    """Label each node in ``range(n_nodes)`` with the smallest id in its connected component."""
    roots = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        if low != high:
            roots = [low if root == high else root for root in roots]
    return roots

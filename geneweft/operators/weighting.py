"""TF-IDF on ``(basket, item)`` rows. No vocabulary table is built, so vocabulary is unbounded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geneweft.operators.joins import join_lookup
from geneweft.sources.scratch import materialize


def inverse_document_frequency(
    n_baskets: Column, n_baskets_with_item: Column
) -> Column:
    """Return the smoothed inverse document frequency, which is 0 for an item in every basket."""
    return F.log((n_baskets + 1) / (n_baskets_with_item + 1))


def compute_term_frequencies(
    rows: DataFrame, basket_col: str, item_col: str
) -> DataFrame:
    """Return ``(basket, item, tf)``, where ``tf`` is the row count per basket and item."""
    return rows.groupBy(basket_col, item_col).agg(F.count("*").alias("tf"))


def tf_idf(
    rows: DataFrame, basket_col: str, item_col: str, min_df: int = 1
) -> DataFrame:
    """Return ``(basket, item, tf, df, idf, tf_idf)`` for items in at least ``min_df`` baskets.

    ``idf`` is ``ln((m + 1) / (df + 1))``, where ``m`` is the number of baskets before filtering.
    """
    term_frequencies = materialize(compute_term_frequencies(rows, basket_col, item_col))
    n_baskets = term_frequencies.agg(F.count_distinct(basket_col)).scalar()
    item_idf = (
        term_frequencies.groupBy(item_col)
        .agg(F.count("*").alias("df"))
        .filter(F.col("df") >= min_df)
        .withColumn("idf", inverse_document_frequency(n_baskets, F.col("df")))
    )
    return join_lookup(term_frequencies, item_idf, item_col).selectExpr(
        "*", "tf * idf AS tf_idf"
    )


def weight_by_tf_idf(
    rows: DataFrame, basket_col: str, item_col: str, score_col: str, min_df: int = 1
) -> DataFrame:
    """Return ``(basket, item, weight)`` as score times TF-IDF, dropping items below ``min_df``."""
    with_tf_idf = join_lookup(
        rows, tf_idf(rows, basket_col, item_col, min_df), [basket_col, item_col]
    )
    return with_tf_idf.selectExpr(
        basket_col, item_col, f"{score_col} * tf * idf AS weight"
    )

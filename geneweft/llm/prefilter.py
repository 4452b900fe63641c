"""Bloom filters for pruning a large table before a highly selective join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Caps the broadcast size. A saturated bitmap adds false positives but does not change the join.
_BITMAP_WORDS = 1 << 21


def bloom_semi_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` is in ``keys_df``, plus false positives, without shuffling ``df``."""
    return _bloom_join(df, keys_df, key, "left_semi")


def bloom_anti_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return exactly the rows that ``bloom_semi_join`` filters out."""
    return _bloom_join(df, keys_df, key, "left_anti")


def _bloom_join(df: DataFrame, keys_df: DataFrame, key: str, how: str) -> DataFrame:
    word_index = F.pmod(F.xxhash64(key), F.lit(_BITMAP_WORDS))
    bit_mask = F.expr(f"shiftleft(1L, hash({key}) & 63)")
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        bit_mask.bitwiseAND(F.col("_bits")) != 0
    )
    return df.join(F.broadcast(bitmap), might_contain, how)

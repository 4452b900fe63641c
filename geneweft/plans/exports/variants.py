"""Export sequence variants as sorted, compressed TSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geneweft.functions.origin import scan_row_id
from geneweft.operators.reshape import promote_struct_fields
from geneweft.sources.scratch import scratch_path
from geneweft.sources.tables import VARIANTS_TABLE
from geneweft.sources.text import read_tsv, write_sorted_tsv

STANDARD_CHROMOSOMES = (*(str(number) for number in range(1, 23)), "X", "Y", "MT")


def flatten_variants(variants: DataFrame) -> DataFrame:
    """Filter to the standard chromosomes and flatten the CADD scores and allele frequencies."""
    return promote_struct_fields(
        variants.filter(F.col("chr_id").isin(*STANDARD_CHROMOSOMES)), "cadd", "af"
    )


def write_variants(
    spark: SparkSession, variants: str, output: str, single_file: bool = False
) -> DataFrame:
    """Export Parquet variants as gzip TSV, sorted by chromosome name and then position."""
    flat_df = flatten_variants(spark.read.parquet(variants))
    write_sorted_tsv(
        flat_df, output, ["chr_id", "position"], single_file, scan_row_id()
    )
    return read_tsv(spark, output, flat_df.schema)


def export_variants_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the variants as TSV and read the output back."""
    return write_variants(
        spark, VARIANTS_TABLE.locate(spark, data_dir), scratch_path(spark, "variants")
    )

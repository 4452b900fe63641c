"""Genes: summary fields, process annotations and protein accessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geneweft.operators.reshape import promote_struct_fields
from geneweft.sources.tables import GENES_TABLE

# Marks a GO term as a biological process, as opposed to a molecular function or cellular component.
PROCESS_PREFIX = "P:"
# Structs whose fields are promoted to top-level columns in exports, and fields excluded from exports.
PROMOTED_STRUCTS = ("_private.facets", "tractability")
EXCLUDED_FIELDS = ("drugbank", "ortholog", "mouse_phenotypes", "reactome")


def summarize_genes(genes: DataFrame) -> DataFrame:
    """Select the summary fields ``(id, biotype, symbol, name, go)``."""
    return genes.selectExpr(
        "id", "biotype", "approved_symbol AS symbol", "approved_name AS name", "go"
    )


def widen_genes(genes: DataFrame) -> DataFrame:
    """Key genes by ``target__id`` for export, promoting facets and tractability to the top level."""
    promoted = promote_struct_fields(
        genes.withColumnRenamed("id", "target__id"), *PROMOTED_STRUCTS
    )
    return promoted.drop(*EXCLUDED_FIELDS)


def extract_process_annotations(genes: DataFrame) -> DataFrame:
    """Return one row per process annotation, with the summary fields, ``go_id`` and ``go_term``."""
    return (
        summarize_genes(genes)
        .withColumn("go", F.explode("go"))
        .selectExpr("* EXCEPT (go)", "go.id AS go_id", "go.value.term AS go_term")
        .filter(F.col("go_term").startswith(PROCESS_PREFIX))
    )


def extract_proteins(genes: DataFrame) -> DataFrame:
    """Return one ``(accession, id, symbol, hgnc_id)`` row per UniProt accession listed for a gene."""
    return genes.selectExpr(
        "explode(uniprot_accessions) AS accession",
        "id",
        "approved_symbol AS symbol",
        "hgnc_id",
    )


def gene_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gene's symbol, name, biotype and ontology annotations."""
    return summarize_genes(GENES_TABLE.load(spark, data_dir))


def gene_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return genes with search facets and tractability at the top level; deeper fields stay nested."""
    return widen_genes(GENES_TABLE.load(spark, data_dir))


def gene_process_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gene's biological process annotations with its summary fields."""
    return extract_process_annotations(GENES_TABLE.load(spark, data_dir))

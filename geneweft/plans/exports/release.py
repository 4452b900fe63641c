"""Export the flattened tables of a release, individually or as a full release."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geneweft.plans.entities.associations import with_scores
from geneweft.plans.entities.diseases import with_relatives
from geneweft.plans.entities.genes import widen_genes
from geneweft.plans.evidence.records import SOURCES, core_records
from geneweft.plans.exports.flat_tables import (
    flat_associations,
    flat_diseases,
    flat_evidence,
    flat_expression,
    flat_targets,
    nested_expression,
)
from geneweft.plans.network.interactions import adjacency, resolve_interactions
from geneweft.sources import files, jsonl
from geneweft.sources.scratch import scratch_path
from geneweft.sources.tables import (
    ASSOCIATIONS_TABLE,
    DISEASES_TABLE,
    EVIDENCE,
    EXPRESSION_TABLE,
    GENES_TABLE,
    INTERACTIONS_TABLE,
    Table,
)

RELEASE_DATASETS = ("targets", "diseases", "expression", "evidences")


@dataclass(frozen=True)
class ExportSpec:
    """The input tables and build function of an exported dataset.

    ``nested`` optionally maps the first input to its unflattened form, whose schema is also saved.
    """

    inputs: Sequence[Table]
    build: Callable[..., DataFrame]
    nested: Callable[[DataFrame], DataFrame] | None = None

    def write(
        self, inputs: Sequence[DataFrame], path: str, compress: bool = False
    ) -> DataFrame:
        schemas = (
            {jsonl.NESTED_SCHEMA_FILE: self.nested(inputs[0]).schema}
            if self.nested
            else {}
        )
        return jsonl.write_dataset(self.build(*inputs), path, schemas, compress)


def _build_export_specs(sources: Sequence[str] | None) -> dict[str, ExportSpec]:
    return {
        "targets": ExportSpec(
            [GENES_TABLE, INTERACTIONS_TABLE], flat_targets, widen_genes
        ),
        "diseases": ExportSpec([DISEASES_TABLE], flat_diseases, with_relatives),
        "expression": ExportSpec(
            [EXPRESSION_TABLE], flat_expression, nested_expression
        ),
        "evidences": ExportSpec(
            [EVIDENCE, DISEASES_TABLE],
            partial(flat_evidence, sources=sources),
            core_records,
        ),
        "associations": ExportSpec(
            [ASSOCIATIONS_TABLE, EVIDENCE, GENES_TABLE, DISEASES_TABLE],
            flat_associations,
            with_scores,
        ),
        "network_edges": ExportSpec(
            [INTERACTIONS_TABLE, GENES_TABLE], resolve_interactions
        ),
        "network_adjacency": ExportSpec([INTERACTIONS_TABLE, GENES_TABLE], adjacency),
    }


def write_exports(
    spark: SparkSession,
    data_dir: str,
    output: str,
    datasets: Sequence[str],
    sources: Sequence[str] | None = None,
    declared_only: bool = False,
    compress: bool = False,
) -> dict[str, DataFrame]:
    """Write each dataset as JSON Lines, with its schemas, to a directory named after it.

    Valid datasets are ``RELEASE_DATASETS``, associations, network_edges and network_adjacency.
    ``sources`` sets the evidence score columns; by default they are inferred from the data.
    All fields of a dump are exported unless ``declared_only`` skips the schema inference pass.
    ``compress`` gzips the output, which repeats long column names and whole records.
    """
    specs = _build_export_specs(sources)
    if unknown := [name for name in datasets if name not in specs]:
        raise ValueError(
            f"no dataset {', '.join(unknown)}; there are: {', '.join(specs)}"
        )
    files.require_absent(spark, *(files.join_path(output, name) for name in datasets))
    required_tables = {
        table.name: table for name in datasets for table in specs[name].inputs
    }
    loaded_dfs = {
        name: table.load_for_reuse(spark, data_dir, infer_schema=not declared_only)
        for name, table in required_tables.items()
    }
    exported_dfs = {}
    for name in datasets:
        inputs = [loaded_dfs[table.name] for table in specs[name].inputs]
        exported_dfs[name] = specs[name].write(
            inputs, files.join_path(output, name), compress
        )
    return exported_dfs


def write_release(
    spark: SparkSession,
    data_dir: str,
    output: str,
    datasets: Sequence[str] = RELEASE_DATASETS,
    sources: Sequence[str] | None = None,
    declared_only: bool = False,
    compress: bool = False,
) -> DataFrame:
    """Export a full release, skipping datasets already published by an interrupted run.

    Returns ``(dataset, n_rows, n_columns)``, computed from the output directories. ``compress``
    gzips the output.
    """
    output_paths = {name: files.join_path(output, name) for name in datasets}
    pending = [
        name
        for name, path in output_paths.items()
        if not jsonl.is_published(spark, path)
    ]
    write_exports(spark, data_dir, output, pending, sources, declared_only, compress)
    summaries = (
        jsonl.count_records(spark, path).select(
            F.lit(name).alias("dataset"),
            "n_rows",
            F.lit(len(jsonl.read_schema(spark, path))).alias("n_columns"),
        )
        for name, path in output_paths.items()
    )
    return reduce(DataFrame.unionByName, summaries)


def _export(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    output = scratch_path(spark, "export")
    exported_dfs = write_exports(
        spark, data_dir, output, [dataset], SOURCES, declared_only=True, compress=True
    )
    return exported_dfs[dataset]


def export_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the gene dump as a flat table, with each gene's interaction neighbourhood."""
    return _export(spark, data_dir, "targets")


def export_diseases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the disease dump as a flat table, with all ancestors and descendants."""
    return _export(spark, data_dir, "diseases")


def export_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the expression dump as a flat gene-by-tissue table."""
    return _export(spark, data_dir, "expression")


def export_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export evidence as a wide table, with a score column per source and the disease record."""
    return _export(spark, data_dir, "evidences")


def export_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export associations as a wide table, with their evidence scores, gene and disease."""
    return _export(spark, data_dir, "associations")


def export_network_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export protein interactions with both endpoints resolved to genes."""
    return _export(spark, data_dir, "network_edges")


def export_network_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the undirected gene network as an adjacency list with node degrees."""
    return _export(spark, data_dir, "network_adjacency")


def export_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export targets, diseases, expression and evidence, and return row and column counts."""
    output = scratch_path(spark, "release")
    return write_release(
        spark, data_dir, output, sources=SOURCES, declared_only=True, compress=True
    )

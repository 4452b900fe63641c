"""Detect duplicate evidence: records with the same identifying fields, regardless of id or file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from geneweft.functions.fingerprint import to_canonical_string, digest
from geneweft.operators.duplicates import with_duplicate_count
from geneweft.operators.reshape import quoted
from geneweft.sources import files, raw_records
from geneweft.sources.jsonl import read_jsonl, write_split_datasets
from geneweft.sources.scratch import materialize, scratch_path
from geneweft.sources.tables import AUDITED_EVIDENCE, EVIDENCE_TEXT, is_parquet

IDENTITY_COLUMN = "unique_association_fields"
OUTCOMES = ("uniques", "duplicates")
# Audit columns appended to every record.
AUDIT_COLUMN_TYPES = {
    **dict.fromkeys(("data_source", "data_type", "basename", "filename"), "string"),
    **{"hash_raw": "string", "hash_digest": "string", "copies": "long"},
}


def with_fingerprints(evidence: DataFrame) -> DataFrame:
    """Add ``hash_raw`` (the identifying fields as a canonical string) and its ``hash_digest``."""
    canonical_key = to_canonical_string(
        F.col(IDENTITY_COLUMN), evidence.schema[IDENTITY_COLUMN].dataType
    )
    return evidence.withColumn("hash_raw", canonical_key).withColumn(
        "hash_digest", digest("hash_raw")
    )


def drop_malformed_records(evidence: DataFrame) -> DataFrame:
    """Drop the lines that could not be parsed."""
    return evidence.filter("broken_line IS NULL").drop("broken_line")


def write_audit(
    spark: SparkSession, evidence: str, output: str, compress: bool = False
) -> None:
    """Split delivered evidence into uniques/ and duplicates/, dropping malformed lines.

    Every copy of a duplicated record goes to duplicates/; none is treated as the original. Records
    keep their input values and types, followed by data_source, data_type, the source file's basename
    and filename, hash_raw, hash_digest and, for duplicates, copies. An input field that conflicts
    with one of these names is renamed to delivered_<name>. Mixed-type fields are strings in the
    saved schema. ``compress`` gzips the records.
    """
    files.require_absent(
        spark, *(files.join_path(output, outcome) for outcome in OUTCOMES)
    )
    records, schema = (
        _read_parquet_records if is_parquet(evidence) else _read_jsonl_records
    )(spark, evidence)
    lines = with_duplicate_count(records, "hash_digest").select(
        F.expr("if(copies IS NULL, 'uniques', 'duplicates') AS part"),
        raw_records.append_json_fields(F.col("record"), list(AUDIT_COLUMN_TYPES)).alias(
            "json"
        ),
    )
    for name, data_type in AUDIT_COLUMN_TYPES.items():
        schema.add(name, data_type)
    write_split_datasets(lines, schema, OUTCOMES, output, compress)


def _build_audit_records(evidence: DataFrame, record: Column) -> DataFrame:
    """Return the JSON string of each well-formed ``record`` with its row-level audit columns."""
    audit_records = drop_malformed_records(evidence).select(
        record.alias("record"),
        IDENTITY_COLUMN,
        F.col("sourceid").alias("data_source"),
        F.col("type").alias("data_type"),
        F.col("file_name").alias("basename"),
        F.col("file_path").alias("filename"),
    )
    return with_fingerprints(audit_records).drop(IDENTITY_COLUMN)


def _read_parquet_records(
    spark: SparkSession, path: str
) -> tuple[DataFrame, StructType]:
    """Read Parquet evidence and return the fingerprinted records and their schema."""
    evidence = EVIDENCE_TEXT.read(spark, path, infer_schema=True)
    input_names = evidence.drop("file_name", "file_path", "broken_line").columns
    resolved_names = raw_records.resolve_name_conflicts(
        input_names, list(AUDIT_COLUMN_TYPES)
    )
    columns = [
        F.col(quoted(old)).alias(new) for old, new in zip(input_names, resolved_names)
    ]
    schema = StructType(list(evidence.select(columns).schema))
    return _build_audit_records(evidence, F.to_json(F.struct(columns))), schema


def _read_jsonl_records(spark: SparkSession, path: str) -> tuple[DataFrame, StructType]:
    """Read JSON Lines evidence in one scan and return the fingerprinted records and their schema."""
    evidence = EVIDENCE_TEXT.read(
        raw_records.create_case_sensitive_session(spark), path
    )
    record = F.col("record")
    has_conflict = raw_records.has_any_field(record, list(AUDIT_COLUMN_TYPES))
    materialized = materialize(
        _build_audit_records(evidence, record).withColumn("clashes", has_conflict)
    )
    renamed_record = raw_records.rename_conflicting_fields(
        record, list(AUDIT_COLUMN_TYPES)
    )
    resolved_records = materialized.filter("clashes").withColumn(
        "record", renamed_record
    )
    records = materialized.filter("NOT clashes").unionByName(resolved_records)
    inferred_schema = raw_records.infer_variant_schema(
        records, raw_records.as_variant(record)
    )
    return records, raw_records.resolve_mixed_types(inferred_schema)


def summarize_by_file(evidence: DataFrame) -> DataFrame:
    """Count total, malformed, unique, duplicate and cross-file duplicate lines per file.

    Unique records and within-file duplicates both have a fingerprint that occurs in only one file.
    Counting those per fingerprint lets the other counts be derived by subtraction, which avoids
    joining totals back to the records.
    """
    # Malformed lines get a null identity, so one pass counts both valid and malformed lines.
    identity = F.when(F.isnull("broken_line"), F.col("hash_raw")).alias("identity")
    identity_counts = materialize(
        with_fingerprints(evidence).groupBy(identity, "file_name").count()
    )
    single_file_counts = (
        identity_counts.filter("identity IS NOT NULL")
        .groupBy("identity")
        .agg(
            F.sum("count").alias("copies"),
            F.min("file_name").alias("file_name"),
            F.count("*").alias("n_files"),
        )
        .filter("n_files = 1")
        .groupBy("file_name")
        .agg(
            F.expr("count_if(copies = 1) AS n_uniques"),
            F.sum("copies").alias("n_confined"),
        )
    )
    line_counts = identity_counts.groupBy("file_name").agg(
        F.sum("count").alias("n_lines"),
        F.expr("sum(count) FILTER (WHERE identity IS NULL) AS n_malformed"),
    )
    return (
        line_counts.join(single_file_counts, "file_name", "left")
        .fillna(0)
        .selectExpr(
            "file_name",
            "n_lines",
            "n_malformed",
            "n_uniques",
            "n_lines - n_malformed - n_uniques AS n_duplicates",
            "n_lines - n_malformed - n_confined AS n_cross_file",
        )
    )


def evidence_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the duplicate audit and read each record's outcome back from the two output directories."""
    output = scratch_path(spark, "audit")
    write_audit(spark, AUDITED_EVIDENCE.locate(spark, data_dir), output, compress=True)
    string_columns = (
        "id",
        "data_source",
        "data_type",
        "basename",
        "hash_raw",
        "hash_digest",
    )
    schema = "".join(f"{name} string, " for name in string_columns) + "copies bigint"
    uniques, duplicates = (
        read_jsonl(spark, files.join_path(output, outcome), schema).selectExpr(
            *string_columns, f"'{outcome}' AS outcome", "copies"
        )
        for outcome in OUTCOMES
    )
    return uniques.unionByName(duplicates)


def evidence_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a per-file report of malformed lines and duplicate records for providers."""
    return summarize_by_file(AUDITED_EVIDENCE.load(spark, data_dir))

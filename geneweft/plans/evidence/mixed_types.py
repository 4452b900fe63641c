"""Load evidence whose field types differ between providers, without data loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geneweft.operators.lists import with_column_no_pushdown
from geneweft.sources import files, raw_records
from geneweft.sources.jsonl import SCHEMA_FILE, is_single_json_object
from geneweft.sources.scratch import materialize

# Spark readers skip this directory because its name starts with an underscore.
REJECTED_LINES_PATH = "_rejected/lines"


def write_single_typed_evidence(
    spark: SparkSession, evidence: str, output: str
) -> DataFrame:
    """Rewrite JSON Lines so that each field has one type, and save the schema with the output.

    Types are inferred from all lines. A field with mixed JSON types (string, number, boolean, array,
    object), however rare the conflict, becomes a string: strings are unchanged, and other values are
    serialized as compact JSON with sorted keys. Other fields keep their types, and numbers keep up
    to 38 digits. Lines that are not JSON objects or have duplicate keys go to _rejected/lines.

    Returns the summary fields of every written record.
    """
    files.require_absent(spark, output)
    lines = raw_records.create_case_sensitive_session(spark).read.text(
        evidence, recursiveFileLookup=True
    )
    line, record = F.col("value"), F.col("record")
    parsed = F.when(is_single_json_object(line), raw_records.as_variant(line))
    materialized = materialize(
        with_column_no_pushdown(
            lines.filter(line.rlike(r"\S")), "record", parsed
        ).select(record, F.when(record.isNull(), line).alias("rejected"))
    )
    valid_records = materialized.filter("rejected IS NULL")
    inferred_schema = raw_records.infer_variant_schema(valid_records, record)
    with files.publishing(spark, output) as staging_path:
        valid_records.select(
            raw_records.stringify_mixed_fields(record, inferred_schema)
        ).write.text(staging_path)
        materialized.select("rejected").dropna().write.text(
            files.join_path(staging_path, REJECTED_LINES_PATH)
        )
        schema = raw_records.resolve_mixed_types(inferred_schema)
        files.write_text(
            spark, files.join_path(staging_path, SCHEMA_FILE), schema.json()
        )
    return extract_summary_fields(valid_records)


def extract_summary_fields(records: DataFrame) -> DataFrame:
    """Extract the ids, ``disease`` and ``target_class`` of each ``VARIANT`` record as strings.

    Numeric scores go in ``score``. String scores go in ``score_label``, even if they could be
    parsed as numbers.
    """
    score = "variant_get(record, '$.scores.association_score')"
    score_type = f"schema_of_variant({score})"

    def extract_string(path: str) -> str:
        return f"variant_get(record, '$.{path}', 'string')"

    return records.selectExpr(
        f"{extract_string('id')} AS evs_id",
        f"coalesce({extract_string('sourceid')}, {extract_string('sourceID')}) AS datasource",
        f"{extract_string('target.id')} AS target_id",
        f"{extract_string('disease')} AS disease",
        f"{extract_string('target.target_class')} AS target_class",
        f"CASE WHEN {score_type} RLIKE '^(BIGINT|DECIMAL|DOUBLE)' THEN double({score}) END AS score",
        f"CASE WHEN {score_type} = 'STRING' THEN string({score}) END AS score_label",
    )

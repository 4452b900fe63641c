"""Helpers for records kept as JSON strings or ``VARIANT`` to avoid losing values to a schema.

An explicit schema turns values of a mismatched type into null. Spark's schema inference is also
lossy: it treats an empty string as a missing number and drops empty objects.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from geneweft.operators.reshape import quoted
from geneweft.session import CASE_SENSITIVE, create_isolated_session
from geneweft.sources.json_text import parse_members

# Prefix for a source field whose name conflicts with an added field.
DELIVERED_PREFIX = "delivered_"


def create_case_sensitive_session(spark: SparkSession) -> SparkSession:
    """Create an isolated session in which field names are case-sensitive."""
    return create_isolated_session(spark, CASE_SENSITIVE)


def as_variant(record: Column) -> Column:
    """Parse a JSON object as ``VARIANT``, preserving value types; null if it has duplicate keys."""
    # The fallback handles non-standard JSON that Spark's readers accept, such as single quotes.
    return F.coalesce(
        F.try_parse_json(record), F.try_parse_json(F.get_json_object(record, "$"))
    )


def infer_variant_schema(df: DataFrame, record: Column) -> StructType:
    """Infer the merged schema of all ``VARIANT`` records; mixed-type fields remain variants.

    ``df`` must belong to a session from ``create_case_sensitive_session``.
    """
    (variant_ddl,) = df.agg(F.schema_of_variant_agg(record)).first()
    ddl = re.sub("(`[^`]*`)|OBJECT<", lambda match: match[1] or "STRUCT<", variant_ddl)
    return StructType() if variant_ddl == "VOID" else StructType.fromDDL(ddl)


def resolve_mixed_types(inferred_type: DataType) -> DataType:
    """Build a read schema: mixed and null types become strings, fractional decimals doubles."""

    def to_read_type(leaf: DataType) -> DataType:
        if isinstance(leaf, (VariantType, NullType)):
            return StringType()
        return DoubleType() if isinstance(leaf, DecimalType) and leaf.scale else leaf

    return _map_leaf_types(inferred_type, to_read_type)


def stringify_mixed_fields(record: Column, inferred_schema: StructType) -> Column:
    """Serialize a variant to JSON, turning non-string values of mixed-type fields into JSON strings."""

    def to_output_type(leaf: DataType) -> DataType:
        # As a variant, a number keeps its original digits instead of being widened to the field's type.
        return (
            VariantType()
            if isinstance(leaf, NumericType)
            else resolve_mixed_types(leaf)
        )

    return F.to_json(record.cast(_map_leaf_types(inferred_schema, to_output_type)))


def _map_leaf_types(
    data_type: DataType, transform: Callable[[DataType], DataType]
) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_map_leaf_types(data_type.elementType, transform))
    if isinstance(data_type, StructType):
        fields = [
            StructField(f.name, _map_leaf_types(f.dataType, transform))
            for f in data_type
        ]
        return StructType(fields)
    return transform(data_type)


def has_any_field(record: Column, names: Sequence[str]) -> Column:
    """Return whether a JSON object has any of ``names`` as a top-level key."""
    # A substring check avoids parsing most records: a key appears either literally or escaped.
    is_candidate = record.contains("\\u")
    for name in names:
        is_candidate |= record.contains(name)
    has_matching_key = F.arrays_overlap(F.json_object_keys(record), F.lit(list(names)))
    return is_candidate & has_matching_key.eqNullSafe(True)


def resolve_name_conflicts(
    source_names: Sequence[str], reserved_names: Sequence[str]
) -> list[str]:
    """Return ``source_names``, prefixing those in ``reserved_names`` until they are unique."""
    used_names = {*source_names, *reserved_names}
    resolved_names = []
    for name in source_names:
        if name in reserved_names:
            while name in used_names:
                name = DELIVERED_PREFIX + name
            used_names.add(name)
        resolved_names.append(name)
    return resolved_names


def rename_conflicting_fields(record: Column, reserved_names: Sequence[str]) -> Column:
    """Rename JSON keys with ``resolve_name_conflicts``; intended for the few records with conflicts."""

    def rename_keys(json_text: str) -> str:
        members = parse_members(json_text)
        names = map(
            json.dumps,
            resolve_name_conflicts([name for name, _ in members], reserved_names),
        )
        return (
            "{"
            + ",".join(f"{name}:{value}" for name, (_, value) in zip(names, members))
            + "}"
        )

    @F.arrow_udf("string")
    def rename(records: pa.Array) -> pa.Array:
        return pa.array(map(rename_keys, records.to_pylist()), pa.string())

    is_strict_json = F.try_parse_json(record).isNotNull()
    return rename(
        F.when(is_strict_json, record).otherwise(F.get_json_object(record, "$"))
    )


def append_json_fields(record: Column, columns: Sequence[str]) -> Column:
    """Append ``columns`` to a JSON object without reserializing it; at least one must be non-null."""
    trimmed = F.btrim(record, F.lit(" \t\r"))
    unclosed_json = F.substring(
        trimmed.cast("binary"), 1, F.octet_length(trimmed) - 1
    ).cast("string")
    prefix = F.when(trimmed.rlike(r"^\{\s*\}"), "{").otherwise(
        F.concat(unclosed_json, F.lit(","))
    )
    return F.concat(
        prefix, F.substr(F.to_json(F.struct(*map(quoted, columns))), F.lit(2))
    )

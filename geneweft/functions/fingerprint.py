"""Fingerprints of the fields that identify a record."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, MapType, StructType

# Sentinel string that some providers use for missing values.
MISSING_TEXT = "null"


def _format_entry(name: Column, text: Column) -> Column:
    """Format as ``(name,text)``, escaping delimiters in ``text``; null if ``text`` is missing."""
    escaped = text
    # Literal replacements operate on bytes and are several times faster than a single regex.
    for delimiter in "\\,()":
        escaped = F.replace(escaped, F.lit(delimiter), F.lit("\\" + delimiter))
    return F.when(
        text != MISSING_TEXT,
        F.concat(F.lit("("), name, F.lit(","), escaped, F.lit(")")),
    )


def to_canonical_string(fields: Column, data_type: StructType | MapType) -> Column:
    """Serialize a struct or string map as ``(name,value)`` entries sorted by name.

    Missing values are omitted, so the result does not depend on which other fields the schema
    contains. Delimiters inside values are escaped, so different records cannot collide.
    """
    if isinstance(data_type, MapType):
        sorted_entries = F.sort_array(F.map_entries(fields))
        return F.concat_ws(
            "",
            F.transform(sorted_entries, lambda e: _format_entry(e["key"], e["value"])),
        )
    entries = []
    for field in sorted(data_type.fields, key=lambda f: f.name):
        value = fields[field.name]
        text = (
            value.cast("string")
            if isinstance(field.dataType, AtomicType)
            else F.to_json(value)
        )
        entries.append(_format_entry(F.lit(field.name), text))
    return F.concat_ws("", *entries)


def digest(text: Column | str) -> Column:
    """Return the SHA-256 of the text's UTF-8 bytes as lowercase hex."""
    return F.sha2(text, 256)

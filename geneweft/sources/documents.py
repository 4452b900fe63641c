"""Read whole-file JSON documents incrementally, one record at a time."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geneweft.functions.origin import source_file_name, source_file_path
from geneweft.operators.joins import join_lookup
from geneweft.session import create_isolated_session
from geneweft.sources.json_text import JsonCursor
from geneweft.sources.scratch import materialize

# Force one task per file and prevent Spark from splitting files.
_WHOLE_FILE_CONF = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
    "spark.sql.files.maxPartitionNum": str(2**31 - 1),
}
_CHARS_PER_BATCH = 1 << 22
_RECORD_BATCH_SCHEMA = pa.schema(
    {name: pa.string() for name in ("json", "file_name", "file_path")}
)


def read_documents(spark: SparkSession, path: str, record_schema: str) -> DataFrame:
    """Return one row per element of each document's ``results`` array, with its ``file_path``.

    ``file_name`` comes from the document's ``meta``, which may precede or follow the results, and
    falls back to the source file name. A malformed document fails the job at the first error,
    reporting the file path and character offset.

    JSON documents are not splittable, so each is read once by a single task. That task only
    extracts raw records and writes them incrementally, so memory use is independent of document
    size. The records are then parsed in parallel.
    """
    session = create_isolated_session(spark, _WHOLE_FILE_CONF)
    # The lower 33 bits of the ID hold the row number within the partition.
    is_first_row = F.monotonically_increasing_id() % (1 << 33) == 0
    origin = F.when(
        is_first_row, F.array(source_file_name(), source_file_path())
    ).alias("origin")
    # Split on opening braces to keep rows small even for single-line documents.
    fragments = session.read.text(path, lineSep="{", recursiveFileLookup=True).select(
        "*", origin
    )
    extracted = fragments.mapInArrow(
        _parse_document_batches, "json string, file_name string, file_path string"
    )
    staged = materialize(extracted, read_by=spark)

    records = staged.filter("json IS NOT NULL")
    file_names = staged.filter("json IS NULL").drop("json")
    unnamed_records = records.filter("file_name IS NULL").drop("file_name")
    return (
        records.filter("file_name IS NOT NULL")
        .unionByName(join_lookup(unnamed_records, file_names, "file_path"))
        .withColumn("record", F.from_json("json", record_schema, {"mode": "FAILFAST"}))
        .select("record.*", "file_name", "file_path")
    )


def _parse_document_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield records (null ``file_name`` until ``meta`` is read), then a row with the file name."""
    if (first_batch := next(batches, None)) is None:
        return
    source_name, path = first_batch["origin"][0].as_py()
    remaining_chunks = ("{" + "{".join(batch["value"].to_pylist()) for batch in batches)
    chunks = chain(["{".join(first_batch["value"].to_pylist())], remaining_chunks)
    captured_fields = {"meta": None}

    def resolve_file_name() -> str:
        meta = json.loads(captured_fields["meta"] or "null")
        name = meta.get("file_name") if isinstance(meta, dict) else None
        return (
            source_name
            if name is None
            else name if isinstance(name, str) else json.dumps(name)
        )

    def build_batch(json_records: list, file_name: str | None) -> pa.RecordBatch:
        columns = [
            json_records,
            [file_name] * len(json_records),
            [path] * len(json_records),
        ]
        return pa.record_batch(columns, schema=_RECORD_BATCH_SCHEMA)

    records, char_count = [], 0
    try:
        for record in iter_array_elements(chunks, "results", captured_fields):
            records.append(record)
            if (char_count := char_count + len(record)) >= _CHARS_PER_BATCH:
                yield build_batch(
                    records, captured_fields["meta"] and resolve_file_name()
                )
                records, char_count = [], 0
    except ValueError as error:
        raise ValueError(f"{path}: {error}") from None
    yield build_batch([*records, None], resolve_file_name())


def iter_array_elements(
    chunks: Iterable[str],
    field: str,
    captured_fields: dict[str, str | None] | None = None,
) -> Iterator[str]:
    """Yield the raw text of each element of array ``field`` in an arbitrarily chunked JSON object.

    Sibling fields named in ``captured_fields`` have their raw text stored there as they are read.
    """
    cursor = JsonCursor(chunks)
    for name in cursor.names():
        if name == field and cursor.peek() != "n":
            for _ in cursor.members("[", "]"):
                yield cursor.value()
        elif name in (captured_fields or ()):
            captured_fields[name] = cursor.value()
        else:
            cursor.skip()
    cursor.expect("")

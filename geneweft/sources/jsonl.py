"""JSON sources and sinks. Sinks never overwrite: they fail if the output already exists."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from geneweft.operators.lists import with_column_no_pushdown
from geneweft.session import CASE_SENSITIVE, create_isolated_session
from geneweft.sources import files

# Spark's readers skip names that start with an underscore, so schemas can be stored with the data.
SCHEMA_FILE = "_schema.json"
NESTED_SCHEMA_FILE = "_nested_schema.json"
# Gzip files are not splittable, so each is kept small enough for one task.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": 100_000,
}


def read_jsonl(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    drop_malformed: bool = False,
) -> DataFrame:
    """Read plain or gzipped JSON Lines from a file, a directory tree or a glob pattern.

    The schema is inferred if ``schema`` is omitted. A malformed line fails the job unless
    ``drop_malformed`` is set.
    """
    mode = "DROPMALFORMED" if drop_malformed else "FAILFAST"
    options = {
        "mode": mode,
        "recursiveFileLookup": True,
        "allowUnquotedControlChars": True,
    }
    return spark.read.json(path, schema=schema, **options)


def find_schema(spark: SparkSession, path: str) -> StructType:
    """Infer a case-sensitive schema from the well-formed lines, omitting all-null fields."""
    reader = create_isolated_session(spark, CASE_SENSITIVE).read
    options = {
        "mode": "DROPMALFORMED",
        "dropFieldIfAllNull": True,
        "recursiveFileLookup": True,
    }
    return reader.json(path, **options).schema


def is_single_json_object(line: Column) -> Column:
    """Return whether a line consists of exactly one complete JSON object."""
    trimmed = F.btrim(line, F.lit(" \t\r"))
    is_single_value = F.json_array_length(
        F.concat(F.lit("["), line, F.lit("]"))
    ).eqNullSafe(1)
    return trimmed.startswith("{") & trimmed.endswith("}") & is_single_value


def parse_lines(
    lines_df: DataFrame,
    schema: StructType,
    aliases: Mapping[str, str],
    lenient: bool = False,
) -> DataFrame:
    """Replace the JSON column ``value`` with the fields of ``schema``, dropping blank lines.

    ``aliases`` maps a field name to an alternative name that any record may use. If ``lenient``,
    a line that is not a single JSON object is kept, with its raw text in ``broken_line``. That
    check uses only the raw text, so the result does not depend on which columns are selected.
    """
    alias_fields = [
        StructField(alias, schema[name].dataType) for name, alias in aliases.items()
    ]
    source_schema = StructType(schema.fields + alias_fields)
    # Spark cannot resolve fields whose names differ only in case, so use positional names.
    positional_schema = StructType(
        [StructField(str(i), f.dataType) for i, f in enumerate(source_schema)]
    )

    lines_df, line = lines_df.filter(F.col("value").rlike(r"\S")), F.col("value")
    passthrough_cols = [name for name in lines_df.columns if name != "value"]
    if lenient:
        lines_df = with_column_no_pushdown(
            lines_df, "_whole", is_single_json_object(line)
        )
        line = F.when(F.col("_whole"), line)
    options = {
        "mode": "PERMISSIVE" if lenient else "FAILFAST",
        "allowUnquotedControlChars": "true",
    }
    parsed_df = with_column_no_pushdown(
        lines_df,
        "_record",
        F.from_json(line, source_schema, options).cast(positional_schema),
    )

    source_cols = {
        name: F.col("_record")[str(i)] for i, name in enumerate(source_schema.names)
    }
    fields = {name: source_cols[name] for name in schema.names}
    fields |= {
        name: F.coalesce(source_cols[name], source_cols[alias])
        for name, alias in aliases.items()
    }
    if lenient:
        fields["broken_line"] = F.when(~F.col("_whole"), F.col("value"))
    return parsed_df.select(
        *(value.alias(name) for name, value in fields.items()), *passthrough_cols
    )


def write_dataset(
    df: DataFrame,
    path: str,
    extra_schemas: Mapping[str, StructType] | None = None,
    compress: bool = False,
) -> DataFrame:
    """Publish ``df`` as a JSON Lines directory with its schema, and return the written dataset.

    ``extra_schemas`` maps file names to additional schemas to save with the data. ``compress``
    writes gzip files, which the readers in this module handle transparently.
    """
    spark = df.sparkSession
    with files.publishing(spark, path) as staging_path:
        df.write.options(**(_GZIP_OPTIONS if compress else {})).json(staging_path)
        for name, schema in {SCHEMA_FILE: df.schema, **(extra_schemas or {})}.items():
            files.write_text(spark, files.join_path(staging_path, name), schema.json())
    return read_jsonl(spark, path, df.schema)


def write_split_datasets(
    lines_df: DataFrame,
    schema: StructType,
    partitions: Sequence[str],
    output_dir: str,
    compress: bool = False,
) -> None:
    """Partition ``(part, json)`` rows by ``part`` and publish the JSON to ``output_dir/<part>``.

    The input is computed once for all ``partitions``. See ``write_dataset`` for ``compress``.
    """
    spark = lines_df.sparkSession
    files.require_absent(
        spark, *(files.join_path(output_dir, part) for part in partitions)
    )
    staging_path = files.join_path(
        files.TemporaryFolder(spark, output_dir, "_pending").path, "parts"
    )
    writer = lines_df.select("part", "json").write.options(
        **(_GZIP_OPTIONS if compress else {})
    )
    writer.partitionBy("part").text(staging_path)
    for part in partitions:
        partition_path = files.join_path(staging_path, f"part={part}")
        files.write_text(
            spark, files.join_path(partition_path, SCHEMA_FILE), schema.json()
        )
        files.move(spark, partition_path, files.join_path(output_dir, part))


def is_published(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains a fully written dataset."""
    return files.exists(spark, files.join_path(path, SCHEMA_FILE))


def read_schema(
    spark: SparkSession, path: str, file_name: str = SCHEMA_FILE
) -> StructType:
    """Read the schema saved with a dataset."""
    return StructType.fromJson(
        json.loads(files.read_text(spark, files.join_path(path, file_name)))
    )


def read_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read a dataset with its saved schema, using a case-sensitive session if required."""
    schema = read_schema(spark, path)
    session = (
        create_isolated_session(spark, CASE_SENSITIVE)
        if _requires_case_sensitivity(schema)
        else spark
    )
    return read_jsonl(session, path, schema)


def _requires_case_sensitivity(data_type: DataType) -> bool:
    if isinstance(data_type, ArrayType):
        return _requires_case_sensitivity(data_type.elementType)
    fields = data_type.fields if isinstance(data_type, StructType) else []
    has_case_conflict = len({field.name.lower() for field in fields}) < len(fields)
    return has_case_conflict or any(
        _requires_case_sensitivity(field.dataType) for field in fields
    )


def count_records(spark: SparkSession, path: str) -> DataFrame:
    """Count a dataset's lines without parsing them, returning a single row with ``n_rows``."""
    return spark.read.text(path).agg(F.count("*").alias("n_rows"))

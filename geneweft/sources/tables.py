"""The input tables of a release.

Every table can be read from its source format (JSON Lines or text) or from a Parquet copy.
A path that ends in ``.parquet`` is read as Parquet, and both formats yield the same columns.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from fnmatch import fnmatchcase
from functools import partial

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField, StructType

from geneweft.functions.origin import source_file_name, source_file_path
from geneweft.operators.reshape import quoted
from geneweft.sources import files, schemas, text
from geneweft.sources.jsonl import find_schema, parse_lines, read_jsonl
from geneweft.sources.scratch import materialize


def is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


@dataclass(frozen=True)
class Table:
    """An input table whose source format is JSON Lines."""

    name: str
    schema: str | None
    # Column name -> alias that any record may use instead.
    spellings: Mapping[str, str] = field(default_factory=dict, kw_only=True)
    # Glob pattern matching the dump's original file name.
    delivered_as: str = field(default="", kw_only=True)
    # The JSON Lines schema, if it differs from the Parquet schema.
    json_schema: str | None = field(default=None, kw_only=True)

    def locate(self, spark: SparkSession, release_dir: str) -> str:
        """Return the path of the table's file or directory in ``release_dir``, preferring Parquet."""
        parquet_path = files.join_path(release_dir, f"{self.name}.parquet")
        if files.exists(spark, parquet_path):
            return parquet_path
        patterns = (self.name, f"{self.name}.*", self.delivered_as)
        names = files.list_names(spark, release_dir)
        matches = [
            name for name in names if any(fnmatchcase(name, p) for p in patterns)
        ]
        if len(matches) != 1:
            raise FileNotFoundError(
                f"expected one {self.name} dump in {release_dir}, found {matches}"
            )
        return files.join_path(release_dir, matches[0])

    def load(
        self, spark: SparkSession, release_dir: str, infer_schema: bool = False
    ) -> DataFrame:
        """Read the table from a release directory."""
        return self.read(spark, self.locate(spark, release_dir), infer_schema)

    def read(
        self, spark: SparkSession, path: str, infer_schema: bool = False
    ) -> DataFrame:
        """Read the table from ``path``; ``infer_schema`` also keeps undeclared fields."""
        if is_parquet(path):
            return spark.read.load(
                path, "parquet", None if infer_schema else self.schema
            )
        return self._read_delivered(spark, path, infer_schema)

    def load_for_reuse(
        self, spark: SparkSession, release_dir: str, infer_schema: bool
    ) -> DataFrame:
        """Like ``load``, but materialize text input so that repeated scans parse it only once."""
        path = self.locate(spark, release_dir)
        df = self.read(spark, path, infer_schema)
        return df if is_parquet(path) else materialize(df)

    def _read_delivered(
        self, spark: SparkSession, path: str, infer_schema: bool
    ) -> DataFrame:
        schema = self._schema_of(spark, path, infer_schema)
        if not self.spellings:
            return read_jsonl(spark, path, schema)
        return parse_lines(
            spark.read.text(path, recursiveFileLookup=True), schema, self.spellings
        )

    def _schema_of(
        self, spark: SparkSession, path: str, infer: bool
    ) -> StructType | None:
        """Return the declared schema, extended with inferred fields if ``infer`` is set."""
        if self.schema is None:
            return None
        schema = StructType.fromDDL(self.json_schema or self.schema)
        canonical_names = {alias: name for name, alias in self.spellings.items()}
        for inferred in find_schema(spark, path) if infer else ():
            canonical_field = StructField(
                canonical_names.get(inferred.name, inferred.name), inferred.dataType
            )
            schema = schemas.merge_schemas(schema, StructType([canonical_field]))
        return schema


@dataclass(frozen=True)
class TextTable(Table):
    """An input table whose source format is plain text."""

    reader: Callable[[SparkSession, str], DataFrame]

    def _read_delivered(
        self, spark: SparkSession, path: str, infer_schema: bool
    ) -> DataFrame:
        return self.reader(spark, path)


@dataclass(frozen=True)
class Feed(Table):
    """A table that external providers deliver file by file, and that can be read as a stream.

    Every row has a ``file_name``: the value in the record, falling back to the source file name.
    A ``lenient`` feed keeps a line that is not a JSON object as a row with the raw text in
    ``broken_line`` and nulls in the record's columns, and reads a field of the wrong type as null.
    In a strict feed, either case fails the job.
    """

    lenient: bool = False
    # Whether rows also have a ``file_path``, resolved the same way as ``file_name``.
    has_paths: bool = False
    # Whether a lenient feed read from JSON Lines also exposes each raw line as ``record``.
    has_text: bool = False

    def with_paths(self) -> Feed:
        """Return a copy of the feed with ``file_path``, to distinguish files with the same name."""
        return replace(
            self,
            schema=f"{self.schema}, file_path string",
            json_schema=self.json_schema and f"{self.json_schema}, file_path string",
            has_paths=True,
        )

    def read(
        self, spark: SparkSession, path: str, infer_schema: bool = False
    ) -> DataFrame:
        if not is_parquet(path):
            return self._scan(
                spark.read, path, self._schema_of(spark, path, infer_schema)
            )
        df = super().read(spark, path, infer_schema)
        if self.has_paths:
            existing_path_cols = [name for name in df.columns if name == "file_path"]
            df = df.withColumn(
                "file_path", F.coalesce(*existing_path_cols, source_file_path())
            )
        return df

    def stream(
        self, spark: SparkSession, input_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Return a streaming DataFrame over the JSON Lines files that arrive in ``input_dir``."""
        reader = spark.readStream
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return self._scan(
            reader, input_dir, self._schema_of(spark, input_dir, infer=False)
        )

    def _scan(
        self, reader: DataFrameReader | DataStreamReader, path: str, schema: StructType
    ) -> DataFrame:
        reader = reader.option("recursiveFileLookup", True)
        file_metadata = {
            "_file_name": source_file_name(),
            "_file_path": source_file_path(),
        }
        if self.lenient or self.spellings:
            lines_df = reader.text(path).withColumns(
                {**file_metadata, "_text": F.col("value")}
            )
            df = parse_lines(lines_df, schema, self.spellings, self.lenient)
        else:
            df = reader.json(path, schema=schema, mode="FAILFAST").withColumns(
                file_metadata
            )
        provenance_cols = (
            ["file_name", "file_path"] if self.has_paths else ["file_name"]
        )
        error_cols = ["broken_line"] if self.lenient else []
        return df.select(
            *(
                quoted(name)
                for name in schema.names
                if name not in provenance_cols + error_cols
            ),
            *(F.coalesce(name, f"_{name}").alias(name) for name in provenance_cols),
            *error_cols,
            *([F.col("_text").alias("record")] if self.has_text else []),
        )


REPORTS = Feed("adverse_reports", f"{schemas.REPORTS}, file_name string")
EVIDENCE = Feed(
    "evidence",
    f"{schemas.EVIDENCE}, file_name string, broken_line string",
    lenient=True,
    spellings={"sourceid": "sourceID"},
    delivered_as="*evidence-data.json*",
)
# Like EVIDENCE, but reads the identifying fields as a map to preserve arbitrary keys.
AUDITED_EVIDENCE = replace(
    EVIDENCE,
    json_schema=f"{schemas.AUDITED_EVIDENCE}, file_name string, broken_line string",
)
# Keeps each raw line and parses only the fields that identify the record.
EVIDENCE_TEXT = replace(
    EVIDENCE,
    json_schema=f"{schemas.EVIDENCE_IDENTITY}, file_name string, broken_line string",
    has_text=True,
).with_paths()
DRUGS_TABLE = Table("drugs", schemas.DRUGS, delivered_as="*drug-data.json*")
GENES_TABLE = Table("genes", schemas.GENES, delivered_as="*gene-data.json*")
EXPRESSION_TABLE = Table(
    "gene_expression", schemas.EXPRESSION, delivered_as="*expression-data.json*"
)
DISEASES_TABLE = Table("diseases", schemas.DISEASES, delivered_as="*efo-data.json*")
ASSOCIATIONS_TABLE = Table(
    "associations",
    schemas.ASSOCIATIONS,
    spellings={"harmonic_sum": "harmonic-sum"},
    delivered_as="*association-data.json*",
)
# Like ASSOCIATIONS_TABLE, but reads scores as maps to support arbitrary data sources and types.
OPEN_ASSOCIATIONS_TABLE = replace(
    ASSOCIATIONS_TABLE, json_schema=schemas.DYNAMIC_ASSOCIATIONS
)
INTERACTIONS_TABLE = Table(
    "interactions",
    schemas.INTERACTIONS,
    spellings={
        "interactora_uniprot_name": "interactorA_uniprot_name",
        "interactorb_uniprot_name": "interactorB_uniprot_name",
    },
    delivered_as="*_interactions.json*",
)
VARIANTS_TABLE = Table("genome_variants", schemas.VARIANTS)
TRIPLES_TABLE = Table("triples", schemas.TRIPLES)
EMBEDDINGS_TABLE = Table("embeddings", None)
SAVED_MODEL_TABLE = Table("saved_model", None)
MODEL_LOOKUPS_TABLE = Table("model_lookups", "lookup_id bigint, item string")
BLOCKED_REACTIONS_TABLE = TextTable(
    "blocked_reactions",
    "reactions string",
    partial(text.read_term_list, column="reactions"),
)
ONTOLOGY_TABLE = TextTable(
    "ontology_stanzas",
    "stanza_id bigint, stanza string",
    text.read_stanzas,
    delivered_as="*.obo",
)
PROTEIN_LINES_TABLE = TextTable(
    "protein_lines", "line_id bigint, file_name string, line string", text.read_lines
)

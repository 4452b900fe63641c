"""Read and write token ids as flat binary files that a training job can memory-map.

A dataset is a folder of shards, in ascending order of ``doc_id``. All numbers are little-endian.

    shards/NAME.tokens    token ids: uint16 if the vocabulary fits, otherwise uint32
    shards/NAME.offsets   uint64 start offset of each document in the tokens, then the end offset
    shards/NAME.doc_ids   int64 ids; documents with a null id come last and have no entry
    manifest/             Parquet, one row per shard, with its global document and token offsets
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geneweft.llm.batches import MEGABYTE, rebatch_by_size
from geneweft.llm.corpus import select_texts
from geneweft.llm.token_encoder import Encoder
from geneweft.operators.partitioning import get_shuffle_partitions, hash_repartition
from geneweft.sources import files

# Larger batches contain more duplicate words, which makes them cheaper to encode.
_TEXT_BYTES_PER_BATCH = 10 * MEGABYTE
_TOKENS_PER_BATCH = 1 << 22
_SHARDS_SCHEMA = "shard int, name string, dtype string, n_docs bigint, n_tokens bigint"


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """Resolve a tokenizer file name against the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise FileNotFoundError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    special_as_text: bool = False,
) -> DataFrame:
    """Tokenize each text in full, append ``end_id``, write the dataset and return its manifest.

    With ``special_as_text``, a special token's string inside a text is encoded as ordinary text.

    Each row is one document; rows are not deduplicated. A null or empty text produces only
    ``end_id``. Rows with the same id are ordered by text hash, and null ids sort last. Other
    columns are ignored regardless of name. An empty input produces an empty manifest.

    Each task streams one ``doc_id`` range to files with a name unique to the task attempt. The
    manifest lists only attempts that Spark accepted, and ``folder`` is published only once it is
    complete. Global shard offsets are prefix sums over the manifest, so nothing is encoded twice.
    """
    if not 0 <= end_id < 1 << 32:
        raise ValueError("end_id must be an unsigned 32-bit number")
    spark = docs.sparkSession
    encoder = Encoder.load(spark, tokenizer_file, special_as_text)
    dtype = "<u2" if max(encoder.vocabulary_size - 1, end_id) < 1 << 16 else "<u4"
    sort_keys = F.asc_nulls_last("doc_id"), "text_hash"
    sorted_docs = (
        select_texts(docs)
        .withColumn("text_hash", F.xxhash64("text"))
        .repartitionByRange(get_shuffle_partitions(spark), *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    with files.publishing(spark, folder) as staging_dir:
        shards_uri = files.to_absolute_uri(
            spark, files.join_path(staging_dir, "shards")
        )
        shards = sorted_docs.mapInArrow(
            lambda batches: _write_shard(batches, shards_uri, encoder, end_id, dtype),
            _SHARDS_SCHEMA,
        )
        # This window is small: it has only one row per task.
        cumulative_window = Window.partitionBy("dtype").orderBy("shard")
        shards.select(
            "*",
            (F.sum("n_docs").over(cumulative_window) - F.col("n_docs")).alias(
                "doc_base"
            ),
            (F.sum("n_tokens").over(cumulative_window) - F.col("n_tokens")).alias(
                "token_base"
            ),
        ).write.parquet(files.join_path(staging_dir, "manifest"))
    return read_manifest(spark, folder)


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    shards_uri: str,
    encoder: Encoder,
    end_id: int,
    dtype: str,
) -> Iterator[pa.RecordBatch]:
    batches = rebatch_by_size(batches, _TEXT_BYTES_PER_BATCH)
    if (first_batch := next(batches, None)) is None:
        return
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    shard_id = TaskContext.get().partitionId()
    name = f"{shard_id:06d}-{uuid.uuid4().hex}"
    fs, path = FileSystem.from_uri(shards_uri)
    fs.create_dir(path)
    n_docs = n_tokens = 0
    with (
        fs.open_output_stream(f"{path}/{name}.tokens") as tokens_file,
        fs.open_output_stream(f"{path}/{name}.offsets") as offsets_file,
        fs.open_output_stream(f"{path}/{name}.doc_ids") as doc_ids_file,
    ):
        offsets_file.write(np.zeros(1, "<u8"))
        for batch in chain([first_batch], batches):
            encoded = encoder.encode(batch["text"])
            lengths = encoded.value_lengths().to_numpy()
            ids = np.insert(
                encoded.flatten().to_numpy().astype(dtype), lengths.cumsum(), end_id
            )
            tokens_file.write(ids)
            offsets_file.write((n_tokens + np.cumsum(lengths + 1)).astype("<u8"))
            doc_ids_file.write(batch["doc_id"].drop_null().to_numpy().astype("<i8"))
            n_docs, n_tokens = n_docs + len(batch), n_tokens + len(ids)
    yield pa.record_batch(
        {
            "shard": pa.array([shard_id], pa.int32()),
            "name": [name],
            "dtype": [dtype],
            "n_docs": [n_docs],
            "n_tokens": [n_tokens],
        }
    )


class TokenShard:
    """Random-access reader for the documents in one shard, given its URI without an extension.

    Files on a mounted file system are memory-mapped; other file systems use range reads.
    """

    def __init__(self, shard_uri: str, dtype: str):
        fs, path = FileSystem.from_uri(shard_uri)
        open_file = (
            pa.memory_map if isinstance(fs, LocalFileSystem) else fs.open_input_file
        )
        self._dtype = np.dtype(dtype)
        self._tokens = open_file(f"{path}.tokens")
        self.offsets = np.frombuffer(open_file(f"{path}.offsets").read_buffer(), "<i8")
        self.doc_ids = np.frombuffer(open_file(f"{path}.doc_ids").read_buffer(), "<i8")

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def documents(self, start: int, end: int) -> list[np.ndarray]:
        """Return the token ids of each document in the index range ``[start, end)``."""
        bounds = self.offsets[start : end + 1]
        width = self._dtype.itemsize
        self._tokens.seek(bounds[0] * width)
        ids = np.frombuffer(
            self._tokens.read_buffer((bounds[-1] - bounds[0]) * width), self._dtype
        )
        return np.split(ids, bounds[1:-1] - bounds[0])


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest: ``(shard, name, dtype, n_docs, n_tokens, doc_base, token_base)``."""
    return spark.read.parquet(files.join_path(folder, "manifest"))


def read_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, token_ids)``; ``start`` is the global token offset."""
    return _scan(
        spark,
        folder,
        "token_ids array<bigint>",
        lambda docs: pa.array(docs, pa.list_(pa.int64())),
    )


def read_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, ids_crc32)``, computing the CRC over uint32 token ids."""

    def compute_checksums(docs: list[np.ndarray]) -> pa.Array:
        return pa.array([zlib.crc32(ids.astype("<u4")) for ids in docs], pa.int64())

    return _scan(spark, folder, "ids_crc32 bigint", compute_checksums)


def _scan(
    spark: SparkSession,
    folder: str,
    field_ddl: str,
    derive: Callable[[list[np.ndarray]], pa.Array],
) -> DataFrame:
    shards_uri = files.to_absolute_uri(spark, files.join_path(folder, "shards"))

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            shard = TokenShard(f"{shards_uri}/{entry['name']}", entry["dtype"])
            start = 0
            while start < len(shard):
                end = np.searchsorted(
                    shard.offsets[:-1], shard.offsets[start] + _TOKENS_PER_BATCH
                )
                doc_ids = pa.array(shard.doc_ids[start:end])
                null_ids = pa.nulls(end - start - len(doc_ids), pa.int64())
                yield pa.record_batch(
                    {
                        "doc_id": pa.concat_arrays([doc_ids, null_ids]),
                        "start": entry["token_base"] + shard.offsets[start:end],
                        "n_tokens": np.diff(shard.offsets[start : end + 1]),
                        field_ddl.split()[0]: derive(shard.documents(start, end)),
                    }
                )
                start = end

    shards = hash_repartition(read_manifest(spark, folder), "shard")
    return shards.mapInArrow(
        read_shards, f"doc_id bigint, start bigint, n_tokens bigint, {field_ddl}"
    )

"""Test token files against the reference tokenizer's full-text encoding."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from geneweft.llm import token_files
from geneweft.llm.token_encoder import Encoder
from geneweft.llm.token_files import tokenizer_path, write_token_files
from tests.llm.made_up import documents, generate_text

# Pre-tokenizer special cases: contractions, digits and various kinds of whitespace.
FRAGMENTS = [
    *"aZé× \n\t\xa0 \x85\x1f'1.字😀\0",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
    "|>",
]


@pytest.fixture(scope="module")
def encoders(spark):
    """Return (encoder, reference tokenizer) pairs keyed by vocabulary and special-token mode."""
    pairs = {}
    for name, as_text in [
        ("byte_bpe_50k", False),
        ("byte_bpe_50k", True),
        ("word_bpe_49k", False),
    ]:
        reference = Tokenizer.from_file(tokenizer_path(f"{name}.json"))
        reference.encode_special_tokens = as_text
        pairs[name, as_text] = (
            Encoder.load(spark, tokenizer_path(f"{name}.json"), as_text),
            reference,
        )
    return pairs


@settings(database=None, deadline=None, derandomize=True, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=6)
)
def test_per_word_encoding_matches_reference_tokenizer(encoders, texts):
    assert encoders["byte_bpe_50k", False][0].token_bytes is not None
    for encoder, reference in encoders.values():
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected


@pytest.mark.parametrize(("end_id", "dtype"), [(2, "<u2"), (70_000, "<u4")])
def test_shards_contain_all_documents_sorted_by_id(
    spark, encoders, tmp_path, end_id, dtype
):
    rng = random.Random(0)
    output_dir = str(tmp_path / "token files")
    rows = [(-5, None), (-1, ""), *((n, generate_text(rng, 20)) for n in range(40))]
    rows += [
        (50, generate_text(rng, 30_000)),
        (60, "again"),
        (60, "again"),
        (None, "without an id"),
    ]
    docs = documents(spark, rng.sample(rows, len(rows)))
    manifest = (
        write_token_files(docs, output_dir, tokenizer_path(), end_id)
        .orderBy("shard")
        .collect()
    )

    reference = encoders["byte_bpe_50k", False][1]
    encodings = (
        reference.encode(text or "", add_special_tokens=False) for _, text in rows
    )
    expected_ids = [[*encoding.ids, end_id] for encoding in encodings]
    memmaps = [
        np.memmap(f"{output_dir}/shards/{shard.name}.tokens", dtype, "r")
        for shard in manifest
    ]
    assert len(manifest) > 1 and np.concatenate(memmaps).tolist() == sum(
        expected_ids, []
    )

    offsets = np.cumsum([0, *map(len, expected_ids)]).tolist()
    expected_rows = [
        (row[0], start, len(ids), ids)
        for row, start, ids in zip(rows, offsets, expected_ids)
    ]
    for reader, transform in [
        (token_files.read_token_ids, list),
        (token_files.read_checksums, lambda ids: zlib.crc32(np.array(ids, "<u4"))),
    ]:
        actual = sorted(
            map(tuple, reader(spark, output_dir).collect()), key=lambda row: row[1]
        )
        assert actual == [
            (*index_fields, transform(ids)) for *index_fields, ids in expected_rows
        ]
    with pytest.raises(FileExistsError):
        write_token_files(docs, output_dir, tokenizer_path(), end_id)


def test_empty_input_writes_dataset_without_shards(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    assert (
        write_token_files(documents(spark, []), output_dir, tokenizer_path(), 2).count()
        == 0
    )
    assert token_files.read_token_ids(spark, output_dir).count() == 0


def test_duplicate_ids_are_ordered_by_text_hash(spark, encoders, tmp_path):
    docs = documents(spark, [(7, f"text {n}") for n in range(9)])
    output_dir = str(tmp_path / "out")
    write_token_files(docs, output_dir, tokenizer_path(), 2)
    stored_rows = sorted(
        token_files.read_token_ids(spark, output_dir).collect(), key=lambda row: row[1]
    )
    texts = [
        encoders["byte_bpe_50k", False][1].decode(row[3][:-1]) for row in stored_rows
    ]
    sorted_by_hash = sorted(docs.selectExpr("xxhash64(text)", "text").collect())
    assert texts == [row.text for row in sorted_by_hash]

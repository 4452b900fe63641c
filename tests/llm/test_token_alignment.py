"""Test token alignment against a reference that encodes full texts and compares byte ranges."""

import json
import random
from collections import Counter
from hashlib import sha256
from itertools import accumulate, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from geneweft.llm import queries
from geneweft.llm.perfect_hash import PerfectHash
from geneweft.llm.token_alignment import (
    TokenizedCorpus,
    align_corpus,
    count_pairs,
    score_alignments,
    token_links,
)
from geneweft.llm.token_files import tokenizer_path
from geneweft.llm.tokenizer_pair import TokenizerPair
from tests.comparison import collect_sorted_rows
from tests.llm.made_up import documents, generate_text
from tests.releases import read_rows

# Synthetic fragments that exercise tokenizer edge cases.
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\0é😀語ﬁＡ'.1  ",
    "  ",
    "<s>",
    "<unk>",
    "<0x41>",
    "<|endoftext|>",
    "the",
]


class ReferenceAligner:
    def __init__(self):
        self.a = Tokenizer.from_file(tokenizer_path())
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(
            model_file=tokenizer_path("piece_bpe_32k.model")
        )
        vocab = json.loads(self.a.to_str())["model"]["vocab"]
        self.a_sizes = {token_id: len(token) for token, token_id in vocab.items()}

    def b_bytes(self, token_id):
        piece = self.b.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if self.b.is_byte(token_id)
            else piece.encode()
        )

    def align(self, text):
        """Return both tokenizers' ids, the aligned position pairs and the serialized groups."""
        a_ids = self.a.encode(" " + (text or ""), add_special_tokens=False).ids
        b_ids = self.b.encode(text or "")
        piece_bytes = [
            self.b_bytes(token_id).replace("▁".encode(), b" ") for token_id in b_ids
        ]
        if not text or b"".join(piece_bytes) != f" {text}".encode():
            return [], [], [], ""
        sizes = [self.a_sizes[token_id] for token_id in a_ids], list(
            map(len, piece_bytes)
        )
        positions_by_byte = (
            [i for i, size in enumerate(lengths) for _ in range(size)]
            for lengths in sizes
        )
        links = [link for link, _ in groupby(zip(*positions_by_byte))]
        boundaries = set(accumulate(sizes[0])) & set(accumulate(sizes[1]))
        serialized = (
            "".join(
                f"{n}{' ' if end in boundaries else ','}"
                for n, end in zip(ids, accumulate(lengths))
            )
            for ids, lengths in zip((a_ids, b_ids), sizes)
        )
        return (
            a_ids,
            b_ids,
            links,
            ";".join(map("|".join, zip(*map(str.split, serialized)))),
        )

    def counts(self, rows):
        alignments = (self.align(text) for _, text in rows)
        return Counter(
            p
            for a_ids, b_ids, links, _ in alignments
            for p in {(a_ids[i], b_ids[j]) for i, j in links}
        )

    def results(self, rows, counts):
        max_counts = {
            a_id: count for (a_id, _), count in reversed(counts.most_common())
        }
        for doc_id, text in rows:
            a_ids, b_ids, links, groups = self.align(text)
            link_counts = [
                (counts[a_ids[i], b_ids[j]], max_counts.get(a_ids[i])) for i, j in links
            ]
            scores = sum(n == max_n for n, max_n in link_counts), sum(
                n for n, _ in link_counts
            )
            yield doc_id, len(a_ids), len(b_ids), groups.count("|"), len(
                links
            ), *scores, groups


@pytest.fixture(scope="module")
def plain():
    return ReferenceAligner()


@pytest.fixture(scope="module")
def tokenizers(spark):
    return TokenizerPair.load(
        spark, tokenizer_path(), tokenizer_path("piece_bpe_32k.model")
    )


@pytest.fixture(scope="module")
def odd_rows():
    rng = random.Random(3)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(1, 12)))
        for _ in range(400)
    ]
    texts += [
        None,
        "",
        " ",
        "a ",
        "lower▁block",
        generate_text(rng, 60_000),
        "x" * 3000,
        None,
    ]
    return [*enumerate(texts), (None, "no id"), *[(7, "twice, twice")] * 2]


@settings(database=None, deadline=None, derandomize=True)
@given(st.sets(st.integers(-(2**63), 2**63 - 1)), st.integers(0, 5000))
def test_hash_is_minimal_perfect_and_rejects_unknown_keys(random_keys, n_sequential):
    keys = np.array(sorted(random_keys | set(range(n_sequential))), np.int64)
    index = PerfectHash.build(np.tile(keys[::-1], 2))
    assert sorted(index.slots(keys)) == list(range(len(keys)))
    assert set(index.slots(np.setdiff1d(np.arange(-3000, 9000), keys))) == {-1}


def test_alignments_match_brute_force(spark, tokenizers, plain, odd_rows):
    actual = align_corpus(documents(spark, odd_rows), tokenizers).collect()
    assert Counter(map(tuple, actual)) == Counter(
        plain.results(odd_rows, plain.counts(odd_rows))
    )


def test_sharding_and_tree_aggregation_preserve_results(
    spark, tokenizers, plain, odd_rows
):
    tokens = TokenizedCorpus.of(documents(spark, odd_rows).repartition(5), tokenizers)
    expected = plain.counts(odd_rows)
    counts = count_pairs(
        tokens, pairs_per_slab=len(expected) // 3 + 1, vectors_per_sum=2
    )
    assert len(counts.slabs) == 3
    assert {
        (a_id, b_id): n for a_id, b_id, n, _ in counts.table().collect()
    } == expected
    actual = score_alignments(tokens, counts).collect()
    assert Counter(map(tuple, actual)) == Counter(plain.results(odd_rows, expected))


def test_scores_and_links_for_unseen_documents_match_reference(
    spark, tokenizers, plain
):
    train_rows = [(1, "the tokenizers agree")]
    test_rows = [(2, "the tokenizers quarrel 😀")]
    counts = count_pairs(TokenizedCorpus.of(documents(spark, train_rows), tokenizers))
    tokens = TokenizedCorpus.of(documents(spark, test_rows), tokenizers)
    expected = list(plain.results(test_rows, plain.counts(train_rows)))
    assert collect_sorted_rows(score_alignments(tokens, counts)) == expected
    a_ids, b_ids, links, _ = plain.align(test_rows[0][1])
    assert collect_sorted_rows(token_links(tokens)) == [
        (2, i, j, a_ids[i], b_ids[j]) for i, j in links
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_corpus_without_tokens(spark, tokenizers, rows):
    actual = collect_sorted_rows(align_corpus(documents(spark, rows), tokenizers))
    assert actual == [(doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id, _ in rows]


def test_query_returns_sha256_of_alignment_groups(spark, tiny_release, plain):
    rows = [
        (row["doc_id"], row["text"]) for row in read_rows(tiny_release, "documents")
    ]
    assert collect_sorted_rows(
        queries.tokenizer_agreement(spark, tiny_release)
    ) == sorted(
        (*fields, groups and sha256(groups.encode()).hexdigest())
        for *fields, groups in plain.results(rows, plain.counts(rows))
    )

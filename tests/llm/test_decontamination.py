"""Tests for benchmark contamination detection against a brute-force n-gram search."""

import random
import re
from collections import Counter

from geneweft.llm import decontamination
from geneweft.llm.decontamination import find_contamination
from tests.comparison import collect_sorted_rows
from tests.llm.made_up import documents, generate_text, with_conflicting_columns


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_contamination(text, items):
    words = tokenize_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize_words(item_text)) for item_id, item_text in items
    ):
        length = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[i : i + length])
            for i in range(len(item_words) - length + 1)
        } - {()}
        for i in range(len(words) - length + 1):
            if tuple(words[i : i + length]) in ngrams:
                matched_positions.update(range(i, i + length))
                matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        tuple(sorted(map(str, matched_ids - {None}))),
        tuple(sorted(matched_positions)),
    )


def benchmark(spark, items):
    df = spark.createDataFrame(items, "item_id int, text string")
    return with_conflicting_columns(df.coalesce(1))


def test_matches_brute_force_even_with_undersized_filter(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_BITS", 1024)
    rng = random.Random(0)
    passage_words = generate_text(rng, 30).split()
    other_text = generate_text(rng, 12)
    items = [
        *(
            (9, " ".join(passage_words)),
            (10, " ".join(passage_words[5:20])),
            (9, other_text),
        ),
        *((2, "Zebra"), (3, "yes, yes; yes"), (4, "one two three four five six")),
        *((None, "nameless item here"), (5, None), (6, "?")),
    ]
    texts = [
        f"{generate_text(rng, 20_000)} {' '.join(passage_words[3:25])} and {other_text}",
        " ".join(passage_words[:9]),
        " ".join(passage_words[:10]),
        "--".join(passage_words[-10:]) + " zebra",
        " ".join(reversed(passage_words)),
        "yes yes yes yes zebras ZEBRA. nameless item here",
        "two three four five six",
        "x One,two\nthree four five six",
        *("", None, "!!"),
    ]
    rows = [*enumerate(texts), (2, texts[2]), (2, "zebra"), (None, "a zebra")]
    actual = find_contamination(
        documents(spark, rows), benchmark(spark, items)
    ).collect()
    assert Counter(
        (
            *row[:3],
            tuple(row.item_ids),
            tuple(i for span in row.spans for i in range(*span)),
        )
        for row in actual
    ) == Counter(
        (doc_id, *reference_contamination(text, items)) for doc_id, text in rows
    )


def test_lower_containment_threshold_tolerates_changed_words(spark):
    items = benchmark(spark, [(1, "a b c d e f g h i j")])
    docs = documents(spark, [(1, "x a b X d e f g X i j"), (2, "a X c X e f g X i j")])
    actual = find_contamination(docs, items, shingle_words=1, min_containment=0.8)
    assert collect_sorted_rows(actual["doc_id", "n_hit"]) == [(1, 10), (2, 0)]


def test_empty_benchmark_produces_no_matches(spark):
    actual = find_contamination(
        documents(spark, [(1, "some words")]), benchmark(spark, [])
    )
    assert collect_sorted_rows(actual) == [(1, 2, 0, [], [])]


def test_empty_input_returns_no_rows(spark):
    items = spark.sql("SELECT 1 AS item_id, 'a made-up item' AS text")
    assert find_contamination(documents(spark, []), items).count() == 0

"""Tests for line deduplication against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations
from string import ascii_lowercase

import pytest

from geneweft.llm import line_dedup
from geneweft.llm.corpus import row_key
from geneweft.llm.line_dedup import LineSimilarity, drop_repeated_lines
from tests.llm.made_up import components, documents, replace_random_words, generate_text


def jaccard(left, right):
    return len(left & right) / len(left | right)


def shingles(line):
    return {line[i : i + 8] for i in range(max(len(line) - 7, 1))}


def reference_line_dedup(texts):
    """Return each text's deduplicated lines, keeping first occurrences in input order."""
    lines = [
        (doc_idx, line)
        for doc_idx, text in enumerate(texts)
        for line in text.split("\n")
    ]
    sets = [shingles(line.strip(" \t\r")) for _, line in lines]
    pairs = combinations(range(len(lines)), 2)
    roots = components(
        len(lines), (p for p in pairs if jaccard(sets[p[0]], sets[p[1]]) >= 0.8)
    )
    retained_lines = [[] for _ in texts]
    for line_idx, (doc_idx, line) in enumerate(lines):
        if roots[line_idx] == line_idx or sets[line_idx] == {""}:
            retained_lines[doc_idx].append(line)
    return retained_lines


@pytest.mark.parametrize(
    "bands", [LineSimilarity(bands=12, rows_per_band=2), LineSimilarity()]
)
def test_keeps_one_line_per_connected_component(spark, bands):
    rng = random.Random(0)
    boilerplate = generate_text(rng, 60)
    long_line = generate_text(rng, 5000)
    chain = [generate_text(rng, 50)]
    for _ in range(12):
        chain.append(replace_random_words(rng, chain[-1], 1))
    lines = [
        *(replace_random_words(rng, boilerplate, rng.randrange(6)) for _ in range(60)),
        *(generate_text(rng, rng.randint(1, 30)) for _ in range(40)),
        *(*chain, long_line, replace_random_words(rng, long_line, 30)),
        *("ok", "ok\r", "  ok", "Ok", "😀😀", "😀😀", "", "", " \t"),
    ]
    rng.shuffle(lines)
    texts = ["\n".join(lines[i : i + 5]) for i in range(0, len(lines), 5)]
    texts += ["", "\n", texts[0], "twice\ntwice", "twice\nthe last line"]
    ids = [*range(len(texts) - 1), None]
    expected = [
        (
            doc_id,
            "\n".join(retained_lines),
            text.count("\n") + 1,
            text.count("\n") + 1 - len(retained_lines),
        )
        for doc_id, text, retained_lines in zip(ids, texts, reference_line_dedup(texts))
    ]
    rows = [*zip(ids, texts), (1, texts[1]), (99, None)]
    actual = drop_repeated_lines(documents(spark, rows), bands)
    assert Counter(map(tuple, actual.collect())) == Counter(
        [*expected, expected[1], (99, None, 0, 0)]
    )


def test_default_bands_detect_pairs_just_above_threshold_and_none_below(spark):
    rng = random.Random(1)
    originals = [generate_text(rng, rng.randint(12, 60)) for _ in range(1500)]
    pairs = [
        (line, replace_random_words(rng, line, 1 + len(line) // 150))
        for line in originals
    ]
    rows = [(doc_id, "\n".join(pair)) for doc_id, pair in enumerate(pairs)]
    removed_counts = dict(
        drop_repeated_lines(documents(spark, rows))["doc_id", "n_removed"].collect()
    )
    similarities = [jaccard(*map(shingles, pair)) for pair in pairs]
    borderline_counts = [
        removed_counts[doc_id]
        for doc_id, score in enumerate(similarities)
        if 0.8 <= score < 0.83
    ]
    assert len(borderline_counts) > 200 and sum(borderline_counts) >= 0.97 * len(
        borderline_counts
    )
    assert not any(
        removed_counts[doc_id]
        for doc_id, score in enumerate(similarities)
        if score < 0.8
    )


@pytest.mark.parametrize("endings", [".!?", "😀🙂🙃"])
def test_default_bands_meet_documented_recall_for_short_lines(spark, endings):
    # Use random letters so that each line is similar only to the other line in its pair.
    rng = random.Random(2)
    lines = [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(10, 36)))
        for _ in range(12_000)
    ]
    pairs = [
        (line, line + "".join(rng.choices(endings, k=rng.randint(1, 4))))
        for line in lines
    ]
    rows = [(doc_id, "\n".join(pair)) for doc_id, pair in enumerate(pairs)]
    removed_counts = dict(
        drop_repeated_lines(documents(spark, rows))["doc_id", "n_removed"].collect()
    )
    similarities = [jaccard(*map(shingles, pair)) for pair in pairs]
    for low, high, recall in ((0.8, 0.83, 0.975), (0.83, 0.9, 0.99), (0.9, 1, 0.998)):
        counts_in_range = [
            removed_counts[doc_id]
            for doc_id, score in enumerate(similarities)
            if low <= score < high
        ]
        assert len(counts_in_range) > 1000 and sum(counts_in_range) >= recall * len(
            counts_in_range
        )
    assert not any(
        removed_counts[doc_id]
        for doc_id, score in enumerate(similarities)
        if score < 0.8
    )


def test_doc_id_ties_resolve_to_smallest_text_hash(spark):
    docs = documents(spark, [(1, "one\nshared line"), (1, "shared line\ntwo")])
    lowest_hash_text = docs.selectExpr("min_by(text, xxhash64(text))").first()[0]
    actual = {row.text for row in drop_repeated_lines(docs).collect()}
    assert actual == {lowest_hash_text, "two" if "one" in lowest_hash_text else "one"}


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(documents(spark, [])).count() == 0


def test_removes_near_duplicates_from_repeated_rows_with_null_id(spark):
    line = generate_text(random.Random(3), 60)
    rows = [(1, line), *[(None, f"own words\n  {line}!")] * 2]
    actual = drop_repeated_lines(documents(spark, rows)).collect()
    assert Counter(map(tuple, actual)) == {
        (1, line, 1, 0): 1,
        (None, "own words", 2, 1): 2,
    }


def test_minhash_sketch_skips_empty_bins_and_finds_each_bin_minimum(spark, capsys):
    similarity = LineSimilarity()
    texts = documents(spark, [(1, generate_text(random.Random(4), 300))]).select(
        row_key(), "text"
    )
    sketch = line_dedup._assign_lsh_buckets(
        line_dedup._distinct_lines(texts), similarity
    )
    sketch.explain()
    assert "FILTER (WHERE NOT ((filled" in capsys.readouterr().out

    (hashes,) = texts.select(similarity.shingles("text")).first()
    binned_hashes = (divmod((value % 2**64 >> 16) * 32, 2**48) for value in hashes)
    min_hashes = dict(sorted(binned_hashes, reverse=True))
    bands = (
        ", ".join(f"{min_hashes[bin_idx]}L" for bin_idx in range(band_idx, 32, 8))
        for band_idx in range(8)
    )
    expected = texts.selectExpr(
        *(f"xxhash64({band_idx}, {band})" for band_idx, band in enumerate(bands))
    )
    assert sketch.first().buckets == list(expected.first())

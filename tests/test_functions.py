"""Tests for column expressions and schema-driven reshaping."""

import datetime
import hashlib

import pytest
from pyspark.sql import functions as F

from geneweft.functions import arrays, fingerprint, likelihood, text
from geneweft.operators import reshape


def evaluate_expression(spark, schema, rows, expression):
    """Return the expression's value for each row, in input order."""
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def evaluate_on_strings(spark, values, expression):
    return evaluate_expression(
        spark, "v string", [(value,) for value in values], expression
    )


def test_last_segment_ignores_trailing_slashes(spark):
    values = ["http://a/b/C", "a/b//", "plain", "/", "", None]
    assert evaluate_on_strings(spark, values, text.last_segment("v")) == [
        "C",
        "b",
        "plain",
        "",
        "",
        None,
    ]


def test_parse_unsigned_int_accepts_only_up_to_nine_ascii_digits(spark):
    values = ["007", "999999999", "1234567890", "+1", " 1", "1\n", "٣", "", None]
    assert (
        evaluate_on_strings(spark, values, text.parse_unsigned_int("v"))
        == [7, 999999999] + [None] * 7
    )


def test_parse_compact_date_returns_null_for_invalid_dates(spark):
    values = ["20200229", "20190229", "201901", "2019-1-1", "20190101\n", None]
    expected = [datetime.date(2020, 2, 29)] + [None] * 5
    assert evaluate_on_strings(spark, values, text.parse_compact_date("v")) == expected


def test_find_duplicate_elements(spark):
    rows = [(list("abacba"),), ([None, None, "a"],), ([],), (None,)]
    actual = evaluate_expression(
        spark, "v array<string>", rows, arrays.find_duplicate_elements("v")
    )
    assert actual == [["a", "b"], [], [], []]


def test_flatten_distinct_skips_nulls(spark):
    rows = [([["b", "a"], None, ["a", None]],), (None,)]
    actual = evaluate_expression(
        spark, "v array<array<string>>", rows, arrays.flatten_distinct("v")
    )
    assert actual == [["a", "b"], []]


def test_scale_scores_truncates_to_shorter_array(spark):
    rows = [([1.0, 2.0, 3.0], [0.5, None]), ([1.0], None)]
    actual = evaluate_expression(
        spark, "s array<double>, w array<double>", rows, arrays.scale_scores("s", "w")
    )
    assert actual == [[0.5, None], []]


def test_ordering_by_score_is_stable(spark):
    rows = [(list("dcbae"), [1.0, None, 2.0, 1.0]), (["a"], [1.0, 9.0]), (None, None)]
    actual = evaluate_expression(
        spark, "i array<string>, s array<double>", rows, arrays.order_by_score("i", "s")
    )
    assert actual == [list("bdace"), ["a"], []]


def test_seeded_shuffle_depends_on_seed_not_input_order(spark):
    letters = list("abcdefghijklmnop")
    rows = [(letters, 1), (letters[::-1], 1), (letters, 2)]
    shuffled = arrays.seeded_shuffle("v", F.col("seed"))
    baseline, same_seed, other_seed = evaluate_expression(
        spark, "v array<string>, seed int", rows, shuffled
    )
    assert (
        baseline == same_seed
        and baseline not in (other_seed, letters)
        and sorted(baseline) == letters
    )


@pytest.mark.parametrize(
    "kind", ["struct<z: string, a: string>", "map<string, string>"]
)
def test_fingerprint_skips_missing_fields_and_escapes_delimiters(spark, kind):
    records = [{"z": "1", "a": "x"}, {"z": "null", "a": "x),(z,1"}, {"z": None}, None]
    df = spark.createDataFrame([(fields,) for fields in records], f"v {kind}")
    canonical_col = fingerprint.to_canonical_string(F.col("v"), df.schema["v"].dataType)
    actual = df.select(canonical_col, fingerprint.digest(canonical_col)).collect()
    assert [row[0] for row in actual] == ["(a,x)(z,1)", r"(a,x\)\,\(z\,1)", "", ""]
    assert all(
        digest == hashlib.sha256(canonical.encode()).hexdigest()
        for canonical, digest in actual
    )


def test_likelihood_ratio(spark):
    cells = [F.col(name) for name in "abcd"]
    contingency_tables = [
        (10, 20, 30, 940),
        (10, 90, 90, 810),
        (2, 3, 0, 5),
        (2, 3, 0, 0),
    ]
    schema = "a long, b long, c long, d long"
    scores = evaluate_expression(
        spark, schema, contingency_tables, likelihood.likelihood_terms(*cells)["llr"]
    )
    assert scores == [pytest.approx(13.485949), pytest.approx(0, abs=1e-9), None, None]
    large_counts = [(10**11, 10**11, 10**11, 10**11 + delta) for delta in (1, 0)]
    assert evaluate_expression(
        spark, schema, large_counts, likelihood.is_over_reported(*cells)
    ) == [True, False]


def test_flattening_rules(spark):
    df = spark.createDataFrame(
        [((1,), [(2, [3]), None], [[4]]), (None, None, None)],
        "s struct<`x.y`: int>, a array<struct<y: int, z: array<int>>>, m array<array<int>>",
    )
    flat_df = reshape.flatten(df, separator="/")
    assert flat_df.columns == ["s/x.y", "a/y", "a/z_j", "m"]
    assert list(map(tuple, flat_df.collect())) == [
        (1, [2, None], "[[3],null]", [[4]]),
        (None,) * 4,
    ]


@pytest.mark.parametrize(
    "schema", ["a struct<b: int>, A__b int", "`a b` int, `a-b` int"]
)
def test_flatten_and_sanitize_rejects_column_name_collisions(spark, schema):
    with pytest.raises(ValueError, match="several columns"):
        reshape.flatten_and_sanitize(spark.createDataFrame([], schema))

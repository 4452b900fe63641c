"""Tests for harmonic-sum evidence scoring: expected values, skew and downstream compatibility."""

import math

import pytest

from geneweft.plans.entities.associations import (
    direct_associations,
    write_source_scores,
)
from geneweft.plans.evidence.scoring import compute_harmonic_scores, write_associations
from geneweft.queries import load_query_sql
from geneweft.sources.tables import DISEASES_TABLE, EVIDENCE
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql
from tests.records import disease, evidence
from tests.releases import write_lines


def compute_harmonic_score(*scores):
    ranked = enumerate(sorted(scores, reverse=True), 1)
    return math.fsum(score / rank**2 for rank, score in ranked) * 6 / math.pi**2


def test_written_associations_have_harmonic_scores_and_are_readable_downstream(
    spark, tmp_path
):
    paths = [["top", "left", "leaf"], ["top", "right", "leaf"]]
    records = [
        *[evidence("twice", "G", "leaf", 0.5)] * 2,
        evidence("best", "G", "leaf", 1, sourceid="né.w", type=None),
        evidence("broad", "G", "top", 0.8),
        evidence("unknown", "G", "elsewhere", 0),
        *(
            evidence("no use", "G", "leaf", score)
            for score in (None, -0.1, 1.1, "high")
        ),
        evidence("no source", "G", "leaf", sourceid=None),
    ]
    inputs = (
        write_lines(tmp_path / "evidence.json", records),
        write_lines(
            tmp_path / "diseases.json", [disease("http://x/leaf", "Leaf", paths)]
        ),
    )
    output = str(tmp_path / "associations")
    associations_df = write_associations(spark, *inputs, output)

    leaf_score = pytest.approx(
        compute_harmonic_score(
            compute_harmonic_score(0.5, 0.5), compute_harmonic_score(1)
        )
    )
    assert collect_sorted_rows(
        associations_df.select("id", "is_direct", "n_evidence", "harmonic_sum.overall")
    ) == [
        ("G-elsewhere", True, 1, 0),
        ("G-leaf", True, 3, leaf_score),
        ("G-left", False, 3, leaf_score),
        ("G-right", False, 3, leaf_score),
        (
            "G-top",
            True,
            4,
            pytest.approx(
                compute_harmonic_score(
                    compute_harmonic_score(0.8, 0.5, 0.5), compute_harmonic_score(1)
                )
            ),
        ),
    ]
    assert collect_sorted_rows(direct_associations(spark, str(tmp_path))) == [
        (0, "G", "elsewhere", None, None),
        (leaf_score, "G", "leaf", None, "Leaf"),
        (
            pytest.approx(
                compute_harmonic_score(
                    compute_harmonic_score(0.8, 0.5, 0.5), compute_harmonic_score(1)
                )
            ),
            "G",
            "top",
            None,
            None,
        ),
    ]
    scores_df = write_source_scores(spark, output, str(tmp_path / "scores")).filter(
        "id = 'G-leaf'"
    )
    assert dict(scores_df["name", "score"].collect()) == pytest.approx(
        {
            "text-mining": compute_harmonic_score(0.5, 0.5),
            "né.w": compute_harmonic_score(1),
            "literature": compute_harmonic_score(0.5, 0.5),
        }
    )
    with pytest.raises(FileExistsError):
        write_associations(spark, *inputs, output)


def test_scores_match_reference_when_pairs_span_multiple_tasks(spark, odd_release):
    tables = EVIDENCE.load(spark, odd_release), DISEASES_TABLE.load(spark, odd_release)
    expected = run_sql(load_query_sql("score_associations"), odd_release)
    assert_same_rows(compute_harmonic_scores(*tables, rows_per_task=3), expected)


def test_skewed_pair_counts_all_records_with_tied_scores(spark, tiny_release):
    evidence_df = spark.range(30_000).selectExpr(
        "struct('G' AS id) AS target",
        "struct('D' AS id) AS disease",
        "'s' AS sourceid",
        "'t' AS type",
        "struct(1D AS association_score) AS scores",
    )
    (row,) = compute_harmonic_scores(
        evidence_df, DISEASES_TABLE.load(spark, tiny_release), 1000
    ).collect()
    assert row.n_evidence == 30_000
    assert row.datasources[0].score == pytest.approx(
        compute_harmonic_score(*[1] * 30_000), abs=1e-12
    )

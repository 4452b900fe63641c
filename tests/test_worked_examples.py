"""Tests that run queries on small releases of source files and check hand-computed results."""

from math import log

import pytest

from geneweft.queries import all_queries
from tests.comparison import collect_sorted_rows
from tests.records import disease, drug, evidence, report, make_trial_evidence
from tests.releases import write_lines

DRUGS = [drug("X", "x"), drug("Y", "y")]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, **tables):
        for table, rows in tables.items():
            write_lines(tmp_path / f"{table}.txt", rows)
        return all_queries()[name](spark, str(tmp_path))

    return run_query


def test_yearly_signal_scores_are_cumulative(run):
    rows = [
        ("1", "x", "rash", "20180101"),
        ("2", "x", "itch", "20181231"),
        ("3", "y", "itch", "20180601"),
        ("1", "x", "rash", "20190101"),
        ("4", "x", "rash", "20190101"),
    ]
    reports = [
        report(n, [drug_name], [reaction], receivedate=date)
        for n, drug_name, reaction, date in rows
    ]
    tables = {"adverse_reports": reports, "drugs": DRUGS, "blocked_reactions": []}
    scores_df = run("yearly_cumulative_signals", **tables).filter(
        "drug_id = 'X' AND reaction = 'rash'"
    )
    assert collect_sorted_rows(scores_df.drop("drug_id", "reaction")) == [
        (2018, 1, 2, 1, 3, pytest.approx(log(1 / 2) - 2 * log(2 / 3))),
        (2019, 2, 3, 2, 4, pytest.approx(log(1 / 2) - 3 * log(3 / 4))),
    ]


def test_each_eligibility_filter_removes_one_row(run):
    reports = [
        report(None, ["x"], ["rash"]),
        report("lay", ["x"], ["rash"], primarysource={"qualification": "5"}),
        report("fatal", ["x"], ["rash"], seriousnessdeath="1"),
        report(
            "alongside",
            [{"medicinalproduct": "x", "drugcharacterization": "2"}],
            ["rash"],
        ),
        report("blocked", ["x"], ["Fall"]),
        report("unknown", ["z"], ["rash"]),
        *[report("good", ["X"], ["fall", "rash"])] * 2,
    ]
    tables = {
        "adverse_reports": reports,
        "drugs": DRUGS,
        "blocked_reactions": [" FALL "],
    }
    funnel_df = run("report_eligibility_funnel", **tables)[
        "stage", "n_rows", "n_reports"
    ]
    assert collect_sorted_rows(funnel_df) == list(
        zip(range(1, 8), [8, 7, 6, 5, 4, 3, 2], [6, 6, 5, 4, 3, 2, 1])
    )


def test_drug_rollup_keeps_duplicate_urls_and_counts_url_lists(run):
    url_lists = [[{"url": "b"}, {"url": "a"}], [{"url": "a"}], [], None]
    rows = [make_trial_evidence(str(n), urls) for n, urls in enumerate(url_lists)] + [
        evidence("9", "G1", "D1")
    ]
    rollup_df = run("known_drug_rollup", evidence=rows)[
        "disease_id", "list_urls", "list_urls_counts"
    ]
    assert collect_sorted_rows(rollup_df) == [("D1", ["a", "a", "b"], 3)]


def test_file_report_counts_duplicates_within_and_across_files(run):
    studies = ["alone", "within", "within", "across", "across", "across", None, "null"]
    file_study_pairs = zip("aaaabbbb", studies)
    rows = [
        evidence("e", "G", "D", study=study, file_name=name)
        for name, study in file_study_pairs
    ]
    assert collect_sorted_rows(run("evidence_file_report", evidence=rows)) == [
        ("a", 4, 0, 1, 3, 1),
        ("b", 4, 0, 0, 4, 2),
    ]


def test_export_uses_min_score_per_evidence_id_and_source(run):
    rows = [
        evidence("1", "G", "D", 0.5),
        evidence("1", "G", "D", 0.25),
        evidence("1", "G", "D", 0.75, sourceid="cohort_scan"),
        evidence("2", "G", "D", 1.0),
        evidence("3", "G", "unknown"),
        evidence(None, "G", "D"),
    ]
    exported_df = run(
        "export_evidence", evidence=rows, diseases=[disease("a/D", "label", [["D"]])]
    )
    scores_df = exported_df[
        "evs_id", "ds__text_mining", "ds__cohort_scan", "ds__family_study"
    ]
    assert collect_sorted_rows(scores_df) == [
        *[("1", 0.25, 0.75, 0.0)] * 3,
        ("2", 1.0, 0.0, 0.0),
    ]


def test_idf_weighting_ranks_rare_source_first_and_excludes_ubiquitous_source(run):
    # Of three associations, one has cohort_scan and two have model_screen, so cohort_scan
    # has the higher IDF-weighted score: 0.25 ln(4/2) = 0.173 > 0.5 ln(4/3) = 0.144.
    scores = [{"cohort_scan": 0.25, "model_screen": 0.5}, {"model_screen": 0.1}, {}]
    rows = [
        {
            "id": str(n),
            "harmonic_sum": {"datasources": {"text-mining": 1.0, **source_scores}},
        }
        for n, source_scores in enumerate(scores)
    ]
    assert collect_sorted_rows(
        run("association_leading_sources", associations=rows)
    ) == [
        ("0", ["cohort_scan", "model_screen"]),
        ("1", ["model_screen"]),
        ("2", []),
    ]

"""Tests for incrementally merging deliveries into tables."""

from pathlib import Path

import pytest

from geneweft import cli
from geneweft.plans.evidence import summaries
from geneweft.plans.safety import downloads
from geneweft.snapshots import write_snapshot
from geneweft.sources import merge_table
from geneweft.streaming.batches import make_merge_sink, make_sum_table
from tests.comparison import collect_sorted_rows
from tests.records import evidence, report
from tests.releases import write_lines
from tests.stopping import fail_before_publish


@pytest.mark.parametrize("order", ["abc", "cbab"])
def test_merge_keeps_latest_version_regardless_of_delivery_order(
    spark, tmp_path, order
):
    deliveries = {
        "a": [("1", "2", "old"), (None, "1", "no id")],
        "b": [("1", "10", "new"), ("2", "1", "b")],
        "c": [("1", None, "late"), ("2", "1", "c")],
    }
    table_path = str(tmp_path / "table")
    for name in order:
        rows = [
            report(report_id, [product], [], name, safetyreportversion=version)
            for report_id, version, product in deliveries[name]
        ]
        downloads.merge_report_delivery(
            spark, write_lines(tmp_path / name, rows), table_path
        )
    snapshot_df = write_snapshot(
        spark, "reports", table_path, str(tmp_path / "snapshot")
    )
    actual_df = snapshot_df.select(
        "safetyreportid", "file_name", "patient.drug.medicinalproduct"
    )
    assert collect_sorted_rows(actual_df) == [("1", "b", ["new"]), ("2", "c", ["c"])]


def test_summaries_merge_each_file_once_and_recover_from_failure(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    table_path = str(tmp_path / "table")

    def write_and_merge(name, *rows):
        write_lines(input_dir / name, [{**row, "file_name": None} for row in rows])
        return summaries.merge_evidence_delivery(spark, str(input_dir), table_path)

    assert write_and_merge(
        "a", evidence("1", "G", "D", 0.25), evidence("1", "G", "D", 0.25)
    )
    with fail_before_publish("change"):
        write_and_merge("b", evidence("2", "G", "D", 1.0, sourceid="cohort_scan"))
    rows_after_failure = collect_sorted_rows(
        summaries.read_summaries(spark, table_path)
    )
    assert rows_after_failure == [("G", "D", 2, ["text-mining"], 0.25, 0.25)]

    assert summaries.merge_evidence_delivery(spark, str(input_dir), table_path)
    assert write_and_merge(
        "c", evidence("3", "H", "D", None, sourceid=None), evidence("4", None, "D")
    )
    assert not summaries.merge_evidence_delivery(spark, str(input_dir), table_path)
    assert collect_sorted_rows(summaries.read_summaries(spark, table_path)) == [
        ("G", "D", 3, ["cohort_scan", "text-mining"], 1.0, 0.5),
        ("H", "D", 1, [], None, None),
    ]
    aggregates = summaries.evidence_aggregates_table(spark, table_path)
    assert collect_sorted_rows(aggregates.applied_files().select("file_name")) == [
        ("a",),
        ("b",),
        ("c",),
    ]
    assert [Path(p).name for p in aggregates.superseded()] == [
        "0000000000-full",
        "0000000001-change",
    ]


def test_merges_same_named_evidence_files_and_reports_duplicates(
    spark, tmp_path, capsys
):
    table_path = str(tmp_path / "table")
    row = evidence("1", "G", "D", file_name=None)
    write_lines(tmp_path / "q1" / "data.json", [row])
    write_lines(tmp_path / "q2" / "data.json", [row, row])
    for quarter in ("q1", "q2", "q1"):
        options = "--delivery", str(tmp_path / quarter), "--table", table_path
        cli.main(["--log-level", "ERROR", "merge-evidence", *options])
    assert summaries.read_summaries(spark, table_path).first().n_evidence == 3
    *count_lines, skipped_line = capsys.readouterr().out.splitlines()
    assert [line[-1] for line in count_lines] == [
        "1",
        "1",
        "0",
    ] and "q1/data.json" in skipped_line


def test_merges_same_named_downloads_after_jsonl_conversion(spark, tmp_path):
    table_path = str(tmp_path / "table")
    merged_counts = []
    for attempt, quarter in enumerate(["2019q1", "2019q2", "2019q1"]):
        write_lines(
            tmp_path / quarter / "event.json", [{"results": [report(quarter, [], [])]}]
        )
        jsonl_path = str(tmp_path / f"lines-{attempt}")
        downloads.write_report_lines(spark, str(tmp_path / quarter), jsonl_path)
        merged_counts.append(
            downloads.merge_report_delivery(spark, jsonl_path, table_path).n_merged
        )
    latest_df = downloads.read_latest_reports(spark, table_path)[
        "safetyreportid", "file_name"
    ]
    assert merged_counts == [1, 1, 0]
    assert collect_sorted_rows(latest_df) == [
        ("2019q1", "event.json"),
        ("2019q2", "event.json"),
    ]


def test_stream_expires_only_its_own_superseded_versions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(merge_table, "MAX_CHANGE_FOLDERS", 0)
    batch_df = spark.sql("SELECT 'a' AS key, 1L AS n")
    previous_run, current_run = (
        make_sum_table(spark, str(tmp_path), ["key"]) for _ in range(2)
    )
    for batch_id, table in enumerate(
        [previous_run, current_run, current_run, current_run]
    ):
        make_merge_sink(table)(batch_df, batch_id)
    assert sorted(int(path.name[:10]) for path in tmp_path.iterdir()) == [0, 2, 3]
    assert collect_sorted_rows(current_run.read()) == [("a", 4)]

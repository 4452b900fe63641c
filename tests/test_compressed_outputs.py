"""Tests that large outputs are written as standard gzip-compressed JSON Lines."""

import gzip
import json
from pathlib import Path

import pytest

from geneweft.plans.evidence import audit
from geneweft.plans.exports import release
from geneweft.plans.safety.chain import write_safety_chain
from geneweft.sources import scratch
from tests.comparison import collect_sorted_rows
from tests.releases import read_rows, write_lines


@pytest.fixture
def shared(monkeypatch, tmp_path) -> Path:
    """Redirect the shared scratch directory for query output to ``tmp_path``."""
    monkeypatch.setattr(scratch, "shared_folder", lambda spark: str(tmp_path))
    return tmp_path


def read_compressed_records(root_dir: Path, dataset: str) -> list[dict]:
    contents = (
        gzip.decompress(part.read_bytes())
        for part in root_dir.glob(f"**/{dataset}/part-*")
    )
    return [json.loads(line) for content in contents for line in content.splitlines()]


def test_all_release_datasets_are_compressed(spark, tiny_release, shared):
    row_counts = dict(
        release.export_release(spark, tiny_release)["dataset", "n_rows"].collect()
    )
    assert {
        name: len(read_compressed_records(shared, name))
        for name in release.RELEASE_DATASETS
    } == row_counts


def test_flattened_evidence_compression_ratio_exceeds_four(spark, tiny_release, shared):
    evidence_df = release.export_evidence(spark, tiny_release)
    assert len(read_compressed_records(shared, "evidences")) == evidence_df.count() > 0
    parts = [part.read_bytes() for part in shared.glob("**/evidences/part-*")]
    assert 4 * sum(map(len, parts)) < sum(len(gzip.decompress(part)) for part in parts)


def test_safety_chain_scores_are_unchanged_by_compression(spark, tiny_release, shared):
    reports = read_rows(tiny_release, "adverse_reports")
    downloads = write_lines(shared / "event.json", [{"results": reports}])
    lookups = [
        f"{tiny_release}/{name}.parquet" for name in ("drugs", "blocked_reactions")
    ]
    uncompressed_df = write_safety_chain(
        spark, downloads, *lookups, str(shared / "plain")
    )
    compressed_df = write_safety_chain(
        spark, downloads, *lookups, str(shared / "small"), compress=True
    )
    assert collect_sorted_rows(compressed_df) == collect_sorted_rows(uncompressed_df)
    assert len(read_compressed_records(shared / "small", "reports")) == len(reports)
    assert all(
        read_compressed_records(shared / "small", name)
        for name in ("by_drug", "by_target", "thresholds")
    )


def test_audited_records_are_compressed(spark, tiny_release, shared):
    audit_df = audit.evidence_duplicate_audit(spark, tiny_release)
    row_counts = dict(audit_df.groupBy("outcome").count().collect())
    assert {
        outcome: len(read_compressed_records(shared, outcome))
        for outcome in audit.OUTCOMES
    } == row_counts

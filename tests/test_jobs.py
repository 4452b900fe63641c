"""Tests for job entry points: outputs, overwrite protection and resuming after failure."""

import json
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from geneweft import cli
from geneweft.plans.evidence.audit import (
    evidence_duplicate_audit,
    evidence_file_report,
    write_audit,
)
from geneweft.plans.evidence.records import SOURCES, write_clustered_evidence
from geneweft.plans.exports import any_table, release
from geneweft.plans.safety.chain import write_safety_chain
from geneweft.plans.safety.downloads import write_report_lines
from geneweft.queries import load_query_sql
from geneweft.sources import jsonl
from geneweft.streaming.evidence import current_duplicates, follow_duplicates
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql
from tests.records import make_association, evidence, gene, report, tissue
from tests.releases import group_by_file, read_rows, write_lines
from tests.stopping import fail_before_publish


def written(output_dir: Path) -> list[dict]:
    parts = sorted(output_dir.glob("part-*"))
    return [
        json.loads(line) for part in parts for line in part.read_bytes().splitlines()
    ]


def run_cli(*args):
    cli.main(["--log-level", "ERROR", *map(str, args)])


def test_cli_writes_signals_and_thresholds(spark, delivered_release, tmp_path):
    input_dir = Path(delivered_release)
    command = [
        *(
            "signals",
            "--reports",
            input_dir / "adverse_reports",
            "--drugs",
            input_dir / "drugs.json",
        ),
        *(
            "--blocked-reactions",
            input_dir / "blocked_reactions.txt",
            "--output",
            tmp_path,
        ),
    ]
    run_cli(*command)
    with pytest.raises(SystemExit, match="by_drug already exists"):
        run_cli(*command)
    by_target = str(tmp_path / "by_target")
    output = str(tmp_path / "out")
    run_cli("thresholds", "--scores", by_target, "--output", output, "--replicates", 20)
    scores_df = jsonl.read_dataset(spark, by_target)
    thresholds_df = jsonl.read_dataset(spark, output)
    assert written(tmp_path / "by_drug") and thresholds_df.columns[-1] == "crit_val"
    assert_same_rows(thresholds_df.drop("crit_val"), scores_df)


def test_cli_reports_missing_input_without_writing_output(tmp_path, capsys):
    with pytest.raises(SystemExit):
        run_cli("similar-subjects", "--output", tmp_path / "out")
    assert "--input-file" in capsys.readouterr().err and not list(tmp_path.iterdir())


def test_similar_subjects_from_compressed_triples(spark, tmp_path):
    triples = [{"subject": s, "object": o, "score": 0.5} for o in "xyz" for s in "abcd"]
    unscored = {"subject": "e", "object": "x"}
    source = write_lines(tmp_path / "in.json.gz", [*triples, unscored])
    run_cli(
        "similar-subjects",
        "--input-file",
        source,
        "--output",
        tmp_path / "out",
        "--neighbours",
        2,
    )
    actual = {
        row["subject"]: len(row["subject_synonyms"])
        for row in written(tmp_path / "out")
    }
    assert actual == dict.fromkeys("abcd", 2)


def test_expression_thresholds_filter_basket_targets(spark, tmp_path):
    levels = {
        "A": {"zscore": 1},
        "B": {"rna": 2},
        "C": {"protein": 3},
        "D": {"protein": 2},
    }
    write_lines(
        tmp_path / "genes.json", [gene(name, name, processes=["T"]) for name in levels]
    )
    write_lines(
        tmp_path / "associations.json",
        [make_association(n, n, "X", 0.5) for n in levels],
    )
    expression = [
        {"gene": n, "tissues": [tissue("skin", **level)]} for n, level in levels.items()
    ]
    write_lines(tmp_path / "gene_expression.json", expression)
    protein_dir = tmp_path / "protein_lines"
    write_lines(
        protein_dir / "names", [f"{name.lower()}\t{name}\t1\tx" for name in "ABEF"]
    )
    write_lines(
        protein_dir / "links",
        [f"{a} {b} 0 0 0 1 0 0 0 900" for a, b in ["ae", "be", "af"]],
    )
    paths = write_lines(
        tmp_path / "paths", [{"go_id": "T", "go_set": ["T", "U", "too far"]}]
    )
    command = [
        *("target-baskets", "--data-dir", tmp_path, "--ontology-paths", paths),
        *(
            "--zscore",
            1,
            "--rna-level",
            2,
            "--protein-level",
            3,
            "--output",
            tmp_path / "out",
        ),
    ]
    with pytest.raises(SystemExit, match="no file links.txt"):
        run_cli(*command)
    run_cli(*command, "--links-file", "links", "--names-file", "names")
    baskets = written(tmp_path / "out")
    actual = {b["go_path_elem"]: (b["targets"], b["targets_joint"]) for b in baskets}
    assert actual == dict.fromkeys("TU", (list("ABC"), list("ABCE")))


def test_cli_writes_named_query_result(spark, tiny_release, tmp_path):
    output = str(tmp_path / "out")
    run_cli(
        "query",
        "--name",
        "drug_target_pairs",
        "--data-dir",
        tiny_release,
        "--output",
        output,
    )
    actual_df = jsonl.read_dataset(spark, output)
    assert_same_rows(
        actual_df, run_sql(load_query_sql("drug_target_pairs"), tiny_release)
    )


def test_release_export_resumes_after_failure(
    spark, delivered_release, tiny_release, tmp_path
):
    with fail_before_publish("expression"):
        release.write_release(spark, delivered_release, str(tmp_path))
    published_files = set((tmp_path / "diseases").iterdir())
    summary_df = release.write_release(spark, delivered_release, str(tmp_path))

    assert set((tmp_path / "diseases").iterdir()) == published_files
    assert_same_rows(
        summary_df, run_sql(load_query_sql("export_release"), tiny_release)
    )
    genes = [row["target__id"] for row in written(tmp_path / "expression")]
    assert genes == sorted(genes)
    evidence_dir = str(tmp_path / "evidences")
    assert (
        "scores"
        in jsonl.read_schema(spark, evidence_dir, jsonl.NESTED_SCHEMA_FILE).names
    )
    source_columns = [
        name
        for name in jsonl.read_schema(spark, evidence_dir).names
        if "ds__" == name[:4]
    ]
    assert source_columns == sorted(
        f"ds__{source}".replace("-", "_") for source in SOURCES
    )


def test_audit_preserves_full_records_and_supports_arbitrary_key_fields(
    spark, tmp_path
):
    def make_record(record_id, assay):
        fields = {
            "unique_association_fields": {"assay": assay},
            "file_name": None,
            "note": record_id,
        }
        return evidence(record_id, "G", "D", **fields)

    # Synthetic malformed input: a truncated line and a non-object JSON value.
    malformed_lines = ['{"id": "3', "[3]"]
    write_lines(
        tmp_path / "in" / "a.json",
        [make_record("1", "x"), make_record("2", "y"), *malformed_lines],
    )
    write_lines(tmp_path / "in" / "b.json", [make_record("4", "x")])
    write_audit(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    (unique,) = written(tmp_path / "out" / "uniques")
    assert unique["note"] == "2" and unique["filename"].endswith("/in/a.json")
    duplicates = written(tmp_path / "out" / "duplicates")
    copies = sorted((row["note"], row["basename"], row["copies"]) for row in duplicates)
    assert copies == [("1", "a.json", 2), ("4", "b.json", 2)]
    with pytest.raises(FileExistsError):
        write_audit(spark, str(tmp_path / "in"), str(tmp_path / "out"))


def test_all_audits_keep_records_with_type_mismatches(spark, tmp_path):
    # Synthetic malformed input: three type mismatches and a truncated line.
    lines = [
        evidence("twin", "G", "D", score="0.5"),
        evidence("other twin", "G", "D"),
        {**evidence("alone", "H", "D"), "target": {"target_class": "no list"}},
        {"unique_association_fields": 3, "id": "no identity"},
        '{"id": "cut',
    ]
    write_lines(tmp_path / "evidence" / "odd-1.json", lines)
    audit_df = evidence_duplicate_audit(spark, str(tmp_path))["id", "copies"]
    assert dict(audit_df.collect()) == {
        "twin": 2,
        "other twin": 2,
        "alone": None,
        "no identity": None,
    }
    assert collect_sorted_rows(evidence_file_report(spark, str(tmp_path))) == [
        ("odd-1.json", 5, 1, 2, 2, 0)
    ]
    follow_duplicates(
        spark, str(tmp_path / "evidence"), str(tmp_path / "out")
    ).awaitTermination()
    assert collect_sorted_rows(
        current_duplicates(spark, str(tmp_path / "out")).select("copies")
    ) == [(2,)]


def test_safety_chain_resumes_after_failure(spark, tiny_release, tmp_path):
    for name, rows in group_by_file(read_rows(tiny_release, "adverse_reports")).items():
        write_lines(tmp_path / "downloads" / name / "event.json", [{"results": rows}])
    lookups = (
        f"{tiny_release}/{name}.parquet" for name in ("drugs", "blocked_reactions")
    )
    args = str(tmp_path / "downloads"), *lookups, str(tmp_path / "out")
    with fail_before_publish("by_target"):
        write_safety_chain(spark, *args)
    published_files = set((tmp_path / "out" / "by_drug").iterdir())
    scores_df = write_safety_chain(spark, *args)

    assert set((tmp_path / "out" / "by_drug").iterdir()) == published_files
    assert scores_df.filter("isnull(crit_val) != (kind = 'target')").isEmpty()
    for kind in ("drug", "target"):
        expected = run_sql(load_query_sql(f"{kind}_reaction_signals"), tiny_release)
        actual_df = scores_df.filter(scores_df.kind == kind).withColumnRenamed(
            "entity_id", f"{kind}_id"
        )
        columns = [f"{kind}_id", "reaction", "a", "llr"]
        assert_same_rows(actual_df.select(columns), expected.select(columns))


def test_clustered_evidence_is_range_partitioned_and_splits_skewed_target(
    spark, tmp_path
):
    targets = ["hot" if n % 3 == 0 else f"g{n % 50}" for n in range(600)] + [None]
    rows = [evidence(str(i), target, "D") for i, target in enumerate(targets)]
    source = write_lines(tmp_path / "in.json", rows)
    write_clustered_evidence(spark, source, str(tmp_path / "out"), n_files=8)
    parts = sorted((tmp_path / "out").glob("part-*"))
    targets_per_file = [
        [t or "" for t in pq.read_table(part)["target_id"].to_pylist()]
        for part in parts
    ]
    assert all(a <= b for a, b in pairwise(sum(targets_per_file, [])))
    assert (
        sum(map(len, targets_per_file)) == len(targets)
        and max(map(len, targets_per_file)) < 150
    )


def test_extracts_reports_from_nested_download_directories(spark, tmp_path):
    results = [
        report("1", ["a"], ["line\nbreak"]),
        report("1", ["a"], ["line\nbreak"]),
        {},
    ]
    documents = {
        "2020/q1/named.json": {"meta": {"file_name": "own name"}, "results": results},
        "2020/plain.json": {"results": results[:1]},
        "empty.json": {"results": []},
        "missing.json": {"meta": {}},
    }
    for name, document in documents.items():
        write_lines(tmp_path / "in" / name, [json.dumps(document, indent=1)])
    reports_df = write_report_lines(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert collect_sorted_rows(
        reports_df.select("file_name", "patient.reaction.reactionmeddrapt")
    ) == [
        ("own name", None),
        ("own name", ["line\nbreak"]),
        ("own name", ["line\nbreak"]),
        ("plain.json", ["line\nbreak"]),
    ]


def test_flat_dump_includes_field_present_in_only_one_record(spark, tmp_path):
    extended_record = {"id": 2, "new-part": {"tags": [{"name": "a", "codes": [1]}]}}
    source = write_lines(tmp_path / "in.json", [{"id": 1}, extended_record])
    flat_df = any_table.write_flat_dump(spark, source, str(tmp_path / "out"))
    assert collect_sorted_rows(any_table.describe_columns(flat_df)) == [
        ("id", "bigint", 2, 2),
        ("new_part__tags__codes_j", "string", 2, 1),
        ("new_part__tags__name", "array<string>", 2, 1),
    ]
    assert collect_sorted_rows(flat_df) == [(1, None, None), (2, "[[1]]", ["a"])]


def test_clean_sheet_normalizes_column_names_and_newlines(spark, tmp_path):
    lines = ["Gene Name,Free-Text,Count", 'A,"one\n""two""",3']
    source = write_lines(tmp_path / "sheet.csv", lines)
    cleaned_df = any_table.write_clean_sheet(spark, source, str(tmp_path / "out"))
    assert written(tmp_path / "out") == [
        {"gene_name": "A", "free_text": 'one "two"', "count": 3}
    ]
    assert_same_rows(any_table.clean_sheet(cleaned_df), cleaned_df)

"""Tests that streaming results match batch results despite late data, restarts and replays."""

import datetime
from pathlib import Path

from pyspark.sql import functions as F

from geneweft.operators.joins import join_lookup
from geneweft.queries import load_query_sql
from geneweft.session import ROCKSDB_STATE_SETTINGS
from geneweft.sources.tables import BLOCKED_REACTIONS_TABLE, DRUGS_TABLE
from geneweft.streaming import evidence as evidence_streams
from geneweft.streaming import reports as report_streams
from geneweft.streaming.batches import start
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql
from tests.records import disease, drug, evidence, gene, report
from tests.releases import read_rows, write_lines
from tests.stopping import fail_after_publish, fail_before_publish


def test_streaming_scores_match_batch_query_after_replay(spark, tiny_release, tmp_path):
    rows = read_rows(tiny_release, "adverse_reports")
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    lookup_paths = [
        table.locate(spark, tiny_release)
        for table in (DRUGS_TABLE, BLOCKED_REACTIONS_TABLE)
    ]

    def run_stream():
        report_streams.follow_drug_signals(
            spark, str(input_dir), *lookup_paths, output_dir
        ).awaitTermination()

    write_lines(input_dir / "first.json", rows[200:])
    with fail_after_publish("full"):
        run_stream()
    assert report_streams.current_drug_signals(spark, output_dir).count() > 0
    write_lines(input_dir / "overlapping.json", rows[:300])
    run_stream()

    scores_df = report_streams.current_drug_signals(spark, output_dir)
    expected = run_sql(load_query_sql("drug_reaction_signals"), tiny_release)
    assert_same_rows(scores_df, expected.select(scores_df.columns))


def test_late_fatal_report_version_updates_monthly_counts(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    drugs_path = write_lines(
        tmp_path / "drugs.json", [drug("X", "name", synonyms=["alias"])]
    )

    def ingest_reports(file_name, *rows):
        write_lines(input_dir / file_name, rows)
        report_streams.follow_monthly_reports(
            spark, str(input_dir), drugs_path, output_dir
        ).awaitTermination()
        return collect_sorted_rows(
            report_streams.current_monthly_reports(spark, output_dir)
        )

    jan_2020 = datetime.date(2020, 1, 1)
    may_2001 = datetime.date(2001, 5, 1)
    invalid_reports = [
        report(None, ["name"], None),
        report("3", ["name"], None, receivedate="20200231"),
    ]
    assert ingest_reports(
        "a", report("1", ["Name", "ALIAS"], None), *invalid_reports
    ) == [(jan_2020, "X", 1, 0)]
    fatal_report = report("1", ["name"], None, seriousnessdeath="1")
    assert ingest_reports(
        "b",
        fatal_report,
        fatal_report,
        report("1", ["name"], None, receivedate="20010531"),
    ) == [
        (may_2001, "X", 1, 0),
        (jan_2020, "X", 1, 1),
    ]


def test_detects_duplicates_across_restarts(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")

    def run_stream():
        evidence_streams.follow_duplicates(
            spark, str(input_dir), output_dir
        ).awaitTermination()
        return collect_sorted_rows(
            evidence_streams.current_duplicates(spark, output_dir).drop("hash_digest")
        )

    def make_record(study):
        return evidence("e", "G", "D", study=study, file_name=None)

    # The two plain-text lines are synthetic malformed records.
    write_lines(
        input_dir / "m",
        [make_record(None), make_record("alone"), "not json", "not json"],
    )
    assert run_stream() == []
    write_lines(input_dir / "a", [make_record("null"), make_record("null")])
    with fail_before_publish("change"):
        run_stream()
    assert run_stream() == [(3, "a", "m")]


def test_enrichment_appends_exactly_once_and_records_quarantine_reasons(
    spark, tmp_path
):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    genes_path = write_lines(tmp_path / "genes.json", [gene("G", "SYMBOL")])
    diseases_path = write_lines(
        tmp_path / "diseases.json", [disease("http://a/D/", "label", None)]
    )

    def run_stream():
        stream = evidence_streams.follow_enrichment(
            spark, str(input_dir), genes_path, diseases_path, output_dir, 1
        )
        stream.awaitTermination()

    valid_record = evidence("1", "G", "D", file_name=None)
    # The plain-text line is a synthetic malformed record.
    write_lines(
        input_dir / "a", [valid_record, "not json", {**valid_record, "id": None}]
    )
    write_lines(
        input_dir / "b",
        [
            valid_record,
            {**valid_record, "target": None},
            {**valid_record, "disease": {"id": "d"}},
        ],
    )
    with fail_after_publish("batch=1"):
        run_stream()
    run_stream()

    expected_row = ("1", "text-mining", "literature", 0.5, "G", "SYMBOL", "D", "label")
    assert collect_sorted_rows(
        evidence_streams.read_accepted_evidence(spark, output_dir)
    ) == [expected_row, expected_row]
    quarantined_df = evidence_streams.read_quarantined_evidence(spark, output_dir)
    assert collect_sorted_rows(
        quarantined_df.select("file_name", "reason", "broken_line", "record.disease.id")
    ) == [
        ("a", "malformed_line", "not json", None),
        ("a", "missing_id", None, "D"),
        ("b", "unknown_disease", None, "d"),
        ("b", "unknown_target", None, "D"),
    ]


def test_stream_started_on_empty_directory_resolves_field_aliases(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    genes_path = write_lines(tmp_path / "genes.json", [gene("G", "SYMBOL")])
    diseases_path = write_lines(
        tmp_path / "diseases.json", [disease("D", "label", None)]
    )
    paths = str(tmp_path / "inbox"), genes_path, diseases_path, str(tmp_path / "out")
    stream = evidence_streams.follow_enrichment(
        spark, *paths, interval="100 milliseconds"
    )
    try:
        records = [
            evidence("1", "G", "D"),
            evidence("2", "G", "D", sourceid=None, sourceID="late"),
        ]
        Path(write_lines(tmp_path / "a", records)).rename(tmp_path / "inbox" / "a")
        stream.processAllAvailable()
    finally:
        stream.stop()
    accepted_df = evidence_streams.read_accepted_evidence(spark, paths[-1])
    assert collect_sorted_rows(accepted_df["evs_id", "datasource"]) == [
        ("1", "text-mining"),
        ("2", "late"),
    ]


def test_stateful_stream_distributes_hot_key_across_tasks(spark, tmp_path, settings):
    write_lines(tmp_path / "inbox" / "a", [{"name": "hot", "n": n} for n in range(400)])
    stream_df = spark.readStream.json(str(tmp_path / "inbox"), "name string, n int")
    joined_df = join_lookup(
        stream_df, spark.sql("SELECT explode(array('hot', 'cold')) AS name"), "name"
    )
    task_counts_df = (
        joined_df.withColumn("task", F.spark_partition_id()).groupBy("task").count()
    )
    row_counts = []

    def collect_counts(batch_df, batch_id):
        row_counts.extend(row["count"] for row in batch_df.collect())

    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        start(
            task_counts_df, collect_counts, str(tmp_path / "out"), None, "complete"
        ).awaitTermination()
    assert sum(row_counts) == 400 and max(row_counts) < 200


def get_last_batch_plan(stream, capsys) -> str:
    stream.awaitTermination()
    stream.explain()
    return capsys.readouterr().out


def test_signal_stream_does_not_broadcast_salted_lookups(spark, tmp_path, capsys):
    write_lines(
        tmp_path / "inbox" / "a", [report("1", ["aspirin"], ["rash", "blocked"])]
    )
    drugs_path = write_lines(tmp_path / "drugs.json", [drug("D", "aspirin")])
    blocklist_path = write_lines(tmp_path / "blocked.txt", ["blocked"])
    output_dir = str(tmp_path / "out")
    paths = str(tmp_path / "inbox"), drugs_path, blocklist_path, output_dir
    plan = get_last_batch_plan(
        report_streams.follow_drug_signals(spark, *paths), capsys
    )
    assert "Join" in plan and "Broadcast" not in plan
    scores_df = report_streams.current_drug_signals(spark, output_dir)
    assert collect_sorted_rows(scores_df["drug_id", "reaction", "a"]) == [
        ("D", "rash", 1)
    ]


def test_enrichment_joins_each_batch_without_replicating_lookups(
    spark, tmp_path, monkeypatch, capsys
):
    original_resolve = evidence_streams.resolve_evidence

    def resolve_and_explain(*dfs):
        resolved_df = original_resolve(*dfs)
        resolved_df.explain()
        return resolved_df

    monkeypatch.setattr(evidence_streams, "resolve_evidence", resolve_and_explain)
    write_lines(tmp_path / "inbox" / "a", [evidence("1", "G", "D")])
    genes_path = write_lines(tmp_path / "genes.json", [gene("G", "SYMBOL")])
    diseases_path = write_lines(
        tmp_path / "diseases.json", [disease("D", "label", None)]
    )
    paths = str(tmp_path / "inbox"), genes_path, diseases_path, str(tmp_path / "out")
    evidence_streams.follow_enrichment(spark, *paths).awaitTermination()
    plan = capsys.readouterr().out
    assert "AdaptiveSparkPlan" in plan and "explode(array(xxhash64" not in plan
    accepted_df = evidence_streams.read_accepted_evidence(spark, paths[-1])
    assert collect_sorted_rows(accepted_df["evs_id", "symbol", "label"]) == [
        ("1", "SYMBOL", "label")
    ]


def test_monthly_stream_does_not_broadcast_salted_drug_names(spark, tmp_path, capsys):
    write_lines(tmp_path / "inbox" / "a", [report("1", ["aspirin"], ["rash"])])
    drugs_path = write_lines(tmp_path / "drugs.json", [drug("D", "aspirin")])
    paths = str(tmp_path / "inbox"), drugs_path, str(tmp_path / "out")
    plan = get_last_batch_plan(
        report_streams.follow_monthly_reports(spark, *paths), capsys
    )
    assert "Join" in plan and "Broadcast" not in plan
    counts_df = report_streams.current_monthly_reports(spark, paths[-1])
    assert collect_sorted_rows(counts_df) == [(datetime.date(2020, 1, 1), "D", 1, 0)]


def ingest_report_and_get_state(spark, base_dir, report_id):
    """Ingest a report and return whether the state store is RocksDB, plus the monthly counts."""
    write_lines(
        base_dir / "inbox" / report_id,
        [report(n, ["name"], None) for n in ("1", report_id)],
    )
    drugs_path = write_lines(base_dir / "drugs.json", [drug("D", "name")])
    paths = str(base_dir / "inbox"), drugs_path, str(base_dir / "out")
    stream = report_streams.follow_monthly_reports(spark, *paths)
    stream.awaitTermination()
    uses_rocksdb = (
        "rocksdbSstFileSize" in stream.lastProgress.stateOperators[0].customMetrics
    )
    return uses_rocksdb, collect_sorted_rows(
        report_streams.current_monthly_reports(spark, paths[-1])
    )


def test_state_store_defaults_to_rocksdb_in_unconfigured_session(
    spark, tmp_path, settings
):
    with settings(ROCKSDB_STATE_SETTINGS):
        for key in ROCKSDB_STATE_SETTINGS:
            spark.conf.unset(key)
        jan_2020 = datetime.date(2020, 1, 1)
        assert ingest_report_and_get_state(spark, tmp_path, "1") == (
            True,
            [(jan_2020, "D", 1, 0)],
        )
        assert ingest_report_and_get_state(spark, tmp_path, "2") == (
            True,
            [(jan_2020, "D", 2, 0)],
        )
        assert not set(ROCKSDB_STATE_SETTINGS) & set(spark.conf.getAll)


def test_configured_state_store_is_used_and_resumes_from_checkpoint(
    spark, tmp_path, settings
):
    hdfs_provider = (
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    )
    jan_2020 = datetime.date(2020, 1, 1)
    with settings({"spark.sql.streaming.stateStore.providerClass": hdfs_provider}):
        assert ingest_report_and_get_state(spark, tmp_path, "1") == (
            False,
            [(jan_2020, "D", 1, 0)],
        )
    assert ingest_report_and_get_state(spark, tmp_path, "2") == (
        False,
        [(jan_2020, "D", 2, 0)],
    )

"""Tests for reading source files and publishing results."""

import gzip
import json
from itertools import chain, islice, repeat
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from geneweft.plans.entities import associations
from geneweft.sources import files, jsonl, scratch, tables, text
from geneweft.sources.documents import iter_array_elements, read_documents
from tests.comparison import collect_sorted_rows
from tests.records import make_association, evidence
from tests.releases import write_lines


@pytest.mark.parametrize("infer_schema", [False, True])
def test_reads_jsonl_from_files_directories_and_globs(spark, tmp_path, infer_schema):
    def make_record(number):
        return {**make_association("G", "S", "D", 0.5), "target": {"id": f"G{number}"}}

    write_lines(tmp_path / "a.json", [make_record(1)])
    write_lines(tmp_path / "b.json.gz", [make_record(2)])
    write_lines(tmp_path / "deep" / "down" / "c.json", [make_record(3)])
    for path, expected in {"b.json.gz": "2", "*.json*": "12", "": "123"}.items():
        df = tables.ASSOCIATIONS_TABLE.read(spark, str(tmp_path / path), infer_schema)
        assert collect_sorted_rows(df.select("target.id")) == [
            (f"G{number}",) for number in expected
        ]


@pytest.mark.parametrize("infer_schema", [False, True])
def test_field_aliases_are_resolved_per_record(spark, tmp_path, infer_schema):
    # The first record of each dump contains the alias as a value, not as a field name.
    cases = [
        (
            tables.ASSOCIATIONS_TABLE,
            make_association("harmonic-sum", "S", "D", 0.5),
            "harmonic_sum.overall",
        ),
        (tables.EVIDENCE, evidence("sourceID", "G", "D"), "sourceid"),
        (
            tables.INTERACTIONS_TABLE,
            {"interactora_uniprot_name": "interactorA_uniprot_name"},
            None,
        ),
    ]
    for table, record, field_path in cases:
        name, alias = next(iter(table.spellings.items()))
        aliased_record = {
            alias if key == name else key: value for key, value in record.items()
        }
        dump_path = write_lines(
            tmp_path / table.name, [record] * 200 + [aliased_record] * 150
        )
        assert (
            table.read(spark, dump_path, infer_schema)
            .select(F.count(field_path or name))
            .first()[0]
            == 350
        )


def test_keeps_scores_of_datasource_first_seen_in_last_record(spark, tmp_path):
    first_record = {**make_association("G", "S", "D", 0.5), "id": "1"}
    first_record["harmonic_sum"]["datatypes"] = {"literature": 0.0, "known_drug": None}
    last_record = {"id": "2", "harmonic-sum": {"datasources": {"panel-x": 1}}}
    dump_path = write_lines(
        tmp_path / "associations.json",
        [first_record, *[{"id": "3"}] * 200, last_record],
    )
    assert collect_sorted_rows(
        associations.write_source_scores(spark, dump_path, str(tmp_path / "out"))
    ) == [
        ("1", "G", "D", "datatype", "literature", 0.0),
        ("2", None, None, "datasource", "panel-x", 1.0),
    ]
    flat_df = associations.association_scores_flat(spark, str(tmp_path))
    assert collect_sorted_rows(
        flat_df.select("score_datasource__panel_x").dropna()
    ) == [(1,)]


def test_inferred_schema_extends_declared_schema(spark, tmp_path):
    record = {
        "id": "G",
        "go": None,
        "tractability": {"antibody": {"score": 1, "note": "new"}},
    }
    genes_df = tables.GENES_TABLE.read(
        spark, write_lines(tmp_path / "g.json", [record]), infer_schema=True
    )
    assert collect_sorted_rows(genes_df.select("go.id", "tractability.antibody.*")) == [
        (None, 1.0, None, "new")
    ]


def test_malformed_lines_raise_unless_drop_malformed_is_set(spark, tmp_path):
    # The second line is intentionally truncated.
    path = write_lines(tmp_path / "a.json", ['{"n": 1}', '{"n": 2, "m'])
    assert collect_sorted_rows(jsonl.read_jsonl(spark, path, drop_malformed=True)) == [
        (1,)
    ]
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        jsonl.read_jsonl(spark, path, "n long").collect()


def test_permissive_read_keeps_malformed_lines_and_file_name(spark, tmp_path):
    # Synthetic bad input: lines that are not a single JSON object, and a field of the wrong type.
    malformed_lines = [
        '{"id": "cut", "target": {"id',
        '[{"id": "1"}]',
        '{"id": "1"}, {"id": "2"}',
        "7",
    ]
    records = [{"id": "whole"}, {"scores": 3, "id": "typed"}]
    write_lines(tmp_path / "one +1.json", [*records, "", *malformed_lines])
    df = tables.EVIDENCE.read(spark, str(tmp_path))
    assert [row.id for row in df.collect()] == [
        "whole",
        "typed",
        None,
        None,
        None,
        None,
    ]
    assert [row[0] for row in df.select("broken_line").collect()] == [
        None,
        None,
        *malformed_lines,
    ]
    assert collect_sorted_rows(df.select("file_name").distinct()) == [("one +1.json",)]


@pytest.mark.parametrize("size", [1, 7, 1000])
def test_parsed_records_are_independent_of_chunk_size(size):
    results = [{"text": 'a "], {" \\'}, {}, 12.5e3, None, {"results": [1]}]
    document = json.dumps(
        {"meta": {"results": [0]}, "results": results, "n": 10.25}, indent=1
    )
    chunks = [
        document[offset : offset + size] for offset in range(0, len(document), size)
    ]
    assert list(map(json.loads, iter_array_elements(chunks, "results"))) == results
    with pytest.raises(ValueError):
        list(iter_array_elements([document[:-20]], "results"))


def test_parser_yields_records_lazily():
    infinite_chunks = chain(['{"results": ['], repeat('{"n": 1}, '))
    assert (
        list(islice(iter_array_elements(infinite_chunks, "results"), 3))
        == ['{"n": 1}'] * 3
    )


# Synthetic malformed records.
@pytest.mark.parametrize(
    "fault", ['{"n": 1 "m": 2}', '{"n": nope}', '{"n": "open}', '{"n": [1}']
)
def test_parser_fails_fast_on_malformed_record(fault):
    remaining = iter(['{"n": 1}, '] * 1000)
    with pytest.raises(ValueError, match="malformed JSON at character [23]"):
        list(
            iter_array_elements(
                chain(['{"results": [{"n": 1}, ', fault, ", "], remaining), "results"
            )
        )
    assert len(list(remaining)) > 990


def test_parser_handles_tokens_split_across_chunks():
    document = r'{"results": [[true, null, -1.5e-10, "\ud83d\ude00 \\", -Infinity], false, 12]}'
    for offset in range(len(document)):
        elements = iter_array_elements(
            [document[:offset], document[offset:]], "results"
        )
        assert list(map(json.loads, elements)) == json.loads(document)["results"]


def test_documents_are_read_once_and_named_from_meta_at_any_position(spark, tmp_path):
    results = [{"n": n, "pad": "x" * 500} for n in range(10_000)]
    meta = {"file_name": "é"}
    documents = {
        "early": {"meta": meta, "results": results},
        "late": {"results": results, "other": results, "meta": meta},
        "none": {"results": results, "meta": 7},
    }
    for name, document in documents.items():
        write_lines(tmp_path / name, [json.dumps(document)])

    def get_bytes_read():
        fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(stats.getBytesRead() for stats in fs_stats)

    bytes_before = get_bytes_read()
    records_df = read_documents(spark, str(tmp_path), "n int")
    file_totals_df = records_df.groupBy(
        F.substring_index("file_path", "/", -1), "file_name"
    ).sum("n")
    expected_names = {"early": "é", "late": "é", "none": "none"}
    assert collect_sorted_rows(file_totals_df) == [
        (*pair, sum(range(10_000))) for pair in expected_names.items()
    ]
    assert (
        1
        <= (get_bytes_read() - bytes_before) / files.size_in_bytes(spark, str(tmp_path))
        < 1.3
    )


def test_malformed_document_error_includes_file_name(spark, tmp_path):
    # Simulate a truncated download.
    write_lines(tmp_path / "cut.json", ['{"results": [{"n": 1}, {"n"'])
    with pytest.raises(Exception, match="cut.json: malformed JSON at character"):
        read_documents(spark, str(tmp_path), "n int")


def test_load_finds_dump_by_upstream_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="genes"):
        tables.GENES_TABLE.load(spark, str(tmp_path))
    write_lines(tmp_path / "20.01_gene-data.json.gz", [{"id": "G"}])
    assert tables.GENES_TABLE.load(spark, str(tmp_path)).first().id == "G"


def test_read_delimited_drops_lines_with_wrong_column_count(spark, tmp_path):
    path = write_lines(tmp_path / "a.txt", ['1|"x', "2|", "3", "", "4|y|z"])
    assert collect_sorted_rows(text.read_delimited(spark, path, "|", ["n", "v"])) == [
        ("1", '"x'),
        ("2", None),
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_stanzas_stay_intact_across_input_splits(spark, tmp_path, settings, line_end):
    terms = (
        f"[Term]\nid: T{n}\ndef: x\n[PMID:1]\n[Term]\nis_obsolete: true"
        for n in range(30)
    )
    stanzas = ["format-version: 1", *terms, "stray"]
    content = "".join(stanza + "\n" * (2 + n % 3) for n, stanza in enumerate(stanzas))
    (tmp_path / "a b.obo").write_bytes(content.replace("\n", line_end).encode())
    with settings({"spark.sql.files.maxPartitionBytes": "37"}):
        rows = text.read_stanzas(spark, str(tmp_path / "a b.obo")).collect()
    assert sorted(row.stanza for row in rows) == sorted(stanzas)
    assert len({row.stanza_id for row in rows}) == len(stanzas)


@pytest.mark.parametrize("single_file", [False, True])
def test_tsv_rows_are_sorted_across_part_files(spark, tmp_path, settings, single_file):
    df = spark.range(300).selectExpr(
        "string(id % 12) AS name", "pmod(hash(id), 50) AS position"
    )
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        text.write_sorted_tsv(df, str(tmp_path / "out"), df.columns, single_file)
    part_files = sorted((tmp_path / "out").glob("part-*.gz"))
    rows = []
    for part_file in part_files:
        header, *lines = gzip.decompress(part_file.read_bytes()).decode().splitlines()
        assert header == "name\tposition"
        rows += [(name, int(position)) for name, position in map(str.split, lines)]
    assert (len(part_files) == 1) == single_file
    assert rows == collect_sorted_rows(df)


def test_dataset_round_trips_with_schema_and_rejects_overwrite(spark, tmp_path):
    df = spark.sql(
        "SELECT 1 AS n, array(NULL, 'a') AS list, double(NULL) AS never_filled"
    )
    path = str(tmp_path / "out")
    jsonl.write_dataset(df, path)
    with pytest.raises(FileExistsError):
        jsonl.write_dataset(df.limit(0), path)
    stored_df = jsonl.read_dataset(spark, path)
    assert (stored_df.dtypes, stored_df.collect()) == (df.dtypes, df.collect())


def test_concurrent_publish_raises_for_second_writer(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "out")
    jsonl.write_dataset(spark.range(1), path)
    # Simulate the first writer finishing after the second writer's existence check.
    monkeypatch.setattr(files, "require_absent", lambda *args: None)
    with pytest.raises(OSError):
        jsonl.write_dataset(spark.range(5), path)
    assert jsonl.read_dataset(spark, path).count() == 1


def test_failed_write_publishes_no_output(spark, tmp_path):
    failing_df = spark.range(2).select(
        F.assert_true(F.col("id") == 0, "stopped").cast("int")
    )
    with pytest.raises(Exception, match="stopped|TASK_WRITE_FAILED"):
        jsonl.write_dataset(failing_df, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_materialize_writes_to_checkpoint_dir(spark, tmp_path, settings):
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with settings(allow_core_confs), settings({"spark.checkpoint.dir": str(tmp_path)}):
        assert scratch.materialize(spark.range(3)).count() == 3
    assert (
        sum(
            pq.read_metadata(p).num_rows for p in Path(tmp_path).rglob("part-*.parquet")
        )
        == 3
    )


def test_releasing_scratch_table_deletes_only_its_own_files(spark):
    released_df, retained_df = (scratch.materialize(spark.range(3)) for _ in range(2))
    scratch.release(released_df)
    assert (
        not files.exists(spark, released_df.inputFiles()[0])
        and retained_df.count() == 3
    )
    with pytest.raises(KeyError):
        scratch.release(spark.read.parquet(*retained_df.inputFiles()))


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=context))

"""Tests that lossless jobs preserve every input value in their output files.

All records are synthetic and deliberately mistyped or malformed.
"""

import json
import random
from decimal import Decimal
from pathlib import Path

import pytest

from geneweft.plans.evidence.audit import AUDIT_COLUMN_TYPES, write_audit
from geneweft.plans.evidence.mixed_types import (
    REJECTED_LINES_PATH,
    write_single_typed_evidence,
)
from geneweft.sources.jsonl import read_dataset, read_schema
from tests.comparison import collect_sorted_rows
from tests.releases import write_lines

EDGE_CASE_JSON_FIELDS = [
    '"scores": {"association_score": "high"}, "target": {"target_class": "kinase"}',
    '"scores": {"association_score": 0.10}, "target": {"target_class": ["a", null, 3]}',
    '"scores": {"association_score": ""}, "target": [], "disease": {}, "drug": null',
    '"sourceID": "upper", "type": {"a": 1}, "huge": 123456789012345678901234567890123456789012.5',
    '"sourceid": "lower", "a.b `c`": "\\u00e9 😀 }", "nested": {"copies": 1}, "note": "copies"',
]


def read_output_lines(output_dir: Path) -> list[str]:
    return [
        line.decode()
        for p in output_dir.glob("part-*")
        for line in p.read_bytes().splitlines()
    ]


def read_records_by_id(output_dir: Path) -> dict:
    records = (
        json.loads(line, parse_float=Decimal, strict=False)
        for line in read_output_lines(output_dir)
    )
    return {record.get("id"): record for record in records}


def test_audit_preserves_input_records_verbatim(spark, tmp_path):
    def make_line(record_id, fields, study):
        return f'{{"id": {record_id}, {fields}, "unique_association_fields": {{"study": {study}}} }}'

    lines_by_outcome = {
        "uniques": [
            make_line(i, fields, i) for i, fields in enumerate(EDGE_CASE_JSON_FIELDS)
        ],
        "duplicates": [
            make_line(i, fields, '"s"')
            for i, fields in enumerate(EDGE_CASE_JSON_FIELDS)
        ],
    }
    padded = [f" {line}\t\r" for line in sum(lines_by_outcome.values(), [])]
    write_audit(spark, write_lines(tmp_path / "in.json", padded), str(tmp_path / "out"))
    for outcome, lines in lines_by_outcome.items():
        output_dir = tmp_path / "out" / outcome
        copies = len(lines) if outcome == "duplicates" else None
        for input_line, output_line in zip(
            lines, sorted(read_output_lines(output_dir)), strict=True
        ):
            assert output_line.startswith(input_line[:-1] + ",")
            assert (
                json.loads(output_line).keys() - json.loads(input_line).keys()
                <= AUDIT_COLUMN_TYPES.keys()
            )
        df = read_dataset(spark, str(output_dir))
        assert len(df.collect()) == len(lines)
        assert collect_sorted_rows(
            df.select("id", "data_source", "sourceID", "copies")
        )[3:] == [
            (3, "upper", "upper", copies),
            (4, "lower", None, copies),
        ]
        assert df.filter("scores.association_score = 'high'").count() == 1


def test_audit_columns_do_not_overwrite_input_fields(spark, tmp_path):
    colliding_record = {
        "id": "1",
        "copies": [1.5],
        "delivered_copies": "kept",
        "hash_raw": "theirs",
    }
    escaped_line = '{"id": "2", "c\\u006fpies": "raw\ttab"}'
    lines = [colliding_record, escaped_line, '{"id": "3", "note": "raw\ttab"}', "{ }"]
    write_audit(spark, write_lines(tmp_path / "in.json", lines), str(tmp_path / "out"))
    actual = read_records_by_id(tmp_path / "out" / "duplicates")
    assert [actual[record_id]["copies"] for record_id in ("1", "2", "3", None)] == [
        4
    ] * 4
    assert actual["1"]["delivered_delivered_copies"] == [Decimal("1.5")]
    assert actual["1"]["delivered_copies"] == "kept"
    assert actual["1"]["delivered_hash_raw"] == "theirs"
    assert actual["2"]["delivered_copies"] == actual["3"]["note"] == "raw\ttab"
    assert len(read_dataset(spark, str(tmp_path / "out" / "duplicates")).collect()) == 4
    assert read_dataset(spark, str(tmp_path / "out" / "uniques")).count() == 0


def generate_json_value(rng, depth=0):
    scalars = [None, "", "0.5", 'é𝔸"\n', True, 7, 2**53 + 1, 0.25, 1e-7]
    value_type = rng.choice(["scalar"] + ["list", "object"] * (depth < 2))
    if value_type == "list":
        return [generate_json_value(rng, depth + 1) for _ in range(rng.randrange(3))]
    if value_type == "object":
        keys = rng.sample("xXy", rng.randrange(3))
        return {key: generate_json_value(rng, depth + 1) for key in keys}
    return rng.choice(scalars)


def collect_types_by_path(value, path, types_by_path):
    if value is not None:
        types_by_path.setdefault(path, set()).add(
            float if type(value) is int else type(value)
        )
    if isinstance(value, (dict, list)):
        for key, child in (
            value.items() if isinstance(value, dict) else ((0, v) for v in value)
        ):
            collect_types_by_path(child, (*path, key), types_by_path)
    return types_by_path


def assert_value_preserved(original, actual, path, types_by_path):
    if original is None or isinstance(original, str):
        assert actual == original
    elif len(types_by_path[path]) > 1:
        assert (
            json.loads(actual) == original and " " not in actual and "\\u" not in actual
        )
    elif isinstance(original, dict):
        for key in original.keys() | actual.keys():
            assert_value_preserved(
                original.get(key), actual.get(key), (*path, key), types_by_path
            )
    elif isinstance(original, list):
        for pair in zip(original, actual, strict=True):
            assert_value_preserved(*pair, (*path, 0), types_by_path)
    else:
        assert actual == original and isinstance(actual, bool) == isinstance(
            original, bool
        )


def test_mixed_types_are_normalized_to_one_type_per_field_without_data_loss(
    spark, tmp_path
):
    rng = random.Random(0)
    field_names = [*(f"f{n}" for n in range(90)), "F1", "a.b", "OBJECT<`", "é", "", "1"]
    records = [
        {
            "id": i,
            **{name: generate_json_value(rng) for name in rng.sample(field_names, 3)},
        }
        for i in range(80)
    ]
    for file_name, batch in (
        ("a.json", records[:30]),
        ("deep/b.json.gz", records[30:]),
    ):
        write_lines(tmp_path / "in" / file_name, batch)
    output = str(tmp_path / "out")
    write_single_typed_evidence(spark, str(tmp_path / "in"), output)

    actual = sorted(
        map(json.loads, read_output_lines(Path(output))),
        key=lambda record: record["id"],
    )
    assert_value_preserved(records, actual, (), collect_types_by_path(records, (), {}))
    assert all(
        len(types) == 1 for types in collect_types_by_path(actual, (), {}).values()
    )
    assert len(read_dataset(spark, output).collect()) == len(records)


def test_single_string_score_widens_column_and_stays_distinct_from_numbers(
    spark, tmp_path
):
    def make_record(record_id, score, disease):
        return {
            "id": record_id,
            "scores": {"association_score": score},
            "disease": disease,
            "n": 0.5,
        }

    malformed_lines = [
        '{"id": "cut',
        "[1]",
        '{"id": "x"} {"id": "y"}',
        '{"id": "twice", "id": "again"}',
    ]
    lines = [
        *[make_record("a", 1, {"id": "Ω 1"})] * 2000,
        make_record("b", "0.5", "Ω 2"),
        *malformed_lines,
        "",
    ]
    source = write_lines(tmp_path / "in.json", lines)
    output = str(tmp_path / "out")
    summary_df = write_single_typed_evidence(spark, source, output)
    assert collect_sorted_rows(
        summary_df.groupBy("evs_id", "disease", "score", "score_label").count()
    ) == [
        ("a", '{"id":"Ω 1"}', 1.0, None, 2000),
        ("b", "Ω 2", None, "0.5", 1),
    ]
    assert read_schema(spark, output).simpleString() == (
        "struct<disease:string,id:string,n:double,scores:struct<association_score:string>>"
    )
    assert read_dataset(spark, output).count() == 2001
    assert sorted(read_output_lines(Path(output, REJECTED_LINES_PATH))) == sorted(
        malformed_lines
    )
    with pytest.raises(FileExistsError):
        write_single_typed_evidence(spark, source, output)


def test_input_without_valid_records_produces_empty_outputs(spark, tmp_path):
    source = write_lines(tmp_path / "in.json", ["", "not JSON"])
    assert (
        write_single_typed_evidence(spark, source, str(tmp_path / "typed")).count() == 0
    )
    write_audit(spark, source, str(tmp_path / "audit"))
    assert (
        read_output_lines(tmp_path / "audit" / "uniques")
        == read_output_lines(tmp_path / "typed")
        == []
    )

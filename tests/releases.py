"""Helpers for building test release directories and input files."""

from __future__ import annotations

import gzip
import json
from collections import defaultdict
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.odd_rows import EDGE_CASE_ROWS


def write_edge_case_release(sample_dir: Path, output_dir: Path) -> str:
    for name, rows in EDGE_CASE_ROWS.items():
        table = pq.read_table(sample_dir / f"{name}.parquet")
        combined = pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])
        pq.write_table(combined, output_dir / f"{name}.parquet")
    return str(output_dir)


def write_empty_release(sample_dir: Path, output_dir: Path) -> str:
    for name in EDGE_CASE_ROWS:
        schema = pq.read_schema(sample_dir / f"{name}.parquet")
        pq.write_table(schema.empty_table(), output_dir / f"{name}.parquet")
    return str(output_dir)


def read_rows(release_dir: Path | str, name: str) -> list[dict]:
    return pq.read_table(Path(release_dir) / f"{name}.parquet").to_pylist()


def write_lines(path: Path, rows: Iterable[dict | str]) -> str:
    """Write one line per row: strings and ``broken_line`` values verbatim, other rows as JSON."""
    lines = (
        r if isinstance(r, str) else r.get("broken_line") or json.dumps(r) for r in rows
    )
    content = "".join(line + "\n" for line in lines).encode()
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)
    return str(path)


def group_by_file(rows: Iterable[dict]) -> dict[str, list[dict]]:
    """Group rows by ``file_name``, dropping that field from each row."""
    grouped = defaultdict(list)
    for row in rows:
        grouped[row["file_name"]].append(
            {k: v for k, v in row.items() if k != "file_name"}
        )
    return grouped


def write_raw_release(sample_dir: Path, output_dir: Path) -> str:
    for name in ("drugs", "genes", "gene_expression", "diseases", "interactions"):
        write_lines(output_dir / f"{name}.json", read_rows(sample_dir, name))
    write_lines(
        output_dir / "associations.json.gz", read_rows(sample_dir, "associations")
    )
    for name in ("adverse_reports", "evidence"):
        for file_name, rows in group_by_file(read_rows(sample_dir, name)).items():
            write_lines(output_dir / name / file_name, rows)
    for file_name, rows in group_by_file(
        read_rows(sample_dir, "protein_lines")
    ).items():
        write_lines(
            output_dir / "protein_lines" / file_name, [row["line"] for row in rows]
        )
    blocked = [
        row["reactions"] or "" for row in read_rows(sample_dir, "blocked_reactions")
    ]
    write_lines(output_dir / "blocked_reactions.txt", blocked)
    stanzas = [
        row["stanza"] + "\n" for row in read_rows(sample_dir, "ontology_stanzas")
    ]
    write_lines(output_dir / "ontology_stanzas.obo", stanzas)
    return str(output_dir)

"""Tests for importing models saved by MLlib."""

import json
import math

import pytest

from geneweft.plans.similarity.legacy import write_imported_model
from tests.comparison import collect_sorted_rows
from tests.releases import write_lines


def test_imports_only_valid_vectors_of_declared_size(spark, tmp_path):
    # Synthetic invalid vectors.
    invalid = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
    ]
    invalid += [[1.0, math.inf], [-math.inf, 1.0]]
    valid = {"a": [0.5, -2.0], "A": [0.5, -2.0], "a ": [0.0, 2.0**-140]}
    rows = [
        *valid.items(),
        *((f"faulty {i}", vector) for i, vector in enumerate(invalid)),
    ]
    legacy_dir = tmp_path / "old"
    spark.createDataFrame(rows, "word string, vector array<float>").write.parquet(
        f"{legacy_dir}/data"
    )

    write_lines(
        legacy_dir / "metadata" / "part-00000", [json.dumps({"paramMap": {"seed": 1}})]
    )
    with pytest.raises(ValueError, match="vectorSize"):
        write_imported_model(spark, str(legacy_dir), str(tmp_path / "new"))
    write_lines(
        legacy_dir / "metadata" / "part-00000", [{"defaultParamMap": {"vectorSize": 2}}]
    )
    assert collect_sorted_rows(
        write_imported_model(spark, str(legacy_dir), str(tmp_path / "new"))
    ) == sorted((word, word in valid, valid.get(word)) for word, _ in rows)

"""Test the queries and CLI jobs on the sample corpus."""

import pytest

from geneweft import cli
from geneweft.llm import queries
from geneweft.llm.__main__ import JOBS
from geneweft.llm.token_files import tokenizer_path
from tests.comparison import assert_same_rows, run_sql
from tests.releases import read_rows, write_lines


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.near_duplicate_documents, queries.NEAR_DUPLICATES_SQL),
        (queries.benchmark_contamination, queries.CONTAMINATION_SQL),
    ],
    ids=["near_duplicates", "contamination"],
)
def test_query_matches_reference_sql(spark, tiny_release, query, sql):
    assert_same_rows(query(spark, tiny_release), run_sql(sql, tiny_release))


def test_toxicity_meets_per_class_recall_on_held_out_set(spark, samples):
    data_dir = str(samples / "sf0.01")
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(data_dir, "labels")}
    held_out_rows = (
        queries.toxicity_scores(spark, data_dir).filter("held_out").collect()
    )
    for label, min_recall in [(0, 0.97), (1, 0.7)]:
        correct = [
            row.predicted == label
            for row in held_out_rows
            if labels.get(row.doc_id) == label
        ]
        assert len(correct) >= 5 and sum(correct) >= min_recall * len(correct)


def test_cli_mix_applies_weights_and_rejects_existing_output(
    spark, tiny_release, tmp_path
):
    docs_path = f"{tiny_release}/documents.parquet"
    output_path = str(tmp_path / "out")
    argv = [
        *(
            "--log-level",
            "ERROR",
            "mix",
            "--documents",
            docs_path,
            "--output",
            output_path,
        ),
        *(
            "--labels",
            docs_path,
            "--label-column",
            "lang",
            "--weights",
            "de=1",
            "--budget",
            "0.3",
        ),
    ]
    cli.main(argv, JOBS)
    lang_counts = dict(
        spark.read.parquet(output_path).groupBy("lang").count().collect()
    )
    assert lang_counts["de"] > 0.9 * sum(lang_counts.values())
    with pytest.raises(SystemExit, match="already exists"):
        cli.main(argv, JOBS)


def test_cli_runs_url_spelling_and_tokenizer_jobs(spark, tiny_release, tmp_path):
    def run_job(job, **options):
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        cli.main(
            ["--log-level", "ERROR", job, f"--output={tmp_path / job}", *flags], JOBS
        )
        return str(tmp_path / job)

    docs_path, pages_path = (
        f"{tiny_release}/{name}.parquet" for name in ("documents", "pages")
    )
    rules_path = write_lines(tmp_path / "rules.txt", ["allow */en/**"])
    allowed_df = spark.read.parquet(
        run_job("filter-urls", pages=pages_path, rules=rules_path, default="block")
    )
    assert_same_rows(
        allowed_df, spark.read.parquet(pages_path).filter("url RLIKE '://[^/]*/en/'")
    )
    assert (
        spark.read.parquet(run_job("group-spellings", documents=docs_path)).count() > 0
    )

    a_path = tokenizer_path()
    b_path = tokenizer_path("piece_bpe_32k.model")
    output_dir = run_job(
        "align-tokenizers", documents=docs_path, byte_level=a_path, sentencepiece=b_path
    )
    n_docs = spark.read.parquet(docs_path).count()
    assert spark.read.parquet(f"{output_dir}/documents").count() == n_docs
    assert (
        0
        < spark.read.parquet(f"{output_dir}/pairs").groupBy().max("n_docs").first()[0]
        <= n_docs
    )

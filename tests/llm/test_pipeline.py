"""End-to-end pipeline tests on the sample corpus with synthetic edge cases, and on empty input."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from geneweft.llm.corpus import DOCUMENT_COLUMNS, DOCUMENTS
from geneweft.llm.mixing import MissedTargets, solve_rates
from tests.llm.made_up import with_conflicting_columns
from tests.releases import read_rows

pytestmark = pytest.mark.filterwarnings("ignore::geneweft.llm.mixing.MissedTargets")
CLEAN_TEXT = " ".join(f"word{i}" for i in range(5000))


@pytest.fixture(scope="module")
def planted(tiny_release):
    benchmark_text = read_rows(tiny_release, "benchmark")[0]["text"]
    texts = {
        1001: "you idiot, you moron, you loser, you stupid pathetic clown",
        1002: CLEAN_TEXT,
        1003: CLEAN_TEXT + " and a few more",
        1004: f"As they say: {benchmark_text}",
        1005: None,
        1006: "",
        None: "a text without an id",
    }
    return [
        (doc_id, text, None, None, None)
        for doc_id, text in [*texts.items(), (1002, CLEAN_TEXT)]
    ]


@pytest.fixture(scope="module")
def results(spark, tiny_release, planted):
    """Run the pipeline and return each stage's input rows and the final output."""
    stage_inputs = {}

    def wrap_stage(name, stage):
        def run_stage(spark, docs, folder):
            if not stage_inputs:
                docs = docs.union(
                    spark.createDataFrame(planted, docs.schema).coalesce(1)
                )
            assert tuple(docs.columns) == DOCUMENT_COLUMNS
            stage_inputs[name] = Counter(map(tuple, docs.collect()))
            return stage(spark, with_conflicting_columns(docs), folder)

        return name, run_stage

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            corpus_pipeline, "STAGES", [wrap_stage(*s) for s in corpus_pipeline.STAGES]
        )
        return stage_inputs, corpus_pipeline.run(spark, tiny_release).collect()


def test_each_filter_removes_expected_rows_without_modifying_others(results, planted):
    stage_inputs = list(results[0].values())
    assert all(after <= before for before, after in zip(stage_inputs, stage_inputs[1:]))
    removed_ids = [
        sorted(row[0] for row in before - after if row in planted)
        for before, after in zip(stage_inputs, stage_inputs[1:4])
    ]
    assert removed_ids == [[1001], [1002, 1003], [1004]]


def test_mixing_downsamples_largest_language_most(results):
    *_, before, after = (
        Counter(row[2] for row in rows) for rows in results[0].values()
    )
    ((largest, size),) = before.most_common(1)
    assert (
        0
        < after[largest] / size
        < (after.total() - after[largest]) / (before.total() - size)
    )


@pytest.mark.parametrize(
    ("supply", "rates"),
    [
        ((1000, 0), [1, 1]),
        ((550, 170), [1, 1]),
        ((700, 170), [550 / 700, 1]),
        ((990, 10), [987 / 990, 1]),
        ((300, 700), [1, 400 / 700]),
    ],
    ids=[
        "one language",
        "balanced",
        "within reach",
        "too small to count",
        "least share",
    ],
)
def test_mixing_downsamples_only_as_needed_and_within_limits(spark, supply, rates):
    rows = zip(supply, ([1.0, 0.0], [0.0, 1.0]))
    memberships = spark.createDataFrame(
        rows, "n_tokens bigint, posterior array<double>"
    )
    rates_df = solve_rates(
        memberships.coalesce(1), ["en", "de"], corpus_pipeline.MIXTURE
    )
    assert [row.rate for row in rates_df.collect()] == pytest.approx(rates, abs=1e-3)


def test_misclassified_document_does_not_downsample_monolingual_corpus(
    spark, tiny_release
):
    docs = DOCUMENTS.load(spark, tiny_release)
    foreign_text = docs.filter("lang != 'en' AND n_chars > 1000").first().text[:200]
    # Synthetic row: labelled English, but the text is in another language.
    mislabelled_df = spark.createDataFrame(
        [(1001, foreign_text, "en", None, None)], docs.schema
    ).coalesce(1)
    english_df = docs.filter("lang = 'en'").union(mislabelled_df)
    balanced_df = corpus_pipeline.balance_languages(spark, english_df, tiny_release)
    assert balanced_df.count() == english_df.count()


def test_single_foreign_document_warns_and_retains_nearly_all_rows(spark, samples):
    data_dir = str(samples / "sf0.01")
    docs = DOCUMENTS.load(spark, data_dir)
    german_id = docs.filter("lang = 'de' AND n_chars > 1000").first().doc_id
    input_df = docs.filter(f"lang = 'en' OR doc_id = {german_id}")
    with pytest.warns(MissedTargets, match="de gets"):
        output_rows = (
            corpus_pipeline.balance_languages(spark, input_df, data_dir)
            .select("doc_id")
            .collect()
        )
    assert (german_id,) in output_rows and len(output_rows) > 0.99 * input_df.count()


def test_token_files_store_remaining_documents_contiguously(results):
    stage_inputs, index = results
    assert Counter(row.doc_id for row in index) == Counter(
        row[0] for row in stage_inputs["token_files"]
    )
    end_offsets = sorted(row.start + row.n_tokens for row in index)
    assert sorted(row.start for row in index) == [0, *end_offsets[:-1]]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, tiny_release, name, stage):
    assert (
        stage(spark, DOCUMENTS.load(spark, tiny_release).limit(0), tiny_release).count()
        == 0
    )


def test_empty_tables_produce_no_tokens(spark, tiny_release, tmp_path):
    for name in ("documents.parquet", "labels.parquet", "benchmark.parquet"):
        pq.write_table(
            pq.read_schema(f"{tiny_release}/{name}").empty_table(), tmp_path / name
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

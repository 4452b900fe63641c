"""Command-line interface: one subcommand per job, with options derived from its signature."""

from __future__ import annotations

import argparse
import inspect
import types
import typing
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql.streaming import StreamingQuery

from geneweft.plans.entities import associations
from geneweft.plans.evidence import (
    audit,
    known_drugs,
    mixed_types,
    records,
    scoring,
    summaries,
)
from geneweft.plans.exports import any_table, release, variants
from geneweft.plans.ontology import processes
from geneweft.plans.safety import chain, downloads, signals, thresholds
from geneweft.plans.similarity import (
    baskets,
    holdout,
    learned,
    legacy,
    subjects,
    synonyms,
)
from geneweft.queries import write_query
from geneweft.session import build_session
from geneweft.snapshots import write_snapshot
from geneweft.sources.merge_table import IngestResult
from geneweft.streaming import evidence, reports

JOBS: dict[str, Callable] = {
    "unwrap-reports": downloads.write_report_lines,
    "merge-reports": downloads.merge_report_delivery,
    "signals": signals.write_signals,
    "thresholds": thresholds.write_thresholds,
    "safety-chain": chain.write_safety_chain,
    "source-scores": associations.write_source_scores,
    "audit-evidence": audit.write_audit,
    "load-evidence": mixed_types.write_single_typed_evidence,
    "score-associations": scoring.write_associations,
    "cluster-evidence": records.write_clustered_evidence,
    "merge-evidence": summaries.merge_evidence_delivery,
    "known-drugs": known_drugs.write_known_drugs,
    "export": release.write_exports,
    "export-release": release.write_release,
    "export-variants": variants.write_variants,
    "flatten": any_table.write_flat_dump,
    "clean-sheet": any_table.write_clean_sheet,
    "ontology-paths": processes.write_trimmed_paths,
    "target-baskets": baskets.write_target_baskets,
    "disease-baskets": baskets.write_disease_baskets,
    "similar-subjects": subjects.write_subject_similarity,
    "similar-targets": learned.write_target_similarity,
    "similar-diseases": learned.write_disease_similarity,
    "target-chain": learned.write_target_chain,
    "import-model": legacy.write_imported_model,
    "synonyms": synonyms.write_synonyms,
    "look-up": synonyms.write_requested_synonyms,
    "holdout-check": holdout.write_holdout_check,
    "follow-signals": reports.follow_drug_signals,
    "follow-months": reports.follow_monthly_reports,
    "follow-duplicates": evidence.follow_duplicates,
    "follow-enrichment": evidence.follow_enrichment,
    "snapshot": write_snapshot,
    "query": write_query,
}
# Jobs that return a small DataFrame summarizing their output.
_REPORTING_JOBS = (release.write_release, learned.write_target_chain)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    param_type = parameter.annotation
    if isinstance(param_type, types.UnionType):
        param_type = typing.get_args(param_type)[0]
    if param_type is bool:
        options = {"action": "store_true"}
    elif typing.get_origin(param_type) is Sequence:
        options = {"nargs": "+", "type": typing.get_args(param_type)[0]}
    else:
        options = {"type": param_type}
    if parameter.default is inspect.Parameter.empty:
        options["required"] = True
    else:
        options.update(default=parameter.default, help="default: %(default)s")
    parser.add_argument("--" + parameter.name.replace("_", "-"), **options)


def build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="geneweft")
    parser.add_argument(
        "--master", help="Spark master URL; by default spark-submit decides"
    )
    parser.add_argument("--log-level", default="WARN")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        _, *parameters = inspect.signature(job, eval_str=True).parameters.values()
        for parameter in parameters:
            _add_option(subparser, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Run one job. Invalid arguments are reported before Spark starts, so nothing is written."""
    arguments = vars(build_parser(jobs).parse_args(argv))
    name = arguments.pop("job")
    spark = build_session(f"geneweft {name}", arguments.pop("master"))
    spark.sparkContext.setLogLevel(arguments.pop("log_level"))
    try:
        result = jobs[name](spark, **arguments)
    except (FileExistsError, FileNotFoundError) as error:
        raise SystemExit(f"geneweft {name}: {error}") from error
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, IngestResult):
        print(f"files merged: {result.n_merged}")
        for file in result.skipped.toLocalIterator():
            print(
                f"skipped, because it was merged before: {file.file_name} ({file.file_path})"
            )
    elif jobs[name] in _REPORTING_JOBS:
        result.show(truncate=False)

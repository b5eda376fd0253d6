"""Command-line interface: one subcommand per job, with the job's parameters as options."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from casebridge.analytics import (
    characterization,
    drugs,
    onset,
    patients,
    periods,
    sketches,
    vocabulary,
    volume,
)
from casebridge.linkage import clusters, drug_names, duplicates
from casebridge.models import combinations, mortality, syndromes, triage
from casebridge.options import CORRECTIONS, Options
from casebridge.plans import (
    backfill,
    cleaning,
    convert,
    export,
    foreign,
    ingest,
    load,
    publish,
    stage,
    standardize,
    studies,
    withdraw,
)
from casebridge.quality import (
    corrections,
    gate,
    integrity,
    mapping,
    plausibility,
    releases,
    standardization,
    validation,
)
from casebridge.session import build_session
from casebridge.signals import (
    classes,
    dechallenge,
    disproportionality,
    empirical_bayes,
    interactions,
    lots,
    subgroups,
)
from casebridge.streaming import jobs as streams

Job = Callable[..., DataFrame]

_JOB_MODULES = [
    *[convert, ingest, standardize, stage, load, backfill, export, cleaning, streams],
    *[withdraw, foreign, publish, studies, releases, vocabulary],
    *[validation, gate, standardization, mapping, corrections, integrity, plausibility],
    *[characterization, patients, drugs, onset, periods, volume, sketches],
    *[
        disproportionality,
        subgroups,
        interactions,
        lots,
        dechallenge,
        classes,
        empirical_bayes,
    ],
    *[duplicates, clusters, drug_names, combinations, syndromes, mortality, triage],
]

_OPTION_HELP = {
    "abandon": "give the load up instead of finishing it",
    "batch_bytes": "the most input per micro-batch (default %(default)s)",
    "classes": "the concept ids of the drug classes to study; by default, the top classes",
    "cutoff": "the first day, as YYYYMMDD, of the later reports (default %(default)s)",
    "database": "the catalog database that gets the table names (default %(default)s)",
    "file_format": "csv, parquet or another Spark format (default %(default)s)",
    "interval": "keep running, and look for new files this often, like '5 minutes'",
    "merge": "replace the persons that the batch revises",
    "min_persons": "leave out results with fewer persons (default %(default)s)",
    "name": "what identifies the batch; by default, its content",
    "options": "corrections to switch on: %(choices)s",
    "output": "the folder for the tables that the job stores; where optional, scratch space",
    "places": "how many to list per drug (default %(default)s)",
    "stages": "a folder in which to keep the standard and staging tables",
    "static": "the folder of the input tables that are not streamed",
    "strict": "refuse a batch with rows that lack a person or belong to a loaded one",
    "target": "the folder of the CDM target",
    "tokenizer": "the tokenizer's vocabulary file",
}


def _is_job(name: str, function: Callable) -> bool:
    signature = inspect.signature(function)
    takes_source = list(signature.parameters)[:2] == ["spark", "source"]
    return (
        not name.startswith("_")
        and takes_source
        and signature.return_annotation is DataFrame
    )


def discover_jobs(modules: Sequence[ModuleType] = _JOB_MODULES) -> dict[str, Job]:
    """Return all public ``(spark, source, ...) -> DataFrame`` functions, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_job(name, function)
    }


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    help_text = _OPTION_HELP.get(parameter.name)
    if parameter.annotation is Options:
        choices = [*CORRECTIONS, "all"]
        subparser.add_argument(
            "--correct",
            nargs="+",
            default=[],
            choices=choices,
            metavar="NAME",
            help=help_text,
        )
    elif parameter.annotation is bool:
        subparser.add_argument(flag, action="store_true", help=help_text)
    elif parameter.annotation == Sequence[int] | None:
        subparser.add_argument(flag, nargs="+", type=int, help=help_text)
    elif parameter.default is parameter.empty:
        subparser.add_argument(flag, required=True, help=help_text)
    else:
        arg_type = int if parameter.annotation is int else str
        subparser.add_argument(
            flag, type=arg_type, default=parameter.default, help=help_text
        )


def build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build an argument parser with a subcommand for each job in ``modules``."""
    parser = argparse.ArgumentParser(prog="casebridge")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.add_argument("source", help="the folder to read")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--result", help="a new folder for the result; else it is shown"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    """Parse ``argv`` and run the selected job."""
    arguments = vars(build_parser(modules).parse_args(argv))
    job = discover_jobs(modules)[arguments.pop("job")]
    result_path = arguments.pop("result")
    if "correct" in arguments:
        requested_corrections = arguments.pop("correct")
        enabled_corrections = (
            CORRECTIONS if "all" in requested_corrections else requested_corrections
        )
        arguments["options"] = Options(**dict.fromkeys(enabled_corrections, True))

    result = job(build_session(), **arguments)
    if result_path:
        result.write.parquet(result_path)
    else:
        result.show(truncate=60)

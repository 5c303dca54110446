"""Command-line interface. Run ``python -m wardlight --help`` to list the commands."""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from wardlight.catalog import Job, available_jobs, options, get_job_description
from wardlight.jobs.audit import audit_latest_load
from wardlight.jobs.incremental import apply_delivery
from wardlight.jobs.ingest import load_claim_lines, read_file_lines
from wardlight.jobs.lookups import DrillDownFilter, drill_down, register_star_views
from wardlight.jobs.publish import load_published
from wardlight.jobs.reporting import explore_export, build_findings_index, save_report
from wardlight.models.prediction import TARGETS, score_with_saved_model
from wardlight.session import build_session, tune_shuffle_partitions
from wardlight.sources.database import Database, DatabaseError
from wardlight.sources.files import write_table
from wardlight.sources.folders import UnfinishedLoadError

# Job options with dedicated flags, and parsers for the other options, keyed by the type of their default value.
_OPTIONS_WITH_FLAGS = ("output_dir", "run_time", "database")
_OPTION_PARSERS = {
    int: int,
    float: float,
    date: date.fromisoformat,
    tuple: lambda text: tuple(map(datetime.fromisoformat, text.split(","))),
    str: str,
    type(None): str,
}


def _get_configurable_options(job: Job) -> dict[str, object]:
    return {
        name: default
        for name, default in options(job).items()
        if name not in _OPTIONS_WITH_FLAGS
    }


def _format_default(default: object) -> str:
    return (
        ",".join(map(datetime.isoformat, default))
        if isinstance(default, tuple)
        else str(default or "")
    )


def _list_jobs() -> None:
    for name, job in available_jobs().items():
        option_hints = (
            f"[{option}={_format_default(default)}]"
            for option, default in _get_configurable_options(job).items()
        )
        print(f"{name:30}", get_job_description(job), *option_hints)


def _parse_options(job: Job, assignments: Sequence[str]) -> dict[str, object]:
    defaults = _get_configurable_options(job)
    overrides = {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in defaults:
            raise ValueError(
                f"this job has no option {name!r}; it has: {', '.join(defaults) or 'none'}"
            )
        overrides[name] = _OPTION_PARSERS[type(defaults[name])](raw_value)
    return overrides


def _get_database(spark: SparkSession, args: argparse.Namespace) -> Database | None:
    return Database.at(spark, args.database_url) if args.database_url else None


def _cmd_run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = available_jobs()[args.job]
    cli_options = {
        "output_dir": args.output,
        "run_time": args.run_time,
        "database": _get_database(spark, args),
        **args.options,
    }
    result_df = job(
        spark,
        args.data,
        **{name: value for name, value in cli_options.items() if name in options(job)},
    )
    if args.output and "output_dir" not in options(job):
        return write_table(result_df, f"{args.output}/{args.job}")
    return result_df


def _cmd_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    star, _ = load_published(
        _get_database(spark, args) or Database.configured(spark), args.data
    )
    return save_report(star, args.output, args.run_time)


def _cmd_explore(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return build_findings_index(explore_export(spark, args.data, args.output))


def _cmd_deliver(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return apply_delivery(spark, args.data, args.output, args.number).orderBy("month")


def _cmd_ingest_claims(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return (
        load_claim_lines(read_file_lines(spark, args.data), args.output)
        .groupBy("accepted")
        .count()
    )


def _cmd_score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    scores_df = score_with_saved_model(
        spark, args.data, args.models, TARGETS[args.model]
    )
    return write_table(scores_df, f"{args.output}/{args.model}_scores")


def _cmd_lookup(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    filters = DrillDownFilter(
        args.month, args.days, args.patient, args.claim_type, args.department
    )
    matches_df = drill_down(register_star_views(spark, args.data, args.schema), filters)
    return (
        write_table(matches_df, f"{args.output}/lookups") if args.output else matches_df
    )


def _cmd_audit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    grouped_changes = audit_latest_load(spark, args.data, args.output).groupBy(
        "table_name", "change_kind"
    )
    return grouped_changes.agg({"*": "count", "amount_change": "sum"}).orderBy(
        "table_name", "change_kind"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wardlight", description="Patient, claim and encounter analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe every job")

    def add_command(
        name: str, action: Callable[..., DataFrame], help_text: str, data_help: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(action=action)
        subparser.add_argument("--data", required=True, help=f"folder of {data_help}")
        subparser.add_argument(
            "--output",
            required=name not in ("run", "lookup"),
            help="folder to store results in",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=30,
            metavar="ROWS",
            help="rows of the result to print",
        )
        return subparser

    run_parser = add_command(
        "run", _cmd_run, "run one job on the raw extracts", "the raw extracts"
    )
    run_parser.add_argument(
        "job",
        choices=available_jobs(),
        metavar="JOB",
        help="a name from the list command",
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="set an option of the job",
    )
    report_parser = add_command(
        "report",
        _cmd_report,
        "save the management report from the published tables",
        "the CSV export",
    )
    for subparser in (run_parser, report_parser):
        subparser.add_argument(
            "--database-url",
            default=os.environ.get("DATABASE_URL"),
            help="default: $DATABASE_URL",
        )
        subparser.add_argument(
            "--run-time",
            type=datetime.fromisoformat,
            default=datetime.now(),
            help="default: now",
        )
    add_command(
        "explore", _cmd_explore, "check and summarise a CSV export", "the CSV export"
    )
    deliver_parser = add_command(
        "deliver",
        _cmd_deliver,
        "merge one delivery into the facts and summary",
        "the delivery's extracts",
    )
    deliver_parser.add_argument(
        "--number",
        type=int,
        required=True,
        help="the delivery's number, higher than the last",
    )
    add_command(
        "ingest-claims",
        _cmd_ingest_claims,
        "load CSV claim files, quarantining bad lines",
        "the delivered files",
    )
    score_parser = add_command(
        "score", _cmd_score, "score extracts with a saved model", "the raw extracts"
    )
    score_parser.add_argument("model", choices=TARGETS)
    score_parser.add_argument(
        "--models",
        required=True,
        help="the output folder of the run that saved the model",
    )
    lookup_parser = add_command(
        "lookup",
        _cmd_lookup,
        "find claims and encounters in the published star",
        "the star's loads",
    )
    lookup_parser.add_argument(
        "--schema", default="published", help="the catalog schema that names the tables"
    )
    lookup_parser.add_argument(
        "--days", nargs=2, type=date.fromisoformat, metavar=("FIRST", "LAST")
    )
    for option in ("--month", "--patient", "--claim-type", "--department"):
        lookup_parser.add_argument(option)
    add_command(
        "audit",
        _cmd_audit,
        "list the records that the latest load added, removed or changed",
        "the star's loads",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print the first rows of its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _list_jobs()
        return
    if args.command == "run":
        try:
            args.options = _parse_options(available_jobs()[args.job], args.set)
        except ValueError as error:
            parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("wardlight").setLevel(logging.INFO)
    spark = build_session()
    tune_shuffle_partitions(spark, args.data)
    try:
        args.action(spark, args).show(args.show, truncate=100)
    except (AnalysisException, DatabaseError, UnfinishedLoadError) as error:
        parser.exit(1, f"wardlight: {str(error).splitlines()[0]}\n")

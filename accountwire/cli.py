"""Command-line interface. See ``python -m accountwire --help``."""

from __future__ import annotations

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from accountwire.jobs import datasets, publish
from accountwire.jobs.backfill import backfill, event_archive
from accountwire.plans.synthetic import FeedGenerator
from accountwire.queries.catalog import find_queries
from accountwire.session import build_session
from accountwire.settings import Environment, SettingsError, load_environment
from accountwire.sinks.files import write_csv_extract
from accountwire.sources.csv_files import MalformedRecordsError

MASK_SECRET_VARIABLE = "ACCOUNTWIRE_MASK_SECRET"


def _parse_load_date_arg(text: str) -> date:
    try:
        return publish.parse_load_date(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from None


def _init_job(args: argparse.Namespace) -> tuple[SparkSession, Environment]:
    environment = load_environment(args.config, args.environment)
    return (
        build_session(f"accountwire-{environment.name}", environment.spark),
        environment,
    )


def _run_publish(args: argparse.Namespace) -> None:
    secret = os.environ.get(MASK_SECRET_VARIABLE) if args.mask else None
    if args.mask and not secret:
        raise SettingsError(f"Set {MASK_SECRET_VARIABLE} to publish a masked feed.")
    options = publish.FeedOptions(
        args.deduplicate, args.active_only, secret, args.page_size
    )
    spark, environment = _init_job(args)
    report = publish.run_feed(
        spark, environment, args.load_date, options, args.only_load_date, args.outbox
    )
    print(report.run_id)


def _run_changes(args: argparse.Namespace) -> None:
    spark, environment = _init_job(args)
    counts = publish.run_changes(spark, environment, args.old_date, args.new_date)
    for change_type, count in sorted(counts.items()):
        print(f"{change_type}: {count}")


def _run_backfill(args: argparse.Namespace) -> None:
    spark, environment = _init_job(args)
    history = publish.read_input(spark, environment)
    archive = event_archive(spark, args.archive)
    for load_date in backfill(history, archive, args.redo, environment.envelope):
        print(load_date)


def _run_export(args: argparse.Namespace) -> None:
    spark, environment = _init_job(args)
    write_csv_extract(
        publish.read_input(spark, environment), args.folder, multi_line=True
    )


def _run_load(args: argparse.Namespace) -> None:
    spark, environment = _init_job(args)
    for load_date in datasets.load_into_catalog(
        spark, environment, args.folder, args.dates
    ):
        print(load_date or "no date")


def _run_generate(args: argparse.Namespace) -> None:
    spark = build_session("accountwire-generate")
    generator = FeedGenerator(spark, args.accounts, args.load_date, args.seed)
    write_csv_extract(generator.extract(), args.folder, args.single_file)


def _run_lookalike(args: argparse.Namespace) -> None:
    source = publish.read_input(*_init_job(args))
    source = source.on_date(args.load_date) if args.only_load_date else source
    datasets.write_synthetic_extract(
        source, args.folder, args.factor, args.load_date, args.seed
    )


def _run_query(args: argparse.Namespace) -> None:
    result_df = find_queries()[args.name](
        build_session(f"accountwire-{args.name}"), args.data_dir
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)


def _list(args: argparse.Namespace) -> None:
    for name, query in find_queries().items():
        print(f"{name}: {query.__doc__.splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "accountwire", description="Run the contract feed."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(run=handler)
        return subparser

    def add_job_command(
        name: str, handler: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, handler, help_text)
        subparser.add_argument(
            "environment", help="a table of the settings file, such as prod"
        )
        subparser.add_argument(
            "--config", default="conf/environments.toml", help="the settings"
        )
        return subparser

    publish_parser = add_job_command(
        "publish",
        _run_publish,
        "Publish one event per account row and print the run id.",
    )
    publish_parser.add_argument(
        "load_date",
        type=_parse_load_date_arg,
        help="the day of the extract, like 2025-06-30",
    )
    for flag, help_text in {
        "--only-load-date": "ignore the rows of other load dates",
        "--active-only": "leave out accounts that are not active",
        "--deduplicate": "one event per account, each party once, at its latest address",
        "--mask": f"hide personal data, using the secret in {MASK_SECRET_VARIABLE}",
    }.items():
        publish_parser.add_argument(flag, action="store_true", help=help_text)
    publish_parser.add_argument(
        "--page-size", type=int, help="the most relations in one message"
    )
    publish_parser.add_argument(
        "--outbox", help="a shared folder through which a stopped run can resume"
    )

    changes_parser = add_job_command(
        "changes", _run_changes, "Publish only what differs between two load dates."
    )
    changes_parser.add_argument(
        "old_date", type=_parse_load_date_arg, help="the extract that consumers have"
    )
    changes_parser.add_argument(
        "new_date", type=_parse_load_date_arg, help="the extract to bring them to"
    )

    backfill_parser = add_job_command(
        "backfill", _run_backfill, "Archive the events of every load date not yet done."
    )
    backfill_parser.add_argument("archive", help="the archive's folder")
    backfill_parser.add_argument(
        "--redo",
        type=_parse_load_date_arg,
        nargs="+",
        default=[],
        help="dates to do again",
    )

    export_parser = add_job_command(
        "export",
        _run_export,
        "Write the input as three CSV folders, keeping line breaks.",
    )
    export_parser.add_argument(
        "folder", help="where the three folders are made or replaced"
    )

    load_parser = add_job_command(
        "load", _run_load, "Load exported CSV folders into the catalog, by load date."
    )
    load_parser.add_argument("folder", help="where the three folders are")
    load_parser.add_argument(
        "--dates",
        type=_parse_load_date_arg,
        nargs="+",
        help="replace only these extracts",
    )

    generate_parser = add_command(
        "generate", _run_generate, "Write an invented data set as three CSV folders."
    )
    generate_parser.add_argument("accounts", type=int, help="the number of accounts")
    generate_parser.add_argument("load_date", type=_parse_load_date_arg)
    generate_parser.add_argument(
        "folder", help="where the three folders are made or replaced"
    )
    generate_parser.add_argument("--seed", type=int, default=0)
    generate_parser.add_argument(
        "--single-file", action="store_true", help="one file per feed"
    )

    lookalike_parser = add_job_command(
        "lookalike",
        _run_lookalike,
        "Write invented CSV folders with the skew of the input.",
    )
    lookalike_parser.add_argument(
        "factor", type=float, help="how many times the input's accounts to make"
    )
    lookalike_parser.add_argument("load_date", type=_parse_load_date_arg)
    lookalike_parser.add_argument(
        "folder", help="where the three folders are made or replaced"
    )
    lookalike_parser.add_argument("--seed", type=int, default=0)
    lookalike_parser.add_argument(
        "--only-load-date", action="store_true", help="measure only that extract"
    )

    query_parser = add_command(
        "query", _run_query, "Run a query on a folder of Parquet tables."
    )
    query_parser.add_argument(
        "name", choices=find_queries(), metavar="name", help="see the list command"
    )
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output", help="a new Parquet folder; without it the first rows are shown"
    )

    add_command("list", _list, "List the queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Bad arguments exit with status 2, bad settings or input with status 1."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("accountwire").setLevel(logging.INFO)
    try:
        args.run(args)
    except (
        SettingsError,
        MalformedRecordsError,
        publish.MissingExtract,
        publish.EventTooLarge,
    ) as error:
        raise SystemExit(str(error)) from None

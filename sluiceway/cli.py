"""Clean, publish and profile tabular data, and audit the workflows around it."""

import inspect
import json
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from sluiceway.catalog import JOBS, JOBS_BY_SUBJECT
from sluiceway.functions.literals import create_literal_df
from sluiceway.operators.constraints import ConstraintError
from sluiceway.plans.cars.branching import (
    BRANCHES,
    DEFAULT_SEED,
    LOAD_SUMMARY_COLUMNS,
    CarBatchLoader,
)
from sluiceway.plans.cars.delivery import load_cars_into_tables, split_cars_into_files
from sluiceway.plans.landing.bulk_load import copy_cars_where
from sluiceway.plans.landing.file_profiles import grid_of_csv_path, profile_csv_path
from sluiceway.plans.sales.joining import publish_and_join
from sluiceway.plans.sales.publishing import (
    publish_clean,
    publish_version,
    publish_with_ledger,
    get_quarantine_path,
)
from sluiceway.plans.sales.reports import save_country_counts
from sluiceway.plans.sales.versioned_join import VersionedJoin
from sluiceway.session import build_session
from sluiceway.sources.databases import CatalogDatabase, Database, JdbcDatabase
from sluiceway.sources.filesystem import (
    TIMEOUT_SECONDS,
    POLL_SECONDS,
    require_sources_outside_outputs,
    require_path,
    wait_for_path,
)
from sluiceway.sources.outside_files import MalformedSourceError, read_source
from sluiceway.sources.update_log import UpdateLog
from sluiceway.sources.versions import VersionedDataset, VersionNotFoundError
from sluiceway.sources.warehouse import (
    CAR_COLUMNS,
    CUSTOMER_COLUMNS,
    PURCHASE_COLUMNS,
    TABLE_SCHEMAS,
    save_table,
    get_table_path,
)
from sluiceway.streaming.ingest import FileIngest

_SCHEMAS = {
    "customers": CUSTOMER_COLUMNS,
    "purchases": PURCHASE_COLUMNS,
    "cars": CAR_COLUMNS,
}

_EXPECTED_ERRORS = (
    ConstraintError,
    FileExistsError,
    FileNotFoundError,
    MalformedSourceError,
    TimeoutError,
    VersionNotFoundError,
)


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _build_database(spark: SparkSession, args: Namespace) -> Database:
    if args.database:
        return CatalogDatabase(spark, args.database)
    properties = (
        json.loads(args.jdbc_properties.read_text()) if args.jdbc_properties else {}
    )
    return JdbcDatabase(spark, args.jdbc_url, properties)


def _run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a job on a directory of input tables; use "list" to see the available jobs."""
    require_path(spark, args.data_dir)
    if args.output:
        require_sources_outside_outputs(
            spark,
            [get_table_path(args.data_dir, table) for table in TABLE_SCHEMAS],
            [args.output],
        )
    result_df = JOBS[args.job](
        spark, args.data_dir, **({"as_of": args.as_of} if args.as_of else {})
    )
    return save_table(result_df, args.output) if args.output else result_df


def _publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Drop incomplete rows from a source and publish the rest as CSV."""
    update_log = UpdateLog(spark, args.updates) if args.updates else None
    return publish_clean(
        spark, args.source, args.output, _SCHEMAS[args.kind], update_log, args.mirror
    )


def _publish_with_ledger(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish a manually edited CSV and show the outcome for each record."""
    update_log = UpdateLog(spark, args.updates) if args.updates else None
    return publish_with_ledger(
        spark, args.source, args.output, _SCHEMAS[args.kind], update_log
    )


def _publish_version(spark: SparkSession, args: Namespace) -> DataFrame:
    """Wait for a source, then publish its clean rows as the next version at every destination."""
    schema = _SCHEMAS[args.kind]
    destinations = [
        VersionedDataset(spark, root, schema, "csv") for root in args.destinations
    ]
    wait_for_path(spark, args.source, args.poll_seconds, args.patience_seconds)
    source_df = read_source(
        spark, args.source, schema, get_quarantine_path(args.destinations[0])
    )
    version = publish_version(source_df, destinations, UpdateLog(spark, args.updates))
    return destinations[0].read_versions([version])


def _read_version(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show one version of a published dataset, defaulting to the latest complete version."""
    dataset = VersionedDataset(spark, args.root, _SCHEMAS[args.kind], "csv")
    return dataset.read_versions([dataset.resolve(args.version)])


def _count_countries(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count published customers by country and save the report."""
    return save_country_counts(spark, args.clean_customers, args.output)


def _join(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish clean customers and purchases, then join them and save the result."""
    return publish_and_join(spark, args.customers, args.purchases, args.output)


def _join_version(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish inputs under the shared version; once both exist, join them and increment the version."""
    store = VersionedJoin(spark, args.root)
    sources = {store.customers: args.customers, store.purchases: args.purchases}
    inputs = [(dataset, path) for dataset, path in sources.items() if path]
    store.publish(
        {
            ds: read_source(spark, path, ds.schema, get_quarantine_path(ds.root))
            for ds, path in inputs
        }
    )
    store.join_if_ready()
    return store.joined.read_versions(store.joined.versions()[-1:])


def _cars_to_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Clean and stage car listings, and split them into one CSV per condition."""
    return split_cars_into_files(spark, args.source, args.output)


def _cars_to_tables(spark: SparkSession, args: Namespace) -> DataFrame:
    """Clean and stage car listings, and append them to one typed table per condition."""
    return load_cars_into_tables(
        spark, args.source, _build_database(spark, args), args.work, args.strict
    )


def _deliver_cars(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stage one batch of car listings and route it to files or tables by a seeded random choice."""
    loader = CarBatchLoader(args.output, _build_database(spark, args), args.seed)
    listings_df = read_source(
        spark, args.source, CAR_COLUMNS, f"{args.output}/runs/{args.batch_no}/malformed"
    )
    load_summaries = loader.run(listings_df, args.batch_no, args.branch)
    return create_literal_df(spark, load_summaries, LOAD_SUMMARY_COLUMNS)


def _load_cars(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append cars of one condition from CSV files to a table, and show the records that cause file rejections."""
    require_sources_outside_outputs(spark, [args.path], [args.refusals])
    database = _build_database(spark, args)
    return copy_cars_where(
        spark,
        args.path,
        database,
        args.table,
        args.condition,
        args.refusals,
        args.skip_faults,
    )


def _save_or_sort(df: DataFrame, args: Namespace) -> DataFrame:
    if args.output:
        require_sources_outside_outputs(df.sparkSession, [args.path], [args.output])
        df = save_table(df, args.output)
    return df.orderBy(*df.columns)


def _grid(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the cells of a CSV file by record and position, flagging empty cells."""
    return _save_or_sort(grid_of_csv_path(spark, args.path), args)


def _profile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Profile the columns of a CSV file, or of each file in a directory."""
    return _save_or_sort(profile_csv_path(spark, args.path, args.as_one_table), args)


def _watch(spark: SparkSession, args: Namespace) -> DataFrame:
    """Watch a directory for CSV files and publish their clean rows until no new files arrive."""
    ingest = FileIngest(spark, args.inbox, _SCHEMAS[args.kind], args.root)
    ingest.watch(args.poll_seconds, args.patience_seconds)
    return ingest.read()


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(prog="sluiceway", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows of the result to show"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser(
        "list", help="Name the jobs that run over a folder of input tables."
    )

    def add_command(
        name: str, handler: Callable, *arg_names: str, with_kind: bool = False
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(handler),
            description=_get_docstring_summary(handler),
        )
        subparser.set_defaults(handler=handler)
        if with_kind:
            subparser.add_argument("kind", choices=_SCHEMAS)
        for arg_name in arg_names:
            subparser.add_argument(arg_name)
        return subparser

    def add_polling_args(subparser: ArgumentParser) -> ArgumentParser:
        subparser.add_argument("--poll-seconds", type=float, default=POLL_SECONDS)
        subparser.add_argument(
            "--patience-seconds", type=float, default=TIMEOUT_SECONDS
        )
        return subparser

    def add_database_args(subparser: ArgumentParser) -> ArgumentParser:
        target_group = subparser.add_mutually_exclusive_group(required=True)
        target_group.add_argument("--database", help="a database in Spark's catalog")
        target_group.add_argument("--jdbc-url", help="a relational database")
        subparser.add_argument(
            "--jdbc-properties",
            type=Path,
            help="a JSON file with the user, password and the like",
        )
        return subparser

    run_parser = add_command("run", _run)
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument("data_dir")
    run_parser.add_argument("--output", help="save the result here as Parquet")
    run_parser.add_argument(
        "--as-of",
        type=_instant,
        help="the ISO time, UTC by default, at which deadlines are assessed",
    )

    publish_parser = add_command(
        "publish", _publish, "source", "output", with_kind=True
    )
    publish_parser.add_argument("--updates", help="the update log")
    publish_parser.add_argument(
        "--mirror", action="append", default=[], help="a further destination"
    )
    ledger_parser = add_command(
        "publish-with-ledger", _publish_with_ledger, "source", "output", with_kind=True
    )
    ledger_parser.add_argument("--updates", help="the update log")
    version_parser = add_polling_args(
        add_command("publish-version", _publish_version, "source", with_kind=True)
    )
    version_parser.add_argument("destinations", nargs="+")
    version_parser.add_argument("--updates", required=True, help="the update log")
    add_command("read-version", _read_version, "root", with_kind=True).add_argument(
        "--version", type=int
    )
    add_polling_args(add_command("watch", _watch, "inbox", "root", with_kind=True))

    add_command("count-countries", _count_countries, "clean_customers", "output")
    add_command("join", _join, "customers", "purchases", "output")
    join_version_parser = add_command("join-version", _join_version, "root")
    join_version_parser.add_argument(
        "--customers", help="a source to publish under the current version"
    )
    join_version_parser.add_argument(
        "--purchases", help="a source to publish under the current version"
    )

    add_command("cars-to-files", _cars_to_files, "source", "output")
    tables_parser = add_database_args(
        add_command("cars-to-tables", _cars_to_tables, "source", "work")
    )
    tables_parser.add_argument(
        "--strict", action="store_true", help="change no table if any car is refused"
    )
    deliver_parser = add_database_args(
        add_command("deliver-cars", _deliver_cars, "source", "output")
    )
    deliver_parser.add_argument("batch_no", type=int)
    deliver_parser.add_argument("--seed", type=int, default=DEFAULT_SEED)
    deliver_parser.add_argument(
        "--branch",
        choices=BRANCHES,
        help="take this branch instead of tossing the coin",
    )
    load_parser = add_database_args(
        add_command("load-cars", _load_cars, "path", "table", "condition", "refusals")
    )
    load_parser.add_argument(
        "--skip-faults",
        action="store_true",
        help="load refused files without their reported records",
    )

    profile_parser = add_command("profile", _profile, "path")
    for csv_subparser in (profile_parser, add_command("grid", _grid, "path")):
        csv_subparser.add_argument(
            "--output", help="save the whole result here as Parquet"
        )
    profile_parser.add_argument(
        "--as-one-table", action="store_true", help="pool the files of a folder"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, show the first rows of its result and return the exit code."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for subject, jobs in JOBS_BY_SUBJECT.items():
            print(
                subject,
                *[f"  {job.__name__:32}{_get_docstring_summary(job)}" for job in jobs],
                sep="\n",
            )
        return 0
    if (
        args.command == "run"
        and args.as_of
        and "as_of" not in inspect.signature(JOBS[args.job]).parameters
    ):
        parser.error(f"{args.job} does not depend on an as-of time")
    try:
        args.handler(build_session(args.master), args).show(args.rows, truncate=60)
    except _EXPECTED_ERRORS as error:
        print(f"sluiceway: {error}", file=sys.stderr)
        return 1
    return 0

"""Run a corpus report on a data directory and save the result."""

from argparse import ArgumentParser
from collections.abc import Sequence

from sluiceway.llm.queries import REPORTS, TABLES
from sluiceway.session import build_session
from sluiceway.sources.filesystem import require_sources_outside_outputs
from sluiceway.sources.warehouse import save_table, get_table_path


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested report, save the result and show its first rows."""
    reports = {report.__name__: report for report in REPORTS}
    parser = ArgumentParser(prog="sluiceway.llm", description=__doc__)
    parser.add_argument("report", choices=reports)
    parser.add_argument("data_dir")
    parser.add_argument("output", help="save the result here as Parquet")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    require_sources_outside_outputs(
        spark, [get_table_path(args.data_dir, table) for table in TABLES], [args.output]
    )
    save_table(reports[args.report](spark, args.data_dir), args.output).show(
        truncate=40
    )


if __name__ == "__main__":
    main()

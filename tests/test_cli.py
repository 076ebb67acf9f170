"""End-to-end tests for the CLI commands."""

import pytest

from sluiceway.catalog import JOBS
from sluiceway.cli import main
from sluiceway.sources.warehouse import CAR_COLUMNS, CUSTOMER_COLUMNS, PURCHASE_COLUMNS
from tests.support import make_attempt, make_car, write_csv_file, write_tables


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@`` to the test data directory and returns the output without spaces."""
    write_csv_file(
        tmp_path / "customers.csv",
        CUSTOMER_COLUMNS.names,
        [(1, "Ada", "mail", "ip", "Kell", "Norland")],
    )
    write_csv_file(
        tmp_path / "inbox/purchases.csv",
        PURCHASE_COLUMNS.names,
        [(1, 1, "Tea", 1.5, 3)],
    )
    write_csv_file(
        tmp_path / "cars.csv",
        CAR_COLUMNS.names,
        [make_car(registration="good"), make_car(price="free")],
    )

    def run_command(command: str, status: int = 0) -> str:
        assert main(command.replace("@", str(tmp_path)).split()) == status
        captured = capsys.readouterr()
        return (captured.out + captured.err).replace(" ", "")

    return run_command


def test_list_prints_all_jobs(run):
    output = run("list")
    assert all(name in output for name in JOBS)


def test_run_passes_as_of_time_and_saves_result(run, spark, tmp_path):
    dags = [{"dag_id": "hourly", "schedule_minutes": 60, "default_sla_seconds": 60}]
    write_tables(
        tmp_path / "data", task_attempts=[make_attempt("hangs", "running")], dags=dags
    )
    assert "hangs" in run(
        "run sla_misses @/data --as-of 2024-01-20T00:01:07 --output @/misses"
    )
    assert spark.read.parquet(f"{tmp_path}/misses").first().late_seconds == 7
    with pytest.raises(SystemExit):
        run("run login_counts @/data --as-of 2024-01-20")


def test_publish_count_and_join(run):
    assert "|Ada|" in run(
        "publish customers @/customers.csv @/clean --updates @/updates --mirror @/copy"
    )
    assert "|1|published|1|1|Tea|" in run(
        "publish-with-ledger purchases @/inbox @/accounted"
    )
    assert "|Norland|1|1|" in run("count-countries @/copy @/report")
    assert "|Ada|mail|Norland|Tea|1.5|3|4.5|" in run(
        "join @/customers.csv @/inbox @/out"
    )


def test_versions_are_published_read_and_joined(run):
    for version in (1, 2):
        assert f"|{version}|1|1|Tea|" in run(
            "publish-version purchases @/inbox @/local @/mirror --updates @/updates"
        )
    assert "|1|1|1|Tea|" in run("read-version purchases @/mirror --version 1")
    assert "Tea" not in run("join-version @/shared --customers @/customers.csv")
    assert "|1|Ada|mail|Norland|Tea|" in run(
        "join-version @/shared --purchases @/inbox"
    )


def test_profile_and_watch(run):
    assert "|4|price|float|1|1.5|" in run("profile @/inbox")
    assert "|1|3|product_name|Tea|false|" in run("grid @/inbox --output @/grid")
    assert "|Tea|" in run(
        "watch purchases @/inbox @/ingest --poll-seconds 0.1 --patience-seconds 0.3"
    )


@pytest.mark.parametrize(
    "line, message",
    [
        ("profile @/absent.csv", "nofileorfolder"),
        ("run login_counts @/absent", "nofileorfolder"),
        ("publish customers @/customers.csv @/customers.csv", "holdsthesource"),
        ("publish customers @/customers.csv @/inbox", "nottheoutputofanearlierrun"),
        ("publish customers @/inbox @/clean", "headerof"),
        ("read-version customers @/none", "nocompleteversion"),
        (
            "publish-version cars @/absent.csv @/local --updates @/updates --patience-seconds 0",
            "didnotappear",
        ),
        (
            "cars-to-tables @/cars.csv @/work --database refusing --strict",
            "Notablewaschanged",
        ),
    ],
)
def test_expected_failures_exit_with_error_message(run, line, message):
    assert message in run(line, status=1)

"""Tests for streaming jobs, with a restart after each input file and occasional mid-batch failures."""

import threading
from itertools import count

import pytest

from sluiceway.sources.warehouse import (
    CUSTOMER_COLUMNS,
    PURCHASE_COLUMNS,
    TABLE_SCHEMAS,
)
from sluiceway.streaming.alerts import LiveFailureAlerts
from sluiceway.streaming.cars import LiveCarTables
from sluiceway.streaming.counts import LiveCounts
from sluiceway.streaming.deadlines import LiveSlaMisses
from sluiceway.streaming.denials import LiveDenials
from sluiceway.streaming.ingest import FileIngest
from sluiceway.streaming.profiles import LiveColumnProfile
from sluiceway.streaming.refresh import LiveJoin
from tests.support import (
    make_timestamp,
    make_attempt,
    make_car,
    collect_sorted_rows,
    stopped_before,
    table,
    write_csv_file,
    write_parquet,
)


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def feeder(spark, tmp_path):
    """Return a factory for callables that write rows to a new input file and run a job on all available data."""

    def make_feeder(job, schema, *static_dfs, **options):
        file_ids = count()

        def feed_batch(*rows):
            write_parquet(
                tmp_path / "inbox" / f"{next(file_ids)}.parquet", rows, schema
            )
            stream_df = spark.readStream.schema(schema).parquet(f"{tmp_path}/inbox")
            job.start(stream_df, *static_dfs, **options).awaitTermination()

        return feed_batch

    return make_feeder


@pytest.fixture
def dags(spark):
    return table(
        spark,
        [{"dag_id": "hourly", "schedule_minutes": 60, "default_sla_seconds": 100}],
        TABLE_SCHEMAS["dags"],
    )


def test_each_file_is_ingested_once(spark, tmp_path, root):
    ingest = FileIngest(spark, f"{tmp_path}/inbox", PURCHASE_COLUMNS, root)
    row = (1, 1, ' "Tea",\ngreen ', 1.5, 2)
    for name, expected in (("first", [row]), ("second", [row, row])):
        write_csv_file(
            tmp_path / "inbox" / f"{name}.csv",
            PURCHASE_COLUMNS.names,
            [row, (2, 1, "NA", 1.5, 2)],
        )
        ingest.start().awaitTermination()
        ingest.start().awaitTermination()
        assert collect_sorted_rows(ingest.read()) == expected


def test_watch_raises_timeout_only_if_no_files_arrive(spark, tmp_path, root):
    (tmp_path / "inbox").mkdir()
    ingest = FileIngest(spark, f"{tmp_path}/inbox", PURCHASE_COLUMNS, root)
    with pytest.raises(TimeoutError):
        ingest.watch(poll_seconds=0.1, patience_seconds=0.3)

    write_csv_file(
        tmp_path / "late.csv", PURCHASE_COLUMNS.names, [(1, 1, "Tea", 1.5, "2.0")]
    )
    threading.Timer(
        0.5, (tmp_path / "late.csv").rename, [tmp_path / "inbox/late.csv"]
    ).start()
    ingest.watch(poll_seconds=0.1, patience_seconds=3)
    assert collect_sorted_rows(ingest.read()) == [(1, 1, "Tea", 1.5, 2)]
    assert not spark.streams.active


def test_counts_accumulate_across_batches(spark, feeder, root):
    def make_customers(*countries):
        return [(1, "name", "email", "ip", "city", country) for country in countries]

    job = LiveCounts(spark, CUSTOMER_COLUMNS["country"], root)
    feed_batch = feeder(job, CUSTOMER_COLUMNS)
    feed_batch(*make_customers("N", "S", "NA", None))
    with stopped_before("version=1"):
        feed_batch(*make_customers("S", "S"))
    assert collect_sorted_rows(job.read()) == [("N", 1), ("S", 1)]
    feed_batch(*make_customers("s"))
    assert collect_sorted_rows(job.read()) == [("N", 1), ("S", 3), ("s", 1)]


def test_join_refreshes_only_after_both_inputs_are_updated(spark, root):
    def publish_and_refresh(batch_no, side):
        job = LiveJoin(spark, root)
        dataset = getattr(job, side)
        row = (
            (1, "name", "email", "ip", "city", "N")
            if side == "customers"
            else (batch_no, 1, "Tea", 1.5, 2)
        )
        job.publish(batch_no, {dataset: table(spark, [row], dataset.schema)})
        job.start().awaitTermination()
        input_versions = list(job.refresh.versions_used().values())
        return (
            job.joined.versions(),
            input_versions,
            job.joined.read_newest_or_empty().count(),
        )

    assert (
        publish_and_refresh(1, "purchases")
        == publish_and_refresh(2, "purchases")
        == ([], [], 0)
    )
    assert (
        publish_and_refresh(3, "customers")
        == publish_and_refresh(4, "customers")
        == publish_and_refresh(2, "purchases")
        == ([1], [3, 2], 2)
    )
    assert publish_and_refresh(5, "purchases") == ([1, 2], [4, 5], 6)


@pytest.mark.parametrize("consumer_runs_after", [[2, 3, 4], [4]])
def test_refreshes_do_not_depend_on_when_the_consumer_runs(
    spark, root, consumer_runs_after
):
    job = LiveJoin(spark, root)
    row_by_dataset = {
        job.customers: (1, "name", "email", "ip", "city", "N"),
        job.purchases: (1, 1, "Tea", 1.5, 2),
    }
    for batch_no, updated_datasets in enumerate(
        [row_by_dataset, [job.purchases], [job.customers], [job.customers]], start=1
    ):
        job.publish(
            batch_no,
            {
                dataset: table(spark, [row_by_dataset[dataset]], dataset.schema)
                for dataset in updated_datasets
            },
        )
        if batch_no in consumer_runs_after:
            job.start().awaitTermination()
    input_versions = [
        list(job.joined.details(version)["inputs"].values())
        for version in job.joined.versions()
    ]
    assert input_versions == [[1, 1], [3, 2]]
    assert collect_sorted_rows(job.joined.read().select("refresh_round")) == [(3,)] * 4


def test_sla_misses_are_reported_after_deadline_and_retracted_by_late_data(
    spark, feeder, dags, root
):
    job = LiveSlaMisses(spark, root)
    feed_batch = feeder(
        job,
        TABLE_SCHEMAS["task_attempts"],
        dags,
        table(spark, [], TABLE_SCHEMAS["dag_tasks"]),
    )

    def get_misses(as_of=None):
        return dict(
            collect_sorted_rows(job.read(as_of).select("task_id", "succeeded_at"))
        )

    feed_batch(
        *[
            make_attempt(task_id, "running", logged=10)
            for task_id in ("hangs", "slow", "logged_late", "skipped")
        ]
    )
    assert get_misses() == {} and len(get_misses(make_timestamp(101))) == 4
    feed_batch(make_attempt("next_run", "running", run=90, logged=101))
    assert get_misses() == {
        "hangs": None,
        "slow": None,
        "logged_late": None,
        "skipped": None,
    }
    with stopped_before("version=2"):
        feed_batch(
            make_attempt("slow", "success", ended=150, try_number=2, logged=150),
            make_attempt("logged_late", "success", ended=100, try_number=2, logged=150),
            make_attempt("skipped", "skipped", try_number=2, logged=150),
        )
    feed_batch(make_attempt("skipped", "running", logged=20))
    assert get_misses() == {"hangs": None, "slow": make_timestamp(150)}


def test_failure_alerts_are_deduplicated_per_attempt(spark, feeder, dags, root):
    job = LiveFailureAlerts(spark, root)
    feed_batch = feeder(job, TABLE_SCHEMAS["task_attempts"], dags)
    final_attempt = make_attempt("load", "failed", try_number=2)
    with stopped_before("version=0"):
        feed_batch(make_attempt("load", "failed"), final_attempt, final_attempt)
    feed_batch(
        make_attempt("load", "success", try_number=3),
        make_attempt("load", "failed", try_number=2, run=10**6, logged=10**6),
    )
    feed_batch(final_attempt)
    assert collect_sorted_rows(job.read().select("execution_date", "try_number")) == [
        (make_timestamp(), 2),
        (make_timestamp(10**6), 2),
    ]


def test_late_events_update_their_hourly_window_and_are_deduplicated(
    spark, feeder, root
):
    accounts_df = table(
        spark,
        [{"user_id": 1, "is_active": True, "role_names": ["Viewer"]}],
        TABLE_SCHEMAS["accounts"],
    )
    job = LiveDenials(spark, root)
    grants_df = table(spark, [("Public", "read", "Home")], TABLE_SCHEMAS["role_grants"])
    feed_batch = feeder(job, TABLE_SCHEMAS["access_log"], accounts_df, grants_df)
    early_event = (1, make_timestamp(10), 1, "read", "Home")
    feed_batch(
        early_event,
        (2, make_timestamp(days=9), 1, "read", None),
        (3, make_timestamp(), None, "edit", "Home"),
        (4, make_timestamp(), 1, "login", None),
    )
    assert collect_sorted_rows(job.read()) == [(1, make_timestamp(days=9), 1, 1)]
    with stopped_before("version=1"):
        feed_batch(early_event, (5, make_timestamp(3599), 1, "edit", "Home"))
    feed_batch(early_event)
    assert collect_sorted_rows(job.read()) == [
        (1, make_timestamp(), 2, 1),
        (1, make_timestamp(days=9), 1, 1),
    ]


def test_cars_are_routed_by_latest_valid_listing(spark, feeder, root):
    def make_listing(row_id, batch_no, registration, condition, **overrides):
        return (
            row_id,
            batch_no,
            *make_car(registration=registration, condition=condition, **overrides),
        )

    job = LiveCarTables(spark, root)
    feed_batch = feeder(job, TABLE_SCHEMAS["car_details"])
    feed_batch(
        make_listing(1, 1, "moves", "New"),
        make_listing(2, 1, "stays", "New"),
        make_listing(3, 5, "wreck", "Salvage"),
    )
    with stopped_before("tables/version=1"):
        feed_batch(
            make_listing(4, 2, "moves", "Used"),
            make_listing(5, 2, "stays", "Used", price="free"),
        )
    assert collect_sorted_rows(job.read("new_car").select("registration")) == [
        ("moves",),
        ("stays",),
    ]
    feed_batch(
        make_listing(6, 3, "wreck", "Used"),
        make_listing(7, 3, "stays", "Used", color=None),
    )
    assert collect_sorted_rows(job.read().select("target", "registration")) == [
        ("new_car", "stays"),
        ("used_car", "moves"),
    ]
    assert collect_sorted_rows(
        job.quarantined().select("row_id", "is_clean", "violations.rule")
    ) == [
        (5, True, ["not_a_number"]),
        (7, False, []),
    ]


def test_profiles_aggregate_across_files_and_duplicate_column_names(
    spark, feeder, root
):
    job = LiveColumnProfile(spark, root)
    feed_batch = feeder(job, TABLE_SCHEMAS["landed_files"])
    feed_batch({"dataset": "d", "content": "a,b,a\n1,,1\nNA"}, {"dataset": "d"})
    assert collect_sorted_rows(job.read()) == [
        ("d", "a", 1, 4, 1, 2),
        ("d", "b", 1, 2, 2, 0),
    ]
    with stopped_before("version=1"):
        feed_batch({"dataset": "d", "content": "a\n1\n1.0"})
    feed_batch({"dataset": "d", "content": "c"})
    assert collect_sorted_rows(job.read()) == [
        ("d", "a", 2, 6, 1, 3),
        ("d", "b", 1, 2, 2, 0),
        ("d", "c", 1, 0, 0, 0),
    ]

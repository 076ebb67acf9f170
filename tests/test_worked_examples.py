"""Tests that compare reports on small synthetic logs and accounts with hand-computed results."""

from datetime import date

import pytest

from sluiceway.catalog import JOBS
from tests.support import (
    make_timestamp,
    make_attempt,
    collect_sorted_rows,
    write_tables,
)

DAY = date(2024, 1, 20)
HOUR = 3600
AS_OF_OPTIONS = {"as_of": make_timestamp(6 * HOUR)}


def task(task_id, *upstream, **fields):
    return {
        "dag_id": "hourly",
        "task_id": task_id,
        "upstream": list(upstream),
        **fields,
    }


def update(update_id, dataset, offset_seconds, version=None, dag_id=None):
    return update_id, dataset, version, make_timestamp(offset_seconds), dag_id


@pytest.fixture(scope="module")
def late_runs(tmp_path_factory):
    """Write the run history of a task with a 100-second SLA.

    In order: an overrun, a late start, an on-time run, two missed schedule slots, a retried failure and a hung run.
    """

    def make_load_attempt(hour, state, start_offset, end_offset=None, **overrides):
        run_start = hour * HOUR
        return make_attempt(
            "load",
            state,
            run_start,
            run_start + start_offset,
            None if end_offset is None else run_start + end_offset,
            **overrides,
        )

    attempts = [
        make_load_attempt(-1, "success", 10, 130),
        make_load_attempt(0, "success", 150, 160),
        make_load_attempt(1, "success", 10, 100),
    ]
    attempts += [
        make_load_attempt(4, "failed", 0, 40),
        make_load_attempt(4, "success", 90, 105, try_number=2),
        make_load_attempt(5, "running", 5),
    ]
    dag = {
        "dag_id": "hourly",
        "schedule_minutes": 60,
        "default_sla_seconds": 100,
        "alert_email": "team@staff.example",
    }
    return write_tables(
        tmp_path_factory.mktemp("late"), task_attempts=attempts * 2, dags=[dag]
    )


@pytest.mark.parametrize(
    "job, options, expected",
    [
        (
            "sla_miss_summary",
            AS_OF_OPTIONS,
            [
                ("load", date(2024, 1, 19), 1, 1, 100, 30, 120),
                ("load", DAY, 4, 3, 100, 3500, 15),
            ],
        ),
        (
            "sla_miss_causes",
            AS_OF_OPTIONS,
            [
                ("failed_first", 1, 5),
                ("late_start", 1, 60),
                ("ran_over", 1, 30),
                ("unfinished", 1, 3500),
            ],
        ),
        (
            "sla_miss_streaks",
            AS_OF_OPTIONS,
            [
                (
                    "load",
                    make_timestamp(-HOUR),
                    make_timestamp(0),
                    2,
                    make_timestamp(HOUR),
                ),
                ("load", make_timestamp(4 * HOUR), make_timestamp(5 * HOUR), 2, None),
            ],
        ),
        ("retry_outcomes", {}, [("load", 5, 1, 1, 40)]),
        (
            "missed_schedule_slots",
            {},
            [(make_timestamp(HOUR), make_timestamp(4 * HOUR), 2)],
        ),
    ],
)
def test_reports_on_late_runs(spark, late_runs, job, options, expected):
    assert collect_sorted_rows(JOBS[job](spark, late_runs, **options)) == [
        ("hourly", *row) for row in expected
    ]


def test_sla_miss_notice_includes_expected_and_actual_duration(spark, late_runs):
    notices = collect_sorted_rows(
        JOBS["sla_miss_notices"](spark, late_runs, **AS_OF_OPTIONS)
    )
    body_template = "DAG: hourly\nTask: load\nExecution Date: 2024-01-{}:00:00+00:00\n"
    body_template += "Expected Duration: 100 s\nActual Duration: {}"
    assert [notice[3:] for notice in notices] == [
        (
            "team@staff.example",
            "SLA MISSED DAG LEVEL",
            body_template.format(*template_args),
        )
        for template_args in [
            ("19 23", "120.000 s"),
            ("20 00", "10.000 s"),
            ("20 04", "15.000 s"),
            ("20 05", "unknown"),
        ]
    ]


def test_late_unfinished_and_unlogged_upstream_tasks_are_reported_as_blocking(
    spark, tmp_path
):
    attempts = [
        make_attempt("join", "running"),
        make_attempt("late", "success", ended=101),
        make_attempt("broken", "failed"),
    ]
    attempts += [
        make_attempt("timely", "success", ended=100),
        make_attempt("left_out", "skipped"),
    ]
    tasks = [
        task(
            "join", "late", "broken", "timely", "left_out", "unlogged", sla_seconds=100
        )
    ]
    dags = [{"dag_id": "hourly", "schedule_minutes": 60}]
    data_dir = write_tables(
        tmp_path, task_attempts=attempts, dags=dags, dag_tasks=tasks
    )
    blocking_df = JOBS["sla_blocking_tasks"](spark, data_dir)
    assert [row[4:] for row in collect_sorted_rows(blocking_df)] == [
        ("late", make_timestamp(101), True),
        ("broken", None, True),
        ("unlogged", None, False),
    ]


def test_dag_run_outcomes_and_branch_choice_shares(spark, tmp_path):
    states_by_run = {
        0: ("success", "success", "skipped"),
        1: ("success", "queued", "skipped"),
    }
    states_by_run |= {
        2: ("success", "skipped", "failed"),
        3: ("failed", "upstream_failed", "upstream_failed"),
    }
    attempts = [
        make_attempt(
            task_id, state, run, started=10 + task_index, ended=20 + task_index
        )
        for run, task_states in states_by_run.items()
        for task_index, (task_id, state) in enumerate(
            zip(["pick", "left", "right"], task_states)
        )
    ]
    tasks = [
        task("pick", task_kind="branch"),
        task("left", "pick"),
        task("right", "pick"),
    ]
    data_dir = write_tables(tmp_path, task_attempts=attempts, dag_tasks=tasks)
    expected_outcomes = [
        ("success", 2, 0, 1, 0),
        ("running", 1, 0, 1, 1),
        ("failed", 1, 1, 1, 0),
        ("failed", 0, 3, 0, 0),
    ]
    assert collect_sorted_rows(JOBS["dag_run_outcomes"](spark, data_dir)) == [
        (
            "hourly",
            make_timestamp(run),
            *outcome,
            make_timestamp(10),
            make_timestamp(22),
        )
        for run, outcome in enumerate(expected_outcomes)
    ]
    assert collect_sorted_rows(JOBS["branch_choice_shares"](spark, data_dir)) == [
        ("hourly", "pick", "left", 3, 2, 2 / 3),
        ("hourly", "pick", "right", 3, 1, 1 / 3),
    ]


def test_worker_and_queue_metrics_including_queue_without_workers(spark, tmp_path):
    def make_worker_attempt(task_id, state, queued, started, ended):
        return make_attempt(
            task_id,
            state,
            0,
            started,
            ended,
            queue="main",
            worker="w1",
            queued_at=make_timestamp(queued),
        )

    attempts = [
        make_worker_attempt("a", "success", 0, 10, 30),
        make_worker_attempt("b", "failed", 5, 20, 40),
        make_worker_attempt("c", "success", 38, 40, 45),
    ]
    attempts += [
        make_attempt(
            f"{n}", "queued", started=None, queue="idle", queued_at=make_timestamp(n)
        )
        for n in (50, 70, 200)
    ]
    attempts += [
        make_attempt(
            "lacks_its_start",
            "success",
            started=None,
            queue="idle",
            queued_at=make_timestamp(0),
        )
    ]
    data_dir = write_tables(
        tmp_path, task_attempts=attempts * 2, dag_tasks=[task("a", queue="other")]
    )
    assert collect_sorted_rows(JOBS["worker_queue_load"](spark, data_dir)) == [
        ("w1", "main", DAY, 3, 1, 1, 9)
    ]
    assert collect_sorted_rows(JOBS["worker_peak_concurrency"](spark, data_dir)) == [
        ("w1", 2, make_timestamp(20), 35)
    ]
    backlogs_df = JOBS["queue_peak_backlog"](spark, data_dir, make_timestamp(100))
    assert collect_sorted_rows(backlogs_df) == [
        ("idle", 2, make_timestamp(70), 50),
        ("main", 2, make_timestamp(5), 22),
    ]


def test_versions_are_validated_against_all_previous_versions(spark, tmp_path):
    versions = {"a": [1, 2, 3, 1, 4], "b": [1, 2, 3, 1, 2, 3], "c": [1, 3, None, 2, 4]}
    events = [
        (dataset, offset_seconds, version)
        for dataset in versions
        for offset_seconds, version in enumerate(versions[dataset])
    ]
    updates = [update(update_id, *event) for update_id, event in enumerate(events)]
    faults_df = JOBS["dataset_version_faults"](
        spark, write_tables(tmp_path, dataset_updates=updates * 2)
    )
    assert collect_sorted_rows(
        faults_df.select("dataset", "version", "highest_before", "fault")
    ) == [
        ("a", 1, 3, "repeated"),
        *[("b", version, 3, "repeated") for version in (1, 2, 3)],
        ("c", 2, 3, "backwards"),
        ("c", 3, 1, "skipped"),
        ("c", None, 3, "unset"),
    ]


@pytest.fixture(scope="module")
def chained_datasets(tmp_path_factory):
    """Write tables for the dataset lineage (x, y) -> mix -> report.

    Refreshes of `mix` are due at 20, 40 and 60 seconds. The DAG that produces `report` has no logged runs.
    """
    updates = [
        update(1, "x", 10, 1),
        update(2, "y", 20, 1),
        update(3, "x", 30, 2),
        update(4, "y", 40, 2),
    ]
    updates += [
        update(5, "mix", 45, 1, "mixer"),
        update(6, "y", 50, 3),
        update(7, "x", 60, 3),
    ]
    updates += [update(8, "report", 70.5, None, "reporter")]
    attempts = [
        make_attempt("mix", "success", 25, ended=45, dag_id="mixer", run_type="dataset")
    ]
    attempts += [make_attempt("mix", "running", 41, dag_id="mixer", run_type="manual")]
    attempts += [make_attempt("mix", "running", 60, dag_id="mixer", run_type="dataset")]
    inputs_by_dag = {"mixer": ["x", "y", "x"], "reporter": ["mix"]}
    dags = [
        {"dag_id": dag_id, "trigger_datasets": datasets}
        for dag_id, datasets in inputs_by_dag.items()
    ]
    tasks = [{"dag_id": "mixer", "task_id": "mix", "outlets": ["mix", "spare"]}]
    data_dir = tmp_path_factory.mktemp("chained")
    return write_tables(
        data_dir,
        dataset_updates=updates * 2,
        task_attempts=attempts,
        dags=dags,
        dag_tasks=tasks,
    )


@pytest.mark.parametrize(
    "job, expected",
    [
        (
            "dataset_overview",
            {
                ("x", 0, 1, 3, make_timestamp(60), 3),
                ("y", 0, 1, 3, make_timestamp(50), 3),
                ("mix", 1, 1, 1, make_timestamp(45), 1),
                ("report", 0, 0, 1, make_timestamp(70.5), None),
                ("spare", 1, 0, 0, None, None),
            },
        ),
        (
            "run_input_versions",
            {
                ("mixer", make_timestamp(25), "x", 1, 1, 15),
                ("mixer", make_timestamp(25), "y", 2, 1, 5),
                ("mixer", make_timestamp(60), "x", 7, 3, 0),
                ("mixer", make_timestamp(60), "y", 6, 3, 10),
            },
        ),
        (
            "missed_dataset_refreshes",
            {
                ("mixer", 4, make_timestamp(40), make_timestamp(60)),
                ("reporter", 5, make_timestamp(45), None),
            },
        ),
        (
            "dataset_update_provenance",
            {
                (update_id, dataset, 1, update_id, 0, 0)
                for update_id, dataset in zip([1, 2, 3, 4, 6, 7], "xyxyyx")
            }
            | {(5, "mix", 2, 1, 35, 1), (8, "report", 2, 1, 60.5, 2)},
        ),
    ],
)
def test_reports_on_chained_datasets(spark, chained_datasets, job, expected):
    rows = collect_sorted_rows(JOBS[job](spark, chained_datasets))
    assert (set(rows), len(rows)) == (expected, len(expected))


@pytest.fixture(scope="module")
def office(tmp_path_factory):
    account_specs = [
        (["User"], True),
        (["team"], True),
        (["User", "team"], True),
        (["Admin"], False),
        (["typo"], True),
    ]
    accounts = [
        (user_id, f"user{user_id}", f"{user_id}@staff.example", is_active, roles)
        for user_id, (roles, is_active) in enumerate(account_specs, 1)
    ]
    grants = [("Viewer", "read", "DAGs"), ("User", "edit", "DAGs")]
    grants += [("User", "read", "DAG:a"), ("team", "edit", "DAG:a")]
    events = [(1, "edit", "DAG:a"), (3, "edit", "DAG:a"), (4, "read", "DAGs")]
    events += [(None, "read", "DAG:b"), (1, "edit", "DAGs")]
    access_log = [
        (event_id, make_timestamp(event_id), *event)
        for event_id, event in enumerate(events)
    ]
    tables = {
        "accounts": accounts,
        "role_grants": [*grants * 2, ("Viewer", None, "Logs")],
        "access_log": access_log * 2,
    }
    return write_tables(
        tmp_path_factory.mktemp("office"), dags=[{"dag_id": "a"}], **tables
    )


@pytest.mark.parametrize(
    "job, expected",
    [
        (
            "effective_permissions",
            {
                (user_id, *grant)
                for user_id in (1, 3)
                for grant in [("read", "DAGs"), ("edit", "DAGs"), ("read", "DAG:a")]
            }
            | {(2, "edit", "DAG:a"), (3, "edit", "DAG:a")},
        ),
        (
            "grant_usage",
            {
                ("Viewer", "read", "DAGs", 2, 0, 0, None),
                ("User", "read", "DAG:a", 2, 0, 0, None),
                ("User", "edit", "DAGs", 2, 2, 3, make_timestamp(4)),
                ("team", "edit", "DAG:a", 2, 1, 1, make_timestamp(1)),
            },
        ),
        (
            "dag_access_counts",
            {("a", "read", 2, 0), ("a", "edit", 3, 1), ("a", "delete", 0, 0)},
        ),
        (
            "account_review",
            {
                (1, 3, make_timestamp(4), "ok"),
                (2, 1, None, "never_used"),
                (3, 4, make_timestamp(1), "ok"),
                (4, 0, make_timestamp(2), "inactive_but_used"),
                (5, 0, None, "no_permissions"),
            },
        ),
        ("redundant_grants", {("User", "read", "DAG:a", "Viewer", "DAGs")}),
        (
            "grant_change_impact",
            {
                (0, 1, "edit", "DAG:a", "lost"),
                (3, None, "read", "DAG:b", "gained"),
                (4, 1, "edit", "DAGs", "lost"),
            },
        ),
    ],
)
def test_access_control_reports(spark, office, job, expected):
    rows = collect_sorted_rows(JOBS[job](spark, office))
    assert (set(rows), len(rows)) == (expected, len(expected))


def test_grant_change_impact_accepts_custom_changes(spark, office):
    revoked_grants = [("User", "edit", "DAGs"), ("team", "edit", "DAG:a")]
    impact_df = JOBS["grant_change_impact"](
        spark, office, added=[("Viewer", "edit", "DAG:a")], withdrawn=revoked_grants
    )
    assert collect_sorted_rows(impact_df) == [(4, 1, "edit", "DAGs", "lost")]

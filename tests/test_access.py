"""Tests for access control rules, role mining and anomaly scores. All accounts are synthetic."""

import math
from collections import Counter, defaultdict
from itertools import product

import pytest

from sluiceway.plans.access import sql
from sluiceway.plans.access.activity import login_sessions
from sluiceway.plans.access.anomalies import (
    UNSEEN_PROBABILITY,
    PEER_WEIGHT,
    NON_PEER_DISCOUNT,
    access_anomaly_scores,
)
from sluiceway.plans.access.audit import access_audit, least_privilege_roles
from sluiceway.plans.access.role_mining import MAX_ROLES, mine_roles, role_mining
from tests.support import (
    make_timestamp,
    query_duckdb_rows,
    collect_sorted_rows,
    table,
    write_tables,
)


def make_account(user_id, *roles, is_active=True):
    return (
        user_id,
        f"user{user_id}",
        f"user{user_id}@staff.example",
        is_active,
        list(roles),
    )


def make_events(*events):
    """Build access log rows from (user, action, resource[, timestamp]) tuples, one second apart by default."""
    return [
        (event_id, event[3] if len(event) > 3 else make_timestamp(event_id), *event[:3])
        for event_id, event in enumerate(events)
    ]


def test_audit_applies_role_hierarchy_and_resource_class_grants(spark, tmp_path):
    accounts = [
        make_account(1, "Op"),
        make_account(2, "team"),
        make_account(3, "Admin", is_active=None),
        make_account(4, "admin"),
    ]
    grants = [("Public", "read", "Home"), ("Viewer", "read", "DAGs")]
    grants += [("Admin", "edit", "DAGs"), ("team", "edit", "DAG:a")]
    allowed = [
        (1, "read", "DAG:a"),
        (1, "read", "Home"),
        (2, "edit", "DAG:a"),
        (None, "read", "Home"),
    ]
    denied = [
        (1, "edit", "DAG:a"),
        (1, None, "Home"),
        (2, "edit", "DAG:b"),
        (2, "edit", "DAGs"),
        (2, "read", "Home"),
    ]
    denied += [
        (3, "read", "Home"),
        (4, "read", "Home"),
        (5, "read", "Home"),
        (None, "read", "DAGs"),
    ]
    events = make_events(*allowed, *denied, (1, "login", None))
    data_dir = write_tables(
        tmp_path, accounts=accounts, role_grants=grants * 2, access_log=events * 2
    )
    decisions = [
        row.decision for row in sorted(access_audit(spark, data_dir).collect())
    ]
    assert decisions == ["allowed"] * len(allowed) + ["denied"] * len(denied)
    assert collect_sorted_rows(least_privilege_roles(spark, data_dir)) == [
        (1, "Op", "Viewer", 2)
    ]


def test_sessions_end_at_logout_next_login_or_last_event(spark, tmp_path):
    actions = [
        "read",
        "login",
        None,
        "logout",
        "read",
        "logout",
        "login",
        "login",
        "edit",
    ]
    data_dir = write_tables(
        tmp_path, access_log=make_events(*[(1, action, None) for action in actions])
    )
    assert collect_sorted_rows(login_sessions(spark, data_dir)) == [
        (1, 1, make_timestamp(1), make_timestamp(3), 1, True),
        (6, 1, make_timestamp(6), make_timestamp(6), 0, False),
        (7, 1, make_timestamp(7), make_timestamp(8), 1, False),
    ]


def test_role_mining_recovers_teams_from_partial_usage(spark):
    team_resources = {team: [f"{team}{i}" for i in range(4)] for team in "abc"}
    usage = [(user_id, "read", "Home") for user_id in range(60)] + [
        (0, "delete", "one-off")
    ]
    for user_id in range(60):
        resources = team_resources["abc"[user_id % 3]]
        usage += [
            (user_id, "edit", resource)
            for resource in resources
            if resource != resources[user_id % 4]
        ]
    roles_df, members_df = mine_roles(
        table(spark, usage, "user_id BIGINT, action STRING, resource STRING")
    )

    grants_by_role = defaultdict(set)
    for role in roles_df.collect():
        grants_by_role[role.role_name].add(role.resource)
    assert len(grants_by_role) == len(team_resources)
    assert {
        user_id: grants_by_role[role] for user_id, role in members_df.collect()
    } == {
        user_id: {"Home", *team_resources["abc"[user_id % 3]]} for user_id in range(60)
    }


@pytest.mark.parametrize("shared, own", [(0, 16), (16, 20)])
def test_role_mining_handles_large_permission_sets_and_reports_unassigned_users(
    spark, shared, own
):
    def get_permissions(team):
        return {("read", f"common{n}") for n in range(shared)} | {
            ("delete", f"{team}{n}") for n in range(own)
        }

    team_by_user = dict(enumerate("a" * 30 + "b" * 29 + "c" * 3))
    usage = [
        (user_id, *permission)
        for user_id, team in team_by_user.items()
        for permission in get_permissions(team)
    ] + [(99, "edit", "own")]
    roles_df, members_df = mine_roles(
        table(spark, usage, "user_id BIGINT, action STRING, resource STRING")
    )

    grants_by_role = defaultdict(set)
    for role in roles_df.collect():
        grants_by_role[role.role_name].add((role.action, role.resource))
    assert len(grants_by_role) == 3
    assert {
        user_id: grants_by_role.get(role) for user_id, role in members_df.collect()
    } == {99: None} | {
        user_id: get_permissions(team) for user_id, team in team_by_user.items()
    }


def test_mined_roles_respect_limit_and_grant_only_used_and_allowed_permissions(
    spark, sample
):
    roles = role_mining(spark, sample).collect()
    allowed_usage = query_duckdb_rows(
        sample,
        f"SELECT user_id, action, resource FROM ({sql.ACCESS_AUDIT}) WHERE decision = 'allowed'",
    )
    member_counts = {role.role_name: role.members for role in roles}
    assert 1 < len(member_counts) <= MAX_ROLES
    assert {(role.action, role.resource) for role in roles} <= {
        row[1:] for row in allowed_usage
    }
    assert (
        0.9
        < sum(member_counts.values()) / len({row[0] for row in allowed_usage} - {None})
        <= 1
    )
    assert all(0.3 <= role.share == role.used_by / role.members <= 1 for role in roles)


def test_anomalous_day_scores_highest_and_new_user_uses_peer_baseline(spark, tmp_path):
    def make_daily_events(user_id, day, hour, action, resource):
        return [
            (user_id, action, resource, make_timestamp(hour * 3600 + minute * 60, day))
            for minute in range(6)
        ]

    day_shift = (10, "read", "Logs")
    night_shift = (3, "delete", "Credentials")
    events = []
    for day, user_id in product(range(5), range(8)):
        events += make_daily_events(
            user_id, day, *(night_shift if user_id % 2 else day_shift)
        )
    events += make_daily_events(0, 5, *night_shift) + make_daily_events(
        9, 5, *night_shift
    )
    accounts = [
        make_account(user_id, ("Viewer", "night_shift")[user_id % 2])
        for user_id in range(10)
    ]
    scores = access_anomaly_scores(
        spark,
        write_tables(tmp_path, accounts=accounts, access_log=make_events(*events)),
    ).collect()

    highest, *others = sorted(scores, key=lambda row: -row.anomaly_score)
    assert (highest.user_id, highest.day) == (0, make_timestamp(days=5).date())
    # Only non-peers share this night pattern (126 of the other users' 216 events); the user has 30 events on other days.
    expected_score = -math.log2(
        PEER_WEIGHT * NON_PEER_DISCOUNT * 126 / 216 / (30 + PEER_WEIGHT)
    )
    assert [
        highest.action_score,
        highest.resource_score,
        highest.hour_score,
    ] == pytest.approx([expected_score] * 3)
    assert max(row.anomaly_score for row in others) < 1


def test_anomaly_scores_match_reference_on_edge_case_data(spark, odd, as_if_huge):
    accounts = query_duckdb_rows(odd, "SELECT user_id, role_names FROM accounts")
    roles_by_user = {
        user_id: set(role_names or []) - {None} for user_id, role_names in accounts
    }
    events = query_duckdb_rows(
        odd,
        """SELECT user_id, ts::DATE, coalesce(action, ''), coalesce(resource, ''), hour(ts)
           FROM (SELECT DISTINCT * FROM access_log) WHERE user_id IS NOT NULL""",
    )

    def compute_kl_divergence(user_id, day, feature_idx):
        day_values = [
            event[feature_idx] for event in events if event[:2] == (user_id, day)
        ]
        baseline = [
            event[feature_idx]
            for event in events
            if event[0] == user_id and event[1] != day
        ]
        other_user_events = [event for event in events if event[0] != user_id]
        groups = [
            (NON_PEER_DISCOUNT, [event[feature_idx] for event in other_user_events])
        ]
        for role in roles_by_user.get(user_id, ()):
            groups.append(
                (
                    1,
                    [
                        event[feature_idx]
                        for event in other_user_events
                        if role in roles_by_user.get(event[0], ())
                    ],
                )
            )
        divergence = 0
        for value, count in Counter(day_values).items():
            peer_prob = max(
                weight * values.count(value) / len(values)
                for weight, values in groups
                if values
            )
            expected_prob = max(
                (baseline.count(value) + PEER_WEIGHT * peer_prob)
                / (len(baseline) + PEER_WEIGHT),
                UNSEEN_PROBABILITY,
            )
            divergence += (
                count
                / len(day_values)
                * math.log2(count / len(day_values) / expected_prob)
            )
        return pytest.approx(max(divergence, 0), abs=1e-6)

    assert [
        row[:6] for row in collect_sorted_rows(access_anomaly_scores(spark, odd))
    ] == [
        (
            user_id,
            day,
            count,
            *[
                compute_kl_divergence(user_id, day, feature_idx)
                for feature_idx in (2, 3, 4)
            ],
        )
        for (user_id, day), count in Counter(event[:2] for event in events).items()
    ]

"""Audit the access log against role grants.

The reports start from the distinct logged requests and look up the roles that could authorize each one.
This avoids expanding every user's permissions, which scales with role members times grants.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    explode,
    expr,
    get,
    lit,
    struct,
)

from sluiceway.functions.literals import create_literal_df
from sluiceway.operators.joins import skewed_join
from sluiceway.plans.access.roles import (
    COVERING_RESOURCES,
    ROLE_HIERARCHY,
    NEEDS_PERMISSION,
    ANONYMOUS_ROLE,
    resolve_account_roles,
    get_distinct_grants,
    explode_account_roles,
)
from sluiceway.sources.warehouse import read_tables
from sluiceway.workspace import materialize

_GRANT_COLUMNS = ["role_name", "action", "resource"]

# A (role, action, resource) tuple.
Grant = tuple[str, str, str]

# Default changes to simulate: grant anonymous users read access and revoke DAG editing from the User role.
PROPOSED_ADDITIONS = tuple(
    ("Public", "read", resource) for resource in ("Home", "DAGs", "Runs", "Logs")
)
PROPOSED_REVOCATIONS = (("User", "edit", "DAGs"),)


def _request_struct() -> Column:
    """Build the request join key as a struct, so that the null user ids of anonymous users compare equal."""
    return struct("user_id", "action", "resource")


def _candidate_grants(events: DataFrame, accounts: DataFrame) -> DataFrame:
    """Pair each distinct ``request`` with every grant that would authorize it, scanning the log once."""
    valid_events = events.filter("action IS NOT NULL AND resource IS NOT NULL")
    requests = materialize(
        valid_events.select("user_id", "action", "resource").distinct()
    )
    return (
        skewed_join(requests, resolve_account_roles(accounts), ["user_id"], "left")
        .selectExpr(
            "*",
            f"explode(if(user_id IS NULL, array('{ANONYMOUS_ROLE}'), roles)) AS role_name",
        )
        .withColumn("request", _request_struct())
        .selectExpr(
            "request",
            "role_name",
            "action",
            f"explode({COVERING_RESOURCES}) AS resource",
        )
    )


def find_covering_roles(
    events: DataFrame, accounts: DataFrame, grants: DataFrame
) -> DataFrame:
    """Pair each distinct ``request`` (user, action, resource) with each of its user's roles that authorizes it."""
    required = _candidate_grants(events, accounts)
    return skewed_join(
        required, get_distinct_grants(grants), _GRANT_COLUMNS, "left_semi"
    ).select("request", "role_name")


def find_allowed_requests(
    events: DataFrame, accounts: DataFrame, grants: DataFrame
) -> DataFrame:
    """Return the distinct requests authorized by at least one of the user's roles."""
    return find_covering_roles(events, accounts, grants).select("request").distinct()


def audit_events(
    events: DataFrame, accounts: DataFrame, grants: DataFrame
) -> DataFrame:
    """Return the events that require a permission, each with an ``allowed`` flag."""
    auditable = events.filter(NEEDS_PERMISSION)
    allowed_requests = find_allowed_requests(auditable, accounts, grants).withColumn(
        "allowed", lit(True)
    )
    keyed_events = auditable.withColumn("request", _request_struct())
    return (
        skewed_join(keyed_events, allowed_requests, ["request"], "left")
        .drop("request")
        .fillna(False, "allowed")
    )


def access_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each logged action as allowed or denied under the role grants."""
    audited = audit_events(
        *read_tables(spark, data_dir, "access_log", "accounts", "role_grants")
    )
    return audited.selectExpr(
        "* EXCEPT (allowed)", "if(allowed, 'allowed', 'denied') AS decision"
    ).distinct()


def grant_change_impact(
    spark: SparkSession,
    data_dir: str,
    added: Sequence[Grant] = PROPOSED_ADDITIONS,
    withdrawn: Sequence[Grant] = PROPOSED_REVOCATIONS,
) -> DataFrame:
    """Dry-run grant changes against the log and return the events that would gain or lose access.

    Current and proposed grants are evaluated in one pass. A grant in both ``added`` and ``withdrawn`` is revoked.
    """
    access_log, accounts, grants = read_tables(
        spark, data_dir, "access_log", "accounts", "role_grants"
    )
    changes = [
        (*grant, op)
        for op, op_grants in (("added", added), ("withdrawn", withdrawn))
        for grant in op_grants
    ]
    changes_df = create_literal_df(
        spark, changes, "role_name STRING, action STRING, resource STRING, edit STRING"
    )
    grant_states = (
        changes_df.union(grants.selectExpr(*_GRANT_COLUMNS, "'stored'"))
        .groupBy(*_GRANT_COLUMNS)
        .agg(
            expr("bool_or(edit = 'stored') AS before"),
            expr("bool_and(edit != 'withdrawn') AS after"),
        )
    )
    events = access_log.filter(NEEDS_PERMISSION).drop("ts")
    affected = (
        skewed_join(_candidate_grants(events, accounts), grant_states, _GRANT_COLUMNS)
        .groupBy("request")
        .agg(expr("bool_or(before) AS before"), expr("bool_or(after) AS after"))
        .filter("before != after")
        .selectExpr("request", "if(after, 'gained', 'lost') AS effect")
    )
    return (
        skewed_join(
            events.withColumn("request", _request_struct()), affected, ["request"]
        )
        .drop("request")
        .distinct()
    )


def grant_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many accounts hold each grant and how often they use it, so that unused grants can be revoked."""
    accounts, grants, access_log = read_tables(
        spark, data_dir, "accounts", "role_grants", "access_log"
    )
    events = access_log.filter(
        "user_id IS NOT NULL AND action IS NOT NULL AND resource IS NOT NULL"
    )
    usage_by_user = (
        events.distinct()
        .withColumn("resource", explode(expr(COVERING_RESOURCES)))
        .groupBy("user_id", "action", "resource")
        .agg(expr("count(*) AS uses"), expr("max(ts) AS last_used"))
    )
    roles = explode_account_roles(accounts)
    usage = (
        skewed_join(usage_by_user, roles, ["user_id"], keys_like=events)
        .groupBy(*_GRANT_COLUMNS)
        .agg(
            expr("count(*) AS used_by"),
            expr("sum(uses) AS uses"),
            expr("max(last_used) AS last_used"),
        )
    )
    holders = roles.groupBy("role_name").agg(count("*").alias("holders"))
    return (
        skewed_join(get_distinct_grants(grants), holders, ["role_name"], "left")
        .join(usage, _GRANT_COLUMNS, "left")
        .fillna(0)
    )


def least_privilege_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lowest role that covers all allowed requests of each active account in the role hierarchy.

    Requests covered by custom roles need no hierarchy role. ``needed_role`` is null if no request needs one.
    """
    accounts, grants, access_log = read_tables(
        spark, data_dir, "accounts", "role_grants", "access_log"
    )
    hierarchy = lit(list(reversed(ROLE_HIERARCHY)))
    role_level = array_position(hierarchy, col("role_name")).cast("int")
    required_levels = (
        find_covering_roles(access_log.filter("user_id IS NOT NULL"), accounts, grants)
        .groupBy("request")
        .agg(F.min(role_level).alias("height"))
        .groupBy("request.user_id")
        .agg(F.max("height").alias("needed"))
    )
    assigned = (
        explode_account_roles(accounts)
        .groupBy("user_id")
        .agg(F.max(role_level).alias("held"))
        .filter("held > 0")
    )
    return (
        assigned.join(required_levels, "user_id", "left")
        .fillna(0)
        .select(
            "user_id",
            get(hierarchy, expr("held - 1")).alias("held_role"),
            get(hierarchy, expr("needed - 1")).alias("needed_role"),
            expr("held - needed AS spare_steps"),
        )
    )

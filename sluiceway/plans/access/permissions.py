"""Reports on effective permissions under role-based access control.

The count reports avoid expanding every user-permission pair. Accounts are grouped by role set, and
each set's main role (the one with the most grants) is counted from pre-aggregated totals. Only the
additional permissions from the other roles are expanded into rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, lit

from sluiceway.operators.joins import skewed_join
from sluiceway.operators.transforms import union_by_name
from sluiceway.plans.access.roles import (
    ALL_DAGS_RESOURCE,
    COVERING_RESOURCES,
    EFFECTIVE_ROLES,
    DAG_RESOURCE_PREFIX,
    resolve_account_roles,
    get_distinct_grants,
    explode_account_roles,
)
from sluiceway.sources.warehouse import read_table, read_tables
from sluiceway.workspace import materialize, materialize_measuring

DAG_ACTIONS = ("read", "edit", "delete")


def effective_permissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the distinct actions and resources that each active account is granted by any of its roles."""
    accounts, grants = read_tables(spark, data_dir, "accounts", "role_grants")
    user_grants = skewed_join(
        explode_account_roles(accounts), get_distinct_grants(grants), ["role_name"]
    )
    return user_grants.select("user_id", "action", "resource").distinct()


def _role_sets(accounts: DataFrame, grants: DataFrame) -> DataFrame:
    """Return each set of ``roles`` that has a grant, with its ``users``, ``main_role`` and ``main_grants``."""
    user_counts = (
        resolve_account_roles(accounts).groupBy("roles").agg(count("*").alias("users"))
    )
    grant_counts = grants.groupBy("role_name").agg(count("*").alias("main_grants"))
    return materialize(
        skewed_join(
            user_counts.withColumn("role_name", explode("roles")),
            grant_counts,
            ["role_name"],
        )
        .groupBy("roles", "users")
        .agg(expr("max(struct(main_grants, role_name AS main_role)) AS main"))
        .select("roles", "users", "main.*")
    )


def _secondary_role_permissions(role_sets: DataFrame, grants: DataFrame) -> DataFrame:
    """Return the distinct permissions of each role set that are granted only by roles other than its main role."""
    secondary = role_sets.withColumn(
        "role_name", expr("explode(array_remove(roles, main_role))")
    )
    main_grants = grants.withColumnRenamed("role_name", "main_role")
    extra = skewed_join(
        skewed_join(secondary, grants, ["role_name"]),
        main_grants,
        main_grants.columns,
        "left_anti",
    )
    return extra.select("roles", "users", "action", "resource").distinct()


def account_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag accounts that have no permissions, were never used, or have activity despite being inactive."""
    accounts, role_grants, access_log = read_tables(
        spark, data_dir, "accounts", "role_grants", "access_log"
    )
    grants = get_distinct_grants(role_grants)
    role_sets = _role_sets(accounts, grants)
    permission_counts = (
        role_sets.selectExpr("roles", "main_grants AS permissions")
        .union(_secondary_role_permissions(role_sets, grants).selectExpr("roles", "1"))
        .groupBy("roles")
        .agg(F.sum("permissions").alias("permissions"))
    )
    finding_expr = """
        CASE WHEN is_active IS NOT TRUE THEN if(last_seen IS NULL, 'inactive', 'inactive_but_used')
             WHEN permissions IS NULL THEN 'no_permissions'
             WHEN last_seen IS NULL THEN 'never_used'
             ELSE 'ok'
        END AS finding"""
    return (
        accounts.join(
            skewed_join(resolve_account_roles(accounts), permission_counts, ["roles"]),
            "user_id",
            "left",
        )
        .join(
            access_log.groupBy("user_id").agg(F.max("ts").alias("last_seen")),
            "user_id",
            "left",
        )
        .selectExpr(
            "user_id",
            "coalesce(permissions, 0) AS permissions",
            "last_seen",
            finding_expr,
        )
    )


def dag_access_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who can read, edit or delete each DAG.

    Users with a grant on all DAGs are counted once per action and added to each total, avoiding a cross join.
    """
    dags, accounts, role_grants = read_tables(
        spark, data_dir, "dags", "accounts", "role_grants"
    )
    grants = get_distinct_grants(role_grants).filter(col("action").isin(*DAG_ACTIONS))
    role_sets = _role_sets(accounts, grants)

    global_grants = grants.filter(f"resource = '{ALL_DAGS_RESOURCE}'")
    global_access = skewed_join(
        role_sets.withColumn("role_name", explode("roles")),
        global_grants,
        ["role_name"],
    )
    count_exprs = [
        f"'{action}', coalesce(sum(if(action = '{action}', users, 0)), 0)"
        for action in DAG_ACTIONS
    ]
    global_access, global_user_counts = materialize_measuring(
        global_access.select("roles", "users", "action").distinct(),
        expr(f"named_struct({', '.join(count_exprs)})"),
    )

    map_entries = ", ".join(
        f"'{action}', {global_user_counts[action]}L" for action in DAG_ACTIONS
    )
    return (
        dags.selectExpr("dag_id", f"'{DAG_RESOURCE_PREFIX}' || dag_id AS resource")
        .selectExpr("*", f"explode(map({map_entries})) AS (action, users_of_all)")
        .join(
            _count_users_per_permission(role_sets, grants, excluded=global_access),
            ["action", "resource"],
            "left",
        )
        .fillna(0, "users")
        .selectExpr(
            "dag_id",
            "action",
            "users_of_all + users AS allowed_users",
            "users AS object_only_users",
        )
    )


def _count_users_per_permission(
    role_sets: DataFrame, grants: DataFrame, excluded: DataFrame
) -> DataFrame:
    """Count ``users`` per DAG action and resource, skipping the (roles, action) pairs in ``excluded``."""
    users_by_main_role = (
        role_sets.withColumn("action", explode(lit(list(DAG_ACTIONS))))
        .join(excluded, ["roles", "action"], "left_anti")
        .groupBy(col("main_role").alias("role_name"), "action")
        .agg(F.sum("users").alias("users"))
    )
    main_counts = skewed_join(grants, users_by_main_role, ["role_name", "action"])
    secondary_counts = _secondary_role_permissions(role_sets, grants).join(
        excluded, ["roles", "action"], "left_anti"
    )
    user_counts = union_by_name([main_counts, secondary_counts])
    return user_counts.groupBy("action", "resource").agg(F.sum("users").alias("users"))


def redundant_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find grants that can be revoked without anyone losing access, each paired with a covering grant.

    A grant is redundant if it is also inherited from a lower role in the hierarchy, or granted on all DAGs by the
    same or a lower role. The lowest, broadest covering grant is reported, and is never redundant itself.
    """
    grants = get_distinct_grants(read_table(spark, data_dir, "role_grants"))
    candidates = (
        grants.withColumn("role_names", array("role_name"))
        .selectExpr(
            *grants.columns,
            f"posexplode({EFFECTIVE_ROLES}) AS (steps_down, covering_role)",
        )
        .selectExpr(
            "*", f"posexplode({COVERING_RESOURCES}) AS (steps_out, covering_resource)"
        )
        .filter("steps_down + steps_out > 0")
    )
    existing_grants = grants.selectExpr(
        "role_name AS covering_role", "action", "resource AS covering_resource"
    )
    return (
        skewed_join(candidates, existing_grants, existing_grants.columns, "left_semi")
        .groupBy(*grants.columns)
        .agg(
            expr(
                "max(struct(steps_down, steps_out, covering_role, covering_resource)) AS cover"
            )
        )
        .select(*grants.columns, "cover.covering_role", "cover.covering_resource")
    )

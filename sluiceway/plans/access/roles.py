"""Role-based access control model: role inheritance and the rules for matching grants to events."""

from pyspark.sql import DataFrame

# Built-in roles, most privileged first. Each inherits all later ones; custom roles inherit nothing.
ROLE_HIERARCHY = ("Admin", "Op", "User", "Viewer", "Public")

# The role applied to unauthenticated users.
ANONYMOUS_ROLE = "Public"

# A grant on the all-DAGs resource also covers each individual DAG.
ALL_DAGS_RESOURCE = "DAGs"
DAG_RESOURCE_PREFIX = "DAG:"

# Login and logout require no permission.
NEEDS_PERMISSION = "action IS NULL OR action NOT IN ('login', 'logout')"

# The resources on which a grant would cover an event's resource.
COVERING_RESOURCES = f"if(startswith(resource, '{DAG_RESOURCE_PREFIX}'), array(resource, '{ALL_DAGS_RESOURCE}'), array(resource))"

_INHERITED_ROLES = " ".join(
    f"WHEN array_contains(role_names, '{role}') THEN array({', '.join(map(repr, ROLE_HIERARCHY[rank:]))})"
    for rank, role in enumerate(ROLE_HIERARCHY)
)

# The roles in ``role_names``, followed by their inherited roles, most privileged first.
EFFECTIVE_ROLES = (
    f"array_union(array_compact(role_names), CASE {_INHERITED_ROLES} ELSE array() END)"
)


def resolve_account_roles(accounts: DataFrame) -> DataFrame:
    """Return each active account with ``roles``, a sorted array of its direct and inherited roles."""
    return accounts.filter("is_active").selectExpr(
        "user_id", f"sort_array({EFFECTIVE_ROLES}) AS roles"
    )


def explode_account_roles(accounts: DataFrame) -> DataFrame:
    """Return one row per active account and effective ``role_name``."""
    return resolve_account_roles(accounts).selectExpr(
        "user_id", "explode(roles) AS role_name"
    )


def get_distinct_grants(role_grants: DataFrame) -> DataFrame:
    """Deduplicate grants and drop those with a null role, action or resource."""
    return role_grants.select("role_name", "action", "resource").dropna().distinct()

"""Propose roles from observed permission usage.

Each user is represented by the set of permissions in their allowed requests. Denied requests are
excluded, so they never affect a proposal. Permissions are weighted by inverse user frequency, so
widely used permissions cannot make unrelated teams look similar.

Clustering follows k-modes: a role consists of the permissions used by a minimum share of its members,
and each user is assigned to the most similar role. Roles are seeded by a weighted MinHash of each permission
set, then reseeded from poorly matched users. A baseline role, containing only commonly used permissions, is
reserved for the remaining users. Users are compared only with the small set of roles, never pairwise,
and the result is deterministic. Every broadcast DataFrame has one row per role.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    count,
    desc,
    expr,
    format_string,
    lit,
    log,
    min_by,
    shiftrightunsigned,
    when,
    xxhash64,
)

from sluiceway.operators.joins import skewed_join
from sluiceway.plans.access.audit import find_allowed_requests
from sluiceway.sources.warehouse import read_tables
from sluiceway.workspace import materialize

MAX_ROLES = 16
MIN_MEMBERS = 2
MIN_SHARE = 0.3
NUM_INITIALIZATIONS = 3

# Minimum squared cosine similarity for a user to match a role well, or for two roles to count as duplicates.
_SIMILARITY_THRESHOLD = 0.5

_BASELINE_ROLE = 0

_PERMISSION_COLUMNS = ["action", "resource"]


def _compute_usage_weights(usage: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return usage with each permission's ``holders``, ``reach`` and ``weight``, and the ``total`` weight per user."""
    usage = materialize(usage)
    user_count = usage.select("user_id").distinct().count()
    counts = usage.groupBy(*_PERMISSION_COLUMNS).agg(count("*").alias("holders"))
    # Use integer weights so that sums do not depend on aggregation order.
    weights = counts.selectExpr(
        "*", f"holders / {user_count + 1} AS reach", "ceil(-1000 * ln(reach)) AS weight"
    )
    weighted_usage = materialize(skewed_join(usage, weights, _PERMISSION_COLUMNS))
    return weighted_usage, materialize(
        weighted_usage.groupBy("user_id").agg(F.sum("weight").alias("total"))
    )


def _minhash(seed: int) -> Column:
    """Build a weighted MinHash aggregate that samples one permission with probability proportional to its weight."""
    hashed = xxhash64(*_PERMISSION_COLUMNS, lit(seed))
    return min_by(
        hashed, -log((shiftrightunsigned(hashed, 11) + 1) / 2.0**53) / col("weight")
    )


def _seed_members(usage: DataFrame, num_roles: int, iteration: int) -> DataFrame:
    """Bucket users by a signature of two MinHashes and return the members of the ``num_roles`` largest buckets."""
    signature = xxhash64(_minhash(2 * iteration), _minhash(2 * iteration + 1)).alias(
        "role"
    )
    signatures = materialize(
        usage.filter(f"holders >= {MIN_MEMBERS}").groupBy("user_id").agg(signature)
    )
    buckets = signatures.groupBy("role").count().filter(f"count >= {MIN_MEMBERS}")
    return signatures.join(
        broadcast(buckets.orderBy(desc("count"), "role").limit(num_roles)),
        "role",
        "left_semi",
    )


def _derive_roles(members: DataFrame, usage: DataFrame, min_share: float) -> DataFrame:
    """Derive role permissions from member usage; a null-permission row per member gives role sizes in the same pass."""
    members = members.select("user_id", "role").dropna()
    role_usage = members.join(usage, "user_id").unionByName(
        members, allowMissingColumns=True
    )
    counts = materialize(
        role_usage.groupBy("role", *_PERMISSION_COLUMNS, "weight").agg(
            count("*").alias("used_by")
        )
    )
    sizes = counts.filter(f"action IS NULL AND used_by >= {MIN_MEMBERS}").selectExpr(
        "role", "used_by AS members"
    )
    return materialize(
        counts.dropna()
        .join(broadcast(sizes), "role")
        .filter(f"used_by >= {min_share} * members")
    )


def _role_totals(roles: DataFrame) -> DataFrame:
    return roles.groupBy("role", "members").agg(F.sum("weight").alias("role_total"))


def _deduplicate_roles(roles: DataFrame) -> list[int]:
    """Return role IDs by descending member count, dropping near-duplicates of larger roles."""
    others = roles.selectExpr(*_PERMISSION_COLUMNS, "role AS other")
    overlaps = (
        roles.join(others, _PERMISSION_COLUMNS)
        .groupBy("members", "role", "other")
        .agg(F.sum("weight"))
        .collect()
    )
    shared = {(role, other): weight for _, role, other, weight in overlaps}
    role_ids = []
    for _, role in sorted({(-overlap.members, overlap.role) for overlap in overlaps}):
        scores = [
            shared.get((role, other), 0) ** 2
            / shared[role, role]
            / shared[other, other]
            for other in role_ids
        ]
        if max(scores, default=0) < _SIMILARITY_THRESHOLD:
            role_ids.append(role)
    return role_ids


def _assign_closest_roles(
    roles: DataFrame, usage: DataFrame, users: DataFrame, min_share: float
) -> DataFrame:
    """Assign each user the most similar role of which they use at least ``min_share`` by weight, scored as ``fit``."""
    best_matches = (
        skewed_join(
            usage, roles.select("role", *_PERMISSION_COLUMNS), _PERMISSION_COLUMNS
        )
        .groupBy("user_id", "role")
        .agg(F.sum("weight").alias("shared"))
        .join(broadcast(_role_totals(roles)), "role")
        .filter(f"shared >= {min_share} * role_total")
        .groupBy("user_id")
        .agg(
            expr(
                "max(struct(shared / role_total * shared AS likeness, members, role)) AS best"
            )
        )
    )
    assigned = users.join(best_matches, "user_id", "left")
    return materialize(
        assigned.selectExpr(
            "user_id", "best.role", "coalesce(best.likeness / total, 0) AS fit"
        )
    )


def mine_roles(
    usage: DataFrame,
    most_roles: int = MAX_ROLES,
    min_share: float = MIN_SHARE,
    max_iter: int = NUM_INITIALIZATIONS,
) -> tuple[DataFrame, DataFrame]:
    """Cluster distinct rows of ``user_id``, ``action`` and ``resource`` into at most ``most_roles`` roles.

    Returns each role's permissions (those used by at least ``min_share`` of its members) and each user's role
    assignment. The assignment is null for users who match no role and use no common permission.
    """
    usage, users = _compute_usage_weights(usage)
    members = users.selectExpr("user_id", "bigint(NULL) AS role", "0D AS fit")
    role_ids = []
    for i in range(max_iter):
        unmatched = usage.join(
            members.filter(f"fit < {_SIMILARITY_THRESHOLD}"), "user_id", "left_semi"
        )
        seeds = _seed_members(
            unmatched, max(most_roles - 1 - len(role_ids), 0), i
        ).withColumnRenamed("role", "seed")
        reassigned = members.join(seeds, "user_id", "left").selectExpr(
            "user_id", "coalesce(seed, role) AS role"
        )
        roles = _derive_roles(reassigned, usage, min_share)
        role_ids = _deduplicate_roles(roles)
        members = _assign_closest_roles(
            roles.filter(col("role").isin(role_ids)), usage, users, min_share
        )
        if members.filter(f"fit < {_SIMILARITY_THRESHOLD}").count() < MIN_MEMBERS:
            break
    eligible = usage.join(members, "user_id").filter(
        f"role IS NOT NULL OR reach >= {min_share}"
    )
    assigned = materialize(
        eligible.select("user_id", "role").fillna({"role": _BASELINE_ROLE}).distinct()
    )
    roles, members = _derive_roles(
        assigned, eligible.drop("role"), min_share
    ), users.join(assigned, "user_id", "left")
    ranked_ids = [
        row.role
        for row in _role_totals(roles).orderBy(desc("members"), "role").take(most_roles)
    ]
    rank = array_position(lit(ranked_ids).cast("array<long>"), col("role"))
    name = when(rank > 0, format_string("proposed_%02d", rank)).alias("role_name")
    share = expr("used_by / members AS share")
    return roles.select(
        name, "members", *_PERMISSION_COLUMNS, "used_by", share
    ), members.select("user_id", name)


def _mine_roles_from_log(
    spark: SparkSession, data_dir: str, most_roles: int
) -> tuple[DataFrame, DataFrame]:
    allowed_requests = find_allowed_requests(
        *read_tables(spark, data_dir, "access_log", "accounts", "role_grants")
    )
    return mine_roles(
        allowed_requests.select("request.*").filter("user_id IS NOT NULL"), most_roles
    )


def role_mining(
    spark: SparkSession, data_dir: str, most_roles: int = MAX_ROLES
) -> DataFrame:
    """Propose a small set of custom roles: one row per role and permission, with the number of members using it.

    Every row also includes the total number of unassigned users.
    """
    roles, members = _mine_roles_from_log(spark, data_dir, most_roles)
    return roles.withColumn(
        "users_without_role",
        lit(members.filter("role_name IS NULL").count()).cast("long"),
    )


def proposed_role_members(
    spark: SparkSession, data_dir: str, most_roles: int = MAX_ROLES
) -> DataFrame:
    """Return the proposed role for each user with an allowed request, or null if no role matches."""
    return _mine_roles_from_log(spark, data_dir, most_roles)[1]

"""Compute daily anomaly scores for each user from their actions, resources and hours of activity.

For each of the three facets, the day's distribution is compared with a baseline: the user's activity
on all other days, smoothed toward that of other users with the same roles. New users are therefore
scored against their peers, and established users against their own history. A facet's score is the
Kullback-Leibler divergence between the two, in bits per event; 0 means the day matches the baseline.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from sluiceway.functions.times import utc_day, utc_hour_of_day
from sluiceway.operators.joins import skewed_join
from sluiceway.sources.warehouse import read_tables
from sluiceway.workspace import materialize

FACETS = ("action", "resource", "hour")

# Weight of the peer prior, as an equivalent number of the user's own events.
PEER_WEIGHT = 20

# Discount factor for frequencies from the all-users group, which includes users with other roles.
NON_PEER_DISCOUNT = 0.25

# Probability floor for values not observed for any user on any other day.
UNSEEN_PROBABILITY = 1e-4

# A day with this many events has its score halved, because small samples are weak evidence.
HALF_CONFIDENCE_EVENTS = 5

_USER_DAY_KEYS = ["user_id", "day"]
_FACET_VALUE_KEYS = ["facet", "value"]


def _daily_counts(access_log: DataFrame) -> DataFrame:
    """Count daily and total events per user, facet and value. Each window partition has one row per day."""
    events = access_log.filter("user_id IS NOT NULL").distinct()
    enriched = events.withColumns({"day": utc_day("ts"), "hour": utc_hour_of_day("ts")})
    map_entries = ", ".join(
        f"'{facet}', coalesce(string({facet}), '')" for facet in FACETS
    )
    return (
        enriched.selectExpr(
            "user_id", "day", f"explode(map({map_entries})) AS (facet, value)"
        )
        .groupBy("user_id", "day", *_FACET_VALUE_KEYS)
        .agg(count("*").alias("on_day"))
        .withColumn(
            "by_user", expr("sum(on_day) OVER (PARTITION BY user_id, facet, value)")
        )
    )


def _daily_totals_with_peers(daily_counts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each user's daily and total event counts, with one row per user, day and ``peers`` group.

    A user belongs to one peer group per role, plus the all-users group.
    """
    role_groups = (
        "transform(array_distinct(array_compact(role_names)), role -> 'role:' || role)"
    )
    return (
        daily_counts.filter("facet = 'hour'")
        .groupBy(*_USER_DAY_KEYS)
        .agg(F.sum("on_day").alias("events"))
        .withColumn("user_events", expr("sum(events) OVER (PARTITION BY user_id)"))
        .join(accounts, "user_id", "left")
        .withColumn(
            "peers",
            expr(f"explode(array_append(coalesce({role_groups}, array()), 'all'))"),
        )
        .select(*_USER_DAY_KEYS, "events", "user_events", "peers")
    )


def score_user_days(access_log: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return ``events``, facet scores and their confidence-weighted sum ``anomaly_score`` per user and UTC day."""
    daily_counts = materialize(_daily_counts(access_log))
    daily_totals = materialize(_daily_totals_with_peers(daily_counts, accounts))
    counts_with_peers = skewed_join(daily_counts, daily_totals, _USER_DAY_KEYS)
    peer_counts = counts_with_peers.groupBy("peers", *_FACET_VALUE_KEYS).agg(
        F.sum("on_day").alias("by_peers")
    )
    peer_totals = daily_totals.groupBy("peers").agg(
        F.sum("events").alias("peer_events")
    )
    peer_baselines = materialize(
        skewed_join(peer_counts, peer_totals, ["peers"], keys_like=daily_totals)
    )

    peer_frequency = (
        "coalesce(try_divide(by_peers - by_user, peer_events - user_events), 0)"
    )
    prior = (
        f"{PEER_WEIGHT} * if(peers = 'all', {NON_PEER_DISCOUNT}D, 1) * {peer_frequency}"
    )
    expected = f"greatest((by_user - on_day + {prior}) / (user_events - events + {PEER_WEIGHT}), {UNSEEN_PROBABILITY}D)"
    # Taking the minimum scores each value against the peer group in which it is most common.
    kl_term = f"min(on_day / events * log2(on_day / events / {expected})) AS bits"
    scores = [
        f"round(greatest(sum(bits) FILTER (WHERE facet = '{name}'), 0), 6) AS {name}_score"
        for name in FACETS
    ]
    total_score = " + ".join(f"{name}_score" for name in FACETS)
    return (
        skewed_join(counts_with_peers, peer_baselines, ["peers", *_FACET_VALUE_KEYS])
        .groupBy(*_USER_DAY_KEYS, "events", *_FACET_VALUE_KEYS)
        .agg(expr(kl_term))
        .groupBy(*_USER_DAY_KEYS, "events")
        .agg(*map(expr, scores))
        .withColumn(
            "anomaly_score",
            expr(f"({total_score}) * events / (events + {HALF_CONFIDENCE_EVENTS})"),
        )
    )


def access_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each user's daily activity against their own history and that of users with the same roles."""
    return score_user_days(*read_tables(spark, data_dir, "access_log", "accounts"))

"""Logins, sessions and active users."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from sluiceway.functions.times import utc_day
from sluiceway.operators.ordered import forward_fill
from sluiceway.operators.sketches import distinct_sketch
from sluiceway.sources.warehouse import read_table, read_tables


def login_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logins for every account, and for any user id that has logins but no matching account."""
    accounts, access_log = read_tables(spark, data_dir, "accounts", "access_log")
    logins = (
        access_log.filter("action = 'login' AND user_id IS NOT NULL")
        .select("event_id", "user_id", "ts")
        .distinct()
    )
    login_stats = logins.groupBy("user_id").agg(
        expr("count(*) AS logins"), expr("max(ts) AS last_login")
    )
    return (
        accounts.select("user_id", "username")
        .join(login_stats, "user_id", "full")
        .fillna(0, "logins")
    )


def login_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events. A session starts at a login and ends at a logout or before the next login.

    A non-login event belongs to a session if the most recent login or logout before it is a login.
    """
    log = read_table(spark, data_dir, "access_log").filter("user_id IS NOT NULL")
    events = log.selectExpr(
        "user_id",
        "ts",
        "event_id",
        "action <=> 'login' AS opens",
        "action <=> 'logout' AS closes",
    )
    flagged = events.distinct().withColumn(
        "boundary", expr("if(opens OR closes, struct(opens, event_id), NULL)")
    )
    return (
        forward_fill(
            flagged,
            ["user_id"],
            ["ts", "event_id"],
            "boundary",
            "last_boundary",
            own_row=False,
        )
        .filter("opens OR last_boundary.opens")
        .groupBy(
            expr("if(opens, event_id, last_boundary.event_id) AS login_event_id"),
            "user_id",
        )
        .agg(
            expr("min(ts) AS started_at"),
            expr("max(ts) AS ended_at"),
            expr("count_if(boundary IS NULL) AS actions"),
            expr("bool_or(closes) AS logged_out"),
        )
    )


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per action and UTC day, and over a rolling 7-day window by merging daily sketches."""
    weekly_window = (
        "OVER (PARTITION BY action ORDER BY unix_date(day) RANGE 6 PRECEDING)"
    )
    return (
        read_table(spark, data_dir, "access_log")
        .filter("user_id IS NOT NULL AND action IS NOT NULL")
        .groupBy("action", utc_day("ts").alias("day"))
        .agg(distinct_sketch("user_id").alias("users"))
        .selectExpr(
            "action",
            "day",
            "hll_sketch_estimate(users) AS daily_users",
            f"hll_sketch_estimate(hll_union_agg(users) {weekly_window}) AS weekly_users",
        )
    )

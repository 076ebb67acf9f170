"""Bulk-apply a log of insert statements to the users table with relational database semantics."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit
from pyspark.sql.types import BooleanType, LongType, TimestampType

from sluiceway.operators.constraints import (
    ColumnSpec,
    TableSpec,
    check_rows,
    with_first_holder,
)
from sluiceway.operators.joins import skewed_join
from sluiceway.operators.ordered import add_row_numbers
from sluiceway.sources.databases import CatalogDatabase, Database
from sluiceway.sources.warehouse import read_table, save_table
from sluiceway.workspace import materialize, materialize_measuring, new_folder

# Schema and constraints of the users table.
USERS_TABLE = TableSpec(
    [
        ColumnSpec("id", LongType()),
        ColumnSpec("name", max_length=50, required=True),
        ColumnSpec("age", LongType(), required=True),
        ColumnSpec("city", max_length=50),
        ColumnSpec("is_active", BooleanType(), default="true"),
        ColumnSpec("created_at", TimestampType(), default="CURRENT_TIMESTAMP"),
    ],
    primary_key="id",
)

# A fixed timestamp makes replays deterministic.
REPLAY_TIMESTAMP = datetime(2024, 2, 1, tzinfo=UTC)


def with_defaults(inserts: DataFrame, clock: datetime | None = None) -> DataFrame:
    """Fill each column not listed in ``supplied`` with its default, or null if it has none."""
    column_exprs = [
        f"if(array_contains(supplied, '{column.name}'), {column.name}, {column.default or 'NULL'}) AS {column.name}"
        for column in USERS_TABLE.columns
        if column.name != "created_at"
    ]
    created_at = lit(clock or datetime.now(UTC))
    return inserts.selectExpr("row_id", "statement_id", *column_exprs).withColumn(
        "created_at", created_at
    )


def find_violations(
    inserts: DataFrame, existing_users: DataFrame | None = None
) -> DataFrame:
    """Return one row per inserted row and column that violates a constraint.

    An id is a ``duplicate_key`` if an earlier row supplies it (``first_row_id`` is the first such row)
    or if it is already in ``existing_users``.
    """
    df = with_defaults(inserts)
    column_violations = (
        check_rows(df, USERS_TABLE)
        .filter("NOT fits")
        .selectExpr("*", "inline_outer(violations)")
    )
    keys = with_first_holder(
        df.select("row_id", "statement_id", "id").dropna(),
        "id",
        "row_id",
        "first_row_id",
    )
    if existing_users is None:
        duplicates = keys.filter("first_row_id IS NOT NULL")
    else:
        joined = skewed_join(
            keys, existing_users.selectExpr("id", "true AS is_stored"), ["id"], "left"
        )
        duplicates = joined.filter("first_row_id IS NOT NULL OR is_stored")
    return column_violations.selectExpr(
        "row_id", "column_name", "statement_id", "rule", "bigint(NULL) AS first_row_id"
    ).union(
        duplicates.selectExpr(
            "row_id", "'id'", "statement_id", "'duplicate_key'", "first_row_id"
        )
    )


def insert_users(
    inserts: DataFrame,
    database: Database,
    violations_path: str,
    table: str = "users",
    clock: datetime | None = None,
) -> DataFrame:
    """Apply the statements whose rows are all valid, and save and return the violations of the rest.

    Rows without an id get sequential ids in row order, starting after the highest existing or accepted id.
    ``clock`` overrides the current time in ``created_at``.
    """
    database.create_table(table, USERS_TABLE)
    existing_ids = database.read(table).select("id")
    violations = save_table(find_violations(inserts, existing_ids), violations_path)
    rejected_statements = violations.select("statement_id").distinct()
    accepted = skewed_join(
        with_defaults(inserts, clock),
        rejected_statements,
        ["statement_id"],
        "left_anti",
    )
    accepted, max_supplied_id = materialize_measuring(accepted, F.max("id"))
    max_id = (
        existing_ids.agg(greatest(F.max("id"), lit(max_supplied_id))).first()[0] or 0
    )
    with_generated_ids = add_row_numbers(
        accepted.filter("id IS NULL"), ["row_id"], "id", start=max_id + 1
    )
    database.insert(
        table,
        accepted.filter("id IS NOT NULL")
        .unionByName(with_generated_ids)
        .select(*USERS_TABLE.names),
    )
    return violations


def users_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inserts that violate the users table's not-null, length or primary key constraints."""
    return find_violations(read_table(spark, data_dir, "user_inserts"))


def users_table_lifecycle(
    spark: SparkSession, data_dir: str, clock: datetime = REPLAY_TIMESTAMP
) -> DataFrame:
    """Create the users table, apply all inserts, materialize its rows and drop the table."""
    database = CatalogDatabase.new(spark, "users")
    insert_users(
        read_table(spark, data_dir, "user_inserts"),
        database,
        new_folder(spark, "refusals"),
        clock=clock,
    )
    users = materialize(database.read("users"))
    database.drop_table("users")
    return users

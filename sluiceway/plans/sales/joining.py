"""Join customers to their purchases and diagnose unmatched purchases."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col

from sluiceway.functions.cells import is_complete
from sluiceway.operators.joins import inner_join, skewed_join
from sluiceway.operators.transforms import derive_column, drop_columns
from sluiceway.plans.sales.publishing import publish_clean
from sluiceway.sources.csv_files import read_csv, write_csv
from sluiceway.sources.filesystem import require_sources_outside_outputs
from sluiceway.sources.update_log import UpdateLog
from sluiceway.sources.warehouse import (
    CUSTOMER_COLUMNS,
    PURCHASE_COLUMNS,
    read_tables,
    get_table_path,
)
from sluiceway.workspace import new_folder, run_concurrently

JOINED_COLUMNS = """
    name STRING, email STRING, country STRING, product_name STRING, price DOUBLE, quantity BIGINT, total_price DOUBLE
"""

# Round to ten decimals to remove floating-point noise: 55.15 * 9 should be 496.35, not 496.34999999999997.
TOTAL_PRICE = "round(price * quantity, 10)"


def join_purchases(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Inner join customers to purchases on customer ID, returning one row per matching pair with its total price."""
    joined = inner_join(
        customers.select(*CUSTOMER_COLUMNS.names),
        purchases.select(*PURCHASE_COLUMNS.names),
        "id",
        "customer_id",
    )
    projected = drop_columns(
        joined, ["id_x", "id_y", "customer_id", "ip_address", "city"]
    )
    return derive_column(projected, "total_price", TOTAL_PRICE)


def save_joined_purchases(
    spark: SparkSession, customers_path: str, purchases_path: str, output: str
) -> DataFrame:
    """Join two published CSV datasets, overwrite the CSV at ``output`` and return the saved rows."""
    require_sources_outside_outputs(spark, [customers_path, purchases_path], [output])
    customers = read_csv(spark, customers_path, CUSTOMER_COLUMNS)
    purchases = read_csv(spark, purchases_path, PURCHASE_COLUMNS)
    write_csv(join_purchases(customers, purchases), output)
    return read_csv(spark, output, JOINED_COLUMNS)


def publish_and_join(
    spark: SparkSession, customers_path: str, purchases_path: str, output: str
) -> DataFrame:
    """Run both producers and the join, writing the two clean datasets and ``joined`` under ``output``.

    Cleaning checks all source columns, so a customer missing only a city is still excluded from the join.
    """
    updates = UpdateLog(spark, f"{output}/updates")
    clean_customers_path = f"{output}/clean_customers"
    clean_purchases_path = f"{output}/clean_purchases"
    producers = [
        partial(
            publish_clean,
            spark,
            customers_path,
            clean_customers_path,
            CUSTOMER_COLUMNS,
            updates,
        ),
        partial(
            publish_clean,
            spark,
            purchases_path,
            clean_purchases_path,
            PURCHASE_COLUMNS,
            updates,
        ),
    ]
    run_concurrently(spark, producers)
    return save_joined_purchases(
        spark, clean_customers_path, clean_purchases_path, f"{output}/joined"
    )


def customer_purchases_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish clean customers and purchases, join them and return the saved result."""
    source_paths = get_table_path(data_dir, "customer_info"), get_table_path(
        data_dir, "product_purchases"
    )
    return publish_and_join(
        spark, *source_paths, new_folder(spark, "customer_purchases")
    )


def inner_join_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the raw customers and purchases, keeping all source columns from both sides."""
    customers, purchases = read_tables(
        spark, data_dir, "customer_info", "product_purchases"
    )
    return inner_join(
        customers.select(*CUSTOMER_COLUMNS.names),
        purchases.select(*PURCHASE_COLUMNS.names),
        "id",
        "customer_id",
    )


def unmatched_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases excluded from the join with the reason: incomplete purchase, unknown or incomplete customer."""
    customers, purchases = read_tables(
        spark, data_dir, "customer_info", "product_purchases"
    )
    customer_flags = customers.groupBy(col("id").alias("customer_id")).agg(
        bool_or(is_complete(customers.schema)).alias("customer_is_clean")
    )
    purchase_flags = purchases.select(
        "row_id", "customer_id", is_complete(purchases.schema).alias("is_clean")
    )
    reason_expr = """
        CASE WHEN NOT is_clean THEN 'incomplete_purchase'
             WHEN customer_is_clean IS NULL THEN 'unknown_customer'
             WHEN NOT customer_is_clean THEN 'incomplete_customer'
        END AS reason"""
    classified = skewed_join(
        purchase_flags, customer_flags, ["customer_id"], "left"
    ).selectExpr("row_id", "customer_id", reason_expr)
    return classified.filter("reason IS NOT NULL")

"""Counts and totals per country, customer and product."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, explode, expr, lit, row_number

from sluiceway.operators.joins import skewed_join
from sluiceway.operators.transforms import drop_incomplete, group_count, sort_descending
from sluiceway.plans.sales.publishing import publish_clean
from sluiceway.sources.csv_files import read_csv, read_csv_with_row_numbers, write_csv
from sluiceway.sources.filesystem import require_sources_outside_outputs
from sluiceway.sources.warehouse import (
    CUSTOMER_COLUMNS,
    list_batch_numbers,
    read_table,
    read_tables,
    get_table_path,
)
from sluiceway.workspace import new_folder

TOP_N_PRODUCTS = 5


def save_counts(df: DataFrame, key: str, output: str) -> DataFrame:
    """Overwrite the CSV at ``output`` with descending row counts per key and return them with a ``position`` column."""
    report = sort_descending(group_count(df, [key]), "count", [key])
    write_csv(report, output)
    return read_csv_with_row_numbers(df.sparkSession, output, report.schema)


def save_country_counts(
    spark: SparkSession, customers_path: str, output: str
) -> DataFrame:
    """Count the published customers by country and save the report."""
    require_sources_outside_outputs(spark, [customers_path], [output])
    return save_counts(
        read_csv(spark, customers_path, CUSTOMER_COLUMNS), "country", output
    )


def customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the clean customers and report counts by country in descending order."""
    root = new_folder(spark, "customers_by_country")
    publish_clean(
        spark,
        get_table_path(data_dir, "customer_info"),
        f"{root}/clean_customers",
        CUSTOMER_COLUMNS,
    )
    return save_country_counts(spark, f"{root}/clean_customers", f"{root}/report")


def purchase_counts_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report purchase counts by customer ID in descending order, including IDs with no matching customer."""
    purchases = read_table(spark, data_dir, "product_purchases")
    return save_counts(purchases, "customer_id", new_folder(spark, "purchase_counts"))


def country_counts_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the added and cumulative counts of clean customer rows per country and batch.

    Each country's map collects at most one count per batch; batches with no rows for that country are filled with zero.
    """
    customers = read_table(spark, data_dir, "customer_info")
    batch_numbers = lit(list_batch_numbers(customers)).cast("array<int>")
    return (
        group_count(drop_incomplete(customers), ["country", "batch_no"], "added")
        .groupBy("country")
        .agg(
            expr("map_from_entries(collect_list(struct(batch_no, added))) AS additions")
        )
        .withColumn("batch_no", explode(batch_numbers))
        .withColumn("added", expr("coalesce(additions[batch_no], 0)"))
        .withColumn(
            "count",
            F.sum("added").over(Window.partitionBy("country").orderBy("batch_no")),
        )
        .filter("count > 0")
        .select("batch_no", "country", "count", "added")
    )


def _count_by_customer_and_country(customers: DataFrame) -> DataFrame:
    """Count clean rows per customer and country, giving the join fan-out for each of that customer's purchases."""
    clean_customers = drop_incomplete(customers).withColumnRenamed("id", "customer_id")
    return group_count(clean_customers, ["customer_id", "country"], "copies")


def country_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the joined purchases by country: customers, buyers, purchases, units and revenue.

    Both sides are pre-aggregated by customer to avoid materializing every customer-purchase pair.
    """
    customers, purchases = read_tables(
        spark, data_dir, "customer_info", "product_purchases"
    )
    customer_totals = (
        drop_incomplete(purchases)
        .groupBy("customer_id")
        .agg(
            expr("count(*) AS purchases"),
            expr("sum(quantity) AS units"),
            expr("sum(price * quantity) AS revenue"),
        )
    )
    agg_exprs = [
        expr(f"coalesce(sum(copies * {name}), 0) AS {name}")
        for name in ("purchases", "units", "revenue")
    ]
    return (
        _count_by_customer_and_country(customers)
        .join(customer_totals, "customer_id", "left")
        .groupBy("country")
        .agg(
            expr("count(*) AS customers"),
            expr("count(purchases) AS buyers"),
            *agg_exprs,
        )
    )


def top_products_by_country(
    spark: SparkSession, data_dir: str, places: int = TOP_N_PRODUCTS
) -> DataFrame:
    """Return the top products by units sold in each country, breaking ties by name.

    Spark applies the top-N limit within each task before the window, avoiding a full sort for large countries.
    """
    customers, purchases = read_tables(
        spark, data_dir, "customer_info", "product_purchases"
    )
    clean_purchases = drop_incomplete(purchases).select(
        "customer_id", "product_name", "quantity"
    )
    rank_window = Window.partitionBy("country").orderBy(desc("units"), "product_name")
    return (
        skewed_join(
            clean_purchases, _count_by_customer_and_country(customers), ["customer_id"]
        )
        .groupBy("country", "product_name")
        .agg(expr("sum(copies * quantity) AS units"), expr("sum(copies) AS purchases"))
        .select(
            "country",
            row_number().over(rank_window).alias("position"),
            "product_name",
            "units",
            "purchases",
        )
        .filter(f"position <= {places}")
    )

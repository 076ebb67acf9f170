"""Dry-run reports on the car listings that a load would reject or drop."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from sluiceway.functions.cells import is_complete
from sluiceway.functions.choices import map_value
from sluiceway.operators.constraints import check_rows
from sluiceway.operators.sizes import repartition_for_parallelism
from sluiceway.operators.transforms import drop_incomplete
from sluiceway.plans.cars.layout import CAR_TABLE, TABLE_OF_CONDITION
from sluiceway.sources.warehouse import CAR_COLUMNS, read_table


def cars_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each value in a complete listing that violates a car table constraint, with the violated rule."""
    validated = check_rows(
        repartition_for_parallelism(
            drop_incomplete(read_table(spark, data_dir, "car_details"))
        ),
        CAR_TABLE,
    )
    return validated.filter("NOT fits").selectExpr("row_id", "inline_outer(violations)")


def cars_load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each batch's rows by outcome: their target table, or the first reason they would not be loaded."""
    listings = repartition_for_parallelism(
        read_table(spark, data_dir, "car_details")
    ).withColumn("is_clean", is_complete(CAR_COLUMNS))
    outcome_expr = """
        CASE WHEN NOT is_clean THEN 'incomplete'
             WHEN target IS NULL THEN 'other_condition'
             WHEN NOT fits THEN 'refused'
             ELSE target
        END AS outcome"""
    return (
        check_rows(listings, CAR_TABLE)
        .withColumn("target", map_value(col("condition"), TABLE_OF_CONDITION))
        .groupBy("batch_no", expr(outcome_expr))
        .agg(count("*").alias("row_count"))
    )

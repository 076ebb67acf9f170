"""Car listing extracts, each defined as a sequence of DataFrame transformations."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType

from sluiceway.operators.transforms import (
    Step,
    apply_steps,
    cast_columns,
    drop_columns,
    drop_incomplete,
    filter_equals,
)
from sluiceway.plans.cars.delivery import NUMBER_LIMIT
from sluiceway.sources.warehouse import read_table

# Order matters: the completeness check must run before columns are dropped and before the cast introduces nulls.
BATTERY_CAR_STEPS: Sequence[Step] = (
    drop_incomplete,
    partial(filter_equals, column="fuel_type", value="Battery"),
    partial(
        cast_columns,
        types={"car_model_year": LongType(), "mileage": LongType()},
        below=NUMBER_LIMIT,
    ),
    partial(
        drop_columns,
        columns=["batch_no", "color", "price", "transmission", "fuel_type", "location"],
    ),
)


def transform_chain(
    spark: SparkSession, data_dir: str, steps: Sequence[Step] = BATTERY_CAR_STEPS
) -> DataFrame:
    """Apply ``steps`` to the listings in order; by default, extract the complete battery car listings."""
    return apply_steps(read_table(spark, data_dir, "car_details"), steps)

"""Embed small sets of known values, such as column names or batch numbers, as literals in the query plan."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType


def struct_array(rows: Iterable[Sequence], columns: str) -> Column:
    """Build a literal array of structs from the rows, using ``columns`` as the DDL schema."""
    schema = StructType.fromDDL(columns)
    rows_json = json.dumps([dict(zip(schema.names, row, strict=True)) for row in rows])
    return from_json(lit(rows_json), ArrayType(schema))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], columns: str
) -> DataFrame:
    """Create a DataFrame from literal rows. Unlike ``createDataFrame``, this starts no Python workers."""
    return spark.range(1, numPartitions=1).select(inline(struct_array(rows, columns)))

"""The input tables: one Parquet file or directory per table, all under a single data directory."""

from collections import defaultdict
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from sluiceway.sources.filesystem import safe_overwrite, require_replaceable

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_TIME = TimestampType()
_FLAG = BooleanType()
_TEXT_ARRAY = ArrayType(_TEXT)


def _schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def _delivered(source_schema: StructType) -> StructType:
    """Prepend the ingestion columns to a source schema: ``row_id`` (arrival order) and ``batch_no`` (batch number)."""
    return StructType(
        _schema(row_id=_LONG, batch_no=_INT).fields + source_schema.fields
    )


CUSTOMER_COLUMNS = _schema(
    id=_LONG, name=_TEXT, email=_TEXT, ip_address=_TEXT, city=_TEXT, country=_TEXT
)
PURCHASE_COLUMNS = _schema(
    id=_LONG, customer_id=_LONG, product_name=_TEXT, price=DoubleType(), quantity=_LONG
)
CAR_COLUMNS = _schema(
    registration=_TEXT,
    car_make=_TEXT,
    car_model=_TEXT,
    car_model_year=_TEXT,
    color=_TEXT,
    mileage=_TEXT,
    price=_TEXT,
    transmission=_TEXT,
    fuel_type=_TEXT,
    condition=_TEXT,
    location=_TEXT,
)

TABLE_SCHEMAS = {
    "customer_info": _delivered(CUSTOMER_COLUMNS),
    "product_purchases": _delivered(PURCHASE_COLUMNS),
    "car_details": _delivered(CAR_COLUMNS),
    "landed_files": _schema(
        file_id=_LONG,
        dataset=_TEXT,
        file_name=_TEXT,
        file_format=_TEXT,
        landed_at=_TIME,
        content=_TEXT,
    ),
    "user_inserts": _schema(
        row_id=_LONG,
        statement_id=_LONG,
        supplied=_TEXT_ARRAY,
        id=_LONG,
        name=_TEXT,
        age=_LONG,
        city=_TEXT,
        is_active=_FLAG,
    ),
    "dags": _schema(
        dag_id=_TEXT,
        team=_TEXT,
        schedule_minutes=_INT,
        trigger_datasets=_TEXT_ARRAY,
        default_sla_seconds=_INT,
        retries=_INT,
        alert_email=_TEXT,
    ),
    "dag_tasks": _schema(
        dag_id=_TEXT,
        task_id=_TEXT,
        task_kind=_TEXT,
        queue=_TEXT,
        sla_seconds=_INT,
        upstream=_TEXT_ARRAY,
        outlets=_TEXT_ARRAY,
    ),
    "task_attempts": _schema(
        dag_id=_TEXT,
        execution_date=_TIME,
        task_id=_TEXT,
        try_number=_INT,
        run_type=_TEXT,
        state=_TEXT,
        queue=_TEXT,
        worker=_TEXT,
        queued_at=_TIME,
        started_at=_TIME,
        ended_at=_TIME,
        logged_at=_TIME,
    ),
    "dataset_updates": _schema(
        update_id=_LONG, dataset=_TEXT, version=_LONG, updated_at=_TIME, dag_id=_TEXT
    ),
    "accounts": _schema(
        user_id=_LONG,
        username=_TEXT,
        email=_TEXT,
        is_active=_FLAG,
        role_names=_TEXT_ARRAY,
    ),
    "role_grants": _schema(role_name=_TEXT, action=_TEXT, resource=_TEXT),
    "access_log": _schema(
        event_id=_LONG, ts=_TIME, user_id=_LONG, action=_TEXT, resource=_TEXT
    ),
}


def get_table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a Spark job for schema inference."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(
        get_table_path(data_dir, table)
    )


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read several input tables, in the order given."""
    return [read_table(spark, data_dir, table) for table in tables]


def save_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows`` and read it back. A failed write keeps the old table."""
    require_replaceable(rows.sparkSession, path)
    with safe_overwrite(rows.sparkSession, path) as staging_path:
        rows.write.parquet(staging_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def list_batch_numbers(records: DataFrame) -> list[int]:
    """Return the distinct ``batch_no`` values of ingested records in ascending order."""
    return sorted(
        row.batch_no for row in records.select("batch_no").distinct().collect()
    )


def iter_batches(
    records: DataFrame, after: int | None = None
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each batch's number and rows in ascending order, skipping batches up to and including ``after``."""
    for batch_no in list_batch_numbers(
        records if after is None else records.filter(f"batch_no > {after}")
    ):
        yield batch_no, records.filter(f"batch_no = {batch_no}")


def align_batches[Source](
    sources: Mapping[Source, DataFrame], after: int | None = None
) -> list[tuple[int, dict[Source, DataFrame]]]:
    """Like ``iter_batches`` for sources that share batch numbers. Each batch includes only sources with rows in it."""
    batches = defaultdict(dict)
    for source, records in sources.items():
        for batch_no, rows in iter_batches(records, after):
            batches[batch_no][source] = rows
    return sorted(batches.items())

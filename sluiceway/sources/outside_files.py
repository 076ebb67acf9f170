"""Read and validate externally produced files. Records are never silently truncated or dropped."""

from collections import Counter

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    lower,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from sluiceway.functions.cells import is_complete, null_if_missing, quoted
from sluiceway.functions.numbers import infer_type_name
from sluiceway.operators.profile import unpivot_cells
from sluiceway.operators.sizes import repartition_for_parallelism
from sluiceway.operators.transforms import try_cast_field
from sluiceway.sources.csv_files import write_csv
from sluiceway.sources.csv_records import read_csv_records
from sluiceway.sources.filesystem import (
    FileSystem,
    drafting,
    require_path,
    require_replaceable,
)
from sluiceway.sources.warehouse import save_table
from sluiceway.workspace import materialize_measuring

# Metadata columns added by validation. Source column names must not collide with them.
VALIDATION_COLUMNS = "_file STRING, _record_no BIGINT, _record STRING, _outcome STRING"

IS_CLEAN = "_outcome = 'clean'"
IS_MALFORMED = "_outcome IN ('ragged', 'bad_number')"
QUARANTINE_COLUMNS = [
    "_file AS file",
    "_record_no AS record_no",
    "_outcome AS reason",
    "_record AS record",
]


class MalformedSourceError(ValueError):
    """A file has an unexpected header, or has malformed records and no quarantine path was given."""


def _parse_field(field: StructField, infinities: bool) -> Column:
    text = col(quoted(field.name))
    if isinstance(field.dataType, StringType):
        return when(text != "", text)
    parsed = try_cast_field(
        StructField(field.name, StringType()), field.dataType, exact=True
    )
    if infinities and isinstance(field.dataType, DoubleType):
        return coalesce(
            parsed,
            when(text.rlike(r"(?i)\A[+-]?inf(inity)?\z"), text.try_cast("double")),
        )
    return parsed


def validate_records(
    records: DataFrame, schema: StructType, infinities: bool = True
) -> DataFrame:
    """Cast CSV records to ``schema`` and add the ``VALIDATION_COLUMNS``, using the first outcome that applies.

    The outcomes are ``ragged`` for a wrong field count, ``bad_number`` if a value is present but cannot be cast to
    its column's type, ``incomplete`` if a value is missing, and otherwise ``clean``. Integers may be written like
    ``3.0``. A header is dropped if it matches the schema's column names case-insensitively, and is marked
    ``wrong_header`` otherwise. The raw text is kept only for malformed records and wrong headers.
    """
    columns = [quoted(name) for name in schema.names]
    non_string_columns = [
        field.name for field in schema if not isinstance(field.dataType, StringType)
    ]
    raw = records.selectExpr(
        *[f"{name} AS _{name}" for name in ("file", "record_no", "record")],
        f"size(fields) != {len(columns)} AS _is_ragged",
        *[f"get(fields, {index}) AS {column}" for index, column in enumerate(columns)],
    )
    is_first = col("_record_no") == 0
    is_ragged = col("_is_ragged")
    matches_column_names = array(*map(lower, columns)) == lit(
        [name.lower() for name in schema.names]
    )
    parsed = raw.withColumns(
        {
            "_is_header": is_first & ~is_ragged & matches_column_names,
            "_given": sum(
                (
                    null_if_missing(name).isNotNull().cast("int")
                    for name in non_string_columns
                ),
                lit(0),
            ),
            **{field.name: _parse_field(field, infinities) for field in schema},
        }
    )
    parsed_count = sum(
        (isnotnull(quoted(name)).cast("int") for name in non_string_columns), lit(0)
    )
    outcome = (
        when(is_first, when(~col("_is_header"), "wrong_header"))
        .when(is_ragged, "ragged")
        .when(parsed_count < col("_given"), "bad_number")
        .when(~is_complete(schema), "incomplete")
        .otherwise("clean")
    )
    # Emit the outcome from a generator so that it is evaluated once, however many filters reference it.
    validated = parsed.withColumn("_outcome", explode(array(outcome))).filter(
        "_outcome IS NOT NULL"
    )
    corrupt_record = "if(_outcome IN ('clean', 'incomplete'), NULL, _record) AS _record"
    return validated.selectExpr(
        *columns, "_file", "_record_no", corrupt_record, "_outcome"
    )


def wrong_header_file() -> Column:
    """Build an aggregate over validated records that returns one file with a wrong header, or null if none."""
    return expr("min(if(_outcome = 'wrong_header', _file, NULL))")


def raise_on_wrong_header(file: str | None, schema: StructType) -> None:
    """Raise ``MalformedSourceError`` if ``wrong_header_file`` returned a file."""
    if file:
        raise MalformedSourceError(
            f"The header of {file} is not {','.join(schema.names)}"
        )


def _summarize_validation() -> Column:
    return struct(wrong_header_file(), count_if(expr(IS_MALFORMED)))


def _quarantine_or_raise(
    validated: DataFrame, summary: Row, schema: StructType, quarantine_path: str | None
) -> None:
    file, malformed_count = summary
    raise_on_wrong_header(file, schema)
    malformed = validated.filter(
        IS_MALFORMED if malformed_count else "false"
    ).selectExpr(*QUARANTINE_COLUMNS)
    if quarantine_path and (
        malformed_count
        or FileSystem(validated.sparkSession, quarantine_path).exists(quarantine_path)
    ):
        save_table(malformed, quarantine_path)
    elif malformed_count:
        raise MalformedSourceError(
            f"The source has {malformed_count} malformed records, such as {malformed.first().asDict()}"
        )


def validate_source(
    spark: SparkSession,
    path: str,
    schema: StructType,
    quarantine_path: str | None,
    infinities: bool = True,
) -> DataFrame:
    """Parse a CSV source once and materialize its validated records. A wrong header raises ``MalformedSourceError``.

    Malformed records overwrite the Parquet table at ``quarantine_path``, with their full text, file, record number
    and reason. Without a quarantine path they raise the same error.
    """
    validated = validate_records(read_csv_records(spark, path), schema, infinities)
    validated, summary = materialize_measuring(validated, _summarize_validation())
    _quarantine_or_raise(validated, summary, schema, quarantine_path)
    return validated


def copy_clean_records(
    spark: SparkSession,
    path: str,
    schema: StructType,
    output_path: str,
    quarantine_path: str,
) -> None:
    """Overwrite the CSV directory ``output_path`` with a CSV source's clean records (see ``validate_source``).

    Validation runs during the copy. The source is parsed again only if it has malformed records to quarantine.
    """
    require_replaceable(spark, output_path)
    validated = validate_records(read_csv_records(spark, path), schema)
    observation = Observation()
    clean = (
        validated.observe(observation, _summarize_validation().alias("findings"))
        .filter(IS_CLEAN)
        .select(*map(quoted, schema.names))
    )
    with drafting(spark, output_path) as staging_path:
        write_csv(clean, staging_path)
        _quarantine_or_raise(
            validated, observation.get["findings"], schema, quarantine_path
        )


def is_parquet(path: str) -> bool:
    """Return whether a source is Parquet rather than CSV, based on its extension."""
    return path.rstrip("/").endswith(".parquet")


def read_source(
    spark: SparkSession,
    path: str,
    schema: StructType,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Read the columns of ``schema`` from a Parquet source, or from the well-formed records of a CSV source."""
    require_path(spark, path)
    if is_parquet(path):
        return repartition_for_parallelism(spark.read.schema(schema).parquet(path))
    return (
        validate_source(spark, path, schema, quarantine_path)
        .filter(f"NOT {IS_MALFORMED}")
        .select(*map(quoted, schema.names))
    )


def _resolve_column_names(header: list[str], width: int) -> list[str]:
    """Return column names, appending ``_c`` and the zero-based index to empty or duplicate ones."""
    padded = [*header, *[""] * (width - len(header))]
    name_counts = Counter(name.lower() for name in padded)
    return [
        name if name and name_counts[name.lower()] == 1 else f"{name}_c{index}"
        for index, name in enumerate(padded)
    ]


def read_csv_raw(spark: SparkSession, path: str, missing_ok: bool = False) -> DataFrame:
    """Read CSV files that share a header as strings. Short records are padded with empty strings; long ones add columns.

    A missing path raises ``FileNotFoundError`` or, with ``missing_ok``, returns a DataFrame with no rows or columns.
    """
    if missing_ok and not FileSystem(spark, path).exists(path):
        return spark.range(0).select()
    header = "if(record_no = 0, fields, NULL)"
    metrics = expr(f"struct(min({header}), max({header}), max(size(fields)))")
    records, (min_header, max_header, width) = materialize_measuring(
        read_csv_records(spark, path).drop("file", "record"), metrics
    )
    if min_header != max_header:
        raise MalformedSourceError(
            f"The files of {path} have different headers, such as {min_header} and {max_header}"
        )
    names = _resolve_column_names(min_header or [], width or 0)
    column_exprs = [
        f"coalesce(get(fields, {index}), '') AS {quoted(name)}"
        for index, name in enumerate(names)
    ]
    return records.filter("record_no > 0").selectExpr(*column_exprs)


def read_csv_inferred(
    spark: SparkSession, path: str, if_empty: StructType | None = None
) -> DataFrame:
    """Read CSV files that share a header, inferring each column as bigint, double or string from all of its values.

    Missing values become null and, unlike in Spark's schema inference, do not force a column to string.
    Columns with integers beyond 64 bits stay strings to avoid losing precision. A column with
    no values to infer from takes its type from ``if_empty``, and otherwise defaults to string.
    """
    raw = repartition_for_parallelism(read_csv_raw(spark, path))
    cells = (
        unpivot_cells(raw, raw.columns)
        .withColumn("cell", null_if_missing("cell"))
        .dropna()
    )
    type_rank = """
        CASE WHEN label = 'int' AND try_cast(cell AS BIGINT) IS NOT NULL THEN 0
             WHEN label = 'float' THEN 1
             ELSE 2
        END"""
    max_ranks = (
        cells.withColumn("label", infer_type_name("cell"))
        .groupBy("column_name")
        .agg(expr(f"max({type_rank})"))
    )
    types = {field.name: field.dataType for field in if_empty or []}
    types |= {
        name: ("bigint", "double", "string")[rank] for name, rank in max_ranks.collect()
    }
    return raw.select(
        *[
            null_if_missing(name).try_cast(types.get(name, "string")).alias(name)
            for name in raw.columns
        ]
    )

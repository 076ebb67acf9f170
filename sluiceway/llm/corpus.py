"""The document schema shared by all operators, and helpers for joining annotations back to the input rows.

A document table has an integer ``doc_id`` and a ``text`` column. Both may be null or duplicated: a
row is keyed by its id and a content hash, ``variant``. Null text is treated as an empty string.
Other columns pass through unless an operator adds a column with the same name.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    octet_length,
    struct,
    transform,
    xxhash64,
)

from sluiceway.operators.sizes import repartition_for_parallelism

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

KEY_COLUMNS = ["doc_id", "variant"]

# Sentinel for a null id. It is the maximum long value, so null ids sort last.
NO_ID = 2**63 - 1


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return coalesce("text", lit("")).cast("binary")


def row_key(extra_columns: Sequence[str] = ()) -> list[Column]:
    """Build the ``KEY_COLUMNS`` expressions. ``extra_columns`` lists the operator's inputs other than the text."""
    doc_id = coalesce(col("doc_id").cast("long"), lit(NO_ID))
    return [
        doc_id.alias("doc_id"),
        xxhash64(text_bytes(), *extra_columns).alias("variant"),
    ]


def select_keyed_texts(docs: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Select the key columns, the text as bytes and any ``extra_columns``."""
    return repartition_for_parallelism(
        docs.select(
            *row_key(extra_columns), text_bytes().alias("text"), *extra_columns
        ),
        by="variant",
    )


def total_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes, which operators use to choose their task count."""
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def join_annotations(
    docs: DataFrame, annotations: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Left join ``docs`` with ``annotations``, which must have at most one row per key."""
    added_columns = [name for name in annotations.columns if name not in KEY_COLUMNS]
    passthrough_columns = [
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in added_columns
    ]
    return (
        docs.select(struct("*").alias("row"), *row_key(extra_columns))
        .join(annotations, KEY_COLUMNS, "left")
        .select(*passthrough_columns, *added_columns)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark would otherwise re-evaluate it per array element."""
    return transform(array(value), lambda bound: body(bound))[0]

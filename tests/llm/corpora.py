"""Small synthetic corpora, and the edge cases that every operator must handle."""

from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import duckdb
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from sluiceway.llm.queries import TABLES
from sluiceway.sources.warehouse import get_table_path
from tests.llm.brute_force import Docs
from tests.support import table, write_parquet

# Names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = [
    "row",
    "variant",
    "spans",
    "start",
    "size",
    "kept",
    "group",
    "root",
    "language",
    "offset",
    "length",
    "digest",
    "n_words",
    "n_removed",
    "toxicity",
    "fingerprint",
    "license",
    "copies",
    "kept_bytes",
    "words",
    "a.b",
]


def generate_words(rng: Random, count: int, vocabulary: int = 5000) -> list[str]:
    """Generate words with a skewed frequency distribution, as in natural language."""
    return [f"w{int(vocabulary ** rng.random())}" for _ in range(count)]


def replace_random_words(
    rng: Random, words: Sequence[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with new words at ``num_edits`` random positions."""
    edit_positions = rng.sample(range(len(words)), num_edits)
    return [
        f"new{rng.randrange(10**9)}" if i in edit_positions else word
        for i, word in enumerate(words)
    ]


def make_edge_case_docs(long_doc_length: int = 30_000) -> Docs:
    """Build documents with null and duplicate IDs, duplicate rows, and null, empty, very long and one-word texts."""
    rng = Random(0)
    first, second, third = (" ".join(generate_words(rng, 60)) for _ in range(3))
    return [
        (-5, None),
        (-4, ""),
        (-3, " \t\r\n\v\f"),
        (-2, "é😀 x y \0 z"),
        (None, first),
        (None, third),
        (None, None),
        (9001, first),
        (9002, second),
        (9002, second),
        (9002, "other text"),
        (9003, f"{second}\n{first}"),
        (9004, " ".join(generate_words(rng, long_doc_length))),
        (9005, "x" * long_doc_length),
        (2**62, "again " * 500),
    ]


def make_documents_df(
    spark: SparkSession, docs: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Build a multi-partition DataFrame with a ``position`` column and all of ``CONFLICTING_COLUMNS``."""
    schema = f"position INT, doc_id BIGINT, text STRING{extra_schema}"
    df = table(spark, [(position, *doc) for position, doc in enumerate(docs)], schema)
    return df.repartition(3, "position").withColumns(
        {name: lit("own") for name in CONFLICTING_COLUMNS}
    )


def collect_and_check_passthrough(
    result_df: DataFrame, added_columns: Sequence[str]
) -> list[Row]:
    """Collect rows sorted by position, asserting that conflicting columns not in ``added_columns`` are unchanged."""
    assert len(set(result_df.columns)) == len(result_df.columns)
    rows = sorted(result_df.collect(), key=lambda row: row.position)
    assert [row.position for row in rows] == list(range(len(rows)))
    assert all(
        row[name] == "own"
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in added_columns
    )
    return rows


def write_corpus(folder: Path, **rows_by_table: Iterable[Sequence]) -> str:
    """Write the corpus tables to ``folder`` and return its path. Unspecified tables are written empty."""
    for name, schema in TABLES.items():
        write_parquet(
            get_table_path(str(folder), name),
            rows_by_table.get(name, []),
            StructType.fromDDL(schema),
        )
    return str(folder)


def assert_matches_sql(result_df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that column names, types and rows match the DuckDB query's result. The first column must be unique."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{get_table_path(data_dir, name)}')"
            )
        expected = connection.sql(query).to_arrow_table()
    actual = result_df.toArrow()
    sort_key = result_df.columns[0]
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert (
        actual.sort_by(sort_key).to_pylist()
        == expected.sort_by(sort_key).to_pylist()
        != []
    )

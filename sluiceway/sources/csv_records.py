"""Read externally produced CSV files as numbered records, using the ``functions.csv_text`` dialect.

Spark's CSV source either splits records at quoted line breaks or reads each file in a single task, and it assumes
every line has the same ending as the first. This module reads large files as lines, with blocks read in parallel.

Whether a line continues a quoted field depends on the lines before it, but its end state is known for both cases:
``opens`` means it leaves a new quoted field open, and ``stays`` means an already open one is still open. These
transitions compose over a chunk of a block and then over a file, giving every line's quote state without a global sort.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    lag,
    last,
    lit,
    monotonically_increasing_id,
)

from sluiceway.functions import csv_text
from sluiceway.operators.csv_documents import csv_records
from sluiceway.operators.joins import skewed_join
from sluiceway.operators.ordered import running_total
from sluiceway.operators.sizes import is_auto_broadcastable
from sluiceway.sources.filesystem import require_path
from sluiceway.workspace import materialize, materialize_measuring, release

# Files up to this size are not worth splitting, and are parsed whole by the task that reads them.
SMALL_FILE_BYTES = 4 << 20

# Maximum lines per chunk of a block, and the approximate bytes each task sorts regardless of input size.
PIECE_LINES = 1 << 15
SORTED_BYTES_PER_TASK = 32 << 20
_ROW_OVERHEAD_BYTES = 64

_CHUNK_ORDER = ["block", "piece"]
_CHUNK_KEY = ["file", *_CHUNK_ORDER]
_IS_BLANK = r"text IN ('', '\r')"
_ROW_BYTES_EXPR = f"octet_length(text) + {_ROW_OVERHEAD_BYTES} AS bytes"


def _cumulative_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _with_quote_states(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], initial_state: Column
) -> DataFrame:
    """Add flags for whether each line or chunk ``starts_inside`` and ``ends_inside`` a quoted field.

    Each row either resets the state to a fixed value, preserves it or toggles it. The current state is therefore
    the last reset value (or ``initial_state`` if there is none), inverted once for every toggle since.
    """
    window = _cumulative_window(keys, order)
    last_reset = last(
        expr("if(opens = stays, opens != flipped, NULL)"), ignorenulls=True
    ).over(window)
    previous_state = lag("ends_inside").over(Window.partitionBy(*keys).orderBy(*order))
    return (
        df.withColumn(
            "flipped", count_if(expr("opens AND NOT stays")).over(window) % 2 == 1
        )
        .withColumn(
            "ends_inside", coalesce(last_reset, initial_state) != col("flipped")
        )
        .withColumn("starts_inside", coalesce(previous_state, initial_state))
    )


def _join_chunks(lines: DataFrame, chunks: DataFrame, keys: list[str]) -> DataFrame:
    """Join each line to its chunk. Even without a broadcast, tasks hold only chunks in memory and never sort lines."""
    return lines.join(
        chunks if is_auto_broadcastable(chunks) else chunks.hint("shuffle_hash"), keys
    )


def _compute_chunk_entry_states(lines: DataFrame) -> DataFrame:
    """Materialize each chunk's initial quote state (``entered``), ``first_line`` and byte offset (``bytes_before``)."""
    summaries = materialize(
        lines.groupBy(*_CHUNK_KEY).agg(
            expr("min(line) AS first_line"),
            expr("sum(bytes) AS bytes"),
            expr("max(if(opens = stays, line, -1)) AS settled_at"),
            expr("max_by(opens, if(opens = stays, line, NULL)) AS settled"),
        )
    )
    last_toggles = _join_chunks(
        lines.filter("opens AND NOT stays"), summaries, _CHUNK_KEY
    ).filter("line > settled_at")
    toggles = last_toggles.groupBy("first_line").agg(expr("count(*) AS flips"))
    is_odd = "(coalesce(flips, 0) % 2 = 1)"
    transitions = (
        f"coalesce(settled, false) != {is_odd} AS opens",
        f"coalesce(settled, true) != {is_odd} AS stays",
    )
    totals = running_total(summaries, [], ["first_line"], "bytes", "bytes_so_far")
    byte_offset = "bytes_so_far - bytes AS bytes_before"
    chunks = totals.join(toggles, "first_line", "left").selectExpr(
        *_CHUNK_KEY, "first_line", byte_offset, *transitions
    )
    with_states = _with_quote_states(chunks, ["file"], _CHUNK_ORDER, lit(False))
    states = materialize(
        with_states.selectExpr(
            *_CHUNK_KEY, "first_line", "bytes_before", "starts_inside AS entered"
        )
    )
    release(summaries)
    return states


def _count_record_starts(lines: DataFrame, total_bytes: int) -> DataFrame:
    """Keep lines that belong to a record, adding a ``starts`` flag and its running count per chunk (``so_far``).

    ``total_bytes`` is split into equal ranges, and each task sorts the chunks that begin in its range.
    Chunks are keyed by their first line during the shuffle, because the file path is often larger than a line's text.
    """
    chunks = _compute_chunk_entry_states(lines)
    num_tasks = max(
        lines.sparkSession.sparkContext.defaultParallelism,
        ceil(total_bytes / SORTED_BYTES_PER_TASK),
    )
    task_id = expr(f"int(bytes_before div {ceil(total_bytes / num_tasks)})")
    keys = ["first_line", "task"]
    assigned = (
        _join_chunks(lines, chunks, _CHUNK_KEY)
        .withColumn("task", task_id)
        .drop(*_CHUNK_KEY, "bytes", "bytes_before")
    )
    is_multiline = "starts_inside OR ends_inside AS is_part"
    counted = materialize(
        _with_quote_states(
            assigned.repartitionById(num_tasks, "task"), keys, ["line"], col("entered")
        )
        .filter(f"starts_inside OR NOT {_IS_BLANK}")
        .selectExpr(
            *keys,
            "line",
            "text",
            _ROW_BYTES_EXPR,
            "NOT starts_inside AS starts",
            is_multiline,
        )
        .withColumn(
            "so_far", count_if("starts").over(_cumulative_window(keys, ["line"]))
        )
        .drop("task")
    )
    release(lines)
    return _join_chunks(
        counted, chunks.select(*_CHUNK_KEY, "first_line"), ["first_line"]
    )


def _assemble_multiline_records(lines: DataFrame, total_bytes: int) -> DataFrame:
    """Concatenate ``lines`` into multiline records, scaling the partition count with ``total_bytes``."""
    repartitioned = lines.repartition(
        max(1, ceil(total_bytes / SORTED_BYTES_PER_TASK)), "file", "record_no"
    )
    text = expr(
        r"array_join(sort_array(collect_list(struct(block, line, text))).text, '\n')"
    )
    return repartitioned.groupBy("file", "record_no").agg(text)


def _records_from_lines(raw_lines: DataFrame) -> DataFrame:
    """Build numbered records from lines, which are materialized once so that every step sees the same data.

    No text is shuffled if every line is a complete record.
    """
    transitions = {
        "opens": csv_text.ends_inside_quotes("text"),
        "stays": csv_text.ends_inside_quotes("text", entered=True),
    }
    numbered = raw_lines.withColumn("line", monotonically_increasing_id()).withColumns(
        transitions
    )
    metrics = expr(f"struct(count_if(opens OR {_IS_BLANK}), sum(bytes))")
    chunked = numbered.selectExpr(
        "*", f"line div {PIECE_LINES} AS piece", _ROW_BYTES_EXPR
    )
    lines, (irregular_count, total_bytes) = materialize_measuring(chunked, metrics)
    if irregular_count:
        lines = _count_record_starts(lines, total_bytes)
    else:
        lines = lines.selectExpr("*", "true starts", "false is_part", "line so_far")

    chunk_stats = lines.groupBy(*_CHUNK_KEY).agg(
        expr("count_if(starts) AS starts"),
        expr("max(so_far) AS last"),
        expr("sum(if(is_part, bytes + octet_length(file), 0)) AS part_bytes"),
    )
    last_record_no = (
        F.sum("starts").over(_cumulative_window(["file"], _CHUNK_ORDER)) - 1
    )
    offset = (last_record_no - col("last")).alias("shift")
    offsets, multiline_bytes = materialize_measuring(
        chunk_stats.select(*_CHUNK_KEY, offset, "part_bytes"), F.sum("part_bytes")
    )
    indexed = _join_chunks(lines, offsets, _CHUNK_KEY).withColumn(
        "record_no", expr("so_far + shift")
    )
    single_line = indexed.filter("NOT is_part").select("file", "record_no", "text")
    multiline = indexed.filter("is_part")
    record = r"if(endswith(text, '\r'), left(text, length(text) - 1), text) AS record"
    return single_line.union(
        _assemble_multiline_records(multiline, multiline_bytes or 0)
    ).selectExpr("file", "record_no", record)


def read_csv_records(
    spark: SparkSession, path: str | list[str], with_header: bool = False
) -> DataFrame:
    """Read a file, directory, glob or file list as one row per record: ``file``, ``record_no``, ``record``, ``fields``.

    Record 0 is a file's header, and ``with_header`` adds its fields to every row as ``header``. LF and CRLF
    line endings may be mixed, and are preserved inside quotes. A missing path raises ``FileNotFoundError``.
    """
    if isinstance(path, str):
        require_path(spark, path)
    columns = [
        "file",
        "record_no",
        "record",
        "fields",
        *(["header"] if with_header else []),
    ]
    is_small = f"_metadata.file_size <= {SMALL_FILE_BYTES}"
    file_expr = "_metadata.file_path AS file"
    content_expr = (
        r"if(startswith(value, '\ufeff'), substring(value, 2), value) AS content"
    )
    files = spark.read.text(path, wholetext=True)
    records = csv_records(
        files.filter(is_small).selectExpr(file_expr, content_expr), header_row=True
    ).select(*columns)
    if not files.filter(f"NOT {is_small}").rdd.getNumPartitions():
        return records
    lines = spark.read.text(path, lineSep="\n").filter(f"NOT {is_small}")
    lines = lines.selectExpr(
        file_expr, "_metadata.file_block_start AS block", "value AS text"
    )
    large_file_records = _records_from_lines(lines).withColumn(
        "fields", csv_text.fields("record")
    )
    if with_header:
        headers = materialize(
            large_file_records.filter("record_no = 0").selectExpr(
                "file", "fields AS header"
            )
        )
        large_file_records = skewed_join(large_file_records, headers, ["file"])
    return records.union(large_file_records.select(*columns))

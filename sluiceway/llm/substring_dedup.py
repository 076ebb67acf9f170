"""Remove passages that occur in an earlier document, using De Bruijn graph compaction.

Each window of ``k`` consecutive words is an edge from its first ``k - 1`` words to its last ``k - 1``,
so a text is a walk through the graph.

1. Count all edges and reduce each text to its spans of repeated edges. Identical spans are
   deduplicated into one *walk*, however many documents contain it.
2. Mark a node as a *junction* if walks enter or leave it by different edges, or if a walk starts or ends there.
3. Join the walks with the junctions to split them into non-branching *paths*. A walk that contains one edge
   of such a path contains the whole path, so one row can represent all of its edges.
4. Reconstruct each path's text from its source position and match it to the earliest path with the same
   SHA-256. Short hashes only select candidate edges and split points, so their collisions cannot remove a word.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    first,
    flatten,
    get,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
)

from sluiceway.llm.arrays import (
    GOLDEN_GAMMA,
    find_duplicates,
    mix64,
    window_hashes,
    word_bounds,
    word_hashes,
)
from sluiceway.llm.corpus import (
    KEY_COLUMNS,
    NO_ID,
    WORD_PATTERN,
    join_annotations,
    select_keyed_texts,
    let,
    text_bytes,
    total_bytes,
)
from sluiceway.llm.spans import pack_spans, span_schema, merge_spans_by_text
from sluiceway.llm.tasks import (
    MEGABYTE,
    shuffle_and_apply,
    pack_by_bucket,
    map_chunks,
    store,
    task_count,
    unpack_field,
)
from sluiceway.operators.joins import skewed_join
from sluiceway.operators.sizes import repartition_for_parallelism
from sluiceway.workspace import release

WINDOW_WORDS = 13

_TEXT_PER_CHUNK = 4 * MEGABYTE
_TEXT_PER_COUNTING_TASK = 10 * MEGABYTE

_EDGE_PARCELS = "address int, edge array<int>, doc_id array<long>, start array<int>, settled boolean"


def _pack_edges(
    chunk: pa.RecordBatch, k: int, addresses: int
) -> Iterator[pa.RecordBatch]:
    """Pack a chunk's edges into buckets, emitting each distinct edge once for counting to avoid hot keys.

    Edges that repeat within the chunk are known duplicates. Their occurrences are flagged ``settled``,
    spread evenly across buckets, and passed through without counting.
    """
    edges = window_hashes(word_hashes(chunk["text"].to_pylist()), k)
    rows = edges.rows()
    starts = edges.places().astype(np.int32)
    doc_ids = chunk["doc_id"].to_numpy()
    repeated, distinct = find_duplicates(edges.values)
    salts = mix64(
        chunk["variant"].to_numpy()
        + np.arange(len(chunk))
        + (TaskContext.get().partitionId() << 32)
    )
    for is_known_duplicate, selection, bucket_keys in (
        (False, distinct, edges.values >> 32),
        (True, repeated, salts[rows]),
    ):
        fields = {
            "edge": edges.values[selection].astype(np.int32),
            "doc_id": doc_ids[rows[selection]],
            "start": starts[selection],
        }
        packed = pack_by_bucket(bucket_keys[selection] % addresses, **fields)
        yield packed.append_column(
            "settled", pa.repeat(is_known_duplicate, len(packed))
        )


def _filter_repeated_edges(parcels: pa.Table, addresses: int) -> pa.RecordBatch:
    is_repeated = np.repeat(
        parcels["settled"].to_numpy(), pc.list_value_length(parcels["edge"]).to_numpy()
    )
    needs_counting = ~is_repeated
    is_repeated[needs_counting], _ = find_duplicates(
        unpack_field(parcels, "edge")[needs_counting]
    )
    starts = unpack_field(parcels, "start")[is_repeated]
    spans = {
        "doc_id": unpack_field(parcels, "doc_id")[is_repeated],
        "start": starts,
        "stop": starts + 1,
    }
    return pack_spans(spans, ["doc_id"], addresses)


def _edge_range_text(
    words: Column, first_edge: Column, stop_edge: Column, k: int
) -> Column:
    return array_join(
        transform(sequence(first_edge, stop_edge + (k - 2)), lambda i: get(words, i)),
        " ",
    )


def _digest(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _find_repeated_walks(docs: DataFrame, k: int) -> DataFrame:
    """Return each maximal span of repeated edges with its document key, ``start``, ``text`` and digest (``walk``)."""
    texts = select_keyed_texts(docs)
    n_buckets = task_count(
        docs.sparkSession, total_bytes(docs), _TEXT_PER_COUNTING_TASK
    )
    # Sort for determinism: a retried task must build the same chunks and emit the same packed rows.
    sorted_texts = texts.sortWithinPartitions(*KEY_COLUMNS)
    edges = map_chunks(
        sorted_texts,
        partial(_pack_edges, k=k, addresses=n_buckets),
        _EDGE_PARCELS,
        _TEXT_PER_CHUNK,
    )
    repeated = shuffle_and_apply(
        edges,
        n_buckets,
        partial(_filter_repeated_edges, addresses=n_buckets),
        span_schema(["doc_id"]),
    )
    merged_spans = store(merge_spans_by_text(repeated, ["doc_id"], n_buckets))

    def extract_span_texts(words: Column) -> Column:
        # Texts with the same id share their spans. This is harmless and only adds a few redundant walks.
        edge_count = size(words) - (k - 1)
        return transform(
            F.filter("spans", lambda span: span.start < edge_count),
            lambda span: struct(
                span.start.alias("start"),
                _edge_range_text(
                    words, span.start, least(span.stop, edge_count), k
                ).alias("text"),
            ),
        )

    all_words = regexp_extract_all(col("text").cast("string"), lit(WORD_PATTERN), 0)
    occurrences = texts.join(merged_spans, "doc_id").select(
        *KEY_COLUMNS, inline(let(all_words, extract_span_texts))
    )
    return store(occurrences.withColumn("walk", _digest(col("text"))))


def _emit_node_transitions(walks: pa.RecordBatch, k: int) -> Iterator[pa.RecordBatch]:
    """Emit one row per node in each walk. ``turn`` hashes the incoming and outgoing edges, and is 0 at endpoints."""
    nodes = window_hashes(word_hashes(walks["text"].to_pylist()), k - 1)
    transition_hashes = np.roll(nodes.values, 1) * GOLDEN_GAMMA + np.roll(
        nodes.values, -1
    )
    transition_hashes[nodes.starts()] = transition_hashes[
        nodes.starts() + nodes.counts - 1
    ] = 0
    yield pa.record_batch(
        {
            "walk_no": np.repeat(walks["walk_no"].to_numpy(), nodes.counts),
            "offset": nodes.places().astype(np.int32),
            "node": nodes.values.view(np.int64),
            "turn": transition_hashes.view(np.int64),
        }
    )


def _find_non_branching_paths(walks: DataFrame, k: int) -> DataFrame:
    """Split each walk into non-branching paths.

    Each path has its text digest (``spelling``) and its position in the walk's first document (``source``).
    """
    texts = repartition_for_parallelism(
        walks.select("walk_no", col("text").cast("binary"))
    )
    transitions = map_chunks(
        texts,
        partial(_emit_node_transitions, k=k),
        "walk_no long, offset int, node long, turn long",
    )
    node_stats = transitions.groupBy("node").agg(
        F.min("turn").alias("least"), F.max("turn").alias("greatest")
    )
    junctions = store(
        node_stats.filter("least != greatest OR least = 0").select("node")
    )
    junction_transitions = skewed_join(
        transitions.drop("turn"), junctions, ["node"], "left_semi"
    )
    split_points = junction_transitions.groupBy("walk_no").agg(
        sort_array(collect_list("offset")).alias("cuts")
    )

    def split_into_paths(words: Column) -> Column:
        def build_path(index: Column) -> Column:
            start = get("cuts", index - 1)
            stop = get("cuts", index)
            digest = _digest(_edge_range_text(words, start, stop, k))
            return struct(
                start.alias("offset"),
                (stop - start + (k - 1)).alias("words"),
                digest.alias("spelling"),
            )

        return transform(sequence(lit(1), size("cuts") - 1), build_path)

    paths = walks.join(split_points, "walk_no").select(
        "walk", "first", inline(let(split("text", " "), split_into_paths))
    )
    return store(
        paths.selectExpr(
            "* EXCEPT (first)",
            "struct(first.doc_id, first.start + offset AS start) AS source",
        )
    )


def _find_duplicate_paths(docs: DataFrame, k: int) -> DataFrame:
    """For each repeated span, return its document key and the paths that first occur in an earlier document."""
    if k < 2:
        raise ValueError("An edge needs at least two words")
    occurrences = _find_repeated_walks(docs, k)
    walks = occurrences.groupBy("walk").agg(
        F.min(struct("doc_id", "start")).alias("first"), first("text").alias("text")
    )
    walks = store(walks.withColumn("walk_no", monotonically_increasing_id()))
    paths = _find_non_branching_paths(walks, k)
    sources = store(paths.groupBy("spelling").agg(F.min("source").alias("source")))
    paths_with_source = skewed_join(paths.drop("source"), sources, ["spelling"])
    paths_by_walk = store(
        paths_with_source.groupBy("walk").agg(
            collect_list(struct("offset", "words", "source")).alias("route")
        )
    )
    release(walks, paths, sources)
    duplicate_spans_expr = """transform(filter(route, path -> path.source.doc_id < doc_id), path -> struct(
        start + path.offset AS start, start + path.offset + path.words AS stop,
        path.source.doc_id AS source_id, path.source.start AS source_start)) AS spans"""
    return skewed_join(occurrences.drop("text"), paths_by_walk, ["walk"]).selectExpr(
        *KEY_COLUMNS, duplicate_spans_expr
    )


def find_repeated_spans(docs: DataFrame, k: int = WINDOW_WORDS) -> DataFrame:
    """Return the spans that duplicate an earlier document, as 0-based word offsets.

    The words of ``doc_id`` in ``[start, stop)`` first occur in ``source_id`` at ``source_start``.
    Spans have at least ``k`` words, and consecutive spans overlap where the graph branches.
    """
    doc_id = nullif("doc_id", lit(NO_ID)).alias("doc_id")
    return _find_duplicate_paths(docs, k).select(doc_id, inline("spans")).distinct()


def _remove_word_spans(
    text: bytes, firsts: list[int] | None, stops: list[int] | None
) -> tuple[bytes | None, int, int]:
    """Return the text without the given spans (None if unchanged), the total word count and the removed count."""
    starts, _ = word_bounds(text)
    if not firsts:
        return None, len(starts), 0
    coverage = np.cumsum(
        np.bincount(firsts, minlength=len(starts) + 1)
        - np.bincount(stops, minlength=len(starts) + 1)
    )
    keep_word = coverage[:-1] == 0
    keep_byte = np.repeat(
        np.append(True, keep_word), np.diff(starts, prepend=0, append=len(text))
    )
    remaining = np.frombuffer(text, np.uint8)[keep_byte].tobytes()
    return (
        remaining if keep_word[-1] else remaining.rstrip(),
        len(starts),
        int((~keep_word).sum()),
    )


def _remove_word_spans_batch(
    texts: pa.Array, firsts: pa.Array, stops: pa.Array
) -> pa.Array:
    result_type = pa.struct(
        {"text": pa.binary(), "words": pa.int64(), "removed": pa.int64()}
    )
    return pa.array(
        [
            _remove_word_spans(*[cell.as_py() for cell in row])
            for row in zip(texts, firsts, stops)
        ],
        result_type,
    )


def remove_repeated_passages(docs: DataFrame, k: int = WINDOW_WORDS) -> DataFrame:
    """Remove from ``text`` every word in a ``k``-word window that also occurs in a document with a smaller id.

    Adds ``n_words`` (counted before removal) and ``n_removed``. Each word is removed with its trailing
    whitespace; all other whitespace is preserved. Duplicates are detected in the input, not in the remaining text.

    Every row is returned. Null and empty texts have no words and are unchanged, and long texts are never
    truncated. Rows with the same id are not deduplicated against each other, and a null id sorts last.
    Other columns pass through unless their names collide with the added columns.
    """
    spans = (
        _find_duplicate_paths(docs, k)
        .groupBy(*KEY_COLUMNS)
        .agg(flatten(collect_set("spans")).alias("n_removed"))
    )
    annotated = join_annotations(
        repartition_for_parallelism(docs, by="text"), store(spans)
    )
    # Reuse an output column name for intermediate values to avoid overwriting any of the caller's columns.
    temp_col = col("n_removed")
    remove_spans_udf = arrow_udf(
        _remove_word_spans_batch, "text binary, words long, removed long"
    ).asNondeterministic()
    return annotated.withColumn(
        "n_removed", remove_spans_udf(text_bytes(), temp_col.start, temp_col.stop)
    ).withColumns(
        {
            "text": coalesce(temp_col.text.cast("string"), "text"),
            "n_words": temp_col.words,
            "n_removed": temp_col.removed,
        }
    )

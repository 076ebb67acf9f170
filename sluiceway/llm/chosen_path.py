"""Near-duplicate detection using a Chosen Path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each document is represented by its set of word shingles. Identical sets are deduplicated before the join.

1. In each of several independent trees, a node samples a few MinHash functions and, for each one, partitions
   its members into child nodes by MinHash value. A node samples ``1 / threshold`` functions on average,
   so a pair at the threshold is expected to share one child.
2. Small nodes become leaves. Larger nodes are split further, unless their members are too similar to separate.
3. Each leaf gets an all-pairs comparison on full shingle sets, in tiles of bounded size that emit only a spanning
   forest. A leaf too large for one tile is first clustered within random blocks. Members still outside its
   largest component are then compared with all other members, so no edge that affects connectivity is missed.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction
from functools import partial, reduce
from itertools import batched, count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    nullif,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from sluiceway.llm.arrays import (
    mix64,
    concat_ranges,
    run_start_mask,
    window_hashes,
    word_hashes,
)
from sluiceway.llm.components import connected_components
from sluiceway.llm.corpus import (
    KEY_COLUMNS,
    NO_ID,
    join_annotations,
    select_keyed_texts,
)
from sluiceway.llm.tasks import map_chunks, store, materialize_with_metric, text_chunks
from sluiceway.operators.joins import HotKeys, skewed_join
from sluiceway.operators.sizes import repartition_for_parallelism
from sluiceway.workspace import release

SHINGLE_WORDS = 5
THRESHOLD = 0.8

_MINHASHES = 128
_SKETCH_BITS = 64

# Node sizes are computed every few levels. Nodes at the maximum depth are leaves regardless of size.
_LEVELS_PER_STEP = 4
_STEPS = 3
_LEAF_SIZE = 32

# Stop splitting a node once its average similarity reaches this fraction of the threshold.
_DENSE_SHARE = 0.8

# Target number of shingles per tile block. Each document counts as at least 1/256 of a block.
_BLOCK_LOAD = 1 << 19
_LEAST_LOAD = 1 << 11

_ROWS_PER_BATCH = 2048

_LINKS = "doc_id long, root long"


def _shingle_sets(texts: Sequence[bytes], width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. Texts under ``width`` words are padded to one shingle."""
    words = word_hashes([text.lower() for text in texts])
    padding = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    sorted_shingles = map(
        np.sort, window_hashes(words.padded(0, padding), width).lists()
    )
    return [shingles[run_start_mask(shingles)] for shingles in sorted_shingles]


def _compute_signatures(chunk: pa.RecordBatch, width: int) -> Iterator[pa.RecordBatch]:
    """Compute each shingle set's size, digest and MinHash ``signature`` (16 bits per hash)."""
    shingle_sets = _shingle_sets(chunk["text"].to_pylist(), width)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    shingles = np.concatenate(shingle_sets).astype(np.uint32)
    offsets = (np.cumsum(sizes) - sizes)[sizes > 0]
    signatures = np.zeros((len(shingle_sets), _MINHASHES), np.uint16)
    factors = mix64(np.arange(1, _MINHASHES + 1)).astype(np.uint32) | 1
    signatures[sizes > 0] = np.stack(
        [np.minimum.reduceat(shingles * factor, offsets) for factor in factors], axis=1
    )
    columns = {
        "n_shingles": sizes,
        "digest": [
            hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
            for shingles in shingle_sets
        ],
        "signature": [signature.tobytes() for signature in signatures],
    }
    yield pa.record_batch({key: chunk[key] for key in KEY_COLUMNS} | columns)


def trees_for_recall(threshold: float, recall: float) -> int:
    """Return the minimum number of trees that achieves ``recall`` for a pair at the threshold, even at full depth."""
    match_counts = np.arange(_MINHASHES + 1)
    binomial_coeffs = np.array([float(math.comb(_MINHASHES, k)) for k in match_counts])
    match_pmf = (
        binomial_coeffs
        * threshold**match_counts
        * (1 - threshold) ** (_MINHASHES - match_counts)
    )
    min_fanout, p_extra = divmod(1 / threshold, 1)
    p_collision = np.ones(len(match_counts))
    for _ in range(_LEVELS_PER_STEP * _STEPS):
        p_miss = 1 - p_collision * match_counts / _MINHASHES
        p_collision = 1 - p_miss**min_fanout * (1 - p_extra + p_extra * p_miss)
    return next(
        num_trees
        for num_trees in count(1)
        if match_pmf @ (1 - p_collision) ** num_trees <= 1 - recall
    )


def _expand_nodes(
    batches: Iterable[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Expand each document's ``nodes`` to their descendants one step down. Node ids seed the MinHash sampling.

    Each output row includes the document's ``sketch``, which packs one bit each from a subset of its MinHashes.
    """
    for batch in batches:
        for offset in range(0, len(batch), _ROWS_PER_BATCH):
            docs = batch.slice(offset, _ROWS_PER_BATCH)
            signatures = np.frombuffer(
                b"".join(docs["signature"].to_pylist()), np.uint16
            ).reshape(-1, _MINHASHES)
            nodes = mix64(docs["nodes"].flatten().to_numpy())
            rows = np.repeat(
                np.arange(len(docs)), docs["nodes"].value_lengths().to_numpy()
            )
            for _ in range(_LEVELS_PER_STEP):
                fanouts = (1 / threshold + nodes / 2.0**64).astype(np.int64)
                rows = np.repeat(rows, fanouts)
                seeds = mix64(
                    np.repeat(nodes, fanouts)
                    + concat_ranges(1, fanouts).view(np.uint64)
                )
                nodes = mix64(seeds + signatures[rows, seeds % _MINHASHES])
            sketches = (
                np.packbits(signatures[:, :_SKETCH_BITS] >> 15, axis=1)
                .view(np.int64)
                .ravel()
            )
            member_columns = {
                "doc_id": docs["doc_id"].to_numpy()[rows],
                "sketch": sketches[rows],
            }
            yield pa.record_batch({"node": nodes.view(np.int64)} | member_columns)


def _average_similarity() -> Column:
    """Build an aggregate expression that estimates mean pairwise similarity from the sketches.

    With bits mapped to +1 and -1, the expected product of two sets' corresponding bits equals their similarity.
    """
    sum_of_squares = " + ".join(
        f"pow(2 * sum(bit_get(sketch, {bit})) - count(*), 2)"
        for bit in range(_SKETCH_BITS)
    )
    return expr(
        f"(({sum_of_squares}) / {_SKETCH_BITS} - count(*)) / count(*) / (count(*) - 1)"
    )


def _leaf_groups(
    signatures: DataFrame, threshold: float, num_trees: int, seed: int
) -> DataFrame:
    """Build candidate groups: each leaf member's key and ``load``, with the leaf's minimum id as ``leader``.

    Leaves with the same leader are merged, since most contain the same few documents found by different trees.
    """
    roots = transform(
        sequence(lit(1), lit(num_trees)), lambda tree: xxhash64(lit(seed), tree)
    )
    frontier = repartition_for_parallelism(
        signatures.select("doc_id", "signature")
    ).withColumn("nodes", roots)
    leaves = []
    intermediates = []
    for step in range(1, _STEPS + 1):
        expanded = frontier.mapInArrow(
            partial(_expand_nodes, threshold=threshold),
            "node long, doc_id long, sketch long",
        )
        node_stats = expanded.groupBy("node").agg(
            F.count("*").alias("members"), F.min("doc_id").alias("leader")
        )
        node_stats, max_node_size = materialize_with_metric(
            node_stats.filter("members > 1"), F.max("members")
        )
        assignments = store(skewed_join(expanded, node_stats, ["node"]))
        intermediates += [node_stats, assignments]
        sparse_count = 0
        if step < _STEPS and (max_node_size or 0) > _LEAF_SIZE:
            oversized = assignments.filter(f"members > {_LEAF_SIZE}")
            similarities = oversized.groupBy("node").agg(
                _average_similarity().alias("similarity")
            )
            sparse_nodes = similarities.filter(
                col("similarity") < _DENSE_SHARE * threshold
            ).select("node")
            sparse_nodes, sparse_count = materialize_with_metric(
                sparse_nodes, F.count("*")
            )
        if not sparse_count:
            leaves.append(assignments)
            break
        hot_keys = HotKeys(assignments, ["node"])
        leaves.append(
            skewed_join(assignments, sparse_nodes, ["node"], "left_anti", hot_keys)
        )
        to_expand = skewed_join(
            assignments, sparse_nodes, ["node"], "left_semi", hot_keys
        )
        to_expand = to_expand.groupBy("doc_id").agg(collect_set("node").alias("nodes"))
        frontier = store(
            to_expand.join(signatures.select("doc_id", "signature"), "doc_id")
        )
        intermediates += [sparse_nodes, frontier]
    members = reduce(
        DataFrame.union, [leaf.select("leader", "doc_id") for leaf in leaves]
    ).distinct()
    loads = signatures.select(
        *KEY_COLUMNS, greatest("n_shingles", lit(_LEAST_LOAD)).alias("load")
    )
    groups = store(members.join(loads, "doc_id"))
    release(*intermediates)
    return groups


def _cluster_tile(
    shingle_sets: Sequence[np.ndarray], threshold: Fraction
) -> np.ndarray:
    """Cluster sets by pairwise Jaccard similarity and label each with the lowest index in its component."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    shingles = np.concatenate(shingle_sets)
    sort_indices = np.argsort(shingles, kind="stable")
    is_run_start = run_start_mask(shingles[sort_indices])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    rows = np.repeat(np.arange(len(shingle_sets)), sizes)[sort_indices[is_shared]]
    columns = np.cumsum(is_run_start[is_shared])
    intersections = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    splits = np.flatnonzero(np.diff(columns // _ROWS_PER_BATCH)) + 1
    for batch_rows, batch_columns in zip(
        np.split(rows, splits), np.split(columns % _ROWS_PER_BATCH, splits)
    ):
        incidence = np.zeros(
            (len(shingle_sets), batch_columns.max(initial=0) + 1), np.float32
        )
        incidence[batch_rows, batch_columns] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    adjacency = (
        intersections * threshold.denominator
        >= (sizes[:, None] + sizes - intersections) * threshold.numerator
    )
    roots = np.arange(len(shingle_sets))
    while (
        (min_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1)) != roots
    ).any():
        roots = min_roots[min_roots]
    return roots


def _link_tiles(
    batches: Iterable[pa.RecordBatch], width: int, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Emit at most one edge per tile member, pointing to the minimum id in its component.

    Input rows must be sorted by tile and id.
    """

    def iter_members() -> Iterator[tuple[int, int, np.ndarray]]:
        for chunk in text_chunks(batches):
            shingle_sets = _shingle_sets(chunk["text"].to_pylist(), width)
            yield from zip(
                chunk["tile"].to_pylist(), chunk["doc_id"].to_pylist(), shingle_sets
            )

    def iter_edges() -> Iterator[tuple[int, int]]:
        for _, tile in groupby(iter_members(), itemgetter(0)):
            _, ids, shingle_sets = zip(*tile)
            yield from (
                (doc_id, ids[root])
                for doc_id, root in zip(ids, _cluster_tile(shingle_sets, threshold))
                if ids[root] != doc_id
            )

    for edge_batch in batched(iter_edges(), _ROWS_PER_BATCH):
        yield pa.record_batch(
            [pa.array(endpoints, pa.int64()) for endpoints in zip(*edge_batch)],
            ["doc_id", "root"],
        )


def _block_count(load: Column) -> Column:
    return ceil(load / _BLOCK_LOAD)


def _block(blocks: str, salt: int) -> Column:
    return pmod(xxhash64("leader", *KEY_COLUMNS, lit(salt)), col(blocks))


def _outsider_tiles(large_groups: DataFrame, roots: DataFrame) -> DataFrame:
    """Assign tiles so that each member outside its group's largest component is compared with the whole group."""
    members = store(
        large_groups.join(roots, "doc_id", "left").withColumn(
            "root", coalesce("root", "doc_id")
        )
    )
    component_loads = members.groupBy("leader", "root").agg(F.sum("load").alias("load"))
    group_stats = component_loads.groupBy("leader").agg(
        F.max(struct("load", "root")).root.alias("main"),
        _block_count(F.sum("load") - F.max("load")).alias("outsider_blocks"),
    )
    members = skewed_join(
        members, store(group_stats.filter("outsider_blocks > 0")), ["leader"]
    )

    def block_indices(blocks: str) -> Column:
        return sequence(lit(0), col(blocks) - 1)

    row_block = _block("outsider_blocks", 1)
    column_block = _block("blocks", 0)
    member_tiles = transform(
        block_indices("outsider_blocks"),
        lambda row: xxhash64("leader", row, column_block),
    )
    outsider_tiles = transform(
        block_indices("blocks"), lambda column: xxhash64("leader", row_block, column)
    )
    tiles = when(col("root") == col("main"), member_tiles).otherwise(
        array_union(member_tiles, outsider_tiles)
    )
    return members.select(*KEY_COLUMNS, explode(tiles).alias("tile"))


def _find_duplicate_components(
    texts: DataFrame, groups: DataFrame, copies: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Return the component ``root`` of each non-root document, using exact copies and matches within groups."""

    def join_texts(tiles: DataFrame, source: DataFrame) -> DataFrame:
        return (
            source.select(*KEY_COLUMNS, "text")
            .dropDuplicates(KEY_COLUMNS)
            .join(tiles, KEY_COLUMNS)
        )

    def find_tile_edges(tiled_texts: DataFrame) -> DataFrame:
        link_fn = partial(
            _link_tiles,
            width=width,
            threshold=Fraction(threshold).limit_denominator(10**6),
        )
        return (
            tiled_texts.repartition("tile")
            .sortWithinPartitions("tile", "doc_id")
            .mapInArrow(link_fn, _LINKS)
        )

    block_counts = groups.groupBy("leader").agg(
        _block_count(F.sum("load")).alias("blocks")
    )
    block_counts, max_blocks = materialize_with_metric(
        block_counts.filter("blocks > 1"), F.max("blocks")
    )
    sized_groups = skewed_join(groups, block_counts, ["leader"], "left").fillna(
        {"blocks": 1}
    )
    # Assign each member to two random blocks so that near duplicates merge into one component across blocks.
    tiles = array_distinct(
        array(*[xxhash64("leader", _block("blocks", salt)) for salt in range(2)])
    )
    # This is the only shuffle of all texts. Later tiles read their texts from the stored candidates.
    candidates = store(
        join_texts(
            sized_groups.select(*KEY_COLUMNS, explode(tiles).alias("tile")), texts
        )
    )
    roots = connected_components(find_tile_edges(candidates).union(copies))
    if max_blocks:
        remaining_tiles, assignment_count = materialize_with_metric(
            _outsider_tiles(sized_groups.filter("blocks > 1"), roots), F.count("*")
        )
        if assignment_count:
            roots = connected_components(
                find_tile_edges(join_texts(remaining_tiles, candidates)).union(roots)
            )
    release(candidates)
    return roots


def near_duplicate_groups(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    width: int = SHINGLE_WORDS,
    recall: float = 0.999,
    seed: int = 0,
) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    ASCII letters are lowercased, and a text under ``width`` words forms a single shingle. Adds ``n_shingles``,
    ``component_id`` (the minimum id in the connected component) and ``kept`` (true for the document with that
    id). Every match is verified on the full shingle sets. ``recall`` is a lower bound on the probability that
    a pair at the threshold is compared; it is far higher unless the pair is among many similar documents.

    All rows are returned, and texts are never truncated. Null texts and texts without words match nothing.
    Rows with a null id also match nothing; they are kept and have a null component. Rows that share an id
    are treated as one document, which can match on any of their texts. Other columns pass through unless
    an output column has the same name.
    """
    if not (0.2 <= threshold <= 1 and 0 < recall <= 1 - 1e-9 and width >= 1):
        raise ValueError(
            "The threshold must lie between 0.2 and 1, the recall below 1, and the width above 0"
        )
    texts = select_keyed_texts(docs)
    schema = (
        "doc_id long, variant long, n_shingles long, digest binary, signature binary"
    )
    signatures = store(
        map_chunks(texts, partial(_compute_signatures, width=width), schema)
    )
    eligible = signatures.filter((col("n_shingles") > 0) & (col("doc_id") != NO_ID))
    representative = F.min(struct(*KEY_COLUMNS, "n_shingles", "signature")).alias(
        "first"
    )
    deduplicated = eligible.groupBy("digest").agg(
        representative, F.count("*").alias("copies")
    )
    unique_sets = store(deduplicated.select("digest", "copies", "first.*"))
    duplicate_roots = unique_sets.filter("copies > 1").selectExpr(
        "digest", "doc_id AS root"
    )
    copies = skewed_join(
        eligible.select("digest", "doc_id"), duplicate_roots, ["digest"]
    ).select("doc_id", "root")

    groups = _leaf_groups(
        unique_sets, threshold, trees_for_recall(threshold, recall), seed
    )
    roots = _find_duplicate_components(texts, groups, copies, width, threshold)
    annotations = (
        signatures.select(*KEY_COLUMNS, "n_shingles")
        .distinct()
        .join(roots, "doc_id", "left")
    )
    component_id = coalesce("root", nullif("doc_id", lit(NO_ID))).alias("component_id")
    annotations = store(
        annotations.select(
            *KEY_COLUMNS, "n_shingles", component_id, isnull("root").alias("kept")
        )
    )
    release(signatures, unique_sets, groups)
    return join_annotations(docs, annotations)

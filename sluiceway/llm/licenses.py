"""Detect license texts and notices by Dice coefficient over word bigrams, using only DataFrame operations.

A license can appear anywhere in a document, so each template is compared with three kinds of *passage*:

- every sequence of consecutive lines or sentences within the template's maximum match length,
- every sliding window with the template's word count, which also catches matches in mid-sentence,
- every line, every paragraph and the full text, even if repetition makes them exceed that maximum.

Shorter sentence fragments are excluded, since "This work is licensed under the" would match many notices.

Two sets with a coefficient of at least t differ in size by a factor of at most (2 - t) / t, and overlap in at
least t / (2 - t) of either set. Documents, and then passages, are prefiltered on this overlap before scoring.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_repeat,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    expr,
    flatten,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from sluiceway.llm.corpus import KEY_COLUMNS, join_annotations, let, row_key
from sluiceway.llm.license_templates import TEMPLATES
from sluiceway.operators.sizes import repartition_for_parallelism
from sluiceway.workspace import materialize, materialize_measuring

# Limits the broadcast size, which is a few numbers per template word.
MAX_TEMPLATE_CHARS = 10_000_000

# Matches the start of a copyright line, whose holder and year vary between copies of a license.
_COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\p{N}\n]{0,8}(?:copyright *(?:\(c\)|©|\d{4})|\(c\) *\d{4}|©)"
)

# Equivalent spellings to normalize before matching.
_SPELLING_REPLACEMENTS = {"licenc": "licens", "https:": "http:"}

_WORD = r"[\p{L}\p{N}]+"
_WORD_SEPARATOR = r"[^\p{L}\p{N}]+"

# Patterns in a word separator that end each segment type. A line without words ends a paragraph.
_BOUNDARY_PATTERNS = {
    "sentences": r"[\n。！？]|[.!?][^\s.!?]*\s",
    "lines": r"\n",
    "paragraphs": r"\n[^\n]*\n",
}

# Tolerance so that floating-point rounding does not exclude a size exactly on a bound.
_EPSILON = 1e-9


def _normalize_text(text: Column, prefix_patterns: Sequence[str] = ()) -> Column:
    """Lowercase the text, normalize spellings and strip copyright lines.

    Stripping stops early at "all rights reserved" or at any of the template ``prefix_patterns``.
    """
    normalized = lower(coalesce(text, lit("")))
    for variant, canonical in _SPELLING_REPLACEMENTS.items():
        normalized = replace(normalized, lit(variant), lit(canonical))
    return regexp_replace(
        normalized,
        f"{_COPYRIGHT_LINE}.*?(?={'|'.join(['all rights reserved', *prefix_patterns, '$'])})",
        "",
    )


def _words(text: Column | str) -> Column:
    return regexp_extract_all(text, lit(_WORD), 0)


def _bigrams(words: Column) -> Column:
    """Hash each pair of adjacent words."""
    return transform(
        F.slice(words, 2, size(words)), lambda word, i: xxhash64(words[i], word)
    )


def _with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a generator so each is evaluated once, however many filters and lambdas reference it."""
    return rows.select(
        "*",
        inline(
            array(struct(*[column.alias(name) for name, column in columns.items()]))
        ),
    )


def _prepare_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]], threshold: float
) -> tuple[DataFrame, Row]:
    """Return one row per template, plus the bigram vocabulary and the patterns of the templates' first words.

    Each row has the ``license``, word count (``width``) and distinct bigrams (``wanted``). A match must share
    at least ``fewest`` of these bigrams and, excluding repetition, have at most ``widest`` words.
    """
    if not 0 < sum(len(text) for _, text in templates) <= MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"Templates must have between 1 and {MAX_TEMPLATE_CHARS} characters together"
        )
    raw_templates = spark.range(1).select(
        explode(lit([list(pair) for pair in templates])).alias("pair")
    )
    tokenized = _with_columns_evaluated_once(
        raw_templates, words=_words(_normalize_text(col("pair")[1]))
    ).filter(size("words") > 1)
    min_overlap_ratio = threshold / (2 - threshold) - _EPSILON
    template_bigrams = array_distinct(_bigrams(col("words")))
    prepared_templates = tokenized.select(
        col("pair")[0].alias("license"),
        size("words").alias("width"),
        template_bigrams.alias("wanted"),
        ceil(size(template_bigrams) * min_overlap_ratio).alias("fewest"),
        (floor((size("words") - 1) / min_overlap_ratio) + 1)
        .cast("int")
        .alias("widest"),
        array_join(F.slice("words", 1, 3), _WORD_SEPARATOR).alias("opening"),
    )
    vocabulary = array_distinct(flatten(collect_list("wanted")))
    return materialize_measuring(
        prepared_templates, struct(vocabulary, collect_set("opening"))
    )


def _segment_boundaries(separators: Column, pattern: str) -> Column:
    """Return the word offsets of the text's start, each separator matching ``pattern``, and the text's end."""
    offsets = transform(
        separators,
        lambda sep, i: when(
            (i == 0) | (i == size(separators) - 1) | sep.rlike(pattern), i
        ),
    )
    return F.filter(offsets, lambda offset: offset.isNotNull())


def _boundaries_to_spans(bounds: Column) -> Column:
    """Convert consecutive boundaries to (``start``, ``stop``) spans."""
    return transform(
        F.slice(bounds, 2, size(bounds)), lambda stop, i: _span(bounds[i], stop)
    )


def _span(start: Column, stop: Column) -> Column:
    return struct(start.alias("start"), stop.alias("stop"))


def _with_bigram_hits(pairs: DataFrame) -> DataFrame:
    """Add ``hits`` (positions of template bigrams in the text) and ``hits_before`` (hit count before each word)."""
    hits_sql = "filter(known_places, place -> array_contains(wanted, bigrams[place]))"
    spans = let(
        expr(
            "concat(array(0), transform(hits, place -> place + 1), array(size(bigrams) + 1))"
        ),
        _boundaries_to_spans,
    )
    cumulative_counts = transform(
        spans,
        lambda span, num_hits: array_repeat(num_hits, span["stop"] - span["start"]),
    )
    return _with_columns_evaluated_once(
        _with_columns_evaluated_once(pairs, hits=expr(hits_sql)),
        hits_before=flatten(cumulative_counts),
    )


def _candidate_passages() -> Column:
    """Return the word spans of passages with enough bigram hits to potentially match the template."""
    num_words = size("hits_before")
    width = col("width")
    max_width = col("widest")
    sentences = col("sentences")

    def has_enough_hits(start: Column, stop: Column) -> Column:
        return get("hits_before", stop - 1) - get("hits_before", start) >= col("fewest")

    def build_sentence_spans(start: Column, index: Column) -> Column:
        max_stop = least(start + max_width, num_words)
        stops = F.filter(
            F.slice(sentences, index + 2, max_width), lambda stop: stop <= max_stop
        )
        spans = transform(stops, lambda stop: _span(start, stop))
        return when(has_enough_hits(start, max_stop), spans).otherwise(array())

    window_starts = F.filter(
        sequence(lit(0), num_words - 1),
        lambda start: has_enough_hits(start, start + width),
    )
    passages = concat(
        flatten(transform(sentences, build_sentence_spans)),
        transform(window_starts, lambda start: _span(start, start + width)),
        *[
            _boundaries_to_spans(bounds)
            for bounds in (col("lines"), col("paragraphs"), array(lit(0), num_words))
        ],
    )
    return F.filter(
        passages, lambda passage: has_enough_hits(passage["start"], passage["stop"])
    )


def _score_passage(passage: Column) -> Column:
    """Compute a passage's ``dice`` score and the positions of its ``first`` and ``last`` template bigram."""
    start = passage["start"]
    stop = passage["stop"]
    hits = col("hits")
    hits_before = col("hits_before")
    dice = let(
        array_distinct(F.slice("bigrams", start + 1, stop - start - 1)),
        lambda bigrams: 2
        * size(array_intersect(bigrams, "wanted"))
        / (size(bigrams) + size("wanted")),
    )
    return struct(
        dice.alias("dice"),
        hits[hits_before[start]].alias("first"),
        hits[hits_before[stop - 1] - 1].alias("last"),
    )


def _add_unless_covered(closer: Column, match: Column) -> Column:
    """Append ``match`` to the higher-ranked matches in ``closer``, unless they cover at least half of its span."""

    def overlap_length(other: Column) -> Column:
        first = greatest(match["first"], other["first"])
        last = least(match["last"], other["last"])
        return greatest(last - first + 1, lit(0))

    total_overlap = aggregate(
        closer, lit(0), lambda acc, other: acc + overlap_length(other)
    )
    return when(2 * total_overlap > match["last"] - match["first"], closer).otherwise(
        concat(closer, array(match))
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Find passages whose Dice coefficient with any (license, text) pair in ``templates`` is at least ``threshold``.

    Matching ignores case, punctuation, line breaks and copyright lines. A match is suppressed if higher-ranked
    matches cover at least half of it, so similar licenses are not reported for the same passage. Adds
    ``licenses`` (a sorted array of all detected licenses) and the best match's ``license`` and ``dice`` (both
    null if nothing matches). Ties are broken by license name, ascending.

    All rows are returned. Each is scored independently on its full text, and only matches are shuffled.
    Null and empty texts have no license, and ids may be null or duplicated. Other columns pass through
    unless an output column has the same name.
    """
    if not 0.5 <= threshold <= 1:
        raise ValueError("The threshold must lie between 0.5 and 1")
    prepared_templates, (vocabulary, prefix_patterns) = _prepare_templates(
        docs.sparkSession, templates, threshold
    )
    texts = repartition_for_parallelism(
        docs.select("doc_id", "text"), by="text"
    ).select(*row_key(), "text")
    texts = _with_columns_evaluated_once(
        texts, plain=_normalize_text(col("text"), prefix_patterns)
    )
    texts = _with_columns_evaluated_once(texts, bigrams=let(_words("plain"), _bigrams))
    in_vocabulary = (
        f"bigram IN ({', '.join(f'{bigram}L' for bigram in vocabulary or [0])})"
    )
    texts = _with_columns_evaluated_once(
        texts, known=expr(f"array_distinct(filter(bigrams, bigram -> {in_vocabulary}))")
    )

    has_min_overlap = expr(
        "size(known) >= fewest AND size(array_intersect(wanted, known)) >= fewest"
    )
    candidates = texts.filter(size("known") > 0).join(
        broadcast(prepared_templates), has_min_overlap, "semi"
    )
    candidates = _with_columns_evaluated_once(
        _with_columns_evaluated_once(candidates, gaps=split("plain", _WORD)),
        known_places=expr(
            f"array_compact(transform(bigrams, (bigram, place) -> if({in_vocabulary}, place, NULL)))"
        ),
        **{
            unit: _segment_boundaries(col("gaps"), pattern)
            for unit, pattern in _BOUNDARY_PATTERNS.items()
        },
    )
    pairs = _with_bigram_hits(
        candidates.join(broadcast(prepared_templates), has_min_overlap)
    )
    matching_passages = F.filter(
        transform(_candidate_passages(), _score_passage),
        lambda passage: passage["dice"] >= threshold,
    )
    matches = pairs.select(*KEY_COLUMNS, "license", inline(matching_passages))

    ranking_expr = expr(
        "sort_array(collect_set(struct(-dice AS distance, license, first, last)))"
    )
    ranked = col("ranked")
    accepted_matches = aggregate(ranked, F.slice(ranked, 1, 0), _add_unless_covered)
    annotations = matches.groupBy(*KEY_COLUMNS).agg(ranking_expr.alias("ranked"))
    annotations = annotations.select(
        *KEY_COLUMNS,
        sort_array(array_distinct(accepted_matches["license"])).alias("licenses"),
        ranked[0]["license"].alias("license"),
        (-ranked[0]["distance"]).alias("dice"),
    )
    return join_annotations(docs, materialize(annotations)).withColumn(
        "licenses", coalesce("licenses", array())
    )

"""Mix sources to target weights with entropy balancing, using only DataFrame operations.

Among all sampling rates that give each source its target word count, entropy balancing selects those with
the lowest KL divergence from sampling every document once. The rates have the form ``exp(tilt * size)``,
capped at the maximum number of copies, with one ``tilt`` per source that minimizes the convex dual.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    exp,
    explode,
    expr,
    floor,
    isnan,
    least,
    lit,
    log,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from sluiceway.llm.corpus import KEY_COLUMNS, WORD_PATTERN, join_annotations, row_key
from sluiceway.operators.joins import skewed_join
from sluiceway.operators.ordered import running_total
from sluiceway.operators.sizes import repartition_for_parallelism
from sluiceway.workspace import materialize, materialize_measuring, release

# Newton's method stops within this relative tolerance of each target, or half a word. Rounding covers the rest.
_TOLERANCE = 1e-6
_MAX_NEWTON_STEPS = 100


def _compute_target_sizes(
    sizes: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Compute each group's ``source_size`` and ``target``, iteratively redistributing any excess over a group's cap."""
    sources = (
        sizes.groupBy("group")
        .agg(F.sum("words").alias("source_size"))
        .join(weights, "group", "left")
    )
    sources, total_words = materialize_measuring(
        sources.fillna({"weight": 0}), F.sum("source_size")
    )
    cap = col("source_size") * float(max_copies)
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (weight * words_per_weight >= cap)
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, weight))
        ).first()
        next_words_per_weight = (
            (share * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_words_per_weight <= words_per_weight:
            return sources.select(
                "group",
                "source_size",
                least(cap, weight * words_per_weight).alias("target"),
            )
        words_per_weight = next_words_per_weight


@dataclass(frozen=True)
class _SamplingRates:
    """Sampling rate expressions for rows with a ``size`` and their source's ``target``, ``tilt`` and ``scale``."""

    most_copies: int
    size_power: float

    def feature(self) -> Column:
        return F.pow("size", self.size_power) / col("scale")

    def rate(self) -> Column:
        return (
            when((col("target") == 0) | (col("size") == 0), 0.0)
            .when(
                col("target") >= self.most_copies * col("source_size"),
                float(self.most_copies),
            )
            .otherwise(
                least(exp(col("tilt") * self.feature()), lit(float(self.most_copies)))
            )
        )


def _solve_dual(
    sizes: DataFrame, targets: DataFrame, rates: _SamplingRates
) -> DataFrame:
    """Add a ``tilt`` column to the targets, solving for all sources at once with Newton's method.

    Each iteration aggregates the dual's gradient and curvature over the size histogram. ``low`` and ``high``
    bracket the solution, and the solver falls back to bisection when a Newton step would leave the bracket.
    """
    histogram = materialize(
        sizes.filter("size > 0")
        .groupBy("group", "size")
        .agg(F.sum("words").alias("words"))
    )
    raw_feature = F.pow("size", rates.size_power)
    words = col("words")
    weighted_mean = F.sum(words * raw_feature) / F.sum(words)
    scales = histogram.groupBy("group").agg(
        weighted_mean.alias("scale"), F.min(raw_feature).alias("least")
    )
    log_rate = zeroifnull(log(try_divide("target", "source_size")))
    scale_ratio = col("scale") / col("least")
    bounds = {
        "tilt": log_rate,
        "low": -F.abs(log_rate) * scale_ratio - 1,
        "high": math.log(rates.most_copies) * scale_ratio + 1,
    }
    state = materialize(
        targets.join(scales, "group", "left").withColumns(bounds).drop("least")
    )

    fixed_columns = ["group", "source_size", "target", "scale"]
    expected_words = words * rates.rate()
    gradient = (zeroifnull(F.sum(expected_words)) - col("target")).alias("gradient")
    curvature = F.sum(
        when(rates.rate() < rates.most_copies, expected_words * rates.feature())
    ).alias("curvature")
    for _ in range(_MAX_NEWTON_STEPS):
        derivatives = (
            state.join(histogram, "group", "left")
            .groupBy(*fixed_columns, *bounds)
            .agg(gradient, curvature)
        )
        bracketed = derivatives.selectExpr(
            *fixed_columns,
            "tilt",
            "if(gradient < 0, tilt, low) AS low",
            "if(gradient > 0, tilt, high) AS high",
            "tilt - try_divide(gradient, curvature) AS newton",
            f"abs(gradient) > greatest(0.5D, {_TOLERANCE} * target) AS is_off",
        )
        tilt = "if(is_off, if(newton > low AND newton < high, newton, (low + high) / 2), tilt)"
        next_state, num_unconverged = materialize_measuring(
            bracketed.withColumn("tilt", expr(tilt)), count_if("is_off")
        )
        release(state)
        state = next_state
        if not num_unconverged:
            release(histogram)
            return state.select(*fixed_columns, "tilt")
    raise ArithmeticError(f"The rates did not converge in {_MAX_NEWTON_STEPS} steps")


def _with_word_deficit(plan: DataFrame) -> DataFrame:
    """Add ``lacking``, the number of words each row's source still needs to reach its target."""
    deficits = plan.groupBy("group").agg(
        expr("max(target) - sum(copies * words) AS lacking")
    )
    return skewed_join(plan, materialize(deficits), ["group"])


def _round_up_by_priority(plan: DataFrame) -> DataFrame:
    """Round up documents that fit their source's word deficit, in ``priority`` order, while the running total fits."""
    queue = _with_word_deficit(plan).withColumn(
        "offered", expr("if(copies < rate AND words <= lacking, words, 0)")
    )
    queue = running_total(
        queue, ["group"], ["priority", *KEY_COLUMNS], "offered", "so_far"
    )
    copies = expr("copies + int(offered > 0 AND so_far <= lacking)")
    return materialize(queue.withColumn("copies", copies).select(*plan.columns))


def _round_up_closest(plan: DataFrame) -> DataFrame:
    """Round up the document that brings each source closest to its target, if any reduces the error."""
    candidates = _with_word_deficit(plan).filter(
        "copies < rate AND words < 2 * lacking"
    )
    distance = expr("abs(words - lacking)")
    closest = candidates.groupBy("group").agg(
        F.min(struct(distance, "priority", *KEY_COLUMNS)).alias("best")
    )
    selected = materialize(
        closest.selectExpr("best.doc_id", "best.variant", "1 AS extra")
    )
    return plan.join(selected, KEY_COLUMNS, "left").withColumn(
        "copies", expr("copies + coalesce(extra, 0)")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    source_col: str = "source",
    share: float = 1.0,
    max_copies: int = 3,
    size_power: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Compute per-document copy counts that allocate ``share`` of all words across sources by ``weights``.

    ``weights`` has the source column and ``weight``. No document is sampled more than ``max_copies`` times;
    a source's shortfall is redistributed to the others by weight. Adds ``size`` in words, the source's
    ``source_size`` and ``target``, the sampling ``rate``, and ``copies``, the rate rounded down or up.
    Pareto sampling selects documents to round up until the source's target is met, so the rounding error is
    less than one document and the result depends only on ``seed`` and row content.

    Rates are exponentially tilted by ``size ** size_power``. A power of 1 affects the fewest documents, because
    long ones absorb most of the change; 0 preserves each source's length distribution.

    All rows are returned, and texts are never truncated. Null texts, texts without words and sources without
    a positive weight get zero copies. A null source is treated as a separate source, and ids may be null.
    Duplicate rows are all counted and get the same number of copies. Other columns pass through unless
    their names collide with the added columns.
    """
    if share < 0 or max_copies < 1:
        raise ValueError(
            "The share must not be negative, and at least one copy must be allowed"
        )
    # Wrap the source in an array for a null-safe join key: arrays containing null compare equal, bare nulls do not.
    group = array(col(source_col).cast("string")).alias("group")
    size = (
        zeroifnull(regexp_count("text", lit(WORD_PATTERN))).cast("long").alias("size")
    )
    sizes = repartition_for_parallelism(
        docs.select("doc_id", "text", source_col), by="text"
    ).select(*row_key([source_col]), group, size)
    sizes = materialize(
        sizes.groupBy(*KEY_COLUMNS, "group", "size").agg(F.sum("size").alias("words"))
    )
    valid_weights = weights.filter((col("weight") > 0) & ~isnan("weight"))
    group_weights = valid_weights.groupBy(group).agg(
        F.sum("weight").cast("double").alias("weight")
    )

    rates = _SamplingRates(max_copies, size_power)
    tilts = _solve_dual(
        sizes, _compute_target_sizes(sizes, group_weights, share, max_copies), rates
    )
    uniform = shiftrightunsigned(xxhash64(*KEY_COLUMNS, lit(seed)), 11) / 2.0**53
    fraction = col("rate") % 1
    # Round the rates because their low-order bits depend on Spark's nondeterministic summation order.
    plan = (
        skewed_join(sizes, tilts, ["group"])
        .withColumn("rate", F.round(rates.rate(), 9))
        .drop("scale", "tilt")
    )
    plan = plan.withColumns(
        {
            "copies": floor("rate").cast("int"),
            "priority": try_divide(uniform * (1 - fraction), fraction * (1 - uniform)),
        }
    )
    # A long document can end the first pass early. The second pass skips documents that no longer fit.
    rounded = _round_up_closest(_round_up_by_priority(_round_up_by_priority(plan)))
    return join_annotations(
        docs,
        rounded.select(*KEY_COLUMNS, "size", "source_size", "target", "rate", "copies"),
        [source_col],
    )


def replicate_rows(plan: DataFrame) -> DataFrame:
    """Repeat each row of a mix plan ``copies`` times, adding a zero-based ``copy`` index."""
    return plan.filter("copies > 0").withColumn(
        "copy", explode(sequence(lit(0), col("copies") - 1))
    )

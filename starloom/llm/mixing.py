"""Mix sources to target weights using Pareto order sampling.

Each source gets a target size and is first replicated in full as many times as fit. The remainder
is sampled without replacement, following Rosén, "On Sampling with Probability
Proportional to Size" (JSPI 1997): a document with inclusion probability ``p`` and a uniform draw
``u`` is ranked by ``(u / (1 - u)) / (p / (1 - p))``, and the lowest ranks are selected.

The sample size is fixed in advance, in units of ``size``: the cutoff is the rank whose cumulative
size is closest to it. With a size of 1 per document, this is standard fixed-size sampling.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    exp,
    explode,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    log,
    nanvl,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from starloom.llm.frames import (
    never_broadcast,
    deduplicate_by_id,
    settle,
    total,
    deterministic_uniform,
)
from starloom.llm.words import word_count
from starloom.operators.joins import join_lookup
from starloom.operators.numbering import number_rows
from starloom.sources.scratch import work_folder

# Bins per unit of log-preference. Preferences in the same bin are capped at probability 1 together.
_PREFERENCE_STEPS = 64
# Keeps the odds finite for a document with probability 1, while still ranking it first.
_MAX_PROBABILITY = 1 - 2.0**-50


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Column:
    """Return an expression that looks up each source's weight by name."""
    cases = (
        when(col("source").eqNullSafe(name), float(w)) for name, w in weights.items()
    )
    return coalesce(*cases, lit(float(default)))


def cycling_weights(weights: Sequence[float]) -> Column:
    """Assign ``weights`` to sources round-robin, in code point order with nulls last."""
    index = (col("source_place") % len(weights)).cast("int")
    return get(lit([float(weight) for weight in weights]), index)


def plan_mix(
    docs: DataFrame,
    weight: Column,
    *,
    share: float = 1.0,
    max_copies: int = 3,
    size: Column | None = None,
    preference: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies``.

    ``weight`` is an expression over each source's ``source``, ``source_size`` and ``source_place``
    (zero-based, in code point order with nulls last). The fraction ``share`` of the total size is
    allocated by weight across any number of sources. Each target is capped at ``max_copies`` times
    the source size, and the excess is redistributed to the other sources by weight. Each source
    ends up within half a document of its target.

    ``size`` defaults to the document's word count. Inclusion probabilities are proportional to
    ``preference`` (by default the square root of the size) and capped at 1. Sampling is
    deterministic given the ids and ``seed``, regardless of row order or partitioning.

    A null source forms its own group. Null, NaN or negative weights, and null or negative sizes,
    are treated as 0. A document of size 0 appears only in full copies of its source, and documents
    without a positive preference are sampled last.
    Rows with a null ``doc_id`` are dropped, and the rest are deduplicated by id, keeping the
    greatest ``text``.
    """
    if share < 0 or max_copies < 1:
        raise ValueError("share must not be negative, and max_copies must be positive")
    size = greatest((word_count() if size is None else size).cast("long"), lit(0))
    preference_cols = (
        [] if preference is None else [preference.cast("double").alias("preference")]
    )
    doc_sizes = deduplicate_by_id(docs, "doc_id", "text").select(
        "doc_id", struct("source").alias("key"), size.alias("size"), *preference_cols
    )
    with work_folder(docs.sparkSession) as work:
        clamped = greatest(
            "preference" if preference_cols else sqrt("size"), lit(1e-100)
        )
        doc_sizes = settle(doc_sizes, work).withColumn(
            "preference", nanvl(clamped, lit(1e-100))
        )
        sources = _with_scales(
            doc_sizes,
            _compute_source_targets(doc_sizes, weight, share, max_copies, work),
        )
        ranked = settle(
            _with_pareto_rank(
                join_lookup(doc_sizes, settle(sources, work), ["key"]), seed
            ),
            work,
        )
        copies = col("whole") + _is_sampled(col("rank"), col("last_rank")).cast("long")
        plan = join_lookup(
            ranked, settle(_find_cutoff_ranks(ranked, work), work), ["key"], "left"
        )
        columns = (
            "doc_id",
            "key.source",
            "size",
            "source_size",
            "target",
            copies.alias("copies"),
        )
        return settle(plan.select(*columns))


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each document ``copies`` times according to ``plan``, preserving all columns."""
    docs = deduplicate_by_id(docs, "doc_id", "text")
    rows = docs.select("doc_id", struct("*").alias("row"))
    copy_counts = never_broadcast(plan.filter("copies > 0").select("doc_id", "copies"))
    selected = rows.join(copy_counts, "doc_id")
    return selected.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def _compute_source_targets(
    doc_sizes: DataFrame, weight: Column, share: float, max_copies: int, work: str
) -> DataFrame:
    """Split each source's ``target`` into full copies (``whole``) and a remainder (``rest``)."""
    sources = doc_sizes.groupBy("key").agg(
        F.sum("size").alias("source_size"), count("*").alias("n")
    )
    sources = sources.select("*", "key.source", isnull("key.source").alias("unnamed"))
    sources = number_rows(sources, "source_place", -1, ["unnamed", "source"], work)
    zero = lit(0.0)
    sources = sources.withColumn(
        "weight", greatest(nanvl(weight.cast("double"), zero), zero)
    )
    size = col("source_size")
    rate = _solve_target_per_weight(
        sources, share * total(sources, size), max_copies * size
    )
    sources = sources.withColumn(
        "target", least(rate * col("weight"), max_copies * size)
    )
    full_copies = coalesce(floor(try_divide("target", size)), lit(0))
    remainder = col("target") - full_copies * size
    return sources.select(
        "key", "n", size, "target", full_copies.alias("whole"), remainder.alias("rest")
    )


def _solve_target_per_weight(
    sources: DataFrame, total_target: float, cap: Column
) -> float:
    """Solve for the size per unit of ``weight`` at which capped targets sum to ``total_target``.

    Each iteration redistributes the excess from capped sources. This is Newton's method on a
    concave function, so it converges in a few iterations regardless of the number of sources.
    """
    rate, weight = 0.0, col("weight")
    while True:
        is_capped = cap <= rate * weight
        sums = sources.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, weight))
        ).first()
        capped_size, uncapped_weight = (amount or 0 for amount in sums)
        if (
            not uncapped_weight
            or (total_target - capped_size) / uncapped_weight <= rate
        ):
            return rate
        rate = (total_target - capped_size) / uncapped_weight


def _with_scales(doc_sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Add each source's ``scale`` for the inclusion probabilities ``min(1, scale * preference)``.

    The scale is chosen so that the expected sample size matches ``rest``.
    """
    log_bin = floor(log("preference") * _PREFERENCE_STEPS).alias("step")
    bins = doc_sizes.groupBy("key", log_bin).agg(F.sum("size").alias("size"))
    mass = col("size") * exp((col("step") + 0.5) / _PREFERENCE_STEPS)
    # Each bin's candidate assumes that all higher bins have probability 1. A wrong assumption
    # underestimates the scale, so take the maximum.
    desc_window = Window.partitionBy("key").orderBy(desc("step"))
    remaining_mass = F.sum(mass).over(Window.partitionBy("key").orderBy("step"))
    scale = try_divide(
        col("rest") - _exclusive_running_sum("size", desc_window), remaining_mass
    )
    candidates = bins.join(sources, "key").withColumn("scale", scale)
    return candidates.groupBy(*sources.columns).agg(F.max("scale").alias("scale"))


def _with_pareto_rank(docs: DataFrame, seed: int) -> DataFrame:
    """Add the Pareto ``rank``, with ties broken by id, and a ``bin`` that groups similar ranks.

    Bin resolution scales with the square root of the source's document count, so both the number
    of bins and the size of each bin grow sublinearly.
    """
    prob = least(col("scale") * col("preference"), lit(_MAX_PROBABILITY))
    draw = deterministic_uniform(lit(seed), col("doc_id"))
    log_odds = log(draw / (1 - draw)) - log(prob / (1 - prob))
    log_odds = when((col("rest") > 0) & (col("size") > 0), log_odds)
    rank = when(log_odds.isNotNull(), struct(log_odds.alias("odds"), "doc_id"))
    return docs.withColumns({"rank": rank, "bin": floor(log_odds * sqrt("n") / 8)})


def _find_cutoff_ranks(ranked: DataFrame, work: str) -> DataFrame:
    """Find each source's sampling cutoff (``last_rank``), sorting only the bin that contains it."""
    bins = (
        ranked.dropna(subset="bin")
        .groupBy("key", "rest", "bin")
        .agg(F.sum("size").alias("sum"))
    )
    bins = bins.withColumn(
        "before",
        _exclusive_running_sum("sum", Window.partitionBy("key").orderBy("bin")),
    )
    sampled_bins = bins.filter(col("before") < col("rest")).groupBy("key")
    cutoff_bins = sampled_bins.agg(
        F.max("bin").alias("bin"), F.max("before").alias("before")
    )
    candidates = join_lookup(ranked, settle(cutoff_bins, work), ["key", "bin"])
    size_before = col("before") + _exclusive_running_sum(
        "size", Window.partitionBy("key").orderBy("rank")
    )
    candidates = candidates.withColumn("before", size_before).filter(
        col("before") < col("rest")
    )
    is_included = col("before") + col("size") / 2 < col("rest")
    cutoff = F.max(struct("rank", is_included.alias("included")))
    return candidates.groupBy("key").agg(cutoff.alias("last_rank"))


def _is_sampled(rank: Column, cutoff: Column) -> Column:
    within_cutoff = (rank < cutoff["rank"]) | (
        (rank == cutoff["rank"]) & cutoff["included"]
    )
    return coalesce(within_cutoff, lit(False))


def _exclusive_running_sum(column: Column | str, window: WindowSpec) -> Column:
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(column).over(preceding_rows), lit(0))

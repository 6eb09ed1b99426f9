"""Approximate reports that shuffle fixed-size sketches instead of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    split,
    trunc,
)

from starloom.functions.faults import all_not_null
from starloom.functions.measures import is_failure, is_success, sums
from starloom.functions.names import PLACE_SEPARATOR
from starloom.operators.attempts import filter_countable
from starloom.operators.joins import join_dimensions
from starloom.schema import FACT, FAILURES, MEASURES, PLATFORM, SUCCESSES
from starloom.sources.tables import Tables

# 2**14 registers give a standard error of 0.8%, so a 5% error is six standard deviations away.
_HLL_REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# Pre-merge the per-partition sketches in this many groups so that no single task merges them all.
_MERGE_GROUPS = 256


def platform_reach(log: DataFrame) -> DataFrame:
    """Count successes and estimate distinct places per platform, by month and overall.

    Overall rows have a null month. They use the union of the monthly sketches, so the log is
    scanned only once.
    """
    platform_col = "nombre_plataforma"
    month_col = "month_start"
    return (
        filter_countable(log)
        .filter(is_success())
        .groupBy(platform_col, trunc("fecha", "month").alias(month_col))
        .agg(
            count("*").alias("successes"),
            hll_sketch_agg("localidad", _HLL_REGISTER_BITS).alias("sketch"),
        )
        .groupingSets(
            [[platform_col, month_col], [platform_col]], platform_col, month_col
        )
        .agg(
            *sums("successes"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("places"),
        )
    )


def attempt_quantiles(tables: Tables) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of attempts per fact for each platform."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    attempts = col(SUCCESSES) + col(FAILURES)
    estimates = percentile_approx(
        attempts, list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        join_dimensions(
            tables[FACT.name].filter(all_not_null(*MEASURES)), tables, [PLATFORM]
        )
        .groupBy("nombre_plataforma")
        .agg(
            count("*").alias("facts"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def failure_hotspots(log: DataFrame, share_denominator: int = 1000) -> DataFrame:
    """Find the (place, platform) pairs with at least ``1 / share_denominator`` of all failures.

    A frequent-items sketch avoids shuffling the pairs. It never undercounts, and with ten counters
    per possible hotspot it overcounts by at most 27% of the reporting threshold. There are
    therefore no false negatives, and any false positive is close to the threshold.
    """
    max_items_tracked = 10 * share_denominator
    # A valid place contains the separator exactly once, so the second one precedes the platform.
    pair_key = concat_ws(PLACE_SEPARATOR, "localidad", "nombre_plataforma")
    key_parts = split("item", PLACE_SEPARATOR, 3)
    merged_sketch_sql = f"approx_top_k_combine(sketch, {max_items_tracked})"
    return (
        filter_countable(log)
        .filter(is_failure())
        .select(
            pair_key.alias("pair"),
            (spark_partition_id() % _MERGE_GROUPS).alias("group"),
        )
        .groupBy("group")
        .agg(
            count("*").alias("all_failures"),
            expr(f"approx_top_k_accumulate(pair, {max_items_tracked})").alias("sketch"),
        )
        # Group by a constant: without a key, Spark would run the combine on empty partitions too.
        .groupBy(lit(True))
        .agg(
            *sums("all_failures"),
            expr(
                f"approx_top_k_estimate({merged_sketch_sql}, {max_items_tracked})"
            ).alias("frequent"),
        )
        .select("all_failures", inline("frequent"))
        .filter(col("count") * share_denominator >= col("all_failures"))
        .select(
            key_parts[0].alias("ciudad"),
            key_parts[1].alias("provincia"),
            key_parts[2].alias("nombre_plataforma"),
            col("count").alias("failures"),
        )
    )

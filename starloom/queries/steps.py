"""Individual load and report steps, for tracing an unexpected result to its source.

Each query applies one transformation to full tables and returns the intermediate result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, isnotnull, when

from starloom.functions import dates, measures, names
from starloom.functions.faults import all_not_null
from starloom.operators import attempts, dimensions, facts, joins, numbering, ranking
from starloom.plans.extract import write_extract
from starloom.queries.trial import (
    create_empty_store,
    read_log,
    read_staged,
    create_store_with_tables,
)
from starloom.reports import status, warehouse
from starloom.schema import (
    DEVICE,
    FACT,
    FACT_KEY,
    FAILURES,
    FLAG,
    GRAIN,
    MEASURES,
    INCOMING_PLACES,
    PLACE,
    PLATFORM,
    SUCCESSES,
    TIME,
    Dimension,
)
from starloom.sources.tables import TableFolder


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fact table from a store snapshot."""
    return create_store_with_tables(spark, data_dir, [FACT]).snapshot()[FACT.name]


def append_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming places to the dimension without validation, matching columns by name."""
    with create_store_with_tables(spark, data_dir, [PLACE]).publish() as txn:
        txn.append(PLACE.name, TableFolder(spark, data_dir)[INCOMING_PLACES.name])
    return txn[PLACE.name]


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged rows to a CSV extract and return them as read back from it."""
    with create_empty_store(spark).publish() as txn:
        return write_extract(txn, read_staged(spark, data_dir))


def reload_staged_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum successes per fact key from the CSV extract, as an additive load does."""
    return facts.total_per_key(export_csv(spark, data_dir), SUCCESSES)


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each log row's date string, returning null for invalid dates."""
    parsed_date = dates.parse_date(col("fecha"))
    return read_log(spark, data_dir).select("seq", "fecha", parsed_date.alias("day"))


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day, month, year and quarter of each well-formed row."""
    return _read_normalized_log(spark, data_dir).select("seq", "fecha", *TIME.values)


def split_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each place into city and province, dropping rows with more than two parts."""
    place = col("localidad")
    parts = names.city_of(place).alias("ciudad"), names.province_of(place).alias(
        "provincia"
    )
    valid_df = read_log(spark, data_dir).filter(
        place.isNull() | ~names.has_extra_parts(place)
    )
    return valid_df.select("seq", place, *parts)


def cast_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each well-formed row's flag and its string form used by the platform dimension."""
    return _read_normalized_log(spark, data_dir).select("seq", FLAG, "conexion")


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the grain columns derived from each well-formed row."""
    return _read_normalized_log(spark, data_dir).select("seq", *GRAIN)


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the ID from incoming places, leaving the columns a dimension update compares."""
    return TableFolder(spark, data_dir)[INCOMING_PLACES.name].drop(PLACE.primary_key)


def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep well-formed rows with no nulls in the grain columns."""
    return project_columns(spark, data_dir).filter(all_not_null(*GRAIN))


def filter_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the log to successful attempts."""
    return read_log(spark, data_dir).filter(measures.is_success())


def filter_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the log to failed attempts."""
    return read_log(spark, data_dir).filter(measures.is_failure())


def failure_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a failure indicator for each log row: 1 for a failure, 0 for any other flag."""
    indicator = when(measures.is_failure(), 1).otherwise(0)
    return read_log(spark, data_dir).select("seq", FLAG, indicator.alias(FAILURES))


def global_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the log's rows, successes and failures."""
    return read_log(spark, data_dir).agg(
        count("*").alias("n_rows"), *measures.outcome_counts()
    )


def count_successes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successes per grain, omitting grains with none."""
    return join_measures(spark, data_dir).drop(FAILURES)


def count_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures per grain, omitting grains with none."""
    return attempts.count_outcomes(filter_failure(spark, data_dir)).drop(SUCCESSES)


def sum_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures for every grain in the log regardless of its flags, including zero counts."""
    valid_df = _read_normalized_log(spark, data_dir).filter(all_not_null(*GRAIN))
    return valid_df.groupBy(*GRAIN).agg(*measures.outcome_counts()).drop(SUCCESSES)


def join_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both measures for the grains a load keeps: those with at least one success."""
    return attempts.count_outcomes(read_log(spark, data_dir)).filter(col(SUCCESSES) > 0)


def except_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming places that share no values with the existing dimension."""
    existing_df = TableFolder(spark, data_dir)[PLACE.name].drop(PLACE.primary_key)
    return dimensions.except_cells(drop_columns(spark, data_dir), existing_df)


def except_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct incoming places that are not already in the dimension."""
    existing_df = TableFolder(spark, data_dir)[PLACE.name]
    return dimensions.except_rows(drop_columns(spark, data_dir), existing_df)


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate surrogate keys for new places in the log without writing them."""
    existing_df = TableFolder(spark, data_dir)[PLACE.name]
    id_col = PLACE.primary_key
    candidates_df = dimensions.sightings(_read_normalized_log(spark, data_dir), PLACE)
    new_df = dimensions.unseen_members(candidates_df, existing_df, PLACE)
    keyed_df = numbering.number_rows(
        new_df, id_col, dimensions.get_max_id(existing_df, id_col), ["seq"]
    )
    return keyed_df.select(*PLACE.columns)


def first_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the place dimension to one surrogate key per natural key."""
    return dimensions.member_ids(TableFolder(spark, data_dir)[PLACE.name], PLACE)


def lookup_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each staged row's platform and device surrogate keys by name."""
    return _resolve_staged(spark, data_dir, PLATFORM, DEVICE)


def lookup_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each staged row's place surrogate key by city and province."""
    return _resolve_staged(spark, data_dir, PLACE)


def lookup_quarter_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the time dimension key of the date representing each staged row's quarter."""
    return _resolve_staged(spark, data_dir, TIME)


def filter_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return existing facts whose key matches a staged row."""
    existing_df = TableFolder(spark, data_dir)[FACT.name]
    keys_df = read_staged(spark, data_dir).select(*FACT_KEY).distinct()
    return joins.join_lookup(existing_df, keys_df, FACT_KEY, "left_semi").select(
        *FACT.columns
    )


def add_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total attempts per fact; the total is null if either measure is null."""
    total = (col(SUCCESSES) + col(FAILURES)).alias("attempts")
    return TableFolder(spark, data_dir)[FACT.name].select(
        FACT.primary_key, *MEASURES, total
    )


def join_fact_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join facts to the device dimension to get their device type and operating system."""
    tables = TableFolder(spark, data_dir)
    joined_df = joins.join_dimensions(tables[FACT.name], tables, [DEVICE])
    return joined_df.select(FACT.primary_key, *DEVICE.values, *MEASURES)


def join_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join facts to all four dimensions, producing the input to the status view."""
    return warehouse.flat_star(TableFolder(spark, data_dir))


def grouped_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum successes and failures at the grain of the status view."""
    return status.sum_measures_by_grain(join_star(spark, data_dir))


def classify_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each view row's update status and the sums it is derived from."""
    status_col = measures.update_status(col(SUCCESSES), col(FAILURES))
    return grouped_sum(spark, data_dir).withColumn(status.STATUS, status_col)


def sum_of_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum attempts per quarter using both aggregation orders found in the reports.

    The quarter ranking adds the measures row by row, so it skips facts where either is null.
    The status view sums each measure separately, so the non-null measure still counts.
    """
    added_first = F.sum(col(SUCCESSES) + col(FAILURES)).alias("added_first")
    tables = TableFolder(spark, data_dir)
    daily_df = warehouse.aggregate_by_dimension(
        tables, TIME, added_first, *measures.sums(*MEASURES)
    )
    summed_first = (F.sum(SUCCESSES) + F.sum(FAILURES)).alias("summed_first")
    return daily_df.groupBy("trimestre").agg(
        *measures.sums("added_first"), summed_first
    )


def rank_by_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all platforms in the status view by attempts, including those outside the top five."""
    totals_df = status.platform_totals(status.status_view(TableFolder(spark, data_dir)))
    return ranking.rank_by_total(totals_df, status.TOTAL, "ranking_plataforma")


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five facts by attempts, the largest contributors to the totals."""
    non_null_df = add_measures(spark, data_dir).filter(isnotnull("attempts"))
    return ranking.top_k(non_null_df, "attempts", FACT.primary_key, "ranking", k=5)


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the place dimension in report order: by code point, nulls last."""
    sort_keys = [
        asc_nulls_last(name) for name in ("provincia", "ciudad", PLACE.primary_key)
    ]
    return TableFolder(spark, data_dir)[PLACE.name].orderBy(*sort_keys)


def _read_normalized_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return attempts.normalize(read_log(spark, data_dir))


def _resolve_staged(
    spark: SparkSession, data_dir: str, *wanted: Dimension
) -> DataFrame:
    staged_df = read_staged(spark, data_dir).drop(*FACT_KEY)
    resolved_df = dimensions.resolve_keys(
        staged_df, TableFolder(spark, data_dir), wanted
    )
    return resolved_df.select(
        "id_fila", *(dimension.primary_key for dimension in wanted)
    )

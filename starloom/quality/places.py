"""Data quality checks for duplicate, misspelt and incomplete places."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    left,
    length,
    lit,
    sequence,
    shiftright,
    substr,
    when,
    xxhash64,
    zeroifnull,
)

from starloom.functions.faults import all_not_null
from starloom.functions.names import normalize_name, has_province
from starloom.operators.components import connected_components
from starloom.operators.joins import join_lookup
from starloom.schema import PLACE
from starloom.sources.scratch import materialize, work_folder

_PLACE_ID = PLACE.primary_key
_NAME_COLUMNS = PLACE.natural_key


def find_duplicate_places(places: DataFrame) -> DataFrame:
    """Map each duplicate place to its canonical ``kept_id``, ignoring case and extra spaces."""
    normalized = places.withColumns(
        {name: normalize_name(col(name)) for name in _NAME_COLUMNS}
    )
    return _map_duplicates_to_canonical(normalized, _canonical_ids(normalized))


def repair_missing_province(log: DataFrame, places: DataFrame) -> DataFrame:
    """Infer the province of city-only log rows when the dimension has exactly one candidate."""
    province_lookup = (
        places.filter(all_not_null(*_NAME_COLUMNS))
        .groupBy("ciudad")
        .agg(
            count_distinct("provincia").alias("candidates"),
            F.min("provincia").alias("only"),
        )
    )
    cities = log.filter(~has_province(col("localidad")))
    cities = cities.select("seq", col("localidad").alias("ciudad"))
    candidate_count = zeroifnull("candidates")
    outcome = when(candidate_count == 1, "repaired").when(
        candidate_count > 1, "ambiguous"
    )
    return join_lookup(cities, province_lookup, ["ciudad"], "left").select(
        "seq",
        "ciudad",
        candidate_count.alias("candidates"),
        outcome.otherwise("unknown").alias("outcome"),
        when(candidate_count == 1, col("only")).alias("provincia"),
    )


def spelling_clusters(places: DataFrame) -> DataFrame:
    """Cluster places within a province by transitively linking city names at edit distance 1.

    The cluster id is its smallest place id. A place with a null name forms a singleton cluster.
    """
    with work_folder(places.sparkSession) as work_dir:
        canonical = materialize(_canonical_ids(places), work_dir)
        components = connected_components(
            _map_duplicates_to_canonical(places, canonical).union(
                _single_edit_edges(canonical)
            )
        )
    sizes = components.groupBy(col("root").alias("cluster_id")).agg(
        count("*").alias("others")
    )
    clustered = places.join(
        components, places[_PLACE_ID] == components["node"], "left"
    ).select(_PLACE_ID, coalesce("root", _PLACE_ID).alias("cluster_id"))
    return join_lookup(clustered, sizes, ["cluster_id"], "left").select(
        _PLACE_ID, "cluster_id", (zeroifnull("others") + 1).alias("cluster_size")
    )


def _canonical_ids(places: DataFrame) -> DataFrame:
    return (
        places.filter(all_not_null(*_NAME_COLUMNS))
        .groupBy(*_NAME_COLUMNS)
        .agg(F.min(_PLACE_ID).alias("kept_id"))
    )


def _map_duplicates_to_canonical(places: DataFrame, canonical: DataFrame) -> DataFrame:
    duplicates = join_lookup(places, canonical, _NAME_COLUMNS).filter(
        col(_PLACE_ID) != col("kept_id")
    )
    return duplicates.select(_PLACE_ID, "kept_id")


def _single_edit_edges(canonical: DataFrame) -> DataFrame:
    """Build enough edges to connect all names at edit distance 1, without pairwise comparison.

    Each name generates wildcard keys: the prefix and suffix around a wildcard that covers zero or
    one character. Two distinct names are one edit apart if and only if they share a key. All names
    with the same key are one edit from each other, so linking each to the smallest id is enough.
    The number of names per key is bounded by the alphabet size, however large the province.

    Keys are matched by hash first, so only the few shared ones are shuffled as strings.
    """
    # Position 2i is the gap before character i, and position 2i + 1 is that character.
    wildcard_pos = explode(sequence(lit(0), 2 * length("ciudad"))).alias("hole")
    candidates = (
        canonical.select("*", wildcard_pos)
        .select("kept_id", "hole", xxhash64(*_wildcard_key()).alias("hash"))
        .withColumn("names", count("*").over(Window.partitionBy("hash")))
        .filter(col("names") > 1)
    )
    min_id = F.min("kept_id").over(Window.partitionBy(*_wildcard_key()))
    return candidates.join(canonical, "kept_id").select(
        "kept_id", min_id.alias("first_id")
    )


def _wildcard_key() -> list[Column]:
    prefix_length = shiftright("hole", 1)
    suffix_start = shiftright(col("hole") + 1, 1) + 1
    return [
        col("provincia"),
        left("ciudad", prefix_length),
        substr("ciudad", suffix_start),
    ]

"""Deduplicate places stored under slightly different spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from starloom.operators.facts import merge_duplicate_facts
from starloom.operators.joins import join_lookup
from starloom.quality.places import find_duplicate_places
from starloom.schema import FACT, PLACE
from starloom.session import run_concurrently
from starloom.sources.scratch import materialize
from starloom.sources.store import TableStore

MERGED_PLACES = "merged_places"


def merge_duplicate_places(store: TableStore) -> DataFrame:
    """Keep one member per place, remap the duplicates' facts to it, and report the id mapping.

    The dimension and fact tables are committed atomically. Returns the updated facts, with
    ``merged_rows`` counting the source rows merged into each.
    """
    join_key = [PLACE.primary_key]
    with store.publish() as txn:
        places = txn[PLACE.name]
        id_mapping = txn.report(MERGED_PLACES, find_duplicate_places(places))
        remapped = join_lookup(txn[FACT.name], id_mapping, join_key, "left")
        remapped = remapped.withColumn(
            PLACE.primary_key, coalesce("kept_id", PLACE.primary_key)
        )
        merged_facts = materialize(merge_duplicate_facts(remapped))
        run_concurrently(
            store.spark,
            lambda: txn.replace(
                PLACE.name, places.join(id_mapping, join_key, "left_anti")
            ),
            lambda: txn.replace(FACT.name, merged_facts.select(*FACT.columns)),
        )
    return merged_facts

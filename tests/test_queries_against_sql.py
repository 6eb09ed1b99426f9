"""Test that each query with a reference SQL statement returns the same result as that SQL."""

from __future__ import annotations

import importlib
import importlib.util
import re

import pytest

from starloom.queries import dimensions_sql, loads_sql
from starloom.queries.catalog import all_queries
from starloom.session import settings
from tests.support import assert_matches_sql, get_executed_plan, collect_rows, sql_rows

QUERIES = all_queries()

# Force large-table query plans on small tables: no broadcast joins or partition coalescing.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# Queries with a surrogate key that SQL cannot reproduce, mapped to (key, SQL for other columns).
QUERIES_WITH_UNSPECIFIED_KEY = {
    "create_and_load_warehouse": ("id_consumo", loads_sql.FIRST_LOAD_FACTS),
    "update_dimension": ("id_ubicacion", dimensions_sql.PLACES_UPDATED_BY_CELL),
    "update_dimension_by_row": ("id_ubicacion", dimensions_sql.PLACES_UPDATED_BY_ROW),
}

ORDERED_QUERIES = [
    "quarter_ranking",
    "successes_by_os",
    "failures_by_os",
    "top_platforms",
    "sort_rows",
]


def statement(name: str) -> str | None:
    module_name = f"{QUERIES[name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), name.upper(), None)


QUERIES_WITH_SQL = [
    name for name in QUERIES if statement(name) or name in QUERIES_WITH_UNSPECIFIED_KEY
]


def check(spark, name: str, data_dir: str) -> None:
    result_df = QUERIES[name](spark, data_dir)
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython|InPandas|InArrow", get_executed_plan(result_df)
    )
    if name not in QUERIES_WITH_UNSPECIFIED_KEY:
        assert_matches_sql(result_df, statement(name), data_dir)
        return
    surrogate_key, sql = QUERIES_WITH_UNSPECIFIED_KEY[name]
    assert_matches_sql(result_df.drop(surrogate_key), sql, data_dir)
    ids = collect_rows(result_df, surrogate_key)
    assert len(set(ids) - {(None,)}) == len(ids)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    check(spark, name, sample_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_tables_with_large_data_plans(spark, odd_dir, name):
    with settings(spark, LARGE_DATA_CONF):
        check(spark, name, odd_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    check(spark, name, empty_dir)


@pytest.mark.parametrize("name", ORDERED_QUERIES)
def test_sorted_reports_match_sql_row_order(spark, odd_dir, name):
    assert collect_rows(QUERIES[name](spark, odd_dir)) == sql_rows(
        statement(name), odd_dir
    )


def test_status_view_is_sorted_by_device_with_nulls_last(spark, odd_dir):
    view_df = QUERIES["connection_status_view"](spark, odd_dir)
    devices = [device for (device,) in collect_rows(view_df, "tipo_dispositivo")]
    assert None in devices
    assert devices == sorted(devices, key=lambda device: (device is None, device))


def test_only_estimates_and_clusters_lack_reference_sql():
    estimate_queries = {
        name
        for name, query in QUERIES.items()
        if query.__module__.endswith("estimates")
    }
    assert set(QUERIES) - set(QUERIES_WITH_SQL) == estimate_queries | {
        "place_spelling_clusters"
    }

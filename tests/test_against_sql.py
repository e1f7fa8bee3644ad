"""Tests that every job with a single exact result matches its DuckDB reference query."""

import importlib
import pkgutil
from pathlib import Path

import pytest

import rentscope
from tests.support import assert_rows_equal, run_reference_query

SQL_QUERY_NAMES = {path.stem for path in Path(rentscope.__file__).parent.rglob("*.sql")}
MODULES = [
    importlib.import_module(module_info.name)
    for module_info in pkgutil.walk_packages(rentscope.__path__, "rentscope.")
    if module_info.name.startswith(("rentscope.plans.", "rentscope.streaming."))
]
JOBS = {
    name: job
    for module in MODULES
    for name, job in vars(module).items()
    if name in SQL_QUERY_NAMES and job.__module__ == module.__name__
}


def test_jobs_are_discovered():
    assert {"nearest_pois", "dashboard_extract", "stream_crawl_health"} <= set(JOBS)


@pytest.mark.parametrize("name", JOBS)
def test_matches_reference_sql_on_sample_tables(spark, sample_tables, name):
    expected = run_reference_query(sample_tables, name)
    assert expected.num_rows > 0
    assert_rows_equal(JOBS[name](spark, sample_tables), expected)


@pytest.mark.parametrize("name", JOBS)
def test_matches_reference_sql_with_nulls_duplicates_and_hot_keys(
    spark, odd_tables, name
):
    assert_rows_equal(
        JOBS[name](spark, odd_tables), run_reference_query(odd_tables, name)
    )

"""Check that every query with a DuckDB reference statement returns exactly the same rows as that statement."""

import importlib
import inspect
import os
import pkgutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from sheetpress import plans
from sheetpress.plans.duckdb_sql import load_duckdb_sql
from tests.support import assert_same_rows, connect_duckdb, get_sample_dir

MODULES = [
    importlib.import_module(info.name)
    for info in pkgutil.walk_packages(plans.__path__, "sheetpress.plans.")
]
QUERIES = [
    function
    for module in MODULES
    for _, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and load_duckdb_sql(function)
]


@pytest.fixture(scope="module")
def folders(awkward):
    return {"awkward": awkward} | (
        {"sample": get_sample_dir("sf0.001")} if "TEST_DATA_DIR" in os.environ else {}
    )


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected queries in a thread pool, since query planning dominates their runtime."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_same_rows"
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["query"], case["tables"]): pool.submit(
            _run, case["query"], spark, folders[case["tables"]]
        )
        for case in cases
        if case["tables"] in folders
    }
    pool.shutdown(cancel_futures=True)


def _run(query, spark, folder):
    return query(spark, folder).toArrow()


@pytest.mark.parametrize("tables", ["awkward", "sample"])
@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_same_rows(results, folders, query, tables):
    folder = folders.get(tables) or get_sample_dir("sf0.001")
    expected = connect_duckdb(folder).sql(load_duckdb_sql(query)).to_arrow_table()
    assert tables == "sample" or expected.num_rows > 0
    assert_same_rows(results[query, tables].result(), expected)


def test_every_sql_file_has_a_matching_query():
    sql_file_stems = {path.stem for path in Path(plans.__file__).parent.glob("*/*.sql")}
    assert sql_file_stems == {query.__name__ for query in QUERIES}

"""Check that the pruned searches return the same results as brute-force SQL that computes every distance."""

import pytest

from sheetpress.llm.clustering import embedding_clusters
from sheetpress.llm.vector_codes import embedding_codes
from sheetpress.plans.duckdb_sql import load_duckdb_sql
from tests.support import assert_same_rows, connect_duckdb, get_sample_dir


@pytest.mark.parametrize("query", [embedding_codes, embedding_clusters])
def test_sample_matches_reference_sql(spark, query):
    data_dir = get_sample_dir("sf0.1")
    connection = connect_duckdb(data_dir)
    connection.read_parquet(f"{data_dir}/embeddings.parquet").create_view("embeddings")
    expected = connection.sql(load_duckdb_sql(query)).to_arrow_table()
    assert expected.num_rows > 256
    assert_same_rows(query(spark, data_dir).toArrow(), expected)

"""Test that each corpus query expressible in SQL matches its reference SQL in DuckDB."""

import duckdb
import pytest

from tests.compare import assert_same_table
from txnmill.llm import queries, queries_sql
from txnmill.sources.parquet import table_path

REFERENCE_SQL = {
    queries.benchmark_leaks: queries_sql.BENCHMARK_CONTAMINATION,
    queries.without_repeated_passages: queries_sql.SUBSTRING_DEDUP,
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS,
    queries.embedding_groups: queries_sql.EMBEDDING_GROUPS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_corpus_query_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark", "embeddings"):
            connection.read_parquet(table_path(sample_dir, table_name)).create_view(
                table_name
            )
        expected = connection.sql(REFERENCE_SQL[query]).to_arrow_table()
    assert_same_table(query(spark, sample_dir), expected)

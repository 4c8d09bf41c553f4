"""Test corpus reports against equivalent DuckDB SQL queries."""

import duckdb
import pyarrow as pa
import pytest

from forecourt.llm import queries, queries_sql
from tests.support import assert_same_rows

SQL_PARITY_CASES = [
    (queries.archive_round_trip, queries_sql.ARCHIVE_ROUND_TRIP, "pages"),
    (queries.highest_inner_products, queries_sql.HIGHEST_INNER_PRODUCTS, "embeddings"),
]


@pytest.mark.parametrize(
    "query, sql, table", SQL_PARITY_CASES, ids=[case[2] for case in SQL_PARITY_CASES]
)
def test_report_matches_duckdb_sql(spark, corpus_dir, query, sql, table):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/{table}.parquet").create_view(table)
        expected = pa.table(connection.sql(sql))
    actual = query(spark, corpus_dir).toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)

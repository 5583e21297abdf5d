"""Tests for corpus jobs against their reference SQL and on empty tables."""

import duckdb
import pyarrow.parquet as pq
import pytest

from starloom.llm import queries, sql
from tests.support import assert_tables_equal

TABLE_NAMES = ("documents", "labels", "benchmark", "pages")
REFERENCE_SQL = {
    queries.exact_copies: sql.EXACT_DUPLICATES_SQL,
    queries.near_copies: sql.NEAR_DUPLICATES_SQL,
    queries.benchmark_overlap: sql.BENCHMARK_OVERLAP_SQL,
}


@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_job_matches_reference_sql(spark, larger_sample_dir, job):
    with duckdb.connect() as connection:
        for name in TABLE_NAMES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{larger_sample_dir}/{name}.parquet'"
            )
        expected = connection.sql(REFERENCE_SQL[job]).to_arrow_table()
    assert_tables_equal(job(spark, larger_sample_dir).toArrow(), expected)


@pytest.mark.parametrize(
    "job", [queries.exact_copies, queries.toxicity_scores, queries.document_shards]
)
def test_job_handles_empty_tables(spark, sample_dir, tmp_path, job):
    for name in TABLE_NAMES:
        empty_table = pq.read_schema(f"{sample_dir}/{name}.parquet").empty_table()
        pq.write_table(empty_table, tmp_path / f"{name}.parquet")
    assert job(spark, str(tmp_path)).collect() == []

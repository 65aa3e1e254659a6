"""Check that every job matches its reference SQL, if any, and handles empty tables."""

import duckdb
import pytest

from gramfold.llm import queries, queries_sql
from tests.comparison import assert_same_rows
from tests.llm.helpers import write_data_dir

JOBS = [
    queries.substring_dedup,
    queries.exact_dedup,
    queries.lattice_likelihood,
    queries.html_extraction,
    queries.personal_data,
    queries.byte_bpe,
    queries.near_dedup,
    queries.quality_classifier,
    queries.hash_tree_sharding,
    queries.benchmark_decontamination,
]
REFERENCE_SQL = {
    queries.exact_dedup: queries_sql.EXACT_DEDUP,
    queries.near_dedup: queries_sql.NEAR_DEDUP,
    queries.benchmark_decontamination: queries_sql.BENCHMARK_DECONTAMINATION,
}


@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_job_matches_reference_sql(spark, medium_dir, job):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{medium_dir}/{name}.parquet'"
            )
        expected = connection.sql(REFERENCE_SQL[job])
        result = job(spark, medium_dir)
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())


@pytest.mark.parametrize("job", JOBS)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_data_dir(tmp_path)).collect() == []

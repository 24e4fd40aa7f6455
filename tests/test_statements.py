"""Tests that compare each job with its SQL statement on the sample tables."""

import duckdb
import pytest

from kitroom.schema import TABLE_SCHEMAS
from kitroom.statements import list_jobs_with_statements, get_statement
from tests.support import assert_same_rows, sample_dir

STATEMENTS = {name: get_statement(name) for name in list_jobs_with_statements()}
STATEMENTS["stream_player_analysis"] = STATEMENTS["player_analysis"]


@pytest.fixture(scope="module")
def database():
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.read_parquet(f"{sample_dir()}/{table}.parquet").create_view(
                table
            )
        yield connection


@pytest.fixture(scope="module")
def results(run_jobs):
    return run_jobs(sample_dir())


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_output_matches_sql_statement(results, database, name):
    expected = database.sql(STATEMENTS[name]).to_arrow_table()
    actual = results[name].result()
    assert expected.num_rows > 0
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual.to_pylist(), expected.to_pylist())

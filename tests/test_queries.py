"""Tests that compare each built-in query with its reference SQL on sample, edge case and empty tables."""

import pytest

from tests.support import (
    assert_matches_sql,
    data_dir,
    append_input_files,
    queries_with_sql,
    create_session_with_conf,
)
from tillflow.plans.catalog import QUERIES
from tillflow.schemas import INPUT_SCHEMAS
from tillflow.session import PIECE_ROWS, REPLAY_MIN_BATCHES

QUERIES_WITH_SQL = queries_with_sql()


def _assert_query_matches_sql(spark, name: str, input_dir: str) -> int:
    query, reference_sql = QUERIES_WITH_SQL[name]
    return assert_matches_sql(query(spark, input_dir), reference_sql, input_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, request, for_each_name, name):
    for_each_name(
        request.node,
        lambda name: _assert_query_matches_sql(
            spark.newSession(), name, data_dir("sf0.001")
        ),
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_tables_with_restarts_and_split_keys(
    spark, request, for_each_name, awkward, name
):
    def check_query(name: str) -> None:
        assert (
            _assert_query_matches_sql(
                create_session_with_conf(
                    spark, {REPLAY_MIN_BATCHES: 3, PIECE_ROWS: 20}
                ),
                name,
                awkward,
            )
            > 0
        )

    for_each_name(request.node, check_query)


@pytest.fixture(scope="module")
def empty(tmp_path_factory) -> str:
    return append_input_files(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(INPUT_SCHEMAS, ())
    )


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(spark, request, for_each_name, empty, name):
    def check_query(name: str) -> None:
        if name in QUERIES_WITH_SQL:
            _assert_query_matches_sql(spark.newSession(), name, empty)
        else:
            values = [
                value
                for row in QUERIES[name](spark.newSession(), empty).collect()
                for value in row
            ]
            assert not any(value for value in values if not isinstance(value, str))

    for_each_name(request.node, check_query)

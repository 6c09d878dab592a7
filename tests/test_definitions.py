"""Tests that each query with an SQL definition returns exactly the same results as that SQL."""

import re

import pytest

from swipelake.catalog import get_all_queries
from swipelake.definitions import get_sql_definitions
from tests.builders import get_physical_plan, count_table_scans
from tests.comparison import assert_matches_sql, connect

QUERIES = get_all_queries()
DEFINITIONS = get_sql_definitions()

UNSCALABLE_OPERATOR_PATTERN = "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"

# Queries whose join strategy changes when neither side is small enough to broadcast.
JOIN_QUERIES = (
    "unknown_lookup_values",
    "job_distribution_drift",
    "deduplicate_deliveries",
    "pending_outcomes",
    "failed_job_rollback",
    "star_schema_load",
    "customer_risk_overview",
    "fraud_alert_transactions",
    "common_point_of_purchase",
    "stream_high_risk_alerts",
)


@pytest.mark.parametrize("name", DEFINITIONS)
def test_query_matches_sql_definition(spark, request, any_data, sample_data, name):
    plans = request.getfixturevalue("plans") if any_data == sample_data else []
    result_df = QUERIES[name](spark, any_data)
    assert not re.search(
        UNSCALABLE_OPERATOR_PATTERN, "".join([*plans, get_physical_plan(result_df)])
    )
    assert_matches_sql(result_df, DEFINITIONS[name], any_data)


@pytest.mark.parametrize("name", JOIN_QUERIES)
def test_query_matches_sql_without_broadcast_joins(
    spark, awkward_data, nothing_fits_broadcast, name
):
    assert_matches_sql(
        QUERIES[name](spark, awkward_data), DEFINITIONS[name], awkward_data
    )


@pytest.mark.parametrize(
    "name, scans",
    [("star_schema_load", 2), ("failed_job_report_impact", 1), ("fraud_case_queue", 1)],
)
def test_avoids_redundant_scans_of_raw_transactions(
    spark, sample_data, plans, name, scans
):
    result_df = QUERIES[name](spark, sample_data)
    assert (
        count_table_scans("card_txns", [*plans, get_physical_plan(result_df)]) == scans
    )


def test_every_definition_returns_rows_on_edge_case_data(awkward_data):
    with connect(awkward_data) as connection:
        assert not [
            name
            for name, sql in DEFINITIONS.items()
            if not connection.sql(sql).fetchall()
        ]

"""Check that queries match their plain SQL equivalents on typical and edge-case data."""

import pytest

from carelane import plain_sql
from carelane.queries import QUERIES
from tests.helpers import assert_same_rows, by_plain_sql, write_inputs

SQL_QUERY_NAMES = [name for name in plain_sql.names() if name in QUERIES]


def assert_query_matches_sql(spark, folder, query_name):
    expected = by_plain_sql(folder, query_name)
    result_df = QUERIES[query_name](spark, folder)
    assert result_df.columns == list(expected[0])
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_matches_sql_on_typical_data(spark, medium_dir, name):
    assert_query_matches_sql(spark, medium_dir, name)


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_matches_sql_on_edge_case_data(spark, awkward_dir, name):
    assert_query_matches_sql(spark, awkward_dir, name)


@pytest.mark.parametrize(
    "name",
    [
        "fact_rt_pathway",
        "machine_time_by_tumour_group",
        "unlinked_events",
        "patient_identity_clusters",
        "stream_referral_to_treatment",
    ],
)
@pytest.mark.usefixtures("low_hot_limit")
def test_matches_sql_with_hot_key_handling(spark, awkward_dir, name):
    assert_query_matches_sql(spark, awkward_dir, name)


@pytest.mark.parametrize(
    "name",
    ["dim_rcr_seed", "oncology_30_day_kpis", "rt_demand_outlook", "warehouse_rebuild"],
)
def test_returns_fixed_rows_on_empty_input(spark, tmp_path, name):
    assert_query_matches_sql(spark, write_inputs(tmp_path), name)

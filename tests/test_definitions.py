"""Tests that every job with a SQL definition returns exactly the same rows as that query."""

import pytest

from funnelwright.cli import discover_jobs
from funnelwright.definitions import list_sql_jobs, get_job_sql
from tests.comparison import assert_same_rows, query

JOBS = discover_jobs()
CORE_JOBS = [
    "funnel_events",
    "cac_by_channel",
    "funnel_conversion",
    "therapist_growth",
    "channel_summary",
]
# These jobs return rows or create tables even when the input is empty.
EMPTY_INPUT_JOBS = [
    "build_all_models",
    "source_test_suite",
    "source_profile",
    "signup_quality_cube",
    "trailing_cac",
    "rolling_active_therapists",
    "funnel_events_backfill",
    "signups_upsert",
    "stream_cac_by_channel",
    "stream_funnel_events",
]
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.mark.parametrize("name", list_sql_jobs())
def test_matches_sql_on_edge_case_data(spark, awkward_data, name, capsys):
    result_df = JOBS[name](spark, awkward_data)
    expected = query(awkward_data, get_job_sql(name))
    assert expected.num_rows > 0
    assert_same_rows(result_df, expected)

    result_df.explain()
    plan = capsys.readouterr().out
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.mark.parametrize("name", [*CORE_JOBS, "source_test_suite", "load_source_files"])
def test_matches_sql_on_realistic_data(spark, small_data, name):
    assert_same_rows(
        JOBS[name](spark, small_data), query(small_data, get_job_sql(name))
    )


@pytest.mark.parametrize("name", EMPTY_INPUT_JOBS)
def test_matches_sql_on_empty_tables(spark, empty_data, name):
    assert_same_rows(
        JOBS[name](spark, empty_data), query(empty_data, get_job_sql(name))
    )

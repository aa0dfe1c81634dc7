"""Check the scans and shuffles in the physical plans of the core jobs."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from funnelwright.definitions import get_job_sql
from funnelwright.operators import acquisition, funnel, listings
from funnelwright.plans import extracts, funnel_reports, loading, marts, quality
from funnelwright.session import temporary_settings
from funnelwright.sources.dataset import Dataset
from tests.comparison import assert_same_rows, query
from tests.measuring import SparkMetricsCollector


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns a DataFrame's physical plan. Auto-broadcast is off to simulate large tables."""

    def get_physical_plan(df):
        df.explain()
        return capsys.readouterr().out

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with temporary_settings(spark, settings):
        yield get_physical_plan


def shuffle_keys(plan):
    return sorted(re.findall(r"Exchange hashpartitioning\((\w+)", plan))


def test_cac_mart_shuffles_once_and_prunes_columns(spark, small_data, plan_of):
    dataset = Dataset(spark, small_data)
    plan = plan_of(acquisition.weekly_cac(dataset.signups, dataset.spend))
    assert shuffle_keys(plan) == ["channel"]
    assert [
        re.findall(r"(\w+):string", schema)
        for schema in re.findall(r"ReadSchema: (.*)", plan)
    ] == [
        ["signup_date", "referral_source", "insurance_accepted", "active_6m"],
        ["channel", "spend_date", "spend_usd"],
    ]


def test_funnel_events_join_shuffles_each_side_once_unless_bucketed(
    spark, small_data, target, plan_of
):
    assert shuffle_keys(plan_of(marts.funnel_events(spark, small_data))) == [
        "session_id",
        "session_id",
    ]

    for _ in range(2):
        assert shuffle_keys(
            plan_of(marts.bucketed_funnel_conversion(spark, small_data, target))
        ) == ["channel"]
    assert [
        version_dir.name for version_dir in Path(target, "by_session").iterdir()
    ] == ["00000001"]
    assert (
        shuffle_keys(plan_of(marts.funnel_events(spark, f"{target}/by_session"))) == []
    )
    for job in (
        funnel_reports.conversion_by_page_depth,
        funnel_reports.funnel_by_session_cohort,
    ):
        assert "session_id" not in shuffle_keys(
            plan_of(job(spark, f"{target}/by_session"))
        )
    with SparkMetricsCollector(spark) as metrics:
        marts.build_all_models(spark, f"{target}/by_session", target)
    assert "hashpartitioning(session_id" not in metrics.plans


def test_hot_key_is_stored_outside_buckets_without_changing_results(
    spark, awkward_data, small_data, target
):
    marts.bucketed_funnel_conversion(spark, small_data, target)
    marts.bucketed_funnel_conversion(spark, awkward_data, target)
    bucket_files = Path(
        target, "by_session/00000002/directory_sessions.parquet/ids=common"
    ).glob("*.parquet")
    row_counts = [pq.read_metadata(path).num_rows for path in bucket_files]
    assert max(row_counts) < 2 * sum(row_counts) / len(row_counts)
    events_df = marts.funnel_events(spark, f"{target}/by_session")
    assert_same_rows(events_df, query(awkward_data, get_job_sql("funnel_events")))


def test_funnel_mart_scans_sessions_twice_with_two_columns_each(
    spark, small_data, plan_of
):
    plan = plan_of(funnel.weekly_conversion(Dataset(spark, small_data).traffic))
    assert [
        re.findall(r"(\w+):string", schema)
        for schema in re.findall(r"ReadSchema: (.*)", plan)
    ] == [
        ["session_date", "channel"],
        ["session_id", "channel"],
        ["session_id", "request_date", "converted"],
    ]


def test_source_test_suite_scans_each_source_once(spark, small_data):
    source_row_count = sum(
        df.count() for df in Dataset(spark, small_data).raw_sources().values()
    )
    with SparkMetricsCollector(spark) as metrics:
        quality.source_test_suite(spark, small_data)
    assert source_row_count <= metrics.rows_read < source_row_count + 50


def test_each_raw_table_load_prunes_partitions_of_parsed_lines(spark, small_data):
    with SparkMetricsCollector(spark) as metrics:
        loading.load_source_files(spark, small_data)
    assert (
        len(
            set(
                re.findall(
                    r"PartitionFilters: .*destination#\d+ = (\w+)", metrics.plans
                )
            )
        )
        == 5
    )


def test_backfill_pushes_down_date_filters_and_writes_one_file_per_small_partition(
    spark, small_data, target
):
    with SparkMetricsCollector(spark) as metrics, temporary_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        extracts.funnel_events_backfill(spark, small_data, target)
    assert (
        "GreaterThanOrEqual(session_date,2025-10-01), LessThanOrEqual(session_date,2025-12-31)"
        in metrics.plans
    )
    assert {
        len(list(month.glob("*.parquet")))
        for month in Path(target, "marts/funnel_events").glob("*=*")
    } == {1}


def test_top_ten_applies_partial_window_limit_before_shuffle(
    spark, small_data, plan_of
):
    dataset = Dataset(spark, small_data)
    plan = plan_of(listings.most_booked_by_state(dataset.therapists, dataset.contacts))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)
    assert "Broadcast" not in plan


def test_null_violations_pushes_down_null_filter(spark, small_data, plan_of):
    assert "PushedFilters: [IsNull(request_id)]" in plan_of(
        quality.null_violations(spark, small_data)
    )

"""Larger inputs increase the task count rather than the task size. All test data is synthetic."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from funnelwright.cli import discover_jobs
from funnelwright.declarations import SESSIONS
from funnelwright.definitions import get_job_sql
from funnelwright.plans.upkeep import SaltedHistory
from funnelwright.session import temporary_settings
from funnelwright.storage.warehouse import Warehouse
from tests.comparison import assert_same_rows, query
from tests.made_up import make_arrow_table, write_tables
from tests.measuring import SparkMetricsCollector

NUM_SESSIONS = 8000
# With input splits this small, a few thousand rows are too many for the SparkSession's single shuffle partition.
UNDERPARTITIONED_CONF = {
    "spark.sql.shuffle.partitions": "1",
    "spark.sql.files.maxPartitionBytes": "12k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def measure(spark, tmp_path):
    """Return a helper that runs a job on many sessions with few requests, checks its output and returns metrics."""
    sessions = [
        {"session_id": f"s{i}", "session_date": "2025-01-06"}
        for i in range(NUM_SESSIONS)
    ]
    requests = [
        session | {"request_id": "r", "request_date": "2025-01-07"}
        for session in sessions[::100]
    ]
    data_dir = write_tables(tmp_path / "the tables", contact_requests=requests)
    pq.write_table(
        make_arrow_table(SESSIONS, sessions),
        f"{data_dir}/{SESSIONS.name}.parquet",
        row_group_size=500,
    )

    def measure_job(job_name):
        with temporary_settings(spark, UNDERPARTITIONED_CONF), SparkMetricsCollector(
            spark
        ) as metrics:
            result = discover_jobs()[job_name](spark, data_dir).toArrow()
            assert {
                key: spark.conf.get(key) for key in UNDERPARTITIONED_CONF
            } == UNDERPARTITIONED_CONF
        assert_same_rows(result, query(data_dir, get_job_sql(job_name)))
        return metrics

    return measure_job


def test_streaming_funnel_events_shuffles_unmatched_sessions_once(measure):
    metrics = measure("stream_funnel_events")
    assert metrics.rows_shuffled < 1.5 * NUM_SESSIONS
    assert metrics.largest_task() < NUM_SESSIONS / 2


def test_matched_day_is_excluded_from_all_salt_buckets_of_hot_key(spark):
    history = SaltedHistory(Warehouse(spark), "visits")
    day_expr = "array(DATE '2025-01-01', DATE '2025-01-02', NULL)[id % 3] AS day"
    sessions_df = spark.range(9000).selectExpr("'hot' AS session_id", day_expr, "id")
    _, hot_keys = history.append(sessions_df, 1)
    assert hot_keys.slices["hot"] > 1
    assert history.lookup_in_batch(sessions_df, hot_keys, 1).count() == 9000
    remaining_counts_df = (
        history.without(sessions_df.filter("id = 0"), "day", before=2)
        .groupBy("day")
        .count()
    )
    assert dict(remaining_counts_df.collect()) == {date(2025, 1, 2): 3000, None: 3000}


def test_source_profile_spreads_distinct_values_across_tasks(measure):
    assert measure("source_profile").largest_task() < NUM_SESSIONS / 2


def test_large_load_is_merged_into_enough_buckets(measure):
    metrics = measure("sessions_merge_latest")
    assert metrics.rows_shuffled < 1.5 * NUM_SESSIONS
    assert metrics.largest_task() < NUM_SESSIONS / 2


def test_source_test_suite_spreads_ids_across_tasks(measure):
    assert measure("source_test_suite").largest_task() < NUM_SESSIONS / 2

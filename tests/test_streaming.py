"""Tests for the state that streaming jobs persist between loads. All test data is synthetic."""

import itertools
import threading
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from funnelwright.declarations import CONTACTS, SESSIONS, SIGNUP_CHANGES, SIGNUPS
from funnelwright.session import temporary_settings
from funnelwright.storage.warehouse import Warehouse
from funnelwright.streaming.marts import StreamingCohorts, StreamingFunnelEvents
from funnelwright.streaming.sessions import (
    ActivitySpells,
    SessionChecks,
    SessionDedup,
    WeeklySessions,
)
from tests.made_up import make_arrow_table, raw, staged
from tests.measuring import SparkMetricsCollector


@pytest.fixture
def warehouse(spark, target):
    return Warehouse(spark, target)


@pytest.fixture
def deliver(tmp_path):
    """Return a helper that writes one load to the landing directory, runs the job and returns its result."""
    load_ids = itertools.count()

    def ingest_load(job, table, *rows):
        table_dir = tmp_path / "landing" / table.name
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(table, rows), table_dir / f"load-{next(load_ids)}.parquet"
        )
        job.catch_up(str(table_dir.parent))
        return job.result()

    return ingest_load


def test_dedup_drops_late_duplicates_and_keeps_corrections(warehouse, deliver):
    job = SessionDedup(warehouse)
    session = {"session_id": "s1", "page_views": "7"}
    assert deliver(job, SESSIONS, session, session).count() == 1
    late_duplicate = session | {"loaded_at": datetime(2030, 1, 1)}
    assert (
        deliver(job, SESSIONS, late_duplicate, session | {"page_views": "007"}).count()
        == 2
    )


def test_large_load_is_deduplicated_in_multiple_micro_batches(
    spark, warehouse, tmp_path
):
    table_dir = tmp_path / "landing" / SESSIONS.name
    table_dir.mkdir(parents=True)
    for start_id in range(0, 2000, 500):
        sessions = [{"session_id": str(i)} for i in range(start_id, start_id + 1000)]
        pq.write_table(
            make_arrow_table(SESSIONS, sessions), table_dir / f"{start_id}.parquet"
        )
    small_split_conf = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.files.maxPartitionBytes": "8k",
    }
    with temporary_settings(spark, small_split_conf), SparkMetricsCollector(
        spark
    ) as metrics:
        job = SessionDedup(warehouse)
        job.catch_up(str(table_dir.parent))
    assert metrics.largest_task() <= 1000
    assert sorted(int(row.session_id) for row in job.result().collect()) == list(
        range(2500)
    )


def test_running_job_processes_new_loads_and_preserves_spark_conf(
    spark, warehouse, tmp_path
):
    job = WeeklySessions(warehouse)
    queries = job.start(str(tmp_path / "landing"), every="1 second")
    try:
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        for load_count in (1, 2):
            pq.write_table(
                make_arrow_table(SESSIONS, [{"session_date": "2024-06-01"}]),
                tmp_path / "load",
            )
            (tmp_path / "load").rename(
                tmp_path / "landing" / SESSIONS.name / f"{load_count}.parquet"
            )
            for query in queries * 2:
                query.processAllAvailable()
            assert job.result().first().sessions == load_count
    finally:
        for query in queries:
            query.stop()


def test_week_is_finalized_after_grace_period_regardless_of_other_rows(
    spark, warehouse, deliver
):
    job = WeeklySessions(warehouse)
    session = {"session_date": "2024-01-07", "page_views": "3"}
    deliver(
        job, SESSIONS, {"session_date": "2099-12-31", "loaded_at": datetime(2024, 1, 8)}
    )
    weekly_df = deliver(
        job,
        SESSIONS,
        session
        | {"session_id": "just in time", "loaded_at": datetime(2024, 1, 21, 23, 59)},
        session | {"session_id": "just too late", "loaded_at": datetime(2024, 1, 22)},
        {"session_id": "no date"},
    )
    assert weekly_df.orderBy("session_week").collect() == [
        (None, date(2024, 1, 1), 1, 3, 1),
        (None, date(2099, 12, 28), 1, 0, 0),
    ]
    quarantined_df = spark.read.parquet(job.set_aside_path).select(
        "session_id", "reason"
    )
    assert dict(quarantined_df.collect()) == {
        "just too late": "late",
        "no date": "undated",
    }


def test_late_session_merges_two_activity_spells(warehouse, deliver):
    def make_sessions(*days):
        return [{"therapist_id": "t1", "session_date": day} for day in days]

    job = ActivitySpells(warehouse)
    assert (
        deliver(job, SESSIONS, *make_sessions("2025-10-02", "2025-12-01")).count() == 2
    )
    assert deliver(job, SESSIONS, *make_sessions("2025-11-01")).collect() == [
        ("t1", date(2025, 10, 2), date(2025, 12, 1), 3, False)
    ]


def test_request_is_buffered_until_its_session_arrives(warehouse, deliver):
    job = StreamingFunnelEvents(warehouse)
    requests = [
        {"request_id": day, "session_id": "s1", "request_date": day}
        for day in ("2024-01-04", "2024-01-05")
    ]
    assert deliver(job, CONTACTS, *requests).count() == 0
    events_df = deliver(
        job,
        SESSIONS,
        {"session_id": "s1", "session_date": "2024-01-01"},
        {"session_id": "s2"},
    )
    assert sorted(events_df.select("session_id", "request_id").collect()) == [
        ("s1", "2024-01-04"),
        ("s2", None),
    ]


def test_follow_persists_unmatched_sessions_without_calling_result(
    spark, warehouse, tmp_path
):
    (tmp_path / "landing" / SESSIONS.name).mkdir(parents=True)
    pq.write_table(
        make_arrow_table(SESSIONS, [{"session_id": "s1"}]),
        tmp_path / "landing" / SESSIONS.name / "1.parquet",
    )
    job = StreamingFunnelEvents(warehouse)
    follow_thread = threading.Thread(
        target=job.follow, args=(str(tmp_path / "landing"), "1 second")
    )
    follow_thread.start()
    while follow_thread.is_alive() and not spark.streams.active:
        follow_thread.join(0.05)
    [query] = spark.streams.active
    query.processAllAvailable()
    query.stop()
    follow_thread.join()
    assert [row.session_id for row in job.unmatched.read().collect()] == ["s1"]


def test_duplicate_id_is_attributed_to_later_load_when_loads_arrive_out_of_order(
    spark, warehouse, deliver
):
    job = SessionChecks(warehouse, raw(spark, SIGNUPS, [{"therapist_id": "t1"}]))
    session = {"session_id": "s1", "therapist_id": "t1"}
    assert (
        deliver(job, SESSIONS, session | {"loaded_at": datetime(2024, 1, 2)})
        .first()
        .passed
    )
    daily_df = deliver(job, SESSIONS, session | {"loaded_at": datetime(2024, 1, 1)})
    assert dict(daily_df.select("load_date", "repeated_id_rows").collect()) == {
        date(2024, 1, 1): 0,
        date(2024, 1, 2): 1,
    }


def test_empty_cohort_is_removed_and_not_restored_by_stale_change(
    spark, warehouse, deliver
):
    signup = {
        "therapist_id": "t1",
        "signup_date": "2024-01-15",
        "referral_source": "social",
    }

    def make_change(day, **overrides):
        return (
            signup
            | {
                "change_id": day,
                "changed_at": datetime(2026, 1, day),
                "is_deleted": False,
            }
            | overrides
        )

    job = StreamingCohorts(warehouse, staged(spark, SIGNUPS, [signup]))
    cohorts_df = deliver(job, SIGNUP_CHANGES, make_change(1, referral_source="organic"))
    assert cohorts_df.select("channel", "cohort_size").collect() == [("organic", 1)]
    assert deliver(job, SIGNUP_CHANGES, make_change(3, is_deleted=True)).count() == 0
    assert deliver(job, SIGNUP_CHANGES, make_change(2)).count() == 0

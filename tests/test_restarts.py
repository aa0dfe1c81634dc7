"""Tests for idempotent restarts: a job interrupted between writes produces the same result when rerun."""

from datetime import date, datetime
from pathlib import Path

import pytest

from funnelwright.cli import discover_jobs
from funnelwright.declarations import CONTACTS, SESSIONS
from funnelwright.definitions import get_job_sql
from funnelwright.functions.periods import Period
from funnelwright.plans import extracts, incremental
from funnelwright.plans.upkeep import IncrementalCac
from funnelwright.sources.dataset import Dataset
from funnelwright.storage.warehouse import Layer, Warehouse
from tests.comparison import assert_same_rows, query
from tests.made_up import EdgeCaseGenerator


@pytest.mark.parametrize("name", ["sessions_merge_latest", "stream_activity_spells"])
def test_rerun_processes_newly_loaded_rows(spark, tables, target, name):
    rows = EdgeCaseGenerator(seed=2).tables()["directory_sessions"]
    initial_data = tables(
        directory_sessions=[
            row for row in rows if row["loaded_at"] < datetime(2025, 7, 5)
        ]
    )
    full_data = tables(directory_sessions=rows)
    job = discover_jobs()[name]
    for data in (initial_data, full_data, full_data):
        assert_same_rows(job(spark, data, target), query(data, get_job_sql(name)))


def test_incremental_refresh_writes_only_affected_weeks(spark, small_data, target):
    mart_df = incremental.cac_incremental_refresh(spark, small_data, target)
    last_batch_df = IncrementalCac(Warehouse(spark, target)).mart.read_batch(3)
    assert 0 < last_batch_df.count() < mart_df.count() / 10
    assert_same_rows(last_batch_df, mart_df.filter("last_delivery = 3"))


def test_sessions_with_null_id_are_quarantined_once(spark, tables, target):
    data = tables(
        directory_sessions=[
            {"session_id": None, "channel": "social"},
            {"session_id": "s1"},
        ]
    )
    for _ in range(2):
        assert incremental.sessions_merge_latest(spark, data, target).count() == 1
    quarantine = Warehouse(spark, target).table(Layer.QUARANTINE, "sessions_without_id")
    assert [row.channel for row in quarantine.read().collect()] == ["social"]


def test_backfill_overwrites_only_month_partitions_in_range(spark, tables, target):
    def make_raw_inputs(*days):
        dataset = Dataset(
            spark,
            tables(
                directory_sessions=[
                    {"session_id": day, "session_date": day} for day in days
                ]
            ),
        )
        return dataset.raw(SESSIONS), dataset.raw(CONTACTS)

    archive = extracts.EventArchive(Warehouse(spark, target))
    archive.write_all(
        *make_raw_inputs("2025-01-31", "2025-02-01", "2025-03-01", "undated")
    )
    january_partition = Path(target, "marts/funnel_events/session_month=2025-01-01")
    january_files = sorted(january_partition.iterdir())

    corrected_inputs = make_raw_inputs(
        "2025-01-15", "2025-02-02", "2025-02-28", "2025-02-30", "2025-04-01"
    )
    for _ in range(2):
        archive.backfill(
            *corrected_inputs, Period(date(2025, 2, 10), date(2025, 3, 10))
        )
        stored_ids = sorted(row.session_id for row in archive.read().collect())
        assert stored_ids == ["2025-01-31", "2025-02-02", "2025-02-28", "undated"]
    assert sorted(january_partition.iterdir()) == january_files

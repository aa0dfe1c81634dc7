"""Tests that the cost of a batch depends on its own size, not on the size of the history. All data is synthetic."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from funnelwright.declarations import CONTACTS, SESSIONS, SIGNUP_CHANGES, SIGNUPS
from funnelwright.plans.upkeep import CurrentSessions, SaltedHistory
from funnelwright.session import temporary_settings
from funnelwright.storage.warehouse import Warehouse
from funnelwright.streaming.marts import (
    StreamingCohorts,
    StreamingFunnel,
    StreamingFunnelEvents,
)
from funnelwright.streaming.sessions import ActivitySpells, SessionChecks
from tests.made_up import make_arrow_table, raw, staged
from tests.measuring import SparkMetricsCollector

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "2",
}
# The batch includes the min and max ID of every history, so no ID range can be pruned.
BATCH = [0, 1, 2, 99_999]
HISTORIES = ([*range(300), 99_999], [*range(3000), 99_999])
# Half of the smaller history. The exact count varies by a few rows with the completion order of concurrent stages.
MAX_SHUFFLED_ROWS = 150


def rows(ids):
    """Build one row per ID, usable with any of the input tables."""
    dates = dict.fromkeys(("signup_date", "session_date", "request_date"), "2025-01-06")
    change_fields = {
        "changed_at": datetime(2026, 1, 1),
        "is_deleted": False,
        "channel": "social",
    }
    id_columns = ("session_id", "request_id", "therapist_id")
    return [
        dict.fromkeys(id_columns, f"{i:05d}") | dates | change_fields | {"change_id": i}
        for i in ids
    ]


@pytest.mark.parametrize(
    "make_job",
    [
        lambda warehouse, _: StreamingFunnel(warehouse),
        lambda warehouse, _: StreamingFunnelEvents(warehouse),
        lambda warehouse, _: ActivitySpells(warehouse),
        SessionChecks,
        StreamingCohorts,
    ],
    ids=["funnel", "events", "spells", "checks", "cohorts"],
)
def test_micro_batch_is_read_once_and_does_not_shuffle_history(
    spark, tmp_path_factory, make_job
):
    def write_landing_files(name, ids):
        for table in (SESSIONS, CONTACTS, SIGNUP_CHANGES):
            (landing_dir / table.name).mkdir(exist_ok=True)
            pq.write_table(
                make_arrow_table(table, rows(ids)),
                landing_dir / table.name / f"{name}.parquet",
            )

    shuffled_row_counts = []
    with temporary_settings(spark, NO_BROADCAST_CONF):
        for history in HISTORIES:
            landing_dir = tmp_path_factory.mktemp("landing")
            job = make_job(Warehouse(spark), staged(spark, SIGNUPS, rows(history)))
            write_landing_files("history", history)
            job.process(str(landing_dir))
            write_landing_files("batch", BATCH)
            with SparkMetricsCollector(spark) as metrics:
                [query] = job.start(str(landing_dir), every=None)
                query.awaitTermination()
            assert query.lastProgress.numInputRows == len(BATCH) * len(job.inputs)
            shuffled_row_counts.append(metrics.rows_shuffled)
    assert all(
        0 < count <= MAX_SHUFFLED_ROWS for count in shuffled_row_counts
    ), shuffled_row_counts


def test_incremental_merge_does_not_shuffle_history(spark):
    shuffled_row_counts = []
    with temporary_settings(spark, NO_BROADCAST_CONF):
        for history in HISTORIES:
            current_sessions = CurrentSessions(Warehouse(spark))
            current_sessions.apply(1, raw(spark, SESSIONS, rows(history)))
            with SparkMetricsCollector(spark) as metrics:
                current_sessions.apply(2, raw(spark, SESSIONS, rows(BATCH)))
                assert current_sessions.read().toArrow().num_rows == len(history)
            shuffled_row_counts.append(metrics.rows_shuffled)
    assert all(
        0 < count <= MAX_SHUFFLED_ROWS for count in shuffled_row_counts
    ), shuffled_row_counts


def test_hot_key_is_salted_across_buckets_and_found_by_lookup(spark):
    history = SaltedHistory(Warehouse(spark), "visits")
    visits_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 'hot', string(id)) AS session_id", "id"
    )
    stored_df, hot_keys = history.append(visits_df, 1)
    rows_per_file = [
        pq.read_metadata(file.removeprefix("file://")).num_rows
        for file in stored_df.inputFiles()
    ]
    assert max(rows_per_file) < 30_000 / 4
    assert (
        history.lookup(visits_df.filter("id < 2"), hot_keys, before=2).count() == 10_001
    )

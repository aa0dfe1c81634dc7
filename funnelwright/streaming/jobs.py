"""Streaming job entry points that take ``(spark, data_dir)``. Each processes the available data and returns
its result. To run a job continuously, use the ``follow`` method of its class."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from funnelwright.declarations import SIGNUPS
from funnelwright.sources.dataset import Dataset
from funnelwright.storage.warehouse import Warehouse
from funnelwright.streaming.ingest import FileIngest
from funnelwright.streaming.live_job import StreamingJob
from funnelwright.streaming.marts import (
    StreamingCac,
    StreamingCohorts,
    StreamingFunnel,
    StreamingFunnelEvents,
)
from funnelwright.streaming.replay import replay
from funnelwright.streaming.sessions import (
    ActivitySpells,
    SessionChecks,
    SessionDedup,
    WeeklySessions,
)

# Job factories by name. Two jobs need the stored signups as well as the warehouse.
STREAMING_JOBS: dict[str, Callable[[Warehouse, Dataset], StreamingJob]] = {
    FileIngest.name: lambda warehouse, _: FileIngest(warehouse),
    SessionDedup.name: lambda warehouse, _: SessionDedup(warehouse),
    WeeklySessions.name: lambda warehouse, _: WeeklySessions(warehouse),
    ActivitySpells.name: lambda warehouse, _: ActivitySpells(warehouse),
    SessionChecks.name: lambda warehouse, dataset: SessionChecks(
        warehouse, dataset.raw(SIGNUPS)
    ),
    StreamingCac.name: lambda warehouse, _: StreamingCac(warehouse),
    StreamingFunnel.name: lambda warehouse, _: StreamingFunnel(warehouse),
    StreamingFunnelEvents.name: lambda warehouse, _: StreamingFunnelEvents(warehouse),
    StreamingCohorts.name: lambda warehouse, dataset: StreamingCohorts(
        warehouse, dataset.current(SIGNUPS)
    ),
}


def stream_file_ingest(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append new CSV exports from a directory to the raw tables and record them in a manifest."""
    job = FileIngest(Warehouse(spark, target))
    job.catch_up(data_dir)
    return job.result()


def stream_session_dedup(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stage the session stream, deduplicating rows that the loader delivers more than once."""
    return replay(SessionDedup(Warehouse(spark, target)), Dataset(spark, data_dir))


def stream_weekly_sessions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Aggregate weekly traffic per channel, separately counting rows loaded over two weeks after the week ends."""
    return replay(WeeklySessions(Warehouse(spark, target)), Dataset(spark, data_dir))


def stream_activity_spells(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Track each listing's activity periods (spells) and flag those followed by over 30 days of inactivity."""
    return replay(ActivitySpells(Warehouse(spark, target)), Dataset(spark, data_dir))


def stream_session_tests(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Check incoming sessions for null, duplicate and orphaned IDs, per load date."""
    dataset = Dataset(spark, data_dir)
    return replay(
        SessionChecks(Warehouse(spark, target), dataset.raw(SIGNUPS)), dataset
    )


def stream_cac_by_channel(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update the weekly acquisition cost from the signup and spend streams."""
    return replay(StreamingCac(Warehouse(spark, target)), Dataset(spark, data_dir))


def stream_funnel_conversion(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update the weekly funnel from the session and contact request streams."""
    return replay(StreamingFunnel(Warehouse(spark, target)), Dataset(spark, data_dir))


def stream_funnel_events(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Join incoming requests to sessions at most three days older, and include the unmatched sessions."""
    return replay(
        StreamingFunnelEvents(Warehouse(spark, target)), Dataset(spark, data_dir)
    )


def stream_therapist_growth(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update the cohort mart from the signup change feed, including cohort reassignments and deletes."""
    dataset = Dataset(spark, data_dir)
    return replay(
        StreamingCohorts(Warehouse(spark, target), dataset.current(SIGNUPS)), dataset
    )

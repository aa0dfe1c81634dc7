"""Jobs that incrementally update stored tables from new loads and the signup change feed.

When rerun on the same warehouse, a job that processes deliveries (batches) skips the completed ones and
resumes with the rows loaded since.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from funnelwright.declarations import (
    CONTACTS,
    SESSIONS,
    SIGNUP_CHANGES,
    SIGNUPS,
    SPEND,
    Source,
)
from funnelwright.operators import changes
from funnelwright.operators.staging import stage
from funnelwright.plans.upkeep import (
    CurrentSessions,
    CurrentSignups,
    IncrementalCac,
    IncrementalFunnel,
)
from funnelwright.session import sized_for
from funnelwright.sources.dataset import Dataset
from funnelwright.sources.deliveries import DeliveryLog
from funnelwright.storage.warehouse import Layer, Warehouse

# Batch boundaries between the historical load, the reporting period's last two months and late-arriving rows.
CUTOFFS = (datetime(2025, 11, 1), datetime(2026, 1, 1))


def sessions_merge_latest(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoffs: Sequence[datetime] = CUTOFFS,
) -> DataFrame:
    """Upsert successive batches into a table holding the latest row per session."""
    sessions = Dataset(spark, data_dir).raw(SESSIONS)
    warehouse = Warehouse(spark, target)
    current_sessions = CurrentSessions(warehouse)
    batch_plan = DeliveryLog(warehouse, current_sessions.name).plan([sessions], cutoffs)
    with sized_for(sessions):
        for batch_id in batch_plan.after(current_sessions.table.last_batch()):
            current_sessions.apply(
                batch_id, sessions.filter(batch_plan.holds(batch_id))
            )
    return current_sessions.read()


def _refresh_mart(
    updater: IncrementalCac | IncrementalFunnel,
    tables: dict[Source, DataFrame],
    cutoffs: Sequence[datetime],
) -> DataFrame:
    batch_plan = DeliveryLog(updater.warehouse, updater.name).plan(
        tables.values(), cutoffs
    )
    with sized_for(*tables.values()):
        for batch_id in batch_plan.after(updater.mart.last_batch()):
            staged_inputs = [
                stage(raw.filter(batch_plan.holds(batch_id)), source)
                for source, raw in tables.items()
            ]
            updater.apply(batch_id, *staged_inputs)
    return updater.mart.read()


def cac_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoffs: Sequence[datetime] = CUTOFFS,
) -> DataFrame:
    """Incrementally refresh the weekly cost mart, rewriting only the weeks affected by each batch."""
    tables = Dataset(spark, data_dir).raw_sources([SIGNUPS, SPEND])
    return _refresh_mart(IncrementalCac(Warehouse(spark, target)), tables, cutoffs)


def funnel_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoffs: Sequence[datetime] = CUTOFFS,
) -> DataFrame:
    """Incrementally refresh the weekly funnel mart, handling requests that arrive before their session."""
    tables = Dataset(spark, data_dir).raw_sources([SESSIONS, CONTACTS])
    return _refresh_mart(IncrementalFunnel(Warehouse(spark, target)), tables, cutoffs)


def signups_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None, batches: int = 3
) -> DataFrame:
    """Merge the change feed, in arrival order, into a table of current signups."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, target)
    current_signups = CurrentSignups(warehouse)
    change_feed = data.raw(SIGNUP_CHANGES)
    with sized_for(data.raw(SIGNUPS), change_feed):
        current_signups.create(data.current(SIGNUPS))
        batch_plan = DeliveryLog(warehouse, current_signups.name).plan(
            [change_feed], parts=batches
        )
        for batch_id in batch_plan.after(current_signups.table.last_batch()):
            current_signups.apply(
                batch_id, change_feed.filter(batch_plan.holds(batch_id))
            )
    return current_signups.read()


def _get_signup_states(data: Dataset) -> tuple[DataFrame, DataFrame]:
    return changes.initial_states(data.current(SIGNUPS)), changes.changed_states(
        data.raw(SIGNUP_CHANGES)
    )


def signup_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write every signup version with its validity interval (SCD Type 2), so past reports can be reproduced."""
    versions = changes.build_signup_history(
        *_get_signup_states(Dataset(spark, data_dir))
    )
    return (
        Warehouse(spark, target).table(Layer.MARTS, "signup_history").replace(versions)
    )


def growth_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which cohorts change, and by how much, once the pending signup changes are applied."""
    return changes.restated_cohorts(*_get_signup_states(Dataset(spark, data_dir)))

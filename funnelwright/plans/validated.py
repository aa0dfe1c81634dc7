"""Builds a funnel mart from valid rows only and quarantines all rejected rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from funnelwright.declarations import CONTACTS, SESSIONS, SIGNUPS, Source
from funnelwright.functions.periods import week_of
from funnelwright.operators import funnel
from funnelwright.operators.joins import union_all
from funnelwright.operators.staging import stage
from funnelwright.operators.validation import validate_contacts, screen_sessions
from funnelwright.session import run_concurrently
from funnelwright.sources.dataset import Dataset
from funnelwright.storage.scratch import ScratchDir
from funnelwright.storage.warehouse import Layer, Warehouse


class RowCountMismatchError(RuntimeError):
    """Raised when a source's valid and quarantined row counts do not sum to its input row count."""


def _filter_valid(screened: DataFrame) -> DataFrame:
    return screened.filter("reason IS NULL")


def quarantine_rejected(
    screened: DataFrame, source: Source, data: Dataset, warehouse: Warehouse
) -> None:
    """Quarantine the rejected rows and raise if the valid and quarantined counts do not sum to the input count."""
    quarantine = warehouse.table(Layer.QUARANTINE, f"invalid_{source.name}")
    dfs_by_label = {
        "input": data.raw(source),
        "valid": _filter_valid(screened),
        "quarantined": quarantine.replace(screened.filter("reason IS NOT NULL")),
    }
    labels_df = union_all(
        df.select(lit(label).alias("part")) for label, df in dfs_by_label.items()
    )
    counts = dict.fromkeys(dfs_by_label, 0) | dict(
        labels_df.groupBy("part").count().collect()
    )
    if counts["valid"] + counts["quarantined"] != counts["input"]:
        raise RowCountMismatchError(f"The rows of {source.name} don't add up: {counts}")


def _weekly_funnel(valid_sessions: DataFrame, valid_contacts: DataFrame) -> DataFrame:
    """Compute the funnel mart without a join, since validation already added the session's channel to each request."""
    requests = stage(valid_contacts, CONTACTS, "channel").select(
        "channel",
        week_of("request_date").alias("session_week"),
        lit(1).alias("contact_requests"),
        col("converted").cast("int").alias("booked_sessions"),
    )
    counts = funnel.sum_funnel_counts(
        funnel.session_funnel_counts(stage(valid_sessions, SESSIONS)), requests
    )
    return funnel.with_conversion_rates(counts.filter("total_sessions > 0"))


def validated_funnel_build(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the weekly funnel from valid rows, quarantining duplicates, orphans and rows without a date."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, target)
    with ScratchDir(spark, "validation") as scratch:
        sessions = scratch.materialize(
            screen_sessions(data.raw(SESSIONS), data.raw(SIGNUPS)), "sessions"
        )
        contacts = scratch.materialize(
            validate_contacts(data.raw(CONTACTS), _filter_valid(sessions)), "contacts"
        )
        run_concurrently(
            spark,
            partial(quarantine_rejected, sessions, SESSIONS, data, warehouse),
            partial(quarantine_rejected, contacts, CONTACTS, data, warehouse),
        )
        return warehouse.publish_mart(
            "mart_validated_funnel",
            _weekly_funnel(_filter_valid(sessions), _filter_valid(contacts)),
        )

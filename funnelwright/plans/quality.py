"""Data quality jobs that test, profile and reconcile the sources."""

import logging
from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, count, desc, lit

from funnelwright.declarations import (
    ACCEPTED_CHANNELS,
    SESSIONS,
    SIGNUPS,
    SOURCES,
    SPEND,
    Source,
)
from funnelwright.operators import data_tests, profiling, reconciliation
from funnelwright.operators.acquisition import count_signups
from funnelwright.operators.joins import union_all
from funnelwright.operators.staging import find_unparseable_rows
from funnelwright.session import sized_for
from funnelwright.sources.dataset import Dataset
from funnelwright.storage.scratch import materialize
from funnelwright.storage.warehouse import Layer, Warehouse

log = logging.getLogger(__name__)

_CHANNEL_COLUMNS = {SIGNUPS: "referral_source", SESSIONS: "channel", SPEND: "channel"}


class SuiteResult(NamedTuple):
    passed: bool
    results: DataFrame


def run_source_tests(data: Dataset, warehouse: Warehouse) -> SuiteResult:
    """Run every declared test, write the results to the audit layer and return them with the overall status."""
    tables = data.raw_sources()
    with sized_for(*tables.values()):
        results = warehouse.table(Layer.AUDIT, "source_tests").replace(
            data_tests.run_declared_tests(tables)
        )
    failed_tests = results.filter("status = 'fail'").collect()
    for test in failed_tests:
        log.info(
            "%s fails on %s.%s: %d failures",
            test.test_name,
            test.source_table,
            test.column_name,
            test.failures,
        )
    log.info("The source tests %s", "failed" if failed_tests else "passed")
    return SuiteResult(not failed_tests, results)


def _run_check_per_source(
    data: Dataset,
    check: Callable[[DataFrame, Source], DataFrame],
    sources: Collection[Source] = SOURCES,
) -> DataFrame:
    """Run a check on each raw source and union the results, adding a ``source_table`` column."""
    return union_all(
        check(raw_df, source).select(lit(source.name).alias("source_table"), "*")
        for source, raw_df in data.raw_sources(sources).items()
    )


def source_test_suite(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run the declared data tests on the four sources and return the status of each test."""
    return run_source_tests(Dataset(spark, data_dir), Warehouse(spark, target)).results


def duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate IDs and whether their rows match or conflict."""
    return _run_check_per_source(Dataset(spark, data_dir), data_tests.duplicate_ids)


def null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rows with a null in a required column, including their ID and load timestamp for tracing."""
    return _run_check_per_source(Dataset(spark, data_dir), data_tests.null_violations)


def unaccepted_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows for each channel value that is not one of the five accepted values."""

    def count_unaccepted_channels(raw_df: DataFrame, source: Source) -> DataFrame:
        channels = raw_df.select(col(_CHANNEL_COLUMNS[source]).alias("channel"))
        return data_tests.count_unaccepted_values(
            channels, "channel", ACCEPTED_CHANNELS
        )

    return _run_check_per_source(
        Dataset(spark, data_dir), count_unaccepted_channels, _CHANNEL_COLUMNS
    )


def orphan_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw sessions whose ``therapist_id`` has no matching signup."""
    data = Dataset(spark, data_dir)
    therapist_ids = data_tests.get_distinct_ids(
        data.raw(SIGNUPS), SIGNUPS, "therapist_id"
    )
    return data_tests.find_orphan_rows(
        data.raw(SESSIONS).select(*SESSIONS.columns), "therapist_id", therapist_ids
    )


def unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every raw value that staging cannot parse as its expected type."""

    def find_unparseable_values(raw_df: DataFrame, source: Source) -> DataFrame:
        record_id = col(source.id_column).alias("record_id")
        return find_unparseable_rows(raw_df, source).select(
            record_id, "column_name", "expected_type", "raw_value"
        )

    return _run_check_per_source(Dataset(spark, data_dir), find_unparseable_values)


def source_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each source as a quick load completeness check."""
    return _run_check_per_source(
        Dataset(spark, data_dir),
        lambda raw_df, _: raw_df.agg(count("*").alias("row_count")),
    )


def signups_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count signup rows per channel, in descending order, as a sanity check on the channel mix."""
    counts = count_signups(Dataset(spark, data_dir).signups, "channel")
    return counts.select("channel", "signups").orderBy(
        desc("signups"), asc_nulls_last("channel")
    )


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every source column: null, empty and distinct counts, plus the longest and most frequent values."""
    tables = Dataset(spark, data_dir).raw_sources()
    with sized_for(*tables.values()):
        return materialize(profiling.profile_columns(tables), "profile")


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion lag by source and load month, to show when weekly metrics can be considered complete."""
    return profiling.profile_ingestion_lag(Dataset(spark, data_dir).raw_sources())


def spend_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile source spend against the CAC mart, giving the reason for any excluded spend."""
    data = Dataset(spark, data_dir)
    return reconciliation.reconcile_spend(data.spend, data.signups)


def contact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw contact requests against the funnel mart by week."""
    data = Dataset(spark, data_dir)
    return reconciliation.reconcile_contacts(data.contacts, data.sessions)


def contact_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the contact requests that fail an integrity check on their session, therapist or date."""
    data = Dataset(spark, data_dir)
    visits = materialize(
        reconciliation.requested_visits(data.sessions, data.contacts),
        "requested-visits",
    )
    return reconciliation.audit_contact_links(data.contacts, visits, data.signups)

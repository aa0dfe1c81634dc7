"""Jobs that write row-level extracts for downstream consumers."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from funnelwright.declarations import CONTACTS, SESSIONS, SIGNUPS, Source
from funnelwright.functions.periods import Period, month_of
from funnelwright.operators import sampling
from funnelwright.operators.funnel import funnel_events
from funnelwright.operators.staging import stage
from funnelwright.session import run_concurrently
from funnelwright.sources.dataset import Dataset
from funnelwright.sources.deliveries import require_loaded_at, load_time_literal
from funnelwright.storage.warehouse import Layer, Warehouse

FIRST_RUN_CUTOFF = datetime(2025, 10, 15)
BACKFILL_MONTHS = Period(date(2025, 10, 1), date(2025, 12, 31))


def therapist_sample_extract(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    one_in: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Write a sample of each channel's therapists (10% by default) and all their rows to the sample layer.

    The layer is a regular dataset, so any job that does not need spend data can be tested against it.
    """
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, target)
    sample = sampling.sample_therapists_by_channel(data.therapists, one_in, seed)
    sample = warehouse.table(Layer.SAMPLE, "drawn_therapists").replace(sample)

    def extract(source: Source) -> DataFrame:
        return warehouse.table(Layer.SAMPLE, source.name).replace(
            sampling.filter_to_sample(sample, data.raw(source))
        )

    _, sessions, contacts = run_concurrently(
        spark, *[partial(extract, source) for source in (SIGNUPS, SESSIONS, CONTACTS)]
    )
    report = sample
    for count_column, df in {
        "session_rows": sessions,
        "contact_rows": contacts,
    }.items():
        counts = df.groupBy("therapist_id").agg(count("*").alias(count_column))
        report = report.join(counts, "therapist_id", "left").fillna(0, [count_column])
    return report


class EventArchive:
    """A plain Parquet table of funnel events, partitioned by session month and built from raw rows."""

    SCHEMA = (
        "session_id string, therapist_id string, session_date date, channel string, page_views int, "
        "request_id string, request_date date, converted boolean, has_contact_request boolean, session_month date"
    )

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        self.path = warehouse.path(Layer.MARTS, "funnel_events")
        self._complete_marker = f"{self.path}/_FIRST_RUN_COMPLETE"

    def is_complete(self) -> bool:
        """Return whether a full load has completed."""
        return self._warehouse.files.exists(self._complete_marker)

    def write_all(self, sessions: DataFrame, contacts: DataFrame) -> None:
        self._replace_months(stage(sessions, SESSIONS), stage(contacts, CONTACTS))
        self._warehouse.files.touch(self._complete_marker)

    def backfill(
        self, sessions: DataFrame, contacts: DataFrame, months: Period
    ) -> None:
        """Rebuild every monthly partition that overlaps ``months``, leaving the others unchanged."""
        previous_files = self._files_of(months)
        # Valid date strings sort chronologically, and filtering on the raw string allows predicate pushdown.
        # Unparseable strings in that range have a null month and must not overwrite the undated sessions' partition.
        bounds = months.whole_months()
        in_range = sessions.filter(
            col("session_date").between(str(bounds.first_day), str(bounds.last_day))
        )
        self._replace_months(
            stage(in_range, SESSIONS).filter("session_date IS NOT NULL"),
            stage(contacts, CONTACTS),
        )
        # Dynamic overwrite only replaces partitions that receive rows, so clear any that no longer have rows.
        for partition_dir in {
            file.rpartition("/")[0] for file in previous_files & self._files_of(months)
        }:
            self.read().drop("session_month").limit(0).write.mode("overwrite").parquet(
                partition_dir
            )

    def read(self) -> DataFrame:
        return self._warehouse.spark.read.schema(self.SCHEMA).parquet(self.path)

    def _files_of(self, months: Period) -> set[str]:
        partition_values = ",".join(map(str, months.month_starts()))
        return set(
            self._warehouse.files.glob(
                f"{self.path}/session_month={{{partition_values}}}/part-*"
            )
        )

    def _replace_months(self, sessions: DataFrame, contacts: DataFrame) -> None:
        events = funnel_events(sessions, contacts).withColumn(
            "session_month", month_of("session_date")
        )
        # Rebalancing coalesces small partitions and splits large ones, so the file count scales with data size.
        rebalanced = events.hint("rebalance", "session_month")
        writer = rebalanced.write.partitionBy("session_month").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").parquet(self.path)


def funnel_events_backfill(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    months: Period = BACKFILL_MONTHS,
    first_run_cutoff: datetime = FIRST_RUN_CUTOFF,
) -> DataFrame:
    """Backfill the given months of the funnel event archive to include late-arriving rows.

    If the archive does not exist yet, it is first built from the rows loaded before ``first_run_cutoff``.
    Returns the row counts of each monthly partition after the backfill.
    """
    data = Dataset(spark, data_dir)
    archive = EventArchive(Warehouse(spark, target))
    if not archive.is_complete():
        is_before_cutoff = require_loaded_at() < load_time_literal(first_run_cutoff)
        archive.write_all(
            data.raw(SESSIONS).filter(is_before_cutoff),
            data.raw(CONTACTS).filter(is_before_cutoff),
        )
    archive.backfill(data.raw(SESSIONS), data.raw(CONTACTS), months)
    return (
        archive.read()
        .groupBy("session_month")
        .agg(
            count("*").alias("event_rows"),
            count("request_id").alias("contact_rows"),
            count_if("converted").alias("booked_rows"),
        )
        .withColumn(
            "was_backfilled",
            coalesce(months.whole_months().contains("session_month"), lit(False)),
        )
    )

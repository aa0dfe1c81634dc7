"""Streaming jobs whose only input stream is the directory sessions."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    current_timestamp,
    datediff,
    floor,
    greatest,
    isnull,
    lit,
    to_date,
    unix_date,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from funnelwright.declarations import SESSIONS
from funnelwright.functions.columns import coalesce_zero
from funnelwright.functions.periods import REPORTING_PERIOD, week_of
from funnelwright.operators.activity import merge_spells
from funnelwright.operators.joins import union_all
from funnelwright.operators.staging import stage
from funnelwright.plans.upkeep import add_to_totals
from funnelwright.session import SHUFFLE_PARTITIONS, SPLIT_BYTES
from funnelwright.sources.deliveries import require_loaded_at
from funnelwright.storage.warehouse import Layer, Warehouse
from funnelwright.streaming.live_job import (
    SMALL_STATE_CONF,
    StreamingJob,
    for_each_batch,
    large_state_conf,
    write_updates,
)


class SessionDedup(StreamingJob):
    """Stages incoming sessions, deduplicating them on their raw column values.

    Each task holds its partition of a micro-batch in memory, and the state cannot be repartitioned later. Large
    loads are therefore processed in several micro-batches, each limited to about one input split per partition.
    """

    name = "session_dedup"
    inputs = (SESSIONS,)

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.table = warehouse.table(Layer.STAGING, "distinct_sessions")
        self.settings = large_state_conf(self.spark)
        batch_bytes = int(self.settings[SHUFFLE_PARTITIONS]) * int(
            self.settings[SPLIT_BYTES]
        )
        self.read_options = {"maxBytesPerTrigger": batch_bytes}

    def writers(self, sessions: DataFrame) -> dict[str, DataStreamWriter]:
        # dropDuplicates would shuffle all duplicates of a row to one task; an aggregate combines them map-side.
        # current_timestamp identifies the micro-batch, so a row is new if its min and max timestamps are equal.
        new_rows = (
            sessions.withColumn("batch_time", current_timestamp())
            .groupBy(*SESSIONS.columns)
            .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
            .filter("is_new")
        )
        return {
            "rows": write_updates(
                stage(new_rows, SESSIONS), self.table, self.table.append
            )
        }

    def result(self) -> DataFrame:
        return self.table.read()


class WeeklySessions(StreamingJob):
    """Aggregates weekly traffic per channel, finalizing each week ``grace_days`` after it ends.

    Lateness is based on each row's own load time, so a far-future date cannot close other weeks as it would
    with a watermark. Late rows are counted separately and quarantined along with rows that have no date.
    """

    name = "weekly_sessions"
    inputs = (SESSIONS,)
    settings = SMALL_STATE_CONF

    def __init__(self, warehouse: Warehouse, grace_days: int = 14) -> None:
        super().__init__(warehouse)
        self.grace_days = grace_days
        self.table = warehouse.keyed_table(
            Layer.MARTS, "live_weekly_sessions", ["channel", "session_week"]
        )
        self.set_aside_path = warehouse.path(
            Layer.QUARANTINE, "late_or_undated_sessions"
        )

    def writers(self, sessions: DataFrame) -> dict[str, DataStreamWriter]:
        days_since_monday = datediff(to_date("loaded_at"), week_of("session_date"))
        reason = when(isnull("session_date"), "undated").when(
            days_since_monday >= 7 + self.grace_days, "late"
        )
        flagged_sessions = stage(sessions, SESSIONS, "loaded_at").withColumn(
            "reason", reason
        )
        on_time = isnull("reason")
        totals = (
            flagged_sessions.groupBy(
                "channel", week_of("session_date").alias("session_week")
            )
            .agg(
                count_if(on_time).alias("sessions"),
                coalesce_zero(F.sum(when(on_time, F.col("page_views")))).alias(
                    "page_views"
                ),
                count_if(F.col("reason") == "late").alias("late_sessions"),
            )
            .filter("sessions + late_sessions > 0")
        )
        return {
            "totals": write_updates(totals, self.table, self.table.upsert),
            "set_aside": flagged_sessions.filter(~on_time)
            .writeStream.format("parquet")
            .option("path", self.set_aside_path),
        }

    def result(self) -> DataFrame:
        return self.table.read()


class ActivitySpells(StreamingJob):
    """Tracks each listing's activity periods (spells). A late session may extend a spell or merge two of them."""

    name = "activity_spells"
    inputs = (SESSIONS,)

    def __init__(
        self,
        warehouse: Warehouse,
        max_gap_days: int = 30,
        as_of: date = REPORTING_PERIOD.last_day,
    ) -> None:
        super().__init__(warehouse)
        self.max_gap_days = max_gap_days
        self.as_of = as_of
        self.table = warehouse.keyed_table(
            Layer.MARTS, "live_activity_spells", ["therapist_id"], bucketed=True
        )

    def writers(self, sessions: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "spells": for_each_batch(
                self.apply,
                stage(sessions, SESSIONS).select("therapist_id", "session_date"),
            )
        }

    def apply(self, batch: int, sessions: DataFrame) -> None:
        # Pre-aggregate by date bucket. No gap within a bucket can exceed max_gap_days, so its sessions form one
        # spell. This reduces even the busiest listing to one row per bucket before sorting.
        date_bucket = floor(unix_date("session_date") / (self.max_gap_days + 1))
        spells = (
            sessions.dropna()
            .groupBy("therapist_id", date_bucket.alias("stretch"))
            .agg(
                F.min("session_date").alias("spell_start"),
                F.max("session_date").alias("spell_end"),
                count("*").alias("sessions"),
            )
            .drop("stretch")
        )
        self.table.merge(
            spells, batch, partial(merge_spells, max_gap_days=self.max_gap_days)
        )

    def result(self) -> DataFrame:
        days_inactive = datediff(lit(self.as_of), "spell_end")
        return self.table.read().withColumn(
            "went_dormant", days_inactive > self.max_gap_days
        )


class SessionChecks(StreamingJob):
    """Runs data quality checks on sessions, per load date. Failures are recorded and never stop the stream."""

    name = "session_checks"
    inputs = (SESSIONS,)
    FAILURES = (
        "null_session_ids",
        "null_therapist_ids",
        "orphan_rows",
        "repeated_id_rows",
    )

    def __init__(self, warehouse: Warehouse, signups: DataFrame) -> None:
        super().__init__(warehouse)
        self._signups: DataFrame | None = signups
        self.signed_up = warehouse.table(
            Layer.STATE, f"{self.name}/signed_up", bucket_by=["therapist_id"]
        )
        self.first_loads = warehouse.table(
            Layer.STATE, f"{self.name}/first_loads", bucket_by=["session_id"]
        )
        self.table = warehouse.keyed_table(
            Layer.AUDIT, "live_session_checks", ["load_date"]
        )

    def writers(self, sessions: DataFrame) -> dict[str, DataStreamWriter]:
        if self._signups is not None:
            self.signed_up.replace(
                self._signups.select("therapist_id").dropna().distinct()
            )
            self._signups = None
        session_loads = sessions.select(
            "session_id",
            "therapist_id",
            to_date(require_loaded_at()).alias("load_date"),
        )
        return {"checks": for_each_batch(self.apply, session_loads)}

    def apply(self, batch: int, session_loads: DataFrame) -> None:
        self.first_loads.append(self._first_loads_set_by(session_loads, batch), batch)
        # Every row with an ID is initially counted as a duplicate. Subtract one on each ID's first load date,
        # and add one back on its previous first load date if loads arrived out of order.
        adjustments = self.first_loads.read_batch(batch).selectExpr(
            "stack(2, first_load_date, -1, replaced_date, 1) AS (load_date, repeated_id_rows)"
        )
        increments = (
            union_all([self._row_failures(session_loads), adjustments.dropna()])
            .groupBy("load_date")
            .agg(
                *[
                    coalesce_zero(F.sum(col)).alias(col)
                    for col in ("row_count", *self.FAILURES)
                ]
            )
        )
        add_to_totals(self.table, increments, batch)

    def _row_failures(self, session_loads: DataFrame) -> DataFrame:
        known_therapists = self.signed_up.lookup(session_loads, before=1).withColumn(
            "signed_up", lit(True)
        )
        return (
            session_loads.groupBy("therapist_id", "load_date")
            .agg(count("*").alias("row_count"), count("session_id").alias("with_id"))
            .join(known_therapists, "therapist_id", "left")
            .selectExpr(
                "load_date",
                "row_count",
                "row_count - with_id AS null_session_ids",
                "if(therapist_id IS NULL, row_count, 0) AS null_therapist_ids",
                "if(therapist_id IS NOT NULL AND signed_up IS NULL, row_count, 0) AS orphan_rows",
                "with_id AS repeated_id_rows",
            )
        )

    def _first_loads_set_by(self, session_loads: DataFrame, batch: int) -> DataFrame:
        """Return the session IDs in a batch that are new or have an earlier load date than previously recorded."""
        occurrences = session_loads.filter("session_id IS NOT NULL").withColumn(
            "known_date", lit(None).cast("date")
        )
        if (
            history := self.first_loads.lookup(session_loads, before=batch)
        ) is not None:
            occurrences = union_all(
                [
                    occurrences,
                    history.selectExpr("session_id", "first_load_date AS known_date"),
                ]
            )
        return (
            occurrences.groupBy("session_id")
            .agg(
                F.min("load_date").alias("first_load_date"),
                F.min("known_date").alias("replaced_date"),
            )
            .filter("replaced_date IS NULL OR first_load_date < replaced_date")
        )

    def result(self) -> DataFrame:
        return self.table.read().withColumn("passed", greatest(*self.FAILURES) == 0)

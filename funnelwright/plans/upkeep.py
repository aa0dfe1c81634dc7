"""Incrementally maintained tables, shared by scheduled and streaming jobs.

Each has an ``apply`` method that takes a batch ID, increasing from 1, and that batch's new rows. Every
write is tied to the batch ID and reads the other tables as they were before that batch. This makes batches
idempotent: on a retry after a failure at any point, completed writes are skipped and the rest give the same result.

Tables that grow with the history are bucketed by ID, so a batch shuffles only its own rows, never the stored ones.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, struct

from funnelwright.declarations import SESSIONS
from funnelwright.functions.periods import week_of
from funnelwright.operators import acquisition, changes, funnel
from funnelwright.operators.joins import join_null_safe
from funnelwright.operators.skew import HotKeys, collapse_hot_duplicates
from funnelwright.operators.staging import stage
from funnelwright.operators.versions import current_rows
from funnelwright.session import run_concurrently
from funnelwright.storage.tables import KeyedTable, StoredTable
from funnelwright.storage.warehouse import Layer, Warehouse


def add_to_totals(
    totals: KeyedTable, increments: DataFrame, batch_id: int
) -> DataFrame:
    """Add ``increments`` (one row per key) to the running totals and return the updated totals for those keys.

    A total remains null until a non-null value is added to it.
    """
    measures = [column for column in increments.columns if column not in totals.key]
    if (existing := totals.read_before(batch_id)) is not None:
        previous_totals = existing.select(
            *totals.key, struct(*measures).alias("earlier")
        )
        sum_exprs = [
            f"coalesce({name} + earlier.{name}, {name}, earlier.{name}) AS {name}"
            for name in measures
        ]
        increments = join_null_safe(
            increments, previous_totals, totals.key, "left"
        ).selectExpr(*totals.key, *sum_exprs)
    totals.upsert(increments, batch_id)
    return totals.read_batch(batch_id)


class SaltedHistory:
    """An append-only history of rows from all batches, for lookups by session ID.

    The rows cannot be pre-aggregated, so hot keys are salted to spread their rows across buckets.
    """

    KEY = ("session_id", "slice")

    def __init__(self, warehouse: Warehouse, name: str) -> None:
        self.table = warehouse.table(Layer.STATE, name, bucket_by=self.KEY)

    def append(self, df: DataFrame, batch_id: int) -> tuple[DataFrame, HotKeys]:
        """Append a batch and return its stored rows, along with all keys salted in any batch so far."""
        self.table.append(
            df.withColumn(
                "slice", HotKeys.find(df, "session_id").one_slice(df.columns)
            ),
            batch_id,
        )
        return self.table.read_batch(batch_id).drop("slice"), self._sliced_ids()

    def lookup(self, keys_df: DataFrame, hot: HotKeys, before: int) -> DataFrame | None:
        """Return the rows from earlier batches whose session ID appears in ``keys_df``."""
        matched_df = self.table.lookup(self._keys(keys_df, hot), before)
        return None if matched_df is None else matched_df.drop("slice")

    def lookup_in_batch(
        self, keys_df: DataFrame, hot: HotKeys, batch_id: int
    ) -> DataFrame:
        """Return the rows from the given batch whose session ID appears in ``keys_df``."""
        salted_keys = self.table.aligned(self._keys(keys_df, hot).distinct())
        return (
            self.table.read_batch(batch_id)
            .join(salted_keys, list(self.KEY), "left_semi")
            .drop("slice")
        )

    def without(self, visits: DataFrame, date_column: str, before: int) -> DataFrame:
        """Return the rows from earlier batches with no match in ``visits`` on session ID and ``date_column``."""
        visit_dates = visits.groupBy("session_id").agg(
            collect_set(date_column).alias("_days")
        )
        visit_dates = self.table.aligned(
            visit_dates.withColumn("slice", self._sliced_ids().every_slice())
        )
        joined_df = self.table.read_before(before).join(
            visit_dates, list(self.KEY), "left"
        )
        return joined_df.filter(
            f"array_contains(_days, {date_column}) IS NOT TRUE"
        ).drop("slice", "_days")

    def _sliced_ids(self) -> HotKeys:
        salt_counts = (
            self.table.read()
            .filter("slice > 0")
            .groupBy("session_id")
            .agg(F.max("slice") + 1)
        )
        return HotKeys("session_id", dict(salt_counts.collect()))

    @staticmethod
    def _keys(keys_df: DataFrame, hot: HotKeys) -> DataFrame:
        """Build the salted lookup keys. Hot keys are deduplicated before being replicated for each salt value."""
        session_ids = collapse_hot_duplicates(keys_df.select("session_id"), hot, "rows")
        return session_ids.select("session_id", hot.every_slice().alias("slice"))


class CurrentSessions:
    """The latest record for each session. Rows are stored raw because version tie-breaking uses the raw text."""

    name = "current_sessions"

    def __init__(self, warehouse: Warehouse) -> None:
        self.table = warehouse.keyed_table(
            Layer.STAGING, self.name, ["session_id"], bucketed=True
        )
        self.quarantine = warehouse.table(Layer.QUARANTINE, "sessions_without_id")

    def apply(self, batch_id: int, sessions: DataFrame) -> None:
        self.quarantine.append(sessions.filter("session_id IS NULL"), batch_id)
        incoming = sessions.filter("session_id IS NOT NULL").withColumn(
            "first_loaded_at", col("loaded_at")
        )
        self.table.merge(incoming, batch_id, partial(current_rows, source=SESSIONS))

    def read(self) -> DataFrame:
        return stage(self.table.read(), SESSIONS, "loaded_at", "first_loaded_at")


class CurrentSignups:
    """Each therapist's latest state from the change feed. Deleted therapists are retained as tombstones."""

    def __init__(self, warehouse: Warehouse, name: str = "current_signups") -> None:
        self.name = name
        self.table = warehouse.keyed_table(
            Layer.STAGING, name, ["therapist_id"], bucketed=True
        )

    def create(self, current_signups: DataFrame) -> None:
        """Write the initial signup snapshot for the change feed, unless the table already exists."""
        self.table.upsert(changes.initial_states(current_signups), batch=0)

    def apply(self, batch_id: int, raw_changes: DataFrame) -> None:
        self.table.merge(
            changes.changed_states(raw_changes), batch_id, changes.latest_states
        )

    def read(self) -> DataFrame:
        return changes.states_to_signups(self.table.read())


class IncrementalCac:
    """Maintains the weekly CAC mart from staged rows. The running totals include spend for weeks with no signups yet."""

    KEY = ("channel", "signup_week")

    def __init__(self, warehouse: Warehouse, name: str = "incremental_cac") -> None:
        self.warehouse = warehouse
        self.name = name
        self.totals = warehouse.keyed_table(Layer.STATE, f"{name}/totals", self.KEY)
        self.mart = warehouse.keyed_table(Layer.MARTS, name, self.KEY)

    def apply(self, batch_id: int, signups: DataFrame, spend: DataFrame) -> None:
        increments = acquisition.channel_totals(signups, spend, signup_week=week_of)
        updated = add_to_totals(self.totals, increments, batch_id).filter("signups > 0")
        self.mart.upsert(
            acquisition.with_weekly_costs(updated).withColumn(
                "last_delivery", lit(batch_id)
            ),
            batch_id,
        )


class IncrementalFunnel:
    """Maintains the weekly funnel mart from staged sessions and requests, which may be out of order or arbitrarily late.

    State from past batches is limited to what later joins need: each session's channel and the weekly request
    counts for each session ID.
    """

    KEY = ("channel", "session_week")

    def __init__(self, warehouse: Warehouse, name: str = "incremental_funnel") -> None:
        self.warehouse = warehouse
        self.name = name
        self.channels = warehouse.table(
            Layer.STATE, f"{name}/sessions", bucket_by=["session_id"]
        )
        self.requests = warehouse.table(
            Layer.STATE, f"{name}/requests", bucket_by=["session_id"]
        )
        self.totals = warehouse.keyed_table(Layer.STATE, f"{name}/totals", self.KEY)
        self.mart = warehouse.keyed_table(Layer.MARTS, name, self.KEY)

    def apply(self, batch_id: int, sessions: DataFrame, contacts: DataFrame) -> None:
        def append_state(table: StoredTable, df: DataFrame) -> DataFrame:
            table.append(df, batch_id)
            return table.read_batch(batch_id)

        channels, requests = run_concurrently(
            self.warehouse.spark,
            partial(
                append_state,
                self.channels,
                funnel.preaggregate_sessions(sessions, "channel"),
            ),
            partial(append_state, self.requests, funnel.weekly_requests(contacts)),
        )
        join_pairs = [(channels, requests)]
        if (
            previous_channels := self.channels.lookup(requests, before=batch_id)
        ) is not None:
            join_pairs += (previous_channels, requests), (
                channels,
                self.requests.lookup(channels, before=batch_id),
            )
        request_counts = [funnel.request_funnel_counts(*pair) for pair in join_pairs]
        increments = funnel.sum_funnel_counts(
            funnel.session_funnel_counts(sessions), *request_counts
        )
        updated = add_to_totals(self.totals, increments, batch_id).filter(
            "total_sessions > 0"
        )
        self.mart.upsert(
            funnel.with_conversion_rates(updated).withColumn(
                "last_delivery", lit(batch_id)
            ),
            batch_id,
        )

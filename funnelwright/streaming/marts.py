"""Streaming versions of the three marts and of the underlying funnel events."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from funnelwright.declarations import CONTACTS, SESSIONS, SIGNUP_CHANGES, SIGNUPS, SPEND
from funnelwright.functions.periods import week_of
from funnelwright.operators import acquisition, changes, cohorts, funnel
from funnelwright.operators.joins import union_all
from funnelwright.operators.staging import stage
from funnelwright.plans.upkeep import CurrentSignups, IncrementalFunnel, SaltedHistory
from funnelwright.session import run_concurrently
from funnelwright.storage.scratch import ScratchDir
from funnelwright.storage.warehouse import Layer, Warehouse
from funnelwright.streaming.live_job import (
    SMALL_STATE_CONF,
    StreamingJob,
    for_each_batch,
    write_updates,
)


class StreamingCac(StreamingJob):
    """Maintains weekly acquisition cost. Unlike the batch mart, it includes weeks with spend but no signups yet."""

    name = "live_cac"
    inputs = (SIGNUPS, SPEND)
    settings = SMALL_STATE_CONF

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.table = warehouse.keyed_table(
            Layer.MARTS, self.name, ["channel", "report_week"]
        )

    def writers(
        self, signups: DataFrame, spend: DataFrame
    ) -> dict[str, DataStreamWriter]:
        totals = acquisition.channel_totals(
            stage(signups, SIGNUPS), stage(spend, SPEND), report_week=week_of
        )
        costs = acquisition.with_weekly_costs(
            totals.dropna(subset=self.table.key), rates=False
        )
        return {"costs": write_updates(costs, self.table, self.table.upsert)}

    def result(self) -> DataFrame:
        return self.table.read()


class StreamingFunnel(StreamingJob):
    """Maintains the weekly funnel mart.

    Spark cannot aggregate the output of a stream-stream join without a watermark, so each micro-batch
    uses the same incremental update as a scheduled delivery.
    """

    name = "live_funnel"
    inputs = (SESSIONS, CONTACTS)

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.funnel = IncrementalFunnel(warehouse, self.name)

    def writers(
        self, sessions: DataFrame, contacts: DataFrame
    ) -> dict[str, DataStreamWriter]:
        # Columns are not pruned inside a micro-batch, so select only those the funnel needs.
        staged_sessions = stage(sessions, SESSIONS).select(
            "session_id", "channel", "session_date"
        )
        requests = stage(contacts, CONTACTS).select(
            "session_id", "request_date", "converted"
        )
        return {"funnel": for_each_batch(self.funnel.apply, staged_sessions, requests)}

    def result(self) -> DataFrame:
        return self.funnel.mart.read().drop("last_delivery")


class StreamingFunnelEvents(StreamingJob):
    """Joins sessions to the requests made within ``max_lag_days`` of them, regardless of arrival order.

    Matches are appended as they are found. An unmatched session may still get a request later, so unmatched
    sessions are recomputed and stored whenever the job finishes a run.
    """

    name = "live_funnel_events"
    inputs = (SESSIONS, CONTACTS)

    def __init__(self, warehouse: Warehouse, max_lag_days: int = 3) -> None:
        super().__init__(warehouse)
        self.max_lag_days = max_lag_days
        self.sessions = SaltedHistory(warehouse, f"{self.name}/sessions")
        self.requests = SaltedHistory(warehouse, f"{self.name}/requests")
        self.matched = warehouse.table(Layer.MARTS, "live_matched_sessions")
        self.unmatched = warehouse.table(Layer.MARTS, "live_unmatched_sessions")

    def writers(
        self, sessions: DataFrame, contacts: DataFrame
    ) -> dict[str, DataStreamWriter]:
        requests = stage(contacts, CONTACTS).select(
            "session_id", *funnel.REQUEST_COLUMNS
        )
        return {
            "events": for_each_batch(self.apply, stage(sessions, SESSIONS), requests)
        }

    def apply(self, batch: int, sessions: DataFrame, requests: DataFrame) -> None:
        valid_requests = requests.dropna(subset=["session_id", "request_date"])
        (sessions, session_hot_keys), (requests, request_hot_keys) = run_concurrently(
            self.spark,
            partial(self.sessions.append, sessions, batch),
            partial(self.requests.append, valid_requests, batch),
        )
        # Only sessions referenced by a request are shuffled out of their buckets for the join.
        join_inputs = [
            (
                self.sessions.lookup(requests, session_hot_keys, before=batch + 1),
                requests,
            )
        ]
        with ScratchDir(self.spark, "pairs") as scratch:
            if (
                prior_requests := self.requests.lookup(
                    sessions, request_hot_keys, before=batch
                )
            ) is not None:
                prior_requests = scratch.materialize(prior_requests)
                join_inputs.append(
                    (
                        self.sessions.lookup_in_batch(
                            prior_requests, session_hot_keys, batch
                        ),
                        prior_requests,
                    )
                )
            hot_keys = session_hot_keys, request_hot_keys
            matches = (
                funnel.join_requests_within_lag(*sides, *hot_keys, self.max_lag_days)
                for sides in join_inputs
            )
            self.matched.append(union_all(matches), batch)

    def finish(self) -> None:
        if self.matched.exists() and not self.unmatched.has_batch(
            batch := self.matched.last_batch()
        ):
            unmatched_sessions = self.sessions.without(
                self.matched.read(), "session_date", before=batch + 1
            )
            self.unmatched.replace_once(unmatched_sessions, batch)

    def result(self) -> DataFrame:
        self.finish()
        return funnel.with_request_flag(
            union_all([self.matched.read(), self.unmatched.read()])
        )


class StreamingCohorts(StreamingJob):
    """Maintains the monthly cohort mart from the signup change feed.

    Each change retracts the therapist from their previous cohort's counts and adds them to the new cohort's.
    """

    name = "live_cohorts"
    inputs = (SIGNUP_CHANGES,)

    def __init__(self, warehouse: Warehouse, current_signups: DataFrame) -> None:
        super().__init__(warehouse)
        self._starting_signups = current_signups
        self.signups = CurrentSignups(warehouse, "live_signups")
        self.table = warehouse.table(Layer.MARTS, self.name)

    def writers(self, change_feed: DataFrame) -> dict[str, DataStreamWriter]:
        if not self.table.exists():
            self.signups.create(self._starting_signups)
            self.table.replace_once(
                self._counts(self.signups.table.read_batch(0)), batch=0
            )
        return {"cohorts": for_each_batch(self.apply, change_feed)}

    def apply(self, batch: int, change_feed: DataFrame) -> None:
        self.signups.apply(batch, change_feed)
        new_states = self.signups.table.read_batch(batch)
        old_states = self.signups.table.lookup(new_states, before=batch)
        retractions = self._counts(old_states).withColumns(
            {col: -F.col(col) for col in cohorts.SIGNUP_COUNT_COLUMNS}
        )
        counts = (
            union_all(
                [self.table.read_before(batch), retractions, self._counts(new_states)]
            )
            .groupBy("cohort_month", "channel")
            .agg(*[F.sum(col).alias(col) for col in cohorts.SIGNUP_COUNT_COLUMNS])
        )
        self.table.replace_once(counts.filter("signups > 0"), batch)

    @staticmethod
    def _counts(states: DataFrame) -> DataFrame:
        return cohorts.cohort_counts(changes.states_to_signups(states))

    def result(self) -> DataFrame:
        return cohorts.with_cohort_rates(self.table.read())

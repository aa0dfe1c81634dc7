"""The patient funnel: a directory session leads to a contact request, which may become a booking."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_sub, explode, lit, sequence

from funnelwright.functions.columns import ColumnOrName, coalesce_zero
from funnelwright.functions.periods import week_of
from funnelwright.functions.ratios import ratio
from funnelwright.operators.joins import union_all
from funnelwright.operators.skew import (
    HotKeys,
    skew_inner_join,
    skew_left_join,
    collapse_hot_duplicates,
)

STAGE_COUNTS = ("total_sessions", "contact_requests", "booked_sessions")
REQUEST_COLUMNS = ("request_id", "request_date", "converted")


class Traffic(NamedTuple):
    """Staged sessions and all contact requests that reference them."""

    sessions: DataFrame
    contacts: DataFrame
    may_have_hot_ids: bool = True


def with_request_flag(events: DataFrame) -> DataFrame:
    return events.withColumn("has_contact_request", col("request_id").isNotNull())


def funnel_events(
    sessions: DataFrame, contacts: DataFrame, may_have_hot_ids: bool = True
) -> DataFrame:
    """Left join sessions to their contact requests on ``session_id``."""
    requests = contacts.select("session_id", *REQUEST_COLUMNS).filter(
        col("session_id").isNotNull()
    )
    if not may_have_hot_ids:
        return with_request_flag(sessions.join(requests, "session_id", "left"))
    hot_keys = HotKeys.find_each((sessions, "session_id"), (requests, "session_id"))
    return with_request_flag(skew_left_join(sessions, requests, *hot_keys))


def join_requests_within_lag(
    sessions: DataFrame,
    requests: DataFrame,
    session_hot_keys: HotKeys,
    request_hot_keys: HotKeys,
    max_lag_days: int,
) -> DataFrame:
    """Inner join sessions to their requests made on the same day or up to ``max_lag_days`` later.

    Each request is exploded into one row per candidate session date. Including that date in the join key
    avoids generating out-of-range pairs, even for heavily duplicated session ids.
    """
    candidate_dates = sequence(date_sub("request_date", max_lag_days), "request_date")
    exploded_requests = requests.withColumn("session_date", explode(candidate_dates))
    joined = skew_inner_join(
        sessions,
        exploded_requests,
        session_hot_keys,
        request_hot_keys,
        also_on=["session_date"],
    )
    return joined.select(*sessions.columns, *REQUEST_COLUMNS)


def preaggregate_sessions(
    sessions: DataFrame, *columns: str, may_have_hot_ids: bool = True
) -> DataFrame:
    """Select ``session_id`` and ``columns``, drop null ids and pre-aggregate duplicate rows for hot keys.

    Each output row represents ``session_rows`` input rows, so downstream joins can multiply counts
    instead of materializing every pair.
    """
    sessions_with_id = sessions.select("session_id", *columns).filter(
        col("session_id").isNotNull()
    )
    hot_keys = (
        HotKeys.find(sessions_with_id, "session_id")
        if may_have_hot_ids
        else HotKeys("session_id")
    )
    return collapse_hot_duplicates(sessions_with_id, hot_keys, "session_rows")


def count_requests(contacts: DataFrame, *extra_keys: ColumnOrName) -> DataFrame:
    """Count ``requests`` and ``bookings`` by non-null session id and any extra grouping keys."""
    return (
        contacts.filter(col("session_id").isNotNull())
        .groupBy("session_id", *extra_keys)
        .agg(count("*").alias("requests"), count_if("converted").alias("bookings"))
    )


def weekly_requests(contacts: DataFrame) -> DataFrame:
    return count_requests(contacts, week_of("request_date").alias("request_week"))


def session_funnel_counts(sessions: DataFrame) -> DataFrame:
    """Return each session's contribution to the weekly funnel counts."""
    return sessions.select(
        "channel",
        week_of("session_date").alias("session_week"),
        lit(1).alias("total_sessions"),
    )


def request_funnel_counts(
    session_channels: DataFrame, requests: DataFrame
) -> DataFrame:
    """Attribute request and booking counts to the session's channel and the request's week.

    Expects the outputs of ``preaggregate_sessions`` (including ``channel``) and ``weekly_requests``.
    """
    return (
        session_channels.filter(col("channel").isNotNull())
        .join(requests.filter(col("request_week").isNotNull()), "session_id")
        .select(
            "channel",
            col("request_week").alias("session_week"),
            (col("session_rows") * col("requests")).alias("contact_requests"),
            (col("session_rows") * col("bookings")).alias("booked_sessions"),
        )
    )


def sum_funnel_counts(*partial_counts: DataFrame) -> DataFrame:
    """Sum ``STAGE_COUNTS`` per channel and week, including weeks that have requests but no sessions."""
    agg_exprs = [coalesce_zero(F.sum(column)).alias(column) for column in STAGE_COUNTS]
    return union_all(partial_counts).groupBy("channel", "session_week").agg(*agg_exprs)


def weekly_stage_counts(traffic: Iterable[Traffic]) -> DataFrame:
    """Return ``STAGE_COUNTS`` for each channel and week with at least one session."""
    partial_counts = []
    for sessions, contacts, may_have_hot_ids in traffic:
        channels = preaggregate_sessions(
            sessions, "channel", may_have_hot_ids=may_have_hot_ids
        )
        partial_counts += session_funnel_counts(sessions), request_funnel_counts(
            channels, weekly_requests(contacts)
        )
    return sum_funnel_counts(*partial_counts).filter("total_sessions > 0")


def with_conversion_rates(counts: DataFrame) -> DataFrame:
    return counts.withColumns(
        {
            "session_to_contact_rate": ratio("contact_requests", "total_sessions", 4),
            "contact_to_booked_rate": ratio("booked_sessions", "contact_requests", 4),
            "full_funnel_rate": ratio("booked_sessions", "total_sessions", 4),
        }
    )


def weekly_conversion(traffic: Iterable[Traffic]) -> DataFrame:
    """Return funnel stage counts and conversion rates per channel and week.

    Rates compare a week's requests with that week's sessions, not with their originating sessions, so
    they can exceed 1. See ``conversion.rates_by_session_cohort`` for cohort-based rates.
    """
    return with_conversion_rates(weekly_stage_counts(traffic))

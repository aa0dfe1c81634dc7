"""Session-level funnel metrics: conversion rates by segment and session-to-request lag."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lag, when

from funnelwright.functions.columns import ColumnOrName, coalesce_zero
from funnelwright.functions.periods import month_of, week_of
from funnelwright.functions.ratios import ratio
from funnelwright.operators.funnel import count_requests, preaggregate_sessions
from funnelwright.operators.skew import HotKeys, lookup


def with_outcomes(
    sessions: DataFrame, contacts: DataFrame, unique_ids: bool = False
) -> DataFrame:
    """Add ``requests`` and ``bookings`` counts by session id, preserving the number of session rows.

    Set ``unique_ids`` to skip hot key detection when session ids are known to be unique.
    """
    hot_keys = (
        HotKeys("session_id") if unique_ids else HotKeys.find(sessions, "session_id")
    )
    outcomes = lookup(sessions, count_requests(contacts), hot_keys)
    return outcomes.withColumns(
        {column: coalesce_zero(column) for column in ("requests", "bookings")}
    )


def _aggregate_conversion_rates(
    outcomes: DataFrame, *group_keys: ColumnOrName
) -> DataFrame:
    return (
        outcomes.groupBy(*group_keys)
        .agg(
            count("*").alias("sessions"),
            count_if(col("requests") > 0).alias("contacted_sessions"),
            count_if(col("bookings") > 0).alias("converted_sessions"),
        )
        .withColumns(
            {
                "contact_rate": ratio("contacted_sessions", "sessions"),
                "booking_rate": ratio("converted_sessions", "sessions"),
            }
        )
    )


def rates_by_session_cohort(
    current_sessions: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Return lifetime contact and booking rates per channel and session week, plus the prior week's booking rate."""
    outcomes = with_outcomes(current_sessions, contacts, unique_ids=True)
    channel_window = Window.partitionBy("channel").orderBy("session_week")
    is_consecutive_week = (
        datediff("session_week", lag("session_week").over(channel_window)) == 7
    )
    return _aggregate_conversion_rates(
        outcomes, "channel", week_of("session_date").alias("session_week")
    ).withColumn(
        "previous_booking_rate",
        when(is_consecutive_week, lag("booking_rate").over(channel_window)),
    )


def rates_by_page_depth(
    sessions: DataFrame, contacts: DataFrame, max_depth: int = 10
) -> DataFrame:
    """Return session contact and booking rates per channel and page view count.

    Page views are clamped between 0 and ``max_depth`` so that crawler outliers don't each form a group.
    """
    page_views = col("page_views")
    page_depth = (
        when(page_views < 0, 0)
        .when(page_views > max_depth, max_depth)
        .otherwise(page_views)
    )
    session_depths = sessions.select(
        "session_id", "channel", page_depth.alias("page_depth")
    )
    return _aggregate_conversion_rates(
        with_outcomes(session_depths, contacts), "channel", "page_depth"
    )


def monthly_funnel_by_state_and_insurance(
    sessions: DataFrame, contacts: DataFrame, therapists: DataFrame
) -> DataFrame:
    """Aggregate the monthly funnel by the visited therapist's state and insurance status."""
    sessions_with_month = sessions.select(
        "session_id", "therapist_id", month_of("session_date").alias("session_month")
    )
    return (
        with_outcomes(sessions_with_month, contacts)
        .groupBy("therapist_id", "session_month")
        .agg(
            count("*").alias("sessions"),
            F.sum("requests").alias("contacts"),
            F.sum("bookings").alias("bookings"),
        )
        .join(therapists, "therapist_id", "left")
        .groupBy("state", "insurance_accepted", "session_month")
        .agg(
            F.sum("sessions").alias("sessions"),
            count("therapist_id").alias("therapists"),
            F.sum("contacts").alias("contacts"),
            F.sum("bookings").alias("bookings"),
        )
        .withColumns(
            {
                "session_to_contact_rate": ratio("contacts", "sessions"),
                "full_funnel_rate": ratio("bookings", "sessions"),
            }
        )
    )


def lag_distribution(sessions: DataFrame, contacts: DataFrame) -> DataFrame:
    """Count requests by channel and days since the session, including how many fall outside the session's week."""
    pair_count = col("session_rows") * col("requests")
    in_other_week = week_of("request_date") != week_of("session_date")
    window = Window.partitionBy("channel")
    return (
        preaggregate_sessions(sessions, "channel", "session_date")
        .join(count_requests(contacts, "request_date"), "session_id")
        .groupBy("channel", datediff("request_date", "session_date").alias("lag_days"))
        .agg(
            F.sum(pair_count).alias("contacts"),
            F.sum(col("session_rows") * col("bookings")).alias("bookings"),
            F.sum(when(in_other_week, pair_count).otherwise(0)).alias(
                "other_week_contacts"
            ),
        )
        .dropna(subset=["lag_days"])
        .withColumn(
            "cumulative_share",
            ratio(
                F.sum("contacts").over(window.orderBy("lag_days")),
                F.sum("contacts").over(window),
            ),
        )
    )

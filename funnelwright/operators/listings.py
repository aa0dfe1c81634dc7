"""Traffic and booking metrics for individual therapist listings.

``therapists`` must have one row per therapist, as returned by ``Dataset.therapists``. Sessions and requests
are pre-aggregated per therapist before joining, so high-traffic featured listings don't skew the joins.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    least,
    lit,
    row_number,
    when,
)

from funnelwright.functions.columns import coalesce_zero
from funnelwright.functions.periods import quarter_of
from funnelwright.functions.ratios import ratio
from funnelwright.operators.joins import join_null_safe


def contact_totals(contacts: DataFrame) -> DataFrame:
    return contacts.groupBy("therapist_id").agg(
        count("*").alias("contacts"),
        count_if("converted").alias("bookings"),
        F.min(when(col("converted"), col("request_date"))).alias("first_booking_date"),
    )


def therapist_funnel(
    therapists: DataFrame, sessions: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Enrich each therapist's signup record with session, request and booking metrics."""
    session_totals = sessions.groupBy("therapist_id").agg(
        count("*").alias("sessions"),
        F.sum("page_views").alias("page_views"),
        F.min("session_date").alias("first_session_date"),
        F.max("session_date").alias("last_session_date"),
    )
    return (
        therapists.join(session_totals, "therapist_id", "left")
        .join(contact_totals(contacts), "therapist_id", "left")
        .select(
            *therapists.columns,
            *[
                coalesce_zero(column).alias(column)
                for column in ("sessions", "page_views", "contacts", "bookings")
            ],
            "first_session_date",
            "last_session_date",
            "first_booking_date",
        )
        .withColumn("full_funnel_rate", ratio("bookings", "sessions"))
    )


def channel_mismatch(therapists: DataFrame, sessions: DataFrame) -> DataFrame:
    """Count sessions by the therapist's signup channel and the session's attributed channel."""
    signup_channels = therapists.select(
        "therapist_id", col("channel").alias("signup_channel")
    )
    signup_channel_total = F.sum("sessions").over(Window.partitionBy("signup_channel"))
    return (
        sessions.groupBy("therapist_id", col("channel").alias("session_channel"))
        .agg(count("*").alias("sessions"))
        .join(signup_channels, "therapist_id")
        .groupBy("signup_channel", "session_channel")
        .agg(F.sum("sessions").alias("sessions"), count("*").alias("therapists"))
        .withColumns(
            {
                "session_share": ratio("sessions", signup_channel_total),
                "is_match": coalesce(
                    col("signup_channel") == col("session_channel"), lit(False)
                ),
            }
        )
    )


def most_booked_by_state(
    therapists: DataFrame, contacts: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` therapists by bookings per state and quarter, with their share of its bookings."""
    market_keys = ["state", "report_quarter"]
    booking_counts = (
        contacts.filter(col("converted") & col("request_date").isNotNull())
        .groupBy("therapist_id", quarter_of("request_date").alias("report_quarter"))
        .agg(count("*").alias("bookings"))
        .join(therapists, "therapist_id")
    )
    # When a window computes only a filtered rank, Spark applies the top-N limit per task before the shuffle.
    # Computing the market total in the same window would send all rows for a large state to one task.
    rank_window = Window.partitionBy(*market_keys).orderBy(
        desc("bookings"), "therapist_id"
    )
    top_therapists = booking_counts.withColumn(
        "place", row_number().over(rank_window)
    ).filter(col("place") <= top_n)
    market_totals = booking_counts.groupBy(*market_keys).agg(
        F.sum("bookings").alias("market_bookings")
    )
    return join_null_safe(top_therapists, market_totals, market_keys).select(
        *market_keys,
        "place",
        "therapist_id",
        "channel",
        "bookings",
        ratio("bookings", "market_bookings").alias("booking_share"),
    )


def booking_concentration(therapists: DataFrame, contacts: DataFrame) -> DataFrame:
    """Compute the top-decile share and Gini coefficient of bookings across each channel's therapists.

    Both are derived from a histogram of therapists by booking count, which avoids sorting or
    self-joining individual therapists.
    """
    histogram = (
        therapists.join(contact_totals(contacts), "therapist_id", "left")
        .groupBy("channel", coalesce_zero("bookings").alias("each"))
        .agg(count("*").alias("peers"))
    )
    channel_window = Window.partitionBy("channel")
    booking_count = col("each")
    frequency = col("peers")
    n_above = col("ahead")
    n_total = col("everyone")
    n_below = n_total - n_above - frequency
    n_top_decile = least(frequency, greatest(lit(0), ceil(n_total / 10) - n_above))
    # In the sum of pairwise differences, a count is added once per therapist below it and subtracted per one above.
    pairwise_diffs = (booking_count * frequency).cast("decimal(19,0)") * (
        n_below - n_above
    ).cast("decimal(18,0)")
    total_bookings = F.sum(booking_count * frequency)
    return (
        histogram.withColumns(
            {
                "ahead": F.sum(frequency).over(
                    channel_window.orderBy(booking_count.desc())
                )
                - frequency,
                "everyone": F.sum(frequency).over(channel_window),
            }
        )
        .groupBy("channel")
        .agg(
            F.sum(frequency).alias("therapists"),
            F.sum(when(booking_count == 0, frequency).otherwise(0)).alias(
                "unbooked_therapists"
            ),
            total_bookings.alias("bookings"),
            ratio(F.sum(booking_count * n_top_decile), total_bookings).alias(
                "top_decile_share"
            ),
            ratio(ratio(F.sum(pairwise_diffs), F.sum(frequency)), total_bookings).alias(
                "gini"
            ),
        )
    )

"""Reconciliation of mart totals against the sources, and referential integrity checks between sources."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    rank,
    row_number,
    when,
)

from funnelwright.functions.columns import cast_money, coalesce_zero
from funnelwright.functions.periods import month_of, week_of
from funnelwright.operators.funnel import weekly_requests, preaggregate_sessions
from funnelwright.operators.joins import union_all
from funnelwright.operators.skew import HotKeys, lookup


def reconcile_spend(spend: DataFrame, signups: DataFrame) -> DataFrame:
    """Split each channel's monthly spend into the amount in the cost mart and the two amounts it excludes:
    spend in weeks without signups, and spend with a null channel or date."""
    signup_weeks = signups.select(
        col("referral_source").alias("channel"),
        week_of("signup_date").alias("week"),
        lit(True).alias("in_mart"),
    ).distinct()
    has_join_keys = col("channel").isNotNull() & col("week").isNotNull()

    def sum_spend_if(condition: Column) -> Column:
        return cast_money(coalesce_zero(F.sum(when(condition, col("spend_usd")))))

    return (
        spend.groupBy(
            "channel",
            month_of("spend_date").alias("spend_month"),
            week_of("spend_date").alias("week"),
        )
        .agg(
            F.sum("spend_usd").alias("spend_usd"),
            count_if(isnull("spend_usd")).alias("without_amount"),
        )
        .join(signup_weeks, ["channel", "week"], "left")
        .groupBy("channel", "spend_month")
        .agg(
            sum_spend_if(lit(True)).alias("source_usd"),
            sum_spend_if(col("in_mart")).alias("in_mart_usd"),
            sum_spend_if(has_join_keys & isnull("in_mart")).alias("no_signup_usd"),
            sum_spend_if(~has_join_keys).alias("unkeyed_usd"),
            F.sum("without_amount").alias("rows_without_amount"),
        )
    )


def reconcile_contacts(contacts: DataFrame, sessions: DataFrame) -> DataFrame:
    """Reconcile weekly request counts with the funnel mart, accounting for requests with no matching session,
    join fan-out from duplicate sessions, and requests dropped because their channel has no sessions that week.
    """
    source_counts = contacts.select(
        week_of("request_date").alias("request_week"),
        lit(1).alias("contact_rows"),
        isnull("session_id").cast("int").alias("no_session_id"),
    )
    session_weeks = sessions.select(
        "channel",
        week_of("session_date").alias("request_week"),
        lit(True).alias("in_mart"),
    ).distinct()
    # Count a request as matched only on its first match, even if it joins to several session rows.
    session_window = Window.partitionBy("session_id").orderBy("request_week")
    is_first_match = row_number().over(session_window) == rank().over(session_window)
    matched_counts = (
        preaggregate_sessions(sessions, "channel")
        .join(weekly_requests(contacts), "session_id")
        .withColumn("is_first_match", is_first_match)
        .groupBy("channel", "request_week")
        .agg(
            F.sum(when(col("is_first_match"), col("requests"))).alias("matched_rows"),
            F.sum(col("session_rows") * col("requests")).alias("joined_pairs"),
        )
        .join(session_weeks, ["channel", "request_week"], "left")
        .withColumn("in_mart_pairs", when(col("in_mart"), col("joined_pairs")))
    )
    count_columns = (
        "contact_rows",
        "no_session_id",
        "matched_rows",
        "joined_pairs",
        "in_mart_pairs",
    )
    return (
        union_all([source_counts, matched_counts])
        .groupBy("request_week")
        .agg(*[coalesce_zero(F.sum(column)).alias(column) for column in count_columns])
        .selectExpr(
            "request_week",
            "contact_rows",
            "no_session_id",
            "contact_rows - no_session_id - matched_rows AS unknown_session",
            "matched_rows",
            "joined_pairs",
            "in_mart_pairs",
            "joined_pairs - in_mart_pairs AS dropped_pairs",
        )
    )


def requested_visits(sessions: DataFrame, contacts: DataFrame) -> DataFrame:
    """Return the earliest date (``began``) per session id and therapist, for sessions referenced by a request.

    Most sessions have no request, so they are filtered out before the aggregation.
    """
    referenced_sessions = lookup(
        sessions.select("session_id", "therapist_id", "session_date"),
        contacts.select("session_id").distinct(),
        HotKeys.find(sessions, "session_id"),
        "left_semi",
    )
    return referenced_sessions.groupBy("session_id", "therapist_id").agg(
        F.min("session_date").alias("began")
    )


def audit_contact_links(
    contacts: DataFrame, visits: DataFrame, signups: DataFrame
) -> DataFrame:
    """Return one row per request and failed check (``problem``) on its session, therapist or date order.

    ``visits`` is the output of ``requested_visits`` and is read twice.
    """
    requests = contacts.select(
        "request_id", "therapist_id", "session_id", "request_date"
    )
    hot_sessions, hot_therapists = HotKeys.find_each(
        (requests, "session_id"), (requests, "therapist_id")
    )
    session_summary = visits.groupBy("session_id").agg(
        F.min("began").alias("began"), count("therapist_id").alias("therapists_visited")
    )
    visited_pairs = visits.select(
        "session_id", "therapist_id", lit(True).alias("was_visited")
    )
    known_therapists = signups.select(
        "therapist_id", lit(True).alias("signed_up")
    ).distinct()

    joined = lookup(requests, known_therapists, hot_therapists)
    joined = lookup(joined, session_summary, hot_sessions)
    joined = lookup(joined, visited_pairs, hot_sessions, also_on=["therapist_id"])
    checks = {
        "missing_session_id": "session_id IS NULL",
        "unknown_session": "session_id IS NOT NULL AND therapists_visited IS NULL",
        "unknown_therapist": "therapist_id IS NOT NULL AND signed_up IS NULL",
        "therapist_mismatch": "therapist_id IS NOT NULL AND therapists_visited > 0 AND was_visited IS NULL",
        "before_session": "request_date < began",
    }
    violations = array(
        *[when(expr(condition), problem) for problem, condition in checks.items()]
    )
    return joined.select(
        *requests.columns, explode(violations).alias("problem")
    ).dropna(subset=["problem"])

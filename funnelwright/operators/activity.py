"""Retention metrics derived from sessions and bookings, complementing the source's six-month flag."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bit_get,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    expr,
    floor,
    get,
    least,
    lit,
    product,
    sequence,
    sort_array,
    when,
)

from funnelwright.functions.periods import REPORTING_PERIOD, Period, month_of
from funnelwright.functions.ratios import ratio
from funnelwright.operators.channels import (
    build_channel_date_spine,
    is_accepted_channel,
)
from funnelwright.operators.joins import union_all

_MONTHS_PER_WORD = 64


def _month_bitmap(
    date_col: str, period: Period, condition: Column | None = None
) -> Column:
    """Aggregate dates into a bitmap with one bit per month of the period, set if the month has a matching row."""
    row_filter = (
        period.contains(date_col)
        if condition is None
        else period.contains(date_col) & condition
    )
    month = when(row_filter, period.month_index(date_col))
    mask = call_function("shiftleft", lit(1).cast("long"), month % _MONTHS_PER_WORD)
    word_starts = range(0, period.month_count, _MONTHS_PER_WORD)
    return array(
        *[
            bit_or(when(month.between(start, start + _MONTHS_PER_WORD - 1), mask))
            for start in word_starts
        ]
    )


def monthly_activity(
    therapists: DataFrame,
    sessions: DataFrame,
    contacts: DataFrame | None,
    period: Period,
) -> DataFrame:
    """Add a ``visited`` month bitmap to each therapist, plus ``contacted`` and ``booked`` bitmaps if
    ``contacts`` is provided.

    Each bitmap is an array of longs; query it with ``has_month``. This reduces any number of sessions to a
    few bytes per therapist before the shuffle. ``first_visited`` is the index of the first month with a visit.
    """
    visit_months = sessions.groupBy("therapist_id").agg(
        _month_bitmap("session_date", period).alias("visited"),
        F.min(
            when(period.contains("session_date"), period.month_index("session_date"))
        ).alias("first_visited"),
    )
    activity = therapists.join(visit_months, "therapist_id", "left")
    if contacts is None:
        return activity
    contact_months = contacts.groupBy("therapist_id").agg(
        _month_bitmap("request_date", period).alias("contacted"),
        _month_bitmap("request_date", period, col("converted")).alias("booked"),
    )
    return activity.join(contact_months, "therapist_id", "left")


def has_month(bitmap_col: str, month_index: Column) -> Column:
    """Check whether the bit for ``month_index`` is set in a ``monthly_activity`` bitmap."""
    word = get(bitmap_col, floor(month_index / _MONTHS_PER_WORD).cast("int"))
    return bit_get(word, month_index % _MONTHS_PER_WORD).eqNullSafe(1)


def explode_months_since_signup(activity: DataFrame, period: Period) -> DataFrame:
    """Explode each signup in the period into one row per ``month`` index, from signup to the period's end."""
    months = sequence(period.month_index("signup_date"), lit(period.month_count - 1))
    return activity.filter(period.contains("signup_date")).withColumn(
        "month", explode(months)
    )


def cohort_matrix(
    therapists: DataFrame,
    sessions: DataFrame,
    contacts: DataFrame,
    period: Period = REPORTING_PERIOD,
) -> DataFrame:
    """Build the retention matrix of visited and booked therapist counts by cohort and age in months."""
    activity = monthly_activity(therapists, sessions, contacts, period).withColumns(
        {
            "cohort_month": month_of("signup_date"),
            "signup_month": period.month_index("signup_date"),
        }
    )
    return (
        explode_months_since_signup(activity, period)
        .groupBy(
            "cohort_month",
            "channel",
            (col("month") - col("signup_month")).alias("age_months"),
        )
        .agg(
            count("*").alias("cohort_size"),
            count_if(has_month("visited", col("month"))).alias("visited_therapists"),
            count_if(has_month("booked", col("month"))).alias("booked_therapists"),
        )
        .withColumn("visited_rate", ratio("visited_therapists", "cohort_size"))
    )


def growth_accounting(
    therapists: DataFrame, sessions: DataFrame, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Count active (new, continuing or returning) and lapsed therapists per channel and month, based on visits."""
    month = col("month")
    is_active = has_month("visited", month)
    active_last_month = when(month > 0, has_month("visited", month - 1)).otherwise(
        False
    )
    has_prior_visit = col("first_visited") < month
    return (
        monthly_activity(therapists, sessions, None, period)
        .withColumn("month", explode(sequence(lit(0), lit(period.month_count - 1))))
        .filter(is_active | active_last_month)
        .groupBy(
            "channel",
            add_months(month_of(lit(period.first_day)), month).alias("report_month"),
        )
        .agg(
            count_if(is_active).alias("active_therapists"),
            count_if(is_active & ~has_prior_visit).alias("new_therapists"),
            count_if(is_active & active_last_month).alias("continuing_therapists"),
            count_if(is_active & has_prior_visit & ~active_last_month).alias(
                "returning_therapists"
            ),
            count_if(~is_active).alias("lapsed_therapists"),
        )
    )


def early_churn(
    therapists: DataFrame, sessions: DataFrame, as_of: date = REPORTING_PERIOD.last_day
) -> DataFrame:
    """Count the therapists in each cohort whose listing had no visits 90 or more days after signup.

    Only those who signed up at least 180 days before ``as_of`` are counted.
    """
    last_visits = sessions.groupBy("therapist_id").agg(
        F.max(when(col("session_date") <= as_of, col("session_date"))).alias(
            "last_visit"
        )
    )
    is_churned = coalesce(datediff("last_visit", "signup_date") < 90, lit(True))
    return (
        therapists.filter(col("signup_date") <= as_of - timedelta(days=180))
        .join(last_visits, "therapist_id", "left")
        .groupBy("channel", month_of("signup_date").alias("cohort_month"))
        .agg(
            count("*").alias("therapists"),
            count_if(is_churned).alias("churned_90d"),
            count_if(is_churned & ~col("insurance_accepted").eqNullSafe(True)).alias(
                "churned_uninsured"
            ),
            count_if(is_churned & col("active_6m")).alias("churned_but_flagged_active"),
        )
        .withColumn("churn_rate", ratio("churned_90d", "therapists"))
    )


def rolling_active(
    sessions: DataFrame,
    period: Period = REPORTING_PERIOD,
    window_days: tuple[int, ...] = (1, 7, 28),
) -> DataFrame:
    """Compute exact distinct counts of visited therapists per channel and day over each trailing window.

    Each visit covers the days from its date until the therapist's next visit in that channel. Only the
    latest visit therefore counts on any given day, so sums can replace distinct counts. The set of dates
    collected per therapist is bounded by the period plus its lookback, regardless of session volume.
    """
    max_window_days = max(window_days)
    lookback_period = Period(
        period.first_day - timedelta(days=max_window_days - 1), period.last_day
    )
    visits = sessions.filter(is_accepted_channel() & col("therapist_id").isNotNull())
    visit_dates = collect_set(
        when(lookback_period.contains("session_date"), col("session_date"))
    )
    latest_visits = (
        visits.groupBy("channel", "therapist_id")
        .agg(sort_array(visit_dates).alias("days"))
        .selectExpr(
            "channel",
            "inline(arrays_zip(days, slice(days, 2, size(days)))) AS (visit, next_visit)",
        )
        .groupBy(
            "channel",
            "visit",
            least(datediff("next_visit", "visit"), lit(max_window_days)).alias(
                "days_as_latest"
            ),
        )
        .agg(count("*").alias("therapists"))
        .withColumn("days_ago", explode(sequence(lit(0), col("days_as_latest") - 1)))
        .withColumn("report_date", date_add("visit", "days_ago"))
        .filter(period.contains("report_date"))
    )
    date_spine = build_channel_date_spine(
        sessions.sparkSession, period.days(), "report_date"
    )
    counts = [
        expr(f"sum(if(days_ago < {days}, therapists, 0)) AS active_{days}d")
        for days in window_days
    ]
    return (
        union_all([latest_visits, date_spine])
        .groupBy("channel", "report_date")
        .agg(*counts)
    )


def time_to_first_booking(
    therapists: DataFrame, contacts: DataFrame, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Estimate each channel's Kaplan-Meier curve for days from signup to first booking.

    Therapists with no booking by the end of the period are right-censored and count as at risk until then.
    """
    booking_dates = (
        contacts.filter("converted").select("therapist_id", "request_date").distinct()
    )
    is_observed = col("request_date").between(col("signup_date"), period.last_day)
    duration_days = datediff(
        coalesce("first_booking", lit(period.last_day)), "signup_date"
    )
    channel_window = Window.partitionBy("channel")
    return (
        therapists.filter(period.contains("signup_date"))
        .join(booking_dates, "therapist_id", "left")
        .groupBy("therapist_id", "channel", "signup_date")
        .agg(F.min(when(is_observed, col("request_date"))).alias("first_booking"))
        .groupBy("channel", duration_days.alias("duration_days"))
        .agg(count("*").alias("leaving"), count("first_booking").alias("booked"))
        .select(
            "channel",
            "duration_days",
            F.sum("leaving")
            .over(channel_window.orderBy(desc("duration_days")))
            .alias("at_risk"),
            "booked",
            (col("leaving") - col("booked")).alias("censored"),
        )
        .withColumn(
            "still_waiting_share",
            product(1 - ratio("booked", "at_risk")).over(
                channel_window.orderBy("duration_days")
            ),
        )
    )


def merge_spells(spells: DataFrame, max_gap_days: int) -> DataFrame:
    """Merge each therapist's activity intervals (spells) that overlap or are at most ``max_gap_days`` apart.

    The input and output columns are ``therapist_id``, ``spell_start``, ``spell_end`` and ``sessions``.
    """
    therapist_window = Window.partitionBy("therapist_id").orderBy(
        "spell_start", "spell_end"
    )
    max_previous_end = F.max("spell_end").over(
        therapist_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spells.withColumn(
            "after_gap", datediff("spell_start", max_previous_end) > max_gap_days
        )
        .withColumn("spell_no", count_if("after_gap").over(therapist_window))
        .groupBy("therapist_id", "spell_no")
        .agg(
            F.min("spell_start").alias("spell_start"),
            F.max("spell_end").alias("spell_end"),
            F.sum("sessions").alias("sessions"),
        )
        .drop("spell_no")
    )

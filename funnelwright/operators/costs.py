"""Customer acquisition cost (CAC) and spend metrics that complement the weekly mart."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    col,
    collect_list,
    count,
    datediff,
    explode,
    last_day,
    least,
    lit,
    sequence,
    stack,
    to_date,
)

from funnelwright.functions.columns import ColumnOrName, cast_money, coalesce_zero
from funnelwright.functions.periods import REPORTING_PERIOD, Period, month_of, week_of
from funnelwright.functions.ratios import ratio
from funnelwright.operators.acquisition import (
    TOTAL_COLUMNS,
    channel_totals,
    count_signups,
)
from funnelwright.operators.channels import build_channel_date_spine
from funnelwright.operators.cohorts import cohort_counts
from funnelwright.operators.funnel import STAGE_COUNTS, Traffic, weekly_stage_counts
from funnelwright.operators.joins import union_all


def total_spend(spend: DataFrame, *group_keys: ColumnOrName) -> DataFrame:
    """Return ``total_spend_usd`` per group, or null for groups with no parseable amount."""
    return spend.groupBy(*group_keys).agg(
        cast_money(F.sum("spend_usd")).alias("total_spend_usd")
    )


def zero_filled_weekly_totals(
    signups: DataFrame, spend: DataFrame, period: Period
) -> DataFrame:
    """Return totals for every accepted channel and ``report_week`` in the period, filling gaps with 0."""
    return (
        build_channel_date_spine(signups.sparkSession, period.mondays(), "report_week")
        .join(
            channel_totals(signups, spend, report_week=week_of),
            ["channel", "report_week"],
            "left",
        )
        .withColumns({column: coalesce_zero(column) for column in TOTAL_COLUMNS})
    )


def trailing_cac(
    signups: DataFrame, spend: DataFrame, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Compute trailing 13-week and period-to-date CAC per channel and week."""
    cumulative_window = Window.partitionBy("channel").orderBy("report_week")
    trailing_window = cumulative_window.rowsBetween(-12, Window.currentRow)

    def cost_per(count_column: str, window: WindowSpec) -> Column:
        return ratio(
            F.sum("total_spend_usd").over(window), F.sum(count_column).over(window)
        )

    return zero_filled_weekly_totals(signups, spend, period).select(
        "channel",
        "report_week",
        cast_money(F.sum("total_spend_usd").over(trailing_window)).alias(
            "spend_13w_usd"
        ),
        F.sum("signups").over(trailing_window).alias("signups_13w"),
        F.sum("retained_and_insurance")
        .over(trailing_window)
        .alias("retained_and_insurance_13w"),
        cost_per("signups", trailing_window).alias("cac_13w"),
        cost_per("retained_and_insurance", trailing_window).alias("mission_cac_13w"),
        cost_per("signups", cumulative_window).alias("cac_to_date"),
        cost_per("retained_and_insurance", cumulative_window).alias(
            "mission_cac_to_date"
        ),
    )


def carryover_cac(
    signups: DataFrame,
    spend: DataFrame,
    period: Period = REPORTING_PERIOD,
    carryover: float = 0.3,
) -> DataFrame:
    """Compute weekly CAC with adstock: a ``carryover`` fraction of effective spend rolls into the next week."""
    cumulative_window = Window.partitionBy("channel").orderBy("report_week")
    effective_spend = aggregate(
        collect_list(col("total_spend_usd").cast("double")).over(cumulative_window),
        lit(0.0),
        lambda acc, weekly_spend: (1 - carryover) * weekly_spend + carryover * acc,
    )
    return (
        zero_filled_weekly_totals(signups, spend, period)
        .select(
            "channel",
            "report_week",
            "total_spend_usd",
            "signups",
            effective_spend.alias("effective_spend_usd"),
        )
        .withColumn("carryover_cac", ratio("effective_spend_usd", "signups"))
    )


def first_report_drift(
    signups: DataFrame, spend: DataFrame, wait_days: int = 14
) -> DataFrame:
    """Compare each week's CAC as of ``wait_days`` after the week's end with its final value.

    Both inputs must include ``loaded_at``. ``drift`` is the relative change in CAC from late-arriving rows.
    """

    def exclude_late_rows(df: DataFrame, date_column: str) -> DataFrame:
        return df.filter(
            datediff(to_date("loaded_at"), week_of(date_column)) < 7 + wait_days
        )

    def build_report(prefix: str, *tables: DataFrame) -> DataFrame:
        return channel_totals(*tables, signup_week=week_of).selectExpr(
            "channel",
            "signup_week",
            f"signups AS {prefix}_signups",
            f"total_spend_usd AS {prefix}_spend_usd",
        )

    snapshot = build_report(
        "first",
        exclude_late_rows(signups, "signup_date"),
        exclude_late_rows(spend, "spend_date"),
    )
    return (
        build_report("final", signups, spend)
        .filter("final_signups > 0 AND channel IS NOT NULL AND signup_week IS NOT NULL")
        .join(snapshot, ["channel", "signup_week"], "left")
        .select(
            "channel",
            "signup_week",
            coalesce_zero("first_signups").alias("first_signups"),
            "final_signups",
            "first_spend_usd",
            "final_spend_usd",
            ratio("first_spend_usd", "first_signups").alias("first_cac"),
            ratio("final_spend_usd", "final_signups").alias("final_cac"),
        )
        .withColumn("drift", ratio("final_cac", "first_cac") - 1)
    )


def cac_by_cohort_month(signups: DataFrame, spend: DataFrame) -> DataFrame:
    """Compute CAC per signup month and channel, prorating weekly spend by its days in each month."""
    days_in_first_month = least(lit(7), datediff(last_day("week"), "week") + 1)
    month_splits = stack(
        lit(2),
        *(month_of("week"), days_in_first_month),
        *(add_months(month_of("week"), 1), 7 - days_in_first_month),
    )
    monthly_spend = (
        total_spend(spend, "channel", week_of("spend_date").alias("week"))
        .select(
            "channel", "total_spend_usd", month_splits.alias("cohort_month", "days")
        )
        .filter("days > 0")
        .groupBy("cohort_month", "channel")
        .agg(
            ratio(F.sum(col("total_spend_usd") * col("days")), lit(7)).alias(
                "prorated_spend_usd"
            )
        )
    )
    return (
        cohort_counts(signups)
        .join(monthly_spend, ["cohort_month", "channel"], "left")
        .select(
            "cohort_month",
            "channel",
            col("signups").alias("cohort_size"),
            "retained_and_insurance",
            "prorated_spend_usd",
            ratio("prorated_spend_usd", "signups").alias("cac_all"),
            ratio("prorated_spend_usd", "insurance_accepting").alias(
                "cac_insurance_accepting"
            ),
            ratio("prorated_spend_usd", "retained_6m").alias("cac_retained_6m"),
            ratio("prorated_spend_usd", "retained_and_insurance").alias(
                "cac_mission_adjusted"
            ),
        )
    )


def cac_by_state(signups: DataFrame, spend: DataFrame) -> DataFrame:
    """Compute CAC per state and channel. Spend has no state, so it is allocated evenly across the week's signups."""
    weekly_cost = channel_totals(signups, spend, week=week_of).select(
        "channel", "week", ratio("total_spend_usd", "signups").alias("cost_per_signup")
    )
    return (
        count_signups(signups, "state", "channel", week_of("signup_date").alias("week"))
        .join(weekly_cost, ["channel", "week"], "left")
        .groupBy("state", "channel")
        .agg(
            F.sum("signups").alias("signups"),
            F.sum("retained_and_insurance").alias("retained_and_insurance"),
            F.sum(col("signups") * col("cost_per_signup")).alias("allocated_spend_usd"),
        )
        .withColumns(
            {
                "cac_raw": ratio("allocated_spend_usd", "signups"),
                "cac_mission_adjusted": ratio(
                    "allocated_spend_usd", "retained_and_insurance"
                ),
            }
        )
    )


def cost_per_funnel_stage(
    sessions: DataFrame, contacts: DataFrame, spend: DataFrame
) -> DataFrame:
    """Compute cost per session, request and booking for each channel and week with sessions or spend."""
    stage_counts = weekly_stage_counts([Traffic(sessions, contacts)]).withColumnRenamed(
        "session_week", "report_week"
    )
    spend_with_week = spend.select(
        "channel", week_of("spend_date").alias("report_week"), "spend_usd"
    )
    return (
        union_all([stage_counts, spend_with_week])
        .groupBy("channel", "report_week")
        .agg(
            cast_money(F.sum("spend_usd")).alias("total_spend_usd"),
            *[coalesce_zero(F.sum(column)).alias(column) for column in STAGE_COUNTS],
        )
        .dropna(subset=["channel", "report_week"])
        .withColumns(
            {
                "cost_per_session": ratio("total_spend_usd", "total_sessions"),
                "cost_per_contact": ratio("total_spend_usd", "contact_requests"),
                "cost_per_booking": ratio("total_spend_usd", "booked_sessions"),
            }
        )
    )


def payback_curve(
    therapists: DataFrame,
    contacts: DataFrame,
    spend: DataFrame,
    period: Period = REPORTING_PERIOD,
) -> DataFrame:
    """Divide each cohort's signup-month spend by its cumulative bookings at each cohort age in months."""
    cohort_keys = ["channel", "cohort_month"]
    cohort_members = therapists.filter(
        col("channel").isNotNull() & period.contains("signup_date")
    ).select("therapist_id", "channel", month_of("signup_date").alias("cohort_month"))
    bookings_by_age = (
        contacts.filter("converted")
        .groupBy("therapist_id", period.month_index("request_date").alias("month"))
        .agg(count("*").alias("bookings"))
        .join(cohort_members, "therapist_id")
        .groupBy(
            *cohort_keys,
            (col("month") - period.month_index("cohort_month")).alias("age_months"),
        )
        .agg(F.sum("bookings").alias("bookings"))
    )
    cohort_ages = sequence(
        lit(0), period.month_count - 1 - period.month_index("cohort_month")
    )
    cumulative_window = Window.partitionBy(*cohort_keys).orderBy("age_months")
    return (
        cohort_members.groupBy(*cohort_keys)
        .agg(count("*").alias("cohort_size"))
        .join(
            total_spend(spend, "channel", month_of("spend_date").alias("cohort_month")),
            cohort_keys,
            "left",
        )
        .withColumn("age_months", explode(cohort_ages))
        .join(bookings_by_age, [*cohort_keys, "age_months"], "left")
        .select(
            *cohort_keys,
            "age_months",
            "cohort_size",
            col("total_spend_usd").alias("cohort_spend_usd"),
            F.sum(coalesce_zero("bookings"))
            .over(cumulative_window)
            .alias("cumulative_bookings"),
        )
        .withColumn(
            "spend_per_booking", ratio("cohort_spend_usd", "cumulative_bookings")
        )
    )

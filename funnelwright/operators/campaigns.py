"""Checks of campaign spend against the plan and against historical spend."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, median, when

from funnelwright.functions.columns import cast_money, coalesce_zero
from funnelwright.functions.periods import REPORTING_PERIOD, Period, month_of, week_of
from funnelwright.operators.joins import union_all


def explode_planned_weeks(plan: DataFrame, period: Period) -> DataFrame:
    """Return one row per campaign and scheduled ``spend_week`` within the period."""
    week = col("spend_week")
    return plan.withColumn("spend_week", explode(period.mondays())).filter(
        week.between(coalesce("first_week", week), coalesce("last_week", week))
    )


def find_calendar_gaps(
    spend: DataFrame, plan: DataFrame, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Find missing, duplicate or unplanned spend records by channel, campaign and week."""
    group_keys = ["channel", "campaign", "spend_week"]
    billed = spend.withColumn("spend_week", week_of("spend_date")).select(
        *group_keys, lit(True).alias("billed")
    )
    planned = explode_planned_weeks(plan, period).select(
        *group_keys, lit(True).alias("planned")
    )
    problem = (
        when(count("planned") == 0, "unexpected")
        .when(count("billed") == 0, "missing")
        .when(count("billed") > 1, "duplicate")
    )
    return (
        union_all([billed, planned])
        .groupBy(*group_keys)
        .agg(count("billed").alias("row_count"), problem.alias("problem"))
        .filter(col("problem").isNotNull())
    )


def budget_pacing(
    spend: DataFrame, plan: DataFrame, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Compare planned and actual spend per campaign and month, with monthly and cumulative variance.

    A week belongs to the month of its Monday.
    """
    actual = spend.select(
        "campaign", week_of("spend_date").alias("spend_week"), "spend_usd"
    ).filter(col("campaign").isNotNull() & period.contains("spend_week"))
    planned = explode_planned_weeks(plan, period).select(
        "campaign", "spend_week", "weekly_budget_usd"
    )
    cumulative_window = Window.partitionBy("campaign").orderBy("report_month")
    return (
        union_all([actual, planned])
        .groupBy("campaign", month_of("spend_week").alias("report_month"))
        .agg(
            cast_money(coalesce_zero(F.sum("weekly_budget_usd"))).alias("planned_usd"),
            cast_money(coalesce_zero(F.sum("spend_usd"))).alias("actual_usd"),
        )
        .withColumn("variance_usd", cast_money(col("actual_usd") - col("planned_usd")))
        .withColumn(
            "cumulative_variance_usd",
            cast_money(F.sum("variance_usd").over(cumulative_window)),
        )
    )


def find_spend_outliers(
    spend: DataFrame, min_weeks: int = 8, mad_threshold: int = 5
) -> DataFrame:
    """Find weeks whose spend is more than ``mad_threshold`` median absolute deviations from the campaign median.

    Medians are computed over weekly totals, so each window partition is bounded by the number of weeks.
    Amounts are converted to whole cents because a double represents their halves and quarters exactly.
    """
    campaign_window = Window.partitionBy("channel", "campaign")
    return (
        spend.groupBy("channel", "campaign", week_of("spend_date").alias("spend_week"))
        .agg(cast_money(F.sum("spend_usd")).alias("weekly_spend_usd"))
        .dropna()
        .withColumn("cents", (col("weekly_spend_usd") * 100).cast("double"))
        .withColumns(
            {
                "weeks": count("*").over(campaign_window),
                "median": median("cents").over(campaign_window),
            }
        )
        .filter(col("weeks") >= min_weeks)
        .withColumn("distance", F.abs(col("cents") - col("median")))
        .withColumn("deviation", median("distance").over(campaign_window))
        .filter(col("distance") > mad_threshold * col("deviation"))
        .select(
            "channel",
            "campaign",
            "spend_week",
            "weekly_spend_usd",
            (col("median") / 100).alias("median_usd"),
            (col("deviation") / 100).alias("deviation_usd"),
        )
    )

"""Signup cohort metrics: size, insurance mix and retention."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, grouping

from funnelwright.functions.periods import month_of, week_of
from funnelwright.functions.ratios import ratio
from funnelwright.operators.acquisition import count_signups, quality_rates

SIGNUP_COUNT_COLUMNS = (
    "signups",
    "insurance_accepting",
    "retained_6m",
    "retained_and_insurance",
)


def cohort_counts(signups: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate ``SIGNUP_COUNT_COLUMNS`` by signup month, channel and any extra grouping keys."""
    return count_signups(
        signups, month_of("signup_date").alias("cohort_month"), "channel", *extra_keys
    )


def with_cohort_rates(counts: DataFrame) -> DataFrame:
    """Add rates to cohort counts and conform the result to the cohort mart schema."""
    return (
        counts.withColumns(quality_rates(4))
        .withColumn(
            "retained_insurance_rate", ratio("retained_and_insurance", "retained_6m", 4)
        )
        .drop("retained_and_insurance")
        .withColumnRenamed("signups", "cohort_size")
    )


def monthly_cohorts(signups: DataFrame, *extra_keys: str) -> DataFrame:
    """Return cohort size, insurance rate and retention rate per signup month and channel."""
    return with_cohort_rates(cohort_counts(signups, *extra_keys))


def quality_cube(signups: DataFrame) -> DataFrame:
    """Aggregate signup counts and rates by week, month and all time, with and without channel and state.

    All twelve groupings are rolled up from the finest grain, so each signup row is processed once.
    """
    base_counts = count_signups(
        signups,
        week_of("signup_date").alias("week"),
        month_of("signup_date").alias("month"),
        "channel",
        "state",
    )
    grains = expr(
        "stack(3, 'week', week, 'month', month, 'all', NULL) AS (time_grain, period_start)"
    )
    period_keys = ["time_grain", "period_start"]
    grouping_sets = [
        [*period_keys, *dimensions]
        for dimensions in (["channel", "state"], ["channel"], ["state"], [])
    ]
    return (
        base_counts.select(grains, "channel", "state", *SIGNUP_COUNT_COLUMNS)
        .groupingSets(grouping_sets, *period_keys, "channel", "state")
        .agg(
            (grouping("channel") == 1).alias("all_channels"),
            (grouping("state") == 1).alias("all_states"),
            *[F.sum(column).alias(column) for column in SIGNUP_COUNT_COLUMNS],
        )
        .select(
            *period_keys,
            "all_channels",
            "channel",
            "all_states",
            "state",
            *SIGNUP_COUNT_COLUMNS,
        )
        .withColumns(quality_rates())
    )

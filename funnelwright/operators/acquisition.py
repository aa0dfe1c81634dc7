"""Cost per acquired therapist (CAC).

Spend divided by signups understates the cost of a channel whose therapists accept no insurance or churn
early. CAC is therefore reported per signup, per signup that accepts insurance, per signup still active
after six months, and per signup that meets both conditions (the mission-adjusted CAC).
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, expr, lit, when

from funnelwright.functions.columns import ColumnOrName, cast_money
from funnelwright.functions.periods import week_of
from funnelwright.functions.ratios import ratio
from funnelwright.operators.joins import union_all

TOTAL_COLUMNS = (
    "total_spend_usd",
    "signups",
    "insurance_accepting",
    "retained_6m",
    "retained_and_insurance",
)

_WEEKLY_MART_RENAMES = {
    "signups": "therapists_acquired",
    "insurance_accepting": "insurance_accepting_signups",
    "retained_6m": "retained_6m_signups",
}


def _quality_counts() -> list[Column]:
    return [
        expr("count_if(insurance_accepted) AS insurance_accepting"),
        expr("count_if(active_6m) AS retained_6m"),
        expr("count_if(insurance_accepted AND active_6m) AS retained_and_insurance"),
    ]


def count_signups(signups: DataFrame, *group_cols: ColumnOrName) -> DataFrame:
    """Count all signups per group, and those that accept insurance, are retained, or both.

    ``referral_source`` is renamed to ``channel`` before grouping. Null flags are treated as false.
    """
    renamed_signups = signups.withColumnRenamed("referral_source", "channel")
    return renamed_signups.groupBy(*group_cols).agg(
        count("*").alias("signups"), *_quality_counts()
    )


def quality_rates(decimal_places: int | None = None) -> dict[str, Column]:
    """Return the insurance acceptance and six-month retention rate expressions, keyed by column name."""
    return {
        "insurance_acceptance_rate": ratio(
            "insurance_accepting", "signups", decimal_places
        ),
        "retention_rate_6m": ratio("retained_6m", "signups", decimal_places),
    }


def channel_totals(
    signups: DataFrame, spend: DataFrame, **period_fns: Callable[[str], Column]
) -> DataFrame:
    """Aggregate spend and signup counts (``TOTAL_COLUMNS``) by channel and, optionally, by period.

    For example, ``channel_totals(signups, spend, week=week_of)``. A group appears if it has signups or
    spend. Signups with a null channel or period form their own groups; spend with a null key cannot be
    attributed and is excluded. The inputs are unioned and aggregated instead of joined, which needs only
    one small shuffle and also supports streaming DataFrames.
    """
    group_keys = ["channel", *period_fns]
    signup_rows = signups.select(
        col("referral_source").alias("channel"),
        *[
            period_fn("signup_date").alias(name)
            for name, period_fn in period_fns.items()
        ],
        lit(True).alias("is_signup"),
        "insurance_accepted",
        "active_6m",
    )
    spend_rows = spend.select(
        "channel",
        *[
            period_fn("spend_date").alias(name)
            for name, period_fn in period_fns.items()
        ],
        "spend_usd",
    )
    keys_not_null = expr(" AND ".join(f"{key} IS NOT NULL" for key in group_keys))
    return (
        union_all([signup_rows, spend_rows])
        .groupBy(*group_keys)
        .agg(
            when(keys_not_null, cast_money(F.sum("spend_usd"))).alias(
                "total_spend_usd"
            ),
            count("is_signup").alias("signups"),
            *_quality_counts(),
        )
        .filter(keys_not_null | (col("signups") > 0))
    )


def with_weekly_costs(totals: DataFrame, rates: bool = True) -> DataFrame:
    """Add CAC columns and optional quality rates to channel totals, using the weekly mart's column names."""
    cac_cols = {
        "cac_all": ratio("total_spend_usd", "signups", 2),
        "cac_insurance_accepting": ratio("total_spend_usd", "insurance_accepting", 2),
        "cac_retained_6m": ratio("total_spend_usd", "retained_6m", 2),
    }
    return (
        totals.withColumns(cac_cols | (quality_rates(4) if rates else {}))
        .drop("retained_and_insurance")
        .withColumnsRenamed(_WEEKLY_MART_RENAMES)
    )


def weekly_cac(signups: DataFrame, spend: DataFrame) -> DataFrame:
    """Compute CAC and quality rates for every channel and week with signups."""
    return with_weekly_costs(
        channel_totals(signups, spend, signup_week=week_of).filter("signups > 0")
    )


def channel_summary(signups: DataFrame, spend: DataFrame) -> DataFrame:
    """Compute CAC per channel over the whole period, sorted by ascending mission-adjusted CAC.

    ``cac_inflation_factor`` is the ratio of mission-adjusted CAC to raw CAC.
    """
    raw_cac = ratio("total_spend_usd", "signups")
    mission_adjusted_cac = ratio("total_spend_usd", "retained_and_insurance")
    return (
        channel_totals(signups, spend)
        .filter("signups > 0")
        .withColumns(
            {
                "cac_raw": ratio("total_spend_usd", "signups", 0),
                "cac_insurance_adjusted": ratio(
                    "total_spend_usd", "insurance_accepting", 0
                ),
                "cac_mission_adjusted": ratio(
                    "total_spend_usd", "retained_and_insurance", 0
                ),
                **quality_rates(4),
                "cac_inflation_factor": ratio(mission_adjusted_cac, raw_cac, 2),
            }
        )
        .withColumnRenamed("signups", "total_signups")
        .orderBy(asc_nulls_last("cac_mission_adjusted"), asc_nulls_last("channel"))
    )

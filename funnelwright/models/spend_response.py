"""Spend response models for signup volume and quality, and budget optimisation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    covar_pop,
    exp,
    flatten,
    greatest,
    least,
    lit,
    log,
    regr_r2,
    regr_slope,
    sqrt,
    stddev_pop,
    struct,
    transform,
    when,
)

from funnelwright.functions.periods import week_of
from funnelwright.functions.ratios import ratio
from funnelwright.operators.acquisition import channel_totals
from funnelwright.operators.channels import quarterly_totals

# Below this elasticity, extra spend has a negligible effect and marginal cost estimates are dominated by noise.
MIN_ELASTICITY = 0.01


def _weeks_with_signups_and_spend(signups: DataFrame, spend: DataFrame) -> DataFrame:
    return channel_totals(signups, spend, week=week_of).filter(
        "signups > 0 AND total_spend_usd IS NOT NULL"
    )


def _is_non_constant(column: Column) -> Column:
    """Check for variation using min and max, because a nonzero variance may be floating-point error."""
    return F.min(column) < F.max(column)


def cost_quality_correlation(signups: DataFrame, spend: DataFrame) -> DataFrame:
    """Compute each channel's Pearson correlation of weekly cost per signup with insurance and retention rates."""
    # Use cents so that both operands are whole numbers and weeks of equal cost get exactly equal quotients.
    cost_cents = ratio(col("total_spend_usd") * 100, "signups")

    def correlate_with_cost(count_col: str) -> Column:
        rate = ratio(count_col, "signups")
        pearson = ratio(
            covar_pop(cost_cents, rate), stddev_pop(cost_cents) * stddev_pop(rate)
        )
        return when(_is_non_constant(cost_cents) & _is_non_constant(rate), pearson)

    return (
        _weeks_with_signups_and_spend(signups, spend)
        .groupBy("channel")
        .agg(
            count("*").alias("weeks"),
            correlate_with_cost("insurance_accepting").alias("insurance_correlation"),
            correlate_with_cost("retained_6m").alias("retention_correlation"),
        )
    )


def response_curves(
    signups: DataFrame, spend: DataFrame, min_weeks: int = 8
) -> DataFrame:
    """Fit a least-squares regression of log weekly signups on log weekly spend for each channel.

    ``elasticity`` is the slope; ``marginal_cac`` is the cost of one more signup at the geometric mean spend.
    """
    log_signups = log("signups")
    log_spend = log("total_spend_usd")
    can_fit = (
        (count("*") >= min_weeks)
        & _is_non_constant(log_signups)
        & _is_non_constant(log_spend)
    )
    elasticity = when(can_fit, regr_slope(log_signups, log_spend))
    geometric_mean_cac = exp(avg(log_spend) - avg(log_signups))
    return (
        _weeks_with_signups_and_spend(signups, spend)
        .filter("total_spend_usd > 0")
        .groupBy("channel")
        .agg(
            count("*").alias("weeks"),
            elasticity.alias("elasticity"),
            when(can_fit, regr_r2(log_signups, log_spend)).alias("r_squared"),
            when(elasticity > MIN_ELASTICITY, geometric_mean_cac / elasticity).alias(
                "marginal_cac"
            ),
        )
    )


def reallocate_budget(
    signups: DataFrame, spend: DataFrame, max_shift: float = 0.5
) -> DataFrame:
    """Reallocate each quarter's spend across channels to maximise retained, insurance-accepting therapists.

    A channel that acquired g therapists for S dollars is assumed to acquire g * sqrt(x / S) for x dollars.
    Its budget may rise or fall by at most the fraction ``max_shift``. At the optimum, all channels not at
    a bound have the same marginal return, so x = multiplier * g^2 / S for a shared multiplier. Total spend
    is piecewise linear in the multiplier, so interpolating between adjacent breakpoints solves for it exactly.
    """
    actual_spend = col("actual_spend_usd").cast("double")
    acquired = col("retained_and_insurance").cast("double")
    quarter_window = Window.partitionBy("report_quarter")
    spend_curve = struct(
        (acquired * acquired / actual_spend).alias("slope"),
        ((1 - max_shift) * actual_spend).alias("least"),
        ((1 + max_shift) * actual_spend).alias("most"),
    )

    def allocate_spend(multiplier: Column, curve: Column) -> Column:
        return least(
            greatest(multiplier * curve["slope"], curve["least"]), curve["most"]
        )

    def build_breakpoint(multiplier: Column) -> Column:
        total = aggregate(
            "curves",
            lit(0.0),
            lambda acc, curve: acc + allocate_spend(multiplier, curve),
        )
        return struct(multiplier.alias("level"), total.alias("total"))

    multipliers = flatten(
        transform(
            "curves", lambda c: array(c["least"] / c["slope"], c["most"] / c["slope"])
        )
    )
    budget = col("budget")
    lower = col("below")
    upper = col("above")
    interpolation_weight = coalesce(
        ratio(budget - lower["total"], upper["total"] - lower["total"]), lit(0.0)
    )
    optimal_multiplier = lower["level"] + interpolation_weight * (
        upper["level"] - lower["level"]
    )
    return (
        quarterly_totals(signups, spend)
        .withColumnRenamed("total_spend_usd", "actual_spend_usd")
        .filter("actual_spend_usd > 0 AND retained_and_insurance > 0")
        .withColumns(
            {
                "curves": collect_list(spend_curve).over(quarter_window),
                "budget": F.sum(actual_spend).over(quarter_window),
            }
        )
        .withColumn("kinks", transform(multipliers, build_breakpoint))
        .withColumns(
            {
                "below": array_max(
                    F.filter("kinks", lambda point: point["total"] <= budget)
                ),
                "above": array_min(
                    F.filter("kinks", lambda point: point["total"] >= budget)
                ),
            }
        )
        .select(
            "report_quarter",
            "channel",
            "actual_spend_usd",
            "retained_and_insurance",
            allocate_spend(optimal_multiplier, spend_curve).alias(
                "recommended_spend_usd"
            ),
        )
        .withColumn(
            "expected_therapists",
            acquired * sqrt(col("recommended_spend_usd") / actual_spend),
        )
    )

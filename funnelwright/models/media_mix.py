"""A media-mix model that estimates the incremental retained, insured signups from each channel's spend.

The weekly signups credited to a channel are modelled as a baseline (level, trend and yearly seasonality) plus a
non-negative effect of every channel's spend, including its own. Spend is transformed by adstock (carry-over) and
then saturation. A channel's incremental signups are the drop in the prediction when its spend is set to zero.

Incremental signups are weighted by the retained and insured rate of the channel they arrive through. Modelling only
retained, insured signups would be far noisier and would discard the last six months, whose retention is still unknown.

Spend tends to be seasonal, so the baseline is unpenalised and effects are estimated only from spend variation beyond
trend and seasonality. With little such variation, the interval is wide and the effect is not identified.

Spark aggregates the sources to one row per channel and week, fits every combination of carry-over and
saturation in parallel, and averages the fits weighted by cross-validation performance. Spend is
observational, not randomised, so the estimates should be confirmed by an experiment.
"""

import itertools
from datetime import timedelta
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, least, lit, when

from funnelwright.declarations import ACCEPTED_CHANNELS
from funnelwright.functions.columns import cast_money
from funnelwright.functions.periods import REPORTING_PERIOD, Period
from funnelwright.functions.ratios import ratio
from funnelwright.operators.acquisition import count_signups
from funnelwright.operators.costs import zero_filled_weekly_totals
from funnelwright.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Adstock rates: the fraction of a week's effective spend that carries over to the next week.
CARRYOVERS = (0.0, 0.2, 0.4, 0.6, 0.8)
# The spend that achieves half of the maximum effect, as a multiple of the channel's mean spend.
HALF_SATURATIONS = (0.5, 1.0, 2.0, 4.0)
# Ridge penalty that shrinks weakly supported cross-channel effects towards zero. Nothing else is penalised.
CROSS_PENALTY = 2.0
# Bonferroni-corrected z-score, giving 95% simultaneous coverage across all channels' intervals.
INTERVAL_Z_SCORE = NormalDist().inv_cdf(1 - 0.025 / len(ACCEPTED_CHANNELS))
FOLDS = 5
MIN_WEEKS = 30

_FIT_SCHEMA = (
    "credited_to string, channel string, carryover double, half_saturation double, "
    "signups double, variance double, holdout_error double, weeks long"
)


def _apply_adstock_and_saturation(
    spend: np.ndarray, carryover: float, half_saturation: float
) -> np.ndarray:
    """Return the spend response, from 0 to 1, for each week (row) and channel (column)."""
    lags = np.subtract.outer(np.arange(len(spend)), np.arange(len(spend)))
    adstock = np.tril((1 - carryover) * carryover ** np.abs(lags)) @ spend
    return adstock / np.maximum(adstock + half_saturation * spend.mean(axis=0), 1e-12)


def _build_season_trend_features(week_numbers: np.ndarray) -> np.ndarray:
    """Build quadratic trend and yearly Fourier features, with a time-varying amplitude for the first harmonic."""
    years = (week_numbers - week_numbers.mean()) * 7 / 365.25
    fourier_terms = [
        trig_fn(2 * np.pi * harmonic * years)
        for harmonic in (1, 2)
        for trig_fn in (np.sin, np.cos)
    ]
    features = np.column_stack(
        [
            years,
            years**2,
            *fourier_terms,
            years * fourier_terms[0],
            years * fourier_terms[1],
        ]
    )
    return features - features.mean(axis=0)


def _fit_ridge(
    design: np.ndarray, target: np.ndarray, penalties: np.ndarray, num_non_negative: int
) -> np.ndarray:
    """Fit a ridge regression with non-negative leading coefficients by enumerating all active sets."""
    gram = design.T @ design + np.diag(penalties)
    moments = design.T @ target
    is_free = np.ones((2**num_non_negative, len(moments)))
    is_free[:, :num_non_negative] = list(
        itertools.product((0, 1), repeat=num_non_negative)
    )
    systems = (
        gram * is_free[:, :, None] * is_free[:, None, :]
        + np.eye(len(moments)) * (1 - is_free)[:, None, :]
    )
    solutions = np.linalg.solve(systems, (moments * is_free)[..., None])[..., 0]
    feasible = solutions[(solutions[:, :num_non_negative] >= 0).all(axis=1)]
    return feasible[(feasible @ moments).argmax()]


def _coefficient_variances(
    design: np.ndarray, residuals: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Estimate each coefficient's variance, inflated for lag-1 autocorrelation in the residuals."""
    residual_variance = residuals @ residuals / max(len(design) - design.shape[1], 1)
    autocorrelation = np.clip(
        residuals[1:] @ residuals[:-1] / max(residuals @ residuals, 1e-12), 0, 0.9
    )
    gram_inverse = np.linalg.inv(design.T @ design + np.diag(penalties))
    return (
        residual_variance
        * (1 + autocorrelation)
        / (1 - autocorrelation)
        * np.diag(gram_inverse)
    )


def _fit_candidate(key: tuple, panel: pd.DataFrame) -> pd.DataFrame:
    """Fit the signups credited to one channel for one combination of carry-over and saturation."""
    credited_to, carryover, half_saturation = key
    spend = panel.pivot(index="report_week", columns="channel", values="spend")
    signups = panel.pivot(index="report_week", columns="channel", values="signups")[
        credited_to
    ].to_numpy(float)
    num_weeks, num_channels = spend.shape

    media_features = _apply_adstock_and_saturation(
        spend.to_numpy().clip(min=0), carryover, half_saturation
    )
    time_features = _build_season_trend_features(np.arange(num_weeks))
    design = np.column_stack([media_features, np.ones(num_weeks), time_features])
    penalties = (
        1e-6
        + np.r_[
            CROSS_PENALTY * (spend.columns != credited_to),
            np.zeros(1 + time_features.shape[1]),
        ]
    )

    def compute_fold_errors(fold: np.ndarray) -> np.ndarray:
        coefs = _fit_ridge(
            np.delete(design, fold, axis=0),
            np.delete(signups, fold),
            penalties,
            num_channels + 1,
        )
        return signups[fold] - design[fold] @ coefs

    cv_errors = np.concatenate(
        [
            compute_fold_errors(fold)
            for fold in np.array_split(np.arange(num_weeks), FOLDS)
        ]
    )
    coefs = _fit_ridge(design, signups, penalties, num_channels + 1)
    variances = _coefficient_variances(design, signups - design @ coefs, penalties)
    return pd.DataFrame(
        {
            "credited_to": credited_to,
            "channel": spend.columns,
            "carryover": carryover,
            "half_saturation": half_saturation,
            "signups": coefs[:num_channels] * media_features.sum(axis=0),
            "variance": variances[:num_channels] * media_features.sum(axis=0) ** 2,
            "holdout_error": max(np.mean(cv_errors**2), 1e-12),
            "weeks": num_weeks,
        }
    )


def _model_averaged_effects(weekly_totals: DataFrame) -> DataFrame:
    """Estimate the model-averaged incremental ``signups`` from each channel's spend, per ``credited_to`` channel.

    ``variance`` is the sum of the within-model and between-model variances.
    """
    candidates = weekly_totals.selectExpr(
        "channel", "report_week", "double(total_spend_usd) AS spend", "signups"
    )
    grid = {
        "credited_to": ACCEPTED_CHANNELS,
        "carryover": CARRYOVERS,
        "half_saturation": HALF_SATURATIONS,
    }
    for name, values in grid.items():
        candidates = candidates.withColumn(name, explode(lit(list(values))))
    min_error = F.min("holdout_error").over(Window.partitionBy("credited_to"))
    estimate_columns = ("carryover", "half_saturation", "signups", "mean_square")
    return (
        candidates.repartition(len(ACCEPTED_CHANNELS), *grid)
        .groupBy(*grid)
        .applyInPandas(_fit_candidate, _FIT_SCHEMA)
        .withColumn(
            "likelihood", F.pow(min_error / col("holdout_error"), col("weeks") / 2)
        )
        .withColumn("mean_square", expr("variance + signups * signups"))
        .groupBy("credited_to", "channel")
        .agg(
            *[
                expr(f"sum(likelihood * {name}) / sum(likelihood) AS {name}")
                for name in estimate_columns
            ]
        )
        .withColumn("variance", expr("greatest(mean_square - signups * signups, 0)"))
    )


def _retained_insured_rates(signups: DataFrame) -> DataFrame:
    """Compute each channel's retained and insured rate among signups with known retention."""
    signup_counts = count_signups(signups.where("active_6m IS NOT NULL"), "channel")
    return signup_counts.select(
        "channel", ratio("retained_and_insurance", "signups").alias("lasting_share")
    )


def attribute_signups(
    signups: DataFrame, spend: DataFrame, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return attribution per accepted channel over the period's complete weeks: spend, credited signups, own-channel
    and cross-channel incremental signups, and the count and CAC of those that are retained and insured.

    ``caused_low`` and ``caused_high`` bound the retained and insured count. An effect ``is_identified`` if its margin
    of error is under half the estimate and the own-channel upper bound is under 110% of the credited signups.
    Otherwise the effect cannot be separated from the baseline, and the CAC is null.
    """
    if period.last_day - period.first_day < timedelta(weeks=MIN_WEEKS):
        raise ValueError(
            f"A media-mix model needs at least {MIN_WEEKS} weeks, which {period} does not have"
        )
    weekly_totals = zero_filled_weekly_totals(
        signups, spend, Period(period.first_day, period.last_day - timedelta(days=6))
    )
    incremental_signups = (
        _model_averaged_effects(weekly_totals)
        .join(
            _retained_insured_rates(signups).withColumnRenamed(
                "channel", "credited_to"
            ),
            "credited_to",
            "left",
        )
        .groupBy("channel")
        .agg(
            expr("max(carryover) FILTER (WHERE channel = credited_to) AS carryover"),
            expr(
                "max(half_saturation) FILTER (WHERE channel = credited_to) AS half_saturation"
            ),
            expr(
                "sum(signups) FILTER (WHERE channel = credited_to) AS caused_in_own_channel"
            ),
            expr(
                "sum(signups) FILTER (WHERE channel != credited_to) AS caused_in_other_channels"
            ),
            expr("sum(signups * lasting_share) AS caused_retained_and_insurance"),
            (
                INTERVAL_Z_SCORE
                * expr("sqrt(sum(variance * lasting_share * lasting_share))")
            ).alias("margin"),
            (
                INTERVAL_Z_SCORE
                * expr("sqrt(sum(variance) FILTER (WHERE channel = credited_to))")
            ).alias("own_margin"),
        )
    )
    estimate = col("caused_retained_and_insurance")
    margin = col("margin")
    is_plausible = expr("caused_in_own_channel + own_margin < 1.1 * credited_signups")
    is_identified = coalesce((margin < estimate / 2) & is_plausible, lit(False))
    inference_columns = {
        "caused_low": estimate - least(margin, estimate),
        "caused_high": estimate + margin,
        "is_identified": is_identified,
        "incremental_mission_cac": when(
            is_identified, ratio("total_spend_usd", estimate)
        ),
    }
    return (
        weekly_totals.groupBy("channel")
        .agg(
            cast_money(F.sum("total_spend_usd")).alias("total_spend_usd"),
            F.sum("signups").alias("credited_signups"),
        )
        .join(incremental_signups, "channel")
        .withColumns(inference_columns)
        .drop("margin", "own_margin")
    )

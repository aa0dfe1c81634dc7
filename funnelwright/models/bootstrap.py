"""Bootstrap confidence intervals for the mission-adjusted customer acquisition cost (CAC)."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pandas_udf, when, xxhash64

from funnelwright.functions.ratios import ratio
from funnelwright.operators.channels import quarterly_totals
from funnelwright.session import register_pickle_by_value

register_pickle_by_value(__name__)

RESAMPLES = 10_000
# With fewer retained, insured signups than this, a resample may contain none, leaving the CAC unbounded.
MIN_SUCCESSES = 20


def _bootstrap_success_interval(
    trials: pd.Series, successes: pd.Series, seeds: pd.Series
) -> pd.DataFrame:
    intervals = [
        np.percentile(
            np.random.default_rng(seed % 2**64).binomial(n, k / n, RESAMPLES),
            [2.5, 97.5],
        )
        for n, k, seed in zip(trials, successes, seeds, strict=True)
    ]
    return pd.DataFrame(intervals, columns=["fewest", "most"])


def cac_intervals(signups: DataFrame, spend: DataFrame, seed: int = 0) -> DataFrame:
    """Compute a 95% percentile interval for each accepted channel's quarterly mission-adjusted CAC.

    When n signups are resampled with replacement, the retained and insured count is binomial. Each resample
    is therefore a single draw based on the trial and success counts, and the signups are scanned only once.
    """
    interval_udf = pandas_udf(_bootstrap_success_interval, "fewest double, most double")
    group_seed = xxhash64(lit(seed), "channel", "report_quarter")
    has_interval = (col("total_spend_usd") > 0) & (
        col("retained_and_insurance") >= MIN_SUCCESSES
    )
    return (
        quarterly_totals(signups, spend)
        .withColumn(
            "resampled", interval_udf("signups", "retained_and_insurance", group_seed)
        )
        .select(
            "channel",
            "report_quarter",
            "signups",
            "retained_and_insurance",
            ratio("total_spend_usd", "retained_and_insurance").alias(
                "cac_mission_adjusted"
            ),
            when(has_interval, ratio("total_spend_usd", "resampled.most")).alias(
                "cac_low"
            ),
            when(has_interval, ratio("total_spend_usd", "resampled.fewest")).alias(
                "cac_high"
            ),
        )
    )

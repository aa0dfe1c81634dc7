"""Forecasts weekly directory sessions per channel and state.

Most states have too little data to estimate their own trend. Each series therefore supplies only its level, an
exponentially weighted mean of recent weeks, and uses the damped growth rate of its channel. Level and trend
are both weighted sums of weekly counts, so one aggregation fits every series and weeks without sessions
implicitly count as zero.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    explode,
    greatest,
    lit,
    map_from_entries,
    sequence,
    struct,
    when,
)

from funnelwright.functions.columns import coalesce_zero
from funnelwright.functions.periods import Period
from funnelwright.functions.ratios import ratio
from funnelwright.operators.channels import is_accepted_channel
from funnelwright.operators.skew import HotKeys, lookup
from funnelwright.storage.scratch import materialize

TRAINING_PERIOD = Period(date(2024, 1, 1), date(2025, 9, 28))
# Weight of each week in the level, relative to the following week.
LEVEL_DECAY = 0.85
# The trend is the least-squares slope over the last TREND_WEEKS weeks, damped by TREND_DAMPING per week.
TREND_WEEKS = 39
TREND_DAMPING = 0.97


def _build_weekly_series(
    sessions: DataFrame, therapists: DataFrame, training_period: Period, horizon: int
) -> DataFrame:
    """Count sessions per channel, state and ``week``, where week 0 is the last training week."""
    observed_period = Period(
        training_period.first_day, training_period.last_day + timedelta(weeks=horizon)
    )
    week = ceil(datediff("session_date", lit(training_period.last_day)) / 7)
    accepted_sessions = sessions.filter(is_accepted_channel()).select(
        "therapist_id",
        "channel",
        when(observed_period.contains("session_date"), week).alias("week"),
    )
    therapist_states = therapists.select("therapist_id", "state").filter(
        col("state").isNotNull()
    )
    return (
        lookup(
            accepted_sessions,
            therapist_states,
            HotKeys.find(accepted_sessions, "therapist_id"),
            "inner",
        )
        .groupBy("channel", "state", "week")
        .agg(count("week").alias("sessions"))
    )


def forecast_demand(
    sessions: DataFrame,
    therapists: DataFrame,
    training_period: Period = TRAINING_PERIOD,
    horizon: int = 13,
) -> DataFrame:
    """Return forecast and actual sessions per series for the ``horizon`` weeks after the training period."""
    if (
        training_period.first_day.weekday() != 0
        or training_period.last_day.weekday() != 6
    ):
        raise ValueError("The training period must run from a Monday to a Sunday")
    training_weeks = (
        training_period.last_day - training_period.first_day
    ).days // 7 + 1
    level_weights = [LEVEL_DECAY**lag for lag in range(training_weeks)]
    level_lag = sum(lag * weight for lag, weight in enumerate(level_weights)) / sum(
        level_weights
    )
    trend_weeks = min(TREND_WEEKS, training_weeks)

    week = col("week")
    session_count = col("sessions")
    level = F.sum(
        when(week <= 0, session_count * F.pow(lit(LEVEL_DECAY), -week))
    ) / sum(level_weights)
    centred_week = when(week.between(1 - trend_weeks, 0), week + (trend_weeks - 1) / 2)
    slope = ratio(
        F.sum(session_count * centred_week),
        lit(trend_weeks * (trend_weeks**2 - 1) / 12),
    )
    actuals = map_from_entries(
        collect_list(when(week > 0, struct(week, session_count)))
    )
    series = materialize(
        _build_weekly_series(sessions, therapists, training_period, horizon)
        .groupBy("channel", "state")
        .agg(level.alias("level"), slope.alias("slope"), actuals.alias("actuals"))
        .filter(col("level").isNotNull()),
        "demand-series",
    )
    growth_rates = series.groupBy("channel").agg(
        coalesce_zero(ratio(F.sum("slope"), F.sum("level"))).alias("growth")
    )

    damped_weeks = (1 - F.pow(lit(TREND_DAMPING), week + level_lag)) / (
        1 - TREND_DAMPING
    )
    return (
        series.join(growth_rates, "channel")
        .withColumn("week", explode(sequence(lit(1), lit(horizon))))
        .select(
            "channel",
            "state",
            date_add(lit(training_period.last_day), 7 * week - 6).alias(
                "forecast_week"
            ),
            coalesce_zero(col("actuals")[week]).alias("actual_sessions"),
            (col("level") * greatest(1 + col("growth") * damped_weeks, lit(0.0))).alias(
                "forecast_sessions"
            ),
        )
    )

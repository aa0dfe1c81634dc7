"""Per-channel Markov chain models of therapists' monthly funnel stages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    lit,
    map_from_arrays,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from funnelwright.functions.periods import REPORTING_PERIOD, Period
from funnelwright.functions.ratios import ratio
from funnelwright.operators.activity import (
    has_month,
    monthly_activity,
    explode_months_since_signup,
)

# Ordered from best to worst; a therapist's stage in a month is the first that applies.
STAGES = ("booked", "contacted", "visited", "idle")


def _stage_in_month(month: Column) -> Column:
    stage_matches = [
        when(has_month(stage, month), index) for index, stage in enumerate(STAGES[:-1])
    ]
    return coalesce(*stage_matches, lit(len(STAGES) - 1))


def _estimate_markov_chains(activity: DataFrame, period: Period) -> DataFrame:
    """Return each channel's final-month stage counts (``now``) and up to 16 transition probabilities (``moves``)."""
    month = col("month")
    stage = col("stage")
    count = col("count")
    next_stage = when(month < period.month_count - 1, _stage_in_month(month + 1))
    is_transition = col("next_stage").isNotNull()
    total_transitions = F.sum(when(is_transition, count)).over(
        Window.partitionBy("channel", "stage")
    )
    current_counts = [
        F.sum(when(~is_transition & (stage == index), count).otherwise(0.0))
        for index in range(len(STAGES))
    ]
    return (
        explode_months_since_signup(activity, period)
        .groupBy(
            "channel",
            _stage_in_month(month).alias("stage"),
            next_stage.alias("next_stage"),
        )
        .count()
        .repartition("channel")
        .withColumn("share", ratio(count, total_transitions))
        .groupBy("channel")
        .agg(
            array(*current_counts).alias("now"),
            sort_array(
                collect_list(
                    when(is_transition, struct("stage", "next_stage", "share"))
                )
            ).alias("moves"),
        )
    )


def _apply_monthly_transition(counts: Column) -> Column:
    def compute_next_count(current_count: Column, stage: Column) -> Column:
        # Treat a stage as absorbing if no transitions from it, including self-transitions, were observed.
        absorbed_count = when(
            exists("moves", lambda t: t["stage"] == stage), 0.0
        ).otherwise(current_count)
        inbound_transitions = F.filter("moves", lambda t: t["next_stage"] == stage)
        return aggregate(
            inbound_transitions,
            absorbed_count,
            lambda acc, t: acc + counts[t["stage"]] * t["share"],
        )

    return transform(counts, compute_next_count)


def project_stages(
    therapists: DataFrame,
    sessions: DataFrame,
    contacts: DataFrame,
    period: Period = REPORTING_PERIOD,
    horizon_months: int = 12,
) -> DataFrame:
    """Forecast the expected therapist count per channel and stage for each month after the period."""
    activity = monthly_activity(
        therapists.filter(col("channel").isNotNull()), sessions, contacts, period
    )
    projected = aggregate(
        sequence(lit(1), "months_ahead"),
        "now",
        lambda counts, _: _apply_monthly_transition(counts),
    )
    counts_by_stage = map_from_arrays(lit(list(STAGES)), projected)
    return (
        _estimate_markov_chains(activity, period)
        .withColumn("months_ahead", explode(sequence(lit(1), lit(horizon_months))))
        .select(
            "channel",
            "months_ahead",
            explode(counts_by_stage).alias("stage", "expected_therapists"),
        )
    )

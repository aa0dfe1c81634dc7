"""Approximate traffic statistics using fixed-size sketches, where exact results would need a large shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from funnelwright.functions.columns import ColumnOrName
from funnelwright.functions.periods import month_of, week_of
from funnelwright.operators.channels import is_accepted_channel

# 2^14 registers: a standard error of 0.8% in at most 16 KB per sketch.
HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# A frequent-items sketch of this size has a count error below 0.05% of all rows.
MAX_TRACKED_LISTINGS = 6000
# Number of tasks that partially merge a channel's sketches before the final single-task merge.
NUM_MERGE_TASKS = 256


def build_daily_reach_sketches(sessions: DataFrame) -> DataFrame:
    """Return the session count and a HyperLogLog sketch of visited therapists per channel and day."""
    # Hash the id first: the sketch ignores empty strings, which are valid ids here.
    sketch = hll_sketch_agg(xxhash64("therapist_id"), HLL_PRECISION)
    return (
        sessions.filter("therapist_id IS NOT NULL AND channel IS NOT NULL")
        .groupBy("session_date", "channel")
        .agg(count("session_date").alias("sessions"), sketch.alias("therapists_sketch"))
        .filter("sessions > 0")
    )


def estimate_reach(daily_sketches: DataFrame, *group_by: ColumnOrName) -> DataFrame:
    """Roll up ``build_daily_reach_sketches`` output to sessions and estimated distinct therapists per group."""
    return daily_sketches.groupBy(*group_by).agg(
        F.sum("sessions").alias("sessions"),
        hll_sketch_estimate(hll_union_agg("therapists_sketch")).alias(
            "therapists_estimate"
        ),
    )


def estimate_reach_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Estimate each channel's weekly, monthly and all-time reach."""
    periods = create_map(
        *(lit("week"), week_of("session_date")),
        *(lit("month"), month_of("session_date")),
        *(lit("all"), lit(None)),
    )
    sketches_by_period = daily_sketches.select(
        "*", explode(periods).alias("time_grain", "period_start")
    )
    return estimate_reach(sketches_by_period, "channel", "time_grain", "period_start")


def estimate_engagement_quantiles(
    sessions: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate quantiles of monthly page views per listing, by channel and month."""
    quantiles = percentile_approx(
        "views", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return (
        sessions.groupBy(
            "therapist_id", "channel", month_of("session_date").alias("session_month")
        )
        .agg(F.sum("page_views").alias("views"))
        .dropna(subset=["therapist_id", "session_month", "views"])
        .groupBy("channel", "session_month")
        .agg(
            count("*").alias("therapists"),
            *[
                quantiles[index].alias(f"views_p{percentile}")
                for index, percentile in enumerate(percentiles)
            ],
        )
    )


def find_heavy_hitters(sessions: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find the therapists with at least ``min_share`` of an accepted channel's sessions.

    There are no false negatives, and false positives are within 0.1 percentage points of the threshold.
    Only sketches are shuffled, regardless of the number of therapists.
    """
    share_threshold = min_share - 0.0005
    top_k = min(int(1 / (min_share - 0.001)), MAX_TRACKED_LISTINGS)
    return (
        sessions.filter(is_accepted_channel() & col("therapist_id").isNotNull())
        .select(
            "channel",
            "therapist_id",
            (spark_partition_id() % NUM_MERGE_TASKS).alias("merging_task"),
        )
        .groupBy("channel", "merging_task")
        .agg(
            count("*").alias("sessions"),
            expr(
                f"approx_top_k_accumulate(therapist_id, {MAX_TRACKED_LISTINGS})"
            ).alias("sketch"),
        )
        .groupBy("channel")
        .agg(
            F.sum("sessions").alias("channel_sessions"),
            expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_LISTINGS})").alias(
                "sketch"
            ),
        )
        .selectExpr(
            "channel",
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (therapist_id, sessions_estimate)",
            "channel_sessions",
        )
        .filter(col("sessions_estimate") >= share_threshold * col("channel_sessions"))
    )

"""Comparisons between acquisition channels."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    lag,
    lit,
    log,
    log1p,
    rank,
    sqrt,
    struct,
    when,
)

from funnelwright.declarations import ACCEPTED_CHANNELS
from funnelwright.functions.periods import quarter_of
from funnelwright.functions.ratios import ratio, whole_percent
from funnelwright.operators.acquisition import channel_totals, count_signups

# Critical value for a two-sided z-test at the 5% significance level.
CRITICAL_Z = 1.96


def is_accepted_channel(channel: str = "channel") -> Column:
    return col(channel).isin(*ACCEPTED_CHANNELS)


def build_channel_date_spine(
    spark: SparkSession, dates: Column, date_column: str
) -> DataFrame:
    """Return one row per accepted channel and date in the ``dates`` array, for gap-free reports."""
    channels = spark.range(1, numPartitions=1).select(
        explode(lit(list(ACCEPTED_CHANNELS))).alias("channel")
    )
    return channels.withColumn(date_column, explode(dates))


def quarterly_totals(signups: DataFrame, spend: DataFrame) -> DataFrame:
    """Return totals per accepted channel and quarter, excluding those with no signups."""
    return channel_totals(signups, spend, report_quarter=quarter_of).filter(
        is_accepted_channel() & col("report_quarter").isNotNull() & (col("signups") > 0)
    )


def scorecard(signups: DataFrame) -> DataFrame:
    """Return each channel's signup count, insurance and retention percentages, and volume rank."""
    counts = count_signups(signups, "channel")
    # Channel labels are free text and may have high cardinality. There are at most sqrt(2 * total signups)
    # distinct signup counts, so rank each channel against a histogram of those counts.
    size_histogram = (
        counts.groupBy("signups").count().agg(collect_list(struct("signups", "count")))
    )
    return counts.withColumn("sizes", size_histogram.scalar()).select(
        "channel",
        "signups",
        whole_percent("insurance_accepting", "signups").alias("insurance_pct"),
        whole_percent("retained_6m", "signups").alias("retention_pct"),
        expr(
            "aggregate(sizes, 1, (n, size) -> n + if(size.signups > signups, int(size.count), 0)) AS volume_rank"
        ),
    )


def lift(signups: DataFrame, baseline: str = "paid_search") -> DataFrame:
    """Return each channel's insurance and retention rates and their relative lift over the baseline channel."""
    rates = count_signups(signups, "channel").select(
        "channel",
        "signups",
        ratio("insurance_accepting", "signups").alias("insurance_rate"),
        ratio("retained_6m", "signups").alias("retention_rate"),
    )
    baseline_rates = rates.filter(col("channel") == baseline).select(
        struct("insurance_rate", "retention_rate")
    )
    return rates.withColumn("baseline", baseline_rates.scalar()).select(
        *rates.columns,
        (ratio("insurance_rate", "baseline.insurance_rate") - 1).alias(
            "insurance_lift"
        ),
        (ratio("retention_rate", "baseline.retention_rate") - 1).alias(
            "retention_lift"
        ),
    )


def rate_significance(signups: DataFrame) -> DataFrame:
    """Run pooled two-proportion z-tests on insurance and retention rates for each pair of accepted channels."""
    metrics = "stack(2, 'insurance_accepted', insurance_accepting, 'active_6m', retained_6m) AS (metric, hits)"
    counts = (
        count_signups(signups, "channel")
        .filter(is_accepted_channel())
        .selectExpr("channel", "signups", metrics)
    )

    def with_suffix(suffix: str) -> DataFrame:
        return counts.withColumnsRenamed(
            {name: f"{name}_{suffix}" for name in ("channel", "signups", "hits")}
        )

    rate_a = ratio("hits_a", "signups_a")
    rate_b = ratio("hits_b", "signups_b")
    pooled_rate = ratio(
        col("hits_a") + col("hits_b"), col("signups_a") + col("signups_b")
    )
    standard_error = sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / col("signups_a") + 1 / col("signups_b"))
    )
    return (
        with_suffix("a")
        .withColumn("channel_b", explode(lit(list(ACCEPTED_CHANNELS))))
        .filter("channel_a < channel_b")
        .join(with_suffix("b"), ["metric", "channel_b"])
        .select(
            "metric",
            "channel_a",
            "channel_b",
            "signups_a",
            "signups_b",
            rate_a.alias("rate_a"),
            rate_b.alias("rate_b"),
            ratio(rate_a - rate_b, standard_error).alias("z_score"),
        )
        .withColumn(
            "is_significant", coalesce(F.abs("z_score") > CRITICAL_Z, lit(False))
        )
    )


def rank_channels_by_quarter(signups: DataFrame, spend: DataFrame) -> DataFrame:
    """Rank accepted channels within each quarter by signup volume, raw CAC and mission-adjusted CAC."""
    quarter_window = Window.partitionBy("report_quarter")

    def rank_by(cost_column: str) -> Column:
        return when(
            col(cost_column).isNotNull(),
            rank().over(quarter_window.orderBy(asc_nulls_last(cost_column))),
        )

    return (
        quarterly_totals(signups, spend)
        .select(
            "report_quarter",
            "channel",
            "signups",
            ratio("total_spend_usd", "signups", 0).alias("cac_raw"),
            ratio("total_spend_usd", "retained_and_insurance", 0).alias(
                "cac_mission_adjusted"
            ),
        )
        .withColumns(
            {
                "volume_rank": rank().over(quarter_window.orderBy(desc("signups"))),
                "raw_rank": rank_by("cac_raw"),
                "mission_rank": rank_by("cac_mission_adjusted"),
            }
        )
        .withColumn("places_gained", col("raw_rank") - col("mission_rank"))
    )


def decompose_cac_change(signups: DataFrame, spend: DataFrame) -> DataFrame:
    """Decompose each channel's quarter-over-quarter change in mission-adjusted CAC into dollars per factor.

    Mission-adjusted CAC is the product of cost per signup, signups per insurance-accepting signup, and
    insurance-accepting signups per retained one. Weighting each factor's log ratio by the logarithmic mean
    of the two CACs (LMDI decomposition) gives three effects that sum to the change with no residual.
    """
    factors = {
        "price": ratio("total_spend_usd", "signups"),
        "insurance": ratio("signups", "insurance_accepting"),
        "retention": ratio("insurance_accepting", "retained_and_insurance"),
    }
    channel_window = Window.partitionBy("channel").orderBy("report_quarter")
    cac_change = col("mission_cac") - col("previous.mission_cac")
    log_mean_cac = coalesce(
        ratio(cac_change, log1p(cac_change / col("previous.mission_cac"))),
        "mission_cac",
    )
    return (
        quarterly_totals(signups, spend)
        .filter("total_spend_usd > 0 AND retained_and_insurance > 0")
        .withColumns(
            factors
            | {"mission_cac": ratio("total_spend_usd", "retained_and_insurance")}
        )
        .withColumn(
            "previous",
            lag(struct("report_quarter", "mission_cac", *factors)).over(channel_window),
        )
        .filter("add_months(previous.report_quarter, 3) = report_quarter")
        .select(
            "channel",
            "report_quarter",
            col("previous.mission_cac").alias("previous_mission_cac"),
            "mission_cac",
            *[
                (log_mean_cac * log(ratio(name, f"previous.{name}"))).alias(
                    f"{name}_effect"
                )
                for name in factors
            ],
        )
    )

"""Reports that compare channels, their cost and their campaigns."""

from pyspark.sql import DataFrame, SparkSession

from funnelwright.declarations import CAMPAIGN_PLAN, SIGNUPS, SPEND
from funnelwright.functions.periods import REPORTING_PERIOD, Period
from funnelwright.operators import campaigns, channels, costs
from funnelwright.sources.dataset import Dataset


def channel_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's key metrics: signups, percent insured and percent retained."""
    return channels.scorecard(Dataset(spark, data_dir).signups)


def channel_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's lift in insurance and retention rates relative to paid search."""
    return channels.lift(Dataset(spark, data_dir).signups)


def channel_rate_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test differences in insurance and retention rates between channels for statistical significance."""
    return channels.rate_significance(Dataset(spark, data_dir).signups)


def channel_rank_flip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare quarterly channel rankings before and after adjusting cost for quality."""
    data = Dataset(spark, data_dir)
    return channels.rank_channels_by_quarter(data.signups, data.spend)


def cac_change_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each quarter's change in mission-adjusted cost into price, insurance and retention effects."""
    data = Dataset(spark, data_dir)
    return channels.decompose_cac_change(data.signups, data.spend)


def cac_first_report_drift(
    spark: SparkSession, data_dir: str, wait_days: int = 14
) -> DataFrame:
    """Measure how much late-arriving rows have changed each week's acquisition cost since it was first reported."""
    data = Dataset(spark, data_dir)
    return costs.first_report_drift(
        data.staged(SIGNUPS, "loaded_at"), data.staged(SPEND, "loaded_at"), wait_days
    )


def cac_by_cohort_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute acquisition costs per signup month and channel, splitting weekly spend at month boundaries."""
    data = Dataset(spark, data_dir)
    return costs.cac_by_cohort_month(data.signups, data.spend)


def cac_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute acquisition costs per state and channel, allocating each week's spend across its signups."""
    data = Dataset(spark, data_dir)
    return costs.cac_by_state(data.signups, data.spend)


def trailing_cac(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Compute the trailing 13-week and cumulative acquisition cost for each week."""
    data = Dataset(spark, data_dir)
    return costs.trailing_cac(data.signups, data.spend, period)


def spend_carryover_cac(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Compute weekly acquisition cost with part of each week's spend carried over to later weeks (adstock)."""
    data = Dataset(spark, data_dir)
    return costs.carryover_cac(data.signups, data.spend, period)


def cost_per_funnel_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's weekly cost per session, contact request and booking."""
    data = Dataset(spark, data_dir)
    return costs.cost_per_funnel_stage(data.sessions, data.contacts, data.spend)


def cohort_payback_curve(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Compute each cohort's acquisition spend per cumulative booking, by month."""
    data = Dataset(spark, data_dir)
    return costs.payback_curve(data.therapists, data.contacts, data.spend, period)


def spend_calendar_gaps(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """List the campaign weeks with missing, duplicate or unplanned spend."""
    data = Dataset(spark, data_dir)
    return campaigns.find_calendar_gaps(data.spend, data.raw(CAMPAIGN_PLAN), period)


def campaign_budget_pacing(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Compare each campaign's monthly spend with its budget, including the cumulative variance."""
    data = Dataset(spark, data_dir)
    return campaigns.budget_pacing(data.spend, data.raw(CAMPAIGN_PLAN), period)


def campaign_spend_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag unusually high or low weekly campaign spend, such as billing errors."""
    return campaigns.find_spend_outliers(Dataset(spark, data_dir).spend)

"""Reports on signup cohorts and therapist retention."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from funnelwright.functions.periods import REPORTING_PERIOD, Period
from funnelwright.operators import activity, cohorts
from funnelwright.sources.dataset import Dataset


def therapist_growth_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the monthly cohort mart by state."""
    return cohorts.monthly_cohorts(Dataset(spark, data_dir).signups, "state")


def signup_quality_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute signup quality for every combination of week or month, channel and state, with subtotals."""
    return cohorts.quality_cube(Dataset(spark, data_dir).signups)


def cohort_activity_matrix(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Count how many of each cohort's therapists are visited and booked in each later month."""
    data = Dataset(spark, data_dir)
    return activity.cohort_matrix(data.therapists, data.sessions, data.contacts, period)


def early_churn_by_channel(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_PERIOD.last_day
) -> DataFrame:
    """Count the therapists whose sessions stop within 90 days, and how many of those are flagged as active."""
    data = Dataset(spark, data_dir)
    return activity.early_churn(data.therapists, data.sessions, as_of)


def supply_growth_accounting(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Split each month's change in visited therapists into new, continuing, returning and lapsed."""
    data = Dataset(spark, data_dir)
    return activity.growth_accounting(data.therapists, data.sessions, period)


def rolling_active_therapists(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Count distinct visited therapists per channel over rolling 1-, 7- and 28-day windows."""
    return activity.rolling_active(Dataset(spark, data_dir).sessions, period)


def time_to_first_booking(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Estimate therapists' time to first booking, per channel."""
    data = Dataset(spark, data_dir)
    return activity.time_to_first_booking(data.therapists, data.contacts, period)

"""Reports on directory traffic and conversion."""

from pyspark.sql import DataFrame, SparkSession

from funnelwright.declarations import SESSIONS
from funnelwright.operators import conversion, listings, sketches
from funnelwright.sources.dataset import Dataset
from funnelwright.storage.warehouse import Layer, Warehouse


def funnel_by_session_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each week's sessions that eventually converted to a request or a booking."""
    data = Dataset(spark, data_dir)
    return conversion.rates_by_session_cohort(data.current(SESSIONS), data.contacts)


def funnel_by_state_and_insurance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the monthly funnel by the visited therapist's state and insurance status."""
    data = Dataset(spark, data_dir)
    return conversion.monthly_funnel_by_state_and_insurance(
        data.sessions, data.contacts, data.therapists
    )


def conversion_by_page_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request and booking rates by number of pages viewed."""
    data = Dataset(spark, data_dir)
    return conversion.rates_by_page_depth(data.sessions, data.contacts)


def contact_lag_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of days between a session and its request, per channel."""
    data = Dataset(spark, data_dir)
    return conversion.lag_distribution(data.sessions, data.contacts)


def session_channel_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between a session's attributed channel and its therapist's acquisition channel."""
    data = Dataset(spark, data_dir)
    return listings.channel_mismatch(data.therapists, data.sessions)


def therapist_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each therapist's signup attributes and funnel metrics from sessions to bookings."""
    data = Dataset(spark, data_dir)
    return listings.therapist_funnel(data.therapists, data.sessions, data.contacts)


def top_therapists_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most-booked therapists per state and quarter."""
    data = Dataset(spark, data_dir)
    return listings.most_booked_by_state(data.therapists, data.contacts)


def booking_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each channel's bookings are among its therapists."""
    data = Dataset(spark, data_dir)
    return listings.booking_concentration(data.therapists, data.contacts)


def approx_therapist_reach(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Estimate the distinct therapists that each channel's traffic reaches per week, month and overall.

    The daily sketches are stored, so ``sketches.estimate_reach`` can query other periods without rescanning sessions.
    """
    daily = sketches.build_daily_reach_sketches(Dataset(spark, data_dir).sessions)
    return sketches.estimate_reach_by_period(
        Warehouse(spark, target).table(Layer.MARTS, "daily_reach").replace(daily)
    )


def approx_engagement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of a listing's monthly page views, per channel."""
    return sketches.estimate_engagement_quantiles(Dataset(spark, data_dir).sessions)


def approx_hot_therapists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the listings that receive at least 0.5% of a channel's sessions."""
    return sketches.find_heavy_hitters(Dataset(spark, data_dir).sessions)

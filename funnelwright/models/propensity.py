"""Predicts whether a directory session leads to a contact request, as a measure of traffic quality."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, least, lit, log2, weekday, when

from funnelwright.models import classifier
from funnelwright.operators.conversion import with_outcomes
from funnelwright.operators.skew import HotKeys, lookup

LABEL = "was_contacted"
PROBABILITY = "contact_probability"
FEATURES = (
    "channel",
    "log_page_views",
    "is_crawler",
    "weekday",
    "state",
    "insurance_accepted",
)
# Intent increases with page views up to a cap; counts far above the cap indicate a crawler.
TYPICAL_PAGE_VIEWS = 4
PEAK_INTENT_PAGE_VIEWS = 12
CRAWLER_PAGE_VIEWS = 50


def session_features(
    current_sessions: DataFrame,
    contacts: DataFrame,
    therapists: DataFrame,
    therapist_hot_keys: HotKeys,
) -> DataFrame:
    """Build ``FEATURES`` for sessions with a non-null date, labelled by whether a contact request references them."""
    is_crawler = col("page_views") >= CRAWLER_PAGE_VIEWS
    # Normalise by the typical page view count, so that a null feature is equivalent to a typical session.
    log_page_views = log2(
        least("page_views", lit(PEAK_INTENT_PAGE_VIEWS)) / TYPICAL_PAGE_VIEWS
    )
    sessions = with_outcomes(
        current_sessions.filter(col("session_date").isNotNull()),
        contacts,
        unique_ids=True,
    )
    sessions = sessions.select(
        "session_id",
        "therapist_id",
        "session_date",
        "channel",
        when(~is_crawler, log_page_views).alias("log_page_views"),
        is_crawler.alias("is_crawler"),
        weekday("session_date").cast("string").alias("weekday"),
        (col("requests") > 0).alias(LABEL),
    )
    therapist_features = therapists.select(
        "therapist_id", "state", "insurance_accepted"
    )
    return lookup(sessions, therapist_features, therapist_hot_keys).drop("therapist_id")


def fit(features: DataFrame) -> PipelineModel:
    return classifier.fit(features, LABEL, FEATURES)


def predict(model: PipelineModel, features: DataFrame) -> DataFrame:
    return classifier.predict(model, features, PROBABILITY)

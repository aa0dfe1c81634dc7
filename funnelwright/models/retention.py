"""Predicts six-month retention from a therapist's first month, long before the label is available."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, isnull, log1p, when

from funnelwright.functions.columns import coalesce_zero
from funnelwright.functions.periods import month_of
from funnelwright.functions.ratios import ratio
from funnelwright.models import classifier
from funnelwright.operators.channels import is_accepted_channel
from funnelwright.operators.costs import total_spend
from funnelwright.operators.joins import union_all
from funnelwright.operators.skew import HotKeys, lookup

EARLY_DAYS = 30
LABEL = "active_6m"
PROBABILITY = "retention_probability"
_ACTIVITY_FEATURES = ("early_sessions", "early_contacts", "early_bookings")
FEATURES = ("channel", "state", "insurance_accepted", *_ACTIVITY_FEATURES)


def build_early_features(
    therapists: DataFrame, sessions: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Return therapists with a signup date, adding ln(1 + n) of their session, request and booking counts in
    the first 30 days."""
    valid_therapists = therapists.filter(col("signup_date").isNotNull())
    events = union_all(
        [
            sessions.selectExpr(
                "therapist_id", "session_date AS day", "true AS early_sessions"
            ),
            contacts.selectExpr(
                "therapist_id",
                "request_date AS day",
                "true AS early_contacts",
                "converted AS early_bookings",
            ),
        ]
    )
    early_activity = (
        lookup(
            events,
            valid_therapists.select("therapist_id", "signup_date"),
            HotKeys.find(events, "therapist_id"),
            "inner",
        )
        .filter(datediff("day", "signup_date").between(0, EARLY_DAYS - 1))
        .groupBy("therapist_id")
        .agg(
            *[log1p(count_if(feature)).alias(feature) for feature in _ACTIVITY_FEATURES]
        )
    )
    return valid_therapists.join(early_activity, "therapist_id", "left").fillna(
        0.0, list(_ACTIVITY_FEATURES)
    )


def data_split(cutoff_date: date) -> Column:
    """Assign ``score`` to unlabelled rows, ``train`` to signups before ``cutoff_date``, and ``test`` to the rest."""
    return (
        when(isnull(LABEL), "score")
        .when(col("signup_date") < cutoff_date, "train")
        .otherwise("test")
    )


def fit(features: DataFrame) -> PipelineModel:
    """Fit the retention model on rows with a non-null label."""
    return classifier.fit(features.filter(col(LABEL).isNotNull()), LABEL, FEATURES)


def predict(model: PipelineModel, features: DataFrame) -> DataFrame:
    return classifier.predict(model, features, PROBABILITY)


def projected_cac(predictions: DataFrame, spend: DataFrame) -> DataFrame:
    """Project the mission-adjusted CAC per cohort. Insured therapists with unknown retention are weighted by
    their predicted retention probability instead of being counted as churned."""
    cohort_keys = ["channel", "cohort_month"]
    is_pending = col("insurance_accepted") & isnull(LABEL)
    return (
        predictions.filter(is_accepted_channel())
        .groupBy("channel", month_of("signup_date").alias("cohort_month"))
        .agg(
            count_if(col("insurance_accepted") & col(LABEL)).alias("known_retained"),
            count_if(is_pending).alias("pending"),
            coalesce_zero(F.sum(when(is_pending, col(PROBABILITY)))).alias(
                "expected_of_pending"
            ),
        )
        .join(
            total_spend(spend, "channel", month_of("spend_date").alias("cohort_month")),
            cohort_keys,
            "left",
        )
        .withColumn(
            "expected_retained", col("known_retained") + col("expected_of_pending")
        )
        .withColumn("projected_cac", ratio("total_spend_usd", "expected_retained"))
        .drop("expected_of_pending")
    )

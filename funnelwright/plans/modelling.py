"""Jobs that fit and apply the statistical models."""

import logging
import uuid
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from funnelwright.declarations import SESSIONS
from funnelwright.functions.periods import REPORTING_PERIOD, Period
from funnelwright.models import (
    bootstrap,
    classifier,
    forecast,
    media_mix,
    propensity,
    retention,
    retention_effects,
    segments,
    shrinkage,
    spend_response,
    stages,
)
from funnelwright.operators.skew import HotKeys
from funnelwright.sources.dataset import Dataset
from funnelwright.storage.scratch import ScratchDir, materialize
from funnelwright.storage.warehouse import Layer, Warehouse

log = logging.getLogger(__name__)


class SavedModel:
    """A model in the warehouse: each fit in a folder of its own, and a report that names the newest."""

    def __init__(self, warehouse: Warehouse, name: str) -> None:
        self._name = name
        self._fits = warehouse.path(Layer.MODELS, name, "fits")
        self.report = warehouse.table(Layer.MODELS, f"{name}/report")

    def save(self, model: PipelineModel, metrics: DataFrame) -> None:
        path = f"{self._fits}/{uuid.uuid4().hex}"
        model.save(path)
        report = self.report.replace(
            metrics.withColumn("model_path", lit(path))
        ).first()
        log.info(
            "%s: held-out log loss %s, baseline %s",
            self._name,
            report.log_loss,
            report.baseline_log_loss,
        )

    def load(self) -> PipelineModel:
        return PipelineModel.load(self.report.read().first().model_path)


def _retention_features(data: Dataset) -> DataFrame:
    return materialize(
        retention.build_early_features(data.therapists, data.sessions, data.contacts),
        "early-activity",
    )


def retention_model(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    test_from: date = date(2025, 1, 1),
) -> DataFrame:
    """Predict every therapist's six-month retention from their first 30 days.

    The model is trained on signups before ``test_from`` and saved as ``retention``, with its log loss on later signups.
    """
    features = _retention_features(Dataset(spark, data_dir)).withColumn(
        "data_split", retention.data_split(test_from)
    )
    train_df = features.filter("data_split = 'train'")
    model = retention.fit(train_df)
    predictions = retention.predict(model, features)
    test_predictions = predictions.filter("data_split = 'test'")
    metrics = classifier.evaluate(
        train_df, test_predictions, retention.LABEL, retention.PROBABILITY
    )
    SavedModel(Warehouse(spark, target), "retention").save(model, metrics)
    return predictions.select(
        "therapist_id", "channel", "data_split", retention.PROBABILITY
    )


def score_retention(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Predict every therapist's retention with the model saved by ``retention_model``, without retraining."""
    data = Dataset(spark, data_dir)
    model = SavedModel(Warehouse(spark, target), "retention").load()
    predictions = retention.predict(
        model,
        retention.build_early_features(data.therapists, data.sessions, data.contacts),
    )
    return predictions.select("therapist_id", "channel", retention.PROBABILITY)


def projected_mission_cac(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the cost per retained, insurance-accepting therapist for cohorts too recent to have known retention."""
    data = Dataset(spark, data_dir)
    features = _retention_features(data)
    return retention.projected_cac(
        retention.predict(retention.fit(features), features), data.spend
    )


def _session_features(data: Dataset) -> DataFrame:
    hot_keys = HotKeys.find(data.raw(SESSIONS), "therapist_id")
    return propensity.session_features(
        data.current(SESSIONS), data.contacts, data.therapists, hot_keys
    )


def contact_propensity_model(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    score_from: date = date(2025, 7, 1),
) -> DataFrame:
    """Predict the probability that each recent session leads to a contact request.

    The model is trained on sessions before ``score_from`` and saved as ``contact_propensity``, with its log loss.
    """
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, target)
    is_recent = col("session_date") >= score_from
    with ScratchDir(spark, "session-features") as scratch:
        features = scratch.materialize(_session_features(data))
        train_df = features.filter(~is_recent)
        model = propensity.fit(train_df)
        scores_table = warehouse.table(Layer.MODELS, "contact_propensity/scores")
        predictions = scores_table.replace(
            propensity.predict(model, features.filter(is_recent))
        )
        metrics = classifier.evaluate(
            train_df, predictions, propensity.LABEL, propensity.PROBABILITY
        )
        SavedModel(warehouse, "contact_propensity").save(model, metrics)
    return predictions.select("session_id", propensity.LABEL, propensity.PROBABILITY)


def score_sessions(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Score every dated session with the model saved by ``contact_propensity_model``, without retraining."""
    model = SavedModel(Warehouse(spark, target), "contact_propensity").load()
    predictions = propensity.predict(model, _session_features(Dataset(spark, data_dir)))
    return predictions.select("session_id", propensity.LABEL, propensity.PROBABILITY)


def retention_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each channel's effect on retention as an odds ratio, controlling for insurance and state."""
    return retention_effects.odds_ratios(Dataset(spark, data_dir).therapists)


def contact_rate_shrinkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each listing's contact rate, using shrinkage to stabilize rates based on few sessions."""
    data = Dataset(spark, data_dir)
    return shrinkage.shrunk_contact_rates(data.sessions, data.contacts)


def therapist_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group therapists into five engagement segments to compare the segment mix across channels."""
    data = Dataset(spark, data_dir)
    return segments.segment_therapists(
        segments.engagement(data.therapists, data.sessions, data.contacts)
    )


def therapist_stage_projection(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Project one year of therapist counts by channel and stage (booked, contacted, visited or idle)."""
    data = Dataset(spark, data_dir)
    return stages.project_stages(data.therapists, data.sessions, data.contacts, period)


def weekly_demand_forecast(
    spark: SparkSession, data_dir: str, training: Period = forecast.TRAINING_PERIOD
) -> DataFrame:
    """Forecast one quarter of weekly sessions per channel and state, alongside the actuals."""
    data = Dataset(spark, data_dir)
    return forecast.forecast_demand(data.sessions, data.therapists, training)


def insurance_cac_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate weekly CAC with insurance acceptance and retention for each channel."""
    data = Dataset(spark, data_dir)
    return spend_response.cost_quality_correlation(data.signups, data.spend)


def spend_response_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each channel's response curve of weekly signups to spend and estimate the marginal cost per signup."""
    data = Dataset(spark, data_dir)
    return spend_response.response_curves(data.signups, data.spend)


def budget_reallocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the optimal allocation of each past quarter's budget across channels."""
    data = Dataset(spark, data_dir)
    return spend_response.reallocate_budget(data.signups, data.spend)


def cac_bootstrap_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 95% intervals for each channel's quarterly cost per retained, insurance-accepting therapist."""
    data = Dataset(spark, data_dir)
    return bootstrap.cac_intervals(data.signups, data.spend)


def media_mix_attribution(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Attribute retained, insurance-accepting signups to each channel's spend, including cross-channel effects."""
    data = Dataset(spark, data_dir)
    return media_mix.attribute_signups(data.signups, data.spend, period)

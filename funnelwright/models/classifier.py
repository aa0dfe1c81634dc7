"""Training, scoring and evaluation of the binary classifier used for retention and contact predictions."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, log, log1p

from funnelwright.functions.columns import coalesce_zero
from funnelwright.functions.ratios import ratio
from funnelwright.operators.joins import join_null_safe, union_all
from funnelwright.storage.scratch import ScratchDir

HASHED_FEATURES = 2**14
# Ridge penalty on the summed loss, equivalent to a prior standard deviation of 0.35 on each log-odds coefficient.
# It shrinks the coefficients of rare states and has less effect as the data grows.
PENALTY = 8.0
MIN_PROBABILITY = 1e-6


def fit(
    examples: DataFrame, label_column: str, feature_columns: Sequence[str]
) -> PipelineModel:
    """Fit a ridge logistic regression on a boolean label.

    String and boolean features are categorical. Feature hashing avoids collecting a vocabulary and needs no
    special handling for null or unseen values. Duplicate examples are aggregated into one weighted row before
    the optimiser iterates over them.
    """
    weighted = examples.groupBy(
        *feature_columns, col(label_column).cast("double").alias("label")
    ).agg(count("*").alias("weight"))
    # One featureless example per class keeps the fit finite when the data has only one class or is empty.
    prior = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id) AS label", "1L AS weight"
    )
    # A deterministic row order makes the floating-point sums, and therefore the model, reproducible.
    ordered = (
        union_all([weighted, prior])
        .repartition(*feature_columns)
        .sortWithinPartitions(*feature_columns, "label", "weight")
    )
    hasher = FeatureHasher(
        inputCols=list(feature_columns),
        outputCol="features",
        numFeatures=HASHED_FEATURES,
    )
    regression = LogisticRegression(weightCol="weight", standardization=False, tol=1e-4)
    with ScratchDir(examples.sparkSession, "training") as scratch:
        train_df = scratch.materialize(ordered)
        regression.setRegParam(PENALTY / train_df.agg(F.sum("weight")).first()[0])
        return Pipeline(stages=[hasher, regression]).fit(train_df)


def predict(model: PipelineModel, df: DataFrame, output_column: str) -> DataFrame:
    """Add the predicted probability as ``output_column``, clipped to lie strictly between 0 and 1."""
    probability = vector_to_array(col("probability"))[1]
    clipped = least(
        greatest(probability, lit(MIN_PROBABILITY)), lit(1 - MIN_PROBABILITY)
    )
    return model.transform(df).select(*df.columns, clipped.alias(output_column))


def _log_loss(probability: Column, positives: Column, negatives: Column) -> Column:
    return -positives * log(probability) - negatives * log1p(-probability)


def evaluate(
    train_df: DataFrame, test_df: DataFrame, label_column: str, probability_column: str
) -> DataFrame:
    """Return one row with the mean test log loss of the model and of a baseline that predicts each
    channel's smoothed positive rate from the training set."""
    label = col(label_column).cast("int")
    train_stats = train_df.groupBy("channel").agg(
        count("*").alias("seen"), F.sum(label).alias("seen_positive")
    )
    test_stats = test_df.groupBy("channel").agg(
        count("*").alias("rows"),
        F.sum(label).alias("positives"),
        F.sum(_log_loss(col(probability_column), label, 1 - label)).alias("loss"),
    )
    channel_rate = (coalesce_zero("seen_positive") + 1) / (coalesce_zero("seen") + 2)
    baseline_loss = _log_loss(
        channel_rate, col("positives"), col("rows") - col("positives")
    )
    return join_null_safe(test_stats, train_stats, ["channel"], "left").agg(
        coalesce_zero(F.sum("rows")).alias("held_out_rows"),
        ratio(F.sum("loss"), F.sum("rows")).alias("log_loss"),
        ratio(F.sum(baseline_loss), F.sum("rows")).alias("baseline_log_loss"),
    )

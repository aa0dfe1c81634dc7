"""Engagement segments: k-means over each therapist's sessions, active weeks, requests and bookings.

The four features are small counts, so many therapists share a feature vector. MLlib fits the distinct vectors,
weighted by therapist count, and each therapist is assigned to the nearest centroid of the lowest-cost model. Multiple
initialisations are needed because a few featured listings are outliers, and a single run often wastes a cluster on them.
"""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    count,
    expr,
    lit,
    log1p,
    stddev_pop,
    struct,
    transform,
    zip_with,
)

from funnelwright.functions.columns import coalesce_zero
from funnelwright.functions.periods import week_of
from funnelwright.operators.listings import contact_totals
from funnelwright.session import run_concurrently
from funnelwright.storage.scratch import ScratchDir, materialize

FEATURES = ["sessions", "active_weeks", "contacts", "bookings"]
NUM_INITIALISATIONS = 12
MAX_ITERATIONS = 100


def engagement(
    therapists: DataFrame, sessions: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Return one row per therapist with their channel and the ``FEATURES`` columns."""
    session_totals = (
        sessions.groupBy("therapist_id", week_of("session_date").alias("week"))
        .count()
        .groupBy("therapist_id")
        .agg(F.sum("count").alias("sessions"), count("week").alias("active_weeks"))
    )
    return (
        therapists.join(session_totals, "therapist_id", "left")
        .join(contact_totals(contacts), "therapist_id", "left")
        .select(
            "therapist_id",
            "channel",
            *[coalesce_zero(feature).alias(feature) for feature in FEATURES],
        )
    )


def _standardise_features(features: DataFrame) -> list[Column]:
    """Return the z-score of ln(1 + count) for each feature, or 0 if the feature is constant."""
    log_cols = [log1p(feature) for feature in FEATURES]
    stats = features.agg(
        *[
            struct(avg(col), stddev_pop(col), F.min(col) < F.max(col))
            for col in log_cols
        ]
    ).first()
    return [
        (col - mean) / stddev if has_variance else lit(0.0)
        for col, (mean, stddev, has_variance) in zip(log_cols, stats, strict=True)
    ]


def _fit_centroids(
    features: DataFrame, scaled_cols: list[Column], num_segments: int, seed: int
) -> list[list[float]]:
    weighted_points = (
        features.groupBy(*FEATURES)
        .count()
        .select(array(*scaled_cols).alias("point"), "count")
    )
    with ScratchDir(features.sparkSession, "segments") as scratch:
        points = scratch.materialize(weighted_points).withColumn(
            "features", array_to_vector("point")
        )
        if len(first_rows := points.take(num_segments + 1)) <= num_segments:
            return sorted((row.point for row in first_rows), key=sum) or [
                [0.0] * len(FEATURES)
            ]

        def fit(run: int) -> tuple[float, list[list[float]]]:
            k_means = KMeans(
                k=num_segments, weightCol="count", maxIter=MAX_ITERATIONS, tol=1e-3
            )
            model = k_means.setSeed(seed * NUM_INITIALISATIONS + run).fit(points)
            return model.summary.trainingCost, sorted(
                (centroid.tolist() for centroid in model.clusterCenters()), key=sum
            )

        return min(
            run_concurrently(
                features.sparkSession,
                *[partial(fit, run) for run in range(NUM_INITIALISATIONS)],
            )
        )[1]


def segment_therapists(
    features: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Add a ``segment`` column to the output of ``engagement``, numbered from least to most engaged."""
    features = materialize(features, "engagement")
    scaled_cols = _standardise_features(features)
    centroids = _fit_centroids(features, scaled_cols, num_segments, seed)

    def squared_distance(centroid: Column) -> Column:
        squared_diffs = zip_with("point", centroid, lambda x, y: (x - y) * (x - y))
        return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)

    return (
        features.withColumn("point", array(*scaled_cols))
        .withColumn("distances", transform(lit(centroids), squared_distance))
        .withColumn(
            "segment", expr("int(array_position(distances, array_min(distances))) - 1")
        )
        .drop("point", "distances")
    )

"""Empirical Bayes contact rates: estimates for listings with few sessions are shrunk towards the overall rate."""

import numpy as np
from numpy.polynomial import Chebyshev
from numpy.polynomial.chebyshev import chebpts1
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, posexplode, stack

from funnelwright.functions.ratios import ratio
from funnelwright.operators.conversion import with_outcomes
from funnelwright.storage.scratch import materialize

MIN_STRENGTH, MAX_STRENGTH = 1.0, 1000.0
# The likelihood is smooth in log strength, so this many nodes interpolate it to within 1e-13.
NUM_CANDIDATE_STRENGTHS = 40


def _digamma(value: str) -> str:
    """Build a SQL expression for digamma using ten recurrence steps followed by the asymptotic series."""
    recurrence_terms = " - ".join(f"1 / ({value} + {step})" for step in range(10))
    z = f"({value} + 10)"
    series = f"1 / (12 * pow({z}, 2)) - 1 / (120 * pow({z}, 4)) + 1 / (252 * pow({z}, 6)) - 1 / (240 * pow({z}, 8))"
    return f"(ln({z}) - 0.5D / {z} - ({series} + 1 / (132 * pow({z}, 10))) - {recurrence_terms})"


def _log_likelihood_gradients(
    listings: DataFrame, overall_rate: float, strengths: np.ndarray
) -> list[float]:
    """Evaluate the beta-binomial log-likelihood gradient with respect to log strength at each of ``strengths``.

    Each listing contributes three terms, for its contacted, uncontacted and total sessions.
    """
    terms = stack(
        lit(3),
        *(col("contacted_sessions"), lit(overall_rate), lit(1)),
        *(col("sessions") - col("contacted_sessions"), lit(1 - overall_rate), lit(1)),
        *(col("sessions"), lit(1.0), lit(-1)),
    )
    gradients = (
        listings.select(terms.alias("observed", "prior_share", "sign"))
        .groupBy("observed", "prior_share")
        .agg(F.sum("sign").alias("weight"))
        .select("*", posexplode(lit(strengths.tolist())).alias("trial", "strength"))
        .withColumn("prior", col("strength") * col("prior_share"))
        .groupBy("trial")
        .agg(
            expr(
                f"sum(weight * prior * ({_digamma('prior + observed')} - {_digamma('prior')}))"
            )
        )
    )
    return [gradient for _, gradient in sorted(gradients.collect())]


def fit_prior_strength(listings: DataFrame, overall_rate: float) -> float:
    """Estimate the maximum-likelihood prior strength in a single pass over the listings.

    Evaluates the log-likelihood gradient at Chebyshev nodes, fits a polynomial and maximises its
    integral. This avoids the repeated scans that an iterative optimiser would need.
    """
    log_min, log_max = np.log([MIN_STRENGTH, MAX_STRENGTH])
    log_strengths = (
        log_min + (log_max - log_min) * (chebpts1(NUM_CANDIDATE_STRENGTHS) + 1) / 2
    )
    gradients = _log_likelihood_gradients(listings, overall_rate, np.exp(log_strengths))
    gradient_poly = Chebyshev.fit(
        log_strengths, gradients, NUM_CANDIDATE_STRENGTHS - 1, domain=[log_min, log_max]
    )
    critical_points = [
        np.exp(root) for root in gradient_poly.roots().real if log_min < root < log_max
    ]
    log_likelihood = gradient_poly.integ()
    return float(
        max(
            [MAX_STRENGTH, MIN_STRENGTH, *critical_points],
            key=lambda s: log_likelihood(np.log(s)),
        )
    )


def _smoothed_rate(strength: float, overall_rate: float) -> Column:
    return (col("contacted_sessions") + strength * overall_rate) / (
        col("sessions") + strength
    )


def shrunk_contact_rates(sessions: DataFrame, contacts: DataFrame) -> DataFrame:
    """Smooth each visited therapist's contact rate with ``prior_strength`` pseudo-sessions at the overall rate."""
    visits = sessions.filter(col("therapist_id").isNotNull()).select(
        "session_id", "therapist_id"
    )
    listings = materialize(
        with_outcomes(visits, contacts)
        .groupBy("therapist_id")
        .agg(
            count("*").alias("sessions"),
            count_if(col("requests") > 0).alias("contacted_sessions"),
        ),
        "listing-contacts",
    )
    overall_rate, max_sessions = listings.agg(
        ratio(F.sum("contacted_sessions"), F.sum("sessions")), F.max("sessions")
    ).first()
    overall_rate = overall_rate or 0.0
    can_fit_prior = 0 < overall_rate < 1 and max_sessions > 1
    strength = (
        fit_prior_strength(listings, overall_rate) if can_fit_prior else MAX_STRENGTH
    )
    return listings.withColumns(
        {
            "prior_strength": lit(strength),
            "smoothed_rate": _smoothed_rate(strength, overall_rate),
        }
    )
